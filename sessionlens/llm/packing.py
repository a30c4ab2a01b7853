"""Pack tokenized documents into training sequences of one length with little padding.

Documents longer than a sequence fill whole sequences of their own; what remains
of them, and every shorter document, is packed by first-fit decreasing: longest
piece first, each into the first sequence with room for it. A tournament tree over
the room left in all sequences finds that one in a logarithmic number of steps.
Groups of randomly chosen pieces are packed independently, so that the work
spreads over the cluster and no task grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.llm.byte_bpe import ByteBpe
from sessionlens.llm.scratch import stored


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteBpe:
    """One encoder for all tasks of a Python worker."""
    return ByteBpe(tokenizer_json)


class RoomTree:
    """A tournament tree over sequences: each node holds the most room below it."""

    def __init__(self, sequences: int, capacity: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first sequence with so much room; returns its number."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        room[node] -= length
        leaf = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return leaf


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece."""
    tree = RoomTree(len(lengths), capacity)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = [0] * len(lengths)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = tree.place(length)
        sequence[piece], offset[piece] = at, used[at]
        used[at] += length
    return sequence, offset


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id"
) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into pieces of at most ``capacity``.

    Returns ``id, start, length, ids_crc32, doc_tokens`` and ``row``, which tells
    input rows apart. A null text has the end id alone. The tokenizer file is read
    once, here, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    closing = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column(2)):
                ids = np.append(encoder.encode(text.as_py() or ""), closing)
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    rows.append(row)
                    pieces.append((start, len(part), zlib.crc32(part), len(ids)))
            table = np.array(pieces, np.int64).reshape(-1, 4)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(table[:, n].copy()) for n in range(4))],
                ["row", "id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), "text").mapInArrow(
        cut, f"row bigint, id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    group_pieces: int = 8192,
    id_col: str = "doc_id",
) -> DataFrame:
    """Where every piece of every document goes: its ``sequence_id`` and the ``offset`` in it.

    One row per piece with ``id, start, length, ids_crc32, doc_tokens`` as from
    :func:`token_pieces`. Pieces in a sequence leave no gap between them. Groups
    hold about ``group_pieces`` pieces, whatever the size of the corpus. Repeated
    rows are packed each, other columns are ignored, and an empty table gives an
    empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, id_col), "pack-pieces")
    full = F.col("length") == capacity
    groups = max(1, -(-pieces.where(~full).count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
        high = group["_group"].to_numpy() << 32
        return group.drop(columns="_group").assign(sequence_id=high + sequence, offset=offset)

    schema = StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    packed = (
        pieces.where(~full)
        .withColumn("_group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long"))
        .groupBy("_group")
        .applyInPandas(pack, schema)
    )
    # Whole sequences are numbered apart from those of any group.
    alone = pieces.where(full).select(
        "*", (F.lit(1 << 62) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.unionByName(alone).drop("row").withColumnRenamed("id", id_col)
