"""Find exact copies of documents by naming blocks, without comparing texts or trusting a hash.

Texts are cut into blocks of a fixed size. The distinct blocks, sorted, get whole
numbers as names. Then adjacent names are paired and the distinct pairs named the
same way, until each document has one name. Two documents have the same name after
the same number of rounds exactly if their texts are equal. Names depend only on
order, so the outcome is the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.scratch import stored

BLOCK = 4096


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column) -> Column:
    whole = F.length(text) <= BLOCK
    return F.when(whole, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))


def _keys(seed: int) -> list[Column]:
    """Two hashes of a block that stand for it while names are looked up."""
    return [F.xxhash64(F.lit(seed), "_block").alias("_k1"), F.xxhash64(F.lit(~seed), "_block").alias("_k2")]


def _named(items: DataFrame, *order: str) -> DataFrame:
    """Number distinct ``items`` in sorted order, within and across partitions."""
    return items.sortWithinPartitions(*order).withColumn("_name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame) -> tuple[DataFrame, int]:
    """``_k1, _k2, _name`` of every distinct block, and the seed of the keys.

    Whole blocks are compared here, once, after each task has reduced its own to
    distinct ones. Only then their keys stand for them; should two blocks ever have
    the same keys, other keys are taken.
    """
    blocks = texts.select(F.explode(_blocks(F.col("_text"))).alias("_block"))
    seed = 0
    while True:
        names = stored(_named(blocks.distinct(), "_block").select(*_keys(seed), "_name"), "copy-block-names")
        if names.groupBy("_k1", "_k2").count().where("count > 1").isEmpty():
            return names, seed
        seed += 1


def find_copies(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts that differ only in runs of ASCII white space are equal. The document
    with the smallest id of each group stays (a null id comes last; of repeated
    rows one stays). ``text_sha256`` is the digest of the normalised text, for
    other systems; the groups don't rest on it. Null texts count as empty and are
    copies of each other, other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).alias("_id"), normalised(F.col("text")).alias("_text"))
    names, seed = _block_names(texts)
    found = (
        texts.select(
            F.monotonically_increasing_id().alias("_row"),
            "_id",
            F.sha2("_text", 256).alias("_sha"),
            _blocks(F.col("_text")).alias("_blocks"),
        )
        .select("_row", "_id", "_sha", F.size("_blocks").alias("_left"), F.posexplode("_blocks").alias("_at", "_block"))
        .select("_row", "_id", F.when(F.col("_at") == 0, F.col("_sha")).alias("_sha"), "_left", "_at", *_keys(seed))
    )
    found = stored(found.join(names, ["_k1", "_k2"]).drop("_k1", "_k2"), "copy-names")
    longest = found.agg(F.max("_left")).first()[0] or 1
    done, level = found.where("_left = 1").withColumn("_level", F.lit(0)), 0
    while longest > 1:
        level, longest = level + 1, -(-longest // 2)
        pairs = (
            found.where("_left > 1")
            .groupBy("_row", "_id", F.ceil(F.col("_left") / 2).cast("int").alias("_left"), F.floor(F.col("_at") / 2).cast("int").alias("_at"))
            .agg(
                F.max("_sha").alias("_sha"),
                F.max(F.when(F.col("_at") % 2 == 0, F.col("_name"))).alias("_first"),
                F.coalesce(F.max(F.when(F.col("_at") % 2 == 1, F.col("_name"))), F.lit(-1)).alias("_second"),
            )
        )
        pairs = stored(pairs, "copy-pairs")
        names = stored(_named(pairs.select("_first", "_second").distinct(), "_first", "_second"), "copy-pair-names")
        found = stored(pairs.join(names, ["_first", "_second"]).drop("_first", "_second"), "copy-names")
        done = done.unionByName(found.where("_left = 1").withColumn("_level", F.lit(level)))
    groups = done.groupBy("_level", "_name").agg(
        F.min(F.struct(F.col("_id").isNull().alias("last"), F.col("_id").alias("id"), F.col("_row").alias("row"))).alias("_keep"),
        F.count("*").alias("group_size"),
    )
    # Written out first, groups can be broadcast, or the rows of a very large one split.
    return done.join(stored(groups, "copy-groups"), ["_level", "_name"]).select(
        F.col("_id").alias(id_col),
        F.col("_keep.id").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("_keep.row")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
