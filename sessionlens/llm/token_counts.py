"""How many tokens each text has, without encoding most of it.

Byte-level BPE merges every pre-token on its own, so a pre-token that equals a
string known to become one token is one token wherever it occurs. Those strings
are found once, before any text is read: each vocabulary string is encoded alone,
and the ones that give a single id are kept. In the texts, matching pre-tokens
only need counting. The rest is merged, each distinct pre-token once for as long
as it is remembered.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.byte_bpe import PRE_TOKEN, ByteBpe, slices

_PRE_TOKENS = regex.compile(PRE_TOKEN)


def whole_tokens(encoder: ByteBpe) -> frozenset[str]:
    """The vocabulary's strings that are one pre-token and encode alone as one token."""
    tokenizer = encoder.tokenizer
    strings = [tokenizer.decoder.decode([token]) for token in tokenizer.get_vocab(with_added_tokens=False)]
    found = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(
        text for text, one in zip(strings, found) if len(one.ids) == 1 and "\N{REPLACEMENT CHARACTER}" not in text
        and _PRE_TOKENS.fullmatch(text)
    )


def newer_characters() -> str:
    """Letters and digits that only later Unicode versions than Python's know.

    ``regex`` already takes them for letters or digits, tokenizers doesn't.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    return "".join(one for one in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(one) == "Cn")


class TokenCounter:
    """Counts tokens; ``most_words`` bounds the merged pre-tokens that it remembers."""

    def __init__(self, tokenizer_json: str, most_words: int = 500_000):
        self.encoder = ByteBpe(tokenizer_json)
        self.whole = whole_tokens(self.encoder)
        self.newer = frozenset(newer_characters())
        self.most_words = most_words
        self.merged: dict[str, int] = {}

    def _count_slice(self, text: str) -> int:
        if any(one in text for one in self.encoder.special) or not (text.isascii() or self.newer.isdisjoint(text)):
            return len(self.encoder.encode_slice(text))
        pieces = _PRE_TOKENS.findall(text)
        rest = [piece for piece in pieces if piece not in self.whole]
        new = {piece for piece in rest if piece not in self.merged}
        if len(self.merged) + len(new) > self.most_words:
            self.merged, new = {}, set(rest)
        self.merged.update((piece, len(self.encoder.encode_slice(piece))) for piece in new)
        return len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))

    def count(self, text: str) -> int:
        """Tokens of a whole text; it is worked through in slices, so memory is bounded by its longest word."""
        return sum(map(self._count_slice, slices(text)))


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that merged words stay known from task to task."""
    return TokenCounter(tokenizer_json)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column, ``bigint``; null and empty texts have none.

    ``tokenizer_file`` is a byte-level BPE vocabulary in the format of the tokenizers
    library. It is read once, here, and sent to the executors. Counts are those of the
    library without begin or end tokens, truncation or padding; a special string
    inside a text counts as one token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array(np.fromiter((counter.count(text.as_py() or "") for text in texts), np.int64, len(texts)))

    return count(text)
