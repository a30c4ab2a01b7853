"""Whole texts under a byte-level BPE vocabulary, with the ids that the ``tokenizers`` library gives them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE cuts text into pre-tokens, which are then merged each on its own.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_END = re.compile(r"(?<=\S)\s")
#: Longer runs of white space overflow the stack of tiktoken's pattern.
_LONG_BLANK = re.compile(r"\s{100000}")


def slices(text: str, most: int = 1 << 20) -> Iterator[str]:
    """Consecutive parts of about ``most`` characters, cut where a pre-token ends anyway.

    White space after another character always starts a pre-token, so the parts'
    tokens are those of the text. A longer run without such a place stays whole.
    """
    start = 0
    while len(text) - start > most and (cut := _WORD_END.search(text, start + most)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A vocabulary's ids by the bytes of their tokens.

    Tokenizer files write each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes for code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (byte for byte in range(256) if byte not in plain)
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items()}


class ByteBpe:
    """Token ids of texts, without begin or end tokens, truncation or padding.

    tiktoken merges several times faster than the tokenizers library and gives the
    same ids, if merges are numbered in the order in which they apply. Texts that
    hold one of the vocabulary's special strings go to the tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"]
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        numbers = [model["vocab"][token] for token in merged]
        plain = split and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        if not plain or spec["normalizer"] or model.get("ignore_merges") or numbers != sorted(numbers):
            raise ValueError("not a plain byte-level BPE tokenizer")
        added = spec["added_tokens"]
        if any(one["lstrip"] or one["rstrip"] or one["single_word"] or re.search(r"\s", one["content"]) for one in added):
            raise ValueError("special strings that take in white space are not supported")
        self.special = [one["content"] for one in added]
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=token_bytes(model["vocab"]), special_tokens={})

    def encode_slice(self, text: str) -> list[int]:
        """Ids of one of the :func:`slices` of a text."""
        if any(one in text for one in self.special) or (len(text) >= 100_000 and _LONG_BLANK.search(text)):
            return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self.fast.encode_ordinary(text)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; beside them, memory is needed for one slice at a time."""
        return np.concatenate([np.array(self.encode_slice(part), "<u4") for part in slices(text)])
