"""Token ids, token counts and packing against the tokenizers library and a plain first fit."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionlens.llm import packing, queries
from sessionlens.llm.byte_bpe import ByteBpe
from sessionlens.llm.token_counts import TokenCounter, newer_characters, whole_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# The odd texts are made up for the test.
TEXTS = [
    None, "", " ", "I've seen it's  \n\n x", "a<|endoftext|> b", " " * 250_000 + "x", "the end. " * 150_000, "é" * 300_000,
    "\x1c\x85 　 a", "1234 ¼ 五 \U00010940x", "no" * 40 + "\t\n", "zq" * 5000,
]


@pytest.fixture(scope="module")
def tools():
    with open(FILE, encoding="utf-8") as file:
        text = file.read()
    return Tokenizer.from_str(text), ByteBpe(text), TokenCounter(text, most_words=50)


def check(tools, text):
    library, encoder, counter = tools
    ids = library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text).tolist() == ids
    assert counter.count(text) == len(ids)


@pytest.mark.parametrize("text", TEXTS[1:], ids=range(1, len(TEXTS)))
def test_odd_texts(tools, text):
    check(tools, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from(" \n'stre<|>1a")), max_size=60))
def test_any_text(tools, text):
    check(tools, text)


def test_every_character(tools):
    """Each beside letters, digits, signs and blanks, so that its class shows."""
    library, encoder, counter = tools
    every = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(every), 64):
        text = "\n".join(f"{one}the{one}10{one}!!{one} {one}{one}  {one}" for one in every[start : start + 64])
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids and counter.count(text) == len(ids), hex(ord(every[start]))


def test_whole_tokens_are_proven(tools):
    _, encoder, counter = tools
    assert 49_000 < len(counter.whole) < 50_257 and " the" in counter.whole and "<|endoftext|>" not in counter.whole
    assert whole_tokens(encoder) == counter.whole and newer_characters()


def test_document_token_counts(spark, tmp_path, tools):
    rows = [(n, text) for n, text in enumerate(TEXTS)] + [(1, "again"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_token_counts(spark, str(tmp_path))
    assert found.limit(0).dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    want = []
    for doc_id, text in rows:
        size = len(tools[0].encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), size, size > 512))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def first_fit(lengths, capacity):
    """Longest first, each into the first sequence with room, by looking at all of them."""
    rooms, places = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        at = next((n for n, room in enumerate(rooms) if room >= lengths[piece]), len(rooms))
        rooms += [capacity] * (at == len(rooms))
        places[piece] = at, capacity - rooms[at]
        rooms[at] -= lengths[piece]
    return places


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=80))
def test_packing_is_first_fit_decreasing(lengths):
    sequence, offset = packing.first_fit_decreasing(np.array(lengths), 32)
    assert {n: place for n, place in enumerate(zip(sequence.tolist(), offset.tolist()))} == first_fit(lengths, 32)


def test_packed_documents(spark, tmp_path, tools):
    """Repeated rows are packed each; there is little padding, and no rows give no pieces."""
    rows = [(n % 500, "the end. " * (n % 611)) for n in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = queries.packed_documents(spark, str(tmp_path)).collect()
    ids = {text: np.array([*tools[0].encode(text).ids, 1], "<u4") for _, text in rows}
    want = sorted((doc_id, start, zlib.crc32(ids[text][start : start + 2048])) for doc_id, text in rows for start in range(0, len(ids[text]), 2048))
    assert sorted((row["doc_id"], row["start"], row["ids_crc32"]) for row in pieces) == want
    tokens = sum(row["length"] for row in pieces)
    assert tokens == sum(len(ids[text]) for _, text in rows)
    assert len({row["sequence_id"] for row in pieces}) <= 1.01 * tokens / 2048 + 1
    assert packing.pack_documents(table.limit(0), FILE).count() == 0
