"""Allow and block rules for URLs, matched all at once by a bit-parallel wildcard automaton.

Every rule is a glob over the canonical URL ``.host/path`` (host in lower
case, no scheme, query or fragment). ``*`` stands for any run of characters
within the host or one path segment, ``**`` for any run at all. The automaton
gives each pattern one bit per state and packs all patterns side by side into
64-bit words. One shift, two ANDs and one OR per URL character move every
pattern one step (Shift-And with self-loops for the wildcards).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.textbytes import utf8

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


class GlobAutomaton:
    """All ``globs`` as one multiword Shift-And machine over UTF-8 bytes."""

    def __init__(self, globs: Sequence[str]):
        literals, loops, self.ends, starts = [], [], [], []
        for glob in globs:
            starts.append(len(literals))
            literals.append(None)  # the start state is entered by no character
            loops.append("")
            rest = glob.encode()
            while rest:
                if rest[:1] == b"*":
                    stars = 2 if rest[:2] == b"**" else 1
                    loops[-1] = "any" if stars == 2 or loops[-1] == "any" else "segment"
                    rest = rest[stars:]
                else:
                    literals.append(rest[0])
                    loops.append("")
                    rest = rest[1:]
            self.ends.append(len(literals) - 1)
        words = max(1, -(-len(literals) // 64))
        self.start = np.zeros(words, np.uint64)
        self.enter = np.zeros((256, words), np.uint64)
        self.stay = np.zeros((256, words), np.uint64)
        for state in starts:
            self.start[state // 64] |= np.uint64(1 << state % 64)
        for state, (literal, loop) in enumerate(zip(literals, loops)):
            word, bit = state // 64, np.uint64(1 << state % 64)
            if literal is not None:
                self.enter[literal, word] |= bit
            if loop:
                self.stay[:, word] |= bit
                if loop == "segment":
                    self.stay[ord("/"), word] &= ~bit

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Boolean matrix (text, glob): which globs match which whole texts."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, lengths = offsets[:-1][order], lengths[order]
        state = np.tile(self.start, (len(order), 1))
        one, top = np.uint64(1), np.uint64(63)
        active = len(order)
        for at in range(int(lengths[0]) if len(order) else 0):
            while lengths[active - 1] <= at:
                active -= 1
            now = state[:active]
            char = data[begin[:active] + at]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:active] = (moved & self.enter[char]) | (now & self.stay[char])
        found = np.zeros((len(order), len(self.ends)), bool)
        for glob, end in enumerate(self.ends):
            found[order, glob] = (state[:, end // 64] >> np.uint64(end % 64)) & one != 0
        return found


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, _ASCII_UPPER, _ASCII_UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    Of several fitting rules the longest wins, then the first in the list. A
    page that no rule fits has a null ``rule`` and the ``default`` verdict; so
    has a null URL or one without ``://``, whose host and path are empty.
    Repeated rows are judged each; other columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    automaton = GlobAutomaton([rule.glob for rule in ranked])

    @F.arrow_udf("int")
    def first_rule(canonical: pa.Array) -> pa.Array:
        found = automaton.match(*utf8(canonical))
        if not found.shape[1]:
            return pa.nulls(len(canonical), pa.int32())
        return pa.array(found.argmax(axis=1).astype(np.int32), mask=~found.any(axis=1))

    judged = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    ).withColumn("_rule", first_rule(F.concat(F.lit("."), "host", "path")))
    names = F.array(*[F.lit(rule.name) for rule in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(rule.verdict) for rule in ranked]).cast("array<string>")
    return judged.select(
        id_col,
        "host",
        "path",
        F.get(names, F.col("_rule")).alias("rule"),
        F.coalesce(F.get(verdicts, F.col("_rule")), F.lit(default)).alias("verdict"),
    )
