"""Text quality from a linear-chain conditional random field over a document's lines.

Every line is good or bad. A line's features are what kinds of characters it and
its neighbours hold and how often a word repeats the one before. The chain also
learns how likely a good line follows a bad one. Forward and backward passes give
each line's probability of being good, and their mean, weighted by line length, is
calibrated into the document's score.
Training needs labels of documents only: a document's lines share its label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.samples import labelled_sample
from sessionlens.llm.scratch import stored
from sessionlens.llm.textbytes import in_slices, words

#: Kinds of bytes a line is described by.
KINDS = ("other", "lower", "upper", "digit", "blank", "stop", "beyond ASCII")
_KIND = np.zeros(256, np.int64)
for _number, _members in enumerate(
    (b"", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t\r\n\v\f", b".,;:'\"-()", bytes(range(128, 256)))
):
    _KIND[list(_members)] = _number

#: Lines that training follows in a row.
CHAIN = 1000


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, line lengths in bytes, and where each text's lines start.

    Texts are split at ``\\n``; an empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(offsets, breaks - 1, "right") - 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    lines_of = 1 + np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(lines_of)])
    lengths = np.diff(np.append(starts, offsets[-1]))
    line = np.repeat(np.arange(len(starts)), lengths)
    counts = np.bincount(line * len(KINDS) + _KIND[data], minlength=len(starts) * len(KINDS))
    shares = counts.reshape(-1, len(KINDS)) / np.maximum(lengths, 1)[:, None]
    at, word = words(data, offsets)
    number = np.maximum(np.bincount(line[at], minlength=len(starts)), 1)
    again = np.flatnonzero((word[1:] == word[:-1]) & (line[at[1:]] == line[at[:-1]])) + 1
    repeats = np.bincount(line[at[again]], minlength=len(starts)) / number
    own = np.column_stack([shares, repeats, np.log1p(lengths) / 8, np.minimum(lengths / number, 40) / 10])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(len(own))]), lengths, first


def chain_marginals(good: np.ndarray, edges: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each pair of neighbours.

    ``good`` is each line's score for good over bad, ``edges[a, b]`` the score of a
    line of kind ``b`` after one of kind ``a``, ``first`` where texts start. All
    texts advance together, one line a step, so the steps are as many as the
    longest text has lines.
    """
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    most = int(count[0]) if len(count) else 0
    running = [int(np.searchsorted(-count, -step, "left")) for step in range(most)]
    own = np.exp(np.column_stack([np.zeros_like(good), good]) - np.maximum(good, 0)[:, None])
    link = np.exp(edges)
    forward, backward = own.copy(), np.ones_like(own)
    for step in range(most):
        at = begin[: running[step]] + step
        if step:
            forward[at] *= forward[at - 1] @ link
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    for step in range(most - 2, -1, -1):
        at = begin[: running[step + 1]] + step
        backward[at] = (backward[at + 1] * own[at + 1]) @ link.T
        backward[at] /= backward[at].sum(axis=1, keepdims=True)
    both = forward * backward
    later = np.ones(len(good), bool)
    later[first[:-1]] = False
    at = np.flatnonzero(later)
    pairs = forward[at - 1][:, :, None] * link * (own[at] * backward[at])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


@dataclass
class QualityModel:
    weights: np.ndarray
    edges: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def shares(self, features: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted share of good lines."""
        chance, _ = chain_marginals(features @ self.weights, self.edges, first)
        weight = lengths + 1.0
        share = np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
        return np.log((share + 1e-3) / (1 - share + 1e-3))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each whole text is good."""
        out = [self.shares(*line_features(data, offsets)) for data, offsets in in_slices(texts)]
        return 1 / (1 + np.exp(-self.slope * (np.concatenate(out) if out else np.zeros(0)) - self.shift))


def train(texts: list[str], good: list[int], steps: int = 300) -> QualityModel:
    """Fit the field, then the calibration, by gradient descent on the log loss.

    A text of more than ``CHAIN`` lines is learned from as several chains, since
    each step of the descent takes as long as the longest chain.
    """
    parts = [line_features(data, offsets) for data, offsets in in_slices(pa.array(texts, pa.large_string()))]
    features, lengths = (np.concatenate([part[n] for part in parts]) for n in (0, 1))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[2]) for part in parts]))])
    label = np.asarray(good, float)
    each = np.repeat(label, np.diff(first))
    # Every text counts the same, however many lines it has.
    weight = np.repeat(1 / np.diff(first), np.diff(first)) / len(label)
    chains = np.concatenate([np.arange(low, high, CHAIN) for low, high in zip(first[:-1], first[1:])] + [first[-1:]])
    wanted = np.zeros((2, 2))
    wanted[0, 0] = (np.diff(chains) - 1)[each[chains[:-1]] == 0].sum()
    wanted[1, 1] = (np.diff(chains) - 1)[each[chains[:-1]] == 1].sum()
    model = QualityModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    mean, power = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, steps + 1):
        chance, pairs = chain_marginals(features @ model.weights, model.edges, chains)
        slope = np.concatenate([
            features.T @ ((chance - each) * weight) + 1e-4 * model.weights,
            ((pairs - wanted) / max(len(each), 1) + 1e-2 * model.edges).ravel(),
        ])
        mean, power = 0.9 * mean + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.1 * mean / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights - move[:-4]
        model.edges = model.edges - move[-4:].reshape(2, 2)
    odds = model.shares(features, lengths, first)
    for _ in range(2000):
        error = 1 / (1 + np.exp(-model.slope * odds - model.shift)) - label
        model.slope -= 0.1 * float((error * odds).mean() + 1e-3 * (model.slope - 1))
        model.shift -= 0.1 * float(error.mean())
    return model


def train_on(
    docs: DataFrame, labels: DataFrame, per_label: int = 600, longest: int = 20_000, id_col: str = "doc_id"
) -> QualityModel | None:
    """Fit a model on ``docs`` that ``labels`` (id, ``quality`` of 0 or 1) covers.

    The driver gets about ``per_label`` texts of each label, longer than ``longest``
    characters only for want of others. They are chosen by id and length, so no
    other text is moved. Other values teach nothing; without any usable row there
    is no model.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select(id_col, "quality").distinct()
    sizes = docs.where(F.col("text").isNotNull()).groupBy(id_col).agg(F.sum(F.length("text")).alias("n_chars"))
    sample = labelled_sample(stored(usable.join(sizes, id_col), "quality-labels"), id_col, "quality", per_label, longest)
    chosen = stored(sample.select(id_col, "quality"), "quality-sample")
    rows = docs.where(F.col("text").isNotNull()).select(id_col, "text").join(chosen, id_col)
    rows = rows.select("text", "quality").toPandas().sort_values(["text", "quality"])
    return train(rows["text"].tolist(), rows["quality"].tolist()) if len(rows) else None


def quality_of(model: QualityModel | None, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; a null text counts as empty, 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
