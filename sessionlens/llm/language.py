"""Which language a text is in: averaged hashed subword embeddings and a linear softmax.

A text's byte n-grams (letters only, lower case) are hashed to rows of an
embedding table; their mean goes through one linear layer. The model is small, is
trained by stochastic gradient descent on a bounded sample of labelled texts, and
reads every text whole. Its scores are calibrated on texts it wasn't trained on,
which also set the score below which a prediction is best rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.samples import labelled_sample
from sessionlens.llm.textbytes import in_slices

GRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 14
UNKNOWN = "und"

#: What each byte counts as: letters in lower case, bytes of longer characters as they are, others a blank.
_FOLD = np.full(256, 32, np.uint32)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)


def gram_buckets(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """For each byte the bucket of the ``size`` bytes from it on; ``BUCKETS`` where a text ends sooner."""
    folded = _FOLD[data]
    hashed = np.full(len(data), np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF))
    for step in range(size):
        held = max(len(data) - step, 0)
        hashed[:held] = (hashed[:held] ^ folded[step:]) * np.uint32(0x01000193)
    buckets = ((hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int32)
    for back in range(1, size):
        cut = offsets[1:] - back
        buckets[cut[cut >= offsets[:-1]]] = BUCKETS
    return buckets


def text_buckets(data: np.ndarray, size: int, most: int = 1 << 21) -> Iterator[np.ndarray]:
    """:func:`gram_buckets` of one text, ``most`` at a time, so that a long text needs little memory."""
    for start in range(0, len(data), most):
        part = data[start : start + most + size - 1]
        yield gram_buckets(part, np.array([0, len(part)]), size)[:most]


@dataclass
class LanguageModel:
    """``embed`` (bucket, dim; a last row of zeros), ``weights`` (dim + 1, language), calibrated."""

    languages: list[str]
    embed: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each whole text."""
        out = [self._softmax(self._means(data, offsets)) for data, offsets in in_slices(texts)]
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)))

    def _means(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        filled = np.flatnonzero(np.diff(offsets))
        means = np.zeros((len(offsets) - 1, self.embed.shape[1] + 1))
        means[:, -1] = 1
        if not len(filled):
            return means
        total, count = 0, 0
        for size in GRAMS:
            if len(offsets) == 2:
                sums = sum(self.embed[buckets].sum(axis=0, dtype=np.float64) for buckets in text_buckets(data, size))
            else:
                sums = np.add.reduceat(self.embed[gram_buckets(data, offsets, size)], offsets[filled], axis=0, dtype=np.float64)
            total = total + sums
            count = count + np.maximum(np.diff(offsets)[filled] - size + 1, 0)
        means[filled, :-1] = total / count[:, None]
        return means

    def _softmax(self, means: np.ndarray) -> np.ndarray:
        scores = means @ self.weights / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams, and how many are in each, in as few bytes as that takes."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(BUCKETS + 1, np.int64)
    for size in GRAMS:
        for buckets in text_buckets(data, size):
            counts += np.bincount(buckets, minlength=BUCKETS + 1)
    held = np.flatnonzero(counts[:BUCKETS])
    return held.astype(np.uint16), counts[held].astype(np.min_scalar_type(int(counts[held].max(initial=0))))


def _features(grams: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Share of each bucket among a text's n-grams, one row per text."""
    rows = np.zeros((len(grams), BUCKETS + 1), np.float32)
    for row, (held, counts) in zip(rows, grams):
        row[held] = counts / max(counts.sum(dtype=np.int64), 1)
    return rows


def train(
    texts: list[str], languages: list[str], dim: int = 8, epochs: int = 12, batch: int = 16, seed: int = 7
) -> LanguageModel:
    """Fit the model; a fifth of the texts only calibrates it.

    Each text is learned from whole and by one of its lines, so that short texts
    are known as well as long ones. Of each text, only the counts of its n-grams are
    kept, a few kilobytes; those of one batch at a time are spread out.
    """
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    lines = [[line for line in text.split("\n") if line.strip()] or [""] for text in texts]
    short = [own[rng.integers(len(own))] for own in lines]
    held = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    grams = [_grams(text) for text in texts + short]
    wanted = np.array([names.index(x) for x in languages] * 2, int)
    held = np.concatenate([held, held])
    embed = rng.normal(0, 0.1, (BUCKETS + 1, dim)).astype(np.float32)
    weights = np.zeros((dim + 1, len(names)))
    learn = np.flatnonzero(~held)
    # An embedding's gradient is scaled by its bucket's share of a text, so its rate is far higher.
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for pick in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
            rows = _features([grams[n] for n in pick])
            means = np.column_stack([rows @ embed, np.ones(len(pick))])
            scores = means @ weights
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(pick)), wanted[pick]] -= 1
            error /= max(len(pick), 1)
            back = (error @ weights[:-1].T).astype(np.float32)
            weights -= rate * means.T @ error * 2
            embed -= np.float32(rate * 200) * (rows.T @ back)
    embed[BUCKETS] = 0
    model = LanguageModel(names, embed, weights)
    if held.any():
        means = [_features([grams[n]]) @ embed for n in np.flatnonzero(held)]
        _calibrate(model, np.column_stack([np.concatenate(means), np.ones(len(means))]), wanted[held])
    return model


def _calibrate(model: LanguageModel, means: np.ndarray, wanted: np.ndarray) -> None:
    """Choose the temperature with the least log loss, and a score that 99 % of right answers exceed."""

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model._softmax(means)[np.arange(len(wanted)), wanted] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 4, 25), key=loss)
    found = model._softmax(means)
    right = found.max(axis=1)[found.argmax(axis=1) == wanted]
    model.reject_below = float(np.quantile(right, 0.01)) if len(right) else 0.0


def train_on(
    docs: DataFrame, per_language: int = 400, longest: int = 20_000, id_col: str = "doc_id", label: str = "lang"
) -> LanguageModel | None:
    """Fit a model on a sample of ``docs``: about ``per_language`` texts, longer than ``longest`` only for want of others.

    :func:`labelled_sample` bounds what reaches the driver. Rows without text or
    language teach nothing; without any other rows there is no model.
    """
    usable = docs.where(F.col(label).isNotNull() & (F.length("text") > 0))
    usable = usable.select(id_col, "text", label, F.length("text").alias("n_chars"))
    sample = labelled_sample(usable, id_col, label, per_language, longest)
    rows = sample.select("text", label).toPandas()
    rows = rows.sort_values(["text", label])
    return train(rows["text"].tolist(), rows[label].tolist()) if len(rows) else None


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """``struct<lang, score, rejected>`` of a text column.

    ``lang`` is ``und`` with score 0 where the text is null or has no letter, or
    nothing could be learned; ``rejected`` marks scores too low to rely on.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return nothing

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        chances = model.probabilities(texts)
        best = chances.argmax(axis=1) if len(chances) else np.zeros(0, int)
        score = chances[np.arange(len(best)), best]
        names = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [names, pa.array(score), pa.array(score < model.reject_below)], ["lang", "score", "rejected"]
        )

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)
