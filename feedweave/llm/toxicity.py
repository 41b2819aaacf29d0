"""Severity of toxic language by cumulative-link ordinal regression.

The chance that a text is of grade ``k`` or above is ``sigmoid(w . x - cut[k])``: one weight
vector shared by all ordered cut points.  ``x`` is sparse: hashed words and hashed
``GRAM``-byte sequences within words, each as the root of its share of the text's words.
The result is the expected grade, from 0 to the highest grade in training.

Only features that occur significantly more often in toxic training texts take part, so the
fitted model is small and unrelated words cannot add up to a verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import stored
from feedweave.llm.words import by_slices, mix, slices, text_words, utf8

BITS = 18
GRAM = 5
#: Most labelled texts that a fit uses, drawn by a hash of their id.
TRAINING_ROWS = 20_000
#: Log-likelihood ratio from which a feature's link with toxic texts counts as real.
LEAST_RATIO = 15.0


def text_features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of every nonzero feature, or of the ``kept`` ones."""
    rows, features, values = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for first, some in slices(texts):
        row, feature, value = _slice_features(some, kept)
        rows.append(row + first)
        features.append(feature)
        values.append(value)
    return np.concatenate(rows), np.concatenate(features), np.concatenate(values)


def _slice_features(texts: pa.Array, kept: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, word_at = text_words(texts)
    data, byte_at = utf8(texts)
    shift = np.uint64(64 - BITS)
    n = max(len(data) - GRAM + 1, 0)
    grams, inside = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(GRAM):
        part = data[k : k + n]
        grams = grams * np.uint64(257) + part
        inside &= part > 32
    for end in byte_at[1:-1]:
        inside[max(end - GRAM + 1, 0) : end] = False
    features = np.concatenate([words >> shift, (mix(grams) >> shift) | np.uint64(1 << BITS)]).astype(np.int64)
    used = np.concatenate([np.ones(len(words), bool), inside])
    if kept is not None:
        used &= kept[features]
    at = np.flatnonzero(used)
    in_words = at < len(words)
    row = np.where(
        in_words,
        np.searchsorted(word_at, at, "right"),
        np.searchsorted(byte_at, at - len(words), "right"),
    ) - 1
    keys, counts = np.unique((row << (BITS + 1)) | features[at], return_counts=True)
    row = keys >> (BITS + 1)
    return row, keys & ((2 << BITS) - 1), 10 * np.sqrt(counts / np.maximum(np.diff(word_at), 1)[row])


def _mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(2 << BITS, bool)
    mask[features] = True
    return mask


def _features(text: Column | str, only: np.ndarray | None = None) -> Column:
    """Features of a text and their values; those in ``only``, if given."""

    @by_slices("struct<feature: array<int>, value: array<float>>")
    def features(texts: pa.Array) -> pa.Array:
        row, feature, value = text_features(texts, None if only is None else _mask(only))
        at = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(at, pa.array(feature, pa.int32())),
                pa.ListArray.from_arrays(at, pa.array(value, pa.float32())),
            ],
            ["feature", "value"],
        )

    return features(text)


@dataclass(frozen=True)
class SeverityModel:
    """Features that take part, their weights, and the ordered cut points."""

    features: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray

    def chances(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """For each text and cut point, the chance that the text's grade lies above it."""
        known = np.searchsorted(self.features, feature)
        score = np.bincount(row, self.weights[known] * value, rows) if len(row) else np.zeros(rows)
        return 1 / (1 + np.exp(self.cuts[None, :] - score[:, None]))

    def severity(self, text: Column) -> Column:
        """Struct of ``severity`` (expected grade) and ``toxic`` (grade 0 is the less likely)."""

        @by_slices("struct<severity: double, toxic: boolean>")
        def score(texts: pa.Array) -> pa.Array:
            above = self.chances(*text_features(texts, _mask(self.features)), len(texts))
            return pa.StructArray.from_arrays(
                [pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)], ["severity", "toxic"]
            )

        return score(text)


def fit_cumulative_link(
    row: np.ndarray, feature: np.ndarray, value: np.ndarray, grades: np.ndarray, steps: int = 1000, decay: float = 1e-4
) -> SeverityModel:
    """Fit weights and cut points by gradient steps scaled per coordinate (AdaGrad)."""
    names, feature = np.unique(feature, return_inverse=True)
    levels = np.arange(1, max(int(grades.max(initial=0)), 1) + 1)
    share = np.clip([(grades >= k).mean() if len(grades) else 0 for k in levels], 1e-3, 1 - 1e-3)
    weights, cuts = np.zeros(len(names)), -np.log(share / (1 - share))
    moved_w, moved_c = np.full(len(names), 1e-8), np.full(len(levels), 1e-8)
    n = max(len(grades), 1)
    reached = grades[:, None] >= levels[None, :]
    for _ in range(steps if len(names) else 0):
        score = np.bincount(row, weights[feature] * value, len(grades))
        error = (1 / (1 + np.exp(cuts[None, :] - score[:, None])) - reached) / n
        slope = np.bincount(feature, error.sum(axis=1)[row] * value, len(names)) + decay * weights
        moved_w += slope**2
        weights -= 0.5 * slope / np.sqrt(moved_w)
        slope = -error.sum(axis=0)
        moved_c += slope**2
        cuts = np.sort(cuts - 0.5 * slope / np.sqrt(moved_c))
    return SeverityModel(names, weights, cuts)


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SeverityModel:
    """Fit on up to ``rows`` labelled documents.

    Labels tell only toxic from not.  Toxic texts in which the telling features take more
    than the median share are grade 2, the others grade 1; texts labelled 0 are grade 0.
    Unlabelled rows and null labels take no part.  Without toxic examples the model has no
    features and rates every text alike, near 0.
    """
    drawn = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", (F.col("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(rows)
    )
    # Texts are stored, not their features, which take many times the memory when read back in batches.
    examples = stored(
        docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text"), "severity-training"
    )
    sizes = {r.toxic: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not other:
        empty = np.empty(0, np.int64)
        return SeverityModel(empty, np.empty(0), np.array([7.0 if not toxic else 0.0, 7.0]))
    hits, misses = F.col("hits"), F.col("seen") - F.col("hits")
    share = toxic / (toxic + other)

    def surprise(found: Column, expected: Column) -> Column:
        return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)

    telling = (
        examples.select("toxic", F.explode(_features("text")["feature"]).alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("seen"), F.count_if("toxic").alias("hits"))
        .where(hits / toxic > misses / other)
        .where(
            2 * (surprise(hits, F.col("seen") * share) + surprise(misses, F.col("seen") * (1 - share))) > LEAST_RATIO
        )
    )
    kept = np.array(sorted(r.feature for r in telling.select("feature").collect()), np.int64)

    found = examples.select("toxic", _features("text", kept).alias("x")).select("toxic", "x.*").toArrow()
    found = found.combine_chunks()
    features, values = found["feature"].combine_chunks(), found["value"].combine_chunks()
    row = np.repeat(np.arange(len(found)), features.value_lengths().to_numpy())
    feature, value = features.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(float)
    is_toxic = found["toxic"].to_numpy()
    weight = np.bincount(row, value**2, len(found)) if len(row) else np.zeros(len(found))
    severe = weight > np.median(weight[is_toxic])
    return fit_cumulative_link(row, feature, value, is_toxic.astype(int) + (is_toxic & severe))


def toxic_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``doc_id``, expected ``severity`` (0 to 2) and ``toxic`` verdict.

    Null and empty texts have no features and get the severity of an average clean text.
    """
    model = fit_severity(docs, labels)
    return docs.select("doc_id", model.severity(F.col("text")).alias("r")).select("doc_id", "r.*")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model fitted on ``labels`` does not rate toxic."""
    model = fit_severity(docs, labels)
    return docs.where(~model.severity(F.col("text"))["toxic"])
