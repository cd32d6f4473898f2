"""A quality classifier: naive Bayes support vectors on n-gram indicators.

Every n-gram that a text has counts once, scaled by the logarithm of how much
more often good texts have it than bad ones.  On these features a linear
model is fitted with hinge loss by dual coordinate descent.

N-grams are runs of four bytes, and runs of up to three word shapes: case,
symbols at the end, and whether the word repeats the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import Words, scramble, text_batches

#: N-grams are hashed to so many features.
FEATURES = 1 << 18
#: Labelled documents that the model learns from, at most.
FITTED_ROWS = 8_000
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


class Model(NamedTuple):
    weights: np.ndarray  #: of each feature, its scale included
    slope: float  #: of the chance of label 1 over the margin
    offset: float


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, and their number."""
    words = Words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    grams = np.ndarray((len(owner),), "<u4", words.joined, offset=1, strides=(1,)).astype(np.uint64)
    whole = np.arange(1, len(owner) + 1) + 4 <= np.repeat(words.bounds[1:] - 1, np.diff(words.bounds))
    keys = [owner[whole] * FEATURES + (scramble(grams[whole], 1) >> np.uint64(46)).astype(np.int64)]

    starts, stops, hashes = words.starts, words.ends, words.hashes()
    upper, lower = np.r_[0, np.cumsum(_UPPER[words.bytes])], np.r_[0, np.cumsum(_LOWER[words.bytes])]
    n_upper, n_lower, size = upper[stops] - upper[starts], lower[stops] - lower[starts], stops - starts
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    repeats = np.r_[False, (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])][: len(hashes)]
    other = np.minimum(size - n_upper - n_lower, 3)
    shape = (np.minimum(n_upper, 2) + 3 * (n_lower > 0) + 6 * other + 24 * repeats + 1).astype(np.uint64)
    for n in (1, 2, 3):
        total = max(len(shape) - n + 1, 0)
        run = np.full(total, n, dtype=np.uint64)
        for k in range(n):
            run = scramble(run + shape[k : k + total], 2)
        same = text_of[:total] == text_of[n - 1 :]
        keys.append(text_of[:total][same] * FEATURES + (run[same] >> np.uint64(46)).astype(np.int64))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    return keys % FEATURES, np.bincount(keys // FEATURES, minlength=len(texts))


def dual_coordinate_descent(
    found: np.ndarray, sizes: np.ndarray, signs: np.ndarray, scales: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 1
) -> np.ndarray:
    """Weights that minimise the hinge loss plus half their squared length."""
    weights, alpha = np.zeros(len(scales)), np.zeros(len(sizes))
    ends = np.cumsum(sizes)
    rows = [found[e - n : e] for e, n in zip(ends, sizes)]
    squares = [float(scales[at] @ scales[at]) / max(len(at), 1) for at in rows]
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)).tolist():
            if squares[i] == 0:
                continue
            at = rows[i]
            x = scales[at] / np.sqrt(len(at))
            gradient = signs[i] * (weights[at] @ x) - 1
            new = min(max(alpha[i] - gradient / squares[i], 0.0), cost)
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * x
                alpha[i] = new
    return weights


def margins(found: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each text's distance from the boundary; 0 for a text without features."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.bincount(owner, weights=weights[found], minlength=len(sizes)) / np.sqrt(np.maximum(sizes, 1))


def _chances(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to labels, by Newton's method with a little shrinkage."""
    at = np.array([1.0, 0.0])
    inputs = np.c_[margin, np.ones(len(margin))]
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (chance - label) + 1e-2 * at
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        at = at - np.linalg.solve(bend, slope)
    return float(at[0]), float(at[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> Model:
    """The model of a table of texts and labels 0 or 1; rows with a null label are left out.

    The table must be bounded, as the distinct features of its texts pass
    through the driver (a few KB for most, ``FEATURES`` numbers at most).  With
    labels of one kind or none at all, every text gets the share of label 1
    (0.5 if none).
    """
    rows = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            found, sizes = features(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1), lists], ["label", "features"])

    sample = rows.mapInArrow(describe, "label int, features array<int>").orderBy(F.xxhash64("features"), "label").toArrow().combine_chunks()
    labels = sample["label"].to_numpy()
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return Model(np.zeros(FEATURES), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    lists = sample["features"].combine_chunks()
    found, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(sizes)), sizes)
    classes = np.array([1 + np.bincount(found[labels[owner] == k], minlength=FEATURES) for k in (0, 1)])
    classes = classes / classes.sum(axis=1, keepdims=True)
    scales = np.log(classes[1] / classes[0])
    fitted = np.arange(len(sizes)) % 5 > 0  # the others set the curve from margins to chances
    weights = dual_coordinate_descent(found[fitted[owner]], sizes[fitted], np.where(labels[fitted] == 1, 1.0, -1.0), scales) * scales
    aside = ~fitted if len(set(labels[~fitted].tolist())) == 2 else np.ones(len(sizes), dtype=bool)
    return Model(weights, *_chances(margins(found, sizes, weights)[aside], labels[aside]))


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for each document: the chance of label 1.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, slope, offset = shared.value
        for batch, texts in text_batches(batches, "text"):
            chance = 1 / (1 + np.exp(-np.clip(slope * margins(*features(texts), weights) + offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["doc", "score"])

    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(judge, f"doc {rows.schema['doc'].dataType.simpleString()}, score double").withColumnRenamed("doc", doc_id)


def score_with_labels(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", threshold: float = 0.7,
    fitted_rows: int = FITTED_ROWS,
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document.

    The model learns from ``fitted_rows`` labels, chosen by a hash of their id.
    The quarter of all ids that is held out takes no part in this: those whose
    CRC-32, as text, leaves 2 when divided by 4.
    Ids, languages and sources are never part of a score.  A null id counts
    as not held out and has no label; repeated rows are scored alike.  Other
    columns of both tables are ignored, whatever their names.
    """
    def held(name: str) -> Column:
        return F.coalesce(F.crc32(F.col(name).cast("string")) % 4 == 2, F.lit(False))

    known = labels.select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label")).where("labelled is not null and label in (0, 1)")
    chosen = known.where(~held("labelled")).distinct().orderBy(F.xxhash64("labelled"), "labelled", "label").limit(fitted_rows)
    # The chosen labels are few, so documents are matched with them where they lie.
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("doc") == F.col("labelled"))
    model = fit(rows)
    held_out = held(doc_id)
    return score(docs, model, doc_id, text).select(
        doc_id, held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
