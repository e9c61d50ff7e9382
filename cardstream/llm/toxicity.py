"""Toxic texts by logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are the words of a text, their stems, neighbouring pairs and pairs with one
word between them, each hashed and counted once per text. FTRL-proximal gives every
feature its own learning rate and its L1 term leaves most weights at exactly zero, so
the model is a few thousand numbers that can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstream.llm.text import Words, join_hashes, slices

#: Labelled texts that training reads at most; the model's size and the training's memory follow from it.
TRAINING_ROWS = 20_000
#: Rows of each part of the training set; the parts' models are trained side by side, then averaged.
ROWS_PER_PART = 5_000
#: Bytes of text whose features training makes at once.
TRAINING_SLICE = 1 << 20
#: First letters of a word that stand for its stem.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class Training:
    """FTRL-proximal's parameters: learning rate, its smoothing, L1 and L2 strength, passes over the rows."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    passes: int = 4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(index of the text, 32-bit feature) for every occurrence of a feature."""
    words = Words(texts, lower=True)
    bare = pc.utf8_trim(pc.utf8_lower(words.distinct), "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    hashes = []
    for part in (bare, *[pc.utf8_slice_codeunits(bare, 0, n) for n in STEMS]):
        coded = part.dictionary_encode()
        of = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
        hashes.append(of[coded.indices.to_numpy()][words.codes] if len(of) else np.zeros(0, np.uint64))
    text = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    word, found = hashes[0], [(text, h + np.uint64(i)) for i, h in enumerate(hashes)]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append((text[gap:][same], join_hashes(word[:-gap], word[gap:] + np.uint64(gap))[same]))
    return np.concatenate([t for t, _ in found]), (np.concatenate([h for _, h in found]) >> np.uint64(32)).astype(np.uint32)


def _once(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order of the text."""
    pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | feature)
    pairs.sort()
    return (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _weights(z: np.ndarray, squares: np.ndarray, how: Training) -> np.ndarray:
    """Weights that follow from the summed gradients ``z`` and their summed squares."""
    rate = (how.beta + np.sqrt(squares)) / how.alpha + how.l2
    return np.where(np.abs(z) <= how.l1, 0.0, (np.sign(z) * how.l1 - z) / rate)


def _fit(rows: pa.Table, how: Training) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights and the bias."""
    # millions of features: their texts are kept as counts, and every array goes as soon as it can
    labels, counts, found = [], [], []
    for batch in slices(rows.to_batches(), limit=TRAINING_SLICE):
        text, feature = _once(*features(batch.column("text")))
        labels.append(batch.column("label").to_numpy())
        counts.append(np.bincount(text, minlength=batch.num_rows))
        found.append(feature)
    label, starts = np.concatenate(labels), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    n, names = len(label), np.concatenate(found)
    names.sort()
    names = names[np.concatenate(([True], names[1:] != names[:-1]))] if len(names) else names
    for i, feature in enumerate(found):
        found[i] = np.searchsorted(names, feature).astype(np.int32)
    at = np.concatenate(found)
    del found
    z, g2, bias, bias_g2 = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    order = np.random.default_rng(0)
    for _ in range(how.passes):
        for i in order.permutation(n):
            own = at[starts[i] : starts[i + 1]]
            zi, ni = z[own], g2[own]
            w = _weights(zi, ni, how)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label[i]
            root = np.sqrt(ni + error * error)
            z[own] = zi + error - (root - np.sqrt(ni)) / how.alpha * w
            g2[own] = ni + error * error
            bias_g2 += error * error
            bias -= how.alpha * error / (how.beta + np.sqrt(bias_g2))
    kept = np.abs(z) > how.l1  # all others weigh nothing
    return names[kept], _weights(z[kept], g2[kept], how), bias


@dataclass(frozen=True)
class Model:
    """Sorted 32-bit features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id", rows: int = TRAINING_ROWS, how: Training | None = None) -> Model:
    """A model of ``labelled``'s 0/1 labels; rows with a null label are left out.

    Reads at most ``rows`` of them, chosen by a hash of the id. Without labelled
    rows every text scores 0, with labels of one kind only the bias speaks.
    """
    how = how or Training()
    known = labelled.filter(F.col(label_column).isNotNull())
    part = known.select(F.xxhash64(id_column).alias("order"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    total = known.count()
    if not total:
        return Model(np.zeros(0, np.uint32), np.zeros(0), -35.0)
    if total > rows:
        # the hash spreads evenly, so this share of its range holds about `rows` rows
        part = part.filter(F.col("order") < F.lit(int(-(2**63) + 2**64 * rows / total)))

    def fit(rows: pa.Table) -> pa.Table:
        names, weights, bias = _fit(rows, how)
        return pa.table({"feature": pa.array([*names.tolist(), -1], pa.int64()), "weight": [*weights.tolist(), bias]})

    count = -(-min(total, rows) // ROWS_PER_PART)
    parts = part.withColumn("part", F.pmod("order", F.lit(count))).groupBy("part").applyInArrow(fit, "feature long, weight double")
    mean = parts.groupBy("feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).toArrow().sort_by("feature")
    # every part has the bias, as feature -1
    names, weights = mean["feature"].to_numpy(), mean["weight"].to_numpy() / mean["n"][0].as_py()
    return Model(names[1:].astype(np.uint32), weights[1:], float(weights[0]))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability of the label 1 for each text."""
    text, feature = features(texts)
    maybe = np.zeros(1 << 20, bool)
    maybe[model.features & np.uint32(0xFFFFF)] = True
    hit = maybe[feature & np.uint32(0xFFFFF)]
    text, feature = _once(text[hit], feature[hit])
    sums = np.full(len(texts), model.bias)
    if len(model.features):
        at = np.minimum(np.searchsorted(model.features, feature), len(model.features) - 1)
        sums += np.bincount(text, np.where(model.features[at] == feature, model.weights[at], 0.0), len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def score(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with each whole text's probability of being toxic, which replaces a column of that name. Null and empty texts get the bias's."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            scores = pa.array(score_texts(batch.column(text_column), sent.value))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], scores], [*kept, score_column])

    kept = [c for c in docs.columns if c.lower() != score_column.lower()]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add(score_column, "double")
    return docs.mapInArrow(each, schema)
