"""A toxicity classifier that does not react to which group a text names.

The score is a logistic regression on word beginnings of 3 to 8 letters, which
also catch inflected and compound insults. It is trained on a bounded sample of
labelled documents. Each sampled text that names a group of people is read a
second time with the group exchanged for another, and the loss penalises the
difference between both scores. A group that is often insulted in the sample
thus does not become a sign of toxicity itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import CACHED_LENGTH, id_and_text, written

#: At most so many labelled documents are learned from.
TRAIN_ROWS = 20_000
FEATURES = 1_000
BEGINNINGS = range(3, 9)
SWAP_PENALTY = 4.0
SPARSITY = 2e-4
CACHE_SIZE = 400_000

#: Terms that name groups of people; those of one row can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "natives"), ("disabled", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "flüchtlinge", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "réfugiés"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("inmigrantes", "refugiados"),
)
_WORD = re.compile(r"\w+")


def swaps(groups: Iterable[tuple[str, ...]] = IDENTITY_TERMS) -> dict[str, str]:
    """Each term with the one that takes its place: the next of its row."""
    return {term: row[(i + 1) % len(row)] for row in groups for i, term in enumerate(row)}


def beginnings(words: Iterable[str]) -> set[str]:
    return {word[:n] for word in words for n in BEGINNINGS if n <= len(word)}


@dataclass
class Model:
    bias: float
    weights: dict[str, float]


class _Found(dict):
    """The weighted beginnings in each stretch of text between white space."""

    def __init__(self, model: Model):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, token: str) -> tuple[str, ...]:
        found = tuple(b for b in beginnings(_WORD.findall(token)) if b in self.weights)
        if len(self) >= CACHE_SIZE:
            self.clear()
        if len(token) <= CACHED_LENGTH:
            self[token] = found
        return found


def fit(features: list[np.ndarray], swapped: list[np.ndarray], labels: np.ndarray, size: int,
        penalty: float = SWAP_PENALTY, steps: int = 250) -> tuple[float, np.ndarray]:
    """Bias and weights of ``size`` features, by accelerated proximal descent.

    ``features`` and ``swapped`` list the features of each text as it is and
    with its groups exchanged.
    """
    n = len(labels)
    if n == 0 or size == 0 or labels.min() == labels.max():
        return float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 1.0))), np.zeros(size)
    column = np.concatenate(features).astype(np.int64)
    row = np.repeat(np.arange(n), [len(f) for f in features])
    pair = [i for i in range(n) if not np.array_equal(features[i], swapped[i])]
    d_column = np.concatenate([np.concatenate([features[i], swapped[i]]) for i in pair] or [[]]).astype(np.int64)
    d_row = np.repeat(np.arange(len(pair)), [len(features[i]) + len(swapped[i]) for i in pair])
    d_sign = np.concatenate([np.repeat([1.0, -1.0], [len(features[i]), len(swapped[i])]) for i in pair] or [[]])

    def slope(w: np.ndarray, b: float) -> tuple[np.ndarray, float]:
        z = np.bincount(row, w[column], n) + b
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        down = np.bincount(column, error[row], size) / n
        if pair:
            gap = np.bincount(d_row, d_sign * w[d_column], len(pair))
            down += 2 * penalty / len(pair) * np.bincount(d_column, d_sign * gap[d_row], size)
        return down, error.mean()

    # The steepest curvature there can be, found by power iteration.
    v = np.full(size, size ** -0.5)
    for _ in range(30):
        u = np.bincount(column, (np.bincount(row, v[column], n) / 4)[row], size) / n
        if pair:
            u += 2 * penalty / len(pair) * np.bincount(
                d_column, d_sign * np.bincount(d_row, d_sign * v[d_column], len(pair))[d_row], size)
        steep = float(np.linalg.norm(u)) or 1.0
        v = u / steep
    rate = 1 / (1.2 * steep + 0.5)
    w = ahead = np.zeros(size)
    b = b_ahead = float(np.log(labels.mean() / (1 - labels.mean())))
    for t in range(1, steps + 1):
        g, g_b = slope(ahead, b_ahead)
        moved = ahead - rate * g
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * SPARSITY, 0)
        b_moved = b_ahead - rate * g_b
        push = (t - 1) / (t + 2)
        ahead, b_ahead = moved + push * (moved - w), b_moved + push * (b_moved - b)
        w, b = moved, b_moved
    return b, w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows: int = TRAIN_ROWS, penalty: float = SWAP_PENALTY,
          groups: Iterable[tuple[str, ...]] = IDENTITY_TERMS) -> Model:
    """Learn from up to ``rows`` documents that ``labels`` marks 0 or 1.

    The sample is the same in every run. Rows with a null label are left out;
    without examples of both kinds the model gives every text the same score.
    """
    marked = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label"))
              .where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).dropDuplicates(["doc_id"]))
    sample = written(id_and_text(docs, id_col, text_col).join(F.broadcast(marked), "doc_id").select("label", "text"))
    swap = swaps(groups)

    def words(text: str) -> set[str]:
        return set(_WORD.findall(text.lower()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[int(label)].update(beginnings(words(text)))
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([c[x] for x in names], pa.int64()) for c in seen)],
            names=["name", "clean", "toxic"])

    n = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = [(F.col(c) + 0.5) / (n.get(k, 0) + 1.0) for k, c in ((0.0, "clean"), (1.0, "toxic"))]
    ranked = (sample.mapInArrow(count, "name string, clean long, toxic long").groupBy("name")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic >= 5")
              .orderBy(F.desc(F.abs(share[1] - share[0]) * F.abs(F.log(share[1] / share[0]))), "name").limit(FEATURES))
    names = [r.name for r in ranked.select("name").collect()]
    number = {name: i for i, name in enumerate(names)}

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words(text.as_py()) for text in batch.column(1)]
            kinds = [[sorted(number[b] for b in beginnings(t) if b in number) for t in version]
                     for version in (texts, [{swap.get(w, w) for w in t} for t in texts])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(k, pa.list_(pa.int32())) for k in kinds)],
                                             names=["label", "own", "swapped"])

    table = sample.mapInArrow(list_features, "label double, own array<int>, swapped array<int>").toArrow()
    own, swapped = ([np.array(x, np.int32) for x in table.column(c).to_pylist()] for c in ("own", "swapped"))
    bias, weights = fit(own, swapped, table.column("label").to_numpy(), len(names), penalty)
    return Model(bias, {name: float(w) for name, w in zip(names, weights, strict=True) if w})


def scorer(model: Model, spark_context) -> Column:
    """A function of a text column that gives its score, 0 to 1; null counts as empty."""
    shared = spark_context.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found, model = _Found(shared.value), shared.value
        for batch in batches:
            sums = [sum(map(model.weights.__getitem__,
                            set(chain.from_iterable(map(found.__getitem__, set((text.as_py() or "").lower().split()))))))
                    for text in batch]
            yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -500, 500))))

    return F.arrow_udf(score, "double")


def with_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a ``score_col`` that replaces any column of that name.

    Scores depend on the text alone. Whole texts are read, however long.
    """
    score = scorer(model, docs.sparkSession.sparkContext)
    return docs.withColumn(score_col, score(docs[text_col]))
