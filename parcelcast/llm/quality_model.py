"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse random vector and describes a word
by the sum of its neighbours' random vectors over the whole corpus.  Words are taken
twice: as they are, and as shapes ("THE!!" becomes "A!!"), so that typography counts
as well as vocabulary.  A document is the mean of its words' vectors, together with how
alike neighbouring words are.  A two-layer network learns from labelled documents, and
a temperature fitted on documents it hasn't seen turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import WHITE_SPACE, Block, mix, text_blocks, text_function

#: Words share this many vectors by hash, each of this length.
VECTORS, LENGTH = 8192, 64
#: Neighbours on either side that describe a word.
REACH = 2
#: Most labelled documents the network is fitted on, chosen by hash of their id.
TRAINING_ROWS = 20_000
HIDDEN = 32
THRESHOLD = 0.3
_SLICES = 16

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[48:58], _SHAPE[128:] = ord("A"), ord("a"), ord("0"), ord("a")
_RUNS = np.isin(np.arange(256), [ord("A"), ord("a"), ord("0")])


def _word_rows(texts: pa.Array) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(texts, text index of each word, vector number of each word, and of its shape)."""
    block = Block(texts)
    start, end, owner = block.spans(WHITE_SPACE)
    words = block.hashes(start, end) % np.uint64(VECTORS)
    # Shapes: replace letters and digits by their kind and drop repeats of a kind.
    shapes = block
    kind = _SHAPE[block.bytes]
    keep = np.ones(len(kind), dtype=bool)
    keep[1:] = ~(_RUNS[kind[1:]] & (kind[1:] == kind[:-1]))
    keep[start] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    shapes.bytes, shapes._sums = kind[keep], None
    return block.n, owner, words.astype(np.int64), (mix(shapes.hashes(place[start], place[end])) % np.uint64(VECTORS)).astype(np.int64)


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each word's random vector has its 1 and its -1."""
    seeds = mix(np.arange(VECTORS, dtype=np.uint64) + np.uint64(1))
    plus = seeds % np.uint64(LENGTH)
    return plus.astype(np.int64), ((plus + np.uint64(1) + (seeds >> np.uint64(32)) % np.uint64(LENGTH - 1)) % np.uint64(LENGTH)).astype(np.int64)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plus, minus = _random_vectors()
    total = np.zeros(VECTORS * LENGTH, dtype=np.int64)
    for rows in text_blocks(batches, "text"):
        _, owner, words, shapes = _word_rows(rows.column("text"))
        for row in (words, shapes):
            for gap in range(1, REACH + 1):
                near = owner[gap:] == owner[:-gap]
                a, b = row[:-gap][near], row[gap:][near]
                for word, other in ((a, b), (b, a)):
                    total += np.bincount(word * LENGTH + plus[other], minlength=len(total))
                    total -= np.bincount(word * LENGTH + minus[other], minlength=len(total))
    parts = total.reshape(_SLICES, -1)
    group = TaskContext.get().partitionId() % 64
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_SLICES), pa.int32()), pa.array([group] * _SLICES, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["slice", "part", "sums"])


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), dtype=np.int64) for x in table.column("sums"))
    return pa.table({"slice": table.column("slice").slice(0, 1), "part": table.column("part").slice(0, 1), "sums": [total.tobytes()]})


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors of unit length from every text of `docs`; rows that no word
    has are zero.  The result has a fixed size whatever the corpus."""
    schema = "slice int, part int, sums binary"
    sums = docs.select(F.col(text_col).alias("text")).mapInArrow(_context_sums, schema)
    # In two steps, so that no group has a row from every task.
    parts = sums.groupBy("slice", "part").applyInArrow(_add_up, schema).groupBy("slice").applyInArrow(_add_up, schema)
    total = np.zeros((_SLICES, VECTORS * LENGTH // _SLICES))
    for row in parts.collect():
        total[row["slice"]] = np.frombuffer(row["sums"], dtype=np.int64)
    total = total.reshape(VECTORS, LENGTH)
    size = np.linalg.norm(total, axis=1, keepdims=True)
    return (total / np.where(size == 0, 1, size)).astype(np.float32)


def _pool(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """One row of features per text; wordless texts get zeros."""
    n, owner, words, shapes = _word_rows(texts)
    out = np.zeros((n, 2 * LENGTH + 2), dtype=np.float32)
    if not len(owner):
        return out
    count = np.bincount(owner, minlength=n)
    some = np.flatnonzero(count)
    first = (np.cumsum(count) - count)[some]
    size = count[some, None]
    near = owner[1:] == owner[:-1]
    for i, row in enumerate((words, shapes)):
        v = vectors[row]
        out[some, i * LENGTH : (i + 1) * LENGTH] = np.add.reduceat(v, first, axis=0) / size
        alike = np.bincount(owner[1:][near], weights=np.einsum("ij,ij->i", v[1:], v[:-1])[near], minlength=n)
        out[:, 2 * LENGTH + i] = alike / np.maximum(count - 1, 1)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((features - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, texts: pa.Array) -> pa.Array:
        z = self.logits(_pool(self.vectors, texts)).astype(np.float64) / self.temperature
        return pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _fit_network(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int = 40, step: float = 3e-3) -> None:
    """Minimise the log loss by Adam over shuffled batches of 256 rows."""
    rng = np.random.default_rng(1)
    w = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
    m, v, t = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    x = (x - model.mean) / model.scale
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            hidden = np.maximum(x[rows] @ w[0] + w[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * w[2] * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * w[0], back.sum(0), hidden.T @ error + 1e-4 * w[2], error.sum(keepdims=True)]
            t += 1
            for i, g in enumerate(slopes):
                m[i] += 0.1 * (g - m[i])
                v[i] += 0.001 * (g * g - v[i])
                w[i] -= step * (m[i] / (1 - 0.9**t)) / ((v[i] / (1 - 0.999**t)) ** 0.5 + 1e-8)
    model.weights = w


def _fit_temperature(z: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss on rows the network hasn't seen."""
    choices = np.geomspace(0.25, 16, 61)
    loss = [np.mean(np.logaddexp(0, -np.where(y == 1, z, -z) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def held_out(id_col: str = "doc_id"):
    """Every fifth document, by checksum of its id; never used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from the labelled documents that aren't held out.

    Word vectors are learned from all texts.  The network sees at most
    TRAINING_ROWS labelled ones, a bound that also makes the list of them small
    enough to send to every task.  Rows with a NULL id or label are left out.
    With no labelled rows every score is 0.5.
    """
    vectors = word_vectors(docs, text_col)
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~held_out(id_col))
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS)
    )
    pool = text_function(lambda texts: pa.array(list(_pool(vectors, texts)), pa.list_(pa.float32())), "array<float>")
    rows = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
        .select("id", "label", pool("text").alias("x")).orderBy("id", "label").toArrow()
    )
    y = rows.column("label").to_numpy()
    x = np.array(rows.column("x").to_pylist(), dtype=np.float64).reshape(len(y), 2 * LENGTH + 2)
    width = x.shape[1]
    model = QualityModel(vectors, np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if len(y):
        model.mean, model.scale = x.mean(0), x.std(0) + 1e-6
        check = np.arange(len(y)) % 5 == 0
        _fit_network(model, x[~check] if len(y) > 1 else x, y[~check] if len(y) > 1 else y)
        model.temperature = _fit_temperature(model.logits(x[check]), y[check])
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """`docs` with a column `score`, the probability of good quality.

    The text alone decides, so equal texts score alike; NULL and empty texts share
    one score.  An existing column `score` is replaced.
    """
    return docs.withColumn("score", text_function(model.score, "double")(text_col))
