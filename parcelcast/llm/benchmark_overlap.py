"""Benchmark contamination by winnowed fingerprints.

A benchmark item occurs in a document where 13 of its consecutive words do (or
all of a shorter item's words).  Winnowing finds such places cheaply: of every 9
consecutive 5-word hashes the smallest is kept as a fingerprint, and since 13
words hold exactly 9 of these hashes, texts that share 13 words in a row share
the fingerprint that stands for them.  Documents are matched on fingerprints and
each match is extended to the whole windows around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import NOT_ALPHANUMERIC, Block, HashSet, struct, text_function, windows

WINDOW = 13
GRAM = 5
#: Benchmark text that is sent to the tasks at once.
PART_BYTES = 16 << 20


def _lowest(grams: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    out = grams[: len(grams) - width + 1].copy()
    for i in range(1, width):
        np.minimum(out, grams[i : i + len(out)], out=out)
    return out


def _gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the words from each position on, whatever text they are in."""
    return windows(words, np.zeros(len(words), np.int8), width)[0]


@dataclass
class ItemIndex:
    """Fingerprints of some benchmark items and the windows they stand for."""

    fingerprints: HashSet
    starts: HashSet  # first words of items shorter than a window
    lengths: list[int]
    hashes: np.ndarray  # of windows, sorted, with the item of each
    items: np.ndarray
    names: list[str]

    @classmethod
    def build(cls, names: list[str], texts: list[str]) -> ItemIndex:
        block = Block(pa.array(texts, pa.string()), lower=True)
        start, end, owner = block.spans(NOT_ALPHANUMERIC)
        words = block.hashes(start, end)
        count = np.bincount(owner, minlength=block.n)
        hashes, at = windows(words, owner, WINDOW)
        low = _lowest(_gram_hashes(words, GRAM), WINDOW - GRAM + 1)[at] if len(at) else hashes
        found, items = [hashes], [owner[at]]
        lengths = [int(n) for n in np.unique(count[(count > 0) & (count < WINDOW)])]
        for n in lengths:
            own = (count == n)[owner]
            short, at = windows(words[own], owner[own], n)
            found.append(short)
            items.append(owner[own][at])
        hashes, items = np.concatenate(found), np.concatenate(items)
        order = np.argsort(hashes, kind="stable")
        first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
        return cls(HashSet(low), HashSet(words[first & (count < WINDOW)[owner]]), lengths, hashes[order], items[order], names)

    def matches(self, words: np.ndarray, owner: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(length, start, hash) of the windows that occur among the words."""
        found = []
        if len(words) >= WINDOW:
            low = _lowest(_gram_hashes(words, GRAM), WINDOW - GRAM + 1)
            at = self.fingerprints.find(low)[0]
            found.append((WINDOW, at[owner[at] == owner[at + WINDOW - 1]]))
        if self.lengths:
            at = self.starts.find(words)[0]
            for n in self.lengths:
                inside = at[at + n <= len(words)]
                found.append((n, inside[owner[inside] == owner[inside + n - 1]]))
        out = []
        for n, at in found:
            if len(at):
                hashes = windows(words[at[:, None] + np.arange(n)].ravel(), np.repeat(np.arange(len(at)), n), n)[0]
                place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                good = self.hashes[place] == hashes
                out.append((n, at[good], hashes[good]))
        return out


def _measure(index: ItemIndex):
    def run(texts: pa.Array) -> pa.Array:
        block = Block(texts, lower=True)
        start, end, owner = block.spans(NOT_ALPHANUMERIC)
        words = block.hashes(start, end)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        for n, at, hashes in index.matches(words, owner):
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            texts_hashes = np.unique(np.stack([owner[at].astype(np.uint64), hashes]), axis=1)
            low, high = (np.searchsorted(index.hashes, texts_hashes[1], side=s) for s in ("left", "right"))
            item = index.items[np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())]
            pairs.append(np.unique(np.stack([np.repeat(texts_hashes[0].astype(np.int64), high - low), item], axis=1), axis=0))
        hit = np.cumsum(change[:-1]) > 0
        count = np.bincount(owner, minlength=block.n)
        base = np.concatenate([[0], np.cumsum(count)])
        spans: list[list[int]] = [[] for _ in range(block.n)]
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
        for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
            while a < b:  # a run of hit words may go on into the next text
                text = int(owner[a])
                stop = min(b, int(base[text + 1]))
                spans[text].append({"a": a - int(base[text]), "b": stop - int(base[text])})
                a = stop
        items: list[set[str]] = [set() for _ in range(block.n)]
        for text, item in np.concatenate(pairs).tolist():
            items[text].add(index.names[item])
        return struct(
            n_words=pa.array(count, pa.int64()),
            spans=pa.array(spans, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
            items=pa.array([sorted(x) for x in items], pa.list_(pa.string())))
    return text_function(run, "n_words long, spans array<struct<a: long, b: long>>, items array<string>")


def measure_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """`docs` with a column `overlap`, a struct of n_words, n_hit (words inside
    an occurrence of a benchmark window), items (ids of the items that occur,
    sorted as text) and contaminated (at least a twentieth of the words is hit).

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z counts as lower case.  NULL texts have no words and
    wordless items never occur; items that share an id count once, and items
    without an id are named "null".  An existing column `overlap` is replaced.

    The benchmark goes to the tasks in parts of bounded size, each of which all
    documents are read against; documents are never shuffled for one part.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    n_parts = size // PART_BYTES + 1
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("name"), F.col(item_text_col).alias("text"))
    items = items.where("text is not null").withColumn("part", F.pmod(F.xxhash64("text"), F.lit(n_parts)))

    def against(part: int):
        rows = items.where(F.col("part") == part).toArrow()
        return _measure(ItemIndex.build(rows.column("name").to_pylist(), rows.column("text").to_pylist()))(text_col)

    # One column per part; adding them up needs no shuffle.
    out = docs
    names = [f"_overlap_{i}" for i in range(n_parts)]
    for i, name in enumerate(names):
        out = out.withColumn(name, against(i))
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names])))
    ends = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("sum")),
        lambda t, s: F.struct(F.greatest(t["end"], s["b"]).alias("end"),
                              (t["sum"] + F.greatest(F.lit(0), s["b"] - F.greatest(t["end"], s["a"]))).alias("sum")))
    n_words = F.col(names[0])["n_words"]
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    return out.withColumn("_hit", ends["sum"]).withColumn("overlap", F.struct(
        n_words.alias("n_words"), F.col("_hit").alias("n_hit"), found.alias("items"),
        ((F.col("_hit") > 0) & (20 * F.col("_hit") >= n_words)).alias("contaminated"),
    )).drop("_hit", *names)
