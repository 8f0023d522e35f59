"""Packing token sequences of fixed capacity by linear grouping.

A document longer than a sequence is cut into pieces; all others stay whole.  How the
pieces combine depends only on how many there are of each length, and lengths lie below
the capacity.  So Spark counts the lengths, the plan is made from these counts, and
each piece finds its own place from its length and its rank among pieces of that length.

The plan, for lengths of a third of the capacity or more:

1. Sort by length and cut into groups of equal cardinality; round each length up to the
   longest of its group, which leaves few different sizes.
2. Find the combinations of these sizes that fill the fewest sequences: a linear program
   whose columns are generated one by one from a knapsack problem.
3. Put actual pieces, longest first, in the places of their group.

Everything left over, short pieces included, then goes where the least space remains.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.token_files import ENCODED_BYTES, WordTokenizer
from parcelcast.llm.wordblocks import WHITE_SPACE, Block, byte_set, text_blocks
from parcelcast.sources.zones import new_run_dir

#: Groups of equal cardinality, and so at most as many different sizes in the program.
GROUPS = 256
#: Lengths below this part of the capacity are left for the end.
SMALL = 3
_RANK_BITS = 48

# Last and next-to-last bytes of white space beyond ASCII, in UTF-8.
_WIDE_SPACE_ENDS = byte_set(bytes([0x85, 0xA0, *range(0x80, 0x8B), 0xA8, 0xA9, 0xAF, 0x9F]))
_WIDE_SPACE_BEFORE = byte_set(bytes([0xC2, 0x9A, 0x80, 0x81]))


class TextTokenizer(WordTokenizer):
    """Token ids of texts by looking up their words, each with the white space before it.

    This holds for byte-level tokenizers, which never join a word with the space after it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _learn(self, new: list[bytes]) -> None:
        # Words that start with a space and end with a letter or mark go through many at a time.
        joint = [w for w in new if w[0] == 32 and 32 < w[-1] < 127]
        other = [w for w in new if not (w[0] == 32 and 32 < w[-1] < 127)]
        ids = self._ids([b"".join(joint[i : i + 256]).decode() for i in range(0, len(joint), 256)])[0]
        ends = np.cumsum([len(w) for w in joint], dtype=np.int64)
        size = np.diff(np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1, prepend=0) if joint else np.zeros(0, np.int64)
        other_ids, other_size = self._ids([w.decode() for w in other])
        self._remember([*joint, *other], np.concatenate([ids, other_ids]), np.concatenate([size, other_size]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        block = Block(texts)
        data, space = block.bytes, WHITE_SPACE[block.bytes]
        begins = np.zeros(len(data), dtype=bool)
        if len(data):
            begins[1:] = space[1:] & ~space[:-1]
            begins[2:] &= ~(_WIDE_SPACE_ENDS[data[1:-1]] & _WIDE_SPACE_BEFORE[data[:-2]])
            begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        start = np.flatnonzero(begins)
        ids, size = self.look_up(block, start, np.append(start[1:], len(data)) if len(start) else start)
        owner = np.searchsorted(block.offsets, start, side="right") - 1
        return ids, np.bincount(owner, weights=size, minlength=block.n).astype(np.int64)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> TextTokenizer:
    return TextTokenizer(definition)


def _cut(definition: str, end_id: int, capacity: int):
    """Pieces of each document, with their rank among the task's pieces of their length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for rows in text_blocks(batches, "text", ENCODED_BYTES):
            ids, size = _tokenizer(definition).encode(rows.column("text"))
            ids = np.insert(ids, np.cumsum(size), end_id).astype("<u4")
            size = size + 1
            first = (size - 1) % capacity + 1  # the first piece has what whole sequences leave
            n = (size - first) // capacity + 1
            doc = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[doc], capacity)
            at = ((np.cumsum(size) - size)[doc] + start).tolist()
            checksum = [zlib.crc32(ids[a : a + b]) for a, b in zip(at, length.tolist())]
            order = np.argsort(length, kind="stable")
            count = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(length), dtype=np.int64)
            rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
            rank += seen[length]
            seen += count
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(checksum, pa.int64()),
                 pa.array(np.full(len(doc), part), pa.int32()), pa.array(rank)],
                ["id", "piece", "start", "length", "ids_crc32", "part", "rank"])
    return run


def _best_filling(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size for the highest total worth within the capacity."""
    best, chosen = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1)[None, :] - sizes[:, None]
    for _ in range(capacity // int(sizes.min())):
        total = np.where(room >= 0, best[np.maximum(room, 0)] + worth[:, None], -1.0)
        pick = total.argmax(axis=0)
        more = total[pick, np.arange(capacity + 1)]
        better = more > best + 1e-12
        if not better.any():
            break
        chosen.append(np.where(better, pick, -1))
        best = np.where(better, more, best)
    taken, left = np.zeros(len(sizes), dtype=np.int64), capacity
    for pick in reversed(chosen):
        if pick[left] >= 0:
            taken[pick[left]] += 1
            left -= int(sizes[pick[left]])
    return taken


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (one per row) and how many sequences of each, not rounded,
    hold `demand` pieces of each size in the fewest sequences."""
    patterns = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(patterns))
    used = demand / np.diag(patterns)
    for _ in range(20 * len(sizes)):
        worth = inverse.sum(axis=0)
        new = _best_filling(sizes, worth, capacity)
        if worth @ new <= 1 + 1e-7:
            break
        step = inverse @ new
        ratio = np.divide(used, step, out=np.full(len(used), np.inf), where=step > 1e-9)
        leaves = int(ratio.argmin())
        used = np.maximum(used - ratio[leaves] * step, 0)
        used[leaves] = ratio[leaves]
        inverse[leaves] /= step[leaves]
        others = np.arange(len(sizes)) != leaves
        inverse[others] -= step[others, None] * inverse[leaves]
        patterns[leaves] = new
    return patterns, used


@dataclass
class Plan:
    """Where pieces go.  A run covers pieces of one length by rank: the first rank, pieces
    per sequence, the first sequence and the offset in it."""

    capacity: int
    n_sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    placed: dict[int, int] = field(default_factory=dict)
    #: Sequences by remaining space, as (first sequence, how many).
    open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)

    def put(self, length: int, each: int, first: int, n: int, space: int) -> None:
        """`each` pieces of a length into each of n sequences with this space left."""
        rank = self.placed.get(length, 0)
        self.runs.append((length, rank, each, first, self.capacity - space))
        self.placed[length] = rank + each * n

    def leave(self, first: int, n: int, space: int) -> None:
        if n and space:
            self.open.setdefault(space, []).append((first, n))

    def new(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n


def _equal_groups(large: list[tuple[int, int]], n_groups: int) -> list[list[tuple[int, int]]]:
    """(length, count) pairs, longest first, dealt into groups of equal cardinality.
    Few enough different lengths need no rounding and stay apart."""
    if len(large) <= n_groups:
        return [[x] for x in large]
    total = sum(n for _, n in large)
    bounds = [total * (g + 1) // n_groups for g in range(n_groups)]
    groups, done, g = [[] for _ in bounds], 0, 0
    for length, n in large:
        while n:
            while bounds[g] <= done:
                g += 1
            some = min(n, bounds[g] - done)
            groups[g].append((length, some))
            n, done = n - some, done + some
    return [x for x in groups if x]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """A place for every piece, from the number of pieces of each length."""
    plan, left = Plan(capacity), dict(counts)
    if full := left.pop(capacity, 0):
        plan.put(capacity, 1, plan.new(full), full, capacity)
    groups = _equal_groups([(s, left[s]) for s in sorted(left, reverse=True) if SMALL * s >= capacity], GROUPS)
    by_size: dict[int, list[tuple[int, int]]] = {}
    for group in groups:
        by_size.setdefault(group[0][0], []).extend(group)
    if by_size:
        sizes = np.array(list(by_size))
        patterns, used = fill_patterns(sizes, np.array([float(sum(n for _, n in x)) for x in by_size.values()]), capacity)
        waiting = [list(reversed(x)) for x in by_size.values()]
        for pattern, n in zip(patterns, np.floor(used + 1e-6).astype(np.int64).tolist()):
            if not n:
                continue
            # (first sequence, how many, space): sequences with equal content so far.
            alike = [(plan.new(n), n, capacity)]
            for group in np.repeat(np.arange(len(sizes)), pattern):
                after = []
                for first, n, space in alike:
                    while n and waiting[group]:
                        length, there = waiting[group].pop()
                        some = min(n, there)
                        if there > some:
                            waiting[group].append((length, there - some))
                        plan.put(length, 1, first, some, space)
                        left[length] -= some
                        after.append((first, some, space - length))
                        first, n = first + some, n - some
                    if n:
                        after.append((first, n, space))
                alike = after
            for first, n, space in alike:
                plan.leave(first, n, space)
    for length in sorted(left, reverse=True):
        n = left[length]
        while n:
            space = min((s for s in plan.open if s >= length), default=None)
            if space is None:
                each = capacity // length
                plan.leave(plan.new(-(-n // each)), -(-n // each), capacity)
                continue
            first, there = plan.open[space].pop()
            if not plan.open[space]:
                del plan.open[space]
            each = min(space // length, n)
            some = min(there, n // each)
            plan.put(length, each, first, some, space)
            plan.leave(first, some, space - each * length)
            plan.leave(first + some, there - some, space)
            n -= each * some
    return plan


def _places(plan: Plan):
    """(sequence, offset) of pieces by length and rank."""
    runs = np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << _RANK_BITS) | runs[:, 1]

    def run(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, start, each, first, offset = runs[np.searchsorted(keys, (length << _RANK_BITS) | rank, side="right") - 1].T
        sequence, place = np.divmod(rank - start, each)
        return pa.StructArray.from_arrays([pa.array(first + sequence), pa.array(offset + place * length)], ["sequence_id", "offset"])
    return run


def pack_sequences(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of each document: its id, piece (from 0), start (ids of the
    document before it), length, ids_crc32 (checksum of its ids as little-endian unsigned
    32-bit integers), and sequence_id and offset, its place.

    NULL and empty texts are the end id alone.  Only documents with more than `capacity`
    ids are cut, and only their first piece may be shorter.  Rows with equal ids are
    documents of their own.  An empty table has no pieces.  The tokenizer file must
    describe a byte-level tokenizer.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    path = os.path.join(new_run_dir(spark, "packing"), "pieces")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(
        _cut(definition, end_id, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long").write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most `capacity` rows reach the driver, whatever the number of documents.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.arrow_udf(_places(plan_sequences(lengths, capacity)), "sequence_id long, offset long")
    return pieces.join(earlier, ["length", "part"]).withColumn("place", place("length", F.col("rank") + F.col("earlier"))).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*")
