"""Token-id files compressed by a canonical Huffman code.

Documents are tokenised in ascending id order.  The ids' counts over the whole corpus
give one Huffman code whose words have a limited length, so a reader decodes each id
with one table look-up.  A file is a sequence of segments; a segment has the ids of some
documents as one bit stream, with the bit offset of every 512th id as a checkpoint.  The
stretches between checkpoints decode independently, all of a segment's at once.

Segments are rows of a Parquet table (`segments`) beside the code's word lengths
(`code`): Spark's commit protocol then keeps files whole when executors are lost.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import LETTERS, LOWER, WHITE_SPACE, Block, byte_set, letter_edges, text_blocks

#: Longest code word in bits; the decoding table has 2 ** CODE_BITS entries.
CODE_BITS = 18
CHECKPOINT_IDS = 512
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 21
#: Texts encoded together; more of them look up each common word less often.
ENCODED_BYTES = 2 << 20
#: Words, distinct in their block of texts, that are counted before their ids are looked up.
COUNTED_WORDS = 1 << 19


# Marks that never belong to one token with a letter; the others occur in
# contractions and in the names of special tokens.
_MARKS = byte_set('!"#$%&()*+,-./:;=?@[\\]^_`{}~')


class WordTokenizer:
    """Token ids of texts by looking up their words, each of which is tokenised once.

    This holds for tokenizers that drop white space, ignore the case of A-Z and
    never join letters with punctuation, as word-level BPE does.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, new: list[bytes]) -> None:
        # Words of plain letters go through many at a time; marked token ends part them.
        plain = [w for w in new if w.isalpha()]
        other = [w for w in new if not w.isalpha()]
        several = [w.decode() for w in plain]
        joined = [" ".join(several[i : i + 256]) for i in range(0, len(several), 256)]
        ids = self._ids(joined)[0]
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(several):  # this tokenizer doesn't mark them
            ids, size = self._ids(several)
        else:
            size = np.diff(stops, prepend=0)
        other_ids, other_size = self._ids([w.decode() for w in other])
        self._remember([*plain, *other], np.concatenate([ids, other_ids]), np.concatenate([size, other_size]))

    def _remember(self, words: list[bytes], ids: np.ndarray, size: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, ids])

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, dtype=np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], dtype=np.int64)

    def words(self, texts: pa.Array) -> tuple[Block, np.ndarray, np.ndarray]:
        """The texts as a block, and start and end of each of its words."""
        block = Block(texts)
        if b"<|" not in block.bytes.tobytes():  # else it may name a special token, where case counts
            block.bytes = LOWER[block.bytes]
        start, end, _ = block.spans(WHITE_SPACE)
        begins, ends = np.zeros((2, len(block.bytes) + 1), dtype=bool)
        begins[start], ends[end] = True, True
        cut = letter_edges(block.bytes, _MARKS)
        begins[cut], ends[cut] = True, True
        return block, np.flatnonzero(begins), np.flatnonzero(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        block, start, end = self.words(texts)
        owner = np.repeat(np.arange(block.n), np.diff(np.searchsorted(start, block.offsets)))
        ids, size = self.look_up(block, start, end)
        return ids, np.bincount(owner, weights=size, minlength=block.n).astype(np.int64)

    def look_up(self, block: Block, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words of a block in a row, and how many each word has."""
        which, words = block.distinct(start, end)
        size, ids = self.ids_of(words)
        first = (np.cumsum(size) - size)[which]
        size = size[which]
        ends = np.cumsum(size)
        return ids[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)], size

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of some distinct words has, and all their ids in a row."""
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self._forget()
        words = words.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        if len(unknown := np.flatnonzero(at < 0)):
            new = [words[i] for i in unknown.tolist()]
            self._learn(new)
            at[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        size = self.size[at]
        ends = np.cumsum(size)
        return size, self.ids[np.repeat(self.start[at] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]

    def count(self, blocks: Iterator[pa.Array]) -> np.ndarray:
        """How often each id occurs in all texts.  Words are counted first, so that the
        ids of a common one are looked up once for many texts."""
        total = np.zeros(len(self.ends_word), dtype=np.int64)
        found: list[pa.Array] = []
        counts: list[np.ndarray] = []

        def add() -> None:
            both = pa.concat_arrays(found).dictionary_encode()
            n = np.bincount(both.indices.to_numpy(), weights=np.concatenate(counts), minlength=len(both.dictionary))
            size, ids = self.ids_of(both.dictionary)
            total[:] += np.bincount(ids, weights=np.repeat(n, size), minlength=len(total)).astype(np.int64)
            found.clear()
            counts.clear()

        for texts in blocks:
            block, start, end = self.words(texts)
            which, words = block.distinct(start, end)
            found.append(words)
            counts.append(np.bincount(which, minlength=len(words)))
            if sum(map(len, found)) > COUNTED_WORDS:
                add()
        if found:
            add()
        return total


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _encoded(rows: pa.RecordBatch, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids with the end id after each document, and the documents' sizes."""
    ids, size = _tokenizer(definition).encode(rows.column("text"))
    return np.insert(ids, np.cumsum(size), end_id), size + 1


def _count(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = 0

        def texts() -> Iterator[pa.Array]:
            nonlocal documents
            for rows in text_blocks(batches, "text", ENCODED_BYTES):
                documents += rows.num_rows
                yield rows.column("text")

        total = _tokenizer(definition).count(texts())
        total = np.pad(total, (0, max(0, end_id + 1 - len(total))))
        total[end_id] += documents
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])
    return run


def code_lengths(counts: np.ndarray, limit: int = CODE_BITS) -> np.ndarray:
    """Word lengths of the best prefix code with words of at most `limit` bits, by
    the package-merge method; counts are positive."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, dtype=np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids don't fit words of {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    row, is_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(limit - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by = np.argsort(both, kind="stable")
        row = both[by]
        is_leaf.append(by < n)
    length, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:take].sum())
        length[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, dtype=np.int64)
    out[order] = length
    return out


class HuffmanCode:
    """A canonical code: words of equal length are consecutive, shorter ones first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        room = np.left_shift(1, self.bits - lengths)
        words = (np.cumsum(room) - room) >> (self.bits - lengths)
        self.word, self.length = (np.zeros(int(ids.max(initial=0)) + 1, dtype=np.int64) for _ in range(2))
        self.word[ids], self.length[ids] = words, lengths
        entry = (ids.astype(np.int64) << 6) | lengths
        self.table = np.concatenate([np.repeat(entry, room), np.full((1 << self.bits) - int(room.sum()), 1)])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream and its checkpoints."""
        length = self.length[ids]
        end = np.cumsum(length)
        start = end - length
        at = start >> 5
        window = self.word[ids].astype(np.uint64) << (64 - (start & 31) - length).astype(np.uint64)
        out = np.zeros((int(end[-1]) + 31) // 32 + 1 if len(ids) else 1, dtype=np.uint64)
        # Words never overlap in bits, so sums of their parts are exact unions.
        for shift, part in ((0, window >> np.uint64(32)), (1, window & np.uint64(0xFFFFFFFF))):
            out += np.bincount(at + shift, weights=part, minlength=len(out))[: len(out)].astype(np.uint64)
        return out.astype(">u4").tobytes(), start[::CHECKPOINT_IDS]

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first `n` ids after the first checkpoint, one from every stretch at a time."""
        data = np.frombuffer(stream, dtype=">u4").astype(np.uint64)
        data = np.concatenate([data, np.zeros(2, np.uint64)])
        pairs = (data[:-1] << np.uint64(32)) | data[1:]
        out = np.zeros((CHECKPOINT_IDS, len(checkpoints)), dtype=np.uint32)
        at, down = checkpoints.astype(np.int64), np.uint64(64 - self.bits)
        for i in range(min(n, CHECKPOINT_IDS)):
            if i == n - (len(checkpoints) - 1) * CHECKPOINT_IDS:
                at = at[:-1]  # the last stretch is shorter
            entry = self.table[((pairs[at >> 5] << (at & 31).astype(np.uint64)) >> down).astype(np.int64)]
            out[i, : len(at)] = entry >> 6
            at = at + (entry & 63)
        return out.T.ravel()[:n]


def _write(definition: str, end_id: int, code: HuffmanCode):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for rows in text_blocks(batches, "text", ENCODED_BYTES):
            ids, size = _encoded(rows, definition, end_id)
            stream, checkpoints = code.encode(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([rows.column("id").to_pylist()], pa.list_(pa.int64())), pa.array([size.tolist()], pa.list_(pa.int64())),
                pa.array([checkpoints.tolist()], pa.list_(pa.int64())), pa.array([stream], pa.binary()),
            ], ["part", "before", "n", "ids", "sizes", "checkpoints", "stream"])
            before += len(ids)
    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every text, add `end_id` to each and write the ids to a new folder in
    ascending order of the integer id column (NULL first, equal ids next to each other).

    NULL and empty texts have the end id alone.  The tokenizer file must describe a
    tokenizer that drops white space, as word-level BPE does.  Texts are tokenised
    twice, to count ids and to write them, which costs less than storing them between.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = rows.select("text").mapInArrow(_count(definition, end_id), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = (counts.column(c).to_numpy().astype(np.int64) for c in ("id", "n"))
    lengths = code_lengths(n)
    spark.createDataFrame([(int(i), int(x)) for i, x in zip(ids, lengths)], "id long, length int").coalesce(1).write.parquet(os.path.join(folder, "code"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(
        _write(definition, end_id, HuffmanCode(ids, lengths)),
        "part int, before long, n long, ids array<long>, sizes array<long>, checkpoints array<long>, stream binary",
    ).write.parquet(os.path.join(folder, "segments"))


def _read(code: HuffmanCode):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, n, names, sizes, checkpoints, stream = (c[i] for c in batch.columns)
                ids = code.decode(stream.as_py(), checkpoints.values.to_numpy(), n.as_py()).astype("<u4")
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                offsets = np.concatenate([[0], ends * 4])
                data = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(size), pa.int32()), names.values, pa.array(before.as_py() + ends - size), pa.array(size), data],
                    ["part", "id", "start", "n_tokens", "ids"])
    return run


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a token folder: id, start (ids of all documents before it),
    n_tokens, and ids as little-endian unsigned 32-bit integers."""
    words = spark.read.parquet(os.path.join(folder, "code")).toArrow()
    code = HuffmanCode(words.column("id").to_numpy(), words.column("length").to_numpy().astype(np.int64))
    segments = spark.read.parquet(os.path.join(folder, "segments"))
    # One row per task that wrote segments.
    parts = segments.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = segments.mapInArrow(_read(code), "part int, id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
