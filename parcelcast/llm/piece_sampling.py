"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice.  Forward filtering sums the
probability of every path to each node; sampling then walks backward from the word's end
and draws each piece in proportion to the paths through it, which draws whole
segmentations from their exact distribution.  Draws are hashes of the row's key and the
place in its text, so a row always gets the same segmentation, wherever it is processed.

Lattices are built for all distinct words of a block at once, on arrays.  They end
before spaces: a piece may begin with spaces, or be a run of them, but not run across one.  Characters without a piece
become byte pieces, so decoding returns every text exactly.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.wordblocks import PUNCTUATION, Block, HashSet, cuts, letter_edges, mix, stable_order, struct

_SPACE = "▁"
#: Log probability of a byte piece.
BYTE_COST = -12.0
#: Texts are handled in blocks of this many bytes.
SAMPLING_BYTES = 1 << 19


def _pairs(block: Block) -> np.ndarray:
    """Each byte of a block but the last, together with the next one."""
    return (block.bytes[:-1].astype(np.uint32) << np.uint32(8)) | block.bytes[1:]


def _outline(pairs: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """20-bit hashes of the first two and last two bytes and the length of spans of two bytes or more.

    They rule out most spans that are no piece, before these are hashed whole."""
    ends = pairs[start] * np.uint32(0x9E3779B1) + pairs[start + length - 2] * np.uint32(0x85EBCA77)
    return (ends + np.asarray(length, dtype=np.uint32) * np.uint32(0xC2B2AE3D)) >> np.uint32(12)


@dataclass
class Pieces:
    """The vocabulary by hash.  In `text` a piece's bytes have real spaces."""

    hashes: HashSet
    ids: np.ndarray  # in the order of the set
    cost: np.ndarray  # log probability, by id
    lengths: list[int]
    outlines: np.ndarray  # which outlines some piece has
    bytes: np.ndarray  # id of each byte's piece
    text: pa.Array  # by id
    marks: np.ndarray  # punctuation that no piece has next to an ASCII letter

    @classmethod
    def load(cls, model: bytes, sharpness: float) -> Pieces:
        """BPE models order pieces by merge and have no probabilities; these follow
        Zipf's law on that order, to the power of `sharpness`."""
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        text, usable, single = [b""] * n, [], np.zeros(256, dtype=np.int64)
        for i in range(n):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                value = int(piece[3:5], 16)
                single[value], text[i] = i, bytes([value])
            elif not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i)):
                text[i] = piece.replace(_SPACE, " ").encode()
                if _SPACE not in piece.lstrip(_SPACE):
                    usable.append(i)
        rank = np.argsort(np.argsort([-vocabulary.get_score(i) for i in range(n)], kind="stable"))
        cost = -sharpness * np.log(rank + 2.0)
        block = Block(pa.array([text[i].decode() for i in usable]))
        hashes = block.hashes(block.offsets[:-1], block.offsets[1:])
        order = np.argsort(hashes)
        start, length = block.offsets[:-1], np.diff(block.offsets)
        long = length > 1
        outlines = np.zeros(1 << 20, dtype=bool)
        outlines[_outline(_pairs(block), start[long], length[long])] = True
        apart = all(len(letter_edges(np.frombuffer(text[i], np.uint8), PUNCTUATION)) == 0 for i in usable)
        return cls(HashSet(hashes), np.array(usable)[order], cost, sorted({len(text[i]) for i in usable}), outlines, single, pa.array(text, pa.binary()), PUNCTUATION & apart)


@functools.lru_cache(maxsize=2)
def _pieces(model: bytes, sharpness: float) -> Pieces:
    return Pieces.load(model, sharpness)


def _edges(block: Block, start: np.ndarray, end: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(from, to, piece) of the lattices of some words; nodes are byte positions in a
    row of these words, where a word of n bytes has n + 1 nodes."""
    size = end - start
    base = np.cumsum(size + 1) - size - 1
    word = np.repeat(np.arange(len(size)), size)
    at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    node = at - start[word] + base[word]
    room = end[word] - at
    data = block.bytes[at]
    head = (data & 0xC0) != 0x80
    width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
    known = np.zeros(len(at), dtype=bool)
    found, pairs = [], _pairs(block)
    for length in pieces.lengths:
        some = np.flatnonzero(head & (room >= length))
        if length > 1:
            some = some[pieces.outlines[_outline(pairs, at[some], length)]]
        good, place = pieces.hashes.find(block.hashes(at[some], at[some] + length))
        some, ids = some[good], pieces.ids[place]
        known[some[width[some] == length]] = True
        found.append((node[some], node[some] + length, ids))
    # Bytes of characters that have no piece.
    alone = np.flatnonzero(~known[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]) if len(at) else at
    found.append((node[alone], node[alone] + 1, pieces.bytes[data[alone]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _filter_forward(source: np.ndarray, to: np.ndarray, cost: np.ndarray, depth: np.ndarray, n: int) -> np.ndarray:
    """Each edge's probability among those into its end; edges are sorted by `to`.
    depth: places of the edges' ends in their words."""
    total = np.zeros(n)
    share = np.zeros(len(to))
    by_depth = stable_order(depth)
    for rows in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        first = np.flatnonzero(np.concatenate([[True], to[rows][1:] != to[rows][:-1]])) if len(rows) else rows
        paths = total[source[rows]] + cost[rows]
        summed = np.logaddexp.reduceat(paths, first) if len(rows) else paths
        total[to[rows][first]] = summed
        share[rows] = np.exp(paths - np.repeat(summed, np.diff(np.append(first, len(rows)))))
    return share


def sample_pieces(texts: pa.Array, keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and how many each text has.  keys: one 64-bit
    seed per text."""
    block = Block(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar(" ", pa.large_string())))
    # Words end before runs of spaces, and where a letter meets punctuation.
    begins = block.bytes == 32
    begins[1:] &= block.bytes[:-1] != 32
    begins[block.offsets[:-1]] = True
    begins[letter_edges(block.bytes, pieces.marks)] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(block.bytes))
    owner = np.searchsorted(block.offsets, start, side="right") - 1
    which, words = block.distinct(start, end)
    first = np.zeros(len(words), dtype=np.int64)
    first[which[::-1]] = start[::-1]
    last = np.zeros(len(words), dtype=np.int64)
    last[which[::-1]] = end[::-1]

    source, to, ids = _edges(block, first, last, pieces)
    order = stable_order(to)
    source, to, ids = source[order], to[order], ids[order]
    size = last - first
    base = np.cumsum(size + 1) - size - 1
    byte = np.isin(ids, pieces.bytes)
    word = np.repeat(np.arange(len(size)), size + 1)[to]
    share = _filter_forward(source, to, np.where(byte, BYTE_COST, pieces.cost[ids]), to - base[word], int((size + 1).sum()))
    # An edge is drawn if the shares up to it are the first to pass a random number.
    running = np.cumsum(share)
    entry = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]])) if len(to) else to
    count = np.diff(np.append(entry, len(to)))
    lower = np.repeat(running[entry] - share[entry], count)
    passed = running - lower
    passed[entry + count - 1] = 1.0
    first_edge = np.zeros(int((size + 1).sum()), dtype=np.int64)
    first_edge[to[entry]] = entry

    active, node = np.arange(len(start)), (base + size)[which]
    seed = mix(keys.astype(np.uint64)[owner] + mix(start - block.offsets[owner] + 1))
    drawn, steps = [], np.zeros(len(start), dtype=np.int64)
    while len(active):
        draw = (mix(seed[active] + steps[active].astype(np.uint64)) >> np.uint64(12)).astype(np.float64) / 2.0**52
        edge = first_edge[node]
        late = np.flatnonzero(passed[edge] <= draw)
        while len(late):
            edge[late] += 1
            late = late[passed[edge[late]] <= draw[late]]
        drawn.append((active, ids[edge]))
        steps[active] += 1
        node = source[edge]
        open_ = node > base[which[active]]
        active, node = active[open_], node[open_]
    ends = np.cumsum(steps)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.int32)
    for step, (rows, found) in enumerate(drawn):
        out[ends[rows] - 1 - step] = found
    return out, np.bincount(owner, weights=steps, minlength=block.n).astype(np.int64)


def join_pieces(ids: np.ndarray, size: np.ndarray, pieces: Pieces) -> pa.Array:
    """The texts that rows of piece ids stand for."""
    data = pieces.text.take(pa.array(ids))
    length = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(length)])
    offsets = total[np.concatenate([[0], np.cumsum(size)])]
    raw = np.frombuffer(data.buffers()[2] or b"", dtype=np.uint8)[: total[-1]]
    # Leave out the space that was put before each text.
    some = np.diff(offsets) > 0
    raw = np.delete(raw, offsets[:-1][some])
    offsets = offsets - np.concatenate([[0], np.cumsum(some)])
    return pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(raw)]).cast(pa.string())


def encode_sampled(docs: DataFrame, model_file: str, key_col: str = "doc_id", text_col: str = "text", sharpness: float = 0.5) -> DataFrame:
    """`docs` with a column `pieces`, a struct of ids (the sampled pieces), n_pieces
    and lossless (decoding the ids gives the text back).

    Higher `sharpness` favours common pieces.  A NULL text has NULL ids and counts
    as lossless; an empty text is one space piece.  Rows with equal keys and texts get
    equal segmentations.  An existing column `pieces` is replaced.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces, parts = _pieces(model, sharpness), []
        for start, length in cuts(texts, SAMPLING_BYTES):
            some = texts.slice(start, length)
            ids, size = sample_pieces(some, keys.slice(start, length).to_numpy(), pieces)
            there = pc.is_valid(some).to_numpy(zero_copy_only=False)
            ids, size = ids[np.repeat(there, size)], np.where(there, size, 0)
            same = pc.equal(join_pieces(ids, size, pieces), some.cast(pa.string()))
            offsets = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32(), mask=np.append(~there, False))
            parts.append(struct(ids=pa.ListArray.from_arrays(offsets, pa.array(ids)), n_pieces=size, lossless=pc.fill_null(same, True)))
        empty = pa.struct([("ids", pa.list_(pa.int32())), ("n_pieces", pa.int64()), ("lossless", pa.bool_())])
        return pa.concat_arrays(parts) if parts else pa.array([], empty)

    sample = F.arrow_udf(run, "ids array<int>, n_pieces long, lossless boolean").asNondeterministic()
    return docs.withColumn("pieces", sample(F.col(text_col), F.xxhash64(F.col(key_col))))


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """`rows` with the text that each array of piece ids stands for, as `decoded`;
    NULL for NULL."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(ids: pa.Array) -> pa.Array:
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        text = join_pieces(ids.flatten().to_numpy(zero_copy_only=False), size, _pieces(model, 1.0))
        return pc.if_else(pc.is_null(ids), pa.scalar(None, pa.string()), text)

    return rows.withColumn("decoded", F.arrow_udf(run, "string")(F.col(ids_col)))
