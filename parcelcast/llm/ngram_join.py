"""Exact Jaccard similarity join of texts on their word n-grams.

Two texts link when the Jaccard similarity of their sets of n-grams reaches a
threshold.  The join follows the prefix principle: order every set from the
rarest n-gram to the most common; sets that are similar enough then share an
n-gram among their first few.  N-grams found in one text only can't be shared,
so they fill a prefix first and most texts drop out before any comparison.

Steps, each an ordinary Spark stage:

1. Hash each text's n-grams; texts with equal sets form one class, and only
   classes are compared.
2. Count in how many texts each n-gram occurs, on packed postings, and give
   back to each text the n-grams that others share, rarest first.
3. Join classes on the shared n-grams in their prefixes, gathered into groups of
   n-grams that occur together.  Large groups are cut into blocks that meet
   pairwise, so no task holds a whole group.  Length, positional and suffix
   bounds thin out the pairs, and a pair is verified only in the first group
   where both have a joint n-gram.
4. A block returns its links as one star per connected set, so that thousands of
   near copies give thousands of rows and not millions.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.components import component_roots
from parcelcast.llm.wordblocks import WHITE_SPACE, Block, mix, text_blocks, windows
from parcelcast.sources.zones import new_run_dir

#: N-grams counted together in one group of postings.
BUCKET_NGRAMS = 1_000_000
#: Classes, and n-grams of classes, in one block of a group; two blocks meet in one task.
BLOCK_CLASSES, BLOCK_NGRAMS = 1024, 2_000_000
# A shared n-gram's number holds, from the top: how many texts have it, its
# bucket, its place in the bucket.  Numbers thus sort from rare to common.
_PLACE_BITS, _BUCKET_BITS, _COUNT_BITS = 24, 16, 23


def ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, n-gram hash) of each text's distinct n-grams, by text.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words than `width` has its whole word sequence as its only n-gram.
    """
    block = Block(texts, lower=True)
    start, end, owner = block.spans(WHITE_SPACE)
    words = block.hashes(start, end)
    grams, at = windows(words, owner, width)
    owners = owner[at]
    count = np.bincount(owner, minlength=block.n)
    for short in range(1, width):
        some = (count == short)[owner]
        grams_s, at_s = windows(words[some], owner[some], short)
        grams, owners = np.concatenate([grams, grams_s]), np.concatenate([owners, owner[some][at_s]])
    first = ~pd.Series(mix(grams + mix(owners + 1))).duplicated().to_numpy()
    grams, owners = grams[first], owners[first]
    order = np.argsort(owners, kind="stable")
    return owners[order], grams[order]


def _signatures(n: int, owners: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set sizes and two independent 64-bit sums that identify each set."""
    size = np.bincount(owners, minlength=n)
    ends = np.cumsum(size)
    sums = []
    for seed in (1, 2):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + np.uint64(seed)), dtype=np.uint64)])
        sums.append((total[ends] - total[ends - size]).view(np.int64))
    return size, sums[0], sums[1]


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, "text"):
            size, s1, s2 = _signatures(rows.num_rows, *ngram_sets(rows.column("text"), width))
            empty = size == 0
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(size), pa.array(s1, mask=empty), pa.array(s2, mask=empty)],
                ["id", "n", "s1", "s2"])
    return run


def _planes(values: np.ndarray, width: int) -> bytes:
    """Little-endian integers with equal bytes side by side, which compresses."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(data: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :width] = planes.T
    return out.reshape(-1).view("<u8")


def _post(width: int, bits: int):
    """Postings (n-gram, text) of a block, packed by bucket.  Of texts with equal
    sets in a block only the first is posted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_blocks(batches, "text"):
            owners, grams = ngram_sets(rows.column("text"), width)
            _, s1, s2 = _signatures(rows.num_rows, owners, grams)
            keep = ~pd.DataFrame({"a": s1, "b": s2}).duplicated().to_numpy()
            some = keep[owners]
            owners, grams = owners[some], grams[some]
            order = np.argsort(grams)
            ids = rows.column("id").to_numpy(zero_copy_only=False).astype(np.int64)[owners[order]]
            grams = grams[order]
            bucket = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(grams)]]) if len(grams) else [0]
            low = grams & np.uint64((1 << 48) - 1)
            parts = [(int(bucket[a]), _planes(low[a:b], 6), _planes(ids[a:b].view(np.uint64), 8))
                     for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[i] for p in parts], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))],
                ["bucket", "grams", "ids"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """(text, number) for the bucket's n-grams that two texts or more have."""
    bucket = table.column("bucket")[0].as_py()
    grams = np.concatenate([_from_planes(x.as_py(), 6) for x in table.column("grams")])
    ids = np.concatenate([_from_planes(x.as_py(), 8) for x in table.column("ids")])
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    count = np.diff(np.concatenate([first, [len(grams)]]))
    several = count > 1
    if several.sum() > 1 << _PLACE_BITS:
        raise ValueError(f"{several.sum()} shared n-grams in one bucket; their numbers have {_PLACE_BITS} bits")
    number = (np.minimum(count, (1 << _COUNT_BITS) - 1) << (_PLACE_BITS + _BUCKET_BITS)) | (bucket << _PLACE_BITS)
    number |= np.cumsum(several) - 1
    keep = np.repeat(several, count)
    return pa.table({"id": ids[order][keep].view(np.int64), "gram": np.repeat(number, count)[keep]})


def _common(flat: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of n classes share; flat and owner list each class's own."""
    _, column = np.unique(flat, return_inverse=True)
    several = np.bincount(column) > 1 if len(column) else np.zeros(0, dtype=bool)
    some = several[column]
    column, row = (np.cumsum(several) - 1)[column[some]], owner[some]
    total = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        m = np.zeros((n, 4096), dtype=np.float32)
        m[row[a:b], column[a:b] - start] = 1
        total += m @ m.T
    return total


def _listed(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A column of arrays as (values, row of each)."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat, np.repeat(np.arange(len(column)), pc.list_value_length(column).to_numpy())


def linked(n: np.ndarray, grams, here, before, percent: int, left: np.ndarray | None = None) -> np.ndarray:
    """Which of some classes link, as a boolean matrix.

    n: set sizes.  The other arguments list n-grams as (values, class of each), in order
    for each class: all shared ones, those of the prefix that brought the class into this
    group, and those that brought it into earlier groups.  Pairs that met earlier are left
    out.  left: if given, only pairs of one class marked in it and one that isn't count.
    """
    (flat, owner), k = grams, len(n)
    enough = lambda overlap: 100 * overlap >= percent * (n[:, None] + n[None, :] - overlap)
    # Length and position: only what follows the other's first n-gram can be shared.
    ends = np.cumsum(np.bincount(owner, minlength=k))
    sets = np.split(flat, ends[:-1])
    lowest = np.array([s[0] for s in sets])
    rest = np.stack([len(s) - np.searchsorted(s, lowest) for s in sets])
    pairs = enough(np.minimum(rest, rest.T))
    # Suffix: so do the counts in each of 16 slices of the n-grams.
    part = (mix(flat.view(np.uint64)) >> np.uint64(60)).astype(np.int64)
    slices = np.bincount(owner * 16 + part, minlength=16 * k).reshape(-1, 16)
    pairs &= enough(sum(np.minimum(slices[:, None, i], slices[None, :, i]) for i in range(16)))
    if left is not None:
        pairs &= left[:, None] != left[None, :]
    np.fill_diagonal(pairs, False)
    if pairs.any():
        pairs &= (_common(*here, k) > 0) & (_common(*before, k) == 0)
    alive = np.flatnonzero(pairs.any(axis=1))
    if len(alive):
        place = np.full(k, -1)
        place[alive] = np.arange(len(alive))
        some = place[owner] >= 0
        overlap = np.zeros((k, k), dtype=np.int64)
        overlap[np.ix_(alive, alive)] = _common(flat[some], place[owner[some]], len(alive))
        pairs &= enough(overlap)
    return pairs


def _stars(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of each class's connected set."""
    root, seen = ids.copy(), np.zeros(len(ids), dtype=bool)
    for i in np.argsort(ids):
        if not seen[i]:
            member = np.zeros(len(ids), dtype=bool)
            edge = member.copy()
            edge[i] = True
            while edge.any():
                member |= edge
                edge = links[edge].any(axis=0) & ~member
            seen |= member
            root[member] = ids[i]
    return root


def _verify(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, n, size = (table.column(c).to_numpy() for c in ("id", "n", "size"))
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        left = None if one == two else table.column("own").to_numpy() == one
        links = linked(n, *[_listed(table.column(c)) for c in ("grams", "here", "before")], percent, left)
        some = links.any(axis=1)
        return pa.table({"id": ids[some], "root": _stars(links, ids)[some], "links": (links @ size)[some]})
    return run


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """Link texts whose n-gram sets have a Jaccard similarity of percent / 100.

    Returns one row per row of `docs`: the id column, n_shingles (distinct
    n-grams), component_id (the smallest id that links reach, its own
    included) and n_links (texts linked directly).  NULL and wordless texts
    have no n-grams and link with nothing.  Repeated rows stay; rows that share
    an id count as one document.  Other columns are ignored.  Ids are integers.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngram-join")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(rows.mapInArrow(_describe(width), "id long, n long, s1 long, s2 long"), "described")
    total = described.agg(F.sum("n")).first()[0] or 0
    bits = min(_BUCKET_BITS, max(0, (total // BUCKET_NGRAMS).bit_length()))

    shared = (
        rows.where("id is not null and text is not null")
        .mapInArrow(_post(width, bits), "bucket long, grams binary, ids binary")
        .groupBy("bucket").applyInArrow(_shared, "id long, gram long")
    )
    classes = described.where("s1 is not null").groupBy("s1", "s2").agg(F.min("id").alias("rep"), F.count("*").alias("size"))
    # The prefix holds n - least + 1 n-grams, where least is the smallest overlap
    # that a similar set can have; unshared ones take the first places.
    least = F.expr(f"({percent} * n + 99) div 100")
    candidates = stored(
        shared.groupBy("id").agg(F.sort_array(F.collect_list("gram")).alias("grams"))
        .join(described, "id")
        .withColumn("open", (F.size("grams") - least + 1).cast("int")).where("open > 0")
        .join(classes, ["s1", "s2"])
        .groupBy("rep").agg(*[F.first(c).alias(c) for c in ("n", "size", "open", "grams")])
        .withColumnRenamed("rep", "id"), "candidates")

    # Near copies share most of their prefixes.  Every n-gram joins the group of the lowest
    # n-gram found beside it, so that a class is sent to few groups and not to one for each
    # n-gram of its prefix.
    prefix = candidates.select("id", F.size("grams").alias("held"), F.col("grams")[0].alias("lowest"), F.explode(F.slice("grams", F.lit(1), F.col("open"))).alias("gram"))
    lists = prefix.groupBy("gram").agg(F.count("*").alias("length"), F.min("lowest").alias("group")).where("length > 1")
    grouped = stored(prefix.join(lists, "gram").groupBy("id", "held").agg(F.collect_list(F.struct("group", "gram")).alias("joint")), "grouped")
    members = grouped.select("id", "held", F.explode(F.array_distinct("joint.group")).alias("group"))
    blocks = F.ceil(F.greatest(F.col("length") / BLOCK_CLASSES, F.col("total") / BLOCK_NGRAMS)).cast("int")
    of_groups = lambda chosen: F.transform(F.filter("joint", chosen), lambda j: j["gram"])
    met = (
        members.join(members.groupBy("group").agg(F.count("*").alias("length"), F.sum("held").alias("total")), "group")
        .withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "group", "own", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .join(candidates.drop("open").join(grouped.drop("held"), "id"), "id")
        .withColumn("here", of_groups(lambda j: j["group"] == F.col("group")))
        .withColumn("before", of_groups(lambda j: j["group"] < F.col("group"))).drop("joint")
    )
    links = stored(met.groupBy("group", "one", "two").applyInArrow(_verify(percent), "id long, root long, links long"), "links")

    roots = component_roots(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    labels = stored(
        classes.join(roots.withColumnRenamed("node", "rep"), "rep", "left")
        .join(counts.withColumnRenamed("id", "rep"), "rep", "left")
        .select("s1", "s2", F.coalesce("root", "rep").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("links")), "labels")
    return described.join(labels, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("root", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
