"""The tree of shared openings of conversations.

A node stands for a sequence of turns with which one conversation or more begins; the
root is the empty sequence.  Training on a node's turns once, and not once for each
conversation, saves the tokens that the tree reports.

Turns get an id from a digest of their role and text.  A conversation's turn ids fill
BLOCK columns, and Spark's ROLLUP over these columns aggregates all its openings
together.  A longer conversation goes on in further rows of such columns, keyed by the
node where the row before ended, so that one ROLLUP covers conversations of any length.

Sums over subtrees come from the same ROLLUP.  Each node belongs to its member with the
smallest id; then a subtree has the nodes of all its members, but for those nodes of
the top's own conversation that lie above it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelcast.sources.zones import new_run_dir

#: Turn-id columns of one row.
BLOCK = 4
#: Conversation ids that are joined to one text before they are hashed in order.
CHUNK_IDS = 1024
_DIGEST = 16
_ROOT = bytes(_DIGEST)
_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_TURN_TYPE = "struct<id: binary, words: int>"


def _short_digest(data: Column) -> Column:
    return F.substring(F.unhex(F.sha2(data, 256)), 1, _DIGEST)


def _turn_id(role: Column, text: Column) -> Column:
    """The length in front tells where the role ends."""
    return _short_digest(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))


def _fill_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of turn-id columns from turns sorted by conversation and place.

    Only the open row is kept between batches, so a conversation may have any length."""
    conv, key, depth, turns, done = None, _ROOT, 0, [], []

    def close(last: bool) -> None:
        nonlocal key, depth, turns
        end = hashlib.sha256(key + b"".join(t["id"] for t in turns)).digest()[:_DIGEST] if turns else key
        done.append((conv, depth, key, end if last else None, *turns, *[None] * (BLOCK - len(turns))))
        key, depth, turns = end, depth + len(turns), []

    def batch() -> pa.RecordBatch:
        turn = pa.struct([("id", pa.binary()), ("words", pa.int32())])
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[turn] * BLOCK]
        columns = list(zip(*done)) if done else [[]] * len(types)
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv", "above", "key", "end", *_TURNS])

    for rows in batches:
        for c, id_, words in zip(*(rows.column(i).to_pylist() for i in range(3))):
            if c != conv:
                if conv is not None:
                    close(last=True)
                conv, key, depth = c, _ROOT, 0
            if id_ is not None:
                if len(turns) == BLOCK:
                    close(last=False)
                turns.append({"id": id_, "words": words})
        yield batch()
    if conv is not None:
        close(last=True)
        yield batch()


def _roll_up(rows: DataFrame, totals: str) -> DataFrame:
    """`totals` of every node: its digest `node`, that of its parent, its depth and the
    words of its last turn.  Spark numbers ROLLUP's grouping sets by the columns left out."""
    turns = ", ".join(_TURNS)
    sets = rows.sparkSession.sql(
        f"SELECT above, key, {turns}, {BLOCK} - bit_count(grouping_id()) AS level, {totals} FROM {{rows}} GROUP BY above, key, ROLLUP({turns})", rows=rows)
    ids = [F.coalesce(F.col(t)["id"], F.lit(b"")) for t in _TURNS]
    last = F.get(F.array(*_TURNS), F.col("level") - 1)
    upper = F.concat("key", *[F.when(F.col("level") > i, id_).otherwise(F.lit(b"")) for i, id_ in enumerate(ids, 1)])
    # Rows of short conversations have groups beyond their last turn, and a row's empty
    # opening is the last node of the row before.
    real = sets.where(last.isNotNull() | ((F.col("level") == 0) & (F.col("above") == 0)))
    return real.select(
        F.when(F.col("level") == 0, F.col("key")).otherwise(_short_digest(F.concat("key", *ids))).alias("node"),
        F.when(F.col("level") == 1, F.col("key")).when(F.col("level") > 1, _short_digest(upper)).alias("parent"),
        (F.col("above") + F.col("level")).cast("long").alias("depth"),
        F.coalesce(last["words"], F.lit(0)).alias("words"),
        *sets.columns[BLOCK + 3 :])


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from chunks sorted by node and place."""
    node, digest = None, None
    for rows in batches:
        done = []
        for n, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            if n == node:
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = n, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def _end_digests(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their ids.  A digest must be
    taken in order, so one task reads a node's ids, as few long texts and never at once."""
    ends = rows.where("end IS NOT NULL").groupBy(F.col("end").alias("node"), F.floor(F.col("conv") / CHUNK_IDS).alias("chunk"))
    texts = ends.agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ordered = texts.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return ordered.mapInArrow(_hash_in_order, "node binary, ends_sha256 string")


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree of all conversations' openings.

    `turns` has conv_id (an integer), turn (its place; NULL comes first), role and text;
    other columns don't matter.  NULL roles and texts count as empty.  Turns at the same
    place go in the fixed order of their digests; repeated rows are turns of their own.
    `conversations` may list ids (conv_id) of conversations without turns, which belong
    to the root alone.  Rows without a conv_id take no part; without conversations there
    are no nodes.

    Columns: conv_id (the smallest id among the node's members, the conversations that
    begin with it), depth (number of turns), parent_conv_id (the parent's conv_id; NULL
    for the root), n_convs (members), n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (over its subtree, each node's words in its last turn, times
    its members but one) and ends_sha256 (of the comma-joined ids of members that end
    there, in ascending order).  conv_id and depth together name a node.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), _turn_id(role, text).alias("id"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        F.col("turn").alias("place"))
    if conversations is not None:
        slim = slim.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")), allowMissingColumns=True)
    folder = new_run_dir(spark, "opening-tree")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    in_order = slim.repartition("conv").sortWithinPartitions("conv", "place", "id").select("conv", "id", "words")
    columns = ", ".join(f"{t} {_TURN_TYPE}" for t in _TURNS)
    rows = stored("rows", in_order.mapInArrow(_fill_rows, f"conv long, above int, key binary, end binary, {columns}"))

    nodes = stored("nodes", _roll_up(rows, "min(conv) AS conv_id, count(*) AS n_convs"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, "node", "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    known = stored("known", known.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0))))
    own = known.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    below = _roll_up(rows.join(own, "conv", "left"), "sum(saved) AS saved_below, sum(leaves) AS n_leaves").select("node", "saved_below", "n_leaves")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.join(below, "node").join(parents, "parent", "left").join(_end_digests(rows), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
            (F.coalesce("saved_below", F.lit(0)) - F.col("saved_above")).cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
    )
