"""Opening tree, hard negatives and sequence packing against plain Python."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelcast.llm import conversation_tree, hard_negatives, sequence_packing
from parcelcast.llm.queries import tokenizer_file
from tests.llm import plain


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: copies, shared openings, long ones, odd turns and one without turns."""
    rng = random.Random(5)
    turn = lambda n: ("user" if n % 2 else "assistant", f"word {n} " * (n % 4))
    out = {i: [turn(rng.randrange(3)) for _ in range(rng.randrange(1, 7))] for i in range(60)}
    out |= {i: [turn(1)] * 21 for i in range(60, 90)} | {i: [turn(1)] * 20 + [turn(i)] for i in range(90, 95)}
    out |= {95: [("a", "bc")], 96: [("ab", "c")], 97: [("", "")], 2**40: [turn(0)], -3: [turn(2)] * 9}
    return out


def test_opening_tree_matches_plain_python(spark, conversations, monkeypatch):
    monkeypatch.setattr(conversation_tree, "CHUNK_IDS", 7)
    rows = [(c, 2 * i if i else None, *t, 1) for c, turns in conversations.items() for i, t in enumerate(turns)]
    rows = [(c, at, role or None, text or None, n) for c, at, role, text, n in rows] + [(None, 0, "user", "no id", 1)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 500]], "conv_id long")
    found = tuples(conversation_tree.opening_tree(turns, ids))
    assert len(found) == len(set(found)) and set(found) == plain.opening_tree(conversations | {500: []})


def test_opening_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.opening_tree(turns).count() == 0


@pytest.mark.parametrize("block_rows, group_anchors", [(2048, 65_536), (40, 7)])
def test_hard_negatives_match_plain_python(spark, monkeypatch, block_rows, group_anchors):
    """Clusters, copies, zero and opposite vectors, norms of any size."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group_anchors)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 8))
    rows = []
    for i in range(400):
        vector = centres[i % 5] + rng.normal(size=8) * 0.3
        if i % 11 == 0:
            vector = centres[i % 5] * (-1 if i % 2 else 1)
        rows.append((i, int(rng.integers(3)), (vector * 10.0 ** (i % 3) * (i % 50 != 49)).tolist()))
    odd = [(1000, None, [1.0] * 8), (1002, 1, None), (1005, 1, [float("nan")] * 8), (1010, 2, [1.0, None]), (1015, 2, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    df = spark.createDataFrame([(i, v, label, 0) for i, label, v in rows + odd], "vec_id long, embedding array<double>, label int, block int").repartition(3)
    found = tuples(hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0))
    expected = plain.hard_negatives(rows, lambda i: i % 5 == 0)
    assert len(expected) > 500 and len(found) == len(set(found)) and set(found) == expected


def test_hard_negatives_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [], 2)], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("capacity", [1024, 30])
def test_packed_pieces_are_whole_and_fill_sequences(spark, docs, texts, capacity):
    file = tokenizer_file("byte_bpe_50k.json")
    rows = sequence_packing.pack_sequences(docs.union(docs.where("doc_id = 0")), file, 2, capacity).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(file), defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == set(texts)
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        cut = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        expected = [(p, a, b - a, plain.ids_checksum(ids[a:b])) for p, (a, b) in enumerate(zip(cut, cut[1:]))]
        assert sorted(tuple(r)[1:5] for r in by_doc[i]) == sorted(expected * (2 if i == 0 else 1))
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    total = sum(r["length"] for r in rows)
    assert len(by_sequence) <= 1.05 * total / capacity + 2


def test_plan_uses_few_sequences():
    """Lengths that fill sequences exactly, and evenly spread ones."""
    pairs = {700: 5000, 324: 5000, 600: 300, 424: 300}
    assert sequence_packing.plan_sequences(pairs, 1024).n_sequences == 5300
    spread = {length: 100 for length in range(1, 1025)}
    plan = sequence_packing.plan_sequences(spread, 1024)
    assert plan.placed == spread and plan.n_sequences <= 1.01 * sum(100 * n for n in spread) / 1024


def test_word_look_up_equals_the_tokenizer():
    file = tokenizer_file("byte_bpe_50k.json")
    odd = ["a  b", "x  y 　 z", "  lead", "\n\n a\t\tb \n", "<|endoftext|> hi <|endoftext|>x", "it's don't'll   q", "", "é à  à\u0085 b", "end   ", " ", "1 22  333  x", "日本 語 "]
    with open(file, encoding="utf-8") as f:
        words = sequence_packing.TextTokenizer(f.read())
    tokenizer = Tokenizer.from_file(file)
    for some in (odd, odd[::-1] + odd):
        ids, size = words.encode(pa.array(some))
        assert [x.tolist() for x in np.split(ids, np.cumsum(size)[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_packing_an_empty_table(docs):
    assert sequence_packing.pack_sequences(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), 2).count() == 0
