"""Corpus operators against plain Python, exact round trips and held-out accuracy."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelcast.llm import benchmark_overlap, curve_shards, license_scan, line_quality, ngram_join, page_text, personal_data, piece_sampling, quality_model, token_files
from parcelcast.llm.components import component_roots
from parcelcast.llm.queries import tokenizer_file
from parcelcast.llm.wordblocks import Block, HashSet, mix, stable_order
from tests.llm import plain


def rows_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_line_counts_match_plain_python(docs, texts):
    found = line_quality.clean_lines(docs).select(
        "doc_id", *[f"lines.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")])
    assert rows_of(found) == {i: plain.line_counts(t) for i, t in texts.items()}


def test_failing_lines_are_removed_and_bad_documents_rejected(spark):
    good = " ".join(f"word{i}" for i in range(60))
    menu = "Home | News | Sport | Weather"
    df = spark.createDataFrame([(1, f"{menu}\n{good}\nClick here"), (2, "\n".join([good, *[menu] * 40])), (3, good)], "doc_id long, text string")
    found = rows_of(line_quality.clean_lines(df).select("doc_id", "lines.clean_text", "lines.kept"))
    assert found == {1: (good + "\n", True), 2: (good + "\n", False), 3: (good, True)}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_texts_match_all_pairs(docs, texts, width, percent):
    assert rows_of(ngram_join.similar_texts(docs, width=width, percent=percent)) == plain.similar(texts, width, percent)


@pytest.mark.parametrize("bound, size", [("BLOCK_CLASSES", 3), ("BLOCK_NGRAMS", 200)])
def test_long_posting_lists_meet_in_blocks(spark, monkeypatch, bound, size):
    """Many near copies that all share n-grams, in blocks of about three."""
    monkeypatch.setattr(ngram_join, bound, size)
    common = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(common[:i % 50] + [f"u{i}"] + common[i % 50 :]) for i in range(40)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert rows_of(ngram_join.similar_texts(df, width=2, percent=90)) == plain.similar(texts, 2, 90)


def test_components_of_a_long_chain(spark):
    chain = list(range(0, 400, 2))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (1001, 1003)], "a long, b long")
    found = {r["node"]: r["root"] for r in component_roots(edges).collect()}
    assert found == {**dict.fromkeys(chain, 0), 1001: 1001, 1003: 1001}


def test_fixed_personal_data_matches_plain_python(docs, texts):
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs)).select("doc_id", "personal.spans", "personal.masked")
    for i, (spans, masked) in rows_of(found).items():
        fixed = [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"]) for s in spans if s["kind"] in personal_data.KINDS]
        assert fixed == plain.personal_spans(texts[i])
        assert masked == texts[i] if not spans else "@mail" not in masked


def test_addresses_in_long_runs_without_spaces():
    # Made-up addresses inside one very long word.
    text = "é" * 200_000 + " a@b.example " + "x" * 3000 + "@c.example"
    assert personal_data.fixed_spans(text) == plain.personal_spans(text)


def test_addresses_with_many_zeros_and_many_numbers():
    # Made-up texts: parts of an address may have any number of leading zeros.
    for text in ("x" + "0" * 5000 + ".0.0.1", "0" * 5000 + "10.0.0.1", "0" * 5000 + "256.0.0.1"):
        assert personal_data.fixed_spans(text) == plain.personal_spans(text)
    start = time.monotonic()
    assert len(personal_data._candidates("call 030 555-0123, " * 100_000)) == 100_000
    assert time.monotonic() - start < 30


def test_words_that_collide_modulo_powers_of_two(spark, scratch):
    """Two texts without a common word, whose polynomial hashes are equal modulo 2 ** 64."""
    one, other = ("".join(letters[bin(i).count("1") & 1] for i in range(1024)) for letters in ("ab", "ba"))
    df = spark.createDataFrame([(1, one), (2, other), (3, f"{one}\n{other}")], "doc_id long, text string").coalesce(1)
    texts = rows_of(df)
    assert rows_of(line_quality.clean_lines(df).select("doc_id", "lines.n_dup_lines")) == {1: (0,), 2: (0,), 3: (0,)}
    assert {i: r[1] for i, r in rows_of(ngram_join.similar_texts(df)).items()} == {1: 1, 2: 2, 3: 3}
    items = spark.createDataFrame([(7, one)], "item_id long, text string")
    assert {i: n for i, (n,) in rows_of(benchmark_overlap.measure_overlap(df, items).select("doc_id", "overlap.n_hit")).items()} == {1: 1, 2: 0, 3: 1}
    assert all(lossless for lossless, in rows_of(piece_sampling.encode_sampled(df, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "pieces.lossless")).values())
    file, folder = tokenizer_file("word_bpe_49k.json"), os.path.join(scratch, "tokens")
    token_files.write_tokens(df, folder, file, 2)
    tokenizer = Tokenizer.from_file(file)
    assert {i: c for i, (c,) in rows_of(token_files.read_tokens(spark, folder).select("doc_id", F.crc32("ids"))).items()} == {
        i: plain.ids_checksum([*tokenizer.encode(t, add_special_tokens=False).ids, 2]) for i, (t,) in texts.items()}


def test_announced_secrets_are_found(spark):
    """The model learns from votes alone that announced keys are personal data (made up here)."""
    rng = random.Random(3)
    key = lambda: "".join(rng.choice("abcdefghijkmnpqrstuvwxyz0123456789") for _ in range(28)) + "7x42"
    rows = [(i, f'set api token = "{key()}" and go on') for i in range(50)] + [(i, "river-side-walking-path-2-north") for i in range(50, 100)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = rows_of(personal_data.find_personal_data(df, personal_data.fit_spans(df)).select("doc_id", F.size("personal.spans")))
    assert all((n == (1,)) == (i < 50) for i, n in found.items())


def test_sampled_pieces_decode_exactly_and_repeat(spark, docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = piece_sampling.encode_sampled(docs, model).select("doc_id", "pieces.*")
    first = rows_of(encoded)
    assert all(lossless for *_, lossless in first.values())
    assert rows_of(piece_sampling.encode_sampled(docs.repartition(7), model).select("doc_id", "pieces.*")) == first
    decoded = rows_of(piece_sampling.decode_pieces(encoded, model).select("doc_id", "decoded"))
    assert {i: t for i, (t,) in decoded.items()} == texts


@pytest.mark.parametrize("word", [" under", "    if"])
def test_segmentations_follow_their_exact_distribution(word):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = piece_sampling.Pieces.load(f.read(), 0.5)
    n, usable = 20_000, set(pieces.ids.tolist())
    cost = {t.as_py().decode(): (i, pieces.cost[i]) for i, t in enumerate(pieces.text) if i in usable and t.as_py().decode() in word}

    def paths(at):
        if at == len(word):
            yield (), 0.0
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in cost:
                i, c = cost[word[at:end]]
                yield from (((i, *rest), c + d) for rest, d in paths(end))

    exact = {ids: np.exp(c) for ids, c in paths(0)}
    total = sum(exact.values())
    ids, size = piece_sampling.sample_pieces(pa.array([word[1:]] * n), mix(np.arange(n)), pieces)
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(size)[:-1]))
    assert len(exact) > 5 and set(drawn) <= set(exact)
    assert ("  " in word) == any(pieces.text[i].as_py() == b"  " for path in drawn for i in path)
    for path, weight in exact.items():
        share = weight / total
        assert abs(drawn[path] / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-3


def test_few_spans_are_hashed_to_find_pieces(texts, monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        pieces = piece_sampling.Pieces.load(f.read(), 0.5)
    some = pa.array([t for t in texts.values() if t][:50])
    hashed, hashes = [], Block.hashes
    monkeypatch.setattr(Block, "hashes", lambda self, start, end: hashed.append(len(start)) or hashes(self, start, end))
    ids, size = piece_sampling.sample_pieces(some, mix(np.arange(len(some))), pieces)
    assert piece_sampling.join_pieces(ids, size, pieces).equals(some)
    few = sum(hashed)
    monkeypatch.setattr(pieces, "outlines", np.ones_like(pieces.outlines))
    hashed.clear()
    again, _ = piece_sampling.sample_pieces(some, mix(np.arange(len(some))), pieces)
    assert np.array_equal(ids, again) and few < 0.5 * sum(hashed)


@pytest.mark.parametrize("crowded", [1, 5, 40])
def test_hash_sets_find_all_their_values_and_no_others(crowded):
    draw = np.random.default_rng(3)
    buckets = np.append(draw.integers(0, 1 << 20, 300, np.uint64), np.uint64((1 << 20) - 1))
    values = np.unique((np.repeat(buckets, crowded) << np.uint64(44)) + draw.integers(0, 1 << 44, 301 * crowded, np.uint64))
    asked = np.concatenate([values, values + np.uint64(1), values - np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    at, place = HashSet(values[::-1]).find(asked)
    assert at.tolist() == np.flatnonzero(np.isin(asked, values)).tolist() and np.array_equal(values[place], asked[at])
    assert [len(x) for x in HashSet(values[:0]).find(asked)] == [0, 0]


@pytest.mark.parametrize("limit", [50, 70_000, 2**32])
def test_stable_order_sorts_as_numpy_does(limit):
    numbers = np.random.default_rng(4).integers(0, limit, 5000)
    assert np.array_equal(stable_order(numbers), np.argsort(numbers, kind="stable"))


def test_token_files_round_trip(spark, docs, texts, scratch):
    file, folder = tokenizer_file("word_bpe_49k.json"), os.path.join(scratch, "tokens")
    token_files.write_tokens(docs, folder, file, 2)
    found = rows_of(token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids")))
    tokenizer, start, expected = Tokenizer.from_file(file), 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), plain.ids_checksum(ids))
        start += len(ids)
    assert found == expected


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    lengths = token_files.code_lengths(counts, 5)
    assert lengths.max() <= 5 and sum(2.0 ** -lengths) == 1
    assert (np.diff(lengths) <= 0).all()  # rarer ids have longer words


def test_licenses_are_matched_and_inherited(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", "nothing here"), ("a/b/LICENSE.md", "Licensed under CC BY 4.0"),
        ("a/y.txt", None), ("z/x.txt", ""), ("a/own.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"), (None, "no path"), ("ab/x.txt", "no parent"),
        ("r/LICENSE-MIT", "Released under the MIT License."), ("r/src/x.rs", "fn main() {}"), ("u/UNLICENSE.txt", "Licensed under CC BY 4.0"), ("u/x", ""),
        ("n/noticeable.txt", "Released under the MIT License."), ("n/x", ""),
    ]
    df = spark.createDataFrame(rows, "path string, text string").withColumn("license", F.lit("old"))
    found = rows_of(license_scan.scan_licenses(df).select("path", "license", "license_from"))
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("CC-BY-4.0", "a/b/LICENSE.md"), "a/b/LICENSE.md": ("CC-BY-4.0", "a/b/LICENSE.md"),
        "a/y.txt": ("MIT", "a/LICENSE"), "z/x.txt": (None, None), "a/own.txt": ("Apache-2.0", "a/own.txt"), None: (None, None), "ab/x.txt": (None, None),
        "r/LICENSE-MIT": ("MIT", "r/LICENSE-MIT"), "r/src/x.rs": ("MIT", "r/LICENSE-MIT"), "u/UNLICENSE.txt": ("CC-BY-4.0", "u/UNLICENSE.txt"),
        "u/x": ("CC-BY-4.0", "u/UNLICENSE.txt"), "n/noticeable.txt": ("MIT", "n/noticeable.txt"), "n/x": (None, None)}


def test_licence_similarity_does_not_depend_on_the_number_of_files(spark):
    """Everyday words around a notice weigh little, however many files there are."""
    notice = "This project is released under the MIT License"
    found = []
    for n in (1_000, 100_000):
        text = F.when(F.col("id") % 500 == 0, notice).when(F.col("id") % 5 == 0, "a project of the town").otherwise("this is under the bridge")
        files = spark.range(n).select(F.col("id").cast("string").alias("path"), text.alias("text"))
        found.append(license_scan.scan_licenses(files).where("path = '0'").select("license", "similarity").first())
    assert [r["license"] for r in found] == ["MIT", "MIT"]
    assert found[0]["similarity"] > 0.9 and abs(found[0]["similarity"] - found[1]["similarity"]) < 0.01


def test_versions_and_full_texts_of_licences(spark):
    full = {file.stem: file.read_text() for file in license_scan.TEXTS.glob("*.txt")}
    header = ("/*\n * Copyright Ann Lee\n *\n * This {} is free software; you can redistribute it and/or modify it\n * under the terms of the GNU {}General Public License\n"
              " * as published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.\n *\n */\n\nint main() { return 0; }\n")
    header = header.replace("{ return 0; }", "{{ return 0; }}")
    texts = {
        **{name: [f"Copyright 2020 Ann Lee\n\n{text}"] for name, text in full.items()},
        "GPL-2.0-or-later": [header.format("program", "", "2")], "LGPL-2.1-or-later": [header.format("library", "Lesser ", "2.1")],
        "AGPL-3.0-or-later": [header.format("program", "Affero ", "3")], "GPL-1.0-or-later": ["This work is licensed under the GNU General Public License"],
        "AGPL-3.0-only": [full["GPL-3.0-only"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)], "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0"],
    }
    texts["GPL-2.0-only"].append("This work is licensed under the GNU General Public License, version 2")
    texts["GPL-3.0-only"].append("This work is licensed under version 3 of the GNU General Public License.")
    rows = [(f"{i}/{name}", text) for name, some in texts.items() for i, text in enumerate(some)]
    found = rows_of(license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).select("path", "license"))
    assert found == {path: (path[2:],) for path, _ in rows}


def test_quality_of_held_out_documents(spark, sf_medium):
    docs, labels = (spark.read.parquet(os.path.join(sf_medium, f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality_model.fit_quality(docs, labels)
    scored = quality_model.score_quality(docs, model).where(quality_model.held_out()).join(labels, "doc_id").select("score", "quality").collect()
    right = [(r["score"] >= quality_model.THRESHOLD) == (r["quality"] == 1) for r in scored]
    assert len(right) > 30 and np.mean(right) > 0.93


def test_quality_without_labels_and_of_odd_texts(docs, texts):
    empty = docs.select("doc_id", F.lit(1).alias("quality")).limit(0)
    scores = rows_of(quality_model.score_quality(docs, quality_model.fit_quality(docs, empty)).select("doc_id", "score"))
    assert set(scores.values()) == {(0.5,)} and len(scores) == len(texts)


def test_main_text_of_pages(spark):
    # Made-up pages of one host; the last lacks the winning container.
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
            '<div class="story s{0}"><h1>Head {0}</h1><p>Fish &amp; <b>chips</b>\n  are&nbsp;good {1}</p><script>var a="</p>";</script>'
            '<div class="comments"><p>First! {1}</p></div></div><footer>&copy; us</footer></body></html>')
    rows = [(i, f"http://A.example/{i}", page.format(i, "and plenty " * 9)) for i in range(5)]
    rows += [(5, "http://a.example/x", "<p>Just this</p>"), (6, None, None), (7, "", ""), (8, "http://a.example/y", "<nav>Menu</nav>")]
    found = rows_of(page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "main_text"))
    expected = {i: (f"Head {i} Fish & chips are good" + " and plenty" * 9,) for i in range(5)}
    assert found == {**expected, 5: ("Just this",), 6: ("",), 7: ("",), 8: ("",)}


def own_text(page):
    blocks = page_text.text_blocks_of(page)
    return page_text.main_text(blocks, page_text.best_path(blocks))


def test_all_parts_of_an_article_are_kept():
    # Made-up pages whose text lies in containers of different classes.
    lead, text = "A short lead. " * 3, "Then the long text goes on. " * 20
    page = f'<body><p>Site name</p><article><h1>Title</h1><div class="lead">{lead}</div><div class="text">{text}</div></article></body>'
    assert own_text(page) == f"Title {lead}{text}".strip()
    page = f'<body><p>Site name</p><div class="post"><section class="a">{text}</section><section class="b">{text[:300]}</section></div></body>'
    assert own_text(page) == f"{text}{text[:300]}".strip()


def test_pages_without_optional_end_tags_are_read_to_the_end():
    # Made-up pages.
    assert own_text('<body><p>Before <embed src="film.swf"> and after</p><p>The end</p></body>') == "Before and after The end"
    assert own_text('<html><head><meta charset="utf-8"><title>T</title><style>p{}</style><body><p>All of it</p></body></html>') == "All of it"
    assert own_text("<head><title>T</title><script>x</script><p>All of it</p>") == "All of it"


def test_marked_containers_with_the_main_text_are_kept():
    # Made-up pages.
    text, other = "The long text goes on. " * 20, "Some more words. " * 9
    for start in ('div id="content" class="with-sidebar"', 'div class="elementor-widget-container"', 'div class="sidebar"', 'div class="content-sidebar-wrap"'):
        assert own_text(f'<body><{start}><p>{text}</p></div><div class="comments"><p>{text * 2}</p></div></body>') == text.strip()
        assert own_text(f'<body><{start}><article><p>{other}</p></article></div><div class="site-footer"><p>Not this</p></div></body>') == other.strip()
    assert own_text(f'<body><article><p>{other}</p></article><div class="site-footer"><p>{text}</p></div></body>') == other.strip()
    page = '<article><p>{}</p><section class="related-work"><p>{}</p></section><div class="{}"><p>{}</p></div></article>'
    for aside in ("related-posts", "sidebar", "mw-navigation", "td-footer-wrapper", "comments-area", "widget"):
        assert own_text(page.format(text, other, aside, "Not this")) == (text + other).strip()


def test_articles_in_forms_and_with_misleading_attributes_are_read():
    # Made-up pages.
    text, other = "The long text goes on. " * 20, "Some more words. "
    form = f'<body><form id="aspnetForm" action="./"><input type="hidden" name="state"><div class="page"><p>{text}</p></div><form><p>{other}</p></form></form></body>'
    assert text.strip() in own_text(form)
    for attributes in ('data-title="The hidden truth"', 'class="prose hidden lg:block"', 'data-state=hidden'):
        assert own_text(f"<body><article {attributes}><p>{text}</p></article></body>") == text.strip()
    for attributes in ('data-role="comment"', "data-id='sidebar'", 'aria-hidden="false"'):
        assert own_text(f"<body><article><p>{text}</p><div {attributes}><p>{other}</p></div></article></body>") == (text + other).strip()
    for start in ("div hidden", "div style='color: red; display: none'", "section aria-hidden=true", 'form action="/search"'):
        assert own_text(f"<body><article><p>{text}</p><{start}><p>{other}</p></{start.split()[0]}></article></body>") == text.strip()


def test_shards_are_whole_and_even(spark, docs, texts, scratch):
    folder = os.path.join(scratch, "shards")
    curve_shards.write_shards(docs.union(docs.where("doc_id = 0")), folder, 7)
    rows = curve_shards.read_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*texts, 0])
    assert all(r["text"] == texts[r["doc_id"]] and r["row_bytes"] == 8 + len((r["text"] or "").encode()) for r in rows)
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    files = [set(curve_shards.read_shards(spark, folder).where(F.col("shard") == s).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]) for s in range(7)]
    assert all(files) and len(set.union(*files)) == sum(map(len, files))  # no file has rows of two shards


def test_neighbours_on_the_curve_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = curve_shards.hilbert_index(list(grid.T), 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("part_bytes", [16 << 20, 300])
def test_benchmark_overlap_matches_plain_python(spark, docs, texts, part_bytes, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "PART_BYTES", part_bytes)
    long = [t for t in texts.values() if t and len(t) > 500]
    items = {1: " ".join(long[0].split()[5:25]), 2: "two words", 3: None, 4: "...", 5: " ".join(long[3].split()[:13]), 10: long[5].upper(), 6: "one", 7: "b c a"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = rows_of(benchmark_overlap.measure_overlap(docs, benchmark).select("doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items"))
    assert found == {i: plain.overlap(t, items) for i, t in texts.items()}


def test_empty_tables(spark, docs, scratch):
    none, model = docs.limit(0), tokenizer_file("piece_bpe_32k.model")
    bench = none.select(F.col("doc_id").alias("item_id"), "text")
    token_files.write_tokens(none, os.path.join(scratch, "t"), tokenizer_file("word_bpe_49k.json"), 2)
    curve_shards.write_shards(none, os.path.join(scratch, "s"), 5)
    results = [
        line_quality.clean_lines(none), ngram_join.similar_texts(none), personal_data.find_personal_data(none, personal_data.fit_spans(none)),
        piece_sampling.encode_sampled(none, model), token_files.read_tokens(spark, os.path.join(scratch, "t")),
        license_scan.scan_licenses(none.withColumn("path", F.lit("a/b"))),
        quality_model.score_quality(none, quality_model.fit_quality(none, none.withColumn("quality", F.lit(1)))),
        page_text.extract_pages(none.select("doc_id", F.col("text").alias("url"), F.col("text").alias("html"))),
        curve_shards.read_shards(spark, os.path.join(scratch, "s")), benchmark_overlap.measure_overlap(none, bench),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert benchmark_overlap.measure_overlap(docs, bench).where("overlap.n_hit > 0").count() == 0


def test_held_out_rule(docs, texts):
    found = rows_of(docs.select("doc_id", quality_model.held_out()))
    assert found == {i: (zlib.crc32(str(i).encode()) % 5 == 0,) for i in texts}
