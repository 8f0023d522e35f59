"""The corpus pipeline, stage by stage, on the smallest tables."""

import os

import corpus_pipeline
from tests.llm import plain


def test_stages_take_effect(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    benchmark = {r["item_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf_small, "benchmark.parquet")).collect()}
    given = docs.union(docs.limit(3)).cache()
    texts = {r["doc_id"]: r["text"] for r in given.collect()}

    good = corpus_pipeline.keep_good_texts(spark, given, sf_small)
    assert good.columns == docs.columns and 0 < good.count() < given.count()

    groups = plain.similar(texts, 5, 80)
    apart = corpus_pipeline.drop_near_copies(spark, given, sf_small)
    assert sorted(r["doc_id"] for r in apart.collect()) == sorted({root for _, root, _ in groups.values()})

    clean = {r["doc_id"] for r in corpus_pipeline.drop_benchmark_texts(spark, given, sf_small).collect()}
    for i, text in texts.items():
        n_words, n_hit, _ = plain.overlap(text, benchmark)
        assert (i in clean) == (n_hit == 0 or 20 * n_hit < n_words)

    masked = corpus_pipeline.mask_personal_data(spark, given, sf_small).collect()
    assert len(masked) == given.count() and all(r["n_chars"] == len(r["text"]) for r in masked)
    assert not any(kind == 0 for r in masked for _, kind, _ in plain.personal_spans(r["text"]))


def test_pipeline_runs_from_documents_to_pieces(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    assert result.where("lossless and n_pieces > 0").count() == result.count() > 0
