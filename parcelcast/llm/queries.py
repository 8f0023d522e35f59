"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder with documents.parquet, benchmark.parquet,
labels.parquet and pages.parquet, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.benchmark_overlap import measure_overlap
from parcelcast.llm.curve_shards import read_shards, write_shards
from parcelcast.llm.line_quality import clean_lines
from parcelcast.llm.ngram_join import similar_texts
from parcelcast.llm.page_text import extract_pages
from parcelcast.llm.personal_data import KINDS, find_personal_data, fit_spans
from parcelcast.llm.piece_sampling import encode_sampled
from parcelcast.llm.quality_model import THRESHOLD, fit_quality, held_out, score_quality
from parcelcast.llm.sequence_packing import pack_sequences
from parcelcast.llm.token_files import read_tokens, write_tokens
from parcelcast.sources.tables import read_table
from parcelcast.sources.zones import new_run_dir

N_SHARDS = 24
END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality counts and verdict of each document."""
    return clean_lines(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"lines.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_bad_lines", "lost_chars")])


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.9 on 3-word shingles."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans of each document, counted and listed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = F.col("personal")["spans"]
    fixed = F.filter(spans, lambda s: s["kind"].isin(*KINDS))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs, fit_spans(docs)).select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed(fixed), 256).alias("base_sha256"), listed(spans).alias("spans"))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled SentencePiece segmentation of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_sampled(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "pieces.*")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places, sizes and checksums of the documents in freshly written token files."""
    folder = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each page."""
    return extract_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in freshly written shards of equal row counts."""
    folder = new_run_dir(spark, "shards")
    write_shards(read_table(spark, data_dir, "documents"), folder, N_SHARDS)
    return read_shards(spark, folder).select(
        "doc_id", F.col("row_bytes").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in each document, and whether it counts as contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = F.col("overlap")["items"]
    return measure_overlap(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), "overlap.contaminated")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 1024 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)
