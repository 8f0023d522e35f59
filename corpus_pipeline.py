"""A training corpus from raw documents, in stages.

`run` applies STAGES to documents.parquet of a data folder.  Each stage is a function of
(spark, docs, data_dir); its result is written as Parquet to the shared folder and read
again as the next stage's input, so a lost executor repeats part of one stage at most.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcast.llm.benchmark_overlap import measure_overlap
from parcelcast.llm.ngram_join import similar_texts
from parcelcast.llm.personal_data import find_personal_data, fit_spans
from parcelcast.llm.piece_sampling import encode_sampled
from parcelcast.llm.quality_model import THRESHOLD, fit_quality, score_quality
from parcelcast.llm.queries import tokenizer_file
from parcelcast.sources.tables import read_table
from parcelcast.sources.zones import new_run_dir

#: Near copies share four fifths of their five-word shingles.
SHINGLE_WORDS, SHINGLE_PERCENT = 5, 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat both id and text one stays.  Texts without words, and rows
    without an id, are nobody's near copy.
    """
    groups = similar_texts(docs, width=SHINGLE_WORDS, percent=SHINGLE_PERCENT)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = measure_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~F.col("overlap")["contaminated"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    found = find_personal_data(docs, fit_spans(docs))
    masked = found.withColumn("text", F.col("personal")["masked"])
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of a sampled segmentation of each document."""
    return encode_sampled(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "source", "lang", "pieces.*")


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus of the documents in `data_dir`."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
