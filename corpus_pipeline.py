"""Turn raw documents into an ordered training corpus.

Each stage takes the documents that the one before it kept, in the same
columns; the last one returns them in training order. The stages can be run
one by one with their results stored in between, which is what ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import find_contained
from tidemark.llm.near_duplicates import near_duplicate_groups
from tidemark.llm.quality import quality_score, train_on_labels
from tidemark.llm.secrets import find_secrets, labelled_strings, redact, train_ratios
from tidemark.llm.source_mix import mix_sources, training_order
from tidemark.llm.text import read
from tidemark.session import work_dir

MIN_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, scores below ``MIN_QUALITY``."""
    model = train_on_labels(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat an id one stays, that with the first text by code
    point. Rows without an id all stay.
    """
    kept = near_duplicate_groups(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first = docs.join(kept, "doc_id", "left_semi").withColumn("_place", place).where("_place = 1").drop("_place")
    return first.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = find_contained(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    clean = redact(find_secrets(docs, train_ratios(labelled_strings(docs))))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, in whole documents, and sort the texts by training position."""
    return training_order(mix_sources(docs, whole=True))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each stored before the next reads it."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
