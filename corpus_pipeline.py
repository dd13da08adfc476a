"""A document table cleaned and encoded for training, one written stage after another.

Each stage takes what the stage before kept, as read back from Parquet, and
returns whole rows: (session, documents, folder of the source tables) -> table.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.llm import decontaminate, language_id, near_duplicates, personal_data, segmentations
from storepulse.llm.common import read_table, spare_names, tokenizer_bytes
from storepulse.session import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach: null, letterless or rejected texts."""
    model = language_id.fit_language_model(language_id.training_rows(docs))
    return language_id.identify(docs, model).where("not rejected").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    # Only the first of a class can be kept, so most rows leave before any shuffle.
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    order = Window.partitionBy("class_id", F.when(F.col("class_id").isNull(), F.xxhash64("text"))).orderBy("text", *[c for c in docs.columns if c != "text"])
    (place,) = spare_names(first, "place")
    return first.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents; all others stay as they are."""
    found = decontaminate.find_phrases(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated()).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as sampled piece segmentations; the texts themselves decode from those."""
    return segmentations.segment(docs, tokenizer_bytes()).drop("decoded", "text")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs, out = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
