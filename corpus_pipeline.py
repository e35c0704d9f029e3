"""From raw documents to a weighted training mix, in five stages.

Each stage takes ``(spark, docs, root)``, works on all documents that the stage
before it kept, and returns the documents it keeps, with the same columns; the
last adds how much of each document the mix takes, so its result is the corpus to
train on.  Every stage's result is written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlake.llm.decontaminate import without_benchmark
from pitlake.llm.language import UNKNOWN, held_out, identify
from pitlake.llm.line_dedup import remove_repeated_lines
from pitlake.llm.mixing import mix_sources
from pitlake.llm.near_dups import near_duplicates
from pitlake.session import Workspace

# Below this posterior probability a text belongs to no language the model knows.
SURE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text is in one of the labelled languages with some certainty."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    found = identify(spark, rows, docs.where(~held_out(F.col("doc_id"))))
    return found.where((F.col("language.pred") != UNKNOWN) & (F.col("language.score") >= SURE)).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut later copies of repeated lines; documents of which nothing remains go."""
    cut = remove_repeated_lines(spark, docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text").rlike(r"\S"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and of repeated rows one.

    Documents without an id belong to no group and stay.
    """
    groups = near_duplicates(spark, docs, words=3, distance=3)
    gone = groups.groupBy(F.col("doc_id").alias("gone")).agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first")).where("not first")
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti").dropDuplicates(["doc_id", "text"])


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_benchmark(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the number of words that the weighted mix takes of each, ``taken``."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_leaks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``.

    Returns the documents kept, with all their columns and the text as cut, and
    ``size, source_size, target, taken`` of the mix.
    """
    ws = Workspace(spark, "corpus")
    docs, before = spark.read.parquet(f"{root}/documents.parquet"), None
    for name, stage in STAGES:
        docs = ws.write(stage(spark, docs, root), name)
        if before:
            ws.drop(before)
        before = name
    return docs
