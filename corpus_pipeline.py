"""From raw documents to a training mixture: filter, deduplicate, decontaminate and sample.

Each stage takes a session, the documents that the stage before kept, and the folder with the other tables.
All but the last return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.decontamination import find_passages, remove_passages
from sightline.llm.frames import settle
from sightline.llm.line_dedup import remove_repeated_lines
from sightline.llm.mixing import mix
from sightline.llm.near_duplicates import near_duplicate_groups
from sightline.llm.quality_classifier import score_quality, train
from sightline.session import read_table


#: Columns that the stages read; others only travel along.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable) -> Callable:
    """Run a stage with the columns that it doesn't read under names that no result has, and name them back.

    A column of the last stage's input that is named like one of its results gives way to it.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c if c in READ else f"_own_{i}": c for i, c in enumerate(docs.columns)}
        rows = stage(spark, docs.select([F.col(f"`{c}`").alias(n) for n, c in names.items()]), sf_dir)
        results = {c.lower() for c in rows.columns if c not in names}
        return rows.select([F.col(c).alias(names.get(c, c)) for c in rows.columns if c not in names or names[c].lower() not in results])
    return run_stage


def _as_documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text as it is now."""
    kind = dict(docs.dtypes).get("n_chars")
    return (rows.withColumn("n_chars", F.length("text").cast(kind)) if kind else rows).select(docs.columns)


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


@keeps_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else are copies and go."""
    rows = remove_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | (F.col("text") != ""))
    return _as_documents(rows, docs)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    return near_duplicate_groups(docs).where("kept").dropDuplicates(["component_id"]).select(docs.columns)


@keeps_columns
def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; those that were mostly such passages go."""
    return _as_documents(remove_passages(find_passages(docs, read_table(spark, sf_dir, "benchmark"))), docs)


@keeps_columns
def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the target shares of source, language and topic, with their weights."""
    return mix(docs).where("kept").drop("kept")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", draw_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written to the shared folder before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
