"""From raw documents to a training mix, in five stages.

Each stage works on what the one before it kept.  Its result is written as Parquet to
the shared folder and read back, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.benchmark_leaks import drop_leaks
from waybill.llm.corpus import read_table, stored
from waybill.llm.language_mix import keep_identified
from waybill.llm.near_duplicates import drop_near_duplicates
from waybill.llm.personal_data import fit_trees, redact
from waybill.llm.source_mix import mixed_corpus


def measured(docs: DataFrame) -> DataFrame:
    """Texts were changed: their lengths are taken anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in no known language go."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data give way to their kind in brackets."""
    return measured(redact(docs, fit_trees(docs)))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each source gives its share of the words; ``epoch`` numbers repeats."""
    return measured(mixed_corpus(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
