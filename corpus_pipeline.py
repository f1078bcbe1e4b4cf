"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; all but the last return
the columns of ``documents``.  Stages are joined by stored Parquet tables, so a run that stops
can go on from its last finished stage, and no stage computes its predecessors again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.llm.decontamination import clean_of_benchmarks
from sitegap.llm.language import known_languages
from sitegap.llm.mixing import sample_to_targets
from sitegap.llm.quality import clean_documents
from sitegap.llm.simhash import distinct_documents
from sitegap.llm.text import Workspace, table, word_count


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; fill in missing languages."""
    return known_languages(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut menus, notices and noise out of the texts; drop texts that lose too much by it."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return distinct_documents(docs, Workspace(spark, "pipeline-near-duplicates"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return clean_of_benchmarks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that the sources meet their shares; ``copies`` says how often each counts."""
    work = Workspace(spark, "pipeline-mix")
    sized = docs.withColumn("__words", word_count(F.col("text")))
    return (sample_to_targets(sized, work, size="__words").where("copies > 0")
            .drop("__words", "source_size", "target"))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    work, docs = Workspace(spark, "corpus"), table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir), name)
    return docs
