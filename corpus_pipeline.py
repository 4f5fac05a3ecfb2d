"""Prepare a text corpus for training: filter, remove repeats, copies and benchmark text, mix.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.llm import decontamination, quality_rules, repeated_lines, simhash, source_mix
from indexlab.llm.rows import read_rows
from indexlab.session import fresh_folder


#: Matches texts with as many words as the quality rules ask for.
ENOUGH_WORDS = rf"^\s*+(?:\S++\s++){{{quality_rules.MIN_WORDS - 1}}}\S"


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return _counted(repeated_lines.remove_repeats(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those left with too few words go."""
    cut = _counted(decontamination.cut_benchmark(docs, read_rows(spark, sf_dir, "benchmark")))
    return cut.where(F.col("text").rlike(ENOUGH_WORDS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix of sources."""
    return source_mix.interleave(docs)


STAGES = [("quality rules", keep_good), ("line dedup", remove_repeats), ("near duplicates", keep_one_copy),
          ("benchmark decontamination", cut_benchmark), ("source mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to shared storage and read again."""
    docs = read_rows(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
