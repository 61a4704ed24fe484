"""Prepares a training corpus from ``documents``: language, copies, benchmark passages, source weights, shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before it kept, and returns a
DataFrame.  :func:`run` writes each result as Parquet to the shared work folder and reads it again, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, language, mixing, near_duplicates, sharding
from cadence.session import configure, work_dir

SHARDS = 24


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without text or a letter, or with a near tie of languages, go."""
    return docs.filter(~language.language_of(F.col("text"), language.fit_dictionaries(docs))["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items; a null text stays."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a missing source is a source of its own."""
    return mixing.mix_sources(docs)


def shard_by_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard``, which replaces a column of that name; equal ids, also null, share one."""
    return sharding.assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_to_weights),
    ("sharding", shard_by_id),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus: the columns of ``documents`` and ``shard``."""
    docs = configure(spark).read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
