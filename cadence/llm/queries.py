"""The operators applied with production settings to whole tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import decontamination, language, language_model, mixing, near_duplicates, packing, personal_data, sharding, toxicity, vector_search
from cadence.llm.numbering import stored
from cadence.llm.text import fold
from cadence.session import configure

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 24, its slot there, and its shard if one more were appended."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text") + 8, F.lit(8)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.number_slots(sharding.assign_shards(docs, "doc_id", SHARDS))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                         sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that sources weigh 3, 1, 2 in turn in a mix of 150 % of all words."""
    taken = mixing.copies_to_take(_table(spark, data_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the four folds of documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    dictionaries = language.fit_dictionaries(docs.filter(fold(F.col("doc_id")) != 0))
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.margin").alias("score"), F.col("language.rejected").alias("rejected"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that stand in runs of 13 words shared with a benchmark item."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every vector whose id is divisible by 50."""
    vectors = vector_search.quantised(_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by the context mixer and by a unigram model, learned from four folds."""
    return language_model.score_documents(_table(spark, data_dir, "documents"), fold(F.col("doc_id")) == 1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from labels of the four folds that aren't held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    known = labels.filter(fold(F.col("doc_id")) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.fit_toxicity(docs, known)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of values in exact form, and the places of all that was found."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("found", lambda s: s.exact)
    return found.select(
        "doc_id", *(count(kind) for kind in personal_data.KINDS),
        F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens in sequences of 1 to 2048, each a power of two, with a checksum of their ids.

    ``vocabulary`` is the path of a tokenizer's JSON file; without it, ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.cut_documents(_table(spark, data_dir, "documents"), file.read())
    pieces = stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
    # A piece is a sequence of its own, so it begins at its sequence's start.
    return packing.number_sequences(pieces).withColumn("offset", F.lit(0).cast("long"))
