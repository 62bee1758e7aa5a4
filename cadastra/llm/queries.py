"""The operators applied to a folder of tables, with the settings of a production run.

Each function takes ``(spark, tables_dir)`` and returns one row for each document,
piece or hit, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import (
    decontamination, dedup, language, mixing, near, packing, resampling, rollup, search, sharding, tokenfile, toxicity,
)
from cadastra.llm.encoding import tokenizer_path
from cadastra.session import scratch_path

TOXIC_FROM = 0.3
END_OF_TEXT = 2
SHARD_BYTES = 64 << 20
MIX_BLOCK_BYTES = 1 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """The document's fold by the CRC-32 of its id, for keeping rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.Model:
    """A model trained on labelled rows of ``docs`` outside the held-out fold."""
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.train(docs.select("doc_id", "text").filter(fold(4) != 2).join(labels, "doc_id"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw every fourth of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return toxicity.with_scores(docs, toxicity_model(docs, tables_dir)).select(
        "row.doc_id", "score").select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources by the square root of their size."""
    docs = documents(spark, tables_dir).select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    size = F.col("n_bytes")
    return mixing.mix(docs, mixing.tempered_weights(docs, size), size, MIX_BLOCK_BYTES).select("row.*", "block", "position", "place")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after committing the corpus as one batch."""
    path = scratch_path(spark, "token-totals")
    counted = rollup.count_tokens(documents(spark, tables_dir), tokenizer_path())
    rollup.commit(rollup.changes(added=counted), path, "documents")
    return rollup.totals(spark, path)


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw every third of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    return language.predict_language(docs, language.train(docs.filter(fold(3) != 1))).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 1,024 tokens."""
    return packing.pack(documents(spark, tables_dir), tokenizer_path()).drop("ids")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near.near_duplicates(documents(spark, tables_dir))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates of every document, and which of them stays."""
    return dedup.duplicate_groups(documents(spark, tables_dir))


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as a token file and list the documents in it."""
    path = scratch_path(spark, "token-file")
    tokenfile.write_token_file(documents(spark, tables_dir), path, tokenizer_path(), END_OF_TEXT)
    return tokenfile.token_index(spark, path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return search.nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with at most 64 MiB of text to a shard."""
    return sharding.assign_shards(documents(spark, tables_dir), SHARD_BYTES)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of a quarter of the documents, drawn to resemble the benchmark's texts; the others have none."""
    return resampling.resample(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages of benchmark items, and of how many."""
    found = decontamination.find_passages(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
