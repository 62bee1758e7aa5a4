"""From raw documents to packed training sequences.

``STAGES`` run in turn; each is written as Parquet and read again for the next.
All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import dedup, mixing, near, packing, queries, toxicity
from cadastra.llm.encoding import tokenizer_path
from cadastra.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.remove_toxic(docs, queries.toxicity_model(docs, tables_dir), queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return near.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in an order that mixes the sources to their target weights."""
    size = F.octet_length("text")
    return mixing.mixed(docs, mixing.tempered_weights(docs, size), size, queries.MIX_BLOCK_BYTES)


def pack_in_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences in buckets of equal length, within each file and in the order in which the input holds their documents."""
    in_files = bool(docs.inputFiles())
    order = F.struct("_metadata.file_name", "_metadata.row_index") if in_files else F.monotonically_increasing_id()
    return packing.pack(docs, tokenizer_path(), order=order).sortWithinPartitions("length", "sequence_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_in_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = queries.documents(spark, tables_dir)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
