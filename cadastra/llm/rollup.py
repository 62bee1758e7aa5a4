"""Token totals that are kept up to date by signed changes.

A batch of changes adds the counts of new documents and subtracts those of
deleted ones; a revised document does both.  Each batch is stored as its sums by
source, language and tokenizer version, and the totals are the sums over all
batches.  Documents are counted once, when they change.

A batch that is committed again is a new version beside the old one, and readers
take the newest complete version, so totals are right at any moment::

    batch=<id>/version=NNNNNNNN/    sums of one batch
    merged/version=NNNNNNNN/        sums of many batches, and which versions they cover
"""

from __future__ import annotations

import os
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.encoding import encoded_slices

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokens of every whole text under one tokenizer file, whose name is the version."""
    version = os.path.splitext(os.path.basename(tokenizer))[0]

    def count(batches):
        for part, ids in encoded_slices(batches, tokenizer):
            yield pa.RecordBatch.from_arrays(
                [part.column("source"), part.column("lang"), pa.array([len(x) // 4 for x in ids], pa.int64())],
                ["source", "lang", "tokens"])

    return evenly_dealt(docs).select("source", "lang", "text").mapInArrow(
        count, "source string, lang string, tokens bigint").withColumn("tokenizer", F.lit(version))


def changes(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed sums of one batch, from rows with ``source``, ``lang``, ``tokenizer`` and ``tokens``.

    A revised document is in ``removed`` with its former row and in ``added`` with
    its new one.  Null keys are keys of their own.
    """
    signed = [rows.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens"))
              for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
    rows = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _complete(spark: SparkSession, path: str, folder: str) -> dict[str, int]:
    """The newest completely written version in each folder that matches, by folder name."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}/version=*/_SUCCESS")
    newest: dict[str, int] = {}
    for status in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []:
        version = status.getPath().getParent()
        name = version.getParent().getName()
        newest[name] = max(newest.get(name, 0), int(version.getName().partition("=")[2]))
    return newest


def _version(path: str, folder: str, version: int) -> str:
    return f"{path}/{folder}/version={version:08}"


def _write_next(rows: DataFrame, path: str, folder: str) -> None:
    """Write the version after the newest; what a failed attempt left there is replaced."""
    last = _complete(rows.sparkSession, path, folder).get(folder, 0)
    rows.write.mode("overwrite").parquet(_version(path, folder, last + 1))


def commit(batch: DataFrame, path: str, batch_id: str) -> None:
    """Store a batch of changes; a batch that is committed again takes the place of its former version.

    One job at a time may commit a batch; others may commit theirs or read meanwhile.
    """
    _write_next(batch, path, f"batch={batch_id}")


def _sums(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Totals over the newest versions of all batches, and those versions."""
    newest, merged = _complete(spark, path, "batch=*"), _complete(spark, path, "merged")
    covered: dict[str, int] = {}
    signed = [spark.createDataFrame([], TOTALS)]
    if merged:
        base = spark.read.parquet(_version(path, "merged", merged["merged"]))
        covered = dict(base.filter("batch IS NOT NULL").select("batch", "version").collect())
        signed.append(base.filter("batch IS NULL").select(*KEYS, "documents", "tokens"))
    changed = [name for name, version in newest.items() if covered.get(name) != version]
    # a batch that was committed again after the merge takes its former version back
    for sign, versions in ((1, newest), (-1, covered)):
        if paths := [_version(path, name, versions[name]) for name in changed if name in versions]:
            signed.append(spark.read.schema(TOTALS).parquet(*paths).select(
                *KEYS, (sign * F.col("documents")).alias("documents"), (sign * F.col("tokens")).alias("tokens")))
    return reduce(DataFrame.unionByName, signed).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 OR tokens <> 0"), newest


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer after all committed batches."""
    return _sums(spark, path)[0]


def merge(spark: SparkSession, path: str) -> None:
    """Store the totals so far, so that later reads open only batches committed since."""
    sums, newest = _sums(spark, path)
    covered = spark.createDataFrame(list(newest.items()), "batch string, version int")
    _write_next(sums.unionByName(covered, allowMissingColumns=True), path, "merged")
