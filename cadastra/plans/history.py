"""History of all establishment rows across publications.

The registry publishes full replacements, most of whose rows are the same each
month.  The history stores each distinct row once for every unbroken run of
publications that hold it, with the first and last of them.  Layout under a root::

    linhas/<id>/continua=true/    rows that a publication holds, with desde
    linhas/<id>/continua=false/   rows that ended with the publication before it
    publicacoes/versao=N/         one row: the publication added and its folder of rows

The last file written names the others, so a stopped run leaves no trace, and
earlier versions stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import text_or_empty
from cadastra.session import path_exists
from cadastra.sources.tables import ESTABLISHMENT_FIELDS

CONTENT = ", ".join(f"{c} string" for c in ESTABLISHMENT_FIELDS)
_VERSIONS = "referencia string, linhas string, versao int"


def _versions(spark: SparkSession, root: str) -> list:
    path = f"{root}/publicacoes"
    return spark.read.schema(_VERSIONS).json(path).orderBy("versao").collect() if path_exists(spark, path) else []


def _rows(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{CONTENT}, desde string"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def add_publication(spark: SparkSession, root: str, rows: DataFrame, referencia: str) -> bool:
    """Add the establishment rows of publication ``referencia`` to the history; False if it has them already.

    Publications are added in ascending order.  Repeated rows count once, and NULL equals ''.
    """
    known = _versions(spark, root)
    if referencia in {v.referencia for v in known}:
        return False
    if known and referencia < known[-1].referencia:
        raise ValueError(f"publication {referencia} is older than {known[-1].referencia}, which the history holds already")
    now = rows.select(*[text_or_empty(c).alias(c) for c in ESTABLISHMENT_FIELDS], F.lit(referencia).alias("desde"), F.lit(True).alias("nova"))
    if known:
        now = now.union(_rows(spark, f"{root}/linhas/{known[-1].linhas}/continua=true").withColumn("nova", F.lit(False)))
    # one shuffle by the row's content tells what goes on, ends and begins
    runs = now.groupBy(*ESTABLISHMENT_FIELDS).agg(F.min("desde").alias("desde"), F.max("nova").alias("continua"))
    name = uuid.uuid4().hex
    runs.write.partitionBy("continua").parquet(f"{root}/linhas/{name}")
    version = len(known) + 1
    spark.createDataFrame([(referencia, name, version)], _VERSIONS).coalesce(1).write.json(f"{root}/publicacoes/versao={version:08d}")
    return True


def history(spark: SparkSession, root: str) -> DataFrame:
    """All distinct rows with ``desde`` and ``ate``, the first and last publication of each run that holds them.

    ``ate`` is NULL for rows that the newest publication holds.
    """
    known = _versions(spark, root)
    out = spark.createDataFrame([], f"{CONTENT}, desde string, ate string")
    for before, v in zip(known, known[1:]):
        out = out.union(_rows(spark, f"{root}/linhas/{v.linhas}/continua=false").withColumn("ate", F.lit(before.referencia)))
    if known:
        out = out.union(_rows(spark, f"{root}/linhas/{known[-1].linhas}/continua=true").withColumn("ate", F.lit(None).cast("string")))
    return out


def publication_at(spark: SparkSession, root: str, referencia: str) -> DataFrame:
    """The distinct rows of a stored publication, rebuilt from the history."""
    if referencia not in {v.referencia for v in _versions(spark, root)}:
        raise ValueError(f"the history doesn't hold publication {referencia}")
    held = (F.col("desde") <= referencia) & (F.col("ate").isNull() | (F.col("ate") >= referencia))
    return history(spark, root).filter(held).select(*ESTABLISHMENT_FIELDS)
