"""Continuous import of registry archives as they land.

The landing area is watched as a stream of files, one folder for each publication.
Spark's checkpoint remembers the archives taken, so a restart goes on where it
stopped, and an archive counts by its whole path: the same name in another folder is
another archive.  Every batch reads its archives whole and writes their rows under
the batch's number, so a batch that is run again replaces its own output only::

    archives/batch=N/           the archives of the batch: pasta, arquivo
    <table>/batch=N/            all-text rows with pasta and arquivo, and lines with a
                                wrong number of fields as they are, in rejeitada
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.plans.landing import ARCHIVE_LAYOUTS
from cadastra.session import path_exists
from cadastra.sources.zipcsv import LAYOUTS, read_archives
from cadastra.streaming.common import run_until_caught_up, write_batch

_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def folder_and_name(path: Column) -> tuple[Column, Column]:
    parts = F.split(path, "/")
    return F.element_at(parts, -2).alias("pasta"), F.element_at(parts, -1).alias("arquivo")


def landed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of all zip archives in the folders below ``folder``, as a stream.

    Downloads may keep the file times of their source, so archives of any age count.
    """
    return (spark.readStream.format("binaryFile").schema(_FILES).option("pathGlobFilter", "*.[zZ][iI][pP]").option("recursiveFileLookup", "true")
            .option("maxFileAge", "36500d").load(folder).select("path"))


def import_handler(target: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = sorted(r.path for r in batch.collect())  # names of archives, not their contents
        for table, layout in ARCHIVE_LAYOUTS.items():
            some = [p for p in paths if p.rsplit("/", 1)[-1].lower().startswith(table)]
            if not some:
                continue
            # an archive is parsed once, into rows and rejected lines
            write_batch(read_archives(spark, some, layout).select(
                *LAYOUTS[layout], *folder_and_name(F.col("_caminho")), F.col("_membro").alias("membro"), F.col("_corrupt").alias("rejeitada")),
                f"{target}/{table}", batch_id)
        write_batch(spark.createDataFrame([(p,) for p in paths], "path string").select(*folder_and_name(F.col("path"))), f"{target}/archives", batch_id)

    return handle


def import_archives(spark: SparkSession, folder: str, target: str, checkpoint: str) -> None:
    """Import every archive that has landed in ``folder`` and wasn't imported before."""
    run_until_caught_up(landed_archives(spark, folder), import_handler(target), checkpoint, "append")


def _stored(spark: SparkSession, target: str, table: str) -> DataFrame | None:
    return spark.read.parquet(f"{target}/{table}") if path_exists(spark, f"{target}/{table}") else None


def imported(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All rows imported for ``table``, with their folder and archive."""
    fields = [*LAYOUTS[ARCHIVE_LAYOUTS[table]], "pasta", "arquivo"]
    rows = _stored(spark, target, table)
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in fields)) if rows is None else rows.filter("rejeitada IS NULL").select(fields)


def rejected(spark: SparkSession, target: str) -> DataFrame:
    """Lines with a wrong number of fields: ``tabela``, ``pasta``, ``arquivo``, ``membro``, ``texto``."""
    out = spark.createDataFrame([], "tabela string, pasta string, arquivo string, membro string, texto string")
    for table in ARCHIVE_LAYOUTS:
        rows = _stored(spark, target, table)
        if rows is not None:
            out = out.union(rows.filter("rejeitada IS NOT NULL").select(F.lit(table), "pasta", "arquivo", "membro", "rejeitada"))
    return out


def archive_totals(spark: SparkSession, target: str) -> DataFrame:
    """Each imported archive with its rows, ``linhas``, and the distinct values of its first field, ``chaves``."""
    archives = _stored(spark, target, "archives")
    if archives is None:
        return spark.createDataFrame([], "pasta string, arquivo string, linhas bigint, chaves bigint")
    keys = None
    for table, layout in ARCHIVE_LAYOUTS.items():
        part = imported(spark, target, table).groupBy("pasta", "arquivo", F.col(LAYOUTS[layout][0]).alias("chave")).agg(F.count("*").alias("n"))
        keys = part if keys is None else keys.union(part)
    counts = keys.groupBy("pasta", "arquivo").agg(F.sum("n").alias("linhas"), F.count("*").alias("chaves"))
    return archives.select("pasta", "arquivo").distinct().join(counts, ["pasta", "arquivo"], "left").select(
        "pasta", "arquivo", F.coalesce("linhas", F.lit(0)).alias("linhas"), F.coalesce("chaves", F.lit(0)).alias("chaves"))
