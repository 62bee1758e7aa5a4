"""Process each landed publication exactly once as listing entries arrive.

The landing listing is consumed as a stream.  Every batch appends its
archive entries to a files table; publications (``YYYY-MM`` folders with
at least one registry archive) not yet in the processed table are
processed -- the caller's ``on_publication`` runs once for each -- and
recorded.  Both tables are written per batch and idempotently, and a
replayed batch ignores its own earlier output, so a restart from the
checkpoint neither emits nor processes a publication twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import path_exists
from cadastra.sources import listing as L
from cadastra.streaming.common import run_until_caught_up, write_batch

FILES_SCHEMA = "caminho string, pasta string, tamanho long"
PROCESSED_SCHEMA = "referencia string, arquivos long, bytes long"


def _read(spark, path, schema):
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch long")
    return spark.read.schema(schema + ", batch long").parquet(path)


def month_archives(listing: DataFrame) -> DataFrame:
    arc = L.archives(listing)
    return arc.filter(F.col("pasta").rlike(L.MONTH_FOLDER)).select("caminho", "pasta", "tamanho")


def _per_publication(files: DataFrame) -> DataFrame:
    return files.groupBy(F.col("pasta").alias("referencia")).agg(
        F.count(F.lit(1)).alias("arquivos"), F.sum("tamanho").cast("long").alias("bytes"))


def publication_handler(state_dir: str, on_publication: Callable[[str], None] | None = None):
    files_path, done_path = f"{state_dir}/files", f"{state_dir}/processed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(month_archives(batch), files_path, batch_id)
        files = _read(spark, files_path, FILES_SCHEMA).filter(F.col("batch") <= batch_id) \
            .dropDuplicates(["caminho"])
        done = _read(spark, done_path, PROCESSED_SCHEMA).filter(F.col("batch") < batch_id) \
            .select("referencia")
        fresh = _per_publication(files).join(done, "referencia", "left_anti").orderBy("referencia").collect()
        if on_publication is not None:
            for r in fresh:
                on_publication(r.referencia)
        rows = [(r.referencia, r.arquivos, r.bytes) for r in fresh]
        write_batch(spark.createDataFrame(rows, PROCESSED_SCHEMA), done_path, batch_id)

    return handle


def process_publications(listing_stream: DataFrame, state_dir: str, checkpoint: str,
                         on_publication: Callable[[str], None] | None = None) -> None:
    run_until_caught_up(listing_stream, publication_handler(state_dir, on_publication), checkpoint, "append")


def processed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Processed publications with all archives listed so far, late ones included."""
    files = _read(spark, f"{state_dir}/files", FILES_SCHEMA).dropDuplicates(["caminho"])
    done = _read(spark, f"{state_dir}/processed", PROCESSED_SCHEMA).select("referencia")
    return _per_publication(files).join(done, "referencia", "left_semi")


def force_reprocess(spark: SparkSession, listing: DataFrame, referencia: str,
                    on_publication: Callable[[str], None] | None = None) -> DataFrame:
    """Batch twin for a forced run: process one named publication again,
    whatever the processed table says."""
    pub = _per_publication(month_archives(listing).filter(F.col("pasta") == referencia))
    if on_publication is not None and not pub.isEmpty():
        on_publication(referencia)
    return pub
