"""Saved-search monitor: report company roots not seen before, keep a log.

State under a monitor root::

    seen/version=NNNNNNNN/     seen set (id_busca, chave) -- one full version per run
    log/detectado_em=YYYY-MM-DD/  append-only log of roots reported

A run reads the newest seen-set version, reports the matching roots absent
from it (nothing on a search's first run, whose matches form its baseline),
appends them to the log and writes the union as the next version.  Earlier
versions and log rows are never rewritten; readers use the newest version,
which becomes visible only once its write job commits.  Log rows carry the
seen-set version they lead to, so a run that stopped after logging but
before writing its version does not log the same roots again when rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import novelty as N
from cadastra.session import checkpointed, path_exists

SEEN_SCHEMA = "id_busca string, chave string"


def latest_seen(spark: SparkSession, root: str, initial: DataFrame | None = None) -> tuple[DataFrame, int]:
    """(seen set, its version); ``initial`` seeds a root without versions."""
    path = f"{root}/seen"
    if not path_exists(spark, path):
        base = initial if initial is not None else spark.createDataFrame([], SEEN_SCHEMA)
        # formatted ids become roots; a root's letter stays
        root_of_id = F.substring(F.translate("chave", "./-", ""), 1, 8)
        return base.select("id_busca", root_of_id.alias("chave")).distinct(), 0
    versions = spark.read.schema(SEEN_SCHEMA + ", version long").parquet(path)
    v = versions.agg(F.max("version")).collect()[0][0]
    return versions.filter(F.col("version") == v).select("id_busca", "chave"), int(v)


def run_monitor(spark: SparkSession, root: str, matching: DataFrame, search_id: str,
                initial_seen: DataFrame | None = None) -> DataFrame:
    """One monitor run for ``search_id`` over establishment rows ``matching``
    its filter; returns the rows appended to the log."""
    seen, version = latest_seen(spark, root, initial_seen)
    # the new version is written from the old one: cut lineage first so the
    # write does not read the files it is replacing
    seen = checkpointed(seen)
    first_run = seen.filter(F.col("id_busca") == search_id).isEmpty()
    already = _logged(spark, root).filter((F.col("versao") == version + 1) & (F.col("id_busca") == search_id))
    if first_run:
        reported = spark.createDataFrame([], "id_busca string, cnpj_basico string, detectado_em date")
    elif not already.isEmpty():
        reported = already.drop("versao")
    else:
        reported = checkpointed(N.unseen_roots(seen, matching, search_id))
        (reported.withColumn("versao", F.lit(version + 1).cast("long"))
         .write.mode("append").partitionBy("detectado_em").parquet(f"{root}/log"))
    new_seen = seen.unionByName(N.found_roots(matching, search_id)).distinct()
    (new_seen.withColumn("version", F.lit(version + 1).cast("long"))
     .write.mode("errorifexists").parquet(f"{root}/seen/version={version + 1:08d}"))
    return reported


LOG_SCHEMA = "id_busca string, cnpj_basico string, versao long, detectado_em date"


def _logged(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The detection log: (id_busca, cnpj_basico, detectado_em)."""
    return _logged(spark, root).select("id_busca", "cnpj_basico", "detectado_em")


def write_seen_version(spark: SparkSession, root: str, seen: DataFrame) -> int:
    """Write ``seen`` as the next seen-set version; earlier versions stay
    readable until this write commits.  Returns the new version number."""
    _, version = latest_seen(spark, root)
    (seen.select("id_busca", "chave").withColumn("version", F.lit(version + 1).cast("long"))
     .write.mode("errorifexists").parquet(f"{root}/seen/version={version + 1:08d}"))
    return version + 1
