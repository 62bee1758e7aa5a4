"""Snapshot storage layout and atomic promotion.

Layout under an installation root::

    snapshots/<referencia>/<build>/wide/uf=XX/...    enriched table, zstd Parquet
    snapshots/<referencia>/<build>/cidades/          city index
    snapshots/<referencia>/<build>/trechos/          substring index of neighbourhoods
    snapshots/<referencia>/<build>/_built_states/    one marker row per finished state
    snapshots/<referencia>/<build>/metadata/         one-row JSON description
    pointers/version=NNNNNNNN/                 current / previous pointers

Object stores have no atomic rename, so promotion never moves data: it
writes a new pointer version with one Spark job (visible only once its
commit finishes) and readers take the highest committed version.  The
previous snapshot stays where it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.session import path_exists

POINTER_SCHEMA = "atual string, anterior string, versao long, construcao string"


def snapshot_path(root: str, referencia: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{referencia}"


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the build that searches read, None before the first promotion."""
    p = read_pointers(spark, root)
    return None if p.atual is None else build_path(root, p.atual, p.construcao)


def pointers_path(root: str) -> str:
    return f"{root.rstrip('/')}/pointers"


@dataclass(frozen=True)
class Pointers:
    atual: str | None = None
    anterior: str | None = None
    versao: int = 0
    construcao: str | None = None  # the current publication's build


def read_pointers(spark: SparkSession, root: str) -> Pointers:
    """The latest committed pointer version (empty pointers when none)."""
    path = pointers_path(root)
    if not path_exists(spark, path):
        return Pointers()
    df = spark.read.schema(POINTER_SCHEMA).json(path)
    row = df.orderBy(F.desc("versao")).limit(1).collect()
    if not row:
        return Pointers()
    r = row[0]
    return Pointers(r.atual, r.anterior, int(r.versao), r.construcao)


def installed_build(spark: SparkSession, root: str, referencia: str) -> str | None:
    """The build that was installed last for ``referencia``, whether or not another publication is current now."""
    path = pointers_path(root)
    if not path_exists(spark, path):
        return None
    row = spark.read.schema(POINTER_SCHEMA).json(path).filter(F.col("atual") == referencia).orderBy(F.desc("versao")).first()
    return row and row.construcao


def write_pointers(spark: SparkSession, root: str, p: Pointers) -> None:
    df = spark.createDataFrame([(p.atual, p.anterior, p.versao, p.construcao)], POINTER_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").json(f"{pointers_path(root)}/version={p.versao:08d}")


def promote(spark: SparkSession, root: str, referencia: str, approved: bool,
            before: Pointers | None = None, build: str | None = None) -> DataFrame:
    """Make a build of ``referencia`` current (keeping the old current publication
    as previous) when the gate approved it and it is not current already.  Returns one row:
    atual_antes, atual_depois, anterior_depois, promovida."""
    before = before if before is not None else read_pointers(spark, root)
    promoted = bool(approved) and (referencia, build) != (before.atual, before.construcao)
    previous = before.anterior if referencia == before.atual else before.atual
    after = Pointers(referencia, previous, before.versao + 1, build) if promoted else before
    if promoted:
        write_pointers(spark, root, after)
    return spark.createDataFrame(
        [(before.atual, after.atual, after.anterior, promoted)],
        "atual_antes string, atual_depois string, anterior_depois string, promovida boolean")


def build_path(root: str, referencia: str, build: str | None) -> str:
    return "/".join(filter(None, [snapshot_path(root, referencia), build]))


def write_metadata(meta: DataFrame, root: str, referencia: str, build: str | None = None) -> None:
    meta.coalesce(1).write.mode("overwrite").json(f"{build_path(root, referencia, build)}/metadata")


def read_metadata(spark: SparkSession, root: str, referencia: str) -> DataFrame:
    """Metadata of the build installed last for ``referencia``; no row when missing or unreadable."""
    return read_description(spark, build_path(root, referencia, installed_build(spark, root, referencia)))


def read_description(spark: SparkSession, target: str) -> DataFrame:
    """The metadata in one build's folder; no row when missing or unreadable."""
    schema = "referencia string, linhas long, municipios long, ufs long, atualizada_em string"
    path = f"{target}/metadata"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", _corrupt string").option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", "_corrupt").json(path)
    return df.filter(F.col("_corrupt").isNull() & F.col("referencia").isNotNull()).drop("_corrupt")
