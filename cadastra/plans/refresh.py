"""Monthly refresh: build, index, gate, promote, describe.

1. The publication is the newest ``referencia`` of the landed
   establishments (the landing listing tells which month folder holds it).
2. Unless forced, a publication already current is skipped.
3. The enriched table is built resumably (:mod:`cadastra.plans.build`) in a folder
   named after the landed files, so that files landed anew start a new build.
4. The city index and the substring index of neighbourhoods are computed from the
   stored table and written beside it.
5. The gate runs on the stored table; promotion happens only when it passes.
6. Metadata is written next to the snapshot.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import fold_text
from cadastra.operators import cityindex
from cadastra.operators import search as S
from cadastra.operators.quality import BLOCKING, GateThresholds, gate_checks
from cadastra.plans import build, snapshots, substrings
from cadastra.session import path_exists
from cadastra.sources import listing as L
from cadastra.sources.tables import RegistryTables

# For samples and regional installations, which have fewer than the million rows of a whole publication.
SAMPLE_THRESHOLDS = GateThresholds(min_rows=1)

RESULT_SCHEMA = ("referencia string, linhas long, linhas_todas long, municipios long, ufs long, "
                 "aprovada boolean")


@dataclass
class RefreshOutcome:
    referencia: str | None
    skipped: bool
    summary: DataFrame
    promotion: DataFrame | None
    path: str | None = None  # the build, promoted or not
    failed: list[Row] = field(default_factory=list)  # checks that failed, blocking or not


def summary_of(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def per_city(wide: DataFrame) -> DataFrame:
    """Rows per (uf, municipality code) with the municipality name, in one pass over
    the enriched table: what the city index and the summary are derived from."""
    return wide.groupBy("uf", "municipio_codigo").agg(
        F.min("municipio").alias("municipio"), F.min("municipio_norm").alias("municipio_norm"),
        F.count(F.lit(1)).alias("linhas"))


def gate(tables: RegistryTables, referencia: str, wide: DataFrame, thresholds: GateThresholds) -> tuple[bool, list[Row]]:
    """Whether a stored table may be promoted, and every check that failed."""
    est = tables.estabelecimentos.filter(F.col("referencia") == referencia)
    checks = gate_checks(wide, est, tables.empresas, tables.simples, tables.municipios, tables.cnaes, thresholds)
    failed = checks.filter(~F.col("ok")).collect()
    return not any(c.verificacao in BLOCKING for c in failed), failed


class IncompletePublication(RuntimeError):
    """The landing listing shows the publication lacks required archives."""


def installable(listing: DataFrame, referencia: str) -> bool:
    """True unless the listing has the publication's folder without its
    required archives (a publication absent from the listing is not checked)."""
    rows = (L.publication_completeness(listing).filter(F.col("referencia") == referencia)
            .select("instalavel").collect())
    return all(r.instalavel for r in rows)


def input_signature(tables: RegistryTables) -> str:
    """Changes whenever a landed file is added, removed or replaced."""
    names = ("estabelecimentos", "empresas", "simples", "municipios", "cnaes")
    files = (tables.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([tables.path(n) for n in names]).select(F.concat_ws(" ", "path", "length", "modificationTime").alias("f")))
    return files.agg(F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("f"))), 256)).first()[0][:16]


def search_current(spark: SparkSession, root: str, tables: RegistryTables, f: S.SearchFilter) -> S.SearchResult:
    """Search the installation's current snapshot, reading only the states that the search needs."""
    path = snapshots.current_path(spark, root)
    if path is None:
        raise RuntimeError(f"no publication is installed in {root}")
    index = spark.read.parquet(f"{path}/cidades")
    wide = build.read_wide(spark, path)
    if f.bairro and f.bairro.strip() and path_exists(spark, f"{path}/trechos"):
        wide = substrings.may_contain(wide, spark.read.parquet(f"{path}/trechos"), fold_text(f.bairro), f.normalized_uf())
    rows = S.search_enriched(wide, tables.municipios, tables.cnaes, f, index)
    return S.SearchResult(rows, S.unresolved_in_index(index, f.city_names(), f.normalized_uf()))


def refresh(spark: SparkSession, tables: RegistryTables, root: str,
            thresholds: GateThresholds = GateThresholds(), force: bool = False,
            resume: bool = True, listing: DataFrame | None = None) -> RefreshOutcome:
    """Run the refresh for the newest publication into installation ``root``.
    With ``listing`` (the landing listing), a publication whose folder lacks
    establishment archives is refused before anything is built.

    A stopped run resumes its build as long as the landed files are the same;
    ``force`` starts a new one, and promotion switches to it.  A stored table that
    lacks rows of the publication is never promoted."""
    referencia = build.newest_reference(tables)
    before = snapshots.read_pointers(spark, root)
    if referencia is not None and listing is not None and not installable(listing, referencia):
        raise IncompletePublication(f"publication {referencia} has no establishment archives in the listing")
    if referencia is None or (referencia == before.atual and not force):
        return RefreshOutcome(referencia, True, summary_of(spark, []), None)
    version = input_signature(tables) + (f"-{uuid.uuid4().hex[:8]}" if force else "")
    target = f"{snapshots.snapshot_path(root, referencia)}/{version}"
    build.build_wide(spark, tables, referencia, target, resume=resume)
    wide = build.read_wide(spark, target)
    cities = per_city(wide)
    cities.write.mode("overwrite").parquet(f"{target}/_por_municipio")
    cities = spark.read.parquet(f"{target}/_por_municipio")
    named = F.col("municipio").isNotNull() & (F.col("municipio") != "")
    index = (cities.filter(named).select("uf", "municipio_codigo", "municipio", "municipio_norm",
                                         F.col("linhas").alias("qtd_empresas"))
             .orderBy("uf", "municipio", "municipio_codigo"))
    index.write.mode("overwrite").option("compression", "zstd").parquet(f"{target}/cidades")
    index = spark.read.parquet(f"{target}/cidades")
    substrings.write_index(substrings.runs_by_file(wide), f"{target}/trechos")
    figures = cities.agg(
        F.sum("linhas").alias("linhas_todas"), F.coalesce(F.sum(F.when(named, F.col("linhas"))), F.lit(0)).alias("linhas"),
        F.count_if(named).alias("municipios"), F.count_distinct(F.when(named, F.col("uf"))).alias("ufs")).first()
    snapshots.write_metadata(cityindex.snapshot_metadata(index, F.lit(referencia)), root, referencia, version)
    approved, failed = gate(tables, referencia, wide, thresholds)
    promotion = snapshots.promote(spark, root, referencia, approved, before, version)
    summary = summary_of(spark, [(referencia, figures.linhas, figures.linhas_todas, figures.municipios, figures.ufs, approved)])
    return RefreshOutcome(referencia, False, summary, promotion, target, failed)
