"""Jobs that build, store, promote and export snapshots.

Each run writes into a new folder under the session's shared folder
(``spark.checkpoint.dir``) and returns what it wrote, read back, so the
result reflects the stored data rather than the in-memory plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS
from cadastra.operators import novelty as N
from cadastra.operators import search as S
from cadastra.operators.enrich import enrich
from cadastra.operators.legacy import LEGACY_EXPORT_COLUMNS
from cadastra.operators.quality import GateThresholds
from cadastra.plans import build, clustering, export, refresh, snapshots, workbook
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables

# Thresholds used by the ready-made jobs on sample-sized tables; production
# runs use GateThresholds() (1,000,000 rows).
SAMPLE_THRESHOLDS = refresh.SAMPLE_THRESHOLDS
DEFAULT_UF = "SP"
DEFAULT_CITIES = ["Sao Bernaldo da Vargem", "Tami"]


def registry_refresh(spark: SparkSession, tables_dir: str,
                     thresholds: GateThresholds = SAMPLE_THRESHOLDS) -> DataFrame:
    """Full refresh of the newest publication into a new installation folder."""
    root = scratch_path(spark, "installation")
    t = RegistryTables(spark, tables_dir)
    outcome = refresh.refresh(spark, t, root, thresholds, listing=t.table("publicacoes"))
    return outcome.summary


def search_stored_snapshot(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Install the newest publication and answer a city search from its stored snapshot."""
    t = RegistryTables(spark, tables_dir)
    root = scratch_path(spark, "installation")
    refresh.refresh(spark, t, root, SAMPLE_THRESHOLDS)
    found = refresh.search_current(spark, root, t, filtro or S.SearchFilter(cidades=DEFAULT_CITIES[:1]))
    return S.numbered(found.rows).select("posicao", "cnpj_numerico", "razao_social", "uf", "municipio_codigo")


def search_stored_neighbourhoods(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF, bairro: str = "jardim") -> DataFrame:
    """Install the newest publication and find a state's establishments by part of the neighbourhood's name.

    Only stored files that the substring index doesn't rule out are read."""
    t = RegistryTables(spark, tables_dir)
    root = scratch_path(spark, "installation")
    refresh.refresh(spark, t, root, SAMPLE_THRESHOLDS)
    found = refresh.search_current(spark, root, t, S.SearchFilter(uf=uf, bairro=bairro))
    return found.rows.select("cnpj_numerico", "bairro", "municipio_codigo")


def search_clustered_prospects(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Store the current enriched table clustered for prospect searches, and search it by activity, size and age.

    By default: active shops and traders of one state, micro companies, opened since 2020."""
    t = RegistryTables(spark, tables_dir)
    target = scratch_path(spark, "wide")
    build.write_wide(enrich(t.current(), t.empresas, t.simples, t.municipios, t.cnaes), target)
    clustering.write_clustered(build.read_wide(spark, target), f"{target}/clustered", clustering.PROSPECT_COLUMNS)
    wanted = filtro or S.SearchFilter(uf=DEFAULT_UF, cnae="comercio", portes=["01"], aberta_de=_dt.date(2020, 1, 1))
    found = S.search_enriched(spark.read.parquet(f"{target}/clustered"), t.municipios, t.cnaes, wanted)
    return found.select("cnpj_numerico", "cnae_principal", "porte_empresa", "data_abertura")


def write_wide_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current enriched table partitioned by state; read it back."""
    t = RegistryTables(spark, tables_dir)
    target = scratch_path(spark, "wide")
    build.write_wide(enrich(t.current(), t.empresas, t.simples, t.municipios, t.cnaes), target)
    return build.read_wide(spark, target)


def resume_consolidation(spark: SparkSession, tables_dir: str, states_per_batch: int = 14) -> DataFrame:
    """Build the enriched table in bounded runs: the first run stops after one
    batch of states, the second resumes and finishes; rows per state are
    read back from storage."""
    t = RegistryTables(spark, tables_dir)
    referencia = build.newest_reference(t)
    target = snapshots.snapshot_path(scratch_path(spark, "installation"), referencia)
    build.build_wide(spark, t, referencia, target, states_per_batch=states_per_batch, max_batches=1)
    build.build_wide(spark, t, referencia, target, states_per_batch=states_per_batch, resume=True)
    return build.read_wide(spark, target).groupBy("uf").agg(F.count(F.lit(1)).alias("linhas"))


def promote_snapshot(spark: SparkSession, tables_dir: str,
                     thresholds: GateThresholds = SAMPLE_THRESHOLDS) -> DataFrame:
    """Promote the newest publication over an installation whose current
    snapshot is the previous publication."""
    t = RegistryTables(spark, tables_dir)
    root = scratch_path(spark, "installation")
    est = t.estabelecimentos
    refs = [r.referencia for r in est.select("referencia").distinct().orderBy(F.desc("referencia")).limit(2).collect()]
    newest = refs[0]
    before = snapshots.Pointers(refs[1] if len(refs) > 1 else None, None, 1)
    snapshots.write_pointers(spark, root, before)
    target = snapshots.snapshot_path(root, newest)
    build.build_wide(spark, t, newest, target)
    ok, _ = refresh.gate(t, newest, build.read_wide(spark, target), thresholds)
    return snapshots.promote(spark, root, newest, ok)


def _search_rows(t: RegistryTables, f: S.SearchFilter) -> DataFrame:
    return S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f)


def export_search_csv(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Export a search as labelled, Brazilian-formatted CSV; returns the file read back."""
    t = RegistryTables(spark, tables_dir)
    path = scratch_path(spark, "export")
    export.write_csv(_search_rows(t, filtro or S.SearchFilter(uf=DEFAULT_UF)), path)
    return export.read_csv(spark, path)


def new_enriched(t: RegistryTables, f: S.SearchFilter, today: _dt.date | None = None) -> DataFrame:
    """Enriched new establishments under a search filter; those opened in the last 180 days
    if there is no previous publication."""
    scoped = S.scope_establishments(t.current(), t.municipios, t.cnaes, f)
    new = N.new_or_recent(scoped, t.previous(), today or _dt.date.today()).drop("cnpj_numerico")
    return enrich(new, t.empresas, t.simples, t.municipios, t.cnaes).filter(S.enriched_predicate(f))


def export_new(t: RegistryTables, f: S.SearchFilter, path: str, today: _dt.date | None = None) -> bool:
    """Write the new establishments under a search filter, newest first.

    True means that the list is approximate: without a previous publication the
    opening date told what is new."""
    export.write_csv(new_enriched(t, f, today), path, order=N.newest_first())
    return t.previous().isEmpty()


def export_new_csv(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Export the new-since-previous rows with the search export's columns."""
    t = RegistryTables(spark, tables_dir)
    path = scratch_path(spark, "export")
    export_new(t, filtro or S.SearchFilter(uf=DEFAULT_UF), path)
    return export.read_csv(spark, path)


def new_export_combined(spark: SparkSession, tables_dir: str, cidades: list[str] | None = None) -> DataFrame:
    """Monthly prospect report: new active establishments in chosen cities,
    enriched, newest first, exported; returns the file read back."""
    t = RegistryTables(spark, tables_dir)
    f = S.SearchFilter(cidades=cidades if cidades is not None else DEFAULT_CITIES, apenas_ativas=True)
    path = scratch_path(spark, "export")
    export_new(t, f, path)
    return export.read_csv(spark, path)


def export_bounded_files(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF,
                         max_rows_per_file: int = export.SPREADSHEET_MAX_ROWS) -> DataFrame:
    """Export all current rows of a state in ordered files under the
    spreadsheet row limit; one row per file written."""
    t = RegistryTables(spark, tables_dir)
    rows = enrich(t.current().filter(F.col("uf") == uf), t.empresas, t.simples, t.municipios, t.cnaes,
                  company_as_stored=True)
    path = scratch_path(spark, "export")
    export.write_csv(rows, path, max_rows_per_file=max_rows_per_file)
    back = export.read_csv(spark, path)
    back = back.withColumn("_id", F.translate(F.col("CNPJ"), "./-", ""))
    return export.file_slices_of(back, "_id")


def legacy_export_csv(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF) -> DataFrame:
    """First-generation comma CSV of a state's active rows (19 columns)."""
    t = RegistryTables(spark, tables_dir)
    cur = t.current().filter((F.col("uf") == uf) & (F.col("situacao_cadastral") == ACTIVE_STATUS))
    rows = export.legacy_rows(cur, t.empresas, t.simples, t.municipios, t.cnaes)
    path = scratch_path(spark, "export")
    export.write_legacy_csv(rows, path, LEGACY_EXPORT_COLUMNS)
    return export.read_csv(spark, path, sep=",")


def export_workbook(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Export a search as Excel workbooks; returns some of their columns, read back in order."""
    path = scratch_path(spark, "workbooks")
    workbook.write_workbooks(_search_rows(RegistryTables(spark, tables_dir), filtro or S.SearchFilter(uf=DEFAULT_UF)), path)
    return workbook.read_workbooks(spark, path).orderBy("arquivo", "linha").select(
        "cnpj", "razao_social", "nome_fantasia", "municipio", "cep", "optante_simples", "data_abertura", F.col("capital_social").cast("double").alias("capital_social"))
