"""Novelty jobs: new since the previous publication, moves, seen sets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS, parse_yyyymmdd
from cadastra.functions.text import root_of_key
from cadastra.operators import changes
from cadastra.operators import novelty as N
from cadastra.operators.enrich import join_company_and_tax
from cadastra.operators.joins import broadcast_if_small
from cadastra.plans import history, monitor
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables, previous_reference

DEFAULT_UF = "SP"
DEFAULT_CITY_CODE = "7107"
DEFAULT_SEARCH_ID = "s_o_bernaldo_da_vargem_sp_jardim_0_4711"
# Stand-in for "today" in the approximate novelty job.
DEFAULT_TODAY = _dt.date(2026, 7, 10)


def standard_filter(df: DataFrame, uf: str = DEFAULT_UF) -> DataFrame:
    """Active rows of one state (the usual monitor and novelty filter)."""
    return df.filter((F.col("uf") == uf) & (F.col("situacao_cadastral") == ACTIVE_STATUS))


def _company_tax(t: RegistryTables):
    return (t.empresas.select("cnpj_basico", "razao_social"), t.simples.select("cnpj_basico"))


def _has_previous(t: RegistryTables) -> bool:
    return not t.previous().select("referencia").limit(1).isEmpty()


def new_since_previous(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF,
                       limite: int | None = None) -> DataFrame:
    """New establishments under the standard filter, newest opening first."""
    t = RegistryTables(spark, tables_dir)
    cur = standard_filter(t.current(), uf)
    new = N.new_rows(cur, t.previous())
    rows = join_company_and_tax(new, *_company_tax(t))
    out = rows.select("cnpj_numerico", "razao_social", "uf",
                      parse_yyyymmdd("data_inicio_atividade").alias("data_abertura"),
                      F.lit(False).alias("aproximado")).orderBy(*N.newest_first())
    return out.limit(limite) if limite else out


def new_since_previous_count(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF) -> DataFrame:
    """Number of enriched current rows under the filter whose id is absent from the previous publication."""
    t = RegistryTables(spark, tables_dir)
    new = N.new_rows(standard_filter(t.current(), uf), t.previous())
    rows = join_company_and_tax(new.select("cnpj_basico"), t.empresas.select("cnpj_basico"),
                                t.simples.select("cnpj_basico"))
    return rows.agg(F.count(F.lit(1)).alias("total")).withColumn("aproximado", F.lit(False))


def new_approximate(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF,
                    today: _dt.date = DEFAULT_TODAY, days: int = 180) -> DataFrame:
    """Approximate novelty by opening date (used without a previous publication)."""
    t = RegistryTables(spark, tables_dir)
    new = N.approximate_new_rows(standard_filter(t.current(), uf), today, days)
    rows = join_company_and_tax(new, *_company_tax(t))
    return (rows.select("cnpj_numerico", "razao_social",
                        parse_yyyymmdd("data_inicio_atividade").alias("data_abertura"),
                        F.lit(True).alias("aproximado"))
            .orderBy(F.col("data_abertura").desc(), "cnpj_numerico", F.col("razao_social").asc_nulls_last()))


def new_or_approximate(spark: SparkSession, tables_dir: str, uf: str = DEFAULT_UF,
                       today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Exact novelty when a previous publication exists, else approximate."""
    if _has_previous(RegistryTables(spark, tables_dir)):
        return new_since_previous(spark, tables_dir, uf)
    return new_approximate(spark, tables_dir, uf, today)


def new_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New establishments since the previous publication per state and municipality."""
    t = RegistryTables(spark, tables_dir)
    new = N.new_rows(t.current(), t.previous(), prefilter=False)
    agg = new.groupBy("uf", "municipio").agg(
        F.count(F.lit(1)).alias("novas"),
        F.count_if(F.col("situacao_cadastral") == ACTIVE_STATUS).cast("long").alias("ativas"))
    names = broadcast_if_small(t.municipios.select(F.col("codigo").alias("municipio"),
                                                   F.col("descricao").alias("municipio_nome")))
    return agg.join(names, "municipio", "left").select("uf", "municipio", "municipio_nome", "novas", "ativas")


def new_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New active establishments since the previous publication per primary activity."""
    t = RegistryTables(spark, tables_dir)
    new = N.new_rows(t.current().filter(F.col("situacao_cadastral") == ACTIVE_STATUS), t.previous(),
                     prefilter=False)
    agg = new.groupBy("cnae_principal").agg(F.count(F.lit(1)).alias("novas"))
    names = broadcast_if_small(t.cnaes.select(F.col("codigo").alias("cnae_principal"),
                                              F.col("descricao").alias("cnae_descricao")))
    return agg.join(names, "cnae_principal", "left").select("cnae_principal", "cnae_descricao", "novas")


def moved_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishments whose (state, municipality) set differs between the two publications."""
    t = RegistryTables(spark, tables_dir)
    return N.moved(t.current(), t.previous())


def publication_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change feed: establishments added, removed or altered since the previous publication, if there is one."""
    t = RegistryTables(spark, tables_dir)
    current = t.current().filter(previous_reference(t.estabelecimentos).isNotNull())
    return changes.publication_changes(t.previous(), current)


def _monitor_matching(t: RegistryTables, uf: str, municipio: str | None) -> DataFrame:
    cur = standard_filter(t.current(), uf)
    if municipio is not None:
        cur = cur.filter(F.col("municipio") == municipio)
    return cur


def monitor_new_roots(spark: SparkSession, tables_dir: str, search_id: str = DEFAULT_SEARCH_ID,
                      uf: str = DEFAULT_UF, municipio: str = DEFAULT_CITY_CODE) -> DataFrame:
    """Roots matching a saved search and not yet in its seen set (empty on
    the first run, whose matches only form the baseline)."""
    t = RegistryTables(spark, tables_dir)
    root = scratch_path(spark, "monitor")
    matching = _monitor_matching(t, uf, municipio)
    monitor.run_monitor(spark, root, matching, search_id, initial_seen=t.table("vistos"))
    return monitor.read_log(spark, root)


def seen_set_union(spark: SparkSession, tables_dir: str, search_id: str = DEFAULT_SEARCH_ID,
                   uf: str = DEFAULT_UF) -> DataFrame:
    """New seen-set version: all old keys as roots united with the roots now
    matching the search; written as a version and read back."""
    t = RegistryTables(spark, tables_dir)
    union = N.seen_union(t.table("vistos"), standard_filter(t.current(), uf), search_id)
    root = scratch_path(spark, "monitor")
    v = monitor.write_seen_version(spark, root, union)
    seen, version = monitor.latest_seen(spark, root)
    if version != v:
        raise RuntimeError(f"seen-set version {v} was not the newest after writing it")
    return seen


def root_of_formatted_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seen-set keys normalised to 8-character company roots."""
    v = RegistryTables(spark, tables_dir).table("vistos").select("id_busca", "chave").distinct()
    return v.withColumn("raiz", root_of_key("chave"))


def new_company_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies new since the previous publication: roots of current
    establishments absent from every previous row, with their current
    establishment count, states and smallest non-empty company name."""
    t = RegistryTables(spark, tables_dir)
    new = N.new_rows(t.current(), t.previous(), key=N.COMPANY_KEY, prefilter=False)
    per_root = new.groupBy("cnpj_basico").agg(
        F.countDistinct("cnpj_numerico").alias("estabelecimentos"),
        F.countDistinct("uf").alias("ufs"))
    names = (t.empresas.filter(F.col("razao_social").isNotNull() & (F.col("razao_social") != ""))
             .groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social")))
    return per_root.join(names, "cnpj_basico", "left").select(
        "cnpj_basico", "razao_social", "estabelecimentos", "ufs")


def establishment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every publication in turn and return since and until when each distinct row was published."""
    t = RegistryTables(spark, tables_dir)
    root = scratch_path(spark, "history")
    for r in t.estabelecimentos.select("referencia").distinct().orderBy("referencia").collect():
        history.add_publication(spark, root, t.estabelecimentos.filter(F.col("referencia") == r.referencia), r.referencia)
    return history.history(spark, root).select(
        N.establishment_id().alias("cnpj_numerico"), "desde", "ate", "uf", "municipio", "situacao_cadastral")
