"""Aggregate report jobs over the current publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS, size_label
from cadastra.operators import contacts
from cadastra.operators import reports as R
from cadastra.operators.enrich import join_company_and_tax
from cadastra.plans import subset
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables, current_reference

DEFAULT_STATES = [" ac", "rr ", "Sp", "XX"]


def activity_counts_by_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active current establishments and distinct roots per state and primary activity."""
    t = RegistryTables(spark, tables_dir)
    return R.activity_counts_by_uf(t.current(), t.cnaes)


def branches_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company root: establishments, active ones, states, head office present, company name."""
    t = RegistryTables(spark, tables_dir)
    return R.branches_per_company(t.current(), t.empresas)


def contactable_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active establishments per municipality with phone, e-mail or both."""
    t = RegistryTables(spark, tables_dir)
    return R.contactable_by_city(t.current(), t.municipios)


def company_size_by_uf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows per state and size label with Simples/MEI counts and capital sum."""
    t = RegistryTables(spark, tables_dir)
    # establishments collapse to one row per (root, state) carrying their count
    per_root = t.current().groupBy("cnpj_basico", "uf").agg(F.count(F.lit(1)).alias("peso"))
    rows = join_company_and_tax(per_root,
                                t.empresas.select("cnpj_basico", "porte_empresa", "capital_social"),
                                t.simples.select("cnpj_basico", "opcao_simples", "opcao_mei"))
    return R.company_size_by_uf(rows.withColumn("porte_desc", size_label()))


def rows_per_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source archive with its share of the table and publication (unsplittable skew)."""
    t = RegistryTables(spark, tables_dir)
    return R.rows_per_archive(t.estabelecimentos, t.empresas)


def geographic_subset_import(spark: SparkSession, tables_dir: str,
                             states: list[str] | None = None) -> DataFrame:
    """Import only the selected states (trimmed, upper-cased) into a new
    landing folder in the full layout -- companies and tax rows complete --
    and report current rows and distinct roots per imported state."""
    t = RegistryTables(spark, tables_dir)
    wanted = states if states is not None else DEFAULT_STATES
    target = scratch_path(spark, "subset")
    subset.write_subset(t.estabelecimentos, {n: t.table(n) for n in ("empresas", "simples", "municipios", "cnaes")},
                        wanted, target)
    imported = RegistryTables(spark, target).estabelecimentos
    newest = current_reference(t.estabelecimentos)
    return R.geographic_subset(imported.filter(F.col("referencia") == newest), wanted)


def campaign_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every e-mail address and phone number of active establishments once, with the companies sharing it."""
    t = RegistryTables(spark, tables_dir)
    return contacts.contact_list(t.current().filter(F.col("situacao_cadastral") == ACTIVE_STATUS), t.empresas)


def contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active companies in groups that share phones or e-mail addresses."""
    return contacts.contact_groups(RegistryTables(spark, tables_dir).current().filter(F.col("situacao_cadastral") == ACTIVE_STATUS))
