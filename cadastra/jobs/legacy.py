"""First-generation formats and search, and raw-text scrubbing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import establishment_id, legacy_address as address
from cadastra.functions.text import scrub_nul
from cadastra.operators import legacy as L
from cadastra.sources.tables import RegistryTables

SCRUBBED_FIELDS = ["nome_fantasia", "logradouro", "complemento", "bairro", "email"]


def legacy_id_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct establishment id, punctuated only when it is exactly 14 digits."""
    return L.legacy_ids(RegistryTables(spark, tables_dir).estabelecimentos)


def legacy_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composed 'street, number - complement' address of each current establishment."""
    return RegistryTables(spark, tables_dir).current().select(
        establishment_id().alias("cnpj_numerico"), address().alias("endereco"))


def tax_flags_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root: tax rows read as yes / no for each option under tolerant flag reading."""
    return L.tax_flags_per_root(RegistryTables(spark, tables_dir).simples)


def legacy_search(spark: SparkSession, tables_dir: str, cidade: str = "Sao Bernaldo da Vargem",
                  uf: str | None = "sp", bairro: str | None = None, apenas_ativas: bool = True,
                  cnae: str | None = None, apenas_simples: bool = False,
                  apenas_mei: bool = False) -> DataFrame:
    """First-generation search: one row per establishment id with punctuated id, name and Sim/Nao flags."""
    t = RegistryTables(spark, tables_dir)
    return L.legacy_search(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, cidade, uf, bairro,
                           apenas_ativas, cnae, apenas_simples, apenas_mei)


def scrub_nul_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a NUL character in a free-text field, with NULs removed."""
    est = RegistryTables(spark, tables_dir).estabelecimentos
    has_nul = None
    for c in SCRUBBED_FIELDS:
        cond = F.coalesce(F.col(c).contains("\u0000"), F.lit(False))
        has_nul = cond if has_nul is None else has_nul | cond
    return est.filter(has_nul).select(establishment_id().alias("cnpj_numerico"), "referencia",
                                      *[scrub_nul(c).alias(c) for c in SCRUBBED_FIELDS])
