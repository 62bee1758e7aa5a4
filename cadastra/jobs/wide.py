"""Views of the enriched establishment table and its snapshot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.registry import (
    establishment_id, formatted_id, has_text, head_office_label, parse_capital,
    parse_yyyymmdd, phone_display, size_label, status_label, street_line, tax_flag,
)
from cadastra.functions.text import fold, text_or_empty
from cadastra.operators import cityindex, quality
from cadastra.operators.enrich import (
    company_side, enrich_tables, join_company_and_tax, lookup_side, tax_side,
)
from cadastra.operators.weights import with_weight
from cadastra.plans import build, snapshots
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables, current_reference


def wide_identity_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined id, punctuated id, head-office and status descriptions."""
    est = RegistryTables(spark, tables_dir).current()
    e = est.select(*[text_or_empty(c).alias(c) for c in
                     ("cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "situacao_cadastral")])
    return e.select(establishment_id().alias("cnpj_numerico"), formatted_id().alias("cnpj"),
                    head_office_label().alias("matriz_filial_desc"), "situacao_cadastral",
                    status_label().alias("situacao_desc"))


def wide_company_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal name, size description and parsed capital, one row per joined company row."""
    t = RegistryTables(spark, tables_dir)
    j = join_company_and_tax(t.current(), company_side(t.empresas), None)
    return j.select(establishment_id().alias("cnpj_numerico"), "razao_social", "porte_empresa",
                    size_label().alias("porte_desc"), "natureza_juridica",
                    parse_capital("capital_social").alias("capital_social"))


def wide_tax_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simples / MEI flags, false when the root has no tax row."""
    t = RegistryTables(spark, tables_dir)
    j = join_company_and_tax(t.current(), None, tax_side(t.simples))
    return j.select(establishment_id().alias("cnpj_numerico"),
                    tax_flag("opcao_simples").alias("optante_simples"),
                    tax_flag("opcao_mei").alias("optante_mei"))


def wide_address_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street line, folded neighbourhood, formatted phone and presence flags."""
    est = RegistryTables(spark, tables_dir).current()
    return est.select(establishment_id().alias("cnpj_numerico"), street_line().alias("logradouro"),
                      fold("bairro").alias("bairro_norm"), phone_display().alias("telefone_fmt"),
                      (has_text("telefone1") | has_text("telefone2")).alias("tem_telefone"),
                      has_text("email").alias("tem_email"))


def wide_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and status dates parsed from yyyyMMdd text, invalid -> NULL."""
    est = RegistryTables(spark, tables_dir).current()
    return est.select(establishment_id().alias("cnpj_numerico"),
                      parse_yyyymmdd("data_inicio_atividade").alias("data_abertura"),
                      parse_yyyymmdd("data_situacao_cadastral").alias("data_situacao"))


def wide_dimension_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality name (and folded form) and activity description."""
    t = RegistryTables(spark, tables_dir)
    j = (t.current().join(lookup_side(t.municipios, "municipio", "municipio_nome"), "municipio", "left")
         .join(lookup_side(t.cnaes, "cnae_principal", "cnae_nome"), "cnae_principal", "left"))
    return j.select(establishment_id().alias("cnpj_numerico"),
                    F.col("municipio").alias("municipio_codigo"),
                    F.col("municipio_nome").alias("municipio"),
                    fold("municipio_nome").alias("municipio_norm"),
                    F.col("cnae_nome").alias("cnae_descricao"))


def consolidate_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40-column enriched table of the current publication (``uf`` last)."""
    return enrich_tables(RegistryTables(spark, tables_dir))


def _weighted_current(t: RegistryTables) -> DataFrame:
    return with_weight(t.current().select("cnpj_basico", "uf", "municipio"), t.empresas, t.simples)


def city_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (uf, municipality code): name, folded name and enriched row count.
    The index is written as its own table and read back in (uf, name) order."""
    t = RegistryTables(spark, tables_dir)
    idx = cityindex.city_index(t.current().select("cnpj_basico", "uf", "municipio"),
                               t.empresas, t.simples, t.municipios)
    path = scratch_path(spark, "city-index")
    idx.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path).orderBy("uf", "municipio", "municipio_codigo")


def index_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows covered by the city index beside all enriched rows."""
    t = RegistryTables(spark, tables_dir)
    return cityindex.index_totals(_weighted_current(t), t.municipios)


def status_uf_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: indexed municipalities and enriched establishments."""
    t = RegistryTables(spark, tables_dir)
    idx = cityindex.city_index_from_weighted(_weighted_current(t), t.municipios)
    return cityindex.uf_rollup(idx)


def snapshot_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row description of the current snapshot from its city index,
    written next to the snapshot and read back."""
    t = RegistryTables(spark, tables_dir)
    idx = cityindex.city_index_from_weighted(_weighted_current(t), t.municipios)
    meta = cityindex.snapshot_metadata(idx, current_reference(t.estabelecimentos)).collect()[0]
    root = scratch_path(spark, "installation")
    snapshots.write_metadata(spark.createDataFrame([meta]), root, meta.referencia)
    return snapshots.read_metadata(spark, root, meta.referencia)


def dimension_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys occurring more than once in the four join tables."""
    t = RegistryTables(spark, tables_dir)
    return quality.duplicate_keys({
        "empresas": (t.empresas, "cnpj_basico"), "simples": (t.simples, "cnpj_basico"),
        "municipios": (t.municipios, "codigo"), "cnaes": (t.cnaes, "codigo")})


def row_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: raw rows vs rows reaching the enriched table."""
    t = RegistryTables(spark, tables_dir)
    raw = t.current()
    enriched = join_company_and_tax(raw.select("cnpj_basico", "uf"),
                                    t.empresas.select("cnpj_basico"), t.simples.select("cnpj_basico"))
    return quality.row_conservation(raw, t.empresas, t.simples, enriched)


def snapshot_gate(spark: SparkSession, tables_dir: str,
                  thresholds: quality.GateThresholds = quality.GateThresholds()) -> DataFrame:
    """All gate checks of the current publication as stored, reported together."""
    t = RegistryTables(spark, tables_dir)
    target = scratch_path(spark, "wide")
    build.build_wide(spark, t, build.newest_reference(t), target)
    return quality.gate_checks(build.read_wide(spark, target), t.current(), t.empresas, t.simples, t.municipios, t.cnaes, thresholds)
