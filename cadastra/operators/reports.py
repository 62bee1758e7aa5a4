"""Aggregate reports over the current publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS, establishment_id, parse_capital
from cadastra.functions.text import text_or_empty
from cadastra.operators.joins import broadcast_if_small


def _lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    return broadcast_if_small(df.select(F.col("codigo").alias(key), F.col("descricao").alias(value)))


def activity_counts_by_uf(current: DataFrame, cnaes: DataFrame) -> DataFrame:
    active = current.filter(F.col("situacao_cadastral") == ACTIVE_STATUS)
    agg = (active.groupBy("uf", "cnae_principal")
           .agg(F.count(F.lit(1)).alias("ativas"), F.countDistinct("cnpj_basico").alias("raizes")))
    return (agg.join(_lookup(cnaes, "cnae_principal", "cnae_descricao"), "cnae_principal", "left")
            .select("uf", "cnae_principal", "cnae_descricao", "ativas", "raizes"))


def branches_per_company(current: DataFrame, empresas: DataFrame) -> DataFrame:
    """Per root: distinct establishments, active ones, states, head office, name.

    Rows are first reduced per (root, id) so a chain with many branches is
    spread over tasks by id before the per-root aggregation.
    """
    per_id = (current.select("cnpj_basico", establishment_id().alias("id"), "uf",
                             "situacao_cadastral", "matriz_filial")
              .groupBy("cnpj_basico", "id")
              .agg(F.max(F.col("situacao_cadastral") == ACTIVE_STATUS).alias("ativo"),
                   F.max(F.col("matriz_filial") == "1").alias("matriz")))
    per_root = per_id.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_if(F.coalesce("ativo", F.lit(False))).cast("long").alias("ativos"),
        F.max(F.coalesce("matriz", F.lit(False))).alias("tem_matriz"))
    ufs = (current.select("cnpj_basico", "uf").distinct().groupBy("cnpj_basico")
           .agg(F.count("uf").alias("ufs")))
    names = (empresas.filter(F.col("razao_social").isNotNull() & (F.col("razao_social") != ""))
             .groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social")))
    return (per_root.join(ufs, "cnpj_basico", "left").join(names, "cnpj_basico", "left")
            .select("cnpj_basico", "razao_social", "estabelecimentos", "ativos",
                    F.coalesce("ufs", F.lit(0)).cast("long").alias("ufs"), "tem_matriz"))


def contactable_by_city(current: DataFrame, municipios: DataFrame) -> DataFrame:
    active = current.filter(F.col("situacao_cadastral") == ACTIVE_STATUS)
    phone = (text_or_empty("telefone1") != "") | (text_or_empty("telefone2") != "")
    email = text_or_empty("email") != ""
    agg = active.groupBy("uf", "municipio").agg(
        F.count(F.lit(1)).alias("ativas"), F.count_if(phone).cast("long").alias("com_telefone"),
        F.count_if(email).cast("long").alias("com_email"),
        F.count_if(phone & email).cast("long").alias("com_ambos"))
    return (agg.join(_lookup(municipios, "municipio", "municipio_nome"), "municipio", "left")
            .select("uf", "municipio", "municipio_nome", "ativas", "com_telefone", "com_email", "com_ambos"))


def company_size_by_uf(enriched: DataFrame) -> DataFrame:
    """``enriched`` carries uf, porte_desc, opcao flags and raw capital text,
    and optionally ``peso``: how many enriched rows each row stands for."""
    w = F.col("peso") if "peso" in enriched.columns else F.lit(1)
    return enriched.groupBy("uf", "porte_desc").agg(
        F.sum(w).cast("long").alias("linhas"),
        F.sum(F.when(F.col("opcao_simples") == "S", w).otherwise(0)).cast("long").alias("simples"),
        F.sum(F.when(F.col("opcao_mei") == "S", w).otherwise(0)).cast("long").alias("mei"),
        F.coalesce(F.sum(parse_capital("capital_social") * w), F.lit(0.0)).alias("capital_total"))


def rows_per_archive(est: DataFrame, empresas: DataFrame) -> DataFrame:
    """Rows per source archive with the share of its table and publication."""
    e = est.groupBy("referencia", "arquivo").agg(F.count(F.lit(1)).alias("linhas")) \
        .select(F.lit("estabelecimentos").alias("tabela"), "referencia", "arquivo", "linhas")
    c = empresas.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas")) \
        .select(F.lit("empresas").alias("tabela"), F.lit(None).cast("string").alias("referencia"),
                "arquivo", "linhas")
    counts = e.unionByName(c)
    # one row per archive: the window runs over the aggregated counts only
    w = Window.partitionBy("tabela", "referencia")
    return counts.withColumn("participacao", F.col("linhas") / F.sum("linhas").over(w))


def geographic_subset(current: DataFrame, states: list[str]) -> DataFrame:
    wanted = sorted({s.strip().upper() for s in states if s and s.strip()})
    sub = current.filter(F.col("uf").isin(wanted))
    return sub.groupBy("uf").agg(F.count(F.lit(1)).alias("linhas"),
                                 F.countDistinct("cnpj_basico").alias("raizes"))


def rows_per_state(wide: DataFrame) -> DataFrame:
    """Per state of an enriched table: rows, active ones, and those with company, municipality and activity names."""
    named = {"com_razao": "razao_social", "com_municipio": "municipio", "com_atividade": "cnae_descricao"}
    return wide.groupBy("uf").agg(
        F.count("*").alias("linhas"), F.count_if(F.col("situacao_cadastral") == ACTIVE_STATUS).alias("ativas"),
        *[F.count_if(F.col(c) != "").alias(name) for name, c in named.items()])
