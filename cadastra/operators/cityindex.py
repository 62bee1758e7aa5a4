"""City index and snapshot statistics.

The city index has one row per (state, municipality code) present in the
enriched table with a known municipality name, and the number of enriched
rows there.  It resolves city names to codes and states without touching
the big table, and its totals describe an installed snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.text import fold, thousands
from cadastra.operators.joins import broadcast_if_small
from cadastra.operators.weights import with_weight


def named_municipalities(municipios: DataFrame) -> DataFrame:
    """Municipality codes with a non-empty name (code -> name)."""
    m = municipios.select(F.col("codigo").alias("municipio"), F.col("descricao").alias("municipio_nome"))
    return m.filter(F.col("municipio_nome").isNotNull() & (F.col("municipio_nome") != ""))


def city_index_from_weighted(weighted: DataFrame, municipios: DataFrame) -> DataFrame:
    """City index from establishment rows carrying ``peso``."""
    names = broadcast_if_small(named_municipalities(municipios))
    per_city = (weighted.groupBy("uf", "municipio")
                .agg(F.sum("peso").alias("qtd_empresas")))
    return (per_city.join(names, "municipio", "inner")
            .select("uf", F.col("municipio").alias("municipio_codigo"),
                    F.col("municipio_nome").alias("municipio"),
                    fold("municipio_nome").alias("municipio_norm"),
                    F.col("qtd_empresas").cast("long").alias("qtd_empresas")))


def city_index(est: DataFrame, empresas: DataFrame, simples: DataFrame,
               municipios: DataFrame) -> DataFrame:
    """City index of the given (current) establishment rows, ordered by uf, name."""
    idx = city_index_from_weighted(with_weight(est, empresas, simples), municipios)
    return idx.orderBy("uf", "municipio", "municipio_codigo")


def city_index_of_wide(wide: DataFrame) -> DataFrame:
    """City index computed from an already enriched table."""
    return (wide.filter(F.col("municipio").isNotNull() & (F.col("municipio") != ""))
            .groupBy("uf", "municipio_codigo")
            .agg(F.min("municipio").alias("municipio"),
                 F.min("municipio_norm").alias("municipio_norm"),
                 F.count(F.lit(1)).alias("qtd_empresas"))
            .orderBy("uf", "municipio", "municipio_codigo"))


def index_totals(weighted: DataFrame, municipios: DataFrame) -> DataFrame:
    """Rows covered by the index beside all enriched rows (one row)."""
    names = broadcast_if_small(named_municipalities(municipios).select("municipio").distinct())
    w = weighted.join(names.withColumn("_named", F.lit(True)), "municipio", "left")
    per_city = (w.groupBy("uf", "municipio")
                .agg(F.sum("peso").alias("linhas"),
                     F.max(F.coalesce("_named", F.lit(False))).alias("named")))
    return per_city.agg(
        F.count_if("named").cast("long").alias("entradas"),
        F.coalesce(F.sum(F.when(F.col("named"), F.col("linhas"))), F.lit(0)).cast("long").alias("no_indice"),
        F.coalesce(F.sum("linhas"), F.lit(0)).cast("long").alias("total"),
    ).withColumn("sem_municipio", F.col("total") - F.col("no_indice"))


def uf_rollup(index: DataFrame) -> DataFrame:
    """Per state: indexed municipalities and enriched rows, thousands text."""
    return (index.groupBy("uf")
            .agg(F.count(F.lit(1)).alias("municipios"),
                 F.sum("qtd_empresas").cast("long").alias("empresas"))
            .withColumn("empresas_txt", thousands("empresas"))
            .orderBy(F.desc("empresas"), "uf"))


def snapshot_metadata(index: DataFrame, referencia) -> DataFrame:
    """One-row description of a snapshot from its city index."""
    return index.agg(
        F.coalesce(F.sum("qtd_empresas"), F.lit(0)).cast("long").alias("linhas"),
        F.count(F.lit(1)).alias("municipios"),
        F.countDistinct("uf").alias("ufs"),
    ).select(referencia.alias("referencia"), "linhas", "municipios", "ufs",
             F.date_format(F.current_timestamp(), "dd/MM/yyyy HH:mm").alias("atualizada_em"))
