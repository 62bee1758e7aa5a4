"""Search, resolution and suggestion jobs over the current publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.text import slugify
from cadastra.operators import search as S
from cadastra.operators.joins import broadcast_if_small
from cadastra.sources.tables import RegistryTables

# Default parameters of the ready-made jobs: the most populous state and its
# largest municipality, as a user would typically search them.
DEFAULT_UF = "SP"
DEFAULT_CITY = "Sao Bernaldo da Vargem"
DEFAULT_CITY_CODE = "7107"
DEFAULT_ACTIVITY = "comercio"


def default_filter(**overrides) -> S.SearchFilter:
    """A search filter on the default state, with overrides."""
    f = S.SearchFilter(uf=DEFAULT_UF)
    for k, v in overrides.items():
        setattr(f, k, v)
    return f


def search_count(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """Number of current enriched rows matching a search filter."""
    t = RegistryTables(spark, tables_dir)
    rows = S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes,
                         filtro or default_filter())
    return rows.agg(F.count(F.lit(1)).alias("total"))


def search_establishments(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None,
                          limite: int = 300, offset: int = 0) -> DataFrame:
    """One ordered page of a search (company name, then id)."""
    t = RegistryTables(spark, tables_dir)
    f = filtro or default_filter(cidades=[DEFAULT_CITY])
    rows = S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f)
    return S.page(rows, limite, offset).select("posicao", "cnpj_numerico", "razao_social", "uf",
                                               "municipio_codigo")


def search_unresolved(spark: SparkSession, tables_dir: str, filtro: S.SearchFilter | None = None) -> DataFrame:
    """City names of a search that resolve to nothing (reported beside the page)."""
    t = RegistryTables(spark, tables_dir)
    f = filtro or default_filter(cidades=[DEFAULT_CITY])
    return S.unresolved_cities(t.current(), t.municipios, f.city_names(), f.normalized_uf())


def search_by_activity(spark: SparkSession, tables_dir: str, term: str = DEFAULT_ACTIVITY,
                       uf: str = DEFAULT_UF) -> DataFrame:
    """Active rows of a state per primary activity matching a term."""
    t = RegistryTables(spark, tables_dir)
    f = S.SearchFilter(uf=uf, cnae=term)
    rows = S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f)
    return rows.groupBy("cnae_principal").agg(F.count(F.lit(1)).alias("linhas"))


def resolve_cities(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                   uf: str | None = None) -> DataFrame:
    """Requested city names resolved to (state, code) entries of the current city index."""
    t = RegistryTables(spark, tables_dir)
    names = names if names is not None else [DEFAULT_CITY, "tami", "Marido", "Cidade Inexistente"]
    return S.resolve_cities(t.current(), t.municipios, names, uf)


def unresolved_cities(spark: SparkSession, tables_dir: str, names: list[str] | None = None,
                      uf: str | None = None) -> DataFrame:
    """Requested city names that match no entry of the current city index."""
    t = RegistryTables(spark, tables_dir)
    names = names if names is not None else [DEFAULT_CITY, "tami", " cidade inexistente ", "Sao Nada", ""]
    return S.unresolved_cities(t.current(), t.municipios, names, uf)


def suggest_cities(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Up to eight index entries per term whose folded name contains it."""
    t = RegistryTables(spark, tables_dir)
    terms = terms if terms is not None else ["sao", "serra d'", "vargem", "zzz", " "]
    return S.suggest_cities(S.index_entries(t.current(), t.municipios), terms)


def resolve_activity_prefix(spark: SparkSession, tables_dir: str, term: str = "47.1") -> DataFrame:
    """Activity codes starting with a numeric term (punctuation removed)."""
    return S.resolve_activity_prefix(RegistryTables(spark, tables_dir).cnaes, term)


def resolve_activity_keyword(spark: SparkSession, tables_dir: str, keyword: str = "Comércio de") -> DataFrame:
    """Activity codes whose folded description contains a folded keyword."""
    return S.resolve_activity_keyword(RegistryTables(spark, tables_dir).cnaes, keyword)


def suggest_activity_jaro(spark: SparkSession, tables_dir: str, term: str = "comercoi de vidors") -> DataFrame:
    """Best eight descriptions holding a word close to a query word (Jaro-Winkler)."""
    return S.suggest_activity_jaro(RegistryTables(spark, tables_dir).cnaes, term)


def suggest_activity_ratio(spark: SparkSession, tables_dir: str, term: str = "comercoi de vidors") -> DataFrame:
    """Descriptions holding one of the words most similar to each query word (matching-blocks ratio)."""
    return S.suggest_activity_ratio(RegistryTables(spark, tables_dir).cnaes, term)


def search_slug(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable search-id slug per (municipality name, state, neighbourhood)."""
    t = RegistryTables(spark, tables_dir)
    names = t.municipios.select(F.col("codigo").alias("municipio"), F.col("descricao").alias("nome"))
    rows = (t.current().select("municipio", "uf", F.coalesce("bairro", F.lit("")).alias("bairro"))
            .join(broadcast_if_small(names), "municipio", "inner")
            .select(F.col("nome").alias("municipio"), "uf", "bairro").distinct())
    return rows.withColumn("id_busca", slugify(F.concat_ws(" ", "municipio", "uf", "bairro")))
