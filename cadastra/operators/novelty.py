"""What is new since the previous publication, and saved-search monitors.

Exact novelty is an anti-join on the 14-character id against *every* row of
the previous publication (any state: a company that moved is not new).  Only
the id column of the previous side is read, and filters apply to the current
side before the join.  Without a previous publication novelty is
approximated by the opening date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.registry import establishment_id, parse_yyyymmdd
from cadastra.functions.text import root_of_key
from cadastra.operators.joins import BROADCAST_MAX_ROWS, bounded_rows


def with_id(df: DataFrame, name: str = "cnpj_numerico") -> DataFrame:
    return df.withColumn(name, establishment_id())


# Novelty keys: the 14-character establishment id (a new branch of a known
# company is new) or the company root (only a new company is new).
ESTABLISHMENT_KEY = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")
COMPANY_KEY = ("cnpj_basico",)


def new_rows(current: DataFrame, previous: DataFrame,
             max_broadcast_ids: int = BROADCAST_MAX_ROWS,
             key: tuple[str, ...] = ESTABLISHMENT_KEY, prefilter: bool = True) -> DataFrame:
    """Current rows whose key occurs in no previous row (repeated rows kept);
    ``cnpj_numerico`` is added.  The key is the establishment id by default.

    When the (filtered) current side has few ids -- a search in one city --
    they are broadcast to filter the previous publication's ids map-side, so
    the previous publication is scanned (id column only) but not shuffled.
    Otherwise both sides are shuffled on the id for a sort-merge anti-join.
    Pass ``prefilter=False`` when ``current`` is a whole publication: the
    size check (an early-stopping count) would be wasted.
    """
    k = F.concat(*[F.col(c) for c in key])
    cur = with_id(current).withColumn("_chave", k)
    prev_ids = previous.select(k.alias("_chave"))
    if prefilter and bounded_rows(cur.select("_chave"), max_broadcast_ids) <= max_broadcast_ids:
        prev_ids = prev_ids.join(F.broadcast(cur.select("_chave").distinct()), "_chave", "left_semi")
    return cur.join(prev_ids, "_chave", "left_anti").drop("_chave")


def approximate_new_rows(current: DataFrame, today: _dt.date, days: int = 180) -> DataFrame:
    """Rows opened within ``days`` before ``today`` (invalid dates excluded)."""
    opened = parse_yyyymmdd("data_inicio_atividade")
    return with_id(current).filter(opened >= F.date_sub(F.lit(today), days))


def new_or_recent(current: DataFrame, previous: DataFrame, today: _dt.date) -> DataFrame:
    """New rows, told by the opening date when there is no previous publication."""
    return approximate_new_rows(current, today) if previous.isEmpty() else new_rows(current, previous)


def newest_first() -> list[Column]:
    """Newest opening first; id, then company name, break ties."""
    return [F.col("data_abertura").desc_nulls_last(), F.col("cnpj_numerico").asc(),
            F.col("razao_social").asc_nulls_last()]


def moved(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Ids present in both publications whose set of (uf, municipio) pairs
    differs; reports the smallest pair of each side.

    Built from a union and two aggregations (no per-id collection): pairs
    are tagged by side, grouped per (id, pair) to see on which sides each
    pair occurs, then per id.
    """
    def side(df, tag):
        return (df.select(establishment_id().alias("cnpj_numerico"), "uf", "municipio")
                .withColumn("lado", F.lit(tag)))

    # one partitioning by id serves both aggregations
    pairs = (side(previous, 0).unionByName(side(current, 1)).repartition("cnpj_numerico")
             .groupBy("cnpj_numerico", "uf", "municipio")
             .agg(F.max(F.col("lado") == 0).alias("antes"), F.max(F.col("lado") == 1).alias("depois")))
    pair = F.struct("uf", "municipio")
    per_id = pairs.groupBy("cnpj_numerico").agg(
        F.max("antes").alias("tem_antes"), F.max("depois").alias("tem_depois"),
        F.max(F.col("antes") != F.col("depois")).alias("mudou"),
        F.min(F.when(F.col("antes"), pair)).alias("p_antes"),
        F.min(F.when(F.col("depois"), pair)).alias("p_depois"))
    return (per_id.filter(F.col("tem_antes") & F.col("tem_depois") & F.col("mudou"))
            .select("cnpj_numerico", F.col("p_antes.uf").alias("uf_antes"),
                    F.col("p_antes.municipio").alias("municipio_antes"),
                    F.col("p_depois.uf").alias("uf_depois"),
                    F.col("p_depois.municipio").alias("municipio_depois")))


def seen_roots(vistos: DataFrame, search_id: str | None = None) -> DataFrame:
    """Seen set as (id_busca, chave) with keys normalised to 8-char roots."""
    v = vistos if search_id is None else vistos.filter(F.col("id_busca") == search_id)
    return v.select("id_busca", root_of_key("chave").alias("chave")).distinct()


def found_roots(matching: DataFrame, search_id: str) -> DataFrame:
    return matching.select(F.lit(search_id).alias("id_busca"), F.col("cnpj_basico").alias("chave")).distinct()


def seen_union(vistos: DataFrame, matching: DataFrame, search_id: str) -> DataFrame:
    """New version of the whole seen set: old keys (all searches) united with
    the roots matching ``search_id`` now, without repeats."""
    return seen_roots(vistos).unionByName(found_roots(matching, search_id)).distinct()


def unseen_roots(seen: DataFrame, matching: DataFrame, search_id: str) -> DataFrame:
    """Roots matching the search and absent from its part of ``seen``, whose keys are roots already."""
    seen = seen.filter(F.col("id_busca") == search_id).select(F.col("chave").alias("cnpj_basico"))
    return (matching.select("cnpj_basico").distinct().join(seen, "cnpj_basico", "left_anti")
            .select(F.lit(search_id).alias("id_busca"), "cnpj_basico",
                    F.current_date().alias("detectado_em")))
