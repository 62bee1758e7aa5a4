"""Establishment search: filters, city and activity resolution, suggestions.

A search is a :class:`SearchFilter`.  City names and activity terms are
resolved against the small dimensions first (municipalities, activity
codes); the resolved code lists are tiny, so they become broadcast semi-joins
on the big table, and a state filter prunes ``uf`` partitions of a stored
enriched table.  Unresolvable input raises :class:`SearchError` carrying
"did you mean" suggestions.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS
from cadastra.functions.similarity import best_jaro_winkler, ratio_per_query_word
from cadastra.functions.text import fold, fold_query, fold_text
from cadastra.operators.enrich import enrich
from cadastra.operators.joins import broadcast_if_small, only_keys_of
from cadastra.session import checkpointed


class SearchError(ValueError):
    """A search the user can correct; ``suggestions`` lists alternatives."""

    def __init__(self, message: str, suggestions: list[str] | None = None):
        super().__init__(message)
        self.suggestions = list(suggestions or [])


@dataclass
class SearchFilter:
    """Search parameters; unset ones impose nothing, all are AND-ed."""
    cidades: list[str] = field(default_factory=list)
    uf: str | None = None
    bairro: str | None = None
    cnae: str | None = None
    apenas_ativas: bool = True
    apenas_simples: bool = False
    apenas_mei: bool = False
    com_telefone: bool = False
    com_email: bool = False
    apenas_matriz: bool = False
    portes: list[str] = field(default_factory=list)
    capital_min: float | None = None
    aberta_de: _dt.date | None = None
    aberta_ate: _dt.date | None = None

    @classmethod
    def from_form(cls, form: dict) -> "SearchFilter":
        """Filter from web-form text: comma-separated cities, trimmed state,
        truthy '1'/'on'/'true' flags, capital ignored when not a number,
        dates as yyyy-mm-dd."""
        def flag(name, default=False):
            v = form.get(name)
            return default if v is None else str(v).strip().lower() in ("1", "on", "true")

        def number(name):
            try:
                return float(str(form.get(name, "")).replace(",", "."))
            except ValueError:
                return None

        def day(name):
            v = str(form.get(name, "") or "").strip()
            try:
                return _dt.date.fromisoformat(v) if v else None
            except ValueError:
                return None

        cities = [c.strip() for c in str(form.get("cidades", "") or "").split(",") if c.strip()]
        portes = [p.strip() for p in str(form.get("portes", "") or "").split(",") if p.strip()]
        return cls(cidades=cities, uf=(str(form.get("uf") or "").strip().upper() or None),
                   bairro=(str(form.get("bairro") or "").strip() or None),
                   cnae=(str(form.get("cnae") or "").strip() or None),
                   apenas_ativas=flag("apenas_ativas", True), apenas_simples=flag("apenas_simples"),
                   apenas_mei=flag("apenas_mei"), com_telefone=flag("com_telefone"),
                   com_email=flag("com_email"), apenas_matriz=flag("apenas_matriz"), portes=portes,
                   capital_min=number("capital_min"), aberta_de=day("aberta_de"), aberta_ate=day("aberta_ate"))

    def normalized_uf(self) -> str | None:
        return self.uf.strip().upper() if self.uf and self.uf.strip() else None

    def city_names(self) -> list[str]:
        return [c for c in self.cidades if c and c.strip()]


# --------------------------------------------------------------- cities

def _names_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    rows = [(i, n, fold_text(n)) for i, n in enumerate(names) if n and n.strip()]
    return spark.createDataFrame(rows, "pos int, nome string, nome_fold string")


def index_entries(est: DataFrame, municipios: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """City-index entries (uf, municipio_codigo, municipio, municipio_norm) of
    establishment rows whose municipality has a non-empty name.  With
    ``codes`` (a small frame of ``municipio`` codes) only those are scanned."""
    named = municipios.filter(F.col("descricao").isNotNull() & (F.col("descricao") != ""))
    named = named.select(F.col("codigo").alias("municipio"), F.col("descricao").alias("municipio_nome"))
    if codes is not None:
        named = named.join(codes, "municipio", "left_semi")
    pairs = est.select("uf", "municipio").join(broadcast_if_small(named), "municipio", "inner")
    return (pairs.groupBy("uf", "municipio")
            .agg(F.min("municipio_nome").alias("municipio_nome"))
            .select("uf", F.col("municipio").alias("municipio_codigo"),
                    F.col("municipio_nome").alias("municipio"),
                    fold_query("municipio_nome").alias("municipio_norm")))


def _codes_named(municipios: DataFrame, names: DataFrame) -> DataFrame:
    m = municipios.select(F.col("codigo").alias("municipio"), F.col("descricao"),
                          fold_query("descricao").alias("nome_fold"))
    # ``names`` holds the user's requested names: its size is the list's length
    return m.join(F.broadcast(names), "nome_fold", "inner")


def resolve_in_index(index: DataFrame, names: list[str], uf: str | None = None) -> DataFrame:
    """Requested names -> matching entries of a city index (uf,
    municipio_codigo, municipio, ...), with the first requested name (list
    order) that matched each entry.  Works on the stored city index of a
    snapshot, which is small, so no establishment is read."""
    nf = _names_frame(index.sparkSession, names)
    entries = index.select("uf", "municipio_codigo", "municipio",
                           fold_query("municipio").alias("nome_fold"))
    if uf:
        entries = entries.filter(F.col("uf") == uf.strip().upper())
    out = entries.join(F.broadcast(nf), "nome_fold", "inner")  # the requested names
    return (out.groupBy("uf", "municipio_codigo", "municipio")
            .agg(F.min_by("nome", "pos").alias("nome_pedido")))


def unresolved_in_index(index: DataFrame, names: list[str], uf: str | None = None) -> DataFrame:
    """Distinct folded requested names matching no entry of a city index."""
    nf = _names_frame(index.sparkSession, names)
    hit = resolve_in_index(index, names, uf).select(fold_query("municipio").alias("nome_fold")).distinct()
    return (nf.select("nome_fold").distinct().join(hit, "nome_fold", "left_anti")
            .select(F.col("nome_fold").alias("nome")))


def candidate_index(est: DataFrame, municipios: DataFrame, names: list[str]) -> DataFrame:
    """Index entries of the establishments restricted to municipalities whose
    folded name is requested (the big scan keeps only those codes, through a
    broadcast of the few matching codes)."""
    nf = _names_frame(est.sparkSession, names)
    matched = _codes_named(municipios, nf).select("municipio").distinct()
    return index_entries(est, municipios, matched)


def resolve_cities(est: DataFrame, municipios: DataFrame, names: list[str],
                   uf: str | None = None) -> DataFrame:
    """Requested names -> matched index entries of the given establishment
    rows, with the first requested name (list order) that matched each entry."""
    return resolve_in_index(candidate_index(est, municipios, names), names, uf)


def unresolved_cities(est: DataFrame, municipios: DataFrame, names: list[str],
                      uf: str | None = None) -> DataFrame:
    """Distinct folded requested names that match no city-index entry."""
    return unresolved_in_index(candidate_index(est, municipios, names), names, uf)


def suggest_cities(index: DataFrame, terms: list[str], per_term: int = 8) -> DataFrame:
    """Up to ``per_term`` index entries (name, uf) whose folded name contains
    each folded term, ordered by name then uf.  Terms are a literal list, so
    each entry emits the terms it contains; no join is needed and the top-N
    per term is limited map-side (window group limit)."""
    folded = sorted({fold_text(t) for t in terms if t and t.strip()})
    entries = index.select("municipio", "uf", F.coalesce("municipio_norm", fold_query("municipio"))
                           .alias("norm")).distinct()
    arr = F.array(*[F.lit(t) for t in folded]) if folded else F.array().cast("array<string>")
    hits = entries.select("municipio", "uf",
                          F.explode(F.filter(arr, lambda t: F.col("norm").contains(t))).alias("termo"))
    w = Window.partitionBy("termo").orderBy("municipio", "uf")
    return (hits.withColumn("ordem", F.row_number().over(w))
            .filter(F.col("ordem") <= per_term)
            .select("termo", "municipio", "uf", F.col("ordem").cast("int")))


def city_codes(municipios: DataFrame, names: list[str]) -> DataFrame:
    """Municipality codes whose folded name equals a folded requested name."""
    nf = _names_frame(municipios.sparkSession, names)
    return _codes_named(municipios, nf).select("municipio").distinct()


# ----------------------------------------------------------- activities

def activity_prefix(term: str | None) -> str | None:
    """The numeric prefix a term stands for, or None when it is not numeric."""
    p = "".join(ch for ch in (term or "") if ch not in "-/. ")
    return p if p and all("0" <= ch <= "9" for ch in p) else None


def resolve_activity_prefix(cnaes: DataFrame, term: str) -> DataFrame:
    p = activity_prefix(term)
    if p is None:
        return cnaes.select("codigo", "descricao").limit(0)
    return cnaes.filter(F.col("codigo").startswith(p)).select("codigo", "descricao")


def resolve_activity_keyword(cnaes: DataFrame, keyword: str) -> DataFrame:
    k = fold_text(keyword)
    return cnaes.filter(fold_query("descricao").contains(F.lit(k))).select("codigo", "descricao")


def resolve_activity(cnaes: DataFrame, term: str) -> DataFrame:
    """Codes by numeric prefix when the term is numeric, else by keyword."""
    if activity_prefix(term) is not None:
        return resolve_activity_prefix(cnaes, term)
    return resolve_activity_keyword(cnaes, term)


def _words(c: Column) -> Column:
    return F.split(fold(c), " ")


def suggest_activity_jaro(cnaes: DataFrame, term: str, top: int = 8,
                          min_score: float = 0.75) -> DataFrame:
    """Descriptions holding a word close to a query word (Jaro-Winkler)."""
    qwords = [w for w in fold_text(term).split(" ") if len(w) >= 4]
    descs = cnaes.select("descricao").distinct()
    if not qwords:
        return descs.select("descricao", F.lit(0.0).alias("score"), F.lit(0).alias("ordem")).limit(0)
    words = descs.select("descricao", F.explode(_words(F.col("descricao"))).alias("palavra"))
    vocab = words.select("palavra").distinct()
    scored = vocab.withColumn("sim", best_jaro_winkler(F.col("palavra"), qwords))
    best = (words.join(scored, "palavra", "inner").groupBy("descricao")
            .agg(F.max("sim").alias("score")).filter(F.col("score") >= min_score))
    topn = best.orderBy(F.desc("score"), "descricao").limit(top)
    w = Window.orderBy(F.desc("score"), "descricao")
    return topn.select("descricao", F.round("score", 6).alias("score"),
                       F.row_number().over(w).cast("int").alias("ordem"))


def suggest_activity_ratio(cnaes: DataFrame, term: str, per_word: int = 3,
                           min_ratio: float = 0.72, top: int = 8) -> DataFrame:
    """Descriptions containing one of the ``per_word`` vocabulary words most
    similar (matching-blocks ratio) to each query word."""
    qwords = [w for w in fold_text(term).split(" ") if len(w) >= 4]
    descs = cnaes.select("descricao").distinct()
    if not qwords:
        return descs.select("descricao", F.lit(0).alias("ordem")).limit(0)
    words = descs.select("descricao", F.explode(_words(F.col("descricao"))).alias("palavra"))
    vocab = words.select("palavra").distinct()
    scored = vocab.select("palavra", F.posexplode(ratio_per_query_word(F.col("palavra"), qwords))
                          .alias("q", "ratio")).filter(F.col("ratio") >= min_ratio)
    w = Window.partitionBy("q").orderBy(F.desc("ratio"), "palavra")
    chosen = (scored.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= per_word)
              .select("palavra").distinct())
    # at most ``per_word`` words per query word
    hit = words.join(F.broadcast(chosen), "palavra", "left_semi").select("descricao").distinct()
    topn = hit.orderBy("descricao").limit(top)
    return topn.select("descricao", F.row_number().over(Window.orderBy("descricao")).cast("int").alias("ordem"))


# ---------------------------------------------------------------- search

def establishment_predicate(f: SearchFilter) -> Column:
    """Predicate on establishment columns (pushed below the enrichment joins)."""
    cond = F.lit(True)
    uf = f.normalized_uf()
    if uf:
        cond = cond & (F.col("uf") == uf)
    if f.bairro and f.bairro.strip():
        cond = cond & fold_query("bairro").contains(F.lit(fold_text(f.bairro)))
    if f.apenas_ativas:
        cond = cond & (F.col("situacao_cadastral") == ACTIVE_STATUS)
    if f.com_telefone:
        cond = cond & ((F.coalesce("telefone1", F.lit("")) != "") | (F.coalesce("telefone2", F.lit("")) != ""))
    if f.com_email:
        cond = cond & (F.coalesce("email", F.lit("")) != "")
    if f.apenas_matriz:
        cond = cond & (F.col("matriz_filial") == "1")
    return cond


def enriched_predicate(f: SearchFilter) -> Column:
    """Predicate on enriched columns (company, tax, dates)."""
    cond = F.lit(True)
    if f.apenas_simples:
        cond = cond & F.col("optante_simples")
    if f.apenas_mei:
        cond = cond & F.col("optante_mei")
    if f.portes:
        cond = cond & F.col("porte_empresa").isin(list(f.portes))
    if f.capital_min is not None:
        cond = cond & (F.col("capital_social") >= F.lit(float(f.capital_min)))
    if f.aberta_de is not None:
        cond = cond & (F.col("data_abertura") >= F.lit(f.aberta_de))
    if f.aberta_ate is not None:
        cond = cond & (F.col("data_abertura") <= F.lit(f.aberta_ate))
    return cond


SUGGESTIONS = 8


def _no_city(names: list[str], index: DataFrame) -> SearchError:
    found = suggest_cities(index, names, SUGGESTIONS).orderBy("ordem", "municipio", "uf").collect()
    return SearchError("no city matches " + ", ".join(names), list(dict.fromkeys(r.municipio for r in found))[:SUGGESTIONS])


def _no_activity(term: str, cnaes: DataFrame) -> SearchError:
    similar = [] if activity_prefix(term) is not None else suggest_activity_jaro(cnaes, term, SUGGESTIONS).collect()
    return SearchError(f"no activity matches {term!r}", [r.descricao for r in similar])


def scope_establishments(est: DataFrame, municipios: DataFrame, cnaes: DataFrame,
                         f: SearchFilter) -> DataFrame:
    """Apply the establishment-level part of a search (scope, cities,
    activity and row predicates).  Raises :class:`SearchError` when neither
    city nor state is given, or when no city / activity resolves."""
    names = f.city_names()
    if not names and not f.normalized_uf():
        raise SearchError("a city or a state is required")
    out = est.filter(establishment_predicate(f))
    if names:
        codes = city_codes(municipios, names)
        if codes.isEmpty():
            raise _no_city(names, index_entries(est, municipios))
        out = out.join(broadcast_if_small(codes), "municipio", "left_semi")
    if f.cnae and f.cnae.strip():
        acts = resolve_activity(cnaes, f.cnae).select(F.col("codigo").alias("cnae_principal"))
        if acts.isEmpty():
            raise _no_activity(f.cnae, cnaes)
        out = out.join(broadcast_if_small(acts), "cnae_principal", "left_semi")
    return out


def search_rows(est: DataFrame, empresas: DataFrame, simples: DataFrame,
                municipios: DataFrame, cnaes: DataFrame, f: SearchFilter) -> DataFrame:
    """Enriched rows matching the whole filter."""
    scoped = scope_establishments(est, municipios, cnaes, f)
    if f.city_names():
        empresas, simples = only_keys_of(scoped, "cnpj_basico", empresas, simples)
    return enrich(scoped, empresas, simples, municipios, cnaes).filter(enriched_predicate(f))


def result_order() -> list[Column]:
    return [F.col("razao_social").asc_nulls_last(), F.col("cnpj_numerico").asc()]


def numbered(rows: DataFrame) -> DataFrame:
    """All ``rows`` with their 1-based ``posicao`` in result order.

    Rows are sorted over many tasks and numbered within each; what comes before a
    task's rows is the sum of the counts of the tasks before it."""
    order = [*result_order(), "uf", "municipio_codigo"]
    parts = checkpointed(rows.orderBy(*order).withColumn("_row", F.monotonically_increasing_id())).withColumn(
        "_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").agg(F.count("*").alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    return parts.join(starts, "_part").withColumn(
        "posicao", F.col("_start") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("_part", "_row", "_start")


def page(rows: DataFrame, limit: int = 300, offset: int = 0) -> DataFrame:
    """One ordered page with a 1-based ``posicao``.  The sort is a top-k
    (each task keeps only ``offset + limit`` rows); numbering happens on the
    page only."""
    top = rows.orderBy(*result_order()).offset(offset).limit(limit) if offset else \
        rows.orderBy(*result_order()).limit(limit)
    w = Window.orderBy(*result_order())
    return top.withColumn("posicao", (F.row_number().over(w) + F.lit(offset)).cast("long"))


def search_enriched(wide: DataFrame, municipios: DataFrame, cnaes: DataFrame, f: SearchFilter,
                    index: DataFrame | None = None) -> DataFrame:
    """The same search over a stored enriched table (partitioned by ``uf``):
    the state filter prunes partitions, city and activity codes become
    broadcast semi-joins, and no join with the company tables is needed.

    With the snapshot's city ``index``, requested cities are first resolved
    to their (state, code) pairs -- a handful of rows -- and applied as
    literal filters, so only the states holding those cities are read and
    row groups of other municipalities are skipped (files are sorted by
    municipality)."""
    names = f.city_names()
    uf = f.normalized_uf()
    if not names and not uf:
        raise SearchError("a city or a state is required")
    if names and index is not None:
        pairs = resolve_in_index(index, names, uf).select("uf", "municipio_codigo").collect()
        if not pairs:
            raise _no_city(names, index)
        scoped = wide.filter(F.col("uf").isin(sorted({p.uf for p in pairs}))
                             & F.col("municipio_codigo").isin(sorted({p.municipio_codigo for p in pairs}))
                             & F.concat("uf", "municipio_codigo").isin(sorted({p.uf + p.municipio_codigo for p in pairs})))
        return _enriched_filters(scoped, cnaes, dataclasses.replace(f, cidades=[], uf=uf))
    return _enriched_filters(_cities_semi_join(wide, municipios, names), cnaes, f)


def _cities_semi_join(wide: DataFrame, municipios: DataFrame, names: list[str]) -> DataFrame:
    if not names:
        return wide
    codes = city_codes(municipios, names)
    if codes.isEmpty():
        raise _no_city(names, wide.select("uf", "municipio_codigo", "municipio", "municipio_norm").filter("municipio <> ''").distinct())
    return wide.join(broadcast_if_small(codes.select(F.col("municipio").alias("municipio_codigo"))),
                     "municipio_codigo", "left_semi")


def _enriched_filters(wide: DataFrame, cnaes: DataFrame, f: SearchFilter) -> DataFrame:
    uf = f.normalized_uf()
    cond = F.lit(True)
    if uf:
        cond = cond & (F.col("uf") == uf)
    if f.bairro and f.bairro.strip():
        cond = cond & F.col("bairro_norm").contains(F.lit(fold_text(f.bairro)))
    if f.apenas_ativas:
        cond = cond & (F.col("situacao_cadastral") == ACTIVE_STATUS)
    if f.com_telefone:
        cond = cond & F.col("tem_telefone")
    if f.com_email:
        cond = cond & F.col("tem_email")
    if f.apenas_matriz:
        cond = cond & (F.col("matriz_filial") == "1")
    out = wide.filter(cond & enriched_predicate(f))
    if f.cnae and f.cnae.strip():
        # the official list has about 1,400 codes; as literals they let the scan skip row groups
        codes = sorted({x.codigo for x in resolve_activity(cnaes, f.cnae).select("codigo").collect()})
        if not codes:
            raise _no_activity(f.cnae, cnaes)
        out = out.filter(F.col("cnae_principal").isin(codes))
    return out


@dataclass
class SearchResult:
    """A search's matching rows, shared by its count and its pages.

    The rows are persisted (memory, spilling to disk) on first use, so asking
    for the count and then a page evaluates the search once.  ``unresolved``
    lists requested city names that matched nothing.
    """
    rows: DataFrame
    unresolved: DataFrame

    def count(self) -> int:
        return self.rows.count()

    def page(self, limit: int = 300, offset: int = 0) -> DataFrame:
        return page(self.rows, limit, offset)

    def release(self) -> None:
        self.rows.unpersist()


def search(est: DataFrame, empresas: DataFrame, simples: DataFrame, municipios: DataFrame,
           cnaes: DataFrame, f: SearchFilter) -> SearchResult:
    """Run a search; see :class:`SearchResult`."""
    rows = search_rows(est, empresas, simples, municipios, cnaes, f).persist(StorageLevel.MEMORY_AND_DISK)
    names = f.city_names()
    if names:
        missing = unresolved_cities(est, municipios, names, f.normalized_uf())
    else:
        missing = est.sparkSession.createDataFrame([], "nome string")
    return SearchResult(rows, missing)
