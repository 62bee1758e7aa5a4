"""Data-quality gate of a built snapshot.

All checks are computed in one pass over each input and reported together,
so a failing refresh shows every problem at once; promotion is refused when
a blocking check fails (see :mod:`cadastra.plans.refresh`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.operators.joins import broadcast_if_small
from cadastra.operators.weights import rows_per_root


@dataclass(frozen=True)
class GateThresholds:
    """Minimum figures a snapshot must reach to be promoted."""
    min_rows: int = 1_000_000
    min_states: int = 20
    min_named_percent: float = 90.0


class GateFailed(RuntimeError):
    """Raised when a snapshot fails its quality gate; carries every failed check."""

    def __init__(self, failed: list[tuple]):
        self.failed = failed
        lines = [f"{name}: {value} (limit {limit})" for name, value, limit in failed]
        super().__init__("quality gate failed:\n  - " + "\n  - ".join(lines))


def repeated_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(tabela, chave, linhas) for keys occurring more than once -- one
    partial aggregation per table, enough for the gate's counts."""
    parts = [df.groupBy(F.col(key).alias("chave")).agg(F.count(F.lit(1)).alias("linhas"))
             .filter(F.col("linhas") > 1).select(F.lit(label).alias("tabela"), "chave", "linhas")
             for label, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys occurring more than once in each join table.

    ``tables`` maps a label to ``(DataFrame, key column)``.  ``linhas`` counts
    the rows of a key, ``distintas`` the distinct whole rows among them
    (1 means exact repeats only).  Keys are counted first (map-side partial
    aggregation, one row per key), so only the rows of repeated keys -- a
    small share -- are shuffled again to count distinct whole rows.
    """
    parts = []
    for label, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("chave")).agg(F.count(F.lit(1)).alias("linhas")) \
            .filter(F.col("linhas") > 1)
        dup_rows = df.join(broadcast_if_small(counts.select(F.col("chave").alias(key))), key, "left_semi")
        whole = (dup_rows.select(F.col(key).alias("chave"), F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
                 .groupBy("chave").agg(F.count_distinct("_row").alias("distintas")))
        parts.append(counts.join(whole, "chave", "inner")
                     .select(F.lit(label).alias("tabela"), "chave", F.col("linhas").cast("long"),
                             F.col("distintas").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_conservation(raw: DataFrame, empresas: DataFrame, simples: DataFrame,
                     enriched: DataFrame) -> DataFrame:
    """Per state: raw rows, enriched rows, expected enriched rows, lost rows.

    ``enriched`` is the real left-joined table (only ``uf`` is read);
    ``esperadas`` comes from per-root row counts, so a key that silently
    failed to reach the output (e.g. a root ending in a letter written to a
    bucket never read) shows up as ``perdidas > 0``.
    """
    emp = rows_per_root(empresas, "_ne")
    tax = rows_per_root(simples, "_ns")
    # one row per (root, state) before the join: a chain's branches travel as a count
    per_root = raw.groupBy("cnpj_basico", "uf").agg(F.count(F.lit(1)).alias("_nr"))
    expected = (per_root.join(emp, "cnpj_basico", "left").join(tax, "cnpj_basico", "left")
                .groupBy("uf")
                .agg(F.sum("_nr").cast("long").alias("brutas"),
                     F.sum(F.col("_nr") * F.greatest(F.coalesce("_ne", F.lit(1)), F.lit(1))
                           * F.greatest(F.coalesce("_ns", F.lit(1)), F.lit(1))).cast("long").alias("esperadas")))
    got = enriched.groupBy("uf").agg(F.count(F.lit(1)).alias("enriquecidas"))
    return (expected.join(got, "uf", "left")
            .select("uf", "brutas", F.coalesce("enriquecidas", F.lit(0)).alias("enriquecidas"),
                    "esperadas")
            .withColumn("perdidas", F.col("esperadas") - F.col("enriquecidas")))


#: Checks that promotion needs.  Repeated keys occur in sound publications: they are reported only.
BLOCKING = ("linhas", "ufs", "com_razao", "linhas_perdidas")


def lost_rows(est: DataFrame, empresas: DataFrame, simples: DataFrame, wide: DataFrame) -> DataFrame:
    """How many rows of ``est`` are missing from the stored table ``wide`` (one row, ``perdidas``).

    A row is stored once for each pair of its root's company and tax rows, so a
    root's stored rows divided by those pairs are its establishments that arrived.
    """
    pairs = F.coalesce("_ne", F.lit(1)) * F.coalesce("_ns", F.lit(1))
    arrived = F.floor(F.coalesce("_nw", F.lit(0)) / pairs)
    per_root = rows_per_root(est, "_n")
    for df, name in ((empresas, "_ne"), (simples, "_ns"), (wide, "_nw")):
        per_root = per_root.join(rows_per_root(df, name), "cnpj_basico", "left")
    return per_root.agg(F.coalesce(F.sum(F.greatest(F.col("_n") - arrived, F.lit(0))), F.lit(0)).alias("perdidas"))


def gate_checks(wide: DataFrame, est: DataFrame, empresas: DataFrame, simples: DataFrame, municipios: DataFrame,
                cnaes: DataFrame, thresholds: GateThresholds = GateThresholds()) -> DataFrame:
    """All checks of a stored table, one row each: ``verificacao``, ``valor``, ``limite``, ``ok``.

    ``wide`` is the table as stored and ``est`` the landed rows of its publication.
    """
    t = thresholds
    named = F.count_if(F.col("razao_social") != "") * 100.0
    repeated = {"chaves_empresas_duplicadas": (empresas, "cnpj_basico"), "chaves_simples_duplicadas": (simples, "cnpj_basico"),
                "codigos_municipio_duplicados": (municipios, "codigo"), "codigos_cnae_duplicados": (cnaes, "codigo")}
    # one-value aggregates enter as scalar subqueries (no join of one-row frames)
    one = wide.agg(F.count("*").alias("linhas"), F.countDistinct("uf").alias("ufs"),
                   F.coalesce(F.try_divide(named, F.count("*")), F.lit(0.0)).alias("com_razao")).select(
        "*", est.agg(F.count("*")).scalar().alias("linhas_raw"), lost_rows(est, empresas, simples, wide).scalar().alias("linhas_perdidas"),
        *[repeated_keys({name: table}).agg(F.count("*")).scalar().alias(name) for name, table in repeated.items()])

    def check(name: str, limit: float, ok: Column, digits: int = 0) -> Column:
        return F.struct(F.lit(name).alias("verificacao"), F.round(F.col(name).cast("double"), digits).alias("valor"),
                        F.lit(float(limit)).alias("limite"), ok.alias("ok"))

    minima = [check(name, limit, F.col(name) >= limit, 1) for name, limit in (
        ("linhas", t.min_rows), ("ufs", t.min_states), ("com_razao", t.min_named_percent), ("linhas_raw", 0))]
    none = [check(name, 0, F.col(name) == 0) for name in ("linhas_perdidas", *repeated)]
    return one.select(F.explode(F.array(*minima, *none)).alias("c")).select("c.*")


def raise_on_failure(checks: DataFrame) -> None:
    """Abort (raise :class:`GateFailed`) listing every failed check."""
    failed = [(r.verificacao, r.valor, r.limite) for r in checks.filter(~F.col("ok")).collect()]
    if failed:
        raise GateFailed(failed)
