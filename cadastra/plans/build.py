"""Build the enriched table of one publication, resumably.

The table is written partitioned by ``uf`` with zstd compression.  States
are built in batches; after each batch commits, one marker row per state is
appended to ``_built_states``.  A resumed build skips marked states and
rewrites the others with dynamic partition overwrite, so a state directory
half-written by an interrupted batch is replaced, never appended to.
Markers are written only after the data commit, so no state is ever marked
without its rows.  Each batch re-reads only its states from the inputs
(the state filter is pushed into the establishment scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.enrich import enrich
from cadastra.session import path_exists
from cadastra.sources.tables import RegistryTables, publication

MARKER_SCHEMA = "uf string"


def built_states(spark: SparkSession, target: str) -> set[str]:
    path = f"{target}/_built_states"
    if not path_exists(spark, path):
        return set()
    return {r.uf for r in spark.read.schema(MARKER_SCHEMA).parquet(path).collect()}


def _mark(spark: SparkSession, target: str, states: list[str]) -> None:
    spark.createDataFrame([(s,) for s in states], MARKER_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{target}/_built_states")


def write_wide(wide: DataFrame, target: str) -> None:
    """Write enriched rows partitioned by state; only the states present in
    ``wide`` are replaced (dynamic partition overwrite).

    ``rebalance`` lets AQE split a state holding a large share of the rows
    over several tasks (and merge small ones), instead of one task per
    state; rows are sorted by municipality inside each file so Parquet
    statistics let city searches skip row groups."""
    (wide.hint("rebalance", "uf").sortWithinPartitions("municipio_codigo", "cnpj_numerico")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("uf").parquet(f"{target}/wide"))


def build_wide(spark: SparkSession, tables: RegistryTables, referencia: str, target: str,
               states_per_batch: int = 64, resume: bool = True, max_batches: int | None = None,
               states: list[str] | None = None) -> list[str]:
    """Build (or finish building) the enriched table of ``referencia`` under
    ``target``.  Returns the states built in this run.

    Every batch reads the company and tax tables once, so the default puts
    all states in one batch (one scan, one commit); smaller batches give
    finer restart points.  ``max_batches`` bounds the work of one run; a
    later run with ``resume`` finishes it."""
    est = tables.estabelecimentos.filter(F.col("referencia") == referencia)
    if states is None:
        states = sorted(r.uf for r in est.select("uf").distinct().collect())
    done = built_states(spark, target) if resume else set()
    todo = [s for s in states if s not in done]
    built: list[str] = []
    for i in range(0, len(todo), states_per_batch):
        if max_batches is not None and i // states_per_batch >= max_batches:
            break
        batch = todo[i:i + states_per_batch]
        wide = enrich(est.filter(F.col("uf").isin(batch)), tables.empresas, tables.simples,
                      tables.municipios, tables.cnaes)
        write_wide(wide, target)
        _mark(spark, target, batch)
        built.extend(batch)
    return built


def read_wide(spark: SparkSession, target: str) -> DataFrame:
    """The stored enriched table, whole or from the parts that its list names; ``uf`` stays text."""
    if path_exists(spark, f"{target}/partes"):
        return read_parts(spark, target)
    return spark.read.option("basePath", f"{target}/wide").parquet(f"{target}/wide")


def parts_of(spark: SparkSession, target: str) -> DataFrame:
    """The list of a table's parts: ``uf``, ``parte`` and the build that wrote it, ``origem``."""
    return spark.read.schema("uf string, parte string, origem string").parquet(f"{target}/partes")


def read_parts(spark: SparkSession, target: str) -> DataFrame:
    """The enriched rows of all listed parts, wherever earlier builds have left them."""
    stored = spark.read.schema("base string").json(f"{target}/base").first().base
    parts = parts_of(spark, target).collect()
    schema = spark.read.parquet(f"{target}/formato").schema
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [f"{stored}/origem={p.origem}/uf={p.uf}/parte={p.parte}" for p in parts]
    return spark.read.schema(schema).option("basePath", stored).parquet(*paths).select(schema.names)


def newest_reference(tables: RegistryTables) -> str | None:
    row = tables.estabelecimentos.agg(F.max("referencia").alias("r")).collect()[0]
    return row.r


def current_rows(tables: RegistryTables) -> DataFrame:
    return publication(tables.estabelecimentos, "current")
