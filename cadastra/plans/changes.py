"""Monthly refresh from changes: rewrite only what changed since the installed snapshot.

The enriched table is stored in parts, one for each state and beginning of the
company root.  Roots are given out in ascending order and young companies change
most, so that many parts stay as they are for months.  Layout under an installation
root::

    partes/origem=<build>/uf=XX/parte=NN/            enriched rows, never changed once written
    snapshots/<referencia>/<build>/partes/           which build wrote each part of this table
    snapshots/<referencia>/<build>/marcas/           a fingerprint for each company and state
    snapshots/<referencia>/<build>/por_municipio/    rows by part and municipality
    snapshots/<referencia>/<build>/cidades/          city index
    snapshots/<referencia>/<build>/trechos/          substring index of neighbourhoods

A company's fingerprint covers every field that the enriched table shows of it: its
establishments, company and tax rows, and the names of its municipalities and
activities.  Parts of companies whose fingerprint changed are enriched anew into a
folder of the new build; the other parts are only listed again.  Readers follow the
pointer to one list, so they see the former table or the new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import cityindex
from cadastra.operators.enrich import COMPANY_COLUMNS, TAX_COLUMNS, enrich, lookup_side, text_as_empty
from cadastra.operators.quality import GateThresholds
from cadastra.plans import build, snapshots, substrings
from cadastra.plans.refresh import RefreshOutcome, gate, summary_of
from cadastra.session import path_exists
from cadastra.sources.tables import ESTABLISHMENT_KEPT, RegistryTables

#: Leading characters of the root that name a part.
PART_CHARACTERS = 2
MARKS = "cnpj_basico string, uf string, marca bigint"


def part_of(root: str = "cnpj_basico") -> Column:
    return F.substring(root, 1, PART_CHARACTERS)


def _sums(rows: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """Number and sum of the rows' hashes by key, which don't depend on the order of rows."""
    h = F.xxhash64(F.lit(name), *[F.coalesce(c, F.lit("")) for c in columns])
    return rows.select(*keys, h.cast("decimal(20,0)").alias("h")).groupBy(*keys).agg(F.count("*").alias("n"), F.sum("h").alias("h"))


def fingerprints(tables: RegistryTables, referencia: str) -> DataFrame:
    """``cnpj_basico``, ``uf`` and a ``marca`` that changes with any enriched row of the company in that state."""
    est = (text_as_empty(tables.estabelecimentos.filter(F.col("referencia") == referencia).select(*ESTABLISHMENT_KEPT), ESTABLISHMENT_KEPT)
           .join(lookup_side(tables.municipios, "municipio", "municipio_nome"), "municipio", "left")
           .join(lookup_side(tables.cnaes, "cnae_principal", "cnae_nome"), "cnae_principal", "left"))
    own = _sums(est, ["cnpj_basico", "uf"], [*ESTABLISHMENT_KEPT, "municipio_nome", "cnae_nome"], "estabelecimentos")
    others = _sums(tables.empresas, ["cnpj_basico"], COMPANY_COLUMNS, "empresas").union(
        _sums(tables.simples, ["cnpj_basico"], TAX_COLUMNS, "simples")).groupBy("cnpj_basico").agg(
        F.sum("n").alias("m"), F.sum("h").alias("g"))
    return own.join(others, "cnpj_basico", "left").select("cnpj_basico", "uf", F.xxhash64("n", "h", "m", "g").alias("marca"))


def changed_parts(before: DataFrame, now: DataFrame) -> DataFrame:
    """``uf``, ``parte`` and number of ``empresas`` that were added, removed or altered there."""
    was = before.withColumnRenamed("marca", "antes")
    return now.join(was, ["cnpj_basico", "uf"], "full").filter(~F.col("marca").eqNullSafe(F.col("antes"))).groupBy(
        "uf", part_of().alias("parte")).agg(F.count("*").alias("empresas"))


def _per_city(wide: DataFrame) -> DataFrame:
    return wide.groupBy("uf", part_of().alias("parte"), "municipio_codigo").agg(
        F.min("municipio").alias("municipio"), F.min("municipio_norm").alias("municipio_norm"), F.count("*").alias("linhas"))


def refresh_from_changes(spark: SparkSession, tables: RegistryTables, root: str,
                         thresholds: GateThresholds = GateThresholds()) -> RefreshOutcome:
    """Bring the installed snapshot to the newest publication and the tables as they are.

    Nothing is written or promoted when nothing changed.  A snapshot that wasn't
    stored in parts, or none at all, counts as if everything had changed.  The gate
    checks the whole new table; if it fails, readers keep the installed one, and the
    next run starts from that again.
    """
    referencia = build.newest_reference(tables)
    before = snapshots.read_pointers(spark, root)
    installed = snapshots.current_path(spark, root)
    if installed is not None and not path_exists(spark, f"{installed}/partes"):
        installed = None
    if referencia is None:
        return RefreshOutcome(None, True, summary_of(spark, []), None, installed)
    version = f"partes-{uuid.uuid4().hex[:12]}"
    target, stored = snapshots.build_path(root, referencia, version), f"{root.rstrip('/')}/partes"

    fingerprints(tables, referencia).write.parquet(f"{target}/marcas")
    now = spark.read.schema(MARKS).parquet(f"{target}/marcas")
    was = spark.read.schema(MARKS).parquet(f"{installed}/marcas") if installed else spark.createDataFrame([], MARKS)
    # at most one row for each state and beginning of a root
    changed = [(r.uf, r.parte) for r in changed_parts(was, now).collect()]
    if not changed and referencia == before.atual:
        return RefreshOutcome(referencia, True, summary_of(spark, []), None, installed)

    within = F.concat("uf", part_of()).isin([uf + part for uf, part in changed])
    roots = part_of().isin(sorted({part for _, part in changed}))
    est = tables.estabelecimentos.filter((F.col("referencia") == referencia) & within)
    wide = enrich(est, tables.empresas.filter(roots), tables.simples.filter(roots), tables.municipios, tables.cnaes,
                  arrange=lambda rows: rows.withColumn("parte", part_of()).hint("rebalance", "uf", "parte"))
    (wide.withColumn("parte", part_of()).sortWithinPartitions("uf", "parte", "municipio_codigo", "cnpj_numerico")
     .write.option("compression", "zstd").partitionBy("uf", "parte").parquet(f"{stored}/origem={version}"))
    wide.limit(0).write.parquet(f"{target}/formato")
    spark.createDataFrame([(stored,)], "base string").coalesce(1).write.json(f"{target}/base")

    gone = spark.createDataFrame(changed, "uf string, parte string")
    present = now.select("uf", part_of().alias("parte")).distinct().join(F.broadcast(gone), ["uf", "parte"], "left_semi").withColumn("origem", F.lit(version))
    counts = "uf string, parte string, municipio_codigo string, municipio string, municipio_norm string, linhas bigint"
    if installed:
        present = build.parts_of(spark, installed).join(F.broadcast(gone), ["uf", "parte"], "left_anti").union(present)
    present.coalesce(1).write.parquet(f"{target}/partes")
    table = build.read_wide(spark, target)
    fresh = _per_city(table.filter(within))
    if installed:
        fresh = spark.read.schema(counts).parquet(f"{installed}/por_municipio").join(F.broadcast(gone), ["uf", "parte"], "left_anti").unionByName(fresh)
    fresh.write.parquet(f"{target}/por_municipio")
    runs = substrings.runs_by_file(table.filter(within), part_of().alias("parte"))
    if installed and path_exists(spark, f"{installed}/trechos"):
        runs = spark.read.parquet(f"{installed}/trechos").join(F.broadcast(gone), ["uf", "parte"], "left_anti").unionByName(runs)
    elif installed:
        runs = substrings.runs_by_file(table, part_of().alias("parte"))
    substrings.write_index(runs, f"{target}/trechos")
    index = (spark.read.schema(counts).parquet(f"{target}/por_municipio").filter("municipio <> ''").groupBy("uf", "municipio_codigo")
             .agg(F.min("municipio").alias("municipio"), F.min("municipio_norm").alias("municipio_norm"), F.sum("linhas").alias("qtd_empresas")))
    index.orderBy("uf", "municipio", "municipio_codigo").write.option("compression", "zstd").parquet(f"{target}/cidades")
    description = cityindex.snapshot_metadata(spark.read.parquet(f"{target}/cidades"), F.lit(referencia))
    snapshots.write_metadata(description, root, referencia, version)

    approved, failed = gate(tables, referencia, table, thresholds)
    promotion = snapshots.promote(spark, root, referencia, approved, before, version)
    figures = snapshots.read_description(spark, target).first()
    summary = summary_of(spark, [(referencia, figures.linhas, table.count(), figures.municipios, figures.ufs, approved)])
    return RefreshOutcome(referencia, False, summary, promotion, target, failed)
