"""Queries without reference SQL: plain-Python and round-trip checks."""

import datetime as dt
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cadastra.jobs import snapshot
from cadastra.operators import novelty as N
from cadastra.operators import search as S
from cadastra.operators.enrich import enrich
from cadastra.plans import export
from cadastra.sources.tables import RegistryTables
from tests.compare import normalise


def test_write_wide_by_state_round_trip(spark, sf001):
    t = RegistryTables(spark, sf001)
    back = snapshot.write_wide_by_state(spark, sf001)
    direct = enrich(t.current(), t.empresas, t.simples, t.municipios, t.cnaes)
    assert dict(back.dtypes)["uf"] == "string"
    assert normalise(back.select(*direct.columns).collect()) == normalise(direct.collect())


def test_new_exports_round_trip(spark, sf001):
    t = RegistryTables(spark, sf001)
    f = S.SearchFilter(cidades=["Sao Bernaldo da Vargem", "Tami"], apenas_ativas=True)
    back = snapshot.new_export_combined(spark, sf001)
    scoped = S.scope_establishments(t.current(), t.municipios, t.cnaes, f)
    new = N.new_rows(scoped, t.previous()).drop("cnpj_numerico")
    rows = enrich(new, t.empresas, t.simples, t.municipios, t.cnaes)
    exp = export.labelled(rows.orderBy(*N.newest_first()), bom=False)
    assert back.columns == exp.columns
    assert normalise(back.collect()) == normalise(exp.collect())
    got_sp = snapshot.export_new_csv(spark, sf001)
    assert got_sp.count() == N.new_rows(t.current().filter("uf = 'SP' AND situacao_cadastral = '02'"),
                                        t.previous()).join(t.empresas.select("cnpj_basico"), "cnpj_basico", "left") \
        .join(t.simples.select("cnpj_basico"), "cnpj_basico", "left").count()


def test_legacy_export_round_trip(spark, sf001):
    t = RegistryTables(spark, sf001)
    back = snapshot.legacy_export_csv(spark, sf001)
    cur = t.current().filter((F.col("uf") == "SP") & (F.col("situacao_cadastral") == "02"))
    rows = export.legacy_rows(cur, t.empresas, t.simples, t.municipios, t.cnaes)
    exp = rows.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in back.columns])
    assert normalise(back.collect()) == normalise(exp.collect())
