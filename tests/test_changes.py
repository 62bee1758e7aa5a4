"""Refresh from changes on made-up tables: the result equals a full build, and unchanged parts stay where they are."""

import pytest
from pyspark.sql import functions as F

from cadastra.operators.enrich import enrich, enrich_tables
from cadastra.operators.quality import GateThresholds
from cadastra.plans import build, changes, snapshots
from cadastra.plans.changes import refresh_from_changes
from cadastra.plans.refresh import search_current
from cadastra.operators.search import SearchFilter
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables

ANY = GateThresholds(min_rows=1, min_states=1, min_named_percent=0.0)


@pytest.fixture
def tables(spark, sf0001):
    return lambda: RegistryTables(spark, sf0001)


def _current(spark, root):
    path = snapshots.current_path(spark, root)
    return build.read_wide(spark, path), {(p.uf, p.parte): p.origem for p in build.parts_of(spark, path).collect()}


def _same(a, b):
    return a.exceptAll(b.select(a.columns)).isEmpty() and b.select(a.columns).exceptAll(a).isEmpty()


def test_only_changed_parts_are_written(spark, tables):
    root, t = scratch_path(spark, "installation"), tables()
    first = refresh_from_changes(spark, t, root, ANY)
    wide, parts = _current(spark, root)
    assert first.promotion.first().promovida and _same(wide, enrich_tables(t))
    assert refresh_from_changes(spark, tables(), root, ANY).skipped
    assert snapshots.read_pointers(spark, root).versao == 1

    company = t.current().join(t.empresas, "cnpj_basico", "left_semi").select("cnpj_basico").first()[0]
    states = {r.uf for r in t.current().filter(F.col("cnpj_basico") == company).select("uf").distinct().collect()}
    renamed = tables()
    renamed.empresas = t.empresas.withColumn("razao_social", F.when(F.col("cnpj_basico") == company, "NOME NOVO").otherwise(F.col("razao_social")))
    done = refresh_from_changes(spark, renamed, root, ANY)
    after, later = _current(spark, root)
    assert {p for p in later if later[p] != parts.get(p)} == {(uf, company[:2]) for uf in states} and set(later) == set(parts)
    assert _same(after, enrich_tables(renamed)) and _same(wide, enrich_tables(t))
    index = spark.read.parquet(f"{done.path}/cidades")
    assert index.agg(F.sum("qtd_empresas")).first()[0] == after.filter("municipio <> ''").count()
    assert snapshots.read_metadata(spark, root, done.referencia).first().linhas == after.filter("municipio <> ''").count()
    assert search_current(spark, root, renamed, SearchFilter(uf=min(states), apenas_ativas=False)).rows.filter("razao_social = 'NOME NOVO'").count() > 0


def test_lookups_removals_and_rejected_builds(spark, tables):
    root, t = scratch_path(spark, "installation"), tables()
    refresh_from_changes(spark, t, root, ANY)
    before, parts = _current(spark, root)
    code = t.current().groupBy("municipio").count().orderBy("count", "municipio").first()[0]
    fewer = tables()
    fewer.municipios = t.municipios.withColumn("descricao", F.when(F.col("codigo") == code, "Outra").otherwise(F.col("descricao")))
    fewer.estabelecimentos = t.estabelecimentos.filter("uf <> 'SP' OR NOT startswith(cnpj_basico, '0')")
    refused = refresh_from_changes(spark, fewer, root, GateThresholds(min_rows=1 << 40))
    assert not refused.promotion.first().promovida and _current(spark, root)[1] == parts
    assert refresh_from_changes(spark, fewer, root, ANY).promotion.first().promovida
    assert _same(_current(spark, root)[0], enrich_tables(fewer)) and _same(before, enrich_tables(t))


def test_rows_are_dealt_out_without_derived_columns(spark, tables, monkeypatch):
    """What is shuffled for the write are landed fields, not the labels and forms made from them."""
    dealt = []

    def watched(*args, arrange, **options):
        return enrich(*args, arrange=lambda rows: dealt.append(arrange(rows)) or dealt[-1], **options)

    monkeypatch.setattr(changes, "enrich", watched)
    root, t = scratch_path(spark, "installation"), tables()
    refresh_from_changes(spark, t, root, ANY)
    assert len(dealt) == 1 and not {"cnpj", "cnpj_numerico", "bairro_norm", "municipio_norm", "telefone_fmt"} & set(dealt[0].columns)
    assert _same(_current(spark, root)[0], enrich_tables(t))
