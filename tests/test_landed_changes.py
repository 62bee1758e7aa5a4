"""Inputs that change between runs or differ from the usual: files landed anew, long fields, folders."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cadastra.functions.registry import parse_capital
from cadastra.functions.similarity import jaro
from cadastra.operators.joins import bounded_rows
from cadastra.operators.quality import GateThresholds
from cadastra.operators.search import SearchFilter, numbered
from cadastra.plans import build, monitor, refresh, retention, snapshots
from cadastra.sources.tables import RegistryTables
from cadastra.streaming.common import run_until_caught_up, table_stream, write_batch


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="cadastra-test-")


def _land(spark, source, target, share):
    for name in ("estabelecimentos", "empresas", "simples", "municipios", "cnaes"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "estabelecimentos" and share < 1:
            df = df.filter(F.pmod(F.xxhash64("cnpj_basico"), F.lit(100)) < 100 * share)
        df.write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    return RegistryTables(spark, target)


def test_publication_landed_in_full_later_is_rebuilt(spark, sf0001, root):
    half = _land(spark, sf0001, f"{root}/landed", 0.5)
    wanted = RegistryTables(spark, sf0001).current().count()
    rejected = refresh.refresh(spark, half, f"{root}/site", GateThresholds(min_rows=wanted))
    assert not rejected.summary.first().aprovada
    whole = _land(spark, sf0001, f"{root}/landed", 1)
    plain = refresh.refresh(spark, whole, f"{root}/site", GateThresholds(min_rows=wanted))
    assert plain.summary.first().aprovada and plain.summary.first().linhas_todas >= wanted
    first = snapshots.current_path(spark, f"{root}/site")
    forced = refresh.refresh(spark, whole, f"{root}/site", GateThresholds(min_rows=wanted), force=True)
    assert forced.summary.first().linhas_todas == plain.summary.first().linhas_todas
    second = snapshots.current_path(spark, f"{root}/site")
    assert first != second
    a, b = (build.read_wide(spark, x) for x in (first, second))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert {"linhas_perdidas", "linhas"}.isdisjoint(c.verificacao for c in forced.failed)
    lost = whole.current().filter("uf = 'SP'").count()
    approved, failed = refresh.gate(whole, forced.referencia, b.filter("uf <> 'SP'"), GateThresholds(min_rows=wanted))
    assert not approved and {c.verificacao: c.valor for c in failed}["linhas_perdidas"] == lost > 0

    rows = refresh.search_current(spark, f"{root}/site", whole, SearchFilter(uf="SP")).rows
    found = numbered(rows).orderBy("posicao").collect()
    assert [r.posicao for r in found] == list(range(1, rows.count() + 1))
    names = [(r.razao_social is None, r.razao_social or "", r.cnpj_numerico) for r in found]
    assert names == sorted(names)


def test_row_bound_follows_a_table_that_grows(spark, root):
    spark.range(5).write.parquet(f"{root}/t")
    assert bounded_rows(spark.read.parquet(f"{root}/t"), 10) == 5
    spark.range(50).write.mode("overwrite").parquet(f"{root}/t")
    assert bounded_rows(spark.read.parquet(f"{root}/t"), 10) == 11


def test_retention_cut_is_utc_in_any_session_zone(spark, root):
    cut = dt.datetime(2026, 7, 1)
    times = [cut - dt.timedelta(microseconds=1), cut, cut + dt.timedelta(hours=2)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, quando timestamp_ntz")
    for zone in ("UTC", "America/Sao_Paulo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            path = f"{root}/{zone}"
            retention.write_log(rows, path)
            kept = retention.apply_retention(spark, path, cut + dt.timedelta(days=30), 30)
            assert sorted(r.id for r in kept.collect()) == [1, 2]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stream_reads_a_table_stored_as_a_folder(spark, root):
    rows = spark.createDataFrame([(1, "2026-07/", True), (2, "x", False)], "id long, caminho string, eh_pasta boolean")
    for n in range(2):
        rows.select("caminho", "eh_pasta").write.mode("append").parquet(f"{root}/publicacoes.parquet")
        run_until_caught_up(table_stream(spark, root, "publicacoes"), lambda df, i: write_batch(df, f"{root}/out", i),
                            f"{root}/checkpoint", "append")
        assert spark.read.parquet(f"{root}/out").count() == 2 * (n + 1)


def test_monitor_reports_a_root_with_a_letter_once(spark, root):
    def match(*roots):
        return spark.createDataFrame([(r,) for r in roots], "cnpj_basico string")
    monitor.run_monitor(spark, root, match("00000001"), "busca")
    assert [r.cnpj_basico for r in monitor.run_monitor(spark, root, match("00000001", "1234567A"), "busca").collect()] == ["1234567A"]
    assert monitor.run_monitor(spark, root, match("00000001", "1234567A"), "busca").isEmpty()


def test_capital_and_similarity_values(spark):
    df = spark.createDataFrame([("15000,00",), (" 100,00",), ("100d",), ("5F",), ("1.500,00",), ("",), (None,)], "c string")
    assert [r.v for r in df.select(parse_capital("c").alias("v")).collect()] == [15000.0, 100.0, None, None, None, None, None]
    assert round(jaro("BEBIDAS;", "MADEIRA"), 4) == 0.6071
