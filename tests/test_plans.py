"""Snapshot build, resume, promotion and export round trips."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadastra.operators.enrich import enrich
from cadastra.operators.quality import GateThresholds
from cadastra.plans import build, export, refresh, snapshots
from cadastra.sources.tables import RegistryTables


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="cadastra-test-")


def test_resume_after_interruption_equals_full_build(spark, sf001, root):
    t = RegistryTables(spark, sf001)
    ref = build.newest_reference(t)
    full = f"{root}/full"
    build.build_wide(spark, t, ref, full)
    part = f"{root}/part"
    first = build.build_wide(spark, t, ref, part, states_per_batch=5, max_batches=2)
    assert len(first) == 10
    # a half-written state left by an interrupted batch: junk rows in one state directory
    junk_state = sorted(r.uf for r in t.current().select("uf").distinct().collect())[-1]
    wide = build.read_wide(spark, full).filter(F.col("uf") == junk_state).limit(3)
    wide.drop("uf").write.mode("append").parquet(f"{part}/wide/uf={junk_state}")
    second = build.build_wide(spark, t, ref, part, states_per_batch=5, resume=True)
    assert set(first).isdisjoint(second)
    a = build.read_wide(spark, full)
    b = build.read_wide(spark, part)
    assert a.count() == b.count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    # a rerun has nothing left to do
    assert build.build_wide(spark, t, ref, part, states_per_batch=5, resume=True) == []


def test_refresh_promotes_once_and_keeps_previous(spark, sf001, root):
    t = RegistryTables(spark, sf001)
    snapshots.write_pointers(spark, root, snapshots.Pointers("2026-06", None, 1))
    out = refresh.refresh(spark, t, root, GateThresholds(min_rows=1))
    assert not out.skipped
    row = out.promotion.collect()[0]
    assert (row.atual_antes, row.atual_depois, row.anterior_depois, row.promovida) == \
        ("2026-06", "2026-07", "2026-06", True)
    p = snapshots.read_pointers(spark, root)
    assert (p.atual, p.anterior, p.versao) == ("2026-07", "2026-06", 2)
    again = refresh.refresh(spark, t, root, GateThresholds(min_rows=1))
    assert again.skipped and again.summary.isEmpty()
    meta = snapshots.read_metadata(spark, root, "2026-07").collect()
    assert len(meta) == 1 and meta[0].linhas == out.summary.collect()[0].linhas


def test_failed_gate_does_not_promote(spark, sf001, root):
    t = RegistryTables(spark, sf001)
    out = refresh.refresh(spark, t, root, GateThresholds())  # 1,000,000 rows required
    assert out.summary.collect()[0].aprovada is False
    assert out.promotion.collect()[0].promovida is False
    assert snapshots.read_pointers(spark, root).atual is None


def test_missing_or_corrupt_metadata_yields_no_row(spark, root):
    assert snapshots.read_metadata(spark, root, "2030-01").isEmpty()
    p = Path(root) / "snapshots" / "2030-02" / "metadata"
    p.mkdir(parents=True)
    (p / "part-0.json").write_text("{not json\n")
    assert snapshots.read_metadata(spark, root, "2030-02").isEmpty()


def test_export_round_trip_and_bounded_files(spark, sf001, root):
    t = RegistryTables(spark, sf001)
    rows = enrich(t.current().filter(F.col("uf") == "RS"), t.empresas, t.simples, t.municipios, t.cnaes)
    path = f"{root}/export"
    export.write_csv(rows, path, max_rows_per_file=100)
    back = export.read_csv(spark, path)
    assert back.columns == list(export.EXPORT_LABELS.values())
    expected = export.labelled(rows.orderBy(*export.export_order()), bom=False)
    assert back.exceptAll(expected).isEmpty() and expected.exceptAll(back).isEmpty()
    files = sorted(Path(path).glob("part-*.csv"))
    first = files[0].read_bytes()
    assert first.startswith(b"\xef\xbb\xbfCNPJ;")
    for f in files:
        lines = f.read_text(encoding="utf-8-sig").splitlines()
        assert 1 < len(lines) <= 101 and lines[0].startswith("CNPJ;")
    slices = export.file_slices_of(back.withColumn("_id", F.translate("CNPJ", "./-", "")), "_id").collect()
    assert sum(s.linhas for s in slices) == rows.count()
    assert all(s.linhas <= 100 for s in slices)
    ids = [r._id for r in rows.orderBy(*export.export_order()).select(
        F.col("cnpj_numerico").alias("_id")).collect()]
    starts, pos = [], 0
    for s in sorted(slices, key=lambda s: s.arquivo_ordem):
        starts.append(ids[pos])
        pos += s.linhas
    assert [s.primeiro for s in sorted(slices, key=lambda s: s.arquivo_ordem)] == starts


def test_monitor_baseline_then_new_roots(spark, sf001, root):
    from cadastra.plans import monitor
    t = RegistryTables(spark, sf001)
    cur = t.current().filter((F.col("uf") == "SP") & (F.col("situacao_cadastral") == "02"))
    first_part = cur.filter(F.col("cnpj_basico") < "00500000")
    # first run for a new search id: nothing reported, matches become the baseline
    out = monitor.run_monitor(spark, root, first_part, "busca_teste")
    assert out.isEmpty() and monitor.read_log(spark, root).isEmpty()
    # second run over all rows: only roots outside the baseline are reported
    out2 = monitor.run_monitor(spark, root, cur, "busca_teste").collect()
    expected = {r.cnpj_basico for r in cur.filter(F.col("cnpj_basico") >= "00500000")
                .select("cnpj_basico").distinct().collect()} - \
        {r.cnpj_basico for r in first_part.select("cnpj_basico").distinct().collect()}
    assert {r.cnpj_basico for r in out2} == expected
    # third run: nothing new, log unchanged, seen set grew by versions only
    assert monitor.run_monitor(spark, root, cur, "busca_teste").isEmpty()
    assert monitor.read_log(spark, root).count() == len(expected)
    seen, version = monitor.latest_seen(spark, root)
    assert version == 3


def test_retention_rewrites_only_the_boundary_day(spark, sf001, root):
    import datetime as dt
    from cadastra.plans import retention
    ev = spark.read.parquet(f"{sf001}/eventos.parquet")
    path = f"{root}/log"
    retention.write_log(ev, path)
    before = {p.name: sorted(f.name for f in p.iterdir()) for p in Path(path).iterdir() if p.name.startswith("dia=")}
    instant = dt.datetime(2026, 7, 31, 12, 30)
    kept = retention.apply_retention(spark, path, instant, 30, key="id")
    cut = instant - dt.timedelta(days=30)
    after = {p.name: sorted(f.name for f in p.iterdir()) for p in Path(path).iterdir() if p.name.startswith("dia=")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert changed == [f"dia={cut.date().isoformat()}"]
    exp = ev.filter(F.col("quando") >= F.lit(cut)).dropDuplicates(["id"])
    assert kept.count() == exp.count()
    assert kept.select("id").exceptAll(exp.select("id")).isEmpty()


def test_search_over_stored_table_matches_raw_search(spark, sf001, root):
    from cadastra.operators import search as S
    t = RegistryTables(spark, sf001)
    target = f"{root}/snap"
    build.build_wide(spark, t, build.newest_reference(t), target)
    wide = build.read_wide(spark, target)
    filters = [S.SearchFilter(uf="SP"),
               S.SearchFilter(cidades=["sao bernaldo da vargem", "Tami"], com_email=True),
               S.SearchFilter(uf="rs", bairro="jardim", apenas_simples=True, cnae="comercio"),
               S.SearchFilter(uf="MG", apenas_ativas=False, portes=["01", "03"], capital_min=1000.0)]
    from cadastra.operators.cityindex import city_index_of_wide
    index = city_index_of_wide(wide)
    for f in filters:
        b = S.page(S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f), 50, 10)
        cols = ["posicao", "cnpj_numerico", "razao_social", "uf"]
        for idx in (None, index):
            a = S.page(S.search_enriched(wide, t.municipios, t.cnaes, f, index=idx), 50, 10)
            assert a.select(cols).collect() == b.select(cols).collect()
    # with the index, a city search reads only the states holding the city
    plan = S.search_enriched(wide, t.municipios, t.cnaes, S.SearchFilter(cidades=["Tami"]), index=index) \
        ._jdf.queryExecution().executedPlan().toString()
    part = plan[plan.index("PartitionFilters:"):].split("]", 1)[0]
    assert "= RS" in part or "IN (RS)" in part
    with pytest.raises(S.SearchError):
        S.search_enriched(wide, t.municipios, t.cnaes, S.SearchFilter())


def test_resolvers_on_stored_index_match_establishment_form(spark, sf001, root):
    from cadastra.operators import search as S
    from cadastra.operators.cityindex import city_index_of_wide
    t = RegistryTables(spark, sf001)
    target = f"{root}/snap"
    build.build_wide(spark, t, build.newest_reference(t), target)
    index = city_index_of_wide(build.read_wide(spark, target))
    names = ["Tami", " sao bernaldo da vargem", "Nao Existe", ""]
    for uf in (None, "sp"):
        a = sorted(S.resolve_in_index(index, names, uf).collect())
        b = sorted(S.resolve_cities(t.current(), t.municipios, names, uf).collect())
        assert a == b
        assert sorted(S.unresolved_in_index(index, names, uf).collect()) == \
            sorted(S.unresolved_cities(t.current(), t.municipios, names, uf).collect())


def test_search_result_shares_rows_between_count_and_page(spark, sf001):
    from cadastra.operators import search as S
    t = RegistryTables(spark, sf001)
    f = S.SearchFilter(cidades=["Tami", "Cidade Nenhuma"], com_telefone=True)
    res = S.search(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f)
    n = res.count()
    page = res.page(20, 5).collect()
    assert n == S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f).count()
    assert [r.posicao for r in page] == list(range(6, 6 + len(page)))
    assert [r.nome for r in res.unresolved.collect()] == ["CIDADE NENHUMA"]
    res.release()


def test_novelty_by_company_root_is_stricter(spark, sf001):
    from cadastra.operators import novelty as N
    t = RegistryTables(spark, sf001)
    by_id = N.new_rows(t.current(), t.previous())
    by_root = N.new_rows(t.current(), t.previous(), key=N.COMPANY_KEY)
    ids = {r.cnpj_numerico for r in by_id.select("cnpj_numerico").collect()}
    roots = {r.cnpj_numerico for r in by_root.select("cnpj_numerico").collect()}
    assert roots <= ids and len(roots) < len(ids)
    prev_roots = {r.cnpj_basico for r in t.previous().select("cnpj_basico").distinct().collect()}
    assert all(r[:8] not in prev_roots for r in roots)


def test_monitor_rerun_after_stop_logs_once(spark, sf001, root):
    from cadastra.plans import monitor
    t = RegistryTables(spark, sf001)
    cur = t.current().filter((F.col("uf") == "SP") & (F.col("situacao_cadastral") == "02"))
    base = cur.filter(F.col("cnpj_basico") < "00500000")
    monitor.run_monitor(spark, root, base, "busca_teste")
    first = {r.cnpj_basico for r in monitor.run_monitor(spark, root, cur, "busca_teste").collect()}
    # a stop after logging, before the seen-set version was written: a copy
    # of the state without its newest seen-set version
    import shutil
    last = sorted(p.name for p in (Path(root) / "seen").iterdir() if p.name.startswith("version="))[-1]
    copy = root + "-copy"
    shutil.copytree(root, copy, ignore=lambda d, names: [n for n in names if n == last])
    again = {r.cnpj_basico for r in monitor.run_monitor(spark, copy, cur, "busca_teste").collect()}
    assert again == first
    assert monitor.read_log(spark, copy).count() == len(first)
