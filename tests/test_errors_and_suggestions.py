"""User-correctable errors, the gate's failure report and legacy suggestions."""

from difflib import SequenceMatcher

import pyarrow.parquet as pq
import pytest

from cadastra.functions.similarity import jaro_winkler
from cadastra.functions.text import fold_text
from cadastra.jobs import search as search_jobs
from cadastra.jobs import wide as wide_jobs
from cadastra.operators import legacy, quality
from cadastra.operators import search as S
from cadastra.sources.tables import RegistryTables


def test_search_needs_city_or_state(spark, sf001):
    with pytest.raises(S.SearchError):
        search_jobs.search_count(spark, sf001, S.SearchFilter())


def test_unknown_city_is_an_error(spark, sf001):
    with pytest.raises(S.SearchError):
        search_jobs.search_count(spark, sf001, S.SearchFilter(cidades=["Cidade Que Nao Existe"]))


def test_unresolved_activity_error_carries_suggestions(spark, sf001):
    with pytest.raises(S.SearchError) as err:
        search_jobs.search_by_activity(spark, sf001, term="comercoi de vidors", uf="SP")
    assert err.value.suggestions
    with pytest.raises(S.SearchError) as err2:
        search_jobs.search_by_activity(spark, sf001, term="99.99-9", uf="SP")
    assert err2.value.suggestions == []


def test_legacy_tax_filter_refused_without_tax_table(spark, sf001):
    t = RegistryTables(spark, sf001)
    with pytest.raises(legacy.TaxTableMissing):
        legacy.legacy_search(t.current(), t.empresas, None, t.municipios, t.cnaes, "Tami", apenas_simples=True)
    out = legacy.legacy_search(t.current(), t.empresas, None, t.municipios, t.cnaes, "Tami")
    assert {r.simples for r in out.collect()} == {""}


def test_gate_reports_every_failed_check(spark, sf001):
    checks = wide_jobs.snapshot_gate(spark, sf001)
    with pytest.raises(quality.GateFailed) as err:
        quality.raise_on_failure(checks)
    failed = {name for name, _, _ in err.value.failed}
    assert "linhas" in failed and "chaves_empresas_duplicadas" in failed
    assert failed == {r.verificacao for r in checks.collect() if not r.ok}


def test_jaro_winkler_known_values():
    assert round(jaro_winkler("MARTHA", "MARHTA"), 4) == 0.9611
    assert jaro_winkler("ABCD", "ABCD") == 1.0
    assert jaro_winkler("", "ABC") == 0.0


def test_suggest_activity_ratio_matches_plain_python(spark, sf001):
    term = "comercoi de vidors"
    got = [(r.descricao, r.ordem) for r in search_jobs.suggest_activity_ratio(spark, sf001, term).collect()]
    descs = sorted({r["descricao"] for r in pq.read_table(f"{sf001}/cnaes.parquet").to_pylist()})
    words = {d: fold_text(d).split(" ") for d in descs}
    vocab = sorted({w for ws in words.values() for w in ws})
    chosen = set()
    for q in [w for w in fold_text(term).split(" ") if len(w) >= 4]:
        scored = [(SequenceMatcher(None, q, w, autojunk=False).ratio(), w) for w in vocab]
        scored = [s for s in scored if s[0] >= 0.72]
        scored.sort(key=lambda s: (-s[0], s[1]))
        chosen |= {w for _, w in scored[:3]}
    exp = sorted(d for d in descs if chosen & set(words[d]))[:8]
    assert got == [(d, i + 1) for i, d in enumerate(exp)]
