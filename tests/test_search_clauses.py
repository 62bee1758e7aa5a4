"""Suggestions of failed searches, names without a match, and seen roots that end in a letter."""

import pytest

from cadastra.operators import search as S
from cadastra.plans import monitor
from cadastra.session import scratch_path

WIDE = ("uf string, municipio_codigo string, municipio string, municipio_norm string, cnpj_numerico string, razao_social string, bairro_norm string, "
        "situacao_cadastral string, cnae_principal string")


@pytest.fixture(scope="module")
def stored(spark):
    # made-up cities, twelve of which hold the same word
    rows = [("SP", f"{i:04d}", f"Vila {i:02d}", f"VILA {i:02d}", f"{i:014d}", "A", "", "02", "4711301") for i in range(12)]
    wide = spark.createDataFrame(rows, WIDE)
    municipios = wide.selectExpr("municipio_codigo AS codigo", "municipio AS descricao")
    return wide, municipios, spark.createDataFrame([("4711301", "Comercio varejista")], "codigo string, descricao string")


def test_failed_searches_suggest_at_most_eight_names(stored):
    wide, municipios, cnaes = stored
    index = wide.select("uf", "municipio_codigo", "municipio", "municipio_norm")
    for known in (index, None):
        with pytest.raises(S.SearchError) as e:
            S.search_enriched(wide, municipios, cnaes, S.SearchFilter(cidades=["vila", "ila 1"]), known)
        assert len(e.value.suggestions) == 8 == len(set(e.value.suggestions))
    with pytest.raises(S.SearchError) as e:
        S.search_enriched(wide, municipios, cnaes, S.SearchFilter(uf="SP", cnae="comercoi"), index)
    assert e.value.suggestions == ["Comercio varejista"]
    with pytest.raises(S.SearchError) as e:
        S.scope_establishments(wide.withColumnRenamed("municipio", "nome").withColumnRenamed("municipio_codigo", "municipio"), municipios, cnaes,
                               S.SearchFilter(cidades=["vila"]))
    assert len(e.value.suggestions) == 8


def test_a_seen_root_that_ends_in_a_letter_is_not_reported_again(spark):
    seen = spark.createDataFrame([("s", "1234567A"), ("s", "12.345.67B/0001-95")], "id_busca string, chave string")
    matching = spark.createDataFrame([("1234567A",), ("1234567B",), ("1234567C",)], "cnpj_basico string")
    found = monitor.run_monitor(spark, scratch_path(spark, "monitor"), matching, "s", initial_seen=seen)
    assert [r.cnpj_basico for r in found.collect()] == ["1234567C"]
