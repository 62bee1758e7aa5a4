"""Filters and column pruning reach the Parquet scans."""

import re

from cadastra.jobs import search, wide


def _scan_sections(spark, df, table):
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    sections = re.split(r"\n\(\d+\) ", text)
    return [s for s in sections if s.startswith("Scan parquet") and f"{table}.parquet" in s]


def test_search_filters_are_pushed_to_the_establishment_scan(spark, sf001):
    scans = _scan_sections(spark, search.search_count(spark, sf001), "estabelecimentos")
    main = [s for s in scans if "uf" in re.search(r"ReadSchema: (.*)", s).group(1)]
    assert main
    for s in main:
        pushed = re.search(r"PushedFilters: (.*)", s).group(1)
        assert "EqualTo(uf,SP)" in pushed and "EqualTo(situacao_cadastral,02)" in pushed


def test_index_totals_reads_only_needed_columns(spark, sf001):
    scans = _scan_sections(spark, wide.index_totals(spark, sf001), "estabelecimentos")
    assert scans
    for s in scans:
        cols = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        assert {c.split(":")[0] for c in cols.split(",")} <= {"cnpj_basico", "uf", "municipio", "referencia"}
