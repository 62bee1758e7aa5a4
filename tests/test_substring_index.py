"""Substring search of neighbourhoods: only files that can match are read, and the rows are those of a scan."""

from pathlib import Path

from pyspark.sql import functions as F

from cadastra.functions.text import fold_text
from cadastra.operators.quality import GateThresholds
from cadastra.operators.search import SearchFilter
from cadastra.plans import build, snapshots, substrings
from cadastra.plans.refresh import refresh, search_current
from cadastra.session import scratch_path
from cadastra.sources.tables import RegistryTables


def test_other_files_are_not_opened(spark, tmp_path):
    """Made-up neighbourhoods, one to a file; files that can't match are made unreadable."""
    names = ["VILA NOVA", "NOVA VILA", "CENTRO", "AB", "", None, "JARDIM DAS FLORES"]
    table = str(tmp_path / "wide")
    for name in names:
        spark.createDataFrame([(name, "SP")], "bairro_norm string, uf string").coalesce(1).write.mode("append").partitionBy("uf").parquet(table)

    def stored():
        return spark.read.schema("bairro_norm string, uf string").parquet(table)

    substrings.write_index(substrings.runs_by_file(stored()), str(tmp_path / "runs"))
    index = spark.read.parquet(str(tmp_path / "runs"))
    kept = {x.f for x in stored().filter("bairro_norm = 'VILA NOVA'").select(F.col("_metadata.file_name").alias("f")).collect()}
    assert substrings.may_contain(stored(), index, "AB").count() == len(names)
    for file in Path(table).rglob("*.parquet"):
        if file.name not in kept:
            file.write_bytes(b"unreadable")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)

    def found(term, uf=None):
        return [x.bairro_norm for x in substrings.may_contain(stored(), index, term, uf).filter(F.col("bairro_norm").contains(term)).collect()]

    assert found("LA NO") == found("LA NO", "SP") == ["VILA NOVA"]
    assert found("LA NO", "RJ") == found("FLORIDA") == []


def test_stored_search_equals_a_scan(spark, sf0001):
    root, t = scratch_path(spark, "installation"), RegistryTables(spark, sf0001)
    refresh(spark, t, root, GateThresholds(min_rows=1, min_states=1, min_named_percent=0.0))
    path = snapshots.current_path(spark, root)
    wide = build.read_wide(spark, path).filter("uf = 'SP'")
    for term in ("jardim", " São ", "a", "no such place"):
        found = search_current(spark, root, t, SearchFilter(uf="SP", bairro=term, apenas_ativas=False)).rows
        expected = wide.filter(F.col("bairro_norm").contains(fold_text(term)))
        assert sorted(x[0] for x in found.select("cnpj_numerico").collect()) == sorted(x[0] for x in expected.select("cnpj_numerico").collect())
        assert term == "no such place" or not found.isEmpty()
