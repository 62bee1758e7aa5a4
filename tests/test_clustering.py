"""Clustering on several columns: no row is lost, and each file covers a small range of every column."""

import pytest
from pyspark.sql import functions as F

from cadastra.plans.clustering import write_clustered

FILES = 64


@pytest.fixture
def stored(spark, tmp_path):
    """Made-up rows: an even column, one with a value that holds a third of all rows, one with nulls, and a repeated row."""
    rows = spark.range(20_000).select(
        (F.xxhash64("id") % 1000).alias("a"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.xxhash64("id", F.lit(1)) % 500).alias("b"),
        F.when(F.col("id") % 10 > 0, F.date_add(F.lit("2020-01-01").cast("date"), (F.col("id") % 997).cast("int"))).alias("c"))
    rows.union(rows.limit(1)).write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def _files_in_reach(table, low, high):
    """Files that their smallest and largest values don't rule out."""
    ranges = table.groupBy(F.col("_metadata.file_name")).agg(*[f(c).alias(f"{n}_{c}") for c in low for n, f in (("min", F.min), ("max", F.max))])
    return ranges.filter(" AND ".join(f"min_{c} <= {high[c]} AND max_{c} >= {low[c]}" for c in low)).count()


def test_searches_by_any_column_skip_files(spark, tmp_path, stored):
    write_clustered(stored, str(tmp_path / "clustered"), ["a", "b", "c"], FILES)
    table = spark.read.parquet(str(tmp_path / "clustered"))
    assert table.columns == stored.columns and table.exceptAll(stored).isEmpty() and stored.exceptAll(table).isEmpty()
    low, high = {"a": 100, "b": 100, "c": "DATE'2021-01-01'"}, {"a": 120, "b": 110, "c": "DATE'2021-01-20'"}
    for column in low:
        assert 0 < _files_in_reach(table, {column: low[column]}, {column: high[column]}) <= FILES / 2
    assert 0 < _files_in_reach(table, low, high) <= FILES / 8


def test_empty_tables_and_too_many_columns(spark, tmp_path, stored):
    write_clustered(stored.limit(0), str(tmp_path / "empty"), ["a", "c"])
    assert spark.read.schema(stored.schema).parquet(str(tmp_path / "empty")).count() == 0
    with pytest.raises(ValueError):
        write_clustered(stored, str(tmp_path / "none"), ["a"] * 7)
