"""Substring index of a stored table: which files hold which runs of three characters.

A neighbourhood that contains the search term contains each of the term's runs, so
only files that hold all of them can match.  Files are known by name and state, which
stay true when an installation is copied elsewhere.  The search itself still compares
every row of those files, and terms shorter than a run read all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3
#: More files than that aren't listed one by one: such a term is too common for the index to help.
MOST_FILES = 10_000


def _runs(text: str) -> Column:
    """Every run of the column's text, which has at least one."""
    return F.transform(F.sequence(F.lit(1), F.length(text) - (RUN - 1)), lambda i: F.substring(F.col(text), i, F.lit(RUN)))


def runs_by_file(table: DataFrame, *keys: Column) -> DataFrame:
    """Index rows of a stored table: ``uf``, any further ``keys``, ``arquivo`` and each ``trecho`` of its neighbourhoods."""
    texts = table.select("uf", *keys, F.col("_metadata.file_name").alias("arquivo"), "bairro_norm").filter(F.length("bairro_norm") >= RUN).distinct()
    return texts.withColumn("trecho", F.explode(_runs("bairro_norm"))).drop("bairro_norm").distinct()


def write_index(runs: DataFrame, path: str) -> None:
    """Write index rows in order of their runs, so that a search reads few row groups."""
    runs.orderBy("trecho", "uf", "arquivo").write.mode("overwrite").option("compression", "zstd").parquet(path)


def may_contain(table: DataFrame, index: DataFrame, term: str, uf: str | None = None) -> DataFrame:
    """``table`` without the files in which no neighbourhood can contain the folded ``term``."""
    wanted = sorted({term[i:i + RUN] for i in range(len(term) - RUN + 1)})
    if not wanted:
        return table
    rows = index.filter(F.col("trecho").isin(wanted))
    if uf:
        rows = rows.filter(F.col("uf") == uf)
    found = rows.groupBy("uf", "arquivo").agg(F.count_distinct("trecho").alias("n")).filter(F.col("n") == len(wanted)).limit(MOST_FILES + 1).collect()
    if len(found) > MOST_FILES:
        return table
    return table.filter(F.col("uf").isin(sorted({x.uf for x in found})) & F.col("_metadata.file_name").isin(sorted({x.arquivo for x in found})))
