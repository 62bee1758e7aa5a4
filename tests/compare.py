"""Helpers to compare a Spark result with a DuckDB result on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

REGISTRY_TABLES = ("estabelecimentos", "empresas", "simples", "municipios", "cnaes",
                   "publicacoes", "linhas_brutas", "vistos", "eventos", "tentativas",
                   "usuarios", "sessoes", "codigos")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in REGISTRY_TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, digits):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bytes):
        return v.hex()
    return v


def normalise(rows, ordered=False, digits=6):
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df, tables_dir: str, sql: str, ordered=False, digits=6, drop=()):
    cols, expected = duckdb_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in drop]
    got = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = normalise(got, ordered, digits), normalise(exp, ordered, digits)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected\nmissing: {missing}\nextra: {extra}")
