"""Properties of the column functions against plain Python, and laws of the jobs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastra.functions import registry as R
from cadastra.functions import text as T
from cadastra.operators import novelty as N
from cadastra.operators.enrich import enrich
from cadastra.operators import search as S
from cadastra.sources.tables import RegistryTables

LATIN = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=255, blacklist_characters="ß"),
                max_size=20)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def py_fold(x):
    return (x or "").translate(str.maketrans(T.ACCENTED, T.UNACCENTED)).upper()


@SETTINGS
@given(st.lists(LATIN, min_size=1, max_size=40))
def test_fold_matches_python_and_is_idempotent(spark, values):
    once = _col(spark, values, T.fold)
    assert once == [py_fold(v) for v in values]
    assert _col(spark, once, T.fold) == once


@SETTINGS
@given(st.lists(LATIN, min_size=1, max_size=40))
def test_slug_and_root(spark, values):
    slugs = _col(spark, values, T.slugify)
    assert slugs == [re.sub(r"^_+|_+$", "", re.sub(r"[^a-zA-Z0-9]+", "_", v)).lower() for v in values]
    roots = _col(spark, values, T.root_of_key)
    assert roots == [re.sub(r"[^0-9]", "", v)[:8] for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789A./-", min_size=0, max_size=16), min_size=1, max_size=40))
def test_legacy_formatted_id(spark, values):
    got = _col(spark, values, R.legacy_formatted_id)
    exp = [f"{v[:2]}.{v[2:5]}.{v[5:8]}/{v[8:12]}-{v[12:14]}" if re.fullmatch(r"[0-9]{14}", v) else v
           for v in values]
    assert got == exp


def py_date(v):
    if not re.fullmatch(r"[0-9]{8}", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y%m%d").date()
    except ValueError:
        return None


@SETTINGS
@given(st.lists(st.one_of(st.text(alphabet="0123456789", max_size=9),
                          st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%Y%m%d"))),
                min_size=1, max_size=40))
def test_dates(spark, values):
    values = [v for v in values if not v.startswith("0000")]
    if values:
        assert _col(spark, values, R.parse_yyyymmdd) == [py_date(v) for v in values]


def py_capital(v):
    s = v.replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(s)


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789,. -", max_size=12), min_size=1, max_size=40))
def test_capital(spark, values):
    assert _col(spark, values, R.parse_capital) == [py_capital(v) for v in values]


def py_address(k, s, n, c):
    k, s, n, c = [(x or "").strip() for x in (k, s, n, c)]
    rua = " ".join(x for x in (k, s) if x)
    out = rua
    if n:
        out = f"{out}, {n}" if out else n
    if c:
        out = f"{out} - {c}" if out else c
    return out


@SETTINGS
@given(st.lists(st.tuples(*[st.one_of(st.none(), st.text(alphabet=" AB1", max_size=4))] * 4),
                min_size=1, max_size=40))
def test_legacy_address(spark, rows):
    df = spark.createDataFrame(rows, "tipo_logradouro string, logradouro string, numero string, complemento string")
    got = [r[0] for r in df.select(R.legacy_address()).collect()]
    assert got == [py_address(*r) for r in rows]


def test_new_plus_known_is_current(spark, sf001):
    t = RegistryTables(spark, sf001)
    cur = t.current().filter(F.col("uf") == "SP")
    new = N.new_rows(cur, t.previous()).count()
    known = N.with_id(cur).join(N.with_id(t.previous()).select("cnpj_numerico").distinct(),
                                "cnpj_numerico", "left_semi").count()
    assert new + known == cur.count()


def test_filters_in_any_order(spark, sf001):
    t = RegistryTables(spark, sf001)
    f = S.SearchFilter(uf="SP", bairro="jardim", com_telefone=True, apenas_simples=True,
                       portes=["01", "03"], capital_min=500.0, aberta_de=dt.date(2010, 1, 1))
    a = S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, f).count()
    rows = enrich(t.current(), t.empresas, t.simples, t.municipios, t.cnaes)
    b = (rows.filter(F.col("data_abertura") >= F.lit(dt.date(2010, 1, 1))).filter(F.col("capital_social") >= 500.0)
         .filter(F.col("porte_empresa").isin("01", "03")).filter(F.col("optante_simples"))
         .filter(F.col("tem_telefone")).filter(F.col("bairro_norm").contains("JARDIM"))
         .filter(F.col("situacao_cadastral") == "02").filter(F.col("uf") == "SP").count())
    assert a == b
