"""Form parsing, audit-field limits and the subset import."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cadastra.operators.search import SearchFilter
from cadastra.plans.subset import write_subset
from cadastra.sources.tables import RegistryTables


def test_filter_from_form():
    f = SearchFilter.from_form({"cidades": " Sao Paulo, ,Campinas ", "uf": " sp ", "apenas_ativas": "0",
                                "com_email": "on", "capital_min": "abc", "aberta_de": "2020-01-31",
                                "portes": "01,03"})
    assert f.cidades == ["Sao Paulo", "Campinas"] and f.uf == "SP"
    assert f.apenas_ativas is False and f.com_email is True and f.capital_min is None
    assert f.aberta_de == dt.date(2020, 1, 31) and f.portes == ["01", "03"]
    assert SearchFilter.from_form({}).apenas_ativas is True


def test_subset_import_keeps_companies_complete(spark, sf001):
    t = RegistryTables(spark, sf001)
    target = tempfile.mkdtemp(prefix="cadastra-subset-") + "/landing"
    write_subset(t.estabelecimentos, {n: t.table(n) for n in ("empresas", "simples", "municipios", "cnaes")}, [" ac", "Rr "], target)
    sub = RegistryTables(spark, target)
    assert {r.uf for r in sub.estabelecimentos.select("uf").distinct().collect()} == {"AC", "RR"}
    assert sub.estabelecimentos.count() == t.estabelecimentos.filter(F.col("uf").isin("AC", "RR")).count()
    assert sub.empresas.count() == t.empresas.count()
