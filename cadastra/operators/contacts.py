"""Contacts for campaigns: every address and number once, and the companies that share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions.registry import establishment_id
from cadastra.functions.text import text_or_empty
from cadastra.operators.components import components


def _digits(*columns: str):
    return F.regexp_replace(F.concat(*[text_or_empty(c) for c in columns]), "[^0-9]", "")


def _contacts() -> Column:
    """An establishment's e-mail address and phone numbers, one to a row: ``tipo`` and ``contato``."""
    email = F.lower(F.regexp_replace(text_or_empty("email"), r"^\s+|\s+$", ""))
    phones = [F.struct(F.lit("telefone").alias("tipo"), F.when(_digits(f"telefone{n}") != "", _digits(f"ddd{n}", f"telefone{n}")).alias("contato"))
              for n in (1, 2)]
    return F.explode(F.array(F.struct(F.lit("email").alias("tipo"), email.alias("contato")), *phones))


def contact_list(est: DataFrame, empresas: DataFrame) -> DataFrame:
    """Each e-mail address and phone number of ``est``, with the companies and establishments that have it.

    The establishment with the smallest id stands for the contact and gives the
    company name.  An accountant's number may belong to very many companies, so
    establishments are counted for each company first.
    """
    per_company = (est.select("cnpj_basico", establishment_id().alias("id"), _contacts().alias("c"))
                   .select("c.tipo", "c.contato", "cnpj_basico", "id").filter("contato <> ''").distinct()
                   .groupBy("tipo", "contato", "cnpj_basico").agg(F.count("*").alias("n"), F.min("id").alias("id")))
    listed = per_company.groupBy("tipo", "contato").agg(
        F.count("*").alias("empresas"), F.sum("n").alias("estabelecimentos"), F.min(F.struct("id", "cnpj_basico")).alias("menor"))
    names = empresas.filter("razao_social <> ''").groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    return listed.withColumn("cnpj_basico", F.col("menor.cnpj_basico")).join(names, "cnpj_basico", "left").select(
        "tipo", "contato", "empresas", "estabelecimentos", F.col("menor.id").alias("cnpj_numerico"), "razao_social")


def contact_groups(est: DataFrame, most_sharing: int = 20) -> DataFrame:
    """Companies of ``est`` that shared contacts connect, directly or through others.

    A contact that more than ``most_sharing`` companies have, as an accountant's,
    links nobody.  Returns each ``cnpj_basico`` with its ``grupo``, the smallest root
    of the group, and the number of ``empresas`` in it.  The others of a contact are
    linked with the smallest company that has it, so that links grow with the rows.
    """
    having = est.select("cnpj_basico", _contacts().alias("c")).select("cnpj_basico", "c.*").filter("contato <> ''").distinct()
    shared = having.groupBy("tipo", "contato").agg(F.count("*").alias("n"), F.min("cnpj_basico").alias("a")).filter(
        F.col("n").between(2, most_sharing))
    roots = components(having.join(shared, ["tipo", "contato"]).select("a", F.col("cnpj_basico").alias("b")))
    grouped = est.select("cnpj_basico").distinct().join(roots.withColumnRenamed("node", "cnpj_basico"), "cnpj_basico", "left").select(
        "cnpj_basico", F.coalesce("root", "cnpj_basico").alias("grupo"))
    return grouped.join(grouped.groupBy("grupo").agg(F.count("*").alias("empresas")), "grupo").select("cnpj_basico", "grupo", "empresas")
