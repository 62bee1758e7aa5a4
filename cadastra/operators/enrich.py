"""The enriched establishment table.

One row per establishment row of a publication, left-joined to every
company row and every tax-regime row of its root (so a root with two company
rows yields two rows -- duplicates are reported by the quality gate rather
than silently dropped), plus municipality and activity labels.

Scale: the two big joins are on ``cnpj_basico``; Spark hash-partitions the
establishments once and the result of the first join is reused by the second
(no extra exchange).  Hot roots (chains with thousands of branches) are split
by AQE skew-join handling.  The two lookups are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.registry import (
    establishment_id, formatted_id, has_text, head_office_label, parse_capital,
    parse_yyyymmdd, phone_display, size_label, status_label, street_line, tax_flag,
)
from cadastra.functions.text import fold, text_or_empty
from cadastra.operators.joins import broadcast_if_small
from cadastra.sources.tables import ESTABLISHMENT_KEPT

# Column order of the enriched table (``uf`` last: it is the partition column).
WIDE_COLUMNS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "cnpj_numerico", "cnpj",
    "razao_social", "nome_fantasia", "matriz_filial", "matriz_filial_desc",
    "situacao_cadastral", "situacao_desc", "cnae_principal", "cnae_descricao",
    "cnae_secundaria", "porte_empresa", "porte_desc", "natureza_juridica",
    "capital_social", "optante_simples", "optante_mei",
    "logradouro", "numero", "complemento", "bairro", "bairro_norm", "cep",
    "municipio_codigo", "municipio", "municipio_norm",
    "ddd1", "telefone1", "ddd2", "telefone2", "telefone_fmt", "email",
    "tem_telefone", "tem_email", "data_abertura", "data_situacao", "uf",
]

COMPANY_COLUMNS = ["razao_social", "natureza_juridica", "capital_social", "porte_empresa"]
TAX_COLUMNS = ["opcao_simples", "opcao_mei"]


def text_as_empty(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL by '' in the given text columns (landed files carry no
    NULLs, only empty fields)."""
    return df.select(*[text_or_empty(c).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def company_side(empresas: DataFrame, as_stored: bool = False) -> DataFrame:
    cols = [F.col("cnpj_basico")]
    cols += [F.col(c) if as_stored else text_or_empty(c).alias(c) for c in COMPANY_COLUMNS]
    return empresas.select(*cols)


def tax_side(simples: DataFrame) -> DataFrame:
    return simples.select("cnpj_basico", *TAX_COLUMNS)


def join_company_and_tax(est: DataFrame, empresas: DataFrame | None,
                         simples: DataFrame | None) -> DataFrame:
    """Left-join establishments to all company rows and all tax rows of the root."""
    out = est
    if empresas is not None:
        out = out.join(empresas, "cnpj_basico", "left")
    if simples is not None:
        out = out.join(simples, "cnpj_basico", "left")
    return out


def lookup_side(lookup: DataFrame, key_name: str, value_name: str) -> DataFrame:
    small = lookup.select(F.col("codigo").alias(key_name), F.col("descricao").alias(value_name))
    return broadcast_if_small(small)


def enrich(est: DataFrame, empresas: DataFrame, simples: DataFrame,
           municipios: DataFrame, cnaes: DataFrame,
           company_as_stored: bool = False, arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Build the enriched (wide) rows for the given establishment rows.

    ``est`` should already be restricted to one publication and may be
    filtered further; filters on establishment columns are pushed below the
    joins by the optimizer.  ``company_as_stored`` keeps NULL company text as
    NULL instead of ''.  ``arrange`` deals the joined rows out for a write before
    labels and other derived columns make them twice as large.
    """
    # the join key passes through untouched (it is never NULL), so a stored
    # bucketing or partitioning on it is kept
    e = text_as_empty(est.select(*ESTABLISHMENT_KEPT), [c for c in ESTABLISHMENT_KEPT if c != "cnpj_basico"])
    j = join_company_and_tax(e, company_side(empresas, company_as_stored), tax_side(simples))
    if arrange is not None:
        j = arrange(j)
    j = (j.join(lookup_side(municipios, "municipio", "municipio_nome"), "municipio", "left")
          .join(lookup_side(cnaes, "cnae_principal", "cnae_nome"), "cnae_principal", "left"))
    return j.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv",
        establishment_id().alias("cnpj_numerico"),
        formatted_id().alias("cnpj"),
        "razao_social", "nome_fantasia", "matriz_filial",
        head_office_label().alias("matriz_filial_desc"),
        "situacao_cadastral", status_label().alias("situacao_desc"),
        "cnae_principal", F.col("cnae_nome").alias("cnae_descricao"), "cnae_secundaria",
        "porte_empresa", size_label().alias("porte_desc"), "natureza_juridica",
        parse_capital("capital_social").alias("capital_social"),
        tax_flag("opcao_simples").alias("optante_simples"),
        tax_flag("opcao_mei").alias("optante_mei"),
        street_line().alias("logradouro"), "numero", "complemento", "bairro",
        fold("bairro").alias("bairro_norm"), "cep",
        F.col("municipio").alias("municipio_codigo"),
        F.col("municipio_nome").alias("municipio"),
        fold("municipio_nome").alias("municipio_norm"),
        "ddd1", "telefone1", "ddd2", "telefone2",
        phone_display().alias("telefone_fmt"), "email",
        (has_text("telefone1") | has_text("telefone2")).alias("tem_telefone"),
        has_text("email").alias("tem_email"),
        parse_yyyymmdd("data_inicio_atividade").alias("data_abertura"),
        parse_yyyymmdd("data_situacao_cadastral").alias("data_situacao"),
        "uf",
    )


def enrich_tables(tables, est: DataFrame | None = None, company_as_stored: bool = False) -> DataFrame:
    """:func:`enrich` over a :class:`~cadastra.sources.tables.RegistryTables`,
    defaulting to the current publication."""
    return enrich(est if est is not None else tables.current(), tables.empresas,
                  tables.simples, tables.municipios, tables.cnaes, company_as_stored)
