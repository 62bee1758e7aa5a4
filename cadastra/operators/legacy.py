"""Behaviour of the first-generation tool, kept for users of its outputs.

Differences from the current generation: ids are punctuated only when they
are 14 digits, addresses are composed into one text, tax flags are read
tolerantly (trimmed, upper-cased 'S'), and a search collapses repeated rows
to one per establishment id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.registry import ACTIVE_STATUS, establishment_id, legacy_formatted_id, tolerant_tax_flag
from cadastra.functions.text import fold_query, fold_text, text_or_empty
from cadastra.operators.joins import broadcast_if_small, only_keys_of
from cadastra.operators.search import resolve_activity

# Column set of the first-generation CSV export, in file order.
LEGACY_EXPORT_COLUMNS = [
    "cnpj", "razao_social", "nome_fantasia", "situacao_cadastral",
    "cnae_principal", "cnae_descricao", "optante_simples", "optante_mei",
    "endereco", "bairro", "cep", "municipio", "uf",
    "ddd1", "telefone1", "ddd2", "telefone2", "email",
    "data_inicio_atividade",
]


class TaxTableMissing(RuntimeError):
    """A tax-regime filter was asked for but no tax table is available."""


def legacy_ids(est: DataFrame) -> DataFrame:
    parts = [text_or_empty(c).alias(c) for c in ("cnpj_basico", "cnpj_ordem", "cnpj_dv")]
    ids = est.select(*parts).distinct().select(establishment_id().alias("cnpj_numerico"))
    return ids.withColumn("cnpj", legacy_formatted_id(F.col("cnpj_numerico")))


def tax_flags_per_root(simples: DataFrame) -> DataFrame:
    """Per root: rows counting as yes / no for each option, tolerant reading."""
    s = tolerant_tax_flag("opcao_simples")
    m = tolerant_tax_flag("opcao_mei")
    return simples.groupBy("cnpj_basico").agg(
        F.count_if(s).cast("long").alias("simples_sim"), F.count_if(~s).cast("long").alias("simples_nao"),
        F.count_if(m).cast("long").alias("mei_sim"), F.count_if(~m).cast("long").alias("mei_nao"))


def root_flags(simples: DataFrame) -> DataFrame:
    """Per root: yes when any tax row says yes (tolerant reading)."""
    return simples.groupBy("cnpj_basico").agg(
        F.max(tolerant_tax_flag("opcao_simples")).alias("simples_yes"),
        F.max(tolerant_tax_flag("opcao_mei")).alias("mei_yes"))


def legacy_search(est: DataFrame, empresas: DataFrame, simples: DataFrame | None,
                  municipios: DataFrame, cnaes: DataFrame, cidade: str, uf: str | None = None,
                  bairro: str | None = None, apenas_ativas: bool = True, cnae: str | None = None,
                  apenas_simples: bool = False, apenas_mei: bool = False) -> DataFrame:
    """First-generation search: one row per establishment id with the
    punctuated id, the smallest company name ('' if none) and Sim/Nao flags."""
    if (apenas_simples or apenas_mei) and simples is None:
        raise TaxTableMissing("the tax-regime table is missing; tax filters cannot be applied")
    if not cidade or not cidade.strip():
        raise ValueError("a city is required")
    codes = (municipios.filter(fold_query("descricao") == F.lit(fold_text(cidade)))
             .select(F.col("codigo").alias("municipio")))
    rows = est.join(broadcast_if_small(codes), "municipio", "left_semi")
    if uf and uf.strip():
        rows = rows.filter(F.col("uf") == uf.strip().upper())
    if bairro and bairro.strip():
        rows = rows.filter(fold_query("bairro").contains(F.lit(fold_text(bairro))))
    if apenas_ativas:
        rows = rows.filter(F.col("situacao_cadastral") == ACTIVE_STATUS)
    if cnae and cnae.strip():
        acts = resolve_activity(cnaes, cnae).select(F.col("codigo").alias("cnae_principal"))
        rows = rows.join(broadcast_if_small(acts), "cnae_principal", "left_semi")
    ids = rows.select("cnpj_basico", establishment_id().alias("cnpj_numerico")).distinct()
    empresas, *tax = only_keys_of(ids, "cnpj_basico", empresas, *([] if simples is None else [simples]))
    flags = root_flags(tax[0]) if tax else None
    if flags is not None:
        ids = ids.join(flags, "cnpj_basico", "left")
        if apenas_simples:
            ids = ids.filter(F.col("simples_yes"))
        if apenas_mei:
            ids = ids.filter(F.col("mei_yes"))
    names = empresas.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    out = ids.join(names, "cnpj_basico", "left")

    def yes_no(c):
        return F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("Sim")).otherwise(F.lit("Nao"))

    return out.select(legacy_formatted_id(F.col("cnpj_numerico")).alias("cnpj"),
                      F.coalesce("razao_social", F.lit("")).alias("razao_social"),
                      (yes_no("simples_yes") if flags is not None else F.lit("")).alias("simples"),
                      (yes_no("mei_yes") if flags is not None else F.lit("")).alias("mei"))
