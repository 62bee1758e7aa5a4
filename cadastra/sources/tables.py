"""Landed registry tables and publication selection.

Every registry table is all-text as parsed from the headerless source files.
``estabelecimentos`` holds several monthly publications side by side, told
apart by ``referencia`` (``YYYY-MM``); the newest one is the *current*
publication and the next lower one the *previous*.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Field layouts of the headerless source files, in file order.
ESTABLISHMENT_FIELDS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
    "nome_cidade_exterior", "pais", "data_inicio_atividade",
    "cnae_principal", "cnae_secundaria",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
    "uf", "municipio",
    "ddd1", "telefone1", "ddd2", "telefone2", "ddd_fax", "fax", "email",
    "situacao_especial", "data_situacao_especial",
]
COMPANY_FIELDS = [
    "cnpj_basico", "razao_social", "natureza_juridica",
    "qualificacao_responsavel", "capital_social", "porte_empresa",
    "ente_federativo_responsavel",
]
TAX_FIELDS = [
    "cnpj_basico", "opcao_simples", "data_opcao_simples", "data_exclusao_simples",
    "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
]
LOOKUP_FIELDS = ["codigo", "descricao"]

# Member-name suffix of a landed CSV member -> its layout's field count.
LAYOUT_FIELD_COUNTS = {
    "ESTABELE": len(ESTABLISHMENT_FIELDS),
    "EMPRECSV": len(COMPANY_FIELDS),
    "SIMPLES.CSV": len(TAX_FIELDS),
    "MUNICCSV": len(LOOKUP_FIELDS),
    "CNAECSV": len(LOOKUP_FIELDS),
}

# Establishment fields kept in the enriched table.
ESTABLISHMENT_KEPT = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "matriz_filial", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "data_inicio_atividade",
    "cnae_principal", "cnae_secundaria",
    "tipo_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
    "uf", "municipio",
    "ddd1", "telefone1", "ddd2", "telefone2", "email",
]

TABLE_NAMES = ("estabelecimentos", "empresas", "simples", "municipios", "cnaes",
               "publicacoes", "linhas_brutas", "vistos", "eventos", "tentativas")


def _text(fields: list[str]) -> str:
    return ", ".join(f"{c} string" for c in fields)


# Declared schemas of the landed tables: registry tables are all text (a
# typed read would fail a whole file on one bad field); declaring them also
# spares schema inference from file footers.
SCHEMAS = {
    "estabelecimentos": _text(ESTABLISHMENT_FIELDS + ["referencia", "arquivo"]),
    "empresas": _text(COMPANY_FIELDS + ["arquivo"]),
    "simples": _text(TAX_FIELDS),
    "municipios": _text(LOOKUP_FIELDS),
    "cnaes": _text(LOOKUP_FIELDS),
    "publicacoes": "caminho string, eh_pasta boolean, tamanho bigint, modificado timestamp_ntz",
    "linhas_brutas": "arquivo string, membro string, linha bigint, bruto binary",
    "vistos": "id_busca string, chave string",
    "eventos": "id bigint, quando timestamp_ntz, tipo string, usuario string, ip string, detalhe string",
    "tentativas": "id bigint, usuario string, ip string, quando timestamp_ntz, sucesso int",
}


def current_reference(est: DataFrame) -> Column:
    """Scalar subquery: the newest publication month in ``est``."""
    return est.select(F.max("referencia")).scalar()


def previous_reference(est: DataFrame) -> Column:
    """Scalar subquery: the publication just before the newest one (NULL if none)."""
    newest = est.select(F.max("referencia")).scalar()
    return est.filter(F.col("referencia") < newest).select(F.max("referencia")).scalar()


def publication(est: DataFrame, which: str = "current") -> DataFrame:
    """Rows of the current or previous publication of ``est``."""
    ref = current_reference(est) if which == "current" else previous_reference(est)
    return est.filter(F.col("referencia") == ref)


class RegistryTables:
    """The landed tables of one landing folder, read lazily as Parquet.

    ``base`` is a folder holding ``<name>.parquet`` for each table; any
    Hadoop-compatible URI works.  Reading is lazy and column pruning and
    filter push-down reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))

    @cached_property
    def estabelecimentos(self) -> DataFrame:
        return self.table("estabelecimentos")

    @cached_property
    def empresas(self) -> DataFrame:
        return self.table("empresas")

    @cached_property
    def simples(self) -> DataFrame:
        return self.table("simples")

    @cached_property
    def municipios(self) -> DataFrame:
        return self.table("municipios")

    @cached_property
    def cnaes(self) -> DataFrame:
        return self.table("cnaes")

    def current(self) -> DataFrame:
        """Establishment rows of the newest publication."""
        return publication(self.estabelecimentos, "current")

    def previous(self) -> DataFrame:
        """Establishment rows of the publication before the newest one."""
        return publication(self.estabelecimentos, "previous")
