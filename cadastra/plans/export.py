"""Spreadsheet-ready CSV exports.

Exports are distributed writes, never collected to the driver: rows are
range-partitioned by the export order, each task writes its ordered slice,
and ``maxRecordsPerFile`` keeps every file under the spreadsheet row limit.
File names sort in row order (task index, then file counter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, FloatType

from cadastra.functions.registry import establishment_id, legacy_address, legacy_formatted_id, tolerant_tax_flag
from cadastra.operators.joins import broadcast_if_small

# Enriched columns of the export and their spreadsheet headings, in file order.
EXPORT_LABELS = {
    "cnpj": "CNPJ",
    "razao_social": "Razao Social",
    "nome_fantasia": "Nome Fantasia",
    "situacao_desc": "Situacao",
    "cnae_principal": "CNAE",
    "cnae_descricao": "Ramo (CNAE)",
    "porte_desc": "Porte",
    "optante_simples": "Simples Nacional",
    "optante_mei": "MEI",
    "logradouro": "Logradouro",
    "numero": "Numero",
    "complemento": "Complemento",
    "bairro": "Bairro",
    "cep": "CEP",
    "municipio": "Municipio",
    "uf": "UF",
    "telefone_fmt": "Telefone",
    "ddd1": "DDD 1",
    "telefone1": "Telefone 1",
    "ddd2": "DDD 2",
    "telefone2": "Telefone 2",
    "email": "E-mail",
    "capital_social": "Capital Social",
    "data_abertura": "Data de Abertura",
    "matriz_filial_desc": "Matriz/Filial",
}

SPREADSHEET_MAX_ROWS = 1_048_575
BOM = "﻿"


def display(c: Column, dtype) -> Column:
    """Cell text: Sim/Nao for flags, dd/MM/yyyy for dates, decimal comma with
    '.' thousands for money, '' for NULL."""
    if isinstance(dtype, BooleanType):
        v = F.when(c, F.lit("Sim")).when(~c, F.lit("Nao"))
    elif isinstance(dtype, DateType):
        v = F.date_format(c, "dd/MM/yyyy")
    elif isinstance(dtype, (DoubleType, FloatType)):
        v = F.translate(F.format_number(c, 2), ",.", ".,")
    else:
        v = c.cast("string")
    return F.coalesce(v, F.lit(""))


def labelled(df: DataFrame, labels: dict[str, str] = EXPORT_LABELS, bom: bool = True) -> DataFrame:
    """Export projection: the labelled columns in order, all text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for i, (name, label) in enumerate(labels.items()):
        c = display(F.col(name), types[name]) if name in types else F.lit("")
        cols.append(c.alias((BOM if bom and i == 0 else "") + label))
    return df.select(*cols)


def export_order() -> list[Column]:
    return [F.col("razao_social").asc_nulls_last(), F.col("cnpj_numerico").asc()]


def write_csv(rows: DataFrame, path: str, order: list[Column] | None = None,
              max_rows_per_file: int = SPREADSHEET_MAX_ROWS, sep: str = ";",
              labels: dict[str, str] = EXPORT_LABELS, bom: bool = True) -> None:
    """Write ``rows`` (enriched columns) as labelled CSV files in export order."""
    ordered = rows.orderBy(*(order or export_order()))
    out = labelled(ordered, labels, bom)
    (out.write.mode("errorifexists").option("header", True).option("sep", sep)
     .option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("nullValue", "").option("maxRecordsPerFile", max_rows_per_file)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read an export back as text (the byte-order mark is dropped from the
    first heading)."""
    df = spark.read.option("header", True).option("sep", sep).option("quote", '"') \
        .option("escape", '"').option("encoding", "UTF-8") \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    df = df.toDF(*[c.lstrip(BOM) for c in df.columns])
    return df.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def file_slices_of(back: DataFrame, id_column: str) -> DataFrame:
    """One row per written file in row order: arquivo_ordem, linhas, primeiro
    (``id_column`` of its first row), from an export read back."""
    df = back.withColumn("_file", F.input_file_name()).withColumn("_pos", F.monotonically_increasing_id())
    part = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    counter = F.regexp_extract("_file", r"-c(\d+)\.", 1).cast("long")
    per_file = df.groupBy("_file").agg(F.count(F.lit(1)).alias("linhas"),
                                       F.min_by(id_column, "_pos").alias("primeiro"))
    ranked = per_file.select("linhas", "primeiro", part.alias("_p"), counter.alias("_c"))
    w = Window.orderBy("_p", "_c")
    return ranked.select(F.row_number().over(w).cast("int").alias("arquivo_ordem"), "linhas", "primeiro")


def legacy_rows(est: DataFrame, empresas: DataFrame, simples: DataFrame, municipios: DataFrame,
                cnaes: DataFrame) -> DataFrame:
    """Rows in the first-generation 19-column layout (flags Sim/Nao)."""
    names = empresas.groupBy("cnpj_basico").agg(F.min("razao_social").alias("razao_social"))
    flags = simples.groupBy("cnpj_basico").agg(F.max(tolerant_tax_flag("opcao_simples")).alias("s"),
                                               F.max(tolerant_tax_flag("opcao_mei")).alias("m"))
    mun = broadcast_if_small(municipios.select(F.col("codigo").alias("municipio"),
                                               F.col("descricao").alias("municipio_nome")))
    act = broadcast_if_small(cnaes.select(F.col("codigo").alias("cnae_principal"),
                                          F.col("descricao").alias("cnae_descricao")))
    j = (est.join(names, "cnpj_basico", "left").join(flags, "cnpj_basico", "left")
         .join(mun, "municipio", "left").join(act, "cnae_principal", "left"))

    def yes_no(c):
        return F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("Sim")).otherwise(F.lit("Nao"))

    return j.select(legacy_formatted_id(establishment_id()).alias("cnpj"), "razao_social", "nome_fantasia",
                    "situacao_cadastral", "cnae_principal", "cnae_descricao",
                    yes_no("s").alias("optante_simples"), yes_no("m").alias("optante_mei"),
                    legacy_address().alias("endereco"), "bairro", "cep",
                    F.col("municipio_nome").alias("municipio"), "uf", "ddd1", "telefone1", "ddd2",
                    "telefone2", "email", "data_inicio_atividade",
                    establishment_id().alias("cnpj_numerico"))


def write_legacy_csv(rows: DataFrame, path: str, columns: list[str]) -> None:
    """Comma CSV, UTF-8 with byte-order mark, given column set: missing
    columns are empty, extra ones ignored."""
    present = set(rows.columns)
    cols = [(F.coalesce(F.col(c).cast("string"), F.lit("")) if c in present else F.lit("")).alias(
        (BOM if i == 0 else "") + c) for i, c in enumerate(columns)]
    (rows.orderBy("cnpj_numerico").select(*cols).write.mode("errorifexists")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
