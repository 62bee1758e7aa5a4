"""The landing-area listing: which files are registry archives and which
monthly publication to install.

The listing is a table ``(caminho, eh_pasta, tamanho, modificado)`` -- one
row per path, folders ending in '/'.  Everything here is column expressions
and a single aggregation, so it works the same for a listing of a handful of
entries or of a whole bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File-name prefixes of the registry archives (compared case-insensitively).
REGISTRY_PREFIXES = ["estabelecimentos", "empresas", "simples", "municipios", "cnaes"]
MONTH_FOLDER = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def file_name(caminho: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(caminho, r"([^/]*)$", 1)


def folder_of(caminho: Column) -> Column:
    """Text before the last '/' ('' at the root)."""
    return F.regexp_extract(caminho, r"^(.*)/[^/]*$", 1)


def registry_prefix(name: Column) -> Column:
    """The registry prefix a file name starts with (lower case), else NULL."""
    low = F.lower(name)
    expr = None
    for p in REGISTRY_PREFIXES:
        expr = F.when(low.startswith(p), F.lit(p)) if expr is None else expr.when(low.startswith(p), F.lit(p))
    return expr


def relevant_files(listing: DataFrame) -> DataFrame:
    """Non-folder entries whose file name starts with a registry prefix."""
    name = file_name(F.col("caminho"))
    return (listing.filter(~F.col("eh_pasta"))
            .select("caminho", folder_of(F.col("caminho")).alias("pasta"),
                    registry_prefix(name).alias("prefixo"), "tamanho")
            .filter(F.col("prefixo").isNotNull()))


def archives(listing: DataFrame) -> DataFrame:
    """Registry archives: relevant files whose name ends in '.zip'."""
    rel = relevant_files(listing)
    return rel.filter(F.lower(file_name(F.col("caminho"))).endswith(".zip"))


def publications(listing: DataFrame) -> DataFrame:
    """Per publication: reference month (NULL for loose root archives),
    folder text, archive count and bytes."""
    arc = archives(listing)
    is_root = F.col("pasta") == ""
    is_month = F.col("pasta").rlike(MONTH_FOLDER)
    return (arc.filter(is_root | is_month)
            .groupBy(F.when(is_root, F.lit(None).cast("string")).otherwise(F.col("pasta")).alias("referencia"),
                     F.when(is_root, F.lit("")).otherwise(F.concat(F.col("pasta"), F.lit("/"))).alias("pasta"))
            .agg(F.count(F.lit(1)).alias("arquivos"), F.sum("tamanho").cast("long").alias("bytes")))


def select_publication(listing: DataFrame) -> DataFrame:
    """The publication to install: loose root archives win, else the newest
    month folder holding archives.  At most one row."""
    pubs = publications(listing)
    return (pubs.orderBy(F.col("referencia").isNotNull(), F.desc("referencia")).limit(1)
            .select("referencia", "pasta", "arquivos"))


# Archives a publication must hold to be installed; the others only warn.
REQUIRED_PREFIXES = ["estabelecimentos"]


def publication_completeness(listing: DataFrame) -> DataFrame:
    """Per month folder: which registry archive kinds are present, whether
    the required ones are (a missing establishments set is fatal, a missing
    company, tax or lookup set only a warning), and the missing kinds."""
    arc = archives(listing).filter(F.col("pasta").rlike(MONTH_FOLDER))
    kinds = arc.groupBy(F.col("pasta").alias("referencia")).agg(
        F.array_sort(F.collect_set("prefixo")).alias("presentes"),
        F.count(F.lit(1)).alias("arquivos"))
    wanted = F.array(*[F.lit(p) for p in REGISTRY_PREFIXES])
    required = F.array(*[F.lit(p) for p in REQUIRED_PREFIXES])
    return kinds.select(
        "referencia", "arquivos", "presentes",
        F.array_except(wanted, F.col("presentes")).alias("faltando"),
        (F.size(F.array_except(required, F.col("presentes"))) == 0).alias("instalavel"))
