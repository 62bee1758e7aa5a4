"""From a publication's archives to the tables that a refresh reads.

Each landing fills a new tables folder and leaves former ones as they are.  The
month before is carried over from the former folder, so that novelty has
something to compare with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.quality import GateThresholds
from cadastra.plans import snapshots
from cadastra.plans.refresh import IncompletePublication, RefreshOutcome, refresh
from cadastra.sources import listing as L
from cadastra.sources.tables import RegistryTables, publication
from cadastra.sources.zipcsv import LAYOUTS, read_archives

# Archive-name prefix (also the table's name) -> layout of the archive's members.
ARCHIVE_LAYOUTS = dict(zip(L.REGISTRY_PREFIXES, ["ESTABELE", "EMPRECSV", "SIMPLES.CSV", "MUNICCSV", "CNAECSV"]))
REJECTED = "tabela string, arquivo string, membro string, texto string"


def archive_listing(spark: SparkSession, folder: str, month: str) -> DataFrame:
    """The files of ``folder`` as landing-area entries of publication ``month``."""
    return spark.read.format("binaryFile").load(folder).select(
        F.concat(F.lit(f"{month}/"), L.file_name(F.col("path"))).alias("caminho"), F.lit(False).alias("eh_pasta"),
        F.col("length").alias("tamanho"), F.col("modificationTime").cast("timestamp_ntz").alias("modificado"))


def _any_case(prefix: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" for c in prefix)


def land_archives(spark: SparkSession, folder: str, month: str, target: str, former: RegistryTables | None = None) -> None:
    """Write the archives in ``folder`` as the tables of publication ``month`` into the new folder ``target``.

    ``former`` gives the newest publication before ``month``.  Lines with a wrong
    number of fields go to the table ``rejeitadas``.  Without establishment archives
    nothing is written; other kinds that are missing give empty tables.
    """
    listing = archive_listing(spark, folder, month)
    if L.archives(listing).filter(F.col("prefixo") == "estabelecimentos").isEmpty():
        raise IncompletePublication(f"no establishment archives in {folder}")
    rejected = spark.createDataFrame([], REJECTED)
    for name, layout in ARCHIVE_LAYOUTS.items():
        parsed = read_archives(spark, f"{folder.rstrip('/')}/{_any_case(name)}*.[zZ][iI][pP]", layout)
        malformed = Observation()
        rows = parsed.observe(malformed, F.count("_corrupt").alias("linhas")).filter("_corrupt IS NULL").select(*LAYOUTS[layout], F.col("_arquivo").alias("arquivo"))
        if name == "estabelecimentos":
            rows = rows.withColumn("referencia", F.lit(month))
            if former is not None:
                before = former.estabelecimentos.filter(F.col("referencia") < month)
                rows = rows.unionByName(publication(before))
        elif name != "empresas":
            rows = rows.drop("arquivo")
        rows.write.parquet(f"{target}/{name}.parquet")
        if malformed.get["linhas"]:  # few publications have any: only then are the archives read again for them
            rejected = rejected.unionByName(parsed.filter("_corrupt IS NOT NULL").select(
                F.lit(name).alias("tabela"), F.col("_arquivo").alias("arquivo"), F.col("_membro").alias("membro"),
                F.col("_corrupt").alias("texto")))
    rejected.write.parquet(f"{target}/rejeitadas.parquet")
    listing.write.parquet(f"{target}/publicacoes.parquet")


def refresh_from_archives(spark: SparkSession, folder: str, month: str, root: str, thresholds: GateThresholds = GateThresholds(),
                          former: RegistryTables | None = None, force: bool = False) -> RefreshOutcome | None:
    """The whole monthly run: land the archives of ``month``, build, check and promote its snapshot.

    Nothing is done, and None returned, if the month is installed already, unless
    forced.  Each run lands the archives anew in a folder of its own under ``root``.
    """
    if snapshots.read_pointers(spark, root).atual == month and not force:
        return None
    landed = f"{root.rstrip('/')}/landed/{month}-{uuid.uuid4().hex[:8]}"
    land_archives(spark, folder, month, landed, former)
    tables = RegistryTables(spark, landed)
    return refresh(spark, tables, root, thresholds, force, listing=tables.table("publicacoes"))
