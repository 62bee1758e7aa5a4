"""Co-partitioned storage of the big landed tables.

Establishments, companies and tax rows are joined on the company root every
month and by every enrichment.  Stored as catalog tables bucketed (and
sorted) by ``cnpj_basico`` with the same bucket count, the joins read
matching buckets side by side: no exchange and no sort at join time.  The
bucket is a hash of the whole root, so every row lands in some bucket
whatever its characters (a root ending in a letter included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.sources.tables import publication

BUCKETED_TABLES = ("estabelecimentos", "empresas", "simples")


def write_bucketed(spark: SparkSession, tables, database: str, buckets: int = 64) -> None:
    """Save the three big tables of ``tables`` as bucketed catalog tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in BUCKETED_TABLES:
        (tables.table(name).write.mode("overwrite").format("parquet")
         .option("compression", "zstd").bucketBy(buckets, "cnpj_basico").sortBy("cnpj_basico")
         .saveAsTable(f"{database}.{name}"))


class BucketedTables:
    """Same interface as :class:`~cadastra.sources.tables.RegistryTables`,
    reading the big tables from the bucketed catalog tables and the small
    ones from the landing folder."""

    def __init__(self, spark: SparkSession, database: str, landing):
        self.spark = spark
        self.database = database
        self.landing = landing

    def table(self, name: str) -> DataFrame:
        if name in BUCKETED_TABLES:
            return self.spark.table(f"{self.database}.{name}")
        return self.landing.table(name)

    @property
    def estabelecimentos(self) -> DataFrame:
        return self.table("estabelecimentos")

    @property
    def empresas(self) -> DataFrame:
        return self.table("empresas")

    @property
    def simples(self) -> DataFrame:
        return self.table("simples")

    @property
    def municipios(self) -> DataFrame:
        return self.table("municipios")

    @property
    def cnaes(self) -> DataFrame:
        return self.table("cnaes")

    def current(self) -> DataFrame:
        return publication(self.estabelecimentos, "current")

    def previous(self) -> DataFrame:
        return publication(self.estabelecimentos, "previous")
