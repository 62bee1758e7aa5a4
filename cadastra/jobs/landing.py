"""Jobs over the landing-area listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadastra.sources import listing as L
from cadastra.sources.tables import RegistryTables


def relevant_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-listing files whose name starts with a registry archive prefix."""
    return L.relevant_files(RegistryTables(spark, tables_dir).table("publicacoes"))


def publication_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publication to install: loose root archives, else the newest month folder with archives."""
    return L.select_publication(RegistryTables(spark, tables_dir).table("publicacoes"))


def publication_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month folder: archive kinds present and missing, and whether it can be installed."""
    return L.publication_completeness(RegistryTables(spark, tables_dir).table("publicacoes"))
