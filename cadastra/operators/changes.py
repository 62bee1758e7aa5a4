"""Differences between two publications, id by id.

An id's content in a publication is the set of its distinct rows, so repeated rows
and row order make no difference, and neither does NULL instead of ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.registry import establishment_id
from cadastra.functions.text import text_or_empty
from cadastra.sources.tables import ESTABLISHMENT_FIELDS


def publication_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Ids added (``nova``), removed (``removida``) or altered (``alterada``), with the altered fields.

    Rows are compared by a 64-bit hash of their fields, so that only hashes are
    shuffled; the fields themselves are looked at for altered ids alone.
    """
    sides = [F.max("antes").alias("antes"), F.max("depois").alias("depois")]
    text = [text_or_empty(c).alias(c) for c in ESTABLISHMENT_FIELDS]

    def side(df: DataFrame, before: bool) -> DataFrame:
        return df.select(*text).withColumns({"cnpj_numerico": establishment_id(), "antes": F.lit(before), "depois": F.lit(not before)})

    rows = side(previous, True).unionByName(side(current, False))
    # one partitioning by id serves both aggregations
    versions = (rows.select("cnpj_numerico", F.xxhash64(*ESTABLISHMENT_FIELDS).alias("conteudo"), "antes", "depois")
                .repartition("cnpj_numerico").groupBy("cnpj_numerico", "conteudo").agg(*sides))
    kind = F.when(~F.col("antes"), "nova").when(~F.col("depois"), "removida").otherwise("alterada")
    changed = (versions.groupBy("cnpj_numerico").agg(*sides, F.max(F.col("antes") != F.col("depois")).alias("mudou"))
               .filter("mudou").select("cnpj_numerico", kind.alias("mudanca")))

    altered = rows.join(changed.filter("mudanca = 'alterada'"), "cnpj_numerico", "left_semi")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor")) for c in ESTABLISHMENT_FIELDS]))
    fields = (altered.select("cnpj_numerico", "antes", "depois", values.alias("v"))
              .groupBy("cnpj_numerico", "v.campo", "v.valor").agg(*sides).filter("antes <> depois")
              .groupBy("cnpj_numerico").agg(F.sort_array(F.collect_set("campo")).alias("campos")))
    return changed.join(fields, "cnpj_numerico", "left").select(
        "cnpj_numerico", "mudanca", F.coalesce("campos", F.array().cast("array<string>")).alias("campos"))
