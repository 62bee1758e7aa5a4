"""A company root holding a third of all rows: results stay whole and AQE
splits the hot join partition instead of sending it to one task."""

from pyspark.sql import functions as F

from cadastra.operators.enrich import enrich
from cadastra.sources.tables import ESTABLISHMENT_FIELDS


def _tables(spark, n=30000):
    # made-up registry rows: root 'HOT00001' has a third of the establishments
    est = spark.range(n).select(
        *[F.lit("").alias(c) for c in ESTABLISHMENT_FIELDS],
        F.lit("2026-07").alias("referencia"), F.lit("Estabelecimentos0.zip").alias("arquivo"),
        F.col("id"))
    root = F.when(F.col("id") % 3 == 0, F.lit("HOT00001")).otherwise(F.format_string("%08d", F.col("id") % 5000))
    est = (est.withColumn("cnpj_basico", root).withColumn("cnpj_ordem", F.format_string("%04d", F.col("id")))
           .withColumn("cnpj_dv", F.lit("00")).withColumn("uf", F.lit("SP"))
           .withColumn("municipio", F.format_string("%04d", F.col("id") % 7))
           .withColumn("cnae_principal", F.format_string("%07d", F.col("id") % 5))
           .withColumn("situacao_cadastral", F.lit("02"))
           .withColumn("nome_fantasia", F.sha2(F.col("id").cast("string"), 256)).drop("id"))
    # company and tax tables are scans of their own (not derived from est)
    roots = spark.range(-1, 5000).select(
        F.when(F.col("id") < 0, F.lit("HOT00001")).otherwise(F.format_string("%08d", F.col("id"))).alias("cnpj_basico"))
    emp = roots.select("cnpj_basico", F.concat(F.lit("EMPRESA "), "cnpj_basico").alias("razao_social"),
                       F.lit("2062").alias("natureza_juridica"), F.lit("").alias("qualificacao_responsavel"),
                       F.lit("100,00").alias("capital_social"), F.lit("01").alias("porte_empresa"),
                       F.lit("").alias("ente_federativo_responsavel"), F.lit("Empresas0.zip").alias("arquivo"))
    tax = roots.select("cnpj_basico", F.lit("S").alias("opcao_simples"), F.lit("").alias("data_opcao_simples"),
                       F.lit("").alias("data_exclusao_simples"), F.lit("N").alias("opcao_mei"),
                       F.lit("").alias("data_opcao_mei"), F.lit("").alias("data_exclusao_mei"))
    mun = spark.createDataFrame([(f"{i:04d}", f"CIDADE {i}") for i in range(7)], "codigo string, descricao string")
    cn = spark.createDataFrame([(f"{i:07d}", f"ATIVIDADE {i}") for i in range(5)], "codigo string, descricao string")
    return est, emp, tax, mun, cn


def test_hot_root_join_is_split_and_complete(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        est, emp, tax, mun, cn = _tables(spark)
        wide = enrich(est, emp, tax, mun, cn)
        # the payload column travels through the join, as real rows do
        counts = wide.groupBy("razao_social").agg(F.count(F.lit(1)).alias("n"),
                                                  F.max("nome_fantasia").alias("m"))
        rows = {r.razao_social: r.n for r in counts.collect()}
        assert rows["EMPRESA HOT00001"] == 10000
        assert sum(rows.values()) == 30000
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
