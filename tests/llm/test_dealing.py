"""Documents stored in one large row group, which Spark reads in one task, are still worked on by all cores."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cadastra.llm import dealing, dedup, packing


def _tasks(rows):
    return rows.select(F.spark_partition_id()).distinct().count()


def test_one_row_group_is_dealt_to_all_cores(spark, tmp_path, tokenizer):
    # made-up texts, one of them twice
    rows = [(i % 20_000, f"text number {i % 20_000}") for i in range(20_001)]
    pq.write_table(pa.table({"doc_id": [r[0] for r in rows], "text": [r[1] for r in rows]}), tmp_path / "documents.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert _tasks(docs) == 1
    packed = packing.pack(docs, tokenizer)
    assert _tasks(packed) >= spark.sparkContext.defaultParallelism
    assert packed.filter("start = 0").select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert packed.filter("start = 0").count() == 20_001 and dedup.deduplicate(docs).count() == 20_000


def test_small_or_even_documents_stay_as_they_are(spark):
    for docs in (spark.range(100).repartition(1), spark.range(40_000).repartition(4), spark.range(0)):
        assert dealing.evenly_dealt(docs) is docs
