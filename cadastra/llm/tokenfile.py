"""Token ids in ORC files, in ascending document order.

One row holds a document's ids as an integer array, which ORC's writer run-length
encodes.  Files carry row indexes and a Bloom filter on ``doc_id``: stripes can be
read in parallel, and a look-up by id skips stripes by their statistics.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.llm.encoding import encoded_slices
from cadastra.session import checkpointed

#: Run-length encoded ids hardly shrink further, so that no general compression is on.
ORC_OPTIONS = {
    "compression": "none",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """Encoded texts as one Arrow array of integer lists, without a copy for each."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text followed by ``end_id``; null is empty."""
    end = np.uint32(end_id).tobytes()

    def encode(batches):
        for part, ids in encoded_slices(batches, tokenizer):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), id_lists([x + end for x in ids])], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` and write them to ``path``, which must not exist yet.

    Files follow each other in the order of their names and rows in the order of
    ``doc_id``, a null id first.  Documents are sorted as text and encoded where
    they are written, so that ids never cross the network.  Repeated ids stay
    side by side as rows of their own.
    """
    ordered = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    encode_documents(ordered, tokenizer, end_id).write.options(**ORC_OPTIONS).orc(path)


def _summaries(batches):
    for batch in batches:
        ids = batch.column("ids")
        bounds = ids.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "file", "block", "row")), pa.array(np.diff(bounds).astype(np.int64)),
             pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())],
            ["doc_id", "file", "block", "row", "n_tokens", "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place in a token file: ``start``, ``n_tokens`` and the ids' CRC-32.

    ``start`` counts the ids of all documents before it.  Running sums stay within
    a file; what lies before a file is a sum over the totals of the files, of
    which there are as many as write tasks.
    """
    rows = (spark.read.schema("doc_id bigint, ids array<int>").orc(path)
            .select("doc_id", "ids", F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
            .mapInArrow(_summaries, "doc_id bigint, file string, block bigint, row bigint, n_tokens bigint, ids_crc32 bigint"))
    within = Window.partitionBy("file").orderBy("block", "row").rowsBetween(Window.unboundedPreceding, -1)
    rows = checkpointed(rows.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))))
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total")).withColumn(
        "before", F.coalesce(F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")
