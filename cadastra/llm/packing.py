"""Training sequences of power-of-two lengths, each from a single document.

A document's ids are cut into pieces of the longest allowed length and then into
the powers of two that add up to the rest.  Every piece is a sequence of its own:
none crosses documents and none is padded.  Sequences of equal length form a
bucket from which a trainer draws its batches.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.encoding import encoded_slices
from cadastra.llm.tokenfile import id_lists


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as pieces of ``longest``, a power of two, and falling powers of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0, order: Column | None = None) -> DataFrame:
    """One row for each piece of each document of ``docs``.

    ``start`` and ``length`` place the piece among its document's ids, which end
    with ``end_id``; ``ids`` holds the piece itself and ``ids_crc32`` the CRC-32 of
    its ids as little-endian 32-bit integers.  ``sequence_id`` is unique and
    follows the order of the rows within each part of the input, without being
    consecutive; ``offset`` is 0, as a sequence has one piece.  A null or empty
    text gives the one piece that holds ``end_id``; repeated rows are packed each
    on its own.  With ``order``, documents are first sorted by that column, so that
    a trainer that draws a bucket by ``sequence_id`` follows it.
    """
    if order is not None:
        docs = docs.select("doc_id", "text", order.alias("place")).repartitionByRange("place").sortWithinPartitions("place")
    end = np.uint32(end_id).tobytes()

    def cut(batches):
        for part, encoded in encoded_slices(batches, tokenizer):
            rows, starts, pieces, totals = [], [], [], []
            for i, ids in enumerate(encoded):
                ids += end
                at = 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(i)
                    starts.append(at)
                    pieces.append(ids[4 * at:4 * (at + length)])
                    totals.append(len(ids) // 4)
                    at += length
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array([len(x) // 4 for x in pieces], pa.int64()), pa.array(map(zlib.crc32, pieces), pa.int64()),
                 pa.array(totals, pa.int64()), id_lists(pieces)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    docs = docs.select("doc_id", "text")
    return (docs if order is not None else evenly_dealt(docs)).mapInArrow(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), "ids")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences to ``path`` with a folder for each length."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
