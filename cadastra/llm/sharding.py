"""Shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  Where a shard
would exceed its byte limit, one more bit splits it; all others keep their prefix.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import checkpointed

#: Bits of the hash, of which the first 31 come from the id and the rest from id and text.
BITS = 62
#: Bits beyond the expected depth that one pass over the documents looks at.
SPARE = 4
#: Parts in which the copies of one text are numbered.
COPY_PARTS = 256


def _prefix(depth) -> Column:
    """The first ``depth`` bits of ``h``."""
    return F.expr(f"shiftright(h, {BITS} - {depth})")


def _directory(rows: DataFrame, limit: int, used: int) -> tuple[DataFrame, int]:
    """The depth at which each cell of equal leading bits fits, null where none does."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    deepest = min(BITS, used + max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE)
    cells = checkpointed(rows.groupBy(_prefix(deepest).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes")))
    above = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(used), F.lit(deepest))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(cell, {deepest} - depth)"))
    fitting = above.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes")).filter(F.col("shard_bytes") <= limit)
    leaves = above.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes")).alias("leaf"))
    return checkpointed(cells.select("cell").join(leaves, "cell", "left").select("cell", "leaf.*")), deepest


def _paged(copies: DataFrame, limit: int) -> DataFrame:
    """Numbered pages for rows of equal ``h``, which are of equal size, each with as many as fit, one at least.

    The rows are numbered in parts, so that one text's copies need not meet in one task.
    """
    rows = checkpointed(copies.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(COPY_PARTS))))
    before = Window.partitionBy("h").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("h", "part").agg(F.count("*").alias("n")).select(
        "h", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(Window.partitionBy("h")).alias("copies"))
    fit = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    number = F.col("first") + F.row_number().over(Window.partitionBy("h", "part").orderBy("n_bytes")) - 1
    return rows.join(parts, ["h", "part"]).withColumn("fit", fit).withColumn("page", F.floor(number / F.col("fit"))).select(
        "doc_id", "n_bytes", F.concat(F.expr(f"right(lpad(bin(h), 64, '0'), {BITS})"), F.lit("-"), F.col("page").cast("string")).alias("shard"),
        F.lit(BITS).alias("depth"), (F.least("fit", F.col("copies") - F.col("page") * F.col("fit")) * F.col("n_bytes")).alias("shard_bytes"))


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """The shard of every row of ``docs``: ``doc_id``, ``n_bytes``, ``shard``, ``depth``, ``shard_bytes``.

    ``shard`` is the hash prefix in binary digits (empty for a corpus of one
    shard), and ``shard_bytes`` what its texts add up to, at most ``limit``.
    Only a single text beyond the limit makes a shard larger.  Null texts have no
    bytes.  Rows equal in id and text can't be told apart by hashing; if together
    they exceed the limit, they are numbered and fill pages ``prefix-n`` in turn.
    """
    h = F.expr("shiftright(xxhash64(doc_id), 33) & 2147483647").cast("bigint")
    content = F.expr("shiftright(xxhash64(doc_id, text, 1), 33) & 2147483647").cast("bigint")
    rows = checkpointed(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                                    (h * (1 << 31) + content).alias("h")))
    done, used = [], 0
    while True:
        directory, deepest = _directory(rows, limit, used)
        placed = rows.withColumn("cell", _prefix(deepest)).join(directory, "cell")
        done.append(placed.filter("depth IS NOT NULL").select(
            "doc_id", "n_bytes", F.expr("right(lpad(bin(prefix), 64, '0'), depth)").alias("shard"), "depth", "shard_bytes"))
        rest = placed.filter("depth IS NULL").select("doc_id", "n_bytes", "h")
        if directory.filter("depth IS NULL").isEmpty():
            break
        if deepest == BITS:
            done.append(_paged(rest, limit))
            break
        rows, used = checkpointed(rest), deepest
    return reduce(DataFrame.unionByName, done)
