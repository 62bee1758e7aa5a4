"""Exact nearest vectors by inner product, with one KD-tree for each shard.

Vectors are dealt over shards of bounded size.  A shard's tree splits at the median
of its widest dimension and keeps a tight bounding box for each leaf.  Queries come
in blocks; each query visits leaves in the order of the highest inner product that
their boxes allow, and stops when no box can beat its k-th best score.  That score
comes from a first shard and is passed on to the search of all others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import checkpointed

LEAF_ROWS = 256
HITS = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def median_split(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """An order of ``points`` in which leaves are consecutive, and where each leaf begins."""
    order, starts, open_ = np.arange(len(points)), [0], [(0, len(points))]
    while open_:
        a, b = open_.pop()
        part = points[order[a:b]]
        widest = int(np.argmax(np.ptp(part, axis=0)))
        if b - a > LEAF_ROWS and np.ptp(part[:, widest]) > 0:
            middle = (a + b) // 2
            order[a:b] = order[a:b][np.argpartition(part[:, widest], middle - a)]
            starts.append(middle)
            open_ += [(a, middle), (middle, b)]
    return order, sorted(starts)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    points = np.stack(shard["v"].to_numpy())
    order, starts = median_split(points)
    points = points[order]
    boxes = np.stack([np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)])
    return pd.DataFrame({"shard": shard["shard"].iloc[:1], "dim": [points.shape[1]], "ids": [shard["vec_id"].to_numpy(np.int64)[order].tobytes()],
                         "points": [points.tobytes()], "starts": [np.array(starts).tobytes()], "boxes": [boxes.tobytes()]})


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The k best (query row, id, score) of each query, and each query's k-th score."""
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    last = np.arange(len(rows)) - first == k - 1
    return rows[keep], ids[keep], scores[keep], rows[last], scores[last]


def search_tree(queries: np.ndarray, own: np.ndarray, bounds: np.ndarray, ids: np.ndarray, points: np.ndarray,
                starts: np.ndarray, boxes: np.ndarray, k: int):
    """Rows of one tree that may be among the k best of each query: query number, id, score.

    ``bounds`` holds a score that each query's k-th best is known to reach.
    """
    bounds = bounds.copy()
    limits = np.maximum(queries, 0) @ boxes[1].T + np.minimum(queries, 0) @ boxes[0].T
    visits = np.argsort(-limits, axis=1, kind="stable")
    ends = np.append(starts[1:], len(ids))
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    for turn in range(len(starts)):
        leaf = visits[:, turn]
        active = np.flatnonzero(limits[np.arange(len(queries)), leaf] >= bounds)
        if not len(active):
            break
        parts = [found]
        for x in np.unique(leaf[active]):
            q = active[leaf[active] == x]
            members = ids[starts[x]:ends[x]]
            scores = queries[q] @ points[starts[x]:ends[x]].T
            i, j = np.nonzero((scores >= bounds[q, None]) & (members != own[q, None]))
            parts.append([q[i], members[j], scores[i, j]])
        *found, full, kth = _best(*(np.concatenate(x) for x in zip(*parts)), k)
        bounds[full] = np.maximum(bounds[full], kth)
    return found


def nearest(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, shard_rows: int = 16_384,
            block_rows: int = 2_048) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for each row that ``is_query`` marks.

    Reads ``vec_id`` and ``embedding``; components become floor(``scale`` * x), so
    that scores are whole numbers and exact while they stay below 2^53.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to the
    smaller id.  A query doesn't find rows with its own id.  Vectors that are null
    or empty, or hold null or non-finite components, take no part, and neither do
    rows without an id.  Vectors find those of their own length only.  A repeated
    query row gives its result again.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row"))
    rows = checkpointed(rows)
    shards = math.ceil(rows.count() / shard_rows) or 1
    blocks = math.ceil(rows.filter("asks").count() / block_rows) or 1
    dealt = F.xxhash64("row")
    trees = checkpointed(rows.withColumn("shard", F.pmod(dealt, F.lit(shards))).groupBy("shard", F.size("v").alias("n")).applyInPandas(
        _build, "shard bigint, dim int, ids binary, points binary, starts binary, boxes binary"))
    asked = rows.filter("asks").select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), "v",
                                       F.pmod(dealt, F.lit(blocks)).alias("block"))

    def search(queries: DataFrame, pairs) -> DataFrame:
        """Every query against the shards that ``pairs`` joins to its block."""
        def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            out = []
            for tree in right.itertuples():
                block = left[left["v"].map(len) == tree.dim]
                if len(block):
                    q, ids, scores = search_tree(
                        np.stack(block["v"].to_numpy()), block["query_id"].to_numpy(np.int64), block["bound"].to_numpy(float),
                        np.frombuffer(tree.ids, np.int64), np.frombuffer(tree.points).reshape(-1, tree.dim),
                        np.frombuffer(tree.starts, np.int64), np.frombuffer(tree.boxes).reshape(2, -1, tree.dim), k)
                    out.append(pd.DataFrame({"query_row": block["query_row"].to_numpy()[q], "query_id": block["query_id"].to_numpy()[q],
                                             "vec_id": ids, "score": scores.astype(np.int64)}))
            return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in HITS.split(", ")}, dtype="int64")

        sides = [x.withColumn("pair", F.explode(y)) for x, y in zip((queries, trees), pairs)]
        return sides[0].groupBy("pair").cogroup(sides[1].groupBy("pair")).applyInPandas(run, HITS)

    block, shard = F.col("block"), F.col("shard")
    all_blocks, all_shards = F.sequence(F.lit(0), F.lit(blocks - 1)), F.sequence(F.lit(0), F.lit(shards - 1))
    pair = lambda b, s: b * shards + s
    first = checkpointed(search(
        asked.withColumn("bound", F.lit(float("-inf"))),
        [F.array(pair(block, F.pmod(block, F.lit(shards)))),
         F.transform(F.filter(all_blocks, lambda b: F.pmod(b, F.lit(shards)) == shard), lambda b: pair(b, shard))]))
    kth = first.groupBy("query_row").agg(F.min("score").alias("least"), F.count("*").alias("n")).select(
        "query_row", F.when(F.col("n") >= k, F.col("least")).cast("double").alias("least"))
    rest = search(
        asked.join(kth, "query_row", "left").withColumn("bound", F.coalesce("least", F.lit(float("-inf")))).drop("least"),
        [F.transform(F.filter(all_shards, lambda s: s != F.pmod(block, F.lit(shards))), lambda s: pair(block, s)),
         F.transform(F.filter(all_blocks, lambda b: F.pmod(b, F.lit(shards)) != shard), lambda b: pair(b, shard))])
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
