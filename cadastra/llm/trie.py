"""Prefix trie of conversations: which of them begin with the same turns.

A node stands for a sequence of turns with which at least one conversation begins.
Nodes with a single way on are held together as one edge, and a dictionary finds
each edge by the fingerprint of one of its prefixes, its handle: the one whose
length is divisible by the highest power of two (a z-fast trie).  A conversation
finds the deepest node that it reaches by a binary search over its own length, with
one look into the dictionary for each halving.

Conversations are inserted in batches.  All that leave the trie at one node with the
same next turn would share an edge, so one of them, picked at random, goes in and the
others wait for the next batch.  The number of batches grows with the logarithm of
the number of conversations, whatever they share.  Each inserted conversation adds a
path of new nodes; figures of subtrees are summed up from the last batch to the first,
and the edges are expanded into their nodes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import scratch_path

#: Bytes of joined ids that are hashed in one go.
CHUNK = 1 << 20
_FIGURES = ["n_convs", "n_leaves", "saved_tokens"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``prefixes``: of each the fingerprint ``a``, ``b`` and the bytes of the last text.

    Fingerprints combine 128-bit digests of the turns with their places.
    """
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(ordered)).select(
        "conv_id", "depth", F.octet_length("text").cast("bigint").alias("size"),
        F.md5(F.concat(F.concat_ws(":", "depth", F.length("role"), "role"), "text").cast("binary")).alias("digest"))
    through = Window.partitionBy("conv_id").orderBy("depth")
    a, b = (F.bit_xor(F.conv(F.substring("digest", i, 16), 16, -10).cast("bigint")).over(through) for i in (1, 17))
    return placed.select("conv_id", F.struct("depth", a.alias("a"), b.alias("b"), "size").alias("p")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("p")), lambda p: F.struct(p["a"], p["b"], p["size"])).alias("prefixes"))


def _fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    shared = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, shared), shared)


def _at(depth: Column, part: str) -> Column:
    return F.get("prefixes", depth - 1)[part]


def _edges(placed: DataFrame) -> DataFrame:
    """Edges of the trie: their ``path``, the depths they lead from ``low`` to ``high``, handle and fingerprints."""
    paths = placed.filter("inserted").select("path", "n", F.col("exit").alias("start"), "prefixes")
    cuts = placed.filter("up IS NOT NULL").select(F.col("up").alias("path"), F.col("exit").alias("high")).union(
        paths.select("path", "n")).distinct()
    above = F.lag("high").over(Window.partitionBy("path").orderBy("high"))
    edges = cuts.withColumn("above", above).join(paths, "path").withColumn("low", F.coalesce("above", "start"))
    handle = _fattest(F.col("low"), F.col("high"))
    return edges.select(F.col("path").alias("edge"), "low", "high", handle.alias("handle"), _at(handle, "a").alias("ha"), _at(handle, "b").alias("hb"),
                        F.slice("prefixes", F.col("low") + 1, F.col("high") - F.col("low")).alias("way"))


def _same(x: Column, y: Column) -> Column:
    return (x["a"] == y["a"]) & (x["b"] == y["b"])


def _located(waiting: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """``waiting`` with the deepest place in the trie that each conversation reaches: ``exit`` on path ``up``.

    ``exit`` and ``up`` are known nodes at first, where the search starts.
    """
    handles = edges.select("edge", "high", F.col("handle").alias("f"), "ha", "hb", F.element_at("way", -1).alias("last"))
    found = waiting.withColumn("until", F.col("n"))
    for _ in range(steps):
        # a search that is over looks for depth 0, which no handle has
        f = F.when(F.col("exit") < F.col("until"), _fattest(F.col("exit"), F.col("until"))).otherwise(0)
        found = found.withColumn("f", f).withColumn("ha", F.when(F.col("f") > 0, _at(F.col("f"), "a")).otherwise(F.xxhash64("path"))).withColumn(
            "hb", F.when(F.col("f") > 0, _at(F.col("f"), "b")).otherwise(0)).join(handles, ["f", "ha", "hb"], "left")
        whole = F.coalesce((F.col("high") <= F.col("n")) & _same(F.get("prefixes", F.col("high") - 1), F.col("last")), F.lit(False))
        found = found.select("path", "n", "prefixes", F.when(whole, F.col("edge")).otherwise(F.col("up")).alias("up"),
                             F.when(whole, F.col("high")).otherwise(F.col("exit")).alias("exit"),
                             F.when(whole | (F.col("f") == 0), F.col("until")).otherwise(F.col("f") - 1).alias("until"))
    # the next turn may lead into an edge that is left before its end
    first = edges.select("edge", F.col("low").alias("exit"), F.element_at("way", 1)["a"].alias("fa"), F.element_at("way", 1)["b"].alias("fb"), "way")
    next_ = F.col("exit") + 1
    found = found.drop("until").withColumn("fa", F.coalesce(_at(next_, "a"), F.xxhash64("path"))).withColumn(
        "fb", F.coalesce(_at(next_, "b"), F.lit(0))).join(first, ["exit", "fa", "fb"], "left")
    common = F.size(F.filter(F.zip_with("way", F.slice("prefixes", next_, F.size("way")), _same), lambda same: same))
    return found.select("path", "n", "prefixes", F.coalesce("edge", "up").alias("up"),
                        (F.col("exit") + F.when(F.col("edge").isNotNull(), common).otherwise(0)).alias("exit"))


def _insert_all(talks: DataFrame, path: str) -> int:
    """Write every distinct conversation's place in the trie under ``path``, batch by batch; the number of batches.

    ``inserted`` marks those that add a path of their own below depth ``exit`` of path ``up``.
    """
    spark = talks.sparkSession
    waiting = talks.withColumn("n", F.size("prefixes")).groupBy("n", _at(F.col("n"), "a"), _at(F.col("n"), "b")).agg(
        F.min("conv_id").alias("path"), F.min_by("prefixes", "conv_id").alias("prefixes")).select(
        "path", "n", "prefixes", F.lit(None).cast(talks.schema["conv_id"].dataType).alias("up"), F.lit(0).alias("exit"))
    steps = 1 + (talks.agg(F.max(F.size("prefixes"))).first()[0] or 0).bit_length()
    batch = 0
    while True:
        if batch:
            placed = spark.read.parquet(path)
            waiting = _located(waiting, _edges(placed), steps)
        waiting.write.parquet(f"{path}-waiting/{batch}")
        waiting = spark.read.parquet(f"{path}-waiting/{batch}")
        next_ = F.col("exit") + 1
        picked = waiting.filter("exit < n").groupBy("exit", _at(next_, "a"), _at(next_, "b")).agg(
            F.min(F.struct(F.xxhash64("path"), "path"))["path"].alias("path")).select("path", F.lit(True).alias("picked"))
        waiting.join(picked, "path", "left").withColumn("inserted", F.coalesce("picked", F.lit(False))).drop("picked").write.parquet(f"{path}/batch={batch}")
        waiting = spark.read.parquet(f"{path}/batch={batch}").filter("NOT inserted AND exit < n").drop("inserted")
        batch += 1
        if waiting.isEmpty():
            return batch


def _ends(talks: DataFrame) -> DataFrame:
    """For each last prefix (``depth``, ``a``, ``b``) the conversations that end there: number, least id, digest of all ids.

    Ids are joined in ranges first, so that one node's many ids are sorted by many tasks.
    """
    ends = talks.select("conv_id", F.size("prefixes").cast("bigint").alias("depth"), *[
        F.coalesce(_at(F.size("prefixes"), x), F.lit(0)).alias(x) for x in ("a", "b")])
    kind = talks.schema["conv_id"].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            yield from zip(*(x.to_pylist() for x in batch.columns))

    def tables(found, names):
        """The rows ``found`` as batches of bounded size; the last column is text."""
        out, size = [], 0
        for row in found:
            out.append(row)
            size += len(row[-1])
            if size > CHUNK or len(out) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), names)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), names)

    def join(batches):
        node, first, ids, size = None, None, [], 0
        for conv, *where in rows(batches):
            if where != node or size > CHUNK:
                if ids:
                    yield *node, first, len(ids), ",".join(ids)
                node, first, ids, size = where, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
        if ids:
            yield *node, first, len(ids), ",".join(ids)

    def digest(batches):
        node, first, n, sha = None, None, 0, None
        for *where, conv, count, ids in rows(batches):
            if where != node:
                if node:
                    yield *node, first, n, sha.hexdigest()
                node, first, n, sha = where, conv, 0, hashlib.sha256()
            sha.update((("," if n else "") + ids).encode())
            n += count
        if node:
            yield *node, first, n, sha.hexdigest()

    key = ["depth", "a", "b"]
    joined, hashed = [*key, "first", "n", "ids"], [*key, "least", "n_ends", "ends_sha256"]
    ranges = ends.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id").select("conv_id", *key).mapInArrow(
        lambda x: tables(join(x), joined), f"depth bigint, a bigint, b bigint, first {kind}, n bigint, ids string")
    return ranges.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(
        lambda x: tables(digest(x), hashed), f"depth bigint, a bigint, b bigint, least {kind}, n_ends bigint, ends_sha256 string")


def _summed(nodes: DataFrame, below: DataFrame | None) -> DataFrame:
    """The nodes of some paths with the figures of their subtrees; ``below`` has those of the paths that hang on them."""
    if below is None:
        rows = nodes.select("*", F.lit(None).cast(nodes.schema["path"].dataType).alias("h_least"), *[F.lit(0).alias(f"h_{x}") for x in ["n", *_FIGURES]])
    else:
        rows = nodes.join(below, ["path", "depth"], "left").fillna(0, [f"h_{x}" for x in ["n", *_FIGURES]])
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    down = upward.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("n_children", F.col("h_n") + (F.col("depth") < F.col("n")).cast("bigint")).withColumn(
        "n_convs", F.sum(F.coalesce("n_ends", F.lit(0)) + F.col("h_n_convs")).over(down)).withColumn(
        "least", F.min(F.least("least", "h_least")).over(down))
    return rows.select(
        "path", "depth", "up", "start", "least", F.lead("least").over(upward).alias("parent"), "n_convs", "n_children",
        F.sum(F.col("h_n_leaves") + (F.col("n_children") == 0).cast("bigint")).over(down).alias("n_leaves"),
        F.sum(F.col("h_saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).over(down).alias("saved_tokens"), "ends_sha256")


def _hanging(figures: DataFrame) -> DataFrame:
    """Sums over the paths that hang on one node; ``path`` and ``depth`` name the node."""
    tops = figures.filter("depth = start + 1")
    return tops.groupBy(F.col("up").alias("path"), F.col("start").cast("bigint").alias("depth")).agg(
        F.min("least").alias("h_least"), F.count("*").alias("h_n"), *[F.sum(x).alias(f"h_{x}") for x in _FIGURES])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations, from the empty one (depth 0).

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; turns follow one
    another by ``turn`` (null first), then role and text.  Null role or text is
    empty, repeated rows are turns of their own, and rows without ``conv_id`` belong
    to no conversation.  ``conversations`` may name all ``conv_id``, with those that
    have no turns.  A conversation must fit in a row.

    A node has ``conv_id`` (the smallest of its members, the conversations that begin
    with it), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (bytes that
    members after the first repeat, over the subtree) and ``ends_sha256`` (digest of
    the ids of members that end there, in order, joined by commas).  Without
    conversations there is no node.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "trie")
    talks = _prefixes(turns)
    if conversations is not None:
        talks = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(talks, "conv_id", "left").withColumn(
            "prefixes", F.coalesce("prefixes", F.array().cast(talks.schema["prefixes"].dataType)))
    talks.write.parquet(f"{path}/talks")
    talks = spark.read.parquet(f"{path}/talks")
    _ends(talks).write.parquet(f"{path}/ends")
    ends = spark.read.parquet(f"{path}/ends")
    batches = _insert_all(talks, f"{path}/places")

    below = None
    for batch in reversed(range(batches)):
        paths = spark.read.parquet(f"{path}/places/batch={batch}").filter("inserted")
        nodes = paths.select("path", "n", "up", F.col("exit").alias("start"), F.posexplode(
            F.slice("prefixes", F.col("exit") + 1, F.col("n") - F.col("exit"))).alias("i", "p")).select(
            "path", "n", "up", "start", (F.col("start") + F.col("i") + 1).cast("bigint").alias("depth"), "p.*").join(ends, ["depth", "a", "b"], "left")
        _summed(nodes, below).write.parquet(f"{path}/figures/batch={batch}")
        figures = spark.read.parquet(f"{path}/figures")
        below = _hanging(figures)

    first, end = below.filter("path IS NULL").first(), ends.filter("depth = 0").first()
    if first is None and end is None:
        members, root = None, []
    else:
        members = min(x for x in (first and first.h_least, end and end.least) if x is not None)
        root = [(members, 0, None, (first.h_n_convs if first else 0) + (end.n_ends if end else 0), first.h_n if first else 0,
                 first.h_n_leaves if first else 1, first.h_saved_tokens if first else 0, end.ends_sha256 if end else hashlib.sha256().hexdigest())]
    inner = figures.filter("depth > start + 1").drop("batch")
    above = figures.select(F.col("path").alias("up"), F.col("depth").cast("int").alias("start"), F.col("least").alias("above"))
    tops = figures.filter("depth = start + 1").join(above, ["up", "start"], "left").withColumn("parent", F.coalesce("above", F.lit(members)))
    out = inner.union(tops.select(inner.columns)).select(
        F.col("least").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return spark.createDataFrame(root, out.schema).union(out)
