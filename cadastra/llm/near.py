"""Near-duplicate documents by an exact Jaccard join of word-shingle sets.

Two documents link when their sets of five-word shingles overlap to at least 80 %.
Each set is ordered rare shingles first; sets that link share a shingle among the
first fifth of both.  The join runs on those shingles only.  Sizes, positions and
the spread of the hashes rule out most pairs that it finds, and each remaining pair
is compared once in full.

Groups of near copies would give all their pairs.  So each shingle's documents are
first compared with the one of them that has the fewest rarer shingles, which is
the most typical.  What that links is one component, and only pairs that could
still join two components are looked at afterwards.  Documents with equal sets count
as one throughout.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import mix, shingle_sets, text_slices
from cadastra.operators.components import components
from cadastra.session import scratch_path

#: Least overlap, in hundredths of the union.
SIMILARITY = 80
#: Counters that tell rare shingles from frequent ones: a few for each frequent one suffice.
COUNTER_BITS = 18
_BLOCK = 4096
#: Rarer shingles of a set that are compared to tell whether two sets have met before.
LOOK_BACK = 3
#: Ranges of the hash for which each set's sizes are kept.
RANGES = 16


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = scratch_path(df.sparkSession, "near")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _sets(column):
    for texts in text_slices(column):
        yield from shingle_sets(texts)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Over all documents, how many shingles fall to each of 2^18 counters by their hash.

    Only the order of shingles depends on these counts, never whether a link is found.
    """
    shift = np.uint64(64 - COUNTER_BITS)

    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for shingles in _sets(batch.column("text")):
                np.add.at(total, (shingles >> shift).astype(np.int64), 1)
        parts = total.reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": list(range(len(parts))), "counts": [x.tobytes() for x in parts]})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(x.to_pylist() for x in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"block": pa.array(total, pa.int64()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    schema = "block bigint, counts binary"
    out = np.zeros((1 << COUNTER_BITS) // _BLOCK * _BLOCK, dtype=np.int64).reshape(-1, _BLOCK)
    for block, counts in docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        out[block] = np.frombuffer(counts, dtype=np.int64)
    return out.reshape(-1).astype(np.uint32 if out.max() < 1 << 32 else np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """Each row's set: ``doc_id``, ``text_key``, ``node`` (the set's hash), ``n``, and its ``prefix``.

    The prefix, rarest shingle first, and the ``spread`` of the set over the ranges
    of the hash are given once for each node and task.
    """
    docs = evenly_dealt(docs.select("doc_id", "text"))
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches):
        counts, shift, seen = frequencies.value, np.uint64(64 - COUNTER_BITS), set()
        for batch in batches:
            nodes, sizes, prefixes, spreads = [], [], [], []
            for shingles in _sets(batch.column("text")):
                n = len(shingles)
                node = int(mix(np.sum(mix(shingles), dtype=np.uint64, keepdims=True) + np.uint64(n)).view(np.int64)[0])
                nodes.append(node)
                sizes.append(n)
                if n == 0 or node in seen:
                    prefixes.append(None)
                    spreads.append(None)
                    continue
                seen.add(node)
                length = n - -(-SIMILARITY * n // 100) + 1
                order = np.argsort(counts[shingles >> shift], kind="stable")[:length]
                prefixes.append(shingles[order].view(np.int64))
                spreads.append(np.bincount((shingles >> np.uint64(60)).astype(np.int64), minlength=RANGES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(spreads, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "node", "n", "prefix", "spread"])

    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key bigint, node bigint, n bigint, prefix array<bigint>, spread array<int>")


def _needed(n: str, m: str) -> Column:
    """The least number of common shingles of two sets that link."""
    return F.ceil(SIMILARITY * (F.col(n) + F.col(m)) / (100 + SIMILARITY))


def _possible() -> Column:
    """Whether sizes and positions of a common shingle allow a link.

    ``i`` and ``j`` count the rarer shingles of the two sets.  For the first
    shingle that two linked sets share this always holds.
    """
    sizes = 100 * F.least("n", "m") >= SIMILARITY * F.greatest("n", "m")
    return sizes & (F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) >= _needed("n", "m"))


def _verify(pairs: DataFrame, spreads: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` that link."""
    sides = [spreads.select(F.col("node").alias(x), F.col("n").alias(y), F.col("spread").alias(f"s{x}")) for x, y in (("a", "n"), ("b", "m"))]
    common = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
    close = pairs.join(sides[0], "a").join(sides[1], "b").filter(common >= _needed("n", "m")).select("a", "b")
    both = close.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b")

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(_sets(batch.column("x")), _sets(batch.column("y"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _labelled(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the component of their ``node``, which is the node itself if nothing links it."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def link_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all sets that link to another one."""
    places = sets.filter("prefix IS NOT NULL").select("node", "n", F.posexplode("prefix").alias("i", "shingle"))
    repeated = places.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low <> high")
    places = stored(places.join(repeated.select("shingle"), "shingle").distinct())

    # one text stands for each set; its copies meet where the join has brought them
    wanted = sets.join(places.select("node").distinct(), "node").groupBy("node").agg(F.min("text_key").alias("text_key"))
    texts = stored(docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text")).join(
        wanted, "text_key").groupBy("text_key").agg(F.any_value("node").alias("node"), F.any_value("text").alias("text")).select("node", "text"))
    spreads = stored(sets.filter("spread IS NOT NULL").join(texts.select("node"), "node", "left_semi").select("node", "n", "spread").dropDuplicates(["node"]))

    typical = places.groupBy("shingle").agg(F.min(F.struct("i", "n", "node")).alias("t")).select(
        "shingle", F.col("t.node").alias("a"), F.col("t.n").alias("m"), F.col("t.i").alias("j"))
    tried = stored(places.join(typical, "shingle").filter((F.col("node") != F.col("a")) & _possible()).select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
    links = stored(_verify(tried, spreads, texts))
    roots = stored(components(links))

    # what is left: shingles whose documents lie in several components
    rarer = Window.partitionBy("node").orderBy("i")
    rest = _labelled(places, roots).withColumn(
        "before", F.array(*[F.lag("shingle", k).over(rarer) for k in range(1, LOOK_BACK + 1)]))
    several = rest.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    rest = stored(rest.join(several.select("shingle"), "shingle"))
    # two sets meet at the first shingle that they share; where they share one just before, they have met already
    mates = rest.select("shingle", F.col("root").alias("other"), F.col("n").alias("m"), F.col("i").alias("j"), F.col("node").alias("mate"), F.col("before").alias("previous"))
    met = F.coalesce(F.arrays_overlap("before", "previous"), F.lit(False))
    pairs = rest.join(mates, "shingle").filter((F.col("root") < F.col("other")) & _possible() & ~met).select(
        F.least("node", "mate").alias("a"), F.greatest("node", "mate").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    return components(links.union(_verify(pairs, spreads, texts)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` the size of its set and its group: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  Texts with fewer
    than five words are one shingle; null texts and those without a word have none
    and are linked with nothing.  Rows without an id take part; their group's id is
    null if no row of it has one.
    """
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame) -> DataFrame:
    sets = stored(document_sets(docs))
    rows = _labelled(sets.select("doc_id", "text_key", "node", "n"), stored(link_sets(docs, sets)))
    least = rows.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    return rows.join(least, "root", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the first of their group.

    Documents without words all stay.  Rows that share id and text are one document.
    """
    first = (F.col("n") == 0) | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key")))
    gone = _grouped(docs).filter(~first).select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    return rows.join(gone, (F.col("key") == F.col("gone_key")) & F.col("row.doc_id").eqNullSafe(F.col("gone_id")), "left_anti").select("row.*")
