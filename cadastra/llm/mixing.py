"""Source mixing by proportionate-fair scheduling.

Each source's documents form blocks of equal size.  Under a target weight w, the
k-th block (from 0) may run from slot floor(k / w) on and must have run by slot
ceil((k + 1) / w).  Taking the earliest deadline among the released blocks meets
every deadline, so at any point of the mix each source is less than one block
away from its share.

The schedule covers every block of the mix, as weights repeated in rounded frames
would drift away from their targets.  It holds one entry for each block, not for
each document, and is worked out in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadastra.session import checkpointed

#: Documents of one source whose sizes are summed up in one go.
CHUNK_ROWS = 50_000
#: Blocks that are scheduled before their places are put away; only bounds copying.
_STEPS = 500


def tempered_weights(docs: DataFrame, size: Column, exponent: float = 0.5) -> DataFrame:
    """Target weights (``source``, ``weight``) that lift small sources: size to the power of ``exponent``."""
    return docs.groupBy("source").agg(F.pow(F.greatest(F.sum(size), F.lit(1)), F.lit(exponent)).alias("weight"))


def schedule(sources: DataFrame) -> DataFrame:
    """The slot of every block: ``source``, ``block``, ``position``.

    ``sources`` holds ``source``, its positive ``weight`` and its number of
    ``blocks``.  Slots that fall to a source after its last block stay empty where
    no other source may use them.
    """
    ran = f"array<struct<source:{sources.schema['source'].dataType.simpleString()},block:bigint,position:bigint>>"

    def window(x: str, i: str, block: str) -> str:
        return f"""named_struct('due', ceil(({block} + 1) * total / {x}.weight), 'ready', floor({block} * total / {x}.weight),
            'i', {i}, 'block', {block}, 'blocks', {x}.blocks, 'weight', {x}.weight, 'source', {x}.source)"""

    # next holds the first block of each source that hasn't run; if none is released, the mix goes on where one is
    step = f"""(a, n) -> aggregate(
        array(coalesce(array_min(filter(a.next, x -> x.ready <= a.slot)),
                       array_min(transform(a.next, x -> named_struct('ready', x.ready, 'x', x))).x)), a,
        (b, now) -> named_struct(
            'slot', greatest(b.slot, now.ready) + 1,
            'next', concat(filter(b.next, x -> x.i <> now.i), filter(array({window('now', 'now.i', '(now.block + 1)')}), x -> x.block < x.blocks)),
            'ran', concat(b.ran, array(named_struct('source', now.source, 'block', now.block, 'position', greatest(b.slot, now.ready))))))"""
    places = f"""aggregate(sequence(1L, blocks, {_STEPS}L),
        named_struct('slot', 0L, 'next', transform(s, (x, i) -> {window('x', 'i', '0L')}), 'ran', cast(array() AS array<{ran}>)),
        (o, first) -> aggregate(
            array(aggregate(sequence(first, least(first + {_STEPS - 1}, blocks)),
                            named_struct('slot', o.slot, 'next', o.next, 'ran', cast(array() AS {ran})), {step})), o,
            (p, a) -> named_struct('slot', a.slot, 'next', a.next, 'ran', concat(p.ran, array(a.ran)))),
        o -> flatten(o.ran))"""
    row = sources.select("source", F.col("weight").cast("double").alias("weight"), F.col("blocks").cast("bigint").alias("blocks")).agg(
        F.sort_array(F.collect_list(F.struct("source", "weight", "blocks"))).alias("s"), F.sum("blocks").alias("blocks"))
    return (row.filter("blocks > 0").withColumn("total", F.expr("aggregate(s, 0D, (a, x) -> a + x.weight)"))
            .select(F.expr(places).alias("places")).select(F.inline("places")))


def mix(docs: DataFrame, weights: DataFrame, size: Column, block_size: int) -> DataFrame:
    """Place every row of ``docs`` in the mix: ``row`` (all its columns), ``block``, ``position``, ``place``.

    ``size`` measures a row in the unit of the weights and ``block_size``; null
    counts as 0.  ``block`` numbers a source's blocks, which hold its rows in random
    order; a row belongs to the block in which it begins.  ``position`` is the slot
    of the block and ``place`` orders the rows of one block: sorting by both gives
    the mix.  No row is dropped or repeated: when a source has run out, the others
    go on in their own proportions.  Rows without a source are a source of their
    own; a source without a positive weight raises an error, and weights of sources
    without rows don't count.  ``docs`` is read more than once, in whatever order
    and splits.
    """
    chunks = 1 + docs.count() // CHUNK_ROWS
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("source"),
                       F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
                       F.xxhash64("doc_id", "source", size).alias("place")).withColumn(
        "chunk", F.pmod("place", F.lit(chunks)))
    through = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    starts = checkpointed(rows.groupBy("source", "chunk").agg(F.sum("size").alias("sum")).withColumn("end", F.sum("sum").over(through)).select(
        F.col("source").alias("s"), F.col("chunk").alias("c"), (F.col("end") - F.col("sum")).alias("start"),
        F.floor((F.col("end") - F.col("sum")) / block_size).alias("first"), F.floor(F.col("end") / block_size).alias("last")))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(
        F.raise_error(F.concat(F.lit("no weight for source "), F.coalesce(F.col("s").cast("string"), F.lit("null")))))
    plan = schedule(starts.groupBy("s").agg((F.max("last") + 1).alias("blocks")).join(
        weights.select("source", "weight"), F.col("s").eqNullSafe(F.col("source")), "left").select(F.col("s").alias("source"), weight.alias("weight"), "blocks"))
    slots = (starts.withColumn("b", F.explode(F.sequence("first", "last")))
             .join(plan, F.col("s").eqNullSafe(F.col("source")) & (F.col("b") == F.col("block")))
             .groupBy("s", "c", "start", "first").agg(F.sort_array(F.collect_list("position")).alias("slots")))
    within = Window.partitionBy("source", "chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("sum", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")), "left")
              .withColumn("block", F.floor((F.col("start") + F.col("sum")) / block_size)))
    position = F.coalesce(F.get("slots", (F.col("block") - F.col("first")).cast("int")),
                          F.raise_error(F.lit("the documents changed while they were mixed")).cast("bigint"))
    return placed.select("row", "block", position.alias("position"), F.struct("chunk", "place").alias("place"))


def mixed(docs: DataFrame, weights: DataFrame, size: Column, block_size: int) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, over consecutive partitions."""
    order = ["position", "place"]
    return (mix(docs, weights, size, block_size).repartitionByRange(*order).sortWithinPartitions(*order).select("row.*"))
