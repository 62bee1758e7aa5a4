"""Draw documents so that their distribution resembles that of target texts.

Words and pairs of neighbouring words fall into hashed buckets.  A bucket that is
more frequent in the target than in the corpus has a positive gain, and a
document's weight is the mean gain of its features.  Random noise with a Gumbel
distribution turns the highest scores into a sample without replacement in which a
document's chance grows with its weight.

Sorting all documents to find the highest scores would shuffle them all.  Instead
the stored scores are counted against thresholds that halve the range again and
again, until they single out the last score drawn and the last of its ties.  Only
what is drawn is then sorted, over ranges of scores.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import each_text, word_pieces
from cadastra.session import scratch_path

#: Thresholds counted by one job: four halvings.
THRESHOLDS = 16
_NO_ID = (1 << 63) - 1


def _buckets(text: bytes, n_buckets: int):
    """Bucket of every word and pair of neighbouring words, piece by piece."""
    last: list[int] = []
    for words in word_pieces(text):
        single = list(map(crc32, words))
        before = last + single[:-1]
        pairs = map(crc32, (b" " + w for w in words[len(words) - len(before):]), before)
        yield len(words), np.fromiter(chain(single, pairs), dtype=np.int64) % n_buckets
        last = single[-1:] or last


def bucket_counts(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Features of all texts of ``docs`` in each bucket."""
    def count(batches):
        total = np.zeros(n_buckets, dtype=np.int64)
        for batch in batches:
            for text in each_text(batch.column("text")):
                for _, buckets in _buckets(text, n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(n_buckets, dtype=np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t, n = corpus.astype(np.float64), target.astype(np.float64), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        gains = shared.value
        for batch in batches:
            rows = []
            for text in each_text(batch.column("text")):
                n_words = n_features = gain = 0
                for words, buckets in _buckets(text, len(gains)):
                    n_words, n_features, gain = n_words + words, n_features + len(buckets), gain + int(gains[buckets].sum())
                rows.append((n_words, n_features, gain // n_features if n_features else 0))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths that depends only on the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / (1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("bigint")


def least_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least number that at least ``wanted`` of the rows' values don't exceed."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        tried = sorted({low + (high - low) * i // THRESHOLDS for i in range(THRESHOLDS)})
        counts = rows.agg(*[F.count_if(value <= F.lit(x)).alias(f"n{i}") for i, x in enumerate(tried)]).first()
        high = min((x for x, n in zip(tried, counts) if n >= wanted), default=high)
        low = max((x + 1 for x, n in zip(tried, counts) if n < wanted), default=low)
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, n_buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """Score every row of ``docs`` and rank those drawn: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``.

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred are
    drawn (rounded down), with the ranks 1, 2, 3...; all others have no rank.  Equal
    scores go to the smaller ``doc_id``, a whole number; rows without one come last.
    Rows that share an id are ranked one by one.  Null texts have no words.
    """
    spark, docs = docs.sparkSession, evenly_dealt(docs.select("doc_id", "text"))
    gains = bucket_gains(bucket_counts(docs, n_buckets), bucket_counts(target, n_buckets))
    path = scratch_path(spark, "resampling")
    _weights(docs, gains).withColumn("score", F.col("weight") + _noise(seed)).write.parquet(f"{path}/scores")
    scored = spark.read.parquet(f"{path}/scores")

    eligible, tie = scored.filter(F.col("n_words") >= min_words), F.coalesce("doc_id", F.lit(_NO_ID))
    wanted = percent * eligible.count() // 100
    drawn = F.lit(False)
    if wanted:
        last = -least_reaching(eligible, -F.col("score"), wanted)
        ties = eligible.filter(F.col("score") == last)
        last_id = least_reaching(ties, tie, wanted - eligible.filter(F.col("score") > last).count())
        drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last) | ((F.col("score") == last) & (tie <= last_id)))

    order = [F.desc("score"), tie.asc()]
    scored.filter(drawn).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(f"{path}/drawn")
    ranked = spark.read.parquet(f"{path}/drawn").withColumn("range", F.shiftright("place", 33))
    starts, before = [], 0
    for part, n in sorted(ranked.groupBy("range").count().collect()):
        starts.append((part, before + 1 - (part << 33)))
        before += n
    rank = F.col("place") + F.col("start")
    ranked = ranked.join(F.broadcast(spark.createDataFrame(starts, "range bigint, start bigint")), "range").withColumn(
        "rank", F.when(rank <= wanted, rank))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return scored.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint")).select(columns).union(ranked.select(columns))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id :func:`resample` has drawn."""
    return docs.join(ranks.filter("rank IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
