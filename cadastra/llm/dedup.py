"""Exact duplicates by sorting normalised content.

Two texts are equal when nothing differs but white space (blank, tab to carriage
return).  Of equal texts the row with the longest original text stays, then the
one with the smallest ``doc_id``.

Each task first drops rows that a better equal row of the same task beats, so
that a text with any number of copies sends few rows on.  The rest is range
partitioned by sampled splitters and sorted by content; equal texts then lie next
to each other, and each row is compared in full with the one that stays before it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import texts_of

WHITE_SPACE = b" \t\n\v\f\r"
#: Leading bytes of the content that order the sort, before the digest.
LEADING = 16


def _content(column) -> list[bytes]:
    return [x.translate(None, WHITE_SPACE) for x in texts_of(column)]


def _first(length: int, doc_id) -> tuple:
    """Sorts the row that stays before its copies; a null id comes last."""
    return -length, doc_id is None, doc_id


def _digests(batches):
    for batch in batches:
        text = batch.column("text")
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_points": pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64()),
            "text_sha256": [hashlib.sha256(x).hexdigest() for x in _content(text)]})


def content_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, code points and SHA-256 of the normalised text of every row."""
    return docs.select("doc_id", "text").mapInArrow(
        _digests, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_points bigint, text_sha256 string")


def _best_of_task(batches):
    """Rows that no earlier equal row of the task beats, with their sort keys."""
    best: dict[bytes, tuple] = {}
    for batch in batches:
        row = batch.column("row")
        text, ids = row.field("text"), row.field("doc_id").to_pylist()
        lengths = pc.fill_null(pc.utf8_length(text), 0).to_pylist()
        keep, heads, digests = [], [], []
        for i, content in enumerate(_content(text)):
            digest = hashlib.sha256(content).digest()
            rank = _first(lengths[i], ids[i])
            if digest not in best or rank < best[digest]:
                best[digest] = rank
                keep.append(i)
                heads.append(content[:LEADING])
                digests.append(digest)
        yield pa.RecordBatch.from_arrays(
            [row.take(pa.array(keep, pa.int64())), pa.array(heads, pa.binary()), pa.array(digests, pa.binary()),
             pa.array([lengths[i] for i in keep], pa.int64())], ["row", "head", "digest", "n_points"])


def _first_of_equals(batches):
    previous = None
    for batch in batches:
        keep = []
        for i, content in enumerate(_content(batch.column("row").field("text"))):
            if content != previous:
                keep.append(i)
                previous = content
        yield batch.select(["row"]).take(pa.array(keep, pa.int64()))


def deduplicate(docs: DataFrame) -> DataFrame:
    """One whole row of each group of equal texts, with all columns of ``docs``.

    A null text counts as empty.  Rows that repeat in every respect are copies
    like any others: one stays.  An empty table gives an empty table.
    """
    row = f"row {docs.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}"
    best = evenly_dealt(docs).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).mapInArrow(
        _best_of_task, f"{row}, head binary, digest binary, n_points bigint")
    return (best.repartitionByRange("head", "digest")
            .sortWithinPartitions("head", "digest", F.desc("n_points"), F.asc_nulls_last("row.doc_id"))
            .select("row").mapInArrow(_first_of_equals, row).select("row.*"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """What ``deduplicate`` does with each row: one result row for each row of ``docs``.

    ``keep_id`` is the document that stays for this one, ``group_size`` the number
    of rows with an equal text, ``kept`` whether this row is the one that stays.
    Rows that share both id and text are one document, so all of them are kept or
    none.  ``text_sha256`` is the digest of the normalised text.
    """
    rows = content_digests(evenly_dealt(docs))
    sizes = rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    stay = content_digests(deduplicate(docs.select("doc_id", "text"))).select(
        "text_sha256", F.col("doc_id").alias("keep_id"), F.col("n_points").alias("keep_points"))
    return (rows.join(sizes.join(stay, "text_sha256"), "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_points") == F.col("keep_points"))).alias("kept"),
                    "text_sha256"))
