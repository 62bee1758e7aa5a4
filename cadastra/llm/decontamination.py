"""Find passages of benchmark items in documents.

Every run of ten words of an item is a pattern.  All patterns form one Aho-Corasick
automaton, which reads each document once and reports every pattern that ends at a
word, however many there are.  The automaton reads numbers in place of words, as
codes of equal length: that keeps it small, and a place in its input tells the word.  Places are mapped back to
characters of the original text, so that passages can be cut out.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, islice, repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import each_text, word_pieces, word_places
from cadastra.session import scratch_path

#: Words that make a passage; a shorter item is one passage.
WINDOW = 10
#: Patterns of one automaton, about 2 kB each in every task.  More of them are looked for in several passes.
PATTERNS = 100_000
#: Characters of a word's code and values of each.
CODE, BASE = 4, 32
_UNKNOWN = "\0" * CODE

_RUN = "struct<first:bigint,last:bigint,start:bigint,end:bigint>"


def patterns(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct runs of ``window`` words of the items: ``pattern`` (words joined by blanks), ``item_id`` as text."""
    def cut(batches):
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), each_text(batch.column("text"))):
                words = list(chain.from_iterable(word_pieces(text)))
                runs = zip(*[islice(words, i, None) for i in range(window)]) if len(words) >= window else [words] if words else []
                found = pa.array({b" ".join(x).decode() for x in runs}, pa.string())
                yield pa.RecordBatch.from_arrays([found, pa.array([item] * len(found), pa.string())], ["pattern", "item_id"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(cut, "pattern string, item_id string").distinct()


def _code(number: int) -> str:
    return "".join(chr(number // BASE ** i % BASE) for i in range(CODE))


class _Searcher:
    """The automaton of some patterns and the codes of their words."""

    def __init__(self, pairs: list[tuple[str, str | None]]):
        self.items = defaultdict(list)
        for pattern, item in pairs:
            self.items[pattern].append(item)
        self.codes: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        for pattern in self.items:
            words = pattern.encode().split(b" ")
            for w in words:
                if w not in self.codes:
                    self.codes[w] = _code(len(self.codes) + 1)
            self.automaton.add_word("".join(map(self.codes.get, words)), (len(words), pattern))
        self.automaton.add_word(chr(BASE), None)  # never found, but an automaton needs a word
        self.automaton.make_automaton()

    def search(self, text: bytes) -> tuple[int, list[list[int]], set[str]]:
        """Number of words, the runs of words inside patterns (first, last), and the items with such patterns."""
        n_words, runs, found, matches = 0, [], set(), None
        for words in word_pieces(text):
            coded = "".join(map(self.codes.get, words, repeat(_UNKNOWN)))
            if matches is None:
                matches = self.automaton.iter(coded)
            else:
                matches.set(coded)
            for place, (length, pattern) in matches:
                last, rest = divmod(place, CODE)
                if rest != CODE - 1:  # codes of other words happen to contain this one
                    continue
                first = last - length + 1
                while runs and first <= runs[-1][1] + 1:
                    first = min(first, runs.pop()[0])
                runs.append([first, last])
                found.add(pattern)
            n_words += len(words)
        return n_words, runs, {i for p in found for i in self.items[p] if i is not None}


def _placed(text: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """The runs with the characters of ``text`` at which they start and end."""
    out, places, word, byte, character = [], word_places(text), 0, 0, 0
    for first, last in runs:
        begin, end = next(islice(places, first - word, None))
        if last > first:
            end = next(islice(places, last - first - 1, None))[1]
        start = character + len(text[byte:begin].decode())
        character = start + len(text[begin:end].decode())
        out.append({"first": first, "last": last, "start": start, "end": character})
        word, byte = last + 1, end
    return out


def _scan(docs: DataFrame, pairs: list[tuple[str, str | None]], only_hits: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def scan(batches):
        searcher = _Searcher(shared.value)
        for batch in batches:
            n_words, runs, items = [], [], []
            for text in each_text(batch.column("text")):
                n, found, ids = searcher.search(text)
                n_words.append(n)
                runs.append(_placed(text, found))
                items.append(sorted(ids))
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(n_words, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([(x, pa.int64()) for x in ("first", "last", "start", "end")]))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_key", "n_words", "runs", "items"])
            yield out.filter(pa.array([bool(x) for x in runs], pa.bool_())) if only_hits else out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_key bigint, n_words bigint, runs array<{_RUN}>, items array<string>")


def _united(parts: DataFrame) -> DataFrame:
    """One row for each document from the rows of several passes; ``first_pass`` marks those that hold all documents."""
    rows = parts.groupBy("doc_id", "text_key").agg(
        F.count_if("first_pass").alias("copies"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("runs")))).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    joined = F.expr(f"""aggregate(runs, cast(array() AS array<{_RUN}>), (a, x) ->
        if(size(a) > 0 AND x.first <= element_at(a, -1).last + 1,
           concat(slice(a, 1, size(a) - 1), array(named_struct(
               'first', element_at(a, -1).first, 'last', greatest(element_at(a, -1).last, x.last),
               'start', element_at(a, -1).start, 'end', greatest(element_at(a, -1).end, x.end)))),
           concat(a, array(x))))""")
    return rows.withColumn("runs", joined).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_patterns: int = PATTERNS) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage), ``items``
    (ids of the items found, as sorted text) and ``spans``, where the passages start
    and end in the characters of the text, counted from 0 with the end left out.
    Overlapping and adjoining passages make one span.  Null and empty texts have no
    words and no passages; items without words are never found, and an item without
    an id marks words but isn't listed.
    """
    spark, docs = docs.sparkSession, evenly_dealt(docs.select("doc_id", "text"))
    path = scratch_path(spark, "patterns")
    patterns(items, window).write.parquet(path)
    wanted = spark.read.parquet(path)
    passes = max(1, -(-wanted.count() // max_patterns))
    found = None
    for i in range(passes):
        pairs = [tuple(x) for x in wanted.filter(F.pmod(F.xxhash64("pattern"), F.lit(passes)) == i).collect()]
        part = _scan(docs, pairs, only_hits=i > 0).withColumn("first_pass", F.lit(i == 0))
        found = part if found is None else found.union(part)
    n_hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, x: n + x["last"] - x["first"] + 1)
    return (found if passes == 1 else _united(found)).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "items", F.transform("runs", lambda x: F.struct(x["start"], x["end"])).alias("spans"))
