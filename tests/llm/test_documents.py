"""Operators on documents against plain Python, over small made-up rows with odd cases."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadastra.llm import dedup, mixing, near, packing, rollup, sharding, tokenfile
from cadastra.session import scratch_path


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def ids_of(tokenizer, text, end):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_duplicate_groups(spark, odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append(r)
    expected = Counter()
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
        for r in members:
            same = (r.doc_id, len(r.text or "")) == (best.doc_id, len(best.text or ""))
            expected[r.doc_id, best.doc_id, len(members), same, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, dedup.duplicate_groups(odd_documents).collect())) == expected
    kept = dedup.deduplicate(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(plain(r.text) for r in kept.collect()) == Counter(dict.fromkeys(groups, 1))
    assert dedup.duplicate_groups(odd_documents.limit(0)).isEmpty()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_of(docs):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    # made-up texts: chains of ever more changed copies, so that some copies link only through others
    rng = np.random.default_rng(5)
    docs = [(0, "one two three"), (1, "ONE two\tthree"), (2, ""), (3, None), (4, "one two three four")]
    for group in range(12):
        words = [f"w{x}" for x in rng.integers(0, 3000, 60 + 10 * group)]
        for _ in range(12):
            docs.append((len(docs), " ".join(words)))
            for at in rng.integers(0, len(words), rng.integers(0, 3)):
                words[at] = f"n{rng.integers(0, 10_000)}"
    expected = components_of(docs)
    found = near.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert len({c for _, c in expected.values()}) < len(docs)


def test_near_duplicates_of_odd_documents(odd_documents):
    found = near.near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    group = {r.doc_id: r.component_id for r in found}
    assert group[1] == group[2] == group[3] == group[None] == group[12] == 1
    assert group[8] == group[9] == 8 and all(group[i] == i for i in (4, 5, 6, 10, 11, 13, 14))
    kept = near.keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 8, 10, 11, 13, 14}
    assert near.near_duplicates(odd_documents.limit(0)).isEmpty()


def test_pieces_rebuild_documents(odd_documents, tokenizer):
    docs = odd_documents.dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, tokenizer, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    of = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.length == len(p.ids) <= 64 and p.length & (p.length - 1) == 0 and p.ids_crc32 == crc(p.ids)
        assert p.start == len(of[p.doc_id]) and p.offset == 0
        of[p.doc_id] += p.ids
    assert of == {r.doc_id: ids_of(tokenizer, r.text, 0) for r in docs.collect()}


def test_packing_follows_an_order(odd_documents, tokenizer):
    pieces = packing.pack(odd_documents, tokenizer, order=-F.col("keep_id")).orderBy("sequence_id").collect()
    order = [p.doc_id for p in pieces if p.doc_id is not None]
    assert order == sorted(order, reverse=True)


def test_token_file_round_trip(spark, odd_documents, tokenizer):
    path = scratch_path(spark, "tokens")
    tokenfile.write_token_file(odd_documents, path, tokenizer, 2)
    rows = sorted(odd_documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start, expected = 0, []
    for r in rows:
        ids = ids_of(tokenizer, r.text, 2)
        expected.append((r.doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    found = sorted(map(tuple, tokenfile.token_index(spark, path).collect()), key=lambda r: r[1])
    assert found == expected


def test_totals_after_repeated_and_revising_batches(spark, odd_documents, tokenizer):
    counted = rollup.count_tokens(odd_documents, tokenizer)
    path = scratch_path(spark, "totals")
    for _ in range(2):
        rollup.commit(rollup.changes(added=counted), path, "first")
    revised = counted.filter("source = 'a'").withColumn("tokens", F.col("tokens") + 1)
    rollup.commit(rollup.changes(added=revised, removed=counted.filter("source IN ('a', 'c')")), path, "second")
    expected = Counter()
    for r in odd_documents.filter("source IS NULL OR source <> 'c'").collect():
        n = len(ids_of(tokenizer, r.text, 0)) - 1 + (r.source == "a")
        expected[r.source, r.lang, "documents"] += 1
        expected[r.source, r.lang, "tokens"] += n
    found = {(r.source, r.lang, k): r[k] for r in rollup.totals(spark, path).collect() for k in ("documents", "tokens")}
    assert found == dict(expected)


def test_totals_stay_right_through_merges_and_failed_commits(spark):
    def batch(tokens):
        return rollup.changes(added=spark.createDataFrame([("a", None, "v", n) for n in tokens], "source string, lang string, tokenizer string, tokens long"))

    path = scratch_path(spark, "totals")
    assert rollup.totals(spark, path).isEmpty()
    rollup.commit(batch([1, 2]), path, "first")
    rollup.commit(batch([10]), path, "second")
    rollup.merge(spark, path)
    assert [tuple(r) for r in rollup.totals(spark, path).collect()] == [("a", None, "v", 3, 13)]
    rollup.commit(batch([5]), path, "first")
    rollup.commit(batch([100]), path, "third")
    assert [tuple(r) for r in rollup.totals(spark, path).collect()] == [("a", None, "v", 3, 115)]
    # a commit that ended halfway has written rows but no mark of success
    batch([7]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch=third/version=00000002")
    rollup.merge(spark, path)
    assert [tuple(r) for r in rollup.totals(spark, path).collect()] == [("a", None, "v", 3, 115)]


@pytest.mark.parametrize("sources", [
    {"a": (50, 900), "b": (30, 600), "c": (1, 30), None: (19, 300)},
    {f"s{i}": (math.sqrt(2 + i ** 3), 5 * i + 3) for i in range(20)},
    {"large": (150, 120)} | {f"s{i}": (1, 1) for i in range(1400)},
], ids=["even", "uneven", "many"])
def test_every_source_stays_within_a_block_of_its_weight(spark, sources):
    weights = spark.createDataFrame([(s, float(w)) for s, (w, _) in sources.items()], "source string, weight double")
    rows = [(i, s) for i, s in enumerate(s for s, (_, n) in sources.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    ran = defaultdict(list)
    for r in mixing.mix(docs, weights, F.lit(1), 1).select("row.source", "position").collect():
        ran[r.source].append(r.position)
    assert len({p for x in ran.values() for p in x}) == len(rows)
    total = sum(w for w, _ in sources.values())
    for source, (weight, n) in sources.items():
        assert len(ran[source]) == n
        for block, position in enumerate(sorted(ran[source])):
            # the source is furthest behind just before a block runs and furthest ahead just after it
            assert position * weight / total - block < 1 and block + 1 - (position + 1) * weight / total < 1


def test_mix_holds_all_rows_in_blocks(spark, odd_documents):
    size = F.octet_length("text")
    weights = mixing.tempered_weights(odd_documents, size)
    rows = mixing.mix(odd_documents, weights, size, 1000).select("row.*", F.col("block"), F.col("position").alias("at")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_documents.collect())
    assert len({(r.source, r.block) for r in rows}) == len({r["at"] for r in rows})
    mixed = mixing.mixed(odd_documents, weights, size, 1000)
    assert mixed.columns == odd_documents.columns and mixed.count() == odd_documents.count()
    with pytest.raises(Exception, match="no weight for source"):
        mixing.mix(odd_documents, weights.filter("source <> 'b' OR source IS NULL"), size, 1000).collect()


def test_shards_fit_their_limit(spark, odd_documents):
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(7, "y" * 50)] * 200 + [(-1, "z" * 5000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sharding.assign_shards(docs, 2000).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.n_bytes
    over = [s for s, n in sizes.items() if n > 2000]
    assert len(over) <= 1 and all(sizes[r.shard] == 5000 for r in found if r.doc_id == -1)
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    prefixes = sorted({s.partition("-")[0] for s in sizes})
    assert not any(b.startswith(a) for a, b in itertools.pairwise(prefixes))
    whole = sharding.assign_shards(odd_documents, 1 << 30).collect()
    assert {r.shard for r in whole} == {""} and math.isclose(whole[0].shard_bytes, sum(r.n_bytes for r in whole))


def test_copies_of_a_text_fill_pages_in_turn(spark):
    docs = spark.createDataFrame([(1, "x" * 400)] * 7 + [(2, "y" * 900)] * 3, "doc_id long, text string")
    found = Counter((r.doc_id, r.shard, r.shard_bytes) for r in sharding.assign_shards(docs, 1000).collect())
    assert sorted((i, size, n) for (i, _, size), n in found.items()) == [(1, 400, 1)] + [(1, 800, 2)] * 3 + [(2, 900, 1)] * 3
    assert len({shard for _, shard, _ in found}) == 7


def test_mix_survives_other_splits_of_the_input(spark):
    path = scratch_path(spark, "documents")
    spark.range(0, 120_000, 1, 6).selectExpr("id AS doc_id", "concat('s', id % 3) AS source").write.parquet(path)
    docs = spark.read.parquet(path)
    mix = mixing.mix(docs, mixing.tempered_weights(docs, F.lit(1)), F.lit(1), 100)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")  # as if the cluster had changed since the mix was planned
        assert mix.select("row.doc_id").distinct().count() == 120_000
        assert mix.groupBy("row.source", "block").count().agg(F.max("count")).first()[0] == 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
