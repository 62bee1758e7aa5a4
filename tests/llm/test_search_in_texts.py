"""Resampling, benchmark passages and the prefix trie against plain Python, over small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cadastra.llm import decontamination, resampling, trie, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text, n_buckets):
    w = words_of(text)
    return [zlib.crc32(x.encode()) % n_buckets for x in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def ranked(docs, target, percent, min_words, n_buckets, seed):
    s, t = (Counter(b for text in texts for b in features(text, n_buckets)) for texts in ([x for _, x in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        f = features(text, n_buckets)
        gains = [math.floor(1000 * math.log((t[b] + 1.0) * (total_s + n_buckets) / ((s[b] + 1.0) * (total_t + n_buckets)))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((-r[3], r[0] is None, r[0] or 0, k) for k, (r, d) in enumerate(zip(rows, docs)) if len(words_of(d[1])) >= min_words)
    rank = {k: n + 1 for n, (*_, k) in enumerate(able[:percent * len(able) // 100])}
    return Counter((*r, rank.get(k)) for k, r in enumerate(rows))


@pytest.mark.parametrize("percent,min_words", [(25, 3), (50, 0), (100, 1), (0, 1)])
def test_resampling_matches_a_full_sort(spark, monkeypatch, odd_documents, percent, min_words):
    monkeypatch.setattr(words, "PIECE", 40)
    rng = random.Random(3)
    made_up = [(i, " ".join(rng.choices("red green blue Été 12 x".split(), k=rng.randrange(12)))) for i in range(100, 300)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(made_up, "doc_id long, text string"))
    target = spark.createDataFrame([("green blue green blue",), (None,), ("12 Red-Blue",)], "text string")
    got = resampling.resample(docs, target, percent, min_words, n_buckets=50, seed=5)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(map(tuple, got.collect())) == ranked(rows, [r.text for r in target.collect()], percent, min_words, 50, 5)
    drawn = resampling.drawn_documents(docs, got)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in got.filter("rank IS NOT NULL").collect()} - {None}


def test_resampling_breaks_equal_scores_by_id(spark):
    rows = spark.createDataFrame([(-3, 2), (7, 2), (1, 2), (9, 1), (4, 3)], "id long, score long")
    assert [resampling.least_reaching(rows, rows["id"], n) for n in range(1, 6)] == [-3, 1, 4, 7, 9]
    assert resampling.least_reaching(rows, -rows["score"], 2) == -2


def test_resampling_of_nothing(spark, odd_documents):
    none = odd_documents.limit(0)
    assert resampling.resample(none, odd_documents).isEmpty()
    assert resampling.resample(odd_documents, none).count() == odd_documents.count()


def passages(docs, items, window):
    patterns = defaultdict(set)
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            patterns[tuple(w[i:i + window])].add(item)
    out = Counter()
    for i, text in docs:
        w, hit, found = words_of(text), set(), set()
        for p, ids in patterns.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k:k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    found |= ids
        out[i, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    return out


@pytest.mark.parametrize("max_patterns", [100_000, 7])
def test_passages_match_a_plain_search(spark, monkeypatch, odd_documents, max_patterns):
    monkeypatch.setattr(words, "PIECE", 30)
    rng = random.Random(5)
    made_up = [(i, ", ".join(rng.choices("a B c é 1".split(), k=rng.randrange(40)))) for i in range(100, 160)]
    items = [(1, "a b c É"), (2, "b. c. b. a. c. a. b"), (10, "a b c"), (3, "c"), (None, "é é"), (4, None), (5, " - "), (6, "Quick brown FOX jumps"), (6, "lazy dog")]
    docs = odd_documents.select("doc_id", "text", "position").union(spark.createDataFrame([(*x, 0) for x in made_up], "doc_id long, text string, p int"))
    got = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), 3, max_patterns).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == passages(rows, items, 3)


def test_spans_cut_out_the_passages(spark):
    docs = spark.createDataFrame([(1, "Où est, ZÜRICH? Là-bas; oui. Et Là bas?")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "zÜrich là bas")], "item_id string, text string")
    row = decontamination.find_passages(docs, items, 2).first()
    assert [docs.first().text[s.start:s.end] for s in row.spans] == ["ZÜRICH? Là-bas", "Là bas"][:len(row.spans)]
    assert (row.n_hit, row["items"]) == (5, ["q"])


def test_passages_of_nothing(spark, odd_documents):
    items = odd_documents.selectExpr("doc_id AS item_id", "text")
    assert decontamination.find_passages(odd_documents.limit(0), items).isEmpty()
    assert decontamination.find_passages(odd_documents, items.limit(0)).filter("n_hit > 0").isEmpty()


def nodes(talks):
    """Every prefix of the conversations (id to turns) with its figures."""
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[x] for x in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0) + sum(saved[x] for x in children[p])
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p)).encode()).hexdigest())
                   for p, m in members.items())


@pytest.mark.parametrize("seed", range(2))
def test_prefix_trie_matches_all_prefixes(spark, monkeypatch, seed):
    # made-up turns: few distinct ones, so that conversations share beginnings, end inside others or equal them
    monkeypatch.setattr(trie, "CHUNK", 8)
    rng = random.Random(seed)
    talks, rows = {}, []
    for c in range(-2, 120):
        turns = [(rng.choice([None, "user"]), rng.choice([None, "é", "no"])) for _ in range(rng.choice([0, 1, 3, 7, 17]))]
        if c % 4 == 0:
            turns = [("user", "same")] * (c // 8)
        talks[c] = [(r or "", t or "") for r, t in turns]
        rows += [(c, None if not i else i, r, t, "x") for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "x")], "conv_id long, turn int, role string, text string, path string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert Counter(map(tuple, trie.prefix_trie(turns, everyone).collect())) == nodes(talks)
    if seed == 0:
        assert Counter(map(tuple, trie.prefix_trie(turns).collect())) == nodes({c: t for c, t in talks.items() if t})


def test_prefix_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(none).isEmpty()
    only = trie.prefix_trie(none, spark.createDataFrame([(3,), (3,), (2,)], "conv_id long"))
    assert Counter(map(tuple, only.collect())) == nodes({2: [], 3: []})
