"""String similarity for "did you mean" suggestions.

Spark has no Jaro-Winkler or matching-blocks ratio built in, so both are
Arrow-batched pandas UDFs.  They score one column of words against a short
list of query words given as a parameter (the user's term), returning the
best score per row -- no join or pair table is built.  They run only over
the distinct words of a dimension's descriptions.
"""

from __future__ import annotations

import sys
from difflib import SequenceMatcher

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The UDFs below are shipped to Python workers by value, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def jaro(a: str, b: str) -> float:
    """Jaro similarity with match window ``max(len)//2 - 1``."""
    if a == b:
        return 1.0
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    a_hit = [False] * la
    b_hit = [False] * lb
    matches = 0
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not b_hit[j] and b[j] == ch:
                a_hit[i] = b_hit[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    transpositions, k = 0, 0
    for i in range(la):
        if a_hit[i]:
            while not b_hit[k]:
                k += 1
            if a[i] != b[k]:
                transpositions += 1
            k += 1
    m = float(matches)
    return (m / la + m / lb + (m - transpositions // 2) / m) / 3.0


def jaro_winkler(a: str, b: str, scale: float = 0.1, max_prefix: int = 4,
                 boost_threshold: float = 0.7) -> float:
    """Jaro-Winkler: the common-prefix boost applies only when Jaro > 0.7."""
    j = jaro(a, b)
    if j <= boost_threshold:
        return j
    prefix = 0
    for x, y in zip(a[:max_prefix], b[:max_prefix]):
        if x != y:
            break
        prefix += 1
    return j + prefix * scale * (1.0 - j)


def blocks_ratio(a: str, b: str) -> float:
    """Ratcliff-Obershelp ratio ``2M / (len a + len b)``, no junk heuristic."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def best_jaro_winkler(words: Column, query_words: list[str]) -> Column:
    """Highest Jaro-Winkler similarity of each word against ``query_words``."""
    qs = list(query_words)

    @F.pandas_udf("double")
    def _best(s: pd.Series) -> pd.Series:
        return s.map(lambda w: max((jaro_winkler(q, w or "") for q in qs), default=0.0))

    return _best(words)


def ratio_per_query_word(words: Column, query_words: list[str]) -> Column:
    """Array of matching-blocks ratios of each word, one per query word."""
    qs = list(query_words)

    @F.pandas_udf("array<double>")
    def _ratios(s: pd.Series) -> pd.Series:
        return s.map(lambda w: [blocks_ratio(q, w or "") for q in qs])

    return _ratios(words)
