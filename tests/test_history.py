"""The stored history against all publications kept side by side, on made-up rows."""

import random

import pytest

from cadastra.plans import history
from cadastra.session import scratch_path
from cadastra.sources.tables import ESTABLISHMENT_FIELDS


def test_every_publication_can_be_rebuilt(spark):
    rng, root = random.Random(1), scratch_path(spark, "history")
    months = ["2026-01", "2026-03", "2026-04", "2026-05"]
    pool = [tuple([f"{i % 5}", "1", rng.choice(["", None])] + ["x" if i % 2 else None] * 27) for i in range(12)]
    published = {m: [p for p in pool if rng.random() < 0.6] * 2 for m in months}
    published["2026-04"] = []
    schema = ", ".join(f"{c} string" for c in ESTABLISHMENT_FIELDS)
    for m in months:
        rows = spark.createDataFrame(published[m], schema)
        assert history.add_publication(spark, root, rows, m)
        assert not history.add_publication(spark, root, rows, m)
    with pytest.raises(ValueError):
        history.add_publication(spark, root, rows, "2026-02")
    held = {m: {tuple(x or "" for x in r) for r in published[m]} for m in months}
    runs = set()
    for row in set().union(*held.values()):
        marks = [row in held[m] for m in months] + [False]
        for i, m in enumerate(months):
            if marks[i] and not (i and marks[i - 1]):
                end = marks.index(False, i) - 1
                runs.add((*row, m, None if end == len(months) - 1 else months[end]))
    stored = [tuple(r) for r in history.history(spark, root).collect()]
    assert len(stored) == len(runs) and set(stored) == runs
    for m in months:
        rebuilt = [tuple(r) for r in history.publication_at(spark, root, m).collect()]
        assert len(rebuilt) == len(held[m]) and set(rebuilt) == held[m]
