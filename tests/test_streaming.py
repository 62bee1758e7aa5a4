"""Streaming jobs: restart from the checkpoint and incremental arrival."""

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from cadastra.streaming import audit, firstseen
from cadastra.streaming.common import run_until_caught_up, table_stream
from tests.compare import normalise


def _staged(src_dir: str, table: str, parts: list) -> str:
    """A folder holding ``table`` split into several files (one per part)."""
    d = Path(tempfile.mkdtemp(prefix="cadastra-stream-"))
    t = pq.read_table(Path(src_dir) / f"{table}.parquet")
    for i, mask in enumerate(parts):
        sub = d / f"part{i}"
        sub.mkdir()
        pq.write_table(t.filter(mask(t)), sub / f"{table}.parquet")
    return str(d)


def _move_in(stage: str, i: int, table: str, landing: str) -> None:
    shutil.copy(Path(stage) / f"part{i}" / f"{table}.parquet", Path(landing) / f"{table}-{i}.parquet")


def test_audit_stream_incremental_and_restart(spark, sf001):
    import pyarrow.compute as pc
    import datetime as dt
    cut = dt.datetime(2026, 4, 1)
    stage = _staged(sf001, "eventos", [lambda t: pc.less(t["quando"], cut),
                                       lambda t: pc.greater_equal(t["quando"], cut)])
    landing = tempfile.mkdtemp(prefix="cadastra-landing-")
    base = tempfile.mkdtemp(prefix="cadastra-state-")

    def run():
        stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/eventos.parquet").schema) \
            .option("pathGlobFilter", "eventos-*.parquet").parquet(landing)
        audit.run_counts(audit.audit_window_counts(stream), f"{base}/out", f"{base}/ck")

    _move_in(stage, 0, "eventos", landing)
    run()
    _move_in(stage, 1, "eventos", landing)
    run()
    run()  # restart with nothing new: nothing changes, nothing doubles
    got = audit.audit_results(spark, f"{base}/out")
    batch = audit.audit_window_counts(spark.read.parquet(f"{sf001}/eventos.parquet"))
    assert normalise(got.collect()) == normalise(batch.collect())


def test_first_seen_restart_reports_nothing_twice(spark, sf001):
    state = tempfile.mkdtemp(prefix="cadastra-state-")
    ck = f"{state}/ck"
    for _ in range(2):
        stream = table_stream(spark, sf001, "estabelecimentos")
        run_until_caught_up(stream, firstseen.first_seen_handler(state), ck, "append")
    rep = firstseen.first_seen_reports(spark, state).collect()
    assert len(rep) == len({r.cnpj_numerico for r in rep}) > 0
    # replaying batch 0 (as after a failure before its commit) changes nothing
    handler = firstseen.first_seen_handler(state)
    handler(spark.read.parquet(f"{sf001}/estabelecimentos.parquet"), 0)
    again = firstseen.first_seen_reports(spark, state)
    assert normalise(again.collect()) == normalise(rep)


def test_publication_processed_once_across_restarts(spark, sf001):
    from cadastra.streaming import publications
    state = tempfile.mkdtemp(prefix="cadastra-state-")
    seen = []
    for _ in range(2):
        stream = table_stream(spark, sf001, "publicacoes")
        publications.process_publications(stream, f"{state}/s", f"{state}/ck", on_publication=seen.append)
    assert len(seen) == len(set(seen)) and "2026-07" in seen and "2026-13" not in seen
    listing = spark.read.parquet(f"{sf001}/publicacoes.parquet")
    forced = []
    out = publications.force_reprocess(spark, listing, "2026-07", on_publication=forced.append).collect()
    assert forced == ["2026-07"] and out[0].arquivos > 0
    done = publications.processed(spark, f"{state}/s").collect()
    assert sorted(r.referencia for r in done) == sorted(seen)


def test_backoff_counts_failures_of_earlier_batches_once(spark, tmp_path):
    """Made-up attempts: failures just before midnight block one just after it, also when a batch runs again."""
    import datetime as dt
    from cadastra.streaming import backoff
    schema = "id long, usuario string, ip string, quando timestamp_ntz, sucesso int"
    night = dt.datetime(2026, 4, 1)
    failures = spark.createDataFrame([(i, "ana ", f"10.0.0.{i}", night - dt.timedelta(seconds=9 - i), 0) for i in range(8)], schema)
    after = spark.createDataFrame([(8, "ana", "", night + dt.timedelta(seconds=5), 1), (9, "rui", "10.0.0.1", night, 1),
                                   (10, "ana", "", night + dt.timedelta(hours=3), 1)], schema)
    handle = backoff.backoff_handler(str(tmp_path))
    handle(failures, 0)
    handle(after, 1)
    handle(failures, 0)
    handle(after, 1)
    got = {r.id: (r.falhas, r.bloqueada) for r in backoff.backoff_results(spark, str(tmp_path)).collect()}
    assert got == {i: (i, i >= 5) for i in range(8)} | {8: (8, True), 9: (1, False), 10: (0, False)}
