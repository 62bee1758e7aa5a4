"""Continuous import of archives that the test writes between runs."""

import os
import zipfile
from pathlib import Path

from cadastra.session import scratch_path
from cadastra.streaming import archives


def _zip(path: Path, name: str, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(name, "\n".join(lines))
    os.utime(path, (0, 0))  # as a download that keeps the time of its source


def test_each_archive_is_imported_once(spark):
    landing, target, checkpoint = (scratch_path(spark, x) for x in ("landing", "imported", "checkpoint"))
    folder = Path(landing.removeprefix("file:"))
    # made-up lookup rows
    _zip(folder / "2026-06" / "Municipios.zip", "A.MUNICCSV", ['"1";"A"', '"1";"B"', '"broken"'])
    _zip(folder / "2026-06" / "Cnaes.ZIP", "A.CNAECSV", ['"7";"x"'])
    _zip(folder / "2026-06" / "Cnaes2.zip.part", "A.CNAECSV", ['"8";"x"'])
    archives.import_archives(spark, landing, target, checkpoint)
    first = {("2026-06", "Municipios.zip", 2, 1), ("2026-06", "Cnaes.ZIP", 1, 1)}
    assert set(map(tuple, archives.archive_totals(spark, target).collect())) == first

    archives.import_archives(spark, landing, target, checkpoint)
    _zip(folder / "2026-07" / "Municipios.zip", "A.MUNICCSV", ['"1";"A"'])
    _zip(folder / "2026-05" / "municipios.zip", "A.MUNICCSV", [""])
    _zip(folder / "2026-05" / "Cnaes.zip", "A.CNAECSV", ["", "", ""])
    archives.import_archives(spark, landing, target, checkpoint)
    rows = archives.archive_totals(spark, target).collect()
    assert len(rows) == 5 and set(map(tuple, rows)) == first | {("2026-07", "Municipios.zip", 1, 1), ("2026-05", "municipios.zip", 0, 0), ("2026-05", "Cnaes.zip", 0, 0)}
    assert [tuple(r) for r in archives.rejected(spark, target).collect()] == [("municipios", "2026-06", "Municipios.zip", "A.MUNICCSV", '"broken"')]
    assert archives.imported(spark, target, "estabelecimentos").isEmpty()


def test_a_batch_run_again_replaces_its_rows(spark):
    landing, target = scratch_path(spark, "landing"), scratch_path(spark, "imported")
    _zip(Path(landing.removeprefix("file:")) / "2026-06" / "Cnaes.zip", "A.CNAECSV", ['"7";"x"'])
    batch = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path")
    for _ in range(2):
        archives.import_handler(target)(batch, 0)
    assert [tuple(r) for r in archives.archive_totals(spark, target).collect()] == [("2026-06", "Cnaes.zip", 1, 1)]
