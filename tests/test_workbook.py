"""Workbook exports: limits, odd characters and failed runs, on made-up company names."""

import time
import zipfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cadastra.plans import workbook
from cadastra.session import scratch_path

LABELS = {"razao_social": "Razao Social", "cep": "CEP", "capital_social": "Capital Social"}


def _rows(spark, names):
    rows = [(n, "01001000", None if i % 2 else i + 0.5, f"{i:014d}", "SP", "1") for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "razao_social string, cep string, capital_social double, cnpj_numerico string, uf string, municipio_codigo string")


def test_rows_go_on_in_the_next_workbook(spark):
    path = scratch_path(spark, "workbooks")
    names = ["=1+1", "A & <B>", "a\x00b\x07", " x ", "_x0041_", "line\r\nend", "", None, "Ç\U0001F600"]
    workbook.write_workbooks(_rows(spark, names), path, 4, LABELS)
    files = sorted(p.name for p in Path(path.removeprefix("file:")).iterdir() if not p.name.startswith("."))
    assert files == ["livro-00001.xlsx", "livro-00002.xlsx", "livro-00003.xlsx"]
    back = workbook.read_workbooks(spark, path, LABELS).orderBy("arquivo", "linha").collect()
    wanted = [*sorted(n for n in names if n is not None), ""]
    assert [r.razao_social for r in back] == [n.replace("\x00", "").replace("\x07", "") for n in wanted]
    assert {r.cep for r in back} == {"01001000"} and sum(r.capital_social is None for r in back) == 4
    with zipfile.ZipFile(Path(path.removeprefix("file:")) / files[0]) as z:
        sheet = z.read("xl/worksheets/sheet1.xml").decode()
    assert 'state="frozen"' in sheet and '<autoFilter ref="A1:C5"/>' in sheet and "<f>" not in sheet


def test_an_empty_search_gives_headings_and_a_failed_run_nothing(spark):
    path = scratch_path(spark, "workbooks")
    workbook.write_workbooks(_rows(spark, ["a"]).limit(0), path, labels=LABELS)
    assert workbook.read_workbooks(spark, path, LABELS).isEmpty() and len(list(Path(path.removeprefix("file:")).glob("*.xlsx"))) == 1
    broken = scratch_path(spark, "workbooks")
    spark.dataSource.register(workbook.WorkbookDataSource)
    cells = spark.range(0, 20_000, 1, 1).select("id", F.when(F.col("id") == 19_999, F.raise_error(F.lit("stop"))).otherwise("<c/>").alias("c"))
    with pytest.raises(Exception, match="stop"):
        cells.select((F.col("id") / 5000).cast("long"), "c").write.format("registry_workbook").option("headings", "A").mode("append").save(broken)
    deadline = time.monotonic() + 20  # a stopped task may end a moment after its run
    while (left := [p for p in Path(broken.removeprefix("file:")).glob("**/*") if p.is_file()]) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left


def test_a_workbook_is_read_in_parts_of_bounded_size(spark):
    path = scratch_path(spark, "workbooks")
    workbook.write_workbooks(_rows(spark, [f"{i:03d}" for i in range(23)]), path, labels=LABELS)
    parts = list(workbook.workbook_batches(f"{path}/livro-00001.xlsx", len(LABELS), 10))
    assert [len(p[0]) for p in parts] == [10, 10, 3]
    assert [n for p in parts for n in p[2].to_pylist()] == [f"{i:03d}" for i in range(23)]
    assert [i for p in parts for i in p[1].to_pylist()] == list(range(2, 25))
