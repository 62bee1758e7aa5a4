"""Excel exports: real workbooks, written by many tasks.

Spark turns each row into the XML of its cells; a task only adds the frame and packs
the file.  A workbook holds as many rows as a sheet can, and the next rows go on in
another one.  Tasks write into a hidden folder of the run; the files get their place
once all tasks have succeeded, and a failed run takes its folder away again, so that
a task that ends late has nowhere to write to.  Workbooks are read row by row too.
"""

from __future__ import annotations

import re
import sys
import time
import uuid
import zipfile
from dataclasses import dataclass
from itertools import groupby, islice
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from cadastra.operators.search import numbered
from cadastra.plans.export import EXPORT_LABELS, SPREADSHEET_MAX_ROWS, display

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPREADSHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_KIND = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET = "xl/worksheets/sheet1.xml"
#: The files of a workbook besides its sheet; style 1 is bold.
FRAME = {
    "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                           f'<Override PartName="/xl/workbook.xml" ContentType="{_KIND}.sheet.main+xml"/><Override PartName="/xl/styles.xml" ContentType="{_KIND}.styles+xml"/>'
                           f'<Override PartName="/{_SHEET}" ContentType="{_KIND}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" Type="{_DOCUMENT}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET}" xmlns:r="{_DOCUMENT}"><sheets><sheet name="Empresas" sheetId="1" r:id="r1"/></sheets></workbook>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" Type="{_DOCUMENT}/worksheet" Target="worksheets/sheet1.xml"/>'
                                  f'<Relationship Id="r2" Type="{_DOCUMENT}/styles" Target="styles.xml"/></Relationships>',
    "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET}"><fonts count="2"><font/><font><b/></font></fonts><fills count="2"><fill><patternFill patternType="none"/></fill>'
                     '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
                     '<cellXfs count="2"><xf xfId="0"/><xf xfId="0" fontId="1" applyFont="1"/></cellXfs></styleSheet>',
}
#: Rows of a sheet that are read at a time.
READ_ROWS = 5_000
_TOP = (f'<worksheet xmlns="{_SPREADSHEET}"><sheetViews><sheetView workbookViewId="0"><pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
        '</sheetView></sheetViews><sheetData>')


def _text(value: Column) -> Column:
    """Text as a sheet holds it: characters without a place there are dropped, and others escaped."""
    kept = F.regexp_replace(F.coalesce(value, F.lit("")), "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\uFFFE\\uFFFF]", "")
    kept = F.regexp_replace(F.regexp_replace(kept, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_"), "\r", "_x000D_")
    return F.replace(F.replace(F.replace(kept, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def _cell(rows: DataFrame, name: str) -> Column:
    kind = rows.schema[name].dataType
    if kind.typeName() == "double":
        return F.when(F.col(name).isNull(), "<c/>").otherwise(F.concat(F.lit("<c><v>"), F.col(name).cast("string"), F.lit("</v></c>")))
    return F.concat(F.lit('<c t="inlineStr"><is><t xml:space="preserve">'), _text(display(F.col(name), kind)), F.lit("</t></is></c>"))


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/*", "/", path))


@dataclass
class _Written(WriterCommitMessage):
    files: list[tuple[str, str]]  # hidden and final name


class WorkbookWriter(DataSourceArrowWriter):
    """Writes rows ``livro``, ``celulas`` (a row's XML), sorted by ``livro``, as one workbook for each ``livro``."""

    def __init__(self, options: dict):
        self.folder, self.headings = options["path"], options["headings"].split("\n")
        self.run = f".{uuid.uuid4().hex}"
        fs, folder = _filesystem(self.folder)
        fs.create_dir(f"{folder}/{self.run}")

    def _book(self, number: int, rows) -> tuple[str, str]:
        fs, folder = _filesystem(self.folder)
        hidden, final = f"{folder}/{self.run}/{uuid.uuid4().hex}", f"{folder}/livro-{number + 1:05d}.xlsx"
        with fs.open_output_stream(hidden) as f, zipfile.ZipFile(f, "w", zipfile.ZIP_DEFLATED) as z:
            self._fill(z, rows)
        return hidden, final

    def _fill(self, book: zipfile.ZipFile, rows) -> None:
        for name, content in FRAME.items():
            book.writestr(name, '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>' + content)
        n = 1
        with book.open(_SHEET, "w", force_zip64=True) as sheet:
            heads = "".join(f'<c s="1" t="inlineStr"><is><t>{h}</t></is></c>' for h in self.headings)
            sheet.write(f"{_TOP}<row>{heads}</row>".encode())
            for cells in rows:
                sheet.write(b"<row>" + cells + b"</row>")
                n += 1
            last = chr(ord("A") + len(self.headings) - 1)
            sheet.write(f'</sheetData><autoFilter ref="A1:{last}{n}"/></worksheet>'.encode())

    def write(self, iterator) -> WriterCommitMessage:
        rows = (x for batch in iterator for x in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()))
        return _Written([self._book(number, (cells for _, cells in book)) for number, book in groupby(rows, lambda x: x[0])])

    def commit(self, messages) -> None:
        fs, folder = _filesystem(self.folder)
        for hidden, final in [x for m in messages if m for x in m.files] or [self._book(0, [])]:
            fs.move(hidden, final)
        fs.delete_dir(f"{folder}/{self.run}")

    def abort(self, messages) -> None:
        """Take away what this run has written, also by tasks that failed half-way."""
        fs, folder = _filesystem(self.folder)
        for wait in (0.1, 1, 5, 0):
            try:
                return fs.delete_dir(f"{folder}/{self.run}")
            except OSError:  # a task that still ran has just added a file
                if not wait:
                    raise
                time.sleep(wait)


class WorkbookDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "registry_workbook"

    def writer(self, schema, overwrite: bool) -> WorkbookWriter:
        return WorkbookWriter(self.options)


def write_workbooks(rows: DataFrame, path: str, max_rows: int = SPREADSHEET_MAX_ROWS, labels: dict[str, str] = EXPORT_LABELS) -> None:
    """Write enriched ``rows`` to the new folder ``path``, by company name, as workbooks of at most ``max_rows`` rows.

    Capital is a number; every other cell is text, so that leading zeros stay and nothing is taken for a formula.
    """
    rows.sparkSession.dataSource.register(WorkbookDataSource)
    placed = numbered(rows)
    cells = placed.select(F.floor((F.col("posicao") - 1) / max_rows).alias("livro"), "posicao", F.concat(*[_cell(placed, c) for c in labels]).alias("celulas"))
    (cells.repartition("livro").sortWithinPartitions("livro", "posicao").select("livro", "celulas")
     .write.format("registry_workbook").option("headings", "\n".join(labels.values())).mode("append").save(path))


def _sheet_rows(file):
    """The rows of a workbook's sheet, as lists of texts; an empty number is None."""
    tag = "{" + _SPREADSHEET + "}"
    with zipfile.ZipFile(file) as z, z.open(_SHEET) as sheet:
        for _, row in ElementTree.iterparse(sheet):
            if row.tag == f"{tag}row":
                yield [re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), c.findtext(f"{tag}is/{tag}t") or "")
                       if c.get("t") else c.findtext(f"{tag}v") for c in row]
                row.clear()


def workbook_batches(path: str, columns: int, size: int = READ_ROWS):
    """File name, row number and cells of a workbook's rows below the headings, at most ``size`` rows at a time."""
    fs, place = _filesystem(path)
    with fs.open_input_file(place) as file:
        rows = ((path.rsplit("/", 1)[-1], i, *row) for i, row in enumerate(_sheet_rows(file), 1) if i > 1)
        kinds = [pa.string(), pa.int64(), *[pa.string()] * columns]
        while part := list(islice(rows, size)):
            yield [pa.array(x, k) for x, k in zip(zip(*part), kinds)]


def read_workbooks(spark: SparkSession, path: str, labels: dict[str, str] = EXPORT_LABELS) -> DataFrame:
    """The cells of all workbooks in ``path`` as text, with the file (``arquivo``) and row number (``linha``) they stand in."""
    fields = ["arquivo", "linha", *labels]

    def read(batches):
        for batch in batches:
            for name in batch.column("path").to_pylist():
                for columns in workbook_batches(name, len(labels)):
                    yield pa.RecordBatch.from_arrays(columns, fields)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("path").mapInArrow(
        read, "arquivo string, linha bigint, " + ", ".join(f"{c} string" for c in labels))
