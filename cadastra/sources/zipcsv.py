"""Zip archives of headerless CSV members as a Spark data source.

Spark cannot read zip archives itself, so this Python data source makes one
input partition per archive member and parses it inside its task with Arrow's
streaming CSV reader.  A large member is shared by several tasks: each unpacks
what lies before its part, which takes little of the time, and parses and
passes on only the lines that begin in it.  The reader is fed
by a chunk-by-chunk transcoder -- the archive is never unpacked to disk, a
member of any size is parsed in bounded memory, and the driver only reads
the archives' directories.  Per member:

* the text encoding comes from a byte-order mark (UTF-8, UTF-16), else Latin-1;
* every field is text; an empty field is '' (never NULL);
* NUL characters are removed;
* a line with the wrong field count does not fail the job: it is emitted
  with NULL fields and its text in ``_corrupt``;
* blank lines are skipped.

Usage::

    register(spark)
    df = (spark.read.format("registry_zip").option("layout", "ESTABELE")
          .load("/landing/2026-07/Estabelecimentos*.zip"))
"""

from __future__ import annotations

import fnmatch
import glob
import io
import os
import re
import sys
import zipfile
from collections import deque
from itertools import pairwise

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from cadastra.sources.tables import (
    COMPANY_FIELDS, ESTABLISHMENT_FIELDS, LOOKUP_FIELDS, TAX_FIELDS,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYOUTS = {
    "ESTABELE": ESTABLISHMENT_FIELDS,
    "EMPRECSV": COMPANY_FIELDS,
    "SIMPLES.CSV": TAX_FIELDS,
    "MUNICCSV": LOOKUP_FIELDS,
    "CNAECSV": LOOKUP_FIELDS,
}
#: Tasks that share a large member, at most.
MAX_PARTS = 16
EXTRA_FIELDS = ["_arquivo", "_membro", "_corrupt", "_caminho"]


def schema_for(layout: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in LAYOUTS[layout] + EXTRA_FIELDS])


def detect_encoding(head: bytes) -> tuple[str, int]:
    """(Python codec, mark length) from the first bytes of a member."""
    if head[:2] == b"\xff\xfe":
        return "utf-16-le", 2
    if head[:2] == b"\xfe\xff":
        return "utf-16-be", 2
    if head[:3] == b"\xef\xbb\xbf":
        return "utf-8", 3
    return "latin-1", 0


def _expand(path: str) -> list[str]:
    """The archives that ``path`` names: one, a pattern, or several of them in lines."""
    if "\n" in path:
        return [x for line in path.split("\n") for x in _expand(line)]
    path = re.sub("^file:/*", "/", path)
    if any(ch in path for ch in "*?["):
        if "://" in path:
            import pyarrow.fs as pafs
            fs, base = pafs.FileSystem.from_uri(path.rsplit("/", 1)[0])
            pattern = path.rsplit("/", 1)[1]
            infos = fs.get_file_info(pafs.FileSelector(base))
            return sorted(path.rsplit("/", 1)[0] + "/" + i.base_name for i in infos
                          if fnmatch.fnmatch(i.base_name, pattern))
        return sorted(glob.glob(path))
    return [path]


def _open(path: str):
    if "://" in path and not path.startswith("file:"):
        import pyarrow.fs as pafs
        fs, p = pafs.FileSystem.from_uri(path)
        return fs.open_input_file(p)
    return open(path[len("file:"):] if path.startswith("file:") else path, "rb")


class _Utf8Stream(io.RawIOBase):
    """Reads a byte stream in ``codec`` chunk by chunk and serves it as UTF-8,
    with undecodable bytes replaced and NUL characters removed, so a member of
    any size is parsed in bounded memory."""

    def __init__(self, raw, codec: str, chunk: int = 16 << 20):
        import codecs
        self._raw = raw
        self._dec = codecs.getincrementaldecoder(codec)(errors="replace")
        self._chunk = chunk
        self._buf = b""
        self._eof = False

    def readable(self) -> bool:
        return True

    def _fill(self) -> None:
        data = self._raw.read(self._chunk)
        text = self._dec.decode(data, final=not data)
        if not data:
            self._eof = True
        self._buf += text.replace("\x00", "").encode("utf-8")

    def readinto(self, b) -> int:
        while not self._buf and not self._eof:
            self._fill()
        n = min(len(b), len(self._buf))
        b[:n] = self._buf[:n]
        self._buf = self._buf[n:]
        return n


class _Lines:
    """The lines of a member that begin from ``start`` on and before ``end``, in bytes."""

    def __init__(self, raw, start: int, end: int):
        self._raw = raw
        if start > raw.tell():
            raw.seek(start - 1)
            raw.readline()  # belongs to the part before
        self._left = max(0, end - raw.tell())
        self._open = self._left > 0  # whether the last line may go on beyond the end

    def read(self, n: int) -> bytes:
        data = self._raw.read(min(n, self._left))
        self._left -= len(data)
        if self._open and not self._left:
            self._open = False
            if not data.endswith(b"\n"):
                data += self._raw.readline()
        return data


class MemberPartition(InputPartition):
    def __init__(self, archive: str, member: str, start: int, end: int):
        super().__init__((archive, member, start))
        self.archive = archive
        self.member = member
        self.start = start
        self.end = end


class ZipCsvReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema
        self.layout = options.get("layout", "ESTABELE").upper()
        self.fields = LAYOUTS[self.layout]
        self.chunk_bytes = int(options.get("chunkBytes", 16 << 20))
        self.part_bytes = int(options.get("partBytes", 16 << 20))

    def partitions(self):
        parts = []
        for archive in _expand(self.options["path"]):
            with _open(archive) as f, zipfile.ZipFile(f) as z:
                for info in z.infolist():
                    if not info.is_dir():
                        n = min(MAX_PARTS, max(1, info.file_size // self.part_bytes))
                        bounds = [info.file_size * i // n for i in range(n + 1)]
                        parts += [MemberPartition(archive, info.filename, a, b) for a, b in pairwise(bounds)]
        return parts

    def read(self, partition: MemberPartition | None):
        import pyarrow as pa
        import pyarrow.csv as pacsv

        if partition is None:  # no archive matches the path
            return
        bad: deque[str] = deque()

        def on_invalid(row):
            bad.append(row.text)
            return "skip"

        read_opts = pacsv.ReadOptions(column_names=self.fields, encoding="utf8",
                                      block_size=64 << 20)
        parse_opts = pacsv.ParseOptions(delimiter=";", quote_char='"', double_quote=True,
                                        escape_char=False, newlines_in_values=False,
                                        ignore_empty_lines=True, invalid_row_handler=on_invalid)
        conv_opts = pacsv.ConvertOptions(column_types={c: pa.string() for c in self.fields},
                                         strings_can_be_null=False, quoted_strings_can_be_null=False)
        source = (os.path.basename(partition.archive), partition.member, partition.archive)
        with _open(partition.archive) as f, zipfile.ZipFile(f) as z, z.open(partition.member) as raw:
            codec, mark = detect_encoding(raw.peek(4)[:4] if hasattr(raw, "peek") else b"")
            raw.read(mark)
            if not codec.startswith("utf-16"):
                raw = _Lines(raw, partition.start, partition.end)
            elif partition.start:  # two bytes to a character: the first task takes the whole member
                return
            stream = io.BufferedReader(_Utf8Stream(raw, codec, self.chunk_bytes), buffer_size=1 << 20)
            if not stream.peek(1):  # an empty part has no rows
                return
            reader = pacsv.open_csv(stream, read_options=read_opts, parse_options=parse_opts,
                                    convert_options=conv_opts)
            for batch in reader:
                yield self._rows(batch.columns, source, pa.nulls(len(batch), pa.string()))
                if bad:
                    yield self._rejected(bad, source)
        if bad:
            yield self._rejected(bad, source)

    def _rows(self, columns: list, source: tuple[str, str, str], corrupt):
        import pyarrow as pa

        archive, member, path = (pa.repeat(pa.scalar(x, pa.string()), len(corrupt)) for x in source)
        return pa.RecordBatch.from_arrays([*columns, archive, member, corrupt, path], names=self.fields + EXTRA_FIELDS)

    def _rejected(self, bad: deque, source: tuple[str, str, str]):
        """The malformed lines so far; the parser may add more meanwhile."""
        import pyarrow as pa

        texts = pa.array([bad.popleft() for _ in range(len(bad))], pa.string())
        return self._rows([pa.nulls(len(texts), pa.string()) for _ in self.fields], source, texts)


class ZipCsvDataSource(DataSource):
    """``spark.read.format("registry_zip").option("layout", ...).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "registry_zip"

    def schema(self) -> StructType:
        return schema_for(self.options.get("layout", "ESTABELE").upper())

    def reader(self, schema: StructType) -> DataSourceReader:
        return ZipCsvReader(self.options, schema)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ZipCsvDataSource)


def read_archives(spark: SparkSession, path: str | list[str], layout: str) -> DataFrame:
    """All members of the archives matching ``path``, or of all listed ones, as all-text rows."""
    register(spark)
    return spark.read.format("registry_zip").option("layout", layout).load(path if isinstance(path, str) else "\n".join(path))


def read_plain_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Unzipped headerless CSV with the same conventions (Spark's own reader):
    '"' quotes with '""' escapes, empty fields as '', malformed lines kept in
    ``_corrupt``."""
    fields = LAYOUTS[layout]
    schema = StructType([StructField(c, StringType(), True) for c in fields] +
                        [StructField("_corrupt", StringType(), True)])
    df = (spark.read.schema(schema).option("sep", ";").option("quote", '"').option("escape", '"')
          .option("header", False).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_corrupt").option("encoding", "ISO-8859-1").csv(path))
    return df.select(*[F.when(F.col("_corrupt").isNull(), F.coalesce(F.col(c), F.lit(""))).alias(c)
                       for c in fields], "_corrupt")
