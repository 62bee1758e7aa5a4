"""The zip-archive data source on archives built by the test."""

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import functions as F

from cadastra.sources.zipcsv import read_archives, register


def _zip(path: Path, members: dict) -> None:
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)


def test_members_encodings_and_bad_lines(spark):
    d = Path(tempfile.mkdtemp(prefix="cadastra-zip-"))
    # made-up lookup rows for the test
    latin = '"0001";"SÃO PAULO"\n"0002";""\n\n"0003"\n"0004";"BAR ""X"";Y"\n"00\x005";NUL\n'.encode("latin-1")
    utf16 = "﻿\"0006\";\"ÁGUA\"\n\"0007\";\"B\"\n".encode("utf-16-le")
    utf8 = "﻿\"0008\";\"Ç\"\n".encode("utf-8")
    _zip(d / "Municipios.zip", {"A.MUNICCSV": latin, "B.MUNICCSV": utf16})
    _zip(d / "Municipios2.zip", {"C.MUNICCSV": utf8})
    df = read_archives(spark, str(d / "Municipios*.zip"), "MUNICCSV")
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(((r.codigo, r.descricao, r._membro, r._corrupt) for r in df.collect()), key=repr)
    good = sorted((c, v, m) for c, v, m, bad in rows if bad is None)
    assert good == sorted([("0001", "SÃO PAULO", "A.MUNICCSV"), ("0002", "", "A.MUNICCSV"),
                    ("0004", 'BAR "X";Y', "A.MUNICCSV"), ("005", "NUL", "A.MUNICCSV"),
                    ("0006", "ÁGUA", "B.MUNICCSV"), ("0007", "B", "B.MUNICCSV"),
                    ("0008", "Ç", "C.MUNICCSV")])
    bad = [(m, t) for c, v, m, t in rows if t is not None]
    assert bad == [("A.MUNICCSV", '"0003"')]


def test_tiny_chunks_give_the_same_rows(spark):
    """Members are transcoded chunk by chunk; chunk edges inside multi-byte
    characters must not change anything."""
    d = Path(tempfile.mkdtemp(prefix="cadastra-zip-"))
    # made-up lookup rows with multi-byte characters
    text = "".join(f'"{i:04d}";"ÁÉÍÓÚ ÇÃÕ ção {i}"\n' for i in range(200))
    _zip(d / "Cnaes.zip", {"A.CNAECSV": "\ufeff".encode("utf-8") + text.encode("utf-8"),
                           "B.CNAECSV": "\ufeff".encode("utf-16-le") + text.encode("utf-16-le")})
    register(spark)
    big = spark.read.format("registry_zip").option("layout", "CNAECSV").load(str(d / "Cnaes.zip"))
    small = spark.read.format("registry_zip").option("layout", "CNAECSV").option("chunkBytes", "7") \
        .load(str(d / "Cnaes.zip"))
    a = sorted((r.codigo, r.descricao, r._membro) for r in big.collect())
    b = sorted((r.codigo, r.descricao, r._membro) for r in small.collect())
    assert a == b and len(a) == 400
    assert a[0] == ("0000", "ÁÉÍÓÚ ÇÃÕ ção 0", "A.CNAECSV")


def test_tasks_share_a_large_member(spark):
    """Each line belongs to the part in which it begins, wherever the parts end."""
    d = Path(tempfile.mkdtemp(prefix="cadastra-zip-"))
    # made-up lookup rows: short and long lines, blank ones, and every tenth without its second field
    text = "".join(f'"{i:04d}"\n\n' if i % 10 == 9 else f'"{i:04d}";"{"Ç" * (i * i % 97)}"\n' for i in range(300)).rstrip("\n")
    _zip(d / "Cnaes.zip", {"A.CNAECSV": "﻿".encode() + text.encode(), "B.CNAECSV": "﻿".encode("utf-16-le") + text.encode("utf-16-le"),
                           "C.CNAECSV": text.encode("latin-1")})
    register(spark)
    reader = spark.read.format("registry_zip").option("layout", "CNAECSV")
    whole = reader.load(str(d / "Cnaes.zip"))
    assert whole.rdd.getNumPartitions() == 3 and whole.count() == 900
    for size in (1, 2000, 3001):
        parts = reader.option("partBytes", str(size)).load(str(d / "Cnaes.zip"))
        assert parts.rdd.getNumPartitions() > 9
        assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))
    assert parts.filter("_membro <> 'B.CNAECSV'").select(F.spark_partition_id()).distinct().count() > 9
