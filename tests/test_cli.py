"""The command line drives the same jobs."""

import tempfile
from pathlib import Path

from cadastra import cli


def test_cli_search_and_export(sf001, spark, capsys):
    assert cli.main(["search", "--tables", sf001, "--uf", "rs", "--limit", "3"]) == 0
    out = capsys.readouterr().out
    assert '"total":' in out
    target = tempfile.mkdtemp(prefix="cadastra-cli-") + "/export"
    assert cli.main(["export", "--tables", sf001, "--cities", "Tami", "--out", target]) == 0
    files = list(Path(target).glob("part-*.csv"))
    assert files and files[0].read_bytes().startswith(b"\xef\xbb\xbfCNPJ;")
    assert cli.main(["export", "--tables", sf001, "--cities", "Tami", "--excel", "--out", f"{target}-excel"]) == 0
    assert [p.name for p in Path(f"{target}-excel").glob("*.xlsx")] == ["livro-00001.xlsx"]


def test_cli_refresh_new_and_import(sf0001, spark, capsys):
    import json
    root = tempfile.mkdtemp(prefix="cadastra-cli-") + "/registry"
    assert cli.main(["refresh", "--tables", sf0001, "--root", root, "--min-rows", "1"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["referencia"] == "2026-07" and out["summary"][0]["aprovada"] is True
    assert cli.main(["refresh", "--tables", sf0001, "--root", root, "--min-rows", "1"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["skipped"] is True
    assert cli.main(["refresh", "--tables", sf0001, "--root", root, "--min-rows", "1", "--changes"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["summary"][0]["linhas"] == out["summary"][0]["linhas"]
    target = tempfile.mkdtemp(prefix="cadastra-cli-") + "/new"
    assert cli.main(["new", "--tables", sf0001, "--uf", "SP", "--out", target]) == 0
    assert list(Path(target).glob("part-*.csv"))
    parsed = tempfile.mkdtemp(prefix="cadastra-cli-") + "/parsed"
    assert cli.main(["import-raw", "--tables", sf0001, "--out", parsed]) == 0
    assert '"membro"' in capsys.readouterr().out
