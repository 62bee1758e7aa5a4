"""From zip archives to an installed publication and its novelties."""

import datetime as dt
import tempfile
import zipfile
from pathlib import Path

import pytest

from cadastra import cli, session
from cadastra.jobs.snapshot import new_enriched
from cadastra.operators.search import SearchFilter
from cadastra.plans import build, landing, refresh, snapshots
from cadastra.sources.tables import ESTABLISHMENT_FIELDS, RegistryTables


def _line(root: str, opened: str) -> str:
    values = {"cnpj_basico": root, "cnpj_ordem": "0001", "cnpj_dv": "00", "matriz_filial": "1", "uf": "SP",
              "situacao_cadastral": "02", "municipio": "7107", "data_inicio_atividade": opened}
    return ";".join(f'"{values.get(c, "")}"' for c in ESTABLISHMENT_FIELDS)


def _archives(folder: Path, establishments: list[str]) -> str:
    """Made-up archives for the test, without tax data and with one name in lower case."""
    folder.mkdir()
    members = {"Estabelecimentos0.zip": ("K0.ESTABELE", "\n".join(establishments)),
               "empresas0.zip": ("K0.EMPRECSV", '"00000001";"PADARIA UM";"2062";"49";"1000,00";"01";""'),
               "Municipios.zip": ("F.MUNICCSV", '"7107";"SAO PAULO"'), "Cnaes.zip": ("F.CNAECSV", '"4711301";"Comercio"')}
    for name, (member, text) in members.items():
        with zipfile.ZipFile(folder / name, "w") as z:
            z.writestr(member, text.encode("latin-1"))
    return str(folder)


def test_archives_become_an_installed_publication(spark):
    base = Path(tempfile.mkdtemp(prefix="cadastra-land-"))
    june = _archives(base / "june", [_line("00000001", "20200101"), _line("00000002", "20260601")])
    july = _archives(base / "july", [_line("00000001", "20200101"), _line("00000003", "20200101"), '"broken";"line"'])
    assert cli.main(["land", "--archives", june, "--month", "2026-06", "--tables", f"{base}/t6"]) == 0
    first = RegistryTables(spark, f"{base}/t6")
    # without a former publication, the opening date tells what is new
    new = new_enriched(first, SearchFilter(uf="SP"), dt.date(2026, 7, 10))
    assert [r.cnpj_basico for r in new.select("cnpj_basico").collect()] == ["00000002"]

    assert cli.main(["land", "--archives", july, "--month", "2026-07", "--tables", f"{base}/t7", "--former", f"{base}/t6"]) == 0
    second = RegistryTables(spark, f"{base}/t7")
    assert second.previous().count() == 2 and second.simples.count() == 0
    assert [(r.tabela, r.membro, r.texto) for r in second.table("rejeitadas").collect()] == [
        ("estabelecimentos", "K0.ESTABELE", '"broken";"line"')]
    new = new_enriched(second, SearchFilter(uf="SP"), dt.date(2026, 7, 10))
    assert [r.cnpj_basico for r in new.select("cnpj_basico").collect()] == ["00000003"]

    limits = refresh.GateThresholds(min_rows=1, min_states=1, min_named_percent=50.0)
    done = refresh.refresh(spark, second, f"{base}/registry", limits, listing=second.table("publicacoes"))
    found = refresh.search_current(spark, f"{base}/registry", second, SearchFilter(cidades=["Sao Paulo"]))
    assert done.summary.first().aprovada
    assert sorted(r.cnpj_basico for r in found.rows.select("cnpj_basico").collect()) == ["00000001", "00000003"]


def test_monthly_run_keeps_the_installed_snapshot_unless_approved(spark, capsys):
    base = Path(tempfile.mkdtemp(prefix="cadastra-land-"))
    june = _archives(base / "june", [_line("00000001", "20200101")])
    july = _archives(base / "july", [_line("00000001", "20200101"), _line("00000003", "20200101")])
    low = refresh.GateThresholds(min_rows=1, min_states=1, min_named_percent=50.0)
    root = f"{base}/registry"
    assert landing.refresh_from_archives(spark, june, "2026-06", root, low).promotion.first().promovida
    assert landing.refresh_from_archives(spark, june, "2026-06", root, low) is None
    installed = snapshots.current_path(spark, root)
    assert cli.main(["monthly", "--archives", july, "--month", "2026-07", "--root", root]) == 0
    out = capsys.readouterr().out
    assert '"promoted": false' in out and '"linhas"' in out and '"ufs"' in out
    assert snapshots.current_path(spark, root) == installed
    done = landing.refresh_from_archives(spark, july, "2026-07", root, low)
    assert snapshots.current_path(spark, root) == done.path and build.read_wide(spark, done.path).count() == 2


def test_a_folder_without_establishments_is_refused(spark):
    base = Path(tempfile.mkdtemp(prefix="cadastra-land-"))
    (base / "notes.txt").write_text("no archive")
    with pytest.raises(refresh.IncompletePublication):
        cli.main(["land", "--archives", str(base), "--month", "2026-07", "--tables", f"{base}/tables"])
    assert not (base / "tables").exists()


def test_parsed_lines_are_stored_once(spark, monkeypatch):
    """Landing writes the tables themselves, without a copy of all lines beside them."""
    base = Path(tempfile.mkdtemp(prefix="cadastra-land-"))
    folder = _archives(base / "june", [_line("00000001", "20200101"), '"broken";"line"'])
    monkeypatch.setattr(session, "shared_dir", lambda spark: f"{base}/shared")
    landing.land_archives(spark, folder, "2026-06", f"{base}/t6")
    assert not (base / "shared").exists()
    landed = RegistryTables(spark, f"{base}/t6")
    assert landed.estabelecimentos.count() == 1 and landed.table("rejeitadas").count() == 1
