"""Command line for the recurring jobs (run with ``spark-submit`` or python).

Examples::

    spark-submit -m cadastra.cli land --archives s3://landing/2026-07 --month 2026-07 --tables s3://landing/tables-2026-07
    spark-submit -m cadastra.cli refresh --tables s3://landing/tables-2026-07 --root s3://registry
    spark-submit -m cadastra.cli monthly --archives s3://landing/2026-07 --month 2026-07 --root s3://registry
    python -m cadastra.cli search --tables /data/tables --uf SP --cities "Sao Paulo" --limit 50
    python -m cadastra.cli export --tables /data/tables --uf SP --out /exports/sp
    python -m cadastra.cli new --tables /data/tables --uf SP --out /exports/new-sp
    python -m cadastra.cli import-raw --tables /data/tables --out /data/parsed
"""

from __future__ import annotations

import argparse
import json
import sys

from cadastra.jobs.snapshot import export_new
from cadastra.operators import search as S
from cadastra.operators.quality import GateThresholds
from cadastra.plans import changes, export, ingest, landing, refresh, workbook
from cadastra.session import build_session
from cadastra.sources.raw_lines import line_counts
from cadastra.sources.tables import RegistryTables
from cadastra.streaming.archives import import_archives


def _filter(args) -> S.SearchFilter:
    return S.SearchFilter.from_form({
        "cidades": args.cities or "", "uf": args.uf or "", "bairro": args.bairro or "",
        "cnae": args.cnae or "", "apenas_ativas": "0" if args.all_statuses else "1",
        "com_email": "1" if args.with_email else "0", "com_telefone": "1" if args.with_phone else "0"})


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="cadastra")
    p.add_argument("--master", default=None, help="Spark master (leave unset under spark-submit)")
    sub = p.add_subparsers(dest="cmd", required=True)

    a = sub.add_parser("land", help="turn a publication's zip archives into a new folder of tables")
    a.add_argument("--archives", required=True, help="folder of the publication's archives")
    a.add_argument("--month", required=True, help="the publication's month, as in 2026-07")
    a.add_argument("--tables", required=True, help="tables folder to create")
    a.add_argument("--former", help="tables folder of the publication before")

    r = sub.add_parser("refresh", help="build, gate, promote and describe the newest publication")
    r.add_argument("--tables", required=True)
    r.add_argument("--root", required=True)
    r.add_argument("--min-rows", type=int, default=GateThresholds().min_rows)
    r.add_argument("--force", action="store_true")
    r.add_argument("--changes", action="store_true", help="rewrite only the parts of the installed table whose companies changed")

    w = sub.add_parser("import-landed", help="import every archive that has landed since the last run")
    w.add_argument("--archives", required=True, help="landing area with a folder for each publication")
    w.add_argument("--out", required=True)
    w.add_argument("--checkpoint", required=True, help="folder that remembers which archives were imported")

    m = sub.add_parser("monthly", help="land a publication's archives and refresh from them in one run")
    m.add_argument("--archives", required=True, help="folder of the publication's archives")
    m.add_argument("--month", required=True, help="the publication's month, as in 2026-07")
    m.add_argument("--root", required=True)
    m.add_argument("--former", help="tables folder of the publication before")
    m.add_argument("--min-rows", type=int, default=GateThresholds().min_rows)
    m.add_argument("--force", action="store_true")

    helps = {"search": "count and first page of a search over the current publication",
             "export": "spreadsheet-ready CSV of a search",
             "new": "CSV of establishments new since the previous publication under a search filter"}
    for name in ("search", "export", "new"):
        s = sub.add_parser(name, help=helps[name])
        s.add_argument("--tables", required=True)
        s.add_argument("--uf")
        s.add_argument("--cities", help="comma-separated city names")
        s.add_argument("--bairro")
        s.add_argument("--cnae")
        s.add_argument("--all-statuses", action="store_true")
        s.add_argument("--with-email", action="store_true")
        s.add_argument("--with-phone", action="store_true")
        if name == "search":
            s.add_argument("--limit", type=int, default=300)
            s.add_argument("--offset", type=int, default=0)
            s.add_argument("--root", help="installation whose current snapshot to search instead of the landed tables")
        else:
            s.add_argument("--out", required=True)
        if name == "export":
            s.add_argument("--excel", action="store_true", help="write workbooks instead of CSV files")

    i = sub.add_parser("import-raw", help="parse landed raw lines per layout, quarantine bad lines")
    i.add_argument("--tables", required=True)
    i.add_argument("--out", required=True)

    args = p.parse_args(argv)
    spark = build_session(args.master)
    former = RegistryTables(spark, args.former) if getattr(args, "former", None) else None
    if args.cmd == "monthly":
        out = landing.refresh_from_archives(spark, args.archives, args.month, args.root, GateThresholds(min_rows=args.min_rows),
                                            former, args.force)
        print(json.dumps({"promoted": out is not None and out.promotion.first().promovida,
                          "failed_checks": [r.asDict() for r in out.failed] if out else []}))
        return 0
    if args.cmd == "import-landed":
        import_archives(spark, args.archives, args.out, args.checkpoint)
        return 0
    t = RegistryTables(spark, args.tables)
    if args.cmd == "land":
        landing.land_archives(spark, args.archives, args.month, args.tables, former)
    elif args.cmd == "refresh":
        limits = GateThresholds(min_rows=args.min_rows)
        out = (changes.refresh_from_changes(spark, t, args.root, limits) if args.changes else
               refresh.refresh(spark, t, args.root, limits, force=args.force, listing=t.table("publicacoes")))
        print(json.dumps({"referencia": out.referencia, "skipped": out.skipped,
                          "summary": [r.asDict() for r in out.summary.collect()],
                          "failed_checks": [r.asDict() for r in out.failed]}, default=str))
    elif args.cmd == "search" and args.root:
        res = refresh.search_current(spark, args.root, t, _filter(args))
        print(json.dumps({"total": res.count(), "unresolved": [r.nome for r in res.unresolved.collect()]}))
        res.page(args.limit, args.offset).select("posicao", "cnpj", "razao_social", "municipio", "uf") \
            .show(args.limit, truncate=False)
    elif args.cmd == "search":
        res = S.search(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, _filter(args))
        print(json.dumps({"total": res.count(),
                          "unresolved": [r.nome for r in res.unresolved.collect()]}))
        res.page(args.limit, args.offset).select("posicao", "cnpj", "razao_social", "municipio", "uf") \
            .show(args.limit, truncate=False)
        res.release()
    elif args.cmd == "export":
        write = workbook.write_workbooks if args.excel else export.write_csv
        write(S.search_rows(t.current(), t.empresas, t.simples, t.municipios, t.cnaes, _filter(args)), args.out)
    elif args.cmd == "new":
        print(json.dumps({"approximate": export_new(t, _filter(args), args.out)}))
    elif args.cmd == "import-raw":
        classified = ingest.import_lines(t.table("linhas_brutas"), args.out)
        for r in line_counts(classified).collect():
            print(json.dumps(r.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
