"""Command line for the ledger jobs.

    python -m ledgerflow turnover  --sources DIR --warehouse DIR --start 2018-01-01 --end 2018-02-01
    python -m ledgerflow report    --sources DIR --warehouse DIR --date 2018-01-15
    python -m ledgerflow months    --sources DIR --warehouse DIR --first 2017-10-01 --last 2018-06-30
    python -m ledgerflow extremes  --sources DIR --warehouse DIR --date 2018-01-16 --out DIR
    python -m ledgerflow export    --warehouse DIR --date 2018-01-15 --out DIR
    python -m ledgerflow reconcile --sources DIR --warehouse DIR --date 2018-01-15 --upload FILE.csv

The session comes from ``spark-submit`` (or a local one with ``--master``);
``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse

from ledgerflow.functions.calendar import parse_date
from ledgerflow.plans import closing, jobs, transfer
from ledgerflow.session import build_session
from ledgerflow.sources.csv_io import read_csv_text
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import read_sources


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerflow", description="Ledger marts on Spark")
    p.add_argument("--master", default=None, help="Spark master when not run through spark-submit")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *args: str) -> argparse.ArgumentParser:
        j = sub.add_parser(name, help=help_text)
        for a in args:
            j.add_argument(f"--{a}", required=True)
        return j

    job("turnover", "fill the turnover mart for [start, end)", "sources", "warehouse", "start", "end")
    job("report", "fill the month's turnover and its Form 101", "sources", "warehouse", "date")
    job("months", "Form 101 for every month from first to last", "sources", "warehouse", "first", "last")
    job("close", "fill and export the Form 101 of every month with postings", "sources", "warehouse", "out")
    job("extremes", "export the posting extremes of a date as CSV", "sources", "warehouse", "date", "out")
    job("export", "export the stored report month as CSV", "warehouse", "date", "out")
    job("reconcile", "import an edited report upload and list changed rows", "sources", "warehouse", "date", "upload")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, f"ledgerflow-{args.job}")
    wh = Warehouse(spark, args.warehouse)
    if args.job == "turnover":
        counts = jobs.fill_turnover(read_sources(spark, args.sources), wh, parse_date(args.start), parse_date(args.end))
        print(f"filled {len(counts)} days, {sum(counts.values())} rows")
    elif args.job == "report":
        n = jobs.fill_report(read_sources(spark, args.sources), wh, parse_date(args.date))
        print(f"report month written: {n} rows")
    elif args.job == "months":
        counts = jobs.fill_report_months(read_sources(spark, args.sources), wh, parse_date(args.first), parse_date(args.last))
        print(f"filled {len(counts)} report months, {sum(counts.values())} rows")
    elif args.job == "close":
        closing.close_months(read_sources(spark, args.sources), wh, args.out).orderBy("from_date").show(1000, truncate=False)
    elif args.job == "extremes":
        rows = transfer.extremes_export(wh, read_sources(spark, args.sources).postings, args.date, args.out).collect()
        print(rows[0] if rows else "no row")
    elif args.job == "export":
        transfer.export_table(wh, jobs.report_month(wh, parse_date(args.date)), args.out)
        print(f"exported to {args.out}")
    elif args.job == "reconcile":
        src = read_sources(spark, args.sources)
        jobs.fill_report(src, wh, parse_date(args.date))
        upload = spark.read.parquet(args.upload) if args.upload.endswith(".parquet") else read_csv_text(spark, args.upload)
        changed = transfer.reconcile_upload(
            wh, upload, jobs.report_month(wh, parse_date(args.date)),
            wh.path("dma/dm_f101_round_f_v2"), wh.path("dma/dm_f101_round_f_v2_quarantine"),
        )
        print(f"{changed.count()} changed rows")
    spark.stop()


if __name__ == "__main__":
    main()
