"""Command line: run the monitor's publishing jobs over a folder of tables.

    python -m ratelens report  --tables DIR --out DIR [--restart]
    python -m ratelens panel   --tables DIR --out DIR --entity ID [--start YYYY-MM-DD]
    python -m ratelens refresh --tables DIR --state DIR

The session comes from the environment (spark-submit settings, or a local
session when run directly).
"""

from __future__ import annotations

import argparse
import datetime as dt

from ratelens.plans import report
from ratelens.session import build_session
from ratelens.sources import tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ratelens")
    sub = parser.add_subparsers(dest="command", required=True)
    full = sub.add_parser("report", help="publish fisher_gap, deposit_vs_loan, trend and kpis")
    full.add_argument("--tables", required=True)
    full.add_argument("--out", required=True)
    full.add_argument("--restart", action="store_true", help="keep datasets already published")
    one = sub.add_parser("panel", help="the run for one panel")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--entity", type=int, required=True)
    one.add_argument("--start", type=dt.date.fromisoformat, default=dt.date(2010, 1, 1))
    refresh = sub.add_parser("refresh", help="refresh kpis for panels with new rows")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--state", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        result = report.run_report(spark, args.tables, args.out, keep_complete=args.restart)
    elif args.command == "panel":
        result = report.single_panel_run(
            tables.observations(spark, args.tables),
            tables.series_catalog(spark, args.tables),
            args.entity,
            args.out,
            args.start,
        )
    else:
        result = report.refresh_kpis(
            spark,
            tables.observations(spark, args.tables),
            tables.series_catalog(spark, args.tables),
            args.state,
        )
    result.show(truncate=False)


if __name__ == "__main__":
    main()
