"""Command line: run a whole job, or any query, over a data folder.

    python -m stockplan forecast-compare --data DIR [--out DIR]
    python -m stockplan stock-report --data DIR [--out DIR]
    python -m stockplan stand-in-compare --data DIR [--out DIR]
    python -m stockplan forecast-backtest --data DIR [--out DIR]
    python -m stockplan monthly-refit    --data DIR [--out DIR]
    python -m stockplan purchase-planning --data DIR [--out DIR]
    python -m stockplan forecast-compare-csv --sales PATH --actuals PATH [--out DIR]
    python -m stockplan refresh-forecast --data DIR --table DIR
    python -m stockplan query NAME --data DIR --out DIR [--format parquet|csv]
    python -m stockplan list

The same works through ``spark-submit -m``-style launchers; the session takes
its master and resources from the launcher.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from stockplan.plans import exports, forecasting, jobs, loading, reporting, streams
from stockplan.plans.refresh import refresh_forecast
from stockplan.session import build_session
from stockplan.sources.sinks import write_table
from stockplan.sources.tables import SALE_HISTORY, read_table

_MODULES = (loading, exports, forecasting, reporting, jobs, streams)
# Whole jobs over a data folder.
_JOBS = {"forecast-compare": jobs.forecast_compare, "stock-report": jobs.stock_report,
         "stand-in-compare": jobs.stand_in_compare, "forecast-backtest": jobs.forecast_backtest,
         "monthly-refit": jobs.monthly_refit, "purchase-planning": jobs.purchase_planning}


def available_queries() -> dict:
    """Every public ``(spark, data_dir) -> DataFrame`` function of the query modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="stockplan", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for job in _JOBS:
        p = sub.add_parser(job)
        p.add_argument("--data", required=True)
        p.add_argument("--out")
    p = sub.add_parser("forecast-compare-csv")
    p.add_argument("--sales", required=True)
    p.add_argument("--actuals", required=True)
    p.add_argument("--out")
    p = sub.add_parser("refresh-forecast")
    p.add_argument("--data", required=True)
    p.add_argument("--table", required=True, help="folder of the stored forecast, made by the first run")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session()
    if args.command == "query":
        queries = available_queries()
        if args.name not in queries:
            print(f"unknown query {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        path = write_table(queries[args.name](spark, args.data), args.out, args.format)
        print(json.dumps({"query": args.name, "path": path}))
        return 0
    if args.command == "refresh-forecast":
        forecast = refresh_forecast(read_table(spark, args.data, SALE_HISTORY), args.table)
        refitted = forecast.where("refitted").select("product_id").distinct().count()
        print(json.dumps({"job": args.command, "table": args.table, "refitted_products": refitted}))
        return 0
    if args.command == "forecast-compare-csv":
        result = jobs.forecast_compare_csv(spark, args.sales, args.actuals, args.out)
    else:
        result = _JOBS[args.command](spark, args.data, folder=args.out)
    print(json.dumps({"job": args.command, "folder": result.folder, "tables": result.tables}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
