"""Run one job from the command line.

    python -m ledgerloom stock_search /data/shop --param warehouse_code=WH-007 --show 20
    spark-submit --py-files ledgerloom.zip ledgerloom/__main__.py \
        busy_trip_discount /data/shop --output-dir /shared/out

Report jobs print their rows (``--show``) or write them as Parquet
(``--save``); loading and change jobs write their tables under
``--output-dir`` (or the session's shared folder) themselves.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from ledgerloom.plans import (
    accounts, analytics, catalog, orders, purchases, quality, snapshots, staff, stock,
    transfers, trips)
from ledgerloom.session import build_session
from ledgerloom.streaming import jobs as streaming

_MODULES = (accounts, analytics, catalog, orders, purchases, quality, snapshots, staff, stock,
            transfers, trips, streaming)


def available_jobs() -> dict[str, callable]:
    """Public job functions: module-level functions taking (spark, tables_dir, ...)."""
    found = {}
    for module in _MODULES:
        for name, func in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(func) or func.__module__ != module.__name__:
                continue
            params = list(inspect.signature(func).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = func
    return found


def _parse_value(text: str):
    for parse in (json.loads, dt.date.fromisoformat, dt.datetime.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            continue
    return text


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter; values are read as JSON, ISO dates or text")
    parser.add_argument("--output-dir", help="folder for written tables and checkpoints")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--save", help="write the result rows as Parquet to this new folder")
    args = parser.parse_args(argv)

    func = jobs[args.job]
    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        kwargs[name] = _parse_value(value)
    if args.output_dir and "output_dir" in inspect.signature(func).parameters:
        kwargs["output_dir"] = args.output_dir
    spark = build_session()
    result = func(spark, args.tables_dir, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
