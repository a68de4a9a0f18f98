"""Run a packaged job and write its result as a table.

    spark-submit --py-files ledgerframe.zip ledgerframe/__main__.py token_dex_stats \\
        --tables /data/chain --output /data/out/token_dex_stats \\
        --param token=0x... --param freq=h

or, without a cluster, ``python -m ledgerframe ...`` on a local session.
Parameters override the job's defaults; a job whose default is a list takes
a comma-separated value.  The result is written as a new version of the table
at ``--output`` (see ``ledgerframe.sources.snapshots``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerframe.plans import jobs
from ledgerframe.session import use_utc
from ledgerframe.sources.snapshots import write_version


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "reference_sql"
    )


def parse_params(fn, pairs: list[str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in sig.parameters or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown parameter {name!r} for {fn.__name__}")
        default = sig.parameters[name].default
        if isinstance(default, (tuple, list)):
            out[name] = tuple(v for v in value.split(",") if v)
        elif isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        else:
            out[name] = value
    return out


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="ledgerframe", description="Run a packaged ledgerframe job.")
    ap.add_argument("job", choices=job_names())
    ap.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    ap.add_argument("--output", required=True, help="table folder to write the result to")
    ap.add_argument("--param", action="append", default=[], help="name=value overriding a default")
    args = ap.parse_args(argv)
    fn = getattr(jobs, args.job)
    params = parse_params(fn, args.param)
    spark = use_utc(SparkSession.builder.appName(f"ledgerframe-{args.job}").getOrCreate())
    path = write_version(fn(spark, args.tables, **params), args.output)
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
