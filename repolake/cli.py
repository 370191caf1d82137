"""Run one lake job from the command line, for spark-submit.

    spark-submit repolake/cli.py backfill_history /data/repos --output /lake/out/history
    spark-submit repolake/cli.py snapshot_diff /data/repos run_a=2024032901 run_b=2024033001

The job's result is written as Parquet to ``--output`` (mode ``--mode``), or its first
rows are shown. Parameters are passed as ``name=value``; numbers are converted. The
session's master and settings come from spark-submit; ``spark.checkpoint.dir`` must
name a folder all executors share.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job and query of the library, by name."""
    from repolake.plans import (
        catalog, changes, history, identity, ingest, models, publish, quality, reports, scan,
        scanlog, sketches,
    )
    from repolake.streaming import jobs as streams

    modules = [ingest, history, publish, quality, reports, changes, scanlog, catalog, sketches,
               identity, models, scan, streams]
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in modules:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ \
                    and not name.startswith("_") and _takes_data_dir(fn):
                found[name] = fn
    return found


def _takes_data_dir(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return bool(code) and code.co_varnames[:2] == ("spark", "data_dir")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(description="Run one repolake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding the <table>.parquet datasets")
    parser.add_argument("params", nargs="*", help="job parameters as name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --output")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"repolake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if package_root not in sys.path:
        sys.path.insert(0, package_root)
    sys.exit(main())
