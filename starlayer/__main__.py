"""Command line: run the whole warehouse, or one job, from a landing folder.

    python -m starlayer refresh --landing /landing/day --warehouse /warehouse
    python -m starlayer run category_share --landing /landing/day [--output /out/category_share]
    python -m starlayer list

Extra Spark settings go through ``spark-submit --conf`` as usual. A shared
checkpoint folder is required (``spark.checkpoint.dir`` or
``--checkpoint-dir``): dimension numbering and upserts pin rows there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from starlayer import jobs
from starlayer.plans import analytics, pipeline
from starlayer.session import build_session
from starlayer.sources.warehouse import Warehouse


def job_names() -> list[str]:
    """Public jobs of ``starlayer.jobs`` that take (spark, landing folder)."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlayer", description=__doc__.splitlines()[0])
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="bronze, silver, gold, reports and checks")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--as-of", default=None)
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run = sub.add_parser("run", help="run one job and write or show its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--landing", required=True)
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        width = max(len(n) for n in job_names())
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return 0
    spark = build_session()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.command == "refresh":
        audit = pipeline.refresh_warehouse(Warehouse(spark, args.warehouse), args.landing, args.as_of, args.format)
        pipeline.audit_frame(spark, audit, with_total=True).show(len(audit) + 1, truncate=False)
        return 0
    result = getattr(jobs, args.job)(spark, args.landing)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        analytics.order_result(result, args.job).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
