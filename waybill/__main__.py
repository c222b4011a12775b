"""Run a named job from the command line.

    python -m waybill list
    python -m waybill run location_invoice /data/billing [--show 20] [--out /data/out/invoice]

``--out`` publishes the result as a new Parquet version of that folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from waybill import jobs
from waybill.session import local_session
from waybill.sources.publish import publish


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="waybill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="publish the result as a new version of this folder")
    run.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = local_session(cores=args.cores)
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        print(publish(df, args.out))
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
