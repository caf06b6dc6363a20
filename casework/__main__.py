"""Run one job from the command line.

    python -m casework list
    python -m casework <job> <data folder> [--out <new folder>] [--show N] [--store <folder>]

The data folder holds the tables as ``<name>.parquet``.  Without ``--out``
the first rows are printed; with it the result is written there as Parquet
(the folder must not exist yet).  Jobs that store tables use the session's
``spark.checkpoint.dir``; weekly and scheduled runs with ``--store`` keep them in
that folder, where the next run goes on from them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from casework import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m casework", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--store", help="folder of lasting tables, for runs that continue an earlier one")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.job == "list":
        for name, fn in sorted(found.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.data:
        parser.error(f"unknown job {args.job!r} or missing data folder; try 'list'")
    if args.store and "store" not in inspect.signature(found[args.job]).parameters:
        parser.error(f"{args.job} keeps no lasting tables")

    from casework.session import local_session

    spark = local_session(app=f"casework-{args.job}")
    df = found[args.job](spark, args.data, **({"store": args.store} if args.store else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
