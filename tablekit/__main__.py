"""Run one job from the command line and write its result as Parquet.

    python -m tablekit list
    python -m tablekit run rate_feed_upsert --data /warehouse/tables --out /warehouse/out/loaded

A job is any function ``name(spark, data_dir)`` of the plan modules; ``data_dir``
holds one ``<table>.parquet`` per input table.
"""

from __future__ import annotations

import argparse
import inspect

from tablekit.plans import documents, files, inspections, load, rates, usage, versioned
from tablekit.session import build_session
from tablekit.streaming import streams

MODULES = [rates, usage, load, inspections, files, documents, versioned, streams]


def jobs() -> dict[str, object]:
    """Public functions taking (spark, data_dir) as their first two parameters."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablekit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder to write the result to (Parquet)")
    run.add_argument("--master", default=None)
    run.add_argument("--mode", default="errorifexists", help="write mode, e.g. overwrite")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    registry[args.job](spark, args.data).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
