"""Command line: run one job on a data folder and write its result as Parquet.

    python -m marquee list
    python -m marquee top_rated_movies /data/exports /data/out/top_rated_movies

Jobs that publish tables of their own write them under the session's
``spark.checkpoint.dir`` unless the job is given its own folder in code.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee.plans import (approximate, biased_mf, candidates, exports, factor_models, ingest, neighbours,
                           ordering, quality, statistics)

MODULES = (ingest, exports, statistics, quality, ordering, candidates, approximate, neighbours, factor_models,
           biased_mf)


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir or not args.out_dir:
        parser.error("give a known job, a data folder and an output folder (see 'list')")
    from marquee.session import build_session
    spark = build_session(master=args.master, app_name=f"marquee-{args.job}")
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
