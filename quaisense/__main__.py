"""Command line: ``python -m quaisense JOB DATA_DIR [--rows N] [--out PATH]``.

Runs one named job of :mod:`quaisense.plans` on a data folder and shows its
first rows, or writes the whole result as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["exposure", "cleaning", "quality", "graph", "models", "feed", "report"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"quaisense.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and name.upper() != name:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quaisense", description=__doc__)
    parser.add_argument("job", help="job name, such as most_exposed_stations")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", help="Spark master, such as local[*]; default: the deployment's")
    args = parser.parse_args(argv)

    from quaisense.session import build_session

    spark = build_session(master=args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
