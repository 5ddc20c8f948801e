"""Run one job from the command line.

    spark-submit --py-files rentgrid.zip rentgrid/__main__.py JOB BASE_DIR [--show N] [--out PATH]
    python -m rentgrid top_bottom_lgas /data/raw --show 20

``JOB`` is any public function of ``rentgrid.jobs``; ``BASE_DIR`` holds the raw tables. The
result is shown, or written as Parquet to ``--out`` by the executors.
"""

from __future__ import annotations

import argparse
import inspect

from rentgrid import jobs
from rentgrid.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="rentgrid", description="Run one rentgrid job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("base_dir", help="folder holding the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
