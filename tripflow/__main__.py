"""Run one job from the command line.

    python -m tripflow <job> <data folder> [--master local[8]] [--show 20] [--out PATH]

Lists the jobs when called without arguments. The result is shown, or
written as Parquet to --out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripflow import jobs, session


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", default=None)
    args = parser.parse_args(argv)
    if not args.job or not args.data_dir:
        print("\n".join(job_names()))
        return 0
    spark = session.builder(f"tripflow-{args.job}", args.master).getOrCreate()
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
