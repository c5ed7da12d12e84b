"""Run one job from the command line and print or save its result.

    python -m custalyst plans.spend_jobs.top_education_by_spend /data/customer
    python -m custalyst plans.visit_reports.daily_web_conversion_by_branch /data/customer --save /out/daily

    python -m custalyst plans.conversion_jobs.web_conversion_by_year_from_text /landing --out-dir /reports/conversion

The job is named by its module path below ``custalyst`` and must take
``(spark, data_dir)``.  ``--out-dir`` names the folder of jobs that write
reports or tables of their own; those over plain text need it.  ``--save`` writes the result as Parquet (replacing
earlier output); otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from custalyst.session import build_session


def resolve(name: str):
    module_name, _, func_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, got {name!r}")
    module = importlib.import_module(f"custalyst.{module_name}")
    job = getattr(module, func_name, None)
    if not callable(job):
        raise SystemExit(f"no job {func_name!r} in custalyst.{module_name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m custalyst", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below custalyst, e.g. plans.spend_jobs.top_education_by_spend")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs, or text files for jobs over plain text")
    parser.add_argument("--out-dir", default=None, help="folder for the reports or tables that the job writes")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--save", default=None, help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=50, help="rows to print when not saving")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    written = {"out_dir": args.out_dir} if args.out_dir else {}
    result = resolve(args.job)(spark, args.data_dir, **written)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
