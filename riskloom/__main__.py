"""Run one job from the command line.

    python -m riskloom risk_report.risk_posterior /data/raw --output /shared/runs/today

The job is ``<module>.<function>`` under ``riskloom.plans``; it reads the raw
tables below the data folder and its result is printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from riskloom.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskloom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under riskloom.plans, e.g. risk_report.cohort_summary")
    parser.add_argument("data_dir", help="folder holding the raw tables (<table>.parquet)")
    parser.add_argument("--output", help="folder for the job's outputs (default: a new folder below spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the one spark-submit sets")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("name the job as module.function")
    job = getattr(importlib.import_module(f"riskloom.plans.{module_name}"), function_name)
    spark = build_session(f"riskloom {args.job}", master=args.master)
    kwargs = {}
    if args.output:
        if "output_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no outputs; drop --output")
        kwargs["output_dir"] = args.output
    job(spark, args.data_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
