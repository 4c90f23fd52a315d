"""Run one job and write its result.

    python -m gatehouse --list
    python -m gatehouse JOB DATA_DIR OUTPUT [--format parquet|csv|json] [--param NAME=VALUE ...]

Parameters are the job's keyword arguments.  A value is taken as text where
the parameter's default is text (--param network=4412) and read as JSON
otherwise (--param batches=8, --param prefixes='["av", "co2"]').

With spark-submit, pass this file as the application (with the package on
PYTHONPATH, or zipped via --py-files);
the session takes its settings from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from gatehouse.plans import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def _parameter(job, text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    param = inspect.signature(job).parameters.get(name)
    if param is not None and isinstance(param.default, str):
        return name, value
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gatehouse", description="Run a sensor warehouse job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a keyword parameter of the job (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = found[args.job]
    params = dict(_parameter(job, p) for p in args.param)
    unknown = set(params) - set(list(inspect.signature(job).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    session = spark or SparkSession.builder.appName(f"gatehouse-{args.job}").getOrCreate()
    writer = job(session, args.data_dir, **params).write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
