"""Command line: run a YAML job file.

    spark-submit --py-files batchflow.zip batchflow/__main__.py run job.yml --var students_csv=/data/s ...
    python -m batchflow run job.yml --var name=value

The session comes from the usual Spark settings (``spark-submit`` options or
``spark-defaults.conf``); the job's own ``spark`` settings apply while it runs.
"""

from __future__ import annotations

import argparse
import logging
import sys

import yaml

from pyspark.sql import SparkSession

from batchflow.jobfile import load_job
from batchflow.pipeline import run
from batchflow.spec import JobError, option_map


def session_settings(path: str | None) -> dict[str, str]:
    """Session settings from an application file: a ``spark`` list of maps or a ``settings`` map.

    Other sections are ignored.  Keys must be Spark settings (``spark.*``).
    """
    if not path:
        return {}
    try:
        with open(path, encoding="utf-8") as fh:
            doc = yaml.safe_load(fh) or {}
    except (OSError, yaml.YAMLError) as exc:
        raise JobError(f"{path}: cannot read settings: {exc}") from exc
    settings = option_map(doc.get("settings") or doc.get("spark"))
    return {k: v for k, v in settings.items() if k.startswith("spark.")}


def session_builder(name: str, settings: dict[str, str], hive: bool = False) -> SparkSession.Builder:
    """Builder of the session a job runs in."""
    builder = SparkSession.builder.appName(name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.enableHiveSupport() if hive else builder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchflow", description="Run a declarative batch job.")
    sub = parser.add_subparsers(dest="command", required=True)
    run_cmd = sub.add_parser("run", help="run a YAML job file")
    run_cmd.add_argument("job", help="path of the job file")
    run_cmd.add_argument("--var", action="append", default=[], metavar="NAME=VALUE",
                         help="value for a ${NAME} placeholder; may repeat")
    run_cmd.add_argument("--settings", metavar="FILE",
                         help="YAML file whose 'spark' list (or 'settings' map) configures the session")
    run_cmd.add_argument("--hive", action="store_true", help="use the Hive catalog, which keeps tables from run to run")
    run_cmd.add_argument("--check", action="store_true", help="validate the job file and stop")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    variables = {}
    for item in args.var:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--var needs NAME=VALUE, got {item!r}")
        variables[name] = value
    try:
        job = load_job(args.job, variables)
        if args.check:
            from batchflow.spec import validate
            validate(job)
            print(f"{args.job}: {len(job.sources)} sources, {len(job.processors)} steps, {len(job.sinks)} sinks")
            return 0
        spark = session_builder(f"batchflow {args.job}", session_settings(args.settings), args.hive).getOrCreate()
        try:
            run(spark, job)
        finally:
            spark.stop()
    except JobError as exc:
        print(f"batchflow: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
