"""Run one job from a shell or a scheduler: ``python -m longstat.plans.run JOB FOLDER [--output PATH]``.

The result is written to PATH as Parquet, or shown.  The exit status tells a
scheduler whether the data passed: a reconciliation fails if a dataset does, an
adoption if a flow was refused.  Either reports everything first.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from longstat.plans import jobs
from longstat.session import staged

FAILED_ROWS = {"reconcile_loads": "NOT passed", "adopt_release": "NOT adopted"}


def main(arguments: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="longstat.plans.run")
    parser.add_argument("job", help="a function of longstat.plans.jobs")
    parser.add_argument("folder", help="the table folder to read")
    parser.add_argument("--output", help="a new folder for the result")
    chosen = parser.parse_args(arguments)
    job = getattr(jobs, chosen.job, None)
    if chosen.job.startswith("_") or getattr(job, "__module__", None) != jobs.__name__:
        parser.error(f"no job is named {chosen.job}")

    spark = SparkSession.builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    result = job(spark, chosen.folder)
    if chosen.output:
        result.write.parquet(chosen.output)
        result = spark.read.parquet(chosen.output)
    else:
        result = staged(result, chosen.job)
        result.show(1000, truncate=False)
    failed = FAILED_ROWS.get(chosen.job)
    return int(failed is not None and not result.where(failed).isEmpty())


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
