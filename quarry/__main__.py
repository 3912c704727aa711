"""Run one job from the command line.

    python -m quarry JOB DATA_DIR [--out PATH] [--format parquet|json|csv] [--show N]

The job reads ``<DATA_DIR>/<table>.parquet``.  With ``--out`` its result is
written to PATH (replacing it); otherwise ``--show`` rows are printed.  Use
``python -m quarry --list`` for the job names.  Spark settings come from the
usual ``spark-submit`` / ``SPARK_CONF_DIR`` configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error(f"give a job ({', '.join(sorted(JOBS))}) and a data folder")
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
