"""Run one job: ``python -m offerloom <job> <folder> [<output folder>]``.

Prints the first rows, or writes the result as Parquet when an output
folder is given.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from offerloom.plans.catalog import jobs


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in jobs():
        print("usage: python -m offerloom <job> <folder> [<output folder>]")
        print("jobs: " + ", ".join(sorted(jobs())))
        return 2
    spark = SparkSession.builder.appName(f"offerloom-{argv[0]}").getOrCreate()
    df = jobs()[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
