"""Run one job from the command line.

    python -m pricewise JOB TABLES_DIR [--out PATH] [--show N] [--set NAME=VALUE ...]
    python -m pricewise recommend_batch_job /data/tables --set target=QZX --show 10
    python -m pricewise import_delivery /data/delivery --set tables_dir=/data/tables --set target=QZX
    spark-submit --py-files pricewise.zip pricewise/__main__.py model_scores hdfs:///data/tables --out hdfs:///out/scores

The result is written as Parquet to ``--out`` (overwriting it), or its
first rows are printed with ``--show``.  ``--set`` passes keyword options
to the job (integers are converted).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pricewise.plans import delivery, export, files, forecast, imports, lookup, recommend, refresh, saved_models, streams
from pricewise.session import configure

MODULES = (files, recommend, lookup, forecast, export, refresh, saved_models, streams)


def available_jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` of the plan modules, by name."""
    # These read a folder of raw files instead of tables.
    jobs = {"import_delivery": delivery.import_delivery, "import_new_files": imports.import_new_files}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                jobs[name] = fn
    return jobs


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="pricewise", description="Run one pricewise job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job option")
    args = parser.parse_args(argv)
    options = dict(item.split("=", 1) for item in args.set)
    spark = configure(SparkSession.builder.appName(f"pricewise-{args.job}").getOrCreate())
    result = jobs[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in options.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
