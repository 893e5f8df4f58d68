"""Run one job from the command line and write its result as Parquet.

    python -m hushflow JOB TABLES_DIR OUTPUT_DIR
    python -m hushflow --list

JOB is any job of ``hushflow.plans.batch``, ``streams`` or ``upkeep`` that
takes ``(spark, tables_dir)``; streaming jobs drain the input available now.
Submit it with ``spark-submit`` to run on a cluster; ``spark.checkpoint.dir``
must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hushflow.plans import batch, streams, upkeep

# Building blocks of the jobs rather than jobs themselves.
HELPERS = {"log_table", "requests_table", "chat_records", "decoded_messages", "decoded_records", "judged_records",
           "moderated_messages", "moderated_asof", "current_words", "word_matches_asof", "messages_with_rules"}


def jobs() -> dict:
    """Job name -> function, for every function of (spark, tables_dir) with defaults otherwise."""
    found = {}
    for module in (batch, streams, upkeep):
        for name, fn in vars(module).items():
            if (name.startswith("_") or name in HELPERS or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hushflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a known JOB, TABLES_DIR and OUTPUT_DIR (see --list)")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"hushflow-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
