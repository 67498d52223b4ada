"""Command line: run one job or report over a tables directory.

    python -m vitalis train_job /data/tables
    python -m vitalis patient_features /data/tables --out /data/out/features

Without `--out` the first rows are shown; with it the result is written as
Parquet. The session comes from `SparkSession.builder.getOrCreate()`, so
cluster settings (master, checkpoint directory, shuffle partitions) are
whatever `spark-submit` or the environment provides.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from vitalis.plans import io, jobs, models, registry, reports, steps


def _commands() -> dict:
    table = {}
    for module in (reports, io, registry, models, jobs, steps):
        for name in dir(module):
            fn = getattr(module, name)
            if not callable(fn) or name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            takes_tables = code is not None and list(code.co_varnames[:2]) == ["spark", "tables_dir"]
            if takes_tables and getattr(fn, "__annotations__", {}).get("return") == "DataFrame":
                table[name] = fn
    return table


def main(argv: list[str] | None = None) -> None:
    commands = _commands()
    parser = argparse.ArgumentParser(prog="vitalis", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    parser.add_argument("job", choices=sorted(commands))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"vitalis-{args.job}").getOrCreate()
    result = commands[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
