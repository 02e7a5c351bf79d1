"""Command line: ``python -m blotter <job> <tables folder> [name=value ...]`` runs one job and shows its result."""

from __future__ import annotations

import ast
import sys

from pyspark.sql import SparkSession

from blotter.plans import run


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    name, tables, *rest = argv
    params = dict(kv.split("=", 1) for kv in rest)
    spark = SparkSession.builder.appName(f"blotter-{name}").getOrCreate()
    run(spark, name, tables, **{k: _value(v) for k, v in params.items()}).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
