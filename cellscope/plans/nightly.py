"""Command-line entry point of the nightly batch.

    spark-submit --py-files cellscope.zip cellscope/plans/nightly.py \\
        --inputs /data/network --output /reports/2018-06-01 --as-of 2018-06-01

``--inputs`` is a folder of ``<name>.parquet`` tables; ``--input
name=format:path`` (repeatable) overrides one input with a raw export
('csv'), a record feed ('tsv') or another Parquet location.  The session
comes from ``spark-submit``; ``spark.checkpoint.dir`` is not needed here
because the reports go to ``--output``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from cellscope.operators.settings import ProfileSettings, settings_from_json
from cellscope.plans.reports import NIGHTLY_INPUTS, nightly_reports
from cellscope.sources.readers import table_path


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="cellscope.plans.nightly", description=__doc__.split("\n\n")[0])
    p.add_argument("--inputs", help="folder of <name>.parquet input tables")
    p.add_argument("--input", action="append", default=[], metavar="NAME=FORMAT:PATH",
                   help="one input as parquet, csv (export with header) or tsv (record feed)")
    p.add_argument("--output", required=True, help="folder for the four reports")
    p.add_argument("--as-of", default="2018-06-01", help="date for subscriber ages (yyyy-mm-dd)")
    p.add_argument("--profile-parts", action="store_true",
                   help="write the profile report as one part per task instead of one file")
    p.add_argument("--settings", metavar="FILE", help="JSON file with the operator's own codes and limits for the profile")
    return p.parse_args(argv)


def input_specs(args: argparse.Namespace) -> dict[str, object]:
    specs: dict[str, object] = {}
    if args.inputs:
        specs.update({n: table_path(args.inputs, n) for n in NIGHTLY_INPUTS})
    for item in args.input:
        name, _, rest = item.partition("=")
        fmt, _, path = rest.partition(":")
        if name not in NIGHTLY_INPUTS or fmt not in ("parquet", "csv", "tsv") or not path:
            raise SystemExit(f"bad --input {item!r}: expected NAME=FORMAT:PATH")
        specs[name] = (fmt, path)
    missing = [n for n in NIGHTLY_INPUTS if n not in specs]
    if missing:
        raise SystemExit(f"no location for inputs {missing}")
    return specs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> list[tuple[str, int]]:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    session = spark or SparkSession.builder.appName("cellscope-nightly").getOrCreate()
    settings = ProfileSettings()
    if args.settings:
        settings = settings_from_json(Path(args.settings).read_text(encoding="utf-8"))
    counts = nightly_reports(session, input_specs(args), args.output,
                             as_of=dt.date.fromisoformat(args.as_of),
                             profile_single_file=not args.profile_parts, settings=settings)
    rows = [(r.report, r.row_count) for r in counts.collect()]
    for report, n in rows:
        print(f"{report}\t{n}")
    return rows


if __name__ == "__main__":
    main()
