"""Run one job over a folder of raw extracts and write its result.

    spark-submit --py-files retailflow.zip -m retailflow JOB SOURCE_DIR OUTPUT [--format parquet]

or, with the package importable, ``python -m retailflow JOB SOURCE_DIR OUTPUT``.
``python -m retailflow --list`` prints the job names.  OUTPUT must not exist yet.
``--set NAME=VALUE`` gives a job another reporting date (``as_of``), place to write to
(``target``) or outbox (``outbox``).

    python -m retailflow relay OUTBOX TOPIC DEAD_LETTERS CHECKPOINT

starts the alert relay, which runs until it is stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from retailflow.plans import alerts, dashboard, inventory, nightly, publishing, quality, sales
from retailflow.streaming.outbox import ParquetTopic, relay_alerts


def jobs() -> dict:
    """Every batch job by name."""
    found = {}
    for module in (sales, inventory, dashboard, quality, publishing, alerts, nightly):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "source_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def relay(outbox: str, topic: str, dead_letters: str, checkpoint: str, every: str = "1 minute") -> int:
    """Relay alerts from the outbox to a Parquet topic until the stream is stopped."""
    spark = SparkSession.builder.appName("retailflow relay").getOrCreate()
    relay_alerts(spark, outbox, ParquetTopic(spark, topic), dead_letters, checkpoint,
                 trigger={"processingTime": every}).awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="retailflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    parser.add_argument("--list", action="store_true", help="print the job names")
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["relay"]:
        return relay(*argv[1:])
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.source_dir and args.output) or args.job not in available:
        parser.error(f"give JOB SOURCE_DIR OUTPUT; JOB is one of: {', '.join(available)}")
    spark = SparkSession.builder.appName(f"retailflow {args.job}").getOrCreate()
    result = available[args.job](spark, args.source_dir, **dict(x.split("=", 1) for x in args.set))
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
