"""Command line: ``python -m cobasket extract|mine|mine-active ...``.

extract REVIEWS BUSINESSES OUTPUT [--state NV]
mine CASE SUPPORT INPUT OUTPUT
mine-active THRESHOLD SUPPORT INPUT OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cobasket.plans import file_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cobasket")
    sub = parser.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("extract", help="JSON reviews and businesses to a pairs CSV folder")
    ex.add_argument("reviews")
    ex.add_argument("businesses")
    ex.add_argument("output")
    ex.add_argument("--state", default="NV")
    mi = sub.add_parser("mine", help="pairs CSV to the frequent-itemset report")
    mi.add_argument("case", type=int, choices=[1, 2])
    mi.add_argument("support", type=int)
    mi.add_argument("input")
    mi.add_argument("output")
    ma = sub.add_parser("mine-active", help="case 1 over users with more than THRESHOLD businesses")
    ma.add_argument("threshold", type=int)
    ma.add_argument("support", type=int)
    ma.add_argument("input")
    ma.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cobasket-{args.command}").getOrCreate()
    if args.command == "extract":
        file_jobs.extract(spark, args.reviews, args.businesses, args.output, args.state)
    elif args.command == "mine":
        file_jobs.mine(spark, args.case, args.support, args.input, args.output)
    else:
        file_jobs.mine(spark, 1, args.support, args.input, args.output, threshold=args.threshold)


if __name__ == "__main__":
    main()
