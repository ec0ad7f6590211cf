"""Mining jobs over the raw pairs text (the ``pair_lines`` table).

The text is read the way the extraction wrote it: header lines dropped
everywhere, fields split at commas with nothing trimmed.  Case 1 mines sets
of businesses over user baskets, case 2 sets of users over business baskets,
and the active-user job mines case 1 over users with more than ``t``
distinct businesses.  Each mining job also writes the two-section itemset
report (SON candidates over two chunks, then the frequent sets) as one text
file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.thresholds import relative_support_value
from cobasket.operators import report as report_ops
from cobasket.operators.baskets import (build_baskets, count_baskets_value, distinct_pairs,
                                        filter_basket_size, orient_pairs)
from cobasket.operators.mining import counted_schema, level_wise, reliable_checkpoint
from cobasket.operators.son import son_candidates
from cobasket.operators.support import itemset_support
from cobasket.plans.common import load_nv_interactions
from cobasket.plans.reviews import nv_pairs
from cobasket.session import job_dir, output_root
from cobasket.sources.pair_text import read_pair_lines as parse_pair_table
from cobasket.sources.sinks import committed
from cobasket.sources.tables import read_table, table_path


def read_pair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, user_id, business_id) per non-header line of the pairs text."""
    return parse_pair_table(spark, data_dir)


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, business) pairs listed on two or more lines, with how often."""
    rows = parse_pair_table(spark, data_dir)
    return (rows.groupBy("user_id", "business_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def _user_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return orient_pairs(parse_pair_table(spark, data_dir), "user_id", "business_id").distinct()


def _business_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return orient_pairs(parse_pair_table(spark, data_dir), "business_id", "user_id").distinct()


def mine_with_report(pairs: DataFrame, divisor: int, minimum: int, policy: str,
                     report_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """(frequent sets, report lines) with s = max(minimum, ceil(N / divisor)).

    N is counted after any basket filter already applied to ``pairs``.  The
    report's candidates come from SON over two chunks (last code point of
    the basket key mod 2) under ``policy``; the report is written when
    ``report_dir`` is given.
    """
    spark = pairs.sparkSession
    pairs = reliable_checkpoint(distinct_pairs(pairs))  # read by both passes and by the count
    n = count_baskets_value(pairs)
    if n == 0:
        empty = spark.createDataFrame([], counted_schema())
        lines = report_ops.report_lines(empty, empty)
    else:
        s = relative_support_value(n, divisor, minimum)
        frequent = level_wise(pairs, s)
        candidates = son_candidates(pairs, s, n=2, policy=policy)
        lines = report_ops.report_lines(candidates, frequent)
        empty = frequent
    if report_dir:
        report_ops.write_report(lines, report_dir)
    return empty, lines


def mine_business_sets(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every set of businesses reviewed together by at least s = max(5, ceil(N / 200)) users."""
    report_dir = report_dir or job_dir(spark, "business_sets_report", table_path(data_dir, "pair_lines"))
    frequent, _ = mine_with_report(_user_business(spark, data_dir), 200, 5, "equal", report_dir)
    return frequent


def mine_user_sets(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Every set of users who reviewed at least s = max(10, ceil(N / 100)) common businesses."""
    report_dir = report_dir or job_dir(spark, "user_sets_report", table_path(data_dir, "pair_lines"))
    frequent, _ = mine_with_report(_business_user(spark, data_dir), 100, 10, "equal", report_dir)
    return frequent


def mine_active_user_sets(spark: SparkSession, data_dir: str, t: int = 10,
                          report_dir: str | None = None) -> DataFrame:
    """Frequent business sets over users with more than ``t`` businesses, s = max(5, ceil(N / 50))."""
    report_dir = report_dir or job_dir(spark, "active_user_sets_report", table_path(data_dir, "pair_lines"))
    pairs = filter_basket_size(_user_business(spark, data_dir), t)
    frequent, _ = mine_with_report(pairs, 50, 5, "proportional", report_dir)
    return frequent


def business_sets_report(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Report lines of the case-1 mining: equal-split candidates, then frequent sets."""
    report_dir = report_dir or job_dir(spark, "business_sets_report", table_path(data_dir, "pair_lines"))
    _, lines = mine_with_report(_user_business(spark, data_dir), 200, 5, "equal", report_dir)
    return lines


def active_user_sets_report(spark: SparkSession, data_dir: str, t: int = 10,
                            report_dir: str | None = None) -> DataFrame:
    """Report lines of the active-user mining, with chunk-proportional candidates."""
    report_dir = report_dir or job_dir(spark, "active_user_sets_report", table_path(data_dir, "pair_lines"))
    pairs = filter_basket_size(_user_business(spark, data_dir), t)
    _, lines = mine_with_report(pairs, 50, 5, "proportional", report_dir)
    return lines


def feed_basket_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support over the reviews baskets of each 2-4 item set a pairs-file user forms."""
    small = filter_basket_size(_user_business(spark, data_dir), 1, most=4)
    wanted = build_baskets(small).select("items").distinct()
    return itemset_support(nv_pairs(spark, data_dir), wanted)


# Restartable mining ---------------------------------------------------------


def _fingerprint(lines: DataFrame) -> str:
    row = lines.agg(F.count("*").alias("n"),
                    F.sum(F.pmod(F.xxhash64("line_id", "line"), F.lit(1 << 31))).alias("h")).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}".encode()).hexdigest()[:16]


def resumable_level_wise(pairs: DataFrame, s: int, state_dir: str) -> DataFrame:
    """Level-wise mining whose finished levels are Parquet tables under ``state_dir``.

    A level is written completely before the next starts; on a restart the
    committed levels are read back and mining continues after the last one.
    The result is published to ``state_dir/result`` only when complete.
    """
    spark = pairs.sparkSession
    result = f"{state_dir}/result"
    if committed(spark, result):
        return spark.read.parquet(result)

    def materialize(df: DataFrame, name: str) -> DataFrame:
        path = f"{state_dir}/{name}"
        if not committed(spark, path):
            df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    kept = spark.read.parquet(f"{state_dir}/kept") if committed(spark, f"{state_dir}/kept") else None
    finished = []
    k = 2
    while kept is not None and committed(spark, f"{state_dir}/occ{k}"):
        finished.append(spark.read.parquet(f"{state_dir}/occ{k}"))
        k += 1
    sets = [] if kept is None else [spark.read.parquet(f"{state_dir}/sets{i}") for i in range(1, k)]
    mined = level_wise(pairs, s, materialize=materialize, resume_kept=kept,
                       resume_levels=finished, resume_sets=sets)
    mined.write.mode("overwrite").parquet(result)
    return spark.read.parquet(result)


def mine_business_sets_resumable(spark: SparkSession, data_dir: str,
                                 state_dir: str | None = None) -> DataFrame:
    """mine_business_sets with durable levels, restarting after the last finished one."""
    lines = read_table(spark, data_dir, "pair_lines", ["line_id", "line"])
    if state_dir is None:
        state_dir = f"{output_root(spark)}/mine_business_sets_resumable/{_fingerprint(lines)}"
    pairs = _user_business(spark, data_dir)
    n = count_baskets_value(pairs)
    if n == 0:
        return spark.createDataFrame([], counted_schema())
    return resumable_level_wise(pairs, relative_support_value(n, 200, 5), state_dir)


def pair_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that only the pairs text or only the reviews table holds, and how often."""
    in_file = parse_pair_table(spark, data_dir).select("user_id", "business_id", F.lit("file").alias("found_in"))
    in_table = load_nv_interactions(spark, data_dir).select(
        "user_id", "business_id", F.lit("reviews").alias("found_in"))
    return (in_file.unionByName(in_table).groupBy("user_id", "business_id")
            .agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"),
                 F.count("*").alias("copies"))
            .where(F.col("found_in") == F.col("_other")).drop("_other"))
