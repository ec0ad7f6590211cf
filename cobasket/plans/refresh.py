"""Taking in a review feed and telling what it changed among the frequent business sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.mining import reliable_checkpoint
from cobasket.operators.support import itemset_support
from cobasket.plans.common import mine_relative, state_interactions, user_business_pairs
from cobasket.plans.feed_jobs import MERGED_COLUMNS, REVIEW_COLUMNS, latest_versions, merge_feed
from cobasket.plans.pair_text_jobs import mine_with_report
from cobasket.session import job_dir
from cobasket.sources.review_feed import parsed_rows, quarantined_rows, read_review_lines, with_parsed
from cobasket.sources.sinks import read_latest, write_next_version, write_quarantine
from cobasket.sources.tables import read_table, table_path


def compare_sets(before: DataFrame, after: DataFrame, pairs_before: DataFrame, pairs_after: DataFrame) -> DataFrame:
    """(items, size, support_before, support_after, change) of every set frequent on either side.

    A set that is frequent on one side only is counted in full on the other.
    """
    def supports(frequent: DataFrame, other: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        missing = other.select("items").join(frequent.select("items"), "items", "left_anti")
        counted = itemset_support(pairs, missing).select("items", "support", F.lit(False).alias(f"frequent_{name}"))
        return (frequent.select("items", "support", F.lit(True).alias(f"frequent_{name}")).unionByName(counted)
                .withColumnRenamed("support", f"support_{name}"))

    both = supports(before, after, pairs_before, "before").join(
        supports(after, before, pairs_after, "after"), "items", "full_outer")
    was, remains = (F.coalesce(f"frequent_{name}", F.lit(False)) for name in ("before", "after"))
    return both.select(
        "items", F.size("items").alias("size"),
        *[F.coalesce(f"support_{name}", F.lit(0)).cast("long").alias(f"support_{name}") for name in ("before", "after")],
        F.when(was & remains, "kept").when(was, "gone").otherwise("new").alias("change"))


def refresh_business_sets(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the feed into the stored reviews, mine again and return what changed.

    Both sides use s = max(5, ceil(N / 200)) for their own N baskets.  The table
    starts from the latest version of each review.  Malformed lines go to
    ``<table_dir>_quarantine`` and the report of the sets now frequent to
    ``<table_dir>_report``.  The merged table is published last, so a job that
    stops earlier starts over from the same reviews.
    """
    table = table_dir or job_dir(spark, "refreshed_reviews", table_path(data_dir, "reviews"))
    current = read_latest(spark, table)
    if current is None:
        current = latest_versions(read_table(spark, data_dir, "reviews", REVIEW_COLUMNS))
    marked = with_parsed(read_review_lines(spark, data_dir))
    write_quarantine(quarantined_rows(marked), f"{table}_quarantine")
    merged = merge_feed(current, parsed_rows(marked)).select(*MERGED_COLUMNS)
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])
    pairs_before, pairs_after = (reliable_checkpoint(user_business_pairs(state_interactions(rows, businesses)))
                                 for rows in (current, merged))
    before = mine_relative(pairs_before, 200, 5)
    after, _ = mine_with_report(pairs_after, 200, 5, "equal", f"{table}_report")
    changes = reliable_checkpoint(compare_sets(before, after, pairs_before, pairs_after))
    write_next_version(merged, table)
    return changes
