"""File-to-file jobs: JSON review dumps to a pairs CSV, and a pairs CSV to a report.

``extract`` reads JSON-lines files of reviews and businesses with declared
schemas (a malformed line fails the job), keeps reviews of businesses whose
state equals ``state`` exactly and writes a headed, unquoted CSV folder of
(user_id, business_id).  ``mine`` reads such CSV text (every header line
dropped, fields split at commas, nothing trimmed), mines case 1 or case 2
with an absolute support, optionally over users with more than ``t`` items,
and writes the candidates-and-frequent report as one text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cobasket.operators.baskets import extract_interactions
from cobasket.operators.report import write_report
from cobasket.plans.pipelines import mine_active_users, mine_items_by_user, mine_users_by_item
from cobasket.sources.pair_text import read_pair_text
from cobasket.sources.review_feed import read_json_lines
from cobasket.sources.sinks import write_pair_csv

REVIEW_KEYS = StructType([StructField("user_id", StringType()), StructField("business_id", StringType())])
BUSINESS_KEYS = StructType([StructField("business_id", StringType()), StructField("state", StringType())])


def extract(spark: SparkSession, reviews_path: str, businesses_path: str, output_path: str,
            state: str = "NV") -> DataFrame:
    """Write the (user, business) pairs of businesses in ``state`` and return them."""
    reviews = read_json_lines(spark, reviews_path, REVIEW_KEYS)
    businesses = read_json_lines(spark, businesses_path, BUSINESS_KEYS)
    pairs = (extract_interactions(reviews, businesses, "business_id", "user_id", "state", state)
             .where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()))
    write_pair_csv(pairs, output_path)
    return pairs


def mine(spark: SparkSession, case: int, support: int, input_path: str, output_path: str,
         threshold: int | None = None, header: str | None = None) -> DataFrame:
    """Mine the pairs text at ``input_path`` and write the report to ``output_path``.

    ``case`` 1 mines sets of businesses over users, 2 sets of users over
    businesses; with ``threshold`` only users with more than that many
    businesses count (case 1 only).
    """
    if case not in (1, 2):
        raise ValueError("case must be 1 or 2")
    if support < 1:
        raise ValueError("support must be at least 1")
    rows = read_pair_text(spark, input_path, header=header)
    if threshold is not None:
        if case != 1:
            raise ValueError("the basket-size threshold applies to case 1")
        frequent, lines = mine_active_users(rows, threshold, support, with_report=True)
    elif case == 1:
        frequent, lines = mine_items_by_user(rows, support, with_report=True)
    else:
        frequent, lines = mine_users_by_item(rows, support, with_report=True)
    write_report(lines, output_path)
    return frequent
