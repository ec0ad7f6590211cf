"""Structured Streaming versions of the extraction and the review counts.

Every job reads a table as a file stream, keeps its progress and state in its
output folder, and writes what a micro-batch adds to a folder of its own
(named by batch id, overwritten on replay).  A job stopped at any point and
started again with the same folder therefore neither loses nor repeats a row.
The functions run the stream to the end of the available input
(``availableNow``) and return the output table.

Rows may arrive in any order.  Lateness is judged by ``ingested_at``, never by
the batch a row happens to come in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.mining import level_wise
from cobasket.plans.common import state_interactions
from cobasket.plans.feed_jobs import state_pairs
from cobasket.session import fresh_output_dir
from cobasket.sources.pair_text import read_pair_text
from cobasket.sources.review_feed import parsed_rows, quarantined_rows, with_parsed
from cobasket.sources.sinks import (path_exists, read_latest, write_next_version, write_pair_csv,
                                    write_quarantine)
from cobasket.sources.tables import read_table, table_path

LATE_AFTER_MONTH_END = "30 days"
# A month is published this long after its last row may arrive, to wait for
# files that land out of order.  Rows that come later still correct it.
ARRIVAL_DISORDER = "7 days"
FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table of ``data_dir`` read as a file stream.

    The table may be one file or a folder of part files.  The path is a
    pattern that only the table's own name fits, so files that land later are
    picked up by the next trigger.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str, output_mode: str = "append") -> None:
    """Run ``handler(batch, batch_id)`` over every available micro-batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:010d}"


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of all batch folders below ``root``, with their ``batch`` number."""
    schema = f"{schema}, batch int"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# Extraction -----------------------------------------------------------------


def stream_state_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Continuous NV extraction: feed lines in, headed CSV pairs and quarantine out."""
    out = out_dir or fresh_output_dir(spark, "stream_state_pairs")
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = with_parsed(batch).cache()
        write_quarantine(quarantined_rows(marked), _batch_dir(f"{out}/quarantine", batch_id))
        pairs = state_pairs(parsed_rows(marked), businesses, "NV").select("user_id", "business_id")
        write_pair_csv(pairs, _batch_dir(f"{out}/pairs", batch_id))
        marked.unpersist()

    lines = stream_table(spark, data_dir, "review_lines").select("line_id", "file_name", "line")
    run_batches(lines, handle, f"{out}/_checkpoint")
    return read_pair_text(spark, f"{out}/pairs", header="user_id,business_id", recursive=True)


# Deduplication ----------------------------------------------------------------


def stream_review_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Drop re-delivered copies (same review_id and ingested_at), keeping edits.

    The output is stored by month of arrival.  A micro-batch is compared with
    the stored rows of its own months only, so the work does not grow with the
    history, and a copy is recognised however late it comes.
    """
    out = out_dir or fresh_output_dir(spark, "stream_review_dedup")
    reviews = stream_table(spark, data_dir, "reviews", files_per_batch)
    keys = ["review_id", "ingested_at"]

    def stored() -> DataFrame:
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in reviews.schema)
        return _read_batches(spark, f"{out}/rows", f"{types}, arrival_month date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(keys).withColumn("arrival_month", F.trunc("ingested_at", "month")).persist()
        months = [r[0] for r in batch.select("arrival_month").distinct().collect()]
        earlier = stored().where((F.col("batch") < batch_id) & F.col("arrival_month").isin(months))
        (batch.join(earlier.select(*keys), keys, "left_anti").hint("rebalance", "arrival_month")
         .write.mode("overwrite").partitionBy("arrival_month").parquet(_batch_dir(f"{out}/rows", batch_id)))
        batch.unpersist()

    run_batches(reviews, handle, f"{out}/_checkpoint")
    return stored().select(*reviews.columns)


# Month windows closed by arrival time ---------------------------------------


def _month_close():
    """The instant from which on a row of ``month`` arrives too late to count."""
    return F.add_months("month", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER_MONTH_END}")


def counted_month_rows(reviews: DataFrame) -> DataFrame:
    """Rows with a business that arrive before their month's end plus 30 days.

    Adds ``month``, the first day of the month of writing (UTC).
    """
    return (reviews.where(F.col("business_id").isNotNull())
            .withColumn("month", F.trunc("review_date", "month"))
            .where(F.col("ingested_at") < _month_close()))


def _publish_months(spark: SparkSession, reviews: DataFrame, out: str,
                    counted: Callable[[DataFrame], DataFrame], held_schema: str,
                    summary: Callable[[DataFrame], DataFrame], summary_schema: str,
                    input_complete: bool) -> DataFrame:
    """Hold the rows of every month and publish ``summary`` of a month once it is final.

    ``counted`` picks the rows that a batch adds, with their ``month``; they
    are stored by month below ``out``.  A month is final when the latest
    arrival seen so far lies ``ARRIVAL_DISORDER`` past its close.  If a batch
    brings rows of a month published before, the month is published again,
    and readers take its newest version.  With ``input_complete`` (a finished
    table replayed as a stream) the months that are still open count as final
    in the returned table; they are not published.
    """
    held, clock, months = f"{out}/held", f"{out}/clock", f"{out}/months"
    final_at = _month_close() + F.expr(f"INTERVAL {ARRIVAL_DISORDER}")

    def held_rows() -> DataFrame:
        return _read_batches(spark, held, f"{held_schema}, month date")

    def latest_arrival(last_batch: int | None = None):
        seen = _read_batches(spark, clock, "arrived timestamp_ntz")
        if last_batch is not None:
            seen = seen.where(F.col("batch") <= last_batch)
        # before the first row, no month is final
        latest = seen.agg(F.max("arrived").cast("string")).first()[0] or "0001-01-01 00:00:00"
        return F.lit(latest).cast("timestamp_ntz")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (counted(batch).hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
         .parquet(_batch_dir(held, batch_id)))
        (batch.agg(F.max("ingested_at").cast("timestamp_ntz").alias("arrived"))
         .write.mode("overwrite").parquet(_batch_dir(clock, batch_id)))
        batch.unpersist()
        before, now = latest_arrival(batch_id - 1), latest_arrival(batch_id)
        rows = held_rows().where(F.col("batch") <= batch_id)
        touched = [r[0] for r in rows.where(F.col("batch") == batch_id).select("month").distinct().collect()]
        due = rows.where((final_at <= now) & ((final_at > before) | F.col("month").isin(touched)))
        if not due.isEmpty():
            summary(due).write.mode("overwrite").parquet(_batch_dir(months, batch_id))

    run_batches(reviews, handle, f"{out}/_checkpoint")
    published = _read_batches(spark, months, summary_schema)
    summary_columns = [c for c in published.columns if c != "batch"]
    newest = published.groupBy("month").agg(F.max("batch").alias("batch"))
    result = published.join(newest, ["month", "batch"], "left_semi").select(*summary_columns)
    if input_complete:
        result = result.unionByName(summary(held_rows().where(final_at > latest_arrival())))
    return result


def stream_monthly_business_counts(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None, input_complete: bool = True,
                                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Reviews and distinct reviewers per business and month, published once a month is final."""
    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("business_id", "month").agg(
            F.count("*").alias("reviews"), F.countDistinct("user_id").alias("users"))

    return _publish_months(
        spark, stream_table(spark, data_dir, "reviews", files_per_batch),
        out_dir or fresh_output_dir(spark, "stream_monthly_business_counts"),
        lambda batch: counted_month_rows(batch).select("business_id", "user_id", "month"),
        "business_id string, user_id string",
        counts, "business_id string, month date, reviews bigint, users bigint", input_complete)


def stream_monthly_frequent_pairs(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None, min_support: int = 5,
                                  input_complete: bool = True,
                                  files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Nevada business pairs in at least 5 users' baskets of one month, per final month."""
    businesses = read_table(spark, data_dir, "businesses", ["business_id", "state"])

    def interactions(batch: DataFrame) -> DataFrame:
        return (state_interactions(counted_month_rows(batch), businesses, extra=["month"])
                .select(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item"), "month")
                .distinct())

    def pairs(rows: DataFrame) -> DataFrame:
        mined = level_wise(rows.drop("batch"), min_support, by=["month"], max_size=2).where(F.col("size") == 2)
        return mined.select("month", F.get("items", F.lit(0)).alias("business_a"),
                            F.get("items", F.lit(1)).alias("business_b"), "support")

    return _publish_months(
        spark, stream_table(spark, data_dir, "reviews", files_per_batch),
        out_dir or fresh_output_dir(spark, "stream_monthly_frequent_pairs"),
        interactions, "basket_id string, item string",
        pairs, "month date, business_a string, business_b string, support bigint", input_complete)


# Running totals updated in place --------------------------------------------


def stream_business_reviewers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running reviews, distinct reviewers and last arrival per business.

    State is the (business, user) pairs seen so far, kept by Spark's own
    deduplication, so a hot business's reviewers are spread over all tasks.  Each micro-batch turns its deltas
    into a new version of the result table (versions are complete tables,
    replaced atomically), so the table is current after every batch.
    """
    out = out_dir or fresh_output_dir(spark, "stream_business_reviewers")
    table = f"{out}/table"
    reviews = (stream_table(spark, data_dir, "reviews", files_per_batch)
               .where(F.col("business_id").isNotNull())
               .select("business_id", "user_id", "ingested_at"))
    new_reviewers = (reviews.select("business_id", "user_id").where(F.col("user_id").isNotNull()).dropDuplicates()
                     .select("business_id", F.lit(0).alias("rows"), F.lit(1).alias("new_user"),
                             F.lit(None).cast("timestamp_ntz").alias("last_ingested_at")))
    deltas = reviews.select("business_id", F.lit(1).alias("rows"), F.lit(0).alias("new_user"),
                            F.col("ingested_at").cast("timestamp_ntz").alias("last_ingested_at")).unionByName(new_reviewers)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("business_id").agg(
            F.sum("rows").alias("_r"),
            F.sum("new_user").alias("_u"),
            F.max("last_ingested_at").alias("_l"))
        # a batch that is replayed must not build on what its first run wrote
        current = read_latest(spark, table, before=batch_id + 1)
        if current is None:
            merged = delta.select("business_id", F.col("_r").alias("reviews"),
                                  F.col("_u").alias("reviewers"),
                                  F.col("_l").alias("last_ingested_at"))
        else:
            merged = current.join(delta, "business_id", "full_outer").select(
                "business_id",
                (F.coalesce("reviews", F.lit(0)) + F.coalesce("_r", F.lit(0))).alias("reviews"),
                (F.coalesce("reviewers", F.lit(0)) + F.coalesce("_u", F.lit(0))).alias("reviewers"),
                F.greatest("last_ingested_at", "_l").alias("last_ingested_at"))
        write_next_version(merged.select("business_id", F.col("reviews").cast("long"),
                                         F.col("reviewers").cast("long"), "last_ingested_at"),
                           table, batch_id + 1)

    run_batches(deltas, handle, f"{out}/_checkpoint")
    latest = read_latest(spark, table)
    if latest is None:
        return spark.createDataFrame(
            [], "business_id string, reviews bigint, reviewers bigint, last_ingested_at timestamp_ntz")
    return latest
