"""Streaming jobs end in the same state as their batch counterparts."""

import os

import duckdb
from pyspark.sql import functions as F
from cobasket.streaming import jobs


MONTHLY_COUNTS = """
    SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
           count(*), count(DISTINCT user_id)
    FROM '{}/reviews.parquet'
    WHERE business_id IS NOT NULL
      AND ingested_at < date_trunc('month', review_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY
    GROUP BY 1, 2"""


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stream_dedup_keeps_each_delivery_once(spark, data_root, out_dir):
    d = small(data_root)
    got = jobs.stream_review_dedup(spark, d, out_dir)
    reviews = spark.read.parquet(os.path.join(d, "reviews.parquet"))
    assert got.count() == reviews.select("review_id", "ingested_at").distinct().count()
    assert got.select("review_id", "ingested_at").distinct().count() == got.count()


def test_monthly_counts_match_a_batch_definition(spark, data_root, out_dir):
    d = small(data_root)
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.stream_monthly_business_counts(spark, d, out_dir).collect()}
    want = duckdb.sql(MONTHLY_COUNTS.format(d)).fetchall()
    assert got == {(r[0], r[1]): (r[2], r[3]) for r in want}


def test_running_reviewer_counts(spark, data_root, out_dir):
    d = small(data_root)
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.stream_business_reviewers(spark, d, out_dir).collect()}
    want = duckdb.sql(f"""
        SELECT business_id, count(*), count(DISTINCT user_id), max(ingested_at)
        FROM '{d}/reviews.parquet' WHERE business_id IS NOT NULL GROUP BY 1""").fetchall()
    assert got == {r[0]: (r[1], r[2], r[3]) for r in want}


def test_monthly_pairs_match_a_batch_definition(spark, data_root, out_dir):
    d = os.path.join(data_root, "sf0.01")
    got = {tuple(r) for r in jobs.stream_monthly_frequent_pairs(spark, d, out_dir, min_support=2).collect()}
    want = duckdb.sql(f"""
        WITH r AS (
            SELECT DISTINCT CAST(date_trunc('month', review_date) AS DATE) AS month, user_id, business_id
            FROM '{d}/reviews.parquet'
            WHERE user_id IS NOT NULL AND business_id IS NOT NULL
              AND ingested_at < date_trunc('month', review_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY
              AND business_id IN (SELECT business_id FROM '{d}/businesses.parquet' WHERE state = 'NV'))
        SELECT a.month, a.business_id, b.business_id, count(*)
        FROM r a JOIN r b ON a.month = b.month AND a.user_id = b.user_id AND a.business_id < b.business_id
        GROUP BY 1, 2, 3 HAVING count(*) >= 2""").fetchall()
    assert got == {tuple(r) for r in want}


def land_in_parts(source, target, order):
    """The reviews of ``source`` as one file per quarter of arrivals, landing in ``order``."""
    reviews = duckdb.sql(f"SELECT *, ntile(4) OVER (ORDER BY ingested_at) AS part FROM '{source}/reviews.parquet'")
    os.makedirs(f"{target}/reviews.parquet")
    for i, part in enumerate(order):
        path = f"{target}/reviews.parquet/part-{i}.parquet"
        duckdb.sql(f"SELECT * EXCLUDE part FROM reviews WHERE part = {part}").write_parquet(path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # a file stream reads the oldest file first


def forget_last_commit(out):
    """Make the next run repeat the last batch, as after a stop just before its commit."""
    commits = f"{out}/_checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_files_that_land_out_of_order_lose_no_row(spark, data_root, out_dir):
    source, d = small(data_root), f"{out_dir}/in"
    land_in_parts(source, d, [4, 1, 3, 2])
    counts = {(r[0], r[1]): (r[2], r[3]) for r in duckdb.sql(MONTHLY_COUNTS.format(source)).fetchall()}
    deliveries = duckdb.sql(f"SELECT DISTINCT review_id, ingested_at FROM '{source}/reviews.parquet'").fetchall()
    for _ in range(2):  # the second run repeats the last batch
        got = jobs.stream_monthly_business_counts(spark, d, f"{out_dir}/counts", files_per_batch=1).collect()
        assert len(got) == len(counts)
        assert {(r.business_id, r.month): (r.reviews, r.users) for r in got} == counts
        kept = jobs.stream_review_dedup(spark, d, f"{out_dir}/dedup", files_per_batch=1)
        assert sorted((r.review_id, r.ingested_at) for r in kept.collect()) == sorted(deliveries)
        forget_last_commit(f"{out_dir}/counts")
        forget_last_commit(f"{out_dir}/dedup")


def test_only_final_months_are_published_from_a_live_feed(spark, data_root, out_dir):
    source, d = small(data_root), f"{out_dir}/in"
    land_in_parts(source, d, [1, 2, 3, 4])
    got = jobs.stream_monthly_business_counts(spark, d, f"{out_dir}/counts", input_complete=False, files_per_batch=1)
    want = duckdb.sql(f"""
        SELECT * FROM ({MONTHLY_COUNTS.format(source)})
        WHERE month + INTERVAL 1 MONTH + INTERVAL 37 DAY <= (SELECT max(ingested_at) FROM '{source}/reviews.parquet')
        """).fetchall()
    assert want and {tuple(r) for r in got.select("business_id", "month", "reviews", "users").collect()} == set(want)


def test_reviewer_counts_survive_a_repeated_batch(spark, data_root, out_dir):
    source, d = small(data_root), f"{out_dir}/in"
    land_in_parts(source, d, [2, 1, 4, 3])
    first = {tuple(r) for r in jobs.stream_business_reviewers(spark, d, f"{out_dir}/t", files_per_batch=1).collect()}
    forget_last_commit(f"{out_dir}/t")
    assert first == {tuple(r) for r in jobs.stream_business_reviewers(spark, d, f"{out_dir}/t").collect()}
    assert sum(r[1] for r in first) == duckdb.sql(
        f"SELECT count(business_id) FROM '{source}/reviews.parquet'").fetchall()[0][0]
