"""Readers and writers: the raw pairs text, the JSON feed and the CSV sink."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from cobasket.sources.pair_text import parse_pair_lines, read_pair_text
from cobasket.sources.sinks import write_pair_csv


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_awkward_pair_lines(spark):
    lines = ["user_id,business_id", "1,007", "2,", '3,"x,y"', "4, a", "6,b,c", "user_id,business_id"]
    got = [(r["user_id"], r["business_id"]) for r in parse_pair_lines(lines_df(spark, lines)).orderBy("line_id").collect()]
    assert got == [("1", "007"), ("2", ""), ("3", '"x'), ("4", " a"), ("6", "b")]


@pytest.mark.parametrize("bad", ["5", ""])
def test_line_without_comma_fails(spark, bad):
    with pytest.raises(Exception):
        parse_pair_lines(lines_df(spark, ["user_id,business_id", "1,2", bad])).collect()


def test_csv_round_trip_and_refusal(spark, out_dir):
    df = spark.createDataFrame([("u1", " b"), ("u2", ""), ("u3", "b ")], "user_id string, business_id string")
    path = os.path.join(out_dir, "pairs")
    write_pair_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "u1, b\n" in text and "u2,\n" in text and '"' not in text
    back = sorted((r["user_id"], r["business_id"]) for r in read_pair_text(spark, path, header="user_id,business_id").collect())
    assert back == [("u1", " b"), ("u2", ""), ("u3", "b ")]
    bad = spark.createDataFrame([("u1", "a,b")], "user_id string, business_id string")
    with pytest.raises(Exception):
        write_pair_csv(bad, os.path.join(out_dir, "bad"))
