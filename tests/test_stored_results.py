"""Jobs run twice without a folder of their own keep one table or report."""

import os

import pytest

from cobasket.plans import reviews
from cobasket.session import job_dir, output_root
from cobasket.sources.tables import table_path


def test_a_second_report_replaces_the_first(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        lines = reviews.frequent_sets_report(spark, data_dir).orderBy("line_no").collect()
    folder = job_dir(spark, "frequent_sets_report", table_path(data_dir, "reviews"))
    assert folder.startswith(output_root(spark))
    assert [r.value for r in spark.read.text(folder).collect()] == [r.line for r in lines]
