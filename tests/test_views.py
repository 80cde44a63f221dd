"""The star and its sales report through SQL."""

from __future__ import annotations

import os

from starkeep import jobs
from starkeep.plans.views import register_star_views


def test_sql_views(spark, test_data_dir):
    data_dir = os.path.join(test_data_dir, "sf0.01")
    register_star_views(jobs.star_tables(spark, data_dir))
    expected = sorted(map(tuple, jobs.sales_detail(spark, data_dir).collect()))
    assert sorted(map(tuple, spark.sql("SELECT * FROM sales_detail").collect())) == expected
    counts = dict(map(tuple, jobs.table_counts(spark, data_dir).collect()))
    assert spark.sql("SELECT count(*) FROM dim_store").first()[0] == counts["dim_store"]
