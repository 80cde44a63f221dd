"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import os

from starkeep.__main__ import job_names, main


def test_cli_writes_job_result(spark, test_data_dir, scratch):
    assert {"fact_sales", "table_counts", "stream_topic_to_star"} <= set(job_names())
    out = os.path.join(scratch, "counts")
    main(["table_counts", os.path.join(test_data_dir, "sf0.001"), "--out", out])
    rows = dict(map(tuple, spark.read.parquet(out).collect()))
    assert set(rows) == {"dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "fact_sales"}
    assert rows["fact_sales"] > 0
