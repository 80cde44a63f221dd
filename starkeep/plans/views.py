"""SQL access to the star: its tables and reports as temporary views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starkeep.plans import reports


def register_star_views(star: Mapping[str, DataFrame], typed: DataFrame | None = None) -> None:
    """Register each star table under its own name, the sales report as
    ``sales_detail`` and, when given, the typed messages as ``typed_messages``."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)
    detail = reports.sales_detail(star["fact_sales"], star["dim_customer"], star["dim_product"])
    detail.createOrReplaceTempView("sales_detail")
    if typed is not None:
        typed.createOrReplaceTempView("typed_messages")
