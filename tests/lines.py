"""Hand-made order lines, customers and products for tests (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import ORDER_LINES_SCHEMA

T0 = dt.datetime(2025, 3, 3, 10, 0, 0)


def line(line_id: int, order_id: int = 1, customer_id: int = 10, product_id: int = 100, quantity: int = 1,
         unit_price: float = 10.0, discount_pct: float | None = 0.0, status: str = "completed",
         channel: str | None = "Online", order_ts: dt.datetime = T0, ingested_at: dt.datetime | None = None,
         store_id: int | None = None, line_no: int = 1) -> tuple:
    return (line_id, order_id, line_no, order_ts, customer_id, product_id, store_id, channel, status, quantity,
            unit_price, discount_pct, "someone@example.invalid", ingested_at or order_ts + dt.timedelta(hours=1),
            "landing/test.jsonl")


def lines_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ORDER_LINES_SCHEMA)


def customers_df(spark: SparkSession, rows: list[tuple[int, str, str, str]]) -> DataFrame:
    """(customer_id, full_name, segment, region)."""
    return spark.createDataFrame(rows, "customer_id long, full_name string, segment string, region string")


def products_df(spark: SparkSession, rows: list[tuple[int, str, str, float | None]]) -> DataFrame:
    """(product_id, category, department, unit_cost)."""
    full = [(pid, f"Product {pid}", cat, None, None, dep, cost, 1.0, dt.date(2020, 1, 1))
            for pid, cat, dep, cost in rows]
    return spark.createDataFrame(full, "product_id long, product_name string, category string, subcategory string, "
                                       "brand string, department string, unit_cost double, list_price double, "
                                       "launched_on date")
