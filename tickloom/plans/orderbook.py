"""Order-book jobs over the ``order_log`` and ``fill_log`` tables of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import orderbook as ob
from tickloom.operators import quotes
from tickloom.session import run_dir, ship_package
from tickloom.sources.tables import read_table

# Expiry is judged at this event time (wall clock, no zone).
EXPIRY_AS_OF = dt.datetime(2026, 3, 4, 12, 0, 0)
EXPIRY_AS_OF_MS = int((EXPIRY_AS_OF - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


# Reference SQL (DuckDB) for the flag decoding, over the order_log table.
ORDER_FLAGS_SQL = """
SELECT seq, symbol, id, condition,
       (condition & 1) <> 0 AS is_buy, (condition & 2) <> 0 AS aon,
       (condition & 4) <> 0 AS ioc, (condition & 8) <> 0 AS stop_loss,
       (condition & 16) <> 0 AS take_profit, (condition & 32) <> 0 AS trailing,
       (condition & 64) <> 0 AS hidden, (op = 0 AND price = 0) AS is_market
FROM (SELECT DISTINCT * FROM order_log)
"""


def _logs(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "fill_log")


def order_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.order_flags(read_table(spark, base_dir, "order_log"))


def order_amend(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.amended_orders(read_table(spark, base_dir, "order_log"))


def order_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the status table and the dead-letter table; return the status table."""
    orders, fills = _logs(spark, base_dir)
    out = run_dir(spark, "order_ledger")
    ob.order_ledger(orders, fills).write.mode("error").parquet(f"{out}/status")
    ob.order_dead_letters(orders, fills).write.mode("error").parquet(f"{out}/dead_letter")
    return spark.read.parquet(f"{out}/status")


def order_expiry(spark: SparkSession, base_dir: str) -> DataFrame:
    orders, fills = _logs(spark, base_dir)
    return ob.expired_orders(orders, fills, EXPIRY_AS_OF, EXPIRY_AS_OF_MS)


def order_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.order_priority(*_logs(spark, base_dir))


def marketable_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.marketable_orders(*_logs(spark, base_dir))


def fill_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.fill_allocation(*_logs(spark, base_dir))


def book_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.book_depth(*_logs(spark, base_dir))


def bbo_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best bid and offer of each symbol whenever they change."""
    ship_package(spark)
    return quotes.bbo_changes(*_logs(spark, base_dir))
