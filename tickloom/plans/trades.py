"""Trade analytics jobs over the ``feed_ticks`` table of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import trades
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

# Reference SQL (DuckDB) over the feed_ticks table.
TRADE_BARS_SQL = r"""
WITH e AS (
  SELECT *, regexp_replace(code, '\.(SH|SZ)$', '') AS c,
         strptime(left(CAST(orig_time AS VARCHAR), 12), '%Y%m%d%H%M') AS minute
  FROM (SELECT DISTINCT * FROM feed_ticks WHERE kind = 'execution'))
SELECT c AS code, minute,
       first(price ORDER BY orig_time, channel, seq NULLS FIRST, price) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY orig_time, channel, seq NULLS FIRST, price) AS close,
       count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(sum(price * volume) AS BIGINT) AS turnover,
       sum(price * volume) / nullif(sum(volume), 0) AS vwap
FROM e GROUP BY ALL
"""

EXECUTION_QUALITY_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM feed_ticks),
e AS (SELECT row_number() OVER () AS n, * REPLACE (regexp_replace(code, '\.(SH|SZ)$', '') AS code)
      FROM f WHERE kind = 'execution'),
q AS (SELECT regexp_replace(code, '\.(SH|SZ)$', '') AS code, orig_time, recv_time,
             bid_px[1] AS bid, ask_px[1] AS ask
      FROM f WHERE kind = 'snapshot' AND bid_px[1] IS NOT NULL AND ask_px[1] IS NOT NULL),
j AS (SELECT e.*, q.orig_time AS quote_time, q.bid, q.ask, (q.bid + q.ask) / 2 AS mid
      FROM e LEFT JOIN q ON e.code = q.code AND q.orig_time <= e.orig_time
                        AND e.orig_time // 1000000000 = q.orig_time // 1000000000
      QUALIFY row_number() OVER (PARTITION BY n ORDER BY q.orig_time DESC, q.recv_time DESC,
                                                         q.bid DESC, q.ask DESC) = 1)
SELECT code, channel, seq, orig_time, price, volume, quote_time, bid, ask,
       2 * abs(price - mid) / nullif(mid, 0) * 10000 AS spread_bp,
       CASE WHEN price > mid THEN 'B' WHEN price < mid THEN 'S' END AS aggressor
FROM j
"""

RETURN_COVARIANCE_SQL = r"""
WITH e AS (SELECT regexp_replace(code, '\.(SH|SZ)$', '') AS code, orig_time, channel, seq, price,
                  orig_time // 10000000 * 2 + CAST(orig_time // 100000 % 100 >= 30 AS INT) AS slot
           FROM feed_ticks WHERE kind = 'execution' AND price > 0),
held AS (SELECT code, s.slot, last(price ORDER BY orig_time, channel NULLS FIRST, seq NULLS FIRST, price) AS price
         FROM (SELECT DISTINCT slot FROM e) s JOIN e ON e.slot <= s.slot GROUP BY ALL),
r AS (SELECT code, slot, price / lag(price) OVER (PARTITION BY code ORDER BY slot) - 1 AS r FROM held)
SELECT a.code AS asset_i, b.code AS asset_j, covar_samp(a.r, b.r) AS q, count(*) AS n
FROM r a JOIN r b ON a.slot = b.slot AND a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""


def trade_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return trades.trade_bars(read_table(spark, base_dir, "feed_ticks"))


def execution_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return trades.execution_quality(read_table(spark, base_dir, "feed_ticks"))


def return_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    ship_package(spark)
    return trades.return_covariance(read_table(spark, base_dir, "feed_ticks"))
