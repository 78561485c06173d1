"""Trade analytics over feed rows: price bars and the quotes behind executions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import codes, temporal
from tickloom.operators.ordered import last_known_in_bucketed_order

MINUTE = 10 ** 5  # of a time packed as yyyyMMddHHmmssSSS
BLOCK_CODES = 256
_COVARIANCE = "asset_i string, asset_j string, q double, n long"


def _executions(feed: DataFrame) -> DataFrame:
    """Distinct executions, codes without exchange suffix."""
    return feed.where(F.col("kind") == "execution").dropDuplicates() \
        .withColumn("code", codes.strip_exchange_suffix(F.col("code")))


def _packed_minute():
    return F.call_function("div", F.col("orig_time"), F.lit(MINUTE))


def trade_bars(feed: DataFrame) -> DataFrame:
    """One-minute bars per code by exchange time; the order is (orig_time, channel, seq, price)."""
    order = F.struct("orig_time", "channel", "seq", "price")
    bars = _executions(feed).groupBy("code", _packed_minute().alias("_minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"))
    return bars.select(
        "code", temporal.packed_timestamp(F.col("_minute") * MINUTE).alias("minute"), "open", "high",
        "low", "close", "trades", "volume", "turnover",
        F.try_divide("turnover", "volume").alias("vwap"))


def execution_quality(feed: DataFrame) -> DataFrame:
    """Each execution with the latest two-sided quote of its code and day, and its spread to that.

    A quote of the same time as the execution counts as known. Executions without a
    quote stay, with nulls.
    """
    quote = F.struct(F.col("orig_time").alias("time"), F.get("bid_px", F.lit(0)).alias("bid"),
                     F.get("ask_px", F.lit(0)).alias("ask"))
    quotes = feed.where(F.col("kind") == "snapshot").select(
        codes.strip_exchange_suffix(F.col("code")).alias("code"), "orig_time", "recv_time",
        quote.alias("quote"), F.lit(0).alias("after_quotes")) \
        .where("quote.bid is not null and quote.ask is not null") \
        .select("*", "quote.bid", "quote.ask")
    trades = _executions(feed).select("code", "orig_time", "recv_time", "channel", "seq", "price",
                                      "volume", F.lit(1).alias("after_quotes"))
    both = trades.unionByName(quotes, allowMissingColumns=True) \
        .withColumn("_day", temporal.packed_day_number(F.col("orig_time")))
    known = last_known_in_bucketed_order(
        both, ["code", "_day"], _packed_minute(),
        [F.col(c) for c in ("orig_time", "after_quotes", "recv_time", "bid", "ask")], "quote", "_quote")
    mid = (F.col("_quote.bid") + F.col("_quote.ask")) / 2
    return known.where("after_quotes = 1").select(
        "code", "channel", "seq", "orig_time", "price", "volume",
        F.col("_quote.time").alias("quote_time"), "_quote.bid", "_quote.ask",
        (F.try_divide(2 * F.abs(F.col("price") - mid), mid) * 10000).alias("spread_bp"),
        F.when(F.col("price") > mid, "B").when(F.col("price") < mid, "S").alias("aggressor"))


def _returns(slots: Sequence[int], prices: Sequence[float], all_slots: np.ndarray) -> np.ndarray:
    """Returns from slot to slot; a slot without a trade keeps the last price, NaN before the first."""
    order = np.argsort(slots)
    at = np.searchsorted(np.asarray(slots)[order], all_slots, side="right") - 1
    held = np.where(at >= 0, np.asarray(prices, dtype=float)[order][at], np.nan)
    return held[1:] / held[:-1] - 1


def _block_covariances(rows: pd.DataFrame, all_slots: np.ndarray) -> pd.DataFrame:
    """Covariances of the codes of one block with those of another, or of one with itself."""
    first, second = rows["first"].iloc[0], rows["second"].iloc[0]
    returns = np.stack([_returns(s, p, all_slots) for s, p in zip(rows["slots"], rows["prices"], strict=True)])
    known = ~np.isnan(returns)
    # Covariances don't depend on a shift; small numbers keep the sums exact enough.
    shift = np.where(known, returns, 0).sum(1) / np.maximum(known.sum(1), 1)
    values, known = np.where(known, returns - shift[:, None], 0), known.astype(float)
    i, j = (rows["block"] == first).to_numpy(), (rows["block"] == second).to_numpy()
    n = known[i] @ known[j].T
    sums = values[i] @ values[j].T - (values[i] @ known[j].T) * (known[i] @ values[j].T) / np.maximum(n, 1)
    wanted = n >= 2
    if first == second:
        wanted &= np.triu(np.ones_like(wanted))
    a, b = np.nonzero(wanted)
    codes_i, codes_j = rows["code"].to_numpy()[i], rows["code"].to_numpy()[j]
    return pd.DataFrame({"asset_i": codes_i[a], "asset_j": codes_j[b], "q": sums[a, b] / (n[a, b] - 1),
                         "n": n[a, b].astype("int64")})


def return_covariance(feed: DataFrame) -> DataFrame:
    """Sample covariance of half-hourly returns for every pair of codes with two common returns.

    Half hours in which nothing trades at all don't count. A code's price in one is that
    of its latest execution so far. Spark finds the last price per code and half hour;
    codes are then compared block by block, so a task holds two blocks of codes.
    """
    half_hour = F.expr(f"orig_time div {100 * MINUTE} * 2 + int(orig_time div {MINUTE} % 100 >= 30)")
    last = feed.where((F.col("kind") == "execution") & (F.col("price") > 0)).groupBy(
        codes.strip_exchange_suffix(F.col("code")).alias("code"), half_hour.alias("slot")) \
        .agg(F.max_by("price", F.struct("orig_time", "channel", "seq", "price")).alias("price"))
    # One number per half hour of trading, whatever the number of trades.
    all_slots = np.array(sorted(r.slot for r in last.select("slot").distinct().collect()), dtype="int64")
    n_blocks = -(-max(last.select("code").distinct().count(), 1) // BLOCK_CODES)
    by_code = last.groupBy("code").agg(F.collect_list(F.struct("slot", "price")).alias("p")).select(
        "code", F.col("p.slot").alias("slots"), F.col("p.price").alias("prices"),
        F.pmod(F.xxhash64("code"), F.lit(n_blocks)).alias("block"))
    pairs = by_code.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))) \
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other")
    found = pairs.groupBy("first", "second").applyInPandas(
        partial(_block_covariances, all_slots=all_slots), _COVARIANCE)
    both = F.when(F.col("asset_i") == F.col("asset_j"), F.array(F.struct("asset_i", "asset_j"))).otherwise(F.array(
        F.struct("asset_i", "asset_j"), F.struct(F.col("asset_j").alias("asset_i"), F.col("asset_i").alias("asset_j"))))
    return found.select(F.explode(both).alias("pair"), "q", "n").select("pair.*", "q", "n")
