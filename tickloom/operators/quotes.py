"""Best bid and offer of a book after every event, from order histories.

The events that change a price level are numbered per symbol and cut into blocks. Within
a block, its own changes are swept in one small task. Levels that a block does not touch
keep their quantity over a range of blocks; the best of them is a range maximum: each
range is split into dyadic ranges, which keep only their best level, and a block looks at
the dyadic ranges around it. So neither a busy symbol nor a deep book meets in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.flags import CONDITION_BITS
from tickloom.operators.orderbook import fold_histories, folded_events, order_histories
from tickloom.operators.ordered import bucketed_running
from tickloom.sources.tables import stored

BLOCK_EVENTS = 1024
_QUOTE = ("bid_px", "bid_qty", "ask_px", "ask_qty")
_SWEPT = ("symbol string, block long, src int, seq long, ts timestamp_ntz, "
          + ", ".join(f"{c} long" for c in _QUOTE) + ", changed boolean, opens boolean, closes boolean")


def level_changes(order_log: DataFrame, fill_log: DataFrame) -> DataFrame:
    """``symbol, ts, src, seq, is_buy, moves``: events that change visible limit levels.

    ``moves`` holds the price and the change in quantity of one or two levels. ``src`` is 0
    for orders and 1 for fills.
    """
    events = folded_events(fold_histories(order_histories(order_log, fill_log))).select("symbol", F.col("o").alias("e")) \
        .where(F.col("e.cond").bitwiseAND(CONDITION_BITS["hidden"]) == 0)
    after, before = F.col("e.open"), F.col("e.prev_open")
    same = F.array(F.struct(F.col("e.price").alias("price"), (after - before).alias("qty")))
    moved = F.array(F.struct(F.col("e.prev_price").alias("price"), (-before).alias("qty")),
                    F.struct(F.col("e.price").alias("price"), after.alias("qty")))
    moves = F.filter(F.when(F.col("e.price") == F.col("e.prev_price"), same).otherwise(moved),
                     lambda m: (m["price"] != 0) & (m["qty"] != 0))
    return events.select("symbol", "e.ts", "e.src", "e.seq", (F.col("e.cond").bitwiseAND(CONDITION_BITS["is_buy"]) != 0).alias("is_buy"),
                         moves.alias("moves")).where(F.size("moves") > 0)


def _best(side: str) -> Column:
    """Order of levels: the higher bid, the lower ask."""
    return F.when(F.col(side), F.col("price")).otherwise(-F.col("price"))


def untouched_best(levels: DataFrame, n_blocks: int) -> DataFrame:
    """``symbol, is_buy, block, price, after``: the best level that each block doesn't touch.

    ``levels`` has a row for each level and block that changes it, with the quantity ``after``
    it and the ``next`` block that changes the level again.
    """
    sizes = range(max(1, n_blocks.bit_length()))
    low, high = F.col("block") + 1, F.coalesce("next", F.lit(n_blocks))

    def parts(size: int) -> list[Column]:
        # Of the ranges of 2 ** size blocks, those at either end that no larger range covers.
        first, last = F.shiftright(low + ((1 << size) - 1), size), F.shiftright(high, size)
        return [F.when((first < last) & (edge % 2 == 1), F.struct(F.lit(size).alias("size"), at.alias("at")))
                for edge, at in ((first, first), (last, last - 1))]

    ranges = levels.where((F.col("after") > 0) & (low < high)).select(
        "symbol", "is_buy", "price", "after", F.explode(F.array_compact(F.array(*[p for s in sizes for p in parts(s)]))).alias("r"))
    tops = ranges.groupBy("symbol", "is_buy", "r").agg(F.max(F.struct(_best("is_buy").alias("best"), "price", "after")).alias("top"))
    around = levels.select("symbol", "block").distinct().select(
        "symbol", "block", F.explode(F.array(*[
            F.struct(F.lit(s).alias("size"), F.shiftright("block", s).alias("at")) for s in sizes])).alias("r"))
    return around.join(tops, ["symbol", "r"]).groupBy("symbol", "is_buy", "block").agg(F.max("top").alias("top")) \
        .select("symbol", "is_buy", "block", "top.price", F.col("top.after").alias("before"))


def _sweep(levels: pa.Table) -> pa.Table:
    """Best bid and offer after each event of a block, as far as they change, and at its ends."""
    levels = levels.combine_chunks()
    is_buy, price, before = (levels[c].to_numpy() for c in ("is_buy", "price", "before"))
    lists = levels["moves"].chunk(0)
    bounds, moves = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
    place, change = moves.field("place").to_numpy(), moves.field("qty").to_numpy()
    n = int(place.max()) + 1
    quote = np.zeros((4, n), np.int64)
    for row in np.argsort(np.where(is_buy, price, -price), kind="stable"):
        px, qty = quote[:2] if is_buy[row] else quote[2:]
        own = slice(bounds[row], bounds[row + 1])
        starts = [0, *place[own].tolist(), n]
        held = before[row] + np.concatenate([[0], np.cumsum(change[own])])
        for start, stop, quantity in zip(starts[:-1], starts[1:], held.tolist(), strict=True):
            if quantity > 0:
                px[start:stop], qty[start:stop] = price[row], quantity
    changed = np.append(False, (quote[:, 1:] != quote[:, :-1]).any(axis=0))
    kept = np.flatnonzero(changed | np.isin(np.arange(n), (0, n - 1)))
    event = np.zeros(n, np.int64)
    event[place] = np.arange(len(place))
    columns = [pa.array(np.full(len(kept), levels[c][0].as_py()), t) for c, t in (("symbol", pa.string()), ("block", pa.int64()))]
    columns += [moves.field(c).take(pa.array(event[kept])) for c in ("src", "seq", "ts")]
    columns += [pa.array(q[kept]) for q in quote] + [pa.array(changed[kept]), pa.array(kept == 0), pa.array(kept == n - 1)]
    return pa.table(columns, names=["symbol", "block", "src", "seq", "ts", *_QUOTE, "changed", "opens", "closes"])


def bbo_changes(order_log: DataFrame, fill_log: DataFrame) -> DataFrame:
    """The best bid and offer of every symbol whenever price or quantity of either changes.

    Events of a symbol are ordered by time, orders before fills, then number. Hidden and
    market orders don't show. An empty side has nulls.
    """
    changes = stored(level_changes(order_log, fill_log), "level-changes")
    placed = bucketed_running(changes, ["symbol"], F.date_trunc("minute", "ts"), [F.col("ts"), F.col("src"), F.col("seq")],
                              index_name="place")
    rows = placed.select("symbol", "ts", "src", "seq", "is_buy", (F.col("place") - 1).cast("long").alias("place"), F.inline("moves"))
    in_block = F.sort_array(F.collect_list(F.struct((F.col("place") % BLOCK_EVENTS).alias("place"), "qty", "src", "seq", F.col("ts").alias("ts"))))
    levels = rows.groupBy("symbol", "is_buy", "price", F.floor(F.col("place") / BLOCK_EVENTS).alias("block")) \
        .agg(F.sum("qty").alias("change"), in_block.alias("moves"))
    of_level = Window.partitionBy("symbol", "is_buy", "price").orderBy("block")
    after = F.sum("change").over(of_level.rowsBetween(Window.unboundedPreceding, 0))
    levels = stored(levels.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))
                    .withColumn("next", F.lead("block").over(of_level)), "levels")
    n_blocks = (levels.agg(F.max("block")).first()[0] or 0) + 1

    touched = levels.select("symbol", "is_buy", "block", "price", "before", "moves")
    swept = stored(touched.unionByName(untouched_best(levels, n_blocks).withColumn(
        "moves", F.array().cast(levels.schema["moves"].dataType))).groupBy("symbol", "block").applyInArrow(_sweep, _SWEPT), "quotes")
    ends = swept.where("closes").select("symbol", (F.col("block") + 1).alias("block"), *[F.col(c).alias(f"last_{c}") for c in _QUOTE])
    differs = F.array(*_QUOTE) != F.array(*[F.coalesce(f"last_{c}", F.lit(0)) for c in _QUOTE])
    return swept.join(ends, ["symbol", "block"], "left").where(F.col("changed") | (F.col("opens") & differs)).select(
        "symbol", F.when(F.col("src") == 0, "order").otherwise("fill").alias("source"), F.col("seq").alias("event_seq"), "ts",
        *[F.nullif(c, F.lit(0)).alias(c) for c in _QUOTE])
