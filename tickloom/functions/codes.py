"""Vendor code mappings for feed rows. Unknown codes pass through as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor side codes.
SIDE_CODES = {1: "B", 2: "S"}
# Vendor order types.
ORDER_TYPES = {1: "market", 2: "limit", 3: "best_own", 10: "cancel"}
# Vendor market numbers and the exchange codes they stand for.
MARKET_CODES = {101: "SH", 102: "SZ"}
# Exchange suffixes that may trail a security code.
CODE_SUFFIXES = (".SH", ".SZ")


def _mapped(code: Column, table: dict[int, str]) -> Column:
    lookup = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, code), code.cast("string"))


def side_code(bs_flag: Column, kind: Column | None = None, buy_no: Column | None = None,
              sell_no: Column | None = None) -> Column:
    """'B' / 'S' for vendor flags 1 / 2; other values as text; NULL stays NULL.

    For executions with flag 0 and both order numbers, the later order number
    is the aggressor: 'B' if ``buy_no > sell_no`` else 'S'.
    """
    mapped = _mapped(bs_flag, SIDE_CODES)
    if kind is None:
        return mapped
    inferred = F.when(F.col("buy_no") > F.col("sell_no"), "B").otherwise("S") \
        if buy_no is None else F.when(buy_no > sell_no, "B").otherwise("S")
    b = F.col("buy_no") if buy_no is None else buy_no
    s = F.col("sell_no") if sell_no is None else sell_no
    infer = (kind == "execution") & (bs_flag == 0) & b.isNotNull() & s.isNotNull()
    return F.when(infer, inferred).otherwise(mapped)


def order_type_code(ord_type: Column) -> Column:
    return _mapped(ord_type, ORDER_TYPES)


def market_code(market: Column) -> Column:
    return _mapped(market, MARKET_CODES)


def strict_side(bs_flag: Column) -> Column:
    """'B' for 1, 'S' for 2, otherwise NULL."""
    return F.when(bs_flag == 1, "B").when(bs_flag == 2, "S")


def strip_exchange_suffix(code: Column) -> Column:
    pattern = "(" + "|".join(s.replace(".", r"\.") for s in CODE_SUFFIXES) + ")$"
    return F.regexp_replace(code, pattern, "")
