"""The price monitor's per-key state machine and its alert text.

For each watched product size the monitor keeps the last stored state
(resale lowest price, retail price, stock and the observation time).  An
observation older than the stored state is skipped; otherwise it is
compared with the state, prices with nulls as 0 and stock null-safe, and
any difference stores a new state.  The first observation of a key stores
a baseline.  Whether a row is skipped depends on which earlier rows were
stored, so each key's rows are walked in arrival order; ``KeyWalker`` is
that walk, shared by the batch replay and the streaming monitor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the alert parts: resale lowest price, the retailer's price, stock.
CN_LABEL = "CN최저가"
PRICE_LABEL = "무신사가"
STOCK_LABEL = "재고"
ARROW = "→"


@dataclass
class State:
    snapshot_at: object
    cn_lowest: int
    offer_price: int
    in_stock: bool | None
    seq: int


class KeyWalker:
    """Walks one key's observations in arrival order.

    ``observe`` returns None for a skipped row, otherwise the row's outcome:
    (stored, first_seen, cn_changed, price_changed, stock_changed,
    old_cn_lowest, old_offer_price, old_in_stock).
    """

    def __init__(self, state: State | None = None):
        self.state = state

    def observe(self, observed_at, cn_lowest, offer_price, in_stock, seq):
        cn = 0 if cn_lowest is None else int(cn_lowest)
        price = 0 if offer_price is None else int(offer_price)
        prev = self.state
        if prev is None:
            self.state = State(observed_at, cn, price, in_stock, seq)
            return (True, True, False, False, False, None, None, None)
        if observed_at < prev.snapshot_at:
            return None
        cn_changed = cn != prev.cn_lowest
        price_changed = price != prev.offer_price
        stock_changed = in_stock is not prev.in_stock and in_stock != prev.in_stock
        stored = cn_changed or price_changed or stock_changed
        if stored:
            self.state = State(observed_at, cn, price, in_stock, seq)
        return (stored, False, cn_changed, price_changed, stock_changed,
                prev.cn_lowest, prev.offer_price, prev.in_stock)


def _amount(c: Column) -> Column:
    return F.format_number(c, 0)


def _yes_no(c: Column) -> Column:
    return F.when(c, F.lit("Y")).otherwise(F.lit("N"))


def alert_message(brand: Column, style_id: Column, size_kr: Column,
                  cn_changed: Column, old_cn: Column, new_cn: Column,
                  price_changed: Column, old_price: Column, new_price: Column,
                  stock_changed: Column, old_stock: Column, new_stock: Column) -> Column:
    """'brand style (size) | CN최저가 old→new | 무신사가 old→new | 재고 Y→N'."""
    parts = F.array(
        F.when(cn_changed, F.concat(F.lit(CN_LABEL + " "), _amount(old_cn), F.lit(ARROW), _amount(new_cn))),
        F.when(price_changed, F.concat(F.lit(PRICE_LABEL + " "), _amount(old_price), F.lit(ARROW),
                                       _amount(new_price))),
        F.when(stock_changed, F.concat(F.lit(STOCK_LABEL + " "), _yes_no(old_stock), F.lit(ARROW),
                                       _yes_no(new_stock))),
    )
    subject = F.concat_ws(" ", brand, style_id, F.concat(F.lit("("), size_kr, F.lit(")")))
    return F.concat(subject, F.lit(" | "), F.array_join(parts, " | "))
