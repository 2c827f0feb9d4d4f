"""Joining the catalogue to retail offers and picking buying opportunities.

A variant joins its product on ``spu_id`` and then retail offers on the
style code, compared ignoring case and trailing spaces; size is not a join
key.  Single-side conditions of a pick (positive prices, stock, a KR size)
are plain filters that Catalyst pushes below the join, so only candidate
rows are shuffled; the price test against the resale price is the only
cross-side condition.  All margin arithmetic is exact integer or decimal
arithmetic that rounds half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalegap.functions.text import fold_key, is_filled

# The retail price must be below this share of the resale lowest price, which
# leaves room for the resale marketplace's 15% fee.
PICK_RATIO = Decimal("0.85")

# Reason text stored with each pick; the first word names the retailer.
PICK_REASON = "musinsa({price}) < cn_lowest({cn_lowest}) * {ratio} = {threshold} (수수료 {fee}% 감안)"

CATALOG_OFFER_COLUMNS = [
    "spu_id", "sku_id", "style_id", "brand", "item_name", "size_kr", "est_payout", "cn_lowest",
    "avg_30_day", "total_sales", "offer_style_id", "found", "offer_price", "goods_no", "in_stock",
    "updated_at", "seq",
]

PICK_COLUMNS = [
    "spu_id", "style_id", "brand", "item_name", "sku_id", "size_kr", "est_payout", "cn_lowest",
    "avg_30_day", "total_sales", "offer_price", "goods_no", "in_stock", "margin", "margin_pct",
    "cn_margin", "cn_margin_pct", "pick_reason",
]

WATCH_COLUMNS = [
    "spu_id", "style_id", "brand", "item_name", "sku_id", "size_kr", "cn_lowest", "est_payout",
    "goods_no", "offer_price", "in_stock",
]


def catalog_variants(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Variants with their product's fields and the style join key."""
    prods = products.select(
        "file_name", "spu_id", "style_id", "brand", "item_name", "primary_category",
        fold_key("style_id").alias("style_key"),
    )
    return variants.join(prods, ["file_name", "spu_id"])


def offer_side(offers: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return offers.select(
        *by,
        fold_key("style_id").alias("style_key"),
        F.col("style_id").alias("offer_style_id"),
        "found",
        F.col("price").alias("offer_price"),
        "goods_no",
        "in_stock",
        "updated_at",
        "seq",
    )


def catalog_offers(products: DataFrame, variants: DataFrame, offers: DataFrame) -> DataFrame:
    """Every (variant, offer row) pair sharing a style; null styles never match."""
    cat = catalog_variants(products, variants).filter(F.col("style_key").isNotNull())
    return cat.join(offer_side(offers), "style_key").select(*CATALOG_OFFER_COLUMNS)


def _rounded_pct(numer: Column, denom: Column) -> Column:
    """round(numer / denom * 100, 1) half away from zero, exactly, as decimal(14,1).

    Integer arithmetic: tenths of a percent are floor((2000|n| + |d|) / (2|d|)),
    taken with an exact remainder so no intermediate value is rounded.
    """
    num = F.abs(numer) * 2000 + F.abs(denom)
    den = F.abs(denom) * 2
    tenths = ((num - num % den) / den).cast("bigint")
    sign = (F.signum(numer) * F.signum(denom)).cast("bigint")
    value = (tenths * sign).cast("decimal(20,0)") / 10
    return F.when(denom != 0, value.cast("decimal(14,1)"))


def with_margins(rows: DataFrame, ratio: Decimal = PICK_RATIO, reason: str = PICK_REASON) -> DataFrame:
    """Add margin columns and the reason text to joined pick rows."""
    price = F.col("offer_price")
    cn = F.col("cn_lowest")
    payout = F.col("est_payout")
    threshold = F.round(cn.cast("decimal(20,0)") * F.lit(ratio), 0).cast("bigint")
    fee = (Decimal(1) - ratio) * 100
    fee_text = format(fee.normalize(), "f")
    parts = reason.split("{")
    pieces: list[Column] = []
    values = {
        "price": price.cast("string"),
        "cn_lowest": cn.cast("string"),
        "ratio": F.lit(format(ratio, "f")),
        "threshold": threshold.cast("string"),
        "fee": F.lit(fee_text),
    }
    pieces.append(F.lit(parts[0]))
    for p in parts[1:]:
        name, rest = p.split("}", 1)
        pieces.append(values[name])
        pieces.append(F.lit(rest))
    margin = price - payout
    return rows.withColumns({
        "margin": margin,
        "margin_pct": F.when(payout != 0, _rounded_pct(margin, payout)),
        "cn_margin": price - cn,
        "cn_margin_pct": _rounded_pct(price - cn, cn),
        "pick_reason": F.concat(*pieces),
    })


def pick_conditions(ratio: Decimal = PICK_RATIO) -> tuple[Column, Column, Column]:
    """(offer-side, variant-side, cross-side) conditions of a pick."""
    offer_ok = (F.col("offer_price") > 0) & F.coalesce(F.col("in_stock"), F.lit(False))
    variant_ok = (F.col("cn_lowest") > 0) & is_filled("size_kr")
    cross = F.col("offer_price").cast("decimal(20,0)") < F.col("cn_lowest").cast("decimal(20,0)") * F.lit(ratio)
    return offer_ok, variant_ok, cross


def pick_opportunities(products: DataFrame, variants: DataFrame, offers: DataFrame,
                       ratio: Decimal = PICK_RATIO, reason: str = PICK_REASON,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """In-stock offers priced strictly below ``ratio`` times the resale lowest price.

    ``offers`` may be the whole lookup log (repeats give repeated picks) or a
    current-offers table with one row per style.  ``by`` names extra join
    columns carried by both sides, such as the day of a rebuilt history.
    """
    offer_ok, variant_ok, cross = pick_conditions(ratio)
    cat = catalog_variants(products, variants).filter(F.col("style_key").isNotNull() & variant_ok)
    off = offer_side(offers, by).filter(offer_ok)
    joined = cat.join(off, ["style_key", *by]).filter(cross)
    return with_margins(joined, ratio, reason).select(*PICK_COLUMNS, *by)


def watchlist(products: DataFrame, variants: DataFrame, offers: DataFrame) -> DataFrame:
    """Sized variants whose style has a retail listing, whatever its stock or price."""
    cat = catalog_variants(products, variants).filter(
        F.col("style_key").isNotNull() & is_filled("size_kr")
    )
    off = offer_side(offers).filter(is_filled("goods_no"))
    return cat.join(off, "style_key").select(*WATCH_COLUMNS)


def stamp_picks(picks: DataFrame, snapshot_at) -> DataFrame:
    """Stamp a pick run with its time and partition date."""
    at = F.lit(snapshot_at).cast("timestamp")
    return picks.withColumns({"snapshot_at": at, "snap_date": F.to_date(at)})
