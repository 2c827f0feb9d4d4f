"""Pick conditions and exact margin arithmetic."""

from __future__ import annotations

from decimal import Decimal

from resalegap.operators.cleaning import clean_export, export_products
from resalegap.operators.picks import pick_opportunities
from resalegap.operators.sizes import VARIANT_COLUMNS, with_sizes
from resalegap.schemas import OFFER_LOG
from tests.conftest import export_rows


def _offer(style, price, in_stock=True, seq=1):
    return (style, True, "acme", None, "t", price, None, None, "4001", None, in_stock, None, seq)


def _pick(spark, price, cn, payout, in_stock=True, size="EU 42 KR 265"):
    def krw(v):
        return None if v is None else f"KRW{v:,}"

    raw = export_rows(spark, [{"cn_lowest": krw(cn), "est_payout": krw(payout), "size_spec": size}])
    clean = clean_export(raw)
    products = export_products(clean)
    variants = with_sizes(clean, products).select(*VARIANT_COLUMNS)
    offers = spark.createDataFrame([_offer("ab1234-001 ", price, in_stock)], OFFER_LOG)
    return pick_opportunities(products, variants, offers).collect()


def test_margin_table(spark):
    d = Decimal
    cases = [
        ((80000, 100000, 90000), (-10000, d("-11.1"), -20000, d("-20.0"))),
        ((84999, 100000, 0), (84999, None, -15001, d("-15.0"))),
        ((85008, 100010, None), (None, None, -15002, d("-15.0"))),
        ((169901, 200000, 180000), (-10099, d("-5.6"), -30099, d("-15.0"))),
        ((50000, 100000, 100), (49900, d("49900.0"), -50000, d("-50.0"))),
    ]
    for args, want in cases:
        [row] = _pick(spark, *args)
        assert (row.margin, row.margin_pct, row.cn_margin, row.cn_margin_pct) == want, args


def test_strict_inequality_and_conditions(spark):
    assert _pick(spark, 85000, 100000, 90000) == []
    assert _pick(spark, 80000, 100000, 90000, in_stock=False) == []
    assert _pick(spark, 0, 100000, 90000) == []
    assert _pick(spark, 80000, 100000, 90000, size="265mm") == []


def test_reason_text_rounds_half_up(spark):
    [row] = _pick(spark, 85008, 100010, None)
    assert row.pick_reason == "musinsa(85008) < cn_lowest(100010) * 0.85 = 85009 (수수료 15% 감안)"
