"""Row filters, typing, first-row products and size rules on small invented rows."""

from __future__ import annotations

from resalegap.operators.cleaning import clean_export, cleaning_funnel, export_products
from resalegap.operators.sizes import size_step_counts, variant_sizes, with_sizes
from tests.conftest import export_rows


def _kept(spark, **cells):
    return clean_export(export_rows(spark, [cells])).collect()


def test_average_required_but_unparseable_kept(spark):
    assert _kept(spark, avg_30_day=None) == []
    [row] = _kept(spark, avg_30_day="-")
    assert row.avg_30_day is None


def test_bucketed_sales_rule(spark):
    assert _kept(spark, total_sales="1,500+")[0].total_sales == 1500
    assert _kept(spark, total_sales="57") == []
    assert _kept(spark, total_sales="<5") == []
    assert _kept(spark, total_sales=None) == []
    [row] = _kept(spark, total_sales=",+")
    assert row.total_sales is None
    assert _kept(spark, total_sales="  200+ ")[0].total_sales == 200


def test_category_exclusion_is_case_sensitive_and_keeps_null(spark):
    assert _kept(spark, primary_category="Underwear") == []
    assert len(_kept(spark, primary_category="underwear")) == 1
    assert len(_kept(spark, primary_category=None)) == 1


def test_spec_prefix_exclusion(spark):
    assert _kept(spark, size_spec=" A/XL") == []
    assert len(_kept(spark, size_spec="a/XL")) == 1
    assert len(_kept(spark, size_spec="SIZE A/M")) == 1
    assert len(_kept(spark, size_spec=None)) == 1


def test_price_parsing(spark):
    cases = {"KRW85,000": 85000, "KRW 85,000": 85000, " KRW85,000 ": 85000, "85000.0": None,
             "₩85,000": None, "-": None, "KRW0": 0}
    for text, want in cases.items():
        assert _kept(spark, cn_lowest=text)[0].cn_lowest == want, text


def test_load_date_from_file_name(spark):
    [row] = _kept(spark)
    assert str(row.load_date) == "2026-11-30"


def test_product_fields_come_from_first_surviving_row(spark):
    raw = export_rows(spark, [
        {"spu_id": 7, "item_name": "Dropped", "total_sales": "57"},
        {"spu_id": 7, "item_name": "Second"},
        {"spu_id": 7, "item_name": "Third"},
    ])
    [p] = export_products(clean_export(raw)).collect()
    assert p.item_name == "Second"


def test_size_rules(spark):
    raw = export_rows(spark, [
        {"size_spec": "EU 42 KR 265"},
        {"size_spec": "kr 265.5"},
        {"size_spec": "KR265"},
        {"size_spec": "265mm"},
        {"spu_id": 2, "primary_category": "Apparel", "size_spec": "SIZE 2XL"},
        {"spu_id": 3, "primary_category": "women's apparel ", "size_spec": "SIZE Free"},
        {"spu_id": 4, "primary_category": "Apparel", "size_spec": "size XL"},
        {"spu_id": 5, "primary_category": "Kids' Apparel", "size_spec": "SIZE A/M"},
        {"spu_id": 6, "primary_category": "Shoes", "size_spec": "SIZE XL"},
    ])
    clean = clean_export(raw)
    products = export_products(clean)
    got = {r.row_no: (r.size_kr, r.size_apparel) for r in variant_sizes(clean, products).collect()}
    assert got == {
        1: ("265", None), 2: ("265", None), 3: (None, None), 4: (None, None),
        5: (None, "2XL"), 6: (None, "F"), 7: (None, None), 8: (None, None), 9: (None, None),
    }
    [steps] = size_step_counts(with_sizes(clean, products)).collect()
    assert (steps.kr_set, steps.apparel_set, steps.apparel_cleared) == (2, 3, 1)


def test_funnel_counts_cumulative_rules(spark):
    raw = export_rows(spark, [
        {"avg_30_day": None}, {"total_sales": "57"}, {"primary_category": "Underwear"},
        {"size_spec": "A/XL"}, {},
    ])
    rows = {r.step: r for r in cleaning_funnel(raw).collect()}
    assert [(rows[s].rows_in, rows[s].rows_out, rows[s].removed) for s in (1, 2, 3, 4)] == [
        (5, 4, 1), (4, 3, 1), (3, 2, 1), (2, 1, 1)]
    assert rows[4].pct_removed_total == 80.0
