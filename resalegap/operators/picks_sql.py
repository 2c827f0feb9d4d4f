"""Reference SQL (DuckDB dialect) for catalogue-offer joins, picks and the worklist."""

from __future__ import annotations

from resalegap.operators.cleaning_sql import CURRENT, LATEST_FILE
from resalegap.operators.offers_sql import CURRENT_OFFERS

# Current variants with their product's fields and the style join key.
CATALOG = """
cat AS (
  SELECT v.sku_id, v.spu_id, v.size_kr, v.est_payout, v.cn_lowest, v.avg_30_day, v.total_sales,
         p.p.style_id AS style_id, p.p.brand AS brand, p.p.item_name AS item_name,
         p.p.primary_category AS primary_category, lower(rtrim(p.p.style_id)) AS style_key
  FROM var v JOIN prod p ON v.file_name = p.file_name AND v.spu_id = p.spu_id
)
"""


def _tenths_pct(numer: str, denom: str) -> str:
    """round(numer / denom * 100, 1) half away from zero, as DECIMAL(14,1)."""
    return (
        f"(sign({numer}) * sign({denom}) * ((abs({numer}) * 2000 + abs({denom})) // (2 * abs({denom}))))"
        f"::DECIMAL(18,0) * 0.1"
    )


def pick_columns(c: str = "c", o: str = "o") -> str:
    """Select list of a pick from catalogue alias ``c`` and offer alias ``o``."""
    margin = f"({o}.price - {c}.est_payout)"
    cn_margin = f"({o}.price - {c}.cn_lowest)"
    return f"""
       {c}.spu_id, {c}.style_id, {c}.brand, {c}.item_name, {c}.sku_id, {c}.size_kr, {c}.est_payout,
       {c}.cn_lowest, {c}.avg_30_day, {c}.total_sales, {o}.price AS offer_price, {o}.goods_no, {o}.in_stock,
       {margin} AS margin,
       CASE WHEN {c}.est_payout <> 0 THEN ({_tenths_pct(margin, f'{c}.est_payout')})::DECIMAL(14,1) END AS margin_pct,
       {cn_margin} AS cn_margin,
       ({_tenths_pct(cn_margin, f'{c}.cn_lowest')})::DECIMAL(14,1) AS cn_margin_pct,
       'musinsa(' || {o}.price || ') < cn_lowest(' || {c}.cn_lowest || ') * 0.85 = '
         || (({c}.cn_lowest * 85 + 50) // 100) || ' (수수료 15% 감안)' AS pick_reason"""


def pick_conditions(c: str = "c", o: str = "o") -> str:
    return (
        f"{c}.style_key IS NOT NULL AND {o}.price > 0 AND {c}.cn_lowest > 0 AND {o}.in_stock "
        f"AND coalesce({c}.size_kr, '') <> '' AND {o}.price * 100 < {c}.cn_lowest * 85"
    )


def _picks(offers: str) -> str:
    return f"""
WITH {CURRENT}, {CATALOG}, offers AS ({offers})
SELECT {pick_columns()}
FROM cat c JOIN offers o ON c.style_key = lower(rtrim(o.style_id))
WHERE {pick_conditions()}
"""


PICK_OPPORTUNITIES_SQL = _picks("SELECT * FROM offer_log")

FRESH_PICK_OPPORTUNITIES_SQL = _picks(CURRENT_OFFERS)

PICK_COUNT_SQL = f"SELECT count(*) AS picks FROM ({PICK_OPPORTUNITIES_SQL})"

CATALOG_OFFERS_SQL = f"""
WITH {CURRENT}, {CATALOG}
SELECT c.spu_id, c.sku_id, c.style_id, c.brand, c.item_name, c.size_kr, c.est_payout, c.cn_lowest,
       c.avg_30_day, c.total_sales, o.style_id AS offer_style_id, o.found, o.price AS offer_price,
       o.goods_no, o.in_stock, o.updated_at, o.seq
FROM cat c JOIN offer_log o ON c.style_key = lower(rtrim(o.style_id))
WHERE c.style_key IS NOT NULL
"""


def _watch(offers: str, ordered: bool) -> str:
    order = "ORDER BY c.spu_id, c.size_kr" if ordered else ""
    return f"""
WITH {CURRENT}, {CATALOG}, offers AS ({offers})
SELECT c.spu_id, c.style_id, c.brand, c.item_name, c.sku_id, c.size_kr, c.cn_lowest, c.est_payout,
       o.goods_no, o.price AS offer_price, o.in_stock
FROM cat c JOIN offers o ON c.style_key = lower(rtrim(o.style_id))
WHERE c.style_key IS NOT NULL AND coalesce(c.size_kr, '') <> '' AND coalesce(o.goods_no, '') <> ''
{order}
"""


WATCHLIST_SQL = _watch(CURRENT_OFFERS, ordered=True)

LOG_WATCHLIST_SQL = _watch("SELECT * FROM offer_log", ordered=False)


def _worklist(cn_lowest_min: int) -> str:
    floor = f"AND coalesce(min(cn_lowest) >= {cn_lowest_min}, false)" if cn_lowest_min > 0 else ""
    return f"""
WITH {CURRENT}, {CATALOG},
today AS (
  SELECT DISTINCT lower(rtrim(style_id)) AS style_key FROM offer_log
  WHERE (updated_at AT TIME ZONE 'UTC')::DATE = (SELECT load_date FROM latest)
)
SELECT min(style_id) AS style_id, min(brand) AS brand, min(item_name) AS item_name,
       max(total_sales) AS max_sales, min(cn_lowest) AS min_cn_lowest
FROM cat
WHERE lower(rtrim(primary_category)) = 'shoes' AND coalesce(regexp_full_match(style_id, '[A-Za-z0-9-]+'), false)
  AND style_key NOT IN (SELECT style_key FROM today)
GROUP BY style_key, lower(rtrim(brand)), lower(rtrim(item_name))
HAVING coalesce(max(total_sales) > 30, false) {floor}
ORDER BY style_id
"""


LOOKUP_WORKLIST_SQL = _worklist(0)

PRICED_LOOKUP_WORKLIST_SQL = _worklist(50000)

PICK_RUN_SQL = f"""
SELECT *, ((SELECT load_date FROM ({LATEST_FILE})) + INTERVAL 8 HOUR)::TIMESTAMP AS snapshot_at,
       (SELECT load_date FROM ({LATEST_FILE})) AS snap_date
FROM ({FRESH_PICK_OPPORTUNITIES_SQL})
"""

BRAND_PICK_SUMMARY_SQL = f"""
SELECT min(brand) AS brand, count(*) AS picks,
       ((sign(sum(cn_margin_pct * 10)) * ((abs(sum(cn_margin_pct * 10))::BIGINT * 2 + count(cn_margin_pct))
          // (2 * count(cn_margin_pct))))::DECIMAL(18,0) * 0.1)::DECIMAL(14,1) AS avg_cn_margin_pct,
       (sign(sum(offer_price)) * ((abs(sum(offer_price)) * 2 + count(offer_price)) // (2 * count(offer_price))))::BIGINT
         AS avg_price,
       (sign(sum(cn_lowest)) * ((abs(sum(cn_lowest)) * 2 + count(cn_lowest)) // (2 * count(cn_lowest))))::BIGINT
         AS avg_cn_lowest
FROM ({PICK_RUN_SQL})
GROUP BY lower(rtrim(brand))
ORDER BY picks DESC
"""
