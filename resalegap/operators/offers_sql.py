"""Reference SQL (DuckDB dialect) for the current-offers and stock queries."""

from __future__ import annotations

OFFER_FIELDS = (
    "style_id, found, brand, link, product_name, price, original_price, discount_rate, goods_no, sizes, in_stock"
)

# One row per style key: the latest found lookup, else the latest lookup,
# with the key's latest update time.
CURRENT_OFFERS = f"""
SELECT style_key, {OFFER_FIELDS}, max_updated_at AS updated_at, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY style_key ORDER BY found DESC, updated_at DESC, seq DESC) AS rn,
         max(updated_at) OVER (PARTITION BY style_key) AS max_updated_at
  FROM (SELECT *, lower(rtrim(style_id)) AS style_key FROM offer_log)
)
WHERE rn = 1
"""

CURRENT_OFFER_UPSERT_SQL = CURRENT_OFFERS

OFFER_PRICE_CHANGES_SQL = """
WITH found AS (
  SELECT DISTINCT ON (seq) lower(rtrim(style_id)) AS style_key, seq, updated_at, goods_no, price, in_stock
  FROM offer_log WHERE found
),
w AS (
  SELECT *, lag(price) OVER o AS prev_price, lag(in_stock) OVER o AS prev_in_stock, lag(seq) OVER o AS prev_seq
  FROM found WINDOW o AS (PARTITION BY style_key ORDER BY updated_at, seq)
)
SELECT style_key, seq, updated_at, goods_no, prev_price, price, prev_in_stock, in_stock
FROM w
WHERE prev_seq IS NOT NULL AND (price IS DISTINCT FROM prev_price OR in_stock IS DISTINCT FROM prev_in_stock)
"""

STOCK_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_OFFERS}), f AS (SELECT * FROM cur WHERE found)
SELECT style_key, goods_no,
       coalesce(len(list_filter(sizes, lambda e: e.available)) > 0, false) AS in_stock,
       coalesce(array_to_string(list_slice(list_transform(list_filter(sizes, lambda e: e.available), lambda e: e.size), 1, 5),
                                ', '), '') AS first_available,
       coalesce(len(list_filter(sizes, lambda e: e.available = false)), 0)::INTEGER AS sold_out,
       coalesce(len(list_filter(sizes, lambda e: e.available IS NULL)), 0)::INTEGER AS unknown,
       coalesce(len(sizes), 0)::INTEGER AS options
FROM f
"""

OFFER_SIZE_STOCK_SQL = f"""
WITH cur AS ({CURRENT_OFFERS})
SELECT style_key, goods_no, (u.pos - 1)::INTEGER AS pos, u.e.size AS size, u.e.available AS available
FROM cur, LATERAL (SELECT unnest(sizes) AS e, generate_subscripts(sizes, 1) AS pos) AS u
WHERE found AND sizes IS NOT NULL
"""

LOOKUP_MISS_STREAKS_SQL = """
WITH u AS (SELECT DISTINCT ON (seq) *, lower(rtrim(style_id)) AS style_key FROM offer_log),
m AS (SELECT *, max(CASE WHEN found THEN updated_at END) OVER (PARTITION BY style_key) AS last_found FROM u)
SELECT style_key, min(style_id) AS style_id, count(*) AS lookups,
       count(*) FILTER (WHERE NOT found AND (last_found IS NULL OR updated_at > last_found)) AS misses_since_found,
       max(last_found) AS last_found_at, max(updated_at) AS last_lookup_at
FROM m GROUP BY style_key
"""
