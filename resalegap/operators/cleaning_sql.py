"""Reference SQL (DuckDB dialect) for the cleaning and catalogue queries.

Each constant states what a query returns over the landed tables, written
independently of the DataFrame code, so tests can compare the two.  Table
names are the landed tables' names.  Text is trimmed with an explicit
pattern, integers are recognised by pattern before casting, and rounding
is done in integer arithmetic, so the SQL does not depend on engine
defaults.
"""

from __future__ import annotations


def trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def integer(x: str, typ: str = "BIGINT") -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+$') THEN TRY_CAST({t} AS {typ}) END)"


def price(x: str) -> str:
    return integer(f"replace(replace({x}, 'KRW', ''), ',', '')")


def sales(x: str) -> str:
    return integer(f"regexp_replace({x}, '[,+]', '', 'g')")


BUCKETED = f"coalesce(regexp_matches({trimmed('total_sales')}, '^[0-9,]+\\+$'), false)"

KEEP_AVERAGE = "avg_30_day IS NOT NULL"
KEEP_SALES = BUCKETED
KEEP_CATEGORY = "primary_category IS DISTINCT FROM 'Underwear'"
KEEP_SPEC = f"NOT coalesce(starts_with({trimmed('size_spec')}, 'A/'), false)"

CLEAN_ROWS = f"""
SELECT file_name, row_no,
       try_strptime(regexp_extract(file_name, '(\\d{{8}})\\.[^.]*$', 1), '%Y%m%d')::DATE AS load_date,
       spu_id, style_id, item_name, brand, primary_category, spu_image, sku_id, size_spec, sku_image,
       {integer('listing_status', 'INTEGER')} AS listing_status,
       {price('avg_30_day')} AS avg_30_day,
       {price('cn_lowest')} AS cn_lowest,
       {price('est_payout')} AS est_payout,
       {sales('total_sales')} AS total_sales
FROM export_rows
WHERE {KEEP_AVERAGE} AND {KEEP_SALES} AND {KEEP_CATEGORY} AND {KEEP_SPEC}
"""

CLEAN_EXPORT_SQL = CLEAN_ROWS

LATEST_FILE = """
SELECT path, file_name, strptime(regexp_extract(file_name, '(\\d{8})\\.xlsx$', 1), '%Y%m%d')::DATE AS load_date
FROM export_files
WHERE regexp_full_match(file_name, 'Export item search results\\d{8}\\.xlsx')
ORDER BY regexp_extract(file_name, '(\\d{8})\\.xlsx$', 1) DESC
LIMIT 1
"""

LATEST_EXPORT_FILE_SQL = LATEST_FILE

PRODUCTS = """
SELECT file_name, spu_id, min(load_date) AS load_date,
       arg_min({'style_id': style_id, 'item_name': item_name, 'brand': brand,
                'primary_category': primary_category, 'spu_image': spu_image}, row_no) AS p
FROM clean WHERE spu_id IS NOT NULL GROUP BY file_name, spu_id
"""

EXPORT_PRODUCTS_SQL = f"""
WITH clean AS ({CLEAN_ROWS}), prod AS ({PRODUCTS})
SELECT file_name, spu_id, load_date, p.style_id AS style_id, p.item_name AS item_name, p.brand AS brand,
       p.primary_category AS primary_category, p.spu_image AS spu_image
FROM prod
"""

SIZED = """
SELECT c.*, nullif(regexp_extract(c.size_spec, '(?i)KR\\s+([0-9]+)', 1), '') AS size_kr,
       CASE WHEN lower(rtrim(p.p.primary_category)) IN ('apparel', 'women''s apparel', 'kids'' apparel')
            THEN nullif(regexp_extract(c.size_spec, 'SIZE\\s+([A-Z0-9]+)', 1), '') END AS apparel_run,
       p.p.primary_category AS product_category
FROM clean c LEFT JOIN prod p ON c.file_name = p.file_name AND c.spu_id = p.spu_id
"""

VARIANTS = f"""
SELECT *, CASE WHEN apparel_run = 'A' OR lower(rtrim(product_category)) = 'underwear' THEN NULL
               ELSE apparel_run END AS size_apparel
FROM ({SIZED})
"""

VARIANT_SIZES_SQL = f"""
WITH clean AS ({CLEAN_ROWS}), prod AS ({PRODUCTS}), var AS ({VARIANTS})
SELECT file_name, row_no, sku_id, spu_id, size_spec, size_kr, size_apparel, sku_image, listing_status,
       avg_30_day, cn_lowest, est_payout, total_sales
FROM var
"""

# The current catalogue: the newest workbook's clean rows, products and variants, or none if its keys are refused.
CURRENT = f"""
latest AS ({LATEST_FILE}),
refused AS (
  SELECT file_name FROM ({CLEAN_ROWS}) GROUP BY file_name
  HAVING count(*) <> count(DISTINCT sku_id) OR count(*) <> count(spu_id)
),
clean AS (
  SELECT * FROM ({CLEAN_ROWS})
  WHERE file_name = (SELECT file_name FROM latest) AND file_name NOT IN (SELECT file_name FROM refused)
),
prod AS ({PRODUCTS}),
var AS ({VARIANTS})
"""

DAILY_CATALOG_LOAD_SQL = f"""
WITH {CURRENT}
SELECT sku_id, spu_id, size_spec, size_kr, size_apparel, sku_image, listing_status, avg_30_day, cn_lowest,
       est_payout, total_sales, file_name, load_date
FROM var
"""

SIZE_COVERAGE_SQL = f"""
WITH {CURRENT}
SELECT count(*) AS total, count(size_kr) AS kr, count(size_apparel) AS apparel,
       count(*) FILTER (WHERE size_kr IS NULL AND size_apparel IS NULL) AS neither
FROM var
"""

SIZE_STEP_COUNTS_SQL = f"""
WITH {CURRENT}
SELECT count(size_kr) AS kr_set, count(apparel_run) AS apparel_set,
       count(*) FILTER (WHERE apparel_run IS NOT NULL AND size_apparel IS NULL) AS apparel_cleared
FROM var
"""

UNSIZED_SAMPLES_SQL = f"""
WITH {CURRENT}
SELECT v.sku_id, v.spu_id, v.size_spec, p.p.item_name AS item_name, p.p.primary_category AS primary_category
FROM var v JOIN prod p ON v.file_name = p.file_name AND v.spu_id = p.spu_id
WHERE v.size_kr IS NULL AND v.size_apparel IS NULL
ORDER BY v.sku_id
LIMIT 5
"""

CLEANING_FUNNEL_SQL = f"""
WITH c AS (
  SELECT file_name, count(*) AS n0,
         count(*) FILTER (WHERE {KEEP_AVERAGE}) AS n1,
         count(*) FILTER (WHERE {KEEP_AVERAGE} AND {KEEP_SALES}) AS n2,
         count(*) FILTER (WHERE {KEEP_AVERAGE} AND {KEEP_SALES} AND {KEEP_CATEGORY}) AS n3,
         count(*) FILTER (WHERE {KEEP_AVERAGE} AND {KEEP_SALES} AND {KEEP_CATEGORY} AND {KEEP_SPEC}) AS n4
  FROM export_rows GROUP BY file_name
)
SELECT file_name, s.step, s.rule, s.rows_in, s.rows_out, s.rows_in - s.rows_out AS removed,
       (n0 - n4) * 100.0 / n0 AS pct_removed_total
FROM c, LATERAL (VALUES (1, 'average', n0, n1), (2, 'sales', n1, n2), (3, 'category', n2, n3),
                        (4, 'spec', n3, n4)) AS s(step, rule, rows_in, rows_out)
"""

BRAND_COUNTS_SQL = f"""
SELECT brand, count(*) AS rows FROM export_rows
WHERE {KEEP_AVERAGE} AND {KEEP_SALES} AND brand IS NOT NULL GROUP BY brand
"""

CATEGORY_COUNTS_SQL = f"""
SELECT primary_category, count(*) AS rows FROM export_rows
WHERE {KEEP_AVERAGE} AND {KEEP_SALES} AND primary_category IS NOT NULL GROUP BY primary_category
"""

SALES_TEXT_COUNTS_SQL = f"""
SELECT total_sales, count(*) AS rows, {BUCKETED} AS bucketed
FROM export_rows WHERE total_sales IS NOT NULL
GROUP BY total_sales
ORDER BY rows DESC, total_sales::BLOB
LIMIT 30
"""

EXPORT_KEY_VIOLATIONS_SQL = f"""
WITH clean AS ({CLEAN_ROWS}),
ids AS (
  SELECT file_name, 'null_id' AS kind, count(*) AS bad_rows, NULL::BIGINT AS distinct_skus
  FROM clean WHERE spu_id IS NULL OR sku_id IS NULL GROUP BY file_name
),
orphans AS (
  SELECT c.file_name, 'orphan_variant' AS kind, count(*) AS bad_rows, NULL::BIGINT AS distinct_skus
  FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM clean p WHERE p.spu_id IS NOT NULL AND p.file_name = c.file_name
                    AND p.spu_id = c.spu_id)
  GROUP BY c.file_name
),
dups AS (
  SELECT file_name, 'duplicate_sku' AS kind, sum(n) AS bad_rows, count(*) AS distinct_skus
  FROM (SELECT file_name, sku_id, count(*) AS n FROM clean WHERE sku_id IS NOT NULL
        GROUP BY file_name, sku_id HAVING count(*) > 1)
  GROUP BY file_name
)
SELECT * FROM ids UNION ALL SELECT * FROM orphans UNION ALL SELECT * FROM dups
"""

EXPORT_PRICE_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_ROWS}),
first AS (
  SELECT sku_id, arg_min({{'spu_id': spu_id, 'load_date': load_date, 'cn_lowest': cn_lowest,
                          'est_payout': est_payout}}, row_no) AS r
  FROM clean WHERE sku_id IS NOT NULL GROUP BY file_name, sku_id
),
seq AS (
  SELECT sku_id, r.spu_id AS spu_id, r.load_date AS load_date, r.cn_lowest AS cn_lowest,
         r.est_payout AS est_payout,
         lag(r.load_date) OVER w AS prev_load_date, lag(r.cn_lowest) OVER w AS prev_cn_lowest,
         lag(r.est_payout) OVER w AS prev_est_payout
  FROM first WINDOW w AS (PARTITION BY sku_id ORDER BY r.load_date)
)
SELECT sku_id, spu_id, load_date, prev_load_date, prev_cn_lowest, cn_lowest, prev_est_payout, est_payout
FROM seq
WHERE prev_load_date IS NOT NULL
  AND (cn_lowest IS DISTINCT FROM prev_cn_lowest OR est_payout IS DISTINCT FROM prev_est_payout)
"""

LOAD_STATUS_SQL = f"""
WITH {CURRENT},
skus AS (SELECT file_name, count(*) AS n FROM var GROUP BY file_name),
spus AS (SELECT file_name, count(*) AS n FROM prod GROUP BY file_name)
SELECT f.path, f.file_name, coalesce(skus.n, 0) AS sku_count, coalesce(spus.n, 0) AS spu_count,
       coalesce(skus.n, 0) > 0 AS loaded
FROM export_files f LEFT JOIN skus ON f.file_name = skus.file_name LEFT JOIN spus ON f.file_name = spus.file_name
"""

EXPORT_ROWS_STREAM_SQL = f"""
SELECT file_name, row_no, load_date, spu_id, sku_id, style_id, brand, primary_category, size_spec,
       avg_30_day, cn_lowest, est_payout, total_sales
FROM ({CLEAN_ROWS})
"""


def _profile_sql() -> str:
    from resalegap.schemas import EXPORT_ROWS

    parts = []
    for i, f in enumerate(EXPORT_ROWS.fields, start=1):
        distinct = f"count(DISTINCT {f.name})" if i <= 10 else "NULL::BIGINT"
        parts.append(
            f"SELECT {i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
            f"count(*) AS row_count, count(*) - count({f.name}) AS null_count, count({f.name}) AS non_null_count, "
            f"{distinct} AS distinct_count FROM export_rows"
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_PROFILE_SQL = _profile_sql()
