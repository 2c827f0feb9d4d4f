"""Reference SQL (DuckDB dialect) for brand resolution, response selection and load checks."""

from __future__ import annotations

from resalegap.operators.brands import configured_names
from resalegap.operators.cleaning_sql import CLEAN_ROWS, CURRENT, LATEST_FILE
from resalegap.settings import CONFIGURED_BRANDS


def _values(names: list[str]) -> str:
    return ", ".join("('" + n.replace("'", "''") + "')" for n in names)


RESOLVED_BRANDS = f"""
SELECT requested, brand_id, brand_name, CASE WHEN tier = 0 THEN 'exact' ELSE 'contains' END AS match
FROM (
  SELECT r.requested, b.brand_id, b.brand_name,
         row_number() OVER (PARTITION BY r.requested
                            ORDER BY CASE WHEN lower(b.brand_name) = lower(r.requested) THEN 0 ELSE 1 END,
                                     b.list_pos) AS rn,
         CASE WHEN lower(b.brand_name) = lower(r.requested) THEN 0 ELSE 1 END AS tier
  FROM (VALUES {_values(configured_names(CONFIGURED_BRANDS))}) AS r(requested)
  JOIN brand_directory b ON contains(lower(b.brand_name), lower(r.requested))
)
WHERE rn = 1
"""

BRAND_SELECTION_SQL = RESOLVED_BRANDS

SELECTED_BRAND_ROWS_SQL = f"""
WITH clean AS ({CLEAN_ROWS}), latest AS ({LATEST_FILE}), chosen AS ({RESOLVED_BRANDS})
SELECT file_name, row_no, spu_id, sku_id, brand, style_id, size_spec, cn_lowest, total_sales
FROM clean
WHERE file_name = (SELECT file_name FROM latest) AND lower(rtrim(brand)) IN (SELECT lower(brand_name) FROM chosen)
"""

SELECTED_RESPONSES_SQL = """
WITH r AS (
  SELECT goods_no, seq, body,
         CASE WHEN contains(url, '/goods/' || goods_no || '/options') AND NOT contains(url, 'prioritized')
                   AND NOT contains(url, 'question') THEN 'options'
              WHEN contains(url, 'prioritized-inventories') THEN 'inventory' END AS kind
  FROM product_responses
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY goods_no, kind ORDER BY seq) AS rn
  FROM r WHERE kind IS NOT NULL AND json_valid(body)
)
SELECT goods_no, kind, seq, coalesce(json_extract_string(body, '$.meta.result') = 'SUCCESS', false) AS usable
FROM ranked WHERE rn = 1
"""

LOAD_RECONCILIATION_SQL = f"""
WITH {CURRENT},
names AS (
  SELECT DISTINCT file_name FROM export_files
  WHERE regexp_full_match(file_name, 'Export item search results\\d{{8}}\\.xlsx')
),
expected AS (SELECT file_name, count(*) AS n FROM ({CLEAN_ROWS}) GROUP BY file_name),
loaded AS (SELECT file_name, count(*) AS n FROM var GROUP BY file_name),
rows AS (
  SELECT names.file_name, coalesce(expected.n, 0) AS expected, coalesce(loaded.n, 0) AS loaded
  FROM names LEFT JOIN expected ON names.file_name = expected.file_name
  LEFT JOIN loaded ON names.file_name = loaded.file_name
)
SELECT file_name, expected, loaded, abs(expected - loaded) AS diff,
       abs(expected - loaded) * 100.0 / greatest(expected, 1) AS pct,
       CASE WHEN expected = 0 THEN 'skipped'
            WHEN loaded = 0 THEN 'not_loaded'
            WHEN abs(expected - loaded) <= 10 AND abs(expected - loaded) * 100.0 / greatest(expected, 1) <= 1.0
              THEN 'pass'
            ELSE 'reload' END AS status
FROM rows
"""

FRESH_EXPORT_FILE_SQL = f"""
WITH {CURRENT},
run_at AS (SELECT (load_date + INTERVAL 7 HOUR)::TIMESTAMP AS t, load_date FROM latest),
cand AS (
  SELECT path, file_name, modified_at,
         try_strptime(regexp_extract(file_name, '(\\d{{8}})\\.xlsx$', 1), '%Y%m%d')::DATE AS d
  FROM export_files WHERE regexp_full_match(file_name, 'Export item search results\\d{{8}}\\.xlsx')
)
SELECT path, file_name, modified_at,
       floor((epoch_us((SELECT t FROM run_at)) - epoch_us((modified_at AT TIME ZONE 'UTC')::TIMESTAMP)) / 1000000)::BIGINT
         AS age_seconds
FROM cand WHERE d = (SELECT load_date FROM run_at)
ORDER BY modified_at DESC, file_name DESC
LIMIT 1
"""
