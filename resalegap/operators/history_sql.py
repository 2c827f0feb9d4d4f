"""Reference SQL (DuckDB dialect) for workbook history, the pick backfill and the report.

Workbooks are replayed as a whole: the successful workbooks in date order
give (outgoing workbook, archive date) pairs, and each date's picks join
that day's catalogue to the current offers as of the end of that day.
"""

from __future__ import annotations

from resalegap.operators.cleaning_sql import CLEAN_ROWS, LATEST_FILE, PRODUCTS, VARIANTS
from resalegap.operators.picks_sql import pick_columns, pick_conditions
from resalegap.settings import CATALOG_LINK, OFFER_LINK

# Every workbook's catalogue, the workbooks whose loads succeed, and the archive pairs.
ALL_WORKBOOKS = f"""
clean AS ({CLEAN_ROWS}),
prod AS ({PRODUCTS}),
var AS ({VARIANTS}),
cand AS (
  SELECT DISTINCT file_name,
         strptime(regexp_extract(file_name, '(\\d{{8}})\\.xlsx$', 1), '%Y%m%d')::DATE AS d
  FROM export_files
  WHERE regexp_full_match(file_name, 'Export item search results\\d{{8}}\\.xlsx')
    AND try_strptime(regexp_extract(file_name, '(\\d{{8}})\\.xlsx$', 1), '%Y%m%d') IS NOT NULL
    AND file_name IN (SELECT file_name FROM export_rows)
),
bad AS (
  SELECT file_name FROM clean WHERE spu_id IS NULL OR sku_id IS NULL
  UNION
  SELECT file_name FROM clean WHERE sku_id IS NOT NULL GROUP BY file_name, sku_id HAVING count(*) > 1
),
ok AS (SELECT * FROM cand WHERE file_name NOT IN (SELECT file_name FROM bad)),
pairs AS (SELECT file_name, lead(d) OVER (ORDER BY d, file_name) AS archive_date FROM ok)
"""

EXPORT_HISTORY_REPLAY_SQL = f"""
WITH {ALL_WORKBOOKS}
SELECT v.sku_id, v.spu_id, v.size_spec, v.size_kr, v.size_apparel, v.sku_image, v.listing_status,
       v.avg_30_day, v.cn_lowest, v.est_payout, v.total_sales, v.file_name, p.archive_date AS load_date
FROM var v JOIN pairs p ON v.file_name = p.file_name
WHERE p.archive_date IS NOT NULL
"""

PRODUCT_HISTORY_SQL = f"""
WITH {ALL_WORKBOOKS}
SELECT pr.spu_id, p.archive_date AS load_date, pr.p.style_id AS style_id, pr.p.item_name AS item_name,
       pr.p.brand AS brand, pr.p.primary_category AS primary_category, pr.p.spu_image AS spu_image,
       pr.file_name
FROM prod pr JOIN pairs p ON pr.file_name = p.file_name
WHERE p.archive_date IS NOT NULL
"""

SNAPSHOT_COUNTS_SQL = f"""
SELECT load_date, count(*) AS rows FROM ({EXPORT_HISTORY_REPLAY_SQL})
GROUP BY load_date ORDER BY load_date DESC LIMIT 5
"""

LOAD_AUDIT_SQL = f"""
WITH {ALL_WORKBOOKS},
last AS (SELECT file_name FROM ok ORDER BY d DESC, file_name DESC LIMIT 1)
SELECT (SELECT count(*) FROM prod WHERE file_name IN (SELECT file_name FROM last)) AS products,
       (SELECT count(*) FROM var WHERE file_name IN (SELECT file_name FROM last)) AS variants,
       (SELECT count(DISTINCT archive_date) FROM pairs WHERE archive_date IS NOT NULL) AS history_dates
"""

PICK_BACKFILL_SQL = f"""
WITH {ALL_WORKBOOKS},
cat AS (
  SELECT ok.d, v.sku_id, v.spu_id, v.size_kr, v.est_payout, v.cn_lowest, v.avg_30_day, v.total_sales,
         p.p.style_id AS style_id, p.p.brand AS brand, p.p.item_name AS item_name,
         lower(rtrim(p.p.style_id)) AS style_key
  FROM var v JOIN prod p ON v.file_name = p.file_name AND v.spu_id = p.spu_id
  JOIN ok ON v.file_name = ok.file_name
),
known AS (
  SELECT ok.d, o.*, lower(rtrim(o.style_id)) AS style_key,
         row_number() OVER w AS rn, max(o.updated_at) OVER (PARTITION BY ok.d, lower(rtrim(o.style_id))) AS max_u
  FROM ok JOIN offer_log o ON (o.updated_at AT TIME ZONE 'UTC')::DATE <= ok.d
  WINDOW w AS (PARTITION BY ok.d, lower(rtrim(o.style_id)) ORDER BY o.found DESC, o.updated_at DESC, o.seq DESC)
),
o AS (SELECT * FROM known WHERE rn = 1)
SELECT {pick_columns()},
       (c.d + INTERVAL 12 HOUR)::TIMESTAMP AS snapshot_at, c.d AS snap_date
FROM cat c JOIN o ON c.d = o.d AND c.style_key = o.style_key
WHERE {pick_conditions()}
"""

BRAND_DAILY_PICKS_SQL = f"""
WITH picks AS ({PICK_BACKFILL_SQL})
SELECT snap_date, min(brand) AS brand, count(*) AS picks,
       ((sign(sum(cn_margin_pct * 10)) * ((abs(sum(cn_margin_pct * 10))::BIGINT * 2 + count(cn_margin_pct))
          // (2 * count(cn_margin_pct))))::DECIMAL(18,0) * 0.1)::DECIMAL(14,1) AS avg_cn_margin_pct,
       (sign(sum(offer_price)) * ((abs(sum(offer_price)) * 2 + count(offer_price)) // (2 * count(offer_price))))::BIGINT
         AS avg_price
FROM picks GROUP BY snap_date, lower(rtrim(brand))
"""

PICK_HISTORY_COUNTS_SQL = f"""
SELECT snap_date, count(*) AS rows FROM ({PICK_BACKFILL_SQL}) GROUP BY snap_date ORDER BY snap_date DESC
"""

REPORT_ROWS_SQL = f"""
WITH picks AS ({PICK_BACKFILL_SQL}),
names AS (SELECT DISTINCT goods_no, product_name FROM offer_log WHERE goods_no IS NOT NULL)
SELECT DISTINCT p.spu_id, p.style_id, p.brand, p.item_name, p.size_kr, p.est_payout, p.cn_lowest, p.avg_30_day,
       p.total_sales, p.offer_price, p.goods_no, p.in_stock, p.snap_date, n.product_name AS offer_name
FROM picks p LEFT JOIN names n ON p.goods_no = n.goods_no
"""

_CATALOG_PREFIX, _CATALOG_SUFFIX = CATALOG_LINK.split("{style_id}")
_OFFER_PREFIX, _OFFER_SUFFIX = OFFER_LINK.split("{goods_no}")

REPORT_FEED_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}),
f AS (
  SELECT coalesce(spu_id, 0) AS spu_id, coalesce(style_id, '') AS style_id, coalesce(brand, '') AS brand,
         coalesce(item_name, '') AS item_name, coalesce(size_kr, '') AS size_kr,
         coalesce(est_payout, 0) AS est_payout, coalesce(cn_lowest, 0) AS cn_lowest,
         coalesce(avg_30_day, 0) AS avg_30_day, coalesce(total_sales, 0) AS total_sales,
         coalesce(offer_price, 0) AS offer_price, coalesce(goods_no, '') AS goods_no,
         coalesce(in_stock, false) AS in_stock, coalesce(offer_name, '') AS offer_name,
         strftime(snap_date, '%Y-%m-%d') AS snap_date
  FROM r
)
SELECT spu_id, style_id, brand, item_name, size_kr, est_payout, cn_lowest, avg_30_day, total_sales, offer_price,
       goods_no, in_stock, offer_name,
       substring(CASE WHEN offer_name <> '' THEN offer_name ELSE item_name END, 1, 50) AS display_name,
       snap_date,
       '{_CATALOG_PREFIX}' || style_id || '{_CATALOG_SUFFIX}' AS catalog_link,
       '{_OFFER_PREFIX}' || goods_no || '{_OFFER_SUFFIX}' AS offer_link
FROM f
"""

REPORT_BRANDS_SQL = f"SELECT DISTINCT brand FROM ({REPORT_FEED_SQL}) ORDER BY brand::BLOB"

REPORT_FILTER_SQL = f"""
SELECT spu_id, style_id, brand, item_name, size_kr, offer_price, goods_no, display_name, snap_date
FROM ({REPORT_FEED_SQL})
WHERE snap_date = strftime((SELECT max(load_date) FROM ({LATEST_FILE})) - INTERVAL 1 DAY, '%Y-%m-%d')
  AND brand = 'Korvane'
  AND (contains(lower(style_id), 'glide') OR contains(lower(item_name), 'glide'))
"""

PICK_MARGIN_BANDS_SQL = f"""
SELECT snap_date, min(brand) AS brand, (floor(cn_margin_pct / 5) * 5)::INTEGER AS band_start, count(*) AS picks,
       (sign(sum(offer_price)) * ((abs(sum(offer_price)) * 2 + count(offer_price)) // (2 * count(offer_price))))::BIGINT
         AS avg_price
FROM ({PICK_BACKFILL_SQL})
GROUP BY snap_date, lower(rtrim(brand)), floor(cn_margin_pct / 5)
"""

OPPORTUNITY_WINDOWS_SQL = """
WITH rows AS (
  SELECT *, in_stock AND offer_price > 0 AND cn_lowest > 0 AND offer_price * 100 < cn_lowest * 85 AS is_open
  FROM (SELECT DISTINCT ON (seq) * FROM price_observations)
  WHERE cn_lowest IS NOT NULL AND offer_price IS NOT NULL AND in_stock IS NOT NULL
),
runs AS (
  SELECT *, lead(observed_at) OVER w AS next_at, count(*) FILTER (WHERE NOT is_open) OVER w AS run
  FROM rows WINDOW w AS (PARTITION BY sku_id ORDER BY observed_at, seq)
),
ranked AS (
  SELECT *, count(*) OVER w AS observations, min(offer_price - cn_lowest) OVER w AS best_cn_margin,
         row_number() OVER (w ORDER BY observed_at, seq) AS rn,
         last_value(next_at) OVER (w ORDER BY observed_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_next
  FROM runs WHERE is_open WINDOW w AS (PARTITION BY sku_id, run)
)
SELECT seq, sku_id, spu_id, style_id, brand, size_kr, goods_no, observed_at AS opened_at, last_next AS closed_at,
       observations, best_cn_margin
FROM ranked WHERE rn = 1
"""

PICK_RATIO_BACKTEST_SQL = f"""
WITH {ALL_WORKBOOKS},
cat AS (
  SELECT ok.d, v.sku_id, v.size_kr, v.cn_lowest, lower(rtrim(p.p.style_id)) AS style_key
  FROM var v JOIN prod p ON v.file_name = p.file_name AND v.spu_id = p.spu_id JOIN ok ON v.file_name = ok.file_name
),
known AS (
  SELECT ok.d, o.*, lower(rtrim(o.style_id)) AS style_key,
         row_number() OVER (PARTITION BY ok.d, lower(rtrim(o.style_id)) ORDER BY o.found DESC, o.updated_at DESC, o.seq DESC) AS rn
  FROM ok JOIN offer_log o ON (o.updated_at AT TIME ZONE 'UTC')::DATE <= ok.d
),
later AS (
  SELECT load_date, sku_id, arg_min({{'v': est_payout}}, row_no).v AS payout
  FROM ({CLEAN_ROWS}) WHERE sku_id IS NOT NULL GROUP BY load_date, sku_id
),
picks AS (
  SELECT c.cn_lowest, o.price, nullif(l.payout, 0) AS payout
  FROM cat c JOIN known o ON o.rn = 1 AND c.d = o.d AND c.style_key = o.style_key
  LEFT JOIN later l ON l.sku_id = c.sku_id AND l.load_date = c.d + 7
  WHERE o.in_stock AND o.price > 0 AND c.cn_lowest > 0 AND trim(c.size_kr) <> ''
)
SELECT r.ratio::DECIMAL(3,2) AS ratio, count(p.price) AS picks, count(p.payout) AS settled,
       count(*) FILTER (WHERE p.payout > p.price) AS profitable, coalesce(sum(p.payout - p.price), 0)::BIGINT AS profit
FROM (SELECT unnest([0.70, 0.75, 0.80, 0.85, 0.90, 0.95, 1.00]) AS ratio) r
LEFT JOIN picks p ON p.price * 100 < p.cn_lowest * (r.ratio * 100)::BIGINT
GROUP BY r.ratio
"""
