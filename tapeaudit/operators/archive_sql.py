"""Reference SQL (DuckDB dialect) for checksum, replacement, exchange-info and manifest queries.

Each constant states what one query returns over the landed tables registered as
views under their names; the test suite compares the Spark queries with them.
"""

from __future__ import annotations

from tapeaudit.schema import DAILY_INTERVALS, FUTURES_ONLY_DATASETS, INTERVALS

_HEX = "^[0-9a-fA-F]{64}$"

_DIGESTS = f"""
archives AS (
  SELECT path AS zip_path, length, CASE WHEN length > 0 THEN sha256(content) END AS actual
  FROM archive_blobs WHERE lower(path) LIKE '%.zip'
),
sidecars AS (
  SELECT left(path, length(path) - 9) AS zip_path, path AS checksum_path,
    regexp_extract(decode(content), '^\\s*(\\S*)', 1) AS token
  FROM archive_blobs WHERE path LIKE '%.CHECKSUM'
),
verified AS (
  SELECT a.zip_path,
    CASE WHEN a.length = 0 THEN 'ZIP_DOWNLOAD_FAILED'
         WHEN s.checksum_path IS NULL THEN 'MISSING_CHECKSUM'
         WHEN NOT regexp_matches(s.token, '{_HEX}') THEN 'CHECKSUM_NOT_VERIFIED'
         WHEN lower(s.token) = a.actual THEN 'CHECKSUM_OK'
         ELSE 'CHECKSUM_FAILED' END AS status,
    CASE WHEN regexp_matches(s.token, '{_HEX}') THEN lower(s.token) END AS expected,
    a.actual
  FROM archives a LEFT JOIN sidecars s USING (zip_path)
)"""

VERIFY_CHECKSUMS_SQL = f"WITH {_DIGESTS.strip()}\nSELECT zip_path, status, expected, actual FROM verified"

CHECKSUM_SUMMARY_SQL = f"""WITH {_DIGESTS.strip()}
SELECT c.category, CAST(count(v.status) AS BIGINT) AS total
FROM (VALUES ('OK', 'CHECKSUM_OK'), ('FAILED', 'CHECKSUM_FAILED'), ('MISSING', 'MISSING_CHECKSUM'),
             ('NOT_VERIFIED', 'CHECKSUM_NOT_VERIFIED'), ('NOT_VERIFIED', 'CHECKSUM_DOWNLOAD_DISABLED'),
             ('ZIP_DOWNLOAD_FAILED', 'ZIP_DOWNLOAD_FAILED')) c(category, status)
LEFT JOIN verified v ON v.status = c.status
GROUP BY c.category
"""

REPLACED_ARCHIVES_SQL = """
WITH held AS (
  SELECT path AS zip_path, regexp_extract(path, '([^/]*)$', 1) AS file_name, sha256(content) AS digest
  FROM archive_blobs WHERE lower(path) LIKE '%.zip' AND path LIKE '%/aggTrades/%'
),
entries AS (
  SELECT DISTINCT
    regexp_extract(original_checksum, '^\\s*([0-9a-fA-F]{64})\\s+(\\S+)\\s*$', 2) AS file_name,
    lower(regexp_extract(original_checksum, '^\\s*([0-9a-fA-F]{64})\\s+(\\S+)\\s*$', 1)) AS original,
    lower(regexp_extract(new_checksum, '^\\s*([0-9a-fA-F]{64})\\s+(\\S+)\\s*$', 1)) AS new
  FROM replacement_log
)
SELECT h.zip_path,
  CASE WHEN count(e.file_name) = 0 THEN 'unlisted'
       WHEN bool_or(h.digest = e.original) THEN 'stale'
       WHEN bool_or(h.digest = e.new) THEN 'current'
       ELSE 'unknown' END AS status
FROM held h LEFT JOIN entries e ON e.file_name = h.file_name AND e.file_name <> ''
GROUP BY h.zip_path
"""

_LISTINGS = """
docs AS (
  SELECT snapshot_id, market, fetched_at FROM exchange_info
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
elems AS (
  SELECT e.snapshot_id, e.market, e.fetched_at,
    unnest(range(len(json_extract(e.body, '$.symbols[*]')))) AS position,
    unnest(json_extract(e.body, '$.symbols[*]')) AS elem
  FROM exchange_info e JOIN docs d USING (snapshot_id)
),
listings AS (
  SELECT snapshot_id, market, fetched_at, CAST(position AS INTEGER) AS position,
    json_extract_string(elem, '$.symbol') AS symbol
  FROM elems WHERE json_type(elem, '$.symbol') = 'VARCHAR'
)"""

SYMBOL_UNIVERSE_SQL = f"WITH {_LISTINGS.strip()}\nSELECT snapshot_id, position, symbol FROM listings WHERE market = 'spot'"

EXCHANGE_INFO_CHANGES_SQL = f"""WITH {_LISTINGS.strip()},
sets AS (SELECT DISTINCT market, snapshot_id, symbol FROM listings),
links AS (
  SELECT market, snapshot_id, lag(snapshot_id) OVER (PARTITION BY market ORDER BY fetched_at, snapshot_id) AS prev_id
  FROM docs
)
SELECT l.market, l.snapshot_id, s.symbol, 'added' AS change
FROM links l JOIN sets s ON s.market = l.market AND s.snapshot_id = l.snapshot_id
WHERE l.prev_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sets p WHERE p.market = l.market AND p.snapshot_id = l.prev_id AND p.symbol = s.symbol)
UNION ALL
SELECT l.market, l.snapshot_id, p.symbol, 'removed'
FROM links l JOIN sets p ON p.market = l.market AND p.snapshot_id = l.prev_id
WHERE l.prev_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sets s WHERE s.market = l.market AND s.snapshot_id = l.snapshot_id AND s.symbol = p.symbol)
"""

_FUT = ", ".join(f"'{d}'" for d in FUTURES_ONLY_DATASETS)
_ALL = "[" + ", ".join(f"'{i}'" for i in INTERVALS) + "]"
_DAILY = "[" + ", ".join(f"'{i}'" for i in DAILY_INTERVALS) + "]"

_REQUEST_SYMBOLS = f"""
ok AS (
  SELECT *, CAST(requested_at AS DATE) AS as_of FROM download_requests
  WHERE market IN ('spot', 'um', 'cm') AND NOT (market = 'spot' AND dataset IN ({_FUT}))
),
{_LISTINGS.strip()},
latest AS (
  SELECT o.request_id, max_by(d.snapshot_id, (d.fetched_at, d.snapshot_id)) AS snapshot_id
  FROM ok o JOIN docs d ON d.market = o.market AND d.fetched_at <= o.requested_at
  WHERE o.symbols IS NULL GROUP BY o.request_id
),
req_symbols AS (
  SELECT DISTINCT request_id, upper(unnest(symbols)) AS symbol FROM ok WHERE symbols IS NOT NULL
  UNION
  SELECT DISTINCT l.request_id, upper(s.symbol) FROM latest l JOIN listings s USING (snapshot_id)
)"""


def _interval_rows(allowed: str) -> str:
    return f"""
  SELECT o.*, i.interval FROM ok o, LATERAL (
    SELECT unnest(CASE WHEN o.dataset IN ('trades', 'aggTrades') THEN [NULL]::VARCHAR[]
                       WHEN o.intervals IS NULL THEN {allowed}
                       ELSE list_distinct(list_filter(o.intervals, lambda x: list_contains({allowed}, x))) END) AS interval
  ) i"""


MANIFEST_MONTHLY_SQL = f"""WITH {_REQUEST_SYMBOLS.strip()},
iv AS ({_interval_rows(_ALL)}
),
expanded AS (
  SELECT iv.request_id, iv.market, iv.dataset, s.symbol, iv.interval, y.year, m.month,
    coalesce(iv.start_date, DATE '2017-01-01') AS start_d, coalesce(iv.end_date, iv.as_of) AS end_d
  FROM iv JOIN req_symbols s USING (request_id),
  LATERAL (SELECT DISTINCT unnest(coalesce(iv.years, range(2017, year(iv.as_of) + 1)::INTEGER[])) AS year) y,
  LATERAL (SELECT DISTINCT unnest(coalesce(iv.months, range(1, 13)::INTEGER[])) AS month) m
  WHERE NOT iv.skip_monthly AND iv.dates IS NULL
)
SELECT request_id, market, dataset, symbol, interval, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month
FROM expanded WHERE month BETWEEN 1 AND 12 AND make_date(year, month, 1) BETWEEN start_d AND end_d
"""

MANIFEST_DAILY_SQL = f"""WITH {_REQUEST_SYMBOLS.strip()},
iv AS ({_interval_rows(_DAILY)}
),
expanded AS (
  SELECT iv.request_id, iv.market, iv.dataset, s.symbol, iv.interval, d.day, iv.start_date, iv.end_date
  FROM iv JOIN req_symbols s USING (request_id),
  LATERAL (SELECT DISTINCT unnest(CASE WHEN iv.dates IS NOT NULL THEN iv.dates
      ELSE CAST(range(CAST(coalesce(iv.start_date, DATE '2020-01-01') AS TIMESTAMP),
                      CAST(coalesce(iv.end_date, iv.as_of) AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS DATE[]) END) AS day) d
  WHERE NOT iv.skip_daily
)
SELECT request_id, market, dataset, symbol, interval, day FROM expanded
WHERE day IS NOT NULL AND (start_date IS NULL OR day >= start_date) AND (end_date IS NULL OR day <= end_date)
"""

_PLAN = f"""
plan0 AS (
  SELECT request_id, 'monthly' AS period, market, dataset, symbol, interval, printf('%04d-%02d', year, month) AS stamp
  FROM ({MANIFEST_MONTHLY_SQL.replace('WITH ', 'WITH ', 1)})
  UNION ALL
  SELECT request_id, 'daily', market, dataset, symbol, interval, strftime(day, '%Y-%m-%d')
  FROM ({MANIFEST_DAILY_SQL})
),
plan AS (
  SELECT p.*, r.with_checksum,
    'data/' || CASE p.market WHEN 'spot' THEN 'spot' ELSE 'futures/' || p.market END || '/' || p.period || '/'
      || p.dataset || '/' || upper(p.symbol) || '/' || coalesce(p.interval || '/', '') AS directory,
    upper(p.symbol) || '-' || coalesce(p.interval, p.dataset) || '-' || p.stamp || '.zip' AS file_name
  FROM plan0 p JOIN download_requests r USING (request_id)
)"""

MANIFEST_PLAN_SQL = f"""WITH {_PLAN.strip()}
SELECT request_id, period, market, dataset, symbol, interval, stamp, file_name, directory || file_name AS path, with_checksum
FROM plan
"""

ARCHIVE_LOCATIONS_SQL = f"""WITH {_PLAN.strip()}
SELECT request_id, directory, file_name, directory || file_name AS path,
  CASE WHEN with_checksum THEN directory || file_name || '.CHECKSUM' END AS sidecar
FROM plan
"""

PENDING_ARCHIVES_SQL = f"""WITH {_PLAN.strip()}
SELECT directory || file_name AS path, min(request_id) AS request_id FROM plan
WHERE directory || file_name NOT IN (SELECT path FROM archive_blobs)
GROUP BY 1
"""
