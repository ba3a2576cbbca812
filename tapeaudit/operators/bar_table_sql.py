"""Reference SQL (DuckDB dialect) for the clean bar table and what is built on it."""

from __future__ import annotations

from tapeaudit.operators.archive_sql import _DIGESTS, _PLAN
from tapeaudit.operators.audit_sql import _OHLC_ERR, _STEP_CASE, ALL_RECORDS_CTE, BAR_RECORDS_CTE
from tapeaudit.operators.trade_sql import TRADES_CTE
from tapeaudit.schema import DAILY_INTERVALS

_VALUES = "open, high, low, close, volume, quote_volume, trades, taker_base_volume, taker_quote_volume"

_CLEAN = f"""{ALL_RECORDS_CTE.strip()},
accepted AS (
  SELECT *, NOT regexp_matches(file_name, '-[0-9][0-9]-[0-9][0-9](-part[0-9]+)?[.](?i:csv)$') AS monthly FROM typed
  WHERE NOT malformed AND open_us <= 9223372036854775 AND NOT {_OHLC_ERR}
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
    AND high >= greatest(open, close, low) AND low <= least(open, close, high)
    AND NOT volume_error AND volume >= 0 AND NOT trades_error AND trades >= 0
),
clean AS (
  SELECT *, count(*) OVER (PARTITION BY market, dataset, symbol, interval, open_us) AS copies FROM accepted
  QUALIFY row_number() OVER (PARTITION BY market, dataset, symbol, interval, open_us
                             ORDER BY monthly DESC, year DESC, month DESC, part DESC, file_path DESC, row_no DESC) = 1
)"""

CLEAN_BARS_SQL = f"WITH {_CLEAN}\nSELECT market, dataset, symbol, interval, open_us, {_VALUES}, copies FROM clean"

DAILY_BARS_SQL = f"""WITH {_CLEAN}
SELECT market, dataset, symbol, interval, CAST(make_timestamp(open_us) AS DATE) AS day,
  arg_min(open, open_us) AS open, max(high) AS high, min(low) AS low, arg_max(close, open_us) AS close,
  sum(volume) AS volume, sum(quote_volume) AS quote_volume, CAST(sum(trades) AS BIGINT) AS trades,
  sum(taker_base_volume) AS taker_base_volume, sum(taker_quote_volume) AS taker_quote_volume, count(*) AS bars,
  count(DISTINCT open_us // step_us) * any_value(step_us) = 86400000000 AS complete
FROM clean WHERE step_us < 86400000000 GROUP BY ALL
"""

BARS_VS_TRADES_SQL = f"""WITH single AS (
  WITH {TRADES_CTE.strip()}
  SELECT market, symbol, time_us, qty FROM trades WHERE trade_id IS NOT NULL AND time_us IS NOT NULL AND qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_path, line_no) = 1
),
known AS (SELECT market, symbol, min(time_us) AS first_us, max(time_us) AS last_us FROM single GROUP BY ALL),
{_CLEAN},
ended AS (
  SELECT *, CASE interval WHEN '1mo' THEN epoch_us(make_timestamp(open_us) + INTERVAL 1 MONTH) ELSE open_us + step_us END AS end_us
  FROM clean WHERE dataset = 'klines'
),
counted AS (
  SELECT b.market, b.symbol, b.interval, b.open_us, count(t.qty) AS traded_count, coalesce(sum(t.qty), 0) AS traded_volume,
    b.trades AS bar_count, b.volume AS bar_volume
  FROM ended b JOIN known k ON k.market = b.market AND k.symbol = b.symbol AND b.open_us >= k.first_us AND b.end_us <= k.last_us
  LEFT JOIN single t ON t.market = b.market AND t.symbol = b.symbol AND t.time_us >= b.open_us AND t.time_us < b.end_us
  GROUP BY b.market, b.symbol, b.interval, b.open_us, b.trades, b.volume
)
SELECT *, traded_count = bar_count AND abs(traded_volume - bar_volume) <= 1e-6 * greatest(traded_volume, bar_volume) AS agrees
FROM counted
"""

_DAILY = ", ".join(f"'{i}'" for i in DAILY_INTERVALS)
_NAMED = BAR_RECORDS_CTE[BAR_RECORDS_CTE.index("bar_lines AS") : BAR_RECORDS_CTE.index("file_hdr AS")]

BACKFILL_PLAN_SQL = f"""WITH monthly AS (
  WITH named AS (SELECT path AS file_path, regexp_extract(path, '([^/]*)$', 1) AS file_name, 0 AS line_no, '' AS line FROM extracted_files),
  {_NAMED.strip().rstrip(",")}
  SELECT DISTINCT market, dataset, symbol, interval, make_date(year, month, 1) AS first FROM bar_lines WHERE interval IN ({_DAILY})
),
days AS (
  SELECT market, dataset, symbol, interval,
    CAST(unnest(range(CAST(first AS TIMESTAMP), CAST(first AS TIMESTAMP) + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS DATE) AS day
  FROM monthly
),
{ALL_RECORDS_CTE.strip()},
filled AS (
  SELECT market, dataset, symbol, interval, open_us // 86400000000 AS day_no, count(DISTINCT open_us // step_us) AS present
  FROM typed WHERE NOT malformed AND open_us IS NOT NULL AND interval IN ({_DAILY}) GROUP BY ALL
),
planned AS (
  SELECT d.*, 86400000000 // ({_STEP_CASE.replace("CASE interval", "CASE d.interval")}) AS expected, coalesce(f.present, 0) AS present,
    'data/' || CASE d.market WHEN 'spot' THEN 'spot' ELSE 'futures/' || d.market END || '/daily/' || d.dataset || '/' || d.symbol || '/'
      || d.interval || '/' || d.symbol || '-' || d.interval || '-' || strftime(d.day, '%Y-%m-%d') || '.zip' AS path
  FROM days d LEFT JOIN filled f ON f.market = d.market AND f.dataset = d.dataset AND f.symbol = d.symbol
    AND f.interval = d.interval AND f.day_no = d.day - DATE '1970-01-01'
)
SELECT *, path IN (SELECT path FROM archive_blobs) AS held, path IN (SELECT path FROM mirror_archives) AS on_source
FROM planned WHERE present < expected
"""

REFRESH_ARCHIVES_SQL = f"""WITH source AS (
  WITH {_DIGESTS.strip().replace("archive_blobs", "mirror_archives")}
  SELECT * FROM verified
),
held AS (SELECT path AS zip_path, sha256(content) AS old_digest FROM archive_blobs WHERE lower(path) LIKE '%.zip'),
judged AS (
  SELECT h.*, s.actual, CASE WHEN s.actual IS NULL THEN 'source_missing' WHEN s.actual = h.old_digest THEN 'current'
    WHEN s.status <> 'CHECKSUM_OK' THEN 'unverified' ELSE 'refreshed' END AS status
  FROM held h LEFT JOIN source s USING (zip_path)
)
SELECT zip_path, status, old_digest, CASE status WHEN 'refreshed' THEN actual ELSE old_digest END AS new_digest FROM judged
"""

ARCHIVE_DESTINATIONS_SQL = f"""WITH {_PLAN.strip()},
placed AS (
  SELECT p.request_id, p.directory || p.file_name AS path, p.with_checksum,
    CASE WHEN coalesce(r.folder, '') = '' THEN '' WHEN r.folder LIKE '%/' THEN r.folder ELSE r.folder || '/' END || p.directory
      || coalesce(r.start_date || '_' || r.end_date || '/', '') || p.file_name AS destination
  FROM plan p JOIN download_requests r USING (request_id)
)
SELECT request_id, path, destination, CASE WHEN with_checksum THEN destination || '.CHECKSUM' END AS sidecar_destination FROM placed
"""

SYMBOL_STATUS_HISTORY_SQL = """
WITH docs AS (
  SELECT document_id, market, fetched_at, CAST(body AS JSON) AS body,
    row_number() OVER w AS place, lead(fetched_at) OVER w AS next_at
  FROM exchange_info_feed
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END
  WINDOW w AS (PARTITION BY market ORDER BY fetched_at, document_id)
),
elements AS (
  SELECT * EXCLUDE (body), unnest(CAST(body->'$.symbols' AS JSON[])) AS e, generate_subscripts(CAST(body->'$.symbols' AS JSON[]), 1) AS position
  FROM docs
),
listed AS (
  SELECT *, e->>'$.symbol' AS symbol, e->>'$.status' AS status FROM elements WHERE json_type(e, '$.symbol') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY document_id, e->>'$.symbol' ORDER BY position DESC) = 1
),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY market, symbol, status ORDER BY place) AS run FROM listed)
SELECT market, symbol, arg_min(document_id, place) AS from_document, status, arg_min(fetched_at, place) AS valid_from,
  CASE WHEN bool_or(next_at IS NULL) THEN NULL ELSE max(next_at) END AS valid_to, count(*) AS documents
FROM runs GROUP BY market, symbol, status, run
"""
