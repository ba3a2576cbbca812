"""Reference SQL (DuckDB dialect) for the rows of one combined series and its projections.

They state what the default single-series run returns: the series' well-formed
records of the month range, typed, in arrival order. The test suite compares
the Spark queries with them; the engine never executes them.
"""

from __future__ import annotations

from tapeaudit.operators.audit_sql import BAR_RECORDS_CTE
from tapeaudit.plans.combine import DEFAULT_MONTHS, DEFAULT_SERIES
from tapeaudit.schema import MARKET_DIRS, MAX_UTC_MICROS

_DIR = (
    f"extracted/{MARKET_DIRS[DEFAULT_SERIES['market']]}/{DEFAULT_SERIES['dataset']}/"
    f"{DEFAULT_SERIES['symbol']}/{DEFAULT_SERIES['interval']}/"
)
_LO = int(DEFAULT_MONTHS[0][:4]) * 12 + int(DEFAULT_MONTHS[0][5:]) - 1
_HI = int(DEFAULT_MONTHS[1][:4]) * 12 + int(DEFAULT_MONTHS[1][5:]) - 1

# Well-formed records of the default series: files directly in its folder whose
# name is its symbol and interval (any case) within the month range.
_SERIES_ROWS = f"""WITH {BAR_RECORDS_CTE.strip()},
rows AS (
  SELECT * FROM typed
  WHERE NOT malformed
    AND starts_with(file_path, '{_DIR}') AND strpos(substr(file_path, {len(_DIR) + 1}), '/') = 0
    AND upper(symbol) = '{DEFAULT_SERIES['symbol'].upper()}' AND interval = '{DEFAULT_SERIES['interval']}'
    AND year * 12 + month - 1 BETWEEN {_LO} AND {_HI}
)"""

COMBINED_ROWS_SQL = _SERIES_ROWS + """
SELECT file_name, row_no, open_time, open, high, low, close, volume, close_time, quote_volume, trades,
  taker_base_volume, taker_quote_volume, ignore
FROM rows
"""

KEEP_OPEN_TIME_AND_OPEN_SQL = _SERIES_ROWS + """
SELECT open_time, open FROM rows
"""

RENAMED_OPEN_TIME_SQL = _SERIES_ROWS + """
SELECT open_time AS "Datetime", open AS "Open" FROM rows
"""

UTC_OPEN_TIME_SQL = _SERIES_ROWS + f"""
SELECT CASE WHEN open_us BETWEEN -{MAX_UTC_MICROS} AND {MAX_UTC_MICROS} THEN make_timestamp(open_us) END AS "Datetime",
  open AS "Open"
FROM rows
"""

TYPED_BARS_SQL = _SERIES_ROWS + """
SELECT open_time, open, high, low, close, volume, close_time, quote_volume, trades,
  taker_base_volume, taker_quote_volume, ignore
FROM rows
"""

# CSV text of the default sink run: UTC time text of Open time, original Open text.
CSV_TEXT_SQL = _SERIES_ROWS + f"""
SELECT CASE
    WHEN open_us IS NULL OR open_us NOT BETWEEN -{MAX_UTC_MICROS} AND {MAX_UTC_MICROS} THEN ''
    WHEN open_us % 1000000 = 0 THEN strftime(make_timestamp(open_us), '%Y-%m-%d %H:%M:%S') || '+00:00'
    ELSE strftime(make_timestamp(open_us), '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(open_us % 1000000 AS VARCHAR), 6, '0') || '+00:00'
  END AS "Datetime",
  raw_open AS "Open"
FROM rows
"""
