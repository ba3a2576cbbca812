"""Reference SQL for the bar audit, written for an embedded SQL engine (DuckDB dialect).

Each constant states what one query returns, as a plain single-node formulation
over the landed tables registered as views under their table names. The test
suite runs them next to the Spark queries and compares results; the engine
itself never executes them.
"""

from __future__ import annotations

from tapeaudit.schema import BAR_HEADER, INTERVAL_STEP_US

_STEP_CASE = "CASE interval " + " ".join(
    f"WHEN '{k}' THEN {v}" for k, v in INTERVAL_STEP_US.items() if v is not None
) + " END"

_BAR_PATH = r"^extracted/(spot|futures/um|futures/cm)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"
_BAR_NAME = r"(?i)^([^-/]+)-([^-/]+)-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"
_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
_NAN = r"(?i)^[+-]?nan$"
_BOM = "\ufeff"


def _int(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_INT}') THEN TRY_CAST({t} AS BIGINT) END"


def _float(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_FLOAT}') THEN TRY_CAST({t} AS DOUBLE) END"


def _float_err(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"NOT (coalesce(regexp_matches({t}, '{_FLOAT}'), false) OR coalesce(regexp_matches({t}, '{_NAN}'), false))"


def _unit(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 1000000000000000 THEN 'us' "
        f"WHEN {v} >= 1000000000000 THEN 'ms' WHEN {v} >= 1000000000 THEN 's' ELSE 'unknown' END"
    )


def _us(v: str) -> str:
    return (
        f"CASE WHEN {v} >= 1000000000000000 THEN {v} WHEN {v} >= 1000000000000 THEN {v} * 1000 "
        f"WHEN {v} >= 1000000000 THEN {v} * 1000000 END"
    )


_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "trades", "taker_base_volume", "taker_quote_volume", "ignore",
]

# Bar records: distinct lines of bar files, header removed, typed, with deltas.
BAR_RECORDS_CTE = f"""
lines AS (
  SELECT file_path, line_no, min(line) AS line FROM kline_lines GROUP BY file_path, line_no
),
named AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS file_name FROM lines
),
bar_lines AS (
  SELECT *,
    regexp_replace(regexp_extract(file_path, '{_BAR_PATH}', 1), '^futures/', '') AS market,
    regexp_extract(file_path, '{_BAR_PATH}', 2) AS dataset,
    upper(regexp_extract(file_name, '{_BAR_NAME}', 1)) AS symbol,
    lower(regexp_extract(file_name, '{_BAR_NAME}', 2)) AS interval,
    CAST(regexp_extract(file_name, '{_BAR_NAME}', 3) AS INTEGER) AS year,
    CAST(regexp_extract(file_name, '{_BAR_NAME}', 4) AS INTEGER) AS month,
    coalesce(TRY_CAST(nullif(regexp_extract(file_name, '{_BAR_NAME}', 6), '') AS INTEGER), 1) AS part,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^{_BOM}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM named
  WHERE regexp_matches(file_path, '{_BAR_PATH}') AND regexp_matches(file_name, '{_BAR_NAME}')
    AND upper(regexp_extract(file_name, '{_BAR_NAME}', 1)) = upper(regexp_extract(file_path, '{_BAR_PATH}', 3))
    AND lower(regexp_extract(file_name, '{_BAR_NAME}', 2)) = lower(regexp_extract(file_path, '{_BAR_PATH}', 4))
),
file_hdr AS (
  SELECT file_path, bool_or(line_no = 1 AND text = '{BAR_HEADER}') AS has_header FROM bar_lines GROUP BY file_path
),
records AS (
  SELECT b.*, h.has_header,
    b.line_no - CASE WHEN h.has_header THEN 1 ELSE 0 END AS row_no,
    CASE WHEN b.text = '' THEN 0 ELSE len(string_split(b.text, ',')) END AS n_fields,
    CASE WHEN b.text = '' THEN []::VARCHAR[] ELSE string_split(b.text, ',') END AS fields
  FROM bar_lines b JOIN file_hdr h USING (file_path)
  WHERE NOT (b.line_no = 1 AND b.text = '{BAR_HEADER}')
),
raw AS (
  SELECT *, n_fields <> 12 AS malformed,
    {", ".join(f"fields[{i + 1}] AS raw_{f}" for i, f in enumerate(_FIELDS))}
  FROM records
),
typed0 AS (
  SELECT *,
    {", ".join(f"CASE WHEN NOT malformed THEN {_int('raw_' + f)} END AS {f}" for f in ["open_time", "close_time", "trades", "ignore"])},
    {", ".join(f"(NOT malformed AND {_int('raw_' + f)} IS NULL) AS {f}_error" for f in ["open_time", "close_time", "trades", "ignore"])},
    {", ".join(f"CASE WHEN NOT malformed THEN {_float('raw_' + f)} END AS {f}" for f in ["open", "high", "low", "close", "volume", "quote_volume", "taker_base_volume", "taker_quote_volume"])},
    {", ".join(f"(NOT malformed AND {_float_err('raw_' + f)}) AS {f}_error" for f in ["open", "high", "low", "close", "volume", "quote_volume", "taker_base_volume", "taker_quote_volume"])},
    {_STEP_CASE} AS step_us
  FROM raw
),
typed AS (
  SELECT *, {_unit('open_time')} AS open_unit, {_us('open_time')} AS open_us,
    {_unit('close_time')} AS close_unit, {_us('close_time')} AS close_us
  FROM typed0
),
sequenced AS (
  SELECT *,
    CASE WHEN NOT malformed AND open_us IS NOT NULL THEN
      last_value(CASE WHEN NOT malformed THEN open_us END IGNORE NULLS) OVER (
        PARTITION BY market, dataset, symbol, interval
        ORDER BY year, month, part, file_name, file_path, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    END AS prev_open_us
  FROM typed
),
annotated AS (
  SELECT *, CASE WHEN NOT malformed THEN open_us END - prev_open_us AS delta_us,
    greatest(CASE open_unit WHEN 'us' THEN 1 WHEN 'ms' THEN 1000 WHEN 's' THEN 1000000 END,
             CASE close_unit WHEN 'us' THEN 1 WHEN 'ms' THEN 1000 WHEN 's' THEN 1000000 END) AS res
  FROM sequenced
)
"""

_OHLC_ERR = "(open_error OR high_error OR low_error OR close_error)"

# (issue key, predicate, detail) in SQL, matching the Spark checks.
_CHECKS = [
    ("malformed_row_column_count", "malformed", "n_fields"),
    ("open_time_parse_error", "NOT malformed AND open_time_error", "NULL"),
    ("close_time_parse_error", "NOT malformed AND close_time_error", "NULL"),
    ("open_time_unknown_unit", "NOT malformed AND open_unit = 'unknown'", "NULL"),
    ("close_time_unknown_unit", "NOT malformed AND close_unit = 'unknown'", "NULL"),
    ("timestamp_decrease", "delta_us < 0", "delta_us"),
    ("timestamp_duplicate", "delta_us = 0", "NULL"),
    ("timestamp_step_mismatch", "delta_us > 0 AND step_us IS NOT NULL AND delta_us <> step_us", "delta_us"),
    ("timestamp_gap", "step_us IS NOT NULL AND delta_us > step_us", "delta_us - step_us"),
    ("timestamp_overlap", "delta_us > 0 AND delta_us < step_us", "step_us - delta_us"),
    ("open_close_time_unit_mismatch", "NOT malformed AND NOT open_time_error AND NOT close_time_error AND open_unit <> close_unit", "NULL"),
    ("close_before_open", "NOT malformed AND open_us IS NOT NULL AND close_us IS NOT NULL AND close_us < open_us", "NULL"),
    ("close_time_mismatch", "NOT malformed AND open_us IS NOT NULL AND close_us IS NOT NULL AND step_us IS NOT NULL AND close_us <> open_us + step_us - res", "open_us + step_us - res"),
    ("ohlc_parse_error", f"NOT malformed AND {_OHLC_ERR}", "NULL"),
    ("ohlc_high_below_low", f"NOT malformed AND NOT {_OHLC_ERR} AND high < low", "NULL"),
    ("ohlc_high_inconsistent", f"NOT malformed AND NOT {_OHLC_ERR} AND high < greatest(open, close, low)", "NULL"),
    ("ohlc_low_inconsistent", f"NOT malformed AND NOT {_OHLC_ERR} AND low > least(open, close, high)", "NULL"),
    ("volume_parse_error", "NOT malformed AND volume_error", "NULL"),
    ("negative_volume", "NOT malformed AND volume < 0", "NULL"),
    ("trades_parse_error", "NOT malformed AND trades_error", "NULL"),
    ("negative_trade_count", "NOT malformed AND trades < 0", "NULL"),
]


def _findings_cte(keys: list[str] | None = None) -> str:
    parts = [
        f"SELECT *, '{k}' AS issue, CAST({d} AS BIGINT) AS detail FROM annotated WHERE coalesce({p}, false)"
        for k, p, d in _CHECKS
        if keys is None or k in keys
    ]
    return "findings AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


_LISTED_BAR_FILES = f"""
listed AS (
  SELECT path AS file_path, length,
    regexp_replace(regexp_extract(path, '{_BAR_PATH}', 1), '^futures/', '') AS market,
    regexp_extract(path, '{_BAR_PATH}', 2) AS dataset,
    upper(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 1)) AS symbol,
    lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 2)) AS interval,
    CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 3) AS INTEGER) AS year,
    CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 4) AS INTEGER) AS month,
    coalesce(TRY_CAST(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 6), '') AS INTEGER), 1) AS part
  FROM extracted_files
  WHERE regexp_matches(path, '{_BAR_PATH}') AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}')
    AND upper(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 1)) = upper(regexp_extract(path, '{_BAR_PATH}', 3))
    AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '{_BAR_NAME}', 2)) = lower(regexp_extract(path, '{_BAR_PATH}', 4))
)"""

_LEDGER_CTE = f"""
{_findings_cte()},
{_LISTED_BAR_FILES.strip()},
ledger AS (
  SELECT market, dataset, symbol, interval, issue, year, month, part, file_path, row_no FROM findings
  UNION ALL
  SELECT market, dataset, symbol, interval, 'empty_file', year, month, part, file_path, NULL FROM listed WHERE length = 0
  UNION ALL
  SELECT DISTINCT market, dataset, symbol, interval, 'missing_or_unexpected_header', year, month, part, file_path, NULL
  FROM records WHERE NOT has_header
),
stats AS (
  SELECT coalesce(f.market, r.market) AS market, coalesce(f.dataset, r.dataset) AS dataset,
    coalesce(f.symbol, r.symbol) AS symbol, coalesce(f.interval, r.interval) AS interval,
    coalesce(f.files, 0) AS files_selected, coalesce(r.rows_read, 0) AS rows_read, coalesce(r.rows_written, 0) AS rows_written
  FROM (SELECT market, dataset, symbol, interval, count(*) AS files FROM listed GROUP BY ALL) f
  FULL JOIN (SELECT market, dataset, symbol, interval, count(*) AS rows_read, count(*) FILTER (WHERE NOT malformed) AS rows_written
             FROM raw GROUP BY ALL) r
  USING (market, dataset, symbol, interval)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in ctes)


# Single records are also read from the files of one day.
_BAR_OR_DAY_NAME = _BAR_NAME.replace("(-part([0-9]+))?", "(?:-(?:0[1-9]|[12][0-9]|3[01]))?(-part([0-9]+))?")
ALL_RECORDS_CTE = BAR_RECORDS_CTE.replace(_BAR_NAME, _BAR_OR_DAY_NAME)

_SERIES_ISSUES = ["malformed_row_column_count", *(key for key, _, _ in _CHECKS if key.startswith("timestamp_"))]
# All findings: those of monthly files, and those that the files of single days give record by record.
_FULL_LEDGER_CTE = f"""
of_months AS ({_with(BAR_RECORDS_CTE, _LEDGER_CTE)} SELECT * FROM ledger),
stats AS ({_with(BAR_RECORDS_CTE, _LEDGER_CTE)} SELECT * FROM stats),
of_days AS (
  {_with(ALL_RECORDS_CTE, _findings_cte([key for key, _, _ in _CHECKS if key not in _SERIES_ISSUES]))}
  SELECT market, dataset, symbol, interval, issue, year, month, part, file_path, row_no
  FROM findings WHERE NOT regexp_matches(file_name, '{_BAR_NAME}')
),
ledger AS (SELECT * FROM of_months UNION ALL SELECT * FROM of_days)"""

SCAN_BARS_SQL = _with(ALL_RECORDS_CTE) + """
SELECT file_path, row_no, CAST(n_fields AS INTEGER) AS n_fields, n_fields <> 12 AS malformed, fields FROM records
"""

TYPE_INTEGERS_SQL = _with(ALL_RECORDS_CTE) + """
SELECT file_path, row_no, open_time, open_time_error, close_time, close_time_error, trades, trades_error, ignore, ignore_error
FROM typed WHERE NOT malformed
"""

TYPE_FLOATS_SQL = _with(ALL_RECORDS_CTE) + """
SELECT file_path, row_no, open, high, low, close, volume, quote_volume, taker_base_volume, taker_quote_volume,
  open_error, high_error, low_error, close_error, volume_error
FROM typed WHERE NOT malformed
"""

NORMALIZE_EPOCHS_SQL = _with(ALL_RECORDS_CTE) + """
SELECT file_path, row_no, open_us, open_unit, close_us, close_unit FROM typed WHERE NOT malformed
"""

OPEN_TIME_DELTAS_SQL = _with(BAR_RECORDS_CTE) + """
SELECT file_path, row_no, open_us, delta_us FROM annotated WHERE NOT malformed AND open_us IS NOT NULL
"""

ATTACH_STEP_SQL = _with(BAR_RECORDS_CTE) + f"""
SELECT DISTINCT market, dataset, symbol, interval, CAST({_STEP_CASE} AS BIGINT) AS step_us
FROM bar_lines WHERE interval IN ({", ".join(f"'{k}'" for k in INTERVAL_STEP_US)})
"""

TIME_PARSE_ISSUES_SQL = _with(ALL_RECORDS_CTE, _findings_cte(
    ["open_time_parse_error", "close_time_parse_error", "open_time_unknown_unit", "close_time_unknown_unit"]
)) + """
SELECT file_path, row_no, issue, CASE WHEN issue LIKE 'open_%' THEN raw_open_time ELSE raw_close_time END AS raw FROM findings
"""

SEQUENCE_ISSUES_SQL = _with(BAR_RECORDS_CTE, _findings_cte(
    ["timestamp_decrease", "timestamp_duplicate", "timestamp_step_mismatch", "timestamp_gap", "timestamp_overlap"]
)) + """
SELECT file_path, row_no, issue, detail FROM findings
"""

UNIT_MISMATCH_ISSUES_SQL = _with(ALL_RECORDS_CTE, _findings_cte(["open_close_time_unit_mismatch"])) + """
SELECT file_path, row_no, open_unit, close_unit FROM findings
"""

CLOSE_TIME_ISSUES_SQL = _with(ALL_RECORDS_CTE, _findings_cte(["close_before_open", "close_time_mismatch"])) + """
SELECT file_path, row_no, issue, close_us, detail AS expected_us FROM findings
"""

PRICE_ISSUES_SQL = _with(ALL_RECORDS_CTE, _findings_cte(
    ["ohlc_parse_error", "ohlc_high_below_low", "ohlc_high_inconsistent", "ohlc_low_inconsistent"]
)) + """
SELECT file_path, row_no, issue FROM findings
"""

VOLUME_TRADE_ISSUES_SQL = _with(ALL_RECORDS_CTE, _findings_cte(
    ["volume_parse_error", "negative_volume", "trades_parse_error", "negative_trade_count"]
)) + """
SELECT file_path, row_no, issue FROM findings
"""

FILE_ISSUES_SQL = _with(BAR_RECORDS_CTE, _LISTED_BAR_FILES) + """
SELECT file_path AS path, 'empty_file' AS issue, CAST(NULL AS BIGINT) AS row_no, CAST(NULL AS BIGINT) AS detail
FROM listed WHERE length = 0
UNION ALL
SELECT DISTINCT file_path, 'missing_or_unexpected_header', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM records WHERE NOT has_header
UNION ALL
SELECT file_path, 'malformed_row_column_count', row_no, CAST(n_fields AS BIGINT) FROM records WHERE n_fields <> 12
"""

ISSUE_LEDGER_SQL = _with(_FULL_LEDGER_CTE) + """
SELECT * FROM ledger
"""

ISSUE_EXAMPLES_SQL = _with(_FULL_LEDGER_CTE) + """
SELECT market, dataset, symbol, interval, issue, CAST(rank AS INTEGER) AS rank, file_path, row_no FROM (
  SELECT *, row_number() OVER (PARTITION BY market, dataset, symbol, interval, issue
    ORDER BY year, month, part, regexp_extract(file_path, '([^/]*)$', 1), file_path, row_no NULLS FIRST) AS rank
  FROM ledger) WHERE rank <= 15
"""

RUN_STATS_SQL = _with(BAR_RECORDS_CTE, _LEDGER_CTE) + """
SELECT market, dataset, symbol, interval, CAST(files_selected AS BIGINT) AS files_selected,
  CAST(files_selected AS BIGINT) AS files_processed, CAST(rows_read AS BIGINT) AS rows_read,
  CAST(rows_written AS BIGINT) AS rows_written
FROM stats
"""

AUDIT_ALL_SERIES_SQL = _with(BAR_RECORDS_CTE, _LEDGER_CTE) + """
SELECT l.market, l.dataset, l.symbol, l.interval, l.issue, count(*) AS count, CAST(coalesce(any_value(s.rows_read), 0) AS BIGINT) AS rows_read,
  round(100.0 * count(*) / greatest(coalesce(any_value(s.rows_read), 0), 1), 6) AS pct
FROM ledger l LEFT JOIN stats s USING (market, dataset, symbol, interval)
GROUP BY l.market, l.dataset, l.symbol, l.interval, l.issue
"""

ISSUE_COUNTS_SQL = _with(_FULL_LEDGER_CTE) + """
SELECT market, dataset, symbol, interval, issue, count, pct,
  CAST(row_number() OVER (PARTITION BY market, dataset, symbol, interval ORDER BY count DESC, issue) AS INTEGER) AS rank
FROM (
  SELECT l.market, l.dataset, l.symbol, l.interval, l.issue, count(*) AS count,
    round(100.0 * count(*) / greatest(coalesce(any_value(s.rows_read), 0), 1), 6) AS pct
  FROM ledger l LEFT JOIN stats s USING (market, dataset, symbol, interval)
  GROUP BY l.market, l.dataset, l.symbol, l.interval, l.issue)
"""

AUDIT_BY_SEGMENT_SQL = _with(_FULL_LEDGER_CTE) + """
SELECT c.market, c.dataset, c.interval, c.issue, c.symbols, c.count, CAST(coalesce(r.rows_read, 0) AS BIGINT) AS rows_read,
  round(100.0 * c.count / greatest(coalesce(r.rows_read, 0), 1), 6) AS pct
FROM (SELECT market, dataset, interval, issue, count(DISTINCT symbol) AS symbols, count(*) AS count FROM ledger GROUP BY ALL) c
LEFT JOIN (SELECT market, dataset, interval, sum(rows_read) AS rows_read FROM stats GROUP BY ALL) r USING (market, dataset, interval)
"""

TIMESTAMP_UNITS_SQL = _with(ALL_RECORDS_CTE) + """
SELECT market, dataset, symbol, interval, unit, count(*) AS count FROM (
  SELECT market, dataset, symbol, interval, open_unit AS unit FROM typed WHERE NOT malformed
  UNION ALL
  SELECT market, dataset, symbol, interval, close_unit FROM typed WHERE NOT malformed)
WHERE unit IS NOT NULL GROUP BY ALL
"""

SERIES_GAPS_SQL = _with(BAR_RECORDS_CTE) + """
SELECT market, dataset, symbol, interval, file_path, row_no, prev_open_us + step_us AS gap_start_us,
  open_us AS gap_end_us, CAST(greatest(floor(delta_us / step_us) - 1, 0) AS BIGINT) AS missing
FROM annotated WHERE step_us IS NOT NULL AND delta_us > step_us
"""

SERIES_COVERAGE_SQL = _with(ALL_RECORDS_CTE) + """
SELECT market, dataset, symbol, interval, min(open_us) AS first_us, max(open_us) AS last_us, count(*) AS bars,
  count(DISTINCT open_us) AS distinct_opens,
  CAST(floor((max(open_us) - min(open_us)) / any_value(step_us)) + 1 AS BIGINT) AS expected,
  count(DISTINCT open_us) / (floor((max(open_us) - min(open_us)) / any_value(step_us)) + 1) AS completeness
FROM typed WHERE NOT malformed AND open_us IS NOT NULL GROUP BY ALL
"""

EXTRACTED_FILE_INVENTORY_SQL = _with(BAR_RECORDS_CTE, _LISTED_BAR_FILES) + f"""
SELECT l.file_path AS path, l.market, l.dataset, l.symbol, l.interval, l.year, l.month, l.part,
  CAST(coalesce(s.records, 0) AS BIGINT) AS records, l.length = 0 AS empty, coalesce(s.has_header, false) AS has_header
FROM listed l LEFT JOIN (
  SELECT file_path, count(*) FILTER (WHERE NOT (line_no = 1 AND text = '{BAR_HEADER}')) AS records,
    bool_or(line_no = 1 AND text = '{BAR_HEADER}') AS has_header
  FROM bar_lines GROUP BY file_path) s USING (file_path)
"""
