"""Reference SQL (DuckDB dialect) for the trade loaders and exact trade checks.

Approximate queries (quantiles, distinct counts) have no exact reference; their
tests compare against exact ranks and counts with the promised tolerance.
"""

from __future__ import annotations

from tapeaudit.schema import BAR_HEADER

_TRADE_PATH = r"^extracted/(spot|futures/um|futures/cm)/(trades|aggTrades)/([^/]+)/([^/]+)$"
_TRADE_NAME = r"(?i)^([^-/]+)-(trades|aggtrades)-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"
_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
_BOM = "\ufeff"


def _int(e: str) -> str:
    t = f"trim({e}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_INT}') THEN TRY_CAST({t} AS BIGINT) END"


def _float(e: str) -> str:
    t = f"trim({e}, ' ')"
    return f"CASE WHEN regexp_matches({t}, '{_FLOAT}') THEN TRY_CAST({t} AS DOUBLE) END"


def _bool(e: str) -> str:
    t = f"lower(trim({e}, ' '))"
    return f"CASE {t} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _time(e: str) -> str:
    v = _int(e)
    return f"CASE WHEN ({v}) < 1000000000000000 THEN ({v}) * 1000 ELSE ({v}) END"


def _lines(dataset: str) -> str:
    return f"""
tl AS (
  SELECT file_path, line_no, min(line) AS line FROM trade_lines GROUP BY file_path, line_no
),
tf AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
    regexp_replace(regexp_extract(file_path, '{_TRADE_PATH}', 1), '^futures/', '') AS market,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^{_BOM}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM tl
  WHERE regexp_matches(file_path, '{_TRADE_PATH}') AND regexp_extract(file_path, '{_TRADE_PATH}', 2) = '{dataset}'
    AND regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '{_TRADE_NAME}')
    AND upper(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_TRADE_NAME}', 1)) = upper(regexp_extract(file_path, '{_TRADE_PATH}', 3))
    AND lower(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_TRADE_NAME}', 2)) = lower('{dataset}')
),
recs AS (
  SELECT *, upper(regexp_extract(file_name, '{_TRADE_NAME}', 1)) AS symbol,
    CASE WHEN text = '' THEN 0 ELSE len(string_split(text, ',')) END AS n_fields,
    string_split(text, ',') AS f
  FROM tf WHERE NOT (line_no = 1 AND regexp_matches(text, '^[A-Za-z]'))
)"""


TRADES_CTE = _lines("trades") + f""",
trades AS (
  SELECT market, symbol, file_path, file_name, line_no, {_int('f[1]')} AS trade_id, {_float('f[2]')} AS price,
    {_float('f[3]')} AS qty, {_float('f[4]')} AS quote_qty, {_time('f[5]')} AS time_us,
    {_bool('f[6]')} AS is_buyer_maker, CASE WHEN market = 'spot' THEN {_bool('f[7]')} END AS is_best_match
  FROM recs WHERE n_fields = CASE WHEN market = 'spot' THEN 7 ELSE 6 END
)"""

AGG_TRADES_CTE = _lines("aggTrades") + f""",
agg AS (
  SELECT market, symbol, file_path, file_name, line_no, {_int('f[1]')} AS agg_id, {_float('f[2]')} AS price,
    {_float('f[3]')} AS qty, {_int('f[4]')} AS first_trade_id, {_int('f[5]')} AS last_trade_id,
    {_time('f[6]')} AS time_us, {_bool('f[7]')} AS is_buyer_maker,
    CASE WHEN market = 'spot' THEN {_bool('f[8]')} END AS is_best_match
  FROM recs WHERE n_fields = CASE WHEN market = 'spot' THEN 8 ELSE 7 END
)"""

LOAD_TRADES_SQL = f"WITH {TRADES_CTE.strip()}\n" + """
SELECT market, symbol, file_path, line_no, trade_id, price, qty, quote_qty, time_us, is_buyer_maker, is_best_match
FROM trades
"""

LOAD_AGG_TRADES_SQL = f"WITH {AGG_TRADES_CTE.strip()}\n" + """
SELECT market, symbol, file_path, line_no, agg_id, price, qty, first_trade_id, last_trade_id, time_us,
  is_buyer_maker, is_best_match
FROM agg
"""

TRADE_ID_GAPS_SQL = f"WITH {TRADES_CTE.strip()}" + """,
seq AS (
  SELECT *, trade_id - lag(trade_id) OVER (PARTITION BY market, symbol ORDER BY file_name, file_path, line_no) AS d
  FROM trades WHERE trade_id IS NOT NULL
)
SELECT market, symbol, file_path, line_no,
  CASE WHEN d > 1 THEN 'gap' WHEN d = 0 THEN 'repeat' ELSE 'decrease' END AS kind, d AS delta,
  CASE WHEN d > 1 THEN d - 1 ELSE 0 END AS missing
FROM seq WHERE d IS NOT NULL AND d <> 1
"""

AGG_TRADE_CONSISTENCY_SQL = f"WITH {AGG_TRADES_CTE.strip()}" + """,
seq AS (
  SELECT *,
    lag(agg_id) OVER w AS prev_agg, lag(last_trade_id) OVER w AS prev_last
  FROM agg WINDOW w AS (PARTITION BY market, symbol ORDER BY file_name, file_path, line_no)
)
SELECT market, symbol, file_path, line_no, 'bad_range' AS issue FROM seq WHERE first_trade_id > last_trade_id
UNION ALL
SELECT market, symbol, file_path, line_no, 'id_not_adjacent' FROM seq WHERE agg_id <> prev_agg + 1
UNION ALL
SELECT market, symbol, file_path, line_no, 'trade_gap' FROM seq WHERE first_trade_id <> prev_last + 1
"""

TRADE_VOLUME_BY_BAR_SQL = f"WITH {TRADES_CTE.strip()}" + """,
ok AS (
  SELECT * FROM trades WHERE market = 'spot' AND time_us IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
),
firsts AS (
  SELECT * FROM ok WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_name, file_path, line_no) = 1
  UNION ALL
  SELECT * FROM ok WHERE trade_id IS NULL
)
SELECT market, symbol, CAST(floor(time_us / 60000000) * 60000000 AS BIGINT) AS bucket_us, count(*) AS trades,
  sum(qty) AS volume, sum(price * qty) AS quote_volume,
  coalesce(sum(qty) FILTER (WHERE NOT is_buyer_maker), 0.0) AS taker_buy_volume
FROM firsts GROUP BY ALL
"""

LOAD_FUTURES_BARS_SQL = f"""
WITH lines AS (
  SELECT file_path, line_no, min(line) AS line FROM kline_lines GROUP BY file_path, line_no
),
named AS (
  SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^{_BOM}', '')
         ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM lines
),
bars AS (
  SELECT *, regexp_extract(file_path, '^extracted/futures/(um|cm)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 1) AS market,
    regexp_extract(file_path, '^extracted/futures/(um|cm)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 2) AS dataset,
    upper(regexp_extract(file_name, '(?i)^([^-/]+)-([^-/]+)-([0-9]{{4}})-(0[1-9]|1[0-2])(-part([0-9]+))?\\.csv$', 1)) AS symbol,
    lower(regexp_extract(file_name, '(?i)^([^-/]+)-([^-/]+)-([0-9]{{4}})-(0[1-9]|1[0-2])(-part([0-9]+))?\\.csv$', 2)) AS interval,
    string_split(text, ',') AS f
  FROM named
  WHERE regexp_matches(file_path, '^extracted/futures/(um|cm)/(klines|markPriceKlines|indexPriceKlines|premiumIndexKlines)/[^/]+/[^/]+/[^/]+$')
    AND regexp_matches(file_name, '(?i)^([^-/]+)-([^-/]+)-([0-9]{{4}})-(0[1-9]|1[0-2])(-part([0-9]+))?\\.csv$')
    AND upper(regexp_extract(file_name, '(?i)^([^-/]+)-', 1)) = upper(regexp_extract(file_path, '^extracted/futures/(um|cm)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 3))
    AND lower(regexp_extract(file_name, '(?i)^[^-/]+-([^-/]+)-', 1)) = lower(regexp_extract(file_path, '^extracted/futures/(um|cm)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 4))
    AND NOT (line_no = 1 AND text = '{BAR_HEADER}') AND text <> '' AND len(string_split(text, ',')) = 12
)
SELECT market, dataset, symbol, interval, file_path, line_no,
  {_int('f[1]')} AS open_time, {_float('f[2]')} AS open, {_float('f[3]')} AS high, {_float('f[4]')} AS low,
  {_float('f[5]')} AS close, {_float('f[6]')} AS volume, {_int('f[7]')} AS close_time, {_float('f[8]')} AS quote_volume,
  {_int('f[9]')} AS trades, {_float('f[10]')} AS taker_base_volume, {_float('f[11]')} AS taker_quote_volume,
  {_float('f[12]')} AS ignore
FROM bars
"""
