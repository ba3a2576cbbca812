"""Reference SQL (DuckDB dialect) for the checks that hold bars against each other or against listings."""

from __future__ import annotations

from tapeaudit.operators.audit_sql import _STEP_CASE, SERIES_GAPS_SQL
from tapeaudit.operators.bar_table_sql import _CLEAN, SYMBOL_STATUS_HISTORY_SQL

_BARS = _CLEAN.replace("kline_lines", "bar_editions")
_SERIES = "market, dataset, symbol, interval"
_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

#: Each moment at which a series starts, ends, stops or resumes is looked at by itself.
EXCHANGE_OUTAGES_SQL = f"""WITH {_BARS},
traded AS (SELECT market, symbol, interval, open_us, step_us FROM clean WHERE dataset = 'klines' AND step_us IS NOT NULL),
gaps AS (
  SELECT market, open_us + step_us AS from_us, lead(open_us) OVER (PARTITION BY market, symbol, interval ORDER BY open_us) AS to_us FROM traded
  QUALIFY to_us > from_us
),
lives AS (SELECT market, min(open_us) AS from_us, max(open_us + step_us) AS to_us FROM traded GROUP BY market, symbol, interval),
moments AS (
  SELECT market, from_us AS t FROM gaps UNION SELECT market, to_us FROM gaps
  UNION SELECT market, from_us FROM lives UNION SELECT market, to_us FROM lives
),
states AS (
  SELECT market, t, (SELECT count(*) FROM gaps g WHERE g.market = m.market AND from_us <= t AND t < to_us) AS stopped,
    (SELECT count(*) FROM lives l WHERE l.market = m.market AND from_us <= t AND t < to_us) AS running
  FROM moments m
),
judged AS (SELECT *, stopped >= 2 AND stopped >= 0.5 * running AS down, lead(t) OVER (PARTITION BY market ORDER BY t) AS next_t FROM states),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT down) OVER (PARTITION BY market ORDER BY t) AS outage FROM judged)
SELECT market, min(t) AS start_us, max(next_t) AS end_us, max(stopped) AS stopped FROM numbered WHERE down GROUP BY market, outage
"""

PRICE_SPIKES_SQL = f"""WITH {_BARS},
near AS (
  SELECT {_SERIES}, open_us, high, low, close, list_concat(
    list(close) OVER (PARTITION BY {_SERIES} ORDER BY open_us ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    list(close) OVER (PARTITION BY {_SERIES} ORDER BY open_us ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)) AS around
  FROM clean
),
judged AS (SELECT * EXCLUDE (around), list_median(around) AS typical FROM near WHERE len(around) > 0)
SELECT * FROM judged WHERE high > typical + 0.1 * abs(typical) OR low < typical - 0.1 * abs(typical)
"""

_VALUES = ["open", "high", "low", "close", "volume", "quote_volume", "trades", "taker_base_volume", "taker_quote_volume"]

MONTHLY_VS_DAILY_SQL = f"""WITH {_BARS},
files AS (SELECT DISTINCT {_SERIES}, year, month, file_name, regexp_extract(file_name, '{_DAY}') AS date FROM bar_lines),
days AS (
  SELECT DISTINCT {_SERIES}, TRY_CAST(d.date AS DATE) AS day FROM files d
  WHERE date <> '' AND EXISTS (SELECT 1 FROM files m WHERE m.date = '' AND m.market = d.market AND m.dataset = d.dataset
    AND m.symbol = d.symbol AND m.interval = d.interval AND m.year = d.year AND m.month = d.month)
),
bars AS (
  SELECT a.* FROM accepted a JOIN days d USING ({_SERIES}) WHERE CAST(make_timestamp(a.open_us) AS DATE) = d.day
  QUALIFY row_number() OVER (PARTITION BY {_SERIES}, open_us, monthly
    ORDER BY year DESC, month DESC, regexp_extract(file_name, '{_DAY}') DESC, part DESC, file_path DESC, row_no DESC) = 1
),
compared AS (
  SELECT {_SERIES}, open_us, CASE WHEN d.open IS NULL THEN 'monthly_only' WHEN m.open IS NULL THEN 'daily_only' ELSE 'changed' END AS difference,
    CASE WHEN difference = 'changed' THEN list_filter([{", ".join(f"CASE WHEN m.{v} IS DISTINCT FROM d.{v} THEN '{v}' END" for v in _VALUES)}], lambda x: x IS NOT NULL)
      ELSE []::VARCHAR[] END AS fields
  FROM (SELECT * FROM bars WHERE monthly) m FULL JOIN (SELECT * FROM bars WHERE NOT monthly) d USING ({_SERIES}, open_us)
)
SELECT * FROM compared WHERE difference <> 'changed' OR len(fields) > 0
"""

MISFILED_SERIES_SQL = f"""WITH {_BARS},
held AS (
  SELECT DISTINCT file_path, symbol, market || '/' || dataset || '/' || interval AS kind, open_us, open, high, low, close, volume FROM accepted WHERE volume > 0
),
sizes AS (SELECT file_path, count(*) AS bars FROM held GROUP BY ALL),
others AS (SELECT DISTINCT kind, open_us, open, high, low, close, volume, symbol AS other_symbol FROM held)
SELECT file_path, symbol, other_symbol, any_value(bars) AS bars, count(*) AS shared
FROM held JOIN others USING (kind, open_us, open, high, low, close, volume) JOIN sizes USING (file_path)
WHERE symbol <> other_symbol GROUP BY file_path, symbol, other_symbol HAVING count(*) >= 0.5 * any_value(bars)
"""

#: Lists every missing bar and looks up its time.
GAPS_WHILE_TRADING_SQL = f"""WITH gaps AS ({SERIES_GAPS_SQL}),
runs AS ({SYMBOL_STATUS_HISTORY_SQL}),
counting AS (
  SELECT market, min(epoch_us(fetched_at)) AS known_us FROM exchange_info_feed
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.symbols') = 'ARRAY' ELSE false END GROUP BY market
),
absent AS (
  SELECT g.*, gap_start_us + unnest(range(missing)) * ({_STEP_CASE}) AS t FROM gaps g WHERE missing > 0
)
SELECT a.market, a.dataset, a.symbol, a.interval, a.file_path, a.row_no, a.gap_start_us, a.gap_end_us, a.missing,
  count(*) FILTER (WHERE r.market IS NOT NULL AND r.status IS NOT DISTINCT FROM 'TRADING') AS trading,
  count(*) FILTER (WHERE r.market IS NOT NULL AND r.status IS DISTINCT FROM 'TRADING') AS halted,
  count(*) FILTER (WHERE r.market IS NULL AND a.t >= c.known_us) AS unlisted,
  count(*) FILTER (WHERE c.known_us IS NULL OR a.t < c.known_us) AS unknown
FROM absent a LEFT JOIN counting c ON c.market = a.market LEFT JOIN runs r
  ON r.market = a.market AND r.symbol = upper(a.symbol) AND epoch_us(r.valid_from) <= a.t AND (r.valid_to IS NULL OR a.t < epoch_us(r.valid_to))
GROUP BY ALL
"""

SYMBOL_CORRELATIONS_SQL = f"""WITH {_CLEAN},
returns AS (
  SELECT b.market, b.interval, b.symbol, b.open_us, b.close / a.close - 1 AS change
  FROM clean b JOIN clean a ON a.market = b.market AND a.dataset = b.dataset AND a.symbol = b.symbol AND a.interval = b.interval AND a.open_us = b.open_us - b.step_us
  WHERE b.dataset = 'klines' AND a.close <> 0 AND isfinite(b.close / a.close)
)
SELECT a.market, a.interval, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS returns,
  CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.market = b.market AND a.interval = b.interval AND a.open_us = b.open_us AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 30
"""
