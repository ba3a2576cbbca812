"""Reference SQL (DuckDB dialect) for the checks over ``trade_tape`` and for bars built from trades."""

from __future__ import annotations

from tapeaudit.operators.trade_sql import AGG_TRADES_CTE, TRADES_CTE

_TRADES = TRADES_CTE.strip().replace("trade_lines", "trade_tape")
_AGGREGATES = AGG_TRADES_CTE.strip().replace("trade_lines", "trade_tape")

AGG_TRADES_VS_TRADES_SQL = f"""WITH single AS (
  WITH {_TRADES} SELECT * FROM trades WHERE trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_path, line_no) = 1
),
aggregates AS (
  WITH {_AGGREGATES} SELECT * FROM agg WHERE agg_id IS NOT NULL AND first_trade_id IS NOT NULL AND last_trade_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, agg_id ORDER BY file_path, line_no) = 1
),
counted AS (
  SELECT a.market, a.symbol, a.agg_id, a.first_trade_id, a.last_trade_id, count(t.trade_id) AS trades, coalesce(sum(t.qty), 0) AS traded_qty, a.qty
  FROM (SELECT * FROM aggregates SEMI JOIN single USING (market, symbol)) a
  LEFT JOIN single t ON t.market = a.market AND t.symbol = a.symbol AND t.trade_id BETWEEN a.first_trade_id AND a.last_trade_id
  GROUP BY a.market, a.symbol, a.agg_id, a.first_trade_id, a.last_trade_id, a.qty
)
SELECT *, coalesce(first_trade_id <= last_trade_id AND trades = last_trade_id - first_trade_id + 1
  AND abs(traded_qty - qty) <= 1e-6 * greatest(abs(traded_qty), abs(qty)), false) AS agrees
FROM counted
"""

SPOT_FUTURES_BASIS_SQL = f"""WITH single AS (
  WITH {_TRADES} SELECT * FROM trades WHERE trade_id IS NOT NULL AND time_us IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_path, line_no) = 1
),
spot AS (
  SELECT symbol, time_us, max(trade_id) AS trade_id, arg_max(price, trade_id) AS price FROM single WHERE market = 'spot' GROUP BY symbol, time_us
),
futures AS (SELECT * FROM single WHERE market = 'um' AND symbol IN (SELECT symbol FROM spot))
SELECT f.symbol, f.trade_id, f.time_us, f.price AS futures_price, s.trade_id AS spot_trade_id, s.time_us AS spot_time_us,
  s.price AS spot_price, f.price - s.price AS basis
FROM futures f ASOF LEFT JOIN spot s ON s.symbol = f.symbol AND s.time_us <= f.time_us
"""

#: Quantities are counted in whole units of 1e-8.
VOLUME_BARS_SQL = f"""WITH single AS (
  WITH {TRADES_CTE.strip()}
  SELECT *, CAST(round(qty * 1e8) AS HUGEINT) AS units FROM trades WHERE trade_id IS NOT NULL AND time_us IS NOT NULL AND price IS NOT NULL AND qty > 0
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_path, line_no) = 1
),
placed AS (
  SELECT *, CAST(sum(units) OVER (PARTITION BY market, symbol) AS HUGEINT) AS total,
    CAST(sum(units) OVER (PARTITION BY market, symbol ORDER BY time_us, trade_id) AS HUGEINT) AS until
  FROM single
),
parts AS (
  SELECT *, least(until * 100, total * (place + 1)) - greatest((until - units) * 100, total * place) AS part
  FROM placed, range(100) AS r(place) WHERE (until - units) * 100 < total * (place + 1) AND until * 100 > total * place
)
SELECT market, symbol, place + 1 AS bar, min(time_us) AS start_us, max(time_us) AS end_us,
  first(price ORDER BY time_us, trade_id) AS open, max(price) AS high, min(price) AS low, last(price ORDER BY time_us, trade_id) AS close,
  any_value(total)::DOUBLE / 1e10 AS volume, sum(price * part::DOUBLE / 1e10) AS quote_volume, count(*) AS trades
FROM parts GROUP BY market, symbol, place
"""

MINUTE_BARS_SQL = f"""WITH {TRADES_CTE.strip()},
single AS (
  SELECT *, time_us - time_us % 60000000 AS open_us FROM trades
  WHERE trade_id IS NOT NULL AND time_us IS NOT NULL AND price IS NOT NULL AND qty IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY file_path, line_no) = 1
)
SELECT market, symbol, open_us, first(price ORDER BY time_us, trade_id) AS open, max(price) AS high, min(price) AS low,
  last(price ORDER BY time_us, trade_id) AS close, sum(qty) AS volume, sum(price * qty) AS quote_volume, count(*) AS trades
FROM single GROUP BY market, symbol, open_us
"""
