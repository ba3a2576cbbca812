"""Made-up bar rows for tests: the twelve fields with simple defaults."""

from __future__ import annotations

from tapeaudit.schema import BAR_HEADER

HEADER = BAR_HEADER
# 2025-10-01 00:00:00 UTC in microseconds.
B = 1_759_276_800_000_000
SECOND = 1_000_000


def bar(t: int = B, **fields) -> str:
    """One comma-separated bar line; keyword arguments replace single fields as text."""
    values = {
        "open_time": str(t),
        "open": "1.0",
        "high": "2.0",
        "low": "0.5",
        "close": "1.5",
        "volume": "10",
        "close_time": str(t + 999_999) if isinstance(t, int) else "0",
        "quote_volume": "5",
        "trades": "7",
        "taker_base_volume": "3",
        "taker_quote_volume": "4",
        "ignore": "0",
    }
    values.update({k: str(v) for k, v in fields.items()})
    return ",".join(values[k] for k in [
        "open_time", "open", "high", "low", "close", "volume", "close_time",
        "quote_volume", "trades", "taker_base_volume", "taker_quote_volume", "ignore",
    ])


def spot_path(symbol: str, interval: str, name: str) -> str:
    return f"extracted/spot/klines/{symbol}/{interval}/{name}"
