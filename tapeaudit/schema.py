"""Fixed vocabularies of the market-data archive: bar fields, interval labels, markets."""

from __future__ import annotations

# The twelve positional bar fields as published in CSV headers, in file order.
BAR_LABELS = [
    "Open time",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Close time",
    "Quote asset volume",
    "Number of trades",
    "Taker buy base asset volume",
    "Taker buy quote asset volume",
    "Ignore",
]

# Snake-case names used inside DataFrames, one per label above, same order.
BAR_FIELDS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "trades",
    "taker_base_volume",
    "taker_quote_volume",
    "ignore",
]

LABEL_TO_FIELD = dict(zip(BAR_LABELS, BAR_FIELDS))

# The exact first line that marks a bar file's header.
BAR_HEADER = ",".join(BAR_LABELS)

INTEGER_FIELDS = ["open_time", "close_time", "trades", "ignore"]
FLOAT_FIELDS = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_volume",
    "taker_base_volume",
    "taker_quote_volume",
]
TIME_FIELDS = ["open_time", "close_time"]

# Interval labels with their bar length in microseconds; "1mo" has no fixed length.
INTERVAL_STEP_US = {
    "1s": 1_000_000,
    "1m": 60_000_000,
    "3m": 180_000_000,
    "5m": 300_000_000,
    "15m": 900_000_000,
    "30m": 1_800_000_000,
    "1h": 3_600_000_000,
    "2h": 7_200_000_000,
    "4h": 14_400_000_000,
    "6h": 21_600_000_000,
    "8h": 28_800_000_000,
    "12h": 43_200_000_000,
    "1d": 86_400_000_000,
    "3d": 259_200_000_000,
    "1w": 604_800_000_000,
    "1mo": None,
}
INTERVALS = list(INTERVAL_STEP_US)

# Intervals that the archive also publishes as daily files.
DAILY_INTERVALS = ["1s", "1m", "3m", "5m", "15m", "30m", "1h", "2h", "4h", "6h", "8h", "12h", "1d"]

MARKETS = ["spot", "um", "cm"]

# Bar datasets that exist only for futures markets.
FUTURES_ONLY_DATASETS = ["markPriceKlines", "indexPriceKlines", "premiumIndexKlines"]
BAR_DATASETS = ["klines"] + FUTURES_ONLY_DATASETS
TRADE_DATASETS = ["trades", "aggTrades"]

# Epoch unit thresholds: a cell of at least this magnitude is read in this unit.
EPOCH_UNITS = [
    ("us", 10**15, 1),
    ("ms", 10**12, 1_000),
    ("s", 10**9, 1_000_000),
]
UNIT_RESOLUTION_US = {"us": 1, "ms": 1_000, "s": 1_000_000}

# Largest microsecond value a UTC timestamp conversion accepts (the nanosecond int64 range).
MAX_UTC_MICROS = 9_223_372_036_854_775

# Ordering of archive paths inside the landing area.
MARKET_DIRS = {"spot": "spot", "um": "futures/um", "cm": "futures/cm"}

# Default earliest dates for monthly and daily archives.
MONTHLY_START = "2017-01-01"
DAILY_START = "2020-01-01"

CHECKSUM_STATUSES = [
    "ZIP_DOWNLOAD_FAILED",
    "CHECKSUM_DOWNLOAD_DISABLED",
    "MISSING_CHECKSUM",
    "CHECKSUM_NOT_VERIFIED",
    "CHECKSUM_OK",
    "CHECKSUM_FAILED",
]

# All integrity issue keys, file-level first, in the order the audit evaluates them.
ISSUE_KEYS = [
    "empty_file",
    "missing_or_unexpected_header",
    "malformed_row_column_count",
    "open_time_parse_error",
    "close_time_parse_error",
    "open_time_unknown_unit",
    "close_time_unknown_unit",
    "timestamp_decrease",
    "timestamp_duplicate",
    "timestamp_step_mismatch",
    "timestamp_gap",
    "timestamp_overlap",
    "open_close_time_unit_mismatch",
    "close_before_open",
    "close_time_mismatch",
    "ohlc_parse_error",
    "ohlc_high_below_low",
    "ohlc_high_inconsistent",
    "ohlc_low_inconsistent",
    "volume_parse_error",
    "negative_volume",
    "trades_parse_error",
    "negative_trade_count",
]
