"""Column expressions that read series keys and arrival order out of file paths.

Every attribute of an extracted file (market, dataset, symbol, interval, month,
part) is a pure function of its path, so record-level work never joins the big
line table against the file listing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeaudit.schema import INTERVAL_STEP_US

# extracted/{spot|futures/um|futures/cm}/{dataset}/{SYMBOL}/{interval}/{name}
BAR_PATH = r"^extracted/(spot|futures/um|futures/cm)/([^/]+)/([^/]+)/([^/]+)/([^/]+)$"
# SYMBOL-INTERVAL-YYYY-MM[-partN].csv, any case, month 01-12.
BAR_NAME = r"(?i)^([^-/]+)-([^-/]+)-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"
# The same, or a file of one day.
BAR_OR_DAY_NAME = r"(?i)^([^-/]+)-([^-/]+)-([0-9]{4})-(0[1-9]|1[0-2])(?:-(?:0[1-9]|[12][0-9]|3[01]))?(-part([0-9]+))?\.csv$"
# extracted/{market}/{trades|aggTrades}/{SYMBOL}/{name}
TRADE_PATH = r"^extracted/(spot|futures/um|futures/cm)/(trades|aggTrades)/([^/]+)/([^/]+)$"
# SYMBOL-{trades|aggTrades}-YYYY-MM[-partN].csv, any case.
TRADE_NAME = r"(?i)^([^-/]+)-(trades|aggtrades)-([0-9]{4})-(0[1-9]|1[0-2])(-part([0-9]+))?\.csv$"


def base_name(path: Column) -> Column:
    """The part of a path after its last slash (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


def market_of(market_dir: Column) -> Column:
    """'spot', 'um' or 'cm' from the market directory."""
    return F.regexp_replace(market_dir, r"^futures/", "")


def _int_group(text: Column, pattern: str, idx: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, idx), F.lit("")).cast("int")


def bar_file_columns(path: Column, daily: bool = False) -> dict[str, Column]:
    """Series key and arrival-order attributes of an extracted bar file.

    ``is_bar_file`` is true when the path lies under a bar dataset directory and the
    name is a monthly bar file whose symbol and interval match the directory
    (ignoring case). Symbol is upper-cased and interval lower-cased from the name.
    ``daily`` also takes files of one day (``...-YYYY-MM-DD.csv``).
    """
    pattern = BAR_OR_DAY_NAME if daily else BAR_NAME
    name = base_name(path)
    dir_ok = path.rlike(BAR_PATH)
    name_ok = name.rlike(pattern)
    name_symbol = F.regexp_extract(name, pattern, 1)
    name_interval = F.regexp_extract(name, pattern, 2)
    dir_symbol = F.regexp_extract(path, BAR_PATH, 3)
    dir_interval = F.regexp_extract(path, BAR_PATH, 4)
    matches = (
        dir_ok
        & name_ok
        & (F.upper(name_symbol) == F.upper(dir_symbol))
        & (F.lower(name_interval) == F.lower(dir_interval))
    )
    return {
        "is_bar_file": F.coalesce(matches, F.lit(False)),
        "market": market_of(F.regexp_extract(path, BAR_PATH, 1)),
        "dataset": F.regexp_extract(path, BAR_PATH, 2),
        "symbol": F.upper(name_symbol),
        "interval": F.lower(name_interval),
        "year": _int_group(name, pattern, 3),
        "month": _int_group(name, pattern, 4),
        "part": F.coalesce(_int_group(name, pattern, 6), F.lit(1)),
        "file_name": name,
    }


def with_bar_file_columns(df, path_col: str = "file_path", keep: list[str] | None = None):
    """Add the bar file attributes of ``path_col`` (all of them unless ``keep`` names some)."""
    cols = bar_file_columns(F.col(path_col))
    for key, expr in cols.items():
        if keep is None or key in keep:
            df = df.withColumn(key, expr)
    return df


def trade_file_columns(path: Column) -> dict[str, Column]:
    """Market, dataset, symbol and month of an extracted trade or aggregate-trade file."""
    name = base_name(path)
    matches = path.rlike(TRADE_PATH) & name.rlike(TRADE_NAME)
    return {
        "is_trade_file": F.coalesce(
            matches
            & (F.upper(F.regexp_extract(name, TRADE_NAME, 1)) == F.upper(F.regexp_extract(path, TRADE_PATH, 3)))
            & (F.lower(F.regexp_extract(name, TRADE_NAME, 2)) == F.lower(F.regexp_extract(path, TRADE_PATH, 2))),
            F.lit(False),
        ),
        "market": market_of(F.regexp_extract(path, TRADE_PATH, 1)),
        "dataset": F.regexp_extract(path, TRADE_PATH, 2),
        "symbol": F.upper(F.regexp_extract(name, TRADE_NAME, 1)),
        "year": _int_group(name, TRADE_NAME, 3),
        "month": _int_group(name, TRADE_NAME, 4),
        "part": F.coalesce(_int_group(name, TRADE_NAME, 6), F.lit(1)),
        "file_name": name,
    }


def step_us(interval: Column) -> Column:
    """Bar length in microseconds for an interval label; null for '1mo' and unknown labels."""
    pairs = []
    for label, us in INTERVAL_STEP_US.items():
        if us is not None:
            pairs += [F.lit(label), F.lit(us).cast("long")]
    return F.try_element_at(F.create_map(*pairs), interval)


def interval_known(interval: Column) -> Column:
    """True for the sixteen published interval labels."""
    return interval.isin(list(INTERVAL_STEP_US))
