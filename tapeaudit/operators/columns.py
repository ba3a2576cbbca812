"""Output column specification for combined bars: select, rename, convert to UTC, type.

The specification is validated on the driver (it is a handful of names) and then
applied as one ``select`` over the annotated records, so projection, renaming,
UTC conversion and typing cost a single projection inside the scan's stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeaudit.functions import parse as P
from tapeaudit.schema import BAR_FIELDS, BAR_LABELS, LABEL_TO_FIELD, TIME_FIELDS

FIELD_TO_LABEL = {f: lbl for lbl, f in LABEL_TO_FIELD.items()}


@dataclass(frozen=True)
class OutputColumn:
    """One output column: the bar field it comes from, its name, and UTC conversion."""

    source: str
    name: str
    utc: bool = False


def resolve_selection(keep: list[str] | None = None, drop: list[str] | None = None) -> list[str]:
    """Fields to output, as internal names, from a keep-list or a drop-list of labels.

    A keep-list gives its own order, a drop-list the schema order, neither all
    twelve. Unknown labels, duplicates, both lists, or an empty result are errors.
    """
    if keep is not None and drop is not None:
        raise ValueError("give a keep list or a drop list, not both")
    for kind, names in (("keep", keep), ("drop", drop)):
        if names is None:
            continue
        unknown = [n for n in names if n not in LABEL_TO_FIELD]
        if unknown:
            raise ValueError(f"unknown column labels in {kind} list: {unknown}")
        if len(set(names)) != len(names):
            raise ValueError(f"duplicate column labels in {kind} list: {names}")
    if keep is not None:
        chosen = [LABEL_TO_FIELD[n] for n in keep]
    elif drop is not None:
        dropped = {LABEL_TO_FIELD[n] for n in drop}
        chosen = [f for f in BAR_FIELDS if f not in dropped]
    else:
        chosen = list(BAR_FIELDS)
    if not chosen:
        raise ValueError("column selection is empty")
    return chosen


def resolve_renames(selected: list[str], renames: dict[str, str] | None) -> list[str]:
    """Output names after renaming, all at once (so swaps work).

    Keys name selected columns by label (or internal name); values must be
    non-blank strings. Unmapped columns take their published label. Final names
    must be distinct ignoring case.
    """
    renames = renames or {}
    by_source: dict[str, str] = {}
    for source, target in renames.items():
        field = LABEL_TO_FIELD.get(source, source if source in BAR_FIELDS else None)
        if field is None:
            raise ValueError(f"unknown rename source: {source!r}")
        if field not in selected:
            raise ValueError(f"rename source is not selected: {source!r}")
        if not isinstance(target, str) or not target.strip():
            raise ValueError(f"rename target for {source!r} must be a non-blank string")
        by_source[field] = target
    names = [by_source.get(f, FIELD_TO_LABEL[f]) for f in selected]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"output column names collide: {names}")
    return names


def resolve_utc(selected: list[str], names: list[str], utc_columns: list[str] | None) -> list[bool]:
    """Which output columns become UTC instants; each must be an output name from a time field."""
    utc_columns = utc_columns or []
    if len(set(utc_columns)) != len(utc_columns):
        raise ValueError(f"duplicate UTC columns: {utc_columns}")
    by_name = dict(zip(names, selected))
    for col in utc_columns:
        if col not in by_name:
            raise ValueError(f"UTC column is not an output column: {col!r}")
        if by_name[col] not in TIME_FIELDS:
            raise ValueError(f"UTC column {col!r} does not come from Open time or Close time")
    return [n in utc_columns for n in names]


def output_spec(
    keep: list[str] | None = None,
    drop: list[str] | None = None,
    renames: dict[str, str] | None = None,
    utc_columns: list[str] | None = None,
) -> list[OutputColumn]:
    """Validate and combine selection, renaming and UTC conversion, in that order.

    Without renames or UTC conversion, columns keep their internal names; once a
    rename is requested the output is published under labels with the renames
    applied.
    """
    selected = resolve_selection(keep, drop)
    if renames or utc_columns:
        names = resolve_renames(selected, renames)
    else:
        names = list(selected)
    utc = resolve_utc(selected, names, utc_columns)
    return [OutputColumn(s, n, u) for s, n, u in zip(selected, names, utc)]


def _us_of(field: str) -> str:
    return "open_us" if field == "open_time" else "close_us"


def typed_column(col: OutputColumn) -> Column:
    """The typed value of an output column (double, long, or UTC timestamp)."""
    if col.utc:
        return P.utc_timestamp(F.col(_us_of(col.source))).alias(col.name)
    return F.col(col.source).alias(col.name)


def text_column(col: OutputColumn) -> Column:
    """The CSV text of an output column: original cell text, or UTC time text.

    UTC text reads ``YYYY-MM-DD HH:MM:SS+00:00`` with six fractional digits when the
    sub-second part is non-zero, and is empty when the time is invalid.
    """
    if not col.utc:
        return F.col(f"raw_{col.source}").alias(col.name)
    ts = P.utc_timestamp(F.col(_us_of(col.source)))
    frac = F.col(_us_of(col.source)) % F.lit(1_000_000)
    text = F.when(frac == 0, F.date_format(ts, "yyyy-MM-dd HH:mm:ssxxx")).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSSxxx")
    )
    return F.coalesce(text, F.lit("")).alias(col.name)


def project_typed(records: DataFrame, spec: list[OutputColumn], extra: list[str] | None = None) -> DataFrame:
    """Apply an output specification to annotated well-formed records, typed."""
    return records.select(*(extra or []), *[typed_column(c) for c in spec])


def project_text(records: DataFrame, spec: list[OutputColumn], extra: list[str] | None = None) -> DataFrame:
    """Apply an output specification to annotated well-formed records, as CSV text."""
    return records.select(*(extra or []), *[text_column(c) for c in spec])


def header_labels(spec: list[OutputColumn]) -> list[str]:
    return [c.name for c in spec]


__all__ = [
    "BAR_LABELS",
    "OutputColumn",
    "header_labels",
    "output_spec",
    "project_text",
    "project_typed",
    "resolve_renames",
    "resolve_selection",
    "resolve_utc",
]
