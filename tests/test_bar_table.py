"""The clean bar table, backfills, refreshes and jobs on real files, over small made-up inputs."""

from __future__ import annotations

import hashlib
import io
import zipfile
from datetime import date, datetime

from bars import HEADER, SECOND, B, bar, spot_path
from landing import landed_tables
from tapeaudit.operators.backfill import backfill_plan, filled_steps
from tapeaudit.plans.bar_table import backfill_bars, write_clean_bars
from tapeaudit.plans.corrections import apply_corrections
from tapeaudit.plans.refresh import refresh_archives

HOUR = 3600 * SECOND
MONTHLY, DAILY = (spot_path("AAAUSDT", "1h", f"AAAUSDT-1h-2025-10{day}.csv") for day in ("", "-01"))
WHEN = datetime(2025, 11, 1)


def zipped(**members: list[str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, lines in members.items():
            archive.writestr(f"{name}.csv", "".join(line + "\n" for line in lines))
    return out.getvalue()


def blobs(spark, contents: dict[str, bytes]):
    rows = [(path, WHEN, len(content), content) for path, content in contents.items()]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")


def with_sidecar(path: str, content: bytes) -> dict[str, bytes]:
    return {path: content, f"{path}.CHECKSUM": f"{hashlib.sha256(content).hexdigest()}  {path}\n".encode()}


def test_monthly_bars_win_and_rejected_records_keep_their_reason(spark, scratch_dir):
    lines, _ = landed_tables(spark, {
        MONTHLY: [HEADER, bar(B, close="1.1"), bar(B, close="1.2"), bar(B + HOUR, high="0.1"), "odd,line"],
        DAILY: [bar(B, close="1.3"), bar(B + HOUR), bar(B + 2 * HOUR, volume="nan")],
    })
    result = write_clean_bars(spark, lines.unionByName(lines), scratch_dir)
    assert {(r.open_us - B, r.close, r.copies) for r in result.bars.collect()} == {(0, 1.2, 3), (HOUR, 1.5, 1)}
    assert {(r.file_path, r.row_no, r.reason) for r in result.rejected.collect()} == {
        (MONTHLY, 3, "ohlc_high_below_low"), (MONTHLY, 4, "malformed_row_column_count"), (DAILY, 3, "volume_missing"),
    }


def test_backfill_uses_confirmed_archives_only_and_adds_nothing_twice(spark, scratch_dir):
    lines, listing = landed_tables(spark, {MONTHLY: [HEADER, bar(B, high="wrong")]})
    folder = "data/spot/daily/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10-0"
    day = [bar(B), bar(B + HOUR), bar(B + HOUR, close="1.1"), bar(B + 2 * HOUR, low="9"), bar(B + 30 * HOUR)]
    source = blobs(spark, with_sidecar(f"{folder}1.zip", zipped(a=day)) | with_sidecar(f"{folder}3.zip", b"no archive") | {f"{folder}2.zip": zipped(a=[bar(B + 24 * HOUR)])})
    held = blobs(spark, {"data/none": b""})
    result = backfill_bars(spark, listing, lines, held, source, f"{scratch_dir}/first")
    assert [(r.open_us - B, r.close) for r in result.bars.collect()] == [(HOUR, 1.1)]
    assert {r.archive for r in result.rejected.collect()} == {f"{folder}2.zip", f"{folder}3.zip"}

    added, _ = landed_tables(spark, {DAILY: [bar(B + HOUR, close="1.1")]})
    assert backfill_bars(spark, listing, lines.unionByName(added), held, source, f"{scratch_dir}/second").bars.isEmpty()


def test_lines_are_read_once_to_find_the_days_that_lack_bars(spark):
    # Made-up hourly bars: the first day is whole, the second has two steps, one of them twice; odd records count for nothing.
    odd = ["", "1,2", bar("soon"), bar(5), bar(B + 26 * HOUR), bar(B + 26 * HOUR + 1)]
    lines, listing = landed_tables(spark, {MONTHLY: [HEADER, *(bar(B + n * HOUR) for n in range(24)), *odd], DAILY: [bar(B + 25 * HOUR)], "notes.csv": ["x"]})
    folder = "data/spot/daily/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10-"
    plan = backfill_plan(listing, filled_steps(lines.unionByName(lines)), blobs(spark, {f"{folder}02.zip": b""}), blobs(spark, {f"{folder}03.zip": b""}))
    found = {r.day.day: (r.symbol, r.expected, r.present, r.path, r.held, r.on_source) for r in plan.collect()}
    absent = {day: ("AAAUSDT", 24, 0, f"{folder}{day:02d}.zip", False, day == 3) for day in range(3, 32)}
    assert found == {2: ("AAAUSDT", 24, 2, f"{folder}02.zip", True, False)} | absent
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()


REQUESTS = (
    "request_id long, requested_at timestamp_ntz, market string, dataset string, symbols array<string>, intervals array<string>, years array<int>, "
    "months array<int>, dates array<date>, start_date date, end_date date, skip_monthly boolean, skip_daily boolean, with_checksum boolean, folder string"
)


def test_corrections_reach_the_bar_table_once(spark, scratch_dir):
    """The source's monthly archive changes one bar, drops one, and adds one that a daily archive held already."""
    monthly = "data/spot/monthly/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10.zip"
    daily = "data/spot/daily/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10-01.zip"
    old = zipped(a=[HEADER, bar(B), bar(B + HOUR), bar(B + 2 * HOUR)])
    new = zipped(a=[HEADER, bar(B), bar(B + HOUR, close="1.1"), bar(B + 3 * HOUR), bar(B + 4 * HOUR), bar(B + 5 * HOUR, low="9")])
    other = {daily: zipped(a=[bar(B + 3 * HOUR)]), "data/spot/daily/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10-02.zip": b"no archive"}
    source = blobs(spark, with_sidecar(monthly, new))
    first = apply_corrections(spark, blobs(spark, {monthly: old} | other), source, f"{scratch_dir}/first")
    changes = {(r.open_us - B) // HOUR: (r.change, r.close, r.archive) for r in first.changes.collect()}
    assert changes == {1: ("changed", 1.1, monthly), 2: ("removed", 1.5, monthly), 4: ("added", 1.5, monthly)}
    assert sorted((r.open_us - B) // HOUR for r in first.bars.collect()) == [0, 1, 3, 4]
    assert [r.archive for r in first.errors.collect()] == ["data/spot/daily/klines/AAAUSDT/1h/AAAUSDT-1h-2025-10-02.zip"]
    assert apply_corrections(spark, blobs(spark, {monthly: new} | other), source, f"{scratch_dir}/second").changes.isEmpty()
