"""Streaming audits: a restart resumes without double counting and late files correct the counts."""

from __future__ import annotations

import time
from datetime import datetime

from bars import B, HEADER, SECOND, bar, spot_path
from tapeaudit.operators import rollups
from tapeaudit.streaming import checksums as checksum_stream
from tapeaudit.streaming import issue_counts as count_stream

LINES = "file_path string, line_no long, line string, loaded_at timestamp_ntz"


def _step(spark, files: dict[str, list[str]], when: datetime):
    rows = []
    for name, content in files.items():
        rows += [(spot_path("BTCUSDT", "1s", name), i, t, when) for i, t in enumerate(content, start=1)]
    return spark.createDataFrame(rows, LINES)


def _run(spark, landing, listing, state):
    stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(landing)
    count_stream.run_issue_count_stream(spark, stream, listing, state).awaitTermination()
    return sorted(tuple(r) for r in count_stream.running_totals(spark, state).collect())


def test_restart_and_late_file(spark, scratch_dir):
    # Made-up bar files; part2 lands last although it sorts between part1 and part3,
    # and one line of part1 is delivered twice.
    steps = [
        {"BTCUSDT-1s-2025-10-part1.csv": [HEADER, bar(B), bar(B + SECOND), bar(B + SECOND)]},
        {"BTCUSDT-1s-2025-10-part3.csv": [HEADER, bar(B + 4 * SECOND), bar(B + 5 * SECOND, volume=-1)]},
        {"BTCUSDT-1s-2025-10-part2.csv": [HEADER, bar(B + 2 * SECOND), bar(B + 3 * SECOND), "1,2"]},
    ]
    frames = [_step(spark, files, datetime(2025, 11, i + 1)) for i, files in enumerate(steps)]
    frames[0] = frames[0].unionByName(frames[0].where("line_no = 2"))
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    listing = spark.createDataFrame(
        [(r["file_path"], 100, datetime(2025, 11, 4)) for r in everything.select("file_path").distinct().collect()],
        "path string, length long, modified_at timestamp_ntz",
    )
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for frame in frames[:2]:
        frame.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)
    before = dict(((r[4], r[5]) for r in _run(spark, landing, listing, state)))
    assert before.get("timestamp_gap") == 1
    frames[2].coalesce(1).write.mode("append").parquet(landing)
    after = _run(spark, landing, listing, state)
    batch = sorted(tuple(r) for r in rollups.audit_all_series(everything, listing).collect())
    assert after == batch
    assert "timestamp_gap" not in {r[4] for r in after}


def test_late_sidecar_updates_the_status(spark, scratch_dir):
    import hashlib

    # Made-up archive bytes and sidecar.
    body = b"PK made-up archive"
    path = "data/spot/monthly/klines/BTCUSDT/1s/BTCUSDT-1s-2025-10.zip"
    schema = "path string, modified_at timestamp_ntz, length long, content binary"
    archive = spark.createDataFrame([(path, datetime(2025, 11, 1), len(body), body)], schema)
    side = (hashlib.sha256(body).hexdigest() + "  BTCUSDT-1s-2025-10.zip\n").encode()
    sidecar = spark.createDataFrame([(path + ".CHECKSUM", datetime(2025, 11, 2), len(side), side)], schema)
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for frame in (archive, sidecar):
        frame.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    checksum_stream.run_checksum_stream(spark, stream, state).awaitTermination()
    updates = sorted((r["batch"], r["status"]) for r in checksum_stream.status_updates(spark, state).collect())
    assert updates == [(0, "MISSING_CHECKSUM"), (1, "CHECKSUM_OK")]
    assert [r["status"] for r in checksum_stream.current_statuses(spark, state).collect()] == ["CHECKSUM_OK"]


def test_a_header_that_lands_alone_belongs_to_its_rows(spark, scratch_dir):
    """Made-up file whose header lands a step before its rows."""
    whole = _step(spark, {"BTCUSDT-1s-2025-10.csv": [HEADER, bar(B), bar(B + SECOND), "1,2"]}, datetime(2025, 11, 1))
    listing = spark.createDataFrame([(spot_path("BTCUSDT", "1s", "BTCUSDT-1s-2025-10.csv"), 100, datetime(2025, 11, 1))], "path string, length long, modified_at timestamp_ntz")
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for part in ("line_no = 1", "line_no > 1"):
        whole.where(part).coalesce(1).write.mode("append").parquet(landing)
        found = _run(spark, landing, listing, state)
    assert found == sorted(tuple(r) for r in rollups.audit_all_series(whole, listing).collect())


def test_trade_bars_are_corrected_by_late_trades(spark, scratch_dir):
    """The trades are made up: a copy that counts lands last and moves its trade to another minute."""
    from tapeaudit.streaming import trade_bars

    minute = 60_000_000
    start = 1_740_000_000_000_000 // minute * minute

    def lines(name, *trades):
        path = f"extracted/spot/trades/ABCUSDT/{name}"
        return [(path, n, f"{i},{price},{qty},1,{t},True,True", datetime(2025, 3, 1)) for n, (i, price, qty, t) in enumerate(trades, start=1)]

    steps = [
        lines("ABCUSDT-trades-2025-03.csv", (1, 10, 1, start), (2, 12, 2, start + 5), (3, 9, 1, start + minute)),
        lines("ABCUSDT-trades-2025-04.csv", (4, 20, 1, start + 3), (4, 21, 5, start + 3), ("x", 1, 1, start), (5, "nan", 1, start)),
        lines("ABCUSDT-trades-2025-02.csv", (3, 9.5, 1, start + 7), (0, 11, 1, start - 1)),
        lines("notes.csv", (7, 1, 1, start)),
    ]
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    seen = []
    for step in steps:
        frame = spark.createDataFrame(step, LINES)
        frame.unionByName(frame.limit(1)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(landing)
        trade_bars.run_trade_bar_stream(spark, stream, state).awaitTermination()
        rows = trade_bars.current_bars(spark, state).collect()
        seen.append({(r.open_us - start) // minute: (r.open, r.high, r.low, r.close, r.volume, r.quote_volume, r.trades) for r in rows})
    first, second = (10, 12, 10, 12, 3, 34, 2), (10, 20, 10, 12, 4, 54, 3)
    last = {-1: (11, 11, 11, 11, 1, 11, 1), 0: (10, 20, 9.5, 9.5, 5, 63.5, 4)}
    assert seen == [{0: first, 1: (9, 9, 9, 9, 1, 9, 1)}, {0: second, 1: (9, 9, 9, 9, 1, 9, 1)}, last, last]

    # A batch that runs again after a stop replaces what it had written.
    again = spark.createDataFrame(steps[2], LINES)
    trade_bars._handler(state)(again, 2)
    assert {(r.open_us - start) // minute: r.trades for r in trade_bars.current_bars(spark, state).collect()} == {-1: 1, 0: 4}


def test_a_batch_types_its_records_once_for_both_summaries(spark, scratch_dir, monkeypatch):
    """Made-up files with odd rows: their typed records, without the texts, are all stored before the counts need them."""
    files = {
        "BTCUSDT-1s-2025-10.csv": [HEADER, bar(B), bar(B + 3 * SECOND, volume="x"), "", "1,2"],
        "BTCUSDT-1s-2025-11.csv": [bar(B + SECOND), bar("soon"), bar(B + SECOND, high=-1)],
        "BTCUSDT-1s-2025-12.csv": [HEADER],
    }
    landed = _step(spark, files, datetime(2025, 12, 1))
    listing = spark.createDataFrame([(spot_path("BTCUSDT", "1s", "BTCUSDT-1s-2025-09.csv"), 0, datetime(2025, 12, 1))], "path string, length long, modified_at timestamp_ntz")
    summarise, seen = count_stream.file_summaries, []

    class Counts:
        """The counts; when they are written, it notes which records are stored."""

        def __init__(self, annotated, counts):
            self.annotated, self.counts = annotated, counts

        @property
        def write(self):
            stored = [(x.numCachedPartitions(), x.numPartitions()) for x in spark.sparkContext._jsc.sc().getRDDStorageInfo()]
            seen.append((self.annotated.columns, stored))
            return self.counts.write

    def noted(annotated):
        counts, edges = summarise(annotated)
        return Counts(annotated, counts), edges

    monkeypatch.setattr(count_stream, "file_summaries", noted)
    state = count_stream.StreamState(f"{scratch_dir}/state")
    count_stream._handler(state, listing, 2)(landed.unionByName(landed.where("line_no = 2")), 0)
    [(columns, stored)] = seen
    assert not {"line", "text", "fields", "raw_open"} & set(columns)
    assert any(done == parts > 0 for done, parts in stored)
    found = sorted(tuple(r) for r in count_stream.running_totals(spark, state.root).collect())
    assert found == sorted(tuple(r) for r in rollups.audit_all_series(landed, listing).collect())
