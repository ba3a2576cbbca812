"""Archive checks, replacement log, exchange info, manifests and trade ids on small made-up inputs."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest

WHEN = datetime(2025, 3, 1)


def _blobs(spark, items):
    rows = [(p, WHEN, len(c), c) for p, c in items]
    return spark.createDataFrame(rows, "path string, modified_at timestamp_ntz, length long, content binary")


def _sha(b: bytes) -> str:
    return hashlib.sha256(b).hexdigest()


D = "data/spot/monthly/klines/ABCUSDT/1h/"


def _exchange_info(spark, docs):
    rows = [(i, m, datetime(2025, 1, i), body) for i, (m, body) in enumerate(docs, start=1)]
    return spark.createDataFrame(rows, "snapshot_id long, market string, fetched_at timestamp_ntz, body string")


REQUEST = (
    "request_id long, requested_at timestamp_ntz, market string, dataset string, symbols array<string>, "
    "intervals array<string>, years array<int>, months array<int>, dates array<date>, start_date date, "
    "end_date date, skip_monthly boolean, skip_daily boolean, with_checksum boolean, folder string"
)


def test_unknown_interval_labels_are_reported_not_returned(spark):
    from bars import B, HEADER, bar
    from landing import landed_tables
    from tapeaudit.operators import findings

    kl, _ = landed_tables(spark, {
        "extracted/spot/klines/AAAUSDT/2m/AAAUSDT-2m-2025-01.csv": [HEADER, bar(B)],
        "extracted/spot/klines/AAAUSDT/1h/AAAUSDT-1h-2025-01.csv": [HEADER, bar(B)],
    })
    assert [(r["interval"], r["step_us"]) for r in findings.attach_step(kl).collect()] == [("1h", 3_600_000_000)]
    assert [r["interval"] for r in findings.unknown_interval_series(kl).collect()] == ["2m"]


def _zip(members: dict[str, bytes]) -> bytes:
    import io
    import zipfile

    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return held.getvalue()
