"""Landed tables for the tests: made from given lines, or read from TEST_DATA_DIR."""

from __future__ import annotations

import os
from datetime import datetime

import pytest


def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


LANDED = datetime(2025, 12, 1)


def landed_tables(spark, files: dict[str, list[str] | None]):
    """kline_lines and extracted_files for the given files; None means a zero-byte file."""
    lines, listing = [], []
    for path, content in files.items():
        content = content or []
        size = sum(len(x.encode("utf-8")) + 1 for x in content)
        listing.append((path, size, LANDED))
        lines += [(path, i, text, LANDED) for i, text in enumerate(content, start=1)]
    kl = spark.createDataFrame(lines, "file_path string, line_no long, line string, loaded_at timestamp_ntz")
    ef = spark.createDataFrame(listing, "path string, length long, modified_at timestamp_ntz")
    return kl, ef
