"""Executor-side file writes with retry-safe publication.

Used by jobs that must produce files with exact names (extracted CSVs, landed
archives). Each file is written under a unique temporary name and then moved
into place, so a retried or speculative task never leaves a half-written file
under the final name. Works for any URI pyarrow's filesystem layer resolves
(local paths, HDFS, object stores).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a URI or local path, in the spellings that Spark accepts too."""
    uri = re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]://", "s3://", uri))
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", uri):
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *[p.strip("/") for p in parts])


def exists(filesystem: pafs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def write_atomically(filesystem: pafs.FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    """Write ``chunks`` to ``path`` via a temporary sibling and a move; return bytes written."""
    parent = posixpath.dirname(path)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    size = 0
    with filesystem.open_output_stream(tmp) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    filesystem.move(tmp, path)
    return size


def write_files(blobs: DataFrame, root: str) -> int:
    """Write each row's ``content`` at its ``path`` below ``root``; return the number of files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve(root)
        for batch in batches:
            sizes = [
                write_atomically(filesystem, join(base, path.as_py()), [content.as_py() or b""])
                for path, content in zip(batch["path"], batch["content"], strict=True)
            ]
            yield pa.record_batch({"bytes": pa.array(sizes, pa.int64())})

    return blobs.select("path", "content").mapInArrow(run, "bytes long").count()
