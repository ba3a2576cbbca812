"""Finding licence statements in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.license_rules import Rule, signature_rules

#: Bytes that belong to words once A-Z is lower-cased: digits, letters and everything beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
WORD, GAP = rb"[0-9a-z\x80-\xff]", rb"[^0-9a-z\x80-\xff]+"
FOUND = "array<struct<label: string, start: int, end: int, confidence: double>>"


def over_words(pattern: str) -> re.Pattern[bytes]:
    """A pattern whose spaces stand for what separates words, bound to whole words."""
    spaced = pattern.encode().replace(b" ?", b"(?:" + GAP + b")?").replace(b" ", GAP)
    return re.compile(rb"(?<!" + WORD + rb")(?:" + spaced + rb")(?!" + WORD + rb")", re.DOTALL)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str],
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Find ``phrases`` (label by phrase) and licence statements in every text.

    Texts are lower-cased (A-Z) and read as words of digits, letters and characters beyond
    ASCII. A rule's expression runs only on texts that contain its keyword. Detections are
    taken by priority, then length; one that lies within a taken one is dropped, so that
    "GNU Lesser General Public License" is not also reported as another licence. Phrases are
    always reported, every place of them.

    Returns doc_id, n_words, phrases and licenses: arrays of label, first word, end word
    (exclusive) and confidence, in text order. Null and empty texts have no words; rows given
    twice come out twice. Other columns are not read.
    """
    sought = [(label, phrase.encode().split()[0], over_words(phrase)) for phrase, label in phrases.items()]
    by_keyword: dict[bytes, list[tuple[Rule, re.Pattern[bytes]]]] = {}
    for rule in signature_rules() if rules is None else rules:
        by_keyword.setdefault(rule.keyword.encode(), []).append((rule, over_words(rule.pattern)))

    def scan(text: bytes) -> tuple[int, list[dict], list[dict]]:
        inside = IN_WORD[np.frombuffer(text, np.uint8)]
        starts = np.flatnonzero(np.diff(inside, prepend=False) & inside)

        def detection(label: str, match: re.Match[bytes], confidence: float) -> dict:
            first, end = np.searchsorted(starts, match.span()).tolist()
            return {"label": label, "start": first, "end": end, "confidence": confidence}

        places = [detection(label, m, 0.5) for label, word, sign in sought if word in text for m in sign.finditer(text)]
        matches = [
            (rule, match) for keyword, gated in by_keyword.items() if keyword in text for rule, sign in gated for match in sign.finditer(text)
        ]
        matches.sort(key=lambda x: (-x[0].priority, x[1].start() - x[1].end(), x[1].start()))
        taken = [detection(rule.label, match, rule.confidence) for rule, match in _uncovered(matches)]
        return len(starts), *(sorted(x, key=lambda d: (d["start"], d["end"], d["label"])) for x in (places, taken))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("confidence", pa.float64())]))
        for batch in batches:
            words, places, taken = zip(*[scan((text or b"").lower()) for text in batch["text"].to_pylist()], strict=True) if len(batch) else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array(words, pa.int64()),
                "phrases": pa.array(places, kind), "licenses": pa.array(taken, kind),
            })

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return columns.mapInArrow(scan_batches, f"doc_id {id_type}, n_words long, phrases {FOUND}, licenses {FOUND}")


def _uncovered(matches: list[tuple[Rule, re.Match[bytes]]]) -> Iterator[tuple[Rule, re.Match[bytes]]]:
    """The matches, best first, that do not lie within one taken before."""
    starts: list[int] = []  # of the taken intervals that lie in no other, with their ends
    ends: list[int] = []
    for rule, match in matches:
        start, end = match.span()
        at = int(np.searchsorted(starts, start, side="right"))
        if at and ends[at - 1] >= end:
            continue
        yield rule, match
        covered = at
        while covered < len(ends) and ends[covered] <= end:
            covered += 1
        if at and starts[at - 1] == start:
            at -= 1
        starts[at:covered], ends[at:covered] = [start], [end]
