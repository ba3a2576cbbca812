"""Toxic passages, and how likely a text is toxic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z and blanks ASCII signs.
READ = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
#: Words the model has not learned are judged by so many first bytes.
STEM = 4
#: What a word that tells nothing costs a passage.
GAP_COST = 0.1
#: How much likelier a word's counts must be under its own rates than by chance, as a logarithm.
#: Among a hundred thousand words, many would pass a lower bar by chance, and long texts would
#: add them up.
SURE = 8.0
REMEMBERED_WORDS = 500_000


class ToxicityModel(NamedTuple):
    """Log-odds by word and by stem (ending in ``*``); level and slope of the calibration."""

    log_odds: dict[bytes, float]
    level: float
    slope: float


def features(text: bytes) -> Counter[bytes]:
    """How often each word and each stem occurs; the empty word counts them all."""
    words = Counter(text.translate(READ).split())
    uses = words.copy()
    for word, n in words.items():
        if len(word) > STEM:
            uses[word[:STEM] + b"*"] += n
    uses[b""] = words.total()
    return uses


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    rows: int = 20_000, vocabulary: int = 50_000, prior: float = 1.0,
) -> ToxicityModel:
    """Learn from ``labels`` (1: toxic, 0: clean) of ``docs``.

    The sample is bounded: ``rows`` labelled rows in the order of a hash of their ids. Three
    quarters of them teach the words' log-odds: how often the word occurs in toxic and in clean
    texts, for its share of their words, smoothed by a Dirichlet prior of ``prior`` occurrences
    divided like all words. The ``vocabulary`` words surest to tell the classes apart are kept,
    by the number of documents with them, as one document may repeat a word at will. The other
    quarter calibrates. Rows without text or label count for nothing; without words of both
    classes every text scores as the labels' average.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    fold = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)) == 0
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(rows).select("id", "toxic", fold.alias("calibrates"))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null").join(F.broadcast(chosen), "id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, uses = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = features(text)
                counts[toxic].update(found.keys())
                uses[toxic].update(found)
        found = [*counts[0].keys() | counts[1].keys()]
        for start in range(0, len(found), 100_000):
            part = found[start : start + 100_000]
            yield pa.record_batch({"word": pa.array(part, pa.binary())} | {
                name: pa.array([counter[word] for word in part], pa.int64())
                for name, counter in zip(("clean", "toxic", "clean_uses", "toxic_uses"), counts + uses, strict=True)
            })

    teaching = sample.where("not calibrates").select("text", "toxic").mapInArrow(
        count, "word binary, clean long, toxic long, clean_uses long, toxic_uses long"
    )
    words = teaching.groupBy("word").agg(*[F.sum(name).alias(name) for name in teaching.columns[1:]])
    total = words.where("word = X''").first()
    n_clean, n_toxic = (total["clean"], total["toxic"]) if total else (0, 0)
    if not total or not total["clean_uses"] or not total["toxic_uses"]:
        share = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))), 0.0)

    ratio = total["toxic_uses"] / total["clean_uses"]
    smoothed = (F.col("toxic_uses") + prior * ratio / (1 + ratio)) / (F.col("clean_uses") + prior / (1 + ratio))
    log_odds = F.log(smoothed) - F.log(F.lit(ratio))
    share = n_toxic / (n_clean + n_toxic)
    toxic, clean, both = F.col("toxic"), F.col("clean"), F.col("toxic") + F.col("clean")
    sureness = F.when(toxic > 0, toxic * F.log(toxic / both / share)).otherwise(0) + F.when(clean > 0, clean * F.log(clean / both / (1 - share))).otherwise(0)
    telling = words.where("word <> X''").select("word", log_odds.alias("log_odds"), sureness.alias("sureness"))
    kept = telling.where(F.col("sureness") >= SURE).orderBy(F.desc("sureness"), "word").limit(vocabulary).collect()
    model = ToxicityModel({bytes(row["word"]): row["log_odds"] for row in kept}, 0.0, 1.0)

    evidence = toxicity_scorer(spark, model)(F.col("text"))["evidence"]
    calibration = np.array(sample.where("calibrates").select(evidence, "toxic").collect(), float).reshape(-1, 2)
    return model._replace(**_calibrated(calibration[:, 0], calibration[:, 1]))


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> dict[str, float]:
    """Logistic regression of the label on the evidence, lightly held to 0."""
    x, weights = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), slope)
    return {"level": float(weights[0]), "slope": float(weights[1])}


def top_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, sum), found in linear time (Ruzzo and Tompa).

    Only positive scores can begin or end one, so the scan visits those alone.
    """
    sums = np.append(0.0, np.cumsum(scores))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last with less before
    for k in np.flatnonzero(scores > 0).tolist():
        start, before, after = k, sums[k], sums[k + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= after:
                break
            start, before, _, _, earlier = found[at][0], found[at][2], *found[at][2:]
            del found[at:]
            at = earlier
        found.append((start, k + 1, before, after, at))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def damped_sum(words: list[bytes], scores: np.ndarray, total: float) -> float:
    """A passage's sum if the n-th occurrence of a toxic word in it counts 1/n."""
    seen: Counter[bytes] = Counter()
    for k in np.flatnonzero(scores > 0).tolist():
        seen[words[k]] += 1
        total -= float(scores[k]) * (1 - 1 / seen[words[k]])
    return total


class WordScores(dict):
    """A word's log-odds, or its stem's, less the cost of a gap."""

    def __init__(self, log_odds: dict[bytes, float]):
        super().__init__()
        self.log_odds = log_odds

    def __missing__(self, word: bytes) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        known = self.log_odds.get(word)
        score = self[word] = (self.log_odds.get(word[:STEM] + b"*", 0.0) if known is None else known) - GAP_COST
        return score


def toxicity_scorer(spark: SparkSession, model: ToxicityModel, least: float = 3.0):
    """A function of a text column that gives struct(score, evidence, passages).

    A text's words score their log-odds wherever they occur; every maximal scoring segment is a
    toxic passage if its sum exceeds the logarithm of the text's length by ``least``. Among n
    clean words, a log-odds sum of S or more is expected some n * exp(-S) times (Karlin and
    Altschul), so the evidence adds up exp(S) / n over all segments, and the score turns it into
    the probability that the text is toxic. As a word once used is likely to come again, repeats
    within a segment are damped in the evidence; in another segment the word counts anew. Null and empty texts have no evidence, which scores low.
    ``passages`` are word intervals, end exclusive, with their sums.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, evidence: double, passages: array<struct<start: int, end: int, sum: double>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordScores(shared.value.log_odds)
        level, slope = shared.value.level, shared.value.slope
        for batch in batches:
            evidence, passages = [], []
            for text in batch.to_pylist():
                tokens = (text or b"").translate(READ).split()
                scores = np.fromiter(map(words.__getitem__, tokens), np.float64, len(tokens))
                segments = top_passages(scores)
                length = np.log(len(tokens) or 1)
                damped = (damped_sum(tokens[a:b], scores[a:b], s) for a, b, s in segments)
                evidence.append(float(np.logaddexp.reduce([0.0, *(s - length for s in damped)])))
                passages.append([{"start": a, "end": b, "sum": s} for a, b, s in segments if s >= length + least])
            evidence = np.array(evidence, float)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("sum", pa.float64())]))
            scores = 1 / (1 + np.exp(-level - slope * evidence))
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence), pa.array(passages, kind)], ["score", "evidence", "passages"])

    def scored(text: Column) -> Column:
        return score(text.cast("binary"))

    return scored
