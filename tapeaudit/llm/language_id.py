"""Language identification by cross parsing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeaudit.llm.pretokens import LETTER, classes

UNKNOWN = "und"
#: Texts are parsed in stretches of so many characters, side by side; ``phrases`` joins them again.
STRETCH = 256
CHARACTERS = 2_000_000
#: States: no such phrase, and between two phrases. Symbols: beyond a text's end, and no letter.
DEAD, START = 0, 1
PADDING, GAP = 0, 1
SYMBOL_BITS = 21
#: So many letters and languages get tables without empty slots to search, at most 16 megabytes each.
TABLE_LETTERS, TABLE_LANGUAGES = 62, 16


class Automaton(NamedTuple):
    """The suffix automaton of a language's text, as a hash table of its steps by state and symbol.

    It has at most three steps per character and eight slots of 16 bytes per step, however many letters
    the language has.
    """

    steps: np.ndarray
    targets: np.ndarray
    characters: int
    #: For few languages of few letters: each symbol's column, and the next state by state and column.
    columns: np.ndarray | None = None
    table: np.ndarray | None = None

    def follow(self, state: np.ndarray | int, symbol: np.ndarray) -> np.ndarray:
        if self.table is not None:
            return self.table[state * (TABLE_LETTERS + 2) + self.columns[symbol]].astype(np.int64)
        wanted = state << SYMBOL_BITS | symbol
        slot = _slot(wanted, len(self.steps))
        reached = self.targets[slot]
        missed = np.flatnonzero(self.steps[slot] != wanted)
        slot, wanted = slot[missed], wanted[missed]
        while len(missed):
            found = self.steps[slot]
            reached[missed] = np.where(found == wanted, self.targets[slot], DEAD)
            other = np.flatnonzero((found != wanted) & (found != 0))
            missed, wanted, slot = missed[other], wanted[other], (slot[other] + 1) & (len(self.steps) - 1)
        return reached


def with_table(language: Automaton) -> Automaton:
    """The automaton with a table of all states and letters, unless it has too many letters."""
    states, letters = np.divmod(language.steps[language.steps > 0], 1 << SYMBOL_BITS)
    known = np.unique(letters)
    if len(known) > TABLE_LETTERS + 1:
        return language
    columns = np.zeros(1 << SYMBOL_BITS, np.uint8)
    columns[known] = np.arange(1, len(known) + 1)
    table = np.zeros((int(language.targets.max()) + 1, TABLE_LETTERS + 2), np.int32)
    table[states, columns[letters]] = language.targets[language.steps > 0]
    return language._replace(columns=columns, table=table.ravel())


def _slot(step: np.ndarray, slots: int) -> np.ndarray:
    """Where the search for a step begins; ``slots`` is a power of two."""
    return ((step * -7046029254386353131) >> 32) & (slots - 1)


class LanguageModel(NamedTuple):
    automata: dict[str, Automaton]


def learn_languages(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = 50, characters: int = 30_000
) -> LanguageModel:
    """Build a suffix automaton of labelled text for each language.

    The sample is bounded: ``characters`` characters per language, an equal share from the beginning
    of each of ``documents`` documents (or of all, if there are fewer), taken in the order of a hash of
    their ids. Rows without text or language count for nothing; without any row the model knows no
    language. A model takes up to 16 megabytes per language, 4 as a rule.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text <> ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents)
    chosen = chosen.withColumn("share", (characters / F.count("*").over(Window.partitionBy("lang"))).cast("int"))
    chosen = chosen.withColumnsRenamed({"id": "chosen_id", "lang": "chosen_lang"})
    same = F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("lang") == F.col("chosen_lang"))
    begins = rows.join(F.broadcast(chosen), same).select("lang", "place", F.left("text", "share").alias("begin"))
    sample = begins.groupBy("lang", "place").agg(F.min("begin").alias("begin")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample):
        texts.setdefault(row["lang"], []).append(row["begin"])
    automata = {lang: _automaton(symbols([" ".join(begins)])[0]) for lang, begins in texts.items()}
    return LanguageModel(automata if len(automata) > TABLE_LANGUAGES else {lang: with_table(x) for lang, x in automata.items()})


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The symbol of each code point: letters stand for their small form, all else is a gap."""
    letters = np.flatnonzero(classes() == LETTER)
    folded = np.full(len(classes()), GAP, np.uint32)
    folded[letters] = [ord(small) if len(small := chr(c).lower()) == 1 else c for c in letters.tolist()]
    return folded


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, one after another, and how many each has. What stands between two letters is one gap."""
    folded = _folded()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    kept = np.ones(len(folded), bool)
    kept[1:] = (folded[1:] != GAP) | (folded[:-1] != GAP) | (owner[1:] != owner[:-1])
    return folded[kept].astype(np.int64), np.bincount(owner[kept], minlength=len(texts))


def _automaton(text: np.ndarray) -> Automaton:
    step: list[dict[int, int]] = [{}, {}]
    link, length, last = [DEAD, DEAD], [0, 0], START
    for symbol in text.tolist():
        new, at = len(step), last
        step.append({})
        link.append(START)
        length.append(length[last] + 1)
        while at and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at:
            target = step[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at and step[at].get(symbol) == target:
                    step[at][symbol] = copy
                    at = link[at]
                link[target] = target = copy
            link[new] = target
        last = new
    slots = 4 << sum(map(len, step)).bit_length()
    keys = np.array([state << SYMBOL_BITS | symbol for state, steps in enumerate(step) for symbol in steps], np.int64)
    table, targets = [0] * slots, np.zeros(slots, np.int64)
    for key, slot, target in zip(keys.tolist(), _slot(keys, slots).tolist(), (target for steps in step for target in steps.values()), strict=True):
        while table[slot]:
            slot = (slot + 1) % slots
        table[slot], targets[slot] = key, target
    return Automaton(np.array(table, np.int64), targets, len(text))


def identifier(spark: SparkSession, model: LanguageModel):
    """A function of a text column that gives struct(lang, score).

    Each text is cut from left to right into the longest phrases found in a language's text.
    The language needing the fewest wins, phrases being weighed by the logarithm of the
    language's text size; of equal ones, the first by name. The score is the share of phrases
    saved against the runner-up, 1 for the only language. Every text is parsed whole. Texts
    that are null or have no letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            cuts = [0]
            for k, end in enumerate(np.cumsum([len(text) for text in texts]) // CHARACTERS):
                if end > len(cuts) - 1 and k:
                    cuts += [k] * (end - len(cuts) + 1)
            cuts = sorted({*cuts, len(texts)})
            found = [x for a, b in zip(cuts, cuts[1:], strict=False) for x in _identified(texts[a:b], shared.value)]
            yield pa.StructArray.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in ((0, pa.string()), (1, pa.float64()))], ["lang", "score"])

    def identified(text: Column) -> Column:
        return identify(text)

    return identified


def _identified(texts: list[str], model: LanguageModel) -> list[tuple[str, float]]:
    coded, sizes = symbols(texts)
    owner = np.repeat(np.arange(len(texts)), sizes)
    has_letter = np.bincount(owner, coded > GAP, minlength=len(texts)) > 0
    names = sorted(model.automata)
    if not names:
        return [(UNKNOWN, 0.0)] * len(texts)
    costs = np.array([phrases(coded, sizes, model.automata[lang]) * np.log(model.automata[lang].characters + 1) for lang in names])
    best = costs.argmin(axis=0)
    ranked = np.sort(costs, axis=0)
    score = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(names) > 1 else np.ones(len(texts))
    return [(names[b], float(s)) if known else (UNKNOWN, 0.0) for b, s, known in zip(best, score, has_letter, strict=True)]


def phrases(coded: np.ndarray, sizes: np.ndarray, language: Automaton, stretch: int = STRETCH) -> np.ndarray:
    """The number of longest phrases that each text takes, one after another.

    ``coded`` holds the texts' symbols, ``sizes`` their lengths. Stretches of all texts are parsed at
    once, as if a phrase began with each. Then each parse goes on into the next stretch until
    both begin a phrase at the same place; from there on they agree. Texts in which two parses
    never meet within a stretch are parsed again in longer ones.
    """
    stretches = -(-sizes // stretch)
    owner = np.repeat(np.arange(len(sizes)), stretches)
    padded = np.zeros(stretches.sum() * stretch, np.int64)
    begins = np.cumsum(stretches * stretch) - stretches * stretch
    padded[np.arange(len(coded)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)] = coded
    lanes = np.ascontiguousarray(padded.reshape(-1, stretch).T)

    state = np.full(lanes.shape[1], START, np.int64)
    starts = np.zeros(lanes.shape, bool)
    for place, symbol in enumerate(lanes):
        state, starts[place] = _advance(language, state, symbol)
    starts &= lanes != PADDING
    counts = np.bincount(owner, starts.sum(axis=0), minlength=len(sizes))

    going = np.flatnonzero(owner[1:] == owner[:-1])
    state = state[going]
    for place in range(stretch):
        symbol = lanes[place, going + 1]
        state, begun = _advance(language, state, symbol)
        own = starts[place, going + 1]
        apart = (symbol != PADDING) & ~(begun & own)
        np.add.at(counts, owner[going[apart]], begun[apart].astype(int) - own[apart])
        going, state = going[apart], state[apart]
        if not len(going):
            return counts
    again = np.unique(owner[going])
    whole = np.isin(np.repeat(np.arange(len(sizes)), sizes), again)
    counts[again] = phrases(coded[whole], sizes[again], language, 4 * stretch)
    return counts


def _advance(language: Automaton, state: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states after one more symbol each, and where a phrase begins with it."""
    following = language.follow(state, symbol)
    dead = following == DEAD
    begun = dead | (state == START)
    ended = np.flatnonzero(dead)
    again = language.follow(START, symbol[ended])
    # A symbol that the language lacks is a phrase of its own.
    following[ended] = np.where(again == DEAD, START, again)
    return following, begun
