"""What each of several document filters removes, in every order the filters can run in.

Filters that run one after another hide each other's work: what an earlier one removed, a
later one never sees. Each document is reduced to the set of filters that it fails, a
bit mask. Documents with equal masks behave alike in every order, so the orders are
played through once per mask and not per document.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.storage import written

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SPACE = r"[\x20\x09-\x0D]+"


def bit_mask(failures: list[Column]) -> Column:
    """One bit per condition that holds, the first condition's lowest."""
    return reduce(Column.bitwiseOR, [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures)])


def with_text_failures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``failed``, the ``bit_mask`` of the four rules A to D that a text can break.

    A: fewer than 50 words; B: under 65% of the words distinct; C: over 5% of the characters
    in A-Z; D: holds one of ``#$%&*|``. Null texts count as empty, which breaks only A.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = docs.withColumn("__words", F.array_remove(F.split(text, SPACE), ""))
    n_words, n_distinct = F.size("__words"), F.size(F.array_distinct("__words"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    rules = [n_words < 50, 100 * n_distinct < 65 * n_words, 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]
    return worded.withColumn("failed", bit_mask(rules)).drop("__words")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """The four rules of ``with_text_failures`` and E, "an earlier document has this text", in all 120 orders.

    Returns ``fold_orders`` of the documents, by ``part_col`` (null: empty string). A text's
    first document is the one with the smallest id in the whole table, removed or not; rows
    that share this id all count as first, and rows without an id neither fail E nor make
    others fail. Labels are matched by id; a document labelled twice is good or toxic if any
    of its labels says so. An empty table gives no rows.
    """
    known = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), F.coalesce(text_col, F.lit("")).alias("text"))
    facts = written(with_text_failures(known).select("doc_id", "part", "failed", F.sha2("text", 256).alias("digest")), "filter-facts")

    # Joining by digest and id, not by digest alone, spreads a text with many copies.
    firsts = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    is_copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = facts.join(firsts, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
    cells = marked.groupBy("part", F.col("failed").bitwiseOR(F.when(is_copy, 16).otherwise(0)).alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return fold_orders(cells, "ABCDE")


def fold_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Play every order of ``filters`` through: one row per part, order and step.

    ``cells`` counts documents (``n``, of these ``good`` and ``toxic``) by ``part`` and by
    ``failed``, the ``bit_mask`` of the filters they fail. Every part has all rows, zeros included:
    part, filter_order, step (from 1), and per filter at its step

    - kept, removed: documents left after it, and removed by it
    - redundant: documents that fail it but were removed earlier
    - unique_fails: documents that fail only this filter
    - good_lost, toxic_lost: removed documents with these labels
    - shapley: documents it removes, summed over all orders

    The orders are an array of constants. Their number is the factorial of the filters', so
    this suits up to six or seven filters.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = F.lit([[1 << filters.index(letter) for letter in order] for order in orders])
    nothing = F.array().cast(f"array<struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>>")

    def play(order: Column) -> Column:
        def step(state: Column, bit: Column) -> Column:
            fails = F.col("failed").bitwiseAND(bit) != 0
            here, gone = fails & ~state["gone"], fails | state["gone"]
            # Each filter that a document fails comes first among them in an equal share of the orders.
            share = F.floor(F.lit(factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1)))
            counts = {
                "kept": (~gone, F.col("n")), "removed": (here, F.col("n")), "redundant": (fails & state["gone"], F.col("n")),
                "unique_fails": (F.col("failed") == bit, F.col("n")), "good_lost": (here, F.col("good")), "toxic_lost": (here, F.col("toxic")),
                "shapley": (fails, F.col("n") * share),
            }
            cell = F.struct(*[F.when(holds, value).otherwise(0).cast("long").alias(name) for name, (holds, value) in counts.items()])
            return F.struct(gone.alias("gone"), F.concat(state["cells"], F.array(cell)).alias("cells"))

        return F.aggregate(order, F.struct(F.lit(False).alias("gone"), nothing.alias("cells")), step, lambda state: state["cells"])

    played = cells.select("part", F.posexplode(F.flatten(F.transform(steps, play))).alias("place", "cell"))
    summed = played.groupBy("part", "place").agg(*[F.sum(f"cell.{name}").alias(name) for name in COUNTS])
    order = F.get(F.lit(orders), F.floor(F.col("place") / len(filters)).cast("int")).alias("filter_order")
    return summed.select("part", order, (F.col("place") % len(filters) + 1).alias("step"), *COUNTS)
