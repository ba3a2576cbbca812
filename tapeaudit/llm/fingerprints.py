"""Document fingerprints that also tell where two versions differ (Merkle trees).

A text is cut into sections at blank lines, into paragraphs at line ends and into pieces at
sentence ends, or after 100 characters without one. Every node's digest is that of its
children's digests. A fingerprint is ``root:tree``: the root tests equality, and the tree
holds the pieces' digests, joined by ``,`` within a paragraph, ``;`` between paragraphs and
``/`` between sections. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"[^.!?]{1,100}[.!?]*|[.!?]+"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; equal texts have equal ones."""

    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))
        return F.array_join(F.transform(pieces, lambda piece: F.substring(F.md5(piece.cast("binary")), 1, 12)), ",")

    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    tree = F.array_join(F.transform(sections, lambda s: F.array_join(F.transform(F.split(s, "\n"), paragraph), ";")), "/")
    return _with_root(tree)


def _with_root(tree: Column) -> Column:
    def node(children: Column) -> Column:
        return F.md5(children.cast("binary"))

    def rooted(t: Column) -> Column:
        sections = F.transform(
            F.split(t, "/"), lambda s: node(F.array_join(F.transform(F.split(s, ";"), node), ";"))
        )
        return F.concat(F.sha2(F.array_join(sections, "/").cast("binary"), 256), F.lit(":"), t)

    # A lambda's argument is computed once, however often it is used.
    return F.element_at(F.transform(F.array(tree), rooted), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct pieces that two fingerprints have in common, 0 to 1 (Dice).

    Blank lines are no pieces, so different texts without any other line have nothing in common.
    """
    pieces_a, pieces_b = (F.array_remove(F.array_distinct(F.split(_tree(x), "[,;/]")), "") for x in (a, b))
    common = F.size(F.array_intersect(pieces_a, pieces_b))
    return F.when(_root(a) == _root(b), F.lit(1.0)).otherwise(2 * common / F.greatest(F.size(pieces_a) + F.size(pieces_b), F.lit(1)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Positions (from 0, over all sections) at which the paragraphs of two texts differ."""
    lines_a, lines_b = (F.split(_tree(x), "[;/]") for x in (a, b))
    places = F.sequence(F.lit(0), F.greatest(F.size(lines_a), F.size(lines_b)) - 1)
    differing = F.filter(places, lambda i: ~F.get(lines_a, i).eqNullSafe(F.get(lines_b, i)))
    return F.when(_root(a) == _root(b), F.array().cast("array<int>")).otherwise(differing)


def _root(mark: Column) -> Column:
    return F.substring(mark, 1, 64)


def _tree(mark: Column) -> Column:
    return F.substring(mark, 66, 2**31 - 1)
