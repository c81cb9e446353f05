"""Candidates of a set-similarity join, found by rare-first prefixes.

Sets that overlap enough share an element among their first few, when all sets
are ordered by the same rule.  Ordered by rarity, few sets share one.  Prefix
elements that only one set has are dropped before anything is paired.  Pairs that
pass the filters on length and position are compared by small sketches of the
whole sets, and only those left by their elements.

Two sets are similar when ``100 * intersection >= SIMILAR * union``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIMILAR = 80  # per cent


def prefix_length(size: Column) -> Column:
    """Elements of a set of ``size`` that a similar set must share one of."""
    return (size - F.ceil(size * SIMILAR / 100) + 1).cast("int")


def shared_elements(sets: DataFrame) -> DataFrame:
    """One row per set and prefix element that another set has too.

    ``sets`` holds id, size and prefix (an array in the common order).  Returns
    element, id, size, pos and ``hub``: the set that has the element earliest,
    so the one with the fewest elements of its own.  Among variants of one text
    this is the plainest, to which most of the others are similar.
    """
    group = Window.partitionBy("element").orderBy("pos", "id")
    alone = F.lag("id").over(group).isNull() & F.lead("id").over(group).isNull()
    return (
        sets.select("id", "size", F.posexplode("prefix").alias("pos", "element"))
        .withColumns({"hub": F.first(F.struct("id", "size", "pos")).over(group), "alone": alone})
        .where("NOT alone")
        .drop("alone")
    )


def may_be_similar(size_a: Column, pos_a: Column, size_b: Column, pos_b: Column) -> Column:
    """Length and positional filters at an element that two sets share.

    Holds at the first element that a similar pair shares: from there on, the
    shorter rest bounds the intersection.
    """
    most = F.least(size_a - pos_a, size_b - pos_b)
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * SIMILAR) & (
        most * (100 + SIMILAR) >= (size_a + size_b) * SIMILAR
    )


def close_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose sets may be similar by their sketches.

    ``sketches`` holds id, size and sketch: bits that say whether an odd number
    of elements falls on each.  Every element that only one of two sets has
    flips one bit, so the sets differ in at least as many elements as the
    sketches differ in bits.
    """
    bits = F.aggregate(
        F.zip_with("a.sketch", "b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more
    )
    return (
        _both(pairs, sketches)
        .where(bits * (100 + SIMILAR) <= (F.col("a.size") + F.col("b.size")) * (100 - SIMILAR))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) of ids whose sets (id, elements) are similar."""
    common = F.size(F.array_intersect("a.elements", "b.elements"))
    return (
        _both(pairs, sets.select("id", "elements"))
        .where(common * (100 + SIMILAR) >= (F.size("a.elements") + F.size("b.elements")) * SIMILAR)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        .distinct()
    )


def _both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join both sides of each pair to their sets, as ``a`` and ``b``."""
    pairs = pairs.select(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
    return pairs.join(sets.alias("a"), F.col("id_a") == F.col("a.id")).join(sets.alias("b"), F.col("id_b") == F.col("b.id"))
