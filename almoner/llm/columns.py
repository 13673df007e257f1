"""Column helpers for texts that only built-in functions touch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
PARTS_AT_ONCE = 500
PIECE = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of a text between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def free_name(table: DataFrame, name: str) -> str:
    """A name for a column to work with that the table doesn't have yet."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def gather(items: Column, part_type: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All parts that ``step(at, item)`` gives for the items in turn, as ``(next at, array of parts)``; ``at`` starts at 0.

    Each step copies what has been gathered, so it is gathered in blocks, and many items take linear time.
    """
    def zero(at: Column, kind: str) -> Column:
        return F.struct(at.cast("int").alias("at"), F.array().cast(kind).alias("parts"))

    def within(done: Column, item: Column) -> Column:
        at, parts = step(done["at"], item)
        return F.struct(at.cast("int").alias("at"), F.concat(done["parts"], parts).alias("parts"))

    def block(done: Column, items: Column) -> Column:
        return let(F.aggregate(items, zero(done["at"], f"array<{part_type}>"), within), lambda own: F.struct(
            own["at"].alias("at"), F.concat(done["parts"], F.array(own["parts"])).alias("parts")))

    return let(items, lambda all_items: F.when(F.size(all_items) == 0, F.array().cast(f"array<{part_type}>")).otherwise(F.aggregate(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / PARTS_AT_ONCE).cast("int")),
                    lambda i: F.slice(all_items, i * PARTS_AT_ONCE + 1, PARTS_AT_ONCE)),
        zero(F.lit(0), f"array<array<{part_type}>>"), block, lambda done: F.flatten(done["parts"]))))


def in_pieces(text: Column) -> Column:
    """A text cut into pieces of equal length, for ``cut_out``."""
    return F.split(text, rf"(?s)(?<=\G.{{{PIECE}}})", -1)


def cut_out(pieces: Column, start: Column, length: Column) -> Column:
    """The part of a text from code point ``start`` on, found without a walk through all that comes before."""
    first = F.floor(start / PIECE).cast("int")
    last = F.floor((start + length) / PIECE).cast("int")
    # Taking a slice walks through all pieces, so it is left to the few parts that lie in several.
    around = F.when(first == last, F.get(pieces, first)).otherwise(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""))
    return F.substr(F.coalesce(around, F.lit("")), start - first * PIECE + 1, length)
