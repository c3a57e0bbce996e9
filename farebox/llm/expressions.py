"""Small helpers for building column expressions over text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that separates words: the space and the control characters tab to carriage return.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


# Items that are appended to one list before a new one is begun.
BLOCK_ITEMS = 256


def running_list(
    count: Column, kind: str, step: Callable[[Column, Column, Column], tuple[Column, Column]],
    shared: Callable[[Column, Column], Column] = lambda at, last: F.lit(0),
) -> Column:
    """A list whose items are made one after another, each from where the one before ended.

    ``step(at, i, block)`` gives the next place and item ``i``, of SQL type ``kind``.  Appending
    copies a list, so items gather in blocks, which are joined in the end: the work grows with
    ``count``, not with its square.  ``shared(at, last)`` is computed once for each block, from
    its first place and last item number.  Returns the last place as ``at`` and the list as ``out``.
    """
    def begun(at: Column, item: str) -> Column:
        return F.struct(at.alias("at"), F.expr(f"CAST(array() AS array<{item}>)").alias("out"))

    def add_block(done: Column, first: Column) -> Column:
        last = F.least(first + BLOCK_ITEMS, count) - 1

        def add_item(block: Column) -> Callable[[Column, Column], Column]:
            def add(part: Column, i: Column) -> Column:
                at, item = step(part["at"], i, block)
                return F.struct(at.alias("at"), F.concat(part["out"], F.array(item)).alias("out"))
            return add

        made = let(shared(done["at"], last), lambda block: F.aggregate(F.sequence(first, last), begun(done["at"], kind), add_item(block)))
        return let(made, lambda part: F.struct(part["at"].alias("at"), F.concat(done["out"], F.array(part["out"])).alias("out")))

    blocks = F.sequence(F.lit(0), count - 1, F.lit(BLOCK_ITEMS))
    return F.aggregate(blocks, begun(F.lit(0), f"array<{kind}>"), add_block, lambda done: F.struct(
        done["at"].alias("at"), F.flatten(done["out"]).alias("out")))
