"""Column functions on itemsets and raw text fields.

An itemset is an ``ARRAY<STRING>`` sorted by code point, with no repeats and
no nulls, so that equal sets are equal values and can be grouped and joined
on directly.  All functions are built-in Spark expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_itemset(c) -> Column:
    """Sort a set's items as strings and drop repeats, so equal sets compare equal."""
    return F.array_sort(F.array_distinct(_col(c).cast("array<string>")))


def itemset_size(c) -> Column:
    """Number of items in the set."""
    return F.size(_col(c)).cast("int")


def itemset_union(a, b) -> Column:
    """Set union of two itemsets, in canonical order."""
    return F.array_sort(F.array_union(_col(a), _col(b)))


def itemset_overlap(a, b) -> Column:
    """Number of items the two sets share."""
    return F.size(F.array_intersect(_col(a), _col(b)))


def itemset_prefix(c, m: int) -> Column:
    """The first ``m`` items of a set in sorted order."""
    return F.slice(F.array_sort(_col(c)), 1, m)


def contains_itemset(items, itemset) -> Column:
    """True when every item of ``itemset`` is in ``items`` (membership for one item)."""
    items = _col(items)
    return F.forall(_col(itemset), lambda x: F.array_contains(items, x))


def format_itemset(c) -> Column:
    """Write a set as ``('a')`` or ``('a', 'b')``: single quotes, no escaping."""
    return F.concat(F.lit("('"), F.array_join(_col(c), "', '"), F.lit("')"))


def format_level(itemsets) -> Column:
    """Write one level (an array of sets, already ordered) joined by a bare comma."""
    return F.array_join(F.transform(_col(itemsets), format_itemset), ",")


def split_fields(line) -> Column:
    """Split a text line at every comma; quotes are ordinary characters."""
    return F.split(_col(line), ",", -1)


def last_code_point(c) -> Column:
    """Unicode code point of the last character of a string (0 for the empty string)."""
    return F.ascii(F.substring(_col(c), -1, 1))
