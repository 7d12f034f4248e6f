"""Column expressions shared by the text operators.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return; only A-Z have a lower case. Both rules are fixed here,
so that counts agree between operators and between SQL and Python steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.filter(F.split(text, GAP), lambda w: w != "")


def without_chars(text: Column, chars: str) -> Column:
    """``text`` with every character of ``chars`` taken out."""
    return F.translate(text, chars, "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
