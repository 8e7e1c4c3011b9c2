"""Word expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once: it is bound to a lambda variable."""
    return F.transform(F.array(value), use)[0]


def one_space(text: Column) -> Column:
    """The text with each of SPACES turned into a plain space; '' for null."""
    plain = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:
        plain = F.replace(plain, F.lit(c), F.lit(" "))
    return plain


def without(text: Column, characters: str) -> Column:
    """The text without some characters. Much faster than translate() where few occur."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def words(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than SPACES; none for null."""
    return named(one_space(text), lambda plain: F.when(
        (plain == "") | plain.contains("  ") | plain.startswith(" ") | plain.endswith(" "),
        F.array_remove(F.split(plain, " "), "")).otherwise(F.split(plain, " ")))


def word_count(text: Column) -> Column:
    """Number of words of a text as a bigint; 0 for null."""
    return F.size(words(text)).cast("bigint")
