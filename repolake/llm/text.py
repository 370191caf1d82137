"""Column expressions on texts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: space, tab, line feed, vertical tab, form feed,
# carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Runs of characters other than white space, in order."""
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body and its
    lambdas refer to it (an expression named inside a lambda is otherwise computed again for
    every element)."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_key(line: Column) -> Column:
    """Hash of a line that ignores case and white space around it."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def has_word(line: Column) -> Column:
    """Whether a line holds anything but white space."""
    return F.btrim(line, F.lit(WHITE_SPACE)) != ""


def text_groups(texts: Iterable[str], characters: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about so many characters; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > characters:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
