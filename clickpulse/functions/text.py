"""Tokenizer of the word count, as column expressions.

A line is lower-cased by locale-independent Unicode rules and split at every
run of characters other than ASCII letters, ASCII digits and underscore (the
ASCII meaning of ``\\W``); empty pieces are dropped, so ``café`` gives ``caf``
and ``don't`` gives ``don`` and ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator runs of the tokenizer: anything but ASCII word characters.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def tokens(text: Column) -> Column:
    """Array of the non-empty lower-case tokens of ``text`` (empty for null text)."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), NON_WORD_RUN)
    return F.filter(pieces, lambda piece: piece != "")


def count_line(word: Column, n: Column) -> Column:
    """The printed form of a running count: ``(word,n)``."""
    return F.concat(F.lit("("), word, F.lit(","), n.cast("string"), F.lit(")"))


def plain_path(path: Column) -> Column:
    """A page path without its query string, in lower case and without slashes at its end."""
    return F.rtrim(F.lower(F.substring_index(path, "?", 1)), F.lit("/"))
