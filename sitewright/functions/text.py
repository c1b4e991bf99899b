"""Text helpers: URL slugs, e-mail normalisation, operator labels, comment HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of characters that are neither Unicode letters nor decimal digits.
_NOT_ALNUM = r"[^\p{L}\p{Nd}]+"


def slug(col: Column) -> Column:
    """Lower-case, every non letter/digit run becomes ``-``, ``-`` trimmed at both ends."""
    dashed = F.regexp_replace(F.lower(col), _NOT_ALNUM, "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def slug_path(col: Column) -> Column:
    """:func:`slug` applied to each ``/``-separated segment, the ``/`` kept."""
    return F.array_join(F.transform(F.split(col, "/", -1), slug), "/")


def normalise_email(col: Column) -> Column:
    """Strip leading/trailing white space (spaces, tabs, newlines) and lower-case."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def display_name(name: Column, source_id: Column) -> Column:
    """Operator label ``name (JID=n)``; a null name gives just the bracket."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit(" (JID="), source_id.cast("string"),
                    F.lit(")"))


def newline_to_br(col: Column) -> Column:
    """Plain comment text as HTML: every line break becomes ``<br/>``."""
    return F.regexp_replace(col, r"\r\n|\r|\n", "<br/>")


def empty_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (``trim`` strips spaces only)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
