"""Source language code → destination language, as one column expression.

The destination languages are a short configured list, so the lookup is written as an
ordered CASE over that list: no join, no shuffle, evaluated inside whole-stage codegen.
Order of the steps: among active languages the exact code, else the first (in list order)
whose code starts with the first two characters; if none, the same two steps over all
languages.  '-' in the source code reads as '_'; an empty code gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewright.config import Language


def _steps(languages: Sequence[Language]) -> list[tuple[str, str]]:
    """Ordered (kind, code) probes of the lookup: exact and prefix, active set first."""
    active = [lang for lang in languages if lang.active]
    steps = [("exact", lang.code) for lang in active]
    steps += [("prefix", lang.code) for lang in active]
    steps += [("exact", lang.code) for lang in languages]
    steps += [("prefix", lang.code) for lang in languages]
    return steps


def lookup_language(code: Column, languages: Sequence[Language]) -> Column:
    """Destination language code for a source code (``xx-YY``), or null."""
    c = F.replace(code, F.lit("-"), F.lit("_"))
    prefix = F.substring(c, 1, 2)
    expr = None
    for kind, lang in _steps(languages):
        cond = (c == F.lit(lang)) if kind == "exact" else F.startswith(F.lit(lang), prefix)
        expr = F.when(cond, F.lit(lang)) if expr is None else expr.when(cond, F.lit(lang))
    return F.when(code.isNull() | (code == ""), F.lit(None).cast("string")) \
        .otherwise(expr.otherwise(F.lit(None).cast("string")))


def language_is_active(lang: Column, languages: Sequence[Language]) -> Column:
    """Active flag of a destination language code (null for null)."""
    expr = None
    for language in languages:
        cond = lang == F.lit(language.code)
        expr = (F.when(cond, F.lit(language.active)) if expr is None
                else expr.when(cond, F.lit(language.active)))
    return expr


def active_or_default(lang: Column, languages: Sequence[Language],
                      default: str = "en_US") -> Column:
    """An inactive language falls back to ``default`` (a user's interface language)."""
    return F.when(language_is_active(lang, languages) == F.lit(False), F.lit(default)) \
        .otherwise(lang)
