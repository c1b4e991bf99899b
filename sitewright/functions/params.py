"""Fields kept as text in source rows: JSON image and user settings, forum post references."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewright.functions.text import empty_to_null
from sitewright.functions.urls import percent_decode

# Line breaks as Python's str.splitlines sees them (Java regex syntax).
LINE_BREAKS = r"\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x85\u2028\u2029]"

def _empty() -> Column:
    return F.array().cast("array<string>")


def json_fields(doc: Column) -> Column:
    """Keys and values (as text) of a JSON object in order; null unless the whole text is one.

    Read as the only element of a list, text after the closing brace is an error too.
    """
    parsed = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return F.when((F.size(parsed) == 1) & doc.rlike(r"^\s*\{"), F.map_entries(parsed[0]))


def last_value(fields: Column, key: Column) -> Column:
    """Value of the last field named ``key``, null without one."""
    return F.try_element_at(F.filter(fields, lambda f: f["key"] == key), F.lit(-1))["value"]


def json_text(doc: Column, key: str) -> Column:
    """Value of a top-level key of a JSON object as text; null on bad JSON, null or empty."""
    return empty_to_null(last_value(json_fields(doc), F.lit(key)))


def article_intro_image(images: Column) -> Column:
    """``image_intro`` of an article's images JSON, with a leading '/' put in front."""
    value = json_text(images, "image_intro")
    return F.when(value.startswith("/"), value).otherwise(F.concat(F.lit("/"), value))


def blog_intro_image(image: Column) -> Column:
    """Blog image reference → site image path by its prefix ('shared/' or 'user:')."""
    return (F.when(image.startswith("shared/"),
                   F.concat(F.lit("/images/easyblog_shared/"), F.substring(image, 8, 1 << 30)))
            .when(image.startswith("user:"),
                  F.concat(F.lit("/images/easyblog_images/"), F.substring(image, 6, 1 << 30))))


def user_language_code(params: Column) -> Column:
    return json_text(params, "language")


def user_timezone(params: Column) -> Column:
    """Time zone of a user's settings with every backslash removed."""
    return empty_to_null(F.replace(last_value(json_fields(params), F.lit("timezone")), F.lit("\\"),
                                   F.lit("")))


def _unquote(value: Column) -> Column:
    """A value written as "…" loses its first and last character."""
    inner = F.substring(value, F.lit(2), F.greatest(F.length(value) - 2, F.lit(0)))
    return F.when(value.startswith('"'), inner).otherwise(value)


def post_references(params: Column) -> Column:
    """Reference URLs of a forum post's params, in key order, percent-decoded.

    ``{…}`` is a JSON object (invalid → none); other text is ``key=value`` lines, split at the
    first '=', a value starting with '"' losing its first and last character.  Keys starting
    ``params_references`` are references; a repeated key keeps its last value at its first
    position.  Returns an array of URLs, empty when there are none.
    """
    fields = json_fields(params)
    json_keys = F.coalesce(F.transform(fields, lambda f: f["key"]), _empty())
    json_refs = F.transform(
        F.filter(F.array_distinct(json_keys), lambda k: k.startswith("params_references")),
        lambda k: last_value(fields, k))
    lines = F.filter(F.split(params, LINE_BREAKS, -1), lambda ln: ln.contains("="))
    pairs = F.transform(lines, lambda ln: F.struct(
        F.substring_index(ln, "=", 1).alias("k"),
        _unquote(F.regexp_extract(ln, r"^[^=]*=([\s\S]*)$", 1)).alias("v")))
    line_keys = F.filter(F.array_distinct(F.transform(pairs, lambda p: p["k"])),
                         lambda k: k.startswith("params_references"))
    line_refs = F.transform(line_keys, lambda k: F.element_at(
        F.transform(F.filter(pairs, lambda p: p["k"] == k), lambda p: p["v"]), -1))
    refs = (F.when(params.isNull() | (params == ""), _empty())
            .when(params.startswith("{"), json_refs)
            .otherwise(line_refs))
    return F.transform(refs, percent_decode)
