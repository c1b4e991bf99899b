"""BBCode as HTML.

Tags nest, so a body is read from left to right with a stack of open tags; each tag has a renderer,
and callers can add their own.  This is a small function for one text; Spark sends it the texts in
Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from html import escape
from typing import NamedTuple

from pyspark.sql import functions as F

TAG = re.compile(r"\[(/?)(\*|[a-z][a-z0-9_]*)(?:=([^\]]*)|\s([^\]]*))?\]", re.IGNORECASE)
LINE_BREAK = re.compile(r"\r\n|\r|\n")


class Tag(NamedTuple):
    """``render(option, inner)`` gives the HTML of a tag.

    ``option`` is the text after the tag's name (escaped, '' without any).  ``inner`` is HTML; of a
    ``plain`` tag it is the text itself, in which nothing else is a tag.
    """

    render: Callable[[str, str], str]
    plain: bool = False


def wrapped(name: str) -> Tag:
    return Tag(lambda option, inner: f"<{name}>{inner}</{name}>")


def link(option: str, inner: str) -> str:
    return f'<a href="{option or inner}">{inner}</a>'


def code(option: str, inner: str) -> str:
    language = re.search(r"type=(?:&quot;)?([\w+-]+)", option)
    kind = f' class="language-{language[1]}"' if language else ""
    return f"<pre{kind}>{escape(inner, quote=True)}</pre>"


STANDARD_TAGS: dict[str, Tag] = {
    "b": wrapped("strong"), "i": wrapped("em"), "u": wrapped("u"), "s": wrapped("strike"), "quote": wrapped("blockquote"),
    "list": wrapped("ul"), "*": wrapped("li"), "url": Tag(link), "code": Tag(code, plain=True),
    "video": Tag(lambda option, inner: f" {escape(inner)} ", plain=True),
}


def render(text: str, tags: Mapping[str, Tag]) -> str:
    """The HTML of a BBCode ``text``.

    An item ``[*]`` ends where the next one of its list begins, or with the list.  A tag that is never
    closed, closes nothing or is unknown stays as text.
    """
    # open tags: name, the text of the opening tag, option, HTML so far
    stack: list[tuple[str, str, str, list[str]]] = [("", "", "", [])]
    plain = lambda part: LINE_BREAK.sub("<br />", escape(part, quote=True).replace("&#x27;", "'"))

    def close() -> None:
        name, opening, option, parts = stack.pop()
        stack[-1][3].append(tags[name].render(option, "".join(parts)))

    def close_down_to(place: int) -> None:
        """Close the items above ``place``; other tags there have no end and stay as text."""
        while len(stack) > place:
            if stack[-1][0] == "*":
                close()
            else:
                _, opening, _, parts = stack.pop()
                stack[-1][3].extend([plain(opening), *parts])

    def last(*names: str) -> int:
        return next((place for place in range(len(stack) - 1, 0, -1) if stack[place][0] in names), 0)

    at = 0
    while found := TAG.search(text, at):
        stack[-1][3].append(plain(text[at:found.start()]))
        at, name = found.end(), found[2].lower()
        option = escape(found[3] or found[4] or "", quote=True)
        tag = tags.get(name)
        if tag and found[1]:
            if place := last(name):
                close_down_to(place + 1)
                close()
                continue
        elif tag and tag.plain:
            if end := re.compile(rf"\[/{re.escape(name)}\]", re.IGNORECASE).search(text, at):
                stack[-1][3].append(tag.render(option, text[at:end.start()]))
                at = end.end()
                continue
        elif tag:
            if name == "*" and stack[place := last("*", "list")][0] == "*":
                close_down_to(place)
            stack.append((name, found[0], option, []))
            continue
        stack[-1][3].append(plain(found[0]))
    stack[-1][3].append(plain(text[at:]))
    close_down_to(1)
    return "".join(stack[0][3])


def bbcode_renderer(image_class: str, more_tags: Mapping[str, Tag] | None = None):
    """A column function ``(text, attachments)`` → HTML.

    ``attachments`` maps the names that ``[attachment]`` tags give to HTML; unknown ones vanish.
    ``more_tags`` are added to the standard ones or replace them.
    """
    def image(option: str, url: str) -> str:
        return f'<p><img class="{image_class}" src="{escape(url, quote=True)}" title=""/></p>'

    def rendered(text: str | None, attachments: dict | None) -> str | None:
        shown = dict(attachments or {})
        attachment = Tag(lambda option, name: shown.get(name) or "", plain=True)
        return None if text is None else render(
            text, {**STANDARD_TAGS, "img": Tag(image, plain=True), "attachment": attachment, **(more_tags or {})})

    return F.udf(rendered, "string", useArrow=True)


# The tags that forum texts use, as search and link upkeep see them: also with a value after '=',
# and code and quotes with attributes.
_NAMES = r"b|i|u|url|img|quote|code|attachment|video|list|\*"
MARKUP = re.compile(rf"\[(/?)({_NAMES})\]|\[()({_NAMES})=([^\]]*)\]|\[()(code|quote)\s[^\]]*\]", re.IGNORECASE)
CODE_END = re.compile(r"\[/code\]", re.IGNORECASE)


class Mark(NamedTuple):
    """A tag in a text: its place, name, whether it is a closing one, and its value's place."""

    start: int
    end: int
    name: str
    closing: bool
    value: tuple[int, int] | None


def marks(text: str) -> Iterator[Mark]:
    """All tags of ``text`` in order; what stands inside code is no tag."""
    at = 0
    while found := MARKUP.search(text, at):
        name = (found[2] or found[4] or found[7]).lower()
        yield Mark(found.start(), found.end(), name, bool(found[1]), found.span(5) if found[4] else None)
        at = found.end()
        if name == "code" and not found[1]:
            end = CODE_END.search(text, at)
            if not end:
                return
            at = end.start()


def own_words(text: str | None) -> str | None:
    """``text`` without tags and quotes, each replaced by a space; a quote without an end goes on to
    the end of the text."""
    if text is None:
        return None
    parts, at, depth = [], 0, 0
    for mark in marks(text):
        opens, ends = mark.name == "quote" and not mark.closing, mark.name == "quote" and mark.closing and depth
        if not depth:
            parts += [text[at:mark.start], " "]
        depth += 1 if opens else -1 if ends else 0
        at = mark.end
    return "".join(parts if depth else [*parts, text[at:]])


def link_places(text: str | None) -> list[tuple[int, int]]:
    """Where the addresses of links stand in ``text`` (start, end): in ``[url=…]``, and between a
    ``[url]`` and the next ``[/url]``."""
    places, opened = [], None
    for mark in marks(text or ""):
        if mark.name != "url":
            continue
        if mark.closing:
            if opened is not None:
                places.append((opened, mark.start))
            opened = None
        elif opened is None:
            if mark.value:
                places.append(mark.value)
            else:
                opened = mark.end
    return places
