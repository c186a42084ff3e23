"""Extract lines of text from HTML, representing layout boundaries as blank lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in a page. Unlisted tags are treated as inline.
_LAYOUT_TAGS = {"body", "center", "div", "section"}
_BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = {"dd", "dt", "li", "td", "th", "tr"}
_BLOCK_TAGS = (_LAYOUT_TAGS | _BOILERPLATE_TAGS | _SIBLING_CLOSED_TAGS) - {
    "button",
    "select",
} | set(
    "address article blockquote caption details dl fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "form header hr main ol p pre summary table ul".split()
)
# Elements with a higher rank are more likely to contain the main content.
_CONTENT_TAG_RANKS = {"main": 1, "article": 2}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<opaque>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</(?P=opaque)\s*>|\Z)
    | <(?P<closes>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_LABEL = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)
    (?:ad|advert\w*|banner|breadcrumb|comment|complementary
    |consent|contentinfo|cookie|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup
    |promo|related|share|sidebar|social|sponsor\w*|subscribe)s?(?![a-z])""",
    re.IGNORECASE | re.VERBOSE,
)
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)
_MAIN_ROLE = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display:\s*none""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class _Scope(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors.

    ``is_furniture`` marks definite boilerplate. ``suspect`` is the ID of the innermost element
    suspected of being boilerplate, because it is a form or has a boilerplate label.
    """

    name: str = ""
    is_furniture: bool = False
    suspect: int = 0
    is_link: bool = False
    rank: int = 0

    def entered(self, name: str, attributes: str, element_id: int) -> _Scope:
        if name in ("html", "body", "main"):
            return _Scope(name, rank=max(self.rank, _CONTENT_TAG_RANKS.get(name, 0)))
        if _MAIN_ROLE.search(attributes):
            return _Scope(name, rank=max(self.rank, _CONTENT_TAG_RANKS["main"]))
        labels = " ".join(_LABEL_ATTRIBUTES.findall(attributes))
        is_header = "header" in name + labels.lower()
        is_page_header = (
            is_header and not self.rank and not _ARTICLE_HEADER.search(labels)
        )
        is_boilerplate = (
            self.is_furniture or name in _BOILERPLATE_TAGS or is_page_header
        )
        return _Scope(
            name,
            is_boilerplate or bool(_HIDDEN.search(attributes)),
            (
                element_id
                if name == "form" or _BOILERPLATE_LABEL.search(labels)
                else self.suspect
            ),
            self.is_link or name == "a",
            max(self.rank, _CONTENT_TAG_RANKS.get(name, 0)),
        )


def _tokenise_html(html: str) -> Iterator[tuple[str, str, _Scope]]:
    """Yield (tag, text, scope) tokens, implicitly closing elements as a browser would."""
    scopes, open_counts = [_Scope()], Counter()

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_name = scopes.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                return

    for token in _TOKEN.finditer(html):
        if token["text"]:
            yield "", token["text"], scopes[-1]
        elif name := (token["name"] or "").lower():
            if name in _BLOCK_TAGS:
                close_element("p")
            if token["closes"] or (
                name in _SIBLING_CLOSED_TAGS and scopes[-1].name == name
            ):
                close_element(name)
            yield name, "", scopes[-1]
            if not token["closes"] and name not in _VOID_TAGS:
                scopes.append(
                    scopes[-1].entered(name, token["attributes"], token.end())
                )
                open_counts[name] += 1


def _find_page_wrapper(tokens: list[tuple[str, str, _Scope]]) -> int:
    """Return the ID of a suspected boilerplate element that actually wraps the page, or 0.

    Some sites wrap whole pages in such an element. It qualifies if it contains an ``h1`` and most
    of the page's text, and there is no article text outside the suspected elements.
    """
    ids_with_h1 = {
        scope.suspect
        for tag, _, scope in tokens
        if tag == "h1" and not scope.is_furniture
    }
    if not any(ids_with_h1):
        return 0
    text_lengths, total_length = Counter(), 0
    for _, text, scope in tokens:
        length = 0 if scope.is_link else len(text.strip())
        total_length += length
        if not scope.is_furniture:
            if (
                length
                and not scope.suspect
                and scope.rank == _CONTENT_TAG_RANKS["article"]
            ):
                return 0
            text_lengths[scope.suspect] += length
    return next(
        (
            element_id
            for element_id in ids_with_h1
            if 2 * text_lengths[element_id] > total_length
        ),
        0,
    )


def extract_page_lines(html: str | None, gap_lines: int) -> list[tuple[str, int]]:
    """Return a (line, length) pair per text block, for use in the line-block distribution.

    Markup, scripts, menus and other boilerplate are removed. A layout tag emits one blank line and
    an article boundary emits ``gap_lines``. If the page marks its main content, lines outside it
    have length 0. Otherwise, each line's length is its character count excluding link text.
    """
    tokens = [*_tokenise_html(html or ""), ("p", "", _Scope())]
    wrapper_id = _find_page_wrapper(tokens)
    lines, fragments, link_length, rank = [], [], 0, 0
    for tag, text, scope in tokens:
        if scope.is_furniture or scope.suspect not in (0, wrapper_id):
            continue
        if text or tag == "br":
            fragments.append(unescape(_OVERLONG_REFERENCE.sub("�", text or " ")))
            link_length += len(fragments[-1]) if scope.is_link and not scope.rank else 0
            rank = scope.rank
        elif tag in _BLOCK_TAGS:
            if line := " ".join("".join(fragments).split()):
                lines.append((line, max(len(line) - link_length, 0), rank))
            if scope.rank < _CONTENT_TAG_RANKS["article"]:
                lines += [("", 0, 0)] * (
                    gap_lines if tag in _CONTENT_TAG_RANKS else tag in _LAYOUT_TAGS
                )
            fragments, link_length = [], 0
    max_rank = max((rank for _, _, rank in lines), default=0)
    return [(line, length if rank == max_rank else 0) for line, length, rank in lines]
