"""Extract one line of text per HTML block and classify each line by its markup.

Boilerplate tags and ARIA roles are trusted. A form or a boilerplate keyword in a class name is only a hint, because
layouts wrap whole articles in such elements: hints that enclose the page's main text are overridden.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Line types derived from markup: article prose, other article text, text in the main section or alongside the page
# title, boilerplate, or none of these.
PROSE = "p"
IN_ARTICLE = "a"
IN_MAIN = "m"
FURNITURE = "f"
UNMARKED = "u"

# Content levels declared by the markup, from least to most specific.
_UNDECLARED, _MAIN, _ARTICLE = range(3)
_CONTENT_ROLES = {"main": _MAIN, "article": _ARTICLE, "articleBody": _ARTICLE}

# HTML tags grouped by purpose.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_CONTROL_TAGS = set("button label select textarea".split())
_BOILERPLATE_TAGS = _CONTROL_TAGS | set(
    "aside dialog footer form header menu nav".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = "address article body center details div dl fieldset figure hr main ol section summary table tr ul"
_BLOCK_TAGS = (
    _PROSE_TAGS | (_BOILERPLATE_TAGS - _CONTROL_TAGS) | set(_CONTAINER_TAGS.split())
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that commonly mark boilerplate.
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_LAYOUT_KEYWORDS = set(
    "banner footer header masthead menu modal nav navbar navigation share sidebar social".split()
)
_BOILERPLATE_KEYWORDS = _LAYOUT_KEYWORDS | set(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments consent cookie cookies newsletter
    notice pagination popup promo related sponsor sponsored subscribe""".split()
)
# When locating the main text, multiply a score by this for declared content and divide by it for each enclosing hint.
_MARKUP_WEIGHT = 4
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RELEVANT_ATTRIBUTES = {"class", "hidden", "id", "itemprop", "role", "style"}

# Fast path: most tags match these patterns and can skip the standard parser's attribute parsing.
_PLAIN_START_TAG = re.compile(
    r'<(a|b|br|div|em|h[1-6]|i|li|p|span|strong|td|tr|ul)( href="[^"<>]*")?>'
)
_PLAIN_END_TAG = re.compile(r"</([a-z][a-z1-6]*)>")
_MAX_CACHED_TRANSITIONS = 4096


def text_lines(html: str) -> list[tuple[str, str]]:
    """Return the line type and text of every visible block, in page order. Malformed markup never raises.

    Character references are decoded and whitespace is collapsed. If the page title is inside an article, everything
    outside the articles is boilerplate. If a main section is declared, everything outside it and the articles is
    boilerplate. Link-only blocks are also boilerplate, unless they are article prose.
    """
    parser = _BlockParser()
    # The standard parser raises on unknown marked sections; browsers treat them as comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    _override_hint_chain(
        next(
            (title.around_content for title in parser.titles if not title.furniture),
            None,
        )
    )
    _override_hint_chain(_find_main_text_hint(parser.blocks))

    title_levels = {
        context.content for context in parser.titles if not context.is_furniture
    }
    block_levels = {
        context.content for context, _, _ in parser.blocks if not context.is_furniture
    }
    min_level = (
        _ARTICLE
        if title_levels == {_ARTICLE}
        else _MAIN if parser.has_main and block_levels - {_UNDECLARED} else _UNDECLARED
    )

    def classify_block(context: _ParserContext, is_all_links: bool) -> str:
        if context.is_furniture or context.content < min_level:
            return FURNITURE
        if context.content == _ARTICLE and context.is_prose:
            return PROSE
        if is_all_links:
            return FURNITURE
        return (
            IN_ARTICLE
            if context.content == _ARTICLE
            else IN_MAIN if context.content or title_levels else UNMARKED
        )

    return [
        (classify_block(context, is_all_links), text)
        for context, is_all_links, text in parser.blocks
    ]


@dataclass(eq=False)
class _BoilerplateHint:
    """A suspected boilerplate element. ``outer`` is the enclosing hint, and ``weight`` scales its text's score."""

    word: str
    outer: _BoilerplateHint | None
    weight: float
    is_overruled: bool = False


class _ParserContext(NamedTuple):
    """State of the open elements. ``furniture`` is the boilerplate type, if any; ``hint`` is the innermost hint."""

    tag: str = ""
    is_unseen: bool = False
    is_link: bool = False
    is_prose: bool = False
    is_code: bool = False
    content: int = _UNDECLARED
    furniture: str = ""
    hint: _BoilerplateHint | None = None
    around_content: _BoilerplateHint | None = None

    @property
    def is_furniture(self) -> bool:
        return bool(self.furniture or (self.hint and not self.hint.is_overruled))

    def entering(self, tag: str, attributes: dict[str, str]) -> _ParserContext:
        roles = tag, attributes.get("role"), attributes.get("itemprop")
        content_level = max(_CONTENT_ROLES.get(role, _UNDECLARED) for role in roles)
        boilerplate_type, hint = (
            ("", None) if content_level == _MAIN else (self.furniture, self.hint)
        )
        keyword, is_exact_match = _find_boilerplate_keyword(tag, attributes)
        if tag == "form" or (
            keyword
            and tag in _BLOCK_TAGS
            and (is_exact_match or tag not in _HEADING_TAGS)
        ):
            may_wrap_content = (
                not keyword
                or keyword in _LAYOUT_KEYWORDS
                or (content_level and not is_exact_match)
            )
            hint = _BoilerplateHint(
                keyword,
                hint,
                (hint.weight if hint else 1) * bool(may_wrap_content) / _MARKUP_WEIGHT,
            )
        elif is_exact_match and not self.is_code:
            boilerplate_type = boilerplate_type or keyword
        boilerplate_type = boilerplate_type or _get_boilerplate_type(tag, attributes)
        # An article's own header contains its title, so headings there are not boilerplate.
        if tag in _HEADING_TAGS and self.content:
            boilerplate_type = "" if boilerplate_type == "header" else boilerplate_type
            hint = (
                hint.outer
                if hint and hint.word == "header" and hint is not self.around_content
                else hint
            )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        return _ParserContext(
            tag,
            self.is_unseen or tag in _INVISIBLE_TAGS or is_hidden,
            self.is_link or (tag == "a" and "href" in attributes),
            self.is_prose or tag in _PROSE_TAGS,
            self.is_code or tag in ("code", "pre"),
            max(self.content, content_level),
            boilerplate_type,
            hint,
            hint if content_level > self.content else self.around_content,
        )


def _get_boilerplate_type(tag: str, attributes: dict[str, str]) -> str:
    if tag in _BOILERPLATE_TAGS and tag != "form":
        return tag
    return attributes["role"] if attributes.get("role") in _BOILERPLATE_ROLES else ""


def _find_boilerplate_keyword(tag: str, attributes: dict[str, str]) -> tuple[str, bool]:
    """Return a boilerplate keyword from the element's class names or id, if any, and whether it is an exact match."""
    if tag in ("html", "body", "main") or not (
        "class" in attributes or "id" in attributes
    ):
        return "", False
    # Ignore heading ids: they are generated from the heading text and don't indicate the element's role.
    names = f"{attributes.get('class', '')} {'' if tag in _HEADING_TAGS else attributes.get('id', '')}".lower()
    exact_matches = _BOILERPLATE_KEYWORDS.intersection(names.split())
    matches = exact_matches or _BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", _LAYOUT_MODIFIER_PATTERN.sub("", names))
    )
    return min(matches - _LAYOUT_KEYWORDS or matches, default=""), bool(exact_matches)


def _find_main_text_hint(
    blocks: list[tuple[_ParserContext, bool, str]],
) -> _BoilerplateHint | None:
    scores = Counter({None: 0})
    for context, is_all_links, text in blocks:
        if not (context.furniture or is_all_links):
            scores[context.hint] += len(text) * (
                _MARKUP_WEIGHT if context.content else 1
            )
    return max(scores, key=lambda hint: scores[hint] * (hint.weight if hint else 1))


def _override_hint_chain(hint: _BoilerplateHint | None) -> None:
    while hint and not hint.is_overruled:
        hint.is_overruled, hint = True, hint.outer


class _BlockParser(HTMLParser):
    # Shared cache of context transitions. Without hints or relevant attributes, the same few recur across pages.
    known_steps: dict[tuple[_ParserContext, str, bool], _ParserContext] = {}

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[_ParserContext, bool, str]] = []
        self.titles: list[_ParserContext] = []
        self.has_main = False
        self.open = [_ParserContext()]
        self.n_open = Counter()
        self.pieces: list[str] = []
        self.block_context: _ParserContext | None = None
        self.is_all_links = True
        self.follows_break = False

    def updatepos(self, i: int, j: int) -> int:
        """Skip position tracking, since line numbers aren't needed."""
        return j

    def parse_starttag(self, i: int) -> int:
        if not (match := _PLAIN_START_TAG.match(self.rawdata, i)):
            return super().parse_starttag(i)
        self.handle_starttag(match[1], [("href", "")] if match[2] else [])
        return match.end()

    def parse_endtag(self, i: int) -> int:
        if self.cdata_elem or not (match := _PLAIN_END_TAG.match(self.rawdata, i)):
            return super().parse_endtag(i)
        self.handle_endtag(match[1])
        return match.end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self.follows_break:
                self.end_block()
            self.pieces.append(" ")
            self.follows_break = True
        elif tag in _BLOCK_TAGS:
            self._close_implied(tag)
            if not self.open[-1].is_unseen:
                self.end_block()
        if tag not in _VOID_TAGS:
            self.open.append(
                self._entered(tag, {name: value or "" for name, value in attrs})
            )
            self.n_open[tag] += 1
            self.has_main |= self.open[-1].content == _MAIN
            if tag == "h1" and not self.open[-1].is_unseen:
                self.titles.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        context = self.open[-1]
        if context.is_unseen:
            return
        if data.strip():
            if self.block_context and bool(self.block_context.furniture) != bool(
                context.furniture
            ):
                if context.furniture:
                    return
                self.end_block()
            self.block_context = self.block_context or context
            self.is_all_links &= (
                context.is_link or not any(map(str.isalnum, data)) and bool(self.pieces)
            )
            self.follows_break = False
        self.pieces.append(data)

    def end_block(self) -> None:
        """Flush the text buffered since the last block as one line."""
        if self.block_context:
            self.blocks.append(
                (
                    self.block_context,
                    self.is_all_links,
                    " ".join("".join(self.pieces).split()),
                )
            )
        self.pieces, self.block_context, self.is_all_links = [], None, True

    def _entered(self, tag: str, attributes: dict[str, str]) -> _ParserContext:
        parent = self.open[-1]
        if (
            parent.hint
            or parent.around_content
            or tag == "form"
            or not _RELEVANT_ATTRIBUTES.isdisjoint(attributes)
        ):
            return parent.entering(tag, attributes)
        cache_key = parent, tag, "href" in attributes
        if not (child := self.known_steps.get(cache_key)):
            child = parent.entering(tag, attributes)
            if len(self.known_steps) < _MAX_CACHED_TRANSITIONS:
                self.known_steps[cache_key] = child
        return child

    def _close_implied(self, tag: str) -> None:
        if self.n_open["p"] and not (
            self.open[-1].is_unseen and any(map(self.n_open.get, _INVISIBLE_TAGS))
        ):
            self.handle_endtag("p")
        while self.open[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close_innermost()

    def _close_innermost(self) -> str:
        closed = self.open.pop()
        self.n_open[closed.tag] -= 1
        if closed.tag in _BLOCK_TAGS and not closed.is_unseen:
            self.end_block()
        return closed.tag
