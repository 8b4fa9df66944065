"""Tokenise possibly malformed HTML into a well-nested stream of block tags and text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from operator import indexOf
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories: prose, structural containers, and boilerplate that is never content.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
CONTAINER_TAGS = frozenset(
    "article center details div hgroup main section table tbody td tfoot th thead tr".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog fieldset footer form header label menu nav object select
    svg template video""".split()
)

# Keywords in a class, id or role that indicate menus, notices, adverts, comments and the like.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus foot footer
    gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination paywall
    popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)

_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
_INLINE_BOILERPLATE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())

# Open elements that each start tag implicitly closes, matching browser behaviour.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\2[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <!--.*?(?:-->|\Z)
    | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STATE_NAME = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?")
_LEADING_ZEROS = re.compile(r"&#0+(?=[0-9])")


class StartTag(NamedTuple):
    """An opening tag. ``names`` holds its classes, id and role, with serial numbers removed."""

    tag: str
    names: str
    is_furniture: bool


class TextBlock(NamedTuple):
    """The text between two block tags, and the number of its characters inside links."""

    text: str
    link_chars: int


def tokens(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield a page's tokens, where None closes the innermost open element.

    Scripts, styles, comments and inline tags are skipped. Character references are decoded and
    whitespace is collapsed. Missing end tags are inserted, and unmatched ones are ignored.
    """
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    text_buffer: list[str] = []
    link_depth, link_chars = None, 0
    for text, _, slash, tag, attributes in [
        *_TOKEN.findall(html),
        ("", "", "/", "html", ""),
    ]:
        if text:
            text_buffer.append(_decode_entities(text))
            link_chars += len(text_buffer[-1]) if link_depth is not None else 0
            continue
        tag = tag.lower()
        if tag == "a":
            link_depth = (
                len(open_tags) if "href" in attributes.lower() and not slash else None
            )
        start_tag = (
            None
            if slash
            else _parse_start_tag(tag, attributes, open_counts["article"] > 0)
        )
        if not (
            start_tag
            or tag in _BLOCK_TAGS
            or tag in _BREAK_TAGS
            or (slash and open_counts[tag])
        ):
            continue
        if block := " ".join("".join(text_buffer).split()):
            yield TextBlock(block, min(link_chars, len(block)))
        text_buffer, link_chars = [], 0
        is_unmatched = slash and not open_counts[tag]
        for _ in range(
            0 if is_unmatched else _count_closed_elements(open_tags, tag, bool(slash))
        ):
            open_counts[open_tags.pop()] -= 1
            yield None
        if link_depth is not None and link_depth > len(open_tags):
            link_depth = None
        if start_tag:
            open_tags.append(tag)
            open_counts[tag] += 1
            yield start_tag
    yield from [None] * len(open_tags)


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _LEADING_ZEROS.sub("&#", _OVERLONG_REFERENCE.sub("\ufffd", text))
    return unescape(text)


def _parse_start_tag(tag: str, attributes: str, is_in_article: bool) -> StartTag | None:
    """Parse a start tag. Return None if it is void, or inline and neither hidden nor an advert."""
    if (
        not tag
        or tag in _VOID_TAGS
        or tag in _BREAK_TAGS
        or (tag == "svg" and attributes[-1:] == "/")
    ):
        return None
    names = ""
    boilerplate_hints = {tag} & BOILERPLATE_TAGS
    if attributes:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        words = (
            re.findall("[A-Z]?[a-z]+|[A-Z]+", _STATE_NAME.sub("", names))
            if names
            else ()
        )
        boilerplate_hints |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        if tag not in _BLOCK_TAGS:
            boilerplate_hints &= {"ad", "advert", "advertisement", "sponsored"}
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            boilerplate_hints.add("hidden")
    if is_in_article:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    if tag in _BLOCK_TAGS or boilerplate_hints:
        return StartTag(
            tag,
            re.sub("[0-9]{3,}", "", names) if names else "",
            bool(boilerplate_hints),
        )
    return None


def _count_closed_elements(open_tags: list[str], tag: str, is_end_tag: bool) -> int:
    if is_end_tag:
        return indexOf(reversed(open_tags), tag) + 1
    if tag not in _BLOCK_TAGS or tag in _INLINE_BOILERPLATE_TAGS:
        return 0
    n_closed = 0
    for open_tag in reversed(open_tags):
        if (
            open_tag != "p"
            and open_tag in _BLOCK_TAGS
            and open_tag not in _IMPLIED_END_TAGS.get(tag, ())
        ):
            break
        n_closed += 1
    return n_closed
