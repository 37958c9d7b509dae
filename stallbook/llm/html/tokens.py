"""Tokenize HTML into a balanced stream of block-level tags and the text blocks between them.

Malformed markup is repaired much as in browsers. Inline tags, comments, scripts, styles and controls emit no tokens.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

# To bound recursion, an element past this depth emits no tokens if nested in one of the same kind. Its text is kept.
MAX_DEPTH = 100

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that surround an article but are not part of it.
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav search".split()
)
_BLOCK_TAGS = frozenset("""
    address article blockquote caption center dd details div dl dt figcaption figure hgroup li main ol p pre section
    summary table td th tr ul
    """.split()).union(HEADINGS, _BOILERPLATE_TAGS)
_BREAK_TAGS = frozenset({"br", "hr"})
_EMPTY_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Elements whose content is never readable text. An unclosed raw text element extends to the end of the page.
_RAW_TAGS = "script|style|textarea|title"
_EMBEDDED_TAGS = "audio|button|canvas|iframe|noscript|object|select|svg|template|video"
# A start tag implicitly closes an open tag from the first set, unless a tag from the second set was opened after it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Keywords in classes, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply
    search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches text followed by one piece of markup or the end of input.
_TOKEN_PATTERN = re.compile(
    rf"""((?:[^<]++|<(?![a-zA-Z!?/]))*+)(?:
      <(?i:({_RAW_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(?:[^<]++|<(?!/\2[\s>]))*+[^>]*+)>?
    | <(?i:({_EMBEDDED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>(?:[^<]++|<(?!/?\3[\s>]))*+</[^>]*+)>
    | <(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <[^>]*+>?
    | \Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` describe an element's context, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class StartTag(NamedTuple):
    """An element's start tag. `name` is its first class, falling back to its id, with digits removed."""

    tag: str
    name: str = ""
    is_furniture: bool = False


class TextBlock(NamedTuple):
    """Decoded text with collapsed whitespace, and the approximate number of characters inside links."""

    text: str
    link_chars: int


# Token that closes the innermost open element.
END = None
Token = StartTag | TextBlock | None


class _OpenElements:
    """Stack of open elements, including those deeper than `MAX_DEPTH`."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        # Maps depth to element kind, for elements past `MAX_DEPTH` that emitted tokens.
        self._deep_kinds: dict[int, tuple[str, bool, bool]] = {}

    def depth_of(self, tags: Iterable[str]) -> int:
        """Return the 1-based depth of the innermost open element matching any of the tags, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def push(self, start: StartTag) -> bool:
        """Open an element and return whether to emit its start token."""
        depths = self._depths[start.tag]
        self.tags.append(start.tag)
        depths.append(depth := len(self.tags))
        if depth > MAX_DEPTH:
            # A nested article is a reader comment, so it counts as a separate kind.
            kind = (
                start.tag,
                start.is_furniture,
                start.tag == "article" and len(depths) > 1,
            )
            if kind in self._deep_kinds.values():
                return False
            self._deep_kinds[depth] = kind
        return True

    def pop(self) -> bool:
        """Close the innermost element and return whether to emit its end token."""
        depth = self._depths[self.tags.pop()].pop()
        return depth <= MAX_DEPTH or self._deep_kinds.pop(depth, None) is not None


def tokenize_html(html: str) -> Iterator[Token]:
    """Yield the tokens of a page. Every `StartTag` has a matching `END`, and no text block is empty."""
    stack = _OpenElements()
    parts: list[str] = []
    link_chars, in_link = 0, False
    skip_tag, skip_depth = "", 0

    for text, _, _, slash, tag, attributes in (
        *_TOKEN_PATTERN.findall(html),
        *_TOKEN_PATTERN.findall("<br>"),
    ):
        if text and not skip_depth:
            parts.append(text)
            if in_link:
                link_chars += len(text)
        tag = tag.lower()
        if tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            if tag == "a":
                in_link = not slash and "href" in attributes.lower()
            if skip_depth:
                skip_depth += (tag == skip_tag) * (-1 if slash else 1)
            elif (
                attributes
                and not slash
                and tag != "a"
                and _is_inline_boilerplate(tag, attributes, stack)
            ):
                skip_tag, skip_depth = tag, 1
            continue

        skip_depth = 0
        if parts:
            if block := " ".join("".join(map(_decode_entities, parts)).split()):
                yield TextBlock(block, min(link_chars, len(block)))
            parts, link_chars = [], 0
        if tag in _BREAK_TAGS:
            continue
        for _ in range(_count_closed_elements(stack, tag, bool(slash))):
            if stack.pop():
                yield END
        if slash:
            in_link = False
        elif stack.push(
            start := (
                _parse_start_tag(tag, attributes)
                if attributes
                else StartTag(tag, "", tag in _BOILERPLATE_TAGS)
            )
        ):
            yield start
    while stack.tags:
        if stack.pop():
            yield END


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points have at most seven.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _count_closed_elements(stack: _OpenElements, tag: str, is_end_tag: bool) -> int:
    """Return how many of the innermost open elements a tag closes."""
    innermost = stack.tags[-1] if stack.tags else ""
    if is_end_tag:
        if innermost == tag:
            return 1
        closed_tags = HEADINGS if tag in HEADINGS else {tag}
        scope_tags = ()
    elif tag in _IMPLIED_END_TAGS:
        closed_tags, scope_tags = _IMPLIED_END_TAGS[tag]
    else:
        return int(innermost == "p" or (innermost in HEADINGS and tag != "div"))
    depth = stack.depth_of(closed_tags)
    return len(stack.tags) - depth + 1 if depth > stack.depth_of(scope_tags) else 0


def _parse_start_tag(tag: str, attributes: str) -> StartTag:
    values = {
        name.lower(): "".join(captures)
        for name, *captures in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are usually slugs of the heading text.
    classes = values.get("class", "")
    element_id = "" if tag in HEADINGS else values.get("id", "")
    names = _MODIFIER_CLASS.sub("", f"{classes} {element_id} {values.get('role', '')}")
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (
            tag not in HEADINGS
            and not _BOILERPLATE_WORDS.isdisjoint(
                map(str.lower, _NAME_WORD.findall(names))
            )
        )
        or "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    first_name = next(iter(names.split()), "")
    return StartTag(
        tag, "-".join(_NAME_WORD.findall(first_name)).lower(), is_boilerplate
    )


def _is_inline_boilerplate(tag: str, attributes: str, stack: _OpenElements) -> bool:
    """Check if an inline element is boilerplate. Inside `pre`, classes like `comment` are just syntax highlighting."""
    has_content = tag not in _EMPTY_TAGS and not attributes.endswith("/")
    return (
        has_content
        and not stack.depth_of(["pre"])
        and _parse_start_tag(tag, attributes).is_furniture
    )
