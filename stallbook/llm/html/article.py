"""Select the wrapper slots that contain a page's article.

The anchor is the element whose paragraphs contain the most text across all pages of the host, excluding links and
template text. The selection is then expanded to include the title and sections that belong to the anchor.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from stallbook.llm.html.tokens import HEADINGS, StartTag
from stallbook.llm.html.wrappers import (
    PROSE_TAGS,
    Term,
    as_wrapper,
    build_of,
    checksum,
    match_children,
    dumps,
    loads,
)

# Score multipliers for elements inside `article` or `main`, and for content directly under a title.
LANDMARK_BONUS = 3
TITLE_BONUS = 4
# Suspected boilerplate is down-weighted rather than excluded, since it may just be misnamed or unclosed.
BOILERPLATE_WEIGHT = 0.1
# Text inside an article is template text if it is on every page that fills its slot, given this many distinct pages.
MIN_PAGES_FOR_LITERAL = 3
# Pages are treated as duplicates of one article, which reveal nothing about the template, if they share more than this
# fraction of their text and no slot averages more than `MIN_ARTICLE_CHARS` per page.
MAX_LITERAL_SHARE = 0.9
MIN_ARTICLE_CHARS = 300
# A container after the title is part of the article if its prose reaches this share of the anchor's, across all pages.
MIN_PART_SHARE = 0.25

_LANDMARK_TAGS = frozenset({"article", "main"})
# Elements that hold one part of an article, with the remaining parts in their siblings.
_ARTICLE_PART_TAGS = PROSE_TAGS | {"section"}
_CONTAINER_TAGS = frozenset({"div", "section"})
_TABLE_TAGS = frozenset({"table", "tr", "td", "th"})
# Comment section headings in English, French, German and Spanish, with an optional comment count.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(reader )?(comments?|replies|commentaires?|kommentare?|comentarios?)[\W\d]*"
)


@dataclass(slots=True, eq=False)
class _Match:
    """A page element (`own`) paired with its term in the host's wrapper (`known`)."""

    own: Term
    known: Term
    parent: "_Match | None" = None
    matched_children: "list[_Match] | None" = None

    def children(self) -> list["_Match"]:
        if self.matched_children is None:
            pairs = match_children(self.own, self.known) if self.own.body else ()
            self.matched_children = [
                _Match(page_term, wrapper_term, self)
                for page_term, wrapper_term in pairs
            ]
        return self.matched_children


class ArticleFinder:
    """Extracts articles from the pages of a single host."""

    def __init__(self, wrapper: Term) -> None:
        self._wrapper = wrapper
        terms = list(_iter_content_terms(wrapper))
        n_literal = sum(term.literal_chars() for term in terms)
        n_chars = sum(term.n_chars for term in terms)
        self._trusts_literals = n_literal <= MAX_LITERAL_SHARE * n_chars or any(
            term.n_chars - term.link_chars - term.literal_chars()
            > MIN_ARTICLE_CHARS * term.n_filled
            for term in terms
        )

    def text(self, page: Term, blocks: Sequence[str]) -> str:
        """Return the article's text blocks in document order, one per line, or an empty string if there is none."""
        wrapper = (
            as_wrapper(loads(dumps(page))) if page is self._wrapper else self._wrapper
        )
        candidates = list(self._weighed(_Match(page, wrapper), 1))
        if not (max_score := max(score for score, _ in candidates)):
            return ""
        # Elements that share a wrapper term get the same score, so break ties by their text length on this page.
        top_candidates = [match for score, match in candidates if score == max_score]
        anchor = max(top_candidates, key=lambda match: self._prose_chars(match.own))
        block_indices = [
            index
            for part in self._extent(anchor)
            for index in self._kept(part, anchor, blocks)
        ]
        return "\n".join([blocks[index] for index in sorted(block_indices)])

    def _slot_chars(self, term: Term) -> int:
        return max(
            term.n_chars
            - term.link_chars
            - self._trusts_literals * term.literal_chars(),
            0,
        )

    def _prose_chars(self, term: Term) -> int:
        """Count slot characters in an element and its nested prose, treating repeated text-only elements as prose."""
        total = self._slot_chars(term)
        repeated = _repeated_children(term)
        for child in term.children():
            tag, _, is_boilerplate = child.start
            is_title = tag == "h1" and not term.start.is_furniture
            if not is_boilerplate and (
                tag in PROSE_TAGS
                or is_title
                or (child in repeated and _is_text_only(child, term))
            ):
                total += self._prose_chars(child)
        return total

    def _weighed(self, match: _Match, factor: float) -> Iterator[tuple[float, _Match]]:
        """Yield `(score, match)` for each anchor candidate, scored by weighted mean slot characters per occurrence."""
        tag = match.own.start.tag
        if tag in _LANDMARK_TAGS:
            factor *= LANDMARK_BONUS
        elif self._has_fixed_caption(match) and not any(
            _has_title(node.own) for node in _self_and_ancestors(match)
        ):
            factor *= BOILERPLATE_WEIGHT
        if tag not in PROSE_TAGS and tag != "h1":
            has_title = _has_title(match.known)
            yield factor * TITLE_BONUS**has_title * self._prose_chars(
                match.known
            ) / match.known.n_seen, match
        for child in match.children():
            if not child.own.start.is_furniture:
                yield from self._weighed(child, factor)
            elif _contains_landmark(child.own) or _wraps_prose(child.known):
                yield from self._weighed(child, factor * BOILERPLATE_WEIGHT)

    def _has_fixed_caption(self, match: _Match) -> bool:
        """Check if an untitled container starts with the same heading on every page, as comments and teasers do."""
        if match.own.start.tag not in _CONTAINER_TAGS or not match.known.body:
            return False
        first = match.known.body[0].terms[0]
        is_fixed = (
            first.n_filled >= MIN_PAGES_FOR_LITERAL
            and first.literal_chars() >= first.n_chars
        )
        return (
            self._trusts_literals
            and first.start.tag in HEADINGS
            and is_fixed
            and not _contains_landmark(match.own)
        )

    def _extent(self, anchor: _Match) -> list[_Match]:
        """Expand an anchor to all the elements that make up its article."""
        if articles := [
            match
            for match in _self_and_ancestors(anchor)
            if match.own.start.tag == "article"
        ]:
            anchor = articles[-1]
        while anchor.parent and anchor.parent.parent and _is_article_part(anchor):
            anchor = anchor.parent
        if not anchor.parent or next(self._titles(anchor), None):
            return [anchor]

        siblings = anchor.parent.children()
        start = anchor.own.start
        include_same_tag = not articles and (
            start.name or start.tag in _ARTICLE_PART_TAGS
        )
        run = {anchor} if articles else _find_sibling_run(anchor)
        parts = [
            match
            for match in siblings
            if match in run or (include_same_tag and match.own.start == start)
        ]
        for node in _self_and_ancestors(parts[0]):
            preceding = (
                node.parent.children()[: node.parent.children().index(node)]
                if node.parent
                else []
            )
            for index in reversed(range(len(preceding))):
                if titles := list(self._titles(preceding[index])):
                    lead = [
                        match
                        for match in preceding[index + 1 :]
                        if self._is_lead(match)
                    ]
                    extra_parts = (
                        [] if articles else self._other_parts(anchor, titles[-1])
                    )
                    return list(
                        dict.fromkeys([titles[-1], *lead, *parts, *extra_parts])
                    )
        return [*self._lesser_title(parts[0]), *parts]

    def _other_parts(self, anchor: _Match, title: _Match) -> list[_Match]:
        """Return prose-heavy siblings of both title and anchor: between them, or later with the anchor's start tag."""
        if title.parent is not anchor.parent or not anchor.parent.parent:
            return []
        siblings = anchor.parent.children()
        min_chars = MIN_PART_SHARE * self._prose_chars(anchor.known)
        anchor_index = siblings.index(anchor)
        following = (
            match
            for match in siblings[anchor_index + 1 :]
            if match.own.start == anchor.own.start
        )
        return [
            match
            for match in (
                *siblings[siblings.index(title) + 1 : anchor_index],
                *following,
            )
            if not match.own.start.is_furniture
            and not self._has_fixed_caption(match)
            and _paragraph_chars(match.known)
            and self._prose_chars(match.known) >= min_chars
        ]

    def _lesser_title(self, first_part: _Match) -> list[_Match]:
        """Return a fallback title: a heading of any level that directly precedes the article and varies by page."""
        siblings = first_part.parent.children()
        preceding = siblings[: siblings.index(first_part)][-1:]
        return [
            match
            for match in preceding
            if match.own.start.tag in HEADINGS and self._slot_chars(match.known)
        ]

    def _titles(
        self, match: _Match, tags: Collection[str] = ("h1",)
    ) -> Iterator[_Match]:
        """Yield the title headings in an element's subtree, excluding the site name."""
        if match.own.start.tag in tags:
            if self._is_title(match):
                yield match
        elif match.own.start.tag not in ("nav", "aside", "footer"):
            for child in match.children():
                yield from self._titles(child, tags)

    def _own_titles(self, excluded: _Match) -> list[_Match]:
        """Return the titles to keep from an excluded element. For a `header`, fall back to its first heading."""
        fallback = (
            list(self._titles(excluded, HEADINGS))[:1]
            if excluded.own.start.tag == "header"
            else []
        )
        return list(self._titles(excluded)) or fallback

    def _is_title(self, heading: _Match) -> bool:
        """Check if a heading is an article title. In boilerplate, it must be inside a landmark or vary by page."""
        path_tags = [match.own.start for match in _self_and_ancestors(heading)]
        if any(start.tag in _LANDMARK_TAGS for start in path_tags):
            return True
        has_slot_text = self._slot_chars(heading.known) > 0
        varies_by_page = heading.known.n_filled > 1 and not heading.known.literals
        return has_slot_text and (
            varies_by_page or not any(start.is_furniture for start in path_tags)
        )

    def _is_lead(self, match: _Match) -> bool:
        return (
            match.own.start.tag in _ARTICLE_PART_TAGS
            and not match.own.start.is_furniture
            and not _is_mostly_links(match.known)
        )

    def _kept(
        self, match: _Match, anchor: _Match, blocks: Sequence[str]
    ) -> Iterator[int]:
        """Yield the indices of an element's text blocks, excluding boilerplate, link lists and template text."""
        wrapper_term = match.known
        if (
            self._trusts_literals
            and wrapper_term.literals
            and wrapper_term.n_filled >= MIN_PAGES_FOR_LITERAL
        ):
            yield from (
                index
                for index in match.own.blocks
                if checksum(blocks[index]) not in wrapper_term.literals
            )
        else:
            yield from match.own.blocks
        comments = (
            set(_find_comment_sections(match, anchor, blocks)) if match.own.body else ()
        )
        for child in match.children():
            (tag, _, is_boilerplate), is_comment = child.own.start, child in comments
            is_excluded = (
                is_boilerplate
                or is_comment
                or (
                    tag != "p" and tag not in HEADINGS and _is_mostly_links(child.known)
                )
            )
            if not is_excluded or child in _self_and_ancestors(anchor):
                yield from self._kept(child, anchor, blocks)
            elif not is_comment:
                for title in self._own_titles(child):
                    yield from self._kept(title, anchor, blocks)


def _self_and_ancestors(match: _Match | None) -> Iterator[_Match]:
    while match:
        yield match
        match = match.parent


def _iter_content_terms(term: Term) -> Iterator[Term]:
    yield term
    for child in term.children():
        if (
            not child.start.is_furniture
            or _contains_landmark(child)
            or _wraps_prose(child)
        ):
            yield from _iter_content_terms(child)


def _has_title(term: Term) -> bool:
    return any(child.start.tag == "h1" for child in term.children())


def _contains_landmark(term: Term) -> bool:
    return (
        term.start.tag in _LANDMARK_TAGS
        or term.start.tag == "h1"
        or any(map(_contains_landmark, term.children()))
    )


def _wraps_prose(term: Term) -> bool:
    """Check if a `form` or `div` has a non-repeated, non-boilerplate child with article-length paragraph text."""
    repeated = _repeated_children(term)
    return term.start.tag in ("div", "form") and any(
        _paragraph_chars(child) > MIN_ARTICLE_CHARS * child.n_seen
        and child not in repeated
        for child in term.children()
        if not child.start.is_furniture
        and child.n_seen >= max(term.n_seen, MIN_PAGES_FOR_LITERAL)
    )


def _paragraph_chars(term: Term) -> int:
    return sum(
        child.n_chars - child.literal_chars()
        for child in term.children()
        if child.start.tag == "p"
    )


def _is_text_only(term: Term, parent: Term) -> bool:
    """Check if an element contains only text and can act as a paragraph. Children of the page root never qualify."""
    return (
        not term.body and bool(parent.start.tag) and term.start.tag not in _TABLE_TAGS
    )


def _repeated_children(parent: Term) -> set[Term]:
    """Return the children that occur more than once in an element."""
    if not (children := parent.children()):
        return set()
    counts = Counter(child.start for child in children)
    return {
        child
        for child in children
        if child.n_seen > parent.n_seen or counts[child.start] > 1
    }


def _is_article_part(match: _Match) -> bool:
    """Check if an element has no title and is a section or part of a list, blockquote or repeated series."""
    if _has_title(match.own):
        return False
    return (
        match.own.start.tag in _ARTICLE_PART_TAGS
        or match.parent.own.start.tag in PROSE_TAGS
        or _is_in_series(match)
    )


def _is_in_series(match: _Match) -> bool:
    """Check if the wrapper repeats an element along with its parent, or with a single-child ancestor of that parent."""
    container = match.parent
    while (
        container.parent.parent
        and len(container.parent.children()) == 1
        and container.known.n_seen <= container.parent.known.n_seen
    ):
        container = container.parent
    is_repeated = (
        min(match.known.n_seen, container.known.n_seen) > container.parent.known.n_seen
    )
    return is_repeated and not _contains_landmark(container.known)


def _find_sibling_run(container: _Match) -> set[_Match]:
    """Return a container and, if the wrapper repeats it, its repetitions and any interleaved repeated siblings."""
    siblings = container.parent.children()
    parent = container.parent.known
    is_single_repetition = len(parent.body) == 1 and parent.body[0].is_repeated

    def get_repetition_key(term: Term) -> StartTag | None:
        """Return the start tag a term repeats under, if any, ignoring one-off names such as generated ids."""
        if is_single_repetition and term.n_seen == 1:
            return term.start._replace(name="")
        return term.start if term.n_seen > parent.n_seen else None

    if not (key := get_repetition_key(container.known)):
        return {container}
    indices = [
        index
        for index, match in enumerate(siblings)
        if get_repetition_key(match.known) == key
    ]
    spanned = siblings[indices[0] : indices[-1] + 1]
    keys = {get_repetition_key(match.known) for match in spanned} - {None}
    run = [match for match in siblings if get_repetition_key(match.known) in keys]
    run += [
        match
        for match in spanned
        if match.own.start in keys or match.own.start.tag in _ARTICLE_PART_TAGS
    ]
    return {
        container,
        *(
            match
            for match in run
            if not match.own.start.is_furniture and not _is_mostly_links(match.known)
        ),
    }


def _find_comment_sections(
    parent: _Match, anchor: _Match, blocks: Sequence[str]
) -> Iterator[_Match]:
    """Yield the children that are nested articles, or comment containers after the last paragraph.

    A container qualifies if it has a comments heading, or if it holds repeated records and differs in structure from
    every element between the paragraphs. Repetitions of the element containing the anchor count as paragraphs.
    """
    children = parent.children()
    anchor_run = next(
        (
            _find_sibling_run(match)
            for match in _self_and_ancestors(anchor)
            if match.parent is parent
        ),
        (),
    )
    if any(node.own.start.tag == "article" for node in _self_and_ancestors(parent)):
        yield from (match for match in children if match.own.start.tag == "article")
    body_indices = [
        i
        for i, match in enumerate(children)
        if match.own.start.tag == "p" or match in anchor_run
    ]
    containers = (
        [
            match
            for match in children[body_indices[-1] + 1 :]
            if match.own.start.tag in _CONTAINER_TAGS
        ]
        if body_indices
        else []
    )
    if not containers:
        return
    # List items share a single term, so only the block indices preserve document order within it.
    last_body_block = max(
        (block_index for i in body_indices for block_index in children[i].own.blocks),
        default=-1,
    )
    repeated = _repeated_children(parent.known)
    body_structures = {
        build_of(match.own) for match in children[body_indices[0] : body_indices[-1]]
    }
    for container in containers:
        page_term = container.own
        if (page_term.start == anchor.own.start and page_term.start.name) or min(
            _block_numbers(page_term), default=last_body_block
        ) <= last_body_block:
            continue
        heading_indices = [
            index
            for first in page_term.children()[:1]
            if first.start.tag in HEADINGS
            for index in first.blocks
        ]
        has_comments_heading = heading_indices and _COMMENTS_HEADING.fullmatch(
            blocks[heading_indices[0]].lower()
        )
        if has_comments_heading or (
            build_of(page_term) not in body_structures
            and _contains_records(container.known, container.known in repeated)
        ):
            yield container


def _block_numbers(term: Term) -> Iterator[int]:
    yield from term.blocks
    for child in term.children():
        yield from _block_numbers(child)


def _contains_records(term: Term, is_repeated: bool) -> bool:
    """Check if a subtree contains records: repeated `div`s with several fields (e.g. name and text) but no heading."""
    tags = [child.start.tag for child in term.children()]
    repeated = _repeated_children(term)
    is_record = (
        term.start.tag == "div"
        and len(tags) + bool(term.n_chars) > 1
        and HEADINGS.isdisjoint(tags)
    )
    return (is_record and is_repeated) or any(
        _contains_records(child, child in repeated) for child in term.children()
    )


def _is_mostly_links(term: Term) -> bool:
    terms = list(_iter_content_terms(term))
    return 2 * sum(t.link_chars for t in terms) > sum(t.n_chars for t in terms)
