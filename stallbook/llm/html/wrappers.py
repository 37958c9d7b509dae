"""Wrappers: union-free regular expressions over a host's token streams (Crescenzi, Mecca and Merialdo 2001).

A wrapper is initialised from one page and then aligned with each further page. A text mismatch becomes a text slot.
On a tag mismatch, the extra elements are treated as a repetition of the adjacent ones if possible, and as optional
otherwise. Two wrappers can be aligned in the same way, so inference can be partitioned and the results merged.

The expression is stored as a tree in which each element holds the sequence between its tags.
"""

import json
import zlib
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from stallbook.llm.html.tokens import END, HEADINGS, TextBlock, StartTag, Token

# Elements that authors combine freely, so their count and order carry no information about the template.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figure li ol p pre ul".split()
) | HEADINGS - {"h1"}
# Maximum length of a repeating pattern that can be detected from a mismatch.
MAX_PERIOD = 3
# Wrappers collapse longer sequences into one repeated group, which is cheap to align. Parsed pages keep them intact.
MAX_GROUPS = 48
# A name seen only once in this many occurrences of its parent is treated as page-specific, e.g. a generated id.
MIN_SEEN_TO_PRUNE = 50


@dataclass(slots=True, eq=False)
class Term:
    """An element, with statistics for the text directly inside it.

    Attributes:
        n_seen, n_filled: number of occurrences, and number of pages on which it had text.
        n_chars, link_chars: total length of that text, and of the part inside links.
        literals: checksum to length, for the blocks shared by all those pages. Any other text makes the term a slot.
        blocks: indices of its text blocks, for a single page only.
    """

    start: StartTag
    body: list["Group"] = field(default_factory=list)
    is_optional: bool = False
    n_seen: int = 1
    n_filled: int = 0
    n_chars: int = 0
    link_chars: int = 0
    literals: dict[int, int] = field(default_factory=dict)
    blocks: list[int] = field(default_factory=list)

    def children(self) -> list["Term"]:
        """Return the direct children in order."""
        return [term for group in self.body for term in group.terms]

    def literal_chars(self) -> int:
        """Count the characters of text that was identical on every page. Returns 0 if only one page had text."""
        return self.n_filled * sum(self.literals.values()) if self.n_filled > 1 else 0

    def __str__(self) -> str:
        text = (
            ""
            if not self.n_chars
            else "#literal" if self.literal_chars() >= self.n_chars else "#slot"
        )
        content = " ".join(filter(None, [text, *map(str, self.body)]))
        tag, name, _ = self.start
        return (
            f"<{tag}{'.' * bool(name)}{name}>{content}</{tag}>{'?' * self.is_optional}"
            if tag
            else content
        )


@dataclass(slots=True, eq=False)
class Group:
    """A single element or a repeated sequence of elements."""

    terms: list[Term]
    is_repeated: bool = False

    def __str__(self) -> str:
        sequence = " ".join(map(str, self.terms))
        return f"({sequence})+" if self.is_repeated else sequence


def parse_page(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Parse tokens into an element tree and its text blocks. Element order is preserved except in runs of prose."""
    term = Term(StartTag(""))
    ancestors = []
    texts = []
    for token in tokens:
        if token is END:
            if len(term.body) > 2:
                term.body = _collapse_prose_runs(term.body)
            term = ancestors.pop()
        elif type(token) is TextBlock:
            text, link_chars = token
            term.n_filled = 1
            term.n_chars += len(text)
            term.link_chars += link_chars
            term.literals[checksum(text)] = len(text)
            term.blocks.append(len(texts))
            texts.append(text)
        else:
            ancestors.append(term)
            last = term.body[-1] if term.body else None
            if (
                last
                and last.terms[-1].start == token
                and token.tag in PROSE_TAGS
                and not last.terms[-1].body
            ):
                last.is_repeated, term = True, last.terms[-1]
                term.n_seen += 1
            else:
                term.body.append(Group([term := Term(token)]))
    term.body = _collapse_prose_runs(term.body)
    return term, texts


def as_wrapper(page: Term) -> Term:
    """Convert a parsed page to a wrapper in place, keeping all element names. Do not reuse it as a page."""
    if len(page.body) > MAX_GROUPS:
        page.body = _merge_by_kind(page.children(), build_of, same_page=True)
    for child in page.children():
        as_wrapper(child)
    return page


def build_of(term: Term) -> Hashable:
    """Return a key made of an element's start tag and structure signature, ignoring the names of its children."""
    return term.start, frozenset(
        part._replace(name="") if type(part) is StartTag else part
        for part in _structure_signature(term)
    )


def checksum(text: str) -> int:
    """Return the CRC-32 that a wrapper stores in place of a literal's text."""
    return zlib.crc32(text.encode())


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Generalise `wrapper` in place to also match whatever `other` matches. Do not reuse `other` afterwards."""
    if same_page:
        wrapper.literals |= other.literals
        wrapper.n_filled |= other.n_filled
        wrapper.blocks += other.blocks
    elif other.n_filled:
        shared = (
            wrapper.literals.keys() & other.literals.keys()
            if wrapper.n_filled
            else other.literals
        )
        wrapper.literals = {key: other.literals[key] for key in sorted(shared)}
        wrapper.n_filled += other.n_filled
    wrapper.is_optional |= other.is_optional
    wrapper.n_seen += other.n_seen
    wrapper.n_chars += other.n_chars
    wrapper.link_chars += other.link_chars
    if max(len(wrapper.body), len(other.body)) > MAX_GROUPS:
        if same_page:
            wrapper.body += other.body
            return wrapper
        wrapper, other = as_wrapper(wrapper), as_wrapper(other)
    if wrapper.body or other.body:
        aligned = _align(wrapper.body, other.body)
        merged = [
            _merge_groups(left, right, same_page) if left and right else left or right
            for left, right in aligned
        ]
        mismatched = {left or right for left, right in aligned if not (left and right)}
        wrapper.body = (
            _resolve_mismatches(merged, mismatched, same_page) if mismatched else merged
        )
        if not same_page and len(wrapper.children()) > MAX_GROUPS:
            _compact_wrapper(wrapper, latest={term.start for term in other.children()})
    return wrapper


def match_children(page: Term, wrapper: Term) -> Iterator[tuple[Term, Term]]:
    """Pair each direct child of a page element with its wrapper term, or with itself if there is no match."""
    if page is wrapper:
        yield from ((term, term) for term in page.children())
        return
    repeated = _index_by_start_tag(
        term for group in wrapper.body if group.is_repeated for term in group.terms
    )
    for wrapper_group, page_group in _align(wrapper.body, page.body):
        aligned = _index_by_start_tag(
            wrapper_group.terms if wrapper_group and page_group else ()
        )
        for term in page_group.terms if page_group else ():
            yield term, _find_best_match(term, aligned) or _find_best_match(
                term, repeated
            ) or term


def dumps(wrapper: Term) -> str:
    """Serialise a wrapper to JSON."""

    def encode_term(term: Term) -> list:
        body = [
            [group.is_repeated, *map(encode_term, group.terms)] for group in term.body
        ]
        counts = (
            term.is_optional,
            term.n_seen,
            term.n_filled,
            term.n_chars,
            term.link_chars,
        )
        return [
            term.start,
            body,
            counts,
            list(term.literals),
            list(term.literals.values()),
        ]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialise a wrapper from the JSON produced by `dumps`."""

    def decode_term(
        start: list, body: list, counts: list, checksums: list, lengths: list
    ) -> Term:
        groups = [
            Group([decode_term(*term) for term in terms], is_repeated)
            for is_repeated, *terms in body
        ]
        return Term(
            StartTag(*start),
            groups,
            *counts,
            dict(zip(checksums, lengths, strict=True)),
        )

    return decode_term(*json.loads(text))


def _index_by_start_tag(terms: Iterable[Term]) -> dict[StartTag, list[Term]]:
    index = {}
    for term in terms:
        index.setdefault(term.start, []).append(term)
    return index


def _structure_signature(term: Term) -> set[StartTag | bool]:
    """Return the start tags of an element's children and, if it has text, whether that text is mostly links."""
    signature: set[StartTag | bool] = {child.start for child in term.children()}
    return (
        signature | {2 * term.link_chars > term.n_chars} if term.n_chars else signature
    )


def _total_chars(term: Term) -> int:
    return term.n_chars + sum(map(_total_chars, term.children()))


def _size_ratio(first: Term, other: Term) -> float:
    sizes = [1 + _total_chars(term) / term.n_seen for term in (first, other)]
    return min(sizes) / max(sizes)


def _similarity(first: Term, other: Term) -> float:
    """Score the similarity of two terms by structure, size and shared literals. Returns 0 if start tags differ."""
    if first.start != other.start:
        return 0
    first_sig = _structure_signature(first)
    other_sig = _structure_signature(other)
    shares_literal = not first.literals.keys().isdisjoint(other.literals)
    return (
        0.1
        + (1 + len(first_sig & other_sig)) / (1 + len(first_sig | other_sig))
        + _size_ratio(first, other)
        + shares_literal
    )


def _find_best_match(term: Term, index: dict[StartTag, list[Term]]) -> Term | None:
    """Return the most similar indexed term, if any, with the same start tag, falling back to the unnamed tag."""
    candidates = index.get(term.start) or index.get(term.start._replace(name=""), ())
    if len(candidates) == 1:
        return candidates[0]
    return max(candidates, key=lambda other: _similarity(term, other), default=None)


def _align(
    left: Sequence[Group], right: Sequence[Group]
) -> list[tuple[Group | None, Group | None]]:
    """Align two sequences of groups to maximise total similarity. Unmatched groups are paired with `None`."""
    starts = [group.terms[0].start for group in left]
    if starts == [group.terms[0].start for group in right] and len(set(starts)) == len(
        starts
    ):
        return list(zip(left, right, strict=True))

    scores = [
        [
            max(
                (
                    _similarity(a, b)
                    for b in right_group.terms
                    for a in left_index.get(b.start, ())
                ),
                default=0,
            )
            for right_group in right
        ]
        for left_index in (_index_by_start_tag(group.terms) for group in left)
    ]
    best = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            best[i][j] = max(
                best[i + 1][j], best[i][j + 1], scores[i][j] + best[i + 1][j + 1]
            )
    pairs, i, j = [], 0, 0
    while i < len(left) and j < len(right):
        is_match = scores[i][j] > 0 and best[i][j] == scores[i][j] + best[i + 1][j + 1]
        advance_left = is_match or best[i][j] == best[i + 1][j]
        advance_right = is_match or not advance_left
        pairs.append(
            (left[i] if advance_left else None, right[j] if advance_right else None)
        )
        i, j = i + advance_left, j + advance_right
    return [
        *pairs,
        *((left_group, None) for left_group in left[i:]),
        *((None, right_group) for right_group in right[j:]),
    ]


def _merge_terms(group: Group, terms: Iterable[Term], same_page: bool) -> set[Term]:
    """Merge terms into their matches in a group, or append them as optional. Return the group's matched terms."""
    matched = set()
    index = _index_by_start_tag(group.terms)
    for term in terms:
        # Only prose may lose its name by merging into an unnamed term. A container's name may recur on other pages.
        if (term.start in index or term.start.tag in PROSE_TAGS) and (
            best_match := _find_best_match(term, index)
        ):
            matched.add(generalise(best_match, term, same_page))
        else:
            term.is_optional = True
            group.terms.append(term)
            index[term.start] = [term]
    return matched


def _merge_groups(group: Group, other: Group, same_page: bool) -> Group:
    matched = _merge_terms(group, other.terms, same_page)
    for term in group.terms:
        term.is_optional |= term not in matched
    group.is_repeated |= other.is_repeated
    return group


def _is_repetition(group: Group, pattern: Group) -> bool:
    """Check if a group repeats a pattern. Prose only needs the same start tag; layout must also match in structure."""

    def is_similar(term: Term, other: Term) -> bool:
        if term.start != other.start or term.start.tag in PROSE_TAGS:
            return term.start == other.start
        is_unnamed_container = (
            term.body
            and not term.start.name
            and not (group.is_repeated or pattern.is_repeated)
        )
        return _structure_signature(term) == _structure_signature(other) and (
            not is_unnamed_container or _size_ratio(term, other) > 0.25
        )

    return all(
        any(is_similar(term, other) for other in pattern.terms) for term in group.terms
    )


def _resolve_mismatches(
    body: list[Group], mismatched: set[Group], same_page: bool
) -> list[Group]:
    """Collapse mismatched groups into repetitions where they form tandem repeats, and mark the rest as optional."""
    while tandem_repeat := _find_tandem_repeat(body, mismatched):
        extra, pattern = tandem_repeat
        repeated_group = Group(
            [term for group in body[pattern] for term in group.terms], is_repeated=True
        )
        for extra_group, pattern_group in zip(body[extra], body[pattern], strict=True):
            _merge_terms(pattern_group, extra_group.terms, same_page)
        if mismatched.issuperset(body[pattern]):
            mismatched.add(repeated_group)
        body[min(extra.start, pattern.start) : max(extra.stop, pattern.stop)] = [
            repeated_group
        ]
    for group in mismatched.intersection(body):
        for term in group.terms:
            term.is_optional = True
    return body


def _find_tandem_repeat(
    body: Sequence[Group], mismatched: set[Group]
) -> tuple[slice, slice] | None:
    """Return the slices of a run of mismatched groups and of the adjacent groups it repeats, or `None`."""
    for period in range(1, MAX_PERIOD + 1):
        for start in range(len(body) - period + 1):
            extra = slice(start, start + period)
            if mismatched.issuperset(body[extra]):
                for other in (start - period, start + period):
                    pattern = slice(other, other + period)
                    if 0 <= other <= len(body) - period and all(
                        map(_is_repetition, body[extra], body[pattern])
                    ):
                        return extra, pattern
    return None


def _merge_into_repetition(groups: Sequence[Group], same_page: bool) -> Group:
    """Merge groups into one repeated group of optional terms, which matches them in any order and number."""
    repeated_group = Group([], is_repeated=True)
    _merge_terms(
        repeated_group, (term for group in groups for term in group.terms), same_page
    )
    if len(repeated_group.terms) == 1 and same_page:
        repeated_group.terms[0].is_optional = False
    return repeated_group


def _collapse_prose_runs(body: list[Group]) -> list[Group]:
    """Collapse each run of prose elements into one repeated group if any start tag in it occurs more than once."""
    collapsed = []
    for is_prose, run in groupby(
        body, lambda group: group.terms[0].start.tag in PROSE_TAGS
    ):
        groups = list(run)
        has_repeats = is_prose and len(
            {group.terms[0].start for group in groups}
        ) < len(groups)
        collapsed += (
            [_merge_into_repetition(groups, same_page=True)] if has_repeats else groups
        )
    return collapsed


def _merge_by_kind(
    terms: Iterable[Term], key_func: Callable[[Term], Hashable], same_page: bool
) -> list[Group]:
    """Collapse a sequence into one repeated group with one term per distinct key."""
    terms_by_key = {}
    for term in terms:
        if (first := terms_by_key.setdefault(key_func(term), term)) is not term:
            generalise(first, term, same_page)
    return [Group(list(terms_by_key.values()), is_repeated=True)]


def _compact_wrapper(wrapper: Term, latest: Collection[StartTag]) -> None:
    """Compact an oversized sequence in increasingly coarse passes, so it does not grow with the number of pages.

    Merges terms with the same structure, then optional terms with the same start tag, then terms with one-off names.
    Recurring names are always kept, as are those in `latest`, which have not yet had a chance to recur.
    """

    def get_merge_key(term: Term) -> Hashable:
        return term.start if term.is_optional else term

    wrapper.body = _merge_by_kind(wrapper.children(), build_of, same_page=False)
    if len(wrapper.children()) > MAX_GROUPS:
        wrapper.body = _merge_by_kind(
            wrapper.children(), get_merge_key, same_page=False
        )
    if len(wrapper.children()) > MAX_GROUPS and wrapper.n_seen >= MIN_SEEN_TO_PRUNE:
        for term in wrapper.children():
            if term.n_seen == 1 and term.start not in latest:
                term.start = term.start._replace(name="")
        wrapper.body = _merge_by_kind(
            wrapper.children(), get_merge_key, same_page=False
        )
