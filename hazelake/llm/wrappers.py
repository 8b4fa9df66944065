"""Wrapper induction: union-free regular expressions over the tag streams of a site's pages.

Each page yields an initial wrapper, and aligning two wrappers gives one that matches both. Texts
that differ become data slots. A node present in only one wrapper becomes repeated if it matches
its neighbour, and optional otherwise (Crescenzi et al., "RoadRunner", 2001). The stream is well
nested, so the expression is stored as a tree, and mismatches are resolved among siblings.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise, product
from math import isqrt
from typing import NamedTuple
from zlib import crc32

import numpy as np

from hazelake.llm import markup

TEXT = "#text"
GROUP = "#group"

# Maximum length, in elements, of a pattern that is detected as repeating.
MAX_PERIOD = 3

# Elements nested deeper than this are flattened to their text blocks, unless they are boilerplate.
MAX_DEPTH = 48

# Alignments with more sibling pairs than this use vectorised scoring. The result is the same.
_VECTORISE_PAIR_THRESHOLD = 400

# An element flagged as boilerplate may be a layout container if its non-link text exceeds this.
_MIN_FRAME_CHARS = 200


class Node(NamedTuple):
    """A wrapper tree node (element, sibling group or text) with its match statistics.

    ``digest`` is the checksum of a constant text, or None for a data slot. ``blocks`` holds the
    indices of the matched text blocks on the current page.
    """

    tag: str
    names: str = ""
    is_furniture: bool = False
    children: tuple["Node", ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    matches: int = 1
    chars: int = 0
    link_chars: int = 0
    digest: int | None = None
    is_on_page: bool = False
    blocks: tuple[int, ...] = ()
    has_title: bool = False

    @property
    def label(self) -> tuple:
        return self[:3]


def build_page_wrapper(html: str) -> tuple[Node, list[str]]:
    """Parse a page and return its wrapper and its text blocks."""
    texts: list[str] = []
    stack: list[tuple[markup.StartTag, list[Node]]] = [
        (markup.StartTag("body", "", False), [])
    ]
    for token in markup.tokens(html):
        if isinstance(token, markup.TextBlock):
            counts = {"chars": len(token.text), "link_chars": token.link_chars}
            digest = crc32(token.text.encode(errors="replace"))
            stack[-1][1].append(
                Node(TEXT, digest=digest, blocks=(len(texts),), **counts)
            )
            texts.append(token.text)
        elif token:
            stack.append((token, []))
        else:
            element = _make_element(*stack.pop())
            stack[-1][1].append(element)
    root = _make_element(*stack.pop())
    return (
        _simplify_tree(root, max(_MIN_FRAME_CHARS, (root.chars - root.link_chars) / 2)),
        texts,
    )


def _make_element(start_tag: markup.StartTag, children: Sequence[Node]) -> Node:
    chars = 0
    link_chars = 0
    has_title = start_tag.tag in ("h1", "main")
    for child in children:
        chars += child.chars
        link_chars += child.link_chars
        has_title |= child.has_title
    return Node(
        *start_tag,
        tuple(children),
        chars=chars,
        link_chars=link_chars,
        has_title=has_title,
    )


def _simplify_tree(node: Node, min_content_chars: float, depth: int = 0) -> Node:
    """Strip the content of boilerplate elements and collapse repeated prose."""
    if _is_boilerplate(node, min_content_chars):
        return Node(*node.label, is_on_page=True)
    raw_children = (
        node.children if depth < MAX_DEPTH else _flatten(node, min_content_chars)
    )
    children = _collapse_repeats(
        [_simplify_tree(child, min_content_chars, depth + 1) for child in raw_children]
    )
    element = (
        _make_element(markup.StartTag(node.tag, node.names, False), children)
        if children
        else node
    )
    return element._replace(children=tuple(children), is_on_page=True)


def _is_boilerplate(node: Node, min_content_chars: float) -> bool:
    """Return whether a node is flagged as boilerplate and does not wrap the main content.

    A form or "sidebar-layout" containing the headline and most of the text is not boilerplate.
    """
    return node.is_furniture and not (
        node.chars - node.link_chars > min_content_chars and node.has_title
    )


def _flatten(node: Node, min_content_chars: float) -> Iterator[Node]:
    """Yield an element's text and boilerplate descendants in document order."""
    stack = list(reversed(node.children))
    while stack:
        descendant = stack.pop()
        if descendant.tag == TEXT or _is_boilerplate(descendant, min_content_chars):
            yield descendant
        else:
            stack += reversed(descendant.children)


def generalise(one: Node, other: Node, same_pages: bool = False) -> Node:
    """Merge two wrappers into one that matches everything either matches.

    Set ``same_pages`` when merging occurrences of a repetition, so pages are not counted twice.
    """
    if _labels(one.children) == _labels(other.children):
        children = [
            generalise(*pair, same_pages) for pair in zip(one.children, other.children)
        ]
    else:
        ours = _group_matching_runs(one.children, other.children)
        children = _collapse_repeats(
            _align_siblings(
                ours, _group_matching_runs(other.children, ours), same_pages
            )
        )
    return (one if one.pages >= other.pages else other)._replace(
        children=tuple(children),
        optional=one.optional or other.optional,
        repeated=one.repeated or other.repeated,
        pages=max(one.pages, other.pages) if same_pages else one.pages + other.pages,
        matches=one.matches + other.matches,
        chars=one.chars + other.chars,
        link_chars=one.link_chars + other.link_chars,
        digest=one.digest if one.digest == other.digest else None,
        is_on_page=one.is_on_page or other.is_on_page,
        blocks=one.blocks + other.blocks,
    )


def _labels(nodes: Sequence[Node]) -> list[tuple]:
    return [node.label for node in nodes]


def _merge_nodes(nodes: Sequence[Node], same_pages: bool) -> Node:
    """Generalise nodes by divide and conquer, to avoid repeatedly copying their blocks."""
    mid = len(nodes) // 2
    if not mid:
        return nodes[0]
    return generalise(
        _merge_nodes(nodes[:mid], same_pages),
        _merge_nodes(nodes[mid:], same_pages),
        same_pages,
    )


def _jaccard_similarity(one: Node, other: Node) -> float:
    ours = set(_labels(one.children))
    theirs = set(_labels(other.children))
    return len(ours & theirs) / len(ours | theirs) if ours or theirs else 1.0


def _similarity(one: Node, other: Node) -> float:
    """Score the similarity of two nodes by their names, child labels and mean text length."""
    if one.tag != other.tag or one.is_furniture != other.is_furniture:
        return 0.0
    structure_score = 2 * (one.names == other.names) + _jaccard_similarity(one, other)
    shorter, longer = sorted(1 + node.chars / node.matches for node in (one, other))
    return structure_score and structure_score + shorter / longer


def _make_similarity_scorer(candidates: Sequence[Node]) -> Callable[[Node], np.ndarray]:
    """Return a vectorised function computing a node's ``_similarity`` to every candidate."""
    codes: dict[object, int] = {}
    kind_codes = np.array(
        [codes.setdefault((n.tag, n.is_furniture), len(codes)) for n in candidates]
    )
    name_codes = np.array(
        [codes.setdefault(node.names, len(codes)) for node in candidates]
    )
    text_lengths = np.array([1 + node.chars / node.matches for node in candidates])
    label_counts = np.array([len(set(_labels(node.children))) for node in candidates])
    indices_by_label: dict[tuple, list[int]] = {}
    for index, node in enumerate(candidates):
        for label in set(_labels(node.children)):
            indices_by_label.setdefault(label, []).append(index)
    inverted_index = {
        label: np.array(indices) for label, indices in indices_by_label.items()
    }

    def similarity(one: Node) -> np.ndarray:
        labels = set(_labels(one.children))
        shared_counts = np.zeros(len(candidates))
        for label in filter(inverted_index.__contains__, labels):
            shared_counts[inverted_index[label]] += 1
        jaccard = (
            shared_counts / (len(labels) + label_counts - shared_counts)
            if labels
            else label_counts == 0
        )
        structure_score = 2 * (name_codes == codes.get(one.names, -1)) + jaccard
        is_match = (kind_codes == codes.get((one.tag, one.is_furniture), -1)) & (
            structure_score > 0
        )
        text_length = 1 + one.chars / one.matches
        return is_match * (
            structure_score
            + np.minimum(text_length, text_lengths)
            / np.maximum(text_length, text_lengths)
        )

    return similarity


def _alignment_scores(
    ours: Sequence[Node], theirs: Sequence[Node]
) -> list[list[float]]:
    """Return a matrix whose ``[i][j]`` scores the best alignment of ``ours[i:]`` and ``theirs[j:]``."""
    scores = [[0.0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, j in product(reversed(range(len(ours))), reversed(range(len(theirs)))):
        match_score = scores[i + 1][j + 1] + _similarity(ours[i], theirs[j])
        scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    return scores


def _checkpointed_alignment_scores(
    ours: Sequence[Node], theirs: Sequence[Node]
) -> Iterator[np.ndarray]:
    """Yield the rows of ``_alignment_scores``, recomputing most from checkpoints to save memory."""
    similarity = _make_similarity_scorer(theirs)
    stride = isqrt(len(ours)) + 1

    def compute_previous_row(row: np.ndarray, node: Node) -> np.ndarray:
        candidate_scores = np.append(
            np.maximum(row[1:] + similarity(node), row[:-1]), 0.0
        )
        return np.maximum.accumulate(candidate_scores[::-1])[::-1]

    chunks = [ours[start : start + stride] for start in range(0, len(ours), stride)]
    last_row = np.zeros(len(theirs) + 1)
    checkpoints = [last_row]
    for chunk in reversed(chunks[1:]):
        checkpoints.append(
            reduce(compute_previous_row, reversed(chunk), checkpoints[-1])
        )
    for chunk in chunks:
        yield from list(
            accumulate(reversed(chunk), compute_previous_row, initial=checkpoints.pop())
        )[:0:-1]
    yield last_row


def _align_siblings(
    ours: Sequence[Node], theirs: Sequence[Node], same_pages: bool
) -> list[Node]:
    """Merge two sibling sequences along their best alignment, marking unmatched nodes optional."""
    score_fn = (
        _alignment_scores
        if len(ours) * len(theirs) <= _VECTORISE_PAIR_THRESHOLD
        else _checkpointed_alignment_scores
    )
    result, j = [], 0
    for node, (row, next_row) in zip(ours, pairwise(score_fn(ours, theirs))):
        matched_node = None
        while j < len(theirs):
            similarity = _similarity(node, theirs[j])
            if similarity and row[j] == next_row[j + 1] + similarity:
                matched_node, j = theirs[j], j + 1
                break
            if row[j] == next_row[j]:
                break
            result.append(_make_optional(theirs[j]))
            j += 1
        result.append(
            generalise(node, matched_node, same_pages)
            if matched_node
            else _make_optional(node)
        )
    return result + list(map(_make_optional, theirs[j:]))


def _make_optional(node: Node) -> Node:
    return node if node.optional else node._replace(optional=True)


def _make_group(nodes: Sequence[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    optional = all(node.optional for node in nodes)
    members = [node._replace(optional=node.optional and not optional) for node in nodes]
    return _make_element(markup.StartTag(GROUP, "", False), members)._replace(
        optional=optional,
        pages=max(node.pages for node in nodes),
        matches=min(node.matches for node in nodes),
        is_on_page=any(node.is_on_page for node in nodes),
    )


def _group_matching_runs(nodes: Sequence[Node], others: Sequence[Node]) -> list[Node]:
    """Group each run of ``nodes`` whose labels match the children of a group in ``others``."""
    result = list(nodes)
    for pattern in (_labels(other.children) for other in others if other.tag == GROUP):
        for start in range(len(result)):
            if (
                len(pattern) > 1
                and _labels(result[start : start + len(pattern)]) == pattern
            ):
                result[start : start + len(pattern)] = [
                    _make_group(result[start : start + len(pattern)])
                ]
    return result


def _is_repetition(earlier: Node, later: Node) -> bool:
    """Return whether ``later`` is a repetition of ``earlier``.

    Prose, text and boilerplate only need equal labels. Containers also need similar children and
    a count that varies between pages.
    """
    if earlier.label != later.label:
        return False
    if earlier.tag in markup.PROSE_TAGS or earlier.tag == TEXT or earlier.is_furniture:
        return True
    count_varies = any(node.optional or node.repeated for node in (earlier, later))
    return count_varies and _jaccard_similarity(earlier, later) >= 0.5


def _collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each repeating sibling pattern into one repeated node, shortest periods first."""
    return reduce(
        _collapse_repeats_by_period,
        range(1, min(MAX_PERIOD, len(nodes) // 2) + 1),
        nodes,
    )


def _collapse_repeats_by_period(nodes: list[Node], period: int) -> list[Node]:
    result, start = [], 0
    while start < len(nodes):
        end = start + period
        while end + period <= len(nodes) and all(
            map(_is_repetition, nodes[end - period : end], nodes[end : end + period])
        ):
            end += period
        if end == start + period:
            result.append(nodes[start])
            start += 1
            continue
        occurrences = [
            _make_group(nodes[offset : offset + period])
            for offset in range(start, end, period)
        ]
        while result and _is_repetition(
            result[-1], occurrences[0]._replace(repeated=True)
        ):
            occurrences.insert(0, result.pop())
        optional = all(occurrence.optional for occurrence in occurrences)
        result.append(
            _merge_nodes(occurrences, True)._replace(repeated=True, optional=optional)
        )
        start = end
    return result


def expression(node: Node) -> str:
    """Render the wrapper as an expression, such as ``<body><nav/>(<p>#text</p>)+</body>``."""
    inner = "".join(map(expression, node.children))
    opening_tag = f"{node.tag} {node.names}".strip()
    if node.tag in (TEXT, GROUP):
        body = inner or TEXT
    else:
        body = (
            f"<{opening_tag}/>"
            if node.is_furniture
            else f"<{opening_tag}>{inner}</{node.tag}>"
        )
    quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
    return f"({body}){quantifier}" if quantifier else body


def to_json(node: Node) -> str:
    """Serialise the wrapper to JSON, omitting the fields specific to the current page."""

    def encode(subtree: Node) -> list:
        return [
            *subtree.label,
            [encode(child) for child in subtree.children],
            *subtree[4:-3],
        ]

    return json.dumps(encode(node), separators=(",", ":"))


def from_json(text: str) -> Node:
    def decode(fields: list) -> Node:
        return Node(*fields[:3], tuple(map(decode, fields[3])), *fields[4:])

    return decode(json.loads(text))
