"""Article extraction: select the wrapper nodes that contain a page's main content.

For each node in a site's template, a wrapper records whether the text varies, its length and its
link density. The article is located where variable non-link text is concentrated across all pages,
so even very short articles are extracted correctly.
"""

from collections.abc import Container, Iterator
from itertools import pairwise
from operator import itemgetter

from hazelake.llm import wrappers
from hazelake.llm.markup import HEADINGS, PROSE_TAGS
from hazelake.llm.wrappers import GROUP, TEXT, Node

# Text is considered template boilerplate once it is identical on this many pages.
TEMPLATE_PAGE_THRESHOLD = 3

# Weights, relative to plain text, for template text and for text inside <article> or <main>.
TEMPLATE_WEIGHT = 0.05
SEMANTIC_WEIGHT = 4


def extract_article_text(html: str, wrapper: Node | None = None) -> str:
    """Extract a page's main text blocks, joined by spaces.

    If no wrapper is given, one is built from the page alone.
    """
    page, texts = wrappers.build_page_wrapper(html)
    path = _find_article_path(wrappers.generalise(wrapper, page) if wrapper else page)
    # If the article itself is mostly static, the host's pages are duplicates, so keep that text.
    has_template = 2 * _count_template_chars(path[0]) < path[0].chars

    def iter_content(node: Node) -> Iterator[int]:
        if node.tag == "h1":
            yield from iter_block_indices(node)
        elif not (_is_link_list(node) or (has_template and _is_template(node))):
            yield from node.blocks
            for child in node.children:
                yield from iter_content(child)

    def is_article_part(sibling: Node) -> bool:
        return _is_prose(sibling) or (
            path[0].tag == "article" and not _contains_records(sibling)
        )

    parts = [*path[-1].children]
    for outer, inner in pairwise(path):
        parts += [
            child
            for child in outer.children
            if child is not inner and is_article_part(child)
        ]
    return " ".join(
        texts[i] for i in sorted(b for part in parts for b in iter_content(part))
    )


def iter_block_indices(node: Node) -> Iterator[int]:
    """Yield the indices of the current page's blocks matched by a node and its descendants."""
    yield from node.blocks
    for child in node.children:
        yield from iter_block_indices(child)


def _find_article_path(root: Node) -> list[Node]:
    """Return the path from the article node down to its main text container.

    Descend from the root while one child has over half of its level's content weight. The article
    node is the innermost ``<article>`` on that path, falling back to the headline's parent and
    then to the main text container itself.
    """
    path = [root]
    while weights := [
        (_content_weight(child), child)
        for child in path[-1].children
        if child.is_on_page
    ]:
        max_weight, best_child = max(weights, key=itemgetter(0))
        if 2 * max_weight <= sum(w for w, _ in weights) or _is_passage(
            best_child, path[-1]
        ):
            break
        path.append(best_child)
    depths = [depth for depth, node in enumerate(path) if node.tag == "article"]
    depths = depths or [
        depth for depth, node in enumerate(path) if _has_headline(node, {"h1"})
    ]
    if not depths and len(path) > 1 and _has_headline(path[-2], HEADINGS):
        return path[-2:]
    return path[max(depths, default=-1) :]


def _has_headline(node: Node, tags: Container[str]) -> bool:
    return any(
        child.tag in tags and not _count_template_chars(child)
        for child in node.children
    )


def _content_weight(node: Node) -> float:
    """Score a node by its variable non-link text per page.

    Repeated records, such as comments, are averaged so they count as a single record.
    """
    if node.tag == TEXT:
        avg_non_link_chars = (node.chars - node.link_chars) / node.pages
        return avg_non_link_chars * (TEMPLATE_WEIGHT if _is_template(node) else 1)
    weight = sum(_content_weight(child) * child.pages for child in node.children)
    weight /= node.matches if _is_record(node) else node.pages
    return (weight + 1) * SEMANTIC_WEIGHT if node.tag in ("article", "main") else weight


def _is_passage(node: Node, parent: Node) -> bool:
    """Check if a node is part of the text (e.g. one of several sections), not its container."""
    is_section = node.tag == "section" or (node.tag == "div" and _is_text_only(node))
    similar_node_count = sum(
        sibling.label == node.label and _is_text_only(sibling) == _is_text_only(node)
        for sibling in parent.children
    )
    return _is_prose(node) or (is_section and similar_node_count > 1)


def _is_text_only(node: Node) -> bool:
    return all(child.tag == TEXT and not child.repeated for child in node.children)


def _is_prose(node: Node) -> bool:
    if node.tag == GROUP:
        return all(_is_prose(child) or _is_text_only(child) for child in node.children)
    return (
        node.tag == TEXT
        or node.tag in PROSE_TAGS
        or (node.repeated and _is_text_only(node))
    )


def _is_record(node: Node) -> bool:
    return (
        node.repeated
        and node.tag in ("article", "div", "li")
        and len(node.children) > 1
    )


def _contains_records(node: Node) -> bool:
    return _is_record(node) or any(map(_is_record, node.children))


def _is_link_list(node: Node) -> bool:
    return (
        node.tag not in (TEXT, GROUP, "p", *HEADINGS)
        and 2 * node.link_chars > node.chars
    )


def _is_template(node: Node) -> bool:
    # The current page is counted twice: once in its host's wrapper, and once on its own.
    return node.digest is not None and node.pages > TEMPLATE_PAGE_THRESHOLD


def _count_template_chars(node: Node) -> int:
    return (
        node.chars
        if _is_template(node)
        else sum(map(_count_template_chars, node.children))
    )
