"""DOM node features for the content model: markup, text length, link density and position in the page.

There are no vocabulary features, so one model works for every language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from cartlake.llm.batches import sizes_to_offsets, mix_bits
from cartlake.llm.pages.dom import BLOCK_TAGS, TEXT, Node, Page
from cartlake.llm.pages.tree_crf import FEATURE_BITS, Forest

# In a labelled page, text is content if the nearest element with this attribute has the value "1".
LABEL_ATTRIBUTE = "data-main"

_FURNITURE, _HEADER, _CONTENT = 1, 2, 4
# Keywords in tags, classes, ids and roles that commonly indicate boilerplate, a header or content.
_CUE_WORDS = {
    _FURNITURE: """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs button
        comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
        discussion foot footer form gdpr hidden login menu modal nav navbar navigation newsletter notice pager
        pagination popup promo rail recommended related replies reply respond responses search share sharing side
        sidebar signup social sponsor sponsored subscribe tags toolbar widget""",
    _HEADER: "head header logo masthead topbar",
    _CONTENT: "article body content entry main post story",
}
_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
_TAGS = {tag: tag_id for tag_id, tag in enumerate([*BLOCK_TAGS, "body", TEXT])}
_HEADINGS = ("h1", "h2", "h3")
# Paragraph-level elements, whose text is attributed to the enclosing container.
_PARAGRAPHS = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split())
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")

# Position relative to an anchor element: no anchor, before, after, ancestor, self, matching sibling, descendant.
_NOWHERE, _BEFORE, _AFTER, _AROUND, _AT, _TWIN, _INSIDE = range(7)

_NODE_FEATURES = "tag branch size links share cue context titled by_title by_mass boxed_links".split()
# Feature crosses: each combination of values in a template becomes one hashed feature.
_FEATURE_TEMPLATES = [
    [_NODE_FEATURES.index(name) for name in template.split()]
    for template in (
        "tag titled",
        "size by_mass",
        "share by_title",
        "links by_mass",
        "boxed_links by_mass by_title",
        "cue titled",
        "context",
        "context titled by_title",
        "context by_mass by_title",
        "by_mass by_title titled",
        "branch by_mass",
        "branch by_title",
    )
]
# Each row from `extract_features` holds a node's parent, depth and edge type, followed by its features.
ROW_WIDTH = 3 + len(_NODE_FEATURES)


def extract_features(page: Page) -> np.ndarray:
    """Return an integer feature matrix with one row per node."""
    nodes = page.nodes
    cues = [0, *(_parse_attributes(node.tag, node.attributes)[0] for node in nodes[1:])]
    for idx, node in enumerate(nodes):
        # Some site builders wrap the whole page in a single form.
        if node.tag == "form" and node.chars > 0.9 * nodes[0].chars:
            cues[idx] = 0
    headline = _find_headline(page, _propagate_cues(nodes, cues))
    headline_path = _path_to_root(nodes, headline)
    for idx in headline_path:
        # A container around the article may be named after a sidebar that it also contains.
        cues[idx] &= ~_FURNITURE
    context = _propagate_cues(nodes, cues)
    scope = _find_headline_scope(nodes, headline_path, cues)
    densest = _find_densest_element(nodes, context)
    scope_pos = _relative_positions(nodes, scope)
    densest_pos = _relative_positions(nodes, densest)

    rows = []
    headline_path = set(headline_path)
    total_chars = nodes[0].chars + 1
    depth = [0] * len(nodes)
    branch_tags = [0] * len(nodes)
    branch_links = [0] * len(nodes)
    for idx, node in enumerate(nodes):
        parent, is_text = node.parent, node.tag == TEXT
        tag_id = _TAGS.get(node.tag, _TAGS["div"])
        link_bin = -(-4 * node.link_chars // (node.chars + 1))
        # Children of an anchor, its ancestors or its matching siblings propagate their tag and link density downwards.
        starts_branch = (
            scope_pos[parent] in (_AROUND, _AT, _TWIN)
            or densest_pos[parent] in (_AROUND, _AT, _TWIN)
            or not parent
        )
        branch_tags[idx], branch_links[idx] = (
            (tag_id, link_bin)
            if starts_branch
            else (branch_tags[parent], branch_links[parent])
        )
        depth[idx] = depth[parent] + 1 if idx else 0
        edge_type = (
            2 * is_text + (node.chars == nodes[parent].chars) if node.chars else 4
        )
        on_headline_path = idx in headline_path or parent == headline
        structural = (
            tag_id,
            branch_tags[idx],
            min(node.chars.bit_length(), 11),
            link_bin,
            5 * node.chars // total_chars,
        )
        contextual = (
            cues[idx],
            context[idx],
            on_headline_path,
            scope_pos[idx],
            densest_pos[idx],
            branch_links[idx],
        )
        rows.append((parent, depth[idx], edge_type, *structural, *contextual))
    return np.array(rows, np.int32)


def extract_labels(page: Page) -> np.ndarray:
    """Return a boolean for each node of a labelled page indicating whether its subtree contains content."""
    marked = [False]
    for node in page.nodes[1:]:
        explicit_label = _parse_attributes(node.tag, node.attributes)[1]
        marked.append(marked[node.parent] if explicit_label is None else explicit_label)
    has_content = [
        is_marked and node.tag == TEXT for is_marked, node in zip(marked, page.nodes)
    ]
    for idx in range(len(has_content) - 1, 0, -1):
        has_content[page.nodes[idx].parent] |= has_content[idx]
    return np.array(has_content)


def build_forest(page_features: Sequence[np.ndarray]) -> Forest:
    """Concatenate per-page feature matrices into a `Forest` with hashed feature crosses."""
    rows = np.concatenate(page_features)
    sizes = [len(matrix) for matrix in page_features]
    parent = rows[:, 0] + np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    raw_features = rows[:, 3:].T.astype(np.uint64)
    hashed_features = []
    for template_id, template in enumerate(_FEATURE_TEMPLATES, 1):
        hashes = np.full(len(rows), template_id, np.uint64)
        for feature_idx in template:
            hashes = mix_bits(hashes) + raw_features[feature_idx]
        hashed_features.append(mix_bits(hashes) >> np.uint64(64 - FEATURE_BITS))
    return Forest(parent, rows[:, 1], rows[:, 2], np.array(hashed_features, np.int64))


@lru_cache(maxsize=4096)
def _parse_attributes(tag: str, attributes: str) -> tuple[int, bool | None]:
    """Return an element's cue bitmask and its label, if any.

    Names such as `has-sidebar` are ignored because they do not describe the element itself.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        [tag, *(values.get(name, "") for name in ("class", "id", "role", "itemprop"))]
    )
    names = re.sub(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*", "", names)
    cues = {
        _CUES.get(word.lower(), 0) for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)
    }
    style = values.get("style", "").replace(" ", "").lower()
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        cues.add(_FURNITURE)
    return sum(cues), (
        values[LABEL_ATTRIBUTE] == "1" if LABEL_ATTRIBUTE in values else None
    )


def _propagate_cues(nodes: list[Node], cues: list[int]) -> list[int]:
    """Combine each node's cues with those of its ancestors. The boilerplate cue overrides all others."""
    context = [0]
    for node, cue in zip(nodes[1:], cues[1:]):
        combined = context[node.parent] | cue
        context.append(combined & _FURNITURE or combined)
    return context


def _path_to_root(nodes: list[Node], node_idx: int | None) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [] if node_idx is None else [node_idx]
    while path and path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_headline(page: Page, context: list[int]) -> int | None:
    """Find the most likely article headline: a heading that appears in the page title, or a plain h1."""
    best_rank, headline = (False,), None
    for node in page.nodes:
        heading = page.nodes[node.parent]
        if node.tag == TEXT and heading.tag in _HEADINGS:
            cues = context[node.parent]
            in_title = node.text[:40] in page.title
            is_plain = cues not in (_FURNITURE, _HEADER) and not node.link_chars
            score = (
                2 * is_plain
                + 2 * (in_title and cues != _HEADER)
                + (heading.tag == "h1")
            )
            if (
                score >= 3
                and (rank := (score, bool(cues & _CONTENT), min(node.chars, 40)))
                > best_rank
            ):
                best_rank, headline = rank, node.parent
    return headline


def _find_headline_scope(
    nodes: list[Node], headline_path: list[int], cues: list[int]
) -> int | None:
    """Find the headline's nearest non-header ancestor that contains additional text, falling back to the root."""
    candidates = (
        i
        for i in headline_path
        if nodes[i].chars > nodes[headline_path[0]].chars and not cues[i] & _HEADER
    )
    return next(candidates, headline_path[-1] if headline_path else None)


def _find_densest_element(nodes: list[Node], context: list[int]) -> int | None:
    """Find the element whose own paragraphs have the most text, excluding links, headers and boilerplate."""
    containers, char_counts = [0], Counter()
    for idx, node in enumerate(nodes[1:], 1):
        containers.append(containers[node.parent] if node.tag in _PARAGRAPHS else idx)
        if node.tag == TEXT and context[idx] not in (_FURNITURE, _HEADER):
            elem = nodes[node.parent]
            # A div with no cues and a single text node also counts as a paragraph.
            is_paragraph = (
                elem.tag == "div"
                and elem.chars == node.chars
                and not _parse_attributes(elem.tag, elem.attributes)[0]
            )
            char_counts[containers[elem.parent if is_paragraph else node.parent]] += (
                node.chars - node.link_chars
            )
    return max(+char_counts, key=char_counts.get, default=None)


def _relative_positions(nodes: list[Node], anchor: int | None) -> list[int]:
    """Return each node's position relative to `anchor`. `_TWIN` marks siblings with the same tag and class."""
    if anchor is None:
        return [_NOWHERE] * len(nodes)

    def get_signature(node: Node) -> tuple:
        return node.tag, re.findall(
            r"""\bclass\s*=\s*["']?([^"'>]*)""", node.attributes
        )

    positions = []
    anchor_path = set(_path_to_root(nodes, anchor))
    anchor_signature = get_signature(nodes[anchor])
    is_repeatable = anchor_signature[0] == "section" or bool(anchor_signature[1])
    for idx, node in enumerate(nodes):
        if idx in anchor_path:
            positions.append(_AT if idx == anchor else _AROUND)
        elif positions[node.parent] >= _AT:
            positions.append(_INSIDE)
        elif (
            is_repeatable
            and node.parent == nodes[anchor].parent
            and get_signature(node) == anchor_signature
        ):
            positions.append(_TWIN)
        else:
            positions.append(_BEFORE if idx < anchor else _AFTER)
    return positions
