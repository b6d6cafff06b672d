"""Per-node features for the content extraction model: markup, text statistics and page position."""

import re

import numpy as np

from caretally.llm.dom import ROOT, TEXT, Forest
from caretally.llm.part_names import (
    CONTENT,
    DOUBTFUL,
    HIDDEN,
    NO_HINT,
    PERIPHERY,
    get_element_hint,
)
from caretally.llm.tree_model import TreeFeatures, Trees

# HTML tags grouped by semantic role. Unlisted tags default to "box".
_TAGS_BY_KIND = {
    "box": "div center",
    "section": "section",
    "page": f"{ROOT} body",
    "text": TEXT,
    "article": "article",
    "main": "main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote figure figcaption caption details summary",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "header": "header",
    "form": "form fieldset search",
    "margin": "nav menu aside footer dialog address",
    "control": "input button select option label",
}
_KIND_IDS = {name: kind_id for kind_id, name in enumerate(_TAGS_BY_KIND)}
_KIND_ID_BY_TAG = {
    tag: _KIND_IDS[name] for name, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}

_HEADING_WEIGHTS = {"h1": 1, "h2": 0.3, "h3": 0.05, "h4": 0.05, "h5": 0.05, "h6": 0.05}

# Phrases typical of notices, ads and footers.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|advertisement|sponsored|subscribe|newsletter"
    r"|sign (?:in|up)|log in|share this|read more|leave a (?:comment|reply)|\bcomments\b"
    r"|says:|wrote:"
)
_SHORT_TEXT_CHARS = 200

_NO_LANDMARK, _ITSELF, _ABOVE, _INSIDE, _NEXT_BEFORE, _NEXT_AFTER, _BEFORE, _AFTER = (
    range(8)
)
_VALUES_PER_FEATURE = 8 * len(_TAGS_BY_KIND)
_FEATURES_PER_NODE = 23
N_FEATURES = _FEATURES_PER_NODE * _VALUES_PER_FEATURE


def extract_features(forest: Forest) -> TreeFeatures:
    """Extract the features of every node in a DOM forest."""
    nodes = _NodeStats(forest)
    features = np.column_stack(_compute_node_features(nodes))
    feature_ids = features + _VALUES_PER_FEATURE * np.arange(_FEATURES_PER_NODE)
    text_fractions = nodes.own_chars / np.maximum(nodes.chars[nodes.root], 1)
    return TreeFeatures(
        nodes.trees, feature_ids, text_fractions, np.flatnonzero(nodes.is_redundant)
    )


class _NodeStats:
    """Per-node markup, subtree text statistics, and position relative to three page landmarks.

    The landmarks are the title (the most prominent heading), the core (the container that directly
    holds the most prose) and the story (the smallest element that contains both).
    """

    def __init__(self, forest: Forest) -> None:
        self.trees = trees = Trees(np.array(forest.parents), np.array(forest.depths))
        self.root = trees.levels[0][trees.tree_of]
        self.kind = np.array([_KIND_ID_BY_TAG.get(tag, 0) for tag in forest.tags])
        elements = zip(forest.tags, forest.attributes, strict=True)
        self.hint = np.array(
            [
                get_element_hint(tag, attrs) if attrs else NO_HINT
                for tag, attrs in elements
            ]
        )
        # An element containing the main content is not a menu or sidebar, regardless of its name.
        is_main = self.is_kind("main") | [
            attrs.get("role") == "main" for attrs in forest.attributes
        ]
        self.hint[(self.hint == PERIPHERY) & self.holds(is_main)] = NO_HINT
        # Sections containing the title or main content, and tables containing a heading, are layout.
        is_wrapper = self.is_kind("section") & self.holds(
            is_main | self.is_kind("title")
        )
        is_wrapper |= self.is_kind("table", "cell") & self.holds(
            self.is_kind("title", "heading")
        )
        self.kind[is_wrapper] = _KIND_IDS["box"]
        self.is_prose = self.is_kind(
            "text", "title", "heading", "paragraph", "list", "item"
        )
        self.is_marginal = self.is_kind("margin", "header", "form", "control")
        self.is_marginal |= np.isin(self.hint, (PERIPHERY, HIDDEN))
        self.own_chars = np.array([len(text.strip()) for text in forest.texts])
        # Promote a DOUBTFUL hint to PERIPHERY if most of the subtree's text is already boilerplate.
        boilerplate_votes = self.own_chars * np.where(
            trees.path_sums(self.is_marginal) > 0, 1, -1
        )
        is_confirmed = (self.hint == DOUBTFUL) & (
            trees.subtree_sums(boilerplate_votes) > 0
        )
        is_confirmed &= self.holds(self.is_marginal)
        self.hint[is_confirmed], self.is_marginal[is_confirmed] = PERIPHERY, True
        self.is_declared = self.is_kind("article", "main") | (self.hint == CONTENT)
        self.margins_above = trees.path_sums(self.is_marginal)
        self.in_declared = trees.path_sums(self.is_declared) > 0

        own_link_chars = np.minimum(forest.linked_chars, self.own_chars)
        has_boilerplate_phrase = [
            0 < len(t) < _SHORT_TEXT_CHARS
            and bool(_BOILERPLATE_PATTERN.search(t.lower()))
            for t in forest.texts
        ]
        # Down-weight prose for each enclosing boilerplate element, and boost it in declared content.
        weights = 0.01 ** np.minimum(self.margins_above, 9) * np.where(
            self.in_declared, 20, 1
        )
        own_prose = (self.own_chars - own_link_chars) * weights
        own_stats = np.column_stack(
            [
                self.own_chars,
                own_link_chars,
                own_prose,
                self.own_chars * has_boilerplate_phrase,
            ]
        )
        self.chars, self.linked, self.prose, self.cued = trees.subtree_sums(own_stats).T
        self.runs = trees.subtree_sums(self.own_chars > 0)

        is_plain_section = self.is_kind("section") & np.isin(
            self.hint, (NO_HINT, DOUBTFUL)
        )
        self.is_redundant = _find_redundant_nodes(forest, trees, self.chars)
        is_passthrough = self.is_prose | is_plain_section | self.is_redundant
        containers = _find_nearest_containers(trees, is_passthrough, self.runs)
        container_prose = np.bincount(containers, own_prose, len(own_prose))
        # Weight headings by nearby text, since a site name is also a heading but has little near it.
        nearby_chars = np.bincount(
            containers, self.own_chars - own_link_chars, len(container_prose)
        )[containers]
        prominence = (
            np.array([_HEADING_WEIGHTS.get(tag, 0) for tag in forest.tags])
            * nearby_chars**0.25
        )
        title = _argmax_per_page(
            trees, prominence * weights * (self.chars > self.linked)
        )
        self.to_title = _relation_to_landmark(trees, title)
        near_title = np.isin(self.to_title, (_ABOVE, _NEXT_AFTER))
        self.core = _argmax_per_page(
            trees, container_prose * np.where(near_title, 8, 1)
        )
        self.to_core = _relation_to_landmark(trees, self.core)
        is_common_ancestor = np.isin(self.to_core, (_ITSELF, _ABOVE))
        is_common_ancestor &= np.isin(self.to_title, (_ABOVE, _NO_LANDMARK))
        self.story = _argmax_per_page(trees, is_common_ancestor * (trees.depths + 1))
        self.to_story = _relation_to_landmark(trees, self.story)

    def is_kind(self, *names: str) -> np.ndarray:
        return np.isin(self.kind, [_KIND_IDS[name] for name in names])

    def holds(self, mask: np.ndarray) -> np.ndarray:
        return self.trees.subtree_sums(mask) > 0

    def share(self, chars: np.ndarray, bins: list[float]) -> np.ndarray:
        return np.digitize(chars / np.maximum(self.chars, 1), bins)


def _compute_node_features(nodes: _NodeStats) -> list[np.ndarray]:
    """Compute categorical features per node. Most are crossed with the eight landmark relations."""
    trees = nodes.trees
    chars = nodes.chars
    to_core = nodes.to_core
    to_story = nodes.to_story
    link_density_bin = nodes.share(nodes.linked, [0.01, 0.2, 0.5, 0.8])
    container_count = trees.subtree_sums(nodes.is_kind("box", "section", "article"))
    article_count_bin = np.digitize(
        trees.subtree_sums(nodes.is_kind("article")), [1, 2]
    )
    prose_fraction = nodes.prose / np.maximum(nodes.prose[nodes.root], 1e-30)
    crossed_with_core = [
        nodes.hint,
        nodes.kind,
        nodes.to_title,
        nodes.is_marginal,
        nodes.holds(nodes.is_kind("control")),
        (np.digitize(nodes.margins_above, [1, 2]) * 2 + nodes.in_declared)[nodes.core],
        np.select(
            [nodes.in_declared, nodes.holds(nodes.is_declared)[nodes.root]], [2, 1]
        ),
        np.digitize(prose_fraction, [0.001, 0.02, 0.1, 0.3, 0.6, 0.9]),
        to_story * 2 + (chars == chars[nodes.story]),
        ((nodes.margins_above == 0) * (1 + nodes.to_title))[nodes.core],
    ]
    contains_menu = nodes.holds((link_density_bin >= 3) & ~nodes.is_prose)
    boilerplate_flags = (
        contains_menu * 4 + nodes.holds(nodes.is_marginal) * 2 + (nodes.cued > 0)
    )
    crossed_with_story = [
        boilerplate_flags * 2 + nodes.in_declared,
        nodes.share(chars[nodes.core], [0.3, 0.6, 0.8, 0.95, 1]),
    ]
    # Text composition is uninformative for ancestors of the core, so these are zeroed out for them.
    composition_features = [
        link_density_bin,
        nodes.share(nodes.cued, [0.01, 0.3]),
        np.digitize(chars, [1, 20, 50, 120, 300, 1000]) * 5
        + np.digitize(nodes.runs, [1, 2, 3, 6]),
        np.digitize(container_count, [1, 2, 3, 5]) * 3 + article_count_bin,
        (np.digitize(container_count, [2, 3, 5]) * 2 + (article_count_bin > 0)) * 8
        + to_story,
    ]
    heading_flags = nodes.holds(nodes.is_kind("title")) * 2 + nodes.holds(
        nodes.is_kind("heading")
    )
    contains_page_structure = nodes.holds(nodes.is_kind("main", "title", "margin"))
    is_only_child = (chars == chars[trees.parents]) & (trees.depths > 0)
    return [
        nodes.kind,
        nodes.hint,
        nodes.kind * 8 + nodes.to_title,
        is_only_child * 2 + nodes.is_marginal,
        (heading_flags * 2 + nodes.is_prose) * 8 + to_story,
        (to_core == _ABOVE)
        * (1 + (article_count_bin * 8 + nodes.to_title) * 2 + contains_page_structure),
        *(feature * 8 + to_core for feature in crossed_with_core),
        *(feature * 8 + to_story for feature in crossed_with_story),
        *(
            (1 + feature * 2 + nodes.is_prose) * (to_core != _ABOVE)
            for feature in composition_features
        ),
    ]


def _find_redundant_nodes(
    forest: Forest, trees: Trees, chars: np.ndarray
) -> np.ndarray:
    """Return a mask of elements that add no structure to the page, however deeply they are nested.

    An element is redundant if it only wraps a matching element, or if it is nested in a matching
    element only because end tags are missing.
    """
    repeated_nodes = np.array(forest.echoes, int)
    is_only_child = chars[repeated_nodes] == chars[trees.parents[repeated_nodes]]
    is_redundant = np.zeros(len(chars), bool)
    is_redundant[trees.parents[repeated_nodes[is_only_child]]] = True
    is_redundant[
        np.setdiff1d(repeated_nodes[~is_only_child], np.array(forest.ended, int))
    ] = True
    return is_redundant


def _find_nearest_containers(
    trees: Trees, is_prose: np.ndarray, text_run_counts: np.ndarray
) -> np.ndarray:
    """Return each node's nearest ancestor-or-self that is a container rather than a paragraph."""
    containers = np.arange(len(text_run_counts))
    descendant_counts = trees.subtree_sums(np.ones(len(text_run_counts))) - 1
    is_passthrough = is_prose | ((text_run_counts == 1) & (descendant_counts == 1))
    for level in trees.levels[1:]:
        passthrough_nodes = level[is_passthrough[level]]
        containers[passthrough_nodes] = containers[trees.parents[passthrough_nodes]]
    return containers


def _argmax_per_page(trees: Trees, scores: np.ndarray) -> np.ndarray:
    """For each node, return its page's first top-scoring node, or -1 if no score is positive."""
    best_nodes = np.lexsort((-scores, trees.tree_of))[trees.levels[0]]
    return np.where(scores[best_nodes] > 0, best_nodes, -1)[trees.tree_of]


def _relation_to_landmark(trees: Trees, landmark: np.ndarray) -> np.ndarray:
    """Classify each node's position relative to the given landmark node of its page."""
    nodes = np.arange(len(landmark))
    is_landmark = nodes == landmark
    is_sibling = trees.parents == trees.parents[landmark]
    conditions = {
        _NO_LANDMARK: landmark < 0,
        _ITSELF: is_landmark,
        _ABOVE: trees.subtree_sums(is_landmark) > 0,
        _INSIDE: trees.path_sums(is_landmark) > 0,
        _NEXT_BEFORE: is_sibling & (nodes < landmark),
        _NEXT_AFTER: is_sibling,
        _BEFORE: nodes < landmark,
    }
    return np.select(list(conditions.values()), list(conditions), _AFTER)
