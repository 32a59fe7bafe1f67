"""DOM node features for the classifier, vectorized over all nodes in a batch of pages."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from tripmart.llm.html.dom import HEADING_TAGS, parse

# Tokens commonly found in class names, ids and roles, grouped by the page region they indicate.
ARTICLE_TOKENS = frozenset(
    "article blog body content entry main post story text".split()
)
COMMENT_TOKENS = frozenset(
    "comment comments discussion feedback reactions replies reply respond responses thread".split()
)
BOILERPLATE_TOKENS = frozenset(
    "ad ads advert advertisement adverts alert author banner bio breadcrumb breadcrumbs byline"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr"
    " header legal login masthead menu meta modal nav navbar navigation newsletter notice pager"
    " pagination popular popup promo rail recommended related search share sharing side sidebar"
    " signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget".split()
)
BOILERPLATE_TAGS = frozenset(
    "address aside dialog fieldset footer form header menu nav".split()
)

TAG_GROUPS = {
    "prose": {"p", "blockquote", "pre"},
    "h1": {"h1"},
    "heading": HEADING_TAGS,
    "list": {"ul", "ol", "dl", "li", "dd", "dt"},
    "table": {"table", "tr", "td", "th", "caption"},
    "figure": {"figure", "figcaption"},
    "box": {"div", "section", "center"},
    "article": {"article"},
    "main": {"main"},
    "header": {"header"},
    "frame": BOILERPLATE_TAGS,
}

# Text weight multiplier per enclosing boilerplate or comment marker, used to locate a page's core.
_MARK_DISCOUNT = 0.02


class Forest:
    """The DOM trees of a batch of pages, flattened in document order. A root is its own `parent`."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        trees = list(map(parse, pages))
        sizes = list(map(len, trees))
        self.nodes = [node for tree in trees for node in tree]
        self.index = np.arange(len(self.nodes))
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self.root = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.parent = self.root + [node.parent for node in self.nodes]
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        self.is_text = self.own_chars > 0

        depth = [0] * len(self.nodes)
        for node, parent in enumerate(self.parent.tolist()):
            depth[node] = depth[parent] + (node != parent)
        self.depth = np.array(depth)
        by_depth = np.argsort(self.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depth)))[1:-1]

    def below(self, values: np.ndarray, floor: float = -np.inf) -> np.ndarray:
        """Sum `values` over each node's subtree, with each child contributing at least `floor`."""
        totals = np.array(values, float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], np.maximum(totals[level], floor))
        return totals

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        totals = np.array(values, float)
        for level in self.levels:
            totals[level] += totals[self.parent[level]]
        return totals

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.nodes))

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the index of its page's top-scoring node (the first, on ties)."""
        return np.lexsort((-scores, self.page))[self.root]


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Compute the markup, subtree, sibling and position features of every node."""
    markup = _markup_features(forest)
    subtree = _subtree_features(forest)
    siblings = _sibling_features(forest, markup | subtree)
    return markup | subtree | siblings | _position_features(forest, markup | subtree)


def feature_matrix(forest: Forest) -> np.ndarray:
    """Stack `node_features` into a matrix with one row per node."""
    return np.column_stack(list(node_features(forest).values())).astype(
        np.float64, copy=False
    )


def _markup_features(forest: Forest) -> dict[str, np.ndarray]:
    tags, tag_ids = np.unique([node.tag for node in forest.nodes], return_inverse=True)
    features = {
        name: np.isin(tags, list(group))[tag_ids] for name, group in TAG_GROUPS.items()
    }
    token_groups = {
        "article": ARTICLE_TOKENS,
        "comment": COMMENT_TOKENS,
        "frame": BOILERPLATE_TOKENS,
    }
    for name, tokens in token_groups.items():
        features[f"named_{name}"] = ~np.array(
            [tokens.isdisjoint(n.tokens) for n in forest.nodes]
        )
    has_marker = (
        features["frame"] & ~forest.is_text
        | features["named_frame"]
        | features["named_comment"]
    )
    return features | {
        "marked": has_marker,
        "is_text": forest.is_text,
        "depth": forest.depth,
    }


def _subtree_features(forest: Forest) -> dict[str, np.ndarray]:
    chars = forest.below(forest.own_chars)
    blocks = forest.below(forest.is_text)
    sentences = forest.below(
        [node.text.endswith((".", "!", "?", "。")) for node in forest.nodes]
    )
    return {
        "chars": chars,
        "blocks": blocks,
        "text_density": chars / forest.below(np.ones(len(chars))),
        "link_density": _share(
            forest.below([node.link_chars for node in forest.nodes]), chars
        ),
        "sentence_density": _share(sentences, blocks),
        "page_share": _share(chars, chars[forest.root]),
        "controls": forest.below([node.controls for node in forest.nodes]),
    }


def _sibling_features(
    forest: Forest, features: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    parent = forest.parent
    has_text = features["chars"] > 0
    markup_groups: dict[tuple, int] = {}
    group_ids = [
        markup_groups.setdefault(
            (parent_index, node.tag, node.tokens), len(markup_groups)
        )
        for parent_index, node in zip(parent.tolist(), forest.nodes)
    ]
    siblings = forest.of_children(has_text)[parent]
    group_sizes = np.bincount(group_ids, has_text)[group_ids]
    return {
        "siblings": siblings,
        "twins": group_sizes,
        "prose_siblings": _share(
            forest.of_children(features["prose"] & has_text)[parent], siblings
        ),
        "parent_share": _share(features["chars"], features["chars"][parent]),
        "parent_link_density": features["link_density"][parent],
        "repeated_boxes_above": forest.above(
            (group_sizes > 1) & (features["blocks"] > 1) & ~features["table"]
        ),
    }


def _position_features(
    forest: Forest, features: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute node positions relative to the headline and the core (the element with most prose)."""
    is_element = ~forest.is_text
    in_article = forest.above(features["article"] & is_element)
    in_main = forest.above(features["main"] & is_element)
    article_hints = forest.above(features["named_article"])
    non_link_ratio = 1 - features["link_density"]

    is_h1 = features["h1"] & forest.is_text
    headline_score = (
        2 * in_article
        + in_main
        + article_hints
        + 2 * non_link_ratio
        - forest.above(features["marked"])
    )
    headline = forest.best_of_page(
        np.where(is_h1, headline_score + np.log1p(features["chars"]), -np.inf)
    )
    contains_headline = forest.below(forest.index == headline) > 0

    marker_count = forest.above(features["marked"] & ~contains_headline)
    prose_score = (
        forest.own_chars
        * non_link_ratio
        * _MARK_DISCOUNT**marker_count
        * ~features["heading"]
    )
    prose_score = np.where(
        features["prose"] & is_element, forest.of_children(prose_score), prose_score
    )
    core = forest.best_of_page(forest.of_children(prose_score) * ~features["prose"])

    result = {
        "in_article": in_article,
        "in_main": in_main,
        "named_article_above": article_hints,
        "named_comment_above": forest.above(
            features["named_comment"] & ~contains_headline
        ),
        "headline_in_article": in_article[headline],
        "has_headline": is_h1[headline],
    }
    for name, target in (("headline", headline), ("core", core)):
        on_path = forest.below(forest.index == target) > 0
        # Each node's highest ancestor (or itself) whose subtree doesn't contain the target.
        branch = forest.above(
            (~on_path & on_path[forest.parent]) * forest.index
        ).astype(int)
        branch = np.where(on_path, forest.index, branch)
        has_text_sibling = features["blocks"] < features["blocks"][forest.parent]
        fork_count = forest.above(on_path & has_text_sibling)
        result |= {
            f"after_{name}": np.sign(forest.index - target),
            f"forks_from_{name}": fork_count[target] - fork_count,
            f"steps_off_{name}": forest.above(~on_path & is_element),
            f"boxes_off_{name}": forest.above(~on_path & is_element & features["box"]),
            f"marks_off_{name}": forest.above(~on_path & features["marked"]),
            f"names_off_{name}": forest.above(~on_path & features["named_article"]),
        }
        for metric in ("link_density", "page_share", "controls", "text_density"):
            result[f"{metric}_off_{name}"] = features[metric][branch]
    return result


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
