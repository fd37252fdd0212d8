"""Per-node DOM features for the content extraction model."""

from collections.abc import Sequence

import numpy as np

from tillworks.llm.arrays import list_sums, lengths_to_offsets, list_parent_indices
from tillworks.llm.dom import HEADING_TAGS, TEXT_TAG, Node
from tillworks.llm.tree_model import Forest

# Node kinds, each with its own parent-child potential. Unlisted elements share one extra kind.
NODE_KINDS = {
    "text": {TEXT_TAG},
    "root": {"html"},
    "main": {"article", "main"},
    "heading": HEADING_TAGS,
    "paragraph": {"p"},
    "quote": {"blockquote", "figcaption", "figure", "pre"},
    "list": {"dl", "ol", "table", "tr", "ul"},
    "item": {"caption", "dd", "dt", "li", "td", "th"},
    "box": {"aside", "center", "div", "footer", "form", "header", "nav", "section"},
}

# Tags and class/id/role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " dialog disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo rail recommended related"
    " replies reply respond search share sharing side sidebar signup social sponsor sponsored"
    " subscribe teaser toolbar topbar trending widget".split()
)

# Keywords that indicate the article or its enclosing main content area.
MAIN_CONTENT_NAMES = frozenset("article content entry main post story".split())

_TAG_TO_KIND_ID = {
    tag: kind_id for kind_id, tags in enumerate(NODE_KINDS.values()) for tag in tags
}
_KIND_IDS = {kind: kind_id for kind_id, kind in enumerate(NODE_KINDS)}
_NO_HEADING = 7


class PageTrees(Forest):
    """The DOM trees of a batch of parsed pages, flattened in page order."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        self._page = list_parent_indices(self.offsets)
        parents = np.array([node.parent for node in nodes], np.int64)
        kinds = np.array(
            [_TAG_TO_KIND_ID.get(node.tag, len(NODE_KINDS)) for node in nodes], np.int64
        )
        parents = np.where(parents < 0, -1, parents + self.offsets[self._page])
        super().__init__(parents, kinds, len(NODE_KINDS) + 1)

        tags = np.array([node.tag for node in nodes], object)
        names_by_node = {i: node.names for i, node in enumerate(nodes) if node.names}

        def has_name(*names: str) -> np.ndarray:
            matches = np.zeros(len(nodes), bool)
            matches[
                [
                    i
                    for i, node_names in names_by_node.items()
                    if not node_names.isdisjoint(names)
                ]
            ] = True
            return matches

        self._chars = self.below(
            np.array([sum(map(len, node.pieces)) for node in nodes])
        )
        self._prose = self._chars - self.below(
            np.array([node.link_chars for node in nodes])
        )
        self._share = self._prose / np.maximum(self._at_root(self._prose), 1)
        self._heading_ranks = np.array(
            [int(tag[1]) if tag in HEADING_TAGS else _NO_HEADING for tag in tags]
        )

        # An element that wraps the article is not boilerplate, even if its name suggests it is.
        has_boilerplate_hint = np.array(
            [tag in BOILERPLATE_TAGS for tag in tags], bool
        ) | has_name(*BOILERPLATE_NAMES)
        is_header = ((tags == "header") | has_name("header")) & ~has_name(
            "article", "entry", "post"
        )
        is_main = (self.kinds == _KIND_IDS["main"]) | has_name(
            *MAIN_CONTENT_NAMES
        ) & ~has_boilerplate_hint & ~self.within(is_header)
        wraps_article = self.holds(tags == "main") | (tags == "form") & (
            self._share > 0.95
        )
        has_h1 = self.holds(tags == "h1")
        wraps_article |= self.holds(is_main & has_h1) | has_h1 & (self._share > 0.5)
        is_page_header = is_header & (~self.within(is_main) | self.holds(tags == "nav"))
        self._furniture = (
            has_boilerplate_hint | is_page_header
        ) & ~wraps_article | has_name("hidden")
        self._in_furniture = self.within(self._furniture)
        self._main = is_main & ~self._in_furniture
        self._articles = (tags == "article") & self._main

    def marked_content(self) -> np.ndarray:
        """Return a mask of the nodes marked up as content, on pages with exactly one article."""
        has_single_article = (list_sums(self._articles, self.offsets) == 1)[self._page]
        return has_single_article & self.within(self._articles) & ~self._in_furniture

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        in_main = self.within(self._main)
        headlines = self._headlines()
        cumulative_headlines = np.cumsum(headlines)
        has_headline_and_body = self.holds(headlines) & (
            self._prose > self.below(self._prose * headlines)
        )
        is_story_container = has_headline_and_body & (
            self.below(has_headline_and_body) == 1
        )
        densest = self._densest()
        lead_articles = self._articles & self.holds(headlines)
        # Links in body text are citations, not navigation.
        in_paragraph = self.within(self.kinds == _KIND_IDS["paragraph"])
        in_body_text = in_paragraph & (in_main | self.within(densest))
        link_density = (1 - (self._prose + 1) / (self._chars + 1)) * ~in_body_text
        after_headline = cumulative_headlines > self._at_root(cumulative_headlines)
        content_features = [
            in_main,
            self.within(lead_articles),
            self._beside(lead_articles),
            self._beside(self._main),
            self._beside(self._articles),
            self.holds(headlines),
            self.within(headlines),
            self._at_root(self.holds(headlines)) & ~after_headline,
            self._beside(is_story_container),
            self.within(densest),
            self.holds(densest),
            np.log1p(np.minimum(self._prose, 400)) / 6 * ~in_main,
            self._share,
            link_density * in_main,
            link_density * ~in_main,
        ]
        one_hot_kinds = (self.kinds == kind for kind in range(self.kind_count))
        # Zero out the content features inside boilerplate, however article-like the text is.
        masked_features = (column * ~self._in_furniture for column in content_features)
        columns = [
            *one_hot_kinds,
            self._furniture,
            self._in_furniture,
            *masked_features,
        ]
        return np.array(columns, np.float32).T

    def _at_root(self, values: np.ndarray) -> np.ndarray:
        return values[self.offsets[self._page]]

    def _beside(self, mask: np.ndarray) -> np.ndarray:
        """Flag nodes whose page has a match in ``mask``, but not in their subtree or ancestors."""
        contains_match = self.holds(mask)
        return self._at_root(contains_match) & ~contains_match & ~self.within(mask)

    def _headlines(self) -> np.ndarray:
        """Flag each page's highest-ranking headings, ignoring boilerplate and link-only ones."""
        ranks = np.where(
            self._in_furniture | (self._prose <= 0), _NO_HEADING, self._heading_ranks
        )
        top_rank = np.minimum.reduceat(ranks, self.offsets[:-1])[self._page]
        return (ranks == top_rank) & (ranks < _NO_HEADING)

    def _densest(self) -> np.ndarray:
        """Flag the element on each page whose children directly contain the most non-link text."""
        text_nodes = np.flatnonzero(
            (self.kinds == _KIND_IDS["text"]) & ~self._in_furniture
        )
        text_parents = self.parents[text_nodes]
        containers = np.where(
            self.parents[text_parents] < 0, text_parents, self.parents[text_parents]
        )
        prose_chars = np.bincount(
            containers, self._prose[text_nodes], len(self.parents)
        )
        return (prose_chars > 0) & (
            prose_chars
            == np.maximum.reduceat(prose_chars, self.offsets[:-1])[self._page]
        )
