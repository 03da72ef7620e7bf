"""Compute numeric features for DOM nodes: text density, cues, depth, siblings and position."""

import numpy as np

from quotelake.llm.extraction.cues import (
    CUE_BITS,
    BOILERPLATE_MASK,
    BOILERPLATE_TAG_MASK,
)
from quotelake.llm.extraction.dom import Forest
from quotelake.llm.support.arrays import count_covering_spans, sizes_to_offsets

_LANDMARKS = ("article", "main", "title", "content")
# These cues are strong enough to mark a node as boilerplate even if it contains a landmark.
_OBVIOUS_BOILERPLATE_MASK = (
    CUE_BITS["comments"]
    | CUE_BITS["aside_tag"]
    | CUE_BITS["nav_tag"]
    | CUE_BITS["footer_tag"]
)


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return an ``(n_features, n_nodes)`` matrix. Features are independent across pages."""
    builder = _NodeFeatureBuilder(forest)
    groups = (
        builder.density(),
        builder.siblings(),
        builder.cue_counts(),
        builder.layout(),
    )
    return np.array([feature for group in groups for feature in group], np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _NodeFeatureBuilder:
    def __init__(self, forest: Forest):
        self.parents = np.array(forest.parents)
        self.ends = np.array(forest.ends)
        self.cues = np.array(forest.cues)
        self.numbers = np.arange(len(self.ends))
        self.page_roots = np.array(forest.roots)
        self.page_sizes = self.ends[self.page_roots] - self.page_roots
        self.roots = np.repeat(self.page_roots, self.page_sizes)
        self.own_chars = np.fromiter(map(len, forest.texts), np.int64)
        self.own_plain = self.own_chars - forest.link_chars
        self.chars = self.below(self.own_chars)
        self.runs = self.below(self.own_chars > 0)
        self.link_share = 1 - _safe_ratio(self.below(self.own_plain), self.chars)
        self.run_length = _safe_ratio(self.chars, self.runs)
        self.has_landmark = (
            self.below(
                self.has(CUE_BITS["article"] | CUE_BITS["main"] | CUE_BITS["title"])
            )
            > 0
        )
        # Some sites wrap the whole page in a form or in a class such as "has-sidebar".
        wraps_page = self.has_landmark & (self.chars == self.chars[self.roots])
        self.cues[wraps_page] &= ~(BOILERPLATE_MASK | CUE_BITS["control"])

    def has(self, cue_mask: int) -> np.ndarray:
        return self.cues & cue_mask != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, selected: np.ndarray) -> np.ndarray:
        """Count the selected nodes among each node and its ancestors."""
        return count_covering_spans(
            self.numbers[selected], self.ends[selected], len(self.ends)
        )

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, values * (self.parents != self.numbers), len(self.ends)
        )

    def first_best(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of `values` within each node's page, taking the first node on ties."""
        page_max = np.repeat(
            np.maximum.reduceat(values, self.page_roots), self.page_sizes
        )
        candidates = np.where(values == page_max, self.numbers, len(self.ends))
        return np.repeat(
            np.minimum.reduceat(candidates, self.page_roots), self.page_sizes
        )

    def density(self) -> list[np.ndarray]:
        features = [
            self.chars,
            self.runs,
            self.link_share,
            self.run_length,
            _safe_ratio(self.chars, self.ends - self.numbers),
            _safe_ratio(self.chars, self.chars[self.roots]),
            self.below(self.has(CUE_BITS["control"])),
        ]
        depth = self.within(self.numbers)
        return [
            *features,
            *(values[self.parents] for values in features),
            depth,
            self.runs[self.roots],
        ]

    def siblings(self) -> list[np.ndarray]:
        has_next = self.ends < self.ends[self.parents]
        next_sibling = np.where(has_next, self.ends, self.numbers)
        prev_sibling = self.numbers.copy()
        prev_sibling[next_sibling[has_next]] = self.numbers[has_next]
        sibling_count = self.of_children(self.chars > 0)[self.parents]
        features = [
            sibling_count,
            _safe_ratio(
                self.of_children(self.has(CUE_BITS["paragraph"]))[self.parents],
                sibling_count,
            ),
            _safe_ratio(self.chars, self.chars[self.parents]),
        ]
        for sibling in (prev_sibling, next_sibling):
            has_same_cues = self.cues[sibling] == self.cues
            sibling_stats = (
                self.run_length[sibling],
                self.link_share[sibling],
                has_same_cues,
            )
            features += [
                np.where(sibling == self.numbers, -1, values)
                for values in sibling_stats
            ]
        return features

    def cue_counts(self) -> list[np.ndarray]:
        features = [self.within(self.has(bit)) for bit in CUE_BITS.values()]
        features += [
            self.has(BOILERPLATE_MASK),
            self.has(BOILERPLATE_TAG_MASK),
            self.has(CUE_BITS["content"]),
        ]
        for name in _LANDMARKS:
            subtree_counts = self.below(self.has(CUE_BITS[name]))
            features += [subtree_counts > 0, subtree_counts[self.roots] > 0]
        return features

    def layout(self) -> list[np.ndarray]:
        """Compute each node's position relative to the page's boilerplate, densest prose and title.

        A wrapper with a boilerplate-like name, such as ``with-sidebar``, is not treated as
        boilerplate if it contains a landmark.
        """
        boilerplate_depth = self.within(self.has(BOILERPLATE_MASK) & ~self.has_landmark)
        obvious_boilerplate_depth = self.within(self.has(_OBVIOUS_BOILERPLATE_MASK))
        own_prose = self.own_plain * (
            boilerplate_depth + obvious_boilerplate_depth == 0
        )
        prose = self.below(own_prose)
        page_prose = prose[self.roots]

        densest = self.first_best(self.of_children(prose * (self.runs == 1)))
        contains_densest = (self.numbers <= densest) & (densest < self.ends)
        shared_depth = self.within(contains_densest)
        in_landmark = (
            self.within(
                self.has(CUE_BITS["article"] | CUE_BITS["main"] | CUE_BITS["content"])
            )
            > 0
        )
        in_site_header = (
            self.within(self.has(CUE_BITS["header"] | CUE_BITS["header_tag"])) > 0
        ) & ~in_landmark
        title_score = self.has(CUE_BITS["title"]) * (
            3 - 2 * in_site_header
        ) + 2 * self.has(CUE_BITS["heading"])
        title_score *= boilerplate_depth + obvious_boilerplate_depth == 0
        # Use the last h1 (an earlier one may be the site name), else the first lower-level heading.
        title = self.first_best(
            title_score * len(densest) + (title_score == 3) * self.numbers
        )
        contains_title = (self.numbers <= title) & (title < self.ends)
        content_root = self.first_best(
            self.numbers * (contains_title & (prose > prose[title]))
        )
        in_content = (content_root <= self.numbers) & (
            self.numbers < self.ends[content_root]
        )
        content_depth = self.within(contains_densest & contains_title)
        is_article = self.has(CUE_BITS["article"]) & (prose > 0)
        return [
            boilerplate_depth,
            obvious_boilerplate_depth,
            prose,
            page_prose,
            _safe_ratio(prose, page_prose),
            _safe_ratio(prose[densest], page_prose),
            contains_densest,
            contains_title,
            shared_depth[densest] - shared_depth,
            self.within(~contains_densest),
            np.sign(self.numbers - densest),
            np.sign(self.numbers - title),
            content_depth[densest] - content_depth,
            title_score[title],
            np.where(title_score[title] > 0, in_content | contains_title, 0.5),
            in_content[densest],
            _safe_ratio(prose[content_root], page_prose),
            self.within(~contains_title),
            np.where(
                self.below(is_article)[self.roots] > 0, self.within(is_article), -1
            ),
            self.within(self.has(CUE_BITS["content"]) & contains_densest),
        ]
