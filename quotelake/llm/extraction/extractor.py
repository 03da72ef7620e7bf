"""Score DOM nodes for article content and select each page's highest-scoring rooted subtree."""

import functools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.extraction.boosting import BoostedTrees
from quotelake.llm.extraction.dom import Forest
from quotelake.llm.extraction.features import compute_node_features
from quotelake.llm.extraction.layouts import generate_example_pages
from quotelake.llm.support.arrays import count_covering_spans, sizes_to_offsets
from quotelake.llm.support.frames import text_or_empty
from quotelake.llm.support.tasks import Columns, with_computed_columns

BLOCK_SEPARATOR = "\n\n"
_TRAINING_PAGE_COUNT = 2500


@dataclass(frozen=True)
class Extractor:
    """Extracts main text using boosted trees that predict the log odds a subtree contains it."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, str]],
        trees: int = 100,
        depth: int = 6,
        seed: int = 0,
    ) -> "Extractor":
        """Train on pairs of page HTML and expected main text."""
        examples = list(examples)
        if not examples:
            raise ValueError("an extractor needs at least one example page")
        forest = Forest.parse(html for html, _ in examples)
        is_main = []
        for root, (_, main_text) in zip(forest.roots, examples):
            blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
            is_main += [
                text in blocks for text in forest.texts[root : forest.ends[root]]
            ]
        prefix_sums = sizes_to_offsets(np.array(is_main))
        labels = prefix_sums[forest.ends] > prefix_sums[:-1]
        return cls(
            BoostedTrees.fit(compute_node_features(forest), labels, trees, depth, seed)
        )

    @classmethod
    def fit_pages(
        cls, labelled_df: DataFrame, max_pages: int = 2000, seed: int = 0
    ) -> "Extractor":
        """Train on a seeded sample of at most `max_pages` rows of ``html`` and ``text``."""
        pairs_df = labelled_df.select(
            text_or_empty("html").alias("html"), text_or_empty().alias("text")
        )
        sample_df = pairs_df.orderBy(F.xxhash64("html", "text", F.lit(seed))).limit(
            max_pages
        )
        return cls.fit(map(tuple, sample_df.collect()), seed=seed)

    def extract(self, pages: Sequence[str]) -> list[str]:
        forest = Forest.parse(pages)
        keep_mask = decode(forest, self.trees.logits(compute_node_features(forest)))
        texts = [
            text if keep else "" for text, keep in zip(forest.texts, keep_mask.tolist())
        ]
        spans = (texts[root : forest.ends[root]] for root in forest.roots)
        return [BLOCK_SEPARATOR.join(filter(None, span)) for span in spans]


def decode(forest: Forest, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the logit sum while keeping each kept node's ancestors.

    Scores are computed bottom-up as a node's logit plus its children's positive scores. Nodes
    with a non-positive score are then pruned along with their subtrees.
    """
    scores = logits.tolist()
    for node, parent in zip(reversed(range(len(scores))), reversed(forest.parents)):
        if scores[node] > 0 and parent != node:
            scores[parent] += scores[node]
    pruned = np.flatnonzero(np.array(scores) <= 0)
    return count_covering_spans(pruned, np.array(forest.ends)[pruned], len(scores)) == 0


@functools.cache
def general_extractor() -> Extractor:
    """Return the default extractor for common layouts, trained on synthetic pages on first use."""
    return Extractor.fit(generate_example_pages(_TRAINING_PAGE_COUNT, seed=0))


def extract_main_text(
    pages_df: DataFrame, extractor: Extractor | None = None
) -> DataFrame:
    """Add a ``text`` column with the article from each row's full-page ``html``, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined in document order, separated by a blank line.

    Null or empty HTML and pages without an article produce an empty string. Malformed markup of any
    depth is parsed on a best-effort basis, and plain text is treated as one block. Rows are
    processed independently. An existing ``text`` column is replaced; other columns are preserved.
    """
    broadcast_extractor = pages_df.sparkSession.sparkContext.broadcast(
        extractor or general_extractor()
    )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return [broadcast_extractor.value.extract(batch["text"].to_pylist())]

    return with_computed_columns(
        pages_df,
        extract_batch,
        "text string",
        text=F.make_valid_utf8(text_or_empty("html")),
    )
