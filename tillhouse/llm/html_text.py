"""Extracting the main text of web pages, by labelling their blocks with a minimum cut.

After Greig et al., "Exact Maximum A Posteriori Estimation for Binary Images" (1989). A classifier
gives each block its log odds of being content, which become its capacity from the source or to the
sink. Blocks that follow each other or are siblings in the tree are tied by edges, the more strongly
the closer they are. The cheapest cut thus keeps a short line within an article, and drops a long one
within a menu.

The log odds have two parts. What a block looks like is learned from the crawl itself, on pages whose
markup says what is article and what is not. Where a block stands has fixed weights.
"""

from collections.abc import Iterator, Sequence
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tillhouse.llm.columns import named, sanitize_text, exclude_columns
from tillhouse.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from tillhouse.llm.html_layout import Layout
from tillhouse.llm.linear import fit_logistic
from tillhouse.llm.min_cut import solve_min_cut

# Weights for length, share of links, a sentence's end, a heading and a paragraph; then the intercept.
DEFAULT_WEIGHTS = (0.6, -3.0, 1.0, 1.5, 1.0, -3.0)

_MAX_FEATURE_LOG_ODDS = 3.0
_IN_FRAME = -20.0
_IN_ARTICLE = 1.5
_IN_CORE = 3.0
_MOSTLY_LINKS = -3.0
_NEIGHBOUR_TIE, _SIBLING_TIE = 2.0, 0.5
_CAPACITY_PER_LOG_ODD = 100
_BLOCKS_PER_SAMPLED_PAGE = 50


def extract_main_text(
    pages: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    html_column: str = "html",
) -> DataFrame:
    """Replace each page's html, which is read whole, by its main `text` and its `n_chars`.

    Null or empty html, or a page without an article, gives an empty text. Repeated rows fare alike,
    other columns pass through unless they have one of these two names, and no rows give no rows.
    """
    weights = tuple(map(float, weights))

    def extracted(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), weights) for html in htmls], pa.string()
        )

    # Marked like this, the function is not run a second time for the length.
    text = arrow_udf(extracted, "string").asNondeterministic()(
        sanitize_text(html_column)
    )
    others = map(
        named, exclude_columns(pages.columns, [html_column, "text", "n_chars"])
    )
    length = F.length("text").cast("long")
    return pages.select(*others, text.alias("text")).withColumn("n_chars", length)


def fit_block_weights(
    pages: DataFrame, html_column: str = "html", sample_pages: int = 1000
) -> tuple[float, ...]:
    """Learn what content looks like, from the marked-up blocks of at most `sample_pages` pages.

    The pages are distinct and drawn by hash. Without such blocks the untrained weights remain.
    """
    share = min(1.0, 2 * sample_pages / max(pages.count(), 1))
    draw = pmod(xxhash64("html"), lit(1 << 40))
    drawn = pages.select(sanitize_text(html_column).alias("html")).filter(
        draw < share * (1 << 40)
    )

    @arrow_udf("array<array<double>>")
    def examples(htmls: pa.Array) -> pa.Array:
        kind = pa.list_(pa.list_(pa.float64()))
        return pa.array([_Page(html.as_py()).examples() for html in htmls], kind)

    per_page = drawn.distinct().select(
        draw.alias("draw"), examples("html").alias("examples")
    )
    sample = per_page.orderBy("draw").limit(sample_pages).collect()
    rows = [example for page in sample for example in page.examples]
    table = np.reshape(rows, (-1, len(DEFAULT_WEIGHTS)))
    return tuple(
        fit_logistic(table[:, :-1], table[:, -1], 10.0, np.array(DEFAULT_WEIGHTS))
    )


def main_text(html: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    """The blocks on the content side of the cut, in page order and parted by an empty line."""
    page = _Page(html)
    preferences = [
        round(page.log_odds(b, weights) * _CAPACITY_PER_LOG_ODD) for b in page.blocks
    ]
    edges = [(a, b, round(tie * _CAPACITY_PER_LOG_ODD)) for a, b, tie in page.ties()]
    content = solve_min_cut(preferences, edges)
    return "\n\n".join(block.text for block, kept in zip(page.blocks, content) if kept)


class _Page:
    """A page's blocks, with their odds of being content and the ties between them."""

    def __init__(self, html: str):
        self.blocks, self._elements, title = parse_blocks(html)
        self._layout = Layout(self.blocks, self._elements, title)

    def log_odds(self, block: Block, weights: Sequence[float]) -> float:
        looks = sum(w * x for w, x in zip(weights, [*self._looks(block), 1.0]))
        odds = max(-_MAX_FEATURE_LOG_ODDS, min(_MAX_FEATURE_LOG_ODDS, looks))
        odds += _IN_FRAME * self._layout.in_frame[block.element]
        odds += _IN_CORE if self._layout.in_core[block.element] else -_IN_CORE
        if self._layout.has_article:
            odds += (
                _IN_ARTICLE if self._layout.in_article[block.element] else -_IN_ARTICLE
            )
        is_heading = self._elements[block.element].tag in HEADING_TAGS
        return odds + _MOSTLY_LINKS * (block.link_share > 0.7 and not is_heading)

    def ties(self) -> Iterator[tuple[int, int, float]]:
        """Edges to the block before, and to the last block of the same tag and parent."""
        last_sibling = {}
        for number, block in enumerate(self.blocks):
            if number:
                yield number - 1, number, _NEIGHBOUR_TIE / max(block.distance, 2)
            element = self._elements[block.element]
            if (kin := (element.parent, element.tag)) in last_sibling:
                yield last_sibling[kin], number, _SIBLING_TIE
            last_sibling[kin] = number

    def examples(self) -> list[list[float]]:
        """The looks and label of blocks that the markup labels, evenly from all over the page."""
        labelled = [
            [*self._looks(block), float(self._layout.is_marked_content(block))]
            for block in self.blocks
            if self._layout.in_frame[block.element]
            or self._layout.in_article[block.element]
        ]
        return labelled[:: len(labelled) // _BLOCKS_PER_SAMPLED_PAGE + 1]

    def _is_marked_content(self, block: Block) -> bool:
        return (
            self._layout.in_article[block.element]
            and not self._layout.in_frame[block.element]
        )

    def _looks(self, block: Block) -> list[float]:
        tag = self._elements[block.element].tag
        ends_sentence = block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "。"))
        flags = ends_sentence, tag in HEADING_TAGS, tag in ("p", "blockquote", "pre")
        return [log1p(len(block.text)), block.link_share, *map(float, flags)]
