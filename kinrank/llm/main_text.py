"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, CIKM 2013).

Text blocks with the same tag path from the root serve the same role on a page. Article paths have
high text and punctuation counts, both in total and per block. These features are combined into one
score, which is smoothed over the tree so that headings and short lists inherit part of the score
of nearby paragraphs. Paths that score close to the page's maximum are classified as content.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from kinrank.llm.documents import text_bytes
from kinrank.llm.html_blocks import Page

PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")
# Elements that divide a page into regions. Lists, tables and quotations don't.
REGION_TAGS = {"article", "center", "div", "main", "section"}

# Fraction of a score that propagates to a parent or child region.
SMOOTHING = 0.4
SMOOTHING_IN_ARTICLE = 0.8
# On pages with article markup, other text counts only beyond this length and is down-weighted.
BLURB_CHARS = 300
OUTSIDE_ARTICLE_WEIGHT = 0.05
MAX_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Extract the main content of each page's ``html`` into ``text``, one line per block.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Each row is processed independently and without truncation. Null, empty and boilerplate-only
    pages produce "".

    Args:
        threshold: Minimum path score (inclusive), as a fraction of the page's highest score.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode(errors="replace") for html in html_batch)
        return pa.array(
            (extract_page_text(html, threshold) for html in decoded), pa.string()
        )

    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(text_bytes("html"))
    )


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    page = Page(html.removeprefix("\ufeff"))
    scores = _score_paths(page)
    smoothed = _smooth_scores(page, scores)
    cutoff = threshold * max(scores.values(), default=0)
    # Lower the cutoff for titles, which are often one region above the article body.
    tag_cutoffs = {"h1": SMOOTHING * cutoff}
    content_paths = {
        path
        for path in scores
        if smoothed[path] >= tag_cutoffs.get(page.paths[path].tag, cutoff)
    }
    return "\n".join(block.text for block in page.blocks if block.path in content_paths)


def _score_paths(page: Page) -> dict[int, float]:
    """Score candidate content paths, excluding boilerplate and link lists."""
    blocks_by_path: dict[int, list] = {}
    for block in page.blocks:
        if page.paths[block.path].declared in ("article", ""):
            blocks_by_path.setdefault(block.path, []).append(block)
    has_article = any(page.paths[path].declared for path in blocks_by_path)
    scores = {}
    for path, blocks in blocks_by_path.items():
        _, tag, declared_role = page.paths[path]
        total_chars = sum(len(block.text) for block in blocks)
        link_chars = 0 if tag == "h1" else sum(block.link_chars for block in blocks)
        punctuation = 1 + sum(len(PUNCTUATION.findall(block.text)) for block in blocks)
        text_chars = total_chars - link_chars
        if has_article and not declared_role:
            text_chars = OUTSIDE_ARTICLE_WEIGHT * max(text_chars - BLURB_CHARS, 0)
        if link_chars <= MAX_LINK_DENSITY * total_chars:
            text_ratio = text_chars / len(blocks)
            punctuation_ratio = punctuation / len(blocks)
            scores[path] = math.sqrt(
                text_chars * text_ratio * punctuation * punctuation_ratio
            )
    return scores


def _smooth_scores(page: Page, scores: dict[int, float]) -> list[float]:
    """Propagate scores with decay at each region boundary, keeping the maximum for each path.

    Runs in linear time using one bottom-up and one top-down pass. Scores never cross the boundary
    of a declared article, and decay further into the root because the whole page shares it.
    """
    smoothed = [scores.get(index, 0.0) for index in range(len(page.paths))]
    edges = []
    for child, (parent, tag, declared_role) in enumerate(page.paths):
        decay = (
            1
            if tag not in REGION_TAGS
            else SMOOTHING_IN_ARTICLE if declared_role else SMOOTHING
        )
        if page.paths[parent].declared or not declared_role:
            edges.append((child, parent, decay))
    for child, parent, decay in reversed(edges):
        decay *= 1 if parent else SMOOTHING
        smoothed[parent] = max(smoothed[parent], decay * smoothed[child])
    for child, parent, decay in edges:
        smoothed[child] = max(smoothed[child], decay * smoothed[parent])
    return smoothed
