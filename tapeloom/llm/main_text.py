"""Extract the main text of web pages by tag-path ratios (Wu et al., "Web news extraction via path ratios", 2013).

The blocks of an article share a few root-to-leaf tag paths, whose text is long and rich in punctuation. Text metrics
are computed per path, smoothed over the path tree and combined into one score, and blocks on paths that meet a
threshold are kept. As a result, short paragraphs and headings are kept or dropped along with their neighbours.
"""

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tapeloom.llm.batches import Columns, add_batch_columns
from tapeloom.llm.tag_paths import FLOW_TAGS, Block, Page, TagPath

_PUNCTUATION = ".,;:!?。，、；！？"
# Decay factors for propagating a path's metrics to a child, and to its parent when the path is a separate page region.
_TO_CHILD, _OUT_OF_REGION = 0.95, 0.15
# Weight of text outside the article, on pages that mark up their article explicitly.
_OUTSIDE_ARTICLE_WEIGHT = 0.1
# Headlines are often just outside the body text region, so they use a lower threshold.
_TAG_THRESHOLD_FACTORS = {"h1": 0.3}

PathMetrics = tuple[float, float, float, float]
_ZERO_METRICS: PathMetrics = (0.0, 0.0, 0.0, 0.0)


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Replace ``html`` with the extracted article ``text`` and its length in code points, ``n_chars``.

    A tag path counts as content if it scores at least ``threshold`` times the page's highest score. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines in
    document order.

    Null or empty HTML, or a page without an article, produces an empty text. There is no limit on page length or
    nesting depth. Tied paths are all kept. Each row, including duplicates, is processed independently without a
    shuffle. Other columns pass through, including nulls, unless their names collide with an output column.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            extract_page_text(html or "", threshold)
            for html in batch["html"].to_pylist()
        ]
        return texts, [len(text) for text in texts]

    return add_batch_columns(
        pages, "html", "text string, n_chars long", lambda: extract_batch, drop=["html"]
    )


def extract_page_text(html: str, threshold: float = 0.3) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    scores = _score_paths(page)
    min_score = threshold * max(scores.values(), default=0)
    content_paths = {
        path
        for path, score in scores.items()
        if score > 0 and score >= min_score * _TAG_THRESHOLD_FACTORS.get(path.tag, 1)
    }
    return "\n".join(block.text for block in page.blocks if block.path in content_paths)


def _score_paths(page: Page) -> dict[TagPath, float]:
    """Return the combined score of each path that has text, excluding paths marked up as boilerplate."""
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if not block.path.furniture:
            blocks_by_path[block.path].append(block)
    has_article = any(path.in_article for path in blocks_by_path)
    weights = {
        path: _non_link_ratio(blocks)
        * (_OUTSIDE_ARTICLE_WEIGHT if has_article and not path.in_article else 1)
        for path, blocks in blocks_by_path.items()
    }
    smoothed = _smooth_metrics(
        page.paths,
        {
            path: _compute_path_metrics(blocks, weights[path])
            for path, blocks in blocks_by_path.items()
        },
    )
    return {
        path: _geometric_mean(smoothed[path]) * math.sqrt(weight)
        for path, weight in weights.items()
    }


def _non_link_ratio(blocks: list[Block]) -> float:
    """Return a weight based on link density: near 1 for prose, even with some links, and near 0 for link lists."""
    link_density = sum(block.link_chars for block in blocks) / sum(
        len(block.text) for block in blocks
    )
    return (1 - min(link_density, 1) ** 2) ** 4


def _compute_path_metrics(blocks: list[Block], weight: float) -> PathMetrics:
    """Return a path's weighted text length and punctuation count, each as a total and a per-block average."""
    text = "".join(block.text for block in blocks)
    # Count the end of each block as one punctuation mark so that unpunctuated text still gets a nonzero score.
    length = weight * len(text)
    punctuation_count = weight * (sum(map(text.count, _PUNCTUATION)) + len(blocks))
    return (
        length,
        length / len(blocks),
        punctuation_count,
        punctuation_count / len(blocks),
    )


def _smooth_metrics(
    paths: list[TagPath], metrics: dict[TagPath, PathMetrics]
) -> dict[TagPath, PathMetrics]:
    """Propagate metrics up and then down the tree with per-edge decay, keeping each path's element-wise maximum."""
    smoothed = defaultdict(lambda: _ZERO_METRICS, metrics)

    def propagate(source: TagPath, target: TagPath, decay: float) -> None:
        smoothed[target] = tuple(
            max(target_value, decay * source_value)
            for target_value, source_value in zip(smoothed[target], smoothed[source])
        )

    for path in reversed(paths[1:]):
        propagate(
            path,
            path.parent,
            1 if path.tag in FLOW_TAGS or path.parent.in_article else _OUT_OF_REGION,
        )
    for path in paths[1:]:
        propagate(path.parent, path, _TO_CHILD)
    return smoothed


def _geometric_mean(metrics: PathMetrics) -> float:
    return math.prod(metrics) ** (1 / len(metrics))
