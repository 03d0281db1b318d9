"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu 2013).

An article's blocks share a few tag paths, and those paths contain long, punctuated text. Each path
is therefore scored by combining its total and per-block text length and punctuation count.
Smoothing adds the score of a nearby high-scoring path, which retains headings, lists and tables
within the article. Paths that reach a fraction of the best score are classified as content.

Ratios alone cannot distinguish a long ad or comment from a short article, so paths are also
weighted by their markup and by whether they look like a comment thread. When unnamed elements
share the best path, each is scored separately using its own blocks on that path.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from reelward.llm.batches import apply_arrow_udf, sanitize_text
from reelward.llm.html_blocks import (
    HEADINGS,
    HIDDEN,
    TEXT_TAGS,
    Block,
    TagPath,
    parse_blocks,
)

# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")
# A byline without a link must contain a digit (a date or count) or end with a colon.
_BYLINE_PATTERN = re.compile(r"\d|:$")
_MAX_BYLINE_CHARS = 60
# An element with an <h1> and less text than this may be just the site title.
_MIN_WRAPPER_CHARS = 200


@dataclass(frozen=True)
class ExtractionConfig:
    """Content threshold, as a fraction of the best score, and score penalty factors."""

    threshold: float = 0.3
    # Applied for each layout element that a score propagates through during smoothing.
    decay: float = 0.2
    decay_within_article: float = 0.7
    # Applied to paths outside the page's <article> or <main> element, if it contains any text.
    outside_article: float = 0.1
    # Applied to paths in a comment thread, i.e. repeated elements that each have a byline.
    in_thread: float = 0.05


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Extract the article from each full ``html`` page into ``text``, replacing it if present.

    Blocks are joined in document order, separated by blank lines. The text is empty if the page is
    null or has no content. Each row is processed independently, regardless of its other columns,
    and malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html, config) for html in documents.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text", apply_arrow_udf(extract_batch, "string", sanitize_text("html"))
    )


def extract_article(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Extract the article text from a single page."""
    blocks, paths = parse_blocks(html)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    weights = _compute_markup_weights(blocks, paths, config)
    scores = {
        path: weights[path] * _score_blocks(path_blocks)
        for path, path_blocks in blocks_by_path.items()
    }
    min_score = config.threshold * max(scores.values(), default=0)
    high_scores = {path: score for path, score in scores.items() if score >= min_score}
    smoothed = _smooth_scores(high_scores, paths, config)

    def is_content(path: TagPath) -> bool:
        path_blocks = blocks_by_path[path]
        n_chars = sum(len(block.text) for block in path_blocks)
        plain_ratio = 1 - sum(block.n_link_chars for block in path_blocks) / n_chars
        # Headings, especially <h1>, are often one or two layout levels away from their text.
        heading_boost = config.decay ** -((path.tag in HEADINGS) + (path.tag == "h1"))
        return (
            scores[path] + weights[path] * plain_ratio * heading_boost * smoothed[path]
            >= min_score
            > 0
        )

    if not (content_paths := set(filter(is_content, blocks_by_path))):
        return ""
    best_path = max(scores, key=scores.get)
    excluded = _find_low_score_blocks(blocks, best_path, config.threshold)
    body_start = next(
        i
        for i, block in enumerate(blocks)
        if block.path is best_path and i not in excluded
    )
    selected = [i for i, block in enumerate(blocks) if block.path in content_paths]
    # If several <h1> headings precede the body, keep only the last as the article title.
    title_indices = [
        i for i in selected if i < body_start and blocks[i].path.tag == "h1"
    ]
    excluded = excluded.union(title_indices[:-1]).difference(title_indices[-1:])
    return "\n\n".join(blocks[i].text for i in selected if i not in excluded)


def _score_blocks(blocks: list[Block]) -> float:
    """Return the geometric mean of total and per-block text length and punctuation count."""
    n_chars = sum(block.n_plain_chars for block in blocks)
    n_punctuation = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    text_ratio = n_chars / len(blocks)
    punctuation_ratio = n_punctuation / len(blocks)
    return (n_chars * text_ratio * n_punctuation * punctuation_ratio) ** 0.25


def _smooth_scores(
    scores: dict[TagPath, float], paths: list[TagPath], config: ExtractionConfig
) -> dict[TagPath, float]:
    """Propagate scores through the tree with decay per layout step, keeping each path's maximum."""
    edges, within_article = [], set()
    for path in paths[1:]:
        has_article_ancestor = (
            path.parent.tag == "article" or path.parent in within_article
        )
        if has_article_ancestor and path.tag != "article":
            within_article.add(path)
        decay = config.decay_within_article if path in within_article else config.decay
        edges.append((path, path.parent, 1 if path.tag in TEXT_TAGS else decay))
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path, parent, factor in reversed(edges):
        smoothed[parent] = max(smoothed[parent], factor * smoothed[path])
    for path, parent, factor in edges:
        smoothed[path] = max(smoothed[path], factor * smoothed[parent])
    return smoothed


def _find_low_score_blocks(
    blocks: list[Block], best_path: TagPath, threshold: float
) -> set[int]:
    """Return the indices of blocks in low-scoring, unnamed elements that share the best path."""
    ancestors = [best_path]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    if any(path.tag in ("article", "main") for path in ancestors):
        return set()
    best_indices = [i for i, block in enumerate(blocks) if block.path is best_path]

    def get_best_path_blocks(span: range) -> list[Block]:
        indices = best_indices[
            bisect_left(best_indices, span.start) : bisect_left(best_indices, span.stop)
        ]
        return [blocks[i] for i in indices]

    for path in ancestors:
        if path.tag not in ("div", "td") or path.names or len(path.spans) < 2:
            continue
        block_groups = list(map(get_best_path_blocks, path.spans))
        # Single-block elements are the paragraphs themselves, so keep them regardless of length.
        if max(map(len, block_groups)) > 1:
            scores = [_score_blocks(group) if group else 0.0 for group in block_groups]
            min_score = threshold * max(scores)
            return {
                i
                for span, score in zip(path.spans, scores)
                if score < min_score
                for i in span
            }
    return set()


def _compute_markup_weights(
    blocks: list[Block], paths: list[TagPath], config: ExtractionConfig
) -> dict[TagPath, float]:
    """Compute a markup-based content weight from 0 to 1 for each path that has text."""
    wrappers = _find_wrapper_paths(blocks, paths)
    boilerplate_paths = set()
    article_paths = set()
    thread_paths = set()
    for path in paths:
        if path.parent in article_paths or path.tag in ("article", "main"):
            article_paths.add(path)
        elif path.parent in thread_paths or _is_comment_thread(blocks, path):
            thread_paths.add(path)
        if path.parent in boilerplate_paths or _is_boilerplate(
            path, path in article_paths, path in wrappers
        ):
            boilerplate_paths.add(path)

    text_paths = {block.path for block in blocks}
    default_weight = (
        config.outside_article
        if (text_paths & article_paths) - boilerplate_paths
        else 1.0
    )
    return (
        dict.fromkeys(text_paths, default_weight)
        | dict.fromkeys(thread_paths, default_weight * config.in_thread)
        | dict.fromkeys(article_paths, 1.0)
        | dict.fromkeys(boilerplate_paths, 0.0)
    )


def _find_wrapper_paths(blocks: list[Block], paths: list[TagPath]) -> set[TagPath]:
    """Find the article's wrappers, which may look like boilerplate (<form>, "sidebar-left")."""
    main_ancestors, title_ancestors = set(), set()
    for path in reversed(paths):
        for tag, ancestors in (("main", main_ancestors), ("h1", title_ancestors)):
            if path.tag == tag or path in ancestors:
                ancestors.update([path, path.parent or path])
    char_offsets = [0, *accumulate(block.n_plain_chars for block in blocks)]
    min_chars = min(_MIN_WRAPPER_CHARS, char_offsets[-1] / 2)
    return main_ancestors | {
        path
        for path in title_ancestors
        if path.tag == "article"
        or any(
            char_offsets[span.stop] - char_offsets[span.start] >= min_chars
            for span in path.spans
        )
    }


def _is_comment_thread(blocks: list[Block], path: TagPath) -> bool:
    """Return whether a path has repeated elements that all start, or all end, with a byline."""
    if (
        path.tag not in ("div", "li")
        or len(path.spans) < 2
        or min(map(len, path.spans)) < 2
    ):
        return False
    boundary_groups = ([blocks[span[i]] for span in path.spans] for i in (0, -1))
    return any(
        all(block.path is group[0].path and _is_byline(block) for block in group)
        for group in boundary_groups
    )


def _is_byline(block: Block) -> bool:
    is_label = len(block.text) <= _MAX_BYLINE_CHARS and not block.text.endswith(
        (".", "!", "?")
    )
    has_byline_marker = block.n_link_chars > 0 or bool(
        _BYLINE_PATTERN.search(block.text)
    )
    return is_label and has_byline_marker and block.path.tag not in HEADINGS


def _is_boilerplate(path: TagPath, in_article: bool, is_wrapper: bool) -> bool:
    """Return whether the markup of a path's last element identifies it as boilerplate."""
    if HIDDEN in path.names or (path.tag == "header" and not in_article):
        return True
    if is_wrapper and path.tag in ("article", "div", "form", "main", "section"):
        return False
    return path.tag in _BOILERPLATE_TAGS or not path.names.isdisjoint(
        _BOILERPLATE_NAMES
    )
