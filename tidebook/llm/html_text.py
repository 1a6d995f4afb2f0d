"""Extract the main text of web pages using tag-path ratios (after Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path from the root, and that path has a high ratio of text
and punctuation to nodes. Paths are kept or dropped as a whole, so a one-word paragraph is retained
along with its longer siblings.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.batches import limit_arrow_batch_size
from tidebook.llm.html_blocks import LAYOUT_TAGS, Block, Element, parse_blocks

_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。、，！？،؟।]")
_TEXT_SHARE = 0.6

# Damping factors for propagating a ratio into and out of a nested layout element.
_INWARD = 0.7
_OUTWARD = 0.25
_OUTWARD_IN_ARTICLE = 0.8
# Headlines are short, have little punctuation, and are often just outside the article body.
_HEADLINE_BOOST = 3.5
_BESIDE_HEADLINE, _OUTSIDE_LANDMARK = 2.5, 0.02
# Text directly inside a div, next to real paragraphs, tends to be an advert or a button.
_LOOSE_TEXT = 0.5


@dataclass(eq=False)
class _TagPath:
    """A sequence of tags from the root, with its ``first`` matching element and all its blocks.

    ``repeats`` counts elements with the same tag signature, including those with their own path.
    """

    first: Element
    parent: "_TagPath | None" = None
    is_layout: bool = True
    repeats: int = 1
    blocks: list[Block] = field(default_factory=list)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with the article text extracted from each full ``html`` page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by blank lines. Null, empty and article-less pages yield an empty string, and malformed markup
    is parsed leniently. Rows are processed independently and keep their other columns. Path
    statistics are computed per page, so there is no shuffle and no skew from large hosts.
    """

    @F.arrow_udf("string")
    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [main_text(html or "", threshold) for html in html_batch.to_pylist()]
        return pa.array(texts, pa.string())

    return limit_arrow_batch_size(pages).withColumn(
        output_col, extract_batch(F.col("html").cast("string"))
    )


def main_text(html: str, threshold: float = 0.4) -> str:
    """Join the blocks whose path scores at least ``threshold`` times the best (capped at 1)."""
    blocks, elements = parse_blocks(html)
    if not blocks:
        return ""
    path_by_element = _build_tag_paths(elements)
    for block in blocks:
        path_by_element[block.element].blocks.append(block)
    scores = _score_paths(list(dict.fromkeys(path_by_element.values())))
    min_score = threshold * min(max(scores.values(), default=1), 1)
    texts = [
        block.text
        for block in blocks
        if scores.get(path_by_element[block.element], 0) >= min_score
    ]
    return "\n\n".join(texts)


def _build_tag_paths(elements: list[Element]) -> dict[Element, _TagPath]:
    """Map each element to its tag path, distinguishing layout elements by class or id.

    Page columns with neither would be indistinguishable, so each multi-block one gets its own path.
    """
    root, *descendants = elements
    path_by_key: dict[tuple, _TagPath] = {}
    path_by_element = {root: _TagPath(root)}
    signatures = {}
    signature_ids = {root: -1}
    for element in descendants:
        is_column = element.tag in ("div", "td") and element.blocks > 1
        is_layout = is_column or element.tag in LAYOUT_TAGS
        step = (element.tag, element.label if is_layout else "", element.weight)
        signature_ids[element] = signatures.setdefault(
            (signature_ids[element.parent], step), len(signatures)
        )
        parent = path_by_element[element.parent]
        key = (parent, element if is_column and not element.label else step)
        path_by_element[element] = path_by_key.setdefault(
            key, _TagPath(element, parent, is_layout)
        )
    signature_counts = Counter(signature_ids.values())
    for path in path_by_key.values():
        path.repeats = signature_counts[signature_ids[path.first]]
    return path_by_element


def _score_paths(paths: list[_TagPath]) -> dict[_TagPath, float]:
    """Score each path by combining its text and punctuation ratios, smoothed over the path tree."""
    text_ratios = {}
    punct_ratios = {}
    non_link_ratios = {}
    for path, prior in _compute_priors(paths).items():
        text = "".join(block.text for block in path.blocks)
        non_link_ratios[path] = 1 - sum(
            block.link_chars for block in path.blocks
        ) / len(text)
        # Many blocks in one container suggest an article; one per container, teasers or comments.
        num_containers = path.parent.repeats if path.parent else 1
        weight = (
            prior * non_link_ratios[path] / math.sqrt(len(path.blocks) * num_containers)
        )
        text_ratios[path] = weight * len(text)
        punct_ratios[path] = weight * len(_PUNCTUATION_PATTERN.findall(text))

    max_text = max(text_ratios.values())
    max_punct = max(punct_ratios.values())
    if (
        not max_text
        or max_text < 1
        and all(path.first.weight < 1 for path in non_link_ratios)
    ):
        return {}
    text_ratios = _smooth_ratios(text_ratios, paths)
    punct_ratios = _smooth_ratios(punct_ratios, paths)
    scores = {}
    for path, multiplier in non_link_ratios.items():
        base_score = _TEXT_SHARE * text_ratios[path] / max_text
        base_score += (1 - _TEXT_SHARE) * punct_ratios[path] / (max_punct + 1)
        if path.first.tag == "h1":
            multiplier = _HEADLINE_BOOST * (1 if path.first.landmark else multiplier)
        scores[path] = base_score * multiplier
    return scores


def _compute_priors(paths: list[_TagPath]) -> dict[_TagPath, float]:
    """Estimate from markup alone how likely each path with text is to be content."""
    has_landmark = any(
        path.first.landmark is path.first and path.repeats == 1 for path in paths
    )
    headline_parents = {path.parent for path in paths if path.first.tag == "h1"}
    return {
        path: path.first.weight
        * (_BESIDE_HEADLINE if path.parent in headline_parents else 1)
        * (_OUTSIDE_LANDMARK if has_landmark and not path.first.landmark else 1)
        for path in paths
        if path.blocks
    }


def _smooth_ratios(
    ratios: dict[_TagPath, float], paths: list[_TagPath]
) -> dict[_TagPath, float]:
    """Propagate the maximum ratio up and down the path tree, damping it at each layout element.

    Headings, lists and tables thus inherit the ratio of adjacent paragraphs, but sidebars do not.
    """
    smoothed = dict.fromkeys(paths, 0.0) | ratios
    for path in reversed(paths[1:]):
        landmark = path.parent.first.landmark
        outward = (
            _OUTWARD_IN_ARTICLE if landmark and landmark.tag == "article" else _OUTWARD
        )
        damping = outward if path.is_layout else 1
        smoothed[path.parent] = max(smoothed[path.parent], damping * smoothed[path])
    for path in paths[1:]:
        damping = (
            (_INWARD if path.is_layout else 1)
            * path.first.weight
            / path.parent.first.weight
        )
        smoothed[path] = max(smoothed[path], damping * smoothed[path.parent])
    return {
        path: max(
            raw_ratio, smoothed[path] * (_LOOSE_TEXT if path.first.tag == "div" else 1)
        )
        for path, raw_ratio in ratios.items()
    }
