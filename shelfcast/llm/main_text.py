"""Extract the main text of web pages by labeling their blocks with a minimum cut.

A linear classifier gives the cost of labeling each block as content or boilerplate; those costs
are the graph's terminal capacities. Adjacent blocks and DOM siblings are connected by edges that
penalize differing labels. As a result, a link between paragraphs is kept, while the same link in a
list of links is dropped. Name and phrase matches are ordinary features, and the feature and edge
weights are fitted jointly.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import map_chunks
from shelfcast.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from shelfcast.llm.min_cut import min_cut_labels
from shelfcast.llm.samples import SampleLimits, sample_balanced_by_label
from shelfcast.llm.text import decode_texts

_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_CONTAINER_TAGS = frozenset(["", "html", "body", "center", "div"])
_SENTENCE_ENDS = tuple('.!?…。"”»')
# Headings of comment and related-article sections; the ambiguous ones can also occur in articles.
_APPENDIX_TITLE_PATTERN = re.compile(
    r"(?i)((reader )?comments|\d+ (comments?|responses?|repl(y|ies))|leave a (reply|comment)"
    r"|(comments|responses|replies) \(\d+\)|related (articles|posts|stories)):?"
)
_AMBIGUOUS_TITLE_PATTERN = re.compile(r"(?i)(comment|responses|replies):?")
# Prefixes of ad and cookie notices, and keywords that distinguish them from article sentences.
_NOTICE_PREFIX_PATTERN = re.compile(
    r"(?i)advertisement|sponsored|(we|this (web)?site) uses? cookies"
)
_NOTICE_KEYWORD_PATTERN = re.compile(
    r"(?i)^\w+(:|$)|cookies\W*$"
    r"|\b(accept|agree|analy[sz]e|browsing|consent|experience|policy|site)\b"
)
# Score multiplier applied for each signal that marks an element as the article body.
_MARKED_BOOST = 4
_GRANDCHILD_WEIGHT = 0.7
_HINTED_WEIGHT = 0.25
# Maximum distance, in blocks, between a title and the start of its article.
_MAX_TITLE_DISTANCE = 3
_MAX_TREE_DISTANCE = 8
# Weights are scaled by this factor and rounded to get integer capacities.
_CAPACITY_SCALE = 100
_EPOCHS, _STEP, _PENALTY = 40, 1.0, 0.001
_CHUNK_BYTES = 1 << 20


class BlockFeatures(NamedTuple):
    """A block's feature values, or the classifier's weight for each feature."""

    constant: float
    log_length: float
    link_share: float
    ends_sentence: float
    prose_tag: float
    in_furniture: float
    in_named: float
    in_hinted: float
    after_appendix_title: float
    after_doubtful_title: float
    notice_opening: float
    notice_wording: float
    in_body: float
    beside_body: float


@dataclass(frozen=True)
class BlockModel:
    """Feature weights for the content score, and penalties for labeling neighbors differently.

    The defaults were fitted with ``fit_pages`` on the labeled layouts in this library's tests.
    """

    weights: BlockFeatures = BlockFeatures(
        constant=-2.39,
        log_length=0.08,
        link_share=-4.32,
        ends_sentence=-0.15,
        prose_tag=0.45,
        in_furniture=-4.58,
        in_named=-5.05,
        in_hinted=-1.62,
        after_appendix_title=-4.92,
        after_doubtful_title=-0.15,
        notice_opening=-2.17,
        notice_wording=-4.66,
        in_body=5.17,
        beside_body=-0.33,
    )
    adjacent: float = 0.15
    siblings: float = 1.07


def fit_block_model(
    pages: DataFrame, sample_limits: SampleLimits = SampleLimits()
) -> BlockModel:
    """Fit the model on a sample of the rows with non-null ``html`` and ground-truth ``text``."""
    labeled_df = pages.select(
        F.col("html").alias("text"), F.col("text").alias("label")
    ).dropna()
    return fit_pages(
        zip(*sample_balanced_by_label(labeled_df, sample_limits).to_pydict().values())
    )


def fit_pages(pages: Iterable[tuple[str, str]]) -> BlockModel:
    """Fit weights that make each page's main text the best cut, with a Hamming-loss margin.

    This is a structured support vector machine (Szummer, Kohli and Hoiem, 2008), trained by
    averaged subgradient descent on the cut that violates the margin most.
    """
    examples = []
    for html, text in pages:
        blocks, elements = parse_page(html)
        y_true = np.array([f" {block.text} " in f" {text} " for block in blocks])
        if blocks:
            examples.append(
                (
                    np.array(list(_extract_features(blocks, elements))),
                    [*_build_edges(blocks)],
                    y_true,
                )
            )
    if len({label for *_, y_true in examples for label in y_true}) < 2:
        raise ValueError("the pages must have both content and boilerplate")

    def joint_features(
        features: np.ndarray, edges: Sequence[tuple], labels: Sequence[bool]
    ) -> np.ndarray:
        cut = sum(
            (
                np.array(edge_features)
                for a, b, *edge_features in edges
                if labels[a] != labels[b]
            ),
            np.zeros(2),
        )
        return np.append(features[labels].sum(axis=0), -cut)

    weights, grad_sq_sum, avg_weights = np.zeros((3, len(BlockFeatures._fields) + 2))
    order = np.random.default_rng(0).permutation(_EPOCHS * len(examples)) % len(
        examples
    )
    for step, (features, edges, y_true) in enumerate(
        examples[page_idx] for page_idx in order
    ):
        y_pred = _label_blocks(
            features @ weights[:-2] + np.where(y_true, -1, 1), edges, *weights[-2:]
        )
        gradient = (
            joint_features(features, edges, y_pred)
            - joint_features(features, edges, y_true)
            + _PENALTY * weights
        )
        grad_sq_sum += np.square(gradient)
        weights = weights - _STEP * gradient / np.sqrt(np.maximum(grad_sq_sum, 1))
        weights[-2:] = np.maximum(weights[-2:], 0)
        avg_weights += (weights - avg_weights) * 4 / (step + 4)
    *feature_weights, adjacent_weight, sibling_weight = avg_weights.round(2).tolist()
    return BlockModel(BlockFeatures(*feature_weights), adjacent_weight, sibling_weight)


def extract_main_text(pages: DataFrame, model: BlockModel = BlockModel()) -> DataFrame:
    """Add ``text``: the content blocks of ``html`` in page order, joined by single spaces.

    Rows are processed independently, in time and memory roughly linear in page size. Null, empty
    and all-boilerplate pages yield an empty string, malformed HTML is parsed on a best-effort
    basis, and blocks with equal costs for both labels are dropped.
    """

    def extract_chunk(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, model) for html in decode_texts(batch)],
            pa.string(),
        )

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return map_chunks(batch, _CHUNK_BYTES, extract_chunk)

    return pages.withColumn("text", extract("html"))


def extract_page_text(html: str, model: BlockModel = BlockModel()) -> str:
    """Return the main text of a single page."""
    blocks, elements = parse_page(html)
    scores = [
        sum(map(mul, model.weights, features))
        for features in _extract_features(blocks, elements)
    ]
    labels = _label_blocks(scores, _build_edges(blocks), model.adjacent, model.siblings)
    return " ".join(block.text for block in compress(blocks, labels))


def _label_blocks(
    scores: Sequence[float],
    edges: Iterable[tuple],
    adjacent_weight: float,
    sibling_weight: float,
) -> list[bool]:
    weighted_edges = (
        (a, b, adjacent_weight * proximity + sibling_weight * is_sibling)
        for a, b, proximity, is_sibling in edges
    )
    scaled_edges = (
        (a, b, round(_CAPACITY_SCALE * weight)) for a, b, weight in weighted_edges
    )
    return min_cut_labels(
        [round(_CAPACITY_SCALE * score) for score in scores], scaled_edges
    )


def _extract_features(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Iterator[BlockFeatures]:
    h1_indices = [idx for idx, block in enumerate(blocks) if block.element.tag == "h1"]
    boilerplate_sets, landmarks = _find_boilerplate_and_landmarks(
        blocks, elements, h1_indices
    )
    flagged_by_tag, flagged_by_name, flagged_by_hint = boilerplate_sets
    after_appendix = _flag_blocks_after_title(blocks, _APPENDIX_TITLE_PATTERN)
    after_ambiguous = _flag_blocks_after_title(blocks, _AMBIGUOUS_TITLE_PATTERN)
    boilerplate_mask = [
        block.element in flagged_by_tag
        or block.element in flagged_by_name
        or after_appendix[idx]
        for idx, block in enumerate(blocks)
    ]

    def is_title(idx: int) -> bool:
        """Check whether a heading is an article title; unlike a site name, no menu follows it."""
        menu_follows = any(
            block.link_share > 0.9 for block in blocks[idx + 1 : idx + 2]
        )
        return not boilerplate_mask[idx] and bool(
            landmarks[blocks[idx].element] or not menu_follows
        )

    block_weights = [
        (
            0
            if is_boilerplate
            else _HINTED_WEIGHT if block.element in flagged_by_hint else 1
        )
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    body = _find_article_body(
        blocks, elements, block_weights, landmarks, list(filter(is_title, h1_indices))
    )
    for idx, block in enumerate(blocks):
        has_notice_prefix = bool(_NOTICE_PREFIX_PATTERN.match(block.text))
        yield BlockFeatures(
            constant=1,
            log_length=min(math.log1p(len(block.text) / 20), 3),
            link_share=block.link_share,
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            prose_tag=block.element.tag in _PROSE_TAGS,
            in_furniture=block.element in flagged_by_tag,
            in_named=block.element in flagged_by_name,
            in_hinted=block.element in flagged_by_hint,
            after_appendix_title=after_appendix[idx],
            after_doubtful_title=after_ambiguous[idx],
            notice_opening=has_notice_prefix,
            notice_wording=has_notice_prefix
            and bool(_NOTICE_KEYWORD_PATTERN.search(block.text)),
            in_body=idx in body,
            beside_body=idx not in body and landmarks[block.element] is not None,
        )


def _contains_any_block(element: Element, block_indices: Sequence[int]) -> bool:
    return bisect_left(block_indices, element.first) < bisect_left(
        block_indices, element.end
    )


def _non_link_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_boilerplate_and_landmarks(
    blocks: Sequence[Block], elements: Sequence[Element], title_indices: Sequence[int]
) -> tuple[list[set[Element]], dict[Element, Element | None]]:
    """Return the boilerplate elements by tag, by name and by hint, and each element's landmark.

    A landmark is the nearest enclosing article or main element. An element that contains the main
    element, or the title and most of the text, is treated as a wrapper regardless of its name.
    An article nested in another article is treated as a comment.
    """
    cum_lengths = [0, *accumulate(map(_non_link_length, blocks))]
    main_starts = [e.first for e in elements if e.is_main and e.first < e.end]
    boilerplate_sets = [set(), set(), set()]
    landmarks = {None: None}
    for element in elements:
        parent_landmark = landmarks[element.parent]
        has_title = _contains_any_block(element, title_indices)
        is_nested_article = (
            element.is_article
            and parent_landmark
            and parent_landmark.is_article
            and not has_title
        )
        has_boilerplate_tag = (
            element.is_furniture
            or is_nested_article
            or element.is_header
            and not parent_landmark
        )
        has_most_text = (
            2 * (cum_lengths[element.end] - cum_lengths[element.first])
            > cum_lengths[-1]
        )
        spans_article = has_title and (
            element.is_article or has_most_text and element.end - element.first > 1
        )
        is_wrapper = spans_article or _contains_any_block(element, main_starts)
        for flagged, is_match in zip(
            boilerplate_sets, (has_boilerplate_tag, element.is_named, element.is_hinted)
        ):
            if element.parent in flagged or is_match and not is_wrapper:
                flagged.add(element)
        landmarks[element] = (
            element if element.is_article or element.is_main else parent_landmark
        )
    return boilerplate_sets, landmarks


def _flag_blocks_after_title(
    blocks: Sequence[Block], title_pattern: re.Pattern
) -> list[bool]:
    """Flag subheadings that match the pattern, and later blocks within the same parent element."""
    flags, end = [], 0
    for idx, block in enumerate(blocks):
        if block.element.tag in _SUBHEADING_TAGS and title_pattern.fullmatch(
            block.text
        ):
            end = max(end, block.element.parent.end)
        flags.append(idx < end)
    return flags


def _find_article_body(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    block_weights: Sequence[float],
    landmarks: dict[Element, Element | None],
    title_indices: Sequence[int],
) -> range:
    """Return the block range of the element most likely to be the article.

    An element's score is the non-link text length of its children, plus a fraction of that of its
    grandchildren unless the intermediate child has its own title. Single-child wrappers don't count
    as a tree level, and each block is scaled by its markup-based entry in ``block_weights``.
    """
    root, *descendants = elements
    effective_parent = {root: root}
    for element in descendants:
        parent = element.parent
        is_only_child = (parent.first, parent.end) == (element.first, element.end)
        effective_parent[element] = (
            effective_parent[parent] if is_only_child else parent
        )
    scores: Counter[Element] = Counter()
    for block, weight in compress(zip(blocks, block_weights), block_weights):
        block_element = block.element
        score = weight * _non_link_length(block)
        container = (
            block_element
            if block_element.end - block_element.first > 1
            else effective_parent[block_element]
        )
        if (landmark := landmarks[block_element]) and landmark.depth > container.depth:
            container = landmark
        scores[container] += score
        if not _contains_any_block(container, title_indices):
            scores[effective_parent[container]] += _GRANDCHILD_WEIGHT * score

    def expand_to_article(element: Element) -> Element:
        landmark = landmarks[element]
        return landmark if landmark and landmark.is_article else element

    def boosted_score(element: Element) -> float:
        expanded = expand_to_article(element)
        num_signals = (
            bool(landmarks[element])
            + expanded.is_article
            + (_find_title(expanded, title_indices) is not None)
        )
        return scores[element] * _MARKED_BOOST**num_signals

    if not any(scores.values()):
        return range(0)
    best = expand_to_article(max(scores, key=boosted_score))
    if (
        title_idx := _find_title(best, title_indices)
    ) is not None and title_idx < best.first:
        # If the element is a section that shares its parent with the title, include its siblings.
        title_parent = effective_parent[blocks[title_idx].element]
        if title_parent is not effective_parent[best] or best.tag != "section":
            return range(title_idx, best.end)
        best = title_parent
    return (
        range(best.first, best.end)
        if best.is_article
        else _trim_containers(blocks, best, title_indices)
    )


def _find_title(element: Element, title_indices: Sequence[int]) -> int | None:
    """Return the block index of a title just before or after the element's start, if any."""
    low = bisect_left(title_indices, element.first - _MAX_TITLE_DISTANCE)
    high = bisect_left(
        title_indices, min(element.first + _MAX_TITLE_DISTANCE + 1, element.end)
    )
    return title_indices[high - 1] if low < high else None


def _trim_containers(
    blocks: Sequence[Block], element: Element, title_indices: Sequence[int]
) -> range:
    """Trim generic container blocks from both ends of an element whose text is mainly prose."""
    indices = range(element.first, element.end)
    prose_indices = [
        idx for idx in indices if blocks[idx].element.tag not in _CONTAINER_TAGS
    ]
    lengths = [
        sum(_non_link_length(blocks[i]) for i in subset)
        for subset in (prose_indices, indices)
    ]
    if not prose_indices or 2 * lengths[0] < lengths[1]:
        return indices
    longest_idx = max(prose_indices, key=lambda idx: _non_link_length(blocks[idx]))
    start = next(
        (idx for idx in title_indices if element.first <= idx <= longest_idx),
        prose_indices[0],
    )
    return range(start, prose_indices[-1] + 1)


def _build_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float, float]]:
    """Yield ``(a, b, proximity, 0)`` for adjacent blocks and ``(a, b, 0, 1)`` for siblings."""
    for idx, (block, next_block) in enumerate(pairwise(blocks)):
        yield idx, idx + 1, 1 / max(
            _tree_distance(block.element, next_block.element) - 1, 1
        ), 0
    last_child: dict[Element | None, int] = {}
    for idx, block in enumerate(blocks):
        if block.element.parent in last_child:
            yield last_child[block.element.parent], idx, 0, 1
        last_child[block.element.parent] = idx


def _tree_distance(a: Element, b: Element) -> int:
    """Return the tree distance between two elements, capped at ``_MAX_TREE_DISTANCE``."""
    distance = 0
    while a is not b and distance < _MAX_TREE_DISTANCE:
        a, b = (a.parent, b) if a.depth >= b.depth else (a, b.parent)
        distance += 1
    return distance
