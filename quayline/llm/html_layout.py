"""Locate a page's article by excluding boilerplate markup and finding the block spans that contain the main text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

from quayline.llm.html_blocks import COMMENTS, HEADER, HEADINGS, Block, Element

# Elements that structure body text rather than page layout.
_FLOW_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)
_LIST_TAGS = frozenset("blockquote dl li ol ul".split())
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|responses|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
# Allow for a byline, a date and some buttons between the headline and the body.
_BLOCKS_AFTER_HEADLINE = 8


class Layout:
    """Layout analysis of a page's blocks and elements. ``prose_mask`` flags the first pass's prose blocks."""

    def __init__(
        self, blocks: list[Block], elements: list[Element], prose_mask: list[bool]
    ):
        self._blocks = blocks
        self._elements = elements
        self._prose = prose_mask
        self._page = elements[-1]
        self._aside = self._marked_as_surroundings()
        self._is_headline = [
            block.element.tag == "h1" and block.link_density < 1 and not is_boilerplate
            for block, is_boilerplate in zip(blocks, self._aside)
        ]
        self._headlines = _totals(self._is_headline)
        self._length = _totals(
            0 if is_boilerplate else block.own_length
            for block, is_boilerplate in zip(blocks, self._aside)
        )

    def article(self) -> tuple[list[int], bool]:
        """Return the indices of candidate article blocks and whether the article boundaries are reliable."""
        candidates = [
            element
            for element in self._elements
            if element.in_content and element.holds_content and self._length(element)
            if 4 * self._length(element) >= self._length(self._page)
            or (self._headlines(element) and element.size > 1)
        ]
        if articles := [element for element in candidates if element.tag == "article"]:
            spans = self._marked_article(articles)
            is_confident = True
        else:
            root = max(candidates, key=self._length, default=self._page)
            spans, is_confident = self._inferred_article(root) or (
                [root.blocks],
                bool(candidates),
            )
        mask = _build_span_mask(len(self._blocks), spans)
        return [
            i
            for i, is_boilerplate in enumerate(self._aside)
            if mask[i] and not is_boilerplate
        ], is_confident

    def _marked_as_surroundings(self) -> list[bool]:
        """Flag blocks marked up as boilerplate, ignoring marks on elements that wrap the whole article."""
        blocks = self._blocks
        prose_count = _totals(self._prose)
        length = _totals(block.own_length for block in blocks)
        headline_count = _totals(block.element.tag == "h1" for block in blocks)
        excluded_spans, header_spans = [], []
        for element in filter(lambda element: element.mark, self._elements):
            is_content_form = element.tag == "form" and prose_count(element) > 1
            is_wrapper = (
                element.holds_content
                or is_content_form
                or (prose_count(element) and headline_count(element))
            )
            if (
                element.mark == COMMENTS
                or not is_wrapper
                or 2 * length(element) <= length(self._page)
            ):
                (
                    header_spans
                    if element.mark == HEADER and element.in_content
                    else excluded_spans
                ).append(element.blocks)
        for i, block in enumerate(blocks):
            if (
                block.element.tag in HEADINGS
                and block.element.tag != "h1"
                and _COMMENTS_HEADING.fullmatch(block.text)
            ):
                excluded_spans.append(range(i, block.element.parent.stop))
        # Keep the headings and lead paragraph of the article's own header.
        return [
            is_excluded
            or (in_header and not is_prose and block.element.tag not in HEADINGS)
            for block, is_prose, is_excluded, in_header in zip(
                blocks,
                self._prose,
                _build_span_mask(len(blocks), excluded_spans),
                _build_span_mask(len(blocks), header_spans),
            )
        ]

    def _marked_article(self, articles: list[Element]) -> list[range]:
        """Return spans for the best ``article`` and matching siblings, excluding trailing nested comment articles."""
        best = max(
            articles,
            key=lambda element: (self._headlines(element) > 0, self._length(element)),
        )
        parts = [
            part
            for part in self._alike(best)
            if best.classes or self._headlines(part) == self._headlines(best)
        ]
        prose_start = next((i for i in best.blocks if self._prose[i]), best.stop)
        comment_starts = (
            nested.first
            for nested in self._elements
            if nested.tag == "article"
            and prose_start < nested.first < best.stop
            and not self._headlines(nested)
            if 2 * self._length(nested) < self._length(best)
        )
        stop = next(comment_starts, best.stop)
        spans = [
            range(best.first, stop) if part is best else part.blocks for part in parts
        ]
        return (
            spans
            if self._headlines(best)
            else [*self._opening(parts[0].first, best.parent), *spans]
        )

    def _inferred_article(self, root: Element) -> tuple[list[range], bool] | None:
        """Infer the article from the first container with substantial prose. Return None if there is no prose.

        Comments follow the article and each has its own container, so they are not selected even if their combined
        text is longer.
        """
        containers = self._homes()
        scored_elements = list(self._evidence(root))
        weights = Counter()
        for element, weight in scored_elements:
            weights[containers[element]] += weight
        if not weights:
            return None
        max_weight = max(weights.values())
        main_container = next(
            container for container in weights if 3 * weights[container] >= max_weight
        )
        parts = [part for part in self._alike(main_container) if weights[part]]

        def get_signature(element: Element) -> tuple[str, bool]:
            return element.tag, element.parent is containers[element]

        signature_weights, flow_elements, spans = Counter(), self._flow_of(parts), []
        for element, weight in scored_elements:
            signature_weights[get_signature(element)] += weight * (
                containers[element] is main_container
            )
        body_signature = max(signature_weights, key=signature_weights.get)
        for part in parts:
            indices = [
                i
                for i, block in enumerate(
                    self._blocks[part.first : part.stop], part.first
                )
                if block.element in flow_elements
                or (containers[block.element], get_signature(block.element))
                == (part, body_signature)
                if block.own_length
            ]
            spans += [range(indices[0], indices[-1] + 1)] if indices else []
        has_menu = not all(self._blocks[i].own_length for span in spans for i in span)
        return [*self._opening(spans[0].start, root), *spans], body_signature[
            0
        ] == "p" or not has_menu

    def _homes(self) -> dict[Element, Element]:
        """Map each element to its container: the nearest non-list ancestor-or-self with multiple blocks."""
        containers = {}
        for element in reversed(self._elements):
            is_container = not element.parent or (
                element.size > 1 and element.tag not in _LIST_TAGS
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )
        return containers

    def _evidence(self, root: Element) -> Iterator[tuple[Element, float]]:
        """Weight prose and plain paragraphs by length, penalising text outside flow tags or above the headline."""
        headline_index = next((i for i in root.blocks if self._is_headline[i]), 0)
        for i, block in enumerate(self._blocks[root.first : root.stop], root.first):
            is_paragraph = (
                block.element.tag == "p"
                and not block.link_density
                and "©" not in block.text
            )
            if (self._prose[i] or is_paragraph) and not self._aside[i]:
                penalty = (1 if block.element.tag in _FLOW_TAGS else 2) * (
                    4 if i < headline_index else 1
                )
                yield block.element, block.own_length / penalty

    def _flow_of(self, parts: list[Element]) -> set[Element]:
        """Return ``parts`` and the descendants that belong to their body text."""
        flow_elements = set(parts)
        for element in reversed(self._elements):
            is_plain_section = element.tag == "section" and not element.classes
            if element.parent in flow_elements and (
                element.tag in _FLOW_TAGS or is_plain_section
            ):
                flow_elements.add(element)
        return flow_elements

    def _opening(self, start: int, root: Element) -> list[range]:
        """Return spans for a nearby preceding headline and any prose in between, unless ``start`` is a headline."""
        lookback = range(max(start - _BLOCKS_AFTER_HEADLINE, root.first), start + 1)
        headline_index = next(
            (i for i in reversed(lookback) if self._is_headline[i]), start
        )
        return [
            range(i, i + 1)
            for i in range(headline_index, start)
            if i == headline_index or self._prose[i]
        ]

    def _alike(self, element: Element) -> list[Element]:
        """Return the element and its non-empty siblings with the same tag and classes."""
        key = element.parent, element.tag, element.classes
        return [
            other
            for other in self._elements
            if other.size and (other.parent, other.tag, other.classes) == key
        ]


def _totals(values: Iterable[float]) -> Callable[[Element], float]:
    """Return a function that sums the per-block values over an element, using prefix sums."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]


def _build_span_mask(size: int, spans: Iterable[range]) -> list[bool]:
    deltas = [0] * (size + 1)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]
