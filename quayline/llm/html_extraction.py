"""Extract the main text of web pages with two-pass boilerplate removal (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop-word density. The second resolves
ambiguous blocks from their nearest good or bad neighbours. Markup takes precedence over both: blocks marked as
navigation, adverts or comments are excluded, and the article boundaries count as good neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.html_blocks import HEADINGS, Block, parse_page
from quayline.llm.html_layout import Layout
from quayline.llm.texts import map_texts

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his if in into is it
    its more not of on one or our she so than that the their there they this to was we were when which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat im ist mit nach nicht
    noch oder sich sie sind über um und von war wie wir wird zu zum zur
    à au aux avec ce cette dans de du elle en est et il ils la le les mais ne nous ont ou par pas plus pour que qui sa
    se son sont sur un une vous
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)

_WORD = re.compile(r"\w+")
_LATIN_OR_NO_LETTER = re.compile(r"[\x00-\u024f\W\d]+")
_COPYRIGHT = re.compile(r"^(copyright )?©|© ?\d{4}", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?…](?!\w)|:$")
# Elements whose text is not necessarily prose in the article's language.
_FREE_FORM_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dt figcaption figure li pre td th".split()
)


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification rules. Lengths are in characters; densities are fractions of characters or words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.6
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> str:
        if block.link_density > self.max_link_density or "©" in block.text:
            return BAD
        if len(block.text) < self.short_length:
            return BAD if block.link_density else SHORT
        density = self._stop_density(block.text)
        if density >= self.high_stop_density and len(block.text) > self.long_length:
            return GOOD
        return NEAR_GOOD if density >= self.low_stop_density else BAD

    def in_article(self, block: Block, label: str, is_known_language: bool) -> str:
        """Relabel a bad block in an article as short unless it is mostly links, a copyright line or a keyword list.

        Articles also contain tables, code, cited links and terse sentences, so other bad blocks are deferred to the
        second pass. Keyword detection only works if the stop words cover the article's language.
        """
        if label != BAD:
            return label
        if (
            block.link_density > self.max_link_density_in_article
            and block.own_length < self.short_length
        ):
            return BAD
        if any(
            element and element.tag in _FREE_FORM_TAGS
            for element in (block.element, block.element.parent)
        ):
            return SHORT
        is_copyright = len(block.text) <= self.long_length and _COPYRIGHT.search(
            block.text
        )
        return (
            BAD
            if is_copyright or (is_known_language and self._is_keywords(block.text))
            else SHORT
        )

    def _is_keywords(self, text: str) -> bool:
        """Detect a keyword list: sufficiently long, mostly distinct words, and no stop words or sentence endings."""
        if (
            len(text) < self.short_length
            or _SENTENCE_END.search(text)
            or self._stop_density(text)
        ):
            return False
        words = _WORD.findall(text.lower())
        return 2 * len(set(filter(str.isalpha, words))) > len(words) > 1

    def _stop_density(self, text: str) -> float:
        """Return the stop-word density. Mostly non-Latin text, which the list does not cover, is treated as prose."""
        words = _WORD.findall(text.lower())
        density = sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)
        if density < self.low_stop_density and 2 * len(
            _LATIN_OR_NO_LETTER.sub("", text)
        ) > len(text):
            return self.high_stop_density
        return density


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    html_col: str = "html",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Return each page's ``keep`` columns, main ``text`` and text length ``n_chars``, without a shuffle.

    Blocks are separated by a blank line. Null or empty HTML, or a page with no article, yields an empty string. Long
    pages are not truncated. Null ids and duplicate rows are preserved, empty input yields empty output, and other
    columns are ignored.
    """

    def extract_batch(htmls: pa.StringArray) -> pa.Array:
        return pa.array(
            [extract_page_text(html, rules) for html in htmls.to_pylist()], pa.string()
        )

    extracted = pages.select(
        *keep, map_texts(extract_batch, html_col, "string").alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_page(html)
    labels = [rules.classify(block) for block in blocks]
    indices, is_confident = Layout(
        blocks, elements, [label in (GOOD, NEAR_GOOD) for label in labels]
    ).article()
    blocks, labels = [blocks[i] for i in indices], [labels[i] for i in indices]
    if is_confident:
        is_known_language = GOOD in labels
        labels = [
            rules.in_article(block, label, is_known_language)
            for block, label in zip(blocks, labels)
        ]
    return "\n\n".join(
        block.text
        for block, keep in zip(
            blocks, _classify_by_context(blocks, labels, is_confident)
        )
        if keep
    )


def _classify_by_context(
    blocks: list[Block], labels: list[str], in_article: bool
) -> Iterator[bool]:
    """Run the second pass: yield whether to keep each block, based on its nearest good or bad neighbours.

    A block between a good and a bad block is kept if it is near good or has a near-good neighbour on the bad side.
    Inside a known article, one neighbour that is not bad is enough.
    """
    edge_label = GOOD if in_article else BAD
    good_or_bad = _find_neighbour_labels(labels, (GOOD, BAD), edge_label)
    non_short = _find_neighbour_labels(labels, (GOOD, BAD, NEAR_GOOD), edge_label)
    for block, label, (before, after), neighbours, next_label in zip(
        blocks, labels, good_or_bad, non_short, [*labels[1:], edge_label]
    ):
        if label in (GOOD, BAD):
            yield label == GOOD
        elif block.element.tag in HEADINGS:
            yield after == GOOD or (
                in_article and (block.element.tag == "h1" or next_label != BAD)
            )
        elif in_article:
            yield label == NEAR_GOOD or neighbours != (BAD, BAD)
        elif before == after:
            yield before == GOOD
        else:
            yield NEAR_GOOD in (label, neighbours[after == BAD])


def _find_neighbour_labels(
    labels: list[str], targets: tuple[str, ...], edge_label: str
) -> list[tuple[str, str]]:
    """Return the nearest preceding and following label in ``targets`` for each block."""

    def forward_fill(values: Iterable[str]) -> list[str]:
        return list(
            accumulate(
                values,
                lambda last, label: label if label in targets else last,
                initial=edge_label,
            )
        )[:-1]

    return list(zip(forward_fill(labels), reversed(forward_fill(reversed(labels)))))
