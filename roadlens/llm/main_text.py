"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies unambiguous blocks by length, stop-word density and link density. The
second assigns each remaining block the label of its nearest classified neighbours.
"""

from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from roadlens.llm.html_blocks import Block, split_blocks
from roadlens.llm.texts import letter_runs, map_text_chunks

# Stop words for English, German, French and Spanish, one paragraph per language.
STOP_WORDS = """
a an and are as at be but by for from had has have he her his i in is it its not of on or she that
the their they this to was we were which will with you

als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nach
nicht sich sie sind und von war wie wird zu

à au aux avec ce cette dans de du elle en est et il je la le les mais ne nous ou par pas plus pour
que qui sont sur un une

al como con del el esta ha las lo los me más no o para pero por se su sus una y
"""


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[bytes] = frozenset(letter_runs(STOP_WORDS))


def _classify_block(block: Block, rules: BlockRules) -> str:
    """Label a block ``good``, ``bad``, or one of three ambiguous classes.

    These are ``short``, ``prose`` (near-good) and ``odd`` (long enough, but few stop words).
    """
    context = block.setting
    if context.furniture or (
        context.header and not (context.article and context.heading)
    ):
        return "bad"
    max_link_density = (
        rules.max_article_link_density if context.article else rules.max_link_density
    )
    if block.link_density > max_link_density:
        return "bad"
    if len(block.text) < rules.short_length:
        return "short"
    words = letter_runs(block.text)
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return "good"
    return "prose" if stop_density >= rules.low_stop_density else "odd"


def _resolve_by_neighbours(
    blocks: list[Block], labels: list[str], edge_label: str
) -> list[bool]:
    """Return a keep flag per block, using ``edge_label`` for the missing neighbour at either end.

    When its two neighbours disagree, an ambiguous block is kept if it is inside an article, shares
    the good neighbour's container, or is a heading above the good neighbour.
    """
    keep = [label == "good" for label in labels]
    for is_classified, run in groupby(
        range(len(blocks)), lambda i: labels[i] in ("good", "bad")
    ):
        if is_classified:
            continue
        run = list(run)
        neighbours = run[0] - 1, run[-1] + 1
        prev_good, next_good = (
            keep[i] if 0 <= i < len(keep) else edge_label == "good" for i in neighbours
        )
        good_containers = {
            blocks[i].setting.container
            for i in neighbours
            if 0 <= i < len(keep) and keep[i]
        }
        for i in run:
            context = blocks[i].setting
            keep_on_tie = (
                context.article
                or context.container in good_containers
                or (context.heading and next_good)
            )
            keep[i] = prev_good if prev_good == next_good else keep_on_tie
    return keep


def _extract_content(blocks: list[Block], rules: BlockRules) -> str:
    labelled = [(block, _classify_block(block, rules)) for block in blocks]
    article_blocks = [
        (b, label)
        for b, label in labelled
        if b.setting.article and not b.setting.furniture
    ]
    if any(label != "bad" for _, label in article_blocks):
        # The markup identifies an article, so consider only its blocks. Its lists, tables and code
        # are exempt from the stop-word threshold.
        labelled, edge_label, promoted = article_blocks, "good", ("prose", "odd")
    else:
        edge_label, promoted = "bad", (
            () if any(label == "good" for _, label in labelled) else ("prose",)
        )
    blocks = [block for block, _ in labelled]
    labels = ["good" if label in promoted else label for _, label in labelled]
    keep = _resolve_by_neighbours(blocks, labels, edge_label)
    return "\n\n".join(
        block.text for block, is_content in zip(blocks, keep) if is_content
    )


def _unmark_article_boilerplate(blocks: list[Block]) -> list[Block]:
    """Return the blocks sharing the article headline's boilerplate wrapper, with it cleared."""
    headlines = (
        b.setting for b in blocks if b.setting.article and b.setting.heading == 1
    )
    wrapper_offset = next((context.furniture for context in headlines), None)
    return [
        replace(block, setting=block.setting._replace(furniture=0))
        for block in blocks
        if block.setting.furniture == wrapper_offset
    ]


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's content blocks, separated by blank lines.

    Some sites wrap the whole page in a form, or in an element named after its sidebar. If no
    content is found, fall back to an article with a headline inside such a boilerplate element.
    """
    blocks = split_blocks(html.removeprefix("\ufeff"))
    return _extract_content(blocks, rules) or _extract_content(
        _unmark_article_boilerplate(blocks), rules
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and ``n_chars`` for each row's full ``html``.

    Null, empty or boilerplate-only HTML yields an empty string. Null ids and URLs pass through,
    and rows are not deduplicated. No shuffle is required.
    """
    text = map_text_chunks(
        lambda chunk: [main_text(html, rules) for html in chunk], "string", "html"
    )
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))
