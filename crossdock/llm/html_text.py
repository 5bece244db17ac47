"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass labels each block by its length, stop word density and link density. The second
resolves uncertain blocks from the nearest good or bad block on each side
(Pomikalek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011).

Adverts and comments can read like prose, and articles can contain tables and code, so markup hints
about a region's role are used to adjust the classification thresholds. A hint is only trusted when
the same three features support it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossdock.llm.batches import iter_text_slices
from crossdock.llm.frames import Batches, map_batches, text_bytes
from crossdock.operators.partitions import repartition_if_small

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she so that the their there they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der die ein eine einen er es für hat ich im ist
    mit nach nicht noch oder sich sie sind und von war wie wir wird zu
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui sa se son sont sur un une vous à
    al como con del el este las lo los más no para pero por su sus una y ya
    """.split())

# Block-level elements, void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset("""
    audio button canvas iframe noscript object script select style svg template textarea title
    video
    """.split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | {
    "p": _BLOCK_TAGS
}

# Tags and class, id or role keywords that identify boilerplate, menus or the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer footer masthead modal newsletter notice
    popup promo related replies reply share sidebar signup social sponsor sponsored subscribe widget
    """.split())
_MENU_WORDS = frozenset(
    "breadcrumb breadcrumbs menu nav navbar navigation pagination".split()
)
# Layout terms. A keyword followed by any other word, as in "related-work", is treated as a topic.
_LAYOUT_WORDS = frozenset("""
    area articles bar block body bottom box buttons column container form inner item items left
    links list outer page panel posts right section site slot stories text thread top unit wrap
    wrapper
    """.split())
_ARTICLE_WORDS = frozenset("article entry main post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers like "has-sidebar" and "tag-social" describe nearby or nested content, not a role.
_MODIFIER_NAME_PATTERN = re.compile(r"\S*(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")

_WORD_PATTERN = re.compile(r"\w+")
# Scripts that are written without spaces: Thai, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"[฀-๿぀-ヿ一-鿿]")

# The first code point after the Latin alphabets.
_FIRST_NON_LATIN_CHAR = "\u0370"

# Page zones. BESIDE is a menu or anything outside a trusted article, FURNITURE is boilerplate, and
# UNSEEN is content that is not rendered.
PAGE, ARTICLE, TITLE, BESIDE, FORM, FURNITURE, UNSEEN = range(7)
GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters, and densities range from 0 to 1.

    Prose outside a marked-up article must be ``against_markup`` times as long to be labelled good.
    To support languages without a stop word list, words of up to ``short_word`` letters (one more
    in non-Latin scripts) also count as stop words.
    """

    short_length: int = 70
    long_length: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    most_links: float = 0.33
    most_links_in_article: float = 0.66
    against_markup: float = 4
    stop_words: Collection[str] = STOP_WORDS
    short_word: int = 2


@dataclass(eq=False)
class Region:
    """An element whose markup implies a ``zone``, linked to its nearest enclosing region."""

    zone: int
    outer: Region | None


class _Element(NamedTuple):
    tag: str
    region: Region
    in_link: bool
    # Stack index and unique id of the innermost block element.
    block_depth: int
    block_no: int


class Block(NamedTuple):
    text: str
    link_density: float
    tag: str
    parent: int
    region: Region
    zone: int = PAGE


class _Segmenter(HTMLParser):
    """Split a page into blocks at block-level elements and at two consecutive line breaks."""

    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.blocks: list[Block] = []
        self._stack = [_Element("", Region(PAGE, None), False, 0, 0)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_length = self._elements = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                self._stack[self._stack[-1].block_depth].tag, ()
            ):
                self._close_from(self._stack[-1].block_depth)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        self._elements += 1
        block_ref = (
            (len(self._stack), self._elements) if tag in _BLOCK_TAGS else parent[3:]
        )
        attributes = dict(attrs)
        in_link = parent.in_link or tag == "a" and "href" in attributes
        region = parent.region
        if (
            region.zone != UNSEEN
            and (zone := _infer_zone_from_markup(tag, attributes)) != PAGE
        ):
            region = Region(zone, region)
        self._stack.append(_Element(tag, region, in_link, *block_ref))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            if depth <= self._stack[-1].block_depth:
                self.end_block()
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        is_inline = element.region is not self._stack[element.block_depth].region
        if element.region.zone != UNSEEN and not (
            is_inline and element.region.zone == FURNITURE
        ):
            self._parts.append(data)
            self._link_length += len(" ".join(data.split())) if element.in_link else 0
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            depth = self._stack[-1].block_depth
            element = self._stack[depth]
            parent = self._stack[max(depth - 1, 0)]
            link_density = self._link_length / len(text)
            self.blocks.append(
                Block(text, link_density, element.tag, parent.block_no, element.region)
            )
        self._parts, self._link_length, self._after_break = [], 0, False

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1


def _infer_zone_from_markup(tag: str, attributes: dict[str, str | None]) -> int:
    """Infer an element's zone from its own tag and attributes, defaulting to PAGE."""
    if tag in _NON_CONTENT_TAGS:
        return UNSEEN
    names: list[list[str]] = []
    if attributes and tag not in ("html", "body"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        if "hidden" in attributes or "display:none" in style:
            return UNSEEN
        # Ignore heading ids, which are generated from the heading text.
        attr_keys = "class", "role", "itemprop", "" if tag in _HEADING_TAGS else "id"
        attr_text = _MODIFIER_NAME_PATTERN.sub(
            "", " ".join(filter(None, map(attributes.get, attr_keys)))
        )
        names = [
            [*map(str.lower, _NAME_TOKEN_PATTERN.findall(name))] or [""]
            for name in attr_text.split()
        ]

    def matches_keywords(keywords: frozenset[str]) -> bool:
        return any(
            n[-1] in keywords or set() < set(n) - _LAYOUT_WORDS <= keywords
            for n in names
        )

    if tag == "main":
        return ARTICLE
    if tag in _BOILERPLATE_TAGS or matches_keywords(_BOILERPLATE_WORDS):
        return FURNITURE
    if tag in _MENU_WORDS or matches_keywords(_MENU_WORDS):
        return BESIDE
    if tag == "header" or matches_keywords(frozenset({"header"})):
        return TITLE
    if tag == "form":
        return FORM
    is_article = tag == "article" or not all(map(_ARTICLE_WORDS.isdisjoint, names))
    return ARTICLE if is_article else PAGE


def segment_html(html: str) -> list[Block]:
    segmenter = _Segmenter()
    # Some HTMLParser versions fail on unknown marked sections, which browsers treat as comments.
    segmenter.feed(html.replace("<![", "<! ["))
    segmenter.close()
    segmenter.end_block()
    return segmenter.blocks


def _stop_word_density(text: str, rules: BlockRules) -> float:
    if 2 * len(_UNSPACED_SCRIPT_PATTERN.findall(text)) > len(text):
        return 1.0
    words = _WORD_PATTERN.findall(text.lower())
    stop_words = rules.stop_words
    max_len = rules.short_word
    matches = (
        w in stop_words
        or len(w) <= max_len + (w >= _FIRST_NON_LATIN_CHAR)
        and w.isalpha()
        for w in words
    )
    return sum(matches) / max(len(words), 1)


def _classify_block(block: Block, stop_word_density: float, rules: BlockRules) -> str:
    length = len(block.text)
    zone = block.zone
    is_heading = block.tag in _HEADING_TAGS
    in_article = zone in (ARTICLE, TITLE)
    max_link_density = rules.most_links_in_article if in_article else rules.most_links
    is_headline = in_article and block.tag == "h1"
    if zone == FURNITURE or block.link_density > max_link_density and not is_headline:
        return BAD
    long_length = rules.long_length * (rules.against_markup if zone == BESIDE else 1)
    is_long = length >= (rules.short_length if in_article else long_length)
    if is_long and stop_word_density >= rules.many_stop_words:
        return GOOD
    if "©" in block.text and not in_article:
        return BAD
    if length < rules.short_length:
        return BAD if zone == TITLE and not is_heading else SHORT
    if zone == BESIDE and not is_heading:
        return BAD
    if stop_word_density >= rules.some_stop_words:
        return LIKELY
    return SHORT if in_article or is_heading or block.tag in ("p", "pre", "li") else BAD


def classify_blocks(
    blocks: list[Block], rules: BlockRules = BlockRules()
) -> list[tuple[Block, str]]:
    """Assign each block a zone and a label: GOOD, BAD, or the uncertain LIKELY or SHORT."""
    densities = [
        (
            _stop_word_density(block.text, rules)
            if len(block.text) >= rules.short_length
            else 0
        )
        for block in blocks
    ]
    base_labels = (_classify_block(*pair, rules) for pair in zip(blocks, densities))
    prose_lengths = [
        len(block.text) * (label in (GOOD, LIKELY))
        for block, label in zip(blocks, base_labels)
    ]
    zoned = zip(_assign_zones(blocks, prose_lengths, rules), densities)
    return [(block, _classify_block(block, density, rules)) for block, density in zoned]


def _assign_zones(
    blocks: list[Block], prose_lengths: list[int], rules: BlockRules
) -> list[Block]:
    """Assign each block a zone from the enclosing markup hints that ``prose_lengths`` supports."""
    zones: dict[Region | None, int] = {None: PAGE}
    for region, is_overridden in _evaluate_regions(blocks, prose_lengths, rules):
        zone = region.zone
        parent_zone = zones[region.outer]
        in_article = parent_zone in (ARTICLE, TITLE)
        if is_overridden or parent_zone in (FURNITURE, BESIDE) and zone != FURNITURE:
            zone = parent_zone
        elif zone in (FORM, BESIDE if in_article else TITLE):
            zone = FURNITURE
        zones[region] = TITLE if (zone, parent_zone) == (ARTICLE, TITLE) else zone

    # Trust article markup only if it holds the headline or most of the prose, to rule out teasers.
    article_blocks = [
        block for block in blocks if zones[block.region] in (ARTICLE, TITLE)
    ]
    article_length = sum(
        len(b.text)
        for b in article_blocks
        if b.link_density <= rules.most_links_in_article
    )
    outside_length = sum(
        length
        for block, length in zip(blocks, prose_lengths)
        if zones[block.region] == PAGE
    )
    is_trusted = article_length > outside_length or any(
        block.tag == "h1" for block in article_blocks
    )
    overrides = {PAGE: BESIDE} if is_trusted else {ARTICLE: PAGE, TITLE: PAGE}
    return [
        b._replace(zone=overrides.get(zones[b.region], zones[b.region])) for b in blocks
    ]


def _evaluate_regions(
    blocks: list[Block], prose_lengths: list[int], rules: BlockRules
) -> Iterator[tuple[Region, bool]]:
    """Yield each region, outermost first, and whether its content overrides its markup hint.

    A region is not boilerplate if it contains most of the page's prose and all of its headlines,
    or, on a page without a headline, all of the prose and enough of it for an article. Forms have a
    lower threshold because they often wrap entire pages.
    """
    region_lengths: dict[Region, int] = {}
    headline_counts: Counter[Region] = Counter()
    for block, length in zip(blocks, prose_lengths):
        unvisited, region = [], block.region
        while region and region not in region_lengths:
            unvisited.append(region)
            region = region.outer
        region_lengths |= dict.fromkeys(reversed(unvisited), 0)
        region_lengths[block.region] += length
        headline_counts[block.region] += block.tag == "h1"
    total_length = sum(prose_lengths)
    total_headlines = headline_counts.total()
    for region in reversed(region_lengths):
        if region.outer:
            region_lengths[region.outer] += region_lengths[region]
            headline_counts[region.outer] += headline_counts[region]
    for region, length in region_lengths.items():
        if region.zone == FORM:
            is_article = length >= rules.long_length or headline_counts[region] > 0
        elif total_headlines:
            is_article = headline_counts[region] == total_headlines
        else:
            is_article = (
                length == total_length >= rules.long_length * rules.against_markup
            )
        yield region, region.zone in (
            BESIDE,
            FORM,
            FURNITURE,
        ) and is_article and 2 * length > total_length


def _find_good_neighbours(
    labels: list[str], indices: Iterable[int]
) -> dict[int, int | None]:
    """Map each index to the last GOOD index visited before it, or None if a BAD one intervenes."""
    neighbours, last_good = {}, None
    for i in indices:
        neighbours[i] = last_good
        if labels[i] in (GOOD, BAD):
            last_good = i if labels[i] == GOOD else None
    return neighbours


def select_blocks_by_context(labelled_blocks: list[tuple[Block, str]]) -> list[Block]:
    """Return the good blocks and the uncertain blocks that inherit that label from neighbours.

    An uncertain block needs good neighbours on both sides. One is enough if the block is likely
    prose, is inside the article, is that neighbour's sibling, or is a heading above it. In the
    BESIDE zone, it is kept only if it supplies the article's missing headline. Boilerplate and
    link-heavy blocks within an article are skipped when finding neighbours. If no block is good,
    the longest uncertain block is treated as good.
    """
    context = [
        (b, label)
        for b, label in labelled_blocks
        if label != BAD or b.zone in (PAGE, BESIDE)
    ]
    blocks = [block for block, _ in context]
    labels = [label for _, label in context]
    indices = range(len(blocks))
    candidates = [i for i in indices if labels[i] != BAD and blocks[i].zone != BESIDE]
    if candidates and all(labels[i] != GOOD for i in candidates):
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = GOOD
    has_headline = any(blocks[i].tag == "h1" for i in candidates)
    prev_good = _find_good_neighbours(labels, indices)
    next_good = _find_good_neighbours(labels, reversed(indices))

    def should_keep(i: int) -> bool:
        block, label = blocks[i], labels[i]
        if label in (GOOD, BAD):
            return label == GOOD
        good_neighbours = [
            blocks[j] for j in (prev_good[i], next_good[i]) if j is not None
        ]
        is_content_heading = block.tag in _HEADING_TAGS and next_good[i] is not None
        if block.zone == BESIDE:
            return is_content_heading and block.tag == "h1" and not has_headline
        if len(good_neighbours) != 1:
            return bool(good_neighbours)
        is_sibling = block.parent == good_neighbours[0].parent and block.tag != "div"
        return label == LIKELY or block.zone != PAGE or is_content_heading or is_sibling

    return [blocks[i] for i in indices if should_keep(i)]


def select_main_blocks(
    blocks: list[Block], rules: BlockRules = BlockRules()
) -> list[Block]:
    return select_blocks_by_context(classify_blocks(blocks, rules))


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_blocks`` and ``n_kept_blocks`` per page.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. The entire ``html`` is parsed, however long or malformed. Null
    or empty pages, and pages without main text, produce an empty string. Null ids and URLs are
    passed through, duplicate rows are preserved, extra columns are ignored, and empty input returns
    no rows. No shuffle is required.
    """

    def extract_page(html: bytes) -> tuple[str, int, int]:
        blocks = segment_html(html.decode(errors="replace"))
        main_blocks = select_main_blocks(blocks, rules)
        return (
            "\n".join(block.text for block in main_blocks),
            len(blocks),
            len(main_blocks),
        )

    def extract_batches(batches: Batches) -> Iterator[list]:
        for batch in iter_text_slices(batches):
            results = map(extract_page, batch["text"].to_pylist())
            yield [batch["page_id"], batch["url"], *map(list, zip(*results))]

    columns = (
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_bytes("html"),
    )
    schema = {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    schema |= {"n_blocks": pa.int32(), "n_kept_blocks": pa.int32()}
    return map_batches(
        repartition_if_small(pages.select(*columns)), extract_batches, schema
    )
