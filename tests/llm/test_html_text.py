"""All HTML pages and text in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from crossdock.llm import queries
from crossdock.llm.html_text import (
    STOP_WORDS,
    BlockRules,
    segment_html,
    extract_main_text,
    classify_blocks,
    select_main_blocks,
)
from crossdock.sources.literals import create_local_df

LONG_PARAGRAPH = (
    "The market opens at five, and the first of the lorries is there by then. " * 3
    + "It rains."
)
MEDIUM_PARAGRAPH = "Prices were a little higher than in the week before, as all of the buyers had feared."
KEYWORD_TEXT = "apples pears plums cherries " * 10 + "leeks"
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/news">News</a></div>'


def main_text(html: str) -> list[str]:
    return [block.text for block in select_main_blocks(segment_html(html))]


def test_first_pass_classifies_by_length_stop_words_and_links():
    html = f"<div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div><div>Short</div><div>{KEYWORD_TEXT}</div>"
    blocks = segment_html(f'{html}<div><a href="/">{LONG_PARAGRAPH}</a></div>')
    assert [label for _, label in classify_blocks(blocks)] == [
        "good",
        "likely",
        "short",
        "bad",
        "bad",
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f"<div>{LONG_PARAGRAPH}</div><div>Hm</div><div>No</div><div>{LONG_PARAGRAPH}</div>",
            [LONG_PARAGRAPH, "Hm", "No", LONG_PARAGRAPH],
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}<div>Log in</div>{NAV_LINKS_HTML}",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<div>Sale now</div><div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div>",
            [LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
        ),
        (
            f"<div>{LONG_PARAGRAPH}</div>{NAV_LINKS_HTML}<div>{MEDIUM_PARAGRAPH}</div>",
            [LONG_PARAGRAPH],
        ),
        (
            f"{NAV_LINKS_HTML}<h1>Title</h1><div><p>{LONG_PARAGRAPH}<p>End.</div><p>Contact",
            ["Title", LONG_PARAGRAPH, "End."],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Closed today.</p><p>&copy; Market</p>",
            ["Closed today."],
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p>{NAV_LINKS_HTML}<article>Teaser</article>",
            [LONG_PARAGRAPH],
        ),
        (NAV_LINKS_HTML, []),
    ],
)
def test_ambiguous_blocks_are_classified_by_neighbours(html, expected):
    assert main_text(html) == expected


def test_removes_tagged_boilerplate_even_if_it_resembles_prose():
    html = f"""<html><head><title>Tab</title><style>p {{}}</style></head><body class="has-sidebar">
        <header><h1>Site</h1></header><div id="cookieNotice">{LONG_PARAGRAPH}</div><div>{LONG_PARAGRAPH}</div>
        <article class="post tag-social"><header><h1>Title</h1><p>By someone</p></header>
        <p>{LONG_PARAGRAPH}<script>document.write("</p>")</script><span class="ad">Buy</span></p>
        <div class="ad-slot">{LONG_PARAGRAPH}</div><pre>x = 1</pre><aside>{LONG_PARAGRAPH}</aside><p>{KEYWORD_TEXT}</p>
        <p hidden>{LONG_PARAGRAPH}</p><p><a href="/more">Read this other story</a></p>
        <form><label>{MEDIUM_PARAGRAPH}</label></form>
        <section class="comments"><article><p>{LONG_PARAGRAPH}</p></article></section></article>
        <footer>{LONG_PARAGRAPH}</footer>"""
    assert main_text(html) == ["Title", LONG_PARAGRAPH, "x = 1", KEYWORD_TEXT]


RUSSIAN_PARAGRAPH = (
    "Рынок открывается в пять утра, и к этому часу на площади уже стоят машины. " * 3
    + "Всё."
)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            f'<article class="post comments-open"><p>{MEDIUM_PARAGRAPH}</article>',
            [MEDIUM_PARAGRAPH],
        ),
        (
            f'<div class="content-sidebar-wrap"><p>{LONG_PARAGRAPH}<aside>{LONG_PARAGRAPH}</aside></div>',
            [LONG_PARAGRAPH],
        ),
        (
            f'<div class="left-sidebar"><h1>Title</h1><p>{LONG_PARAGRAPH}</div>',
            ["Title", LONG_PARAGRAPH],
        ),
        (
            f'<div class="modal">{f"<p>{LONG_PARAGRAPH}" * 4}</div>',
            [LONG_PARAGRAPH] * 4,
        ),
        (f'<div class="modal"><p>{LONG_PARAGRAPH}</div>', []),
        (
            f'<h1>Title</h1><p>Hm.<div id="comments">{f"<p>{LONG_PARAGRAPH}" * 9}</div>',
            ["Title", "Hm."],
        ),
        (
            f"<form>{NAV_LINKS_HTML}<div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div></form>",
            [LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
        ),
        (
            f'<article>{LONG_PARAGRAPH}<section id="related-work"><h2>More</h2>',
            [LONG_PARAGRAPH, "More"],
        ),
        (
            f'<article><h2 id="social-impact">Impact</h2>{LONG_PARAGRAPH}',
            ["Impact", LONG_PARAGRAPH],
        ),
        (
            f"<article><header><h1>T</h1><p>{MEDIUM_PARAGRAPH}</header>{LONG_PARAGRAPH}",
            ["T", MEDIUM_PARAGRAPH, LONG_PARAGRAPH],
        ),
        (
            f"<article><h1>T</h1><nav>Contents{NAV_LINKS_HTML}</nav><p>{LONG_PARAGRAPH}",
            ["T", LONG_PARAGRAPH],
        ),
        (
            f"<p>{LONG_PARAGRAPH} Its sign is ©.</p>",
            [f"{LONG_PARAGRAPH} Its sign is ©."],
        ),
        (
            f"{NAV_LINKS_HTML}<div>{RUSSIAN_PARAGRAPH}</div>{NAV_LINKS_HTML}",
            [RUSSIAN_PARAGRAPH],
        ),
        (
            f'<h1>Title</h1><div class="entry">{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div>',
            ["Title", LONG_PARAGRAPH],
        ),
        (
            f"<article><h1>Title</h1></article><div>{LONG_PARAGRAPH * 4}</div>",
            ["Title", LONG_PARAGRAPH * 4],
        ),
    ],
)
def test_extracts_main_text_despite_misleading_markup(html, expected):
    assert main_text(html) == expected


def reference_main_text(blocks: list[tuple[str, bool]]) -> list[str]:
    """Apply both classification passes to ``(text, is_link)`` blocks with no other markup."""

    def classify(text: str, is_link: bool) -> str:
        words = re.findall(r"\w+", text.lower())
        density = sum(word in STOP_WORDS or len(word) <= 2 for word in words) / len(
            words
        )
        if is_link or len(text) >= 70 and density < 0.1:
            return "bad"
        if len(text) >= 200 and density >= 0.2:
            return "good"
        return "likely" if len(text) >= 70 else "short"

    labels = [classify(*block) for block in blocks]
    ambiguous_indices = [
        i for i, label in enumerate(labels) if label in ("likely", "short")
    ]
    if ambiguous_indices and "good" not in labels:
        labels[max(ambiguous_indices, key=lambda i: len(blocks[i][0]))] = "good"

    def count_good_neighbours(i: int) -> int:
        sides = (reversed(labels[:i]), labels[i + 1 :])
        return sum(
            next((x for x in side if x in ("good", "bad")), "") == "good"
            for side in sides
        )

    min_neighbours = {"good": 0, "likely": 1, "short": 2, "bad": 3}
    return [
        text
        for i, (text, _) in enumerate(blocks)
        if count_good_neighbours(i) >= min_neighbours[labels[i]]
    ]


def test_query_matches_two_pass_reference(spark, out):
    rng = random.Random(1)
    texts = [
        LONG_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        KEYWORD_TEXT,
        f"{KEYWORD_TEXT[:168]}{LONG_PARAGRAPH}",
    ]

    def make_block() -> tuple[str, bool]:
        words = rng.choice(texts).split()
        return " ".join(words[: rng.choice([2, 17, 34, 99])]), rng.random() < 0.2

    pages = [[make_block() for _ in range(rng.randrange(12))] for _ in range(500)]
    templates = "<div>{}</div>", '<div><a href="/">{}</a></div>'
    rows = [
        (i, "u", "".join(templates[is_link].format(text) for text, is_link in page))
        for i, page in enumerate(pages)
    ]
    pages_df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    pages_df.write.parquet(str(out / "pages.parquet"))
    actual = dict(queries.page_texts(spark, str(out))["page_id", "text"].collect())
    assert actual == {
        i: "\n".join(reference_main_text(page)) for i, page in enumerate(pages)
    }


def test_disabling_block_rules_changes_every_sample_page(spark, sample):
    lenient_rules = BlockRules(0, 0, 0, 0, most_links=1, most_links_in_article=1)
    texts_df = extract_main_text(queries.table(spark, sample, "pages"), lenient_rules)[
        "page_id", "text"
    ]
    assert texts_df.intersect(
        queries.page_texts(spark, sample)["page_id", "text"]
    ).isEmpty()


def test_handles_entities_whitespace_line_breaks_and_unclosed_tags():
    html = "<article><p> a&amp;amp;b\n &#x41;&nbsp;<b>bo<i>ld<br>same"
    html += "<br> <br>next<ul><li>1<li>2 < 3"
    assert main_text(html) == ["a&amp;b A bold same", "next", "1", "2 < 3"]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <li> <![ <!-- & &# a ' <article> </div> <br>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != "" for text in main_text("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}</p>" * 5000
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", LONG_PARAGRAPH),
        (2, "u", LONG_PARAGRAPH),
        (3, "u", nested_html),
    ]
    schema = "page_id bigint, url string, html string, text int"
    result_df = extract_main_text(create_local_df(spark, rows, schema)).select(
        "page_id", "url", "text"
    )
    expected_texts = [
        "",
        "",
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        "\n".join([LONG_PARAGRAPH] * 5000),
    ]
    assert Counter(result_df.collect()) == Counter(
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    )
    assert extract_main_text(create_local_df(spark, [], schema)).collect() == []


def extract_article_text(html: str) -> list[str]:
    article = html[html.index("<article>") : html.index("</article>")]
    fragments = (
        " ".join(unescape(fragment).split())
        for fragment in re.split("<[^>]*>", article)
    )
    return list(filter(None, fragments))


def test_query_extracts_sample_articles(spark, sample, sample_rows):
    pages = sample_rows("pages")
    texts = {
        (page["page_id"], page["url"]): "\n".join(extract_article_text(page["html"]))
        for page in pages
    }
    expected = {(*page_key, text, len(text)) for page_key, text in texts.items()}
    assert set(queries.page_texts(spark, sample).collect()) == expected


def test_block_rules_have_high_precision_and_recall_without_semantic_markup(
    sample_rows,
):
    extracted_chars = expected_chars = correct_chars = 0
    for page in sample_rows("pages"):
        generic_html = re.sub(
            r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page["html"]
        )
        extracted, expected = main_text(generic_html), extract_article_text(
            page["html"]
        )
        extracted_chars = extracted_chars + len("".join(extracted))
        expected_chars = expected_chars + len("".join(expected))
        correct_chars += sum(len(text) for text in extracted if text in expected)
    assert (
        correct_chars > 0.95 * expected_chars and correct_chars > 0.95 * extracted_chars
    )
