import itertools
import random
import re

import pytest

from playmart.llm import extraction
from playmart.llm.extraction import extract_main_text, main_text, text_regions
from tests.llm.corpus import (
    create_df,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 50)
ASIDE = generate_text(3, 40)
MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(9))

# Synthetic pages, some with intentionally malformed HTML.
PAGES = {
    "declared article": (
        f"<title>Site</title><script>var s = '</p><p>{ASIDE}';</script><nav><ul>{MENU}</ul></nav>"
        f"<div>{ASIDE}</div><article><header><h1>Title</h1></header><p><b>{FIRST}<br>"
        f"<div class='inline-ad'>Buy!</div><p>{SECOND}</p><p>End.<section id=comments><article>"
        f"<p>{ASIDE}</article></section></article><footer>&copy; Site</footer>",
        ["Title", FIRST, SECOND, "End."],
    ),
    "only anonymous divs": (
        f"<body><div><div>Site name</div></div><div><ul>{MENU}</ul></div><div><h2>Title</h2>"
        f"<div>{FIRST}</div><div>Short.</div><div>{SECOND}</div></div><div><div><div>"
        f"{generate_text(4, 14)}</div></div></div><div><a href=/a>About</a> | <a href=/b>Terms</a></div>",
        ["Title", FIRST, "Short.", SECOND],
    ),
    "loose text beside paragraphs": (
        f"<div>{generate_text(5, 9)}</div><div><h1>Title</h1><p><b>{FIRST}</b></p><div>Quote.</div>"
        f"<p>{SECOND}</p></div><div>{generate_text(6, 14)}</div>",
        ["Title", FIRST, "Quote.", SECOND],
    ),
    "furniture by class": (
        f"<div class='siteHeader'>{ASIDE}</div><div class='cookie-notice'>{ASIDE}</div><table><tr>"
        f"<td class=sidebar>{ASIDE}<td><p>{FIRST}<p>{SECOND}</table><form><label>Mail</label>"
        f"<textarea><p>{ASIDE}</textarea></form><div class='comment-list'><p>{ASIDE}</p></div>",
        [FIRST, SECOND],
    ),
    "wrappers with misleading names": (
        f"<body class=has-sidebar><form><div class=with-comments><h1>Title</h1>"
        f"<p>{FIRST}</div></form>",
        ["Title", FIRST],
    ),
    "a furniture word in the article's class": (
        f"<article class='post tag-social'><h2>Title</h2><p>{FIRST}</article><div>Imprint</div>",
        ["Title", FIRST],
    ),
    "an article named like furniture, under its headline": (
        f"<h1>Title</h1><article class='social-post has-comments'><p>{FIRST}<p>{SECOND}</article>"
        f"<div id=comments><div class=comment>{ASIDE * 9}</div></div>",
        ["Title", FIRST, SECOND],
    ),
    "a teaser is the only article element": (
        f"<div><h2>Title</h2><div>{FIRST}</div><div>{SECOND}</div></div>"
        f"<article><h3>Read next</h3><p>{ASIDE}</article>",
        ["Title", FIRST, SECOND],
    ),
    "a form around the page": (
        f"Skip<form><ul>{MENU}</ul><div><div><h2>Title</h2><p>{FIRST}</div></div></form>",
        ["Title", FIRST],
    ),
    "a main element around everything": (
        "<main><div><a href=/>Home</a> | <a href=/n>News</a></div>"
        f"<h1>Title</h1><p>{FIRST}<p>{SECOND}<p>Site 2025. All rights reserved.</main>",
        ["Title", FIRST, SECOND],
    ),
    "short paragraphs after adverts": (
        f"<div><p>{FIRST}<p>{SECOND}</p><div class=ad><div><p>{ASIDE}</div></div><p>So.</p>"
        "<div><div><div>Buy now!</div></div></div><p>End.</p></div>",
        [FIRST, SECOND, "So.", "End."],
    ),
    "deeply wrapped sections": (
        "".join(
            f"<section><div><div><p>{text}</div></div></section>"
            for text in (FIRST, "End.")
        ),
        [FIRST, "End."],
    ),
    "references and white space": (
        "<ARTICLE><P title='a>b'>\n a&amp;b &lt;i&gt;\t&#233;&#x1F3B5; 1 < 2 un<i>bro</i>ken<br>x "
        "<!-- <p>no</p> --><span hidden>no</span>y<br> <br>z &amp;amp;</ARTICLE>",
        ["a&b <i> é🎵 1 < 2 unbroken x y", "z &amp;"],
    ),
    "one word": (
        "<div class=ad>Buy now</div><article><h1>A.</h1><p>A.</p></article>",
        ["A.", "A."],
    ),
    "no markup": ("Just text", ["Just text"]),
    "no article": (f"<nav>{MENU}</nav><footer>{ASIDE}</footer>", []),
    "cut off": (f"<p>{FIRST}</p></div></b><p>{SECOND}<a href='x", [FIRST, SECOND]),
    "absurd number": (f"<p>&#{'9' * 5000};", ["�"]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    page, paragraphs = PAGES[name]
    assert main_text(page) == "\n\n".join(paragraphs)


def test_line_blocks_find_articles_without_semantic_markup(data_root):
    pages = read_column(data_root / "sf0.01", "pages", "html")
    tag_pattern = re.compile(r"<(/?)(nav|article|footer|div)\b[^>]*>")
    plain_div_pages = (tag_pattern.sub(r"<\1div>", page) for page in pages)
    pairs = list(zip(map(main_text, pages), map(main_text, plain_div_pages)))
    assert sum(expected in actual for expected, actual in pairs) > 0.99 * len(pages)
    assert sum(expected == actual for expected, actual in pairs) > 0.97 * len(pages)


def test_disabling_region_detection_changes_output_for_every_page(
    data_root, monkeypatch
):
    pages = read_column(data_root / "sf0.01", "pages", "html")
    articles = list(map(main_text, pages))
    monkeypatch.setattr(
        extraction, "text_regions", lambda lengths, _: [(0, len(lengths), sum(lengths))]
    )
    assert not any(main_text(page) == article for page, article in zip(pages, articles))


@pytest.mark.parametrize("window", [1, 3, 5])
def test_regions_match_brute_force_window_sums(window):
    rng = random.Random(window)
    for num_lines in range(200):
        lengths = rng.choices([0, 0, 0, 0, 1, 30, 400], k=num_lines)
        window_sums = enumerate(
            sum(lengths[line : line + window]) for line in range(num_lines)
        )
        runs = [
            list(run)
            for has_text, run in itertools.groupby(window_sums, lambda s: s[1] > 0)
            if has_text
        ]
        expected = [
            (run[0][0], run[-1][0] + 1, max(total for _, total in run)) for run in runs
        ]
        assert list(text_regions(lengths, window)) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "<", "</x>", "<a b=\"'>", "<p><b>"]
)
def test_pathological_markup_is_parsed_in_linear_time(unit):
    assert main_text(f"<p>{FIRST}</p>" + unit * 50_000).startswith(FIRST)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_html = f"<p>{FIRST}</p>" * 10_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (3, "u", long_html),
    ]
    pages_df = with_conflicting_columns(create_df(spark, rows, "pages")).selectExpr(
        "*", "1 AS text"
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [
            (1, ""),
            (2, ""),
            (None, "a"),
            (None, "a"),
            (3, "\n\n".join([FIRST] * 10_000)),
        ],
    )
    assert extract_main_text(create_df(spark, [], "pages")).collect() == []
