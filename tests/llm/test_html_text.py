"""Test main-text extraction across HTML layouts. The pages defined here are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterline.llm.html_text import extract_main_text, extract_page_text
from musterline.llm.queries import page_texts
from tests.llm.support import make_dataframe, generate_prose, with_conflicting_columns
from tests.support.tables import assert_same_rows, load_rows, records

LONG, LONGER, CHATTER = (" ".join(generate_prose(n, n).split()) for n in (70, 90, 400))
LIST_HTML = "<ul><li>R&amp;D<li>a <b>b</b>c<br>d</ul>"
ARTICLE_HTML = f"<p>{LONG}<h2>Part&nbsp;two</h2><p>Yes.{LIST_HTML}<p>{LONGER}</p>"
EXPECTED_BLOCKS = ["Title", LONG, "Part two", "Yes.", "R&D", "a bc d", LONGER]
MENU_HTML = "<ul>" + "<li><a href='/'>A page, with a long name.</a>" * 30 + "</ul>"
HEAD_HTML = "<head><title>Site</title><style>p {}</style><script>write('</p><p>x')</script></head>"
LAYOUTS = {
    "marked": f"""{HEAD_HTML}<header><h1>Site</h1></header><nav>{MENU_HTML}</nav>
        <div class="cookieNotice"><p>{CHATTER}</div>
        <main><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}<div class="ad">Buy.</div></div>
        <section id="comments"><article><p>{CHATTER}</article></section></article></main>
        <aside><p>{CHATTER}</aside><form><label>Name.</label></form>
        <footer>Small print.</footer>""",
    "unmarked": f"""<div class="k">{MENU_HTML}</div><div class="l">Buy now, pay later.</div>
        <div class="m"><h1>Title</h1><div class="n">{ARTICLE_HTML}{MENU_HTML}</div><div class="o"><p>Nice!</div>
        </div><div class="p"><p>About us.<p>Made somewhere, by someone.</div>""",
    "wrapped": f"""<body class="has-sidebar"><form><div class="with-sidebar"><div><h1>Title</h1>
        {ARTICLE_HTML}<p hidden>Secret.<p style="display: none">Gone.</p><!-- <p>No.</p> --></div>
        <div class="sidebar">Elsewhere.</div></div></form>""",
    "table": f"""<table><tr><td class="a">{MENU_HTML}<p>Hello.
        <td class="b"><h1>Title</h1>{ARTICLE_HTML}</table>""",
}
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a href=x> </a> <script> <!-- <![x &# < y".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == EXPECTED_BLOCKS


def generate_non_semantic_page(rng):
    """Return a random page with no semantic tags or class names, and its article's text blocks."""
    use_classes = rng.random() < 0.6

    def random_text(min_words, max_words):
        return " ".join(
            generate_prose(rng.randint(min_words, max_words), rng.random()).split()
        )

    def div(class_id, *content):
        return f"<div{f' class=c{class_id}' * use_classes}>{''.join(content)}</div>"

    title, *paragraphs = [random_text(3, 9)] + [
        random_text(3, 120) for _ in range(rng.randint(2, 9))
    ]
    template = rng.choice(
        ["<p>{}</p>", "<p>{}", div(1, "{}"), div(1, "<p>{}"), "{}<br><br>"]
    )
    article = "".join(map(template.format, paragraphs))
    comments = [
        div(2, f"<p>{random_text(1, 2)}<p>{random_text(5, 50)}")
        for _ in range(rng.randint(0, 12))
    ]
    regions = [
        div(3, f"<h1>{title}</h1>", rng.choice([article, div(4, article)]))
        + div(5, *comments),
        div(6, f"<h3>{random_text(1, 3)}</h3><p>{random_text(10, 30)}", MENU_HTML),
        div(7, random_text(4, 15)),
    ]
    rng.shuffle(regions)
    table = "<table><tr>" + "".join(f"<td>{region}" for region in regions) + "</table>"
    main_html = rng.choice(["".join(regions), div(8, *regions), table])
    page = f"<body>{div(9, random_text(10, 25))}{div(10, MENU_HTML)}{main_html}{div(11, '<p>' + random_text(5, 20))}"
    return page, [title, *paragraphs]


def test_non_semantic_pages_are_extracted_with_high_precision_and_recall():
    correct_chars = extracted_chars = expected_chars = 0
    for seed in range(300):
        page, blocks = generate_non_semantic_page(Random(seed))
        extracted = extract_page_text(page).split("\n\n")
        correct_chars += sum(len(block) for block in extracted if block in blocks)
        extracted_chars = extracted_chars + sum(map(len, extracted))
        expected_chars = expected_chars + sum(map(len, blocks))
    assert correct_chars > 0.98 * max(extracted_chars, expected_chars)


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map(" ".join))
def test_whitespace_is_normalized_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text(page).split("\n\n")
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def to_expected_row(page):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in article.split("<p>")
        )
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        page_texts(spark, sample_dir),
        map(to_expected_row, load_rows(sample_dir, "pages")),
    )


def test_handles_edge_case_pages(spark):
    expected_by_html = {
        None: "",
        "": "",
        " just\ntext &lt; 🙂": "just text < 🙂",
        f"<nav>{MENU_HTML}</nav><footer>{LONG}</footer>": "",
        "<div>" * 20_000 + "deep": "deep",
        "<p>One more." * 30_000: "\n\n".join(["One more."] * 30_000),
        "<div class=a>Tie.</div><div class=b>Tie.</div>": "Tie.\n\nTie.",
    }
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, "pages", [(None, None, page) for page in expected_by_html] * 2
        ),
        "text",
    )
    assert [row["text"] for row in records(extract_main_text(pages_df))] == [
        *expected_by_html.values()
    ] * 2
