"""Tests for main text extraction and language identification. The pages, their comments and URLs are synthetic."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewatch.llm import language, queries
from casewatch.llm.corpus import SCHEMAS
from casewatch.llm.html_blocks import read_page
from casewatch.llm.language import fit_text_model, identify_languages
from casewatch.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import assert_rows_unchanged, documents, with_clashing_columns
from tests.support.datasets import collect_dicts, collect_sorted_tuples

ENGLISH = (
    "The river rose in the night, and by the morning it was at the doors of the old mill. "
    * 2
)
ENGLISH += "It was the end of a long summer for the town."
GERMAN = (
    "Der Fluss stieg in der Nacht, und am Morgen stand er vor den Türen der alten Mühle. "
    * 2
)
GERMAN += "Es war das Ende eines langen Sommers für die Stadt."
KEYWORDS = "cheap flights hotels insurance mortgages loans holidays cruises tickets rentals bargains"
NAV_LINKS_HTML = '<div><a href="/">Home</a> <a href="/news">News</a> <a href="/contact">Contact</a></div>'

MARKUP_FRAGMENTS = "<p> </p> </div> <article> </article> <header> </a> <br> <h1> <h2> <li> <td> <script> <!-- <![".split()
MARKUP_FRAGMENTS += ["<div class=ad>", "<span class=ad>", "<a href=x>"]


def extracted(markup):
    return extract_page_text(read_page(markup)).split("\n")


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], SCHEMAS["pages"]
    )


def test_block_heuristics_apply_without_semantic_markup():
    page = f"""{NAV_LINKS_HTML}<div>{KEYWORDS}</div>{NAV_LINKS_HTML}
        <div><h2>High water</h2><p>{ENGLISH}<p>Nobody slept.<p>{GERMAN}<p>The end.</div>
        <div>Follow us</div>{NAV_LINKS_HTML}<div>&copy; 2025 The Mill Press. {ENGLISH}</div>"""
    assert extracted(page) == [
        "High water",
        ENGLISH,
        "Nobody slept.",
        GERMAN,
        "The end.",
    ]


def test_short_block_is_classified_by_adjacent_blocks():
    assert extracted(f"<p>{ENGLISH}</p><div>Short</div><p>{GERMAN}</p>") == [
        ENGLISH,
        "Short",
        GERMAN,
    ]
    assert extracted(
        f"<p>{ENGLISH}</p>{NAV_LINKS_HTML}<div>Short</div>{NAV_LINKS_HTML}"
    ) == [ENGLISH]
    assert extracted(
        f"{NAV_LINKS_HTML}<h2>Above</h2><p>{ENGLISH}</p><h2>Below</h2>{NAV_LINKS_HTML}"
    ) == ["Above", ENGLISH]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><p>{}</aside>",
        "<footer>{}</footer>",
        "<form><label>{}</label><input></form>",
        '<div class="cookieNotice">{}</div>',
        '<div id="ad-slot-3"><p>{}</p></div>',
        '<p><span class="advert">{}</span></p>',
        '<section class="comments"><p>{}</p></section>',
        "<section><h3>2 Comments</h3><div><p>{}</p></div></section>",
        "<article>{}</article>",
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}</p>',
        '<script>document.write("</p>{}")</script>',
        "<!-- <p>{} -->",
    ],
)
def test_removes_boilerplate_containing_prose(furniture):
    boilerplate = furniture.format(GERMAN)
    page = f"<body><article><h1>Title</h1><p>{ENGLISH}</p>{boilerplate}<p>Last words.</p></article>{boilerplate}"
    assert extracted(page) == ["Title", ENGLISH, "Last words."]


def test_keeps_wrapped_content_and_drops_teaser_article():
    wrapped = f'<form><div class="content-sidebar"><h1>Title</h1><p>{ENGLISH}</p></div></form>'
    assert extracted(wrapped) == ["Title", ENGLISH]
    assert extracted(
        f"<div><p>{ENGLISH}</p></div>{NAV_LINKS_HTML}<article>Read next</article>"
    ) == [ENGLISH]


def test_keeps_prose_next_to_title_container_unless_marked_as_comments():
    story = f'<div class="a1"><h1>Title</h1><p>{ENGLISH}<p>More.</div>'
    assert extracted(
        f'{story}<div class="comments"><div>Ann<p>{GERMAN}</div></div>'
    ) == ["Title", ENGLISH, "More."]
    assert extracted(f'{story}<div class="b2"><div>Ann<p>Well said.</div></div>') == [
        "Title",
        ENGLISH,
        "More.",
    ]
    unmarked_page = f'{story}<div class="b2"><div>Ann<p>{GERMAN}</div></div>'
    assert extracted(unmarked_page) == ["Title", ENGLISH, "More.", "Ann", GERMAN]
    assert extracted(f'{story}<div class="a1"><p>{GERMAN}</div>') == [
        "Title",
        ENGLISH,
        "More.",
        GERMAN,
    ]


@pytest.mark.parametrize("head", ["div", "article", "main"])
@pytest.mark.parametrize("body", ["div", "article"])
@pytest.mark.parametrize("paragraphs", [2, 9])
def test_extracts_article_split_across_title_and_body_containers(
    head, body, paragraphs
):
    page = f"{NAV_LINKS_HTML}<{head} class=intro><h1>Title</h1><p>By Ann</p><p>{ENGLISH}</p></{head}>"
    page += f"<{body} class=text>{f'<p>{GERMAN}</p>' * paragraphs}</{body}><div>{KEYWORDS}</div>{NAV_LINKS_HTML}"
    assert extracted(page) == ["Title", "By Ann", ENGLISH] + [GERMAN] * paragraphs


def test_keeps_container_of_short_paragraphs_in_split_article():
    page = (
        NAV_LINKS_HTML
        + "<div class=intro><h1>Title</h1><p>{}</div><div class=text><p>{}<p>The end.</div>"
        + NAV_LINKS_HTML
    )
    assert extracted(page.format("A flood.", ENGLISH)) == [
        "Title",
        "A flood.",
        ENGLISH,
        "The end.",
    ]
    assert extracted(page.format(ENGLISH, "A flood.")) == [
        "Title",
        ENGLISH,
        "A flood.",
        "The end.",
    ]


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize(
    "unnamed",
    [
        f"<div>{KEYWORDS}</div>",
        f"{NAV_LINKS_HTML}<p>Buy now</p>{NAV_LINKS_HTML}",
        f"{NAV_LINKS_HTML}<p>This is a notice that we have for you, and it is on all of the pages of the site.</p>{NAV_LINKS_HTML}",
        '<p>Read also: <a href="/x">The old mill</a></p>',
    ],
)
def test_block_heuristics_apply_inside_semantic_markup(tag, unnamed):
    page = f"<{tag}><h1>Title</h1><p>{ENGLISH}</p>{unnamed}<p>{GERMAN}</p><div>Follow us</div>{NAV_LINKS_HTML}</{tag}>"
    assert extracted(page) == ["Title", ENGLISH, GERMAN]


def test_keeps_title_and_consecutive_short_paragraphs_next_to_links():
    sentence = ENGLISH.partition(".")[0]
    page = f"<article><h1>Title</h1>{NAV_LINKS_HTML}<p>{ENGLISH}</p>{NAV_LINKS_HTML}{f'<p>{sentence}</p>' * 3}{NAV_LINKS_HTML}</article>"
    assert extracted(page) == ["Title", ENGLISH, sentence, sentence, sentence]


@pytest.mark.parametrize("tag", ["p", "div"])
def test_extracts_article_in_language_without_stop_word_list(tag):
    russian = " ".join(
        ["Ночью река поднялась, и утром вода стояла у дверей старой мельницы."] * 2
    )
    page = f"<article><h1>Паводок</h1><{tag}>{russian}</{tag}>{NAV_LINKS_HTML}<{tag}>{russian}</{tag}></article>"
    assert extracted(page) == ["Паводок", russian, russian]


def test_extracts_text_from_layout_table():
    page = f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ENGLISH}<br><br>More.<td>{KEYWORDS}<tr><td>Imprint</table>"
    assert extracted(page) == ["Title", ENGLISH, "More."]


def test_handles_html_entities_whitespace_and_line_breaks():
    page = "<article><header><h1>A&amp;B</h1><p>By me</header>"
    page += "<p> x&nbsp;&lt;y&#62;\n <b>bo</b>ld<br>on<br> <br>&#x1F600;"
    assert extracted(page) == ["A&B", "x <y> bold on", "\U0001f600"]


def test_handles_deeply_nested_long_and_truncated_markup():
    assert (
        extracted("<div>" * 20_000 + f"<p>{ENGLISH}" * 5000 + '<a href="cut')
        == [ENGLISH] * 5000
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, ENGLISH, "Comments"]) | st.text(max_size=4),
        max_size=20,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    assert all(line == " ".join(line.split()) for line in extracted(" ".join(parts)))


def test_extracts_article_from_every_corpus_page(spark, corpus):
    expected = []
    for page in corpus["pages"]:
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(queries.page_texts(spark, corpus.folder)) == sorted(
        expected
    )


def test_pages_without_content_yield_empty_text(spark):
    pages = make_pages_df(
        spark,
        [(None, None), ("x", ""), ("y", NAV_LINKS_HTML), ("z", "<title>Only</title>")],
    )
    pages = with_clashing_columns(pages.union(pages))
    rows = collect_dicts(extract_main_text(pages.selectExpr("*", "1 AS text")))
    assert_rows_unchanged(rows, pages)
    assert {row["text"] for row in rows} == {""}
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


@pytest.fixture(scope="module")
def text_model(spark):
    rows = [(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, "Le fleuve est monté.", "fr")]
    rows += [(4, GERMAN, None), (5, None, "en")]
    return fit_text_model(with_clashing_columns(documents(spark, rows)))


def test_language_identification_falls_back_to_weaker_signals(spark, text_model):
    background_pages = [
        ("https://news.mill.example/", f"<html lang=en><p>{ENGLISH}")
    ] * 90
    background_pages += [
        ("https://de.mill.example/", f"<html lang=de><p>{GERMAN}")
    ] * 30
    background_pages += [("https://a.fluss.example/", f"<p>{GERMAN}")] * 30
    cases = [
        ("https://news.mill.example/", f"<html lang=en><p>{GERMAN}", "de"),
        ("https://other.example/", "<html lang=DE-at><p>123", "de"),
        (
            "https://other.example/",
            '<meta http-equiv="Content-Language" content="de"><p>123',
            "de",
        ),
        ("https://user@DE.mill.example:8080/x", "<p>123", "de"),
        ("https://new.fluss.example/", "<html lang=xx><p>123", "de"),
        ("https://new.mill.example/", None, "en"),
        ("https://example.fr/", "", "fr"),
        (None, None, "en"),
    ]
    pages = with_clashing_columns(
        make_pages_df(spark, [case[:2] for case in cases] + background_pages)
    )
    rows = collect_dicts(
        identify_languages(
            pages.selectExpr("*", "1 AS host", "2 AS language"), text_model
        )
    )
    assert_rows_unchanged(rows, pages.drop("html"))
    rows.sort(key=lambda row: row["page_id"])
    assert [row["language"] for row in rows[: len(cases)]] == [
        case[2] for case in cases
    ]
    assert rows[len(cases) - 1]["confidence"] < 0.7 < 0.99 < rows[-1]["confidence"] <= 1


def test_log_likelihoods_are_independent_of_batch(text_model):
    texts = ["", "a", GERMAN, "the", ENGLISH]
    batch_scores = text_model.log_likelihoods(pa.array(texts))
    assert all(
        (text_model.log_likelihoods(pa.array([text])) == row).all()
        for text, row in zip(texts, batch_scores)
    )


def test_language_accuracy_on_held_out_texts(spark, corpus):
    model = fit_text_model(corpus.frame(spark, "documents").where("doc_id % 2 = 0"))
    test_rows = [row for row in corpus["documents"] if row["doc_id"] % 2]
    predictions = model.log_likelihoods(
        pa.array([row["text"] for row in test_rows])
    ).argmax(axis=1)
    assert sum(
        model.languages[i] == row["lang"] for i, row in zip(predictions, test_rows)
    ) >= 0.97 * len(test_rows)


def test_corpus_page_language_matches_url_path(spark, corpus):
    rows = collect_dicts(queries.page_languages(spark, corpus.folder))
    assert len(rows) == len(corpus["pages"])
    assert sum(
        row["language"] == row["url"].split("/")[3] for row in rows
    ) >= 0.99 * len(rows)


def test_empty_input_and_too_many_languages(spark, monkeypatch):
    model = fit_text_model(documents(spark, []))
    assert identify_languages(make_pages_df(spark, []), model).isEmpty()
    assert collect_sorted_tuples(
        identify_languages(make_pages_df(spark, [("x", "y")]), model).select("language")
    ) == [("und",)]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_text_model(documents(spark, [(1, "a", "en"), (2, "b", "de")]))
