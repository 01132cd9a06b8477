"""Main text of pages with broken, deep or unusual markup. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from strata.llm.main_text import main_text

PROSE = "A paragraph of the article with many words in it to read, and then some more."


def test_a_form_around_the_page_keeps_the_article():
    login = "<form><label>Your name</label><input name=a><button>Send</button></form>"
    article = f"<article><h1>Title</h1><p>{PROSE}</p><p>{PROSE}</p>{login}</article>"
    assert main_text(f"<body><form action=/page><nav><a href=a>Home</a></nav>{article}</form>") == f"Title\n{PROSE}\n{PROSE}"


def test_inline_names_hide_no_words_of_a_sentence():
    page = '<p>The <mark class="search-hit">soup</mark> is <span class="menu-item">good</span> today.</p><div><a class="share" href=x>Share</a></div>'
    assert main_text(page) == "The soup is good today."


@pytest.mark.parametrize("hidden", ["<ul><li hidden>gone<li>One item</ul>", "<p hidden>gone<div>One item</div>", "<p><span hidden>gone<p>One item</p>"])
def test_hidden_elements_without_an_end_tag_end_where_browsers_end_them(hidden):
    assert main_text(f"<article><p>{PROSE}</p>{hidden}<p>{PROSE}</p></article>") == f"{PROSE}\nOne item\n{PROSE}"


def test_scripts_and_buttons_do_not_split_a_sentence():
    assert main_text("<article><p>One <script>var a='</p>'</script>sentence <button>ok</button>here.</p></article>") == "One sentence here."


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<table>" + "<tr><td>A cell with text" * 10_000, 10_000),
        ("<div>Some text" * 10_000, 10_000),
        ("<div>" * 20_000 + "Some text", 1),
        ("<p>" + "<b>" * 10_000 + "Some text" + "</i>" * 10_000, 1),
        ("0" * 1_000_000, 1),
    ],
)
def test_time_grows_with_the_page_and_not_faster(page, lines):
    start = time.process_time()
    assert len(main_text(page).split("\n")) == lines
    assert time.process_time() - start < 5
