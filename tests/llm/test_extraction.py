"""Test the tree model against brute-force enumeration, and text extraction on held-out pages."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gaugecast.llm.dom import group_nodes_by_depth, parse_pages
from gaugecast.llm.extraction import extract_main_text, fit_content_model
from gaugecast.llm.tree_model import CONTENT, MIXED, STATES, ContentModel, Trees
from tests.llm.corpus import pages, generate_prose, collect_sorted_rows, table

LABELLED_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})


def made_up_page(seed):
    """Generate a page and its main text. Sections use semantic tags, class names or plain divs."""
    rng, style = random.Random(seed), seed % 3

    def generate_text(min_words, max_words):
        return " ".join(
            generate_prose(rng.random(), rng.randint(min_words, max_words)).split()
        )

    def render_section(tag, class_name, inner_html):
        tag, class_name = [(tag, ""), ("div", class_name), ("div", "")][style]
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def render_links():
        return (
            "<ul>"
            + "".join(f"<li><a href=/>{generate_text(1, 3)}</a>" for _ in range(4))
            + "</ul>"
        )

    blocks = [
        generate_text(2, 8),
        *(generate_text(25, 80) for _ in range(rng.randint(2, 6))),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])
    comments = "".join(
        f"<div><b>{generate_text(1, 1)}</b><p>{generate_text(5, 30)}</p></div>"
        for _ in range(3)
    )
    sections = [
        render_section("nav", "menu", render_links()),
        render_section("aside", "ad", generate_text(5, 15)),
        render_section("article", "post", article),
        render_section("section", "comments", comments),
        render_section("footer", "footer", f"&copy; {generate_text(3, 12)}"),
    ]
    selected_sections = [
        html for i, html in enumerate(sections) if i == 2 or rng.random() < 0.7
    ]
    return f"<html><body>{''.join(selected_sections)}</body></html>", "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark):
    labelled = [*map(made_up_page, range(150)), (None, "text"), ("<p>text", None)]
    return fit_content_model(table(spark, LABELLED_SCHEMA, labelled))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4, 0])
    depths = np.array([0, 1, 2, 2, 1, 2, 1])
    is_text = np.array([0, 0, 1, 1, 0, 1, 1], bool)
    features = rng.normal(size=(7, 4))
    weights = rng.normal(size=(4, 9))
    scores = (features @ weights).reshape(7, 3, 3)
    total_weight = 0
    content_weights = np.zeros(7)
    for states in map(np.array, itertools.product(STATES, repeat=7)):
        parent_states = np.array([MIXED, *states[parents[1:]]])
        if (
            all((parent_states == MIXED) | (parent_states == states))
            and MIXED not in states[is_text]
        ):
            weight = np.exp(scores[np.arange(7), parent_states, states].sum())
            total_weight = total_weight + weight
            content_weights = content_weights + weight * (states == CONTENT)
    trees = Trees(parents, group_nodes_by_depth(depths), is_text, features)
    marginals = ContentModel(weights).content_marginals(trees)
    np.testing.assert_allclose(marginals, content_weights / total_weight, 1e-5)


def test_held_out_pages_are_extracted_exactly(spark, model):
    held_out_pages = {seed: made_up_page(seed) for seed in range(1000, 1100)}
    rows = [(seed, "url", html) for seed, (html, _) in held_out_pages.items()]
    extracted = extract_main_text(pages(spark, rows), model).collect()
    assert sum(row.text == held_out_pages[row.page_id][1] for row in extracted) >= 97


def test_handles_null_empty_duplicate_and_long_pages(spark, model):
    html, text = made_up_page(3000)
    paragraphs = [" ".join(generate_prose(n, 60).split()) for n in range(5000)]
    long_html = f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (1, "a", None),
        (2, "b", ""),
        (None, None, html),
        *[(3, "c", html)] * 2,
        (4, "d", long_html),
    ]
    expected = ["", "", text, text, text, "\n".join(["Title", *paragraphs])]
    actual = collect_sorted_rows(extract_main_text(pages(spark, rows), model))
    assert actual == sorted(
        ((*row[:2], text) for row, text in zip(rows, expected)), key=repr
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a &amp;amp; <b>b</b>c\n\t d&#233;&nbsp;e </p>", ["a &amp; bc dé e"]),
        (
            "<p><b>one<br><p>two<ul><li>three<li>four</ul>five",
            "one two three four five".split(),
        ),
        (
            '<title>t</title><script>x = "</p><p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ('<div hidden><p>no</div><p>a<span style="display: none">no</span>b', ["ab"]),
        (
            "<p>a<button>no</button></p><select><option>no</select><noscript><p>no</noscript>",
            ["a"],
        ),
        ("</div></p>a < b<![odd[ x ]]><p>c &am", ["a < b", "c &am"]),
        ('<p>cut short<a href="/so', ["cut short"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [text for text in parse_pages([html]).texts if text] == blocks


def test_empty_input_extracts_no_rows_and_fails_training(spark, model):
    assert extract_main_text(pages(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_content_model(table(spark, LABELLED_SCHEMA, []))
