"""Tests for HTML block parsing, BiLSTM gradients and main-text extraction on unseen pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import make_dataframe, read_rows
from tripmill.llm.extraction import extract_main_text, fit_block_labeller, label_blocks
from tripmill.llm.html_blocks import parse_blocks, encode_path
from tripmill.llm.lstm import BiLstm
from tripmill.sources.tables import read_table

# Synthetic pages with layouts that do not appear in the training data.
STORY = [
    "The harbour reopens",
    "After three weeks of repairs the harbour opened again on Monday, and the ferries are running.",
    "Engineers replaced two gates and most of the northern pier, which a winter storm had damaged.",
]
_BODY = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*STORY)
_LINKS = '<ul><li><a href="/">Start</a><li><a href="/s">Sport</a><li><a href="/w">Weather</a></ul>'
_COMMENT = (
    "<p>I took that ferry for years and never understood why it was always late.</p>"
)
LAYOUTS = [
    f"<header><h1>Daily Post</h1>{_LINKS}</header><main>{_BODY}</main><aside>{_COMMENT}</aside>",
    f'<div class="cookie-notice">{_COMMENT}</div><div id="content">{_BODY}</div>'
    f'<div id="comments"><div class="comment">{_COMMENT}</div></div>',
    f'<article>{_BODY}<div class="ad">{_COMMENT}</div><form><label>Mail</label><button>Go</button>'
    f'</form><section class="comments"><article>{_COMMENT}</article></section></article>',
    f"<div>{_LINKS}</div><div>{_BODY}</div><div>{_LINKS}</div>",
    f'<table><tr><td class="sideBar">{_LINKS}<td class="post">{_BODY}</table><footer>{_COMMENT}',
    f'<form><div class="has-sidebar"><main>{_BODY}</main><div class="sidebar">{_COMMENT}</form>',
]


@pytest.fixture(scope="module")
def labeller(spark, small_tables) -> BiLstm:
    return fit_block_labeller(read_table(spark, small_tables, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a\n <b>b</b>c<br>d<p> &lt;e &amp;amp; &#x1F600;&nbsp;",
            ["a bc", "d", "<e &amp; 😀"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><STYLE>p{}</STYLE><!-- <p>c -->a',
            ["a"],
        ),
        ("<p title=\"a>b\" x='>'>1 < 2</div></span></p>tail<p", ["1 < 2", "tail"]),
        (
            '<div hidden><p>a</div>b<i style="display: none">c<i>d</i>e</i><svg>f</svg>g',
            ["bg"],
        ),
        ("<p>a<!-- never closed <p>b", ["a"]),
        ("﻿<p>&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=["spaces", "unseen", "broken", "hidden", "cut off", "huge reference"],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_block_paths_handle_omitted_end_tags():
    first, second, third = parse_blocks('<ul><li class="ad"><a>x</a><li>y</ul><p>z')
    assert first[:3] == ("x", encode_path("<ul>", "<li>", "ad"), 1)
    assert (second.path, third.path) == (
        encode_path("<ul>", "<li>"),
        encode_path("<p>"),
    )


@given(
    st.lists(st.sampled_from([*"<>/=\"' &;!-ap", "<p>", "<li", "</a>", "<svg>"])).map(
        "".join
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized_for_any_markup(page):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in parse_blocks(page)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = BiLstm(3, 2, dtype=np.float64)
    inputs = rng.normal(size=(8, 3))
    labels = rng.integers(0, 2, 8)
    lengths = np.array([2, 0, 5, 1])

    def compute_loss() -> float:
        logits = model.logits(inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    base_loss = compute_loss()
    for name, gradient in model.gradients(inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )
            model.weights[name][index] -= 1e-7


def test_bilstm_learns_long_range_context_in_both_directions():
    def make_sequence(signal: int, position: int) -> tuple[np.ndarray, np.ndarray]:
        inputs = np.zeros((9, 2), np.float32)
        inputs[position, signal] = 1
        return inputs, np.full(9, signal, np.float32)

    sequences = [
        make_sequence(signal, position) for signal in (0, 1) for position in (0, -1)
    ]
    model = BiLstm(2, 4)
    model.fit(sequences, steps=100)
    for inputs, labels in sequences:
        assert ((model.logits(inputs, np.array([9])) > 0) == labels).all()


def test_extracts_exact_article_text_from_unseen_pages(spark, labeller, medium_tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    extracted_df = extract_main_text(
        read_table(spark, medium_tables, "pages"), labeller
    )
    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(medium_tables, "pages")
    }
    assert dict(extracted_df.select("page_id", "text").collect()) == expected


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_removes_boilerplate_from_unseen_layouts(labeller, layout):
    blocks = parse_blocks(f"<html><body>{LAYOUTS[layout]}")
    (labels,) = label_blocks(labeller, [blocks])
    assert [block.text for block, is_main in zip(blocks, labels) if is_main] == STORY


def test_returns_text_for_every_edge_case_page(spark, labeller):
    long_page = (
        f"<nav>{_LINKS}</nav><article>{_BODY * 2000}</article><footer>End</footer>"
    )
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{_LINKS}"),
    ]
    extracted_df = extract_main_text(
        make_dataframe(spark, [*rows, (4, "u", long_page)], "pages"), labeller
    )
    expected = [(*row[:2], "") for row in rows] + [(4, "u", "\n".join(STORY * 2000))]
    assert [row[:3] for row in extracted_df.collect()] == expected


def test_ground_truth_text_overrides_html_landmarks(spark):
    page = (
        f'<div class="zone-b">{_BODY}</div><article class="teaser">{_COMMENT}</article>'
    )
    rows = [(page_id, "u", page, "\n".join(STORY)) for page_id in range(5)]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, truth string"
    )
    labeller = fit_block_labeller(pages, main_text_col="truth", layouts=0, steps=40)
    assert {row.text for row in extract_main_text(pages, labeller).collect()} == {
        rows[0][3]
    }
