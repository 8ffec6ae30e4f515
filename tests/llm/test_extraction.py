"""Tests for HTML block parsing, the BiLSTM and main text extraction on unseen pages."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm import extraction, page_features, queries
from tallyloom.llm.lstm import UNLABELLED, BiLstm
from tallyloom.llm.page_blocks import parse_page
from tallyloom.llm.page_features import Outline, extract_block_features
from tallyloom.llm.page_layouts import generate_synthetic_page
from tallyloom.sources.literals import create_literal_df
from tests.llm.samples import collect_in_row_order, measure_peak_memory, generate_prose
from tests.support import to_indexed_pandas, get_tables_dir

PARAGRAPHS = [
    generate_prose(seed, 25 + 9 * seed).replace("\n", " ") for seed in range(9)
]
TITLE = "Why the harbour wall was rebuilt"
TAG_SOUP = [
    f"<{end}{tag}>"
    for tag in "a b span p div li td tr h1 br my-card".split()
    for end in ("", "/")
]

# Synthetic pages, including reader comments. Placeholders 0 to 3 are the article body; the rest is boilerplate.
LAYOUTS = {
    "semantic": """<header><h1><a href=/>The Daily Test</a></h1><nav><a href=/a>News</a> <a href=/b>Sport</a></nav>
        </header><main><article><header><h1>{title}</h1></header><p>{0}<p>{1}<aside class=promo>{4}</aside><p>{2}<p>{3}
        <footer>Filed under <a href=/t>walls</a></footer></article><section id=comments><h2>2 comments</h2>
        <article><p>{7}</article><article><p>{8}</article></section></main><footer><p>© 2026 {5}</footer>""",
    "named": """<body class="has-sidebar"><div id=cookieBanner><p>We use cookies.</p><button>OK</button></div>
        <div class=top-menu><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div><div class="with-sidebar">
        <div class=post-body><h1>{title}</h1><p>{0}</p><div class=ad-slot>{4}</div><p>{1}</p><p>{2}</p><p>{3}</p></div>
        <div class=sidebar><h3>About us</h3><p>{6}</p></div><div class=comment-list><div class=comment><b>ann</b>
        <p>{8}</p></div></div><form><label>Email</label><input><button>Subscribe</button></form></div>
        <div class=site-foot>{5}</div>""",
    "anonymous": """<div class=x1><a href=/>Home</a> | <a href=/a>About</a> | <a href=/b>Shop</a></div><div class=q7>
        <div class=zz><h1>{title}</h1><p>{0}</p><p>{1}</p><p>{2}</p><p>{3}</p></div><div class=k9><h3>See also</h3><ul>
        <li><a href=/c>The old wall</a><li><a href=/d>Tides of the year</a></ul></div></div>
        <div class=w2>© 2026 The Daily Test. All rights reserved.</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return extraction.fit_block_labeller(queries.load_table(spark, data_dir, "pages"))


def article_of(source: str) -> str:
    blocks = re.split(
        r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
                for block in blocks
            ),
        )
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>one <B>t</B>wo\n\t<i>three</i> </p><div> </div>four<br/>five",
            ["one two three", "four", "five"],
        ),
        (
            "&amp;lt; &#x41;&#66;&nbsp;&nbsp;c &bogus; &#" + "9" * 5000 + ";",
            ["&lt; AB c &bogus; \ufffd"],
        ),
        (
            '<title>t</title><script>var a="</p>"</SCRIPT ><style>p{}</style>a<!-- <p>b -->c<svg/>d',
            ["acd"],
        ),
        ("""<a title="x > y" href='>'>1 < 2 > 0</a><?pi?></>""", ["1 < 2 > 0"]),
        (
            '<p hidden>a</p><p style="display: none">b</p><p class="not hidden here">c',
            ["c"],
        ),
        (
            "<ul><li>a<li>b</ul></div></b><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a<!-- never closed<p>b", ["a"]),
        ('a<img src="never closed', ["a"]),
        ("", []),
    ],
)
def test_parse_page_extracts_visible_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize(
    "piece",
    ["<a", "<!--", "<script>", "<div>", "<b>x", "</i>", '<a b="', "<", "&#1", "<svg "],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_block_features([Outline(parse_page(piece * 100_000))])
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "start", ["style=", "style", 'style="display', "class=", "class", "hidden"]
)
def test_parses_long_whitespace_runs_in_tags_in_linear_time(start):
    start_time = time.process_time()
    Outline(parse_page(f'<p {start}{" " * 200_000}x">text'))
    assert time.process_time() - start_time < 2


def test_block_features_are_independent_of_batch_size(monkeypatch):
    outlines = [
        Outline(generate_synthetic_page(PARAGRAPHS, seed)[0]) for seed in range(5)
    ]
    expected, _ = extract_block_features(outlines)
    monkeypatch.setattr(page_features, "BLOCKS_PER_PORTION", 7)
    assert np.array_equal(extract_block_features(outlines)[0], expected)


def test_memory_per_block_is_bounded_for_many_small_blocks():
    n_blocks = 30_000
    network = BiLstm.untrained(
        page_features.N_BLOCK_FEATURES, 48, 24, np.random.default_rng(0)
    )
    pages = pa.array(["<table><tr>" + "<td>1" * n_blocks])
    assert (
        measure_peak_memory(lambda: extraction.main_texts(network, pages))
        < 1500 * n_blocks
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9])
    inputs = rng.normal(size=(9, 4))
    labels = np.array([1, 0, 1, UNLABELLED, 0, 0, 1, 1, 0])
    initial_weights = BiLstm.untrained(4, 5, 3, rng).weights
    network = BiLstm(
        {
            name: values + rng.normal(0, 0.3, values.shape)
            for name, values in initial_weights.items()
        }
    )

    def compute_loss(name: str, step: np.ndarray) -> float:
        logits = BiLstm(network.weights | {name: network.weights[name] + step}).logits(
            inputs, offsets
        )
        return np.mean(
            (np.logaddexp(0, logits) - labels * logits)[labels != UNLABELLED]
        )

    for name, gradient in network.gradients(inputs, offsets, labels).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_bilstm_context_is_bidirectional_and_limited_to_own_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 7, 10])
    network = BiLstm.untrained(4, 8, 3, rng)
    inputs = rng.normal(size=(10, 4))

    def affects_target_logit(row: int) -> bool:
        return (
            network.logits(inputs + 5 * np.eye(10)[:, [row]], offsets)[4]
            != network.logits(inputs, offsets)[4]
        )

    assert list(filter(affects_target_logit, range(10))) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    (text,) = extraction.main_texts(
        labeller, pa.array([LAYOUTS[layout].format(*PARAGRAPHS, title=TITLE)])
    )[0]
    assert text.as_py().split("\n") == [TITLE, *PARAGRAPHS[:4]]


def test_block_accuracy_on_held_out_synthetic_pages(labeller):
    pages, labels = zip(
        *(
            generate_synthetic_page(PARAGRAPHS, seed)
            for seed in range(10**6, 10**6 + 300)
        )
    )
    assert (
        np.mean(
            (labeller.logits(*extract_block_features(list(map(Outline, pages)))) > 0)
            == np.concatenate(labels)
        )
        > 0.98
    )


def test_article_exact_match_rate_on_held_out_pages(spark, labeller):
    pages_df = queries.load_table(spark, get_tables_dir("sf0.1"), "pages")
    result_pdf = to_indexed_pandas(
        extraction.extract_main_text(pages_df, labeller), "page_id"
    )
    assert (result_pdf.text == result_pdf.html.map(article_of)).mean() >= 0.999


def test_returns_one_row_per_edge_case_page(spark, labeller):
    paragraphs = [f"{PARAGRAPHS[i % 9]} {PARAGRAPHS[i % 7]}" for i in range(4000)]
    sources = [
        None,
        "",
        "<html><script>x</script>",
        *[f"<article><h1>{TITLE}</h1><p>{'<p>'.join(paragraphs)}"] * 2,
    ]
    schema = "row_no int, html string, text int, n_blocks string"
    pages_df = create_literal_df(
        spark,
        [(row_no, source, 1, "x") for row_no, source in enumerate(sources)],
        schema,
    )
    result = collect_in_row_order(
        extraction.extract_main_text(pages_df, labeller), "text", "n_blocks"
    )
    assert result == [("", 0)] * 3 + [("\n".join([TITLE, *paragraphs]), 4001)] * 2
    assert extraction.extract_main_text(pages_df.limit(0), labeller).isEmpty()


def test_training_on_edge_case_rows_produces_finite_weights(odd_docs):
    settings = extraction.LabellerSettings(composed_pages=60, epochs=1)
    model = extraction.fit_block_labeller(
        odd_docs, key="doc_id", html="text", settings=settings
    )
    assert all(np.isfinite(values).all() for values in model.weights.values())


def test_query_returns_main_text_and_length_for_every_page(spark, data_dir):
    pages_pdf = (
        pd.read_parquet(f"{data_dir}/pages.parquet").set_index("page_id").sort_index()
    )
    result_pdf = to_indexed_pandas(queries.page_main_text(spark, data_dir), "page_id")
    assert result_pdf.url.equals(pages_pdf.url) and result_pdf.text.equals(
        pages_pdf.html.map(article_of)
    )
    assert result_pdf.n_chars.equals(result_pdf.text.map(len))


@pytest.mark.parametrize(
    "source",
    [
        "<a name=top><article><p>one <a href=x>two</a> three</p><p>four</p></article>five",
        "<b><article><p>one two</b> three</p><p>four</p></article>five",
        "<span><font><article><p>one </font>two</span></span> three<p>four</article>five",
    ],
)
def test_closing_inline_element_does_not_close_block(source):
    page = parse_page(source)
    assert [block.text for block in page.blocks] == ["one two three", "four", "five"]
    containers = [
        page.elements[page.elements[block.element].box] for block in page.blocks
    ]
    assert [page.elements[container.parent].tag for container in containers[:2]] == [
        "article",
        "article",
    ]
    assert (page.blocks[1].link_chars, page.blocks[2].element) == (0, 0)


@given(st.lists(st.sampled_from([*TAG_SOUP, "x", "y "]), max_size=60))
def test_parse_page_preserves_text_and_order_for_any_tag_sequence(fragments):
    page = parse_page("".join(fragments))
    visible_text = "".join(block.text for block in page.blocks)
    assert visible_text.replace(" ", "") == "".join(
        fragment[0] for fragment in fragments if fragment[0] != "<"
    )
    assert len(list(Outline(page).measures())) == len(page.blocks)
