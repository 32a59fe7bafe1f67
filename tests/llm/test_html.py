"""Test main text extraction on held-out pages. All pages are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.llm.pages import HANDWRITTEN_PAGES
from tests.rows import read_rows, values
from tripmart.llm.html.dom import parse
from tripmart.llm.html.extraction import decode, extract_main_text
from tripmart.llm.html.features import Forest
from tripmart.llm.html.layouts import made_up_page
from tripmart.llm.html.model import (
    SYNTHETIC_PAGES,
    NodeModel,
    fit_node_model,
    build_training_pages,
)


@pytest.fixture(scope="module")
def model(spark, sample_export):
    return fit_node_model(
        build_training_pages(spark.read.parquet(f"{sample_export}/pages.parquet"))
    )


def make_pages_df(spark, pages):
    return spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")


def extract_texts(spark, model, pages):
    result = extract_main_text(make_pages_df(spark, pages), model)
    return [text for _, text in values(result, "page_id", "text")]


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a &amp;\n\t b&#x21; <b>c</b>d<p><b>e<br><p>f", ["a & b! cd", "e", "f"]),
        (f"a&#{'9' * 5000};", ["a\ufffd"]),
        (
            "<div>a<br>b<br> <br>c<ul><li>d<li>e</ul>f</div>",
            ["a b", "c", "d", "e", "f"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p hidden>x</p>a',
            ["a"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></i></div><![x]>1 < 2 &lt;p&gt;",
            ["a", "b", "c", "1 < 2 <p>"],
        ),
    ],
)
def test_parses_html_like_a_browser(source, blocks):
    assert [node.text for node in parse(source) if node.text] == blocks


def test_decode_finds_optimal_selection_that_includes_all_ancestors():
    forest = Forest(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p>"])
    n_nodes = len(forest.nodes)
    masks = (np.arange(2**n_nodes)[:, None] >> np.arange(n_nodes) & 1).astype(bool)
    valid_masks = masks[(masks <= masks[:, forest.parent]).all(axis=1)]
    for log_odds in np.random.default_rng(0).normal(size=(50, n_nodes)):
        assert (
            decode(forest, log_odds) == valid_masks[np.argmax(valid_masks @ log_odds)]
        ).all()


def test_extracts_articles_from_held_out_sample(spark, model, data_dir):
    def get_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = [row["html"] for row in read_rows(f"{data_dir}/sf0.1", "pages")]
    actual = extract_texts(spark, model, pages)
    assert (
        np.mean([text == get_article_text(page) for text, page in zip(actual, pages)])
        > 0.995
    )


def test_held_out_layouts_are_extracted_with_high_precision_and_recall(spark, model):
    pages, expected = zip(
        *map(made_up_page, range(SYNTHETIC_PAGES, SYNTHETIC_PAGES + 300))
    )
    actual_words, expected_words = (
        Counter(" ".join(t).split())
        for t in (extract_texts(spark, model, pages), expected)
    )
    assert (actual_words & expected_words).total() > 0.96 * max(
        actual_words.total(), expected_words.total()
    )


def test_extracts_articles_from_handwritten_pages(spark, model):
    pages, expected = zip(*HANDWRITTEN_PAGES.values())
    assert dict(zip(HANDWRITTEN_PAGES, extract_texts(spark, model, pages))) == dict(
        zip(HANDWRITTEN_PAGES, expected)
    )


def test_reloaded_model_extracts_same_text(spark, model, tmp_path):
    pages = [made_up_page(seed)[0] for seed in range(40)]
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = NodeModel.load(spark, path)
    assert extract_texts(spark, loaded, pages) == extract_texts(spark, model, pages)


def test_handles_edge_case_pages(spark, model):
    sentence = "A sentence of the story goes on here."
    long_page = f"<article><h1>Title</h1>{f'<p>{sentence}</p>' * 20_000}</article>"
    nested_page = f"{'<div>' * 3000}<article><h1>Title</h1><p>{sentence}</p></article>"
    actual = extract_texts(
        spark,
        model,
        [None, "", "<html><body></body>", long_page, long_page, nested_page, "<" * 999],
    )
    assert actual[:6] == [
        "",
        "",
        "",
        *["Title" + f"\n{sentence}" * 20_000] * 2,
        f"Title\n{sentence}",
    ]


def test_handles_conflicting_columns_and_empty_input(spark, model):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["<p>a"]), "text", "features"
    )
    assert_columns_preserved(extract_main_text(pages_df, model), pages_df, "text")
    assert extract_texts(spark, model, []) == []
    assert build_training_pages(make_pages_df(spark, []), made_up_pages=3).count() == 3
