"""Main text of pages: exact sums of the tree model, held-out layouts, and odd markup. All pages are made up for the tests."""

import time
from itertools import product

import numpy as np
import pytest

from adpulse.llm.html_extraction import Tree, extract_main_text, extract_texts, fit_content_model, marginals
from adpulse.llm.labelled_pages import PAGES


def test_marginals_equal_sums_over_all_states():
    rng = np.random.default_rng(1)
    parent, depth = np.array([-1, 0, 0, 1, 1, 2, -1, 6]), np.array([0, 1, 1, 2, 2, 2, 0, 1])
    own, pair = rng.normal(size=(8, 2)), rng.normal(size=(2, 2))
    alone, both = np.zeros((8, 2)), np.zeros((8, 2, 2))
    for state in product((0, 1), repeat=8):
        weight = np.exp(sum(own[i, s] for i, s in enumerate(state)) + sum(pair[state[p], state[i]] for i, p in enumerate(parent) if p >= 0))
        for i, s in enumerate(state):
            alone[i, s] += weight
            if parent[i] >= 0:
                both[i, state[parent[i]], s] += weight
    got_alone, got_both = marginals(parent, depth, own, pair)
    total = alone[0].sum()
    assert np.allclose(np.exp(got_alone), alone / total)
    assert np.allclose(np.exp(got_both[parent >= 0]), both[parent >= 0] / total)


LAYOUTS = {
    "article": ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a></li></ul></nav><!-- x --><div class='ad'>Buy this now.</div>"
                "<article><h1>Fish &amp; chips</h1><p><b>First\n line.<br><p>Of.</p><p>See <a href='x>y'>this</a> page.</p></article><footer>&copy; us</footer>",
                "Fish & chips\nFirst line.\nOf.\nSee this page."),
    "comments": ("<body><header><a href=/>Home</a></header><div id=main><article class=post><h1>Title</h1><p>First text, with some more.</p><div class=advertisement>Buy now!</div>"
                 "<ul><li>one<li>two</ul></article><section id=comments><h2>Comments</h2><div class=comment><p>I agree with this, and say so at some length here.</p></div></section></div>",
                 "Title\nFirst text, with some more.\none\ntwo"),
    "form": ("<article><h1>T</h1><p>Text is here.</p><form><p>Subscribe now</p><input><button>Go</button></form><p>End.</p></article><script>var t='</p><p>no';</script>", "T\nText is here.\nEnd."),
    "empty": ("", ""), "only markup": ("<nav></nav>", ""),
}


@pytest.fixture(scope="module")
def model():
    return fit_content_model()


@pytest.mark.parametrize("name", LAYOUTS)
def test_unseen_layouts(model, name):
    html, want = LAYOUTS[name]
    assert extract_texts([html], model) == [want]


@pytest.mark.parametrize("inside", [
    "<svg viewBox='0 0 1 1'><g><text>AXIS</text><path d='M0'/></g></svg>", "<picture><source srcset=a><img src=b></picture>", "<my-icon name=x></my-icon>",
    "<button><div>Go</div></button>", "<math><mrow><mi>x</mi></mrow></math>"])
def test_pictures_leave_a_sentence_whole(model, inside):
    page = f"<article><p>Before {inside} after.</p><p>Some more text is here.</p></article>"
    assert extract_texts([page], model) == ["Before after.\nSome more text is here."]


def test_text_in_unknown_elements_and_rules_between_blocks(model):
    page = "<article><p>The <ruby>word<rp>(</rp><rt>said</rt><rp>)</rp></ruby> of <my-name>Ann</my-name>.</p><div>One<hr>two</div></article>"
    assert extract_texts([page], model) == ["The word(said) of Ann.\nOne\ntwo"]


def test_unclosed_elements_take_time_in_proportion(model):
    start = time.perf_counter()
    for page in ("<b>x</i>" * 100_000, "<div>x</p>" * 30_000, "<svg>" * 100_000 + "</div>" * 100_000):
        extract_texts([page], model)
    assert time.perf_counter() - start < 60


def test_layouts_kept_out_of_training():
    """Each labelled page is judged by a model of the others."""
    right = total = 0
    for i, page in enumerate(PAGES):
        tree = Tree()
        tree.read(page)
        content = fit_content_model([*PAGES[:i], *PAGES[i + 1 :]]).content(tree)[tree.owner] > 0.5
        right += (content == np.array(tree.labels)[tree.owner]).sum()
        total += len(content)
    assert right / total > 0.85, right / total


def test_odd_rows(spark, model):
    long = "<article>" + "<p>Word &lt;b&gt; word.</p>" * 20_000 + "</article>"
    broken = "<div" * 2000 + "<p x='" + "</b></p></article>" * 100 + "<![if"
    rows = [(1, "u", None, "x"), (2, None, long, "x"), (2, None, long, "x"), (None, "u", broken, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(got) == 4
    assert all(r.n_chars == len(r.text) for r in got)
    assert [r.text for r in got if r.page_id == 2] == ["\n".join(["Word <b> word."] * 20_000)] * 2
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
