from __future__ import annotations

import pytest

from ledgercheck.llm import main_text as mt
from ledgercheck.llm.page_examples import labelled_pages


@pytest.fixture(scope="module")
def field():
    return mt.fit_field()


def test_unseen_pages(field):
    right = total = 0
    for html, main in labelled_pages(200, seed=9):
        blocks = mt.blocks_of(html)
        right += sum((b.text in main) == state for b, state in zip(blocks, field.decode(blocks)))
        total += len(blocks)
    assert right / total > 0.98


def test_article_among_the_usual_surroundings(field):
    html = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-banner">We use cookies to make this site work well.</div><article><h1>A &amp; B</h1><p>First   line<br>goes on.
    <p>Second &eacute; <b>bo</b>ld.</p><div class=ad>Buy this now, it is cheap.</div></article><!-- <p>hidden</p> -->
    <section class="comments"><p>I do not agree with any of this.</p></section><footer>&copy; 2020</footer></body></html>"""
    assert mt.main_text(html, field) == "A & B\nFirst line goes on.\nSecond é bold."


def test_viterbi_finds_the_best_sequence(field):
    from itertools import product

    for html, _ in labelled_pages(20, seed=11):
        blocks = mt.blocks_of(html)[:9]

        def score(states):
            total = field.first * states[0] + sum(field.state[list(b.features)].sum() * s for b, s in zip(blocks, states))
            return total + sum(field.moves[int(a), int(b)] for a, b in zip(states, states[1:]))

        best = max(product((False, True), repeat=len(blocks)), key=score)
        assert abs(score(best) - score(field.decode(blocks))) < 1e-9


def test_odd_pages(spark, field):
    pages = [(1, "u", None), (2, None, ""), (None, "u", "<p"), (4, "u", "<div>" * 20_000), (5, "u", "<!--"), (5, "u", "<!--"),
             (6, "u", "<article><p>" + "word " * 100_000 + "</article>")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, text string")
    rows = mt.extract_main_text(df, field).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert max(r.n_chars for r in rows) == 499_999
    assert mt.extract_main_text(df.limit(0), field).count() == 0


def test_a_drawing_that_closes_itself_hides_nothing(field):
    paragraph = "<p>" + "The harbour was quiet that morning, and nobody had come to see the ships leave. " * 4 + "</p>"
    before, after = (mt.blocks_of(f"<article>{drawing}{paragraph}</article>") for drawing in ("", '<svg class="icon"/>'))
    assert before and [b.text for b in after] == [b.text for b in before]
