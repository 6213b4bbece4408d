"""Neighbour search, language ID, main text, quality rules and preference pairs."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from classkit.llm import language_id, main_text, quality_rules
from classkit.llm.neighbours import nearest, search
from classkit.llm.preferences import format_preferences


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32))
    vectors[100:140] = vectors[100]  # ties
    odd = [(3000, None), (3001, [0.0] * 32), (3002, [float("nan")] * 32), (3003, [None] * 32), (3004, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(docs, F.col("vec_id") % 50 == 0, 20).collect()
    products, hits = vectors[::50] @ vectors.T, 0
    for q in range(60):
        mine = sorted((r for r in found if r.query_id == 50 * q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(products[q, r.vec_id]) for r in mine)
        products[q, 50 * q] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.argsort(-products[q], kind="stable")[:20].tolist()))
    assert hits / 1200 >= 0.9
    assert [r.vec_id for r in found if r.query_id == 100][:5] == [101, 102, 103, 104, 105]
    assert nearest(docs.limit(0), F.lit(True), 5).collect() == []


@pytest.mark.parametrize("width, spread, scale", [(64, 0.0, 1.0), (64, 0.7, 1.0), (256, 0.0, 1.0), (32, 0.3, 1e-150), (32, 0.3, 1e100)])
def test_neighbours_whatever_the_lengths(width, spread, scale):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((5000, width))
    vectors *= (rng.lognormal(0, spread, 5000) / np.linalg.norm(vectors, axis=1))[:, None]
    vectors[7] *= 1000
    products, ids, hits = vectors[:100] @ vectors.T, np.arange(5000), 0
    found, compared = search(vectors * scale, ids, vectors[:100] * scale, ids[:100], 20)
    for q, (at, _) in enumerate(found):
        products[q, q] = -np.inf
        assert len(at) == 20 and q not in at
        hits += len(set(at) & set(np.argsort(-products[q])[:20]))
    assert hits / 2000 >= 0.9
    assert compared < 0.8 * 100 * 5000


def test_all_answer_if_there_are_few():
    """Components whose squares are zero in double precision; two rows share the query's id."""
    vectors = np.array([[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [1.0, 1.0]]) * 1e-200
    (at, scores), = search(vectors, np.array([1, 2, 3, 1]), vectors[:1], np.array([1]), 20)[0]
    assert at.tolist() == [1, 2] and scores.tolist() == [0.0, 0.0]


def test_a_longer_vector_does_not_displace_the_others(spark):
    rows = [(i, [1.0, float(i)]) for i in range(5)] + [(5, [100.0, 100.0, 100.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(1, 5), 2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 4, 5.0), (1, 2, 3, 4.0)]


def test_languages_of_unseen_texts(spark):
    """Texts of made-up words with the letters of each language."""
    rng = random.Random(4)
    letters = {"x": "abcdefgh ", "y": "éèàçnrst ", "z": "üößklmno "}
    rows = [(i, "".join(rng.choices(letters[lang], k=rng.randint(30, 700))), lang) for i, lang in enumerate(rng.choices("xyz", k=400))]
    docs = spark.createDataFrame(rows + [(400, None, "x"), (401, "", None), (402, "12 34", "x")], "doc_id long, text string, lang string")
    net = language_id.fit_languages(docs.where("doc_id < 300"))
    found = language_id.identify(docs.where("doc_id >= 300"), net).collect()
    known = [r for r in found if r.doc_id < 400]
    assert sum(r.lang == r.lang_pred for r in known) / len(known) > 0.95
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id >= 400)
    assert language_id.fit_languages(docs.limit(0)) is None


def test_main_text_of_marked_and_unmarked_pages(spark):
    """Made-up pages."""
    menu = "<nav><ul><li><a href='/'>Home page</a></li><li><a>More</a></li></ul></nav><div class=ad>Buy ten of these now, all of you</div>"
    end = "<section class='comments'><p>I liked this text a lot, thank you all</p></section><footer>&copy; us</footer>"
    article = "<h1>A&amp;B</h1><p>First <b>bo</b>ld&nbsp;words\n here.<p>Then<br>more of them<script>var a = '<p>no</p>';</script></p>"
    text = "A&B First bold words here. Then more of them"
    pages = [(1, f"<body>{menu}<article>{article}</article>{end}"), (2, f"<body>{menu}<div>{article}</div>{end}"), (3, None), (4, ""),
             (5, "<p"), (6, "<!-- open")]
    table = spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(table, main_text.fit_main_text(table)).collect()}
    assert found == {1: text, 2: text, 3: "", 4: "", 5: "<p", 6: ""}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar related-topic'><nav>Home</nav><article><p>{}</p></article><div class='sidebar'>More of it</div></body>",
    "<body class='has-sidebar'><nav>Home</nav><div class='share-price'><p>{}</p></div></body>",
    "<body><form id=page><nav>Home</nav><div><p>{}</p></div><footer>the end</footer></form></body>",
    "<aside><article><p>{}</p></article></aside>",
    "<div><p>{}</p></div><section class=comments><form><p>" + "so true, thank you all " * 100 + "</p></form></section>"])
def test_names_that_only_look_like_boxes_hide_nothing(page):
    """Made-up pages."""
    text = " ".join(f"w{i}" for i in range(60))
    assert main_text.main_text(page.format(text), main_text.learn_weights([])) == text


@pytest.mark.parametrize("page", ["<div class=x>" * 10_000 + "some text", "<a" * 100_000, "</b>" * 50_000, "<a b=\"'" * 50_000, "<a b =" * 50_000,
                                  "<!--" * 100_000, "<div><p>" * 20_000 + "</p></div>" * 20_000, "<" * 500_000, "<script>" * 50_000])
def test_broken_pages_take_time_in_proportion(page):
    start = time.process_time()
    main_text.main_text(page, main_text.learn_weights([]))
    assert time.process_time() - start < 1


@pytest.mark.parametrize("before, after", [(300, 25), (5, 300), (30, 30)])
@pytest.mark.parametrize("box", ["<aside>{}</aside>", "<div class='newsletter'>{}</div>", "<form><ul>{}</ul></form>"])
def test_a_box_inside_an_article_parts_nothing(before, after, box):
    """Made-up pages with a box near the end, near the start and in the middle of the article."""
    first, last = " ".join(f"a{i}" for i in range(before)), " ".join(f"b{i}" for i in range(after))
    page = f"<nav>Home page</nav><div><p>{first}</p>{box.format('<li>Sign up now</li>' * 40)}<p>{last}</p></div><footer>the end</footer>"
    assert main_text.main_text(page, main_text.learn_weights([])) == f"{first} {last}"


def test_quality_ledger(spark):
    texts = {0: None, 1: "", 2: "a b c a b c", 3: "a a a a", 4: "x\nx\n\n \n\nx y", 5: "## $a <b>", 6: " ".join(f"w{i}" for i in range(60))}
    docs = spark.createDataFrame([(i, t, 9) for i, t in texts.items()], "doc_id long, text string, n_words int")
    rows = quality_rules.ledger(docs).cache()
    found = {r.doc_id: tuple(r[m] for m in quality_rules.MEASUREMENTS) for r in rows.collect()}
    assert found == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (6, 6, 0, 0, 6), 3: (4, 4, 0, 0, 4), 4: (4, 4, 0, 1, 0), 5: (3, 7, 5, 0, 0),
                     6: (60, 170, 0, 0, 0)}
    assert [r.doc_id for r in rows.where(quality_rules.passes()).collect()] == [6]
    effects = {r.rule: (r.failed, r.only_this) for r in quality_rules.ablation(rows, "base").collect()}
    assert effects == {"too_few_words": (6, 4), "repeated_words": (2, 0)}
    rows.unpersist()


def test_preferences(spark):
    """Made-up chats."""
    a, b, c, d = ("user", "Hi"), ("assistant", "Hello"), ("assistant", None), (None, "x")
    rows = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, None, [a]), (4, [a, d, b], [a, d]), (5, [], [])]
    turns = "array<struct<role: string, text: string>>"
    found = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    hi, hello = "<|im_start|>user\nHi<|im_end|>\n", "<|im_start|>assistant\nHello<|im_end|>\n"
    assert (found[1].prompt, found[1].chosen_completion.text) == (hi, hello)
    assert [hello[s.start:s.end] for s in found[1].chosen_completion.loss_spans] == ["Hello<|im_end|>"]
    assert (found[2].prompt, found[2].chosen_completion.text, found[2].rejected_completion.text) == (hi + hello, "", "")
    assert (found[3].prompt, found[3].chosen_completion.text, found[3].rejected_completion.text) == ("", "", hi)
    assert [found[i].prompt_turns for i in range(1, 6)] == [1, 2, 0, 2, 0]
    assert found[4].rejected_completion.text == ""
