import itertools
import random
import time

import numpy as np
import pyarrow as pa

from hivewatch.llm.neighbours import _search_block, nearest_vectors
from hivewatch.llm.pages import ADJACENT, SIBLING, extract_text, main_text, minimum_cut, text_blocks

PAGE = """<html><head><title>T</title><script>if (a<b) "</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site to make it work better for all of you.</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b>&nbsp;text<p>Second<br>line<form><input>Mail</form>
<div class="comments"><p>Nice article, thank you for writing all of this up for us.</div></article>
<footer>&copy; Someone</footer>"""


def test_only_the_article_is_extracted(spark):
    expected = "A & B\n\nFirst bold text\n\nSecond line"
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (3, "", ""), (4, "<<p", "x")],
                                  "page_id int, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert (found[1], found[2], found[3]) == (expected, "", "")
    assert extract_text(pages.limit(0)).count() == 0


def test_open_silent_elements_hide_no_text():
    article = "<article><p>First part of the text<p>{}Second part of the text</article>"
    expected = "First part of the text\n\nSecond part of the text"
    assert main_text("<html><head><meta charset=utf-8><title>T</title><body>" + article.format("")) == expected
    assert main_text("<head><title>T</title><style>p {}</style>" + article.format("")) == expected
    for odd in ("<svg/>", '<svg class="a" />', "<math/>", "<canvas>", "<video src=a>", "<svg>", "<iframe src=a>",
                "<svg><svg><text>x</text></svg><text>y</text></svg>", "<object><p>x</object>", "<script>x</script>"):
        assert main_text(article.format(odd) + "<svg><text>z</text></svg>") == expected, odd
    assert main_text(article.format("<script>")) == "First part of the text"


def test_doubtful_wrappers_do_not_lose_the_article():
    # Sentences made up for the test.
    first, second = "The first paragraph tells what happened in the town. " * 3, "The second one tells why it did. " * 3
    expected = "\n\n".join(["Title", first.strip(), second.strip()])
    text = f'<header class="entry-header"><h1>Title</h1></header><p>{first}</p><p>{second}</p>'
    comment = f"<p>{'I have read all of it and do not agree with a word. ' * 3}</p>"
    article, nav = f"<article>{text}</article>", "<nav><a href=/>Home</a></nav>"
    comments = f'<div class="comments"><article class="comment">{comment}</article></div>'
    for page in (f'<div class="content has-sidebar">{article}</div>', f'<div class="widget">{article}</div>',
                 f'<form id="page">{nav}{article}<aside><article>{comment}</article></aside></form>',
                 f'<div class="content has-sidebar">{article}<div class="sidebar">{comment * 3}</div></div>',
                 f"<main>{article}{comments}</main>", f"<article>{text}{comments}</article>",
                 f'<div class="social post"><div class="entry-content">{text}</div></div>'):
        assert main_text(f"<body>{nav}{page}<footer>Imprint</footer>") == expected, page


def test_cut_has_the_least_cost():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 8)
        leaning = [draw.uniform(-1, 1) for _ in range(n)]
        near = [{b: draw.random() for b in range(a) if draw.random() < 0.5} for a in range(n)]

        def cost(labels):
            return (sum(-x if keep else 0 for x, keep in zip(leaning, labels))
                    + sum(w for a in range(n) for b, w in near[a].items() if labels[a] != labels[b]))

        assert abs(cost(minimum_cut(leaning, near)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-9


def test_neighbours_match_an_exhaustive_search(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((400, 16))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0, None]), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id % 9 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 400, 9):
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(unit[i] @ unit[q], 12), i))[:5]
        own = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        assert [r for r, _ in own] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in own} & set(best))
    assert hits >= 0.9 * 5 * 45
    assert [r.vec_id for r in found if r.query_id == 9 and r["rank"] <= 2] == [7, 8]
    few = nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_pages_cut_off_inside_a_tag_are_read_at_once():
    start = "<article><p>First part of the text, long enough to be an article"
    broken = [" ".join(f'a{i}="x{i}"' for i in range(100)), "<a " * 300_000, 'x=">" <a ' * 100_000, "='" * 300_000, "= " * 300_000]
    begun = time.perf_counter()
    for rest in broken:
        assert main_text(f"{start}<a {rest}") == start[12:]
    assert time.perf_counter() - begun < 5


def test_blocks_of_different_parents_are_not_siblings():
    blocks = text_blocks("<div><p>a</p></div><div><p>b</p></div><div><p>c</p><p>d</p></div>")
    assert [b.near for b in blocks] == [{}, {0: ADJACENT}, {1: ADJACENT}, {2: ADJACENT + SIBLING}]


def test_a_query_counts_collisions_at_few_radii(monkeypatch):
    # Groups of close vectors among scattered ones, so that queries end at very different radii.
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((600, 16))
    vectors[:200] = np.repeat(vectors[:20], 10, axis=0) + 0.02 * rng.standard_normal((200, 16))
    table = pa.table({"id": np.arange(600), "vector": pa.array(vectors.tolist())})
    mixed, scattered = table.take(rng.permutation(600)[:60]), table.slice(300, 60)
    alone = [_search_block(mixed.slice(i, 1), table, 5) for i in range(60)]
    together = _search_block(mixed, table, 5)
    assert together.sort_by([("query_id", "ascending")]).to_pylist() == sorted(
        (row for t in alone for row in t.to_pylist()), key=lambda row: row["query_id"])
    counted, find = [], np.flatnonzero
    monkeypatch.setattr(np, "flatnonzero", lambda x: counted.append(1) or find(x))
    _search_block(scattered, table, 5)
    assert len(counted) < 4 * 60
