"""The pages and their labels in these tests are made up."""

import itertools
import random

import numpy as np
import pytest

from equicat.llm import page_text
from equicat.llm.page_text import Page, read_page, text_blocks


@pytest.mark.parametrize("html, blocks", [
    (None, []),
    ("", []),
    ("plain &amp; simple  text", ["plain & simple text"]),
    ("<p>one<p>two <b>bold</b>ly<br>split", ["one", "two boldly split"]),
    ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
    ("<ul><li>x<li>y<ul><li>z</ul>after</ul>", ["x", "y", "z", "after"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
    ("<script>var t = '<p>no</p>';</script><style>p{}</style>yes", ["yes"]),
    ("a<!-- <p>no --> b<!--> c<!-- open <p>no</p>", ["a b c"]),
    ('<p title="a>b">t</p><p title="open>u</p>', ["t", "u"]),
    ("1 < 2 and 3 > 2</p></div>!<b", ["1 < 2 and 3 > 2", "!"]),
    ("<title>no</title><svg>kept, since never closed", ["kept, since never closed"]),
    ("<SCRIPT>never closed", []),
    ("&lt;p&gt; &#233; &am &amp", ["<p> é &am &"]),
])
def test_blocks_of_text(html, blocks):
    assert text_blocks(html) == blocks


def test_long_and_deep_pages_take_linear_time():
    assert len(text_blocks("<div>x" * 20_000)) == 20_000
    assert text_blocks('<a "' * 200_000) == []
    assert len(text_blocks("<p>" + "long " * 1_000_000)[0]) == 4_999_999


def test_marginals_equal_enumeration():
    r = np.random.default_rng(4)
    for _ in range(20):
        n = int(r.integers(1, 9))
        parent = [-1, *[int(r.integers(0, i)) for i in range(1, n)]]
        page = Page(parent, [f"e{i}" for i in range(n)], ["" if i % 3 else "t" * (i + 1) for i in range(n)], [0.0] * n)
        names = {f: i for i, f in enumerate({f for x, t in zip(page.look, page.text) for f in (page_text.text_features(t, 0) if t else page_text.element_features(x))})}
        weights, edges = r.normal(size=len(names)), r.normal(size=(2, 2, 2))
        nodes = page_text.forest([page], names)
        own = np.bincount(nodes.owner, weights[nodes.feature], n)
        total, ones = 0.0, np.zeros(n)
        for y in itertools.product((0, 1), repeat=n):
            score = sum(own[i] for i in range(n) if y[i]) + sum(edges[nodes.kind[i], y[p], y[i]] for i, p in enumerate(nodes.parent) if p >= 0)
            total += np.exp(score)
            ones += np.exp(score) * np.array(y)
        assert np.allclose(page_text.marginals(nodes, weights, edges)[0], ones / total)


def made_up_page(r):
    def prose(least, most):
        return " ".join(f"w{r.randint(0, 999)}" for _ in range(r.randint(least, most))) + "."

    main = [prose(1, 60) for _ in range(r.randint(1, 12))]
    inner = "".join(f"<p>{b}</p>" for b in main[1:])
    around = [f'<div class="{r.choice(["ad", "cookie box"])}">{prose(1, 30)}</div>', f"<nav><a href=/>{prose(1, 5)}</a></nav>",
              f'<div class="comments"><p>{prose(5, 60)}</p></div>', f"<form>{prose(1, 9)}</form>", f"<footer><p>{prose(2, 20)}</p></footer>"]
    r.shuffle(around)
    k = r.randint(0, 5)
    start, end = r.choice([("<article>", "</article>"), ('<div class="text">', "</div>"), ("<main>", "</main>")])
    return f"<body>{''.join(around[:k])}{start}<h1>{main[0]}</h1>{inner}{end}{''.join(around[k:])}", "\n".join(main)


def test_held_out_pages(spark):
    r = random.Random(8)
    pages = [made_up_page(r) for _ in range(400)]
    labelled = spark.createDataFrame(pages[:250] + [(None, "x"), ("<p>no main text</p>", None)], "html string, main_text string")
    model = page_text.learn_main_text(labelled)
    rows = [(i, h, "old") for i, (h, _) in enumerate(pages[250:])] + [(900, None, "old"), (901, "", "old"), (0, pages[250][0], "old")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"page_id", "html", "text"}
    texts = {x["page_id"]: x["text"] for x in found}
    assert texts[900] == texts[901] == ""
    assert sum(texts[i] == main for i, (_, main) in enumerate(pages[250:])) >= 147


def test_without_pages(spark):
    model = page_text.learn_main_text(spark.createDataFrame([], "html string, main_text string"))
    pages = spark.createDataFrame([(1, "<p>text</p>")], "page_id long, html string")
    assert [x["text"] for x in page_text.extract_main_text(pages, model).collect()] == [""]
    assert page_text.extract_main_text(pages.where("false"), model).count() == 0
