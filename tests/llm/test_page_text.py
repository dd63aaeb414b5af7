"""Main text of small made-up pages, and the tree that finds it."""

import pytest

from eventide.llm import page_text
from tests.llm.rows import prose

TREE = page_text.grow_tree(page_text.LABELLED)
LONG = [prose(i, 60) for i in range(4)]

PAGES = {
    "marked article": (
        f"<header><h1>Site</h1><p>{LONG[2]}</header><nav><ul><li><a href=1>Home</a></ul></nav><article>"
        f"<header><h2>A title</h2></header><p><b>{LONG[0]}<br><p>Yes.</p><p>{LONG[1]}</p><ul><li><a href=2>Next</a></li>"
        f"</ul><aside>{LONG[2]}</aside><form>{LONG[2]}<input></form><div class='comment'>{LONG[3]}</div></article>"
        f"<footer>&copy; {LONG[3]}</footer>", ["A title", LONG[0], "Yes.", LONG[1]]),
    "no marks": (
        f"<div><a href=1>Home</a> <a href=2>News</a></div><div>A title</div><div>{LONG[0]}</div><div>So.</div>"
        f"<div>{LONG[1]}</div><div><a href=3>More</a></div>", ["A title", LONG[0], "So.", LONG[1]]),
    "class names": (
        f"<body class='no-comments'><div class='layout with-sidebar'><div id=mainContent><p>{LONG[0]}</p><p>End.</p></div>"
        f"<div class=sideBar-widget><p>{LONG[1]}</p></div></div><div id=cookieNotice>{LONG[1]}</div>"
        f"<section id=comments><article><p>{LONG[2]}</p></article></section>", [LONG[0], "End."]),
    "references and spaces": (
        f"<main><p>{LONG[0]} &lt;b&gt; &#233;&nbsp;\n\t&amp;amp; a < b</p></main>", [f"{LONG[0]} <b> é &amp; a < b"]),
    "silent elements": (
        f"<title>T</title><style>p</style><main><script>var x = '<p>{LONG[1]}</p>'</script><p>{LONG[0]}</p>"
        f"<template>{LONG[2]}</template></main>", [LONG[0]]),
    "plain text": (LONG[0], [LONG[0]]),
    "cut off in a tag": (f"<p>{LONG[0]}</p><div class='x", [LONG[0]]),
    "cut off in a comment": (f"<p>{LONG[0]}</p><!-- {LONG[1]}", [LONG[0]]),
    "odd declarations": (f"<![if x]><![foo[ <!x <?y ><p>{LONG[0]}", [LONG[0]]),
    "empty": ("", []), "null": (None, []), "no article": ("<nav><a href=1>Home</a></nav>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, blocks = PAGES[name]
    assert page_text.main_text(html, TREE) == "\n\n".join(blocks)


def test_tree_learns_its_table_and_a_held_out_part():
    rows = page_text.LABELLED
    assert all(page_text.decide(TREE, r[:-1]) == r[-1] for r in rows)
    right = 0
    for fold in range(5):
        tree = page_text.grow_tree([r for i, r in enumerate(rows) if i % 5 != fold])
        right += sum(page_text.decide(tree, r[:-1]) == r[-1] for i, r in enumerate(rows) if i % 5 == fold)
    assert right >= 0.85 * len(rows)


def test_unclosed_elements_take_linear_time():
    html = "<a href=1><div><b>x</i>" * 50_000 + "</a></p>" * 50_000
    assert len(page_text.FlatPage(html).blocks) == 50_000


def test_extract_keeps_rows_and_columns(spark):
    rows = [(i, html, "x") for i, (html, _) in enumerate(PAGES.values())] * 2 + [(None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = pages.select("page_id", "text", page_text.extract(pages).alias("main"))
    want = ["\n\n".join(blocks) for _, blocks in PAGES.values()]
    assert sorted((r.page_id, r.main) for r in found.where("page_id is not null").collect()) == sorted(
        [*enumerate(want)] * 2)
    assert found.where("page_id is null").collect()[0].main == ""
    assert pages.limit(0).select(page_text.extract(pages)).count() == 0
