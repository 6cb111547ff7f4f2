"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import pytest

from starloom.llm.html_text import extract_main_text, main_text

LONG = "A sentence of an article that goes on for a while, as sentences of articles do. " * 3

PAGES = [
    (None, ""),
    ("", ""),
    ("plain text, no markup", "plain text, no markup"),
    ("<nav><a href='/'>Home</a></nav>", ""),
    ("<p>one\n two<br>three&nbsp;&amp;&#233;<p><b>four</i> fi<i>ve</i></p>", "one two three &é\nfour five"),
    ("<script>var a='</p><article>no</article>';</script><article><p>yes</article><footer>no</footer>", "yes"),
    (
        f"<header><h1>Site</h1></header><div class='cookie-notice'>{LONG}</div><main><header><h1>Title</h1></header><p>{LONG}</p>"
        f"<aside>{LONG}</aside><p>Short.</p><form><label>Name</label></form><div id='comments'><p>{LONG}</p></div></main>",
        f"Title\n{LONG.strip()}\nShort.",
    ),
    (
        f"<body class='with-sidebar'><div id='sidebar'><ul><li>{LONG}</ul></div><div><h2>Head</h2><p>{LONG}<p>Mid.<p>{LONG}</div>"
        "<p><a href='/1'>a</a><a href='/2'>b</a><a href='/3'>c</a><a href='/4'>d</a><a href='/5'>e</a></p></body>",
        f"Head\n{LONG.strip()}\nMid.\n{LONG.strip()}",
    ),
    ("<article><p>unclosed <div hidden>secret</div>text<ul><li>a<li>b</ul>", "unclosed\ntext\na\nb"),
    ("<article><p>a</p></article></article></div><p>", "a"),
    (f"<div class='content has-sidebar'><article><p>{LONG}</article></div><div class='sidebar'>{LONG * 3}</div>", LONG.strip()),
    (f"<div id='page-menu'><div class='menu'>Menu</div><main><p>{LONG}</main></div>", LONG.strip()),
    (f"<div class='sidebar-left'><p>{LONG}<p>{LONG}<div class='related'>{LONG}</div></div>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<article><div class='text search'><p>{LONG}</div></article><div id='comments'>" + f"<article>{LONG[:90]}</article>" * 9 + "</div>", LONG.strip()),
    (
        f"<div><a href='/'>Home</a></div><h1>Title</h1><div><p>Short.<p>{LONG}<blockquote>{LONG}</blockquote><p>The end.</div><div><a href='/1'>More</a></div>",
        f"Title\nShort.\n{LONG.strip()}\n{LONG.strip()}\nThe end.",
    ),
    (f"<div><section><h2>One</h2><p>Short.<p>{LONG}</section><section><p>{LONG}<p>End.</section></div>", f"One\nShort.\n{LONG.strip()}\n{LONG.strip()}\nEnd."),
    (f"<div class='no-sidebar'>{LONG}</div><p>{LONG}", f"{LONG.strip()}\n{LONG.strip()}"),
]


@pytest.mark.parametrize("html,text", PAGES)
def test_known_articles(html, text):
    assert main_text(html) == text


def test_very_long_and_deep_pages():
    assert len(main_text("<article>" + "<div>" * 5000 + "x " * 200_000)) == 399_999


def test_column_keeps_other_columns(spark):
    pages = spark.createDataFrame([(i, h, "kept") for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string")
    got = extract_main_text(pages).orderBy("page_id").collect()
    assert [(r.main_text, r.text) for r in got] == [(t, "kept") for _, t in PAGES]
    assert extract_main_text(pages.limit(0)).count() == 0
