import time

import pytest

from payforge.llm.html_text import main_text, with_main_text

STORY = "<h1>A title</h1><p>First, a <b>bold\n  word &amp; more.<br>Then this.<p>Ok.</p><ul><li>one<li>two</ul>"
WORDS = "Some words stand here, and then more of them follow, so that it reads like a text."
TOLD = "A title\nFirst, a bold word & more. Then this.\nOk.\none\ntwo"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""), ("", ""), ("   <p> </p>", ""), ("plain &lt;text", "plain <text"), ("a < b and c", "a < b and c"),
        (f"<article>{STORY}</article>", TOLD),
        (f"<html><head><title>no</title><style>p{{}}</style><script>var t='</p>';</script></head><body><header>Site, a site.</header>"
         f"<nav><ul><li><a href='/x'>menu</a></ul></nav><!-- ad --><div class=ad>Buy, buy, buy now. It is cheap.</div><article>{STORY}"
         f"<aside>See also, this.</aside><section id='comments'><p>Great, great, great. I like it.</p></section></article>"
         f"<form>Name: <input></form><div class='cookie-notice'>We use cookies, as all do.</div><footer>&copy; me</footer>", TOLD),
        (f"<body><div id=top>Home</div><div class='post'><div>{STORY}</div></div><div class='sideBar'>Links, here.</div></body>", TOLD),
        ("<article><p>Ti.</p></article><div>Long words without any class, but outside. They go on, and on.</div>", "Ti."),
        ("<div class='page with-sidebar'><article class='post comments'>A text.<article class=comment>Hi!</article></article></div>", "A text."),
        ("<p title=\"a > b\">x</p><p>y</p><P>z", "x\ny\nz"), ("<p title=\"open>x</p>", "x"),
        ("<article><table><tr><td>a<td>b<tr><td>c</table>tail</article>", "a\nb\nc\ntail"),
        # Frames around the whole page that are named like furniture, or are a form.
        (f"<body><form id=aspnetForm><div class=nav>Home</div><article>{STORY}</article><button>Go, now.</button></form></body>", TOLD),
        (f"<form id=f action=/><div>{STORY}</div><select><option>One, two.</select></form>", TOLD),
        (f"<div class='layout sidebar-right'><div>{STORY}</div><div class=sidebar>Links.</div></div>", TOLD),
        (f"<div id='page' class='menu-open'><nav>Home</nav><main>{STORY}</main></div>", TOLD),
        (f"<main><div class='sidebar-right'>{STORY}</div><div class=ad>Buy.</div></main>", TOLD),
        (f"<a>Skip this.</a><nav><a href=/>Home</a><article>{STORY}</article>", TOLD), (f"<aside>{STORY}</aside>", TOLD),
        ("<article><p>A text, whole.</p><section id='related-work'><p>Others.</p></section><div class='related-posts'>No.</div></article>", "A text, whole.\nOthers."),
        ("<article>Short.</article><section id=comments><article>Long, long, long. I like it, all of it.</article></section>", "Short."),
        ("<div>A post.</div><ol class=commentlist><li><article>Long, long, long. I like it.</article></ol>", "A post."),
        ("<nav>Home</nav><div class=ad>Buy, buy.</div><article></article><footer>Me.</footer>", ""), ("<nav>Home</nav>", ""),
        # Headings in an article's own header are its titles; the rest of such a header is not.
        (f"<header><h1>Site</h1></header><article><header class=top><h1>Ti</h1><p>By me.</p></header><p>{WORDS}</p></article>", f"Ti\n{WORDS}"),
        (f"<main><div class='entry-header'><h2>Ti</h2></div><p>{WORDS}</p></main>", f"Ti\n{WORDS}"),
        # A teaser marked up as an article does not outweigh a long text.
        (f"<div><article>More.</article></div><div><p>{WORDS * 20}</p></div>", WORDS * 20),
        ("<p>x</p><b <!-- a", "x\n<b"), ("<p>x<script>a</script y", "x"), ("<p>x</p><!-- > <p>y", "x"),
        # An article in several sections, with short blocks.
        (f"<div>Home</div><h1>Title</h1><section id='a'>{f'<p>{WORDS}</p>' * 13}</section><section id='b'>{f'<p>{WORDS}</p>' * 7}</section><div>Imprint</div>",
         "\n".join(["Title", *[WORDS] * 20])),
        (f"<div><a>Home</a></div><div><h2>T</h2><div class=x><p>{WORDS * 40}</p></div><div class=y><p>{WORDS}</p></div></div>", f"T\n{WORDS * 40}\n{WORDS}"),
        (f"<div class=post><p>{WORDS * 9}</p><table><tr><th>a<td>1</table><div><ul><li>b</ul></div><p>{WORDS}</p><ul><li>c</ul></div><div>Imprint</div>",
         f"{WORDS * 9}\na\n1\nb\n{WORDS}\nc"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_long_page_and_clashing_columns(spark):
    long = "<article>" + "<p>word, word.</p>" * 20_000 + "</article>"
    df = spark.createDataFrame([(1, long, 5), (2, None, 5), (2, None, 5)], "page_id long, html string, text int")
    rows = with_main_text(df).orderBy("page_id").collect()
    assert rows[0].text == "\n".join(["word, word."] * 20_000) and rows[0].n_chars == len(rows[0].text)
    assert [(r.text, r.n_chars) for r in rows[1:]] == [("", 0), ("", 0)]
    assert with_main_text(df.limit(0)).isEmpty()


@pytest.mark.parametrize("piece", ["<a ", "<a href='", "<a '>'", "<a \"'>", "<!", "<a<", "</script ", "<div>x", "<x>", "</p>", "<p><ul><li>x", "<div class=ad>x", "&lt", "<article>x"])
def test_damaged_pages_take_linear_time(piece):
    page = "<p>Start.</p><script>1</script>" + piece * (1_000_000 // len(piece))
    began = time.process_time()
    assert main_text(page).startswith(("Start.", "x"))
    assert time.process_time() - began < 20
