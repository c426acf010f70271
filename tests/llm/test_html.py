"""Article text of small pages that the tests write."""

import time

import pytest

from cinelake.llm import html

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header class="site"><p>Site name</p></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="layout"><div class="ad">Buy this now.</div><article id="post-{n}"><header><h1>Title {n}</h1></header>
<div class="entry post-{n}"><p>First &amp; <b>best</b>
 text&nbsp;here.<p>Second<br>line.<div class="notice">We changed our terms.</div><ul><li>One<li>Two</ul>{more}</div>
<section class="comments"><article><p>A reader's long comment, longer than all the rest of this page taken together.</article></section></article>
<div class="sidebar"><p>{side}</p></div></div><form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"""
WANTED = "Title 7\nFirst & best text here.\nSecond line.\nOne\nTwo"


def plain(source):
    return html.text_at(html.parse(source), {})


def test_only_the_article_is_left():
    assert plain(PAGE.format(n=7, more="", side="Short.")) == WANTED
    assert plain("") == plain("<nav>Menu</nav>") == plain("<script>never closed") == ""
    assert plain("plain text &lt;only") == "plain text <only"
    assert plain("<p>a <i>b</i>c<p>d<table><tr><td>e<td>f</table>") == "a bc\nd\ne\nf"
    assert plain("<body><p class=ad>Buy.<p>Text.") == "Text."
    assert plain("<div>cut off <p>in the mid") == "cut off\nin the mid"
    assert plain("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


def test_closing_tags_in_a_skipped_element_stay_inside():
    page = "<div class=entry><p>A</p><{0}><div>ad 1<section><p>ad 2</section></div><p>ad 3</p><ul><li>ad 4</ul></{0}><p>B</p></div><div>C</div>"
    for tag in ("aside", "nav", "form", "footer"):
        containers = html.parse(page.format(tag))
        assert html.text_at(containers, ["body/div.entry"]) == "A\nB", tag
        assert html.text_at(containers, ["body"]) == "A\nB\nC", tag
    assert plain("<div><p>A <span hidden>x<span>y</span>z</span> B</p></div>") == "A B"
    assert plain("<div><nav>never closed</div><p>Text.") == "Text."


def test_only_names_of_attributes_count():
    assert plain('<p>The <a href="/wiki/Hidden_Markov_model">hidden Markov model</a> is <a href=/hidden/x>old</a>.</p>') == "The hidden Markov model is old."
    assert plain('<section title="The hidden valley" data-id="header-3" data-class=ad><p>Text.</p></section>') == "Text."
    assert plain("<div title='id=menu'>A</div><div CLASS = 'ad'>B</div><div title=\"x\"hidden>C</div><div id=a id=ad>D</div>") == "A\nD"


def test_a_word_in_a_name_does_not_drop_the_article():
    text = "<p>Running text of the article. " * 5
    lines = "\n".join(["Running text of the article."] * 5)
    assert plain(f'<div><h2 id="related-work">Related work</h2><p id="notice">One <span class="share-price">two</span>.{text}</div>') == f"Related work\nOne two.\n{lines}"
    for start, end in [
        ('<article class="post category-social">', "</article>"),
        ('<article class="post comments-open">', "</article>"),
        ('<div class="layout-sidebar-right">', "</div>"),
        ('<form id="aspnetForm"><div class="page">', "</div></form>"),
        ('<div class="widget">', "</div>"),
    ]:
        page = f'<body><nav>Menu</nav>{start}{text}<div class="ad-box">Buy this.</div><form>Sign up</form>{end}<p class="ad">Buy.</p></body>'
        assert plain(page) == lines, start
    comments = f'<div class="post"><p>Short.</p></div><div class="comment-list">{text}</div>'
    assert plain(comments) == "Short."


def test_a_host_overrules_a_mark():
    page = '<form><div class="text"><p>Short.</p><div class="ad">Buy.</div></div></form><div class="box"><p>A box of text that is much longer.</p></div>'
    containers = html.parse(page)
    assert html.text_at(containers, ["body/form/div.text"]) == "Short."
    assert html.text_at(containers, []) == "A box of text that is much longer."


def test_a_page_follows_its_host(spark):
    body = '<div class="a{n}"><div class="text"><p>{text}</p></div><div class="box"><p>{box}</p></div></div>'
    pages = [(i, f"https://h.example/{i}", body.format(n=i, text="An article of some length. " * 9, box="Some text in a box. " * 5), "x") for i in range(9)]
    pages += [(9, "http://H.example:80/", body.format(n=9, text="Short article.", box="A very long box. " * 20), "x")]
    pages += [(10, None, "<p>No host.</p>", "x"), (11, "https://h.example/e", None, "x"), (11, "https://h.example/e", None, "x"), (12, "//other.example", "", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html.main_text(frame).collect()}
    assert got[9] == "Short article." and got[10] == "No host." and got[11] == got[12] == ""
    assert html.main_text(frame).count() == len(pages) and html.main_text(frame.limit(0)).count() == 0


WORDS = "The river rose over night and the bridge had to be closed, said the town. " * 3


@pytest.mark.parametrize(
    "source,text",
    [
        ("<p title=it's>One.</p><p>Two.</p>", "One.\nTwo."),
        ('<p class="x"">Text', "Text"),
        ("<p>If a < b then c follows.", "If a < b then c follows."),
        ('<p title="never closed>One.</p><p>Two.</p>', "One.\nTwo."),
        ("<p>One.</p><p title", "One."),
    ],
)
def test_faulty_tags(source, text):
    """Tags with typical mistakes, made up for the test."""
    assert html.text_at(html.parse(source), {}) == text


def test_all_classes_and_any_depth_count():
    page = f'<div class="a b c main"><p>{WORDS}</p></div><div class="a b c rail"><p>Latest news, in short.</p></div>'
    path = html.best_path(html.parse(page))[0]
    assert html.text_at(html.parse(page), {path: 1}) == WORDS.strip()
    for depth in (20, 101, 300):
        nested = "<div>" * depth + f'<div class="widget"><p>{WORDS}</p></div>' + "</div>" * depth
        assert html.text_at(html.parse(nested), {}) == WORDS.strip()


def test_the_path_with_most_text_counts():
    page = f'<div class="box"><p>Short.</p></div><div class="story"><p>{WORDS}</p></div>'
    assert html.text_at(html.parse(page), {"body/div.box": 6, "body/div.story": 4}) == WORDS.strip()


@pytest.mark.parametrize("broken", ["<a", "<a ", "<title>", '<a x="', "<div"])
def test_many_broken_tags_take_little_time(broken):
    start = time.process_time()
    html.parse("<p>One.</p>" + broken * 100_000 + "<p>Two.</p>")
    assert time.process_time() - start < 3
