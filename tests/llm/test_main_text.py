"""Main text of pages made up for the tests, with and without markup that names their parts."""

from __future__ import annotations

import pytest

from eventlens.llm.main_text import main_text, text_blocks

SCHEMA = "page_id bigint, url string, html string, text string, row int, host string"


def extract(spark, pages: dict) -> dict:
    rows = [(i, url, html, "x", 1, "y") for i, (url, html) in pages.items()]
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


@pytest.mark.parametrize(("html", "text"), [
    ("<p>One</p>two<b>th</b>ree<br>four &amp; &eacute;&#33;", "One twothree four & é!"),
    ("<header>Site</header><article><header><h1>Title</h1></header><p><b>Bold<br><p>More</article><footer>End</footer>", "Title Bold More"),
    ("<article>A<div class='comment-list'><p>Nice!</div>B<form>Mail <input> <button>Go</button></form>C</article>", "A B C"),
    ("<title>T</title><script>var a='</p><p>no'</script><style>p{}</style><!-- <p>no</p> --><p>Yes", "Yes"),
    ("<div class='has-sidebar'><p>Kept</div><div class=sidebar>Not</div><div id='AdSlot'>Not</div><p hidden>Not</p>", "Kept"),
    ("<nav><ul><li>Menu<li>Two</ul></nav><main><p>Main</p><aside>Side</aside></main><p>Outside", "Main"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table>", "a b c d 1 2 3"),
    ("a < b and <3 <p title='x > y'>c</p> <a href=\"cut", "a < b and <3 c"),
    ("<article>one</article><div>ad</div><article>two</article></p></div></article>", "one two"),
    ("  \n ", ""),
])
def test_markup(html, text):
    assert " ".join(text_blocks(html)[0]) == text


def test_repeats_on_a_host_are_removed(spark):
    menu = "<div><span>Start</span><p>About us<p>Contact our team</div>"
    notice = "<div>We store small files on your device.</div>"
    page = lambda text: f"{menu}<div><p>{text}</p><p>It ends here.</p></div>{notice}"
    stories = [f"Story {i} tells of number {i} alone." for i in range(6)]
    pages = {i: ("http://News.example/a?b", page(s)) for i, s in enumerate(stories)}
    pages |= {10: ("http://news.example/copy", page(stories[0])), 11: ("http://other.example/", page(stories[1])),
              12: (None, page(stories[2])), 13: ("no host", page(stories[2])), 14: ("http://news.example/", None),
              15: ("http://news.example/", ""), 16: ("http://news.example", f"<article>{notice}</article>")}
    found = extract(spark, pages)
    whole = lambda s: f"Start About us Contact our team {s} It ends here. We store small files on your device."
    # "It ends here." has too few words to count alone, but it always stands beside the notice.
    assert [found[i] for i in range(6)] == stories
    assert found[10] == stories[0] and found[11] == whole(stories[1]) and found[12] == found[13] == whole(stories[2])
    assert found[14] == found[15] == "" and found[16] == "We store small files on your device."


def test_copies_keep_their_text(spark):
    html = "<div><p>The very same words stand here.</p><p>And some more of them follow.</p></div>"
    found = extract(spark, {i: ("http://a.example/", html) for i in range(4)})
    assert set(found.values()) == {"The very same words stand here. And some more of them follow."}
    assert extract(spark, {}) == {}


def test_repeats_in_most_articles_of_a_host_are_removed(spark):
    notice, quote = "We store small files on your device.", "The river rose by two metres overnight."
    said = lambda i: f"Story {i} tells of number {i} alone, and it has much to say."
    story = lambda i: f"<article><h1>{said(i)}</h1>{f'<p>{quote}</p>' if i < 3 else ''}<p>{notice}</p></article>"
    pages = {i: ("http://news.example/", story(i)) for i in range(6)}
    pages |= {i: ("http://small.example/", story(i)) for i in (10, 11)}
    # Versions of one article share most of their text and keep it.
    pages |= {i: ("http://versions.example/", f"<article><p>{said(0)}</p><p>{quote}</p><p>Version {i}</p></article>") for i in range(20, 26)}
    found = extract(spark, pages)
    assert [found[i] for i in range(6)] == [f"{said(i)} {quote}" if i < 3 else said(i) for i in range(6)]
    assert found[10] == f"{said(10)} {notice}" and found[25] == f"{said(0)} {quote} Version 25"
