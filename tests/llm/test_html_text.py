"""Main text of pages made for the test, and of all sample pages."""

import html
import re

from sitewright.llm.html_text import extract_text, main_text, page_texts
from sitewright.llm.tables import read_table
from tests.conftest import sf_dir

PARAGRAPH = "A long enough paragraph that tells a story, with commas, clauses and a full stop at its end. " * 3


def test_furniture_goes_and_the_article_stays():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body>
      <header><a href="/">Home</a></header><nav><ul><li><a>One</a></li><li><a>Two</a></li></ul></nav>
      <div class="cookie-notice">We use cookies to make this site work as well as it can for everyone.</div>
      <div id="main"><h1>Head &amp; line</h1><p>{PARAGRAPH}<p>Short one.<br>Same   block&nbsp;here</p>
      <form><input><button>Send</button></form><script>var a = "<p>no</p>";</script>
      <p>{PARAGRAPH}</p></div>
      <aside>{PARAGRAPH}</aside><div class="comments"><p>{PARAGRAPH}</p></div>
      <footer>&copy; Somebody</footer></body></html>"""
    text = PARAGRAPH.strip()
    assert main_text(page) == f"Head & line\n{text}\nShort one. Same block here\n{text}"


def test_an_article_in_sections_stays_whole():
    text = PARAGRAPH.strip()
    parts = f"<h1>Headline</h1><p>{text}</p><section>{f'<p>{text}</p>' * 12}</section><section><p>{text}</p></section>"
    for tag in ("article", "div"):
        page = f"<body><nav><a>Home</a></nav><{tag}>{parts}</{tag}><footer>Somebody</footer></body>"
        assert main_text(page) == "\n".join(["Headline", *[text] * 14])


def test_sample_pages_give_their_articles(spark):
    pages = {r.page_id: r for r in page_texts(spark, sf_dir("0.01")).collect()}
    for page in read_table(spark, sf_dir("0.01"), "pages").collect():
        article = re.search(r"<article>(.*)</article>", page.html or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>|<br>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split()) for block in blocks]
        assert pages[page.page_id].text == "\n".join(filter(None, blocks))
        assert pages[page.page_id].n_chars == len(pages[page.page_id].text)


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "u", "plain text"), (4, "u", "</p></div><p>x<p>y"),
            (5, "u", "<" * 50), (6, "u", "<div>" * 3000 + "deep"), (7, "u", "<p>&#x41;&lt;b&gt; &unknown; 1 < 2</p>"),
            (8, "u", "<!-- only a comment --><script>x</script>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(
        [(*row, "c") for row in rows], "page_id long, url string, html string, text string")).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 6, 7, 8)] == ["", "", "plain text", "x\ny", "deep", "A<b> &unknown; 1 < 2", ""]
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_classes_that_name_what_a_block_has_keep_the_article():
    # pages made up for the test
    words = "A sentence of the article that is long enough to count as text. " * 4
    for names in ("content has-sidebar", "no-sidebar", "content-with-menu", "post share-enabled"):
        page = f'<body><div class="menu"><a>Home</a></div><div class="{names}"><p>{words}</p><p>{words}</p></div></body>'
        assert main_text(page) == "\n".join([words.strip()] * 2), names


def test_pages_without_an_article_element_lose_what_surrounds_the_text():
    # pages made up for the test
    text = PARAGRAPH.strip()
    links = "".join(f'<a href="/{n}">Link {n}</a> ' for n in range(9))
    body = f"<p>{text}</p><p>Short.</p><div>{text}</div><p>The end.</p>"
    for around in ("<div class='post'>{}</div>", "<table><tr><td>{}</td></tr></table>", "<section><div>{}</div></section>"):
        page = (f"<body><div>{links}</div><h1>Headline</h1>{around.format(body)}<div>{links}</div>"
                "<div>&copy; 2024 Somebody</div></body>")
        assert main_text(page) == f"Headline\n{text}\nShort.\n{text}\nThe end.", around


def test_sections_of_unequal_length_stay():
    # a page made up for the test
    text = PARAGRAPH.strip()
    short = "A closing section of one short sentence, and of another one after it."
    page = f"<body><div><h1>Head</h1><div><p>{text * 20}</p><p>{text}</p></div><div><p>{short}</p><p>{short}</p></div></div></body>"
    assert main_text(page) == "\n".join(["Head", text * 20, text, short, short])
