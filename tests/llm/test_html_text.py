"""Main text of made-up pages that the extractor has not seen, and of odd ones."""

import time

from qalake.llm import html_text
from tests.llm.rows import documents, prose

BODY = ["A heading & more", *(" ".join(prose(i, 3 + 12 * i).split()) for i in range(8))]
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="</p>";
</script></head><body><nav><a href="/x">{0}</a><a>b</a></nav><!-- ad --><div class="ad">{0}</div>
<{1}><h1>A heading &amp; more</h1>{2}</{1}><section id="comments"><p>{0}</p></section>
<footer>&copy; {0}"""


def extract(page):
    return html_text.main_text(page, html_text.grow(*html_text.labelled_blocks()))


def test_main_text_of_unseen_pages():
    noise = prose(50, 40)
    for tag in ("article", "main"):
        for style in ("<p>{}</p>", "<p><b>{}<br>", "<div>\n {} </div>"):
            page = PAGE.format(noise, tag, "".join(style.format(t) for t in BODY[1:]))
            assert extract(page) == "\n".join(BODY)


def test_pages_without_named_elements():
    text = [" ".join(prose(i, 60).split()) for i in range(4)]
    page = ("<div><a>Home</a> <a>News</a></div>" + "".join(f"<p>{t}</p>" for t in text)
            + "<div><a>Terms</a> <a>Contact</a></div>")
    assert extract(page) == "\n".join(text)


def test_names_of_wrappers_do_not_decide():
    text = [" ".join(prose(i, 60).split()) for i in range(3)]
    body = "".join(f"<p>{t}</p>" for t in text)
    for page in ("<main class='content has-sidebar'>{}</main>", "<div class='page no-sidebar'>{}</div>",
                 "<div class='widget'><article>{}</article></div>", "<div class='search-page'>{}</div>",
                 "<div class='post comments-open'>{}</div>", "<section class='banner-text'>{}</section>"):
        assert extract(page.format(body)) == "\n".join(text)


def test_heading_of_an_entry_is_kept():
    text = " ".join(prose(1, 60).split())
    for page in ("<article>{}</article>", "{}"):
        entry = f"<div class='entry-header'><h1>On wells</h1></div><div class='entry'>{text}</div>"
        assert extract(page.format(entry)) == f"On wells\n{text}"


def test_time_grows_with_the_page_only():
    for part in ("<a", "<a b='", '<a b="', "<!", "<nav>", "</a", "<a =  ", "<div class='menu'>", "<p"):
        start = time.process_time()
        extract(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 20, part


def test_links_within_an_article_are_left_out():
    text = [" ".join(prose(i, 60).split()) for i in range(3)]
    links = "".join(f"<li><a>subject {i}</a></li>" for i in range(5))
    page = "<article>" + "".join(f"<p>{t}</p>" for t in text) + f"<ul>{links}</ul></article>"
    assert extract(page) == "\n".join(text)


def test_odd_pages(spark):
    odd = [None, "", "<", "<article>a < b &am", "<script>never closed", "no tags at all",
           "<article>" + "<p>word " * 20_000]
    docs = documents(spark, odd)
    rows = docs.select("doc_id", html_text.main_text_column(docs["text"]).alias("t")).collect()
    got = {r.doc_id: r.t for r in rows}
    assert len(rows) == len(odd) + 1
    assert got[0] == got[1] == got[4] == "" and got[3] == "a < b &am"
    assert got[6].count("\n") == 19_999
