"""Main text of pages whose article is known, because each test page is made up around it."""

import random

import pytest

from lodlens.llm.page_template import Page, extract_main_text, host_templates

SCHEMA = "page_id long, url string, html string, host string, text string, containers int"


def _sentences(r, n):
    return " ".join("".join(r.choice("abcdeé") for _ in range(r.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def _labelled(r, title, paragraphs):
    body = "".join(f"<p>{p}" for p in paragraphs)
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{a:b}}</style><script>var t='</p><article>';</script></head><body>"
            f"<header><h1>Site name</h1></header><nav><ul><li><a href='/a'>{_sentences(r, 3)}</a><li><a href=b>b</a></ul></nav>"
            f"<article><header><h1>{title}</h1></header>{body}<div class='newsletter-box'><form>Mail <input name=x></form></div>"
            f"<aside>{_sentences(r, 9)}</aside></article><section id=comments><p>{_sentences(r, 300)}</p></section>"
            f"<div class=\"cookieNotice\">{_sentences(r, 8)}</div><footer>&copy; {_sentences(r, 4)}</footer>")


def _unlabelled(r, title, paragraphs):
    """A layout of plain divs: only its repetition over the host's pages tells what is what."""
    links = "".join(f"<div><a href=/{i}>{_sentences(r, 12)}</a></div>" for i in range(12))
    return (f"<html><body><div id=top>{links}</div><div id=page-{r.randrange(99)}><h2>{title}</h2><div class=t>"
            + "".join(f"<p>{p}</p>" for p in paragraphs) + "<div class=q>" + "All texts on this site are free to read for everyone. " * 3
            + f"</div></div></div><div id=low>{'Made with care in our small office by the sea. ' * 30}</div></body></html>")


@pytest.fixture(scope="module")
def pages():
    r = random.Random(11)
    rows, want = [], {}
    for i in range(60):
        title = f"Title {i} &amp; more"
        paragraphs = [_sentences(r, r.randrange(20, 60)) for _ in range(r.randrange(2, 6))] + ["The same last paragraph."]
        if i == 4:
            paragraphs[0] = "x  &lt;b&gt;\n\ty<br>z &eacute; " + "long " * 100_000
        layout, host = (_labelled, "Labelled.test") if i % 2 else (_unlabelled, "plain.test:80")
        rows.append((i, f"https://{host}/{i}?q=1", layout(r, title, paragraphs), "h", "t", i))
        text = [title.replace("&amp;", "&"), *paragraphs]
        if i == 4:
            text[1] = "x <b> y z é " + ("long " * 100_000).strip()
        want[i] = "\n\n".join(text)
    return rows, want


def test_articles_of_two_hosts(spark, pages):
    rows, want = pages
    odd = [(100, None, None, None, None, None), (101, "no host", "", "h", "t", 1), (102, "http://alone.test", "Just text", "h", "t", 1),
           (103, None, "<p>One<p>Two &am", "h", "t", 1), (None, "http://plain.test:80/", "<", "h", "t", 1)]
    got = extract_main_text(spark.createDataFrame(rows + odd + rows[:4], SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) + len(odd) + 4
    want = want | {100: "", 101: "", 102: "Just text", 103: "One\n\nTwo &am", None: "<"}
    wrong = [(r.page_id, r.text[:200], want[r.page_id][:200]) for r in got if r.text != want[r.page_id]]
    assert not wrong


def test_copies_are_no_template(spark):
    html = "<body><article><section><p>Only this.</p></section></article><footer>F</footer>"
    copies = spark.createDataFrame([(i, "http://copies.test/", html, "", "", 0) for i in range(9)], SCHEMA)
    assert {r.text for r in extract_main_text(copies).collect()} == {"Only this."}


def test_template_holds_what_all_pages_share(spark, pages):
    found = {r.host: r for r in host_templates(spark.createDataFrame(
        [(("plain", "labelled")[row[0] % 2], row[2]) for row in pages[0]], "host string, html string")).collect()}
    # The two texts that every page of the plain layout repeats: the note in the article and the one at the end.
    assert len(found["plain"].fixed) == 2
    assert 5 <= len(found["plain"].containers) < 40


def test_broken_markup():
    def text(html):
        return Page(html).main_text({}, set())

    assert text("<article><p class=ad>Buy<p>Read <span class='ad'>now <span>or</span> never</span>this</article>") == "Read this"
    assert text("<p>1 < 2 and <i>3</i><!-- no --> > 2<scr") == "1 < 2 and 3 > 2"
    assert text("<div><p>a</i></b></div></div><p>b<script>x") == "a\n\nb"
    assert text('<p title="a > b">c</p><a href="open>d</a> e') == "c\n\nd e"
    assert text("<table><tr><td>a<td>b<tr><td>c</table>") == "a\n\nb\n\nc"
    assert text("<div>" * 20_000 + "deep") == "deep"
    assert text("") == text("<!-- open") == text("<nav>menu</nav>") == ""
