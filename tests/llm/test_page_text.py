import random
import time

from scorelane.llm import page_text
from scorelane.llm.page_text import Page, align


def made_up_page(i):
    """Pages of one template, with a notice that carries no telling name."""
    return (f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><nav><ul><li><a href=/{i}>go {i}</a></ul></nav>"
            f"<div class=box>All texts are provided as they are.</div><!-- <p>no</p> --><div class='ad'>buy {i}</div>"
            f"<div class=story><h2>Head&nbsp;&amp; {i}</h2><p>one <b>t</b>wo\n {i}<p>th&eacute; end{'' if i % 2 else '<p>more'}</div>"
            f"<div id=comments>first {i}!</div><footer>&copy; {i}</footer><script>var a='</p>'</script></body></html>")


def test_template_and_furniture_are_left_out(spark):
    rows = [(i, "http://A.example.com/x", made_up_page(i), "own") for i in range(12)]
    rows += [(20, "http://b.example.com", "<p>alone</p> text", "own"), (21, None, None, None), (22, "", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.row.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert got == {i: f"Head & {i} one two {i} thé end{'' if i % 2 else ' more'}" for i in range(12)} | {
        20: "alone text", 21: "", 22: ""}
    assert page_text.main_texts(pages.limit(0)).count() == 0


def test_articles_keep_everything():
    page = Page("<div>crumbs</div><article><header><h1>A</h1></header><p>a<br>b</p><aside>x</aside></article><p>later")
    assert page.main_text(set()) == "A a b"
    assert Page("<p title='a>b'>x &lt; y<!-- open").main_text(set()) == "x < y"


def test_only_the_constant_text_itself_is_left_out(spark):
    """Made-up hosts: one titles nearly all pages alike, the other has many copies of one page."""
    rows = [(i, "http://a.example.com", f"<h1>{'Real title' if i == 7 else 'Untitled'}</h1><p>text {i}</p>") for i in range(20)]
    rows += [(100 + i, "http://b.example.com", "<h1>Copied</h1><p>old text</p>") for i in range(30)]
    rows += [(200, "http://b.example.com", "<h1>Other</h1><p>new text</p><ul><li>item</ul>")]
    got = {r.row.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{'Real title ' if i == 7 else ''}text {i}" for i in range(20)} | {
        100 + i: "Copied old text" for i in range(30)} | {200: "Other new text item"}


def test_copies_are_no_evidence_of_a_template(spark):
    """A made-up host where one page has many copies and the others share its heading."""
    rows = [("http://a.example.com", f"<h1>News</h1><p>text {max(i, 27)}</p>") for i in range(30)]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert {r.text for r in page_text.main_texts(pages).collect()} == {f"News text {i}" for i in (27, 28, 29)}


def test_blocks_around_the_article_are_no_furniture():
    text = lambda html: Page(html).main_text(set())
    story = "<h1>Title</h1><p>The first paragraph.</p><p>The second one.</p>"
    whole = "Title The first paragraph. The second one."
    assert text(f"<html class=no-ads><body class='has-sidebar'><nav>menu</nav>{story}<div class=sidebar>x</div></body>") == whole
    assert text(f"<body><form id=page><div class=menu>menu</div><div>{story}</div><footer>f</footer></form></body>") == whole
    assert text(f"<div>Skip</div><form><div class='widget-content'>{story}</div><div class=ad>buy</div></form>") == f"Skip {whole}"
    assert text(f"<div class='has-sidebar'>{story}<div class=sidebar>more to read</div></div>") == whole
    assert text(f"<form><article class='post share'>{story}</article></form><div>later</div>") == whole
    assert text(f"<aside><main class=search>{story}</main></aside>") == whole
    assert text(f"<head><title>t</title>{story}") == whole
    parts = story.replace("<p>", "<hr><div class='page-widget text'><p>").replace("</p>", "</p></div>")
    assert text(f"<div class='page-widget heading'>{parts}</div>") == whole
    assert text("<article><h1>Title</h1><div class='entry has-share'><p>The text.</p></div></article>") == "Title The text."


def test_unclosed_elements_keep_the_text_after_them():
    text = lambda html: Page(html).main_text(set())
    assert text("<p>one <svg/> two</p><p>three</p>") == "one two three"
    assert text("<p>one <svg class='a'><title/><style/><g><svg>x</svg>y</g></svg> two</p><p>three</p>") == "one two three"
    for tag in ("button", "select", "object", "iframe", "noscript", "template"):
        assert text(f"<p>one <{tag} class=a></p><p>two</p><{tag}>no</{tag}><p>three</p>") == "one two three"
        assert text(f"<p>one</p><{tag}><p>two</p>") == "one two"
    assert text("<p>one</p><button-row>two</button-row><p>three</p>") == "one two three"
    for tag in ("script", "style", "title", "textarea"):
        assert text(f"<p>one</p><{tag}>var a = '<p>two</p>'") == "one"
    assert text("<script>'<button>'</script><p>one</p><script>'</button>'</script>") == "one"


def test_long_furniture_is_no_article():
    text = lambda html: Page(html).main_text(set())
    assert text(f"<h1>A</h1><p>short</p><div id=comments class='comments-area'>{'<p>I say</p>' * 50}</div>") == "A short"
    assert text("<p>short</p><div class='comment-list'>" + "<p>I say</p>" * 50 + "</div>") == "short"
    assert text("<h1>Contact</h1><form>Your name, address and message</form><div class=ad>buy this and that</div>") == "Contact"
    assert text("<nav>menu</nav><footer>foot</footer>") == ""


def test_trees_are_aligned_in_order():
    a = Page("<div><h1>x</h1><p>1</p><table>2</table></div>")
    b = Page("<div><ul>0</ul><p>1</p><section>s</section><table>2</table></div>")
    assert {(a.kinds[i], b.kinds[j]) for i, j in align(a, b).items()} == {(k, k) for k in ("page", "div", "p", "table")}


def plain_matching(a, b, i=0, j=0):
    """Size of the largest matching in order below two nodes, over all choices."""
    if a.kinds[i] != b.kinds[j]:
        return 0

    def best(xs, ys):
        if not xs or not ys:
            return 0
        both = plain_matching(a, b, xs[0], ys[0])
        return max(both + best(xs[1:], ys[1:]) if both else 0, best(xs[1:], ys), best(xs, ys[1:]))

    return 1 + best(a.children[i], b.children[j])


def test_alignment_is_as_large_as_over_all_choices():
    rng = random.Random(3)

    def tree(depth):
        return "".join(f"<{t}>{tree(depth - 1) if depth else 'x'}</{t}>" for t in rng.choices(["div", "ul", "h2", "table"], k=rng.randint(0, 4)))

    for _ in range(60):
        a, b = page_text.Page(tree(2)), page_text.Page(tree(2))
        matched = page_text.align(a, b)
        assert len(matched) == plain_matching(a, b) and len({*matched.values()}) == len(matched)
        assert all(a.kinds[i] == b.kinds[j] and (i == 0 or matched[a.parents[i]] == b.parents[j]) for i, j in matched.items())
        places = sorted(matched.items())
        assert all(j < k for (i, j), (x, k) in zip(places, places[1:]) if a.parents[i] == a.parents[x])


def test_deep_and_long_pages_finish_in_seconds():
    began = time.monotonic()
    deep = [page_text.Page('<div class="widget">' * n + "<p>text</p>" + "</b></div>" * 50) for n in (10_000, 9_000)]
    assert len(page_text.align(*deep)) >= 9_000 and deep[0].main_text(set()) == "text"
    rng = random.Random(1)
    long = [page_text.Page("".join(f"<{t}>{i}</{t}>" for i, t in enumerate(rng.choices(["h2", "p", "ul", "pre"], k=5000)))) for _ in "ab"]
    assert len(page_text.align(*long)) > 1000
    assert time.monotonic() - began < 30


def test_template_finds_the_article_without_telling_names(spark):
    """Made-up pages whose menus and notes are plain blocks with meaningless names."""
    rows = [(i, f"http://one.example/{i}", f"<div class=ka><p>Home Shop About</p></div><div class=kb><h1>Story {i}</h1><p>About {i} things.</p></div>"
                                           "<div class=kc><p>All rights kept.</p></div>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.row.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert got == {i: f"Story {i} About {i} things." for i in range(12)}
