from pyspark.sql import functions as F

from offerloom.llm.main_text import extract_main_text, main_text

LONG = "This is a paragraph of the article, and it has all of the small words that running prose is made of."
# made-up page with everything that may stand around an article
PAGE = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p {{}}</style><script>var a = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>The site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">{LONG}</a></ul></nav>
<div class="cookie-notice">{LONG}</div>
<div class="post"><h2>Head&shy;ing &amp; more</h2><p>{LONG}<p>Short  one,<br>two <b>bo</b>ld&nbsp;words.<aside>{LONG}</aside>
<ul><li>First</li><li>Second</li></ul><form><label>Name</label><input><button>Send</button></form><p>{LONG}</p></div>
<div class="links"><a href="/1">One more</a> <a href="/2">Another one</a></div>
<section id="comments"><p>{LONG}</p></section><!-- <p>{LONG}</p> --><footer><p>{LONG}</p></footer></body></html>"""


def test_article_without_what_surrounds_it():
    want = ["Head­ing & more", LONG, "Short one, two bold words.", "First", "Second", LONG]
    assert main_text(PAGE).split("\n\n") == want


def test_short_blocks_follow_their_neighbours():
    menu = "".join(f'<div><a href="/{k}">Entry {k}</a></div>' for k in range(5))
    assert main_text(f"<div>Menu</div>{menu}<p>{LONG}</p><p>Ok.</p><p>{LONG}</p>") == f"{LONG}\n\nOk.\n\n{LONG}"
    assert main_text("<article><h1>Title</h1><p>Tiny.</p></article><footer>x</footer>") == "Title\n\nTiny."


def test_long_blocks_stay_in_any_language():
    text = "Сегодня утром жители города увидели первый снег, который выпал намного раньше обычного срока."
    menu = '<div><a href="/1">Новости</a> <a href="/2">Погода</a></div>'
    assert main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div>{menu}") == f"{text}\n\n{text}"


def test_articles_keep_their_linked_blocks():
    references = "".join(f'<li><a href="/{k}">Source {k}</a></li>' for k in range(3))
    article = f'<article><h2><a href="/own">Heading</a></h2><p>{LONG}</p><ol>{references}</ol><nav><a href="/">Home</a></nav></article>'
    assert main_text(f'{article}<div><a href="/next">Next</a></div>') == f"Heading\n\n{LONG}\n\nSource 0\n\nSource 1\n\nSource 2"


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>a<div>b</p></span>c"), (5, f"<p>{LONG}</p>" * 5_000), (5, "<<a <p"), (None, "<script>x")]
    pages = spark.createDataFrame([(i, None, html) for i, html in rows], "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = [(r.page_id, r.text) for r in extract_main_text(pages).collect()]
    assert found[:4] == [(1, ""), (2, ""), (3, "plain words"), (4, "a\n\nb\n\nc")]
    assert found[4][1].count(LONG) == 5_000 and found[6] == (None, "")
    assert extract_main_text(pages.limit(0)).collect() == []


def test_unclosed_and_stray_tags_cost_no_more_than_others():
    """Deep nesting, made up of thousands of tags that nothing closes."""
    import time

    def seconds(n):
        started = time.process_time()
        text = main_text("<div>" + "<b>" * n + "</i>" * n + "A long enough text that stands in the middle of it all, and that is to be kept as it is." + "</div>")
        assert text.startswith("A long enough")
        return time.process_time() - started

    seconds(1000)
    assert seconds(80_000) < 40 * max(0.02, seconds(8_000))


def test_an_inline_end_tag_stays_within_its_block():
    assert main_text("<article><a href=x>one<p>two</a> three</p></a> four</article>") == "one\n\ntwo three\n\nfour"
