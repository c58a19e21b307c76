from ipmlens.llm.html_text import extract_main_text, main_text

# A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>Site name, since 1999.</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="ad top">Buy this now, it is cheap, really.</div>
<article><h1>A &amp; B</h1><p>First   paragraph, with
a <b>bold</b> word and <a href="x>y">a link</a>.<p>Second<br>one, also long enough to count.
<ul><li>one</li><li>two</li></ul><aside>See also</aside><form><p>Your name, please.</p></form></article>
<div id="comments"><p>Great post, thanks a lot, I liked it.</p></div>
<footer>&copy; 2024, all rights reserved.</footer></body></html>"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == ("A & B\n\nFirst paragraph, with a bold word and a link.\n\n"
                               "Second one, also long enough to count.\n\none\n\ntwo")


def test_pages_without_an_article_element():
    body = "<div class='menu'><a>Home</a></div><div><p>Long text, with stops. And more of it.</p><p>End.</p></div>"
    assert main_text(body) == "Long text, with stops. And more of it.\n\nEnd."
    assert main_text("just < text & more") == "just < text & more"


def test_an_article_inside_what_is_named_like_furniture_stays():
    text = "<p>A long paragraph, with stops. And more of it, and more.</p>" * 3
    want = "\n\n".join(["A long paragraph, with stops. And more of it, and more."] * 3)
    side = "<div class='sidebar'><p>Other news, of today.</p></div>"
    for start, end in (("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='post has-comments'>", "</div>"),
                       ("<form id='aspnetForm'>", "</form>"), ("<div class='widget'><article>", "</article></div>")):
        assert main_text(f"<body>{start}{text}{side}{end}</body>") == want
    short = "<article><p>Brief, but the article.</p></article>"
    assert main_text(f"<body><div class='page-header-wrap'>{short}</div>{side * 3}</body>") == "Brief, but the article."


def test_long_comments_do_not_join_a_short_text():
    talk = "<div class='comment-body'><p>I think so too, it is true, and well said.</p></div>" * 9
    page = f"<body><div><p>A short text, with stops. And a second sentence.</p></div><div id='comments'>{talk}</div>"
    assert main_text(page) == "A short text, with stops. And a second sentence."


def test_short_headings_directly_in_the_body_stay():
    part = "<h2>Costs</h2><p>" + "Some words, then more of them, and so on to the end of the line. " * 6 + "</p>"
    for page in (f"<html><body>{part * 4}</body></html>", part * 4):
        assert main_text(page).split("\n\n")[::2] == ["Costs"] * 4


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, None, ""), (None, "u", "<nav>x</nav>"), (3, "u", "<p>" * 3000 + "deep"),
            (4, "u", "<p>a</p>"), (4, "u", "<p>a</p>"), (5, "u", "<!-- open <p>x</p>"), (6, "u", "<div" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text")
    got = sorted((r.page_id or 0, r.text) for r in extract_main_text(pages).collect())
    assert got[:7] == [(0, ""), (1, ""), (2, ""), (3, "deep"), (4, "a"), (4, "a"), (5, "")]
    assert extract_main_text(pages.limit(0)).collect() == []


TEXT = "The town spent more than planned, as the report says. It will save next year, if it can. " * 2


def _words(html):
    return " ".join(main_text(html).split())


def test_an_article_keeps_links_tables_lists_and_quotes():
    body = (f"<p>{TEXT}</p><p>It paid <a class='related-link'>forty dollars</a> a <span class='share-price'>share</span>.</p>"
            "<table><tr><th>Year</th><td>2020</td></tr></table><ul><li>one<ul><li>two<ul><li>three</li></ul></li></ul></li></ul>"
            "<blockquote><p>He said</p><blockquote><p>so</p></blockquote></blockquote>")
    want = f"{TEXT}It paid forty dollars a share. Year 2020 one two three He said so"
    nav = "<nav><a>Home</a></nav><header><h1>The Daily</h1></header><footer>All rights reserved.</footer>"
    for page in (f"<body>{nav}<article>{body}</article></body>", f"<body>{nav}<main><div><section>{body}</section></div></main></body>",
                 f"<body>{nav}<div id='wrap'><article class='post'><div>{body}</div></article><aside>More, and more.</aside></div></body>",
                 f"<body>{nav}<div class='text'>{body}</div></body>"):
        assert _words(page) == want


def test_the_header_of_an_article_has_its_title():
    page = f"<header><h1>The Daily</h1></header><article><header><h1>Costs</h1></header><p>{TEXT}</p></article>"
    assert _words(page) == f"Costs {TEXT}".strip()


def test_an_advert_with_nested_tags_goes_whole():
    page = f"<article><p>{TEXT}<span class='ad'><span>BUY</span> CHEAP</span>End.</p></article>"
    assert _words(page) == f"{TEXT}End."
