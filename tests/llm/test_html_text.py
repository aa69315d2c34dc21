"""Main text of pages with menus, notices, comments and broken markup, all made up for the test."""

import pytest

from ledgerflow.llm.html_text import LABELLED, extract_text, grow, main_text

PAGE = """<!DOCTYPE html><html><head><title>Shop &amp; more</title><style>p{{margin:0}}</style><script>var t="</p><p>not text";</script></head>
<body class="home"><header><h2>The site</h2></header><nav><ul><li><a href="/a">News</a></li><li><a href="/b">Contact</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and our partners.</div><!-- <p>hidden</p> -->
<article><h1>Title</h1><p><b>First&nbsp;paragraph &lt;here&gt;.<br>Same   block<p>Short.</p><p>It's a longer one, with <a href="x>y">a link</a> &#233;.</p>
<form><p>Your name</p><input value=">"><select><option>One</option></select></form></article>
<aside><p>Read these other long stories about many things that happened in town today.</p></aside>
<div id="comments"><p>A reader wrote a rather long comment here, which isn't part of the article at all.</p></div>
<footer>&copy; 2020 The site</footer>{end}"""
TEXT = "Title\n\nFirst paragraph <here>. Same block\n\nShort.\n\nIt's a longer one, with a link é."


@pytest.mark.parametrize("end", ["</body></html>", "", "<p", "<script>cut off"])
def test_only_the_article_stays(end):
    assert main_text(PAGE.format(end=end)) == TEXT


def test_pages_without_article_elements():
    story = "This is a paragraph with many more words than any menu entry has, so that it counts as the text of a page. " * 2
    page = f"<div><a href=1>Home</a></div><div><a href=2>About us</a></div><p>{story}</p><p>{story}</p><div>Imprint</div><div><a href=3>Top</a></div>"
    assert main_text(page) == f"{story.strip()}\n\n{story.strip()}"


def test_odd_pages():
    assert [main_text(x) for x in (None, "", " \n", "<p></p>", "<", "<<<>>>")] [:4] == ["", "", "", ""]
    assert main_text("<article>" + "<p>a 'b \"c</p>" * 20_000) == "\n\n".join(["a 'b \"c"] * 20_000)
    assert main_text("<article><p title='x" + "<b" * 50_000) is not None


def test_tree_agrees_with_its_labels():
    tree = grow(LABELLED)
    for row in LABELLED:
        node = tree
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.limit else node.high
        assert node.answer == bool(row[-1])


def test_rows_and_columns_stay(spark):
    rows = spark.createDataFrame([(1, PAGE.format(end=""), "u", "t"), (1, None, None, "t")], "page_id long, html string, url string, text string")
    got = extract_text(rows)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "u", TEXT), (1, None, "")]
    assert extract_text(rows.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    '<div class="has-sidebar"><article><p>{}</p></article></div>', '<article class="post no-comments"><p>{}</p></article>',
    '<div class="sidebar-left"><article><p>{}</p></article></div>', '<form id="search"><article><p>{}</p></article></form>',
])
def test_names_around_an_article_do_not_hide_it(page):
    assert main_text(page.format("A short story.")) == "A short story."


def test_side_matter_goes_whatever_its_length():
    story = " ".join(["word"] * 150)
    assert main_text(f'<div class="widget"><p>{story}</p><p>{story}</p></div>') == f"{story}\n\n{story}"
    for words in (story[:99], story, f"{story} {story}"):
        for name in ("cookie-notice", "site-footer", "comments", "ad", "sidebar", "related-posts", "comment-list-2"):
            for attribute in ("class", "id"):
                marked = f'<div {attribute}="{name}"><p>{words}</p><p>{words}</p></div>'
                assert main_text(f"<article><p>Text.</p>{marked}</article>") == "Text."
                assert main_text(f"<article><p>{story}</p></article>{marked}") == story
        for element in ("aside", "footer", "nav", "form"):
            assert main_text(f"<article><p>Text.</p></article><{element}><p>{words}</p></{element}>") == "Text."
        assert main_text(f"<article><p>Text.</p></article><aside><article><p>{words}</p></article></aside>") == "Text."
        assert main_text(f'<article><p>Text.</p></article><ol id="comments"><li><article class="comment-body"><p>{words}</p></article></ol>') == "Text."


@pytest.mark.parametrize("page", [
    '<article><a name="top"><p>{}</p><p>More.</p></article>', "<article><p><a href=1>A link</p><p>{}</p><p>More.</p></article>",
    '<article class="share-story"><p>{}</p><p>More.</p></article>', '<article><section class="social-science"><p>{}</p></section><p>More.</p></article>',
    '<article><section id="menu-del-dia"><p>{}</p></section><p>More.</p></article>',
])
def test_broken_links_and_misleading_names_lose_nothing(page):
    for story in ("A short story.", " ".join(["word"] * 150)):
        assert main_text(page.format(story)).endswith(f"{story}\n\nMore.")


def test_a_form_around_the_page_is_no_side_matter():
    story = " ".join(["word"] * 60)
    page = f"<form id=whole><nav><a href=1>Home</a></nav><h1>Title</h1><p>{story}</p><p>{story}</p></form>"
    assert main_text(page) == f"Title\n\n{story}\n\n{story}"


def test_linked_ends_of_an_article_and_short_pages_stay():
    story = " ".join(["word"] * 60)
    assert main_text(f"<article><p>{story}</p><h2>References</h2><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></article>") == f"{story}\n\nReferences\n\nOne\n\nTwo"
    assert main_text(f"<article><p>{story}</p><ul><li><a href=1>A long name of a cited book</a></li></ul></article>") == f"{story}\n\nA long name of a cited book"
    assert main_text(f"<article><p>{story}</p><p><a href=1>The source</a></p></article>") == f"{story}\n\nThe source"
    assert main_text("<nav><a href=1>Home</a></nav><h1>Title</h1><p>Only a few words.</p><footer>Imprint</footer>") == "Title\n\nOnly a few words."


@pytest.mark.parametrize("element", [
    '<svg class="a>b" />', "<math/>", "<video-player></video-player>", "<button-group>", "<svg><path/></svg>", "<svg\n><text>hidden</text></svg>",
])
def test_only_hidden_elements_hide_text(element):
    assert main_text(f"<article><p>Before.</p>{element}<p>After.</p></article>") == "Before.\n\nAfter."


def test_linked_headings_and_references_stay():
    story = " ".join(["word"] * 60)
    references = "<ul><li><a href=1>First book</a></li><li><a href=2>Second book</a></li><li><a href=3>Third book</a></li></ul>"
    page = f"<nav><a href=0>Home</a></nav><article><h2><a href=4>Title</a></h2><p>{story}</p>{references}<p>{story}</p></article>"
    assert main_text(page) == "\n\n".join(["Title", story, "First book", "Second book", "Third book", story])
    menu = "<ul><li><a href=1>More news</a></li><li><a href=2>Other pages</a></li></ul>"
    assert main_text(f"<article><p>{story}</p>{menu}</article>") == story
