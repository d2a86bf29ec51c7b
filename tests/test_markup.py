"""Element selection and text rules of the per-page helper (pure Python, no Spark)."""

from __future__ import annotations

from shelfscan.functions.markup import Selector, class_matches, select


def one(html, sel):
    return select(html, (sel,))[sel.name]


def test_one_word_class_matches_any_token_and_spaced_class_the_whole_list():
    html = ('<a class="x link y">1</a><a class="filter-option miniature">2</a>'
            '<a class="filter-option miniature active">3</a><a class="miniature filter-option">4</a>')
    assert [t for t, _ in one(html, Selector("s", "a", "link"))] == ["1"]
    assert [t for t, _ in one(html, Selector("s", "a", "filter-option miniature"))] == ["2"]
    assert [t for t, _ in one(html, Selector("s", "a", "filter-option miniature active"))] == ["3"]
    assert class_matches("products-listing small", "small products-listing") is False


def test_container_is_the_first_match_and_only_its_descendants_count():
    html = ('<a class="link">out</a><ul class="products-listing small"><li><a class="link">in1</a></li></ul>'
            '<ul class="products-listing small"><a class="link">second</a></ul>')
    sel = Selector("s", "a", "link", within=("ul", "products-listing small"))
    assert [t for t, _ in one(html, sel)] == ["in1"]
    assert one('<ul class="small products-listing"><a class="link">x</a></ul>', sel) == []


def test_text_decodes_entities_and_skips_comments_scripts_and_styles():
    html = ('<div class="d">A &amp; B<!-- hidden --><script>var s = "</p>";</script>'
            '<style>.x{}</style> &copy; C</div>')
    assert one(html, Selector("s", "div", "d", attrs=())) == [("A & B © C", {})]


def test_whitespace_only_text_collapses_to_one_newline_or_space():
    html = '<div class="d">\n   <b>x</b>   <i>y</i>\n\n<u>z</u></div>'
    assert one(html, Selector("s", "div", "d"))[0][0] == "\nx y\nz"


def test_void_tags_never_contain_and_end_tags_close_open_elements():
    html = '<div class="d"><p>one<br>two<p>three</div><div class="d">four</b></div>'
    texts = [t for t, _ in one(html, Selector("s", "div", "d"))]
    assert texts == ["onetwothree", "four"]
    assert one("<p>a<br>b</p>", Selector("s", "br")) == [("", {})]


def test_attributes_are_lower_case_and_missing_ones_absent():
    html = '<A CLASS="link" DATA-X="1" hidden>t</A>'
    (text, attrs), = one(html, Selector("s", "a", "link"))
    assert text == "t"
    assert attrs == {"class": "link", "data-x": "1", "hidden": ""}


def test_first_only_and_requested_attributes():
    html = '<h1 class="h" id="1">a</h1><h1 class="h" id="2">b</h1>'
    assert one(html, Selector("s", "h1", "h", attrs=("id",), first=True)) == [("a", {"id": "1"})]


def test_description_block_text_keeps_lines():
    html = ('<div class="pdp-description-list-item">\n<dt>Composition</dt>\n<dd>Shell: Cotton 98%</dd>\n'
            '<dd>Lining: Polyester 100%</dd>\n</div>')
    text = one(html, Selector("s", "div", "pdp-description-list-item"))[0][0]
    assert [x for x in text.split("\n") if x] == ["Composition", "Shell: Cotton 98%", "Lining: Polyester 100%"]


def test_empty_and_missing_pages_give_no_matches():
    assert select(None, (Selector("s", "a"),)) == {"s": []}
    assert select("", (Selector("s", "a"),)) == {"s": []}
