"""Test that malformed HTML is parsed as a browser would parse it. All pages are synthetic."""

import time

import pytest
from pyspark.sql.functions import col

from courseloom.functions.elements import extract_html_elements, may_contain
from courseloom.functions.markup import find_elements
from courseloom.operators import extract
from tests.support import collect_dicts, collect_tuples

LISTING_HTML = """<table class="datadisplaytable">
<tr><td class="ntdefault">Preamble</td></tr>
<tr><td class="nttitle"><a href="#">CS 1210 - Intro</a></td></tr>
<tr><td class="ntdefault">
Basics of
programming.<br>3 credits</td></tr>
<tr><td class="nttitle">CS 021 - Three digits</td></tr>
<tr><td class="ntdefault">Dropped</td></tr>
<tr><td class="nttitle">CS 2000 - No description cell</td></tr>
<tr><td class="nttitle ntdefault">CS 2990 - Topics</td><td class="nttitles">CS 3000 - No</td></tr>
</table><table><td class="ntdefault">Outside</table><table class="wide datadisplaytable">
<tr><td class="ntdefault"> <b>Not the first node</b></td></tr>
<tr><td class="ntdefault"><i>Second</i> cell</td></tr>
</table>"""


def pages(spark, *html_texts):
    return spark.createDataFrame(
        list(enumerate(html_texts)), "page_id bigint, html string"
    )


def find(html, tag):
    return find_elements(html, frozenset([tag]), None, False)


@pytest.mark.parametrize(
    ("html", "tag", "texts"),
    [
        (
            "<select><option>a\r\n<OPTION>b<optgroup><option>c</select>d",
            "option",
            ["a\n", "b", "c"],
        ),
        ("<table><td>a<td>b<tr><th>h<td><b>c</table>d", "td", ["a", "b", "c"]),
        ("<table><td>a<table><td>b</table>c<td>d", "td", ["abc", "b", "d"]),
        ("<table><td>a</div></p></span>b</td>", "td", ["ab"]),
        ("<td>no table", "td", []),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>d", "li", ["ab", "b", "c"]),
        ("<p>a<p>b<div>c</div>", "p", ["a", "b"]),
        ("<h2>a</h3>b<h2>c<h2>d", "h2", ["a", "c", "d"]),
        ("<body><h2>a</body>b", "h2", ["ab"]),
        ("<!-- <a>x</a> --><script>'<a>y</a>'</SCRIPT ><a>z</a>", "a", ["z"]),
        ("<!--><a>x</a><textarea><a>y</a></textarea><!-- <a>cut off", "a", ["x"]),
        (
            "<a>1 < 2 &amp; &#51;&nbsp;&eacute&bogus;</a>",
            "a",
            ["1 < 2 & 3\xa0é&bogus;"],
        ),
        ("<a title='>'>x</a><a href='cut off", "a", ["x"]),
        ("<svg><title/></svg><a>x</a>", "a", ["x"]),
        (
            "<svg><title>t</title><g/></svg><title/><a>raw</a></title><a>x</a>",
            "a",
            ["x"],
        ),
        ("<math><svg><p><script/><a>raw</a></script><a/>x</a>", "a", ["x"]),
        (
            "<a>&#1;&#11;&#x80;&#0;&#xD800;&#38;lt;</a>",
            "a",
            ["\x01\x0b€\ufffd\ufffd&lt;"],
        ),
        pytest.param(
            f"<a>&#{'9' * 5000};&#{'0' * 5000}65</a>", "a", ["�A"], id="long codes"
        ),
    ],
)
def test_extracts_element_text(html, tag, texts):
    assert [text for _, _, text, _ in find(html, tag)] == texts


def test_parses_attributes():
    [(_, attrs, _, _)] = find(
        """<A HREF=/a?b=1&copy=2&amp;c href=x Title = 'i"t' hidden>""", "a"
    )
    assert attrs == {"href": "/a?b=1&copy=2&c", "title": 'i"t', "hidden": ""}


@pytest.mark.parametrize(
    ("content", "first"),
    [
        *[("a<b>c</b>", "a"), ("<i>a<b>c</b></i>d", "ac")],
        *[("<!---->a", ""), ("<br>a", ""), ("", ""), ("<svg/>text", "")],
    ],
)
def test_first_child_text(content, first):
    assert find(f"<a>{content}</a>after", "a")[0][3] == first


@pytest.mark.parametrize(
    ("content", "first"),
    [
        ("<b>Intro<p>more</b>rest", "Intro"),
        ("<a>In<i>tro<div>more</a>rest", "Intro"),
        ("<b>Intro<p>more</p></b>rest", "Intromore"),
        ("<span>Intro<p>more</span>rest", "Intromorerest"),
    ],
)
def test_misnested_formatting_element_closes_at_block_start(content, first):
    [(_, _, text, first_child_text)] = find(f"<table><td>{content}</table>", "td")
    assert (text, first_child_text) == ("Intromorerest", first)


def test_replaces_oversized_character_reference_in_attribute_and_title():
    oversized_ref = "&#" + "9" * 5000
    assert find(f"<title id={oversized_ref}>{oversized_ref}", "title")[0][1:3] == (
        {"id": "\ufffd"},
        "\ufffd",
    )


@pytest.mark.parametrize("repeated", ["<span>", "<div>", "<i></b>", "<svg><title/>"])
def test_parses_deep_nesting_in_linear_time_without_recursion(repeated):
    html = "<p><table><td>" + repeated * (50_000 // repeated.count("<")) + "<a>x</a>"
    start_time = time.process_time()
    assert len(find(html, "a")) == 1
    assert time.process_time() - start_time < 1


@pytest.mark.parametrize(("revisit", "texts"), [(False, "xyz"), (True, "xyzy")])
def test_nested_containers(spark, revisit, texts):
    html = (
        "<a>w</a><div class='x ad'><a>x</a><div class=ad><a>y</a></div><a>z</a></div>"
    )
    elements_df = extract.select_elements(
        pages(spark, html, None, ""), "A", "div.ad", revisit
    )
    assert collect_tuples(elements_df.select("pos", "text")) == list(
        enumerate(texts, 1)
    )


def test_rejects_unsupported_selectors(spark):
    with pytest.raises(ValueError, match="expected '#id' or 'tag.class'"):
        extract_html_elements(col("html"), "a", "div > p")


def test_prefilter_accepts_all_markup_variants(spark):
    variants = [
        *[
            "<b id=subj_id>",
            "<b id=subj&lowbar;id>",
            "<b id=&#115;ubj_id>",
            "<b id=subj&#X5F;id>",
        ],
        *["Click here", "C<!-- -->lick here", "Click <b>here"],
        *["Click&#32;here", "&#x043;lick here"],
    ]
    non_matches = ["<b id=subj>", "Click there", "Chemistry &amp; Co&#8217;s"]
    predicate = may_contain(col("html"), "#subj_id", phrases=["Click here"])
    matched_pages = collect_dicts(
        pages(spark, *variants, *non_matches).filter(predicate)
    )
    assert [page["html"] for page in matched_pages] == variants


def test_drops_exact_none_option_from_terms_only(spark):
    options = "<option value=None>Pick<option value=none> a <option>b &amp; c</select>"
    pages_df = pages(
        spark, f"<select id=term_input_id>{options}<select id=subj_id>{options}"
    )
    assert collect_tuples(extract.extract_terms(pages_df)) == [
        (0, 1, "none", " a "),
        (0, 2, "", "b & c"),
    ]
    assert [row["id"] for row in collect_dicts(extract.extract_subjects(pages_df))] == [
        "None",
        "none",
        "",
    ]


def test_descriptions_use_preceding_heading_on_same_page(spark):
    other_page = "<table class=datadisplaytable><td class=ntdefault>Alone"
    descriptions_df = extract.extract_course_descriptions(
        pages(spark, LISTING_HTML, other_page)
    )
    assert sorted(collect_tuples(descriptions_df)) == [
        (0, 1, "", "", "", "Preamble"),
        (0, 2, "CS", "1210", "Intro", "Basics of programming."),
        (0, 3, "CS", "2990", "Topics", ""),
        (0, 4, "CS", "2990", "Topics", "Second"),
        (1, 1, "", "", "", "Alone"),
    ]
