"""The HTML helper: lenient tree building, visible text and the selector subset.

All markup here is made up for the tests.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from pricelens.functions import dom
from pricelens.functions.batches import pieces as small_batches
from pricelens.operators import markup
from pricelens.operators.markup import Cards, Pick, Profile, _Compiled, _select_batches, extract


def sel(doc, css, scope=None, first=False):
    return dom.select(doc, dom.compile_selector(css), scope, first)


def test_text_skips_scripts_styles_comments_and_decodes_entities():
    doc = dom.parse("<div id=a>A&amp;B<script>if(a</b){}</script><style>x</style>"
                    "<!-- c -->&nbsp;C<br>D</div>")
    (div,) = sel(doc, "#a")
    assert dom.text_of(div) == "A&B CD"


def test_unclosed_paragraph_holds_following_blocks():
    doc = dom.parse("<p>Condition<br><div class=x><span>in</span></div>")
    (div,) = sel(doc, "p > .x")
    assert dom.text_of(div) == "in"


def test_stray_end_tag_is_ignored_and_end_tag_closes_nested():
    # An unclosed <li> is not closed by the next one: the second nests in the first.
    doc = dom.parse("<ul><li>a</span>b<li>c</ul><p>d</p>")
    assert [dom.text_of(e) for e in sel(doc, "li")] == ["abc", "c"]
    assert [dom.text_of(e) for e in sel(doc, "li > li")] == ["c"]
    assert sel(doc, "ul p") == []


def test_class_attribute_compares_whole_normalised_list():
    doc = dom.parse('<div class=" a  b "></div><div class="b a"></div>')
    assert len(sel(doc, '[class="a b"]')) == 1
    assert len(sel(doc, ".a.b")) == 2


def test_nth_child_counts_elements_only():
    doc = dom.parse("<ul> <li>1</li> text <li>2</li><li>3</li></ul>")
    assert [dom.text_of(e) for e in sel(doc, "li:nth-child(2)")] == ["2"]


def test_scoped_select_lets_ancestor_parts_match_above_the_scope():
    doc = dom.parse('<ul class="c"><li><a class="l" href=" x ">1</a></li></ul>')
    (scope,) = sel(doc, ".c")
    assert len(sel(doc, 'ul a[class="l"]', scope)) == 1


def test_picks_and_cards():
    html = ('<div class="list"><div class="card"><b class="t">One</b><ul class="g"><li>x</li>'
            '<li>y</li></ul></div><div class="card"><i class="promo"></i></div></div>'
            '<a href="/p1">p</a><a>no href</a><a href="">empty</a>')
    profile = Profile(
        picks=(Pick("links", "a", "attr:href", every=True), Pick("missing", ".none"),
               Pick("list", ".list", "exists")),
        cards=(Cards("card", ".list > .card", (
            Pick("title", ".t"), Pick("promo", ".promo", "exists"),
            Pick("bullets", "li", every=True, within=".g"))),))
    found, cards = extract(html, profile, _Compiled({}))
    assert dict(found) == {"links": ["/p1", ""], "missing": [], "list": ["1"]}
    assert [dict(c["found"]) for c in cards] == [
        {"title": ["One"], "promo": [], "bullets": ["x", "y"]},
        {"title": [], "promo": ["1"], "bullets": []}]


def test_child_nodes_count_white_space_text():
    doc = dom.parse("<div id=r> <div>L</div> <div>V</div></div><div id=s><div>L</div>"
                    "<div>V</div></div>")
    (r,) = sel(doc, "#r")
    (s,) = sel(doc, "#s")
    assert len(r.children) == 4 and len(s.children) == 2


def test_a_large_batch_of_pages_is_read_in_small_pieces():
    n = 3000
    batch = pa.RecordBatch.from_pydict({
        "page_id": list(range(n)), "_html": [f"<h1>{i}</h1>" + "<p>text</p>" * 100 for i in range(n)],
        "_profile": ["headings"] * n})
    selected = list(_select_batches({"headings": Profile(picks=(Pick("h1", "h1"),))}, ["page_id"])([batch]))
    assert max(part.num_rows for part in selected) <= 1200
    rows = pa.Table.from_batches(selected).to_pylist()
    assert [(r["page_id"], r["found"]) for r in rows] == [(i, [("h1", [str(i)])]) for i in range(n)]


def test_tasks_get_pages_in_small_batches(spark, monkeypatch):
    def watched(batches, text):
        for batch in batches:
            assert batch.nbytes < 4 << 20
            yield from small_batches([batch], text)

    monkeypatch.setattr(markup, "small_batches", watched)
    pages = spark.newSession().range(0, 3000, 1, 1).selectExpr(
        "id AS page_id", "concat('<h1>', id, '</h1>', repeat('x', 4000)) AS html")
    found = markup.html_select(pages, {"headings": Profile(picks=(Pick("h1", "h1"),))}, F.lit("headings"))
    rows = found.select("page_id", markup.first("found", "h1").alias("h1")).collect()
    assert sorted((r.page_id, r.h1) for r in rows) == [(i, str(i)) for i in range(3000)]
