"""Page extraction against Python's own HTML parser over the stored pages."""

import os
import random
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from recordflow.plans import pages as P

CID = re.compile(r"\?cid=(\w{4,6})")


class LinkParser(HTMLParser):
    """``<a class="dark11">`` links in document order, with their text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links, self._open = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            a = dict(attrs)
            self._open = [a.get("href"), []] if a.get("class") == "dark11" else None

    def handle_endtag(self, tag):
        if tag == "a" and self._open is not None:
            self.links.append((self._open[0], "".join(self._open[1]).strip()))
            self._open = None

    def handle_data(self, data):
        if self._open is not None:
            self._open[1].append(data)


class DetailParser(HTMLParser):
    """Text of the first ``span.collegename`` and of the first cell after the cell 'CEEB Code'."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.name, self.cells = None, []
        self._span, self._cell = None, None

    def handle_starttag(self, tag, attrs):
        if tag == "span" and dict(attrs).get("class") == "collegename" and self.name is None:
            self._span = []
        if tag == "td":
            self._close_cell()
            self._cell = []

    def _close_cell(self):
        if self._cell is not None:
            self.cells.append("".join(self._cell).strip())
            self._cell = None

    def handle_endtag(self, tag):
        if tag == "span" and self._span is not None:
            self.name, self._span = "".join(self._span).strip(), None
        if tag in ("td", "tr", "table"):
            self._close_cell()

    def handle_data(self, data):
        if self._span is not None:
            self._span.append(data)
        if self._cell is not None:
            self._cell.append(data)

    def code(self):
        self._close_cell()
        for i, text in enumerate(self.cells[:-1]):
            if text == "CEEB Code":
                value = self.cells[i + 1]
                return None if value in ("N/A", "") else value
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def stored(tables_dir):
    return pq.read_table(f"{tables_dir}/college_pages.parquet").to_pylist()


def test_index_links_match_html_parser(spark, tables_dir, stored):
    want = Counter()
    for page in stored:
        if "/index?letter=" in page["url"]:
            parser = LinkParser()
            parser.feed(page["html"])
            for pos, (href, text) in enumerate(parser.links, 1):
                want[(page["page_id"], pos, href, text)] += 1
    got = Counter(tuple(r) for r in P.index_page_links(spark, tables_dir).collect())
    assert got == want


def test_detail_fields_match_html_parser(spark, tables_dir, stored):
    want = Counter()
    for page in stored:
        if "?cid=" in page["url"]:
            parser = DetailParser()
            parser.feed(page["html"])
            m = CID.search(page["url"])
            want[(page["page_id"], m.group(1) if m else None, parser.name, parser.code())] += 1
    rows = P.detail_page_fields(spark, tables_dir).select("page_id", "college_id", "college_name", "ceeb_code").collect()
    assert Counter(tuple(r) for r in rows) == want


def test_directory_from_pages_follows_links_to_latest_fetch(spark, tables_dir, stored):
    details = {}
    for page in stored:
        if "?cid=" in page["url"]:
            parser = DetailParser()
            parser.feed(page["html"])
            rank = (page["fetched_at"], page["page_id"])
            if page["url"] not in details or rank > details[page["url"]][0]:
                details[page["url"]] = (rank, parser.name, parser.code())
    want = Counter()
    for page in stored:
        if "/index?letter=" in page["url"]:
            parser = LinkParser()
            parser.feed(page["html"])
            for pos, (href, _) in enumerate(parser.links, 1):
                m = CID.search(href or "")
                _, name, code = details.get(href, (None, None, None))
                want[(page["page_id"], pos, m.group(1) if m else None, name, code)] += 1
    got = Counter(tuple(r) for r in P.directory_from_pages(spark, tables_dir).collect())
    assert got == want


def test_pages_vs_directory_classifies_each_college(spark, tables_dir):
    from recordflow.plans import directory as D

    pages = {}
    for r in sorted(P.directory_from_pages(spark, tables_dir).collect(), key=lambda r: (r.page_id, r.position)):
        if r.college_id is not None and r.college_id not in pages:
            pages[r.college_id] = (r.college_name, r.ceeb_code)
    records = D.directory_preamble_scan(spark, tables_dir).collect()
    last = max(r.export_file for r in records)
    directory = {}
    for r in sorted((r for r in records if r.export_file == last), key=lambda r: r.line_no):
        if r.college_id is not None and r.college_id not in directory:
            directory[r.college_id] = (r.college_name, r.ceeb_code)

    def trimmed(v):
        return None if v is None else v.strip()

    want = {}
    for cid in set(pages) | set(directory):
        p, d = pages.get(cid), directory.get(cid)
        if d is None:
            status = "only_pages"
        elif p is None:
            status = "only_directory"
        else:
            name, code = trimmed(p[0]) != trimmed(d[0]), p[1] != d[1]
            status = "both_differ" if name and code else "name_differs" if name else "ceeb_differs" if code else "same"
        want[cid] = (*(p or (None, None))[:1], *(d or (None, None))[:1], (p or (None, None))[1], (d or (None, None))[1], status)
    got = {r.college_id: (r.page_name, r.directory_name, r.page_ceeb, r.directory_ceeb, r.status)
           for r in P.pages_vs_directory(spark, tables_dir).collect()}
    assert got == want


def test_quotes_comments_and_scripts_match_html_parser(spark):
    # Made up for the test: pages put together from pieces that look like tags but are none, and the reverse.
    rng = random.Random(8)
    fillers = [
        "", " text &amp; more ", "<!-- <a class=\"dark11\" href=\"/no\">no</a> -->", "<!-- > -->", "<script>if (a<b) '<a class=\"dark11\">'</script>", "<b>bold",
        "<STYLE>td > a {}</STYLE >", "<img alt='a > b' title=\"it's\">", "1 < 2 > 0", "\n" * 2000, "<br/>", "<a name='x' title='<a class=\"dark11\">'>other</a>", "<p don't>",
    ]
    attributes = [
        "title=\"a > b\"", "title='</a>'", "disabled", "data-class=\"dark11\"", "title=\"x class=dark11 href=/no\"", "id = 5", "alt='<span class=\"collegename\">'", "title=\"it's <!-- \"",
    ]

    def tag(name, *own):
        return f"<{name} {' '.join(rng.sample([*own, *rng.sample(attributes, 2)], len(own) + 2))}>"

    rows = []
    for i in range(400):
        link = [tag(rng.choice("aA"), rng.choice(['class="dark11"', "class = 'dark11'", "CLASS=dark11", 'class="dark11 x"', ""]), f'href="/view?cid={i}"') + rng.choice(["", "a <i title='>'>b</i>", "<!-- c -->d"]) + "</a>" for _ in range(3)]
        cells = [tag("td") + text + "</td>" for text in ("x", rng.choice(["CEEB Code", " <b>CEEB</b> Code", "<!-- CEEB Code -->"]), "12<!-- 3 -->4", "5")]
        name = tag("span", "class=collegename") + "A <i title='</span>'>b</i></span>"
        rows += [(2 * i, "https://x/index?letter=a", "".join(x + rng.choice(fillers) for x in ["", *link])), (2 * i + 1, "https://x/view?cid=12345", "".join(rng.choice(fillers) + x for x in [*cells[:1], name, *cells[1:]]))]
    pages = spark.createDataFrame([(i, url, None, html) for i, url, html in rows], "page_id long, url string, fetched_at timestamp, html string")
    links, fields = {}, {}
    for i, _, html in rows:
        parser = DetailParser() if i % 2 else LinkParser()
        parser.feed(html)
        parser.close()
        if i % 2:
            fields[i] = parser.name, parser.code()
        else:
            links |= {(i, k): link for k, link in enumerate(parser.links, 1)}
    assert {(r.page_id, r.position): (r.href, r.link_text) for r in P.index_links(pages).collect()} == links
    assert {r.page_id: (r.college_name, r.ceeb_code) for r in P.detail_fields(pages).collect()} == fields


def test_an_unfinished_comment_hides_the_rest(spark):
    # Made up for the test.
    html = '<a class="dark11" href="/1">one</a><a class="dark11" href="/2">two <!-- <a class="dark11" href="/3">three</a>'
    pages = spark.createDataFrame([(1, "https://x/index?letter=a", html), (2, "https://x/index?letter=b", ""), (3, "https://x/index?letter=c", None)], "page_id long, url string, html string")
    assert [(r.href, r.link_text) for r in P.index_links(pages).orderBy("position").collect()] == [("/1", "one"), ("/2", "two")]
