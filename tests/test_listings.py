"""Directory listings: anchors, classification, manifest and crawl.

Page contents are invented for the test.
"""

from __future__ import annotations

from balancete.operators import listings
from balancete.sources.html import extract_links
from inputs import pages_df

ROOT = "https://data.example/ledgers/"

TRICKY_HTML = """<html><body>
<!-- <a href="hidden/">no</a> -->
<script>var s = '<a href="fake/">x</a>';</script>
<a name="top">anchor without href</a>
<A HREF="Upper.zip">u</A>
<a class='x' href='single.zip'>s</a>
<a href=bare.zip>b</a>
<a href="q?a=1&amp;b=2">amp</a>
<a title="not a link href=fake.zip" name=x>t</a><a data-href="no/" title='a "b" href=no' href = "after.zip">t</a>
<a href=?C=N;O=D>sort</a>
<img src="i.png"><link href="style.css">
<a href="dup/">d</a><a href="dup/">d</a>
</body></html>"""


def test_extract_links(spark):
    pages = pages_df(spark, {ROOT: (200, TRICKY_HTML), ROOT + "bad/": (503, '<a href="x/">x</a>')})
    got = [(r.pos, r.href) for r in extract_links(pages).orderBy("pos").collect()]
    assert got == [(1, "Upper.zip"), (2, "single.zip"), (3, "bare.zip"), (4, "q?a=1&b=2"), (5, "after.zip"), (6, "?C=N;O=D"),
                   (7, "dup/"), (8, "dup/")]


def _fixture_pages(spark):
    return pages_df(spark, {
        ROOT: ["../", "?C=N", "/pub/", "2023/", "2024/", "2025/", "leia.txt"],
        ROOT + "2025/": ["1T2025.zip", "2T2025/", "notas.pdf"],
        ROOT + "2025/2T2025/": ["../", "dados.ZIP"],
        ROOT + "2024/": ["3T2024.zip", "4T2024.zip"],
        ROOT + "2023/": ["4T2023.zip"],
    })


def test_archive_manifest(spark):
    got = [tuple(r) for r in listings.archive_manifest(_fixture_pages(spark), ROOT).collect()]
    assert got == [
        (2025, "2T2025", "dados.ZIP", ROOT + "2025/2T2025/dados.ZIP", "2025_2T2025"),
        (2025, "1T2025", "1T2025.zip", ROOT + "2025/1T2025.zip", "2025_1T2025"),
        (2024, "4T2024", "4T2024.zip", ROOT + "2024/4T2024.zip", "2024_4T2024"),
    ]


def test_pending_archives(spark):
    from inputs import raw_df

    manifest = listings.archive_manifest(_fixture_pages(spark), ROOT)
    raw = raw_df(spark, {"raw/x/2025_1T2025/1T2025.zip": b"z", "raw/x/2025_2T2025/DADOS.ZIP": b"z"})
    got = sorted(r.file_name for r in listings.pending_archives(manifest, raw).collect())
    assert got == ["4T2024.zip", "dados.ZIP"]  # names are compared with their case


def test_first_data_link_and_classes(spark):
    pages = pages_df(spark, {ROOT: ["Metadados.csv", "cadastro.CSV", "outro.csv"]})
    first = listings.first_data_link(extract_links(pages)).first()
    assert (first.href, first.url) == ("cadastro.CSV", ROOT + "cadastro.CSV")
    pages = pages_df(spark, {ROOT: ["2025/", "2025_old/", "x.ZIP", "sub/", "#top", "#", "http://o/"]})
    got = [(r.href, r.kind, r.period) for r in listings.classify_links(extract_links(pages)).orderBy("pos").collect()]
    assert got == [("2025/", "year", None), ("2025_old/", "folder", "2025_old"), ("x.ZIP", "archive", "x"),
                   ("sub/", "folder", "sub"), ("#top", "other", None), ("http://o/", "folder", "http:o")]


def test_crawl_listing_tree(spark):
    pages = pages_df(spark, {
        ROOT: ["a/", "b/", "../"],
        ROOT + "a/": ["c/", "../"],
        ROOT + "b/": (404, "missing"),
        ROOT + "a/c/": ["a/"],
    })
    got = {r.page_url: (r.depth, r.fetched) for r in listings.crawl_listing_tree(pages, ROOT).collect()}
    assert got == {ROOT: (0, True), ROOT + "a/": (1, True), ROOT + "b/": (1, False),
                   ROOT + "a/c/": (2, True), ROOT + "a/c/a/": (3, False)}
