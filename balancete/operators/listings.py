"""Directory listings of the open-data portal: links, their kinds and the archives to fetch.

The portal publishes one folder per year under the ledger root; a year folder
holds quarterly ZIPs directly or in per-quarter subfolders. These operators
work on a table of fetched pages (``page_url, status, html``) and its extracted
links (``page_url, pos, href``), with joins standing in for following links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.urls import resolve_url
from ..sources.html import extract_links

# Root of the quarterly ledger listings and the registry folder page.
LEDGER_ROOT_URL = "https://portal.example/pda/demonstracoes_contabeis/"
REGISTRY_PAGE_URL = "https://portal.example/pda/operadoras_ativas/"


def resolve_links(links: DataFrame) -> DataFrame:
    """Add ``url``: each href resolved against the page it was found on."""
    return links.withColumn("url", resolve_url(F.col("page_url"), F.col("href")))


def drop_navigation(links: DataFrame) -> DataFrame:
    """Drop '../', '/', '#' and links starting with '?' or '/'; '#top' and absolute URLs stay."""
    h = F.col("href")
    nav = h.isin("../", "/", "#") | h.startswith("?") | h.startswith("/")
    return links.filter(~F.coalesce(nav, F.lit(False)))


def classify_links(links: DataFrame) -> DataFrame:
    """Kind of every non-navigation link: 'year', 'archive', 'folder' or 'other', with its period."""
    h = F.col("href")
    no_slash = F.regexp_replace(h, "/", "")
    is_year = no_slash.rlike("^[0-9]+$")
    is_zip = F.lower(h).endswith(".zip")
    is_folder = h.endswith("/")
    kind = F.when(is_year, "year").when(is_zip, "archive").when(is_folder, "folder").otherwise("other")
    period = (
        F.when(is_year, F.lit(None).cast("string"))
        .when(is_zip, F.substring_index(h, ".", 1))
        .when(is_folder, no_slash)
    )
    return drop_navigation(links).select("page_url", "pos", "href", kind.alias("kind"), period.alias("period"))


def first_data_link(links: DataFrame) -> DataFrame:
    """Per page, the first link to a '.csv' file whose name does not mention 'metadados'."""
    low = F.lower(F.col("href"))
    data = links.filter(low.endswith(".csv") & ~low.contains("metadados"))
    first = data.groupBy("page_url").agg(F.min_by("href", "pos").alias("href"))
    return first.select("page_url", "href", resolve_url(F.col("page_url"), F.col("href")).alias("url"))


def latest_years(links: DataFrame, root_url: str = LEDGER_ROOT_URL, n: int = 2) -> DataFrame:
    """The ``n`` greatest year folders of the root page (compared as text), with their URL."""
    return _year_links(links, root_url, n).select("ano", "url")


def _year_links(links: DataFrame, root_url: str, n: int) -> DataFrame:
    """The ``n`` greatest year links with their place on the root page; a year listed twice counts twice."""
    years = classify_links(links.filter(F.col("page_url") == root_url)).filter(F.col("kind") == "year")
    named = years.select(F.regexp_replace("href", "/", "").alias("ano"),
                         resolve_url(F.col("page_url"), F.col("href")).alias("url"), F.col("pos").alias("year_pos"))
    return named.orderBy(F.col("ano").desc(), "year_pos").limit(n)


def archive_manifest(pages: DataFrame, root_url: str = LEDGER_ROOT_URL, years: int = 2, files: int = 3) -> DataFrame:
    """The latest quarterly archives and the download folder each belongs in.

    Walk the ``years`` greatest years, newest first; in each year page take the
    links sorted descending as text: a ZIP link is a candidate (period = name
    before the first '.'), a folder link contributes the ZIPs of its page in
    page order (period = folder name). The first ``files`` candidates win.
    Output: ``ano int, trimestre string, file_name string, url string, folder string``.
    """
    links = drop_navigation(extract_links(pages))
    top = _year_links(links, root_url, years).select(
        "year_pos", F.col("ano").alias("year_text"), F.concat(F.lit(root_url), F.col("ano"), F.lit("/")).alias("year_page"))

    year_links = links.join(top, links["page_url"] == top["year_page"]).select(
        "year_text", "year_pos", "page_url", "pos", "href", resolve_url(F.col("page_url"), F.col("href")).alias("url"))
    direct = year_links.filter(F.lower("href").endswith(".zip")).select(
        "year_text", "year_pos", F.col("href").alias("item"), F.col("pos").alias("item_pos"), F.lit(0).alias("sub_pos"),
        F.substring_index("href", ".", 1).alias("trimestre"), F.col("href").alias("file_name"), "url")
    folders = year_links.filter(~F.lower("href").endswith(".zip") & F.col("href").endswith("/")).select(
        "year_text", "year_pos", F.col("href").alias("item"), F.col("pos").alias("item_pos"), F.col("url").alias("sub_page"))
    sub_links = links.filter(F.lower("href").endswith(".zip")).select(
        F.col("page_url").alias("sub_page"), F.col("pos").alias("sub_pos"), F.col("href").alias("file_name"),
        resolve_url(F.col("page_url"), F.col("href")).alias("url"))
    nested = folders.join(sub_links, "sub_page").select(
        "year_text", "year_pos", "item", "item_pos", "sub_pos",
        F.regexp_replace("item", "/", "").alias("trimestre"), "file_name", "url")

    ordered = direct.unionByName(nested).orderBy(
        F.col("year_text").desc(), F.col("year_pos"), F.col("item").desc(), F.col("item_pos"), F.col("sub_pos")).limit(files)
    return ordered.select(
        F.col("year_text").cast("int").alias("ano"), "trimestre", "file_name", "url",
        F.concat_ws("_", F.col("year_text"), F.col("trimestre")).alias("folder"))


def pending_archives(manifest: DataFrame, raw_zone: DataFrame) -> DataFrame:
    """Manifest rows whose ``<folder>/<file_name>`` is not yet in the raw download area."""
    parts = F.split(F.col("path"), "/")
    present = raw_zone.select(
        F.try_element_at(parts, F.lit(-2)).alias("folder"),
        F.try_element_at(parts, F.lit(-1)).alias("file_name"),
    ).filter(F.col("folder").isNotNull())
    return manifest.join(present, ["folder", "file_name"], "left_anti").select(*manifest.columns)


def crawl_listing_tree(pages: DataFrame, root_url: str = LEDGER_ROOT_URL, max_depth: int | None = None) -> DataFrame:
    """Every folder page reachable from ``root_url``, with its least depth.

    Breadth-first: each round joins the newly reached pages to their folder
    links. The loop runs once per tree level (not per row) and stops when a
    round reaches nothing new. Output: ``page_url string, depth int, fetched boolean``.
    """
    spark = pages.sparkSession
    ok = pages.filter(F.col("status") == 200).select("page_url")
    edges = (
        classify_links(extract_links(pages))
        .filter(F.col("href").endswith("/"))
        .select(F.col("page_url").alias("parent"), resolve_url(F.col("page_url"), F.col("href")).alias("child"))
        .distinct()
    )
    from ..plans.sizing import durable

    edges = durable(edges)
    reached = spark.createDataFrame([(root_url, 0)], "page_url string, depth int")
    frontier = reached
    depth = 0
    while max_depth is None or depth < max_depth:
        nxt = (
            frontier.join(edges, frontier["page_url"] == edges["parent"])
            .select(F.col("child").alias("page_url"))
            .distinct()
            .join(reached, "page_url", "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        nxt = durable(nxt)
        if nxt.isEmpty():
            break
        reached = durable(reached.unionByName(nxt))
        frontier = nxt
        depth += 1
    fetched = ok.select("page_url", F.lit(True).alias("fetched"))
    return reached.join(fetched, "page_url", "left").select(
        "page_url", "depth", F.coalesce("fetched", F.lit(False)).alias("fetched"))
