"""Removal of site boilerplate: lines that recur on much of a web site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage

#: What has no end lasts to the end of the page, as in a browser.  So no pattern
#: looks at a character twice, however broken the page.
_UNSEEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|noscript|template)\b.*?(?:</\1\s*>|\z)"
_LINE_TAGS = (
    r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|html|li"
    r"|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*(?:>|\z)"
)
_OTHER_TAGS = r"<[A-Za-z/!?][^>]*(?:>|\z)"
#: Character references of ordinary text; the ampersand comes last.
_REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&copy;": "©", "&middot;": "·", "&amp;": "&"}


def url_host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(host)


def html_lines(html: Column) -> Column:
    """The visible lines of an HTML page: trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html.cast("string"), F.lit("")), _UNSEEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, _LINE_TAGS, "\n"), _OTHER_TAGS, "")
    for reference, character in _REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    lines = F.transform(F.split(text, "[\n\r]+"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def drop_site_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    most_share: float = 0.3,
    least_pages: int = 2,
) -> DataFrame:
    """Drop the lines that stand on a large share of their site's pages.

    Returns one row per page: ``(page_id, host, host_pages, n_lines, n_dropped,
    text)``, where ``text`` holds the lines that stay.  A line goes if more
    than ``most_share`` of its host's pages contain it, and at least
    ``least_pages`` of them: on a site of one page nothing can be called
    repeated.  NULL pages have no lines; pages without a host form a
    site of their own.

    Pages per line are counted with map-side combining, so a site with a third
    of all pages costs no task more than its share.  A site can have no more
    than ``lines per page / most_share`` such lines, so they fit in one array
    per host, and pages are filtered in place instead of being taken apart and
    put together again.  Lines are compared by a 64-bit hash.
    """
    split = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), html_lines(F.col(html_col)).alias("lines")
    )
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    # A page itself counts as a line that no text has: NULL.
    seen = split.select("host", F.explode(F.array_append(hashes, F.lit(None).cast("long"))).alias("line"))
    counted = cut_lineage(seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(f"line is null or n >= {int(least_pages)}"), "line-pages")
    totals = counted.where("line is null").select("host", F.col("n").alias("host_pages"))
    frequent = counted.where("line is not null").join(totals, "host").where(F.col("n") > F.col("host_pages") * most_share)
    dropped = frequent.groupBy("host").agg(F.collect_list("line").alias("dropped"))
    sites = cut_lineage(totals.join(dropped, "host", "left"), "site-lines")
    none = F.array().cast("array<bigint>")
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("dropped", none), F.xxhash64(line)))
    return split.join(sites, "host").withColumn("kept", kept).select(
        "page_id",
        "host",
        "host_pages",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("text"),
    )
