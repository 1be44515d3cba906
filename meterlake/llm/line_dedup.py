"""Site boilerplate removal by site-relative line frequency.

A line that stands on more than a given share of a host's pages belongs to the
site, not to the page, and is dropped from all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line is boilerplate on more than this share of a host's pages ...
MAX_SHARE = 0.05
# ... and on this many pages at least, so that a host of a few pages keeps its text ...
MIN_PAGES = 5
# ... unless it stands on this share of them, and on two pages at least.
HIGH_SHARE = 0.5

_HIDDEN = r"(?is)<(script|style|template|noscript)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = r"(?i)</?(?:p|div|br|li|ul|ol|tr|td|th|table|h[1-6]|nav|article|section|header|footer|title|pre|blockquote)\b[^>]*>"


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL; null if it names none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def html_text(html: Column) -> Column:
    """The visible text of a web page, one line per block element."""
    text = F.regexp_replace(html, _HIDDEN, " ")
    text = F.regexp_replace(text, _BREAK, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"),
                         ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.regexp_replace(text, r"[\x20\t\r]*\n\s*", "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate_lines(pages: DataFrame, host: Column, text_col: str = "text",
                           max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text_col``.

    Lines are compared within their host without surrounding blanks. Pages with
    the same text count as one, so a page copied many times does not turn into
    boilerplate. Blank lines stay. Rows, their number and all other columns are
    unchanged; a null text stays null, and a text whose lines all go is empty.
    Pages with a null host form one host of their own.
    """
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))
    # Copies of one text are spread by the rest of the row when pages are joined.
    rows = rows.withColumn("row_key", F.xxhash64("page"))

    lines = rows.select(
        "host", "text_key", "row_key",
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _line_key))).alias("line"),
    ).where(F.col("line") != _line_key(F.lit("")))
    totals = rows.groupBy("host").agg(F.count_distinct("text_key").alias("pages"))
    frequent = (
        lines.groupBy("host", "line").agg(F.count_distinct("text_key").alias("on_pages"))
        .where(F.col("on_pages") >= min(2, min_pages))
        .join(totals, "host")
        .where((F.col("on_pages") > max_share * F.col("pages"))
               & ((F.col("on_pages") >= min_pages) | (F.col("on_pages") >= HIGH_SHARE * F.col("pages"))))
        .select("host", "line")
    )
    dropped = (
        lines.join(frequent, ["host", "line"]).groupBy("row_key")
        .agg(F.collect_set("line").alias("dropped"))
    )
    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("dropped", _line_key(x))), "\n")
    cleaned = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept)
    return rows.join(dropped, "row_key", "left").select(*[
        cleaned.alias(c) if c == text_col else F.col(f"page.`{c}`").alias(c) for c in pages.columns
    ])
