"""Extract workbook links from captured listing pages.

Links are extracted before any shuffle join or aggregation, so the HTML is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, when

from rxlists.functions import html
from rxlists.functions.binding import evaluate_once
from rxlists.functions.text import strip
from rxlists.functions.urls import link_version, resolve_href
from rxlists.operators.common.joins import broadcast_if_small
from rxlists.operators.common.ordered import last_row_per_group

WORKBOOK_EXTENSION = ".xlsx"


def extract_all_links(
    captures: DataFrame, extension: str = WORKBOOK_EXTENSION
) -> DataFrame:
    """Return one row per distinct capture and anchor whose ``href`` contains ``extension``.

    Matching is case-sensitive. ``link_pos`` numbers a page's matches from 0 in document order.
    """
    anchors = posexplode(html.find_anchors("html", extension)).alias(
        "link_pos", "anchor"
    )
    links = _parse_anchors(captures.select("capture_id", "source_id", "url", anchors))
    return (
        links.drop("url", "anchor")
        .distinct()
        .withColumn("version", link_version("link_url"))
    )


def parse_first_link(
    captures: DataFrame, extension: str = WORKBOOK_EXTENSION
) -> DataFrame:
    """Replace ``url`` and ``html`` with the page's ``link_status``, ``link_url`` and ``version``.

    A poll uses the first workbook link in document order, with no fallback if it is hidden. The
    status is ``error`` (the fetch failed), ``no_link``, ``link_hidden`` or ``found``; only ``found``
    has a URL and a version. The transform is stateless, so it also works on streaming DataFrames.
    """
    anchor = col("anchor")
    visible = col("visible")
    status = (
        when(anchor.isNull(), "error")
        .when(anchor == "", "no_link")
        .when(visible, "found")
        .otherwise("link_hidden")
    )
    links = _parse_anchors(
        captures.withColumn(
            "anchor", evaluate_once(html.find_first_anchor("html", extension))
        )
    )
    return links.select(
        *[name for name in captures.columns if name not in ("url", "html")],
        status.alias("link_status"),
        when(status == "found", col("link_url")).alias("link_url"),
    ).withColumn("version", link_version("link_url"))


def extract_first_links(captures: DataFrame) -> DataFrame:
    """Apply ``parse_first_link`` and deduplicate redelivered captures by ``capture_id``."""
    return parse_first_link(captures).dropDuplicates(["capture_id"])


def extract_latest_links(captures: DataFrame) -> DataFrame:
    """Apply ``parse_first_link`` to each source's latest capture, by ``observed_at`` and then ID."""
    order = ["observed_at", "capture_id"]
    latest = last_row_per_group(
        captures.select("source_id", *order), ["source_id"], order
    )
    latest_ids, is_broadcast = broadcast_if_small(latest.select("capture_id"))
    if is_broadcast:
        return extract_first_links(captures.join(latest_ids, "capture_id", "left_semi"))
    # Parsing every page is cheaper than shuffling the HTML to select the latest captures.
    return extract_first_links(captures).join(latest_ids, "capture_id", "left_semi")


def _parse_anchors(anchors: DataFrame) -> DataFrame:
    return (
        anchors.withColumn("href", html.get_raw_attribute("anchor", "href"))
        .withColumn("href", strip(html.decode_characters(col("href"))))
        .withColumn("link_url", resolve_href(col("url"), col("href")))
        .withColumn("visible", ~html.is_hidden(col("anchor")))
    )
