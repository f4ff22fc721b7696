"""Extract the main text of web pages by removing each site's template.

The first pass hashes every page's element subtrees, and Spark counts them per host. Subtrees that appear on
many of a host's pages form its template, which the second pass removes. Elements marked up as navigation,
advertising or similar boilerplate are always removed, since they may differ on every page.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.llm.addresses import extract_host
from hazemill.llm.batches import map_batches
from hazemill.llm.markup import ARTICLE, ParsedPage
from hazemill.llm.tables import join_lookup, store, sanitise_text

# Pages are wide rows, so heavily duplicated pages use smaller salt buckets than the default.
PAGES_PER_PART = 2_000


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and share of a host's distinct pages on which a subtree must appear to count as template.

    Thresholds are higher inside article markup, because articles may quote the same paragraphs. Elsewhere,
    `pages_at_any_share` pages also suffice, because each section of a large host has its own template.
    """

    pages: int = 3
    share: float = 0.4
    pages_in_article: int = 5
    share_in_article: float = 0.8
    pages_at_any_share: int = 50


def _with_host_and_page_hash(pages: DataFrame) -> DataFrame:
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    with_host = pages.select(
        page_id,
        url,
        extract_host(url).alias("host"),
        sanitise_text("html").alias("html"),
    )
    return with_host.withColumn("page", F.xxhash64("host", "html"))


def page_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the `template` (subtree hashes and zones) of each `page` (a hash of host and HTML) that has one.

    Each list contains only the page's own subtrees, so it stays small however many templates the host has.
    """

    def hash_subtrees(batch: pa.RecordBatch) -> dict:
        subtrees = [
            sorted({subtree[:2] for subtree in ParsedPage(html).subtrees})
            for html in batch["html"].to_pylist()
        ]
        return {"host": batch["host"], "page": batch["page"], "subtrees": subtrees}

    pages_with_host = (
        _with_host_and_page_hash(pages)
        .filter(F.col("host").isNotNull())
        .select("host", "page", "html")
    )
    hashed = map_batches(
        pages_with_host,
        hash_subtrees,
        "host string, page long, subtrees array<struct<hash: long, zone: int>>",
    )
    hashed = store(hashed.filter(F.size("subtrees") > 0), "page_subtrees")
    distinct_pages = store(hashed.drop("page").distinct(), "different_pages")
    host_page_counts = store(
        distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages")),
        "host_pages",
    )

    in_article = F.col("zone") == ARTICLE
    min_pages = F.when(in_article, thresholds.pages_in_article).otherwise(
        thresholds.pages
    )
    min_share = F.when(in_article, thresholds.share_in_article).otherwise(
        thresholds.share
    )
    subtree_counts = (
        distinct_pages.select("host", F.inline("subtrees"))
        .groupBy("host", "hash", "zone")
        .count()
    )
    frequent_subtrees = join_lookup(
        subtree_counts.filter(F.col("count") >= min_pages), host_page_counts, ["host"]
    )
    meets_absolute_count = ~in_article & (
        F.col("count") >= thresholds.pages_at_any_share
    )
    frequent_subtrees = frequent_subtrees.filter(
        (F.col("count") / F.col("host_pages") >= min_share) | meets_absolute_count
    )
    keys = ["host", "hash", "zone"]
    frequent_subtrees = store(frequent_subtrees.select(*keys), "site_templates")
    matched_subtrees = join_lookup(
        hashed.select("host", "page", F.inline("subtrees")),
        frequent_subtrees,
        keys,
        "left_semi",
    )
    return matched_subtrees.groupBy("page").agg(
        F.collect_set(F.struct("hash", "zone")).alias("template")
    )


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each row's `page_id`, `url`, main `text` and text length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by blank lines. Null or empty HTML yields an empty string. Pages without a host have no
    template. Duplicate pages count once towards a template, but all rows are returned, including those with
    null or duplicate ids. Both thresholds are inclusive. Empty input yields empty output.
    """

    def extract_texts(batch: pa.RecordBatch) -> dict:
        texts = [
            ParsedPage(html).main_text(
                {(subtree["hash"], subtree["zone"]) for subtree in template or ()}
            )
            for template, html in zip(
                batch["template"].to_pylist(), batch["html"].to_pylist()
            )
        ]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    templates = store(page_templates(pages, thresholds), "page_templates")
    joined = join_lookup(
        _with_host_and_page_hash(pages),
        templates,
        ["page"],
        "left",
        F.size("template"),
        PAGES_PER_PART,
    )
    return map_batches(
        joined, extract_texts, "page_id long, url string, text string, n_chars long"
    )
