"""Extract the main text of web pages by removing boilerplate repeated across their site.

Every element subtree is hashed, Spark counts the pages per host that contain it, and recurring
subtrees are removed. This needs no site-specific rules. Boilerplate that frequency cannot detect,
such as reader comments or the menu of a single-page host, is identified from the markup itself.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from reviewtide.cluster import broadcast_if_small, materialize_as_parquet
from reviewtide.llm.arrays import sizes_to_offsets, split_batches_by_size
from reviewtide.llm.articles import Page
from reviewtide.operators.skew import look_up

HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]+)"
)
OUTLINES_SCHEMA = "page long, host long, content long, digests array<long>"


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Thresholds for treating a subtree as part of a host's template.

    A subtree on at least ``min_pages`` pages is recurring and is removed outside the article. One
    on at least ``site_wide_pages`` pages and ``site_wide_share`` of the host's pages is site-wide
    and is also removed inside the article. Pages with identical content count once.
    """

    min_pages: int = 3
    site_wide_pages: int = 5
    site_wide_share: float = 0.6


def extract_main_text(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_template_blocks``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Null or empty pages yield an empty text. Pages whose URL
    has no host are cleaned using their markup alone. Duplicate rows each get a result; other
    columns are ignored.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), HOST_PATTERN, 1), F.lit(""))
    keyed_pages = pages.select(
        "page_id",
        "url",
        F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html"),
        F.when(host.isNotNull(), F.xxhash64(host)).alias("host"),
        F.xxhash64("page_id", "url", "html").alias("page"),
    )
    pages_with_host = keyed_pages.filter(F.col("host").isNotNull()).select(
        "page", "host", "html"
    )
    outlines = pages_with_host.mapInArrow(_hash_outlines, OUTLINES_SCHEMA)
    templates = _find_templates_by_page(
        materialize_as_parquet(outlines, "outlines"), thresholds
    )

    extracted_fields = StructType.fromDDL(
        "text string, n_chars long, n_template_blocks long"
    )
    schema = StructType(
        [*keyed_pages.select("page_id", "url").schema, *extracted_fields]
    )
    return keyed_pages.join(broadcast_if_small(templates), "page", "left").mapInArrow(
        _extract_articles, schema
    )


def _hash_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct subtree ``digests`` and its ``content`` hash."""
    for batch in split_batches_by_size(batches, "html"):
        content_hashes, digests, counts = [], [], []
        for page in map(Page, batch["html"].to_numpy(zero_copy_only=False)):
            content_texts = (
                block.text
                for block, is_aside in zip(page.blocks, page.aside)
                if not is_aside
            )
            content_hashes.append(xxh3_64_intdigest("\n".join(content_texts).encode()))
            page_digests = {element.digest for element in page.elements}
            digests.extend(page_digests)
            counts.append(len(page_digests))
        digest_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), np.array(digests, "u8").view("i8")
        )
        yield (
            batch.select(["page", "host"])
            .append_column(
                "content", pa.array(np.array(content_hashes, "u8").view("i8"))
            )
            .append_column("digests", digest_lists)
        )


def _find_templates_by_page(
    outlines: DataFrame, thresholds: RecurrenceThresholds
) -> DataFrame:
    """Find each page's ``recurring`` and ``site_wide`` subtrees without collecting pages by host."""
    subtrees = outlines.select(
        "page", "host", "content", F.explode("digests").alias("digest")
    )
    subtrees = subtrees.withColumn("subtree", F.xxhash64("host", "digest"))
    host_counts = outlines.groupBy("host").agg(
        F.count_distinct("content").alias("host_pages")
    )
    subtree_counts = (
        subtrees.groupBy("host", "subtree")
        .agg(F.count_distinct("content").alias("pages"))
        .filter(F.col("pages") >= thresholds.min_pages)
    )
    site_wide_threshold = F.greatest(
        F.lit(thresholds.site_wide_pages),
        F.col("host_pages") * thresholds.site_wide_share,
    )
    recurring = look_up(
        subtree_counts, materialize_as_parquet(host_counts, "hosts"), "host", "subtree"
    ).select("subtree", (F.col("pages") >= site_wide_threshold).alias("everywhere"))
    matched = look_up(
        subtrees, materialize_as_parquet(recurring, "templates"), "subtree", "page"
    )
    templates_by_page = matched.groupBy("page").agg(
        F.collect_set("digest").alias("recurring"),
        F.collect_set(F.when(F.col("everywhere"), F.col("digest"))).alias("site_wide"),
    )
    return materialize_as_parquet(templates_by_page, "page-templates")


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_digest_set(digests: pa.ListScalar) -> set[int]:
        return (
            set(digests.values.to_numpy().view("u8").tolist())
            if digests.is_valid
            else set()
        )

    for batch in split_batches_by_size(batches, "html"):
        texts, removed_counts = [], []
        for html, *digest_lists in zip(
            batch["html"], batch["recurring"], batch["site_wide"]
        ):
            blocks, n_removed = Page(html.as_py()).article(
                *map(to_digest_set, digest_lists)
            )
            texts.append("\n\n".join(blocks))
            removed_counts.append(n_removed)
        yield (
            batch.select(["page_id", "url"])
            .append_column("text", pa.array(texts, pa.string()))
            .append_column("n_chars", pa.array(map(len, texts), pa.int64()))
            .append_column("n_template_blocks", pa.array(removed_counts, pa.int64()))
        )
