"""Infer a wrapper for each host from all its pages, and use it to extract each page's article.

Inference shuffles only per-page wrappers, not the HTML. They are merged in a deterministic order by a tree reduction
with bounded fan-in, so a skewed host with a third of all pages is spread across as many tasks as it needs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.hashing import decode_texts, iter_chunks
from stallbook.llm.html.article import ArticleFinder
from stallbook.llm.html.tokens import tokenize_html
from stallbook.llm.html.wrappers import as_wrapper, dumps, generalise, loads, parse_page
from stallbook.operators.skew import skew_join
from stallbook.session import (
    rebalance_for_write,
    materialize_as_parquet,
    get_shuffle_partitions,
)

# Approximate number of pages or partial wrappers combined in each merge.
MERGE_FAN_IN = 200
_WRAPPER_CACHE_SIZE = 256
_WRAPPERS_PER_BATCH = 256


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^/?#]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)", 1)
        ),
        F.lit(""),
    )


def infer_wrappers(pages: DataFrame, fan_in: int = MERGE_FAN_IN) -> DataFrame:
    """Infer one `wrapper` per `host` from the pages' `url` and `html`, as JSON readable by `wrappers.loads`.

    Duplicate pages count once. Pages with a null host or null HTML are skipped.
    """
    valid_pages = pages.select(
        extract_host(F.col("url")).alias("host"), F.col("html").alias("html")
    ).dropna()
    n_buckets = (
        pages.groupBy(extract_host(F.col("url"))).count().agg(F.max("count")).first()[0]
        or 1
    )
    partial_wrappers = valid_pages.mapInArrow(
        _build_page_wrappers, "host string, wrapper string"
    ).distinct()
    while True:
        n_buckets = math.ceil(n_buckets / fan_in)
        salted = partial_wrappers.select(
            "host",
            F.pmod(F.xxhash64("wrapper"), F.lit(n_buckets)).alias("part"),
            "wrapper",
        )
        # Wrappers are small but expensive to merge, so fix the partition count to stop AQE from coalescing by size.
        partitioned = salted.repartition(
            get_shuffle_partitions(pages.sparkSession), "host", "part"
        )
        partial_wrappers = partitioned.sortWithinPartitions(*salted.columns).mapInArrow(
            _merge_wrapper_batches, "host string, wrapper string"
        )
        if n_buckets == 1:
            return materialize_as_parquet(rebalance_for_write(partial_wrappers))


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, the article `text` and `n_chars` (its length in code points) for each input row.

    The text is the article and its title, without menus, headers, footers, sidebars, notices, ads, forms, scripts,
    styles, markup or reader comments. Character references are decoded, whitespace within a block is collapsed to a
    single space, and each block becomes one line; `<br>` ends a block.

    The text is empty for null HTML and for pages without an article. A page whose host is null or has no wrapper is
    used as its own wrapper. Duplicate rows and ids are preserved. Only `page_id`, `url` and `html` are read.

    Args:
        wrappers: output of `infer_wrappers`, e.g. from an earlier crawl. Inferred from `pages` by default.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    projected = pages.select(
        *(F.col(name).alias(name) for name in ("page_id", "url", "html"))
    )
    joined = skew_join(
        projected.withColumn("host", extract_host(F.col("url"))),
        wrappers,
        ["host"],
        "left",
    )
    schema = projected.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return (
        joined.drop("host")
        .mapInArrow(_extract_article_batches, schema)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _build_page_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        page_wrappers = [
            dumps(as_wrapper(parse_page(tokenize_html(html))[0]))
            for html in decode_texts(chunk["html"])
        ]
        yield pa.record_batch({"host": chunk["host"], "wrapper": page_wrappers})


def _merge_wrapper_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    wrappers = (
        {
            "host": host,
            "wrapper": dumps(
                reduce(generalise, (loads(wrapper) for *_, wrapper in group))
            ),
        }
        for (host, _), group in groupby(rows, lambda row: row[:2])
    )
    while output_rows := list(islice(wrappers, _WRAPPERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_finder = lru_cache(_WRAPPER_CACHE_SIZE)(
        lambda wrapper: ArticleFinder(loads(wrapper))
    )
    for chunk in iter_chunks(batches, "html"):
        texts = []
        for html, wrapper in zip(
            decode_texts(chunk["html"]), decode_texts(chunk["wrapper"]), strict=True
        ):
            page, blocks = parse_page(tokenize_html(html))
            texts.append(
                (get_finder(wrapper) if wrapper else ArticleFinder(page)).text(
                    page, blocks
                )
            )
        yield chunk.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
