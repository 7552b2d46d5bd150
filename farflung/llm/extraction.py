"""Extract the main text of web pages using a wrapper (page template) induced for each host.

A *pages* DataFrame has the columns ``page_id``, ``url`` and ``html``.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from farflung.arguments import require_positive
from farflung.functions.ids import bucket_of
from farflung.llm.arrays import split_text_batches
from farflung.llm.frames import sanitize_text
from farflung.llm.main_text import find_article_blocks
from farflung.llm.url_filter import extract_host
from farflung.llm.wrappers import (
    WrapperNode,
    dumps,
    format_wrapper,
    generalise,
    loads,
    prune_wrapper,
    parse_page,
)
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join

_WRAPPERS_SCHEMA = "host string, shape long, wrapper string"
_SLICE_BYTES = 8 << 20
_SALTS_PER_HOST = 1024
_WRAPPER_CACHE_SIZE = 256


def learn_wrappers(pages: DataFrame, max_parts: int = 2000) -> DataFrame:
    """Induce a wrapper from all pages of each host, returning ``host`` and ``wrapper`` (JSON).

    Pages with the same structure (``shape``) are merged map-side, then in salted groups. Different
    shapes are then aligned in a deterministic order, first within buckets, so that no single task
    processes all of a large host. Pages without a host are grouped under the host "". A wrapper is
    pruned to its ``max_parts`` most frequent parts; rarer parts are still extracted, based only on
    the page they appear in.
    """
    require_positive(max_parts=max_parts)

    def combine_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES, "html"):
            shape_wrappers: dict[tuple[str, int], WrapperNode] = {}
            for host, html in zip(*batch.to_pydict().values()):
                page, _ = parse_page(html)
                key = host, xxhash.xxh64_intdigest(format_wrapper(page).encode()) >> 1
                shape_wrappers[key] = (
                    generalise(shape_wrappers[key], page)
                    if key in shape_wrappers
                    else page
                )
            yield _to_wrapper_batch(
                [(*key, dumps(wrapper)) for key, wrapper in shape_wrappers.items()]
            )

    def merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, bucket_rows in groupby(rows, itemgetter("host", "lane")):
            shape_wrappers = (
                prune_wrapper(
                    reduce(generalise, (loads(row["wrapper"]) for row in shape_rows)),
                    max_parts,
                )
                for _, shape_rows in groupby(bucket_rows, itemgetter("shape"))
            )
            wrapper = reduce(
                lambda a, b: prune_wrapper(generalise(a, b), max_parts), shape_wrappers
            )
            yield _to_wrapper_batch([(*key, dumps(wrapper))])

    wrappers = (
        _with_host(pages)
        .select("host", "html")
        .mapInArrow(combine_by_shape, _WRAPPERS_SCHEMA)
    )
    by_salted_shape = col("shape"), spark_partition_id() % _SALTS_PER_HOST
    by_bucket, by_host = ((bucket_of("shape", n), lit(0)) for n in (_SALTS_PER_HOST, 1))
    for bucket, salt in by_salted_shape, by_bucket, by_host:
        wrappers = (
            wrappers.withColumns({"lane": bucket, "salt": salt})
            .repartition("host", "lane", "salt")
            .sortWithinPartitions("host", "lane", "shape")
            .mapInArrow(merge_wrappers, _WRAPPERS_SCHEMA)
        )
    return wrappers.drop("shape")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract each page's article blocks with its host's wrapper, returning ``page_id, url, text``.

    Blocks keep their order and are joined by blank lines. Null HTML or a page without an article
    yields an empty text. Unclosed and unmatched tags are tolerated, and pages are never truncated.
    A page from an unknown host is used as its own wrapper. Duplicate rows are preserved.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(loads)
        for batch in split_text_batches(batches, column="html"):
            texts = []
            for html, wrapper_json in zip(
                batch["html"].to_pylist(), batch["wrapper"].to_pylist()
            ):
                page, blocks = parse_page(html)
                matched = (
                    generalise(load_wrapper(wrapper_json), page)
                    if wrapper_json
                    else page
                )
                texts.append(
                    "\n\n".join(blocks[index] for index in find_article_blocks(matched))
                )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    with_wrappers = lookup_join(_with_host(pages), snapshot(wrappers), ["host"], "left")
    return with_wrappers.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = coalesce(extract_host(make_valid_utf8("url")), lit("")).alias("host")
    page_id = col("page_id").cast("long").alias("page_id")
    return pages.select(page_id, "url", host, sanitize_text("html"))


def _to_wrapper_batch(rows: Iterable[tuple[str, int, str]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), ["host", "shape", "wrapper"]
    )
