"""Main text extraction from web pages using per-host wrapper induction.

Each page is parsed into an expression over its tokens. A host's expressions are aligned and merged into a single
union-free regular expression, the wrapper, whose text slots accumulate statistics across the host's pages: text
length, link density, and whether the text varies between articles. Each page is then matched against the wrapper,
and its main text is taken from the slots in the region that holds the varying prose.

Inference never groups pages by host. Tasks pre-aggregate statistics by host and page shape, and only those are
shuffled. A wrapper retains every term of its host, so it is sent once to each task that needs it, not with every page.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    isnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from spark_filesets.llm.article import (
    Slot,
    find_article_text_indices,
    is_marked_furniture,
    with_mean_text_volumes,
    prune_terms,
)
from spark_filesets.llm.batches import (
    Columns,
    column,
    map_batches,
    slice_batch,
    clean_text_column,
)
from spark_filesets.llm.markup import Page, read_page
from spark_filesets.llm.wrappers import (
    Term,
    parse_expression,
    generalise,
    generalise_all,
    index_wrapper,
    match,
)
from spark_filesets.workspace import (
    fits_broadcast,
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

_SHAPE_SALTS = 64
_MAX_BUFFERED_SLOTS = 20_000
_SKETCH_SIZE = 32
_MAX_CACHEABLE_TOKENS = 2000

# Target number of pages per shuffled wrapper replica, raised if the wrapper bytes per page would exceed the limit.
_PAGES_PER_REPLICA = 1000
_WRAPPER_BYTES_PER_PAGE = 2048

# A slot is part of the site template if it has at least this many distinct articles per distinct value.
_ARTICLES_PER_VALUE = 3


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host from the ``url, html`` of ``pages``, returning ``host, wrapper, expression``.

    ``expression`` is the wrapper in human-readable form. Pages whose URL has no host are grouped under the host
    ``''``. The result is independent of row order.
    """
    shapes_df = map_batches(
        pages.select(_host_column(), clean_text_column("html").alias("html")),
        _aggregate_slot_stats,
        "host string, turn bigint, wrapper binary",
    )
    partial_wrappers_df = _merge_expressions(
        shapes_df.withColumn("salt", pmod("turn", lit(_SHAPE_SALTS))), conclude=False
    )
    return _merge_expressions(
        partial_wrappers_df.withColumn("salt", lit(0)), conclude=True
    ).drop("turn")


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Return the ``keep`` columns and the article ``text`` for each row of ``pages``.

    HTML entities are decoded, whitespace is collapsed, and blocks are joined in page order with single spaces. The
    text is empty if ``html`` is null, empty or has no article. Pages whose host has no wrapper fall back to their own
    statistics. If two articles score equally, the earlier one is used. Duplicate rows are preserved, and pages may
    have any length and nesting depth. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    keep_names = [name for name in keep if name.lower() != "text"]
    passthrough_cols = [
        column(name).alias(f"kept_{index}") for index, name in enumerate(keep_names)
    ]
    row_hash = xxhash64("url", *map(column, keep_names)).alias("ticket")
    input_df = pages.select(
        _host_column(),
        row_hash,
        clean_text_column("html").alias("html"),
        *passthrough_cols,
    )
    wrappers, metrics = scratch_table_with_metrics(
        wrappers.select("host", "wrapper"),
        n_bytes="coalesce(sum(octet_length(host) + length(wrapper)), 0)",
    )
    schema = StructType([pages.schema[name] for name in keep_names]).add(
        "text", "string"
    )
    if fits_broadcast(pages.sparkSession, metrics["n_bytes"]):
        return _extract_in_place(input_df.drop("ticket"), wrappers, schema)
    return _extract_shuffled(input_df, wrappers, schema)


def _extract_in_place(
    pages: DataFrame, wrappers: DataFrame, schema: StructType
) -> DataFrame:
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(wrappers.collect())
    )

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_cached = lru_cache(maxsize=256)(_load_wrapper)
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "html")
        ):
            page_wrappers = (
                load_cached(broadcast_wrappers.value.get(host))
                for host in chunk["host"].to_pylist()
            )
            texts = map(
                _extract_page_text,
                map(read_page, chunk["html"].to_pylist()),
                page_wrappers,
            )
            yield *chunk.drop_columns(["host", "html"]).columns, list(texts)

    return map_batches(pages, extract_partition, schema)


def _extract_shuffled(
    pages: DataFrame, wrappers: DataFrame, schema: StructType
) -> DataFrame:
    """Extract text by salting each host's pages across wrapper replicas, sorting each replica before its pages."""
    pages_per_replica = greatest(
        lit(_PAGES_PER_REPLICA), length("wrapper") / _WRAPPER_BYTES_PER_PAGE
    )
    hosts_df = pages.groupBy("host").count().join(wrappers, "host", "left")
    hosts_df = scratch_table(
        hosts_df.select(
            "host", "wrapper", ceil(col("count") / pages_per_replica).alias("n_copies")
        )
    )
    host_wrappers_df = hosts_df.where("wrapper IS NOT NULL")
    replicas_df = host_wrappers_df.selectExpr(
        "host", "wrapper", "'' AS html", "explode(sequence(0, n_copies - 1)) AS copy"
    )
    large_hosts_df = lookup_table(
        hosts_df.where("n_copies > 1").drop("wrapper"), "octet_length(host) + 32"
    )
    salted_df = pages.join(large_hosts_df, "host", "left").withColumn(
        "copy", expr("pmod(ticket, coalesce(n_copies, 1))")
    )
    combined_df = salted_df.drop("ticket", "n_copies").unionByName(
        replicas_df, allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("host", "copy").sortWithinPartitions(
        "host", "copy", isnull("wrapper")
    )

    def extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        wrapper_cache = {}
        for chunk in (
            chunk for batch in batches for chunk in slice_batch(batch, "html")
        ):
            texts = []
            for host, markup, wrapper in zip(
                *(chunk[name].to_pylist() for name in ("host", "html", "wrapper"))
            ):
                if wrapper is None:
                    texts.append(
                        _extract_page_text(read_page(markup), wrapper_cache.get(host))
                    )
                else:
                    wrapper_cache = {host: _load_wrapper(wrapper)}
            passthrough_cols = chunk.drop_columns(["host", "html", "wrapper"]).columns
            yield *(
                values.filter(chunk["wrapper"].is_null()) for values in passthrough_cols
            ), texts

    return map_batches(sorted_df.drop("copy"), extract_partition, schema)


def _host_column() -> Column:
    return lower(
        regexp_extract(
            clean_text_column("url"), r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    ).alias("host")


@dataclass(slots=True)
class _SlotStats:
    """Totals over the pages containing a slot, with bottom-k sketches of its values and of those pages' articles."""

    n_pages: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    values: set[int] = field(default_factory=set)
    articles: set[int] = field(default_factory=set)

    def note(
        self, page: Page, text_indices: Sequence[int], article_hash: int
    ) -> _SlotStats:
        slot_text = "".join([page.texts[index] for index in text_indices])
        self.n_pages += 1
        self.n_chars += len(slot_text)
        self.n_link_chars += sum([page.link_chars[index] for index in text_indices])
        self.values.add(xxhash.xxh3_64_intdigest(slot_text.encode()))
        self.articles.add(article_hash)
        if self.n_pages % _SKETCH_SIZE == 0:
            self.values, self.articles = _bottom_k_hashes(
                self.values
            ), _bottom_k_hashes(self.articles)
        return self

    def __add__(self, other: _SlotStats) -> _SlotStats:
        totals = (
            self.n_pages + other.n_pages,
            self.n_chars + other.n_chars,
            self.n_link_chars + other.n_link_chars,
        )
        return _SlotStats(
            *totals,
            _bottom_k_hashes(self.values | other.values),
            _bottom_k_hashes(self.articles | other.articles),
        )

    def conclude(self) -> Slot:
        is_template = _estimate_distinct_count(
            self.articles
        ) >= _ARTICLES_PER_VALUE * _estimate_distinct_count(self.values)
        return Slot(
            self.n_pages,
            self.n_chars / self.n_pages,
            self.n_link_chars / self.n_chars,
            is_template,
        )


def _bottom_k_hashes(hashes: set[int]) -> set[int]:
    return set(sorted(hashes)[:_SKETCH_SIZE])


def _estimate_distinct_count(hashes: set[int]) -> float:
    return (
        len(hashes)
        if len(hashes) < _SKETCH_SIZE
        else (_SKETCH_SIZE - 1) * 2**64 / max(_bottom_k_hashes(hashes))
    )


class _Layout(NamedTuple):
    """A page's expression, the text indices of each slot, and the indices of texts not marked as boilerplate."""

    expression: Term
    shape_hash: int
    slots: list[tuple[int, ...]]
    unmarked_texts: list[int]

    def holding(self, values: Iterable) -> Term:
        """Return the expression with its slots filled from ``values``, in order."""
        values = iter(values)
        return self.expression.with_values(lambda _: next(values))


def _build_layout(tokens: tuple[str, ...]) -> _Layout:
    expression = parse_expression(tokens)
    shape_hash = xxhash.xxh3_64_intdigest(str(expression).encode()) >> 1
    unmarked_indices = list(
        itertools.chain(*prune_terms(expression, is_marked_furniture).slot_values())
    )
    return _Layout(expression, shape_hash, expression.slot_values(), unmarked_indices)


_cached_layout = lru_cache(maxsize=1024)(_build_layout)


def _get_layout(page: Page) -> _Layout:
    return (
        _cached_layout if len(page.tokens) <= _MAX_CACHEABLE_TOKENS else _build_layout
    )(page.tokens)


def _aggregate_slot_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Aggregate slot statistics by host and page shape. Each article is identified by its page's longest block."""
    chunks = (chunk for batch in batches for chunk in slice_batch(batch, "html"))
    rows = (
        row
        for chunk in chunks
        for row in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist())
    )
    while True:
        buffer, n_slots = {}, 0
        for host, markup in rows:
            page = read_page(markup)
            layout = _get_layout(page)
            if (host, layout.shape_hash) not in buffer:
                buffer[host, layout.shape_hash] = layout, [
                    _SlotStats() for _ in layout.slots
                ]
                n_slots += len(layout.slots) + 1
            longest_block = max(
                [page.texts[index] for index in layout.unmarked_texts] or page.texts,
                key=len,
                default="",
            )
            article_hash = xxhash.xxh3_64_intdigest(longest_block.encode())
            for stats, text_indices in zip(
                buffer[host, layout.shape_hash][1], layout.slots
            ):
                stats.note(page, text_indices, article_hash)
            if n_slots >= _MAX_BUFFERED_SLOTS:
                break
        if not buffer:
            return
        yield *zip(*buffer), [
            pickle.dumps(layout.holding(stats)) for layout, stats in buffer.values()
        ]


def _merge_expressions(expressions: DataFrame, conclude: bool) -> DataFrame:
    """Merge the expressions of each ``host, salt`` group in ``turn`` order. The salt becomes the output ``turn``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for chunk in slice_batch(batch, "wrapper")
            for row in chunk.to_pylist()
        )
        for (host, salt), salt_rows in itertools.groupby(
            rows, key=lambda row: (row["host"], row["salt"])
        ):
            shape_groups = itertools.groupby(salt_rows, key=lambda row: row["turn"])
            shapes = (
                reduce(generalise, (pickle.loads(row["wrapper"]) for row in group))
                for _, group in shape_groups
            )
            wrapper = generalise_all(shapes)
            wrapper = (
                with_mean_text_volumes(wrapper.with_values(_SlotStats.conclude))
                if conclude
                else wrapper
            )
            yield [host], [salt], [pickle.dumps(wrapper)], [
                str(wrapper) if conclude else None
            ]

    sorted_df = expressions.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "turn"
    )
    return map_batches(
        sorted_df,
        merge_partition,
        "host string, turn bigint, wrapper binary, expression string",
    )


def _extract_page_text(page: Page, wrapper: Term | None) -> str:
    def fill_slot(text_indices: tuple[int, ...], wrapper_slot: Slot | None) -> Slot:
        return (
            wrapper_slot or _SlotStats().note(page, text_indices, 0).conclude()
        )._replace(texts=text_indices)

    matched = match(wrapper, _get_layout(page).expression, fill_slot)
    return " ".join([page.texts[index] for index in find_article_text_indices(matched)])


def _load_wrapper(saved: bytes | None) -> Term | None:
    return saved and index_wrapper(pickle.loads(saved))
