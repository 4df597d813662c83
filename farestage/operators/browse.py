"""Search, sort and paginate the stage-pair table, for a single search or a batch of searches.

Batch searches avoid both a cross join with all pairs and a sort per search. Rows are numbered once
per requested ordering, and these *listings* are split into blocks. Searches with the same terms and
ordering share a *view*. Each view looks up its matches in an n-gram index of the stage names and
only counts them per block. The counts identify the blocks that contain the requested pages, so only
those blocks are read again and no other matches are shuffled or materialized.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from farestage.concurrency import run_concurrently
from farestage.functions import search
from farestage.functions.arithmetic import constant_array, zero_if_null
from farestage.operators.flows import PAIR_KEYS
from farestage.operators.spreading import (
    explode_range,
    row_index_in_partition,
    spread,
    with_row_index,
)
from farestage.scratch import materialize

PAGE_LENGTH = 10
BLOCK_ROWS = 1024

_ROW_COLUMNS = [*PAIR_KEYS, "passenger_count"]
_VIEW_KEYS = ["terms", "ordering"]


def get_page(
    table: DataFrame,
    from_text: str = "",
    to_text: str = "",
    sort_column: str = "from_stage",
    sort_desc: bool = False,
    page_no: int = 0,
    page_length: int = PAGE_LENGTH,
    text: str = "",
) -> DataFrame:
    """Return one page of a single search, without an index. ``text`` searches all columns."""
    if sort_column not in _ROW_COLUMNS:
        raise ValueError(f"sort_column must be one of {', '.join(_ROW_COLUMNS)}")
    for stage, query in zip(PAIR_KEYS, (from_text, to_text)):
        if query:
            table = table.filter(
                search.contains_all(col(stage), search.terms(lit(query)))
            )
    if text:
        table = table.filter(
            search.array_contains_all_terms(
                _searchable_fields(), search.terms(lit(text))
            )
        )
    matches = materialize(table.select(_ROW_COLUMNS))
    match_count = matches.count()
    page_slice = slice(page_no * page_length, (page_no + 1) * page_length)
    page_range = (
        range(match_count)[page_slice] if page_no >= 0 and page_length > 0 else range(0)
    )
    sort_keys = [desc(sort_column) if sort_desc else asc(sort_column), *PAIR_KEYS]
    page_rows = (
        matches.orderBy(sort_keys).offset(page_range.start).limit(len(page_range))
    )
    return page_rows.select(
        (page_range.start + 1 + row_index_in_partition()).alias("row_no"),
        *_ROW_COLUMNS,
        lit(match_count).cast("long").alias("match_count"),
    )


def browse(
    table: DataFrame, searches: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the requested page for each search, with row numbers and the total match count.

    ``table`` has ``from_stage``, ``to_stage`` and ``passenger_count``. A search has ``search_id``,
    ``from_text``, ``to_text``, ``sort_column``, ``sort_desc``, ``page_no`` (zero-based) and
    ``page_length``. Null parameters default to the first ten of all pairs, sorted by origin.
    """
    terms = array(search.terms(col("from_text")), search.terms(col("to_text")))
    origin_matches, destination_matches = (
        search.contains_all(col(stage), col("terms")[side])
        for side, stage in enumerate(PAIR_KEYS)
    )
    predicate = origin_matches & destination_matches
    return _run_searches(
        table,
        _normalize_searches(searches, terms),
        _find_matching_rows,
        predicate,
        block_rows,
    )


def search_all_columns(
    table: DataFrame, searches: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Like :func:`browse`, but each term of either text may match origin, destination or count."""
    terms = array_union(search.terms(col("from_text")), search.terms(col("to_text")))
    predicate = search.array_contains_all_terms(_searchable_fields(), col("terms"))

    def find_matches(
        listings: DataFrame, index: DataFrame, views: DataFrame
    ) -> DataFrame:
        return _lookup_by_rarest_ngram(listings, index, views).filter(predicate)

    return _run_searches(
        table,
        _normalize_searches(searches, sort_array(terms)),
        find_matches,
        predicate,
        block_rows,
    )


def _run_searches(
    table: DataFrame,
    searches: DataFrame,
    find_matches: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    predicate: Column,
    block_rows: int,
) -> DataFrame:
    """Run a batch of searches and return the requested pages.

    ``find_matches`` uses the index to look up each view's rows that satisfy ``predicate``.
    """

    def build_distinct_views() -> tuple[DataFrame, list[int]]:
        views = materialize(
            searches.groupBy(_VIEW_KEYS).agg(F.min("search_id").alias("view_id"))
        )
        return views, sorted(views.agg(collect_set("ordering")).first()[0])

    spark = table.sparkSession
    rows, (views, orderings) = run_concurrently(
        spark, lambda: materialize(table), build_distinct_views
    )
    listings, index = run_concurrently(
        spark,
        lambda: _build_sorted_listings(rows, orderings),
        lambda: _build_ngram_index(rows),
    )
    listings = listings.withColumn("block", floor(col("position") / block_rows))
    blocks = materialize(_count_by_block(find_matches(listings, index, views)))
    match_counts = blocks.groupBy("view_id").agg(F.sum("matches").alias("match_count"))
    pages = materialize(
        searches.join(views, _VIEW_KEYS)
        .join(match_counts, "view_id")
        .withColumn("page_end", least("page_end", "match_count"))
        .filter(col("skipped") < col("page_end"))
    )
    requested_offsets = explode_range(
        pages.drop(*_VIEW_KEYS), col("skipped"), col("page_end"), "offset"
    )
    numbered_matches = _with_match_offsets(
        listings, _select_page_blocks(blocks, pages, block_rows), predicate
    )
    return requested_offsets.join(numbered_matches, ["view_id", "offset"]).select(
        "search_id", (col("offset") + 1).alias("row_no"), *_ROW_COLUMNS, "match_count"
    )


def _searchable_fields() -> Column:
    """Return an array of a row's searchable strings: origin (side 0), destination and count."""
    return array(*PAIR_KEYS, col("passenger_count").cast("string"))


def _normalize_searches(searches: DataFrame, terms: Column) -> DataFrame:
    """Attach ``terms`` to each search, fill in defaults and drop invalid page requests."""
    column_index = greatest(
        array_position(lit(_ROW_COLUMNS), col("sort_column")) - 1, lit(0)
    )
    page_length = coalesce("page_length", lit(PAGE_LENGTH)).cast("long")
    page_start = zero_if_null("page_no") * page_length
    return searches.filter((page_length > 0) & (page_start >= 0)).select(
        "search_id",
        terms.alias("terms"),
        (2 * column_index + zero_if_null(col("sort_desc").cast("int")))
        .cast("int")
        .alias("ordering"),
        page_start.alias("skipped"),
        (page_start + page_length).alias("page_end"),
    )


def _build_sorted_listings(table: DataFrame, orderings: list[int]) -> DataFrame:
    """Compute each row's ``position`` in each of the requested ``orderings``.

    There are six possible orderings: each column, ascending or descending.
    """
    # A single sort covers all orderings, since a row's sort keys for the other orderings are null.
    sort_keys = [
        direction(when(col("ordering") == ordering, col(name)))
        for ordering, (name, direction) in enumerate(product(_ROW_COLUMNS, (asc, desc)))
        if ordering in orderings
    ]
    replicated_rows = table.select(
        *_ROW_COLUMNS, explode(constant_array(orderings, "int")).alias("ordering")
    )
    return with_row_index(
        replicated_rows, ["ordering", *sort_keys, *PAIR_KEYS], "position"
    )


def _build_ngram_index(table: DataFrame) -> DataFrame:
    """Build an inverted index from ``gram`` to ``side``, field value (``stage``) and pair count."""
    return materialize(
        table.select(posexplode(_searchable_fields()).alias("side", "stage"))
        .groupBy("side", "stage")
        .agg(count("*").alias("pairs"))
        .withColumn("gram", explode(search.extract_name_ngrams(col("stage"))))
    )


def _lookup_by_rarest_ngram(
    listings: DataFrame, index: DataFrame, views: DataFrame
) -> DataFrame:
    """Join each view to the listing rows containing its rarest n-gram in any field, once per row."""
    ngram_counts = index.groupBy("gram").agg(F.sum("pairs").alias("pairs"))
    candidate_values = (
        views.withColumn("gram", explode(search.extract_term_ngrams(col("terms"))))
        .join(ngram_counts, "gram", "left")
        .groupBy("view_id", *_VIEW_KEYS)
        .agg(min_by("gram", struct(zero_if_null("pairs"), "gram")).alias("gram"))
        .join(index, "gram")
    )
    field_values = listings.select(
        "*", posexplode(_searchable_fields()).alias("side", "stage")
    )
    in_origin, in_destination = (
        col(stage).contains(col("gram")) for stage in PAIR_KEYS
    )
    return (
        spread(candidate_values, "view_id", "stage")
        .join(field_values, ["ordering", "side", "stage"])
        .filter(col("side") == when(in_origin, 0).when(in_destination, 1).otherwise(2))
    )


def _find_matching_rows(
    listings: DataFrame, index: DataFrame, views: DataFrame
) -> DataFrame:
    """Join each view to the matching rows of its listing."""
    side, terms = col("side"), col("terms")
    endpoints = listings.select(
        "*", posexplode(array(*PAIR_KEYS)).alias("side", "stage")
    ).withColumn("other_stage", array(*PAIR_KEYS)[1 - side])
    matching_stages = _find_matching_stages(index, views).select(
        "view_id", "ordering", "side", "stage", terms[1 - side].alias("other_terms")
    )
    return (
        spread(matching_stages, "view_id", "stage")
        .join(endpoints, ["ordering", "side", "stage"])
        .filter(search.contains_all(col("other_stage"), col("other_terms")))
    )


def _find_matching_stages(index: DataFrame, views: DataFrame) -> DataFrame:
    """Find each view's matching stages on the ``side`` with the most selective n-gram."""
    ngram_counts = index.groupBy("side", "gram").agg(F.sum("pairs").alias("pairs"))
    rarest_ngram = F.min(struct(zero_if_null("pairs"), "side", "gram"))
    return (
        views.select("*", posexplode("terms").alias("side", "side_terms"))
        .withColumn("gram", explode(search.extract_term_ngrams(col("side_terms"))))
        .join(ngram_counts, ["side", "gram"], "left")
        .groupBy("view_id", *_VIEW_KEYS)
        .agg(rarest_ngram.alias("rarest"))
        .select("view_id", *_VIEW_KEYS, "rarest.side", "rarest.gram")
        .join(index, ["side", "gram"])
        .filter(search.contains_all(col("stage"), col("terms")[col("side")]))
    )


def _count_by_block(matches: DataFrame) -> DataFrame:
    """Compute the match count, position range and number of earlier matches per view and block."""
    running_total = F.sum("matches").over(
        Window.partitionBy("view_id").orderBy("block")
    )
    return (
        matches.groupBy("view_id", "block")
        .agg(
            count("*").alias("matches"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .withColumn("before", running_total - col("matches"))
    )


def _select_page_blocks(
    blocks: DataFrame, pages: DataFrame, block_rows: int
) -> DataFrame:
    """Select the blocks that overlap a page, using a bucketed range join on match offsets."""

    def explode_buckets(start: Column, end: Column) -> Column:
        return explode(
            sequence(floor(start / block_rows), floor((end - 1) / block_rows))
        )

    page_start = col("skipped")
    page_end = col("page_end")
    block_start = col("before")
    block_end = col("before") + col("matches")
    return (
        blocks.withColumn("stretch", explode_buckets(block_start, block_end))
        .join(
            pages.withColumn("stretch", explode_buckets(page_start, page_end)),
            ["view_id", "stretch"],
        )
        .filter((block_start < page_end) & (block_end > page_start))
        .select(*blocks.columns, "terms")
        .distinct()
    )


def _with_match_offsets(
    listings: DataFrame, page_blocks: DataFrame, predicate: Column
) -> DataFrame:
    """Return the matches in ``page_blocks`` with their zero-based ``offset`` within the view."""
    block_start = col("before")
    block_window = Window.partitionBy("view_id", "block").orderBy("position")
    return (
        spread(page_blocks, "view_id", "block")
        .join(listings, "block")
        .filter(col("position").between(col("first_position"), col("last_position")))
        .filter(predicate)
        .select(
            "view_id",
            (block_start + row_number().over(block_window) - 1).alias("offset"),
            *_ROW_COLUMNS,
        )
    )
