"""Jobs that analyze origin-destination (OD) flows between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, try_add

from farestage.fields import (
    AMOUNT,
    DATE,
    ISSUE_TIME,
    PASSENGERS,
    ROUTE,
    STAGES,
    TICKET_NO,
)
from farestage.functions.arithmetic import NUM_BUCKETS, bucket, zero_if_null
from farestage.operators import browse, flows
from farestage.operators.flows import PAIR_KEYS
from farestage.scratch import materialize, output_path
from farestage.sources.outputs import store_json, store_parquet
from farestage.sources.stored_table import StoredTable, unique_change_id
from farestage.sources.tables import read_clean_tickets, read_table

# JSON key that the table UI expects for a pair's ticket count.
JSON_COUNT_KEY = "0"


def od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets for each origin-destination pair."""
    return flows.pair_counts(read_clean_tickets(spark, data_dir, *STAGES, TICKET_NO))


def od_table_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the OD table to ``od_table``. Its ``passenger_count`` column holds ticket counts."""
    od_table = flows.to_pair_table(od_counts(spark, data_dir))
    return store_parquet(od_table, output_path(spark, output_dir, "od_table"))


def od_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the OD counts to ``od_json`` in the record format that the table UI expects."""
    records = od_counts(spark, data_dir).toDF(*STAGES, JSON_COUNT_KEY)
    exported = store_json(records, output_path(spark, output_dir, "od_json"))
    return exported.withColumnRenamed(JSON_COUNT_KEY, "ticket_count")


def od_table_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of the OD table for each search in ``pair_searches``."""
    od_table = od_counts(spark, data_dir).withColumnRenamed(
        "ticket_count", "passenger_count"
    )
    return browse.browse(od_table, read_table(spark, data_dir, "pair_searches"))


def od_table_general_search(
    spark: SparkSession, data_dir: str, text: str | None = None
) -> DataFrame:
    """Return pages of global search results, where terms may match origin, destination or count.

    If ``text`` is given, return its first page of results. Otherwise, use both text fields of each
    search in ``pair_searches``.
    """
    od_table = od_counts(spark, data_dir).withColumnRenamed(
        "ticket_count", "passenger_count"
    )
    if text is None:
        return browse.search_all_columns(
            od_table, read_table(spark, data_dir, "pair_searches")
        )
    return browse.get_page(od_table, text=text).select(
        lit(0).cast("long").alias("search_id"), "*"
    )


def od_page(
    spark: SparkSession,
    data_dir: str,
    from_text: str = "",
    to_text: str = "",
    sort_column: str = "from_stage",
    sort_desc: bool = False,
    page_no: int = 0,
    page_length: int = browse.PAGE_LENGTH,
    text: str = "",
) -> DataFrame:
    """Filter, sort and paginate the OD table. Defaults to the first page, unfiltered.

    A stage matches if it contains every word and quoted phrase in its filter, ignoring case. Each
    term in the global search ``text`` may match the origin, the destination or the count.
    """
    od_table = od_counts(spark, data_dir).withColumnRenamed(
        "ticket_count", "passenger_count"
    )
    search_args = (
        from_text,
        to_text,
        sort_column,
        sort_desc,
        page_no,
        page_length,
        text,
    )
    return browse.get_page(od_table, *search_args)


def od_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Merge a period's OD counts into the cumulative table ``merged_od_table``.

    The table is initialized from ``stored_pairs``, and each row reports how this period changed it.
    ``period`` is required when ``output_dir`` is set, so a rerun replaces that period's counts.
    """
    if output_dir and not period:
        raise ValueError(
            "Name the period, so that a rerun replaces its counts and adds nothing"
        )
    path = output_path(spark, output_dir, "merged_od_table")
    pairs = od_counts(spark, data_dir)

    def merge_counts(running_totals: DataFrame, existing_pairs: DataFrame) -> DataFrame:
        max_id = existing_pairs.agg(zero_if_null(F.max("id"))).scalar()
        pair_id = coalesce("id", try_add(max_id, monotonically_increasing_id() + 1))
        merged = flows.merge_period(running_totals, pairs, period or "latest")
        return merged.withColumns({"id": pair_id, "bucket": bucket(PAIR_KEYS, buckets)})

    stored_pairs = read_table(spark, data_dir, "stored_pairs")
    initial_rows = merge_counts(flows.to_running_table(stored_pairs), stored_pairs)
    table = StoredTable(spark, path, initial_rows.schema, "bucket")
    if table.is_new():
        # Generated ids depend on row order, so materialize them before the next shuffle.
        table.initialize(materialize(initial_rows))
    else:
        running_totals = table.read()
        table.replace_partitions(
            unique_change_id(period),
            merge_counts(running_totals, running_totals),
            running_totals,
        )
    return table.read().drop("id", "by_period", "bucket")


def busiest_stage_pairs(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the network's busiest OD pairs and their share of all tickets."""
    return flows.busiest_pairs(od_counts(spark, data_dir), limit)


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the heavy-hitter OD pairs, each with at least ``1 / one_in`` of all tickets."""
    return flows.heavy_hitter_pairs(od_counts(spark, data_dir), one_in)


def top_destinations_per_origin(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return each origin's top destinations and their share of its traffic."""
    return flows.top_destinations(od_counts(spark, data_dir), limit)


def od_direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flow with its reverse flow to find corridors with mostly one-way demand."""
    return flows.direction_imbalance(od_counts(spark, data_dir))


def route_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, passengers and earnings by route and OD pair."""
    tickets = read_clean_tickets(
        spark, data_dir, ROUTE, *STAGES, TICKET_NO, *PASSENGERS, AMOUNT
    )
    return flows.route_flows(tickets)


def od_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each OD pair's hourly demand for an average weekday and an average weekend day."""
    tickets = read_clean_tickets(
        spark, data_dir, *ISSUE_TIME, *STAGES, TICKET_NO, *PASSENGERS
    )
    return flows.hourly_flows(tickets)


def od_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-on-week change for each OD pair."""
    return flows.weekly_change(
        read_clean_tickets(spark, data_dir, DATE, *STAGES, TICKET_NO)
    )


def stage_boardings_alightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily passenger boardings and alightings at each stage."""
    tickets = read_clean_tickets(spark, data_dir, DATE, *STAGES, *PASSENGERS)
    return flows.boardings_and_alightings(tickets)
