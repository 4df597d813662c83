"""Data quality issues left after cleaning: duplicate or missing serials, name variants, late uploads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    inline,
    lead,
    lit,
    nanvl,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    struct,
    trim,
    upper,
    when,
)

from farestage import fields
from farestage.functions import parsing, ticket
from farestage.functions.arithmetic import max_by_weight
from farestage.operators import cleaning
from farestage.operators.flows import PAIR_KEYS, ticket_count
from farestage.operators.joins import with_group_totals
from farestage.scratch import materialize

_SERIAL_BLOCK_BITS = 16


def find_serial_conflicts(raw: DataFrame) -> DataFrame:
    """Find duplicate serials among each waybill's clean tickets, and the overcounted revenue.

    ``versions`` is the number of distinct rows among the ``copies`` after cleaning.
    ``excess_amount`` is their total amount minus the highest. A first pass over the two key columns
    finds the duplicate serials, so only their rows need cleaning.
    """
    duplicate_keys = materialize(
        _parse_serials(raw)
        .groupBy("waybill_no", "serial")
        .count()
        .filter(col("count") > 1)
    )
    waybill_no, ticket_no = map(cleaning.clean_value, fields.IDENTITY)
    join_condition = (waybill_no == col("waybill_no")) & (ticket_no == col("serial"))
    tickets = cleaning.clean_tickets(
        raw.join(duplicate_keys, join_condition, "left_semi")
    )
    amount = nanvl(fields.AMOUNT, lit(0.0))
    copies = col("count")
    return (
        tickets.groupBy(*fields.ALL)
        .count()
        .groupBy(*fields.IDENTITY)
        .agg(F.sum(copies), count("*"), F.sum(amount * copies) - F.max(amount))
        .toDF("waybill_no", "ticket_no", "copies", "versions", "excess_amount")
        .filter(col("copies") > 1)
    )


def find_serial_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing serials between each waybill's first and last, using all raw rows.

    Serials are bucketed into blocks of 2^16, and a waybill has at most 2^16 blocks, so no single
    task has to sort all of a very large waybill.
    """
    blocks = materialize(
        _parse_serials(raw)
        .groupBy("waybill_no", shiftright("serial", _SERIAL_BLOCK_BITS).alias("block"))
        .agg(sort_array(collect_set("serial")).alias("serials"))
    )
    serials = col("serials")
    n_pairs = size("serials") - 1
    adjacent_pairs = arrays_zip(
        F.slice(serials, 1, n_pairs).alias("lower"),
        F.slice(serials, 2, n_pairs).alias("higher"),
    )
    within_blocks = blocks.select("waybill_no", inline(adjacent_pairs))
    waybill_window = Window.partitionBy("waybill_no").orderBy("block")
    between_blocks = blocks.select(
        "waybill_no",
        "block",
        serials[0].alias("first"),
        serials[n_pairs].alias("lower"),
    ).select("waybill_no", "lower", lead("first").over(waybill_window).alias("higher"))
    missing_count = col("higher").cast("long") - col("lower") - 1
    return (
        within_blocks.unionByName(between_blocks)
        .filter(missing_count > 0)
        .select(
            "waybill_no",
            (col("lower") + 1).alias("gap_start"),
            (col("higher") - 1).alias("gap_end"),
            missing_count.alias("missing_count"),
        )
    )


def stage_name_variants(tickets: DataFrame) -> DataFrame:
    """List each stage code's name variants with their usage share and the most frequent name."""
    return _count_name_variants(tickets, lit(1))


def pair_counts_by_canonical_name(tickets: DataFrame) -> DataFrame:
    """Count origin-destination pairs using each stage code's canonical (most frequent) name.

    A stage without a valid code keeps its original name. ``renamed_tickets`` is the number of
    counted tickets whose pair was changed by canonicalization.
    """
    rides = materialize(
        tickets.groupBy(*fields.STAGE_CODES, *fields.STAGES).agg(
            count("*").alias("tickets"), ticket_count()
        )
    )
    canonical_names = _count_name_variants(rides, col("tickets")).filter(
        col("stage_name") == col("usual_name")
    )
    for code_col, name_col, pair_key in zip(
        fields.STAGE_CODES, fields.STAGES, PAIR_KEYS
    ):
        rides = (
            rides.withColumn("stage_code", parsing.integer(col(code_col)))
            .join(canonical_names, "stage_code", "left")
            .select(*rides.columns, coalesce("usual_name", name_col).alias(pair_key))
        )
    n_renamed = when(
        array(*fields.STAGES) != array(PAIR_KEYS), col("ticket_count")
    ).otherwise(0)
    return rides.groupBy(PAIR_KEYS).agg(
        F.sum("ticket_count").alias("ticket_count"),
        F.sum(n_renamed).alias("renamed_tickets"),
    )


def route_name_variants(tickets: DataFrame) -> DataFrame:
    """Find route names that differ from a more frequent name only in case or whitespace.

    Each variant gets its own series and forecast, so its tickets are missing from those of the
    canonical name.
    """
    normalized_name = upper(trim(regexp_replace("route_name", r"\s+", " ")))
    variants = materialize(
        tickets.dropna(subset=fields.ROUTE)
        .groupBy(ticket.route())
        .agg(count("*").alias("n_tickets"))
        .withColumn("folded", normalized_name)
    )
    variants = with_group_totals(
        variants,
        ["folded"],
        usual_name=max_by_weight("route_name", "n_tickets"),
        total=F.sum("n_tickets"),
    )
    return variants.filter(col("route_name") != col("usual_name")).select(
        "route_name",
        "usual_name",
        "n_tickets",
        (col("n_tickets") / col("total")).alias("ticket_share"),
    )


def upload_delays(tickets: DataFrame) -> DataFrame:
    """Count each depot's tickets by days from sale to upload, with the cumulative share uploaded.

    The share indicates how complete recent daily totals are. A negative delay means a clock is wrong.
    """
    delay = datediff(parsing.date(col(fields.UPLOAD_DATE)), ticket.date())
    depot_window = Window.partitionBy("depot_name")
    running_total, depot_total = (
        F.sum("n_tickets").over(w)
        for w in (depot_window.orderBy("delay_days"), depot_window)
    )
    return (
        tickets.groupBy(ticket.depot(), delay.alias("delay_days"))
        .agg(count("*").alias("n_tickets"))
        .dropna(subset="delay_days")
        .withColumn("uploaded_share", running_total / depot_total)
    )


def _count_name_variants(rides: DataFrame, weight: Column) -> DataFrame:
    """Compute :func:`stage_name_variants` for rows that each represent ``weight`` tickets."""

    def build_stage_struct(code_col: str, name_col: str) -> Column:
        return struct(
            parsing.integer(col(code_col)).alias("stage_code"),
            col(name_col).alias("name"),
        )

    variants = materialize(
        rides.select(
            "*",
            inline(array(*map(build_stage_struct, fields.STAGE_CODES, fields.STAGES))),
        )
        .filter(col("stage_code") > 0)
        .groupBy("stage_code", col("name").alias("stage_name"))
        .agg(F.sum(weight).alias("uses"))
    )
    variants = with_group_totals(
        variants,
        ["stage_code"],
        usual_name=max_by_weight("stage_name", "uses"),
        total=F.sum("uses"),
    )
    return variants.withColumn("use_share", col("uses") / col("total")).drop("total")


def _parse_serials(raw: DataFrame) -> DataFrame:
    """Parse the waybill and ticket numbers, dropping rows where either is missing or invalid."""
    parsed = raw.select(*map(cleaning.clean_value, fields.IDENTITY))
    return parsed.toDF("waybill_no", "serial").dropna()
