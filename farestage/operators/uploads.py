"""Late-arriving tickets, corrections and voids received by the operator after the export.

An upload is a raw ticket with an ``upload_id`` and a ``received_at``. It identifies a ticket by its
ticket key (``fields.IDENTITY``): the waybill number and ticket number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    struct,
    to_date,
    xxhash64,
)

from farestage import fields
from farestage.functions import ticket
from farestage.functions.arithmetic import total
from farestage.operators import cleaning, sieve
from farestage.scratch import materialize


def has_ticket_key() -> Column:
    """Check that a raw row's waybill and ticket numbers are both non-null after cleaning."""
    waybill_no, ticket_no = map(cleaning.clean_value, fields.IDENTITY)
    return waybill_no.isNotNull() & ticket_no.isNotNull()


def upload_batch_id() -> Column:
    """Aggregate a set of uploads into a deterministic ID that a store uses to track the batch."""
    digest = F.hex(bit_xor(xxhash64("upload_id")))
    return concat_ws(
        "-", lit("uploads"), to_date(F.max("received_at")), count("*"), digest
    )


def arrival_day() -> Column:
    """Return the date an upload was received, which determines its batch."""
    return to_date("received_at").alias("arrival_day")


def get_latest_uploads(
    uploads: DataFrame, columns: Sequence[str] = fields.ALL
) -> DataFrame:
    """Return the latest upload for each ticket key, with cleaned values.

    Uploads are ordered by ``received_at``, then ``upload_id``. The ``uploads`` column counts all
    uploads for the key, and ``voided`` is true if cleaning would drop the latest one.
    """
    version = struct(
        "upload_id",
        "received_at",
        *(
            cleaning.clean_value(name)
            for name in columns
            if name not in fields.IDENTITY
        ),
        (~coalesce(cleaning.is_acceptable(), lit(False))).alias("voided"),
    )
    latest = max_by(version, struct("received_at", "upload_id"))
    return (
        uploads.filter(has_ticket_key())
        .groupBy(*map(cleaning.clean_value, fields.IDENTITY))
        .agg(count("*").alias("uploads"), latest.alias("latest"))
        .select(*fields.IDENTITY, "uploads", "latest.*")
    )


def latest_of(
    versions: DataFrame, identity: Sequence[str] = fields.IDENTITY
) -> DataFrame:
    """Merge partial results of :func:`get_latest_uploads` into the result for all uploads."""
    version = struct(*versions.drop(*identity, "uploads").columns)
    latest = max_by(version, struct("received_at", "upload_id"))
    return (
        versions.groupBy(*identity)
        .agg(F.sum("uploads").alias("uploads"), latest.alias("latest"))
        .select(*identity, "uploads", "latest.*")
    )


def apply_corrections(tickets: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Upsert the latest uploads into cleaned tickets, replacing or voiding all rows for each key."""
    unchanged = tickets.join(latest_uploads, list(fields.IDENTITY), "left_anti").select(
        tickets.columns
    )
    return unchanged.unionByName(
        latest_uploads.filter(~col("voided")).select(tickets.columns)
    )


def get_pending_corrections(
    stored_tickets: DataFrame, latest_uploads: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to insert and the rows to delete to sync a store with the latest uploads.

    ``stored_tickets`` has each ticket's ``ticket_date`` and its source ``upload_id``, if any.
    """
    version_keys = [*fields.IDENTITY, "upload_id"]
    matched = materialize(
        _filter_by_ticket_keys(stored_tickets, latest_uploads).select(
            *version_keys, "ticket_date"
        )
    )
    inserts = latest_uploads.filter(~col("voided")).join(
        matched, version_keys, "left_anti"
    )
    return inserts.select("*", ticket.date()), matched.join(
        latest_uploads, version_keys, "left_anti"
    )


def get_affected_dates(
    tickets: DataFrame, uploads: DataFrame, is_new: Column
) -> DataFrame:
    """Return each valid ``ticket_date`` that a new upload adds a ticket to or removes one from.

    Dates from the ticket's other uploads are included, as an earlier run may have moved it there.
    """
    keyed_uploads = uploads.filter(has_ticket_key()).select(
        *map(cleaning.clean_value, fields.IDENTITY), fields.DATE, is_new.alias("is_new")
    )
    versions = tickets.select(*fields.IDENTITY, fields.DATE).union(
        keyed_uploads.drop("is_new")
    )
    return (
        _filter_by_ticket_keys(versions, keyed_uploads.filter("is_new"))
        .select(ticket.date())
        .dropna()
        .distinct()
    )


def compare_daily_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two tables of daily route totals, with nulls where either side is missing."""
    join_keys = ["route_name", "ticket_date"]
    return (
        before.alias("before")
        .join(after.alias("after"), join_keys, "full")
        .select(
            *join_keys,
            col("before.total_passengers").alias("passengers_before"),
            col("after.total_passengers").alias("passengers_after"),
            col("before.amount").alias("amount_before"),
            col("after.amount").alias("amount_after"),
        )
    )


def loadable_tickets(raw: DataFrame, batch_day: Column) -> DataFrame:
    """Clean and deduplicate raw tickets for the append-only store.

    Each ticket has its ``ticket_date``, a fingerprint used to detect later duplicates of its raw
    row, and the earliest ``batch_day`` on which that row arrived. ``raw`` is evaluated eagerly.
    """
    accepted = raw.filter(cleaning.is_acceptable()).select(
        *map(cleaning.raw_value, fields.ALL),
        *cleaning.fingerprint(fields.ALL),
        batch_day.alias("batch_day"),
        ticket.date(),
    )
    possible_duplicates, unique_rows = sieve.split_repeats(
        accepted, cleaning.FINGERPRINT_COLUMNS
    )
    duplicate_groups = possible_duplicates.groupBy(
        *fields.ALL, *cleaning.FINGERPRINT_COLUMNS, "ticket_date"
    )
    return (
        unique_rows.unionByName(
            duplicate_groups.agg(F.min("batch_day").alias("batch_day"))
        )
        .transform(cleaning.cast_integers)
        .transform(cleaning.cast_measures)
        .transform(cleaning.standardize_stages)
    )


def summarize_load(stored_tickets: DataFrame) -> DataFrame:
    """Aggregate the append-only store's ticket count, uploaded ticket count and revenue by date."""
    return stored_tickets.groupBy("ticket_date").agg(
        count("*").alias("n_tickets"),
        count("batch_day").alias("added_tickets"),
        total(fields.AMOUNT).alias("amount"),
    )


def _filter_by_ticket_keys(tickets: DataFrame, ticket_keys: DataFrame) -> DataFrame:
    return tickets.join(ticket_keys, list(fields.IDENTITY), "left_semi")
