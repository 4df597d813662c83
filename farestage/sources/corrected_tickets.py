"""Merge-on-read storage for clean tickets and the uploads that insert, update or void them."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farestage import fields
from farestage.fields import IDENTITY
from farestage.functions import ticket
from farestage.operators import changes, cleaning, sieve, uploads
from farestage.scratch import materialize
from farestage.sources.stored_table import StoredTable, unique_change_id
from farestage.sources.tables import get_export_version, read_raw_tickets, read_table


def get_pending_batches(
    uploads_df: DataFrame, table: StoredTable
) -> dict[datetime.date, str]:
    """Map arrival day to batch ID for uploads not yet applied to ``table``, in date order."""
    batches = sorted(
        uploads_df.groupBy(uploads.arrival_day())
        .agg(uploads.upload_batch_id())
        .collect()
    )
    return {
        day: batch_id for day, batch_id in batches if not table.has_applied(batch_id)
    }


class CorrectedTickets:
    """Store for the clean export (``<path>/tickets``) and its uploads (``<path>/corrections``).

    Corrections are append-only ticket versions merged at read time, and a ``voided`` version is a
    tombstone. Each correction therefore writes one row instead of rewriting a date partition.
    """

    def __init__(self, spark: SparkSession, data_dir: str, path: str) -> None:
        self._raw = read_raw_tickets(spark, data_dir)
        self._version = get_export_version(spark, data_dir)
        self._received = read_table(spark, data_dir, "ticket_uploads")
        schema = _clean_export(self._raw.limit(0)).schema
        self._tickets = StoredTable(spark, f"{path}/tickets", schema, "ticket_date")
        schema = _build_ticket_versions(self._received).schema
        self._corrections = StoredTable(
            spark, f"{path}/corrections", schema, "arrival_day"
        )

    def update(self) -> None:
        """Reload the export if it has changed, and append any new uploads."""
        if not self._tickets.has_applied(self._version):
            self._tickets.start_over(self._version, _clean_export(self._raw))
        if pending := get_pending_batches(self._received, self._corrections):
            versions = _build_ticket_versions(
                self._received.filter(uploads.arrival_day().isin(*pending))
            )
            self._corrections.append(
                unique_change_id("uploads"), materialize(versions), ["upload_id"]
            )
            for batch_id in pending.values():
                self._corrections.record(batch_id)

    def read(
        self, columns: Sequence[str] = fields.ALL, *, by_side: bool = False
    ) -> DataFrame:
        """Return each current ticket's key, ``columns`` and source ``upload_id``, if any.

        ``by_side`` also includes the uncorrected tickets. The ``side`` column then marks each row
        as ``before`` or ``after`` the corrections, or ``both`` if it is known to be unaffected.
        """
        excluded_cols = set(fields.ALL) - {*IDENTITY, *columns}
        corrections, _ = self._unfolded(*excluded_cols)
        if by_side:
            corrections = materialize(corrections)
        base_df = self.read_uncorrected().drop(*excluded_cols)
        candidate_df, unaffected_df = sieve.split_by_keys(
            base_df, corrections, IDENTITY
        )
        if not by_side:
            return unaffected_df.union(
                uploads.apply_corrections(candidate_df, corrections)
            )
        candidate_df = materialize(candidate_df)
        corrected_df = materialize(uploads.apply_corrections(candidate_df, corrections))
        return changes.union_by_side(
            both=unaffected_df, before=candidate_df, after=corrected_df
        )

    def read_uncorrected(self) -> DataFrame:
        """Return the tickets as of the last compaction, or as exported if never compacted."""
        return self._tickets.read().drop("ticket_date")

    def compact(self) -> None:
        """Merge corrections into the affected date partitions so reads need not apply them."""
        corrections, batch_ids = self._unfolded()
        if batch_ids:
            added, removed = uploads.get_pending_corrections(
                self._tickets.read(), materialize(corrections)
            )
            self._tickets.upsert(
                unique_change_id("compaction"), added, IDENTITY, removed
            )
            for batch_id in batch_ids:
                self._tickets.record(batch_id)

    def _unfolded(self, *excluded_cols: str) -> tuple[DataFrame, list[str]]:
        """Return the latest version of each ticket corrected since compaction, plus batch IDs."""
        versions = self._corrections.read().drop(*excluded_cols)
        pending = get_pending_batches(versions, self._tickets)
        pending_versions = versions.filter(col("arrival_day").isin(*pending))
        matched_versions = versions.join(
            pending_versions.select(*IDENTITY), list(IDENTITY), "left_semi"
        )
        return uploads.latest_of(matched_versions), list(pending.values())


def _clean_export(raw_df: DataFrame) -> DataFrame:
    null_upload_id = lit(None).cast("long").alias("upload_id")
    return cleaning.clean_tickets(raw_df).select(
        *fields.ALL, null_upload_id, ticket.date()
    )


def _build_ticket_versions(uploads_df: DataFrame) -> DataFrame:
    return uploads.get_latest_uploads(uploads_df).select("*", uploads.arrival_day())
