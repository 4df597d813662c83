"""StoredTable upserts, appends and crash recovery."""

import datetime
import shutil

import pyarrow as pa
import pytest

from farestage.sources.stored_table import StoredTable
from tests.comparison import assert_same_rows
from tests.volumes import measure_shuffle_bytes

MONDAY, TUESDAY, FRIDAY = (datetime.date(2023, 10, day) for day in (2, 3, 6))
INITIAL_ROWS = [("a", MONDAY, 1), (None, MONDAY, 2), ("a", TUESDAY, 3), ("b", None, 4)]


@pytest.fixture
def rows(spark):
    schema = pa.schema({"name": pa.string(), "day": pa.date32(), "count": pa.int32()})

    def make_df(*values: tuple):
        records = [dict(zip(schema.names, row)) for row in values]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema))

    return make_df


@pytest.fixture
def reopen(spark, rows, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), rows().schema, "day")


@pytest.fixture
def table(reopen, rows) -> StoredTable:
    table = reopen()
    table.initialize(rows(*INITIAL_ROWS))
    return table


def test_table_is_initialized_only_once(table, rows):
    table.initialize(rows(("z", MONDAY, 9)))
    assert_same_rows(table.read().collect(), INITIAL_ROWS)


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    table, rows, tmp_path
):
    tuesday_files = set((tmp_path / "data" / f"day={TUESDAY}").iterdir())
    updates = [(None, MONDAY, 20), ("b", None, 40), ("c", FRIDAY, 5)]
    table.upsert("fix", rows(*updates), ["name"])
    assert_same_rows(
        table.read().collect(), [("a", MONDAY, 1), ("a", TUESDAY, 3), *updates]
    )
    assert set((tmp_path / "data" / f"day={TUESDAY}").iterdir()) == tuesday_files
    assert not list((tmp_path / "staged").iterdir())


def test_deleting_last_rows_empties_partition(table, rows):
    table.upsert("void", rows(), ["name"], removed=rows(*INITIAL_ROWS[2:]))
    assert_same_rows(table.read().collect(), INITIAL_ROWS[:2])


def test_change_with_special_characters_in_name_is_applied_once(table, rows):
    for count in (10, 20):
        table.upsert("../2023/10 week:1", rows(("a", MONDAY, count)), ["name"])
    assert_same_rows(table.read().collect(), [("a", MONDAY, 10), *INITIAL_ROWS[1:]])


def test_append_skips_existing_keys(table, rows):
    for change_id in ("first try", "second try"):
        table.append(change_id, rows(("b", None, 9), ("b", MONDAY, 5)), ["name"])
    assert_same_rows(table.read().collect(), [*INITIAL_ROWS, ("b", MONDAY, 5)])


def test_small_append_does_not_shuffle_existing_keys(large_spark, tmp_path):
    existing_df, new_df = (
        large_spark.range(*bounds).selectExpr("md5(string(id)) AS name", "1 AS day")
        for bounds in ((0, 20_000), (19_990, 20_010))
    )
    table = StoredTable(large_spark, str(tmp_path), existing_df.schema, "day")
    table.initialize(existing_df)
    assert (
        measure_shuffle_bytes(
            large_spark, lambda: table.append("late", new_df, ["name"])
        )
        < 20_000
    )
    assert table.read().count() == 20_010


def test_partition_lost_in_crash_is_recovered_on_reopen(
    table, reopen, rows, tmp_path, monkeypatch
):
    def crash_between_delete_and_rename(*_):
        shutil.rmtree(tmp_path / "data" / f"day={MONDAY}")
        raise InterruptedError

    monkeypatch.setattr(table, "_write", crash_between_delete_and_rename)
    with pytest.raises(InterruptedError):
        table.upsert("fix", rows(("a", MONDAY, 10)), ["name"])
    assert not table.has_applied("fix")

    recovered_table = reopen()
    assert recovered_table.has_applied("fix")
    assert_same_rows(
        recovered_table.read().collect(), [("a", MONDAY, 10), *INITIAL_ROWS[1:]]
    )
    recovered_table.upsert("later fix", rows(("a", MONDAY, 11)), ["name"])
    assert_same_rows(reopen().read().collect(), [("a", MONDAY, 11), *INITIAL_ROWS[1:]])


def test_crash_during_staging_leaves_table_unchanged(table, reopen, rows):
    failing_df = rows(("a", MONDAY, 10)).filter("isnull(raise_error('stopped'))")
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions("fix", rows(("a", MONDAY, 10)), touched=failing_df)
    assert not reopen().has_applied("fix")
    assert_same_rows(reopen().read().collect(), INITIAL_ROWS)


def test_start_over_resets_rows_and_change_history_only_once(table, reopen, rows):
    table.upsert("fix", rows(("a", MONDAY, 10)), ["name"])
    for count in (7, 8):
        table.start_over("second export", rows(("z", FRIDAY, count)))
    assert reopen().read().collect() == [("z", FRIDAY, 7)] and not reopen().has_applied(
        "fix"
    )


def test_rejects_string_partition_column(spark, rows, tmp_path):
    with pytest.raises(TypeError):
        StoredTable(spark, str(tmp_path), rows().schema, "name")
