"""Storage location and cleanup of intermediate tables."""

import pytest

from farestage.scratch import (
    SHARED_FOLDER_SETTING,
    LoopScratch,
    keeps_only_result,
    materialize,
    scratch_scope,
)


@pytest.fixture
def shared_folder(spark, monkeypatch):
    """Stub the cluster's shared folder setting, which a running session cannot change."""

    def configure(folder: str | None) -> None:
        get_conf = spark.conf.get
        monkeypatch.setattr(
            spark.conf,
            "get",
            lambda key, *args: (
                folder if key == SHARED_FOLDER_SETTING else get_conf(key, *args)
            ),
        )

    return configure


def test_materialize_uses_shared_folder_and_scope_deletes_only_its_own_tables(
    spark, shared_folder, tmp_path
):
    shared_folder(str(tmp_path))
    unscoped_df = materialize(spark.range(3))
    files = set(tmp_path.rglob("*.parquet"))
    with scratch_scope(spark):
        assert materialize(spark.range(5)).count() == 5
        assert files < set(tmp_path.rglob("*.parquet"))
    assert files and files == set(tmp_path.rglob("*.parquet"))
    assert unscoped_df.count() == 3


def test_loops_and_operators_keep_only_their_last_table(spark, shared_folder, tmp_path):
    def count_tables() -> int:
        return len(list(tmp_path.rglob("_SUCCESS")))

    @keeps_only_result
    def double_three_times(df):
        scratch = LoopScratch(spark)
        for _ in range(3):
            with scratch.step():
                df = materialize(df.union(df))
            assert count_tables() == 1
        return df

    shared_folder(str(tmp_path))
    assert double_three_times(spark.range(1)).count() == 8 and count_tables() == 1


def test_cluster_never_falls_back_to_local_folder(spark, shared_folder, monkeypatch):
    shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        materialize(spark.range(1))
