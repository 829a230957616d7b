import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cardsift.plans.cards.histories import card_gaps
from cardsift.plans.risk.segments import rarest_currencies
from cardsift.session import run_concurrently, create_small_dataframe
from cardsift.sources import bucketed
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.outputs import JobFolder
from cardsift.sources.scratch import materialize, scratch_path, scratch_scope
from cardsift.sources.tables import SchemaError, read_labelled
from tests.builders import make_transaction, write_inputs
from tests.comparison import executed_plan, shuffle_subplans
from tests.scenarios import setting, interrupt_before_publish


def test_rejects_export_with_invalid_schema(spark, awkward_dir, tmp_path):
    invalid_df = (
        read_labelled(spark, awkward_dir)
        .drop("label")
        .withColumn("mcc", col("mcc").cast("double"))
    )
    invalid_df.write.parquet(str(tmp_path / "txn_labelled.parquet"))
    with pytest.raises(
        SchemaError,
        match="mcc should be int but is double; label should be int but is absent",
    ):
        read_labelled(spark, str(tmp_path))


def test_rejects_null_row_ord(spark, tmp_path):
    with pytest.raises(PySparkException, match="row_ord must be present"):
        card_gaps(
            spark, write_inputs(tmp_path, txn_labelled=[make_transaction(row_ord=None)])
        ).collect()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(rarest_currencies(spark, small_dir))
    assert (
        "EqualTo(stocn,126)" in plan
        and "ReadSchema: struct<stocn:int,csmcu:int,label:int>" in plan
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="elsewhere", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")


def test_output_write_is_atomic_and_idempotent(spark, tmp_path):
    folder = JobFolder.open(spark, str(tmp_path), "job")
    with interrupt_before_publish("numbers"):
        folder.table("numbers", lambda: spark.range(3))
    assert not folder.has("numbers")
    assert folder.table("numbers", lambda: spark.range(5)).count() == 5
    assert folder.table("numbers", lambda: spark.range(9)).count() == 5


def test_job_folder_rejects_changed_inputs_or_settings(spark, tmp_path):
    source_path = tmp_path / "source.txt"
    output_dir = str(tmp_path / "out")
    source_path.write_text("first")
    JobFolder.open(spark, output_dir, "job", [str(source_path)], seed=1)
    JobFolder.open(spark, output_dir, "job", [str(source_path)], seed=1)
    with pytest.raises(FileExistsError):
        JobFolder.open(spark, output_dir, "job", [str(source_path)], seed=2)
    source_path.write_text("second")
    with pytest.raises(FileExistsError):
        JobFolder.open(spark, output_dir, "job", [str(source_path)], seed=1)


def test_keyed_table_preserves_versions_across_compaction_and_snapshots(
    spark, tmp_path
):
    def make_df(values_by_key):
        return create_small_dataframe(
            spark, values_by_key.items(), "key int, value int"
        )

    expected_states = [dict.fromkeys(range(12), -1)]
    table = KeyedTable(
        JobFolder(spark, tmp_path), ["key"], make_df(expected_states[0]), fold_after=2
    )
    for version in range(6):
        changes = dict.fromkeys(
            [0, 10 + version, *range(2 * version, 2 * version + 2 * (version > 1))],
            version,
        )
        table.commit(make_df(changes), version)
        table.commit(make_df({0: 99}), version)
        expected_states.append(expected_states[-1] | changes)

    commit_types = [path.name.partition("-")[2] for path in sorted(tmp_path.glob("0*"))]
    assert commit_types == [
        "changes",
        "changes",
        "folded",
        "changes",
        "snapshot",
        "changes",
    ]
    for version, expected_state in enumerate(expected_states):
        assert sorted(table.read(before=version).collect()) == sorted(
            expected_state.items()
        )
    assert dict(table.read().collect()) == expected_states[-1]


def test_key_lookup_avoids_snapshot_shuffle_and_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 1_000)
    df = spark.range(12_000).withColumn("value", lit(0))
    table = KeyedTable.from_exports(
        JobFolder(spark, tmp_path / "it's here"), ["id"], df, lambda exports: exports
    )
    table.merge(spark.range(11_000, 13_000).withColumn("value", lit(1)))

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        small_df = table.matching(spark.range(10_999, 11_001))
        large_df = table.matching(spark.range(9_000, 14_000))
        assert re.search(
            r"SelectedBucketsCount: [12] out of 12", executed_plan(small_df)
        )
        assert not any(
            "struct<id:bigint,value:int>, SelectedBuckets" in plan
            for plan in shuffle_subplans(large_df)
        )
        assert "SelectedBucketsCount: 12 out of 12" in executed_plan(
            large_df
        ) and shuffle_subplans(large_df)
        assert sorted(small_df.collect()) == [(10_999, 0), (11_000, 1)]
        assert sorted(large_df.collect()) == [
            (key, int(key >= 11_000)) for key in range(9_000, 13_000)
        ]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    outer_path = create_scratch_file()
    with scratch_scope(spark):
        inner_paths = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
        assert all(path.exists() for path in inner_paths)
    assert outer_path.exists() and not any(path.exists() for path in inner_paths)


def test_large_table_is_split_into_multiple_buckets(spark, tmp_path):
    table = KeyedTable.from_exports(
        JobFolder(spark, tmp_path),
        ["id"],
        spark.range(1_200_000),
        lambda exports: exports,
    )
    row_counts = [
        spark.read.parquet(path).count() for path in table.read().inputFiles()
    ]
    assert sum(row_counts) == 1_200_000 and max(row_counts) <= 500_000
