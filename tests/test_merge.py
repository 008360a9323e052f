"""Tests for versioned table storage and merge operations."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cartlake.operators import joins, merge
from cartlake.operators.merge import append_new, merge_versions, upsert
from cartlake.sources.table import Table
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    stop_at_publication,
    unreadable,
)

SCHEMA = "id int, day date, value string"
MONDAY = date(2018, 1, 1)
TUESDAY = date(2018, 1, 2)
FRIDAY = date(2018, 1, 5)
INITIAL_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, TUESDAY, None), (4, None, "d")]


@pytest.fixture(autouse=True)
def searched_like_large_tables(monkeypatch):
    monkeypatch.setattr(merge, "UNSEARCHED_BYTES", 0)


def create_target_table(spark, folder, partition_by, buckets=0):
    table = Table(spark, f"{folder}/things", ["id"], partition_by, buckets)
    upsert(table, create_df(spark, SCHEMA, INITIAL_ROWS))
    return table


@pytest.fixture(
    params=[("day", 0), (None, 0), ("day", 3)], ids=["partitioned", "plain", "bucketed"]
)
def table(request, spark, tmp_path):
    return create_target_table(spark, tmp_path, *request.param)


@pytest.fixture
def partitioned(spark, tmp_path):
    return create_target_table(spark, tmp_path, "day")


def files_by_id(table):
    return dict(table.read().select("id", "_metadata.file_path").collect())


def rewritten_ids(table, write_fn):
    files_before = files_by_id(table)
    write_fn()
    return {key for key, _ in files_by_id(table).items() - files_before.items()}


@pytest.mark.parametrize("sparse", [False, True])
def test_upsert_updates_full_rows_and_inserts_without_deleting(spark, table, sparse):
    batch = [(2, TUESDAY, None), (3, TUESDAY, None), (4, FRIDAY, "d"), (5, None, "e")]
    changes_df = upsert(table, create_df(spark, SCHEMA, batch), sparse)

    assert_same_rows(table.read(), [INITIAL_ROWS[0], *batch])
    expected = [(2, "updated", "b"), (4, "updated", "d"), (5, "inserted", None)]
    assert_same_rows(changes_df.select("id", "change_type", "previous.value"), expected)


def test_upsert_falls_back_to_shuffle_above_broadcast_threshold(
    spark, partitioned, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    upsert(partitioned, create_df(spark, SCHEMA, [(2, TUESDAY, "new")]))
    assert_same_rows(partitioned.read().select("value"), zip(["a", "new", None, "d"]))


@pytest.mark.parametrize("batch", [INITIAL_ROWS, []], ids=["same rows", "no rows"])
def test_noop_upsert_skips_write(spark, table, batch):
    files_before = list_data_files(table.path)
    assert upsert(table, create_df(spark, SCHEMA, batch)).isEmpty()
    assert (list_data_files(table.path), table.current().number) == (files_before, 1)


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, partitioned):
    batch_df = create_df(spark, SCHEMA, [(2, TUESDAY, "new"), (5, MONDAY, "e")])
    assert rewritten_ids(partitioned, lambda: upsert(partitioned, batch_df)) == {
        2,
        3,
        5,
    }


def test_insert_only_upsert_does_not_rewrite_existing_files(spark, table):
    assert rewritten_ids(
        table, lambda: upsert(table, create_df(spark, SCHEMA, [(5, MONDAY, "e")]))
    ) == {5}


def test_updating_partition_column_can_empty_old_partition(spark, partitioned):
    upsert(partitioned, create_df(spark, SCHEMA, [(1, None, "a")]))
    assert_same_rows(partitioned.read(), [(1, None, "a"), *INITIAL_ROWS[1:]])
    assert not partitioned.read(partitions={str(MONDAY)}).inputFiles()


def test_interrupted_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    batch_df = create_df(spark, SCHEMA, [(1, FRIDAY, "new")])
    with stop_at_publication("things"):
        upsert(table, batch_df)
    assert_same_rows(table.read(), INITIAL_ROWS)

    upsert(table, batch_df)
    assert_same_rows(table.read(), [(1, FRIDAY, "new"), *INITIAL_ROWS[1:]])


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    initial_version = table.current()
    table.replace(create_df(spark, SCHEMA, []))
    assert table.read().isEmpty()
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert_same_rows(table.read(initial_version), INITIAL_ROWS)


def test_conflicting_write_fails_without_modifying_table(spark, partitioned):
    base_version = partitioned.current()
    partitioned.append(create_df(spark, SCHEMA, [(5, MONDAY, "e")]))
    with pytest.raises(FileExistsError):
        partitioned.publish(create_df(spark, SCHEMA, []), base_version)
    assert partitioned.read().count() == 5


def test_upsert_rejects_schema_mismatch_but_accepts_reordered_columns(
    spark, partitioned
):
    with pytest.raises(ValueError, match="has the columns"):
        upsert(partitioned, create_df(spark, "id int, day date, value int", []))
    upsert(
        partitioned,
        create_df(spark, "value string, id int, day date", [("new", 1, MONDAY)]),
    )
    assert_same_rows(partitioned.read(), [(1, MONDAY, "new"), *INITIAL_ROWS[1:]])


@pytest.mark.parametrize("order", list(permutations(range(3))), ids=str)
def test_merge_versions_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [(1, MONDAY, "old"), (2, FRIDAY, "new")],
        [(1, FRIDAY, "new")] * 2,
        [(2, MONDAY, "old"), (3, None, "c")],
    ]
    table = Table(spark, str(tmp_path), ["id"], "day")
    for batch_index in (*order, order[0]):
        merge_versions(
            table, create_df(spark, SCHEMA, batches[batch_index]), [F.desc("day")]
        )
    assert_same_rows(
        table.read(), [(1, FRIDAY, "new"), (2, FRIDAY, "new"), (3, None, "c")]
    )


def test_merge_versions_rewrites_only_partitions_with_matching_keys(spark, partitioned):
    batch_df = create_df(spark, SCHEMA, [(2, FRIDAY, "new"), (5, MONDAY, "e")])
    assert rewritten_ids(
        partitioned, lambda: merge_versions(partitioned, batch_df, [F.desc("day")])
    ) == {2, 3, 5}


def test_progress_is_committed_atomically_and_preserved_by_later_writes(spark, table):
    batch_df = create_df(spark, SCHEMA, [(5, MONDAY, "e")])
    with stop_at_publication("things"):
        merge_versions(table, batch_df, [F.desc("day")], {"batch": "7"})
    assert table.progress() == {}

    merge_versions(table, batch_df, [F.desc("day")], {"batch": "7"})
    table.replace(table.read())
    assert (table.progress(), table.read().count()) == ({"batch": "7"}, 5)


def test_noop_merge_records_progress_without_writing_data(spark, table):
    files_before = list_data_files(table.path)
    merge_versions(
        table,
        create_df(spark, SCHEMA, [*INITIAL_ROWS, (2, MONDAY, "older")]),
        [F.desc("day")],
        {"batch": "1"},
    )
    assert (list_data_files(table.path), table.progress()) == (
        files_before,
        {"batch": "1"},
    )
    upsert(table, create_df(spark, SCHEMA, INITIAL_ROWS), progress={"batch": "2"})
    assert (list_data_files(table.path), table.progress()) == (
        files_before,
        {"batch": "2"},
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_sparse_merge_reads_and_rewrites_only_matching_buckets(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path), ["id"], partition_by, buckets=16)
    columns = "int(id) AS id", "date'2018-01-01' + int(id % 2) AS day", "'old' AS value"
    table.replace(spark.range(1600).selectExpr(*columns))
    key_buckets = {
        file.split("/")[-2].rpartition("_")[2]
        for key, file in files_by_id(table).items()
        if key in (7, 8)
    }
    other_files = [
        f
        for f in list_data_files(table.path)
        if f.parent.name.rpartition("_")[2] not in key_buckets
    ]
    assert len(other_files) >= 14

    def merge_two_keys():
        reopened_table = Table(spark, table.path, ["id"], partition_by, buckets=5)
        with unreadable(other_files):
            merge_versions(
                reopened_table,
                create_df(spark, SCHEMA, [(7, FRIDAY, "new")]),
                [F.desc("day")],
            )
            upsert(
                reopened_table,
                create_df(spark, SCHEMA, [(8, FRIDAY, "new")]),
                sparse=True,
            )

    assert len(rewritten_ids(table, merge_two_keys)) < 1600 / 6
    assert dict(table.read().groupBy("value").count().collect()) == {
        "old": 1598,
        "new": 2,
    }


def test_append_new_is_idempotent_and_keeps_duplicates_within_a_load(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    schema = "value string, load int"
    first_load = [("a", 1), ("a", 1)]
    second_load = [("a", 2)]
    for rows in (first_load, first_load + second_load, first_load + second_load):
        append_new(table, create_df(spark, schema, rows), ["load"])
    assert_same_rows(table.read(), first_load + second_load)
    assert table.current().number == 2
