"""Tests that bronze ingestion loads each file version exactly once, regardless of where the job crashes."""

import os
import shutil
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartlake.entities import (
    ENTITIES,
    ORDER_REVIEWS,
    ORDERS,
    PASSTHROUGH_ENTITIES,
    SELLERS,
)
from cartlake.jobs.bronze import ingest, ingest_run
from cartlake.jobs.silver import load_silver
from cartlake.marketplace import Marketplace
from cartlake.queries.bronze import bronze_ingest, landing_schema_evolution
from cartlake.sources import csv_files, landing
from cartlake.sources.lakehouse import LAYERS, Lakehouse
from cartlake.sources.raw import Extract
from tests.support import (
    assert_same_rows,
    csv_records,
    list_data_files,
    files_to_ingest,
    write_landing_run,
    parse_csv,
    read_table,
    settings,
    stop_at_publication,
)

RUN_DATE = date(2018, 8, 1)
FILES = {
    "orders": "order_id,order_status\no1,created\no2,shipped\no2,shipped\n",
    "sellers": "seller_id\ns1\n",
}


def record_counts(lake):
    return Counter(row.entity for row in lake.ingested().collect())


def test_ingests_pending_files_from_complete_runs_and_updates_manifest(
    spark, any_dir, lake
):
    files = files_to_ingest(any_dir)
    entries = [[file[column] for column in landing.FILE_COLUMNS] for file in files]
    counts = [len(parse_csv(file["content"])[1]) for file in files]

    result_df = bronze_ingest(spark, any_dir, lake.root)

    assert_same_rows(
        result_df.drop("ingested_at"),
        [(*entry, count) for entry, count in zip(entries, counts)],
    )
    assert_same_rows(lake.manifest().select(landing.FILE_COLUMNS), entries)
    for entity in ENTITIES:
        expected = [
            (*record.values(), file["run_date"], file["source_file"])
            for file in files
            if file["entity"] == entity.name
            for record in csv_records(file, entity)
        ]
        assert_same_rows(
            lake.bronze(entity).select(*entity.columns, "run_date", "source_file"),
            expected,
        )


def test_ingest_is_idempotent(spark, tmp_path):
    write_landing_run(tmp_path, str(RUN_DATE), **FILES)
    assert ingest_run(spark, str(tmp_path), RUN_DATE).files.count() == len(ENTITIES)
    assert {path.name for path in tmp_path.iterdir()} == set(LAYERS)
    assert list_data_files(f"{tmp_path}/bronze/entity=orders/run_date={RUN_DATE}")

    paths_before = set(tmp_path.rglob("*"))
    assert ingest_run(spark, str(tmp_path), RUN_DATE).files.isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before


def test_rows_and_manifest_share_ingestion_timestamp(lake):
    write_landing_run(lake.root, str(RUN_DATE), **FILES)
    ingest(lake, lake.landing(), clock=datetime(2018, 8, 1, 3, tzinfo=UTC))
    timestamps_df = (
        lake.ingested()
        .select("ingested_at")
        .union(lake.manifest().select("ingested_at"))
    )
    assert_same_rows(timestamps_df.distinct(), [(datetime(2018, 8, 1, 3),)])


def test_reingests_file_when_mtime_changes_by_one_millisecond(spark, lake):
    sellers_path = (
        write_landing_run(lake.root, str(RUN_DATE), **FILES) / "shop_sellers_export.csv"
    )
    ingest_run(spark, lake.root, RUN_DATE)
    os.utime(sellers_path, ns=(0, sellers_path.stat().st_mtime_ns + 1_000_000))
    assert_same_rows(
        ingest_run(spark, lake.root, RUN_DATE).files.select("entity", "record_count"),
        [("sellers", 1)],
    )
    assert record_counts(lake) == {"orders": 3, "sellers": 2}


def test_rejects_run_until_complete(spark, lake):
    assert list(ingest_run(spark, lake.root, RUN_DATE).refused_runs) == [str(RUN_DATE)]

    write_landing_run(lake.root, str(RUN_DATE), **FILES, products=None)
    assert ingest_run(spark, lake.root, RUN_DATE).refused_runs == {
        str(RUN_DATE): ["products"]
    }
    assert not list_data_files(lake.root)

    write_landing_run(lake.root, str(RUN_DATE), **FILES)
    assert not ingest_run(spark, lake.root, RUN_DATE).refused_runs
    assert record_counts(lake) == {"orders": 3, "sellers": 1}


@pytest.mark.parametrize(
    "block_bytes", [landing.BLOCK_BYTES, 16], ids=["one block", "many blocks"]
)
def test_crash_before_manifest_commit_creates_no_duplicates(
    spark, lake, monkeypatch, block_bytes
):
    monkeypatch.setattr(landing, "BLOCK_BYTES", block_bytes)
    write_landing_run(lake.root, str(RUN_DATE), **FILES)
    with stop_at_publication("bronze_manifest"):
        ingest_run(spark, lake.root, RUN_DATE)
    assert lake.manifest().isEmpty()

    files_df = ingest_run(spark, lake.root, RUN_DATE).files.filter("record_count > 0")
    assert (
        dict(files_df.select("entity", "record_count").collect())
        == record_counts(lake)
        == {"orders": 3, "sellers": 1}
    )
    assert lake.manifest().count() == len(ENTITIES)


def test_recovers_from_partial_commit_without_data_loss_or_duplicates(
    spark, lake, tmp_path
):
    write_landing_run(lake.root, str(RUN_DATE), **FILES)
    reference_lake = Lakehouse(spark, str(tmp_path / "finished")).create_layers()
    ingest(reference_lake, lake.landing())
    # Simulate a partial commit: orders are committed, but sellers are still in the job's staging directory.
    for entity, target in {
        ORDERS: "",
        SELLERS: "_temporary/0/task_201808010300_0001_m_000000",
    }.items():
        shutil.copytree(
            reference_lake.bronze_folder(entity),
            Path(lake.bronze_folder(entity), target),
        )

    ingest_run(spark, lake.root, RUN_DATE)
    assert record_counts(lake) == {"orders": 3, "sellers": 1}


def test_large_file_is_written_in_parallel_and_resumed_per_chunk(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(landing, "BLOCK_BYTES", 40)
    seller_ids = [f"s{i // 2}" for i in range(100)]
    write_landing_run(
        lake.root, str(RUN_DATE), sellers="\n".join(["seller_id", *seller_ids])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        with stop_at_publication("bronze_manifest"):
            ingest_run(spark, lake.root, RUN_DATE)

    uncommitted, *committed = list_data_files(lake.bronze_path)
    assert len(committed) > 2
    uncommitted.unlink()
    ingest_run(spark, lake.root, RUN_DATE)
    assert_same_rows(lake.bronze(SELLERS).select("seller_id"), zip(seller_ids))


def test_ingests_large_files_without_data_loss_or_corruption(spark, lake):
    padding, count = "x" * 1000, 17_000
    unclosed = 'seller_id,seller_city\ns,"open\n' + "".join(
        f"{n},{padding}\r\n\r\n" for n in range(count)
    )
    quoted = "review_id,review_comment_message\n" + "".join(
        f'{n},"{padding}\r\n""a"",\n"\r\n' for n in range(count)
    )
    write_landing_run(lake.root, str(RUN_DATE), sellers=unclosed, order_reviews=quoted)
    ingest_run(spark, lake.root, RUN_DATE)

    assert dict(lake.bronze(SELLERS).groupBy("seller_city").count().collect()) == {
        '"open': 1,
        padding: count,
    }
    messages_df = (
        lake.bronze(ORDER_REVIEWS)
        .groupBy("review_comment_message")
        .agg(F.count_distinct("review_id"))
    )
    assert dict(messages_df.collect()) == {f'{padding}\r\n"a",\n': count}
    assert len(list_data_files(lake.bronze_folder(SELLERS))) > 1


def test_preserves_unnamed_fields_in_extra_fields(spark, lake):
    write_landing_run(
        lake.root,
        str(RUN_DATE),
        sellers="Seller_ID,,rating,\ns1,unnamed,4.5,,surplus\n",
    )
    ingest_run(spark, lake.root, RUN_DATE)
    (row,) = spark.read.parquet(lake.bronze_folder(SELLERS)).collect()
    assert (row.seller_id, row.rating, row.extra_fields) == (
        "s1",
        "4.5",
        [("", "unnamed"), (None, "surplus")],
    )


def test_invalid_files_are_reported_and_excluded_from_bronze_and_manifest(
    lake, monkeypatch, caplog
):
    monkeypatch.setattr(landing, "BLOCK_BYTES", 64)
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 500)
    run_dir = write_landing_run(lake.root, str(RUN_DATE), **FILES)
    # Synthetic errors: column name collisions, a stray quote that merges records, and a file still being written.
    oversized_csv = 'seller_id\n"' + "s5\n" * 300 + '"'
    invalid_contents = [
        "seller_id,Seller_ID \ns2,s3",
        "seller_id,run_date\ns4,x",
        oversized_csv,
        "seller_id\ns6",
    ]
    for i, content in enumerate(invalid_contents):
        (run_dir / f"sellers_{i}.csv").write_text(content)
    for name in ("sellers_upper.CSV", "sellers.csv.gz", "../sellers.csv"):
        (run_dir / name).write_text("seller_id\ns7\n")
    landing_df = lake.landing()
    (run_dir / "sellers_3.csv").write_text("seller_id\ns6\ns8\n")

    rejected_files = (
        ingest(lake, landing_df).refused_files.orderBy("source_file").collect()
    )
    assert [file.problem.split()[-1] for file in rejected_files] == [
        "collide",
        "collide",
        "long",
        "read",
    ]
    assert (record_counts(lake), lake.manifest().count()) == (
        {"orders": 3, "sellers": 2},
        len(ENTITIES) + 1,
    )
    assert (
        caplog.text.count("refusing file:") == 4
        and caplog.text.count("passing over") == 2
    )


def test_scans_landing_content_and_ingested_chunks_once(
    spark, odd_dir, lake, monkeypatch
):
    content_reads = spark.sparkContext.accumulator(0)
    row_reads = spark.sparkContext.accumulator(0)
    tracked_content = F.udf(lambda text: content_reads.add(1) or text)("content")
    # Mark the UDF nondeterministic so that a filter on it does not count the same row twice.
    tracked_chunk = F.udf(
        lambda chunk: row_reads.add(1) or chunk, "int"
    ).asNondeterministic()("chunk")

    with stop_at_publication("bronze_manifest"):
        ingest(lake, Extract(spark, odd_dir).landing())
    read_ingested = lake.ingested
    monkeypatch.setattr(
        lake,
        "ingested",
        lambda runs: read_ingested(runs).withColumn("chunk", tracked_chunk),
    )
    files_df = ingest(
        lake, Extract(spark, odd_dir).landing().withColumn("content", tracked_content)
    ).files
    assert (content_reads.value, row_reads.value) == (
        files_df.count(),
        read_ingested().count(),
    )


def test_new_columns_with_arbitrary_names_propagate_to_bronze_and_silver(spark, lake):
    contents = {
        "2018-08-01": "seller_id\ns1\ns2\n",
        "2018-09-01": "Tier ,seller_id,chunk,entity,a.b `c`\ngold,s2,x,y,z\n",
        "2018-10-01": "seller_id,announced\n",
    }
    for run_date, content in contents.items():
        write_landing_run(lake.root, run_date, sellers=content)
        ingest(lake, lake.landing())
        load_silver(lake)

    new_columns = {
        "tier": "gold",
        "chunk": "x",
        "entity": "y",
        "a.b `c`": "z",
        "announced": None,
    }
    for df, null_row_count in (
        (lake.bronze(SELLERS), 2),
        (Marketplace(lake).silver(SELLERS), 1),
    ):
        actual = [
            {name: row[name] for name in new_columns}
            for row in df.orderBy("run_date").collect()
        ]
        assert actual == [dict.fromkeys(new_columns)] * null_row_count + [new_columns]


def test_schema_evolution_counts_match_python_reference(spark, any_dir):
    expected, files = [], files_to_ingest(any_dir)
    for entity in ENTITIES:
        rows, columns = read_table(any_dir, entity.bronze_table), set(entity.columns)
        for file in (file for file in files if file["entity"] == entity.name):
            header, records = parse_csv(file["content"])
            columns |= set(filter(None, header))
            metadata = {"run_date": file["run_date"], "ingested_at": datetime.max}
            rows += [
                {name: value or None for name, value in zip(header, record)} | metadata
                for record in records
            ]
        latest = {
            row.get(entity.keys[0]): row
            for row in sorted(rows, key=lambda r: (r["run_date"], r["ingested_at"]))
        }
        silver = [row for key, row in latest.items() if key is not None]
        for layer, table in [("bronze", rows), ("silver", silver)][
            : 1 + (entity in PASSTHROUGH_ENTITIES)
        ]:
            non_null_counts = {
                name: sum(row.get(name) is not None for row in table)
                for name in columns
            }
            for name, count in non_null_counts.items():
                expected.append(
                    (
                        layer,
                        entity.name,
                        name,
                        name not in entity.columns,
                        len(table),
                        count,
                    )
                )
    assert_same_rows(landing_schema_evolution(spark, any_dir), expected)
