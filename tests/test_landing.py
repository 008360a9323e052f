"""Tests for reading landing files, using Python's csv module as the reference. The malformed files are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.entities import ENTITIES, ORDER_REVIEWS, SELLERS
from cartlake.functions import csv_text
from cartlake.queries import bronze
from cartlake.queries.expected import load_statements
from cartlake.sources import landing
from cartlake.sources.csv_files import CsvFiles
from cartlake.sources.raw import Extract
from tests.support import (
    assert_same_rows,
    csv_records,
    create_df,
    write_landing_run,
    make_landing_file,
    make_bronze_row,
    parse_csv,
    read_table,
    select,
    write_extract,
)

EDGE_CASE_REVIEWS_CSV = (
    '\ufeff" Review_Comment_Message ",REVIEW_ID ,note\n'
    '"two\nlines, and ""quotes""",r1,x\n'
    "\n"
    " ends in a backslash\\,r2,\n"
    '"",r3\n'
    ',r4,"y,z",surplus'
)


def test_review_parsing_matches_python_reference(spark, any_dir):
    expected = [
        (file["source_file"], file["run_date"], *record.values())
        for file in read_table(any_dir, "landing_files")
        if file["entity"] == ORDER_REVIEWS.name
        for record in csv_records(file, ORDER_REVIEWS)
    ]
    assert_same_rows(bronze.landing_reviews_parse(spark, any_dir), expected)


def test_schema_check_matches_python_reference(spark, any_dir):
    columns = {entity.name: set(entity.columns) for entity in ENTITIES}

    def check_schema(file):
        header, records = parse_csv(file["content"])
        expected = columns.get(file["entity"], set())
        actual = set(header)
        issues = (
            ",".join(sorted(expected - actual)),
            ",".join(sorted(actual - expected)),
            len(actual) < len(header),
        )
        short = sum(len(r) < len(header) for r in records)
        long = sum(len(r) > len(header) for r in records)
        return file["source_file"], file["entity"], *issues, len(records), short, long

    assert_same_rows(
        bronze.landing_schema_check(spark, any_dir),
        map(check_schema, read_table(any_dir, "landing_files")),
    )


def test_empty_file_reports_all_columns_missing(spark, tmp_path):
    data_dir = write_extract(tmp_path, {}, [make_landing_file("sellers", "")])
    (row,) = bronze.landing_schema_check(spark, data_dir).collect()
    assert row[2:] == (
        "seller_city,seller_id,seller_state,seller_zip_code_prefix",
        "",
        False,
        0,
        0,
        0,
    )


@pytest.mark.parametrize("records", ["", "r1,r2\n"])
def test_column_name_collision_is_reported_and_fails_parsing(spark, tmp_path, records):
    data_dir = write_extract(
        tmp_path,
        {},
        [make_landing_file("order_reviews", f"review_id, Review_ID\n{records}")],
    )
    assert bronze.landing_schema_check(spark, data_dir).first().has_name_collision
    with pytest.raises(
        Exception, match="column names collide in landing/2018-08-01/order_reviews.csv"
    ):
        bronze.landing_reviews_parse(spark, data_dir).collect()


def test_infers_entity_and_run_date_from_path(lake):
    run_dir = write_landing_run(
        lake.root, "2018-08-01", **{entity.name: None for entity in ENTITIES}
    )
    entity_by_filename = {
        "orders.csv": "orders",
        "shop_order_items_0001.csv": "order_items",
        "product_category_name_translation.csv": "product_category_name_translation",
        "preorders.csv": "preorders",
    }
    for name in (*entity_by_filename, "notes.txt", "../orders.csv"):
        (run_dir / name).write_text("id\n")
    expected = [
        (f"file:{run_dir / name}", entity, "2018-08-01", 3)
        for name, entity in entity_by_filename.items()
    ]
    assert_same_rows(
        lake.landing().select("source_file", "entity", "run_date", "file_size"),
        expected,
    )


def test_entity_filter_skips_files_of_other_entities(lake):
    run_dir = write_landing_run(lake.root, "2018-08-01")
    landing_df = lake.landing()
    # Corrupt the checksum so that Hadoop fails if it reads this file.
    (run_dir / ".shop_sellers_export.csv.crc").write_bytes(b"crc\0\0\0\2\0oops")
    (orders_file,) = CsvFiles(landing_df.filter("entity = 'orders'")).files.collect()
    assert orders_file.header[0] == "order_id"
    with pytest.raises(Exception, match="shop_sellers_export"):
        CsvFiles(landing_df)


@pytest.mark.parametrize(
    "block_bytes", [landing.BLOCK_BYTES, 16], ids=["one block", "many blocks"]
)
def test_parsing_is_independent_of_block_size(spark, lake, monkeypatch, block_bytes):
    monkeypatch.setattr(landing, "BLOCK_BYTES", block_bytes)
    run_dir = write_landing_run(
        lake.root, "2018-08-01", order_reviews=EDGE_CASE_REVIEWS_CSV
    )
    (run_dir / "order_reviews_[copy 2] 100%.csv").write_bytes(
        b"review_id,review_comment_message\r\nr5,fine\r\n"
    )

    parsed_df = bronze.landing_reviews_parse(spark, lake.root).select(
        "review_id", "review_comment_message"
    )
    messages = [
        'two\nlines, and "quotes"',
        " ends in a backslash\\",
        None,
        None,
        "fine",
    ]
    assert_same_rows(
        parsed_df, [(f"r{i}", message) for i, message in enumerate(messages, 1)]
    )

    schema_check_df = bronze.landing_schema_check(spark, lake.root).filter(
        "record_count > 0"
    )
    counts_df = schema_check_df.select(
        "unexpected_columns", "record_count", "short_records", "long_records"
    )
    assert_same_rows(counts_df, [("note", 4, 1, 1), ("", 1, 0, 0)])


@pytest.mark.parametrize(
    "block_bytes", [landing.BLOCK_BYTES, 16], ids=["one block", "many blocks"]
)
def test_reports_file_modified_after_listing(lake, monkeypatch, block_bytes):
    monkeypatch.setattr(landing, "BLOCK_BYTES", block_bytes)
    run_dir = write_landing_run(
        lake.root, "2018-08-01", order_reviews=EDGE_CASE_REVIEWS_CSV
    )
    landing_df = lake.landing()
    (run_dir / "shop_sellers_export.csv").write_text("seller_id\ns1\n")
    invalid_df = CsvFiles(landing_df).files.select("entity", "problem").dropna()
    assert_same_rows(invalid_df, [("sellers", "changed while it was read")])


CSV_EDGE_CASES = {
    '\ufeff\n\r\n"a\nb",c\n"l1\r\nl2",x\r\n\r\n2018-01-02,\r\n': [
        ["l1\r\nl2", "x"],
        ["2018-01-02", ""],
    ],
    'a,b\n1,"never closed\n2,plain\n3,""\n4,last': [
        ["1", '"never closed'],
        ["2", "plain"],
        ["3", ""],
        ["4", "last"],
    ],
    'a,b\n5" disk,"\n\n""\n,\n"\n\ufeffkept,\U0001f4e6': [
        ['5" disk', '\n\n"\n,\n'],
        ["\ufeffkept", "\U0001f4e6"],
    ],
    "\ufeff": [],
    "": [],
}


@pytest.mark.parametrize(
    "size", [None, 1, 3], ids=["one block", "tiny blocks", "small blocks"]
)
def test_table_and_file_sources_parse_identically(
    spark, lake, tmp_path, monkeypatch, size
):
    if size:
        monkeypatch.setattr(landing, "BLOCK_LINES", size)
        monkeypatch.setattr(landing, "BLOCK_BYTES", 5 * size)
    rng = random.Random(1)
    tokens = ["a", "é", ",", ',"', '"', '""', "\n", "\n", "\r\n", '"\n']
    contents = [
        *CSV_EDGE_CASES,
        *("".join(rng.choices(tokens, k=30)) for _ in range(80)),
    ]
    run_dir = write_landing_run(
        lake.root, "2018-08-01", **{entity.name: None for entity in ENTITIES}
    )
    for n, content in enumerate(contents):
        (run_dir / f"{n}.csv").write_bytes(content.encode())
    extract = Extract(
        spark,
        write_extract(
            tmp_path,
            {},
            [make_landing_file(str(n), text) for n, text in enumerate(contents)],
        ),
    )

    text_df = create_df(
        spark,
        "n int, text string",
        ((n, text.removeprefix("\ufeff")) for n, text in enumerate(contents)),
    )
    records = csv_text.records(F.col("text"))
    whole_file_results = text_df.select(
        "n", csv_text.parse_header(records), F.transform(records, csv_text.fields)
    ).collect()
    assert [
        rows[1:] for _, _, rows in whole_file_results[: len(CSV_EDGE_CASES)]
    ] == list(CSV_EDGE_CASES.values())

    expected = [
        (str(n), header, fields)
        for n, header, rows in whole_file_results
        for fields in rows[1:]
    ]
    for reader in (CsvFiles(extract.landing()), CsvFiles(lake.landing())):
        assert_same_rows(
            reader.records().filter("is_record").select("entity", "header", "fields"),
            expected,
        )
        assert reader.files.filter("file_size > 0").count() == sum(map(bool, contents))
        assert bool(size) == (reader.chunks.count() > 3 * len(contents))


def expected_reconciliation(data_dir):
    """Yield the expected reconciliation rows, computed by brute force with Python's csv module."""
    pending = {
        row[0] for row in select(data_dir, load_statements()["landing_pending_files"])
    }
    for entity in ENTITIES:
        loads = defaultdict(lambda: defaultdict(Counter))
        for row in read_table(data_dir, entity.bronze_table):
            loads[row["source_file"]][row["ingested_at"]][
                tuple(row[name] or None for name in entity.columns)
            ] += 1
        for file in read_table(data_dir, "landing_files"):
            if file["entity"] == entity.name:
                path, records = file["source_file"], Counter(
                    tuple(r.values()) for r in csv_records(file, entity)
                )
                rows = loads[path][max(loads[path], default=None)]
                status = (
                    "match"
                    if records == rows
                    else "pending" if path in pending else "mismatch"
                )
                yield path, entity.name, *(
                    c.total() for c in (records, rows, records - rows, rows - records)
                ), status


def test_reconciliation_compares_records_with_latest_load(spark, any_dir):
    assert_same_rows(
        bronze.landing_bronze_reconciliation(spark, any_dir),
        expected_reconciliation(any_dir),
    )


def test_reconciliation_counts_duplicates_and_treats_null_as_empty(spark, tmp_path):
    file = make_landing_file("sellers", "seller_id,seller_city\ns1,\ns1,\ns2,a\n")
    old, *latest = [("01", "s2", "a"), ("02", "s1", ""), ("02", "s2", "a ")]
    rows = [
        make_bronze_row(
            "2018-08-01",
            f"2018-08-{day}",
            seller_id=key,
            seller_city=city,
            source_file=file["source_file"],
        )
        for day, key, city in (old, *latest)
    ]
    (row,) = bronze.landing_bronze_reconciliation(
        spark, write_extract(tmp_path, {SELLERS: rows}, [file])
    ).collect()
    assert row[2:] == (3, 2, 2, 1, "pending")
