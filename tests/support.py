"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartlake.entities import ENTITIES, Entity
from cartlake.queries.expected import with_shared_ctes
from cartlake.sources import frames
from cartlake.sources.files import Folder

TEXT = pa.string()
TIME = pa.timestamp("us")
LONG = pa.int64()
LANDING_SCHEMA = pa.schema(
    {
        "source_file": TEXT,
        "entity": TEXT,
        "run_date": TEXT,
        "file_size": LONG,
        "file_mod_time_ms": LONG,
        "content": TEXT,
    }
)
MANIFEST_SCHEMA = pa.schema(
    {
        "entity": TEXT,
        "source_file": TEXT,
        "file_size": LONG,
        "file_mod_time": TIME,
        "run_date": TEXT,
        "ingested_at": TIME,
    }
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. The schema must not contain nested types."""
    names = [column.split()[0] for column in schema.split(",")]
    return frames.from_rows(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def make_bronze_row(
    run_date: str = "2017-06-01", ingested_at: str | None = None, **values: str | None
) -> dict:
    """Build a bronze row for the given run. Omitted source columns are written as null."""
    timestamp = datetime.fromisoformat(ingested_at or f"{run_date} 03:00")
    return {
        "run_date": run_date,
        "ingested_at": timestamp,
        "source_file": f"landing/{run_date}/file.csv",
        **values,
    }


def write_bronze(path: Path, entity: Entity, rows: Iterable[dict]) -> None:
    columns = dict.fromkeys(entity.columns, TEXT) | {
        "run_date": TEXT,
        "ingested_at": TIME,
        "source_file": TEXT,
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(columns)), path)


def write_extract(
    folder: Path,
    bronze: Mapping[Entity, list[dict]],
    landing: Sequence[dict] = (),
    manifest: Sequence[dict] = (),
) -> str:
    """Write an extract with the given rows and return its path. All other tables are empty."""
    for entity in ENTITIES:
        write_bronze(
            folder / f"{entity.bronze_table}.parquet", entity, bronze.get(entity, [])
        )
    pq.write_table(
        pa.Table.from_pylist(list(landing), LANDING_SCHEMA),
        folder / "landing_files.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(manifest), MANIFEST_SCHEMA),
        folder / "bronze_manifest.parquet",
    )
    return str(folder)


def make_landing_file(
    entity: str, content: str, run_date: str = "2018-08-01", name: str | None = None
) -> dict:
    return {
        "source_file": f"landing/{run_date}/{name or entity}.csv",
        "entity": entity,
        "run_date": run_date,
        "file_size": len(content.encode()),
        "file_mod_time_ms": 1_533_088_317_193,
        "content": content,
    }


def write_landing_run(root: str | Path, run_date: str, **contents: str | None) -> Path:
    """Write the CSV files for a run. Omitted entities get a header-only file; pass None to skip a file."""
    folder = Path(root, "landing", run_date)
    folder.mkdir(parents=True, exist_ok=True)
    headers = {entity.name: ",".join(entity.columns) + "\n" for entity in ENTITIES}
    for name, content in (headers | contents).items():
        if content is not None:
            (folder / f"shop_{name}_export.csv").write_bytes(content.encode())
    return folder


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse text with Python's csv module and return the normalized header and the records."""
    csv.field_size_limit(1 << 30)
    rows = [
        row
        for row in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if row
    ]
    return [name.strip().lower() for name in rows[0]] if rows else [], rows[1:]


def csv_records(file: dict, entity: Entity) -> list[dict]:
    header, records = parse_csv(file["content"])
    rows = (dict(zip(header, record)) for record in records)
    return [
        {column: row.get(column) or None for column in entity.columns} for row in rows
    ]


def files_to_ingest(data_dir: str) -> list[dict]:
    """Return files for registered entities that belong to complete runs and are not yet in the manifest."""
    entity_names = {entity.name for entity in ENTITIES}
    files = [
        file
        for file in read_table(data_dir, "landing_files")
        if file["entity"] in entity_names
    ]
    runs = {file["run_date"] for file in files}
    complete_runs = {
        run
        for run in runs
        if {file["entity"] for file in files if file["run_date"] == run} == entity_names
    }
    version_key = itemgetter("entity", "source_file", "file_size", "file_mod_time")
    ingested_versions = set(map(version_key, read_table(data_dir, "bronze_manifest")))
    for file in files:
        file["file_mod_time"] = datetime(1970, 1, 1) + timedelta(
            milliseconds=file["file_mod_time_ms"]
        )
    return [
        file
        for file in files
        if file["run_date"] in complete_runs
        and version_key(file) not in ingested_versions
    ]


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in the extract."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may reference the shared CTEs, and return its rows."""
    return connect(data_dir).sql(with_shared_ctes(statement)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that both inputs have the same rows, including duplicates, with a float tolerance of 1e-9."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def collect_rows(source: DataFrame | Iterable) -> list[tuple]:
        rows = [
            tuple(row)
            for row in (source.collect() if isinstance(source, DataFrame) else source)
        ]
        return rows if ordered else sorted(rows, key=sort_key)

    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        if got != want:
            assert got == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in want
            )
    assert len(actual_rows) == len(expected_rows)


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_publication(table_name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the table is published, and assert that the enclosed job fails."""
    original_publish = Folder.publish_text

    def publish_with_crash(folder: Folder, name: str, text: str) -> None:
        is_target = folder.path.endswith(f"/{table_name}")
        if after or not is_target:
            original_publish(folder, name, text)
        if is_target:
            raise SimulatedCrash(f"stopped at {table_name}")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"stopped at {table_name}"
    ):
        patch.setattr(Folder, "publish_text", publish_with_crash)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def haversine_km(a: Sequence[float], b: Sequence[float]) -> float:
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    hav = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))
