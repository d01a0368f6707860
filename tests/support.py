"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import importlib.util
import io
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidystay.profiles import CALENDAR, LISTINGS, METADATA_COLUMNS, REVIEWS
from tidystay.sources import files

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARRIVAL_COLUMN_TYPES = {
    "arrival_id": pa.int64(),
    "batch_no": pa.int32(),
    "scraped_at": _TIMESTAMP_TYPE,
    "received_at": _TIMESTAMP_TYPE,
}


def _build_schema(names: Iterable[str], **types: pa.DataType) -> pa.Schema:
    return pa.schema((name, types.get(name, pa.string())) for name in names)


SCHEMAS = {
    "raw_listings": _build_schema(LISTINGS.columns),
    "raw_calendar": _build_schema(CALENDAR.columns),
    "raw_reviews": _build_schema(REVIEWS.columns),
    "stored_listings": _build_schema(METADATA_COLUMNS + LISTINGS.columns),
    "stored_calendar": _build_schema(
        METADATA_COLUMNS + CALENDAR.treated_columns,
        price=pa.int32(),
        adjusted_price=pa.int32(),
    ),
    "listing_feed": _build_schema(
        [*_ARRIVAL_COLUMN_TYPES, *LISTINGS.columns], **_ARRIVAL_COLUMN_TYPES
    ),
    "calendar_feed": _build_schema(
        [*_ARRIVAL_COLUMN_TYPES, *CALENDAR.columns], **_ARRIVAL_COLUMN_TYPES
    ),
    "csv_uploads": _build_schema(
        ["upload_id", "folder", "uploaded_at", "csv_text"],
        upload_id=pa.int64(),
        uploaded_at=_TIMESTAMP_TYPE,
    ),
    "bucket_objects": _build_schema(
        ["object_key", "size_bytes", "modified_at"],
        size_bytes=pa.int64(),
        modified_at=_TIMESTAMP_TYPE,
    ),
    "neighbourhoods": _build_schema(
        ["neighbourhood", "neighbourhood_group", "latitude", "longitude"],
        latitude=pa.float64(),
        longitude=pa.float64(),
    ),
    "quality_rules": _build_schema(
        ["rule_id", "table_name", "column_name", "kind", "argument", "gate"],
        rule_id=pa.int64(),
        gate=pa.bool_(),
    ),
}


def append_parquet_file(
    data_dir: Path | str, table: str, rows: Iterable[Mapping]
) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), SCHEMAS[table]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_listing(listing_id: str | None, **overrides: str | None) -> dict:
    """Build a raw listing row with valid defaults."""
    row = dict.fromkeys(LISTINGS.columns, "1") | dict.fromkeys(
        LISTINGS.text_columns, "Sunny Loft!"
    )
    return row | {"id": listing_id, "last_review": "2025-01-01"} | overrides


def night(
    listing_id: str | None, date: str | None = "2025-03-05", **overrides: str | None
) -> dict:
    """Build a raw calendar row with valid defaults."""
    defaults = (listing_id, date, "t", "$80.00", "$80.00", "2", "30")
    return dict(zip(CALENDAR.columns, defaults, strict=True)) | overrides


def stored(row: dict, commit: int = 1, group: str = "a") -> dict:
    """Return the row with stored-table metadata. For calendar rows, add the key and null out non-integer prices."""
    commit_time = f"{commit:017d}"
    metadata = dict(
        zip(
            METADATA_COLUMNS,
            (commit_time, "1", "", "", f"{group}_0_{commit_time}.parquet"),
            strict=True,
        )
    )
    if "listing_id" not in row:
        return metadata | row
    prices = {
        name: row[name] if isinstance(row[name], int) else None
        for name in CALENDAR.price_columns
    }
    return (
        metadata
        | row
        | prices
        | {"key": (row["listing_id"] or "") + (row["date"] or "")}
    )


@contextmanager
def stopped_at_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a commit failure for ``table`` and expect the block to raise, leaving rows written but not visible.

    The first ``after`` commits of that table succeed.
    """
    original_create_text = files.create_text
    commit_paths = []

    def failing_create_text(spark, path, text):
        if f"/{table}/versions/" in path:
            commit_paths.append(path)
            if len(commit_paths) > after:
                raise RuntimeError("stopped by the test")
        original_create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "create_text", failing_create_text)
        yield


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with each input table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(query).to_arrow_table()


def plan_of(result: DataFrame) -> str:
    """Return the physical plan as text. Once the result has been collected, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def collect_dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dicts keyed by column name."""
    return result.toArrow().to_pylist()


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as tuples sorted by their non-float values, using the full row to break ties."""
    return sorted(
        map(tuple, rows),
        key=lambda row: (repr([v for v in row if not isinstance(v, float)]), repr(row)),
    )


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_results_equal(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = result.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        expected_values = expected[name].to_pylist()
        if name in float_columns:
            expected_values = [
                None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)
                for value in expected_values
            ]
        assert actual[name].to_pylist() == expected_values, name


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the SQL constant named after the job from its sibling ``*_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def compare_with_sql(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> DataFrame:
    """Run a job, assert that its result matches its reference SQL, and return the result."""
    result = job(spark, data_dir)
    assert_results_equal(result, run_sql(get_reference_sql(job), data_dir))
    return result
