"""Replay uploaded files that the load jobs reject because of their folder or header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.csv_text import split_fields
from tidystay.operators.reshape import alias_columns, union_all, with_computed
from tidystay.operators.uploads import parse_uploads
from tidystay.profiles import ALL_TABLES, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_uploads
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

REJECTED_STATUSES = ("wrong_table", "schema_drift", "unknown_folder")
RECORD_KEY_COLUMNS = ["upload_id", "record_no"]


def _match_header(profile: TableProfile) -> Column:
    """Return the table name and id column index if ``header`` has the id and over half of the table's columns."""
    id_position = F.array_position("header", profile.id_column)
    has_most_columns = 2 * F.size(
        F.array_intersect("header", F.lit(list(profile.columns)))
    ) > len(profile.columns)
    return F.when(
        (id_position > 0) & has_most_columns,
        F.struct(
            *alias_columns({"table_name": profile.name, "id_place": id_position - 1})
        ),
    )


def route_records(uploads_df: DataFrame) -> DataFrame:
    """Return one row per record for rejected files matching exactly one table, and one row per other rejected file.

    Valid records have a ``values`` map keyed by column name. Other rows have a ``reason`` and the original ``text``.
    """
    table_matches = F.array_compact(F.array(*map(_match_header, ALL_TABLES)))
    header_error = (
        F.when(F.size(F.array_distinct("header")) < F.size("header"), "repeated_column")
        .when(F.size("fits") == 0, "fits_no_table")
        .when(F.size("fits") > 1, "fits_several_tables")
    )
    parsed_df = parse_uploads(uploads_df).withColumnsRenamed(
        {"header": "names", "status": "verdict"}
    )
    rejected_df = with_computed(
        parsed_df, header=F.col("names"), status=F.col("verdict")
    ).filter(F.col("status").isin(*REJECTED_STATUSES))
    routed_df = with_computed(rejected_df, fits=table_matches).withColumns(
        {"flaw": header_error, "fit": F.get("fits", 0)}
    )

    is_routed = F.col("flaw").isNull()
    exploded_records = F.posexplode(
        F.when(is_routed, F.col("records")).otherwise(F.array("csv_text"))
    ).alias("index", "text")
    field_count_diff = F.size("fields") - F.size("header")
    reason = (
        F.when(~is_routed, F.col("flaw"))
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.get("fields", F.col("fit.id_place").cast("int")) == "", "blank_id")
    )
    is_valid = F.col("reason").isNull()
    return (
        routed_df.select("upload_id", "header", "flaw", "fit", exploded_records)
        .withColumn("fields", F.when(is_routed, split_fields("text")))
        .withColumn("reason", reason)
        .select(
            "upload_id",
            F.when(is_routed, F.col("index") + 1).cast("bigint").alias("record_no"),
            "fit.table_name",
            F.when(is_valid, F.map_from_arrays("header", "fields")).alias("values"),
            "reason",
            F.when(~is_valid, F.col("text")).alias("text"),
        )
    )


def _to_table_rows(records_df: DataFrame, profile: TableProfile) -> DataFrame:
    """Project a table's valid records onto its schema, with missing columns as null and extras as a JSON object."""
    valid_df = records_df.filter(
        F.col("reason").isNull() & (F.col("table_name") == profile.name)
    )
    added_columns_json = F.to_json(
        F.map_filter("values", lambda name, _: ~name.isin(*profile.columns))
    )
    columns = (
        F.try_element_at("values", F.lit(name)).alias(name) for name in profile.columns
    )
    return valid_df.select(
        *RECORD_KEY_COLUMNS, *columns, added_columns_json.alias("added_columns")
    )


def _unpivot_columns(df: DataFrame, profile: TableProfile) -> DataFrame:
    def build_cell(name: Column | str, value: Column, origin: Column | str) -> Column:
        return F.struct(
            *alias_columns({"column_name": name, "value": value, "origin": origin})
        )

    schema_cells = (
        build_cell(
            name,
            F.col(name),
            F.when(F.col(name).isNull(), "missing").otherwise("matched"),
        )
        for name in profile.columns
    )
    entries = F.map_entries(F.from_json("added_columns", "map<string, string>"))
    added_cells = F.transform(
        entries, lambda entry: build_cell(entry["key"], entry["value"], "added")
    )
    cells = F.inline(F.concat(F.array(*schema_cells), added_cells))
    return df.select(
        *RECORD_KEY_COLUMNS, F.lit(profile.name).alias("table_name"), cells
    )


@job
def replay_refused_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route rejected uploads to a table based on their header, and map their columns by name.

    Regardless of folder, a file matches a table if its header has the table's first column and more than half of its
    columns. Records with the header's field count and a non-blank id are written to ``<table>_replayed``, with missing
    columns set to null and extra columns stored in ``added_columns``. Everything else goes to ``replay_quarantine``
    with a reason. Each run overwrites these tables, so the job is idempotent. Returns one row per valid record and
    column, with an ``origin`` of ``matched``, ``missing`` or ``added``.
    """
    records_df = materialize(route_records(read_uploads(spark, data_dir)))
    replayed_tables = {
        f"{profile.name}_replayed": _to_table_rows(records_df, profile)
        for profile in ALL_TABLES
    }
    quarantine_df = records_df.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY_COLUMNS, "reason", "text"
    )
    *written_dfs, _ = Warehouse(spark, output_dir).write_all(
        replayed_tables | {"replay_quarantine": quarantine_df}
    )
    return union_all(
        _unpivot_columns(df, profile)
        for df, profile in zip(written_dfs, ALL_TABLES, strict=True)
    )
