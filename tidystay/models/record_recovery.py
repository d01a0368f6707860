"""Recover CSV records that have too few or too many fields.

Each table's well-formed records provide per-column frequencies of values and value formats. For each malformed
record, every candidate repair of a single error is scored, and the most likely one is selected:

* ``pad``: consecutive fields are missing, usually at the end;
* ``drop``: consecutive fields are extraneous;
* ``join``: one or two values contained unquoted commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.operators.reshape import explode_rows, alias_columns, union_all
from tidystay.operators.skew import join_summary
from tidystay.operators.uploads import explode_upload_records
from tidystay.operators.upsert import first_per_key
from tidystay.profiles import ALL_TABLES
from tidystay.registry import job
from tidystay.sources.inputs import read_uploads
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

# Prior penalty for each error type, as a negative natural log probability.
INNER_RUN_COST = 5.0
DROPPED_CHARACTER_COST = 1.0
JOIN_COST = 2.0

# Smoothing pseudocount for unseen features, and the weight of an exact value relative to its format.
UNSEEN_PSEUDOCOUNT = 0.2
VALUE_WEIGHT = 0.5

MIN_CONFIDENCE = 0.8

RECORD_KEY_COLUMNS = ["folder", "upload_id", "record_no"]


def _classify_format(value: Column) -> Column:
    """Classify text by coarse word count and any comma without a following space, other values by digit pattern."""
    word_count_bucket = F.least(F.ceil(F.log2(F.size(F.split(value, " ")))), F.lit(3))
    digit_pattern = F.regexp_replace(
        F.regexp_replace(value, "[0-9]{12,}", "#"), "[0-9]", "9"
    )
    text_format = F.concat_ws(
        " ", F.lit("words"), word_count_bucket, value.rlike(",(?! )")
    )
    return F.when(value.rlike(r"\p{L}"), text_format).otherwise(digit_pattern)


def _extract_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Emit two hashed features (``clue``) per non-null value in ``fields``: its format and its exact value."""
    value = F.col("value")
    features = [
        {"clue": F.xxhash64(F.lit("look"), _classify_format(value)), "weight": 1.0},
        {"clue": F.xxhash64(F.lit("value"), value), "weight": VALUE_WEIGHT},
    ]
    values_df = df.select(
        *id_columns, F.posexplode("fields").alias("column", "value")
    ).filter(value.isNotNull())
    return values_df.select(*id_columns, "column", explode_rows(features))


def _splice(
    fields: Column, start: Column, length: Column, replacement: Column
) -> Column:
    return F.concat(
        F.slice(fields, 1, start),
        replacement,
        F.slice(fields, start + length + 1, F.size(fields)),
    )


def _join_fields(fields: Column, start: Column, num_commas: Column) -> Column:
    return _splice(
        fields,
        start,
        num_commas + 1,
        F.array(F.array_join(F.slice(fields, start + 1, num_commas + 1), ",")),
    )


def _column_names() -> Column:
    names = F.array(*(F.lit(list(profile.columns)) for profile in ALL_TABLES))
    return F.map_from_arrays(F.lit([profile.name for profile in ALL_TABLES]), names)[
        F.col("folder")
    ]


def generate_repair_candidates(malformed_df: DataFrame) -> DataFrame:
    """Return the distinct candidate ``fields`` per record, each with its cheapest ``repair`` and ``cost``.

    Candidates cover every possible split of the extra commas between any two columns.
    """
    fields, start, second_start, num_commas = map(
        F.col, ("fields", "start", "second", "commas")
    )
    num_columns = F.size(_column_names())
    surplus = F.size(fields) - num_columns
    max_start = F.least(F.size(fields), num_columns)
    positions_df = malformed_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start))
    )
    run_cost = F.when(start < max_start, INNER_RUN_COST).otherwise(0.0)

    def build_candidates(
        df: DataFrame, repair: str, repaired_fields: Column, cost: Column | float
    ) -> DataFrame:
        return df.select(
            *RECORD_KEY_COLUMNS,
            *alias_columns({"repair": repair, "fields": repaired_fields, "cost": cost}),
        )

    padded_fields = _splice(
        fields, start, F.lit(0), F.array_repeat(F.lit(None).cast("string"), -surplus)
    )
    drop_cost = DROPPED_CHARACTER_COST * F.length(
        F.array_join(F.slice(fields, start + 1, surplus), "")
    )
    single_joins_df = positions_df.filter((surplus > 0) & (start < num_columns))
    double_joins_df = (
        positions_df.filter((surplus > 1) & (start < num_columns - 1))
        .withColumn("second", F.explode(F.sequence(start + 1, num_columns - 1)))
        .withColumn("commas", F.explode(F.sequence(F.lit(1), surplus - 1)))
    )
    candidates_df = union_all(
        [
            build_candidates(
                positions_df.filter(surplus < 0), "pad", padded_fields, run_cost
            ),
            build_candidates(
                positions_df.filter(surplus > 0),
                "drop",
                _splice(fields, start, surplus, F.array()),
                run_cost + drop_cost,
            ),
            build_candidates(
                single_joins_df, "join", _join_fields(fields, start, surplus), JOIN_COST
            ),
            build_candidates(
                double_joins_df,
                "join",
                _join_fields(
                    _join_fields(fields, start, num_commas),
                    second_start,
                    surplus - num_commas,
                ),
                JOIN_COST,
            ),
        ]
    ).withColumn("candidate", F.xxhash64(F.to_json(fields)))
    return first_per_key(
        candidates_df, [*RECORD_KEY_COLUMNS, "candidate"], ["cost", "repair"]
    )


def recover_records(records_df: DataFrame) -> DataFrame:
    """Return the most likely ``fields`` and a ``confidence`` per malformed record from ``explode_upload_records``."""
    feature_counts_df = (
        _extract_features(records_df.filter(F.col("reason").isNull()), "folder")
        .groupBy("folder", "column", "clue")
        .count()
    )
    malformed_df = records_df.filter(
        F.col("reason").isNotNull() & F.col("record_no").isNotNull()
    )
    candidates_df = materialize(generate_repair_candidates(malformed_df))
    log_likelihoods_df = (
        join_summary(
            _extract_features(candidates_df, *RECORD_KEY_COLUMNS, "candidate"),
            feature_counts_df,
            ["folder", "column", "clue"],
            "left",
        )
        .groupBy(*RECORD_KEY_COLUMNS, "candidate")
        .agg(
            F.round(
                F.sum(
                    F.col("weight") * F.log(F.zeroifnull("count") + UNSEEN_PSEUDOCOUNT)
                ),
                6,
            ).alias("fit")
        )
    )
    score = (F.col("fit") - F.col("cost")).alias("score")
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best.score"))
    )
    return (
        candidates_df.join(log_likelihoods_df, [*RECORD_KEY_COLUMNS, "candidate"])
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.max(F.struct(score, "repair", "fields")).alias("best"),
            F.collect_list(score).alias("scores"),
        )
        .join(malformed_df.drop("fields"), RECORD_KEY_COLUMNS)
        .select(
            *RECORD_KEY_COLUMNS,
            "reason",
            "text",
            "best.repair",
            "best.fields",
            F.round(1 / softmax_denominator, 4).alias("confidence"),
        )
    )


@job
def recover_malformed_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Realign uploaded records that have the wrong number of fields, and return a report row for each.

    Records that meet ``MIN_CONFIDENCE`` are written to ``<table>_recovered``. Missing values stay null and are
    never imputed.
    """
    repaired_df = recover_records(
        materialize(explode_upload_records(read_uploads(spark, data_dir)))
    )
    repaired_df = materialize(
        repaired_df.withColumn("recovered", F.col("confidence") >= MIN_CONFIDENCE)
    )
    Warehouse(spark, output_dir).write_all(
        {
            f"{profile.name}_recovered": repaired_df.filter(
                F.col("recovered") & (F.col("folder") == profile.name)
            ).select(
                "upload_id",
                "record_no",
                *(
                    F.get("fields", i).alias(name)
                    for i, name in enumerate(profile.columns)
                ),
            )
            for profile in ALL_TABLES
        }
    )
    fields_json = F.to_json(F.map_from_arrays(_column_names(), "fields"))
    return repaired_df.withColumn("fields", fields_json).withColumnRenamed(
        "folder", "table_name"
    )
