"""Infer data quality rules by profiling the stored tables, and evaluate them against a delivery.

A broad set of candidate rules is generated and then evaluated. A rule is reported only if the stored table
satisfies it and no stricter rule implies it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.offences import KINDS_WITH_ARGUMENT, VIOLATION_CHECKS, offends
from tidystay.functions.parsing import cast_if_matches
from tidystay.functions.text import as_text, shape
from tidystay.operators.lots import reduce_by_key
from tidystay.operators.reshape import (
    explode_rows,
    union_with_table_name,
    alias_columns,
    union_with_indicators,
    union_all,
    value_counts,
)
from tidystay.operators.snapshots import get_current_rows
from tidystay.operators.stages import format_stage
from tidystay.profiles import KEYED_TABLES, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.sources.scratch import materialize

# A table satisfies a rule if at most this fraction of its rows violate it.
TOLERANCE = 0.02
# Minimum relative frequency of an allowed value or format. This also bounds the size of each allowlist.
COMMON_SHARE = 0.005
# Fraction of values trimmed from each tail when inferring a numeric range.
TAIL_SHARE = TOLERANCE / 2

# Maps each rule kind to the weaker kinds it makes redundant on the same column.
IMPLIED_KINDS = {
    "not_digits": ["blank", "special", "upper", "shape_not_in"],
    "not_in": ["special", "upper", "shape_not_in"],
    "out_of_range": ["upper"],
    "shape_not_in": ["special"],
}

COLUMN_KEY = ["table_name", "column_name"]
SIDES = ("stored", "delivered")


def _parse_number(value: Column) -> Column:
    return cast_if_matches(value, r"-?[0-9]{1,9}(?:\.[0-9]{1,9})?", "double")


def _out_of_range(value: Column, argument: Column) -> Column:
    low, high = (
        F.get(F.split(argument, r"\|"), index).try_cast("double") for index in (0, 1)
    )
    return (value != "") & ~_parse_number(value).between(low, high).eqNullSafe(True)


# Additional rule kinds that, unlike those in ``VIOLATION_CHECKS``, cannot be declared in the rule table.
EXTRA_VIOLATION_PREDICATES = {
    "shape_not_in": lambda value, argument: (value != "")
    & VIOLATION_CHECKS["not_in"](shape(value), argument),
    "out_of_range": _out_of_range,
}


@dataclass(frozen=True)
class TablePair:
    """A stored table to infer rules from, and the raw delivery to evaluate them against."""

    profile: TableProfile
    stored: DataFrame
    raw: DataFrame

    def rows(self) -> DataFrame:
        """Union the stored rows and the formatted delivery as strings, with ``stored`` and ``delivered`` indicators."""
        formatted_df = format_stage(self.profile).transform(self.raw)
        return union_with_indicators(
            {
                "stored": self._as_text(self.stored),
                "delivered": self._as_text(formatted_df),
            }
        )

    def values(self) -> DataFrame:
        """Return ``stored`` and ``delivered`` counts for each ``column_name`` and ``value`` in ``rows``.

        The delivery is aggregated first, so each distinct value is formatted only once.
        """
        columns = self.profile.columns
        raw_counts_df = value_counts(self.raw, columns).withColumns(
            dict.fromkeys(columns, F.col("value"))
        )
        formatted_value = F.coalesce(
            *(F.when(F.col("column_name") == name, as_text(name)) for name in columns)
        )
        formatted_df = (
            format_stage(self.profile)
            .transform(raw_counts_df)
            .withColumn("value", formatted_value)
        )
        counts_by_side = {
            "stored": value_counts(self._as_text(self.stored), columns),
            "delivered": formatted_df.drop(*columns),
        }
        totals = (F.sum(F.col(side) * F.col("row_count")).alias(side) for side in SIDES)
        return (
            union_with_indicators(counts_by_side)
            .groupBy("column_name", "value")
            .agg(*totals)
        )

    def _as_text(self, df: DataFrame) -> DataFrame:
        return df.select(*(as_text(name).alias(name) for name in self.profile.columns))


def propose_value_rules(value_counts_df: DataFrame) -> DataFrame:
    """Generate candidate rules (``kind`` and ``argument``) for each column from its stored value counts."""
    stored_counts_df = value_counts_df.filter(F.col("stored") > 0)
    # One row per declared column, regardless of table size, so this is safe to broadcast.
    column_sizes_df = stored_counts_df.groupBy(*COLUMN_KEY).agg(
        F.sum("stored").alias("size")
    )
    no_argument_kinds = [
        kind for kind in VIOLATION_CHECKS if kind not in KINDS_WITH_ARGUMENT
    ]
    null_argument = F.lit(None).cast("string")
    no_argument_rules_df = column_sizes_df.select(
        *COLUMN_KEY,
        explode_rows(
            {"kind": kind, "argument": null_argument} for kind in no_argument_kinds
        ),
    )

    allowlist_entries = [
        {"kind": "not_in", "form": F.col("value")},
        {"kind": "shape_not_in", "form": shape("value")},
    ]
    allowlist_rules_df = (
        stored_counts_df.select(*COLUMN_KEY, "stored", explode_rows(allowlist_entries))
        .groupBy(*COLUMN_KEY, "kind", "form")
        .agg(F.sum("stored").alias("rows"))
        .join(F.broadcast(column_sizes_df), COLUMN_KEY)
        .filter(
            (F.col("rows") >= COMMON_SHARE * F.col("size"))
            & ~F.col("form").contains("|")
        )
        .groupBy(*COLUMN_KEY, "kind")
        .agg(F.sort_array(F.collect_list("form")).alias("forms"))
        .select(*COLUMN_KEY, "kind", F.array_join("forms", "|").alias("argument"))
    )
    # Value allowlists suit categorical text. Low-cardinality numeric columns get a range rule instead.
    is_informative = F.when(
        F.col("kind") == "not_in", F.col("argument").rlike(r"\p{L}")
    ).otherwise(F.col("argument") != "")
    return union_all(
        [
            no_argument_rules_df,
            allowlist_rules_df.filter(is_informative),
            _propose_ranges(stored_counts_df),
        ]
    )


def _propose_ranges(stored_counts_df: DataFrame) -> DataFrame:
    """Infer ranges for numeric non-ID columns from a histogram of a few thousand logarithmic bins.

    A column's core is its value range after trimming both tails. The inferred range covers the stored values
    within one core width of the core, so it includes rare but plausible values and excludes extreme outliers.
    """
    number, row_count, low, high = map(F.col, ("number", "rows", "low", "high"))
    histogram_df = (
        stored_counts_df.withColumn("number", _parse_number(F.col("value")))
        .filter(number.isNotNull() & ~F.col("column_name").rlike("(^|_)id$"))
        .groupBy(
            *COLUMN_KEY,
            F.floor(F.signum(number) * F.log1p(F.abs(number)) * 100).alias("bin"),
        )
        .agg(
            F.sum("stored").alias("rows"),
            F.min(number).alias("low"),
            F.max(number).alias("high"),
        )
    )
    column_window = Window.partitionBy(*COLUMN_KEY)
    cumulative_count = F.sum(row_count).over(column_window.orderBy("bin"))
    total_count = F.sum(row_count).over(column_window)
    core_low = F.min(F.when(F.col("core"), low)).over(column_window)
    core_high = F.max(F.when(F.col("core"), high)).over(column_window)
    core_width = core_high - core_low
    return (
        histogram_df.withColumn(
            "core",
            (cumulative_count > TAIL_SHARE * total_count)
            & (cumulative_count - row_count < (1 - TAIL_SHARE) * total_count),
        )
        .withColumn(
            "plausible",
            (low >= core_low - core_width) & (high <= core_high + core_width),
        )
        .filter("plausible")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.concat_ws("|", F.floor(F.min(low)), F.ceil(F.max(high))).alias("argument")
        )
        .withColumn("kind", F.lit("out_of_range"))
    )


def _drop_implied_rules(rules_df: DataFrame) -> DataFrame:
    """Drop rules implied by a stricter rule on the same column. Each window partition has only a few rules."""
    weaker_kinds = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.lit(weaker))
            for kind, weaker in IMPLIED_KINDS.items()
        )
    )
    implied_kinds = F.flatten(
        F.collect_list(weaker_kinds).over(Window.partitionBy(*COLUMN_KEY))
    )
    return (
        rules_df.withColumn("implied", implied_kinds)
        .filter(~F.array_contains("implied", F.col("kind")))
        .drop("implied")
    )


def _evaluate_value_rules(value_counts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count stored and delivered violations. The broadcast is bounded by one rule per declared column and kind."""
    is_violation = offends(
        F.col("kind"),
        F.col("value"),
        F.col("argument"),
        VIOLATION_CHECKS | EXTRA_VIOLATION_PREDICATES,
    )
    return (
        value_counts_df.join(F.broadcast(rules_df), COLUMN_KEY)
        .withColumn("offends", is_violation.cast("int"))
        .groupBy(*COLUMN_KEY, "kind", "argument")
        .agg(
            *(F.sum(side).alias(f"{side}_rows") for side in SIDES),
            *(
                F.sum(F.col(side) * F.col("offends")).alias(f"{side}_offences")
                for side in SIDES
            ),
        )
    )


def propose_keys(
    df: DataFrame, distinct_counts: Mapping[str, int], row_count: int
) -> Iterator[list[tuple[str, ...]]]:
    """Lazily yield candidate keys that are nearly unique in the stored rows: single columns first, then pairs."""
    min_distinct = (1 - 5 * TOLERANCE) * row_count
    yield [(name,) for name, count in distinct_counts.items() if count >= min_distinct]
    if pairs := [
        pair
        for pair in combinations(distinct_counts, 2)
        if distinct_counts[pair[0]] * distinct_counts[pair[1]] >= min_distinct
    ]:
        estimate_exprs = (
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*pair))) for pair in pairs
        )
        estimates = df.filter(F.col("stored") == 1).agg(*estimate_exprs).first()
        yield [
            pair
            for pair, estimate in zip(pairs, estimates, strict=True)
            if estimate >= min_distinct
        ]


def _is_within_tolerance(side: str) -> Column:
    return F.col(f"{side}_offences") <= TOLERANCE * F.col(f"{side}_rows")


def _evaluate_key(
    df: DataFrame, table_name: str, key_columns: tuple[str, ...]
) -> DataFrame:
    rule = {
        "table_name": table_name,
        "column_name": ",".join(key_columns),
        "kind": "repeated_key",
    }
    totals = [F.sum(side).alias(side) for side in SIDES]
    key_counts_df = reduce_by_key(
        df.select(*key_columns, *SIDES),
        key_columns,
        lambda subset_df, keys: subset_df.groupBy(*keys).agg(*totals),
    )
    return key_counts_df.agg(
        *alias_columns(rule),
        *(F.sum(side).alias(f"{side}_rows") for side in SIDES),
        *(
            (F.sum(side) - F.count_if(F.col(side) > 0)).alias(f"{side}_offences")
            for side in SIDES
        ),
    )


def _evaluate_candidate_keys(
    table: TablePair, value_counts_df: DataFrame
) -> list[DataFrame]:
    """Return uniqueness results for the shortest key length at which a candidate holds on the stored rows.

    Fractional values are not counted as distinct: they are measurements, and unique only by chance.
    """
    table_name, df = table.profile.name, table.rows()
    is_fractional = _parse_number(F.col("value")).isNotNull() & F.col("value").contains(
        "."
    )
    stats_df = (
        value_counts_df.filter(
            (F.col("table_name") == table_name) & (F.col("stored") > 0)
        )
        .groupBy("column_name")
        .agg(
            F.count_if(~is_fractional).alias("distinct"), F.sum("stored").alias("size")
        )
    )
    stats_by_column = {row.column_name: row for row in stats_df.collect()}
    if not stats_by_column:
        return []
    distinct_counts = {
        column: stats_by_column[column].distinct for column in table.profile.columns
    }
    for candidate_keys in filter(
        None,
        propose_keys(
            df, distinct_counts, stats_by_column[table.profile.id_column].size
        ),
    ):
        results_df = materialize(
            union_all(_evaluate_key(df, table_name, key) for key in candidate_keys)
        )
        if not results_df.filter(_is_within_tolerance("stored")).isEmpty():
            return [results_df]
    return []


def discover_rules(tables: Sequence[TablePair]) -> DataFrame:
    """Return the rules that the stored rows satisfy, along with their results on the delivered rows."""
    value_counts_df = materialize(
        union_with_table_name({table.profile.name: table.values() for table in tables})
    )
    result_dfs = [
        _evaluate_value_rules(
            value_counts_df, materialize(propose_value_rules(value_counts_df))
        )
    ]
    for table in tables:
        result_dfs += _evaluate_candidate_keys(table, value_counts_df)
    valid_rules_df = _drop_implied_rules(
        union_all(result_dfs, fill_missing=True).filter(_is_within_tolerance("stored"))
    )
    return valid_rules_df.withColumns(
        {
            "holds": _is_within_tolerance("delivered"),
            "declarable": F.col("kind").isin(*VIOLATION_CHECKS),
        }
    )


@job
def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer formats, ranges, allowed values and keys from the stored tables, and check the delivery against them.

    ``holds`` is true if the delivery satisfies the rule, and ``declarable`` if the rule table accepts its kind.
    """
    tables = [
        TablePair(
            profile,
            get_current_rows(read_stored(spark, data_dir, profile)),
            read_raw(spark, data_dir, profile),
        )
        for profile in KEYED_TABLES
    ]
    return discover_rules(tables)
