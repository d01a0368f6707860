"""Schemas and cleaning rules for each source table. Loads and checks are derived from these profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Hudi metadata columns, which come first in the schema of a stored copy-on-write table.
METADATA_PREFIX = "_hoodie_"
COMMIT_TIME = "_hoodie_commit_time"
COMMIT_SEQNO = "_hoodie_commit_seqno"
FILE_NAME = "_hoodie_file_name"
METADATA_COLUMNS = (
    COMMIT_TIME,
    COMMIT_SEQNO,
    "_hoodie_record_key",
    "_hoodie_partition_path",
    FILE_NAME,
)

# Ordering columns for updates to the same key. The latest scrape takes precedence, regardless of arrival order.
FEED_ORDER = ("scraped_at", "arrival_id")


def build_string_schema(column_names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


@dataclass(frozen=True)
class TableProfile:
    """Schema, keys and cleaning rules for a source table.

    Attributes:
        name: The table name used in jobs, reports and upload folders.
        dataset: The base name of its Parquet inputs, ``raw_<dataset>`` and ``stored_<dataset>``.
        columns: The source columns, all strings. Rows with a blank first column are dropped.
        identity: The natural key columns. If empty, each load overwrites the table.
        feed: The name of its update feed, if any.
        text_columns: Columns normalized to lowercase letters, digits and spaces.
        price_columns: Columns parsed from strings such as ``$85.00`` into integers.
        keep_thousands: Whether ``$1,250.00`` is parsed as 1250. Otherwise it becomes null, as in the stored tables.
        defaults: Default values for blanks, by column name.
        drop_repeats: Whether to deduplicate identical rows.
        spot_column: The column whose source values the quality job spot-checks against the treated table.
    """

    name: str
    dataset: str
    columns: tuple[str, ...]
    identity: tuple[str, ...] = ()
    feed: str | None = None
    text_columns: tuple[str, ...] = ()
    price_columns: tuple[str, ...] = ()
    keep_thousands: bool = False
    defaults: Mapping[str, str] = field(default_factory=dict)
    drop_repeats: bool = True
    spot_column: str | None = None

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def has_derived_key(self) -> bool:
        return len(self.identity) > 1

    @property
    def key(self) -> str:
        """The name of the record key column in the treated table."""
        return "key" if self.has_derived_key else self.identity[0]

    @property
    def treated_name(self) -> str:
        return f"{self.name}_transfo"

    @property
    def treated_columns(self) -> tuple[str, ...]:
        return (*self.columns, self.key) if self.has_derived_key else self.columns

    @property
    def raw_schema(self) -> StructType:
        return build_string_schema(self.columns)

    @property
    def treated_schema(self) -> StructType:
        return StructType(
            [
                StructField(
                    name, IntegerType() if name in self.price_columns else StringType()
                )
                for name in self.treated_columns
            ]
        )

    @property
    def loaded_schema(self) -> StructType:
        """The output schema of a load: the treated columns plus the commit time of the row's latest delivery."""
        return self.treated_schema.add(COMMIT_TIME, StringType())

    @property
    def stored_schema(self) -> StructType:
        return StructType(
            build_string_schema(METADATA_COLUMNS).fields + self.treated_schema.fields
        )


LISTINGS = TableProfile(
    name="listings_edit",
    dataset="listings",
    columns=(
        "id",
        "name",
        "host_id",
        "host_name",
        "neighbourhood_group",
        "neighbourhood",
        "latitude",
        "longitude",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
        "calculated_host_listings_count",
        "availability_365",
        "number_of_reviews_ltm",
    ),
    identity=("id",),
    feed="listing_feed",
    text_columns=(
        "name",
        "host_name",
        "neighbourhood_group",
        "neighbourhood",
        "room_type",
    ),
    spot_column="name",
)

CALENDAR = TableProfile(
    name="calendar",
    dataset="calendar",
    columns=(
        "listing_id",
        "date",
        "available",
        "price",
        "adjusted_price",
        "minimum_nights",
        "maximum_nights",
    ),
    identity=("listing_id", "date"),
    feed="calendar_feed",
    price_columns=("adjusted_price", "price"),
    defaults={"minimum_nights": "1"},
    spot_column="price",
)

REVIEWS = TableProfile(
    name="reviews",
    dataset="reviews",
    columns=("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"),
    drop_repeats=False,
)

ALL_TABLES = (LISTINGS, CALENDAR, REVIEWS)

# Tables that are upserted and verified, in processing order.
KEYED_TABLES = (LISTINGS, CALENDAR)
RUN_ORDER = tuple(profile.name for profile in KEYED_TABLES)


def get_profiles(
    table_names: Iterable[str], among: Iterable[TableProfile] = ALL_TABLES
) -> list[TableProfile]:
    """Return the profiles for the given tables, validating all names up front so that a job can fail fast."""
    profiles_by_name = {profile.name: profile for profile in among}
    requested_names = list(dict.fromkeys(table_names))
    unknown_names = [name for name in requested_names if name not in profiles_by_name]
    if unknown_names:
        raise ValueError(
            f"unknown table {', '.join(unknown_names)}; choose from {', '.join(profiles_by_name)}"
        )
    if not requested_names:
        raise ValueError("no table given")
    return [profiles_by_name[name] for name in requested_names]
