"""The cleaning steps as ``pyspark.ml`` stages, which can be chained with others, saved and loaded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.functions.parsing import whole_price
from tidystay.functions.text import clean_text, default_if_blank, record_key
from tidystay.profiles import TableProfile


def identified(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a blank id and replace null strings with empty ones. Filtering first allows predicate pushdown."""
    return rows.filter(F.col(id_column) != "").na.fill("")


class DropInvalidRows(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops rows with a blank id, replaces null strings with empty ones and, by default, removes duplicate rows."""

    idCol = Param(
        Params._dummy(),
        "idCol",
        "column that must not be blank",
        TypeConverters.toString,
    )
    dropRepeats = Param(
        Params._dummy(),
        "dropRepeats",
        "keep one of identical rows",
        TypeConverters.toBoolean,
    )

    def __init__(self, idCol: str = "id", dropRepeats: bool = True):
        super().__init__()
        self._set(idCol=idCol, dropRepeats=dropRepeats)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        valid_rows = identified(dataset, self.getOrDefault(self.idCol))
        return (
            valid_rows.distinct() if self.getOrDefault(self.dropRepeats) else valid_rows
        )


class FormatColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fills blanks, cleans text and parses prices as integers in one projection. Other columns are unchanged."""

    textCols = Param(
        Params._dummy(),
        "textCols",
        "columns of text to clean",
        TypeConverters.toListString,
    )
    priceCols = Param(
        Params._dummy(),
        "priceCols",
        "prices to make integers",
        TypeConverters.toListString,
    )
    defaults = Param(Params._dummy(), "defaults", "what a blank becomes, by column")
    keepThousands = Param(
        Params._dummy(),
        "keepThousands",
        "read prices with commas",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        textCols: Sequence[str] = (),
        priceCols: Sequence[str] = (),
        defaults: Mapping[str, str] | None = None,
        keepThousands: bool = False,
    ):
        super().__init__()
        self._set(textCols=list(textCols), defaults=dict(defaults or {}))
        self._set(priceCols=list(priceCols), keepThousands=keepThousands)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {
            name: default_if_blank(name, default)
            for name, default in self.getOrDefault(self.defaults).items()
        }
        for name in self.getOrDefault(self.textCols):
            exprs[name] = clean_text(exprs.get(name, name))
        for name in self.getOrDefault(self.priceCols):
            exprs[name] = whole_price(
                exprs.get(name, name), self.getOrDefault(self.keepThousands)
            )
        return dataset.withColumns(exprs) if exprs else dataset


class AddRecordKey(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Appends a record key column for a table with a composite key."""

    def __init__(self, inputCols: Sequence[str] = (), outputCol: str = "key"):
        super().__init__()
        self._set(inputCols=list(inputCols), outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), record_key(self.getInputCols()))


def format_stage(profile: TableProfile) -> FormatColumns:
    """Build the ``FormatColumns`` stage from a table's profile."""
    return FormatColumns(
        profile.text_columns,
        profile.price_columns,
        profile.defaults,
        profile.keep_thousands,
    )


def build_cleaning_pipeline(profile: TableProfile) -> PipelineModel:
    """Build a pipeline that drops a table's invalid rows and formats the rest."""
    return PipelineModel(
        [
            DropInvalidRows(profile.id_column, profile.drop_repeats),
            format_stage(profile),
        ]
    )


def prepare_for_merge(rows: DataFrame, profile: TableProfile) -> DataFrame:
    """Clean raw rows and add the record key if needed. Deduplication is left to the merge, which saves a shuffle."""
    stages = [
        DropInvalidRows(profile.id_column, dropRepeats=False),
        format_stage(profile),
    ]
    if profile.has_derived_key:
        stages.append(AddRecordKey(profile.identity, profile.key))
    return PipelineModel(stages).transform(rows)
