"""Five-stage pipeline from raw documents to token files. Each stage consumes the full output of the previous one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidystay.llm.corpus import read_documents, read_table
from tidystay.llm.decontamination import drop_contaminated
from tidystay.llm.mixing import mix_sources
from tidystay.llm.near_duplicates import drop_near_duplicates
from tidystay.llm.quality import drop_low_quality
from tidystay.llm.queries import (
    MIN_QUALITY_SCORE,
    WEIGHT_CYCLE,
    train_quality_classifier,
    write_and_verify_token_files,
)
from tidystay.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored on their text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    return drop_low_quality(
        docs, train_quality_classifier(spark, sf_dir), MIN_QUALITY_SCORE
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``.

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample the sorted sources to the repeating weights 1, 2, 3. Repeated rows keep their id.

    The null source sorts last. Null or empty text has size zero, and rows with the same id and text are sampled alike.
    """
    return mix_sources(docs, WEIGHT_CYCLE)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files, and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back from them.

    Every copy of a document is written. Null or empty text yields only the EOS token. Rows with a null id are dropped.
    """
    return write_and_verify_token_files(docs, folder)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("token_output", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Token files are written to ``output_dir``; if it is omitted, they last only as long as the application. Long texts
    are not truncated, extra columns pass through until the last stage, and empty input produces empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        run_stage = partial(pack, folder=output_dir) if stage is pack else stage
        docs = materialize(run_stage(spark, docs, sf_dir))
    return docs
