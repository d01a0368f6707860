"""Queries that run each operator on the full tables in a data directory and return one summary row per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.llm.corpus import is_held_out, read_documents, read_table
from tidystay.llm.decontamination import compute_benchmark_overlap
from tidystay.llm.embedding_duplicates import cluster_embeddings
from tidystay.llm.language import identify_language, build_language_prototypes
from tidystay.llm.licenses import scan_licenses
from tidystay.llm.mixing import plan_mix
from tidystay.llm.near_duplicates import cluster_near_duplicates
from tidystay.llm.quality import QualityModel, fit_quality_model, score_quality
from tidystay.llm.repeats import remove_repeats
from tidystay.llm.token_counts import count_tokens
from tidystay.llm.token_files import read_token_files, write_token_files
from tidystay.sources.scratch import create_temp_folder

# End-of-document token id, weights assigned to sources round-robin, and minimum score of a high-quality document.
EOS_TOKEN_ID = 2
WEIGHT_CYCLE = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by their five-word shingles and mark the first of each cluster as kept.

    ``threshold`` is the minimum Jaccard similarity required to link two documents.
    """
    return cluster_near_duplicates(read_documents(spark, data_dir), threshold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 13-grams and the benchmark items matched."""
    return compute_benchmark_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    return write_and_verify_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_file
    )


def source_mix(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return the number of words sampled from each document, weighting the ordered sources 1, 2, 3 round-robin.

    ``budget`` is the mix size as a fraction of the corpus. Each document is sampled at most ``max_epochs`` times.
    """
    plan = plan_mix(read_documents(spark, data_dir), WEIGHT_CYCLE, [budget], max_epochs)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_licenses(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Label each document with the licences it mentions or quotes.

    The base columns cover exact phrase matches for four licences. ``labels`` also includes licences whose notice has
    a word containment of at least ``threshold`` in a block of the text. ``score`` is the maximum containment.
    """
    scanned = scan_licenses(read_documents(spark, data_dir), threshold=threshold)
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_phrase"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_distinct_labels("base.label").alias("base_labels"),
        _concat_distinct_labels("matches.label").alias("labels"),
        F.zeroifnull(F.array_max("matches.containment")).alias("score"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes and summarise the result for each document."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build language prototypes from the 80% training split and predict the language of every document."""
    documents = read_documents(spark, data_dir)
    predicted = identify_language(
        documents, build_language_prototypes(documents.filter(~is_held_out()))
    )
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each document's token count and the number of characters that fit within ``limit`` tokens.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    return count_tokens(read_documents(spark, data_dir), limit, tokenizer_file)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the 80% training split and score every document."""
    scores = score_quality(
        read_documents(spark, data_dir), train_quality_classifier(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate embeddings and mark the first of each cluster as kept.

    ``threshold`` is the minimum cosine similarity required to link two vectors.
    """
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold)


JOBS = (
    near_duplicate_documents,
    benchmark_contamination,
    packed_tokens,
    source_mix,
    document_licenses,
    repeated_passages,
    document_languages,
    document_token_counts,
    document_quality,
    near_duplicate_embeddings,
)


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_documents(spark, data_dir), labels)


def write_and_verify_token_files(
    documents: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files to ``folder`` (temporary by default), then read them back and summarise each document."""
    spark = documents.sparkSession
    folder = folder or create_temp_folder(spark)
    write_token_files(documents, folder, EOS_TOKEN_ID, tokenizer_file)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _concat_distinct_labels(labels: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
