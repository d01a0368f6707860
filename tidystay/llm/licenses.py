"""License detection using an exact set-similarity join, implemented with built-in Spark functions only.

Texts are split into overlapping blocks. When the words of blocks and templates are sorted by ascending corpus
frequency, a block can reach the required overlap only if it contains a word from the template's prefix. The join
therefore uses only prefix words as keys, and applies length and positional filters before computing the overlap
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The filters produce no false
negatives, and no text is shuffled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.license_templates import default_templates
from tidystay.llm.words import extract_normalised_words
from tidystay.operators.reshape import with_computed

# Templates are broadcast, so their total and per-template word counts are limited.
MAX_TOTAL_WORDS = 50_000
MAX_TEMPLATE_WORDS = 500


def scan_licenses(
    documents: DataFrame, templates: DataFrame | None = None, threshold: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` (sorted by position) for each document.

    ``templates`` has columns ``label``, ``text`` and ``is_phrase``; ASCII case and punctuation are ignored. Blocks are
    twice as long as the longest template and overlap by half, so any template-length passage fits within one block.
    A block matches a template if it contains at least ``threshold`` of the template's distinct words. A phrase must
    appear in full as consecutive words, and matches once per occurrence. Each match has ``start`` (the zero-based word
    offset of the block or phrase), ``label``, ``is_phrase`` and ``containment``. Containment is asymmetric: a notice
    that adds a word to another notice's text matches both templates.

    Null or empty texts have no words and no matches, and long texts are not truncated. Documents with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Templates with no label or no words are
    ignored, duplicate templates count once, and a null ``is_phrase`` is treated as false. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokenised_templates = _tokenise_templates(
        default_templates(documents.sparkSession) if templates is None else templates
    )
    total_words, max_words = (
        tokenised_templates.agg(F.sum(F.size("wording")), F.max(F.size("wording")))
        .na.fill(1)
        .first()
    )
    if total_words > MAX_TOTAL_WORDS or max_words > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_WORDS} words each and {MAX_TOTAL_WORDS} in all"
        )

    texts = deduplicate_by_key(documents.select("doc_id", "text")).select(
        "doc_id", extract_normalised_words("text").alias("words")
    )
    sorted_vocabulary = _vocabulary_by_frequency(texts, tokenised_templates)
    prefixes = _template_prefixes(tokenised_templates, sorted_vocabulary, threshold)
    prefix_words = prefixes.agg(F.collect_set("prefix_word")).first()[0]

    sorted_words = F.when(
        F.exists("block", lambda word: word.isin(prefix_words)),
        F.array_intersect(sorted_vocabulary, "block"),
    )
    blocks = _blocks(texts, max_words, prefix_words).withColumn(
        "block_words", sorted_words
    )
    probes = blocks.select(
        "*", F.posexplode_outer("block_words").alias("block_place", "word")
    )

    block_size = F.size("block_words")
    min_overlap = F.col("needed")
    max_overlap = F.least(
        block_size - F.col("block_place"),
        F.size("template_words") - F.col("template_place"),
    )
    is_candidate = (
        (F.col("word") == F.col("prefix_word"))
        & (block_size >= min_overlap)
        & (max_overlap >= min_overlap)
    )
    return (
        probes.join(F.broadcast(prefixes), is_candidate, "left")
        .filter(F.col("label").isNotNull() | (F.col("block_start") == 0))
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(_verify_candidate_matches(max_words)))
            ).alias("matches")
        )
    )


def _tokenise_templates(templates: DataFrame) -> DataFrame:
    is_phrase = F.coalesce("is_phrase", F.lit(False)).alias("is_phrase")
    tokenised = templates.select(
        "label", is_phrase, extract_normalised_words("text").alias("wording")
    ).distinct()
    return tokenised.filter(F.col("label").isNotNull() & (F.size("wording") > 0))


def _vocabulary_by_frequency(texts: DataFrame, templates: DataFrame) -> Column:
    """Return the template vocabulary by ascending corpus frequency. Other words cannot contribute to an overlap."""
    vocabulary = (
        templates.select(F.explode("wording").alias("word"))
        .agg(F.collect_set("word"))
        .first()[0]
    )
    occurrences = texts.select(F.explode_outer("words").alias("word")).filter(
        F.col("word").isin(vocabulary)
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return F.lit(sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))).cast(
        "array<string>"
    )


def _template_prefixes(
    templates: DataFrame, sorted_vocabulary: Column, threshold: float
) -> DataFrame:
    """Explode each template into its prefix (rarest) words. A block with the ``needed`` overlap must contain one."""
    size = F.size("template_words")
    min_overlap = F.when(F.col("is_phrase"), size).otherwise(
        F.ceil(size * F.lit(Decimal(str(threshold)))).cast("int")
    )
    ordered = with_computed(
        templates, template_words=F.array_intersect(sorted_vocabulary, "wording")
    )
    prefix = F.posexplode(F.slice("template_words", 1, size - min_overlap + 1)).alias(
        "template_place", "prefix_word"
    )
    return ordered.select("*", min_overlap.alias("needed"), prefix)


def _blocks(texts: DataFrame, stride: int, telling: list[str]) -> DataFrame:
    """Split texts into overlapping blocks of ``2 * stride`` words, starting every ``stride`` words.

    Only blocks containing one of the prefix words in ``telling`` are emitted, since no others can match in the join.
    The first block of each text is always included, even if empty, so that every document appears in the result.
    """

    def get_block_starts(word: Column, position: Column) -> Column:
        last_start = position - position % stride
        return F.when(
            word.isin(telling),
            F.array(F.greatest(last_start - stride, F.lit(0)), last_start),
        )

    def build_block(start: Column) -> Column:
        return F.struct(
            start.alias("block_start"),
            F.slice("words", start + 1, 2 * stride).alias("block"),
        )

    first_start = F.array(F.lit(0))
    candidate_starts = F.flatten(
        F.array_compact(F.transform("words", get_block_starts))
    )
    has_prefix_word = F.arrays_overlap("words", F.lit(telling).cast("array<string>"))
    starts = F.when(
        has_prefix_word, F.array_union(first_start, candidate_starts)
    ).otherwise(first_start)
    with_word_count = texts.withColumn("n_words", F.size("words").cast("long"))
    return with_word_count.select(
        "doc_id", "n_words", F.inline(F.transform(starts, build_block))
    )


def _verify_candidate_matches(stride: int) -> Column:
    """Return the matches of a candidate pair, or null. A pair joined on several words counts only for the first.

    Phrases must start in the first half of a block, because the next block covers the second half.
    """
    common_words = F.array_intersect("template_words", "block_words")
    is_match = (F.get(common_words, 0) == F.col("word")) & (
        F.size(common_words) >= F.col("needed")
    )
    phrase_offsets = F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, F.size("wording"))
        == F.col("wording"),
    )
    offsets = F.when(F.col("is_phrase"), phrase_offsets).otherwise(F.array(F.lit(0)))
    containment = (F.size(common_words) / F.size("template_words")).alias("containment")

    def build_match(offset: Column) -> Column:
        return F.struct(
            (F.col("block_start") + offset).cast("long").alias("start"),
            "label",
            "is_phrase",
            containment,
        )

    return F.when(is_match, F.transform(offsets, build_match))
