"""Test splitting text into normalised words. All texts are synthetic."""

import re

from tests.llm.samples import create_test_df, edge_case_rows
from tests.support import plan_of
from tidystay.llm.words import extract_normalised_words


def test_splits_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x300), 0x2028, 0x212A, 0xFFFF, 0x1F600]
    rows = [
        *((code, f"{chr(code)}Ab{chr(code)}9{chr(code)}") for code in code_points),
        *edge_case_rows(),
    ]
    for text, words in (
        create_test_df(spark, rows)
        .select("text", extract_normalised_words("text"))
        .collect()
    ):
        assert words == re.findall(
            r"[0-9a-z\x80-\U0010FFFF]+", (text or "").encode().lower().decode()
        )


def test_regex_character_class_has_no_ranges(spark):
    plan = plan_of(spark.range(1).select(extract_normalised_words("id").alias("words")))
    (char_class,) = re.findall(r"\[\^(.*?)\]\+", plan)
    assert "-" not in char_class
