"""Test that source mixes meet their targets, respect the epoch cap, nest across budgets and are deterministic."""

from collections import Counter

import pytest

from tests.llm.samples import create_test_df, edge_case_rows
from tests.support import collect_dicts, collect_sorted_tuples
from tidystay.llm import mixing
from tidystay.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, text string, source string"


def make_corpus(**counts_by_source):
    sources = [
        None if name == "null" else name
        for name, count in counts_by_source.items()
        for _ in range(count)
    ]
    return [
        (doc_id, "word " * (5 + 10 * (doc_id % 2)), source)
        for doc_id, source in enumerate(sources)
    ]


def count_sampled_words(plan):
    word_counts = Counter()
    for row in plan:
        word_counts[row["source"]] += row["copies"] * row["size"]
    return word_counts


def test_excess_is_redistributed_and_samples_nest_across_budgets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "HISTOGRAM_BITS", 4)
    rows = make_corpus(Z=700, a=100, b=10, é=150, null=40)
    plans = collect_dicts(
        plan_mix(create_test_df(spark, rows, SCHEMA), (1, 2, 3), [0.09, 1.0]).orderBy(
            "doc_id"
        )
    )
    small_plan, full_plan = (
        [row for row in plans if row["budget"] == budget] for budget in (0.09, 1.0)
    )

    for plan, targets in [
        (small_plan, {"Z": 100, "a": 200, "b": 300, "é": 100, None: 200}),
        (full_plan, {"Z": 2750, "a": 3000, "b": 300, "é": 2750, None: 1200}),
    ]:
        assert len(plan) == len(rows)
        assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
        assert count_sampled_words(plan) == pytest.approx(targets, abs=7.5)
    assert all(
        small["copies"] <= full["copies"] <= 3
        for small, full in zip(small_plan, full_plan, strict=True)
    )
    assert {row["copies"] for row in full_plan if row["source"] == "é"} == {1, 2}


def test_mix_matches_plan_regardless_of_row_order(spark):
    rows = [
        *make_corpus(web=40, code=40, other=10),
        *((doc_id, text, None) for doc_id, text in edge_case_rows()),
    ]
    weights = {"web": 1, "code": 0.02, None: 1}
    plan = collect_dicts(plan_mix(create_test_df(spark, rows, SCHEMA), weights, [0.5]))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert (count_sampled_words(plan)["web"], count_sampled_words(plan)["other"]) == (
        3 * 400,
        0,
    )

    documents = create_test_df(spark, reversed(rows), SCHEMA)
    result = mix_sources(documents, weights, 0.5)
    assert result.columns == documents.columns
    expected = Counter(
        (row["doc_id"], "extra") for row in plan for _ in range(row["copies"])
    )
    assert Counter(collect_sorted_tuples(result.select("doc_id", "copies"))) == expected


def test_sources_without_words_are_not_sampled(spark):
    plan = plan_mix(
        create_test_df(spark, [(1, None, "a"), (2, " ", None)], SCHEMA), (1,)
    )
    assert collect_sorted_tuples(plan) == [
        (1, "a", 1.0, 0, 0, 0.0, 0),
        (2, None, 1.0, 0, 0, 0.0, 0),
    ]
