"""Test the factorisation machine against its definition and the classifier against held-out labels."""

import math
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import create_test_df, edge_case_rows, write_tables
from tests.support import collect_dicts, read_input_rows, collect_sorted_tuples
from tidystay.llm.corpus import is_held_out, read_table
from tidystay.llm.factorisation import FactorisationMachine
from tidystay.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tidystay.llm.queries import document_quality

LABEL_SCHEMA = "doc_id long, quality int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)) / 3)
    features = np.array([0, 2, 3, 7, 8])
    values = rng.random(5)
    pairs = combinations(zip(features, values, strict=True), 2)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
    )
    margin = 0.3 + model.weights[features] @ values + interactions
    assert model.chance(features, values) == pytest.approx(1 / (1 + math.exp(-margin)))


def test_factorisation_machine_learns_xor():
    cases = list(product((0, 1), repeat=2))
    rows = [(np.array([a, 2 + b]), np.ones(2, np.float32)) for a, b in cases]
    labels = [a != b for a, b in cases]
    model = FactorisationMachine.fit(rows, labels, 4)
    assert [model.chance(*row) for row in rows] == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_data, "labels")
    }
    result = collect_dicts(document_quality(spark, medium_data).orderBy("doc_id"))
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] == true_labels[row["doc_id"]] for row in held_out_rows]
        )
        > 0.97
    )

    flipped_quality = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, medium_data, "labels").withColumn(
        "quality", flipped_quality
    )
    documents_df = read_table(spark, medium_data, "documents").select("doc_id", "text")
    flipped_data_dir = write_tables(tmp_path, documents=documents_df, labels=labels_df)
    assert (
        collect_dicts(document_quality(spark, flipped_data_dir).orderBy("doc_id"))
        == result
    )


def test_saved_model_uses_metadata_and_scores_edge_cases(spark, out):
    schema = "doc_id long, text string, site string"
    rows = [(i, "The same text.", "good" if i % 2 else "bad") for i in range(20)]
    documents_df = create_test_df(
        spark,
        [*rows, *((doc_id, text, None) for doc_id, text in edge_case_rows())],
        schema,
    )
    labels = [
        *((i, i % 2) for i in range(20)),
        (0, 1),
        (1, None),
        (None, 1),
        (77, 0),
        (9006, 1),
    ]
    fit_quality_model(
        documents_df,
        create_test_df(spark, labels, LABEL_SCHEMA),
        max_rows=15,
        metadata=["site"],
    ).save(spark, out)
    model = QualityModel.load(spark, out)

    scores = collect_sorted_tuples(score_quality(documents_df, model))
    assert len(scores) == 20 + len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9000] == dict(scores)[9001]
    filtered_df = drop_low_quality(documents_df, model, 0.5)
    assert filtered_df.columns == documents_df.columns
    assert sorted(
        row.doc_id for row in filtered_df.filter("site IS NOT NULL").collect()
    ) == list(range(1, 20, 2))


def test_scores_default_to_one_half_without_labels(spark):
    documents_df = create_test_df(spark, [(1, "Some text."), (2, None)])
    model = fit_quality_model(
        documents_df, create_test_df(spark, [], LABEL_SCHEMA), metadata=[]
    )
    assert collect_sorted_tuples(score_quality(documents_df, model)) == [
        (1, 0.5),
        (2, 0.5),
    ]
