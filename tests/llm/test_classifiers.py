from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, table
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    evaluate_factorization_machine,
    score_quality,
)

# Synthetic languages. The second is written in two scripts, Latin and Cyrillic.
LANGUAGE_SYLLABLES = [
    ("aa", "ba ke li mo nu"),
    ("bb", "shy thr wh ough ck"),
    ("bb", "ша ко ми ру де"),
]


def create_language_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "lang string, text string"))


def create_labels_df(spark, rows):
    return add_conflicting_columns(table(spark, rows, "doc_id long, quality int"))


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (lang, generate_text(60, seed, syllables))
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "unlabelled"), ("cc", None), ("cc", "123 !?"), *[rows[0]] * 50]
    return fit_language_model(create_language_df(spark, rows), sample_per_language=60)


def test_identifies_language_of_unseen_text_in_either_script(spark, language_model):
    rows = [
        (doc_id, generate_text(30, 99, syllables).upper())
        for doc_id, (_, syllables) in enumerate(LANGUAGE_SYLLABLES)
    ]
    results = (
        identify_languages(create_documents_df(spark, rows), language_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in results] == ["aa", "bb", "bb"]
    # A single centroid averaged over both scripts could not score this high on either.
    assert min(row.score for row in results) > 0.8


def test_rejects_dissimilar_text_and_marks_text_without_letters_undetermined(
    spark, language_model
):
    rows = [
        *make_edge_case_rows(),
        (60, "12 ½ 🙂 _"),
        (61, "αβγ δεζ ηθι"),
        (62, generate_text(9, 0, LANGUAGE_SYLLABLES[0][1])),
    ]
    results = identify_languages(
        create_documents_df(spark, rows), language_model
    ).collect()
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert {row.doc_id for row in results if row.nearest == "und"} == {0, 1, 2, 60}
    assert {row.nearest for row in results} <= {"aa", "bb", "und"}
    predictions = {row.doc_id: (row.rejected, row.language) for row in results}
    assert predictions[61] == (True, "und") and predictions[62] == (False, "aa")


def test_language_id_handles_empty_inputs(spark, language_model):
    assert (
        identify_languages(create_documents_df(spark, []), language_model).collect()
        == []
    )
    empty_model = fit_language_model(create_language_df(spark, []))
    result_df = identify_languages(
        create_documents_df(spark, [(1, "text")]), empty_model
    )
    assert_same_rows(result_df, [(1, "und", 0.0, True, "und")])


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(20, 5))
    x = rng.normal(size=20)
    factors = parameters[:, 1:]
    pairwise_sum = sum(
        x[i] * x[j] * factors[i] @ factors[j] for i, j in combinations(range(20), 2)
    )
    assert evaluate_factorization_machine(parameters, x)[0] == pytest.approx(
        x @ parameters[:, 0] + pairwise_sum
    )


def test_quality_model_learns_nonlinear_feature_interaction(spark):
    # XOR labels: uppercase text is high quality on one site and low quality on the other.
    rows = [
        (n, generate_text(30, n).upper() if n % 2 else generate_text(30, n), n // 2 % 2)
        for n in range(800)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, site int")
    labels = [(n, n % 2 ^ site) for n, _, site in rows]
    model = fit_quality_model(
        docs_df, create_labels_df(spark, labels[:600]), ["site"], sample_labels=500
    )
    scores = dict(score_quality(docs_df, model).collect())
    assert all(round(scores[n]) == label for n, label in labels[600:])


def test_quality_model_handles_edge_cases_and_is_independent_of_partitioning(spark):
    low_quality_rows = [
        (n, generate_text(40, n).replace(" ", "$$$ ")) for n in range(100, 160)
    ]
    rows = (
        make_edge_case_rows()
        + low_quality_rows
        + [(n, generate_text(40, n)) for n in range(200, 260)]
    )
    labels = [(n, n // 100 - 1) for n in [*range(100, 150), *range(200, 250)]]
    labels = create_labels_df(
        spark, labels + [(0, 0), (4, 1), (4, 0), (5, None), (None, 1), (999, 1)]
    )
    docs_df = create_documents_df(spark, rows)
    model = fit_quality_model(docs_df, labels)
    single_partition_model = fit_quality_model(
        create_documents_df(spark, rows, 1), labels
    )
    assert np.array_equal(model.parameters, single_partition_model.parameters)

    scored_rows = collect_sorted_rows(score_quality(docs_df, model))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1]
    filtered_df = filter_by_quality_score(docs_df, model, 0.3).filter("doc_id >= 100")
    assert_same_rows(filtered_df, docs_df.filter("doc_id >= 200"))


def test_quality_model_handles_empty_inputs(spark):
    docs_df = table(
        spark, [(1, "text", None)], "doc_id long, text string, n_chars long"
    )
    model = fit_quality_model(docs_df, create_labels_df(spark, []), ["n_chars"])
    assert_same_rows(score_quality(docs_df, model), [(1, 0.5)])
    assert score_quality(docs_df.limit(0), model).collect() == []
