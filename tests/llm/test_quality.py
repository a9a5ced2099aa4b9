import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from classgauge.llm import quality, queries
from classgauge.llm.boosting import fit_forest
from classgauge.llm.tables import read_table
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import make_df, make_documents, generate_text, read_texts
from tests.support import assert_rows, get_physical_plan, to_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaé#  \n\t ", max_size=60), min_size=1, max_size=5))
def test_text_statistics_do_not_cross_document_boundaries(texts):
    counts = quality.compute_text_statistics(pa.array(texts))
    assert list(zip(*(counts[name] for name in quality.REPORTED_STATISTICS))) == [
        quality_counts(text)[:-1] for text in texts
    ]


def test_quality_verdicts_match_brute_force(spark, any_corpus):
    verdicts = queries.quality_verdicts(spark, any_corpus)
    assert "Exchange" not in get_physical_plan(verdicts)
    verdicts = verdicts.toArrow()
    expected = [
        (doc_id, *quality_counts(text)) for doc_id, text in read_texts(any_corpus)
    ]
    assert_rows(verdicts.drop_columns(["kept", "score"]), expected)
    assert (True, True) not in to_sorted_tuples(verdicts, "base_failed", "kept")


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    x0, x1, x2 = features.T
    labels = (np.sin(9 * x0) + x0 - x1 + np.cos(7 * x2) > 0).astype(float)
    unconstrained, constrained = (
        fit_forest(features, labels, np.array(constraints))
        for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.95
    perturbed = features + rng.random((3000, 3)) * [0.3, -0.3, 0]
    assert (
        unconstrained.probability(perturbed) < unconstrained.probability(features)
    ).any()
    assert (
        constrained.probability(perturbed) >= constrained.probability(features) - 1e-12
    ).all()


def test_model_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, large_sample
):
    docs = read_table(spark, large_sample, "documents")
    labels = read_table(spark, large_sample, "labels")
    model = quality.fit_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), max_rows=1000
    )
    scored_df = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id").withColumn(
        "v", quality.assess_quality(model)
    )
    y_true, y_pred, base_failed = np.array(
        to_sorted_tuples(scored_df.select("quality", "v.kept", "v.base_failed")), bool
    ).T
    assert (
        np.mean(y_pred[~base_failed] == y_true[~base_failed])
        > 0.99
        > 0.97
        > np.mean(y_true[~base_failed])
    )


def test_falls_back_to_base_rules_without_labels(spark):
    docs = make_df(
        spark, make_documents([generate_text(0, 49), generate_text(1, 50), None])
    )
    model = quality.fit_quality_model(docs, make_df(spark, [], "labels"))
    assert to_sorted_tuples(quality.filter_by_quality(docs, model), "doc_id") == [(1,)]
