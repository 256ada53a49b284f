"""Test the fitted models against a single-machine reference solver, against MLlib, and on holdout data."""

import logging

import numpy as np
import pandas
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.models.logistic import FitRequest, fit_logistic
from lossbook.models.pd_model import PdModel
from lossbook.models.woe_scorecard import WoeScorecard
from lossbook.operators.features import Features
from lossbook.queries import modelling
from lossbook.queries.history_sql import BEHAVIOURAL_FEATURES
from lossbook.sources.inputs import MissingInputError
from lossbook.sources.schemas import APPLICATIONS, CATEGORY_INPUTS, CLIENT
from tests import awkward_book
from tests.brute_force import (
    ReferenceLogisticRegression,
    auc,
    build_feature_matrix,
    read_table,
    fit_predict_pd,
    with_folds,
)
from tests.support import make_df, run_sql, write_tables


@pytest.fixture(scope="module")
def clients(awkward_dir) -> pandas.DataFrame:
    return with_folds(read_table(awkward_dir, "application_train"))


@pytest.fixture(scope="module")
def matrix(clients) -> pandas.DataFrame:
    return build_feature_matrix(clients, clients)


@pytest.fixture(scope="module")
def exact(clients, matrix) -> ReferenceLogisticRegression:
    return ReferenceLogisticRegression(
        matrix[clients.fold != 0], clients.target[clients.fold != 0]
    )


@pytest.fixture(scope="module")
def large_sample(large_sample_dir) -> pandas.DataFrame:
    clients = with_folds(read_table(large_sample_dir, "application_train"))
    return clients.assign(pd=fit_predict_pd(clients))


def collect_by_client(df: DataFrame) -> pandas.DataFrame:
    return df.toPandas().set_index(CLIENT).sort_index()


def assert_close(actual: pandas.Series, expected: pandas.Series) -> None:
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_coefficients_and_scaling_match_reference(spark, awkward_dir, exact):
    fitted = modelling.pd_model_fit(spark, awkward_dir).toPandas().set_index("feature")
    assert_close(fitted.coefficient, exact.coefficients)
    assert_close(fitted.train_mean.drop("intercept"), exact.means)
    assert_close(fitted.train_scale.drop("intercept"), exact.scales)


def test_train_and_test_scores_match_reference(
    large_spark, awkward_dir, clients, matrix, exact
):
    scored = collect_by_client(modelling.pd_model_score(large_spark, awkward_dir))
    assert_close(scored.pd, exact.pd(matrix))
    assert (scored.split_name == "test").equals(clients.fold == 0)
    assert scored.score.equals(300 + 550 * (1 - scored.pd))


def test_new_applications_use_saved_model_preprocessing(
    spark, awkward_dir, clients, exact
):
    feed = read_table(awkward_dir, "application_feed").sort_values(
        ["sent_at", "message_id"]
    )
    latest = feed.drop_duplicates(CLIENT, keep="last").set_index(CLIENT).sort_index()
    unknown_counts = sum(
        latest[name].notna() & ~latest[name].isin(clients[name])
        for name in CATEGORY_INPUTS
    )
    scored = collect_by_client(modelling.score_new_applications(spark, awkward_dir))
    assert_close(scored.pd, exact.pd(build_feature_matrix(latest, clients)))
    assert scored.message_id.equals(latest.message_id)
    assert (
        scored.unknown_levels.tolist() == unknown_counts.tolist()
        and unknown_counts.max() == 2
    )


def test_cross_validation_matches_reference(spark, awkward_dir, clients, matrix):
    trials = (
        modelling.pd_model_tuning(spark, awkward_dir)
        .toPandas()
        .sort_values("loss_factor")
    )
    assert trials.loss_factor.tolist() == [0.001, 0.01, 0.1, 1, 10]
    assert trials.index[trials.is_best].tolist() == [trials.mean_auc.idxmax()]
    for trial in trials.itertuples():
        fold_metrics = []
        for is_holdout in (clients.fold == fold for fold in range(5)):
            pd = ReferenceLogisticRegression(
                matrix[~is_holdout], clients.target[~is_holdout], trial.loss_factor
            ).pd(matrix[is_holdout])
            labels = clients.target[is_holdout]
            fold_metrics.append(
                (auc(pd.round(10), labels), ((pd - labels) ** 2).mean())
            )
        assert (trial.mean_auc, trial.mean_brier) == pytest.approx(
            np.mean(fold_metrics, axis=0), abs=1e-4
        )


def test_large_segments_get_their_own_model(spark, awkward_dir, clients, matrix, exact):
    expected = exact.pd(matrix)
    has_own_model = pandas.Series(False, clients.index)
    for _, segment in clients.groupby("name_income_type"):
        if np.bincount(segment.target[segment.fold != 0], minlength=2).min() >= 30:
            expected[segment.index], has_own_model[segment.index] = (
                fit_predict_pd(segment, matrix.loc[segment.index]),
                True,
            )
    scored = collect_by_client(modelling.segment_pd_models(spark, awkward_dir))
    assert has_own_model.nunique() == 2 and scored.own_model.equals(has_own_model)
    assert_close(scored.pd, expected)


def test_behavioural_model_uses_payment_history_features(
    spark, awkward_dir, clients, matrix, exact, caplog
):
    caplog.set_level(logging.INFO, "lossbook")
    history = (
        run_sql(BEHAVIOURAL_FEATURES, awkward_dir)
        .to_pandas()
        .set_index(CLIENT)
        .fillna(0)
    )
    extended_matrix = matrix.assign(
        late_share=history.late_share,
        log_max_dpd=np.log1p(history.max_dpd),
        log_loans=np.log1p(history.num_loans),
    )
    scored = collect_by_client(modelling.behavioural_pd_model(spark, awkward_dir))
    for name in ("late_share", "log_max_dpd", "log_loans"):
        assert_close(scored[name], extended_matrix[name])
    assert_close(scored.pd, fit_predict_pd(clients, extended_matrix))

    is_holdout = clients.fold == 0
    logged_aucs = {
        record.args[0]: record.args[1]
        for record in caplog.records
        if "AUC" in record.msg
    }
    assert logged_aucs == {
        "with payment history": pytest.approx(
            auc(scored.pd[is_holdout], clients.target[is_holdout])
        ),
        "without payment history": pytest.approx(
            auc(exact.pd(matrix)[is_holdout].round(10), clients.target[is_holdout])
        ),
    }


def test_challenger_is_calibrated_with_auc_comparable_to_logistic_model(
    spark, large_sample_dir, large_sample
):
    scored = collect_by_client(modelling.challenger_pd_model(spark, large_sample_dir))
    is_holdout = large_sample.fold == 0
    assert scored.pd.between(0, 1).all()
    assert scored.pd[~is_holdout].mean() == pytest.approx(
        scored.target[~is_holdout].mean(), abs=0.005
    )
    labels = scored.target[is_holdout]
    assert (
        auc(scored.pd[is_holdout], labels)
        > auc(large_sample.pd[is_holdout], labels) - 0.02
    )


def test_woe_scorecard_auc_is_comparable_to_logistic_model(
    spark, large_sample_dir, large_sample
):
    scored = collect_by_client(modelling.woe_scorecard(spark, large_sample_dir))
    is_holdout = large_sample.fold == 0
    labels = scored.target[is_holdout]
    assert (
        auc(-scored.points[is_holdout], labels)
        > auc(large_sample.pd[is_holdout], labels) - 0.02
    )
    assert scored.pd[is_holdout].mean() == pytest.approx(labels.mean(), abs=0.01)
    assert_close((1 - scored.pd) / scored.pd, 50 * 2 ** ((scored.points - 600) / 40))


def test_scorecard_bins_are_monotonic_and_cover_all_training_clients(
    spark, awkward_dir, clients
):
    points_table = (
        modelling.woe_scorecard_points(spark, awkward_dir)
        .toPandas()
        .query("feature != '(base)'")
    )
    assert "ext_source_2" in set(points_table.feature)
    for _, bins in points_table.sort_values("bin").groupby("feature"):
        assert bins.goods.sum() + bins.bads.sum() == (clients.fold != 0).sum()
        ordered_woe = bins.query("bin > 0 and bin_label != 'no job'").woe
        assert (
            ordered_woe.is_monotonic_increasing or ordered_woe.is_monotonic_decreasing
        )
        assert bins.sort_values("woe").points.is_monotonic_increasing


def test_unemployed_clients_get_separate_bin_and_points(spark):
    defaults_per_100 = {-3_000: 5, -1_000: 15, -100: 40, 365_243: 8, None: 20}
    samples = [
        (days, int(i < defaults))
        for days, defaults in defaults_per_100.items()
        for i in range(100)
    ]
    clients = [{"days_employed": days, "target": target} for days, target in samples]
    train_df = make_df(spark, APPLICATIONS, clients)
    scorecard = WoeScorecard.train(train_df)
    bins_by_label = {
        row.bin_label: row for row in scorecard.points_table(spark).collect()
    }
    assert [(label, row.bads) for label, row in bins_by_label.items()][1:] == [
        ("missing", 20),
        ("over -inf up to -3000.0", 5),
        ("over -3000.0 up to -1000.0", 15),
        ("over -1000.0 up to 0.0", 40),
        ("no job", 8),
    ]
    assert bins_by_label["no job"].woe == pytest.approx(np.log(92.5 / 8.5 * 88 / 412))
    points = dict(scorecard.score(train_df).select("days_employed", "points").collect())
    assert points[365_243] == scorecard.base_points + bins_by_label["no job"].points
    assert (
        points[-3_000] > points[365_243] > points[-1_000] > points[None] > points[-100]
    )


def test_solver_matches_mllib_on_separable_classes_with_outlier(spark):
    df = spark.range(200).selectExpr(
        "int(id >= 170) AS target", "id AS a", "if(id = 3, 1e9, sin(id)) AS b"
    )
    features = Features({name: F.col(name) for name in "ab"})
    (fit,) = fit_logistic(df, features, F.lit(0), [FitRequest([0], loss_factor=10.0)])
    scaled_cols = [
        (F.col(name) - mean) / scale
        for name, mean, scale in zip("ab", fit.means, fit.scales)
    ]
    weighted_df = df.withColumns(
        {
            "x": array_to_vector(F.array(*scaled_cols)),
            "w": F.expr("100D / if(target = 1, 30, 170)"),
        }
    )
    estimator = LogisticRegression(
        featuresCol="x",
        labelCol="target",
        weightCol="w",
        standardization=False,
        tol=1e-12,
    )
    model = estimator.setRegParam(1 / (10.0 * 200)).fit(weighted_df.coalesce(1))
    assert [*fit.coefficients, fit.intercept] == pytest.approx(
        [*model.coefficients, model.intercept], abs=1e-4
    )


def test_all_null_feature_gets_zero_coefficient(spark, tmp_path):
    applications = [
        row | {"amt_income_total": None}
        for row in awkward_book.tables()["application_train"]
    ]
    fitted = modelling.pd_model_fit(
        spark, write_tables(tmp_path, application_train=applications)
    ).toPandas()
    assert fitted.set_index("feature").coefficient[
        ["amt_income_total", "credit_income_ratio"]
    ].tolist() == [0, 0]


def test_training_without_positive_class_raises(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        application_train=[{CLIENT: client_id, "target": 0} for client_id in range(9)],
    )
    with pytest.raises(ValueError, match="no training client has target 1"):
        modelling.pd_model_fit(spark, data_dir)


def test_loading_missing_model_raises(mart):
    with pytest.raises(MissingInputError, match="No model"):
        PdModel.load(mart.spark, mart.model_location)
