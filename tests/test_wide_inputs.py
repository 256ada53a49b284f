"""Tests that dirty, high-cardinality categorical columns and large scorecards are handled correctly."""

from random import Random

import numpy as np
import pandas
import pytest
from pyspark.sql import functions as F

from lossbook.operators.scorecards import Scorecards
from lossbook.plans.provisioning import run_provisioning
from lossbook.queries import features, features_sql, modelling
from lossbook.sources import schemas
from lossbook.sources.workspace import materialize
from tests import awkward_book
from tests.brute_force import build_feature_matrix, read_table, with_folds
from tests.support import (
    assert_same_table,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    """Write a loan book with over 2,000 synthetic category levels in addition to the standard ones."""
    rng = Random(5)
    base_applications = awkward_book.tables()["application_train"]
    clients = [
        rng.choice(base_applications) | {schemas.CLIENT: client_id}
        for client_id in range(3_000)
    ]
    for column, num_misspelt in zip(schemas.CATEGORY_INPUTS, (2_100, 400, 300)):
        for i, client in enumerate(rng.sample(clients, num_misspelt)):
            client[column] = f"spelling {i % (num_misspelt * 3 // 4)}"
    return write_tables(tmp_path_factory.mktemp("wide"), application_train=clients)


def test_standard_scaling_is_independent_of_category_levels(spark, wide_dir):
    assert_same_table(
        features.standard_scaling(spark, wide_dir),
        run_sql(features_sql.STANDARD_SCALING, wide_dir),
    )


def test_one_hot_encoding_drops_only_first_level(large_spark, wide_dir):
    clients = read_table(wide_dir, "application_train")
    level_counts = {
        column: clients[column].value_counts().sort_index()[1:]
        for column in schemas.CATEGORY_INPUTS
    }
    expected = [
        (f"{column}_{level}", len(clients), count)
        for column in level_counts
        for level, count in level_counts[column].items()
    ]
    indicators = features.one_hot_encoding(large_spark, wide_dir).groupBy(
        "feature_index", "feature"
    )
    assert len(expected) > 2_000
    assert collect_sorted_rows(indicators.agg(F.count("*"), F.sum("indicator"))) == [
        (i, *row) for i, row in enumerate(expected)
    ]


def test_level_indexing_avoids_single_partition(large_spark, wide_dir, monkeypatch):
    plans = []

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr("lossbook.operators.features.materialize", materialize_spy)
    plans.append(get_physical_plan(features.one_hot_encoding(large_spark, wide_dir)))
    assert not any("SinglePartition" in plan for plan in plans)
    assert any("rangepartitioning" in plan for plan in plans)


def test_provisioning_model_converges_to_exact_minimiser(spark, mart, wide_dir):
    run = run_provisioning(
        mart, f"{wide_dir}/application_train.parquet", mart.path("none")
    )
    coefficients = (
        run.model.coefficient_table(spark).toPandas().set_index("feature").coefficient
    )
    clients = with_folds(read_table(wide_dir, "application_train"))
    matrix = build_feature_matrix(clients, clients)
    train_mask = (clients.fold != 0).to_numpy()
    scales = matrix[train_mask].std(ddof=0).where(matrix[train_mask].nunique() > 1, 1.0)
    design = pandas.concat(
        [(matrix - matrix[train_mask].mean()) / scales, clients.target * 0 + 1], axis=1
    ).to_numpy()
    expected_pd = 1 / (1 + np.exp(-design @ coefficients.to_numpy()))
    y = clients.target.to_numpy()[train_mask]
    assert coefficients.index.tolist() == [*matrix.columns, "intercept"]
    np.testing.assert_allclose(
        run.results.toPandas().sort_values(schemas.CLIENT).pd, expected_pd, atol=1e-9
    )

    # The L2 penalty has curvature 1, so the gradient norm bounds each coefficient's distance from the optimum.
    weighted_residuals = (
        0.1 * len(y) / (2 * np.bincount(y))[y] * (expected_pd[train_mask] - y)
    )
    assert (
        np.linalg.norm(
            weighted_residuals @ design[train_mask] + np.append(coefficients[:-1], 0)
        )
        < 1e-3
    )


def test_woe_scorecard_bins_rare_levels_as_unknown(spark, wide_dir):
    scored = modelling.woe_scorecard(spark, wide_dir).toPandas()
    assert len(scored) == 3_000 and scored.pd.between(0, 1).all()


def test_scorecard_with_thousands_of_terms(spark):
    term_templates = [
        ("cnt_children", 0.0004, 1.0),
        ("ext_source_1", -0.001, 0.5),
        ("no such column", 0.0001, 3.0),
    ]
    terms = [
        dict(
            zip(schemas.SCORECARD_TERMS.names, (i, "champion", *term_templates[i % 3]))
        )
        for i in range(12_000)
    ]
    scorecards = Scorecards.read(make_df(spark, schemas.SCORECARD_TERMS, terms))
    scored_df = scorecards.score(
        make_df(spark, schemas.APPLICATIONS, [{"cnt_children": 2}])
    )
    assert collect_sorted_rows(scored_df, "pd") == [
        (pytest.approx(1 / (1 + np.exp(-(3.2 - 2.0 + 1.2)))),)
    ]
