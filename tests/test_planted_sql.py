"""Planted-point queries, including the gradient-descent fits, against plain SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from sparkwright.plans import planted as P
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (P.assemble_planted_features, P.ASSEMBLE_PLANTED_FEATURES_SQL),
    (P.planted_feature_means, P.PLANTED_FEATURE_MEANS_SQL),
    (P.planted_dot_product, P.PLANTED_DOT_PRODUCT_SQL),
    (P.planted_sigmoid_scores, P.PLANTED_SIGMOID_SCORES_SQL),
    (P.planted_linear_predict, P.PLANTED_LINEAR_PREDICT_SQL),
    (P.planted_logistic_predict, P.PLANTED_LOGISTIC_PREDICT_SQL),
    (P.model_sql_function, P.MODEL_SQL_FUNCTION_SQL),
    (P.linear_gd_estimator_fit, P.LINEAR_GD_ESTIMATOR_FIT_SQL),
    (P.logistic_gd_estimator_fit, P.LOGISTIC_GD_ESTIMATOR_FIT_SQL),
    (P.gd_estimator_save_load, P.LINEAR_GD_100_STEPS_SQL),
    (P.gd_model_save_load, P.LOGISTIC_GD_ESTIMATOR_FIT_SQL),
    (P.linear_gd_saved_model_roundtrip, P.LINEAR_GD_ROUNDTRIP_PREDICTIONS_SQL),
    (P.logistic_gd_saved_model_roundtrip, P.LOGISTIC_GD_ROUNDTRIP_PROBABILITIES_SQL),
    (P.gd_estimator_in_chain, P.GD_ESTIMATOR_IN_CHAIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables), 6) == duck_rows(duck(tables), sql, 6)
