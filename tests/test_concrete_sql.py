"""Least-squares queries against the same normal equations solved in plain SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from sparkwright.plans import concrete as K
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (K.split_features_label, K.SPLIT_FEATURES_LABEL_SQL),
    (K.concrete_row_validation, K.CONCRETE_ROW_VALIDATION_SQL),
    (K.concrete_ols_weights, K.CONCRETE_OLS_WEIGHTS_SQL),
    (K.concrete_ols_predictions, K.CONCRETE_OLS_PREDICTIONS_SQL),
    (K.concrete_training_mae, K.CONCRETE_TRAINING_MAE_SQL),
    (K.concrete_holdout_mae, K.CONCRETE_HOLDOUT_MAE_SQL),
    (K.concrete_kfold_mae, K.CONCRETE_KFOLD_MAE_SQL),
    (K.predictions_csv_write, K.PREDICTIONS_CSV_WRITE_SQL),
    (K.concrete_strength_regression_job, K.CONCRETE_STRENGTH_REGRESSION_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables), 6) == duck_rows(duck(tables), sql, 6)
