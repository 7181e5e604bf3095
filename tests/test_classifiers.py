"""The per-label classifiers: their settings, and the comparison of featurizers."""

from __future__ import annotations

import numpy as np
import pytest
from sparkwright.operators.prepare import LABELS
from sparkwright.plans import comments


def test_comparison_has_a_row_for_each_featurizer_and_label(spark, sf0001):
    rows = comments.featurizer_comparison(spark, sf0001).collect()
    assert {(r.featurizer, r.label) for r in rows} == {(f, c) for f in comments.FEATURIZERS for c in LABELS}
    assert len(rows) == 18 and len({r.n_scored for r in rows}) == 1
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows)
