"""Comment preparation and token queries against plain SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from sparkwright.plans import comments as C
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (C.cast_comment_labels, C.CAST_COMMENT_LABELS_SQL),
    (C.comment_label_join, C.COMMENT_LABEL_JOIN_SQL),
    (C.scored_test_rows, C.SCORED_TEST_ROWS_SQL),
    (C.label_columns_by_name, C.LABEL_COLUMNS_BY_NAME_SQL),
    (C.describe_label_columns, C.DESCRIBE_LABEL_COLUMNS_SQL),
    (C.comment_table_shapes, C.COMMENT_TABLE_SHAPES_SQL),
    (C.comment_tokens, C.COMMENT_TOKENS_SQL),
    (C.comment_filtered_tokens, C.COMMENT_FILTERED_TOKENS_SQL),
    (C.token_hash_buckets, C.TOKEN_HASH_BUCKETS_SQL),
    (C.comment_hashed_term_counts, C.COMMENT_HASHED_TERM_COUNTS_SQL),
    (C.comment_idf_weights, C.COMMENT_IDF_WEIGHTS_SQL),
    (C.comment_tfidf_vectors, C.COMMENT_TFIDF_VECTORS_SQL),
    (C.tfidf_features_train_to_test, C.TFIDF_FEATURES_TRAIN_TO_TEST_SQL),
    (C.label_indicator_words, C.LABEL_INDICATOR_WORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables)) == duck_rows(duck(tables), sql)


def test_scored_rows_edge_cases(spark):
    from sparkwright.operators.prepare import LABELS, cast_labels, scored_rows

    # Made-up comment ids and labels for the test.
    texts = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y"), ("d", "z"), ("e", "w"), ("A", "v")], "id string, comment_text string")
    rest = ["0"] * 5
    labels = spark.createDataFrame(
        [("a", "-1", *rest), ("b", " 1 ", *rest), ("c", "x", *rest), ("d", "1.0", *rest), ("e", "0", "oops", "0", "0", "0", "0"), ("f", "1", *rest)],
        "id string, " + ", ".join(f"{c} string" for c in LABELS),
    )
    got = {r.id: r for r in scored_rows(texts, labels).collect()}
    assert set(got) == {"b", "e"}
    assert got["b"].toxic == 1 and got["b"].comment_text is None
    assert got["e"].severe_toxic is None and got["e"].toxic == 0
    casted = cast_labels(labels).where("id = 'd'").first()
    assert casted.toxic is None and casted.obscene == 0
