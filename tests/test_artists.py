"""Tag and ranking queries against plain SQL on DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkwright.plans import artists as A
from tests.conftest import duck, duck_rows, rows_of

CASES = [
    (A.split_tag_lists, A.SPLIT_TAG_LISTS_SQL),
    (A.trimmed_tag_rows, A.TRIMMED_TAG_ROWS_SQL),
    (A.lastfm_tag_counts, A.LASTFM_TAG_COUNTS_SQL),
    (A.listeners_by_country, A.LISTENERS_BY_COUNTRY_SQL),
    (A.distinct_artist_listeners, A.DISTINCT_ARTIST_LISTENERS_SQL),
    (A.nonempty_country_filter, A.NONEMPTY_COUNTRY_FILTER_SQL),
    (A.top_tags_semi_join, A.TOP_TAGS_SEMI_JOIN_SQL),
    (A.top_artists_by_listeners, A.TOP_ARTISTS_BY_LISTENERS_SQL),
    (A.top_artist_by_scrobbles, A.TOP_ARTIST_BY_SCROBBLES_SQL),
    (A.most_popular_lastfm_tag, A.MOST_POPULAR_LASTFM_TAG_SQL),
    (A.top_artists_of_top_tags, A.TOP_ARTISTS_OF_TOP_TAGS_SQL),
    (A.top_countries_by_listeners, A.TOP_COUNTRIES_BY_LISTENERS_SQL),
    (A.top_tags_per_country, A.TOP_TAGS_PER_COUNTRY_SQL),
    (A.related_lastfm_tags, A.RELATED_LASTFM_TAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert rows_of(job(spark, tables)) == duck_rows(duck(tables), sql)


def test_tag_edge_cases(spark, scratch_dir):
    rows = [("1", "rock; pop;;rock"), ("2", ""), ("3", None), ("4", " Rock\t;rock ")]
    spark.createDataFrame(rows, "mbid string, tags_lastfm string").withColumns(
        {
            "artist_lastfm": F.lit("a"),
            "listeners_lastfm": F.lit(1),
            "scrobbles_lastfm": F.lit(1),
            "country_lastfm": F.lit("x"),
        }
    ).write.parquet(f"{scratch_dir}/artists.parquet")
    counts = dict(rows_of(A.lastfm_tag_counts(spark, scratch_dir)))
    assert counts == {"rock": 3, "pop": 1, "Rock\t": 1}
    pieces = dict(rows_of(A.split_tag_lists(spark, scratch_dir)))
    assert pieces["1"] == ("rock", " pop", "", "rock") and pieces["2"] == ("",) and pieces["3"] is None


def test_top_artists_dedupes_pairs(spark, scratch_dir):
    rows = [
        ("1", "A", "x;y", 10),  # one artist with two top tags: one row
        ("2", "B", "x", 5),
        ("3", "B", "x", 7),  # same name, two listener counts: two rows
        ("4", "C", "z", 100),  # no top tag
    ]
    spark.createDataFrame(rows, "mbid string, artist_lastfm string, tags_lastfm string, listeners_lastfm int").write.parquet(
        f"{scratch_dir}/artists.parquet"
    )
    out = [r.artist for r in A.top_artists_of_top_tags(spark, scratch_dir, n_tags=2).collect()]
    assert out == ["A", "B", "B"]


def test_related_tags_with_one_very_common_tag(spark):
    # Tags made up for the test: every artist has "all", and each has one of ten others.
    rows = [(str(n), f"all; t{n % 10} ;all;") for n in range(2000)] + [("0", "all;extra"), ("0", "all;extra"), ("x", None), ("y", "alone")]
    got = A.related_tags(spark.createDataFrame(rows, "mbid string, tags_lastfm string").repartition(5), k=2)
    found = {(r.tag, r.rank): (r.related_tag, r.n_both, r.similarity) for r in got.collect()}
    assert found["all", 1] == ("t0", 200, 0.1) and found["all", 2] == ("t1", 200, 0.1)
    assert found["extra", 1] == ("t0", 1, 1 / 200) and found["extra", 2] == ("all", 1, 1 / 2000)
    assert found["t9", 1] == ("all", 200, 0.1) and ("t9", 2) not in found and ("alone", 1) not in found
