"""The command-line runner resolves jobs and writes their result to a new path."""

from __future__ import annotations

import pytest

from sparkwright.__main__ import main, resolve
from sparkwright.plans.artists import top_countries_by_listeners
from sparkwright.streaming.running import lastfm_tag_counts_stream


def test_resolve_jobs():
    assert resolve("artists.top_countries_by_listeners") is top_countries_by_listeners
    assert resolve("running.lastfm_tag_counts_stream") is lastfm_tag_counts_stream
    for bad in ["nothing", "artists._private", "artists.no_such_job"]:
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/countries"
    main(["artists.top_countries_by_listeners", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == top_countries_by_listeners(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["artists.top_countries_by_listeners", sf0001, "--out", out])
