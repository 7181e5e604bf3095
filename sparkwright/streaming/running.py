"""Running price moments, running tag counts and comment scores as Structured Streaming queries."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkwright.operators.classification import long_scores
from sparkwright.operators.prepare import LABELS
from sparkwright.operators.ranking import nonempty, tag_rows
from sparkwright.plans.comments import fit_classifiers
from sparkwright.plans.listings import parsed_prices
from sparkwright.sources.tables import read_table, table_path
from sparkwright.workspace import fresh_folder


def _source(spark: SparkSession, folder: str, glob: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _sink(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def _start(updates: DataFrame, checkpoint: str, output: str, once: bool) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_sink(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_price_moments(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep one running ``(n, mean, variance)`` row over listing files arriving in ``folder``.

    Every arriving row counts (no watermark or window, so nothing is dropped as late); prices are
    parsed as in the batch jobs. Spark keeps the running count, mean and sum of squared deviations in
    the state store and merges each batch into it.
    """
    schema = schema or spark.read.parquet(folder).schema
    values = parsed_prices(_source(spark, folder, glob, schema, max_files_per_trigger), keep=())
    updates = values.agg(
        F.count("price_value").cast("long").alias("n"),
        F.avg("price_value").alias("mean"),
        F.var_samp("price_value").alias("variance"),
    )
    return _start(updates, checkpoint, output, once)


def current_price_moments(spark: SparkSession, output: str) -> DataFrame:
    """The latest running row written by ``start_price_moments``."""
    rows = spark.read.parquet(output)
    return rows.orderBy(F.col("batch_id").desc()).limit(1).select("n", "mean", "variance")


def start_tag_counts(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    glob: str = "*.parquet",
    tags_col: str = "tags_lastfm",
    schema=None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Keep running occurrence counts per trimmed, non-empty tag over artist files arriving in ``folder``."""
    schema = schema or spark.read.parquet(folder).schema
    rows = _source(spark, folder, glob, schema, max_files_per_trigger)
    updates = (
        tag_rows(rows, tags_col, [])
        .where(nonempty("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).cast("long").alias("cnt"))
    )
    return _start(updates, checkpoint, output, once)


def current_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    """Latest count per tag across the batches written by ``start_tag_counts``."""
    rows = spark.read.parquet(output)
    return rows.groupBy("tag").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream one table, stored as one file or as a folder of files."""
    path = table_path(tables_dir, name)
    # Lists the files without reading them, so a table without rows has one too.
    first = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").first()
    if first and first[0].endswith(f"/{name}.parquet"):
        return tables_dir, f"{name}.parquet"
    return path, "*.parquet"


def start_comment_scoring(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    model_dir: str,
    glob: str = "*.parquet",
    schema=None,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> StreamingQuery:
    """Score comments arriving in ``folder`` with the classifiers saved under ``model_dir``.

    Appends ``(id, label, raw_score, probability, prediction)`` rows to ``output``. Spark's file sink lists
    the files of finished batches in a log, so after a restart with the same checkpoint no comment is lost or
    read twice from ``output``.
    """
    schema = schema or spark.read.parquet(folder).schema
    arriving = _source(spark, folder, glob, schema, max_files_per_trigger).select("id", "comment_text")
    scored = long_scores(PipelineModel.load(model_dir).transform(arriving), LABELS, labelled=False)
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def _run_on_table(spark: SparkSession, tables_dir: str, name: str, start, current) -> DataFrame:
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    folder, glob = _stream_source(spark, tables_dir, name)
    work = fresh_folder(spark, f"{name}-stream")
    query = start(spark, folder, f"{work}/checkpoint", f"{work}/output", glob=glob, schema=schema)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current(spark, f"{work}/output")


def listing_price_moments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running price count, mean and sample variance with the listings table read as a stream."""
    return _run_on_table(spark, tables_dir, "listings", start_price_moments, current_price_moments)


def lastfm_tag_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running tag occurrence counts with the artists table read as a stream."""
    return _run_on_table(spark, tables_dir, "artists", start_tag_counts, current_tag_counts)


def comment_scoring_stream(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the six-label classifier, then score the test comments as a stream with the saved model."""
    model_dir = model_dir or fresh_folder(spark, "comment-model")
    fit_classifiers(read_table(spark, tables_dir, "comments_train"), model_dir=model_dir)
    start = partial(start_comment_scoring, model_dir=model_dir)
    return _run_on_table(spark, tables_dir, "comments_test", start, lambda spark, output: spark.read.parquet(output))
