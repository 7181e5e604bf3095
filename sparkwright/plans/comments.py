"""Six-label toxic-comment classification and the text features behind it.

Tables: ``comments_train`` (id, comment_text, six labels as text), ``comments_test`` (id,
comment_text) and ``comment_labels`` (id, six labels as text, '-1' for unscored rows). The held-out
set is the test comments inner-joined to their labels, unscored rows dropped. Features are fitted on
the training comments only and applied unchanged to the held-out comments; one L2 logistic model per
label is trained on the shared features, and each is evaluated by ROC AUC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.operators.classification import fit_per_label, long_scores, score_columns
from sparkwright.operators.evaluation import auc_per_label, prediction_summary
from sparkwright.operators.prepare import (
    LABELS,
    cast_labels,
    columns_containing,
    describe_text_columns,
    label_join,
    scored_rows,
)
from sparkwright.operators.text import (
    fit_features,
    sparse_entries,
    spread,
    tfidf_pipeline,
    token_buckets,
    token_stages,
    word2vec_pipeline,
)
from sparkwright.functions.parsing import DECIMAL_LITERAL, INT_LITERAL
from sparkwright.sources.csv import multiline_csv_scan
from sparkwright.sources.tables import read_table
from sparkwright.workspace import fresh_folder

# The three featurizers compared by the classifier jobs.
FEATURIZERS = ("tfidf_100", "tfidf_1000", "word2vec_200")

# Below this many training rows, a partition costs an optimiser step more than it saves.
ROWS_WORTH_A_PARTITION = 2_500


@dataclass(frozen=True)
class Comments:
    """The three comment tables, all columns as text."""

    train: DataFrame
    test: DataFrame
    labels: DataFrame

    @property
    def scored(self) -> DataFrame:
        """Held-out rows: test comments with integer labels, unscored rows dropped."""
        return scored_rows(self.test, self.labels)


def comments(spark: SparkSession, tables_dir: str) -> Comments:
    return Comments(
        read_table(spark, tables_dir, "comments_train"),
        read_table(spark, tables_dir, "comments_test"),
        read_table(spark, tables_dir, "comment_labels"),
    )


def comments_from_csv(spark: SparkSession, train_path: str, test_path: str, labels_path: str) -> Comments:
    """The three tables from headed, quoted, multi-line CSV files, all columns as text."""
    return Comments(
        multiline_csv_scan(spark, train_path),
        multiline_csv_scan(spark, test_path),
        multiline_csv_scan(spark, labels_path),
    )


def featurizer(name: str) -> Pipeline:
    """The feature pipeline named ``tfidf_<buckets>`` or ``word2vec_<dimensions>``."""
    kind, size = name.rsplit("_", 1)
    if kind == "tfidf":
        return tfidf_pipeline(int(size))
    if kind == "word2vec":
        return word2vec_pipeline(vector_size=int(size))
    raise ValueError(f"unknown featurizer {name!r}")


# --- preparation queries ------------------------------------------------------------------------


def cast_comment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ids with the six labels as integers (NULL where not an integer literal)."""
    return cast_labels(comments(spark, tables_dir).train.select("id", *LABELS))


def _braces(pattern: str) -> str:
    return pattern.replace("{", "{{").replace("}", "}}")


_INT = "TRY_CAST(regexp_extract({c}, '" + _braces(INT_LITERAL) + "', 1) AS INTEGER)"
CAST_COMMENT_LABELS_SQL = (
    "SELECT id, " + ", ".join(_INT.format(c=c) + f" AS {c}" for c in LABELS) + " FROM comments_train"
)


def comment_label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test comments with their label rows (labels as stored text, unscored rows included)."""
    c = comments(spark, tables_dir)
    return label_join(c.test, c.labels).select("id", "comment_text", *LABELS)


COMMENT_LABEL_JOIN_SQL = (
    "SELECT t.id, t.comment_text, " + ", ".join(f"l.{c}" for c in LABELS)
    + " FROM comments_test t JOIN comment_labels l ON t.id = l.id"
)


def scored_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The held-out set: scored test comments with integer labels."""
    return comments(spark, tables_dir).scored.select("id", "comment_text", *LABELS)


SCORED_TEST_ROWS_SQL = (
    "SELECT t.id, t.comment_text, " + ", ".join(_INT.format(c=f"l.{c}") + f" AS {c}" for c in LABELS)
    + " FROM comments_test t JOIN comment_labels l ON t.id = l.id WHERE "
    + _INT.format(c="l.toxic") + " <> -1"
)


def label_columns_by_name(spark: SparkSession, tables_dir: str, text: str = "toxic") -> DataFrame:
    """Training ids and the label columns whose names contain ``text``."""
    return columns_containing(comments(spark, tables_dir).train, text)


LABEL_COLUMNS_BY_NAME_SQL = "SELECT id, toxic, severe_toxic FROM comments_train"


def describe_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each training label while labels are still text."""
    return describe_text_columns(comments(spark, tables_dir).train, LABELS)


_NUM = "TRY_CAST(regexp_extract({c}, '" + _braces(DECIMAL_LITERAL) + "', 1) AS DOUBLE)"
DESCRIBE_LABEL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({_NUM.format(c=c)}) AS mean, "
    f"stddev_samp({_NUM.format(c=c)}) AS stddev, min({c}) AS min, max({c}) AS max FROM comments_train"
    for c in LABELS
)


def comment_table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the training, test, label and held-out tables."""
    c = comments(spark, tables_dir)
    named = [("train", c.train), ("test", c.test), ("labels", c.labels), ("scored", c.scored)]
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("name"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in named
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COMMENT_TABLE_SHAPES_SQL = (
    "SELECT 'train' AS name, CAST(count(*) AS BIGINT) AS n_rows, 8 AS n_columns FROM comments_train UNION ALL "
    "SELECT 'test', count(*), 2 FROM comments_test UNION ALL "
    "SELECT 'labels', count(*), 7 FROM comment_labels UNION ALL "
    "SELECT 'scored', count(*), 8 FROM (" + SCORED_TEST_ROWS_SQL + ")"
)


# --- text feature queries -----------------------------------------------------------------------


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PipelineModel(stages=token_stages()).transform(comments(spark, tables_dir).train)


def comment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens of every training comment, in text order."""
    return _tokens(spark, tables_dir).select("id", "tokens")


COMMENT_TOKENS_SQL = (
    "SELECT id, list_filter(regexp_split_to_array(lower(coalesce(comment_text, '')), '[^a-z0-9_]'), "
    "lambda x: x <> '') AS tokens FROM comments_train"
)


def comment_filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training tokens with the fixed stop-word list removed (all occurrences)."""
    return _tokens(spark, tables_dir).select("id", "filtered")


COMMENT_FILTERED_TOKENS_SQL = (
    "SELECT id, list_filter(regexp_split_to_array(lower(coalesce(comment_text, '')), '[^a-z0-9_]'), "
    "lambda x: x <> '' AND x NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the')) AS filtered "
    "FROM comments_train"
)


def token_hash_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct filtered training token with its bucket for 100 and 1,000 buckets."""
    tokens = _tokens(spark, tables_dir).select(F.explode("filtered").alias("token")).distinct()
    tokens = token_buckets(tokens, "token", 1000, "bucket_1000")
    # 100 divides 1,000, so the non-negative remainder modulo 100 follows from the one modulo 1,000.
    return tokens.select("token", (F.col("bucket_1000") % 100).cast("int").alias("bucket_100"), "bucket_1000")


def _tfidf_train(spark: SparkSession, tables_dir: str, num_features: int = 1000) -> tuple[PipelineModel, DataFrame]:
    train = comments(spark, tables_dir).train
    model = tfidf_pipeline(num_features).fit(train)
    return model, model.transform(train)


def comment_hashed_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training comment and 1,000-bucket hash bucket: raw token count (non-zero only)."""
    train = comments(spark, tables_dir).train
    tf = PipelineModel(stages=tfidf_pipeline(1000).getStages()[:4]).transform(train)
    return sparse_entries(tf, ["id"], "tf", "count")


def comment_idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDF per bucket 0..999 fitted on the training comments (minimum document frequency 5).

    ``idf`` comes from the fitted model (one value per bucket). ``doc_freq`` is counted from the
    term-count rows, because the model reports 0 for buckets below the minimum.
    """
    model, feats = _tfidf_train(spark, tables_dir)
    weights = model.stages[-1].idf.toArray()
    idf = spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "bucket int, idf double")
    doc_freq = sparse_entries(feats, ["id"], "tf", "count").groupBy("bucket").agg(
        F.count(F.lit(1)).cast("long").alias("doc_freq")
    )
    return idf.join(doc_freq, on="bucket", how="left").select(
        "bucket", F.coalesce("doc_freq", F.lit(0).cast("long")).alias("doc_freq"), "idf"
    )


def comment_tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weights of the training comments per (id, bucket) with a non-zero count."""
    _, feats = _tfidf_train(spark, tables_dir)
    return sparse_entries(feats, ["id"], "tf", "value", weights="features")


def tfidf_features_train_to_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of the held-out comments with IDF fitted on the training comments only."""
    model, _ = _tfidf_train(spark, tables_dir)
    test = model.transform(comments(spark, tables_dir).scored)
    return sparse_entries(test, ["id"], "tf", "value", weights="features")


def _word2vec(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, DataFrame]:
    train = spread(comments(spark, tables_dir).train, spark.sparkContext.defaultParallelism)
    model, _, tokens = fit_features(featurizer("word2vec_200"), train)
    tokens.unpersist()
    return model, train


def comment_word2vec_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned 200-dimensional vectors of every word seen at least 5 times, with its count."""
    model, train = _word2vec(spark, tables_dir)
    counts = (
        PipelineModel(stages=model.stages[:3])
        .transform(train)
        .select(F.explode("filtered").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    vectors = model.stages[-1].getVectors().select("word", vector_to_array("vector", "float64").alias("vector"))
    return vectors.join(counts, on="word", how="inner").select("word", "count", "vector")


def comment_document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average word vector of every held-out comment under the training vocabulary."""
    model, _ = _word2vec(spark, tables_dir)
    scored = model.transform(comments(spark, tables_dir).scored)
    return scored.select("id", vector_to_array("features", "float64").alias("features"))


def indicator_words(train: DataFrame, k: int = 20, min_comments: int = 5) -> DataFrame:
    """Per label, the k words most typical of it: ``(label, rank, word, n_with, n_without)``.

    ``n_with`` and ``n_without`` count the comments that hold the word, with the label 1 and 0. Words are ranked
    by ``(n_with + 1) / (n_without + 1)`` among those with the label somewhere and in ``min_comments`` comments.
    All labels are counted in one pass, and each word is one row before the shuffle.
    """
    labelled = PipelineModel(stages=token_stages()).transform(cast_labels(train))
    words = labelled.select(*LABELS, F.explode(F.array_distinct("filtered")).alias("word"))
    counts = words.groupBy("word").agg(
        *[F.count_if(F.col(label) == value).alias(f"{label}_{value}") for label in LABELS for value in (0, 1)]
    )
    per_label = F.array(*[
        F.struct(F.lit(label).alias("label"), F.col(f"{label}_1").alias("n_with"), F.col(f"{label}_0").alias("n_without"))
        for label in LABELS
    ])
    candidates = counts.select("word", F.inline(per_label)).where(
        (F.col("n_with") >= 1) & (F.col("n_with") + F.col("n_without") >= min_comments)
    )
    odds = (F.col("n_with") + 1) / (F.col("n_without") + 1)
    order = Window.partitionBy("label").orderBy(odds.desc(), F.desc("n_with"), "word")
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("label", "rank", "word", "n_with", "n_without")


def label_indicator_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words that point most strongly to each label."""
    return indicator_words(comments(spark, tables_dir).train)


LABEL_INDICATOR_WORDS_SQL = (
    "WITH w AS (SELECT id, unnest(list_distinct(filtered)) AS word FROM (" + COMMENT_FILTERED_TOKENS_SQL + ")), "
    "l AS (UNPIVOT (" + CAST_COMMENT_LABELS_SQL + ") ON " + ", ".join(LABELS) + " INTO NAME label VALUE v), "
    "n AS (SELECT label, word, count(*) FILTER (v = 1) AS n_with, count(*) FILTER (v = 0) AS n_without "
    "FROM w JOIN l ON w.id = l.id GROUP BY label, word) "
    "SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY (n_with + 1) / (n_without + 1) DESC, "
    "n_with DESC, word) AS INTEGER) AS rank, word, n_with, n_without "
    "FROM n WHERE n_with >= 1 AND n_with + n_without >= 5 QUALIFY rank <= 20"
)


# --- classifiers --------------------------------------------------------------------------------


@dataclass
class ClassifierRun:
    """A fitted featurizer and six classifiers, with the scored held-out rows (persisted)."""

    features: PipelineModel
    classifiers: PipelineModel
    scored: DataFrame
    long_scores: DataFrame

    def release(self) -> None:
        self.scored.unpersist()


def fit_classifiers(
    train: DataFrame,
    featurizer_name: str = "tfidf_1000",
    labels: tuple[str, ...] = LABELS,
    parallelism: int = 6,
    model_dir: str | None = None,
    max_iter: int = 20,
    tol: float = 1e-6,
) -> tuple[PipelineModel, PipelineModel]:
    """Fit the featurizer on training comments and one classifier per label on its features.

    With ``model_dir`` (which must not exist), both are saved there together as one ``PipelineModel``,
    which scores raw comments in one ``transform``.
    """
    train = spread(cast_labels(train), train.sparkSession.sparkContext.defaultParallelism)
    features, fitted_rows, tokens = fit_features(featurizer(featurizer_name), train)
    # Partitions follow the data, up to those of the scan, which has one for each core or more.
    parts = min(tokens.rdd.getNumPartitions(), max(2, -(-tokens.count() // ROWS_WORTH_A_PARTITION)))
    train_features = fitted_rows.select("features", *labels).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_features.count()
        tokens.unpersist()
        classifiers = fit_per_label(train_features, labels, max_iter=max_iter, tol=tol, parallelism=parallelism)
    finally:
        train_features.unpersist()
        tokens.unpersist()
    if model_dir is not None:
        PipelineModel(stages=[features, classifiers]).write().save(model_dir)
    return features, classifiers


def run_classifiers(
    spark: SparkSession,
    data: Comments,
    featurizer_name: str = "tfidf_1000",
    labels: tuple[str, ...] = LABELS,
    parallelism: int = 6,
    model_dir: str | None = None,
) -> ClassifierRun:
    """Fit featurizer and classifiers (see ``fit_classifiers``) and score the held-out rows."""
    features, classifiers = fit_classifiers(data.train, featurizer_name, labels, parallelism, model_dir)
    # Spread the test scan itself: asking a joined plan for its partitions would run its shuffles.
    held_out = scored_rows(spread(data.test, spark.sparkContext.defaultParallelism), data.labels)
    scored = classifiers.transform(features.transform(held_out)).persist(StorageLevel.MEMORY_AND_DISK)
    return ClassifierRun(features, classifiers, scored, long_scores(scored, labels))


def classifier_report(spark: SparkSession, run: ClassifierRun, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Per label: held-out row count, positives and exact ROC AUC of the raw score."""
    aucs = auc_per_label(spark, run.long_scores, labels, num_bins=0)
    counts = run.long_scores.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("n_scored"))
    report = aucs.join(counts, on="label", how="left").select(
        "label", F.coalesce("n_scored", F.lit(0).cast("long")).alias("n_scored"), F.coalesce("n_positive", F.lit(0).cast("long")).alias("n_positive"), "auc"
    )
    return spark.createDataFrame(report.collect(), report.schema)


def classifier_job(spark: SparkSession, data: Comments, featurizer_name: str) -> DataFrame:
    """One featurizer's report: ``(label, n_scored, n_positive, auc)``."""
    run = run_classifiers(spark, data, featurizer_name)
    try:
        return classifier_report(spark, run)
    finally:
        run.release()


def toxic_tfidf100_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-label classifier on TF-IDF with 100 hash buckets, by held-out ROC AUC."""
    return classifier_job(spark, comments(spark, tables_dir), "tfidf_100")


def toxic_tfidf1000_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-label classifier on TF-IDF with 1,000 hash buckets, by held-out ROC AUC."""
    return classifier_job(spark, comments(spark, tables_dir), "tfidf_1000")


def toxic_word2vec_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-label classifier on averaged 200-dimensional word vectors, by held-out ROC AUC."""
    return classifier_job(spark, comments(spark, tables_dir), "word2vec_200")


def compare_featurizers(spark: SparkSession, data: Comments, names: tuple[str, ...] = FEATURIZERS) -> DataFrame:
    """``(featurizer, label, n_scored, n_positive, auc)`` for each featurizer on the same data."""
    out = None
    for name in names:
        part = classifier_job(spark, data, name).select(F.lit(name).alias("featurizer"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def featurizer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC AUC per label for TF-IDF (100 and 1,000 buckets) and word vectors."""
    return compare_featurizers(spark, comments(spark, tables_dir))


def _multilabel(spark: SparkSession, tables_dir: str) -> ClassifierRun:
    return run_classifiers(spark, comments(spark, tables_dir), "tfidf_1000")


def _stored(spark: SparkSession, run: ClassifierRun, result: DataFrame, purpose: str) -> DataFrame:
    """Write ``result`` to a new table in the shared folder, release the run's cache, return the table."""
    path = fresh_folder(spark, purpose)
    result.write.mode("errorifexists").parquet(path)
    run.release()
    return spark.read.parquet(path)


def multilabel_comment_scores(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out scores of six per-label classifiers sharing 1,000-bucket TF-IDF features.

    The featurizer and the six classifiers are saved together as one model under ``model_dir``
    (a fresh folder under the checkpoint folder unless given).
    """
    model_dir = model_dir or fresh_folder(spark, "multilabel-model")
    run = run_classifiers(spark, comments(spark, tables_dir), "tfidf_1000", model_dir=model_dir)
    return _stored(spark, run, run.long_scores, "multilabel-scores")


def toxic_l2_logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One L2 logistic classifier for ``toxic`` on training TF-IDF; held-out scores per id."""
    run = run_classifiers(spark, comments(spark, tables_dir), "tfidf_1000", labels=("toxic",))
    return _stored(spark, run, run.scored.select("id", *score_columns("toxic")), "toxic-scores")


def heldout_auc_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, tie-aware ROC AUC of each label's raw held-out score."""
    run = _multilabel(spark, tables_dir)
    try:
        return auc_per_label(spark, run.long_scores, LABELS, num_bins=0)
    finally:
        run.release()


def binned_auc_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each label's raw held-out score over at most 1,000 score bins."""
    run = _multilabel(spark, tables_dir)
    try:
        return auc_per_label(spark, run.long_scores, LABELS, num_bins=1000)
    finally:
        run.release()


def prediction_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each label's held-out 0/1 predictions."""
    run = _multilabel(spark, tables_dir)
    return _stored(spark, run, prediction_summary(run.long_scores, LABELS), "prediction-summary")


# --- the hashed features in plain SQL ------------------------------------------------------------
#
# MurmurHash3 x86 32-bit (seed 42) over each token's UTF-8 bytes, written with 64-bit unsigned
# arithmetic modulo 2^32 so that SQL engines without 32-bit wrap-around compute the same buckets.

_MOD32 = "4294967296"


def _mul32(x: str, c: int) -> str:
    return f"((({x}) * {c}::UBIGINT) % {_MOD32})"


def _rotl32(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {_MOD32})"


def _byte_hex(j: str) -> str:
    return f"substr(hx, 2 * ({j}) + 1, 2)"


def _block_k1(k: str) -> str:
    # Murmur3 constants c1 = 0xcc9e2d51, c2 = 0x1b873593.
    return _mul32(_rotl32(_mul32(k, 0xCC9E2D51), 15), 0x1B873593)


def murmur3_buckets_sql(tokens_sql: str, sizes: tuple[int, ...]) -> str:
    """``(token, bucket_<m>...)`` for the distinct ``token`` values of ``tokens_sql``."""
    block = (
        "CAST('0x' || " + " || ".join(_byte_hex(f"4 * i + {j}") for j in (3, 2, 1, 0)) + " AS UBIGINT)"
    )
    tail = (
        "CASE len % 4 WHEN 1 THEN " + _byte_hex("len // 4 * 4")
        + " WHEN 2 THEN " + _byte_hex("len // 4 * 4 + 1") + " || " + _byte_hex("len // 4 * 4")
        + " WHEN 3 THEN " + _byte_hex("len // 4 * 4 + 2") + " || " + _byte_hex("len // 4 * 4 + 1")
        + " || " + _byte_hex("len // 4 * 4") + " END"
    )
    step = f"(({_rotl32('xor(h, k1)', 13)} * 5 + 3864292196) % {_MOD32})"  # 0xe6546b64
    buckets = ", ".join(
        f"CAST(((signed % {m}) + {m}) % {m} AS INTEGER) AS bucket_{m}" for m in sizes
    )
    return f"""
WITH tok AS (SELECT DISTINCT token FROM ({tokens_sql}) WHERE token IS NOT NULL),
b AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS len FROM tok),
k AS (SELECT token, len, hx,
             list_transform(range(0, len // 4), lambda i: {_block_k1(block)}) AS k1s,
             {tail} AS tail_hex
      FROM b),
h1 AS (SELECT token, len, tail_hex,
              list_reduce(k1s, lambda h, k1: {step}, 42::UBIGINT) AS h FROM k),
h2 AS (SELECT token, len,
              CASE WHEN tail_hex IS NULL THEN h
                   ELSE xor(h, {_block_k1("CAST('0x' || tail_hex AS UBIGINT)")}) END AS h FROM h1),
h3 AS (SELECT token, xor(h, len::UBIGINT) AS h FROM h2),
h4 AS (SELECT token, {_mul32('xor(h, h >> 16)', 0x85EBCA6B)} AS h FROM h3),
h5 AS (SELECT token, {_mul32('xor(h, h >> 13)', 0xC2B2AE35)} AS h FROM h4),
h6 AS (SELECT token, xor(h, h >> 16) AS h FROM h5),
s AS (SELECT token, CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END AS signed FROM h6)
SELECT token, {buckets} FROM s
"""


_TRAIN_TOKENS_SQL = "SELECT id, unnest(filtered) AS token FROM (" + COMMENT_FILTERED_TOKENS_SQL + ")"
_SCORED_TOKENS_SQL = (
    "SELECT id, unnest(list_filter(regexp_split_to_array(lower(coalesce(comment_text, '')), '[^a-z0-9_]'), "
    "lambda x: x <> '' AND x NOT IN ('http', 'https', 'amp', 'rt', 't', 'c', 'the'))) AS token "
    "FROM (" + SCORED_TEST_ROWS_SQL + ")"
)

TOKEN_HASH_BUCKETS_SQL = (
    "SELECT token, bucket_100, bucket_1000 FROM ("
    + murmur3_buckets_sql("SELECT token FROM (" + _TRAIN_TOKENS_SQL + ")", (100, 1000))
    + ")"
)


def _term_counts_sql(tokens_sql: str) -> str:
    return (
        f"WITH t AS ({tokens_sql}), hb AS ({murmur3_buckets_sql('SELECT token FROM t', (1000,))}) "
        "SELECT t.id, hb.bucket_1000 AS bucket, CAST(count(*) AS DOUBLE) AS count "
        "FROM t JOIN hb ON t.token = hb.token GROUP BY t.id, hb.bucket_1000"
    )


COMMENT_HASHED_TERM_COUNTS_SQL = _term_counts_sql(_TRAIN_TOKENS_SQL)

COMMENT_IDF_WEIGHTS_SQL = (
    f"WITH c AS ({COMMENT_HASHED_TERM_COUNTS_SQL}), "
    "df AS (SELECT bucket, count(*) AS doc_freq FROM c GROUP BY bucket), "
    "m AS (SELECT count(*) AS m FROM comments_train) "
    "SELECT CAST(r.range AS INTEGER) AS bucket, CAST(coalesce(df.doc_freq, 0) AS BIGINT) AS doc_freq, "
    "CASE WHEN coalesce(df.doc_freq, 0) >= 5 THEN ln((m.m + 1.0) / (df.doc_freq + 1.0)) ELSE 0.0 END AS idf "
    "FROM range(1000) r LEFT JOIN df ON df.bucket = r.range CROSS JOIN m"
)

COMMENT_TFIDF_VECTORS_SQL = (
    f"WITH c AS ({COMMENT_HASHED_TERM_COUNTS_SQL}), w AS ({COMMENT_IDF_WEIGHTS_SQL}) "
    "SELECT c.id, c.bucket, c.count * w.idf AS value FROM c JOIN w ON c.bucket = w.bucket"
)

TFIDF_FEATURES_TRAIN_TO_TEST_SQL = (
    f"WITH c AS ({_term_counts_sql(_SCORED_TOKENS_SQL)}), w AS ({COMMENT_IDF_WEIGHTS_SQL}) "
    "SELECT c.id, c.bucket, c.count * w.idf AS value FROM c JOIN w ON c.bucket = w.bucket"
)
