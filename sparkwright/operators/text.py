"""Text features for comments: tokens, stop words, hashed term counts, IDF and word vectors.

All are ``pyspark.ml`` stages, so a fitted feature pipeline is fitted once on training text and
applied unchanged to other text, and it can be saved with the classifiers.

Tokens: the text is lower-cased and split at every character outside ``[A-Za-z0-9_]``; empty tokens
are dropped, so accented letters and Cyrillic act as separators and "Don't" gives ``don``, ``t``.
NULL text has no tokens.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.word_vectors import WordVectors

# The fixed stop-word list of the comment features; it replaces any general English list.
STOP_WORDS = ["http", "https", "amp", "rt", "t", "c", "the"]

# Word2Vec seed, fixed so reruns learn the same vectors.
WORD2VEC_SEED = 42

TEXT_COL = "comment_text"


def token_stages(text_col: str = TEXT_COL) -> list:
    """NULL text to '', then tokens (``tokens``) and stop-word-free tokens (``filtered``)."""
    return [
        SQLTransformer(statement=f"SELECT *, coalesce(`{text_col}`, '') AS _text FROM __THIS__"),
        RegexTokenizer(
            inputCol="_text", outputCol="tokens", pattern="\\W", gaps=True, toLowercase=True, minTokenLength=1
        ),
        StopWordsRemover(inputCol="tokens", outputCol="filtered", stopWords=STOP_WORDS, caseSensitive=True),
    ]


def tfidf_pipeline(num_features: int, min_doc_freq: int = 5, text_col: str = TEXT_COL) -> Pipeline:
    """Tokens, raw counts per hash bucket (``tf``), then ``features = tf * idf``.

    Buckets are MurmurHash3 x86 32-bit (seed 42) of the token's UTF-8 bytes, modulo ``num_features``
    made non-negative. ``idf = ln((m + 1) / (df + 1))`` over m training documents, 0 when df is below
    ``min_doc_freq``.
    """
    return Pipeline(
        stages=token_stages(text_col)
        + [
            HashingTF(inputCol="filtered", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        ]
    )


def word2vec_pipeline(
    vector_size: int = 200,
    min_count: int = 5,
    window: int = 5,
    seed: int = WORD2VEC_SEED,
    text_col: str = TEXT_COL,
) -> Pipeline:
    """Tokens, then skip-gram word vectors (one pass, step 0.025); ``features`` is the sum of the
    known words' vectors divided by the count of all tokens (zeros for no tokens).

    The learned word table is held by the driver and broadcast when documents are scored; its size
    is vocabulary x ``vector_size``, and ``min_count`` bounds the vocabulary. Fits on the same texts give
    the same vectors, however the rows are stored.
    """
    vectors = WordVectors(
        inputCol="filtered", outputCol="features", vectorSize=vector_size, minCount=min_count, windowSize=window,
        stepSize=0.025, seed=seed,
    )
    return Pipeline(stages=token_stages(text_col) + [vectors])


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` when it arrives in fewer (e.g. one large file).

    Text work is CPU-heavy per row, so a table read as one task would leave the cluster idle.
    Input that already has enough partitions is left alone (no shuffle).
    """
    if df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def fit_features(pipeline: Pipeline, train: DataFrame) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit a feature pipeline; return it, the training features and the persisted tokens.

    The stages before the last estimator are plain transformers; their output is persisted, the
    estimator is fitted on it, and the training features come from the same persisted rows, so the
    text is tokenized once. The caller unpersists the third value when done.
    """
    stages = pipeline.getStages()
    head = PipelineModel(stages=stages[:-1])
    # Of the columns made on the way, only the estimator's input is kept: each is as large as the text.
    prepared = head.transform(train).select(*train.columns, stages[-1].getInputCol()).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = stages[-1].fit(prepared)
    features = fitted.transform(prepared)
    return PipelineModel(stages=[*stages[:-1], fitted]), features, prepared


def sparse_entries(df: DataFrame, keep: list[str], vector: str, out: str = "value", weights: str | None = None) -> DataFrame:
    """Explode an ML vector into ``(keep..., bucket, out)`` rows for its non-zero entries.

    With ``weights``, rows are those where ``vector`` is non-zero and ``out`` is taken from the
    ``weights`` vector at the same bucket (e.g. tf-idf values, which may be 0 where tf is not).
    """
    arr = vector_to_array(F.col(vector), "float64")
    cols = [*keep, arr.alias("_v")]
    if weights is not None:
        cols.append(vector_to_array(F.col(weights), "float64").alias("_w"))
    exploded = df.select(*cols).select(*keep, *(["_w"] if weights else []), F.posexplode("_v").alias("bucket", "_x"))
    exploded = exploded.where(F.col("_x") != 0.0)
    value = F.get(F.col("_w"), F.col("bucket")) if weights else F.col("_x")
    return exploded.select(*keep, F.col("bucket").cast("int"), value.alias(out))


def token_buckets(tokens: DataFrame, token_col: str, num_features: int, out: str) -> DataFrame:
    """Add the hash bucket of a single token column (the same hashing as the TF-IDF features)."""
    hashed = HashingTF(inputCol="_one", outputCol="_h", numFeatures=num_features).transform(
        tokens.withColumn("_one", F.array(F.col(token_col)))
    )
    bucket = (F.array_position(vector_to_array(F.col("_h"), "float64"), F.lit(1.0)) - 1).cast("int")
    return hashed.withColumn(out, bucket).drop("_one", "_h")
