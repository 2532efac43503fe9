"""Feature extraction: vocabulary, count vectors, hashed TF-IDF, Word2Vec.

Fitting returns a model (an MLlib transformer or a small table), so the same
features can be applied to held-out rows and to streams.  Only bounded values
reach the driver: a vocabulary of at most ``vocab_size`` terms, 2000-bucket
IDF weights, per-dimension minima and maxima.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.feature import (
    CountVectorizerModel,
    HashingTF,
    IDF,
    IDFModel,
    MinMaxScaler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chirpline.operators.words import word_stats

# Count-vector settings of the sentiment models: at most 2000 terms, each in
# at least 5 documents.
VOCAB_SIZE = 2000
MIN_DOC_FREQ = 5
# Hashed term frequencies use 2000 buckets.
NUM_BUCKETS = 2000
# Word2Vec settings: 3 dimensions, window 5, every word kept, one iteration,
# step size 0.025.
W2V_DIM = 3
W2V_WINDOW = 5
W2V_MIN_COUNT = 0
W2V_ITERATIONS = 1
W2V_STEP = 0.025
W2V_NEGATIVES = 5
W2V_CHUNK = 1024
W2V_MOVES = 16
W2V_PARTITIONS = 32
#: About so many rows look up the vectors of their words together.
W2V_ROWS = 2**16
SEED = 42

VOCAB_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("term_index", IntegerType()),
        StructField("term_count", LongType()),
        StructField("doc_freq", LongType()),
    ]
)


def labelled_documents(df: DataFrame, label: str = "class") -> DataFrame:
    """Rows usable for fitting: label 0.0 or 1.0 (null and other labels left out)."""
    return df.where(F.col(label).isin(0.0, 1.0))


# ---------------------------------------------------------------------------
# Vocabulary and count vectors
# ---------------------------------------------------------------------------


def vocabulary(
    docs: DataFrame, tokens: str, vocab_size: int = VOCAB_SIZE, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """``term, term_index, term_count, doc_freq`` of the count-feature vocabulary.

    Eligible terms occur in at least ``min_doc_freq`` documents; the
    vocabulary is the ``vocab_size`` eligible terms with the largest total
    count, ties broken by term, numbered from 0 in that order.  Unlike
    ``CountVectorizer`` the choice does not depend on partitioning.
    """
    stats = word_stats(docs, tokens, word="term").where(F.col("doc_freq") >= min_doc_freq)
    order = [F.desc("count"), F.asc("term")]
    top = stats.orderBy(*order).limit(vocab_size)
    return top.select(
        "term",
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
        F.col("count").alias("term_count"),
        "doc_freq",
    )


def count_vectorizer(terms: Sequence[str], tokens: str, features: str) -> CountVectorizerModel:
    """A count-vector transformer over a fixed vocabulary; other words are ignored."""
    return CountVectorizerModel.from_vocabulary(list(terms), inputCol=tokens, outputCol=features)


def fit_count_vectorizer(
    docs: DataFrame,
    tokens: str,
    features: str = "features",
    vocab_size: int = VOCAB_SIZE,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> tuple[CountVectorizerModel, DataFrame]:
    """Fit the vocabulary on ``docs`` and return the transformer and the vocabulary table."""
    vocab = vocabulary(docs, tokens, vocab_size, min_doc_freq)
    spark = docs.sparkSession
    rows = vocab.collect()
    if not rows:
        raise ValueError("no term occurs in enough documents to form a vocabulary")
    rows.sort(key=lambda r: r["term_index"])
    table = spark.createDataFrame([tuple(r) for r in rows], VOCAB_SCHEMA)
    return count_vectorizer([r["term"] for r in rows], tokens, features), table


def sparse_entries(
    df: DataFrame, vector: str, keep: Sequence[str], index: str, value: str
) -> DataFrame:
    """One row per stored entry of a sparse vector column: ``keep..., index, value``.

    The work is proportional to the stored entries, not to the vector size.
    """
    stored = F.unwrap_udt(F.col(vector))
    entries = F.arrays_zip(stored["indices"].alias("i"), stored["values"].alias("x"))
    return df.select(*keep, F.inline(entries).alias(index, value))


# ---------------------------------------------------------------------------
# Hashed term frequencies and IDF
# ---------------------------------------------------------------------------


def hashing_tf(tokens: str, features: str, num_buckets: int = NUM_BUCKETS) -> HashingTF:
    """Term frequencies in ``num_buckets`` buckets of the 32-bit MurmurHash3
    (x86) of each token's UTF-8 bytes, seed 42; colliding terms add up."""
    return HashingTF(inputCol=tokens, outputCol=features, numFeatures=num_buckets)


def fit_idf(docs: DataFrame, tf: str, features: str) -> IDFModel:
    """IDF ``ln((N + 1) / (doc_freq + 1))`` per bucket, no normalisation."""
    return IDF(inputCol=tf, outputCol=features).fit(docs)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket of a fitted IDF model."""
    idf = model.idf.toArray().tolist()
    doc_freq = list(model.docFreq)
    rows = [(i, int(doc_freq[i]), float(idf[i])) for i in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


# ---------------------------------------------------------------------------
# Word2Vec
# ---------------------------------------------------------------------------


def _move(vectors: np.ndarray, words: np.ndarray, changes: np.ndarray) -> None:
    """Add the changes of one chunk to the words' vectors.

    They all start from the same vectors, so those of a word that occurs often
    would overshoot together; beyond ``W2V_MOVES`` of them, that many times their mean is added.
    """
    found, place, n = np.unique(words, return_inverse=True, return_counts=True)
    total = np.zeros((len(found), vectors.shape[1]))
    np.add.at(total, place, changes)
    vectors[found] += total * np.minimum(1, W2V_MOVES / n)[:, None]


def _skip_gram(batches: Iterator[pd.DataFrame], dim: int, seed: int) -> Iterator[pd.DataFrame]:
    """Train on one part of the corpus, with vectors of its own.

    A word starts from a vector drawn from the word itself, so that all parts
    start alike and their results can be averaged.  Each pair of neighbours is
    learned against ``W2V_NEGATIVES`` words drawn from the same rows.
    """
    part = TaskContext.get().partitionId()
    draw = np.random.default_rng([seed, part])
    places: dict[str, int] = {}
    own, other, counts = np.zeros((0, dim)), np.zeros((0, dim)), np.zeros(0, dtype=np.int64)
    for batch in batches:
        lengths = batch["tokens"].map(len).to_numpy()
        words = [w for row in batch["tokens"] for w in row]
        if not words:
            continue
        known = len(places)
        ids = np.array([places.setdefault(w, len(places)) for w in words])
        fresh = [hashlib.blake2b(f"{seed}:{w}".encode(), digest_size=4 * dim).digest() for w in list(places)[known:]]
        start = np.frombuffer(b"".join(fresh), dtype="<u4").reshape(-1, dim) / 2**32 - 0.5
        own, other = np.concatenate([own, start / dim]), np.concatenate([other, np.zeros_like(start)])
        counts = np.concatenate([counts, np.zeros(len(start), dtype=np.int64)]) + np.bincount(ids, minlength=len(places))
        row = np.repeat(np.arange(len(lengths)), lengths)
        reach = draw.integers(1, W2V_WINDOW + 1, len(ids))
        pairs = []
        for step in range(1, W2V_WINDOW + 1):
            left = np.flatnonzero(row[step:] == row[:-step]) if step < len(row) else np.zeros(0, dtype=np.int64)
            pairs += [np.stack([ids[i], ids[j]]) for i, j in ((left[reach[left] >= step], left[reach[left] >= step] + step),
                                                              (left[reach[left + step] >= step] + step, left[reach[left + step] >= step]))]
        both = draw.permutation(np.concatenate(pairs, axis=1), axis=1)
        for at in range(0, both.shape[1], W2V_CHUNK):
            word, near = both[:, at : at + W2V_CHUNK]
            near = np.concatenate([near[:, None], ids[draw.integers(0, len(ids), (len(word), W2V_NEGATIVES))]], axis=1)
            wanted = np.arange(near.shape[1]) == 0
            slope = W2V_STEP * (wanted - 1 / (1 + np.exp(-np.einsum("id,ijd->ij", own[word], other[near]))))
            change = np.einsum("ij,ijd->id", slope, other[near])
            pulls = slope[:, :, None] * own[word][:, None]
            _move(other, near.reshape(-1), pulls.reshape(-1, dim))
            _move(own, word, change)
    if places:
        yield pd.DataFrame({"word": list(places), "part": part, "n": counts, "vec": list(own)})


def fit_word2vec(
    docs: DataFrame,
    tokens: str,
    dim: int = W2V_DIM,
    min_count: int = W2V_MIN_COUNT,
    seed: int = SEED,
    num_partitions: int = W2V_PARTITIONS,
) -> DataFrame:
    """``word, vec``: skip-gram word vectors (window 5, one iteration, step 0.025).

    The corpus is dealt into ``num_partitions`` parts, each trained by one task
    on its own copy of the vectors; a word's copies are averaged by how often
    each part has it.  So neither the corpus nor the vocabulary passes through
    one task or the driver, and a rerun over the same partitions gives the same
    vectors.
    """
    dealt = docs.select(F.col(tokens).alias("tokens")).where("tokens IS NOT NULL").repartition(num_partitions)
    trained = dealt.sortWithinPartitions(F.xxhash64("tokens"), "tokens").mapInPandas(
        lambda batches: _skip_gram(batches, dim, seed), "word string, part int, n bigint, vec array<double>"
    )
    # Sums run in the order of the parts, since sums of doubles depend on it.
    copies = trained.groupBy("word").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list(F.struct("part", "n", "vec"))).alias("copies"))
    zero = F.array(*[F.lit(0.0) for _ in range(dim)])
    total = F.aggregate("copies", zero, lambda acc, c: F.zip_with(acc, c["vec"], lambda a, b: a + b * c["n"]))
    return copies.where(F.col("n") >= min_count).select("word", F.transform(total, lambda x: x / F.col("n")).alias("vec"))


def mean_word_vectors(
    df: DataFrame,
    tokens: str,
    vectors: DataFrame,
    out: str,
    keep: Sequence[str],
    dim: int = W2V_DIM,
) -> DataFrame:
    """``keep..., out``: the mean vector of each row's tokens that have a vector.

    Rows are dealt into blocks of about ``W2V_ROWS``.  Each block gets the
    vectors (word, vec) of its distinct words once, so the tokens move only as
    part of their rows.  Sums run in token order, so rows with equal tokens get
    exactly equal features.  Repeats count; a row with no such token gets zeros.
    """
    rows = df.select(*keep, F.col(tokens).alias("_tokens"))
    blocks = max(1, math.ceil(df.count() / W2V_ROWS))
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*keep, "_tokens"), F.lit(blocks)))
    words = rows.select(F.col("_block").alias("_asking"), F.explode("_tokens").alias("word")).distinct()
    found = words.join(vectors.select("word", "vec"), "word")

    def means(block: pa.Table, known: pa.Table) -> pa.Table:
        lists = block["_tokens"].combine_chunks()
        row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
        place = pc.fill_null(pc.index_in(lists.flatten(), value_set=known["word"].combine_chunks()), -1).to_numpy()
        row, place = row[place >= 0], place[place >= 0]
        vecs = known["vec"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        n = np.maximum(1, np.bincount(row, minlength=len(lists)))
        # Each sum runs in the order of the tokens.
        mean = np.stack([np.bincount(row, vecs[place, k], len(lists)) / n for k in range(dim)], axis=1)
        ends = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * dim)
        return block.select(list(keep)).append_column(out, pa.ListArray.from_arrays(ends, pa.array(mean.reshape(-1))))

    schema = StructType([*(df.schema[c] for c in keep), StructField(out, ArrayType(DoubleType()))])
    return rows.groupBy("_block").cogroup(found.groupBy("_asking")).applyInArrow(means, schema)


# ---------------------------------------------------------------------------
# Min-max scaling
# ---------------------------------------------------------------------------


def fit_min_max(fit_rows: DataFrame, array_col: str) -> tuple[list[float], list[float]]:
    """Per-dimension minimum and maximum with Spark's ``MinMaxScaler``."""
    vec = fit_rows.select(array_to_vector(F.col(array_col)).alias("v"))
    model = MinMaxScaler(inputCol="v", outputCol="s").fit(vec)
    return model.originalMin.toArray().tolist(), model.originalMax.toArray().tolist()


def min_max_scaled(
    array_col: Column, mins: Sequence[float], maxs: Sequence[float], clamp: bool = False
) -> Column:
    """``(x_j - min_j) / (max_j - min_j)``, or 0.5 where the range is 0.

    The bounds are literals in the expression, so scaling is a map with no
    join.  ``clamp`` limits values of rows outside the fitted range to [0, 1].
    """
    lo = F.array(*[F.lit(float(v)) for v in mins])
    rng = F.array(*[F.lit(float(b) - float(a)) for a, b in zip(mins, maxs)])

    def scale(x, i):
        r = F.element_at(rng, i + 1)
        v = F.when(r == 0.0, F.lit(0.5)).otherwise((x.cast("double") - F.element_at(lo, i + 1)) / r)
        return F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)) if clamp else v

    return F.transform(array_col, scale)


def modal_length(df: DataFrame, array_col: str) -> int:
    """The length shared by most non-null arrays (the smallest one on a tie)."""
    row = (
        df.where(F.col(array_col).isNotNull())
        .groupBy(F.size(array_col).alias("n"))
        .count()
        .orderBy(F.desc("count"), F.asc("n"))
        .first()
    )
    if row is None:
        raise ValueError(f"column {array_col} has no non-null values")
    return int(row["n"])


def complete_rows(array_col: str, length: int) -> Column:
    """Arrays of the given length with no null or NaN element."""
    c = F.col(array_col)
    return (
        c.isNotNull()
        & (F.size(c) == length)
        & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))
    )


def min_max_scale_arrays(df: DataFrame, array_col: str, key: str, out: str = "scaled") -> DataFrame:
    """Scale every dimension of an array column to [0, 1] over its complete rows.

    Rows whose array is null, of another length or holds null or NaN get a
    null result.
    """
    d = modal_length(df, array_col)
    ok = complete_rows(array_col, d)
    mins, maxs = fit_min_max(df.where(ok), array_col)
    return df.select(key, F.when(ok, min_max_scaled(F.col(array_col), mins, maxs)).alias(out))
