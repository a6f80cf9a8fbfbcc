"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The presence of an n-gram counts, not how often it occurs.  Its value is the log
ratio of its share in toxic to its share in other labelled documents, and a
logistic regression weighs these values.  Only n-grams that speak clearly for a
toxic text are used, so that a long harmless text gathers no noise and a long
toxic one can't hide its insults among harmless words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.text import Block, byte_grams, per_block, record, sets_of, within

GRAM, BITS = 7, 22
FEATURES = 4096
TRAINING_ROWS = 60_000
LEAST_DOCUMENTS = 4


def _present(texts: pa.Array, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Distinct (text, bucket) pairs of some texts; ``values`` limits them to buckets with a value."""
    block = Block(texts, lower=True)
    buckets = byte_grams(block, GRAM, BITS)
    inside = within(block, GRAM)
    if values is not None:
        inside &= values[buckets] != 0
    at = np.flatnonzero(inside)
    doc = np.searchsorted(block.offsets, at, "right") - 1
    keys = sets_of(doc, buckets[at].astype(np.uint64) << np.uint64(12))
    return (keys >> np.uint64(52)).astype(np.int64), (keys & np.uint64((1 << 52) - 1)).astype(np.int64), block.rows


def _fit(documents: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratios of the n-grams present, by Adam on all rows with an L2 penalty."""
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    feature = np.concatenate([*documents, np.empty(0, np.int64)]).astype(np.int64)
    value, n = ratio[feature], len(ratio)
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    weight = np.append(np.full(n, 0.3), np.log(share / (1 - share)))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(doc, weight[feature] * value, len(documents)) + weight[n]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.append(np.bincount(feature, error[doc] * value, n) / len(documents) + 1e-5 * weight[:n], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weight[:n], float(weight[n])


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, features: int = FEATURES) -> tuple[np.ndarray, float]:
    """Learn a weight per n-gram bucket, and the bias, from labelled documents.

    ``labels`` has doc_id and toxic.  At most ``rows`` labelled documents are used,
    chosen by a hash of their id.  A document labelled more than once counts as
    toxic if any label says so; missing labels are left out.
    """
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    training = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, bucket, _ = _present(batch.column("text"))
        toxic = batch.column("toxic").to_numpy()[doc] > 0
        used, place = np.unique(bucket, return_inverse=True)
        n = np.bincount(place, minlength=len(used))
        hits = np.bincount(place, toxic, len(used)).astype(np.int64)
        return record(bucket=used, n_toxic=hits, n_other=n - hits)

    sizes = {bool(r.toxic): r.n for r in training.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = sizes.get(True, 0), sizes.get(False, 0)
    if not n_toxic or not n_other:
        return np.zeros(1 << BITS, np.float32), -30.0 if not n_toxic else 30.0
    counted = per_block(training, count, "bucket long, n_toxic long, n_other long").groupBy("bucket").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
    ratio = F.log((F.col("n_toxic") + 0.5) / (n_toxic + 1.0)) - F.log((F.col("n_other") + 0.5) / (n_other + 1.0))
    surprise = ratio * F.sqrt(F.col("n_toxic") + F.lit(n_toxic / n_other) * F.col("n_other"))
    chosen = counted.where(F.col("n_toxic") + F.col("n_other") >= LEAST_DOCUMENTS).withColumn("ratio", ratio)
    chosen = chosen.where("ratio > 0").orderBy(F.desc(surprise), "bucket").limit(features).toPandas()
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen["bucket"]] = np.arange(len(chosen))
    shared = documents.sparkSession.sparkContext.broadcast(place)

    def present(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, bucket, n = _present(batch.column("text"), shared.value + 1)
        found = np.split(shared.value[bucket], np.cumsum(np.bincount(doc, minlength=n))[:-1])
        return record(toxic=batch.column("toxic").cast(pa.int32()), features=pa.array(found, pa.list_(pa.int32())))

    rows = per_block(training, present, "toxic int, features array<int>").toPandas()
    weight, bias = _fit(rows["features"].tolist(), (rows["toxic"] > 0).to_numpy(float), chosen["ratio"].to_numpy())
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen["bucket"]] = weight * chosen["ratio"]
    return weights, bias


def score_toxicity(documents: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """The probability that each whole text is toxic; null and empty texts have no n-grams and get the bias alone."""
    used = np.flatnonzero(weights)
    model = documents.sparkSession.sparkContext.broadcast((used, weights[used], bias))

    def score(batches):
        from quantfold.llm.text import blocks

        used, values, bias = model.value
        weights = np.zeros(1 << BITS, np.float32)
        weights[used] = values
        for batch in blocks(batches):
            doc, bucket, n = _present(batch.column("text"), weights)
            margin = np.bincount(doc, weights[bucket], n) + bias
            yield record(doc_id=batch.column("doc_id"), score=1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text leaves 1 when divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 3))
    scored = score_toxicity(documents, *train_toxicity(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id"), 3).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
