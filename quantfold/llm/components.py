"""Connected components of a large graph, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantfold.session import job_dir

#: A graph of at most so many links (16 bytes each) is finished by one task.
ONE_TASK_LINKS = 400_000


def _join_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label vertices by disjoint sets; the smallest member stands for its set."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
    if parent:
        yield pa.RecordBatch.from_arrays([pa.array(list(parent), pa.int64()), pa.array([top(x) for x in list(parent)], pa.int64())], names=["id", "component"])


def _saved(table: DataFrame, path: str) -> DataFrame:
    """``table``, written to ``path`` and read back.

    Spark takes its size from the files then.  After a checkpoint it goes on with the estimate
    for the joins before it, and as a step joins what the last one gave, the number of digits
    of that estimate multiplies in each step until it fills the memory of Spark's driver.
    """
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame, one_task: int = ONE_TASK_LINKS) -> DataFrame:
    """Label the vertices of ``links`` (columns a and b, any order, repeats allowed).

    Returns ``id`` and ``component``, the smallest id that can be reached.  In each
    step every vertex joins whichever of itself and its neighbours comes first in
    a random order that is new for each step, so the number of steps grows with the
    logarithm of the graph, also for long chains.  A graph that is small to begin
    with is labelled by one task instead.  Links of a vertex to itself are ignored,
    and so are vertices without another link.
    """
    ends = links.where("a <> b").select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
    if ends.limit(one_task + 1).count() <= one_task:
        return ends.repartition(1).mapInArrow(_join_sets, "id long, component long")
    ends = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    folder = job_dir(links.sparkSession, "components")
    ends = _saved(ends, f"{folder}/links-0")
    labels, step = None, 0
    while not ends.isEmpty():
        order = lambda column, step=step: F.xxhash64(F.lit(step), column)
        nearest = ends.groupBy("a").agg(F.min_by("b", order("b")).alias("b"))
        joined = nearest.select("a", F.when(order(F.col("a")) < order(F.col("b")), F.col("a")).otherwise(F.col("b")).alias("joins"))
        joined = _saved(joined, f"{folder}/joined-{step}")
        if labels is None:
            labels = joined.select(F.col("a").alias("id"), F.col("joins").alias("a"))
        else:
            labels = labels.join(joined, "a", "left").select("id", F.coalesce("joins", "a").alias("a"))
        step += 1
        ends = (
            ends.join(joined, "a").select(F.col("joins").alias("from"), F.col("b").alias("a")).join(joined, "a")
            .where(F.col("from") != F.col("joins")).select(F.col("from").alias("a"), F.col("joins").alias("b")).distinct()
        )
        ends = _saved(ends, f"{folder}/links-{step}")
    if labels is None:
        return ends.select(F.col("a").alias("id"), F.col("b").alias("component"))
    labels = _saved(labels, f"{folder}/labels")
    return labels.join(labels.groupBy("a").agg(F.min("id").alias("component")), "a").select("id", "component")
