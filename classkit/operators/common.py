"""Small shared DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(counts: DataFrame, n_col: str = "n", digits: int = 6) -> Column:
    """``n / sum(n)`` over a small, already aggregated frame (one row per class or label)."""
    return F.round(F.col(n_col) / F.sum(n_col).over(Window.partitionBy()), digits)


def first_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (one shuffle on the key, one local sort)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sparse_entries(vector: Column, index_name: str = "idx", value_name: str = "value") -> Column:
    """Array of ``(index, value)`` structs for the non-zero slots of an ML vector (JVM side)."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(vector)
    indexed = F.transform(arr, lambda v, i: F.struct(i.alias(index_name), v.alias(value_name)))
    return F.filter(indexed, lambda s: s[value_name] != 0.0)


def cache_sized(df: DataFrame, key: str, rows_per_partition: int) -> tuple[DataFrame, int]:
    """Cache ``df`` hash-partitioned on ``key`` with about ``rows_per_partition`` rows per partition.

    Iterative fits run one job per optimiser step over the cached partitions, so their number follows
    the data: one for a small table, more than the session's shuffle partitions for a large one.
    Returns the frame and its row count.
    """
    from pyspark import StorageLevel

    counted = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = counted.count()
    sized = counted.repartition(max(1, -(-rows // rows_per_partition)), key).persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    counted.unpersist()
    return sized, rows


def concurrent_map(fn, items: list, workers: int) -> list:
    """``[fn(x) for x in items]`` with up to ``workers`` Spark jobs submitted at once.

    Each worker is a ``pyspark.InheritableThread``: it starts with its own copy
    of the caller's local properties, so concurrent jobs never share (and
    overwrite) one another's SQL execution ids or job descriptions.  Results
    keep the order of ``items``; the first error is raised after all workers stop.
    """
    import queue

    from pyspark import InheritableThread

    pending: queue.Queue = queue.Queue()
    for i, item in enumerate(items):
        pending.put((i, item))
    results: list = [None] * len(items)
    errors: list = []

    def work() -> None:
        while not errors:
            try:
                i, item = pending.get_nowait()
            except queue.Empty:
                return
            try:
                results[i] = fn(item)
            except BaseException as exc:  # stop the other workers and re-raise below
                errors.append(exc)

    threads = [InheritableThread(target=work) for _ in range(max(1, min(workers, len(items))))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results
