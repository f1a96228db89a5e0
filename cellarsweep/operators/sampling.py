"""Repeatable random samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarsweep.workspace import materialize


def stratified_sample(
    rows: DataFrame, stratum: str, size: int, key: str = "id", seed: int = 0
) -> DataFrame:
    """Draw ``size`` rows for each non-null ``stratum``, or all of a smaller one.

    The rows whose unique ``key`` hashes lowest are drawn, so row order has no influence. Adds
    ``stratum_rows``, the number drawn from, and ``sample_no``, counted from 1 in key order.
    """
    rows = materialize(rows)
    counts = rows.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    per_stratum = Window.partitionBy(stratum)
    lot = F.xxhash64(key, F.lit(seed))
    # Every task cuts this ranking to its first places before the shuffle, which loses no winner.
    return (
        rows.withColumn("sample_no", F.row_number().over(per_stratum.orderBy(lot, key)))
        .filter(F.col("sample_no") <= size)
        .withColumn("sample_no", F.row_number().over(per_stratum.orderBy(key)))
        .join(counts, stratum)
    )
