"""Range filters that prune scans of a large history table for a small incremental batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_to_increment_range(
    history: DataFrame, increment: DataFrame, *columns: str
) -> DataFrame:
    """Filter ``history`` to rows whose ``columns`` fall within their min/max range in ``increment``.

    Unlike a join, literal bounds are pushed down to the scan, where they prune partitions and row
    groups. Bounds are collected as strings to avoid time zone conversion.
    """
    bound_exprs = (
        agg_fn(name).cast("string") for name in columns for agg_fn in (F.min, F.max)
    )
    bounds = increment.agg(*bound_exprs).first()
    dtypes = dict(history.dtypes)
    for name, low, high in zip(columns, bounds[::2], bounds[1::2]):
        typed_bounds = (F.lit(bound).cast(dtypes[name]) for bound in (low, high))
        history = history.filter(F.col(name).between(*typed_bounds))
    return history
