"""Skew-aware window functions for groups of any size.

Regular groups use plain windows. Skewed groups are range-partitioned into bands by sort order:
each band is windowed separately, and values needed from other bands are joined in. Write logic
once against :class:`GroupOrder`, and :func:`apply_per_group` selects the strategy by group size.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.groups import apply_by_group_size, join_salted
from wakeline.runtime import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class PartialAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Evaluates to null on empty input."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> PartialAggregate:
    return PartialAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def count_agg() -> PartialAggregate:
    return total(F.lit(1))


def least(value: Column | str) -> PartialAggregate:
    return PartialAggregate(value, F.min, F.least)


def max_agg(value: Column | str) -> PartialAggregate:
    return PartialAggregate(value, F.max, F.greatest)


def _aggregate_over_window(
    aggs: Mapping[str, PartialAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}


class GroupOrder(ABC):
    """Ordered window operations per group. Only :meth:`with_smaller` allows ties in ``order_by``."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_neighbours(self, df: DataFrame, order_by: str, value: Column) -> DataFrame:
        """Add ``before`` and ``after``: the lag and lead of ``value``, which must be non-null."""

    @abstractmethod
    def with_running(
        self, df: DataFrame, *order_by: str, **aggs: PartialAggregate
    ) -> DataFrame:
        """Add running aggregates within each group, up to and including the current row."""

    @abstractmethod
    def with_smaller(
        self,
        df: DataFrame,
        order_by: str,
        smaller: Mapping[str, PartialAggregate],
        overall: Mapping[str, PartialAggregate],
    ) -> DataFrame:
        """Add aggregates over lower-ordered rows and over the whole group.

        ``smaller`` covers rows with a strictly smaller non-null ``order_by`` value, and
        ``overall`` covers all rows in the group.
        """

    def with_position(self, df: DataFrame, *order_by: str, name: str) -> DataFrame:
        """Add a zero-based row number within each group as column ``name``."""
        numbered = self.with_running(df, *order_by, **{name: count_agg()})
        return numbered.withColumn(name, (F.col(name) - 1).cast("int"))


class WindowedGroupOrder(GroupOrder):
    """Strategy for groups that fit in one task. All operations share one shuffle on the keys."""

    def _window(self, *order_by: str) -> WindowSpec:
        return Window.partitionBy(self.keys).orderBy(*order_by)

    def with_neighbours(self, df, order_by, value):
        window = self._window(order_by)
        return df.withColumns(
            {"before": F.lag(value).over(window), "after": F.lead(value).over(window)}
        )

    def with_running(self, df, *order_by, **aggs):
        return df.withColumns(
            _aggregate_over_window(aggs, self._window(*order_by).rowsBetween(_FIRST, 0))
        )

    def with_smaller(self, df, order_by, smaller, overall):
        rank_window = self._window("_level")
        columns = _aggregate_over_window(smaller, rank_window.rangeBetween(_FIRST, -1))
        columns |= _aggregate_over_window(
            overall, rank_window.rangeBetween(_FIRST, _LAST)
        )
        ranked = df.withColumn("_level", F.dense_rank().over(self._window(order_by)))
        return ranked.withColumns(columns).drop("_level")


class BandedGroupOrder(GroupOrder):
    """Strategy for skewed groups. A window partition holds at most one band, or one row per band."""

    def with_neighbours(self, df, order_by, value):
        within_band, across_bands = self._windows(order_by)
        banded = self._banded(
            df,
            [order_by],
            before=F.lag(F.max_by(value, order_by)).over(across_bands),
            after=F.lead(F.min_by(value, order_by)).over(across_bands),
        )
        neighbours = {
            "before": F.coalesce(F.lag(value).over(within_band), "before"),
            "after": F.coalesce(F.lead(value).over(within_band), "after"),
        }
        return banded.withColumns(neighbours).drop("_band")

    def with_running(self, df, *order_by, **aggs):
        return self._folded(df, order_by, aggs, {}, up_to=0)

    def with_smaller(self, df, order_by, smaller, overall):
        # Tied rows cannot be split across bands, so pre-aggregate them into one row.
        def bind_to_partials(aggs):
            return {
                name: agg._replace(value=f"_parts.{name}") for name, agg in aggs.items()
            }

        partials = [
            agg.aggregate(agg.value).alias(n)
            for n, agg in {**smaller, **overall}.items()
        ]
        preaggregated = df.groupBy(*self.keys, order_by).agg(
            F.struct(*partials).alias("_parts")
        )
        aggregated = self._folded(
            preaggregated,
            [order_by],
            bind_to_partials(smaller),
            bind_to_partials(overall),
            up_to=-1,
        )
        return join_salted(
            df, aggregated.drop("_parts"), [*self.keys, order_by], F.struct("*")
        )

    def _windows(self, *order_by: str) -> tuple[WindowSpec, WindowSpec]:
        """Return window specs over the rows of a band and over the bands of a group."""
        within_band = Window.partitionBy(*self.keys, "_band").orderBy(*order_by)
        return within_band, Window.partitionBy(self.keys).orderBy("_band")

    def _banded(
        self, df: DataFrame, order_by: Sequence[str], **band_aggs: Column
    ) -> DataFrame:
        # Range boundaries are sampled, so materialize the bands to keep them stable on reuse.
        partitioned = df.repartitionByRange(*self.keys, *order_by)
        banded = materialize(partitioned.withColumn("_band", F.spark_partition_id()))
        band_keys = [*self.keys, "_band"]
        band_stats = banded.groupBy(band_keys).agg(
            *(value.alias(n) for n, value in band_aggs.items())
        )
        return banded.join(materialize(band_stats), band_keys)

    def _folded(self, df, order_by, running, overall, up_to: int) -> DataFrame:
        def to_band_aggs(aggs):
            return {
                n: agg._replace(value=agg.aggregate(agg.value))
                for n, agg in aggs.items()
            }

        within_band, across_bands = self._windows(*order_by)
        band_aggs = _aggregate_over_window(
            to_band_aggs(running), across_bands.rowsBetween(_FIRST, -1)
        )
        band_aggs |= _aggregate_over_window(
            to_band_aggs(overall), across_bands.rowsBetween(_FIRST, _LAST)
        )
        local_aggs = _aggregate_over_window(
            running, within_band.rowsBetween(_FIRST, up_to)
        )
        merged = {
            name: agg.merge(F.col(name), local_aggs[name])
            for name, agg in running.items()
        }
        return self._banded(df, order_by, **band_aggs).withColumns(merged).drop("_band")


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOrder], DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` with the :class:`GroupOrder` strategy suited to each group's size.

    ``transform`` must process each group independently.
    """
    return apply_by_group_size(
        df,
        keys,
        whole=lambda regular: transform(regular, WindowedGroupOrder(keys)),
        split=lambda skewed: transform(skewed, BandedGroupOrder(keys)),
        census=census,
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: str,
    name: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based row number per group as column ``name``. ``order_by`` must have no ties."""
    return apply_per_group(
        df,
        keys,
        lambda group, group_order: group_order.with_position(
            group, *order_by, name=name
        ),
        census,
    )


def with_run_number(
    df: DataFrame, group_order: GroupOrder, order_by: str, value: Column, name: str
) -> DataFrame:
    """Number consecutive runs of equal ``value`` from 1, in column ``name``.

    Also adds ``next``, the ``order_by`` value of the following row.
    """
    with_adjacent = group_order.with_neighbours(
        df, order_by, F.struct(order_by, value.alias("value"))
    )
    is_run_start = (~F.col("before.value").eqNullSafe(value)).cast("int")
    next_sort_key = F.col("after")[order_by].alias("next")
    flagged = with_adjacent.select(
        *df.columns, next_sort_key, is_run_start.alias("_starts")
    )
    numbered = group_order.with_running(flagged, order_by, **{name: total("_starts")})
    return numbered.withColumn(name, F.col(name).cast("int")).drop("_starts")
