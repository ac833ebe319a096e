"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A draw's virtual finish time is the
cumulative word count of its queue, including the draw, divided by the source's target. When sorted
by finish time, every prefix preserves the source proportions, and the mix is the longest prefix
within the budget. Cumulative sums are range-partitioned, so no task holds an entire source.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.linking import deduplicate_by_key
from wakeline.llm.words import WORD_PATTERN
from wakeline.operators.ordered import BandedGroupOrder, count_agg, total
from wakeline.runtime import broadcast_if_small, materialize, scratch_scope


class SourceMix(NamedTuple):
    """A sample of ``documents``, weighted by source.

    ``sizes`` has a unique ``row`` id per document and ``targets`` has one row per source. ``draws``
    has the ``row``, ``epoch``, ``finish_time`` and 1-based ``position`` of each sampled document.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    draws: DataFrame

    def summary(self) -> DataFrame:
        """Return ``size``, ``taken``, ``source_size`` and ``target`` in words, per input row."""
        draw_counts = self.draws.groupBy("row").count()
        sampled_words = F.col("size") * F.coalesce("count", F.lit(0))
        return (
            _join_by_source(self.sizes, self.targets)
            .join(draw_counts, "row", "left")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words.alias("taken"),
                "source",
            )
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per draw, in mix order."""
        key = ["doc_id", "fingerprint"]
        duplicate_keys = materialize(
            self.sizes.groupBy(key).count().filter("count > 1").select(key)
        )
        key_exprs = [self.documents["doc_id"], _fingerprint(self.documents)]
        deduplicated = deduplicate_by_key(
            self.documents, key_exprs, duplicate_keys
        ).select(F.struct(*key_exprs).alias("key"), F.struct("*").alias("document"))
        positions = self.draws.join(self.sizes, "row").select(
            F.struct(*key).alias("key"), "position"
        )
        sampled = deduplicated.join(broadcast_if_small(materialize(positions)), "key")
        return sampled.orderBy("position").select("document.*")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> SourceMix:
    """Sample ``budget_share`` times the total word count, split by each ``source``'s ``weight``.

    Reads ``doc_id``, ``source`` and ``text``. Documents are sampled whole and at most
    ``max_epochs`` times; a source's shortfall is redistributed to the others by weight. The
    result depends on the rows and ``seed``, not on row order or partitioning.

    A null text has size 0, and a null source is treated as a regular source. A source with no
    words or no positive weight has target 0 and is not sampled; duplicate weight entries are
    summed. Every row counts as a document, even with a null or duplicate id. Ties in finish time
    are broken by source, then by queue order. Empty input produces empty output.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with scratch_scope(documents.sparkSession) as retain:
        sizes = retain(
            documents.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                _fingerprint(documents),
                "source",
                word_count.alias("size"),
            )
        )
        source_sizes = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        budget = budget_share * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
        targets = retain(
            _allocate_source_budgets(source_sizes, weights, budget, max_epochs)
        )

        queues = (
            _join_by_source(sizes, targets.filter("target > 0"))
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
            .select(
                F.struct("source").alias("queue"),
                F.xxhash64(F.lit(seed), "epoch", "fingerprint").alias("lot"),
                *("epoch", "row", "size", "target"),
            )
        )
        queue_totals = BandedGroupOrder(["queue"]).with_running(
            queues, "epoch", "lot", "row", sent=total("size")
        )
        with_finish_time = queue_totals.withColumn(
            "finish_time", F.col("sent") / F.col("target")
        )
        scheduled = BandedGroupOrder([]).with_running(
            with_finish_time.drop("sent", "target"),
            *("finish_time", "queue", "epoch", "lot", "row"),
            words=total("size"),
            position=count_agg(),
        )
        draws = scheduled.filter(F.col("words") <= budget)
        return SourceMix(
            documents,
            sizes,
            targets,
            retain(draws.select("row", "epoch", "finish_time", "position")),
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` in code point order, null last."""
    sources = (
        documents.select("source").distinct().withColumn("last", F.isnull("source"))
    )
    ranked = BandedGroupOrder([]).with_position(sources, "last", "source", name="place")
    weight = F.lit([float(value) for value in cycle])[F.col("place") % len(cycle)]
    return ranked.select("source", weight.alias("weight"))


def _fingerprint(documents: DataFrame) -> Column:
    columns = [documents[name] for name in ("doc_id", "source", "text")]
    return F.xxhash64(*columns, *map(F.isnull, columns)).alias("fingerprint")


def _join_by_source(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    lookup = lookup.withColumnRenamed("source", "of_source")
    return df.join(lookup, F.expr("source <=> of_source"), how).drop("of_source")


def _allocate_source_budgets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to source capacity.

    Sources are sorted by when they are exhausted. Assuming the first k are exhausted gives a lower
    bound on the fill level of the rest that is exact for the true k, so the level is the maximum.
    """
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        "source"
    )
    source_weights = positive_weights.agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = _join_by_source(source_sizes, source_weights, "left")
    sources = materialize(
        weighted.withColumn("most", F.col("source_size") * max_epochs)
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    running_totals = BandedGroupOrder([]).with_running(
        sources.filter("weight > 0").withColumn(
            "dry_at", F.col("most") / F.col("weight")
        ),
        *("dry_at", "source"),
        most_so_far=total("most"),
        weight_so_far=total("weight"),
    )
    remaining_words = budget - (F.col("most_so_far") - F.col("most"))
    remaining_weight = F.greatest(
        total_weight - F.col("weight_so_far"), F.lit(0)
    ) + F.col("weight")
    fill_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least("most", F.coalesce("weight", F.lit(0.0)) * fill_level)
    return sources.select("source", "source_size", "weight", target.alias("target"))
