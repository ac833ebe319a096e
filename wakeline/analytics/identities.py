"""Entity resolution for boats whose sail numbers have several spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.components import connected_components, relabel
from wakeline.operators.groups import join_salted
from wakeline.operators.typed import with_long_name, with_typed
from wakeline.runtime import materialize
from wakeline.schemas import BOAT_KEY


def resolve_boats(bronze: DataFrame, long_names: DataFrame | None = None) -> DataFrame:
    """Map each race and sail number to its boat's most frequent spelling and spelling count.

    Sail numbers belong to the same boat if they are transitively connected by shared sailors. The
    graph is bipartite, so a sailor listed under many sail numbers adds one edge per number rather
    than one per pair.
    """
    race_key = ["race_id"]
    raw_counts = bronze.groupBy("race_id", "nationality_sail", "skipper_boat").count()
    entries = materialize(
        with_typed(with_long_name(raw_counts, long_names), "sail", "sailor")
        .groupBy(*BOAT_KEY, "sailor")
        .agg(F.sum("count").alias("row_count"))
    ).filter("sail != ''")
    edges = entries.filter("sailor != ''").selectExpr(
        "race_id", "'sail:' || sail AS a", "'sailor:' || sailor AS b"
    )
    sails = entries.groupBy(BOAT_KEY).agg(
        F.sum("row_count").alias("row_count"), F.expr("'sail:' || sail AS boat")
    )
    sails = materialize(
        relabel(sails, race_key, "boat", connected_components(edges, race_key))
    )
    boats = sails.groupBy(*race_key, "boat").agg(
        F.min_by("sail", F.struct(-F.col("row_count"), "sail")).alias("main_sail"),
        F.count("*").alias("spellings"),
    )
    resolved = join_salted(sails, boats, [*race_key, "boat"], "sail")
    return resolved.select(*BOAT_KEY, "row_count", "main_sail", "spellings")
