"""Entity resolution for artist IDs that refer to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.scratch import materialize


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Return each artist ID with its group ID (the group's minimum artist ID) and group size.

    IDs that share a name are grouped transitively. Each ID is linked only to the minimum ID for
    its name, so the edge count for a common name is linear rather than quadratic.
    """
    artists = catalog.filter(F.col("artist_id").isNotNull())
    artist_names = artists.filter(F.col("artist_name") != "").select(
        "artist_name", "artist_id"
    )
    min_ids = artist_names.groupBy("artist_name").agg(F.min("artist_id").alias("dst"))
    edges = skew_join(artist_names, min_ids, ["artist_name"]).withColumnRenamed(
        "artist_id", "src"
    )
    components = connected_components(edges).toDF("artist_id", "group_id")

    groups = materialize(
        artists.select("artist_id", F.col("artist_id").alias("group_id"))
        .union(components)
        .groupBy("artist_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return skew_join(groups, group_sizes, ["group_id"]).select(
        "artist_id", "group_id", "group_size"
    )
