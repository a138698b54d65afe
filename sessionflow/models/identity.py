"""Identity resolution: group user ids that share source session tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import source_token
from sessionflow.graph.components import connected_components
from sessionflow.operators.joins import skew_join
from sessionflow.operators.timing import filter_identified_events
from sessionflow.runtime import materialize


def linked_user_groups(raw_events: DataFrame) -> DataFrame:
    """Return each user's `group_id` (the smallest user id in the group) and `group_size`.

    Users sharing a token are linked to its smallest user id rather than pairwise, so a token on a
    heavily shared device produces only one edge per user.
    """
    user_tokens = (
        filter_identified_events(raw_events)
        .select("user_id", source_token().alias("token"))
        .distinct()
    )
    user_tokens = materialize(user_tokens, "token-users")
    hubs = (
        user_tokens.dropna()
        .groupBy("token")
        .agg(F.min("user_id").alias("hub"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    components = connected_components(
        skew_join(user_tokens, hubs, "token").select("user_id", "hub")
    )
    group_sizes = components.groupBy(F.col("component").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = (
        user_tokens.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    )
    return skew_join(members, group_sizes, "group_id", "left").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
