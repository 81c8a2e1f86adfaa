"""Connected components of a bipartite membership graph.

Members (customers) are linked when they share a group (an account number).
Rather than joining members pairwise within a group, which grows with the
square of a group's size, labels propagate through the groups: each round a
group takes the smallest label of its members and each member the smallest
label of its groups. Both steps are ``min`` aggregations that Spark combines
map-side, so a huge group or a member of very many groups costs no more than
its row count. Pointer jumping then shortcuts chains of labels, so the number
of rounds grows with the logarithm of the longest path rather than its
length. Each round's labels are checkpointed to the shared checkpoint folder,
which keeps plans short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def connected_components(
    membership: DataFrame,
    member: str = "member",
    group: str = "group",
    max_rounds: int = 100,
    rounds: list | None = None,
) -> DataFrame:
    """Label each member with the smallest member id of its component.

    ``membership`` holds ``(group, member)`` pairs with non-NULL values.
    Returns ``(member, component)`` for every member. Each round first passes
    labels through the groups, then lets every member take its label's label
    (pointer jumping), which halves the remaining path lengths; a component of
    diameter ``d`` settles in about ``log2(d)`` rounds. The number of rounds
    run is appended to ``rounds`` when given.
    """
    edges = cut_lineage(membership.select(F.col(group).alias("g"), F.col(member).alias("m")).distinct())
    labels = cut_lineage(edges.select("m").distinct().withColumn("label", F.col("m")))
    for n in range(1, max_rounds + 1):
        group_label = edges.join(labels, "m").groupBy("g").agg(F.min("label").alias("gl"))
        offered = edges.join(group_label, "g").groupBy("m").agg(F.min("gl").alias("offer"))
        stepped = labels.join(offered, "m", "left").select(
            "m",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        hop = stepped.select(F.col("m").alias("_to"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, stepped["label"] == hop["_to"], "left").select(
            "m", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"), "_old"
        )
        updated = cut_lineage(jumped)
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            if rounds is not None:
                rounds.append(n)
            break
    else:
        raise RuntimeError(f"labels did not converge within {max_rounds} rounds")
    return labels.select(F.col("m").alias(member), F.col("label").alias("component"))
