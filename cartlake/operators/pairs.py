"""Find pairs of members that co-occur in more than one group, such as products in baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import stage

# Groups up to this size have fewer than eight pairs per member, so enumerating their pairs takes linear time.
SMALL_GROUP_THRESHOLD = 16
BLOCK_SIZE = 128


def find_cooccurring_pairs(
    memberships: DataFrame,
    small_group_threshold: int = SMALL_GROUP_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all member pairs that share at least two groups, given distinct, non-null (`group`, `member`) rows.

    Returns `member_a` < `member_b`, their shared group count as `shared`, and each member's group count
    as `groups_a` and `groups_b`. `memberships` is read several times and should be checkpointed.

    Enumerating every group's pairs would be quadratic in the largest group size. Prefix filtering
    (Chaudhuri, Ganti and Kaushik, 2006) avoids that and stays exact: each member of a large group is
    excluded from its largest group. A pair loses at most one shared group this way, so every qualifying
    pair remains a candidate, and one lookup restores its count. The largest group overall produces no
    candidates, and the second largest produces no false positives.
    """
    large_groups = stage(
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > small_group_threshold)
    )
    with_sizes = lookup_join(memberships, large_groups, "group", "left")
    in_large_groups = stage(with_sizes.filter(F.col("size").isNotNull()))
    largest_groups = in_large_groups.groupBy("member").agg(
        F.max(F.struct("size", "group")).alias("largest")
    )
    group_counts = memberships.groupBy("member").agg(F.count("*").alias("groups"))
    members = group_counts.filter(F.col("groups") > 1).join(
        largest_groups, "member", "left"
    )
    prefix_memberships = lookup_join(with_sizes, members, "member").filter(
        ~F.col("group").eqNullSafe(F.col("largest.group"))
    )

    # Only the smaller of the two excluded groups can contain both members. One is known to be in it; look up the other.
    excluded_group = F.least("a.largest", "b.largest")
    lookup_member = F.when(
        F.col("a.largest") == excluded_group, F.col("b.member")
    ).otherwise(F.col("a.member"))
    pair_columns = [
        F.col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in ("member", "groups")
        for side in "ab"
    ]
    cooccurrences = _generate_candidate_pairs(prefix_memberships, block_size)
    candidates = cooccurrences.groupBy(
        *pair_columns,
        excluded_group["group"].alias("group"),
        lookup_member.alias("member"),
    ).count()

    verified = lookup_join(candidates, in_large_groups, ["group", "member"], "left")
    shared_count = (F.col("count") + F.col("size").isNotNull().cast("int")).alias(
        "shared"
    )
    return verified.select(
        "member_a", "member_b", shared_count, "groups_a", "groups_b"
    ).filter(F.col("shared") > 1)


def _generate_candidate_pairs(
    prefix_memberships: DataFrame, block_size: int
) -> DataFrame:
    """Generate member pairs `a` < `b` within each prefix-filtered group.

    Large groups are hashed into blocks and each block pair gets its own shuffle key, so a task holds
    about two blocks of a group at a time and the work is distributed across the cluster.
    """
    num_blocks = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    replicated = prefix_memberships.select(
        "group",
        F.struct(
            "member",
            "groups",
            "largest",
            F.pmod(F.xxhash64("member"), num_blocks).alias("block"),
        ).alias("entry"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other_block"),
    )
    block_pairs = replicated.groupBy(
        "group",
        F.least("entry.block", "other_block").alias("low"),
        F.greatest("entry.block", "other_block").alias("high"),
    ).agg(F.collect_list("entry").alias("entries"))
    matches_block_pair = (F.col("low") == F.col("high")) | (
        F.col("a.block") != F.col("b.block")
    )
    return (
        block_pairs.withColumn("a", F.explode("entries"))
        .withColumn("b", F.explode("entries"))
        .filter((F.col("a.member") < F.col("b.member")) & matches_block_pair)
        .select("a", "b")
    )
