"""Market basket analysis: co-purchased product pairs, connected components and PageRank.

Two products are linked if at least two orders contain both. Orders of every size are included.

Products that appear in exactly the same orders are equivalent: they are linked to each other and have identical links
to all other products. Each equivalence class is collapsed into one graph node, so a very large order that is placed
twice adds a single node instead of all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators import graph
from cartlake.operators.joins import lookup_join
from cartlake.operators.lineage import checkpoint, stage
from cartlake.operators.pairs import find_cooccurring_pairs


def _build_memberships(items: DataFrame) -> DataFrame:
    rows = items.select(
        F.col("order_id").alias("group"), F.col("product_id").alias("member")
    )
    return checkpoint(rows.dropna().distinct())


def _group_equivalent_products(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the `member` to `node` mapping for products in two or more orders, and each node's `size` and `orders`.

    A node is identified by the smallest product ID in its equivalence class. Order sets are compared by
    size and a 128-bit digest, so a best seller's orders never have to be collected.
    """
    digests = {
        f"digest{seed}": F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (0, 1)
    }
    signatures = memberships.groupBy("member").agg(
        F.count("*").alias("orders"), *(v.alias(k) for k, v in digests.items())
    )
    signatures = stage(signatures.filter("orders > 1"))
    signature_columns = ["orders", *digests]
    nodes = stage(
        signatures.groupBy(signature_columns).agg(
            F.min("member").alias("node"), F.count("*").alias("size")
        )
    )
    return lookup_join(signatures, nodes, signature_columns).select(
        "member", "node"
    ), nodes.select("node", "size", "orders")


def _build_adjacency(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the number of `links` and their total `weight` from one product in `node` to those in `neighbour`."""
    representatives = stage(
        lookup_join(
            memberships,
            nodes.select(F.col("node").alias("member")),
            "member",
            "left_semi",
        )
    )
    edges = (
        find_cooccurring_pairs(representatives)
        .select("member_a", "member_b", "shared")
        .toDF("a", "b", "orders")
    )
    neighbour_edges = lookup_join(
        graph.symmetrize_edges(edges),
        nodes.select("node", "size").toDF("neighbour", "links"),
        "neighbour",
    )
    self_loops = nodes.filter("size > 1").selectExpr(
        "node", "node AS neighbour", "orders", "size - 1 AS links"
    )
    return stage(
        neighbour_edges.unionByName(self_loops)
        .withColumn("weight", F.col("links") * F.col("orders"))
        .drop("orders")
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return every linked product pair with its lift and its confidence in both directions."""
    memberships = _build_memberships(items)
    basket_count = memberships.select(F.count_distinct("group")).scalar()
    pair_orders = F.col("shared")
    orders_a = F.col("groups_a")
    orders_b = F.col("groups_b")
    return find_cooccurring_pairs(memberships).select(
        F.col("member_a").alias("product_a"),
        F.col("member_b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a * basket_count / orders_b).alias("lift"),
    )


def copurchase_groups(items: DataFrame) -> DataFrame:
    """Assign every sold product to its connected component. Unlinked products form singleton groups."""
    memberships = _build_memberships(items)
    members, nodes = _group_equivalent_products(memberships)
    adjacency = _build_adjacency(memberships, nodes)
    edges = (
        adjacency.filter("node < neighbour").select("node", "neighbour").toDF("a", "b")
    )
    components = graph.connected_components(edges)
    node_components = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_sizes = node_components.groupBy("component").agg(
        F.sum("size").alias("products")
    )
    degrees = adjacency.groupBy("node").agg(F.sum("links").alias("degree"))
    product_groups = lookup_join(
        members,
        lookup_join(node_components, component_sizes, "component").join(
            degrees, "node", "left"
        ),
        "node",
    )
    products = memberships.select("member").distinct()
    return products.join(product_groups, "member", "left").select(
        F.col("member").alias("product_key"),
        F.coalesce("component", "member").alias("group_key"),
        F.coalesce("products", F.lit(1)).alias("group_size"),
        F.zeroifnull("degree").alias("link_count"),
    )


def copurchase_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every linked product, weighting links by shared order count."""
    memberships = _build_memberships(items)
    members, nodes = _group_equivalent_products(memberships)
    adjacency = _build_adjacency(memberships, nodes)
    linked_product_count = (
        nodes.join(adjacency.select("node").distinct(), "node")
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    ranks = lookup_join(
        members,
        graph.page_rank(adjacency, linked_product_count, iterations, damping),
        "node",
    )
    return ranks.select(
        F.col("member").alias("product_key"),
        F.col("weight").alias("link_weight"),
        "score",
    )
