"""Connected components and duplicate account clustering."""

from pyspark.sql import DataFrame

from viewmere.functions.sql import named_exprs
from viewmere.functions.text import normalize_email
from viewmere.operators.cleaning import drop_null_keys
from viewmere.operators.conform import get_arrival_order_column
from viewmere.operators.joins import join_dimension
from viewmere.workspace import materialize

_BIDIRECTIONAL_EDGES_SQL = "inline(array(struct(high AS node, low AS neighbour), struct(low AS node, high AS neighbour)))"


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    adjacency = edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL)
    min_nodes = adjacency.groupBy(*named_exprs(low="node")).agg(
        *named_exprs(least="min(least(node, neighbour))")
    )
    return (
        join_dimension(edges, min_nodes, "low")
        .selectExpr("high", "least AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_nodes = edges.groupBy("high").agg(*named_exprs(least="min(low)"))
    return (
        join_dimension(edges, min_nodes, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        edges.selectExpr(_BIDIRECTIONAL_EDGES_SQL)
        .groupBy("node")
        .agg(*named_exprs(degree="count(*)", least="min(neighbour)"))
    )
    return nodes.filter("degree > 1 AND least < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014): a chain of n nodes converges in about log n iterations,
    the edge count never grows, and no step collects a node's neighbours. Each iteration is checkpointed.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    current_edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.selectExpr("high AS node", "low AS root")


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, given a (node, parent) table in which each root is its own parent.

    Uses pointer jumping: each iteration points every node at its grandparent, so a path of n nodes takes about
    log n iterations.
    """
    pointers = materialize(
        parents.toDF("node", "root").selectExpr("*", "node != root AS moved")
    )
    while not pointers.filter("moved").isEmpty():
        grandparents = join_dimension(
            pointers, pointers.selectExpr("node AS root", "root AS further"), "root"
        )
        pointers = materialize(
            grandparents.selectExpr(
                "node", "further AS root", "further != root AS moved"
            )
        )
    return pointers.drop("moved")


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Cluster accounts that share an email address, directly or transitively.

    A cluster's main account is the first in arrival order. Accounts are linked to the first account for each of
    their emails rather than pairwise, so a widely shared email adds only one edge per account.
    """
    valid_users = drop_null_keys(users, ["user_id"])
    accounts = materialize(
        valid_users.groupBy("user_id").agg(
            *named_exprs(node=f"min({get_arrival_order_column(users)})")
        )
    )
    emails = drop_null_keys(
        valid_users.select("user_id", normalize_email("email").alias("address")),
        ["address"],
    )
    account_emails = join_dimension(emails.distinct(), accounts, "user_id")
    first_accounts = account_emails.groupBy("address").agg(
        *named_exprs(first_holder="min(node)")
    )
    roots = connected_components(
        join_dimension(account_emails, first_accounts, "address").select(
            "node", "first_holder"
        )
    )
    clusters = (
        roots.groupBy("root")
        .agg(*named_exprs(cluster_size="count(*) + 1"))
        .join(accounts.selectExpr("node AS root", "user_id AS main_user_id"), "root")
    )
    members = accounts.join(roots, "node", "left").selectExpr(
        "user_id", "coalesce(root, node) AS root"
    )
    return join_dimension(members, clusters, "root", "left").selectExpr(
        "user_id",
        "coalesce(main_user_id, user_id) AS main_user_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
