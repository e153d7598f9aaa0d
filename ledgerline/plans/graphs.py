"""Linking records into groups: customer identities and fraud rings.

Both jobs build a bipartite graph - customers on one side, shared attributes
(an e-mail, a name-and-city pair, a merchant) on the other - and take its
connected components. Linking each customer to the attribute node, rather
than to every other customer sharing it, keeps the edge count linear in the
rows even when one attribute is shared by a third of all customers.

Node ids are text: customers are prefixed with '0' and attributes with '1',
so the smallest node of a component holding a customer is always its
smallest customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.graph import connected_components


def _customer_node(c) -> Column:
    return F.concat(F.lit("0"), c)


def _attribute_node(kind: str, *parts) -> Column:
    return F.concat(F.lit("1" + kind + ":"), F.concat_ws("\u0000", *parts))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customer ids linked, however indirectly, by a shared e-mail or name and city."""
    cust = _customer_node(F.col("customer_id"))
    by_email = customers.filter(F.col("email").isNotNull()).select(
        cust.alias("src"), _attribute_node("e", F.col("email")).alias("dst")
    )
    by_name_city = customers.filter(F.col("full_name").isNotNull() & F.col("city").isNotNull()).select(
        cust.alias("src"), _attribute_node("n", F.col("full_name"), F.col("city")).alias("dst")
    )
    alone = customers.select(cust.alias("src"), cust.alias("dst"))
    edges = by_email.unionByName(by_name_city).unionByName(alone).distinct()
    components = connected_components(edges)
    members = components.filter(F.col("node").startswith("0")).select(
        F.substring("node", 2, 1 << 30).alias("customer_id"), F.substring("label", 2, 1 << 30).alias("cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return members.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def fraud_merchant_components(transactions: DataFrame) -> DataFrame:
    """Customers connected through merchants where they suffered fraud, with component sizes."""
    fraud = transactions.filter(
        F.col("is_fraud") & F.col("customer_id").isNotNull() & F.col("merchant_name").isNotNull()
    ).select("customer_id", "merchant_name")
    per_pair = fraud.groupBy("customer_id", "merchant_name").agg(F.count(F.lit(1)).alias("_rows"))
    edges = per_pair.select(
        _customer_node(F.col("customer_id")).alias("src"), _attribute_node("m", F.col("merchant_name")).alias("dst")
    )
    components = connected_components(edges)
    is_customer = F.col("node").startswith("0")
    sizes = components.groupBy("label").agg(
        F.count_if(is_customer).alias("component_customers"),
        F.count_if(~is_customer).alias("component_merchants"),
    )
    rows_per_customer = per_pair.groupBy("customer_id").agg(F.sum("_rows").alias("_rows"))
    members = components.filter(is_customer).select(
        F.substring("node", 2, 1 << 30).alias("customer_id"), "label"
    )
    with_rows = members.join(rows_per_customer, "customer_id")
    component_rows = with_rows.groupBy("label").agg(F.sum("_rows").alias("fraud_rows"))
    return (
        with_rows.join(sizes, "label")
        .join(component_rows, "label")
        .select(
            "customer_id",
            F.substring("label", 2, 1 << 30).alias("component_id"),
            "component_customers",
            "component_merchants",
            F.col("fraud_rows").cast("long"),
        )
    )
