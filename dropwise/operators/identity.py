"""Linking customer numbers that likely belong to one person.

Two customers are linked when their trimmed, lower-cased e-mails are equal,
or when trimmed, lower-cased family name, given names and birth date are
equal and all present.  Groups are connected components of these links.

No pairs are emitted within a shared key: each customer is linked to the key's
smallest customer number, a grouped minimum that is safe for a key shared by a
third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.operators.components import connected_components
from dropwise.session import cut_lineage


def link_keys(customer: DataFrame) -> DataFrame:
    """(customer_id, key) rows: one per link attribute a customer has."""
    email = F.lower(F.trim(F.col("email")))
    fam = F.lower(F.trim(F.col("familyname")))
    giv = F.lower(F.trim(F.col("givennames")))
    dob = F.col("dateofbirth").cast("string")
    by_email = customer.where(email.isNotNull() & (email != "")).select(
        F.col("id").alias("customer_id"), F.array(email).alias("key"))
    by_person = customer.where(fam.isNotNull() & giv.isNotNull() & dob.isNotNull()).select(
        F.col("id").alias("customer_id"), F.array(fam, giv, dob).alias("key"))
    return by_email.unionByName(by_person).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Component label (smallest customer id) for every customer in ``edges``."""
    edges = cut_lineage(edges)
    first = cut_lineage(edges.groupBy("key").agg(F.min("customer_id").alias("first_id")))
    labels = connected_components(edges.join(first, "key").select("customer_id", "first_id"))
    return (edges.select("customer_id").distinct()
            .join(labels.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("label")))


def customer_identity_groups(customer: DataFrame) -> DataFrame:
    labels = connected_groups(link_keys(customer))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select("customer_id", F.col("label").alias("group_id"), "group_size"))
