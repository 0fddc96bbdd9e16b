"""Identity resolution: link accounts that share an email or phone number, directly or transitively."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, translate, trim

from tillhouse.operators.components import connected_components
from tillhouse.operators.lookups import lookup
from tillhouse.session import materialize
from tillhouse.sources.extracts import Extracts


def contact_match_keys() -> dict[str, Column]:
    """Return normalized email and phone match keys. Only ASCII is lowercased, so accented letters stay distinct."""
    return {
        "email": translate(trim("email"), ascii_uppercase, ascii_lowercase),
        "phone": regexp_replace("phone", "[^0-9]", ""),
    }


def linked_accounts(extracts: Extracts) -> DataFrame:
    """Return each account with its group's minimum customer ID and size. Unlinked accounts form groups of one.

    Each shared contact is represented by its minimum customer ID, which avoids a pairwise self-join. Only accounts
    that share both their email and phone can connect two such nodes, so the graph stays very small.
    """
    accounts = extracts["customer_account"]
    normalized = accounts.withColumns(contact_match_keys()).unpivot(
        "customer_id", list(contact_match_keys()), "kind", "contact"
    )
    contacts = normalized.filter("contact != ''")
    id_bounds = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
    )
    shared_contacts = lookup(
        contacts,
        id_bounds.filter("first < last"),
        {"kind": "kind", "contact": "contact"},
        "inner",
    )
    edges = materialize(
        shared_contacts.groupBy("customer_id").agg(
            F.min("first").alias("one"), F.max("first").alias("other")
        )
    )

    labeled_edges = lookup(edges, connected_components(edges), {"one": "node"})
    members = materialize(
        labeled_edges.selectExpr("customer_id", "nvl(component, one) AS component")
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    customer_ids = accounts.select("customer_id").distinct()
    return customer_ids.join(
        lookup(members, groups, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "nvl(group_id, customer_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )
