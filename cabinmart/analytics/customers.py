"""Customer analytics: value concentration, group adoption and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.functions.measures import sum_money, zero_if_null, ratio, totals
from cabinmart.functions.segments import UNKNOWN_GROUP
from cabinmart.models.dimensions import LIFETIME_MEASURES, with_lifetime_value
from cabinmart.operators.graphs import connected_components
from cabinmart.operators.joins import join_aggregate
from cabinmart.operators.running import with_global_rank
from cabinmart.runtime import materialize


def compute_value_deciles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate customers into deciles by lifetime booking value. Decile 1 has the highest value."""
    gbv = F.col("lifetime_gbv_eur")
    lifetime_values = with_lifetime_value(
        _drop_null_customer_ids(customers).select("customer_id").distinct(), orders
    )
    sort_keys = [gbv.desc(), F.col("customer_id")]
    ranked = with_global_rank(
        lifetime_values.select("customer_id", "lifetime_orders", gbv), sort_keys
    )
    deciles = ranked.groupBy(
        F.expr("int(1 + 10 * (rank - 1) div ranked_rows)").alias("decile")
    ).agg(
        F.count("*").alias("customers"),
        F.sum("lifetime_orders").alias("orders"),
        sum_money(gbv).alias("gbv_eur"),
        F.min(gbv).alias("min_gbv_eur"),
        F.max(gbv).alias("max_gbv_eur"),
    )
    return deciles.withColumn(
        "gbv_share", ratio("gbv_eur", ranked.agg(F.sum(gbv)).scalar())
    )


def compute_group_adoption(
    customers: DataFrame, groups: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute member counts, adoption rate and lifetime value per group, including IDs missing from `groups`."""
    group_key = "customer_group_id"
    members = (
        customers.where(F.col(group_key).isNotNull())
        .select(group_key, "customer_id")
        .distinct()
    )
    adoption = (
        with_lifetime_value(members, orders)
        .groupBy(group_key)
        .agg(
            F.count("customer_id").alias("members"),
            F.count_if(F.col("lifetime_orders") > 0).alias("ordering_members"),
            *totals(*LIFETIME_MEASURES),
        )
    )
    group_lookup = (
        groups.where(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(F.min("customer_group_type").alias("type"), F.lit(True).alias("is_listed"))
    )
    return group_lookup.join(adoption, group_key, "full").select(
        group_key,
        F.when(F.col("is_listed"), F.col("type"))
        .otherwise(UNKNOWN_GROUP)
        .alias("customer_segment"),
        *(
            zero_if_null(name).alias(name)
            for name in adoption.columns
            if name != group_key
        ),
        ratio("ordering_members", "members").alias("adoption_rate"),
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Assign one entity ID to accounts linked, directly or transitively, by an email address or phone number.

    The entity ID is the minimum customer ID in the connected component. Accounts sharing a contact value are
    linked only to the minimum ID among them, so a phone shared by n accounts yields n edges rather than n squared.
    """
    accounts = _drop_null_customer_ids(customers)
    contacts = accounts.unpivot(
        "customer_id", ["email", "phone_number"], "kind", "contact"
    )
    shared_contacts = (
        contacts.where(F.col("contact") != "")
        .groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("target"), F.max("customer_id").alias("last"))
        .where(F.col("target") < F.col("last"))
    )
    edges = join_aggregate(
        contacts, shared_contacts, ["kind", "contact"], "inner"
    ).withColumnRenamed("customer_id", "source")

    components = materialize(connected_components(edges))
    entities = components.groupBy("component").agg(
        F.min("node").alias("entity_id"), F.count("*").alias("entity_size")
    )
    entity_mapping = join_aggregate(
        components, entities, "component"
    ).withColumnRenamed("node", "customer_id")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(entity_mapping, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("entity_id", "customer_id").alias("entity_id"),
            F.coalesce("entity_size", F.lit(1)).alias("entity_size"),
        )
    )


def _drop_null_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("customer_id").isNotNull())
