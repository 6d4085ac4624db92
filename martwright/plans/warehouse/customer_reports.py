"""Customer reports: customer value, cohort retention and identity resolution."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.money import zero_if_null
from martwright.operators.components import connected_components
from martwright.operators.keys import number_rows
from martwright.plans.warehouse.sales_reports import amount_or_zero, with_order_sales
from martwright.sources.workspace import materialize

_QUINTILES = 5


def _quintile(df: DataFrame, value_column: str, key_column: str) -> Column:
    """Return the exact quintile of ``value_column``, based on the fraction of rows with a strictly lower value.

    At least k/5 of n rows are below a value if and only if it exceeds the value at position ceil(kn/5),
    so four cut points from a distributed sort are enough to bucket every row, regardless of ties.
    """
    ranked = number_rows(
        df.select(value_column, key_column), [value_column, key_column], "position"
    )
    row_count = ranked.count()
    positions = (
        [-(-k * row_count // _QUINTILES) for k in range(1, _QUINTILES)]
        if row_count
        else []
    )
    cut_points = dict(
        ranked.filter(F.col("position").isin(positions))
        .select("position", value_column)
        .collect()
    )
    return sum(
        (
            (F.col(value_column) > F.lit(cut_points[position])).cast("int")
            for position in positions
        ),
        F.lit(1),
    )


def value_summary(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Compute each customer's order count, recency in days, spend and spend quintile (buyers only)."""
    sales = with_order_sales(orders, lines)
    totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.datediff(F.lit(as_of), F.max("order_date").cast("date")).alias(
            "recency_days"
        ),
        F.sum("sales_amount").alias("spend"),
    )
    summary = materialize(
        customers.join(totals, "customer_id", "left").select(
            "customer_id",
            zero_if_null("order_count").alias("order_count"),
            "recency_days",
            amount_or_zero("spend").alias("spend"),
        )
    )
    is_buyer = F.col("order_count") > 0
    quintile = _quintile(summary.filter(is_buyer), "spend", "customer_id")
    return summary.withColumn("spend_quintile", F.when(is_buyer, quintile))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active customers and retention by cohort (month of first purchase) and months elapsed.

    Orders are first deduplicated by customer and month, so both windows have at most one row per month
    in each partition.
    """

    def to_month_index(column: str) -> Column:
        return F.year(column) * 12 + F.month(column)

    customer_months = (
        orders.select("customer_id", month_start(F.col("order_date")).alias("month"))
        .dropna()
        .distinct()
    )
    active_counts = (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (to_month_index("month") - to_month_index("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every customer in a cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def _normalize_contacts(customers: DataFrame) -> DataFrame:
    """Return each account's normalized email and phone, prefixed by type so an email never matches a phone."""
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(phone.rlike("[1-9]"), F.concat(F.lit("phone:"), phone)),
    )
    return customers.select(
        "customer_id", F.explode(contacts).alias("contact")
    ).dropna()


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts that are linked, directly or transitively, by a shared email or phone.

    Each shared contact maps to one node, its minimum customer ID, however many accounts share it. Only an
    account that shares both its email and phone can connect two nodes, so the graph is far smaller than the table.
    """
    contacts = _normalize_contacts(customers)
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("leader"), F.count("*").alias("accounts")
    )
    edges = materialize(
        contacts.join(materialize(contact_stats.filter("accounts > 1")), "contact")
        .groupBy("customer_id")
        .agg(F.min("leader").alias("node"), F.max("leader").alias("other"))
    )
    labelled_edges = edges.join(
        materialize(connected_components(edges.select("node", "other"))), "node", "left"
    )
    members = labelled_edges.select(
        "customer_id", F.coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("lowest"), F.count("*").alias("size")
    )
    return customers.join(
        members.join(materialize(clusters), "component"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("lowest", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
