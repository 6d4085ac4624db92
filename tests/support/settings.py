"""Spark session settings for the tests."""

# Exercise large-scale code paths on small inputs: lower skew thresholds, disable partition coalescing and auto-broadcast.
STRESS_SETTINGS = {
    "spark.martwright.groupRows": "9",
    "spark.martwright.probedVersions": "3",
    "spark.martwright.basketItems": "4",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
