"""Schemas for the three subscriber feeds. Each has a ``customer_id``, string attributes and no constraints."""

from __future__ import annotations

JOIN_KEY = "customer_id"

ATTRIBUTES = {
    "demographics": (
        "age_band",
        "gender",
        "home_emirate",
        "home_community",
        "nationality",
        "marital_status",
        "monthly_income",
        "education_level",
        "occupation_sector",
        "residence_type",
        "years_in_uae",
    ),
    "usage": (
        "data_consumption",
        "call_consumption",
        "international_calling",
        "device_type",
        "social_media_usage",
        "roaming_usage",
        "peak_usage_time",
        "video_streaming",
        "gaming_usage",
        "messaging_apps_usage",
        "voice_call_quality",
    ),
    "lifestyle": (
        "food_lovers",
        "music_lovers",
        "sports_lovers",
        "fashion_lovers",
        "travel_frequency",
    ),
}

# Profile label values.
HIGH_INCOME = "High Income Earners"
MIDDLE_INCOME = "Middle Income Earners"
LOW_INCOME = "Low Income Earners"
INCOME_CATEGORIES = (HIGH_INCOME, MIDDLE_INCOME, LOW_INCOME)
SEGMENTS = ("Premium", "Mass Market", "Value Seekers")


def feed_schema(feed: str) -> str:
    """Return a feed's DDL schema. An explicit schema stops values like ``00501`` from being inferred as numbers."""
    return ", ".join(
        [f"{JOIN_KEY} bigint", *(f"{name} string" for name in ATTRIBUTES[feed])]
    )
