"""Synthetic subscriber feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.draws import DEFAULT_SEED
from martwright.operators.synthesis import choice, synthesize, weighted_choice
from martwright.plans.profiles.feeds import JOIN_KEY

# Column generators for each feed. Values are sampled uniformly unless weights are given.
FEEDS = {
    "demographics": {
        "age_band": choice("18-24", "25-34", "35-44", "45-54", "55+"),
        "gender": choice("M", "F"),
        "home_emirate": choice("Dubai", "Abu Dhabi", "Sharjah", "Ajman", "RAK"),
        "home_community": choice(
            "Downtown", "Marina", "JBR", "Silicon Oasis", "Palm Jumeirah"
        ),
        "nationality": choice("UAE", "Indian", "Pakistani", "British", "American"),
        "marital_status": choice("Single", "Married", "Divorced"),
        "monthly_income": choice(
            "Below 5000 AED",
            "5000-10000 AED",
            "10001-20000 AED",
            "20001-30000 AED",
            "30001-50000 AED",
            "Above 50000 AED",
        ),
        "education_level": choice(
            "High School", "Diploma", "Bachelors", "Masters", "PhD"
        ),
        "occupation_sector": choice(
            "Government",
            "Private Sector",
            "Self-Employed",
            "Healthcare",
            "Education",
            "Technology",
            "Finance",
            "Retail",
            "Construction",
        ),
        "residence_type": choice(
            "Apartment", "Villa", "Townhouse", "Shared Accommodation"
        ),
        "years_in_uae": choice(
            "Less than 1 year",
            "1-3 years",
            "3-5 years",
            "5-10 years",
            "More than 10 years",
            "UAE National",
        ),
    },
    "usage": {
        "data_consumption": weighted_choice({"Low": 0.3, "Mid": 0.5, "High": 0.2}),
        "call_consumption": weighted_choice({"Low": 0.25, "Mid": 0.5, "High": 0.25}),
        "international_calling": choice("Yes", "No"),
        "device_type": weighted_choice({"iPhone": 0.35, "Samsung": 0.4, "Other": 0.25}),
        "social_media_usage": choice("High", "Medium", "Low"),
        "roaming_usage": choice("Frequent", "Occasional", "Never"),
        "peak_usage_time": choice("Morning", "Afternoon", "Evening", "Night"),
        "video_streaming": choice("High", "Medium", "Low"),
        "gaming_usage": choice("Yes", "No"),
        "messaging_apps_usage": choice("High", "Medium", "Low"),
        "voice_call_quality": weighted_choice(
            {"Excellent": 0.4, "Good": 0.3, "Fair": 0.2, "Poor": 0.1}
        ),
    },
    "lifestyle": {
        "food_lovers": choice("Yes", "No"),
        "music_lovers": choice("Yes", "No"),
        "sports_lovers": choice("Yes", "No"),
        "fashion_lovers": choice("Yes", "No"),
        "travel_frequency": choice("Frequent", "Occasional"),
    },
}


def make_feed(
    spark: SparkSession, feed_name: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a feed for subscriber IDs 1 to ``size``, sampling each attribute independently."""
    return synthesize(spark, size, JOIN_KEY, FEEDS[feed_name], seed)
