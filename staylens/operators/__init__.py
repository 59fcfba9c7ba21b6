"""Reusable DataFrame steps shared by the batch and streaming jobs."""

from staylens.operators.bookings import (
    CALENDAR,
    MONTH_BLIND,
    distinct_versions,
    latest_versions,
    with_stay,
)
from staylens.operators.enrich import enrich, enriched_counts, stays
from staylens.operators.joins import checked_broadcast, hot_keys, join_dimension, salted_join
from staylens.operators.merge import current_table, merge_batch, merge_stream_batch
from staylens.operators.validation import (
    booking_rules,
    failed_rules,
    split_by_rules,
    weather_rules,
)
from staylens.operators.weather import (
    distinct_passing_readings,
    passes_temperature,
    passing_counts_per_hotel,
    passing_weather,
    weather_stats_per_hotel,
)

__all__ = [
    "CALENDAR", "MONTH_BLIND", "booking_rules", "checked_broadcast", "current_table",
    "distinct_passing_readings", "distinct_versions", "enrich", "enriched_counts",
    "failed_rules", "hot_keys", "join_dimension", "latest_versions", "merge_batch",
    "merge_stream_batch", "passes_temperature", "passing_counts_per_hotel",
    "salted_join", "split_by_rules", "stays", "weather_rules",
    "weather_stats_per_hotel", "with_stay",
]
