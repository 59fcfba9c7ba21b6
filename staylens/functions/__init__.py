"""Column expressions used by the jobs."""

from staylens.functions.dates import (
    legacy_epoch_seconds,
    month_blind_date,
    month_start,
    parse_iso_date,
    utc_date,
)
from staylens.functions.stays import (
    DEFAULT_CLASSES,
    ERRONEOUS,
    STAY_LABELS,
    StayClasses,
    call_classifier,
    classify_stay,
    format_stay_count,
    is_valid_stay,
    register_classifier,
    stay_length,
)
from staylens.functions.text import country_code, normalize_place

__all__ = [
    "DEFAULT_CLASSES", "ERRONEOUS", "STAY_LABELS", "StayClasses",
    "call_classifier", "classify_stay", "country_code",
    "format_stay_count", "is_valid_stay", "legacy_epoch_seconds",
    "month_blind_date", "month_start", "normalize_place", "parse_iso_date",
    "register_classifier", "stay_length", "utc_date",
]
