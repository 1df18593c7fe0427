"""Column-level helpers: text standardisation, exact rounding, bucket labels."""

from carelake.functions.buckets import (
    age_group,
    cost_efficiency_flag,
    hospital_size,
    icd_chapter,
    los_bucket,
    volume_tier,
)
from carelake.functions.numeric import exact_mean, flag_count, ratio, rate_pct
from carelake.functions.text import title_case, trim_upper

__all__ = [
    "age_group", "cost_efficiency_flag", "hospital_size", "icd_chapter", "los_bucket",
    "volume_tier", "exact_mean", "flag_count", "ratio", "rate_pct", "title_case", "trim_upper",
]
