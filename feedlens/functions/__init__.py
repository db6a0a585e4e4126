"""Column-level helpers: time buckets, safe ratios, rounding, hashing and p-values."""

from feedlens.functions.columns import (
    bucket_start,
    floor_digits,
    hash_bucket,
    hash_uniform,
    hm_label,
    ntz,
    poisson_draw,
    ratio,
    round_half_even,
)
from feedlens.functions.pvalues import normal_two_sided, student_t_two_sided

__all__ = [
    "bucket_start", "floor_digits", "hash_bucket", "hash_uniform", "hm_label", "ntz",
    "poisson_draw", "ratio", "round_half_even", "normal_two_sided", "student_t_two_sided",
]
