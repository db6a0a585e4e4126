"""Scalar Column builders. All run inside the JVM and stay in whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# xxhash64 of this long under Spark's default seed 42 is 0, so hashing it first
# re-seeds the chain with 0; the next argument is then hashed with seed 0.
_SEED_ZERO_PREFIX = -365884300664092260


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with `ts` push down to the scan."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def bucket_start(ts: Column | str, minutes: int = 15) -> Column:
    """Start of the `minutes`-wide bucket holding `ts` (buckets start at :00)."""
    return F.window(ts, f"{minutes} minutes")["start"]


def hm_label(ts: Column | str) -> Column:
    """Clock time of a timestamp as 'HH:mm'."""
    return F.date_format(ts, "HH:mm")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


def round_half_even(x: Column, digits: int) -> Column:
    return F.bround(x, digits)


def floor_digits(x: Column, digits: int = 2) -> Column:
    """Floors to `digits` decimals in double arithmetic (29/100 floors to 0.28)."""
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale)).cast("double") / F.lit(scale)


def hash_bucket(user_id: Column | str, buckets: int) -> Column:
    """Bucket of a 64-bit id: unsigned xxHash64 (seed 0) of its 8 little-endian bytes modulo `buckets`."""
    h = F.xxhash64(F.lit(_SEED_ZERO_PREFIX).cast("long"), F.col(user_id) if isinstance(user_id, str) else user_id)
    wrap = (2 ** 64) % buckets
    return F.pmod(F.pmod(h, F.lit(buckets)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(buckets)).cast("int")


def hash_uniform(seed: int, *parts: Column) -> Column:
    """Uniform in [0, 1) from a hash of (seed, parts).

    The value depends only on the inputs, never on partitioning or task order,
    so a seed gives the same draw on any cluster layout.
    """
    h = F.xxhash64(F.lit(int(seed)).cast("long"), *parts)
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0 ** -53)


def _poisson_cdf(lam: float, tail: float = 1e-15) -> tuple[int, list[float]]:
    """First value and cumulative probabilities of the Poisson values that matter in double precision."""
    span = 9 * math.sqrt(lam) + 40
    first = max(0, math.floor(lam - span))
    cdf, total, k = [], 0.0, first
    while k <= lam or 1.0 - total > tail and k <= lam + span:
        total += math.exp(k * math.log(lam) - lam - math.lgamma(k + 1))
        cdf.append(total)
        k += 1
    return first, cdf


def poisson_draw(u: Column, lam: float) -> Column:
    """Poisson(lam) variate by inverting the CDF at the uniform `u`, for a mean of any size.

    For small means a chain of `when` tests stops at the first threshold above
    `u`; larger means count the thresholds at or below it.
    """
    if lam <= 0:
        return F.lit(0)
    first, cdf = _poisson_cdf(lam)
    if lam > 20:
        return F.size(F.filter(F.array(*map(F.lit, cdf)), lambda c: c <= u)) + first
    out = F.when(u < F.lit(cdf[0]), F.lit(0))
    for k, c in enumerate(cdf[1:], start=1):
        out = out.when(u < F.lit(c), F.lit(k))
    return out.otherwise(F.lit(len(cdf)))
