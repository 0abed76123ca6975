"""Seeded random draws as pure functions of (seed, row key, field).

A draw hashes its inputs, so it does not depend on partitioning, task order or retries: a
lost executor recomputes exactly the same values, and a table generated on 8 cores equals
the one generated on 8,000.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 52) - 1


def uniform(seed: int, key: Column, field: str, *more: Column) -> Column:
    """U[0, 1) from 52 bits of xxHash64 over (seed, key, field, more...)."""
    h = F.xxhash64(F.lit(seed), key, F.lit(field), *more)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 52))


def uniform_between(lo: float, hi: float, u: Column) -> Column:
    return F.lit(float(lo)) + u * F.lit(float(hi - lo))


def normal(seed: int, key: Column, field: str, mean: float = 0.0, sd: float = 1.0) -> Column:
    """N(mean, sd) by the Box-Muller transform of two independent uniforms."""
    u1 = F.lit(1.0) - uniform(seed, key, field + ":1")
    u2 = uniform(seed, key, field + ":2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z


def weighted_choice(u: Column, choices: list[tuple[object, float]]) -> Column:
    """The choice whose cumulative weight first exceeds ``u`` (weights sum to 1)."""
    expr = F.lit(choices[-1][0])
    cum = 0.0
    picks = []
    for value, weight in choices:
        cum += weight
        picks.append((value, cum))
    for value, bound in reversed(picks[:-1]):
        expr = F.when(u < F.lit(bound), F.lit(value)).otherwise(expr)
    return expr
