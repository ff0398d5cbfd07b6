"""Stock levels and forecast errors as column expressions.

Two stock policies exist:

* markup: minimum, ideal and maximum are the period total times 1.05, 1.15
  and 1.25 in binary floating point, each rounded half to even;
* safety stock: with lead time ``L`` days, service factor ``z``, mean ``m`` and
  sample deviation ``s`` of a demand series::

      safety = z * sqrt(L) * s
      min    = m * L / 30 + safety
      ideal  = m * (L / 30 + 1) + safety
      max    = ideal + 0.5 * m          (from the unrounded ideal)

  each floored at 0 and then rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup factors of the minimum, ideal and maximum stock level.
MARKUP_FACTORS = (1.05, 1.15, 1.25)

# Service factor of the safety-stock policy (95% one-sided normal quantile).
SERVICE_Z = 1.645


def rint_long(value: Column) -> Column:
    """Round half to even and cast to long."""
    return F.rint(value).cast("long")


def markup_levels(total: Column) -> tuple[Column, Column, Column]:
    """Minimum, ideal and maximum stock as rounded markups on a whole total."""
    base = total.cast("double")
    return tuple(rint_long(base * F.lit(factor)) for factor in MARKUP_FACTORS)


def safety_levels(mean: Column, std: Column, lead_time_days: float,
                  z: float = SERVICE_Z) -> tuple[Column, Column, Column]:
    """Minimum, ideal and maximum stock by the lead-time safety-stock rule.

    ``mean`` and ``std`` may be NULL (no values, or a single value for the
    sample deviation); NULL counts as 0.
    """
    if lead_time_days < 0:
        raise ValueError(f"lead time must be non-negative, got {lead_time_days}")
    m = F.coalesce(mean.cast("double"), F.lit(0.0))
    s = F.coalesce(std.cast("double"), F.lit(0.0))
    lead = float(lead_time_days)
    safety = F.lit(z) * F.sqrt(F.lit(lead)) * s
    low = m * F.lit(lead) / F.lit(30.0) + safety
    ideal = m * (F.lit(lead) / F.lit(30.0) + F.lit(1.0)) + safety
    high = ideal + m * F.lit(0.5)
    zero = F.lit(0.0)
    return tuple(rint_long(F.greatest(v, zero)) for v in (low, ideal, high))


# Deviation assumed for a single demand figure, as a share of that demand.
SCALAR_DEVIATION_SHARE = 0.3


def scalar_safety_levels(demand: Column, lead_time_days: float,
                         z: float = SERVICE_Z) -> tuple[Column, Column, Column]:
    """Safety-stock levels for one demand figure, with deviation 0.3 x demand."""
    d = demand.cast("double")
    return safety_levels(d, d * F.lit(SCALAR_DEVIATION_SHARE), lead_time_days, z)


def to_demand(prediction: Column) -> Column:
    """A raw model prediction as whole units: NaN and NULL give 0, clipped at 0."""
    p = F.coalesce(F.nanvl(prediction.cast("double"), F.lit(0.0)), F.lit(0.0))
    return rint_long(F.greatest(p, F.lit(0.0)))


def pct_error(forecast: Column, actual: Column) -> Column:
    """``(f - a) / a * 100`` to two decimals, halves to even; ``a = 0`` gives 0 or 100."""
    f = forecast.cast("double")
    a = actual.cast("double")
    raw = F.bround((f - a) / a * F.lit(100.0), 2)
    return (F.when(actual == 0, F.when(forecast == 0, F.lit(0.0)).otherwise(F.lit(100.0)))
            .otherwise(raw))
