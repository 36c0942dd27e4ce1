"""Station state, health flags and the KPI aggregates built on them.

``station_state`` and the three 0/1 flags are deliberately independent:
with both counts 0 the state is ``empty`` while the row is both empty and
full; with a NULL or negative count and no zero the state is ``healthy``
while ``is_healthy`` is 0.  Rates are therefore never derived from the
state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIKES = "num_bikes_available"
DOCKS = "num_docks_available"


def station_state(bikes: Column | None = None, docks: Column | None = None) -> Column:
    """``empty`` if bikes = 0, else ``full`` if docks = 0, else ``healthy``."""
    bikes = F.col(BIKES) if bikes is None else bikes
    docks = F.col(DOCKS) if docks is None else docks
    return (F.when(bikes == 0, F.lit("empty"))
            .when(docks == 0, F.lit("full"))
            .otherwise(F.lit("healthy")))


def is_empty(bikes: Column | None = None) -> Column:
    bikes = F.col(BIKES) if bikes is None else bikes
    return F.when(bikes == 0, 1).otherwise(0)


def is_full(docks: Column | None = None) -> Column:
    docks = F.col(DOCKS) if docks is None else docks
    return F.when(docks == 0, 1).otherwise(0)


def is_healthy(bikes: Column | None = None, docks: Column | None = None) -> Column:
    bikes = F.col(BIKES) if bikes is None else bikes
    docks = F.col(DOCKS) if docks is None else docks
    return F.when((bikes > 0) & (docks > 0), 1).otherwise(0)


def health_flag_columns() -> dict[str, Column]:
    return {"is_empty": is_empty(), "is_full": is_full(), "is_healthy": is_healthy()}


def _exact_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs, exact below 2**53."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as DECIMAL(10, scale).

    Computed in integers so the result is the exact fraction rounded once;
    ``num`` may be negative, ``den`` must be positive.  NULL when ``den`` is 0.
    """
    m = 10 ** scale
    a = F.abs(num).cast("long")
    d = den.cast("long")
    units = _exact_div(a * (2 * m) + d, d * 2)
    signed = F.when(num < 0, -units).otherwise(units)
    value = signed.cast("decimal(20,0)") / F.lit(m).cast(f"decimal(20,0)")
    return F.when(d > 0, value.cast(f"decimal(10,{scale})"))


def rate(flag: Column) -> Column:
    """Aggregate: fraction of all rows where ``flag`` is 1, as DECIMAL(10,4).

    Rows whose counts are NULL have flag 0 and stay in the denominator.
    """
    return rounded_ratio(F.sum(flag), F.count(F.lit(1)), 4)


def mean_count(c: Column) -> Column:
    """Aggregate: mean of the non-NULL integer values of ``c`` as DECIMAL(10,2)."""
    return rounded_ratio(F.sum(c), F.count(c), 2)


def health_rate_aggs() -> list[Column]:
    """The three rates of a group: empty_rate, full_rate, service_level."""
    return [
        rate(is_empty()).alias("empty_rate"),
        rate(is_full()).alias("full_rate"),
        rate(is_healthy()).alias("service_level"),
    ]


EXACT = "decimal(30,12)"


def weather_aggs() -> list[Column]:
    """Weather over a group of snapshot facts.

    ``total_precipitation_mm`` adds each row's matched three-hour amount once
    per row, so it grows with the number of snapshots: it is a weighting of
    wet conditions, not rainfall.  Sums and means run in decimals, so the
    result does not depend on the order rows arrive in (floating-point sums
    do, and can flip a rounding tie).
    """
    return [
        F.avg(F.col("temperature_c").cast(EXACT)).cast("decimal(10,2)").alias("avg_temperature_c"),
        F.sum(F.col("precipitation_mm").cast(EXACT)).cast("decimal(10,2)")
        .alias("total_precipitation_mm"),
        F.avg(F.col("wind_speed").cast(EXACT)).cast("decimal(10,2)").alias("avg_wind_speed"),
    ]
