"""Cyclic encodings, and z-score normalisation using each row's ``mean`` and ``std`` columns."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourcast.schema import CALENDAR_PERIODS

# The ISO week number has the largest maximum of any calendar field.
_MAX_CALENDAR_VALUE = 53


def _cyclic_sql(trig_func: str, value: str, period: float) -> str:
    return f"{trig_func}(2 * pi() * {value} / {float(period)}D)"


def _cyclic_array_sql(
    trig_func: str, array_col: str, period: float, look_up: bool
) -> str:
    formula_sql = f"transform({array_col}, x -> {_cyclic_sql(trig_func, 'x', period)})"
    if not look_up:
        return formula_sql
    max_index = int(min(period, _MAX_CALENDAR_VALUE))
    lookup_table = ", ".join(
        _cyclic_sql(trig_func, str(value), period) for value in range(max_index + 1)
    )
    lookup_sql = (
        f"transform(CAST({array_col} AS array<int>), x -> array({lookup_table})[x])"
    )
    return f"IF(array_min({array_col}) >= 0 AND array_max({array_col}) <= {max_index}, {lookup_sql}, {formula_sql})"


def encode_cyclic_fields(
    periods: Mapping[str, float] = CALENDAR_PERIODS,
) -> dict[str, Column]:
    """Encode scalar calendar columns as ``<field>_sin`` and ``<field>_cos``."""
    return {
        f"{field}_{trig_func}": F.expr(_cyclic_sql(trig_func, field, period))
        for field, period in periods.items()
        for trig_func in ("sin", "cos")
    }


def encode_cyclic_arrays(
    periods: Mapping[str, float] = CALENDAR_PERIODS, look_up: Collection[str] = ()
) -> dict[str, Column]:
    """Encode calendar array columns element-wise as ``<field>_sin`` and ``<field>_cos``.

    Spark evaluates the formula in interpreted mode for every element. The integer arrays named in
    ``look_up`` instead get identical values from a one-period lookup table, which Spark constant-folds
    during planning. Arrays with a value outside the table's range fall back to the formula.
    """
    return {
        f"{field}_{trig_func}": F.expr(
            _cyclic_array_sql(trig_func, field, period, field in look_up)
        )
        for field, period in periods.items()
        for trig_func in ("sin", "cos")
    }


def normalize(count: Column) -> Column:
    """Convert a count to a double-precision z-score."""
    return (count.cast("double") - F.col("mean")) / F.col("std")


def denormalize(z_score: Column) -> Column:
    """Convert a normalised forecast to an integer trip count. Negative forecasts are not clipped."""
    return round_trip_count(F.col("std") * z_score + F.col("mean"))


def round_trip_count(forecast: Column) -> Column:
    """Round a forecast to the nearest integer, with ties to even."""
    return F.rint(forecast).cast("long")


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false (never null) for null, NaN and infinite values."""
    return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))
