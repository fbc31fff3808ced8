"""Validate raw windows against the fixed schema, including array lengths, which Spark types do not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hourcast.functions.scaling import is_finite
from hourcast.schema import AREA_COL, COUNTS_COL, RAW_ARRAY_FEATURES, SERVING_FEATURES

# Maps each type of invalid element to the SQL predicate that detects it in an element `x`.
_NULL_CHECKS = {"null_element": "x IS NULL"}
_NON_FINITE_CHECKS = {"nan": "isnan(x)", "infinite": "abs(x) = double('inf')"}


def require_columns(
    df: DataFrame, schema: StructType, allow_others: bool = True
) -> DataFrame:
    """Return ``df`` if it has every column in ``schema`` with the exact name and type, else raise ``ValueError``."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in (expected_types if allow_others else expected_types | actual_types)
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise ValueError(
            f"the source differs from the declared schema ({'; '.join(mismatches)})"
        )
    return df


def no_nulls_sql(array_col: str) -> str:
    """Return a SQL predicate that checks a numeric array is non-null and has no null elements.

    A lambda would disable codegen for the whole filter. ``array_contains`` returns false only for
    an array without nulls, which short-circuits most rows; the rest are sorted, which puts nulls first.
    """
    return f"(array_contains({array_col}, -1Y) IS FALSE OR get(sort_array({array_col}), 0) IS NOT NULL)"


def has_valid_shape(window: int) -> Column:
    """Check that a window has a non-null area and exactly ``window`` elements, none null, in every array. Never null."""
    array_checks = (
        f"size({name}) = {window} AND {no_nulls_sql(name)}"
        for name in RAW_ARRAY_FEATURES
    )
    return F.expr(f"({AREA_COL} IS NOT NULL AND {' AND '.join(array_checks)}) IS TRUE")


def is_scorable(window: int) -> Column:
    """Check that a window passes ``has_valid_shape`` and all its counts are finite. Never null."""
    # Spark orders NaN above every number, so checking the min and max covers all elements.
    return (
        has_valid_shape(window)
        & is_finite(F.array_min(COUNTS_COL))
        & is_finite(F.array_max(COUNTS_COL))
    )


def shape_violations(window: int) -> Column:
    """Return every violation that makes a window unscorable, as an array of ``(feature, problem, n)`` structs."""

    def violation_sql(name: str, problem: str, condition: str, count_sql: str) -> str:
        return f"IF({condition}, named_struct('feature', '{name}', 'problem', '{problem}', 'n', bigint({count_sql})), NULL)"

    violations = [
        violation_sql(name, "missing", f"{name} IS NULL", "NULL")
        for name in SERVING_FEATURES
    ]
    for name in RAW_ARRAY_FEATURES:
        violations.append(
            violation_sql(
                name, "wrong_length", f"array_size({name}) != {window}", f"size({name})"
            )
        )
        for problem, predicate in (
            _NULL_CHECKS | _NON_FINITE_CHECKS if name == COUNTS_COL else _NULL_CHECKS
        ).items():
            count_sql = f"size(filter({name}, x -> {predicate}))"
            violations.append(
                violation_sql(
                    name, problem, f"exists({name}, x -> {predicate})", count_sql
                )
            )
    return F.expr(f"array_compact(array({', '.join(violations)}))")


def rejection_reason(window: int) -> Column:
    """``shape_problems`` as text, such as ``hour:wrong_length, n_trips:nan``."""
    reasons = F.transform(
        shape_violations(window),
        lambda violation: F.concat_ws(":", violation.feature, violation.problem),
    )
    return F.array_join(reasons, ", ")


def flag_invalid_windows(windows: DataFrame, window: int) -> DataFrame:
    """Move the features of unscorable windows into a ``rejection`` struct, along with the reason.

    Their arrays are set to null, so they pass through the transform and model unscored. This lets
    valid and rejected windows be processed in a single pass.
    """
    rejection = F.when(
        ~is_scorable(window),
        F.struct(*windows.columns, rejection_reason(window).alias("reason")),
    )
    masked_arrays = {
        name: F.when(F.col("rejection").isNull(), F.col(name))
        for name in RAW_ARRAY_FEATURES
    }
    return windows.withColumn("rejection", rejection).withColumns(masked_arrays)


def get_rejected_windows(flagged_df: DataFrame) -> DataFrame:
    """Return the windows rejected by ``flag_invalid_windows``, with their original values and ``reason``."""
    return flagged_df.filter(F.col("rejection.reason").isNotNull()).select(
        "rejection.*"
    )


def require_schema(windows: DataFrame, schema: StructType, window: int) -> DataFrame:
    """Apply ``require_columns``, and fail the job if any array is null or its length is not ``window``."""
    array_cols = (
        field.name for field in schema if isinstance(field.dataType, ArrayType)
    )
    has_valid_lengths = F.expr(
        " AND ".join(f"size({name}) = {window}" for name in array_cols)
    )
    length_error = F.raise_error(
        F.lit(f"a window does not have {window} steps in every list")
    )
    return require_columns(windows, schema).withColumn(
        AREA_COL, F.when(has_valid_lengths, F.col(AREA_COL)).otherwise(length_error)
    )
