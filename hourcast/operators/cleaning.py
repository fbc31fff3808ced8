"""Parse and validate raw ride messages and fleet subtotals. Invalid rows are tagged with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourcast.functions.clock import date_hour_to_slot
from hourcast.functions.parsing import (
    parse_area,
    parse_date,
    parse_json_object,
    parse_utc_time,
    reparse_if_rejected,
)
from hourcast.functions.scaling import is_finite
from hourcast.runtime import ship_package
from hourcast.schema import AREA_COL
from hourcast.sources.tables import PICKUP_AREA, START_TIME
from hourcast.spec import HOURS_PER_DAY

STATUS_OK = "ok"

# Both fields are read as strings so that their exact format can be validated.
MESSAGE_SCHEMA = StructType(
    [StructField(PICKUP_AREA, StringType()), StructField(START_TIME, StringType())]
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse raw ride messages, adding a ``status`` and, for ``ok`` rows, the area and start time.

    The error statuses are ``bad_json``, ``bad_area`` and ``bad_time``, in order of precedence.
    """
    ship_package(messages.sparkSession)
    ride = F.col("ride")
    parsed_columns = {
        PICKUP_AREA: parse_area(ride[PICKUP_AREA]),
        START_TIME: parse_utc_time(ride[START_TIME]),
    }
    status = (
        F.when(ride.isNull(), "bad_json")
        .when(F.col(PICKUP_AREA).isNull(), "bad_area")
        .when(F.col(START_TIME).isNull(), "bad_time")
        .otherwise(STATUS_OK)
    )
    # The explode blocks predicate pushdown, so a downstream filter on status does not parse the JSON again.
    parsed_payload = F.explode(
        F.array(parse_json_object(F.col("payload"), MESSAGE_SCHEMA))
    )
    return (
        messages.withColumn("ride", parsed_payload)
        .withColumn(
            "ride",
            F.explode(
                F.array(
                    reparse_if_rejected(ride, F.col("payload"), MESSAGE_SCHEMA.names)
                )
            ),
        )
        .withColumns(parsed_columns)
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == STATUS_OK, F.col(name))
                for name in parsed_columns
            }
        )
        .drop("ride")
    )


def parse_fleet_reports(reports: DataFrame) -> DataFrame:
    """Parse fleet subtotals, adding the area, the ``slot`` and a rejection ``reason`` that is null for valid rows."""
    day = parse_date(F.col("date"))
    hour = F.when(F.col("hour").between(0, HOURS_PER_DAY - 1), F.col("hour"))
    reason = (
        F.when(F.col(AREA_COL).isNull(), "bad_area")
        .when(day.isNull(), "bad_date")
        .when(hour.isNull(), "bad_hour")
        .when(~is_finite(F.col("n_trips")), "bad_count")
    )
    parsed_columns = {
        AREA_COL: parse_area(F.col(PICKUP_AREA)),
        "slot": date_hour_to_slot(day, hour),
    }
    return reports.withColumns(parsed_columns).withColumn("reason", reason)
