"""Record-level validation rules from the GTFS specification, beyond field type checks.

Each rule function returns one file's rules as (rule name, field to report, violation condition) tuples. Conditions
reference the file's fields as columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.times import SECONDS_PER_DAY
from layover.functions.values import clock, day, number, null_to_zero, whole
from layover.operators.frames import union_all, with_computed
from layover.quality.conformance import spec
from layover.quality.conformance.findings import get_cell, finding_when, found
from layover.schemas import WEEKDAYS

Rule = tuple[str, str, Column]


def _is_present(field: str) -> Column:
    return F.isnotnull(field)


def _enum_code(field: str) -> Column:
    return null_to_zero(whole(F.col(field)))


def _required(condition: Column, *fields: str) -> list[Rule]:
    return [
        ("missing_value", field, condition & ~_is_present(field)) for field in fields
    ]


def _forbidden(condition: Column, *fields: str) -> list[Rule]:
    return [
        ("forbidden_value", field, condition & _is_present(field)) for field in fields
    ]


def _ordering_rules(
    parse: Callable[[Column], Column], start_field: str, end_field: str
) -> list[Rule]:
    return [
        (
            "ends_before_start",
            end_field,
            parse(F.col(end_field)) < parse(F.col(start_field)),
        )
    ]


def _stop_rules() -> list[Rule]:
    location_type = _enum_code("location_type")
    return [
        *_required(location_type <= 2, "stop_name", "stop_lat", "stop_lon"),
        *_required(location_type.between(2, 4), "parent_station"),
        *_forbidden(location_type == 1, "parent_station"),
        *_forbidden(
            (location_type != 0) | ~_is_present("parent_station"), "stop_access"
        ),
        (
            "stop_at_origin",
            "stop_lat",
            (number(F.col("stop_lat")) == 0) & (number(F.col("stop_lon")) == 0),
        ),
    ]


def _stop_time_rules() -> list[Rule]:
    window_fields = ("start_pickup_drop_off_window", "end_pickup_drop_off_window")
    is_on_demand = _is_present("location_id") | _is_present("location_group_id")
    has_window = _is_present(window_fields[0]) | _is_present(window_fields[1])
    is_timed = (
        (_enum_code("timepoint") == 1)
        | _is_present("arrival_time")
        | _is_present("departure_time")
    )
    return [
        *_required(~is_on_demand, "stop_id"),
        *_forbidden(is_on_demand, "stop_id"),
        *_forbidden(_is_present("location_group_id"), "location_id"),
        *_required(is_on_demand | has_window, *window_fields),
        *_required(is_timed & ~has_window, "arrival_time", "departure_time"),
        *_forbidden(has_window, "arrival_time", "departure_time"),
        *_ordering_rules(clock, "arrival_time", "departure_time"),
        *_ordering_rules(clock, *window_fields),
    ]


def _calendar_rules() -> list[Rule]:
    has_no_service_day = F.greatest(*[_enum_code(weekday) for weekday in WEEKDAYS]) == 0
    return [
        *_ordering_rules(day, "start_date", "end_date"),
        ("no_service_day", "service_id", has_no_service_day),
    ]


def _transfer_rules() -> list[Rule]:
    transfer_type = _enum_code("transfer_type")
    return [
        *_required(transfer_type.between(1, 3), "from_stop_id", "to_stop_id"),
        *_required(transfer_type.between(4, 5), "from_trip_id", "to_trip_id"),
    ]


def _timeframe_rules() -> list[Rule]:
    return [
        *_required(
            _is_present("start_time") | _is_present("end_time"),
            "start_time",
            "end_time",
        ),
        *_ordering_rules(clock, "start_time", "end_time"),
        *[
            ("timeframe_past_midnight", field, clock(field) > SECONDS_PER_DAY)
            for field in ("start_time", "end_time")
        ],
    ]


def _fare_transfer_rules() -> list[Rule]:
    is_same_group = F.col("from_leg_group_id").eqNullSafe(F.col("to_leg_group_id"))
    return [
        *_required(_is_present("duration_limit"), "duration_limit_type"),
        *_forbidden(~_is_present("duration_limit"), "duration_limit_type"),
        *_required(is_same_group & _is_present("from_leg_group_id"), "transfer_count"),
        *_forbidden(~is_same_group, "transfer_count"),
    ]


def _booking_rules() -> list[Rule]:
    booking_type = _enum_code("booking_type")
    return [
        *_required(booking_type == 1, "prior_notice_duration_min"),
        *_forbidden(
            booking_type != 1, "prior_notice_duration_min", "prior_notice_duration_max"
        ),
        *_required(
            booking_type == 2, "prior_notice_last_day", "prior_notice_last_time"
        ),
        *_forbidden(
            booking_type != 2,
            "prior_notice_last_day",
            "prior_notice_last_time",
            "prior_notice_service_id",
        ),
        *_required(_is_present("prior_notice_start_day"), "prior_notice_start_time"),
    ]


def _translation_rules() -> list[Rule]:
    is_feed_info = F.col("table_name") == "feed_info"
    return [
        (
            "invalid_code",
            "table_name",
            ~F.trim("table_name").isin(*spec.TRANSLATION_ID_COLUMNS),
        ),
        *_forbidden(is_feed_info, "field_value"),
        *_forbidden(
            is_feed_info | _is_present("field_value"), "record_id", "record_sub_id"
        ),
        *_required(~is_feed_info & ~_is_present("field_value"), "record_id"),
        *_required(
            (F.col("table_name") == "stop_times") & _is_present("record_id"),
            "record_sub_id",
        ),
    ]


RECORD_RULES: dict[str, Callable[[], list[Rule]]] = {
    "stops.txt": _stop_rules,
    "routes.txt": lambda: _required(
        ~_is_present("route_long_name"), "route_short_name"
    ),
    "stop_times.txt": _stop_time_rules,
    "calendar.txt": _calendar_rules,
    "frequencies.txt": lambda: _ordering_rules(clock, "start_time", "end_time"),
    "transfers.txt": _transfer_rules,
    "timeframes.txt": _timeframe_rules,
    "fare_transfer_rules.txt": _fare_transfer_rules,
    "pathways.txt": lambda: _forbidden(
        (_enum_code("pathway_mode") == 7) & (_enum_code("is_bidirectional") == 1),
        "is_bidirectional",
    ),
    "booking_rules.txt": _booking_rules,
    "translations.txt": _translation_rules,
    "feed_info.txt": lambda: _ordering_rules(day, "feed_start_date", "feed_end_date"),
    "attributions.txt": lambda: [
        *_forbidden(_is_present("agency_id"), "route_id"),
        *_forbidden(_is_present("agency_id") | _is_present("route_id"), "trip_id"),
    ],
}


def check_records(records: DataFrame) -> DataFrame:
    """Report malformed records and records that violate their file's rules."""

    def check_file(file_name: str, rules: list[Rule]) -> DataFrame:
        findings = [
            finding_when(is_violated, rule, field, F.col(field))
            for rule, field, is_violated in rules
        ]
        field_columns = {
            field: get_cell(field) for field in spec.FILE_SPECS[file_name].fields
        }
        return found(
            with_computed(
                records.filter(F.col("file_name") == file_name), **field_columns
            ),
            *findings
        )

    malformed_findings = found(
        records,
        finding_when(F.col("surplus") != 0, "wrong_cell_count", value=F.col("surplus")),
        finding_when(F.col("misquoted"), "broken_quoting"),
    )
    return union_all(
        [
            malformed_findings,
            *[
                check_file(file_name, build_rules())
                for file_name, build_rules in RECORD_RULES.items()
            ],
        ]
    )
