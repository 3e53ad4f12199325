"""CSV file and field definitions from the public GTFS Schedule specification.

A field's type is a format name in ``cells.FORMAT_VALIDATORS``, its allowed enum codes, or a :class:`ForeignKey`.
Conditionally required fields are listed as optional here and enforced by separate validation rules.
"""

from dataclasses import dataclass, field

from layover.schemas import WEEKDAYS


@dataclass(frozen=True)
class ForeignKey:
    """A reference to an id that must exist in the ``field`` column of at least one of ``files``."""

    field: str
    files: tuple[str, ...]


FieldType = str | range | tuple[int, ...] | ForeignKey


@dataclass(frozen=True)
class FileSpec:
    key: tuple[str, ...]
    required: dict[str, FieldType] = field(default_factory=dict)
    optional: dict[str, FieldType] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, FieldType]:
        return self.required | self.optional


def _all(field_type: FieldType, *names: str) -> dict[str, FieldType]:
    return dict.fromkeys(names, field_type)


def _from_to_fields(name: str, field_type: FieldType) -> dict[str, FieldType]:
    return _all(field_type, f"from_{name}", f"to_{name}")


AGENCY_FK = ForeignKey("agency_id", ("agency.txt",))
STOP_FK = ForeignKey("stop_id", ("stops.txt",))
ZONE_FK = ForeignKey("zone_id", ("stops.txt",))
ROUTE_FK = ForeignKey("route_id", ("routes.txt",))
TRIP_FK = ForeignKey("trip_id", ("trips.txt",))
SERVICE_FK = ForeignKey("service_id", ("calendar.txt", "calendar_dates.txt"))
AREA_FK = ForeignKey("area_id", ("areas.txt",))
NETWORK_FK = ForeignKey("network_id", ("routes.txt", "networks.txt"))
TIMEFRAME_FK = ForeignKey("timeframe_group_id", ("timeframes.txt",))
FARE_PRODUCT_FK = ForeignKey("fare_product_id", ("fare_products.txt",))
LOCATION_GROUP_FK = ForeignKey("location_group_id", ("location_groups.txt",))
BOOKING_RULE_FK = ForeignKey("booking_rule_id", ("booking_rules.txt",))

FLAG = range(2)
_CONTINUOUS_STOPPING_FIELDS = _all(range(4), "continuous_pickup", "continuous_drop_off")
_TRANSFER_FK_FIELDS = (
    _from_to_fields("stop_id", STOP_FK)
    | _from_to_fields("route_id", ROUTE_FK)
    | _from_to_fields("trip_id", TRIP_FK)
)
_LEG_MATCH_FIELDS = (
    {"network_id": NETWORK_FK}
    | _from_to_fields("area_id", AREA_FK)
    | _from_to_fields("timeframe_group_id", TIMEFRAME_FK)
)
_LEG_GROUP_FIELDS = _from_to_fields(
    "leg_group_id", ForeignKey("leg_group_id", ("fare_leg_rules.txt",))
)

FILE_SPECS = {
    "agency.txt": FileSpec(
        ("agency_id",),
        {"agency_name": "text", "agency_url": "url", "agency_timezone": "timezone"},
        {
            "agency_id": "text",
            "agency_lang": "language",
            "agency_phone": "text",
            "agency_fare_url": "url",
        }
        | {"agency_email": "email", "cemv_support": range(3)},
    ),
    "stops.txt": FileSpec(
        ("stop_id",),
        {"stop_id": "text"},
        _all(
            "text",
            "stop_code",
            "stop_name",
            "tts_stop_name",
            "stop_desc",
            "zone_id",
            "platform_code",
        )
        | {
            "stop_lat": "latitude",
            "stop_lon": "longitude",
            "stop_url": "url",
            "location_type": range(5),
        }
        | {
            "parent_station": STOP_FK,
            "stop_timezone": "timezone",
            "wheelchair_boarding": range(3),
        }
        | {"level_id": ForeignKey("level_id", ("levels.txt",)), "stop_access": FLAG},
    ),
    "routes.txt": FileSpec(
        ("route_id",),
        {"route_id": "text", "route_type": (*range(8), 11, 12)},
        _all("text", "route_short_name", "route_long_name", "route_desc", "network_id")
        | {
            "agency_id": AGENCY_FK,
            "route_url": "url",
            "route_color": "color",
            "route_text_color": "color",
        }
        | {"route_sort_order": "count", "cemv_support": range(3)}
        | _CONTINUOUS_STOPPING_FIELDS,
    ),
    "trips.txt": FileSpec(
        ("trip_id",),
        {"route_id": ROUTE_FK, "service_id": SERVICE_FK, "trip_id": "text"},
        _all("text", "trip_headsign", "trip_short_name", "block_id")
        | {"direction_id": FLAG, "shape_id": ForeignKey("shape_id", ("shapes.txt",))}
        | _all(range(3), "wheelchair_accessible", "bikes_allowed", "cars_allowed"),
    ),
    "stop_times.txt": FileSpec(
        ("trip_id", "stop_sequence"),
        {"trip_id": TRIP_FK, "stop_sequence": "count"},
        _all(
            "time",
            "arrival_time",
            "departure_time",
            "start_pickup_drop_off_window",
            "end_pickup_drop_off_window",
        )
        | {
            "stop_id": STOP_FK,
            "location_group_id": LOCATION_GROUP_FK,
            "location_id": "text",
            "stop_headsign": "text",
        }
        | {
            "pickup_type": range(4),
            "drop_off_type": range(4),
            "shape_dist_traveled": "amount",
            "timepoint": FLAG,
        }
        | _all(BOOKING_RULE_FK, "pickup_booking_rule_id", "drop_off_booking_rule_id")
        | _CONTINUOUS_STOPPING_FIELDS,
    ),
    "calendar.txt": FileSpec(
        ("service_id",),
        {"service_id": "text"}
        | _all(FLAG, *WEEKDAYS)
        | _all("date", "start_date", "end_date"),
    ),
    "calendar_dates.txt": FileSpec(
        ("service_id", "date"),
        {"service_id": "text", "date": "date", "exception_type": range(1, 3)},
    ),
    "fare_attributes.txt": FileSpec(
        ("fare_id",),
        {
            "fare_id": "text",
            "price": "amount",
            "currency_type": "currency",
            "payment_method": FLAG,
        },
        {"transfers": range(3), "agency_id": AGENCY_FK, "transfer_duration": "count"},
    ),
    "fare_rules.txt": FileSpec(
        ("fare_id", "route_id", "origin_id", "destination_id", "contains_id"),
        {"fare_id": ForeignKey("fare_id", ("fare_attributes.txt",))},
        {"route_id": ROUTE_FK}
        | _all(ZONE_FK, "origin_id", "destination_id", "contains_id"),
    ),
    "timeframes.txt": FileSpec(
        ("timeframe_group_id", "start_time", "end_time", "service_id"),
        {"timeframe_group_id": "text", "service_id": SERVICE_FK},
        _all("time", "start_time", "end_time"),
    ),
    "rider_categories.txt": FileSpec(
        ("rider_category_id",),
        _all("text", "rider_category_id", "rider_category_name"),
        {"is_default_fare_category": FLAG, "eligibility_url": "url"},
    ),
    "fare_media.txt": FileSpec(
        ("fare_media_id",),
        {"fare_media_id": "text", "fare_media_type": range(5)},
        {"fare_media_name": "text"},
    ),
    "fare_products.txt": FileSpec(
        ("fare_product_id", "rider_category_id", "fare_media_id"),
        {"fare_product_id": "text", "amount": "float", "currency": "currency"},
        {
            "fare_product_name": "text",
            "fare_media_id": ForeignKey("fare_media_id", ("fare_media.txt",)),
        }
        | {
            "rider_category_id": ForeignKey(
                "rider_category_id", ("rider_categories.txt",)
            )
        },
    ),
    "fare_leg_rules.txt": FileSpec(
        (*_LEG_MATCH_FIELDS, "fare_product_id"),
        {"fare_product_id": FARE_PRODUCT_FK},
        {"leg_group_id": "text", "rule_priority": "count"} | _LEG_MATCH_FIELDS,
    ),
    "fare_leg_join_rules.txt": FileSpec(
        ("from_network_id", "to_network_id", "from_stop_id", "to_stop_id"),
        _from_to_fields("network_id", NETWORK_FK),
        _from_to_fields("stop_id", STOP_FK),
    ),
    "fare_transfer_rules.txt": FileSpec(
        (*_LEG_GROUP_FIELDS, "fare_product_id", "transfer_count", "duration_limit"),
        {"fare_transfer_type": range(3)},
        _LEG_GROUP_FIELDS
        | {
            "transfer_count": "integer",
            "duration_limit": "positive",
            "duration_limit_type": range(4),
            "fare_product_id": FARE_PRODUCT_FK,
        },
    ),
    "areas.txt": FileSpec(("area_id",), {"area_id": "text"}, {"area_name": "text"}),
    "stop_areas.txt": FileSpec(
        ("area_id", "stop_id"), {"area_id": AREA_FK, "stop_id": STOP_FK}
    ),
    "networks.txt": FileSpec(
        ("network_id",), {"network_id": "text"}, {"network_name": "text"}
    ),
    "route_networks.txt": FileSpec(
        ("route_id",), {"network_id": NETWORK_FK, "route_id": ROUTE_FK}
    ),
    "shapes.txt": FileSpec(
        ("shape_id", "shape_pt_sequence"),
        {
            "shape_id": "text",
            "shape_pt_lat": "latitude",
            "shape_pt_lon": "longitude",
            "shape_pt_sequence": "count",
        },
        {"shape_dist_traveled": "amount"},
    ),
    "frequencies.txt": FileSpec(
        ("trip_id", "start_time"),
        {
            "trip_id": TRIP_FK,
            "start_time": "time",
            "end_time": "time",
            "headway_secs": "positive",
        },
        {"exact_times": FLAG},
    ),
    "transfers.txt": FileSpec(
        tuple(_TRANSFER_FK_FIELDS),
        optional=_TRANSFER_FK_FIELDS
        | {"transfer_type": range(6), "min_transfer_time": "count"},
    ),
    "pathways.txt": FileSpec(
        ("pathway_id",),
        {"pathway_id": "text", "pathway_mode": range(1, 8), "is_bidirectional": FLAG}
        | _from_to_fields("stop_id", STOP_FK),
        {
            "length": "amount",
            "traversal_time": "positive",
            "stair_count": "integer",
            "max_slope": "float",
            "min_width": "amount",
        }
        | _all("text", "signposted_as", "reversed_signposted_as"),
    ),
    "levels.txt": FileSpec(
        ("level_id",),
        {"level_id": "text", "level_index": "float"},
        {"level_name": "text"},
    ),
    "location_groups.txt": FileSpec(
        ("location_group_id",),
        {"location_group_id": "text"},
        {"location_group_name": "text"},
    ),
    "location_group_stops.txt": FileSpec(
        ("location_group_id", "stop_id"),
        {"location_group_id": LOCATION_GROUP_FK, "stop_id": STOP_FK},
    ),
    "booking_rules.txt": FileSpec(
        ("booking_rule_id",),
        {"booking_rule_id": "text", "booking_type": range(3)},
        _all(
            "integer",
            *[
                f"prior_notice_{name}"
                for name in ("duration_min", "duration_max", "last_day", "start_day")
            ],
        )
        | {
            "prior_notice_last_time": "time",
            "prior_notice_start_time": "time",
            "prior_notice_service_id": SERVICE_FK,
        }
        | _all("text", "message", "pickup_message", "drop_off_message", "phone_number")
        | _all("url", "info_url", "booking_url"),
    ),
    "translations.txt": FileSpec(
        (
            "table_name",
            "field_name",
            "language",
            "record_id",
            "record_sub_id",
            "field_value",
        ),
        _all("text", "table_name", "field_name", "translation")
        | {"language": "language"},
        _all("text", "record_id", "record_sub_id", "field_value"),
    ),
    "feed_info.txt": FileSpec(
        (),
        {
            "feed_publisher_name": "text",
            "feed_publisher_url": "url",
            "feed_lang": "language",
        },
        {
            "default_lang": "language",
            "feed_start_date": "date",
            "feed_end_date": "date",
            "feed_version": "text",
        }
        | {"feed_contact_email": "email", "feed_contact_url": "url"},
    ),
    "attributions.txt": FileSpec(
        ("attribution_id",),
        {"organization_name": "text"},
        {
            "attribution_id": "text",
            "agency_id": AGENCY_FK,
            "route_id": ROUTE_FK,
            "trip_id": TRIP_FK,
        }
        | _all(FLAG, "is_producer", "is_operator", "is_authority")
        | {
            "attribution_url": "url",
            "attribution_email": "email",
            "attribution_phone": "text",
        },
    ),
}

# The only non-CSV file in a feed.
LOCATIONS_FILE = "locations.geojson"

# Columns that must be in the header, although their values may be empty.
REQUIRED_COLUMNS = {
    "transfers.txt": ("transfer_type",),
    "fare_attributes.txt": ("transfers",),
}

# Maps each translatable table to the field that a translation's record_id references.
TRANSLATION_ID_COLUMNS = {
    "agency": "agency_id",
    "stops": "stop_id",
    "routes": "route_id",
    "trips": "trip_id",
    "stop_times": "trip_id",
    "pathways": "pathway_id",
    "levels": "level_id",
    "feed_info": None,
    "attributions": "attribution_id",
}

# A feed must contain at least one file from each group.
REQUIRED_FILES = (
    ("agency.txt",),
    ("stops.txt", LOCATIONS_FILE),
    ("routes.txt",),
    ("trips.txt",),
    ("stop_times.txt",),
    SERVICE_FK.files,
)

# Ids that count as unused if no record references them.
USAGE_CHECKED_KEYS = (STOP_FK, ROUTE_FK, TRIP_FK, SERVICE_FK)
