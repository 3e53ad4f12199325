"""Row-by-row Python reference implementations of the protobuf poll queries, which cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from datetime import datetime

from tests import support, wire

ENTITY_PARTS = {
    "vehicle_positions": "vehicle",
    "trip_updates": "trip_update",
    "alerts": "alert",
}


def get(message, path: str, default=None):
    for name in path.split("."):
        if not isinstance(message, dict) or name not in message:
            return default
        message = message[name]
    return message


def _format_float(value: float | None) -> str | None:
    """Format a float as its shortest round-trip string, using Java's notation where it differs from Python's."""
    if value is None or value == 0 or 1e-3 <= abs(value) < 1e7:
        return value if value is None else repr(value)
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(value)]
    scientific = next(
        text
        for text in (f"{value:.{precision}e}" for precision in range(1, 17))
        if float(text) == value
    )
    return f"{scientific.split('e')[0]}E{int(scientific.split('e')[1])}"


def _first_translation(alert: dict, name: str, unset: str | None = "") -> str | None:
    translations = get(alert, f"{name}.translations")
    return translations[0].get("text", unset) if translations else None


def _alert_period_rows(alert: dict, as_of: datetime) -> list[dict]:
    now = math.floor(as_of.timestamp())
    bounds = [
        (period.get("start", 0), period.get("end", 0))
        for period in alert.get("periods", [])
    ]
    active = [
        index
        for index, (start, end) in enumerate(bounds)
        if start <= now and (end == 0 or now <= end)
    ]
    latest_active = max(active, key=lambda index: bounds[index][0], default=None)
    return [
        {
            "period_index": index,
            "index": index,
            "is_active": index in active,
            "is_chosen": index == latest_active,
        }
        | {"period_start": start, "period_end": end, "start": start, "end": end}
        for index, (start, end) in enumerate(bounds)
    ]


class PollOracle:
    """Test oracle for a folder's raw polls. Each public method returns the expected rows of the same-named query.

    Rows may have more columns than the query. A failed or undecodable poll has None as its ``message``.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._polls = sorted(
            support.read_rows(folder, "feed_polls"),
            key=lambda poll: (poll["fetched_at"], poll["payload_id"]),
        )
        for poll in self._polls:
            try:
                poll["message"] = (
                    wire.decode(poll["content"] or b"")
                    if poll["status_code"] == 200
                    else None
                )
            except ValueError:
                poll["message"] = None
            poll["entities"] = get(poll["message"], "entities", [])
            poll["ingestion_time"] = poll["fetched_at"]

    def _entities(self, feed: str | None = None):
        for poll in self._polls:
            for index, entity in enumerate(poll["entities"]):
                if not wire.is_bad(entity) and (
                    feed is None
                    or (poll["feed"] == feed and ENTITY_PARTS[feed] in entity)
                ):
                    yield poll | {"entity_index": index}, (
                        entity if feed is None else entity[ENTITY_PARTS[feed]]
                    )

    def vehicle_position_rows(self):
        return [
            poll
            | {
                "vehicle_id": get(report, "vehicle.id"),
                "trip_id": get(report, "trip.trip_id"),
                "route_id": get(report, "trip.route_id"),
            }
            | {
                name: _format_float(get(report, f"position.{name}"))
                for name in wire.POSITION
            }
            | {"timestamp": str(report["timestamp"]) if "timestamp" in report else None}
            for poll, report in self._entities("vehicle_positions")
        ]

    def vehicle_stringify(self):
        return [
            poll | {"field": name, "number": value, "text": _format_float(value)}
            for poll, report in self._entities("vehicle_positions")
            for name, value in report.get("position", {}).items()
            if not math.isnan(value)
        ]

    def ingestion_time_stamp(self):
        return [
            row | {"ingestion_time": self._polls[-1]["fetched_at"]}
            for row in self.vehicle_position_rows()
        ]

    def trip_update_rows(self, unset: str | None = ""):
        return [
            poll
            | {
                name: get(update, f"trip.{name}", unset)
                for name in ("trip_id", "route_id", "start_time", "start_date")
            }
            | {
                "schedule_relationship": get(update, "trip.relationship", 0),
                "vehicle_id": get(update, "vehicle.id"),
            }
            | {"stop_id": stop.get("stop_id"), "stop_sequence": stop.get("sequence")}
            | {
                "arrival_time": get(stop, "arrival.time"),
                "departure_time": get(stop, "departure.time"),
            }
            for poll, update in self._entities("trip_updates")
            for stop in update.get("stops", [])
        ]

    def stop_update_explode(self):
        return self.trip_update_rows(unset=None)

    def default_field_values(self):
        return [
            poll
            | {
                "field": name,
                "sent": get(update, f"trip.{name}"),
                "stored": get(update, f"trip.{name}", ""),
            }
            for poll, update in self._entities("trip_updates")
            for name in ("trip_id", "route_id", "start_time", "start_date")
        ]

    def alert_rows(self):
        return [
            poll
            | {name: alert.get(name) for name in ("cause", "effect", "severity")}
            | {
                name: _first_translation(alert, name)
                for name in ("header", "description")
            }
            | next(
                (
                    period
                    for period in _alert_period_rows(alert, poll["fetched_at"])
                    if period["is_chosen"]
                ),
                {},
            )
            | {
                "named": alert.get("informed", []),
                "informed": len(alert.get("informed", [])),
            }
            | {"translations": len(get(alert, "header.translations", []))}
            for poll, alert in self._entities("alerts")
        ]

    def ingest_alerts(self):
        rows = []
        for alert in self.alert_rows():
            informed_entities = [
                {
                    name: entity.get(name, "")
                    for name in ("agency_id", "route_id", "stop_id")
                }
                for entity in alert["named"]
            ]
            rows += [
                alert | entity | {"position": position}
                for position, entity in enumerate(informed_entities)
            ] or [alert]
        return rows

    def alert_periods(self):
        return [
            poll | period
            for poll, alert in self._entities("alerts")
            for period in _alert_period_rows(alert, poll["fetched_at"])
        ]

    def active_period_filter(self):
        return [period for period in self.alert_periods() if period["is_active"]]

    def enum_codes(self):
        code_counts = Counter(
            (name, row[name])
            for row in self.ingest_alerts()
            for name in ("cause", "effect", "severity")
        )
        code_counts.update(
            ("schedule_relationship", row["schedule_relationship"])
            for row in self.trip_update_rows()
        )
        return [
            {"field": name, "code": code, "row_count": count}
            for (name, code), count in code_counts.items()
        ]

    def continuous_feed_ingest(self):
        rows = [
            *self.vehicle_position_rows(),
            *self.trip_update_rows(),
            *self.ingest_alerts(),
        ]
        counts = Counter((row["feed"], row["fetched_at"]) for row in rows)
        return [
            {"feed": feed, "ingestion_time": time, "row_count": count}
            for (feed, time), count in counts.items()
        ]

    def feed_entities(self):
        return [
            poll
            | {
                "entity_id": entity.get("id"),
                "is_deleted": bool(entity.get("is_deleted")),
            }
            | {
                f"has_{entity_type}": entity_type in entity
                for entity_type in ENTITY_PARTS.values()
            }
            | {"stop_updates": len(get(entity, "trip_update.stops", []))}
            | {
                "feed_timestamp": (
                    None
                    if wire.is_bad(time := get(poll, "message.header.timestamp"))
                    else time
                )
            }
            for poll, entity in self._entities()
        ]

    def entity_kind_filter(self):
        return [
            poll | {"part": entity_type}
            for feed, entity_type in ENTITY_PARTS.items()
            for poll, _ in self._entities(feed)
        ]

    def feed_snapshot_scan(self):
        return [
            poll
            | {"size_bytes": None if poll["content"] is None else len(poll["content"])}
            for poll in self._polls
        ]

    def bad_record_isolation(self):
        bad_counts = [
            (poll, sum(map(wire.is_bad, poll["entities"]))) for poll in self._polls
        ]
        return [
            poll
            | {
                "is_good": poll["message"] is not None,
                "kept": len(poll["entities"]) - bad_count,
                "set_aside": bad_count,
            }
            for poll, bad_count in bad_counts
        ]

    def feed_rejects(self):
        rejects = []
        for poll in self._polls:
            if poll["message"] is None:
                rejects.append(
                    poll
                    | {
                        "entity_index": -1,
                        "reason": (
                            "undecodable" if poll["status_code"] == 200 else "status"
                        ),
                    }
                )
            rejects += [
                poll | {"entity_index": index, "reason": "bad_entity"}
                for index, entity in enumerate(poll["entities"])
                if wire.is_bad(entity)
            ]
        return rejects

    def stream_ingest_report(self):
        rows = [
            *self.vehicle_position_rows(),
            *self.trip_update_rows(),
            *self.ingest_alerts(),
        ]
        row_counts, reject_counts = (
            Counter(row["payload_id"] for row in records)
            for records in (rows, self.feed_rejects())
        )
        groups = defaultdict(list)
        for poll in (poll for poll in self._polls if poll["feed"] in ENTITY_PARTS):
            outcomes = {
                "status": poll["status_code"] != 200,
                "undecodable": poll["message"] is None,
                "bad_entities": reject_counts[poll["payload_id"]],
                "empty": not row_counts[poll["payload_id"]],
                "loaded": True,
            }
            groups[
                poll["endpoint"], poll["feed"], next(filter(outcomes.get, outcomes))
            ].append(poll)
        return [
            polls[-1]
            | {
                "outcome": outcome,
                "polls": len(polls),
                "last_fetched": polls[-1]["fetched_at"],
            }
            | {"rows_written": sum(row_counts[poll["payload_id"]] for poll in polls)}
            | {"rejects": sum(reject_counts[poll["payload_id"]] for poll in polls)}
            for (*_, outcome), polls in groups.items()
        ]

    def poll_health(self):
        hourly_counts = defaultdict(
            lambda: Counter(
                dict.fromkeys(
                    ("failed", "undecodable", "empty", "unchanged", "entities"), 0
                )
            )
        )
        last_body = {}
        for poll in self._polls:
            source = poll["endpoint"], poll["feed"]
            counts = hourly_counts[
                *source, poll["fetched_at"].replace(minute=0, second=0, microsecond=0)
            ]
            counts["polls"] += 1
            if poll["message"] is None:
                counts["undecodable" if poll["status_code"] == 200 else "failed"] += 1
                continue
            body = poll["content"] or b""
            counts.update(
                empty=int(not poll["entities"]),
                unchanged=int(last_body.get(source) == body),
                entities=len(poll["entities"]),
            )
            last_body[source] = body
        return [
            {"endpoint": endpoint, "feed": feed, "hour_start": hour, **counts}
            for (endpoint, feed, hour), counts in hourly_counts.items()
        ]

    def stream_alert_changes(self):
        changes = []
        alerts_by_endpoint = defaultdict(dict)
        for poll in self._polls:
            if poll["feed"] != "alerts" or poll["message"] is None:
                continue
            previous = alerts_by_endpoint[poll["endpoint"]]
            current = {}
            for entity in poll["entities"]:
                if (
                    "alert" in entity
                    and entity.get("id")
                    and not wire.is_bad(entity)
                    and not entity.get("is_deleted")
                ):
                    texts = [
                        _first_translation(entity["alert"], name, unset=None)
                        for name in ("header", "description")
                    ]
                    current.setdefault(
                        entity["id"],
                        (
                            *texts,
                            *map(entity["alert"].get, ("cause", "effect", "severity")),
                        ),
                    )
            for alert_id in previous.keys() | current.keys():
                if previous.get(alert_id) != current.get(alert_id):
                    change = (
                        "opened"
                        if alert_id not in previous
                        else "changed" if alert_id in current else "closed"
                    )
                    header = (current.get(alert_id) or previous[alert_id])[0]
                    changes.append(
                        poll
                        | {
                            "alert_id": alert_id,
                            "changed_at": poll["fetched_at"],
                            "change": change,
                            "header": header,
                        }
                    )
            alerts_by_endpoint[poll["endpoint"]] = current
        return changes

    def merge_stop_events(self):
        latest_by_key = {}
        for row in [
            *support.read_rows(self._folder, "trip_updates"),
            *self.trip_update_rows(),
        ]:
            times = [
                time if 1 <= (time or 0) <= 4e9 else 0
                for time in (row["arrival_time"], row["departure_time"])
            ]
            service_date = support.parse_date(row["start_date"])
            if (
                row["schedule_relationship"] != 3
                and row["trip_id"]
                and service_date
                and row["stop_sequence"] is not None
                and any(times)
            ):
                key = service_date, row["trip_id"], row["stop_sequence"]
                sort_key = (
                    row["ingestion_time"],
                    *times,
                    *[
                        row[name] or ""
                        for name in ("stop_id", "route_id", "vehicle_id")
                    ],
                )
                latest_by_key[key] = max(latest_by_key.get(key, sort_key), sort_key)
        columns = (
            "service_date",
            "trip_id",
            "stop_sequence",
            "ingestion_time",
            "arrival",
            "departure",
            "stop_id",
            "route_id",
            "vehicle_id",
        )
        return [
            dict(
                zip(
                    columns,
                    (
                        *key,
                        ingestion_time,
                        *[support.at(t) if t else None for t in (arrival, departure)],
                        *[i or None for i in ids],
                    ),
                )
            )
            for key, (ingestion_time, arrival, departure, *ids) in latest_by_key.items()
        ]

    ingest_vehicle_positions = stream_vehicle_positions = vehicle_position_rows
    ingest_trip_updates = stream_trip_updates = schema_conform = (
        optional_field_nulls
    ) = trip_update_rows
    stream_alerts = alerts_in_force = skip_empty_batch = informed_entity_flatten = (
        informed_entity_explode
    ) = ingest_alerts
    first_translation = latest_active_period = alert_rows
    feed_entity_explode = feed_entities


QUERY_NAMES = [name for name in vars(PollOracle) if not name.startswith("_")]
