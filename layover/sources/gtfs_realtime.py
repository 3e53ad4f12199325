"""Decode a column of GTFS-Realtime messages into nested Spark columns on the executors.

Each message is parsed with the protobuf package. Its fields are then converted column by column to Arrow arrays, so no
Python object is built per output row. Unset fields become null, which distinguishes them from an explicit 0 or ''.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import chain, compress, pairwise
from operator import attrgetter, methodcaller

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The GTFS-Realtime fields to decode, as name: (field number, type). A list marks a repeated field.
# Enums are declared as int32, which has the same wire format and preserves values added in later versions of the spec.
MESSAGE_SCHEMAS = {
    "FeedMessage": {"header": (1, "FeedHeader"), "entity": (2, ["FeedEntity"])},
    "FeedHeader": {"gtfs_realtime_version": (1, "string"), "timestamp": (3, "uint64")},
    "FeedEntity": {
        "id": (1, "string"),
        "is_deleted": (2, "bool"),
        "trip_update": (3, "TripUpdate"),
        "vehicle": (4, "VehiclePosition"),
        "alert": (5, "Alert"),
    },
    "TripUpdate": {
        "trip": (1, "TripDescriptor"),
        "stop_time_update": (2, ["StopTimeUpdate"]),
        "vehicle": (3, "VehicleDescriptor"),
    },
    "TripDescriptor": {
        "trip_id": (1, "string"),
        "start_time": (2, "string"),
        "start_date": (3, "string"),
        "schedule_relationship": (4, "int32"),
        "route_id": (5, "string"),
    },
    "StopTimeUpdate": {
        "stop_sequence": (1, "uint32"),
        "arrival": (2, "StopTimeEvent"),
        "departure": (3, "StopTimeEvent"),
        "stop_id": (4, "string"),
    },
    "StopTimeEvent": {"time": (2, "int64")},
    "VehicleDescriptor": {"id": (1, "string")},
    "VehiclePosition": {
        "trip": (1, "TripDescriptor"),
        "position": (2, "Position"),
        "timestamp": (5, "uint64"),
        "vehicle": (8, "VehicleDescriptor"),
    },
    "Position": {
        "latitude": (1, "float"),
        "longitude": (2, "float"),
        "bearing": (3, "float"),
        "speed": (5, "float"),
    },
    "Alert": {
        "active_period": (1, ["TimeRange"]),
        "informed_entity": (5, ["EntitySelector"]),
        "cause": (6, "int32"),
        "effect": (7, "int32"),
        "header_text": (10, "TranslatedString"),
        "description_text": (11, "TranslatedString"),
        "severity_level": (14, "int32"),
    },
    "TimeRange": {"start": (1, "uint64"), "end": (2, "uint64")},
    "EntitySelector": {
        "agency_id": (1, "string"),
        "route_id": (2, "string"),
        "trip": (4, "TripDescriptor"),
        "stop_id": (5, "string"),
    },
    "TranslatedString": {"translation": (1, ["Translation"])},
    "Translation": {"text": (1, "string"), "language": (2, "string")},
}

_SPARK_TYPES = {"string": "string", "bool": "boolean", "float": "float"}
_ARROW_TYPES = {"bool": pa.bool_(), "float": pa.float32()}

# Parsed messages use many times their encoded size in memory, so a task parses only this many bytes at once, plus one body.
DECODE_CHUNK_BYTES = 256 << 10

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode(
    polls: DataFrame, keep: Sequence[str], with_entities: bool = True
) -> DataFrame:
    """Return one row per poll with the ``keep`` columns and the fields decoded from ``content``.

    ``entity_count`` is null if the content is malformed; null content is treated as an empty message. ``entities`` is
    the entity array and ``feed_timestamp`` is the header timestamp. An entity is flagged ``bad`` if it contains invalid
    UTF-8 or a timestamp that overflows a long. ``with_entities=False`` only counts entities, which is much faster.
    """
    fields = [
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in polls.select(*keep).schema
    ]
    fields.append("entity_count int")
    if with_entities:
        fields += [
            "feed_timestamp bigint",
            f"entities array<struct<{_spark_fields('FeedEntity')}, bad: boolean>>",
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = _build_parser()
        for batch in chain.from_iterable(map(_split_batch_by_bytes, batches)):
            messages = [
                parse(content or b"") for content in batch["content"].to_pylist()
            ]
            counts = pa.array(
                [
                    None if message is None else len(message.entity)
                    for message in messages
                ],
                pa.int32(),
            )
            columns = {name: batch[name] for name in keep} | {"entity_count": counts}
            if with_entities:
                columns |= _feeds_to_arrays(
                    [parse(b"") if message is None else message for message in messages]
                )
            yield pa.RecordBatch.from_pydict(columns)

    return polls.select(*dict.fromkeys([*keep, "content"])).mapInArrow(
        decode_batches, ", ".join(fields)
    )


def _spark_fields(message_name: str) -> str:
    return ", ".join(
        f"`{name}`: {_spark_type(proto_type)}"
        for name, (_, proto_type) in MESSAGE_SCHEMAS[message_name].items()
    )


def _spark_type(proto_type: str | list[str]) -> str:
    if isinstance(proto_type, list):
        return f"array<{_spark_type(proto_type[0])}>"
    return (
        f"struct<{_spark_fields(proto_type)}>"
        if proto_type in MESSAGE_SCHEMAS
        else _SPARK_TYPES.get(proto_type, "bigint")
    )


def _build_parser():
    """Build a FeedMessage parser that returns None on failure. Strings are read as bytes and validated in bulk later."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
        from google.protobuf.message import DecodeError
    except ImportError as exc:
        raise ImportError(
            "decoding realtime feeds needs the protobuf package on the executors"
        ) from exc

    Field = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="feed.proto", package="feed", syntax="proto2"
    )
    for message_name, fields in MESSAGE_SCHEMAS.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for name, (number, proto_type) in fields.items():
            field = message_proto.field.add(
                name=name, number=number, label=Field.LABEL_OPTIONAL
            )
            if isinstance(proto_type, list):
                field.label, proto_type = Field.LABEL_REPEATED, proto_type[0]
            if proto_type in MESSAGE_SCHEMAS:
                field.type, field.type_name = Field.TYPE_MESSAGE, f".feed.{proto_type}"
            else:
                field.type = (
                    Field.TYPE_BYTES
                    if proto_type == "string"
                    else Field.Type.Value(f"TYPE_{proto_type.upper()}")
                )
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    feed_message_cls = message_factory.GetMessageClass(
        pool.FindMessageTypeByName("feed.FeedMessage")
    )

    def parse(content: bytes):
        try:
            return feed_message_cls.FromString(content)
        except DecodeError:
            return None

    return parse


def _split_batch_by_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by actual payload size, since payloads can differ a thousandfold between feeds."""
    sizes = pc.binary_length(batch["content"]).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // DECODE_CHUNK_BYTES, prepend=-1)
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*starts.tolist(), batch.num_rows])
    )


def _feeds_to_arrays(feeds: list) -> dict[str, pa.Array]:
    sizes = [len(feed.entity) for feed in feeds]
    entities, is_invalid = _values_to_array(
        [entity for feed in feeds for entity in feed.entity], "FeedEntity"
    )
    flagged = pa.StructArray.from_arrays(
        [*entities.flatten(), pa.array(is_invalid)],
        [*MESSAGE_SCHEMAS["FeedEntity"], "bad"],
    )
    timestamps, _ = _field_to_array(
        [feed.header for feed in feeds], "timestamp", "uint64"
    )
    return {"feed_timestamp": timestamps, "entities": _build_list_array(flagged, sizes)}


def _build_list_array(items: pa.Array, sizes: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), items)


def _field_to_array(
    messages: list, name: str, proto_type: str | list[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return one field of all messages as an Arrow array, and the indexes of the messages where it is invalid."""
    get_field = attrgetter(name)
    if isinstance(proto_type, list):
        repeated_values = list(map(get_field, messages))
        sizes = np.fromiter(map(len, repeated_values), np.int64, len(repeated_values))
        items, is_invalid = _values_to_array(
            list(chain.from_iterable(repeated_values)), proto_type[0]
        )
        return (
            _build_list_array(items, sizes),
            np.repeat(np.arange(len(messages)), sizes)[is_invalid],
        )
    is_set = list(map(methodcaller("HasField", name), messages))
    items, is_invalid = _values_to_array(
        list(map(get_field, compress(messages, is_set))), proto_type
    )
    is_set = np.array(is_set, bool)
    return (
        items.take(pa.array(np.cumsum(is_set) - 1, mask=~is_set)),
        np.flatnonzero(is_set)[is_invalid],
    )


def _values_to_array(values: list, proto_type: str) -> tuple[pa.Array, np.ndarray]:
    """Convert values of one type to an Arrow array and a mask of invalid values. Invalid scalars become null."""
    is_invalid = np.zeros(len(values), bool)
    if proto_type in MESSAGE_SCHEMAS:
        fields = {
            name: _field_to_array(values, name, field_type)
            for name, (_, field_type) in MESSAGE_SCHEMAS[proto_type].items()
        }
        for _, invalid_indexes in fields.values():
            is_invalid[invalid_indexes] = True
        return (
            pa.StructArray.from_arrays(
                [array for array, _ in fields.values()], list(fields)
            ),
            is_invalid,
        )
    if proto_type == "uint64":
        signed = np.array(values, np.uint64).view(np.int64)
        return pa.array(signed, mask=signed < 0), signed < 0
    if proto_type == "string":
        try:
            return pa.array(values, pa.binary()).cast(pa.string()), is_invalid
        except pa.ArrowInvalid:
            is_invalid = np.array(
                [value.decode(errors="ignore").encode() != value for value in values]
            )
            return (
                pa.array(
                    [
                        None if invalid else value
                        for value, invalid in zip(values, is_invalid)
                    ],
                    pa.string(),
                ),
                is_invalid,
            )
    return pa.array(values, _ARROW_TYPES.get(proto_type, pa.int64())), is_invalid
