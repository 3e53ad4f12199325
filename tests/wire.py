"""Hand-written protobuf encoder and decoder, so the production decoder is tested against independent code.

A message is represented as a dict of its set fields. Field numbers follow the GTFS-Realtime specification.
"""

import struct

TRIP = {
    "trip_id": (1, str),
    "start_time": (2, str),
    "start_date": (3, str),
    "relationship": (4, int),
    "route_id": (5, str),
}
VEHICLE = {"id": (1, str)}
EVENT = {"delay": (1, int), "time": (2, int)}
STOP_UPDATE = {
    "sequence": (1, int),
    "arrival": (2, EVENT),
    "departure": (3, EVENT),
    "stop_id": (4, str),
    "relationship": (5, int),
}
POSITION = {
    "latitude": (1, float),
    "longitude": (2, float),
    "bearing": (3, float),
    "speed": (5, float),
}
TEXT = {"translations": (1, [{"text": (1, str), "language": (2, str)}])}
ALERT = {
    "periods": (1, [{"start": (1, "unsigned"), "end": (2, "unsigned")}]),
    "informed": (
        5,
        [
            {
                "agency_id": (1, str),
                "route_id": (2, str),
                "trip": (4, TRIP),
                "stop_id": (5, str),
            }
        ],
    ),
    "cause": (6, int),
    "effect": (7, int),
    "header": (10, TEXT),
    "description": (11, TEXT),
    "severity": (14, int),
}
ENTITY = {
    "id": (1, str),
    "is_deleted": (2, int),
    "trip_update": (
        3,
        {"trip": (1, TRIP), "stops": (2, [STOP_UPDATE]), "vehicle": (3, VEHICLE)},
    ),
    "vehicle": (
        4,
        {
            "trip": (1, TRIP),
            "position": (2, POSITION),
            "timestamp": (5, "unsigned"),
            "vehicle": (8, VEHICLE),
        },
    ),
    "alert": (5, ALERT),
}
FEED = {
    "header": (1, {"version": (1, str), "timestamp": (3, "unsigned")}),
    "entities": (2, [ENTITY]),
}

VARINT, FIXED64, SIZED, FIXED32 = 0, 1, 2, 5


class InvalidValue:
    """Sentinel for a string that is not valid UTF-8 or an integer that overflows a long."""


def _encode_varint(number: int) -> bytes:
    number %= 1 << 64
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _wire_type(field_type) -> int:
    return (
        VARINT
        if field_type in (int, "unsigned")
        else FIXED32 if field_type is float else SIZED
    )


def encode(message: dict, schema: dict = FEED) -> bytes:
    parts = []
    for name, values in message.items():
        field_number, field_type = schema[name]
        field_type, values = (
            (field_type[0], values)
            if isinstance(field_type, list)
            else (field_type, [values])
        )
        for value in values:
            parts.append(_encode_varint(field_number << 3 | _wire_type(field_type)))
            if _wire_type(field_type) == SIZED:
                payload = (
                    encode(value, field_type)
                    if isinstance(value, dict)
                    else value.encode() if isinstance(value, str) else value
                )
                parts.append(_encode_varint(len(payload)) + payload)
            else:
                parts.append(
                    struct.pack("<f", value)
                    if field_type is float
                    else _encode_varint(value)
                )
    return b"".join(parts)


def feed(*entities: dict, **header) -> bytes:
    return encode({"header": {"version": "2.0", **header}, "entities": entities})


def _split_fields(data: bytes):
    """Yield the field number, wire type and payload of each field."""
    offset = 0

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        if offset + size > len(data):
            raise ValueError("the message is cut")
        offset += size
        return data[offset - size : offset]

    def read_varint() -> int:
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte & 127 | read_varint() << 7

    while offset < len(data):
        field_number, wire_type = divmod(read_varint(), 8)
        if field_number == 0 or wire_type not in (VARINT, FIXED64, SIZED, FIXED32):
            raise ValueError("this is no field")
        yield (
            field_number,
            wire_type,
            (
                read_varint()
                if wire_type == VARINT
                else read_bytes(
                    {FIXED64: 8, FIXED32: 4}.get(wire_type) or read_varint()
                )
            ),
        )


def _value(payload, field_type):
    if isinstance(field_type, dict):
        return decode(payload, field_type)
    if field_type is float:
        return struct.unpack("<f", payload)[0]
    if field_type is str:
        try:
            return payload.decode()
        except UnicodeDecodeError:
            return InvalidValue
    return (
        payload
        if payload < 1 << 63
        else payload - (1 << 64) if field_type is int else InvalidValue
    )


def decode(data: bytes, schema: dict = FEED) -> dict:
    """Decode a message into a dict, skipping unknown fields. Raise ValueError if it is malformed."""
    fields_by_number = {
        field_number: (name, field_type)
        for name, (field_number, field_type) in schema.items()
    }
    message = {}
    for field_number, wire_type, payload in _split_fields(data):
        name, field_type = fields_by_number.get(field_number, (None, None))
        if name and wire_type == _wire_type(field_type):
            if isinstance(field_type, list):
                message.setdefault(name, []).append(_value(payload, field_type[0]))
            else:
                message[name] = _value(payload, field_type)
    return message


def is_bad(value) -> bool:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return value is InvalidValue or any(map(is_bad, children))
