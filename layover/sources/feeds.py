"""Decode raw realtime feed polls into entities, and identify rejected polls and entities.

A poll is *valid* if its status is exactly 200 and its body is a well-formed message. Every function here supports both
batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.operators.frames import spread
from layover.sources import gtfs_realtime

# Maps each feed to the entity field that contains its data.
ENTITY_PARTS = {
    "vehicle_positions": "vehicle",
    "trip_updates": "trip_update",
    "alerts": "alert",
}

WHOLE_PAYLOAD_INDEX = -1


def succeeded() -> Column:
    """Return whether the response status is 200; never null. Any other status is a failure, regardless of the body."""
    return F.col("status_code").eqNullSafe(200)


def filter_by_feed(polls: DataFrame, feed: str) -> DataFrame:
    if feed not in ENTITY_PARTS:
        raise ValueError(
            f"unknown feed {feed!r}; expected one of {sorted(ENTITY_PARTS)}"
        )
    return polls.filter(F.col("feed") == feed)


def decode_all_polls(polls: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Decode the bodies of all polls, valid or not, retaining ``status_code`` and the ``keep`` columns."""
    keep = list(dict.fromkeys([*keep, "status_code"]))
    return gtfs_realtime.decode(
        spread(polls.select(*dict.fromkeys([*keep, "content"]))), keep
    )


def is_good() -> Column:
    """Return whether a decoded poll is valid; never null."""
    return succeeded() & F.col("entity_count").isNotNull()


def decode_valid_polls(
    polls: DataFrame, keep: Sequence[str] = ("payload_id", "fetched_at")
) -> DataFrame:
    """Decode and return the valid polls. Failed requests are filtered at the scan, before any bytes reach Python."""
    return decode_all_polls(polls.filter(F.col("status_code") == 200), keep).filter(
        is_good()
    )


def _explode_entities(decoded_df: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in decoded_df.columns if name != "entities"]
    return decoded_df.filter(is_good()).select(
        *passthrough_cols, F.posexplode("entities").alias("entity_index", "entity")
    )


def entities(decoded_df: DataFrame) -> DataFrame:
    """Return one row per valid entity in valid polls, with the ``entity`` struct and its ``entity_index`` in the message."""
    return _explode_entities(decoded_df).filter(~F.col("entity.bad"))


def extract_entity_part(feed_entities: DataFrame, field_name: str) -> DataFrame:
    """Promote an entity field to a top-level column and drop rows where it is null. Empty or deleted ones are kept."""
    return feed_entities.withColumn(field_name, F.col("entity")[field_name]).filter(
        F.col(field_name).isNotNull()
    )


def has_errors() -> Column:
    """Return whether a decoded poll is invalid or contains an invalid entity."""
    return ~is_good() | F.array_contains("entities.bad", True)


def get_rejected_polls(decoded_df: DataFrame) -> DataFrame:
    """Return the polls with errors, adding the rejection ``reason`` and ``entity_indexes`` (-1 for the whole poll).

    This matches the quarantine table layout, which stores a body once regardless of how many entities are invalid.
    """
    invalid_indexes = F.array_compact(
        F.transform("entities.bad", lambda is_invalid, index: F.when(is_invalid, index))
    )
    return (
        decoded_df.filter(has_errors())
        .withColumns(
            {
                "reason": F.when(~succeeded(), "status")
                .when(~is_good(), "undecodable")
                .otherwise("bad_entity"),
                "entity_indexes": F.when(is_good(), invalid_indexes).otherwise(
                    F.array(F.lit(WHOLE_PAYLOAD_INDEX))
                ),
            }
        )
        .drop("entity_count", "feed_timestamp", "entities")
    )
