"""Parse JSON responses from the daily weather service, entirely in the JVM.

A record is *valid* if its station and datatype are strings, its value is a number or numeric string, and its date
starts with a valid ``yyyy-MM-dd``. An invalid record does not affect other records in the same response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, parse_iso_date, number
from layover.operators.frames import spread, with_computed
from layover.sources.feeds import WHOLE_PAYLOAD_INDEX, succeeded

# Fields whose JSON type matters are read as variants, so the number 5 is not mistaken for the station "5".
RECORD_SCHEMA = (
    "struct<station: variant, datatype: variant, value: string, date: string>"
)
RESULTS_SCHEMA = f"array<{RECORD_SCHEMA}>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_observation_date(timestamp_str: ColumnOrName) -> Column:
    """Parse the date prefix of a timestamp. It is the station's local date, so no time zone is applied."""
    return parse_iso_date(F.substring(timestamp_str, 1, 10))


def _variant_as_string(variant: Column) -> Column:
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def with_results(responses: DataFrame) -> DataFrame:
    """Add a ``results`` array of the body's records: empty if the key is missing, null if the body is malformed.

    Spark stops parsing after the first JSON value. To detect trailing content, the body is wrapped in an array with a
    checksum sentinel that must parse intact. Variants cannot hold duplicate keys, so a body that yields no variant
    falls back to string parsing, record by record, where the last duplicate key takes precedence.
    """
    body = F.col("content").cast("string")
    checksum = F.crc32("content")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',{"checksum":'), checksum.cast("string"), F.lit("}]")
    )

    def parse_body(results_type: str) -> Column:
        schema = f"array<struct<results: {results_type}, checksum: bigint>>"
        return F.when(
            F.is_valid_utf8(body),
            F.from_json(wrapped_body, schema, STRICT_JSON_OPTIONS),
        )

    def is_complete(name: str) -> Column:
        return (
            (F.size(name) == 2)
            & F.get(name, 0).isNotNull()
            & (F.get(name, 1)["checksum"] == checksum)
        )

    variant = F.get("_variant", 0)["results"]
    results_json = F.get("_text", 0)["results"]
    has_variant = (is_complete("_variant") & variant.isNotNull()).eqNullSafe(True)
    parsed = with_computed(responses, _variant=parse_body("variant"))
    parsed = with_computed(parsed, _text=F.when(~has_variant, parse_body("string")))
    empty_results = F.array().cast(RESULTS_SCHEMA)
    fallback = F.transform(
        F.from_json(results_json, "array<string>"),
        lambda record: F.from_json(record, RECORD_SCHEMA),
    )
    results = (
        F.when(has_variant & F.is_variant_null(variant), empty_results)
        .when(has_variant, F.try_variant_get(variant, "$", RESULTS_SCHEMA))
        .when(is_complete("_text") & results_json.isNull(), empty_results)
        .when(is_complete("_text") & results_json.startswith("["), fallback)
    )
    return with_computed(parsed, results=results).drop("_variant", "_text")


def _failure_reason() -> Column:
    """Return the reason to reject a whole response, or null. Requires the ``results`` column."""
    return F.when(~succeeded(), "status").when(F.isnull("results"), "malformed")


def _parse_record_fields(record: Column) -> dict[str, Column]:
    return {
        "station": _variant_as_string(record["station"]),
        "datatype": _variant_as_string(record["datatype"]),
        "value": number(record["value"]),
        "date": parse_observation_date(record["date"]),
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add an array of valid, typed ``records`` and an array of ``rejects`` to each response.

    A reject has a ``record_index`` (-1 for the whole response) and a ``reason``. Only responses with rejects keep
    their ``content``. There is no shuffle or join, so one scan serves both the target and quarantine tables.
    """
    field_names = list(_parse_record_fields(F.col("record")))

    def parse_record(record: Column) -> Column:
        return F.struct(
            *[value.alias(name) for name, value in _parse_record_fields(record).items()]
        )

    def get_reject_reason(record: Column) -> Column:
        return F.coalesce(
            *[F.when(record[name].isNull(), name) for name in field_names]
        )

    def build_reject(index: Column, reason: Column) -> Column:
        return F.when(
            reason.isNotNull(),
            F.struct(index.alias("record_index"), reason.alias("reason")),
        )

    parsed = with_computed(
        with_results(spread(responses)),
        records=F.when(succeeded(), F.transform("results", parse_record)),
    )
    record_rejects = F.transform(
        "records", lambda record, index: build_reject(index, get_reject_reason(record))
    )
    rejects = F.array_compact(
        F.coalesce(
            record_rejects,
            F.array(build_reject(F.lit(WHOLE_PAYLOAD_INDEX), _failure_reason())),
        )
    )
    validated = with_computed(
        parsed,
        records=F.filter("records", lambda record: get_reject_reason(record).isNull()),
        rejects=rejects,
    )
    return validated.withColumn(
        "content", F.when(F.size("rejects") > 0, F.col("content"))
    ).drop("results")


def records(
    responses: DataFrame, keep: Sequence[str], with_text: bool = False
) -> DataFrame:
    """Explode responses into typed records, each with its ``record_index`` and rejection ``reason``, if any.

    A failed or malformed response yields one row with its reason and index -1. ``with_text`` adds the raw value and
    date strings.
    """
    parsed = with_results(
        spread(responses.select(*dict.fromkeys([*keep, "status_code", "content"])))
    )
    exploded = parsed.select(
        *keep,
        _failure_reason().alias("failure"),
        F.posexplode_outer(F.when(succeeded(), F.col("results"))).alias(
            "record_index", "record"
        ),
    ).filter(F.isnotnull("failure") | F.isnotnull("record_index"))

    fields = _parse_record_fields(F.col("record"))
    reason = F.coalesce("failure", *[F.when(F.isnull(name), name) for name in fields])
    index = F.coalesce("record_index", F.lit(WHOLE_PAYLOAD_INDEX))
    text_cols = [
        F.col(f"record.{name}").alias(f"{name}_text")
        for name in ("value", "date")
        if with_text
    ]
    return with_computed(exploded, **fields).select(
        *keep, index.alias("record_index"), *fields, reason.alias("reason"), *text_cols
    )


def good_records(
    responses: DataFrame, keep: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the valid records from HTTP 200 responses, including duplicates."""
    return (
        records(responses.filter(F.col("status_code") == 200), keep)
        .filter(F.isnull("reason"))
        .drop("reason")
    )
