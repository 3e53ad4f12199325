"""Convert web pages to WARC records with deduplicated payloads, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.tables import broadcast_if_small, join_lookup_table, tiled_join
from layover.llm.warc import archives
from layover.llm.warc.archives import CHUNK_BYTES, hex_to_base32, field
from layover.operators.frames import Workspace, materialized

# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ID_FIELD = "Page-ID"

# Each join tile pairs this many revisits of a record with this many of its chunks, limiting it to a few hundred MB.
_TILE_SIDE = 128


def _build_captures(pages: DataFrame, date: str) -> DataFrame:
    """Return each page's identifiers (``page``), its ``payload``, and a SHA-256 ``key`` safe from SHA-1 collisions."""
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    uri = F.make_valid_utf8(F.col("url").cast("string"))
    for character in "\r\n\t ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    uri = F.when(F.col("url").cast("string") != "", uri).otherwise(
        F.concat(F.lit("urn:page:"), page_id)
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed_pages = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("key"),
    )

    # Use a name-based UUID so that retried tasks write the same record IDs.
    name_hash = F.md5(F.concat_ws("\n", F.lit(date), page_id, "uri", "key"))
    record_id = F.regexp_replace(
        name_hash, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return keyed_pages.select(
        "payload",
        "key",
        F.struct("page_id", "uri", record_id.alias("record_id")).alias("page"),
    )


def _format_header(first: str, fields: dict[str, Column]) -> Column:
    """Format a header with ``first`` as its start line, omitting null fields."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first), *lines, F.lit("\r\n"))


def _captures_to_chunks(captures: DataFrame, date: str, chunk_bytes: int) -> DataFrame:
    """Split captures into chunk rows. Those with an ``original`` become revisits, with a digest but no payload."""
    is_revisit = F.isnotnull("original")
    payload_size = F.octet_length("payload")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": payload_size,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields).cast("binary")
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("page.record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_FIELD: F.col("page.page_id"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("long")
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    records = captures.withColumn("sha1", F.sha1("payload")).select(
        "page.record_id",
        _format_header("WARC/1.1", warc_fields).alias("header"),
        http_header.alias("http_header"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    last_chunk_no = F.floor(F.greatest(payload_size - 1, F.lit(0)) / chunk_bytes)
    chunk_no = F.col("chunk_no")
    data = F.col("payload").substr(
        (chunk_no * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)
    )
    chunks = records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    return chunks.withColumns(
        {"is_last": chunk_no == last_chunk_no, "data": data}
    ).drop("payload")


def archive(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to archives in a new folder.

    The payload is the HTML as bytes, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the highest ID (then URL) is written as a response and the rest as revisits of it. Null
    IDs sort lowest, and a missing URL is replaced with a URN. Duplicate rows are the same capture and are each written
    with the same record ID. Other columns are ignored. Empty input produces a folder with no records.

    Grouping uses only digests. Payloads are not shuffled unless there are too many duplicated keys to broadcast.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = _build_captures(pages, date)
    dedup_candidates = captures.filter(F.octet_length("payload") >= min_revisit_bytes)
    payload_groups = dedup_candidates.groupBy("key").agg(
        F.max("page").alias("original"), F.count("*").alias("uses")
    )
    with Workspace(pages.sparkSession) as workspace:
        matched = join_lookup_table(
            captures,
            workspace.keep(payload_groups.filter("uses > 1")),
            "key",
            F.col("page"),
        )
        matched = matched.withColumn(
            "original", F.when(F.col("original") != F.col("page"), F.col("original"))
        )
        archives.write(_captures_to_chunks(matched, date, chunk_bytes), folder)


def records(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per record, with the size and digest of its full payload but not the payload itself.

    A revisit inherits the size and digest of the record it ``refers_to``, and gets that record's page ID as
    ``original_page_id``. If the referenced record is missing, all three are null and ``fault`` is 'dangling'. Duplicate
    records are preserved. Empty input produces no rows.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    metadata = chunks.filter("is_last").select(
        "archive",
        "offset",
        "record_id",
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        field("WARC-Refers-To").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
        "fault",
    )
    with Workspace(chunks.sparkSession) as workspace:
        metadata = workspace.keep(metadata)
        revisits = metadata.filter(is_revisit)
        non_revisits = metadata.filter(~is_revisit)
        original_metadata = F.struct(
            "fault", "payload_bytes", "payload_digest", "page_id"
        ).alias("original")
        originals = (
            non_revisits.select(
                F.col("record_id").alias("refers_to"), original_metadata
            )
            .join(
                revisits.groupBy("refers_to").agg(F.count("*").alias("uses")),
                "refers_to",
            )
            .groupBy("refers_to", "uses")
            .agg(F.min("original").alias("original"))
        )
        resolved = join_lookup_table(
            revisits,
            workspace.keep(originals),
            "refers_to",
            F.struct("archive", "offset"),
        ).withColumns(
            {
                "payload_bytes": F.col("original.payload_bytes"),
                "payload_digest": F.col("original.payload_digest"),
                "fault": F.coalesce(
                    "fault", F.when(F.isnull("original"), "dangling"), "original.fault"
                ),
                "original_page_id": F.col("original.page_id"),
            }
        )
        return materialized(
            non_revisits.unionByName(
                resolved.drop("original"), allowMissingColumns=True
            )
        )


def payloads(chunks: DataFrame) -> DataFrame:
    """Return the full payload of every record as rows of ``chunk_no``, ``is_last`` and ``data``.

    Records are keyed by ``archive`` and ``offset``, and include ``record_id``, ``url`` and ``page_id``. A revisit is
    joined to the chunks of the record it references, so payloads are never assembled in memory, whatever their size or
    revisit count. If several records share the referenced ID, undamaged ones are preferred and the first is used.

    Dangling revisits and unreadable byte ranges have no payload and produce no rows; :func:`records` lists them.
    Duplicate records are preserved, an empty payload produces one empty chunk, and empty input produces no rows.
    """
    record_cols = ["archive", "offset", "record_id", "url", "page_id"]
    chunk_cols = ["chunk_no", "is_last", "data"]
    parsed_chunks = chunks.filter(F.isnotnull("header")).withColumns(
        {
            "url": field("WARC-Target-URI"),
            "page_id": field(PAGE_ID_FIELD).try_cast("long"),
            "is_revisit": field("WARC-Type").eqNullSafe("revisit"),
            "refers_to": field("WARC-Refers-To"),
        }
    )
    non_revisits = parsed_chunks.filter(~F.col("is_revisit"))
    with Workspace(chunks.sparkSession) as workspace:
        metadata = workspace.keep(
            parsed_chunks.filter("is_last").select(
                *record_cols, "is_revisit", "refers_to", "fault"
            )
        )
        revisits = metadata.filter("is_revisit").select(*record_cols, "refers_to")
        sort_key = F.struct(
            F.isnotnull("fault").alias("is_damaged"), "archive", "offset"
        )
        preferred = (
            metadata.filter(~F.col("is_revisit"))
            .groupBy("record_id")
            .agg(F.min(sort_key).alias("best"))
        )
        referenced = preferred.join(
            revisits.select(F.col("refers_to").alias("record_id")).distinct(),
            "record_id",
        )
        original_keys = broadcast_if_small(
            workspace.keep(referenced.select("best.archive", "best.offset"))
        )
        originals = non_revisits.join(original_keys, ["archive", "offset"], "left_semi")
        originals = workspace.keep(
            originals.select(F.col("record_id").alias("refers_to"), *chunk_cols)
        )
        resolved = materialized(
            tiled_join(
                workspace, revisits, originals, ["refers_to"], _TILE_SIDE
            ).select(*record_cols, *chunk_cols)
        )
    return non_revisits.select(*record_cols, *chunk_cols).union(resolved)
