"""Conversion of ARC captures to WARC records."""

from pyspark.sql import DataFrame

from movemart.functions.columns import named_columns
from movemart.llm.expressions import literal
from movemart.operators.joins import salted_join
from movemart.sinks.folders import stage

# Record ids are name-based version 8 UUIDs (RFC 9562), so they are deterministic across reruns.
RECORD_KEY = "to_json(struct(path, offset, url, unix_seconds(captured_at), http_headers, payload_digest))"
UUID_FIELDS_PATTERN = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
RECORD_ID = f"regexp_replace(sha2({RECORD_KEY}, 256), '{UUID_FIELDS_PATTERN}', '<urn:uuid:$1-$2-8$3-8$4-$5>')"
WARC_DATE = f"""to_json(array(captured_at),
    map('timeZone', 'UTC', 'timestampFormat', {literal("yyyy-MM-dd'T'HH:mm:ss'Z'")}))"""


def to_warc_records(
    captures: DataFrame,
    *,
    preference: str = "-unix_seconds(captured_at)",
    min_bytes: int = 0,
) -> DataFrame:
    """Convert each capture from ``read_arc`` to a WARC record for ``write_warc``.

    Identical payloads of at least ``min_bytes`` are deduplicated. The capture with the highest
    value of the SQL expression ``preference`` (by default, the earliest) becomes the response
    record. The others become revisit records, which reference it and keep only their HTTP headers.
    A null preference ranks lowest, and ties are broken by highest record id. Duplicate input files
    produce duplicate records. Error rows become metadata records with the path, offset and error.

    The captures are scanned twice: once to find duplicate payload digests using an aggregation
    with map-side combine, and once to join against those digests, salting the skewed keys.
    """
    records = captures.select(
        *named_columns(
            record_id=RECORD_ID,
            date=f"""btrim({WARC_DATE}, '["]')""",
            target_uri=r"replace(replace(url, ' ', '%20'), '\r', '%0D')",
            ip_address="nullif(ip_address, '-')",
            content_type="content_type",
            http_headers="http_headers",
            payload="payload",
            payload_digest="payload_digest",
            damage="if(error IS NULL, NULL, to_json(struct(path, offset, error)))",
            preference=preference,
        )
    )
    canonical_records = stage(
        records.filter(f"length(payload) >= {min_bytes}")
        .groupBy("payload_digest")
        .agg(
            *named_columns(
                original="max(struct(preference, record_id, date, target_uri))",
                n="count(*)",
            )
        )
        .filter("n > 1")
        .drop("n")
    )
    joined = salted_join(
        records, canonical_records, "payload_digest", "left", spread_by="record_id"
    )
    return joined.selectExpr(
        "*",
        "if(original.record_id != record_id, original, NULL) AS revisited",
        "damage IS NOT NULL AS is_damaged",
    ).select(
        *named_columns(
            record_type="""CASE WHEN is_damaged THEN 'metadata'
                WHEN revisited IS NOT NULL THEN 'revisit' ELSE 'response' END""",
            record_id="record_id",
            date="if(is_damaged, NULL, date)",
            target_uri="target_uri",
            ip_address="ip_address",
            payload_digest="payload_digest",
            refers_to="revisited.record_id",
            refers_to_uri="revisited.target_uri",
            refers_to_date="revisited.date",
            content_type="""CASE WHEN is_damaged THEN 'application/json'
                WHEN length(http_headers) > 0 THEN 'application/http;msgtype=response'
                ELSE content_type END""",
            http_headers="http_headers",
            payload="if(revisited IS NULL, coalesce(binary(damage), payload), NULL)",
        )
    )
