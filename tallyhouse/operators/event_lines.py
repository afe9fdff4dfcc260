"""Serialization, parsing, validation and auditing of JSON Lines event files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    rtrim,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from tallyhouse.domain import DEFAULT_CURRENCY, SEGMENT_COLUMNS
from tallyhouse.functions.json_values import (
    as_instant,
    as_integer,
    as_price,
    has_non_null_value,
    is_json,
    parse_object,
    in_supported_date_range,
)
from tallyhouse.functions.numbers import total
from tallyhouse.sources.schemas import RAW_EVENTS

MALFORMED, BAD_VALUE, NULL_EVENT_TIME = REASONS = (
    "malformed",
    "bad_value",
    "null_event_time",
)
NO_IDENTITY = "no_identity"

# Record schema: fields whose JSON type is validated, plain string fields, and an arbitrary JSON payload.
CHECKED_FIELDS = {
    "event_time": as_instant,
    "user_id": as_integer,
    "item_id": as_integer,
    "price": as_price,
}
TEXT_FIELDS = (
    "session_id",
    "event_name",
    "currency",
    *SEGMENT_COLUMNS,
    "experiment_id",
)
# Additional fields on records exported from an event log.
IDENTITY_FIELDS = {"event_id": as_integer, "ingested_at": as_instant}

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


def to_json_line() -> Column:
    """Serialize a raw row as a single-line JSON object, omitting null columns.

    A valid JSON payload is embedded verbatim, with line breaks replaced by spaces. Any other is written as a string.
    """
    payload = col("payload")
    is_json_payload = is_json(col("payload"))
    fields = [
        when(~is_json_payload, payload).alias(name) if name == "payload" else name
        for name in RAW_EVENTS
    ]
    record = to_json(struct(*fields), _JSON_OPTIONS)
    payload_field = when(
        is_json_payload, concat(lit(',"payload":'), translate(payload, "\r\n", "  "))
    )
    return concat_ws("", rtrim(record, lit("}")), payload_field, lit("}"))


def validate_lines(lines: DataFrame, exported: bool = False) -> DataFrame:
    """Parse each line's ``body`` into typed columns and add a rejection ``reason``, null for valid lines.

    Keys are case-sensitive, unknown keys are ignored and missing keys are null. ``payload`` becomes a JSON string.
    ``ingested_at`` is set to ``received_at``, except for lines ``exported`` from a log, which must include their own
    ``ingested_at`` and ``event_id``. Invalid lines never fail the job.
    """
    field_parsers = CHECKED_FIELDS | IDENTITY_FIELDS if exported else CHECKED_FIELDS
    fields = [
        *(f"{name}: variant" for name in (*field_parsers, "payload")),
        *(f"{name}: string" for name in TEXT_FIELDS),
    ]
    record = col("record")
    parsed_lines = lines.withColumn(
        "record", parse_object("body", f"struct<{', '.join(fields)}>")
    ).withColumns(
        {
            "ingested_at": col("received_at"),
            **{name: parser(record[name]) for name, parser in field_parsers.items()},
            **{name: record[name] for name in TEXT_FIELDS},
            "payload": to_json(record["payload"]),
        }
    )
    has_bad_value = ~in_supported_date_range(col("event_time"))
    for name in field_parsers:
        has_bad_value |= has_non_null_value(record[name]) & isnull(name)
    reason = (
        when(record.isNull(), MALFORMED)
        .when(has_bad_value, BAD_VALUE)
        .when(isnull("event_time"), NULL_EVENT_TIME)
    )
    if exported:
        reason = reason.when(isnull("event_id") | isnull("ingested_at"), NO_IDENTITY)
    return parsed_lines.withColumn("reason", reason).drop("record")


def get_quarantined_lines(validated_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their source file, body and rejection reason."""
    return validated_lines.filter(isnotnull("reason")).select(
        "line_id", "file_name", "received_at", "body", "reason"
    )


def lines_to_events(
    validated_lines: DataFrame, key_column: str = "line_id"
) -> DataFrame:
    """Convert accepted lines to raw events identified by ``key_column``, applying the default currency."""
    accepted_lines = validated_lines.filter(isnull("reason")).fillna(
        DEFAULT_CURRENCY, "currency"
    )
    return accepted_lines.select(
        key_column, *(name for name in RAW_EVENTS if name != "event_id")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's accepted lines, rejected lines by reason, and accepted duplicates of earlier lines.

    Identical lines within a file are aggregated into one row first, so a heavily duplicated body is
    parsed and ranked only once per file.
    """
    body_counts = lines.groupBy("body", "file_name").agg(
        count("*").alias("lines"),
        F.min("line_id").alias("line_id"),
        F.max("received_at").alias("received_at"),
    )
    # Bodies share a common prefix, so sorting by their hash first avoids most string comparisons.
    body_window = Window.partitionBy(xxhash64("body"), "body").orderBy("line_id")
    first_occurrence_flag = (row_number().over(body_window) == 1).cast("int")
    validated_lines = validate_lines(
        body_counts.withColumn("repeats", col("lines") - first_occurrence_flag)
    )

    is_accepted = isnull("reason")
    outcome_conditions = {
        "accepted": is_accepted,
        **{reason: col("reason") == reason for reason in REASONS},
    }
    return validated_lines.groupBy("file_name").agg(
        F.sum("lines").alias("line_count"),
        *(
            total("lines", condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
        total("repeats", is_accepted).alias("repeated"),
        F.min(when(is_accepted, col("event_time"))).alias("first_event_time"),
        F.max(when(is_accepted, col("event_time"))).alias("last_event_time"),
        F.max("received_at").alias("received_at"),
    )
