"""Landing jobs that ingest producer messages and JSON lines into the raw log.

Each job validates its input once, stores the rejected records, and writes the rest to the log in
a single commit. Messages and lines that were already ingested or rejected are skipped, so every
job is idempotent and safe to rerun after a failure. A corrected message must therefore have a new id.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, when

from tallyhouse.functions.instants import collect_timestamp, timestamp_literal, utc_date
from tallyhouse.functions.json_values import repeated_keys_allowed
from tallyhouse.operators import event_lines, messages
from tallyhouse.operators.event_ids import assign_event_ids
from tallyhouse.operators.skew import lookup_join, ensure_min_parallelism
from tallyhouse.plans.database_import import IMPORTED_ROWS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw_log import RawLog
from tallyhouse.sources.scratch import Workspace
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REJECTED_MESSAGES = "rejected_messages"
QUARANTINED_LINES = "quarantined_lines"


def land_batches(raw_messages: DataFrame, warehouse: Warehouse) -> None:
    """Append live messages all-or-nothing per batch, using the batch start time as ``ingested_at``.

    Batch validation covers both this run's messages and any previously rejected from the same batch, so late
    messages of a rejected batch are rejected too. So are messages with an unknown load mode, which no job ingests.
    """
    live = raw_messages.filter(col("load_mode") != messages.BACKFILL)
    rejects = warehouse.table(REJECTED_MESSAGES)
    previously_rejected = None
    if rejects.exists():
        batch_id_range = live.agg(F.min("batch_id"), F.max("batch_id")).first()
        previously_rejected = rejects.read().filter(
            col("batch_id").between(*batch_id_range)
        )
    validated = messages.validate_message_batches(live, previously_rejected)
    _land_live(validated, warehouse, ingested_at=col("batch_sent_at"))


def land_messages(raw_messages: DataFrame, warehouse: Warehouse) -> None:
    """Append live messages, validating each independently and using ``sent_at`` as ``ingested_at``."""
    validated = messages.validate_messages(
        messages.filter_by_load_mode(raw_messages, messages.LIVE)
    )
    _land_live(validated, warehouse, ingested_at=col("sent_at"))


def load_backfill(
    raw_messages: DataFrame, warehouse: Warehouse, clear: bool = False
) -> None:
    """Write the valid backfill messages in a single commit, using the backfill start time as ``ingested_at``.

    With ``clear``, that same commit overwrites the whole log, so readers never
    see an empty log, and event ids restart from 1.
    """
    log = warehouse.raw_log
    rejects = warehouse.table(REJECTED_MESSAGES)
    with Workspace(warehouse.spark) as workspace:
        validated = workspace.materialize(
            messages.validate_messages(
                messages.filter_by_load_mode(raw_messages, messages.BACKFILL)
            )
        )
        started_at = collect_timestamp(validated, F.min("sent_at"))
        new_rows = (
            validated
            if clear
            else _filter_unprocessed(validated, "message_id", workspace, log)
        )
        write_rejected = partial(
            rejects.insert_missing,
            messages.get_rejected_messages(validated),
            ["message_id"],
        )
        write_valid = partial(
            _write_events,
            log,
            messages.messages_to_events(new_rows, timestamp_literal(started_at)),
            "message_id",
            clear,
        )
        run_concurrently(warehouse.spark, [write_rejected, write_valid])


def record_rejects(raw_messages: DataFrame, warehouse: Warehouse) -> Table:
    """Store every message that the landing jobs would reject, without writing to the log."""
    rejected = messages.get_rejected_messages(
        messages.validate_message_batches(raw_messages)
    )
    return warehouse.table(REJECTED_MESSAGES).insert_missing(rejected, ["message_id"])


def load_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append valid JSON lines, using the file arrival time as ``ingested_at``, and quarantine the rest."""
    log = warehouse.raw_log
    quarantine = warehouse.table(QUARANTINED_LINES)
    with Workspace(warehouse.spark) as workspace:
        new_rows = _filter_unprocessed(
            workspace.materialize(_validate_lines(lines)),
            "line_id",
            workspace,
            log,
            quarantine,
        )
        write_rejected = partial(
            quarantine.append, event_lines.get_quarantined_lines(new_rows)
        )
        write_valid = partial(
            _write_events, log, event_lines.lines_to_events(new_rows), "line_id"
        )
        run_concurrently(warehouse.spark, [write_rejected, write_valid])


def replay_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Append JSON lines exported from a log, preserving their original ids and ingestion timestamps.

    Each ``event_id`` is loaded once, and invalid lines are quarantined.
    """
    log = warehouse.raw_log
    quarantine = warehouse.table(QUARANTINED_LINES)
    _require_not_mirror(log)
    with Workspace(warehouse.spark) as workspace:
        with repeated_keys_allowed(warehouse.spark):
            validated = workspace.materialize(_validate_lines(lines, exported=True))
        quarantine.insert_missing(
            event_lines.get_quarantined_lines(validated), ["line_id"]
        )
        new_rows = _filter_unprocessed(
            validated.filter(isnull("reason")), "event_id", workspace, log
        )
        if not new_rows.isEmpty():
            log.write(
                event_lines.lines_to_events(
                    _deduplicate_lines(new_rows, workspace), "event_id"
                ),
                last_event_id=None,
            )


def write_partitioned_log(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the warehouse's log with ``raw``, preserving ids, in a layout optimised for date and user lookups."""
    warehouse.raw_log.write(raw, last_event_id=None, clear=True)


def _validate_lines(lines: DataFrame, exported: bool = False) -> DataFrame:
    validated = event_lines.validate_lines(
        ensure_min_parallelism(lines, "line_id"), exported
    )
    return validated.withColumn("body", when(isnotnull("reason"), col("body")))


def _deduplicate_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Keep the line with the lowest ``line_id`` per ``event_id``. Full rows are shuffled only for duplicated ids."""
    duplicate_ids = workspace.materialize(
        lines.groupBy("event_id").count().filter("count > 1").select("event_id")
    )
    if duplicate_ids.isEmpty():
        return lines
    row_number = F.row_number().over(Window.partitionBy("event_id").orderBy("line_id"))
    deduped = (
        lookup_join(lines, duplicate_ids, ["event_id"], "semi")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return lookup_join(lines, duplicate_ids, ["event_id"], "anti").unionByName(
        deduped.drop("place")
    )


def _land_live(validated: DataFrame, warehouse: Warehouse, ingested_at: Column) -> None:
    log = warehouse.raw_log
    rejects = warehouse.table(REJECTED_MESSAGES)
    with Workspace(warehouse.spark) as workspace:
        new_rows = _filter_unprocessed(
            workspace.materialize(validated), "message_id", workspace, log, rejects
        )
        write_rejected = partial(
            rejects.append, messages.get_rejected_messages(new_rows)
        )
        write_valid = partial(
            _write_events,
            log,
            messages.messages_to_events(new_rows, ingested_at),
            "message_id",
        )
        run_concurrently(warehouse.spark, [write_rejected, write_valid])


def _filter_unprocessed(
    validated: DataFrame,
    key: str,
    workspace: Workspace,
    log: RawLog,
    rejects: Table | None = None,
) -> DataFrame:
    """Return the validated rows whose key has not already been ingested or rejected.

    Ingested rows are partitioned by event date, so the log scan is pruned to the input's
    dates and key range.
    """
    has_rejects = rejects is not None and rejects.exists()
    if not log.table.exists() and not has_rejects:
        return validated
    partition_date = when(isnull("reason"), utc_date("event_time"))
    min_key, max_key, dates = validated.agg(
        F.min(key), F.max(key), collect_set(partition_date)
    ).first()
    processed = log.landed(dates).select(key)
    if has_rejects:
        processed = processed.union(rejects.read().select(key))
    processed = processed.filter(col(key).between(min_key, max_key))
    return (
        validated
        if processed.isEmpty()
        else workspace.materialize(validated.join(processed, key, "left_anti"))
    )


def _write_events(
    log: RawLog, events: DataFrame, order: str, clear: bool = False
) -> None:
    if not clear:
        _require_not_mirror(log)
    with_ids = assign_event_ids(events, order, 0 if clear else log.last_event_id())
    if with_ids.row_count or clear:
        log.write(with_ids.rows, with_ids.last_id, clear)
    logger.info("landed %d rows", with_ids.row_count)


def _require_not_mirror(log: RawLog) -> None:
    if log.table.mark(IMPORTED_ROWS):
        raise ValueError(
            f"{log.table.path} mirrors a database, which hands out the ids; land in another warehouse"
        )
