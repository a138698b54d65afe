"""Schemas of the raw event log, the live feed and the session table."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DAY = "event_date_kst"


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Concatenate the `bases` schemas and append `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Export columns, in CSV column order.
EVENT_SCHEMA = build_schema(
    event_time=StringType(),
    event_type=StringType(),
    product_id=LongType(),
    category_id=LongType(),
    category_code=StringType(),
    brand=StringType(),
    price=DoubleType(),
    user_id=LongType(),
    user_session=StringType(),
)

# Session table columns; the last one is the date partition column.
SESSION_SCHEMA = build_schema(
    EVENT_SCHEMA,
    event_time_utc=TimestampNTZType(),
    event_time_kst=TimestampNTZType(),
    prev_event_time_kst=TimestampNTZType(),
    gap_seconds=LongType(),
    is_new_session=IntegerType(),
    session_seq=LongType(),
    session_start_time_kst=TimestampNTZType(),
    generated_session_id=StringType(),
    event_date_kst=StringType(),
)

# Rows merged from the feed keep their message id in the data files, though the declared schema
# omits it. Storing the id with the row preserves it across backups, rollbacks and compaction.
STORED_SCHEMA = build_schema(build_schema(message_id=LongType()), SESSION_SCHEMA)

FEED_SCHEMA = build_schema(
    build_schema(message_id=LongType(), received_at=TimestampNTZType()), EVENT_SCHEMA
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
SESSION_COLUMNS = tuple(SESSION_SCHEMA.names)
