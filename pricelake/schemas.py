"""Schemas for all datasets the lake reads or stores.

Timestamps are timezone-naive and represent UTC, except gold's ``observed_at``, which is local
time. Monetary amounts are in USD.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRACKED_ASSETS = schema(coin_id=TEXT)

SNAPSHOT_RESPONSES = schema(payload_id=LONG, fetched_at=TIME, status=INT, body=TEXT)
RANGE_RESPONSES = schema(
    payload_id=LONG, coin_id=TEXT, chunk_idx=INT, status=INT, body=TEXT
)
REJECTED_SNAPSHOTS = schema(SNAPSHOT_RESPONSES, reason=TEXT)
REJECTED_RANGES = schema(RANGE_RESPONSES, reason=TEXT)

LIVE = schema(
    coin_id=TEXT,
    price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
    timestamp_s=LONG,
    fetched_at=TIME,
)
HISTORY = schema(coin_id=TEXT, timestamp_utc=TIME, price_usd=DOUBLE, market_cap=DOUBLE)
HOUR_PARTITIONS = schema(year=TEXT, month=TEXT, day=TEXT, hour=TEXT)

# Stored bronze rows include lineage columns: the source response or the type of imported file.
STORED_LIVE = schema(LIVE, schema(payload_id=LONG), HOUR_PARTITIONS)
STORED_HISTORY = schema(HISTORY, chunk_idx=INT, payload_id=LONG, file_cap_type=TEXT)
COMPACTED_LIVE = schema(
    coin_id=TEXT,
    timestamp_s=LONG,
    price=DOUBLE,
    market_cap=DOUBLE,
    total_volume=DOUBLE,
    quote_date=DATE,
    copies=LONG,
    first_fetched_at=TIME,
    last_fetched_at=TIME,
)

PRICES = schema(coin_id=TEXT, observed_at=TIME, price=DOUBLE)
SILVER = schema(
    coin_id=TEXT, price=DOUBLE, market_cap=DOUBLE, observed_at=TIME, data_source=TEXT
)
REJECTED_QUOTES = schema(SILVER, total_volume=DOUBLE, fetched_at=TIME, reason=TEXT)
GOLD = schema(
    coin_id=TEXT,
    price=DOUBLE,
    market_cap=DOUBLE,
    observed_at=TIME,
    moving_avg_24h=DOUBLE,
    pct_change_24h=DOUBLE,
)
