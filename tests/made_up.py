"""Test data builders. All assets, prices and responses are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH, HOUR, MILLISECOND, SECOND
from pricelake.layers.bronze import Bronze
from pricelake.queries.inputs import CLOCK, LEADER, NEXT_CLOCK, SCHEMAS

QUARTER_HOUR = timedelta(minutes=15)

# Asset IDs chosen to expose bugs in comparison, sorting, path escaping and SQL quoting.
ASSETS = ["abc", "ABC", "abc ", "é-x", "é-x", "Ａ", "\U0001f600", "0x", "a/b=c'd", ""]


def epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // SECOND


def epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // MILLISECOND


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def live_row(
    coin_id, quoted_at, price, market_cap=1.0, volume=1.0, fetched_at=CLOCK
) -> tuple:
    return coin_id, price, market_cap, volume, epoch_seconds(quoted_at), fetched_at


def bronze(spark: SparkSession, live=(), history=()) -> Bronze:
    return Bronze(
        make_df(spark, schemas.LIVE, live), make_df(spark, schemas.HISTORY, history)
    )


def snapshot_body(quoted_at: datetime, **prices: float) -> str:
    quotes = {
        asset: {"usd": usd, "last_updated_at": epoch_seconds(quoted_at)}
        for asset, usd in prices.items()
    }
    return json.dumps(quotes)


def range_body(*points: tuple[datetime, float | None]) -> str:
    return json.dumps({"prices": [[epoch_millis(ts), price] for ts, price in points]})


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with ties, nulls, zeros and duplicates, skewed towards the LEADER asset.

    Timestamps fall on a 15-minute grid and values are sampled from short lists, so that every
    boundary is hit exactly and every tie-breaker is exercised.
    """
    rng = random.Random(seed)

    def sample_price() -> float | None:
        return rng.choice(
            [None, 0.0, -3.0, 0.5, 64.0, *[8.0, 8.25, 8.5, 9.0, 10.0] * 4]
        )

    def sample_cap(asset: str) -> float | None:
        large_caps = [4e12, 4e12] if asset == LEADER else []
        return rng.choice([None, 0.0, 1000.0, 1000.0, 2500.5, 7e9, *large_caps])

    def sample_timestamp(days_back: int, until: datetime = CLOCK) -> datetime:
        return until - rng.randrange(-8, days_back * 96) * QUARTER_HOUR

    live, history = [], []
    for asset in [*ASSETS, *[LEADER] * 6]:
        quoted_at = sample_timestamp(9)
        for fetched_at in sorted(sample_timestamp(9) for _ in range(90)):
            quoted_at = rng.choice(
                [quoted_at] * 5 + [fetched_at] * 9 + [EPOCH, sample_timestamp(60)]
            )
            live.append(
                live_row(
                    asset,
                    quoted_at,
                    sample_price(),
                    sample_cap(asset),
                    sample_cap(asset),
                    fetched_at,
                )
            )
        for _ in range(130):
            ts = (
                sample_timestamp(rng.choice([9, 45, 45]))
                + rng.choice([0, 0, 0, 1]) * MILLISECOND
            )
            history.append((asset, ts, sample_price(), sample_cap(asset)))

    live += [
        live_row(LEADER, ts, sample_price())
        for ts in (EPOCH, CLOCK - DAY)
        for _ in range(300)
    ]
    live += [live_row("flat", CLOCK - hour * HOUR, 0.1) for hour in range(40)]
    live += [live_row("zero", CLOCK - hour * HOUR, 0.0, 0.0) for hour in range(3)]
    history += [("flat", CLOCK - day * DAY, 0.1, 5.0) for day in range(45)]
    history += [("bare", CLOCK - day * DAY, None, None) for day in range(30)]
    history += [
        ("old", ts, 2.0, 1.0)
        for ts in (EPOCH - HOUR, EPOCH, datetime(2023, 3, 12, 2, 30))
    ]
    for name, offset in (("on-the-limit", 0), ("past-the-limit", 1)):
        last_quoted_at = CLOCK - DAY - offset * SECOND
        history += [(name, last_quoted_at - 60 * HOUR - offset * MILLISECOND, 2.0, 1.0)]
        history += [
            (name, last_quoted_at - hour * HOUR, 2.0, 1.0) for hour in range(32, 36)
        ]
        history += [(name, last_quoted_at - 31 * HOUR, 8.0 + offset, 1.0)]
        live += [live_row(name, last_quoted_at - HOUR, 19.0, fetched_at=CLOCK - DAY)]
        stale_since = CLOCK - 6 * HOUR + offset * SECOND
        live += [
            live_row(name, last_quoted_at, 21.0 + offset, fetched_at=ts)
            for ts in (stale_since, CLOCK)
        ]

    snapshots, ranges = [], []
    for payload_id in range(90):
        status = rng.choice([200] * 12 + [203, 429, None])
        fetched_at = sample_timestamp(1, until=NEXT_CLOCK)
        quotes = {
            asset: {
                field: rng.choice([value] * 150 + [str(value)] * 20 + [None, "n/a"])
                for field, value in {
                    "usd": sample_price() or 1,
                    "usd_market_cap": sample_cap(asset) or 1,
                    "last_updated_at": epoch_seconds(
                        sample_timestamp(9, until=NEXT_CLOCK)
                    ),
                    "extra": rng.choice([True, [1], {"a": 1}]),
                }.items()
                if rng.random() < 0.9
            }
            for asset in [LEADER, *rng.sample(ASSETS, 4)]
        }
        body = json.dumps(quotes, indent=rng.choice([None, 1]))
        body = rng.choice([body] * 20 + [body[:-9], None, "[]", "{}"])
        snapshots.append((payload_id, fetched_at, status, body))

        asset = rng.choice([LEADER, LEADER, "new", *ASSETS[:5]])
        timestamps = [
            NEXT_CLOCK - rng.randrange(60) * 4 * HOUR for _ in range(rng.randrange(15))
        ]
        series = {
            "prices": [[epoch_millis(ts), sample_price()] for ts in timestamps],
            "market_caps": [
                [epoch_millis(rng.choice(timestamps)), sample_cap(asset)]
                for _ in timestamps
            ],
        }
        body = rng.choice(
            [json.dumps(series)] * 12 + ['{"prices": [[null, 1]]}', "{}", ""]
        )
        ranges.append((payload_id, asset, rng.randrange(4), status, body))

    for payload_id, asset in enumerate([LEADER, "untracked"], 90):
        body = json.dumps({"new": {"usd": 1}, asset: {"last_updated_at": 1e30}})
        snapshots.append((payload_id, CLOCK, 200, body))
    gap_points = [(CLOCK - step * 6 * HOUR, sample_price()) for step in range(200)]
    for payload_id, asset in enumerate(ASSETS[:4], 90):
        ranges.append(
            (payload_id, asset, 1, 200, range_body(*gap_points[:: payload_id - 89]))
        )
    history += [(ASSETS[1], ts, None, None) for ts, _ in gap_points[::6]]
    supplies = (
        [100.0] * 4 + [105.0] * 3 + [200.0, 105.0, None, 105.0, 105.0] + [99.75] * 2
    )
    bridged = [
        ("bridged-abc", CLOCK + day * DAY, 1.0, cap) for day, cap in enumerate(supplies)
    ]

    tables = {
        "bronze_live": live,
        "bronze_history": history,
        "snapshot_payloads": snapshots,
        "range_payloads": ranges,
        "bridged_history": bridged,
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return tables | {
        "tracked_assets": [(a,) for a in [LEADER, "new", "silent", *ASSETS[1:]]]
    }
