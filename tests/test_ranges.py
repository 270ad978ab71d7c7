"""Tests for backfill parsing and planning. All response bodies, valid or not, are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest

from pricelake import schemas
from pricelake.functions.times import DAY, EPOCH
from pricelake.ingest import ranges, requests
from pricelake.monitoring import provider
from tests.made_up import make_df, epoch_millis, collect_sorted

VALID_BODIES = [
    *("{}", '{"prices": []}', '{"market_caps": [[1, 2]]}', '{"prices": [[-1, null]]}'),
    *('{"prices": [ [ 1 ,\n 2e-9 ] ], "total_volumes": "?"}', '{"Prices": 5}'),
    '{"prices": [[1, 2.5]], "total_volumes": [[1.5, 2]]}',
]
INVALID_PAIR_LISTS = [
    *("null", "{}", '""', '"[]"', "[1, 2]", "[null]"),
    *("[[]]", "[[1]]", "[[1, 2, 3]]", "[[null, 2]]", "[[1.0, 2]]", "[[ 1e3, 2]]"),
    *(
        "[[1.5, 2]]",
        '[["1", 2]]',
        '[[1, "2"]]',
        "[[1, true]]",
        '[[1, "NaN"]]',
        "[[1e30, 2]]",
    ),
]
INVALID_BODIES = [
    *(None, "", "null", "[]", "[{}]", '{"prices": [[1, 2]]', '{"prices": []} x'),
    *(
        f'{{"{name}": {pairs}}}'
        for name in ("prices", "market_caps")
        for pairs in INVALID_PAIR_LISTS
    ),
]


def make_range_responses(spark, *chunks):
    rows = [
        (payload_id, "a", chunk, 200, body)
        for payload_id, (chunk, body) in enumerate(chunks)
    ]
    return make_df(spark, schemas.RANGE_RESPONSES, rows + rows)


def values(df):
    rows = collect_sorted(df.select("timestamp_utc", "price_usd", "market_cap"))
    return [(epoch_millis(ts), price, market_cap) for ts, price, market_cap in rows]


@pytest.fixture(scope="module")
def outcomes(spark):
    validated_df = ranges.judge(
        make_range_responses(
            spark, *((0, body) for body in VALID_BODIES + INVALID_BODIES)
        )
    )
    return dict(validated_df.select("body", "outcome").collect())


@pytest.mark.parametrize("body", VALID_BODIES + INVALID_BODIES)
def test_accepts_only_valid_bodies(outcomes, body):
    assert (outcomes[body] == "accepted") == (body in VALID_BODIES)


def test_price_is_matched_to_last_market_cap_with_same_timestamp(spark):
    body = """{"prices": [[4000, 4], [1000, 1], [2000, 2], [1000, 3], [1000, 5]],
               "market_caps": [[1000, 5], [1000, 6], [2001, 7], [4000, 8], [4000, null]]}"""
    assert values(
        ranges.explode_price_points(
            ranges.judge(make_range_responses(spark, (0, body)))
        )
    ) == [
        (1000, 1, 6),
        (1000, 3, 6),
        (1000, 5, 6),
        (2000, 2, None),
        (4000, 4, None),
    ]


def test_deduplication_keeps_whole_row_by_newest_chunk_then_first_response_and_position(
    spark,
):
    responses_df = make_range_responses(
        spark,
        (1, '{"prices": [[1, 9], [2, 9]], "market_caps": [[1, 9], [2, 9]]}'),
        (0, '{"prices": [[1, null], [1, 7]]}'),
        (0, '{"prices": [[1, 8], [3, 8]]}'),
    )
    assert values(ranges.history_rows(ranges.judge(responses_df))) == [
        (1, None, None),
        (2, 9, 9),
        (3, 8, None),
    ]


def test_strict_preview_raises_on_rejected_response(spark):
    responses_df = make_range_responses(
        spark, (0, '{"prices": [[1, 0.125]]}'), (1, "{oops")
    )
    assert collect_sorted(
        ranges.preview(responses_df, EPOCH, EPOCH + DAY).select("price_text")
    ) == [("0.12",)]
    with pytest.raises(Exception, match="Response 1 was rejected"):
        ranges.preview(responses_df, EPOCH, EPOCH + DAY, strict=True)


def test_granularity_uses_median_interval_between_distinct_timestamps(spark):
    responses_df = make_range_responses(
        spark,
        (0, '{"prices": [[3600000, 1], [0, 1], [1000000, null], [0, 2]]}'),
        (1, '{"prices": [[0, 1], [1799999, 1]]}'),
        (2, '{"prices": [[0, 1], [43200000, 1]]}'),
        (3, '{"prices": [[5, 1], [5, 2]]}'),
    )
    result_df = provider.infer_granularity(responses_df).drop(
        "payload_id", "coin_id", "first_at", "last_at"
    )
    assert collect_sorted(result_df) == [
        (0, 3, 1800, "hourly"),
        (1, 2, 1799.999, "finer"),
        (2, 2, 43200, "daily"),
        (3, 1, None, "unknown"),
    ]


def test_planned_chunks_are_contiguous_and_independent_of_anchor_timezone(spark):
    anchor = datetime(2024, 1, 31, 1, tzinfo=timezone(timedelta(hours=1)))
    plan = collect_sorted(
        requests.plan_requests(make_df(spark, schemas.TRACKED_ASSETS, [("a",)]), anchor)
    )
    assert plan[0] == ("a", 0, 1698883200, 1706659200)
    assert [start for _, _, start, _ in plan[:-1]] == [end for _, _, _, end in plan[1:]]
    assert plan[0][3] - plan[-1][2] == 365 * 86400
