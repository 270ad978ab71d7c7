"""Monitoring reports on the provider, the feed and the stored time series."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelake.ingest import snapshots
from pricelake.layers import gold, silver
from pricelake.monitoring import coverage, feed, prices, provider
from pricelake.plans import ingestion
from pricelake.queries import shared_sql as sql
from pricelake.queries.inputs import CLOCK, open_tables, scratch_lake


def snapshot_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Report each snapshot response's validation outcome and quarantine rejected responses."""
    tables = open_tables(spark, folder)
    lake = scratch_lake(spark)
    validated, _ = ingestion.validate_responses(
        snapshots.judge(tables.snapshots()), lake.rejected_snapshots
    )
    return provider.build_run_log(validated, tables.tracked())


SNAPSHOT_RUN_LOG_SQL = f"""
WITH {sql.VALIDATED_SNAPSHOTS}, flagged AS (SELECT payload_id, {sql.TRACKED_FILTER} AS is_tracked FROM assets)
SELECT payload_id, fetched_at, status, outcome,
       IF(outcome = 'accepted', count(*) FILTER (is_tracked), NULL) AS tracked_quotes,
       IF(outcome = 'accepted', count(*) FILTER (NOT is_tracked), NULL) AS untracked_quotes
FROM judged LEFT JOIN flagged USING (payload_id)
GROUP BY payload_id, fetched_at, status, outcome
"""


def snapshot_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types the provider sends each day to detect schema drift."""
    return provider.field_drift(open_tables(spark, folder).snapshots())


SNAPSHOT_FIELD_DRIFT_SQL = f"""
WITH {sql.SNAPSHOT_MEMBERS}
SELECT fetched_at::DATE AS fetch_date, name AS field_name,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
       name IN ('usd', 'usd_market_cap', 'usd_24h_vol', 'last_updated_at') AS is_known
FROM fields GROUP BY ALL
"""


def backfill_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the granularity of each backfill response, such as hourly or daily."""
    return provider.infer_granularity(open_tables(spark, folder).ranges())


BACKFILL_GRANULARITY_SQL = f"""
WITH {sql.VALIDATED_RANGES}, steps AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY payload_id ORDER BY millis) AS step
    FROM (SELECT DISTINCT payload_id, TRY_CAST(pair ->> 0 AS BIGINT) AS millis
          FROM pairs WHERE name = 'prices')
)
SELECT payload_id, coin_id, chunk_idx, count(millis) AS points,
       make_timestamp(min(millis) * 1000) AS first_at,
       make_timestamp(max(millis) * 1000) AS last_at,
       median(step) / 1000 AS median_step_s,
       CASE WHEN median_step_s IS NULL THEN 'unknown' WHEN median_step_s < 1800 THEN 'finer'
            WHEN median_step_s < 43200 THEN 'hourly' ELSE 'daily' END AS granularity
FROM usable LEFT JOIN steps USING (payload_id)
GROUP BY payload_id, coin_id, chunk_idx
"""


def ingestion_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Show for every ingestion hour how many tracked assets arrived, empty hours included."""
    tables = open_tables(spark, folder)
    return feed.hourly_completeness(tables.live(), tables.tracked())


INGESTION_COMPLETENESS_SQL = f"""
WITH arrivals AS (
    SELECT *, date_trunc('hour', fetched_at) AS hour_start, {sql.TRACKED_FILTER} AS is_tracked
    FROM bronze_live
), calendar AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM arrivals
)
SELECT hour_start, count(coin_id) AS row_count,
       count(coin_id) FILTER (coalesce(price, 0) = 0) AS no_price_rows,
       count(coin_id) FILTER (timestamp_s = 0) AS no_time_rows,
       count(DISTINCT coin_id) FILTER (is_tracked) AS delivered_assets,
       count(DISTINCT coin_id) FILTER (NOT is_tracked) AS untracked_assets,
       (SELECT count(*) FROM tracked_assets) - delivered_assets AS missing_assets
FROM calendar LEFT JOIN arrivals USING (hour_start)
GROUP BY hour_start
"""


def ingestion_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the lag from quote time to fetch time per ingestion hour."""
    return feed.lag_quantiles(open_tables(spark, folder).live())


LAGS_BY_HOUR_SQL = """
SELECT date_trunc('hour', fetched_at) AS hour_start,
       list(floor(epoch(fetched_at))::BIGINT - timestamp_s) AS lags
FROM bronze_live WHERE timestamp_s > 0 GROUP BY ALL ORDER BY hour_start
"""


def frozen_quote_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of at least six hours in which an asset's quote timestamp did not change."""
    return feed.find_stale_quote_runs(open_tables(spark, folder).live())


FROZEN_QUOTE_RUNS_SQL = """
WITH deliveries AS (
    SELECT coin_id, fetched_at, max(timestamp_s) AS timestamp_s FROM bronze_live GROUP BY ALL
), numbered AS (
    SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY coin_id) AS is_last,
           row_number() OVER (PARTITION BY coin_id ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY coin_id, timestamp_s ORDER BY fetched_at) AS run
    FROM deliveries
)
SELECT coin_id, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       timestamp_s, count(*) AS deliveries, bool_or(is_last) AS is_ongoing
FROM numbered GROUP BY coin_id, timestamp_s, run
HAVING max(fetched_at) >= min(fetched_at) + INTERVAL 6 HOUR
"""


def asset_coverage(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Compare tracked assets with stored quotes and flag assets with stale or missing data."""
    tables = open_tables(spark, folder)
    return coverage.asset_coverage(tables.quotes(), tables.tracked(), clock)


ASSET_COVERAGE_SQL = f"""
WITH counts AS (
    SELECT coin_id, count(*) FILTER (data_source = 'live') AS live_rows,
           count(*) FILTER (data_source = 'historical') AS history_rows
    FROM ({sql.QUOTES}) GROUP BY coin_id
), spans AS (
    SELECT coin_id, min(observed_at) AS first_at, max(observed_at) AS last_at
    FROM ({sql.VALID_QUOTES}) GROUP BY coin_id
)
SELECT coin_id, {sql.TRACKED_FILTER} AS is_tracked, coalesce(live_rows, 0) AS live_rows,
       coalesce(history_rows, 0) AS history_rows, first_at, last_at,
       CASE WHEN last_at IS NULL THEN 'never'
            WHEN last_at < TIMESTAMP '2024-01-30' THEN 'stale' ELSE 'fresh' END AS freshness
FROM (SELECT coin_id FROM tracked_assets UNION SELECT coin_id FROM counts)
LEFT JOIN counts USING (coin_id) LEFT JOIN spans USING (coin_id)
"""


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return gaps longer than 25 hours in each asset's series as time ranges to backfill."""
    return coverage.find_series_gaps(open_tables(spark, folder).quotes())


SERIES_GAPS_SQL = f"""
SELECT coin_id, lag(observed_at) OVER (PARTITION BY coin_id ORDER BY observed_at) AS gap_start,
       observed_at AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM ({sql.VALID_SERIES})
QUALIFY gap_end > gap_start + INTERVAL 25 HOUR
"""


def active_asset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct quoted asset counts per day and over trailing 7- and 30-day windows."""
    return coverage.estimate_active_assets(open_tables(spark, folder).quotes())


EXACT_ACTIVE_ASSETS_SQL = f"""
WITH active AS (SELECT DISTINCT coin_id, observed_at::DATE AS day FROM ({sql.VALID_QUOTES}))
SELECT quote_date, count(DISTINCT coin_id) FILTER (day = quote_date) AS assets_1d,
       count(DISTINCT coin_id) FILTER (day > quote_date - 7) AS assets_7d,
       count(DISTINCT coin_id) AS assets_30d
FROM (SELECT DISTINCT day AS quote_date FROM active)
JOIN active ON day BETWEEN quote_date - 29 AND quote_date
GROUP BY ALL ORDER BY quote_date
"""


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bronze rows dropped by silver deduplication, by asset and reason."""
    return prices.audit_deduplication(open_tables(spark, folder).quotes())


DEDUP_AUDIT_SQL = f"""
WITH compared AS (
    SELECT coin_id, observed_at, quote.data_source != kept.data_source AS is_displaced,
           quote.price IS NOT DISTINCT FROM kept.price
               AND quote.market_cap IS NOT DISTINCT FROM kept.market_cap AS is_equal
    FROM ({sql.QUOTES}) AS quote JOIN ({sql.SILVER}) AS kept USING (coin_id, observed_at)
)
SELECT coin_id, count(*) AS input_rows, count(DISTINCT observed_at) AS kept_rows,
       count(*) FILTER (is_displaced) AS displaced_rows,
       count(*) FILTER (NOT is_displaced AND is_equal) - kept_rows AS repeated_rows,
       count(*) FILTER (NOT is_displaced AND NOT is_equal) AS conflicting_rows
FROM compared GROUP BY coin_id
"""


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each historical price with the nearest live quote where the sources overlap."""
    return prices.reconcile_sources(open_tables(spark, folder).quotes())


SOURCE_RECONCILIATION_SQL = f"""
WITH prices AS (
    SELECT coin_id, data_source, observed_at, max(price) AS price
    FROM ({sql.VALID_QUOTES}) GROUP BY ALL
)
SELECT old.coin_id, old.observed_at AS history_at, live.observed_at AS live_at,
       old.price AS history_price, live.price AS live_price,
       100 * (live.price - old.price) / old.price AS diff_pct, history_at = live_at AS same_time
FROM (FROM prices WHERE data_source = 'historical') AS old
JOIN (FROM prices WHERE data_source = 'live') AS live
  ON live.coin_id = old.coin_id
 AND live.observed_at BETWEEN old.observed_at - INTERVAL 30 MINUTE
                          AND old.observed_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY old.coin_id, history_at
    ORDER BY abs(epoch_us(live_at) - epoch_us(history_at)), live_at) = 1
"""


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers relative to each asset's rolling median price as likely provider errors."""
    return prices.detect_spikes(
        silver.build_valid_series(open_tables(spark, folder).bronze())
    )


PRICE_SPIKES_SQL = f"""
SELECT coin_id, observed_at, price, median(price) OVER earlier AS median_price,
       IF(price > median_price, 'up', 'down') AS direction
FROM ({sql.VALID_SERIES})
WINDOW earlier AS (
    PARTITION BY coin_id ORDER BY observed_at ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 5 AND (price > 4 * median_price OR price < median_price / 4)
"""


def deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of deviation from the moving average, to set alert thresholds."""
    return prices.deviation_quantiles(
        gold.build_full_history(open_tables(spark, folder).bronze())
    )


DEVIATIONS_BY_DAY_SQL = f"""
SELECT observed_at::DATE AS local_date, list(pct_change_24h) AS deviations
FROM ({sql.trends_sql(sql.SILVER)}) WHERE pct_change_24h IS NOT NULL GROUP BY ALL ORDER BY local_date
"""


def average_span_audit(
    spark: SparkSession, folder: str, clock: datetime = CLOCK
) -> DataFrame:
    """Report how many hours gold's 25-row moving average windows span for each asset."""
    return prices.moving_average_spans(
        gold.get_working_set(open_tables(spark, folder).bronze(), clock), clock
    )


AVERAGE_SPAN_AUDIT_SQL = f"""
WITH spans AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(min(observed_at) OVER frame)) / 3.6e9 AS span
    FROM ({sql.SILVER})
    WINDOW frame AS (PARTITION BY coin_id ORDER BY observed_at ROWS 24 PRECEDING)
)
SELECT coin_id, count(*) AS gold_rows, count(*) FILTER (span < 12 OR span > 48) AS misleading_rows,
       min(span) AS shortest_hours, max(span) AS longest_hours,
       arg_max(span, observed_at) AS current_hours
FROM spans WHERE observed_at >= TIMESTAMP '2024-01-23 23:00' GROUP BY coin_id
"""
