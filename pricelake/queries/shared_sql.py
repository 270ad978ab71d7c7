"""DuckDB SQL fragments shared by multiple queries, kept as simple as possible."""


def quotes_sql(live: str = "bronze_live", history: str = "bronze_history") -> str:
    return f"""
    SELECT coin_id, price, market_cap, make_timestamp(timestamp_s * 1000000) AS observed_at,
           'live' AS data_source
    FROM {live}
    UNION ALL
    SELECT coin_id, price_usd, market_cap, timestamp_utc, 'historical' FROM {history}
    """


def deduplicate_quotes_sql(quotes_query: str) -> str:
    return f"""
    SELECT * FROM ({quotes_query})
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, observed_at
        ORDER BY data_source = 'live' DESC, price DESC NULLS LAST, market_cap DESC NULLS LAST) = 1
    """


def trends_sql(silver_query: str, since: str = "-infinity") -> str:
    return f"""
    WITH averaged AS (
        SELECT coin_id, price, market_cap, s.observed_at + INTERVAL 1 HOUR AS observed_at,
               avg(price) OVER (PARTITION BY coin_id ORDER BY s.observed_at ROWS 24 PRECEDING)
                   AS moving_avg_24h
        FROM ({silver_query}) s
    ), deviated AS (
        SELECT *, 100 * (price - moving_avg_24h) / nullif(moving_avg_24h, 0) AS pct FROM averaged
    )
    SELECT * EXCLUDE (pct), IF(abs(pct) < 1e-9, 0, pct) AS pct_change_24h
    FROM deviated WHERE observed_at >= TIMESTAMP '{since}'
    """


def latest_per_asset_sql(source_query: str) -> str:
    return f"""
    SELECT * FROM ({source_query})
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY observed_at DESC) = 1
    """


QUOTES = quotes_sql()
VALID_QUOTES = (
    f"SELECT * FROM ({QUOTES}) WHERE price > 0 AND observed_at > TIMESTAMP '1970-01-01'"
)
SILVER = deduplicate_quotes_sql(QUOTES)
LIVE_SILVER = deduplicate_quotes_sql(
    quotes_sql(history="(FROM bronze_history WHERE false)")
)
VALID_SERIES = deduplicate_quotes_sql(VALID_QUOTES)
GOLD = trends_sql(SILVER, since="2024-01-24")
LATEST = latest_per_asset_sql(GOLD)

SELECTED_ASSET = (
    f"SELECT coin_id FROM ({GOLD}) ORDER BY coin_id != 'korvanite', coin_id LIMIT 1"
)
DISPLAY_NAME = "upper(coin_id[1]) || lower(coin_id[2:])"
TRACKED_FILTER = "coin_id IN (SELECT coin_id FROM tracked_assets)"

LIVE_PRICES = """
SELECT coin_id, make_timestamp(timestamp_s * 1000000) AS observed_at, max(price) AS price
FROM bronze_live WHERE price > 0 AND timestamp_s > 0 GROUP BY ALL
"""

CLOSES = f"""
SELECT coin_id, observed_at::DATE AS quote_date, price, market_cap FROM ({VALID_SERIES})
QUALIFY row_number() OVER (PARTITION BY coin_id, quote_date ORDER BY observed_at DESC) = 1
"""

RETURNS = f"""
WITH closes AS ({CLOSES})
SELECT today.coin_id, today.quote_date, ln(today.price / before.price) AS log_return
FROM closes today
JOIN closes before ON before.coin_id = today.coin_id AND before.quote_date + 1 = today.quote_date
"""

DAILY_CAPS = f"""
SELECT observed_at::DATE AS quote_date, coin_id, arg_max(market_cap, observed_at) AS market_cap
FROM ({VALID_SERIES}) WHERE market_cap > 0 GROUP BY ALL
"""

# CTEs: `answers` (responses), `assets` (top-level JSON entries) and `fields` (each asset's fields).
SNAPSHOT_MEMBERS = """
answers AS (
    SELECT DISTINCT payload_id, fetched_at, status,
           CASE WHEN status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END doc
    FROM snapshot_payloads
), assets AS (
    SELECT payload_id, fetched_at, member.key AS coin_id, member.type, member.value
    FROM answers, json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY payload_id, member.key ORDER BY member.id DESC) = 1
), fields AS (
    SELECT payload_id, fetched_at, coin_id, member.key AS name, member.type,
           member.value ->> '$' AS text
    FROM (FROM assets WHERE type = 'OBJECT') objects, json_each(objects.value) member
    QUALIFY row_number() OVER (PARTITION BY payload_id, coin_id, name ORDER BY member.id DESC) = 1
)
"""

# Extends SNAPSHOT_MEMBERS with the `judged` CTE: each response with its validation outcome.
VALIDATED_SNAPSHOTS = rf"""
{SNAPSHOT_MEMBERS}, faulty AS (
    SELECT payload_id FROM assets WHERE type != 'OBJECT'
    UNION
    SELECT payload_id FROM fields
    WHERE name IN ('usd', 'usd_market_cap', 'usd_24h_vol', 'last_updated_at')
      AND (regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
           AND isfinite(TRY_CAST(text AS DOUBLE))) IS NOT TRUE
), judged AS (
    SELECT payload_id, fetched_at, status,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status >= 400 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_json'
                WHEN payload_id IN (FROM faulty) THEN 'bad_quote'
                ELSE 'accepted' END AS outcome
    FROM answers
)
"""

SNAPSHOT_QUOTES = f"""
WITH {VALIDATED_SNAPSHOTS}, numbers AS (
    SELECT payload_id, coin_id, name, TRY_CAST(text AS DOUBLE) AS number FROM fields
)
SELECT payload_id, fetched_at, coin_id,
       coalesce(max(number) FILTER (name = 'usd'), 0) AS price,
       coalesce(max(number) FILTER (name = 'usd_market_cap'), 0) AS market_cap,
       coalesce(max(number) FILTER (name = 'usd_24h_vol'), 0) AS total_volume,
       TRY_CAST(trunc(coalesce(max(number) FILTER (name = 'last_updated_at'), 0)) AS BIGINT)
           AS timestamp_s
FROM assets LEFT JOIN numbers USING (payload_id, coin_id)
WHERE payload_id IN (SELECT payload_id FROM judged WHERE outcome = 'accepted')
GROUP BY ALL
"""

HOUR_PARTITION_COLUMNS = """
strftime(fetched_at, '%Y') AS year, strftime(fetched_at, '%m') AS month,
strftime(fetched_at, '%d') AS day, strftime(fetched_at, '%H') AS hour
"""

INGESTED = f"""
SELECT * EXCLUDE (fetched_at), {HOUR_PARTITION_COLUMNS} FROM ({SNAPSHOT_QUOTES}) WHERE {TRACKED_FILTER}
QUALIFY bool_and(timestamp_s IS NOT NULL) OVER (PARTITION BY payload_id)
"""

# CTEs: `pulls` (responses), `pairs` (price and market cap points) and `usable` (valid responses).
VALIDATED_RANGES = """
pulls AS (
    SELECT DISTINCT payload_id, coin_id, chunk_idx, status,
           CASE WHEN status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END doc
    FROM range_payloads
), lists AS (
    SELECT payload_id, name, json_type(doc, name) AS type, doc -> name AS list
    FROM pulls, (VALUES ('prices'), ('market_caps')) names(name)
), pairs AS (
    SELECT payload_id, name, unnest(items) AS pair, generate_subscripts(items, 1) AS position
    FROM (SELECT payload_id, name, list -> '$[*]' AS items FROM lists WHERE type = 'ARRAY')
), usable AS (
    SELECT payload_id, coin_id, chunk_idx FROM pulls
    WHERE doc IS NOT NULL
      AND payload_id NOT IN (SELECT payload_id FROM lists WHERE type != 'ARRAY')
      AND payload_id NOT IN (
          SELECT payload_id FROM pairs
          WHERE (json_array_length(pair) = 2
                 AND json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT')
                 AND json_type(pair, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
          ) IS NOT TRUE)
)
"""

RANGE_POINTS = f"""
WITH {VALIDATED_RANGES}, typed AS (
    SELECT payload_id, coin_id, chunk_idx, name, position,
           TRY_CAST(pair ->> 0 AS BIGINT) AS millis, TRY_CAST(pair ->> 1 AS DOUBLE) AS value
    FROM pairs JOIN usable USING (payload_id)
), caps AS (
    SELECT payload_id, millis, arg_max_null(value, position) AS market_cap
    FROM typed WHERE name = 'market_caps' GROUP BY ALL
)
SELECT payload_id, coin_id, chunk_idx, (position - 1)::INT AS position,
       make_timestamp(millis * 1000) AS timestamp_utc, value AS price_usd, market_cap
FROM (FROM typed WHERE name = 'prices') LEFT JOIN caps USING (payload_id, millis)
"""

DEDUPLICATED_POINTS = f"""
SELECT * EXCLUDE (position) FROM ({RANGE_POINTS})
QUALIFY row_number() OVER (
    PARTITION BY coin_id, timestamp_utc ORDER BY chunk_idx, payload_id, position) = 1
"""

BACKFILLED = f"""
SELECT coin_id, timestamp_utc, price_usd, market_cap FROM ({DEDUPLICATED_POINTS}) WHERE {TRACKED_FILTER}
"""

REPLACED_HISTORY = f"""
WITH fresh AS ({BACKFILLED})
SELECT *, true AS is_new FROM fresh
UNION ALL
SELECT coin_id, timestamp_utc, price_usd, market_cap, false
FROM bronze_history WHERE coin_id NOT IN (SELECT coin_id FROM fresh)
"""
