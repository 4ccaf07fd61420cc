"""DuckDB SQL that computes each streaming job's final output table as a batch query over the full input."""

from muletrace.queries.upstream_sql import (
    CLEAN_CTE,
    CLEAN_COLUMNS,
    PARSED_LINES_CTE,
    ACCOUNT_SIDES_CTE,
    ON_TIME_CTE,
)

STREAM_FEED_INGEST = f"""
WITH {PARSED_LINES_CTE}
SELECT delivery_id,
    count(*) FILTER (verdict = 'valid') AS n_valid,
    count(*) FILTER (verdict NOT IN ('valid', 'skipped')) AS n_rejected,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    min(ts) FILTER (verdict = 'valid') AS min_ts,
    max(ts) FILTER (verdict = 'valid') AS max_ts
FROM lines GROUP BY delivery_id
"""

STREAM_SILVER_TRANSACTIONS = f"WITH {CLEAN_CTE} SELECT {CLEAN_COLUMNS} FROM clean"

STREAM_ACCOUNT_TOTALS = f"WITH {CLEAN_CTE}, {ACCOUNT_SIDES_CTE} SELECT * FROM accounts"

STREAM_QUALITY_MONITOR = """
SELECT ingest_date, count(*) AS n_rows, count(*) - count(to_usd) AS no_rate_rows,
    count(*) FILTER (ingest_date - ts::DATE > 2) AS late_rows,
    1e2 * (n_rows - least(
        count(ts), count(from_bank || from_acct), count(to_bank || to_acct), count(amount_paid * to_usd),
        count(is_laundering)
    )) / n_rows AS worst_null_pct,
    count(*) FILTER (amount_paid * to_usd NOT BETWEEN 0 AND 1e12) AS bad_amounts,
    count(*) FILTER (ts < '2022-08-01' OR ts >= '2022-12-31') AS bad_times,
    worst_null_pct <= 5 AND bad_amounts = 0 AND bad_times = 0 AS passed
FROM transfers LEFT JOIN fx_rates ON currency = payment_currency
GROUP BY ingest_date
"""

STREAM_HOURLY_FLAGS = f"""
WITH {ON_TIME_CTE}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_tx, coalesce(sum(amount_usd), 0) AS total_usd,
    count(*) FILTER (is_self_loop) AS self_loops,
    count(*) FILTER (is_cross_bank) AS cross_bank,
    count(*) FILTER (is_cross_currency) AS cross_currency,
    count(*) FILTER (is_round_amount) AS round_amount,
    count(*) FILTER (is_sub_threshold) AS sub_threshold
FROM clean GROUP BY hour_start
"""

STREAM_VELOCITY_ALERTS = f"""
WITH {ON_TIME_CTE}
SELECT from_account AS account_id, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(back) AS window_start,
    count(*) AS n_out, coalesce(sum(amount_usd), 0) AS usd_out
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM payments)
GROUP BY ALL HAVING count(*) > 5
"""

STREAM_STRUCTURING_RUNS = f"""
WITH {ON_TIME_CTE},
gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY from_account ORDER BY ts) + INTERVAL 24 HOURS AS after_gap
    FROM payments WHERE is_sub_threshold
)
SELECT from_account AS account_id, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_tx, sum(amount_usd) AS total_usd
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY from_account ORDER BY ts) AS run FROM gaps)
GROUP BY from_account, run HAVING count(*) >= 2
"""

STREAM_FAN_ALERTS = f"""
WITH {CLEAN_CTE},
pairs AS (SELECT from_account, to_account, min(first_ingest_date) AS since FROM payments GROUP BY ALL)
SELECT account_id, direction, list(since ORDER BY since)[10] AS alerted_on, count(*) AS counterparties
FROM (
    SELECT unnest([from_account, to_account]) AS account_id, unnest(['fan_out', 'fan_in']) AS direction, since
    FROM pairs
)
GROUP BY ALL HAVING count(*) >= 10
"""

STREAM_ROUND_TRIPS = f"""
WITH {ON_TIME_CTE}
SELECT there.from_account AS origin, there.to_account AS counterparty, count(*) AS round_trips,
    min(back.ts) AS first_return_ts, min(epoch_us(back.ts) - epoch_us(there.ts)) // 60000000 AS shortest_minutes
FROM payments there JOIN payments back ON back.from_account = there.to_account AND back.to_account = there.from_account
WHERE back.ts > there.ts AND back.ts <= there.ts + INTERVAL 24 HOURS
GROUP BY ALL
"""
