"""DuckDB SQL equivalents of the Silver queries."""

from muletrace.queries.upstream_sql import (
    BEHAVIOUR_CTE,
    CLEAN_CTE,
    CLEAN_COLUMNS,
    FEED_COLUMNS,
    ACCOUNT_SIDES_CTE,
)

# Must follow CLEAN_CTE. Format with min_rows, the minimum row count.
QUALITY_GATE_CTE_TEMPLATE = """
null_shares AS (
    SELECT 1e2 * (count(*) - count(COLUMNS(*))) / nullif(count(*), 0) AS "\\0"
    FROM (SELECT tx_id, ts, from_account, to_account, amount_usd, is_laundering FROM clean)
),
gate(rule, subject, observed, threshold, passed) AS (
    SELECT 'row_count', 'table', count(*)::DOUBLE, {min_rows}::DOUBLE, count(*) >= {min_rows} FROM clean
    UNION ALL SELECT 'schema', 'table', 0, 0, true
    UNION ALL
    SELECT 'nulls', subject, pct, 5, coalesce(pct <= 5, false)
    FROM null_shares UNPIVOT INCLUDE NULLS (pct FOR subject IN (COLUMNS(*)))
    UNION ALL
    SELECT 'amount_sanity', 'amount_usd', count(*), 0, count(*) = 0 FROM clean WHERE amount_usd NOT BETWEEN 0 AND 1e12
    UNION ALL
    SELECT 'ts_range', 'ts', count(*) FILTER (ts < '2022-08-01' OR ts >= '2022-12-31') AS n, 0, n = 0 AND count(ts) > 0
    FROM clean
)"""

SILVER_TRANSACTIONS = f"WITH {CLEAN_CTE} SELECT tx_id, {CLEAN_COLUMNS} FROM clean"

SILVER_ACCOUNTS = (
    f"WITH {CLEAN_CTE}, {ACCOUNT_SIDES_CTE} SELECT * EXCLUDE (last_ts) FROM accounts"
)

SILVER_QUALITY_GATE = f"""
WITH {CLEAN_CTE}, {QUALITY_GATE_CTE_TEMPLATE.format(min_rows=1_000_000)}
SELECT *, bool_and(passed) OVER () AS gate_passed FROM gate
"""

SILVER_RECONCILIATION = f"""
SELECT payment_currency, currency IS NOT NULL AS has_rate,
    count(*) AS raw_rows,
    count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) FILTER (copy_no = 1 AND currency IS NULL) AS no_rate_rows,
    count(*) FILTER (copy_no = 1 AND currency IS NOT NULL) AS silver_rows,
    count(*) FILTER (copy_no = 1 AND currency IS NULL AND is_laundering = 1) AS lost_positives
FROM (SELECT *, row_number() OVER (PARTITION BY {FEED_COLUMNS}) AS copy_no FROM transfers)
LEFT JOIN fx_rates ON currency = payment_currency
GROUP BY payment_currency, currency
"""

SILVER_FLAG_COUNTS = f"WITH {CLEAN_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{flag}' AS flag, count(*) FILTER ({flag}) AS n_true, count(*) FILTER (NOT {flag}) AS n_false,
        count(*) - count({flag}) AS n_null, count(*) FILTER ({flag} AND is_laundering = 1) AS n_true_laundering
    FROM clean"""
    for flag in (
        "is_self_loop",
        "is_cross_bank",
        "is_cross_currency",
        "is_round_amount",
        "is_sub_threshold",
    )
)

SILVER_DAILY_MERGE = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY first_ingest_date, {FEED_COLUMNS}) AS tx_id,
    {CLEAN_COLUMNS}, first_ingest_date, last_ingest_date, n_copies
FROM clean
"""

ACCOUNT_PREVALENCE = f"""
WITH {BEHAVIOUR_CTE},
populations(population, n, positives, selfloop_only) AS (
    SELECT 'silver', count(*), count(*) FILTER (is_laundering_account = 1), NULL FROM accounts
    UNION ALL SELECT 'model', count(*), count(*) FILTER (label = 1), count(*) FILTER (n_out + n_in = 0) FROM behaviour
)
SELECT population, n AS accounts, positives, ((2000000 * positives + n) // nullif(2 * n, 0)) / 1e4 AS positive_pct,
    selfloop_only
FROM populations
"""

BANK_CORRIDORS = f"""
WITH {CLEAN_CTE}
SELECT from_bank, to_bank, count(*) AS tx_count,
    count(DISTINCT (from_account, to_account)) AS account_pairs,
    coalesce(sum(amount_usd), 0) AS total_usd,
    count(*) FILTER (is_sub_threshold) AS sub_threshold_tx,
    count(*) FILTER (is_cross_currency) AS cross_currency_tx,
    count(*) FILTER (is_laundering = 1) AS laundering_tx,
    coalesce(sum(amount_usd) FILTER (is_laundering = 1), 0) AS laundering_usd
FROM payments GROUP BY from_bank, to_bank
"""

BEHAVIOUR_FEATURES = f"WITH {BEHAVIOUR_CTE} SELECT * FROM behaviour"

BEHAVIOUR_DAILY_UPSERT = f"""
WITH {BEHAVIOUR_CTE}
SELECT * FROM behaviour
JOIN (
    SELECT account_id, min(first_ingest_date) AS first_load, max(first_ingest_date) AS last_load,
        count(DISTINCT first_ingest_date) AS n_loads
    FROM legs GROUP BY account_id
) USING (account_id)
"""
