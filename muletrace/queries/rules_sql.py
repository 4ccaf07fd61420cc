"""DuckDB SQL equivalents of the rule queries."""

from muletrace.functions.reasons import FALLBACK_REASON_TEXT, REASON_TEMPLATES
from muletrace.queries.upstream_sql import BEHAVIOUR_CTE, CLEAN_CTE, ALERT_REASONS_CTE

_REASON_TEMPLATE_ROWS = ", ".join(
    f"({position}, '{reason}', '{template}')"
    for position, (reason, template) in enumerate(REASON_TEMPLATES.items())
)

STRUCTURING_ACCOUNTS = f"""
WITH {CLEAN_CTE}
SELECT from_account AS account_id, count(*) AS n_out, count(amount_usd) AS n_priced,
    count(*) FILTER (is_sub_threshold) AS n_sub_threshold,
    sum(amount_usd) FILTER (is_sub_threshold) AS sub_threshold_usd,
    n_sub_threshold / nullif(n_priced, 0) AS sub_thr_rate_out,
    count(DISTINCT to_account) FILTER (is_sub_threshold) AS sub_threshold_receivers
FROM payments GROUP BY from_account HAVING 5 * n_sub_threshold > n_priced
"""

PEAK_VELOCITY = f"""
WITH {CLEAN_CTE},
periods AS (
    SELECT from_account AS account_id, ts AS peak_end, count(*) OVER w AS peak_tx,
        count(*) FILTER (is_sub_threshold) OVER w AS peak_sub_threshold, coalesce(sum(amount_usd) OVER w, 0) AS peak_usd
    FROM payments WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY from_account ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT * FROM periods QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY peak_tx DESC, peak_end) = 1
"""

RAPID_PASS_THROUGH = f"""
WITH {CLEAN_CTE},
moves AS (SELECT * FROM payments WHERE ts IS NOT NULL AND amount_usd > 0),
receipts AS (SELECT * FROM moves QUALIFY row_number() OVER (PARTITION BY to_account, ts ORDER BY tx_id DESC) = 1)
SELECT p.tx_id AS out_tx_id, r.tx_id AS in_tx_id, p.from_account AS account_id, r.amount_usd AS in_usd,
    p.amount_usd AS out_usd, (epoch_us(p.ts) - epoch_us(r.ts)) // 60000000 AS held_minutes
FROM moves p ASOF JOIN receipts r ON r.to_account = p.from_account AND r.ts < p.ts
WHERE p.ts <= r.ts + INTERVAL 24 HOURS AND p.amount_usd BETWEEN 0.9::DOUBLE * r.amount_usd AND r.amount_usd
"""

ACCOUNT_EXPLANATIONS = f"""
WITH RECURSIVE {ALERT_REASONS_CTE},
wording(place, reason, template) AS (VALUES {_REASON_TEMPLATE_ROWS}),
clauses AS (
    SELECT account_id, place,
        CASE reason
            WHEN 'structuring' THEN printf('%.0f', 100 * sub_thr_rate_out)
            WHEN 'velocity' THEN printf('%.1f', out_per_hr)
            WHEN 'fan_out' THEN out_degree::VARCHAR
            WHEN 'fan_in' THEN in_degree::VARCHAR
            ELSE scc_size::VARCHAR
        END AS figure,
        replace(replace(template, '%s', figure), '%%', '%') AS clause
    FROM reasons JOIN wording USING (reason)
    JOIN behaviour USING (account_id) JOIN degrees USING (account_id) JOIN strong USING (account_id)
)
SELECT account_id, count(clause)::INTEGER AS n_reasons,
    coalesce(string_agg(clause, '; ' ORDER BY place), '{FALLBACK_REASON_TEXT}') AS explanation
FROM behaviour LEFT JOIN clauses USING (account_id) GROUP BY account_id
"""

ALERT_EVIDENCE = f"""
WITH {BEHAVIOUR_CTE},
alerted AS (SELECT account_id FROM behaviour WHERE sub_thr_rate_out > 0.2::DOUBLE),
evidence AS (
    SELECT tx_id, CASE WHEN from_account IN (FROM alerted) THEN from_account ELSE to_account END AS account_id
    FROM clean
)
SELECT account_id, count(tx_id) AS n_evidence,
    coalesce(array_to_string(list(tx_id ORDER BY tx_id)[:5], ','), '') AS supporting_tx_ids
FROM alerted LEFT JOIN evidence USING (account_id) GROUP BY account_id
"""

ALERT_DRILL_THROUGH = f"""
WITH RECURSIVE {ALERT_REASONS_CTE},
queue AS (
    SELECT account_id, row_number() OVER (ORDER BY count(reason) DESC, account_id) AS place
    FROM behaviour LEFT JOIN reasons USING (account_id) GROUP BY account_id QUALIFY place <= 1000
)
SELECT DISTINCT printf('SAR-%05d', place) AS candidate_id, account_id, tx_id, ts,
    CASE WHEN is_self_loop THEN 'self' WHEN sent THEN 'out' ELSE 'in' END AS direction,
    if(sent, to_account, from_account) AS counterparty, amount_usd, payment_format
FROM queue JOIN sides USING (account_id)
"""
