"""DuckDB reference SQL for the evaluation queries."""

from muletrace.queries.network_sql import PAGERANK_CTE
from muletrace.queries.upstream_sql import (
    BEHAVIOUR_CTE,
    CLEAN_CTE,
    EDGES_CTE,
    ALERT_REASONS_CTE,
    ACCOUNT_SIDES_CTE,
    STRONG_COMPONENTS_CTE,
    GROUND_TRUTH_CTE,
)

_SCORES_CTE = """
scores AS (
    SELECT account_id, label, signal, score
    FROM (
        UNPIVOT behaviour ON n_out, n_in, sub_thr_rate_out, sub_thr_rate_in, cross_ccy_rate, out_per_hr, in_per_hr
        INTO NAME signal VALUE score
    )
)"""

TRUTH_TRANSFERS = f"WITH {GROUND_TRUTH_CTE} SELECT * EXCLUDE (ts) FROM truth"

ATTEMPTS_BY_TYPOLOGY = f"""
WITH {GROUND_TRUTH_CTE}
SELECT typology, attempts, n_transfers, accounts, row_number() OVER (ORDER BY attempts DESC, typology)::INTEGER AS place
FROM (SELECT typology, count(DISTINCT attempt_id) AS attempts, count(*) AS n_transfers FROM truth GROUP BY typology)
JOIN (SELECT typology, count(DISTINCT account_id) AS accounts FROM members GROUP BY typology) USING (typology)
"""

PATTERN_BLOCK_AUDIT = f"""
WITH {GROUND_TRUTH_CTE}
SELECT attempt_id, typology, marker_no AS begin_line_no, closed_by,
    count(*) FILTER (len(f) >= 5) AS n_transfers, count(*) FILTER (len(f) < 5) AS n_short
FROM markers LEFT JOIN enclosed USING (attempt_id, typology) WHERE opens GROUP BY ALL
"""

TRUTH_LABEL_AGREEMENT = f"""
WITH {CLEAN_CTE}, {ACCOUNT_SIDES_CTE}, {EDGES_CTE}, {GROUND_TRUTH_CTE},
named AS (SELECT account_id, count(*) AS n FROM members GROUP BY account_id)
SELECT account_id, n IS NOT NULL AS is_truth, coalesce(is_laundering_account = 1, false) AS is_labeled,
    coalesce(n, 0) AS attempts, bank IS NOT NULL AS in_silver,
    account_id IN (SELECT account_id FROM degrees) AS in_graph
FROM named FULL JOIN accounts USING (account_id) WHERE is_truth OR is_labeled
"""

TRUTH_TRANSFER_MATCH = f"""
WITH {CLEAN_CTE}, {GROUND_TRUTH_CTE}
SELECT line_no, attempt_id, typology, truth.ts,
    count(tx_id) AS n_matches, count(*) FILTER (is_laundering = 1) AS n_labeled, min(tx_id) AS tx_id
FROM truth LEFT JOIN clean ON clean.ts = truth.ts AND from_account = src AND to_account = dst
GROUP BY ALL
"""

SIGNAL_LIFT = f"""
WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, {STRONG_COMPONENTS_CTE}, restarts AS (FROM degrees), {PAGERANK_CTE}, {GROUND_TRUTH_CTE},
signals AS (
    SELECT account_id IN (SELECT account_id FROM members) AS is_truth,
        in_cycle_component::DOUBLE AS in_cycle_component, pagerank, in_degree, out_degree, passthrough_ratio
    FROM degrees JOIN strong USING (account_id) JOIN ranks USING (account_id)
)
SELECT signal, avg(x) FILTER (is_truth) AS truth_mean, avg(x) FILTER (NOT is_truth) AS rest_mean,
    CASE WHEN rest_mean IS NOT NULL THEN truth_mean / greatest(rest_mean, 1e-12) END AS lift
FROM (UNPIVOT signals ON COLUMNS(* EXCLUDE (is_truth)) INTO NAME signal VALUE x)
GROUP BY signal
"""

SIGNAL_AVERAGE_PRECISION = f"""
WITH {BEHAVIOUR_CTE}, {_SCORES_CTE}
SELECT signal, avg(precision_so_far) FILTER (label = 1) AS auprc, avg(label) AS baseline, auprc / baseline AS lift
FROM (SELECT *, avg(label) OVER (PARTITION BY signal ORDER BY score DESC) AS precision_so_far FROM scores)
GROUP BY signal
"""

SIGNAL_PRECISION_AT_K = f"""
WITH {BEHAVIOUR_CTE}, {_SCORES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY signal ORDER BY score DESC, account_id) AS place FROM scores)
SELECT signal, k, count(*) FILTER (place <= k) AS reviewed, count(*) FILTER (place <= k AND label = 1) AS hits,
    hits / reviewed AS precision_at_k, hits / nullif(sum(label), 0) AS recall_at_k
FROM (SELECT *, unnest([100, 500, 1000]) AS k FROM ranked)
GROUP BY signal, k
"""

REASON_PRECISION = f"""
WITH RECURSIVE {ALERT_REASONS_CTE},
flagged AS (
    FROM reasons UNION ALL SELECT account_id, label, 'none', 1 FROM behaviour ANTI JOIN reasons USING (account_id)
)
SELECT reason, count(account_id) AS accounts, count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 1 AND n_reasons = 1) AS sole_positives,
    avg(label) AS rule_precision,
    positives / (SELECT nullif(sum(label), 0) FROM behaviour) AS rule_recall
FROM (FROM reason_names UNION ALL SELECT 'none') LEFT JOIN flagged USING (reason)
GROUP BY reason
"""

TYPOLOGY_REASON_RECALL = f"""
WITH RECURSIVE {ALERT_REASONS_CTE}, {GROUND_TRUTH_CTE}
SELECT typology, reason,
    count(DISTINCT attempt_id) AS attempts,
    count(DISTINCT attempt_id) FILTER (n_reasons > 0) AS attempts_hit,
    attempts_hit / attempts AS attempt_recall,
    count(DISTINCT account_id) AS accounts,
    count(DISTINCT account_id) FILTER (n_reasons > 0) AS accounts_hit
FROM (SELECT *, unnest((SELECT list(reason) FROM reason_names)) AS reason FROM members)
LEFT JOIN reasons USING (account_id, reason)
GROUP BY typology, reason
"""
