"""DuckDB SQL equivalents of the graph queries."""

from muletrace.queries.upstream_sql import (
    BEHAVIOUR_CTE,
    CLEAN_CTE,
    EDGES_CTE,
    STRONG_COMPONENTS_CTE,
)

# Defines CTE {name}: weakly connected components of payments matching {condition}, by minimum account ID propagation.
_WEAK_COMPONENTS_CTE_TEMPLATE = """
{name}_links AS (
    SELECT DISTINCT unnest([from_account, to_account]) AS a, unnest([to_account, from_account]) AS b
    FROM payments WHERE {condition}
),
{name}_smallest(account_id, first_account) USING KEY (account_id) AS (
    SELECT DISTINCT a, a FROM {name}_links
    UNION ALL
    SELECT b, min(offered.first_account)
    FROM {name}_smallest offered
    JOIN {name}_links ON a = offered.account_id
    JOIN recurring.{name}_smallest known ON known.account_id = b AND offered.first_account < known.first_account
    GROUP BY b
),
{name} AS (SELECT *, count(*) OVER (PARTITION BY first_account) AS wcc_size FROM {name}_smallest)"""

# Requires a preceding "restarts" CTE. After 250 hops, the remaining probability mass is below 1e-17.
PAGERANK_CTE = """
shares AS (SELECT src, dst, 0.85::DOUBLE * tx_count / sum(tx_count) OVER (PARTITION BY src) AS share FROM edges),
walk(hop, account_id, walkers) AS (
    SELECT 0, account_id, 1::DOUBLE FROM restarts
    UNION ALL
    SELECT hop + 1, dst, sum(walkers * share) FROM walk JOIN shares ON src = account_id WHERE hop < 250 GROUP BY ALL
),
ranks AS (SELECT account_id, sum(walkers) / sum(sum(walkers)) OVER () AS pagerank FROM walk GROUP BY account_id)"""

_LAUNDERING_ACCOUNTS_SQL = "SELECT DISTINCT unnest([src, dst]) AS account_id FROM edges WHERE any_laundering = 1"

ACCOUNT_EDGES = f"WITH {CLEAN_CTE}, {EDGES_CTE} SELECT * FROM edges"

UNDIRECTED_EDGES = f"""
WITH {CLEAN_CTE}
SELECT least(from_account, to_account) AS account_a, greatest(from_account, to_account) AS account_b,
    count(*) AS tx_count,
    count(*) FILTER (from_account < to_account) AS tx_a_to_b,
    count(*) FILTER (from_account > to_account) AS tx_b_to_a,
    tx_a_to_b > 0 AND tx_b_to_a > 0 AS is_reciprocal
FROM payments GROUP BY account_a, account_b
"""

ACCOUNT_DEGREES = f"WITH {CLEAN_CTE}, {EDGES_CTE} SELECT * FROM degrees"

WEAK_COMPONENTS = f"WITH RECURSIVE {CLEAN_CTE}, {_WEAK_COMPONENTS_CTE_TEMPLATE.format(name='weak', condition='true')} SELECT * FROM weak"

WEAK_COMPONENTS_MERGE = f"""
WITH RECURSIVE {CLEAN_CTE},
{_WEAK_COMPONENTS_CTE_TEMPLATE.format(name="weak", condition="true")},
{_WEAK_COMPONENTS_CTE_TEMPLATE.format(name="earlier", condition="first_ingest_date <= '2022-09-07'")}
SELECT weak.*, earlier.first_account AS old_first_account,
    count(DISTINCT earlier.first_account) OVER (PARTITION BY weak.first_account) AS merged_components
FROM weak LEFT JOIN earlier USING (account_id)
"""

STRONG_COMPONENTS = f"WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, {STRONG_COMPONENTS_CTE} SELECT * FROM strong"

ACCOUNT_PAGERANK = f"WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, restarts AS (FROM degrees), {PAGERANK_CTE} SELECT * FROM ranks"

TOP_CENTRAL_ACCOUNTS = f"""
WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, {STRONG_COMPONENTS_CTE}, restarts AS (FROM degrees), {PAGERANK_CTE}
SELECT account_id, in_degree, out_degree, pagerank, scc_size
FROM degrees JOIN ranks USING (account_id) JOIN strong USING (account_id)
ORDER BY pagerank DESC, account_id LIMIT 5
"""

LAUNDERING_EXPOSURE_RANK = f"""
WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, restarts AS ({_LAUNDERING_ACCOUNTS_SQL}), {PAGERANK_CTE}
SELECT account_id, account_id IN (FROM restarts) AS is_source, coalesce(pagerank, 0) AS exposure
FROM degrees LEFT JOIN ranks USING (account_id)
"""

LAUNDERING_DISTANCE = f"""
WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE},
reached(account_id, hops, nearest_source) USING KEY (account_id) AS (
    SELECT account_id, 0, account_id FROM ({_LAUNDERING_ACCOUNTS_SQL})
    UNION ALL
    SELECT dst, hops + 1, min(nearest_source)
    FROM reached JOIN edges ON src = account_id
    WHERE dst NOT IN (SELECT account_id FROM recurring.reached)
    GROUP BY ALL
)
SELECT account_id, hops, nearest_source FROM degrees LEFT JOIN reached USING (account_id)
"""

FUNDS_TRACE = f"""
WITH RECURSIVE {CLEAN_CTE},
arrivals(account_id, arrived_at, direct) AS (
    SELECT to_account, ts, true FROM payments WHERE is_laundering = 1 AND ts IS NOT NULL
    UNION SELECT to_account, ts, false FROM arrivals JOIN payments ON from_account = account_id AND ts > arrived_at
)
SELECT account_id, arrived_at AS reached_at, direct AS is_direct FROM arrivals
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY arrived_at, direct DESC) = 1
"""

NETWORK_FLOWS = f"""
WITH RECURSIVE {CLEAN_CTE}, {EDGES_CTE}, {STRONG_COMPONENTS_CTE},
touching AS (
    SELECT first_account, scc_size, tx_id, ts, amount_usd, bool_or(sent) AS from_inside, bool_or(NOT sent) AS to_inside
    FROM (SELECT *, unnest([from_account, to_account]) AS account_id, unnest([true, false]) AS sent FROM payments)
    JOIN strong USING (account_id)
    WHERE scc_size BETWEEN 2 AND 50
    GROUP BY ALL
)
SELECT first_account, scc_size AS account_count,
    count(*) FILTER (from_inside AND to_inside) AS internal_tx,
    coalesce(sum(amount_usd) FILTER (from_inside AND to_inside), 0) AS internal_usd,
    count(*) FILTER (NOT from_inside) AS inbound_tx,
    coalesce(sum(amount_usd) FILTER (NOT from_inside), 0) AS inbound_usd,
    count(*) FILTER (NOT to_inside) AS outbound_tx,
    coalesce(sum(amount_usd) FILTER (NOT to_inside), 0) AS outbound_usd,
    min(ts) FILTER (from_inside AND to_inside) AS first_ts,
    max(ts) FILTER (from_inside AND to_inside) AS last_ts
FROM touching GROUP BY first_account, scc_size
"""

THREE_ACCOUNT_CYCLES = f"""
WITH {CLEAN_CTE}, {EDGES_CTE}
SELECT a.src AS account_a, b.src AS account_b, c.src AS account_c,
    a.tx_count + b.tx_count + c.tx_count AS tx_count,
    least(a.total_usd, b.total_usd, c.total_usd) AS min_edge_usd,
    coalesce(list_sum([a.any_laundering, b.any_laundering, c.any_laundering]), 0)::INTEGER AS labeled_edges
FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = b.dst AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
"""

SCATTER_GATHER_PAIRS = f"""
WITH {BEHAVIOUR_CTE}, {EDGES_CTE}
SELECT a.src, b.dst, count(*) AS intermediaries,
    coalesce(sum(a.total_usd), 0) AS scattered_usd, coalesce(sum(b.total_usd), 0) AS gathered_usd
FROM behaviour JOIN edges a ON a.dst = account_id JOIN edges b ON b.src = account_id
WHERE flow_imbalance < 0.1::DOUBLE AND usd_in + usd_out > 0 AND a.src <> b.dst
GROUP BY ALL HAVING count(*) >= 3
"""
