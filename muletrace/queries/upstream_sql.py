"""Common table expressions (CTEs) shared by the DuckDB SQL versions of the queries.

They favour clarity and correctness over scalability. Each constant includes the CTEs it depends on, unless noted
otherwise.
"""

FEED_COLUMNS = """ts, from_bank, from_acct, to_bank, to_acct, amount_received, receiving_currency,
    amount_paid, payment_currency, payment_format, is_laundering"""

CLEAN_COLUMNS = """ts, from_bank, from_account, to_bank, to_account, amount_paid, payment_currency, amount_received,
    receiving_currency, payment_format, is_laundering, amount_usd,
    is_self_loop, is_cross_bank, is_cross_currency, is_round_amount, is_sub_threshold"""

# Must follow a CTE named "raw" that provides the feed columns and ingest_date.
CLEAN_FROM_RAW_CTE = f"""
clean AS (
    SELECT row_number() OVER (ORDER BY {FEED_COLUMNS}) AS tx_id, t.*,
        from_bank || '_' || from_acct AS from_account,
        to_bank || '_' || to_acct AS to_account,
        amount_paid * to_usd AS amount_usd,
        from_account = to_account AS is_self_loop,
        from_bank <> to_bank AS is_cross_bank,
        payment_currency <> receiving_currency AS is_cross_currency,
        amount_paid > 0 AND amount_paid % 100 = 0 AS is_round_amount,
        amount_usd >= 8000 AND amount_usd < 10000 AS is_sub_threshold
    FROM (
        SELECT {FEED_COLUMNS},
            min(ingest_date) AS first_ingest_date, max(ingest_date) AS last_ingest_date, count(*) AS n_copies
        FROM raw GROUP BY ALL
    ) t
    JOIN fx_rates ON currency = payment_currency
),
payments AS (SELECT * FROM clean WHERE from_account <> to_account)"""

CLEAN_CTE = f"raw AS (SELECT * FROM transfers), {CLEAN_FROM_RAW_CTE}"

ON_TIME_CTE = f"raw AS (SELECT * FROM transfers WHERE ingest_date - ts::DATE BETWEEN 0 AND 2), {CLEAN_FROM_RAW_CTE}"

# Must follow CLEAN_CTE.
ACCOUNT_SIDES_CTE = """
sides AS (
    SELECT from_account AS account_id, from_bank AS bank, true AS sent, * FROM clean WHERE from_account IS NOT NULL
    UNION ALL
    SELECT to_account, to_bank, false, * FROM clean WHERE to_account IS NOT NULL
),
accounts AS (
    SELECT account_id, min(bank) AS bank,
        count(*) FILTER (sent) AS out_tx,
        count(*) FILTER (NOT sent) AS in_tx,
        coalesce(sum(amount_usd) FILTER (sent), 0) AS out_usd,
        coalesce(sum(amount_usd) FILTER (NOT sent), 0) AS in_usd,
        coalesce(max(is_laundering), 0) AS is_laundering_account,
        max(ts) AS last_ts
    FROM sides GROUP BY account_id
)"""

BEHAVIOUR_CTE = f"""{CLEAN_CTE}, {ACCOUNT_SIDES_CTE},
legs AS (
    SELECT *, sent AND NOT is_self_loop AS o, NOT sent AS i FROM sides WHERE NOT is_self_loop OR (is_self_loop AND sent)
),
behaviour AS (
    SELECT account_id,
        count(*) FILTER (o) AS n_out,
        count(*) FILTER (i) AS n_in,
        coalesce(sum(amount_usd) FILTER (o), 0) AS usd_out,
        coalesce(sum(amount_usd) FILTER (i), 0) AS usd_in,
        count(*) FILTER (is_self_loop) AS n_self,
        coalesce(sum(amount_usd) FILTER (is_self_loop), 0) AS usd_self,
        count(*) FILTER (o AND is_sub_threshold) / greatest(count(is_sub_threshold) FILTER (o), 1) AS sub_thr_rate_out,
        count(*) FILTER (i AND is_sub_threshold) / greatest(count(is_sub_threshold) FILTER (i), 1) AS sub_thr_rate_in,
        count(*) FILTER (o AND is_cross_bank) / greatest(count(is_cross_bank) FILTER (o), 1) AS cross_bank_rate,
        count(*) FILTER (o AND is_cross_currency) / greatest(count(is_cross_currency) FILTER (o), 1) AS cross_ccy_rate,
        count(DISTINCT payment_format) FILTER (o) AS n_formats_out,
        n_out / greatest(date_diff('hour', min(ts) FILTER (o), max(ts) FILTER (o)), 1) AS out_per_hr,
        n_in / greatest(date_diff('hour', min(ts) FILTER (i), max(ts) FILTER (i)), 1) AS in_per_hr,
        abs(usd_out - usd_in) / greatest(usd_out + usd_in, 1) AS flow_imbalance,
        coalesce(max(is_laundering), 0) AS label
    FROM legs GROUP BY account_id
)"""

# Must follow CLEAN_CTE.
EDGES_CTE = """
edges AS (
    SELECT from_account AS src, to_account AS dst, count(*) AS tx_count, sum(amount_usd) AS total_usd,
        max(is_laundering) AS any_laundering
    FROM payments GROUP BY ALL
),
degrees AS (
    SELECT account_id,
        count(*) FILTER (incoming) AS in_degree,
        count(*) FILTER (NOT incoming) AS out_degree,
        coalesce(sum(total_usd) FILTER (incoming), 0) AS in_usd,
        coalesce(sum(total_usd) FILTER (NOT incoming), 0) AS out_usd,
        CASE WHEN in_usd + 1 <> 0 THEN least(out_usd / (in_usd + 1), 100) END AS passthrough_ratio
    FROM (SELECT unnest([src, dst]) AS account_id, unnest([false, true]) AS incoming, total_usd FROM edges)
    GROUP BY account_id
)"""

# Must follow EDGES_CTE in a WITH RECURSIVE clause. The most connected account's component is extracted first to
# keep the transitive closure of the remaining graph small.
STRONG_COMPONENTS_CTE = """
busiest AS (SELECT account_id FROM degrees ORDER BY in_degree * out_degree DESC, account_id LIMIT 1),
below(account_id) AS (FROM busiest UNION SELECT dst FROM below JOIN edges ON src = account_id),
above(account_id) AS (FROM busiest UNION SELECT src FROM above JOIN edges ON dst = account_id),
giant AS (FROM below INTERSECT FROM above),
outer_edges AS (FROM edges WHERE src NOT IN (FROM giant) AND dst NOT IN (FROM giant)),
closure(a, b) AS (
    SELECT account_id, account_id FROM degrees UNION SELECT a, dst FROM closure JOIN outer_edges ON src = b
),
mutual(account_id, other) AS (
    (SELECT a, b FROM closure INTERSECT SELECT b, a FROM closure)
    UNION ALL SELECT account_id, min(account_id) OVER () FROM giant
),
strong AS (
    SELECT *, count(*) OVER (PARTITION BY first_account) AS scc_size, scc_size > 1 AS in_cycle_component
    FROM (SELECT account_id, min(other) AS first_account FROM mutual GROUP BY account_id)
)"""

# Requires WITH RECURSIVE. Produces one row per account and matching alert reason.
ALERT_REASONS_CTE = f"""{BEHAVIOUR_CTE}, {EDGES_CTE}, {STRONG_COMPONENTS_CTE},
reason_names(reason) AS (
    VALUES ('small_cycle'), ('core'), ('structuring'), ('fan_out'), ('fan_in'), ('pass_through'), ('velocity'),
        ('cross_currency')
),
reasons AS (
    SELECT account_id, label, reason, count(*) OVER (PARTITION BY account_id) AS n_reasons
    FROM (
        UNPIVOT (
            SELECT account_id, label,
                scc_size BETWEEN 2 AND 50 AS small_cycle,
                scc_size > 50 AS core,
                sub_thr_rate_out > 0.2::DOUBLE AS structuring,
                out_degree >= 10 AS fan_out,
                in_degree >= 10 AS fan_in,
                flow_imbalance < 0.1::DOUBLE AND usd_in + usd_out > 0 AS pass_through,
                out_per_hr > 5 AS velocity,
                cross_ccy_rate > 0.3::DOUBLE AS cross_currency
            FROM behaviour LEFT JOIN degrees USING (account_id) LEFT JOIN strong USING (account_id)
        ) ON COLUMNS(* EXCLUDE (account_id, label)) INTO NAME reason VALUE applies
    )
    WHERE applies
)"""

GROUND_TRUTH_CTE = r"""
stripped AS (
    SELECT line_no, regexp_replace(line, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS line
    FROM pattern_lines
),
markers AS (
    SELECT line_no AS marker_no,
        starts_with(line, 'BEGIN') AS opens,
        count(*) FILTER (opens) OVER (ORDER BY line_no) - 1 AS attempt_id,
        coalesce(nullif(trim(regexp_extract(line, '^BEGIN LAUNDERING ATTEMPT - ([A-Z -]+)(:|$)', 1)), ''), 'UNKNOWN')
            AS typology,
        coalesce(lead(split_part(line, ' ', 1)) OVER (ORDER BY line_no), 'EOF') AS closed_by
    FROM stripped WHERE regexp_matches(line, '^(BEGIN|END) LAUNDERING ATTEMPT')
),
enclosed AS (
    SELECT line_no, attempt_id, typology, string_split(line, ',') AS f
    FROM stripped ASOF JOIN markers ON line_no >= marker_no
    WHERE opens AND line_no > marker_no AND line <> ''
),
truth AS (
    SELECT line_no, attempt_id, typology, f[2] || '_' || f[3] AS src, f[4] || '_' || f[5] AS dst,
        CASE WHEN regexp_full_match(f[1], '\d{4}/\d\d/\d\d \d\d:\d\d')
            THEN try_strptime(f[1], '%Y/%m/%d %H:%M') END AS ts
    FROM enclosed WHERE len(f) >= 5
),
members AS (SELECT DISTINCT attempt_id, typology, unnest([src, dst]) AS account_id FROM truth)"""

PARSED_LINES_CTE = r"""
lines AS (
    SELECT *, string_split(line, ',') AS f,
        CASE WHEN regexp_full_match(f[1], '\d{4}/\d\d/\d\d \d\d:\d\d')
            THEN try_strptime(f[1], '%Y/%m/%d %H:%M') END AS ts,
        CASE
            WHEN line = '' OR starts_with(line, 'Timestamp,') THEN 'skipped'
            WHEN len(f) <> 11 THEN 'field_count'
            WHEN f[1] <> '' AND ts IS NULL THEN 'timestamp'
            WHEN NOT regexp_full_match(f[6], '(-?\d+(\.\d+)?)?') THEN 'amount'
            WHEN NOT regexp_full_match(f[8], '(-?\d+(\.\d+)?)?') THEN 'amount'
            WHEN f[11] NOT IN ('', '0', '1') THEN 'label'
            ELSE 'valid'
        END AS verdict
    FROM feed_lines
),
parsed AS (
    SELECT delivery_id, ts,
        nullif(f[2], '') AS from_bank, nullif(f[3], '') AS from_acct,
        nullif(f[4], '') AS to_bank, nullif(f[5], '') AS to_acct,
        try_cast(f[6] AS DOUBLE) AS amount_received, nullif(f[7], '') AS receiving_currency,
        try_cast(f[8] AS DOUBLE) AS amount_paid, nullif(f[9], '') AS payment_currency,
        nullif(f[10], '') AS payment_format, try_cast(f[11] AS INTEGER) AS is_laundering
    FROM lines WHERE verdict = 'valid'
)"""
