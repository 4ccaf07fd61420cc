"""DuckDB SQL equivalents of the intake queries."""

from muletrace.queries.silver_sql import QUALITY_GATE_CTE_TEMPLATE
from muletrace.queries.upstream_sql import (
    CLEAN_COLUMNS,
    CLEAN_FROM_RAW_CTE,
    FEED_COLUMNS,
    PARSED_LINES_CTE,
)

_RECEIPTS_CTE = """
receipts AS (
    SELECT 'raw_tx/ingest_date=' || delivered_at::DATE || '/' || file_name AS bronze_key, delivery_id,
        delivered_at::DATE AS ingest_date, delivered_at AS ingestion_timestamp,
        count(line) AS n_lines, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS size_bytes, 'ok' AS status
    FROM feed_deliveries LEFT JOIN feed_lines USING (delivery_id)
    GROUP BY ALL
),
manifest AS (
    SELECT * FROM receipts
    QUALIFY row_number() OVER (PARTITION BY bronze_key ORDER BY ingestion_timestamp DESC, delivery_id DESC) = 1
)"""

FEED_PROFILE = """
WITH sections(section, item, n, min_ts, max_ts) AS (
    SELECT 'rows', 'all', count(*), min(ts), max(ts) FROM transfers
    UNION ALL SELECT 'is_laundering', is_laundering::VARCHAR, count(*), min(ts), max(ts) FROM transfers GROUP BY 2
    UNION ALL SELECT 'receiving_currency', receiving_currency, count(*), min(ts), max(ts) FROM transfers GROUP BY 2
    UNION ALL SELECT 'payment_format', payment_format, count(*), min(ts), max(ts) FROM transfers GROUP BY 2
)
SELECT section, item, n, ((2000000 * n + whole) // (2 * whole)) / 1e4 AS pct, min_ts, max_ts
FROM (SELECT *, (SELECT nullif(count(*), 0) FROM transfers) AS whole FROM sections)
"""

FEED_CSV_READ = f"WITH {PARSED_LINES_CTE} SELECT * FROM parsed"

FEED_REJECTS = f"""
WITH {PARSED_LINES_CTE}
SELECT delivery_id, line_no, verdict AS reason, len(f)::INTEGER AS n_fields, line
FROM lines WHERE verdict NOT IN ('valid', 'skipped')
"""

BRONZE_LANDING = f"WITH {_RECEIPTS_CTE} SELECT * FROM manifest"

BRONZE_GATE = r"""
WITH stamps AS (
    SELECT *, regexp_extract(
        ingestion_timestamp,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['wall', 'sign', 'hours', 'minutes']
    ) AS part
    FROM bronze_objects
),
checked AS (
    SELECT bronze_key, size_bytes, size_bytes >= 100000000 AS size_ok,
        coalesce(try_cast(part.hours AS BIGINT) * 60 + try_cast(part.minutes AS BIGINT), 0)
            * CASE part.sign WHEN '-' THEN -60000000 ELSE 60000000 END AS offset_micros,
        (epoch_us(TIMESTAMP '2022-09-11') - epoch_us(try_cast(part.wall AS TIMESTAMP)) + offset_micros) / 1e6
            AS age_seconds,
        CASE
            WHEN coalesce(ingestion_timestamp, '') = '' THEN 'missing'
            WHEN age_seconds IS NULL THEN 'unreadable'
            WHEN age_seconds > 48 * 3600 THEN 'stale'
            ELSE 'fresh'
        END AS stamp_state
    FROM stamps
)
SELECT bronze_key, size_bytes, size_ok, stamp_state, age_seconds,
    CASE WHEN size_ok AND stamp_state = 'fresh' THEN 'pass' ELSE 'fail' END AS dq,
    concat_ws(
        '; ',
        CASE WHEN NOT size_ok THEN 'size ' || size_bytes || ' < 100000000' END,
        CASE WHEN stamp_state = 'stale' THEN 'stale: landed over 48 hours ago'
            WHEN stamp_state <> 'fresh' THEN stamp_state || ' ingestion stamp' END
    ) AS failures
FROM checked
"""

BRONZE_INGEST_RUN = f"""
WITH {_RECEIPTS_CTE}
SELECT delivery_id, bronze_key, size_bytes,
    CASE WHEN size_bytes < 500 THEN 'FAILED' ELSE 'SUCCESS' END AS outcome,
    CASE WHEN size_bytes < 500 THEN 'DQ FAIL: size ' || size_bytes || ' < 500' END AS message,
    lag(delivery_id) OVER (PARTITION BY bronze_key ORDER BY ingestion_timestamp, delivery_id) AS replaced_delivery_id
FROM receipts
"""

FEED_TO_SILVER_RUN = f"""
WITH {_RECEIPTS_CTE}, {PARSED_LINES_CTE},
raw AS (SELECT * FROM parsed JOIN manifest USING (delivery_id) WHERE size_bytes >= 500),
{CLEAN_FROM_RAW_CTE}, {QUALITY_GATE_CTE_TEMPLATE.format(min_rows=100)}
SELECT tx_id, {CLEAN_COLUMNS}, (SELECT bool_and(passed) FROM gate) AS gate_passed FROM clean
"""

DAILY_FEED_LOAD = f"""
WITH {_RECEIPTS_CTE}, {PARSED_LINES_CTE},
sound AS (SELECT delivery_id, ingest_date FROM manifest WHERE size_bytes >= 500),
raw AS (SELECT * FROM parsed JOIN sound USING (delivery_id)),
{CLEAN_FROM_RAW_CTE},
days AS (
    SELECT ingest_date AS run_date, count(*) AS n_files, count(*) FILTER (size_bytes < 500) AS failed_files
    FROM manifest GROUP BY ALL
),
verdicts AS (SELECT ingest_date, verdict FROM lines JOIN sound USING (delivery_id) WHERE verdict <> 'skipped')
SELECT *, (failed_files > 0)::INTEGER AS exit_status,
    (SELECT count(*) FROM verdicts WHERE ingest_date = run_date AND verdict = 'valid') AS valid_rows,
    (SELECT count(*) FROM verdicts WHERE ingest_date = run_date AND verdict <> 'valid') AS rejected_rows,
    (SELECT count(*) FROM clean WHERE first_ingest_date = run_date) AS new_transfers,
    (SELECT coalesce(sum(amount_usd), 0) FROM clean WHERE first_ingest_date = run_date) AS new_usd,
    (SELECT count(*) FROM clean WHERE first_ingest_date <= run_date) AS silver_rows
FROM days
"""

# Transfers from a file that passes the gate are active from its run until the next delivery to the same Bronze key.
FEED_CORRECTION_MERGE = f"""
WITH {_RECEIPTS_CTE}, {PARSED_LINES_CTE},
runs AS (SELECT *, row_number() OVER (ORDER BY ingestion_timestamp, delivery_id) AS run FROM receipts),
spans AS (SELECT *, lead(run) OVER (PARTITION BY bronze_key ORDER BY run) AS ended FROM runs),
raw AS (SELECT * FROM parsed JOIN spans USING (delivery_id) WHERE size_bytes >= 500),
{CLEAN_FROM_RAW_CTE},
lives AS (
    SELECT struct_pack({FEED_COLUMNS}) AS transfer, min(run) AS first_run,
        CASE WHEN count(ended) = count(*) THEN max(ended) END AS last_run
    FROM raw GROUP BY {FEED_COLUMNS}
)
SELECT row_number() OVER (ORDER BY first_run, clean.tx_id) AS tx_id, {CLEAN_COLUMNS},
    (SELECT delivery_id FROM runs WHERE run = first_run) AS added_by,
    (SELECT delivery_id FROM runs WHERE run = last_run) AS withdrawn_by
FROM clean JOIN lives ON transfer IS NOT DISTINCT FROM struct_pack({FEED_COLUMNS})
"""

FEED_SCHEMA_INFERENCE = r"""
WITH filled AS (
    SELECT *, regexp_replace(line, '^\x{FEFF}', '') AS bare,
        first(bare) OVER by_line AS header, row_number() OVER by_line = 1 AS is_header
    FROM feed_lines WHERE line <> '' WINDOW by_line AS (PARTITION BY delivery_id ORDER BY line_no)
),
split AS (
    SELECT delivery_id, is_header, ',' || if(is_header, bare, line) AS text,
        [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(text, ',("(?:[^"]|"")*"|[^,"]*)', 1)] AS fields
    FROM filled WHERE (is_header OR bare <> header) AND regexp_full_match(text, '(,("([^"]|"")*"|[^,"]*))*')
),
cells AS (
    SELECT delivery_id, is_header, len(fields) AS width, generate_subscripts(fields, 1) AS position,
        unnest(fields) AS value
    FROM split
),
names AS (
    SELECT delivery_id, width, position,
        row_number() OVER (PARTITION BY delivery_id, value ORDER BY position) - 1 AS repeat,
        value || if(repeat > 0, '_' || repeat, '') AS column_name
    FROM cells WHERE is_header
),
counted AS (
    SELECT delivery_id, position, column_name, count(value) AS n_values, count(is_header) - count(value) AS n_nulls,
        coalesce(bool_or(regexp_full_match(value, '0\d+')), true) AS is_text,
        [
            count(*) FILTER (regexp_full_match(value, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]')),
            count(*) FILTER (regexp_full_match(value, '-?\d{1,18}')),
            count(*) FILTER (regexp_full_match(value, '-?\d+(\.\d+)?')),
            count(*) FILTER (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0),
            count(*) FILTER (
                regexp_full_match(value, '\d{4}(/\d\d/\d\d |-\d\d-\d\d[ T])([01]\d|2[0-3]):\d\d(:\d\d)?')
                AND year(try_cast(replace(value, '/', '-') AS TIMESTAMP)) > 0),
            count(value)
        ] AS fits
    FROM names LEFT JOIN (FROM cells WHERE NOT is_header) USING (delivery_id, width, position)
    GROUP BY delivery_id, position, column_name
),
chosen AS (SELECT *, if(is_text, 6, list_position([100 * n >= 95 * n_values FOR n IN fits], true)) AS kind FROM counted)
SELECT delivery_id, position::INTEGER AS position, column_name,
    ['boolean', 'bigint', 'double', 'date', 'timestamp_ntz', 'string'][kind] AS inferred_type,
    n_values, n_nulls, n_values - fits[kind] AS n_misfits
FROM chosen
"""
