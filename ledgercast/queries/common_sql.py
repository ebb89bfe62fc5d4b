"""Common table expressions (CTEs) shared by the reference SQL queries, for use in a ``WITH`` clause."""

ENRICHED = """
enriched AS (
    SELECT user_id, transaction_date, CAST(month(transaction_date) AS INTEGER) AS month,
           t.explanation AS transaction_type, direction, agent, coalesce(b.mcc_group, 0) AS mcc_group,
           coalesce(g.explanation, 'non-card') AS mcc_explanation, amount
    FROM bank_transactions b
    LEFT JOIN transaction_types t ON b.transaction_type = t.type_code
    LEFT JOIN mcc_groups g ON b.mcc_group = g.mcc_group
)"""

HISTORY = f"""{ENRICHED},
history AS (
    SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS period
    FROM enriched
    WHERE user_id IS NOT NULL AND transaction_date BETWEEN DATE '2016-02-01' AND DATE '2016-07-31'
)"""

MESSAGES = """
messages AS (
    SELECT message_id, booked_at, user_id, transaction_date, CAST(month(transaction_date) AS INTEGER) AS month,
           t.explanation AS transaction_type, direction, agent, coalesce(f.mcc_group, 0) AS mcc_group,
           coalesce(g.explanation, 'non-card') AS mcc_explanation, amount,
           CAST(date_trunc('month', transaction_date) AS DATE) AS period
    FROM (SELECT DISTINCT * FROM transaction_feed) f
    LEFT JOIN transaction_types t ON f.transaction_type = t.type_code
    LEFT JOIN mcc_groups g ON f.mcc_group = g.mcc_group
)"""

# SELECT expressions that unpivot an enriched row into one row per categorical feature.
UNNEST_CATEGORIES = """unnest(['transaction_type', 'agent', 'mcc_explanation']) AS feature,
           unnest([transaction_type, agent, mcc_explanation]) AS category"""

VOCABULARY = f"""{HISTORY},
categorized AS (
    SELECT * FROM (SELECT *, {UNNEST_CATEGORIES} FROM history) WHERE category IS NOT NULL
),
vocabulary AS (
    SELECT feature, category,
           CAST(row_number() OVER (ORDER BY feature <> 'transaction_type', feature, category) - 1 AS INTEGER) AS slot,
           count(*) AS n_rows
    FROM categorized GROUP BY feature, category
)"""

SCALER = f"""{VOCABULARY},
amount_scaler AS (SELECT count(amount) AS n, avg(amount) AS mean, stddev_pop(amount) AS std FROM history),
indicator_scaler AS (
    SELECT feature, category, slot, n, n_rows / n AS mean, sqrt(n_rows / n * (1 - n_rows / n)) AS std
    FROM (SELECT *, (SELECT count(*) FROM history) AS n FROM vocabulary)
)"""

# Must follow HISTORY or a fragment that includes it.
# `panel` has one row per user and month; `totals` has one row per user, mode and month.
MONTHLY = """
panel AS (
    SELECT user_id, month, make_date(2016, month, 1) AS period,
           coalesce(sum(amount) FILTER (direction = 'In'), 0) AS income,
           coalesce(sum(amount) FILTER (direction = 'Out'), 0) AS expense,
           income - expense AS net,
           count(*) FILTER (direction = 'In') AS n_in,
           count(*) FILTER (direction = 'Out') AS n_out,
           count(transaction_date) - n_in - n_out AS n_other
    FROM (SELECT user_id, unnest(range(2, 8)) AS month FROM (SELECT DISTINCT user_id FROM history))
    LEFT JOIN history USING (user_id, month)
    GROUP BY user_id, month
),
totals AS (
    SELECT *, unnest(['income', 'expense', 'net']) AS mode, unnest([income, expense, net]) AS total FROM panel
)"""

PANEL = f"{HISTORY},{MONTHLY}"

JULY = f"""{PANEL},
july AS (
    SELECT user_id, mode,
           sum(total) FILTER (month = 7) AS actual,
           sum(total) FILTER (month = 6) AS june,
           sum(total) FILTER (month < 7) * 0.2 AS earlier_average,
           sum(total) FILTER (month > 2) * 0.2 AS recent_average,
           CAST(count(*) FILTER (month < 7 AND n_in + n_out + n_other > 0) AS INTEGER) AS active_months
    FROM totals GROUP BY user_id, mode
)"""

# Expression that parses `line_text` into unquoted CSV fields; null if the quoting is malformed.
CSV_FIELDS = """
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
        lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) END"""

EXPORTS = f"""
export_fields AS (SELECT *, list_transform({CSV_FIELDS}, lambda field: nullif(field, '')) AS f FROM export_lines),
judged AS (
    SELECT *, CASE
        WHEN line_text = '' OR f[1] = 'user_id' THEN 'skipped'
        WHEN f IS NULL OR len(f) <> 7 THEN 'malformed'
        WHEN f[1] IS NULL THEN 'no_user'
        WHEN (regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND TRY_CAST(f[2] AS DATE) >= DATE '0001-01-01') IS NOT TRUE THEN 'bad_date'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]{{1,18}}([.]0)?') THEN 'bad_mcc'
        WHEN NOT regexp_full_match(f[5], '-?[0-9]{{1,16}}([.][0-9]{{1,2}})?') THEN 'bad_amount'
        ELSE 'accepted' END AS verdict
    FROM export_fields
),
loaded AS (
    SELECT line_id, file_name, f[1] AS user_id, TRY_CAST(f[2] AS DATE) AS transaction_date,
           f[3] AS transaction_type, CAST(TRY_CAST(f[4] AS DECIMAL(19, 1)) AS BIGINT) AS mcc_group,
           TRY_CAST(f[5] AS DECIMAL(18, 2)) AS amount, f[6] AS dataset_transaction, f[7] AS dataset_user
    FROM judged WHERE verdict = 'accepted'
)"""

REFRESHED_TYPES = f"""
type_changes AS (
    SELECT f[1] AS type_code, f[2] AS explanation, f[3] AS direction, f[4] AS agent
    FROM (SELECT line_id, {CSV_FIELDS} AS f FROM lookup_lines WHERE file_name = 'types.csv')
    WHERE len(f) = 4 AND NOT list_contains(f, '') AND f[3] IN ('In', 'Out', '-')
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1
),
refreshed_types AS (
    SELECT * FROM type_changes
    UNION ALL SELECT * FROM transaction_types WHERE type_code NOT IN (SELECT type_code FROM type_changes)
)"""
