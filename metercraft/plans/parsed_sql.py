"""DuckDB SQL that restates the line rules independently, for testing the Spark jobs.

Each constant is a chain of common table expressions over the input tables
registered as views under their own names. Queries in the plan modules append
their own final ``SELECT`` to one of these chains.
"""

# Distinct messages, parsed: `rows` keeps one row per message_id with its parse outcome,
# `events` holds the parsed ones, `rejects` the others with their cause.
PARSED_MESSAGES_CTE = r"""
WITH msg AS (
    SELECT message_id,
           any_value(line) AS line,
           any_value(message_time AT TIME ZONE 'UTC') AS message_time,
           any_value(publish_time AT TIME ZONE 'UTC') AS publish_time
    FROM usage_lines
    GROUP BY message_id
),
pieces AS (
    SELECT *, string_split(line, ',') AS p, len(string_split(line, ',')) AS n FROM msg
),
ts AS (
    SELECT *,
           CASE WHEN n >= 7 THEN regexp_replace(p[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS ts_text
    FROM pieces
),
rows AS (
    SELECT *,
           CASE WHEN n >= 7 AND regexp_full_match(ts_text, '[+-]?[0-9]+')
                THEN try_cast(ts_text AS BIGINT) END AS timestamp_ms
    FROM ts
),
rejects AS (
    SELECT message_id, line, message_time,
           CASE WHEN n < 7 THEN 'too_few_fields' ELSE 'bad_timestamp' END AS reason
    FROM rows WHERE timestamp_ms IS NULL
),
events AS (
    SELECT message_id, message_time, publish_time,
           regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id,
           regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS event_name,
           regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS workflow_name,
           regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_name,
           regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS subscription_id,
           regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS correlation_id,
           timestamp_ms
    FROM rows WHERE timestamp_ms IS NOT NULL
),
timed AS (
    SELECT *, make_timestamp(timestamp_ms * 1000) AS event_time
    FROM events
    WHERE timestamp_ms BETWEEN -62135596800000 AND 253402300799999
),
billable AS (
    SELECT * FROM timed
    WHERE event_name IN (SELECT event_name FROM event_catalog WHERE billable)
),
windowed AS (
    SELECT *,
           make_timestamp((timestamp_ms - ((timestamp_ms % 600000) + 600000) % 600000) * 1000) AS window_start,
           make_timestamp((timestamp_ms - ((timestamp_ms % 600000) + 600000) % 600000 + 600000) * 1000) AS window_end
    FROM billable
)
"""

# The 10-minute bill columns over a relation `src` with window_start, window_end,
# the three key columns and id.
WINDOW_BILL_SELECT = r"""
SELECT window_start, window_end,
       strftime(window_start, '%m-%Y') AS billing_cycle,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') AS billing_cycle_id,
       strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') || ','
           || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
       subscription_id, event_name, workflow_name,
       count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS cost,
       string_agg(id, ',' ORDER BY id) AS ids
FROM src
GROUP BY window_start, window_end, subscription_id, event_name, workflow_name
"""

# Events accepted into the live ledger: message time before window end plus 10 minutes.
ACCEPTED_CTE = r""",
accepted AS (
    SELECT * FROM windowed WHERE message_time < window_end + INTERVAL 10 MINUTE
)
"""
