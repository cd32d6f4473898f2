"""DuckDB SQL that states what the table-folder jobs return.

Each constant is a self-contained query over the input tables registered
as views under their names.  Tests run a job in Spark and the matching
statement in DuckDB and compare the rows; the SQL is written directly
from each job's definition and shares no code with it.
"""

SITE_EDITS = """
  SELECT * FROM wiki_edits WHERE ends_with(server_name, 'wikipedia.org')
"""

HOURLY_EDITOR_COUNTS_SQL = f"""
SELECT year, month, day, hour, editor AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
FROM ({SITE_EDITS}) GROUP BY ALL
"""

HOURLY_LANGUAGE_COUNTS_SQL = f"""
SELECT year, month, day, hour, server_name AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
FROM ({SITE_EDITS}) GROUP BY ALL
"""

HOURLY_PAGE_COUNTS_SQL = f"""
SELECT year, month, day, hour, title AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
FROM ({SITE_EDITS}) GROUP BY ALL
"""

HOURLY_CONTENT_PAGE_COUNTS_SQL = f"""
SELECT year, month, day, hour, title AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
FROM ({SITE_EDITS}) WHERE namespace = 0 GROUP BY ALL
"""

HOURLY_METRICS_SQL = f"""
WITH hours AS (
  SELECT h FROM range(TIMESTAMP '2026-02-28 22:00:00', TIMESTAMP '2026-03-28 00:00:00', INTERVAL 1 HOUR) t(h)
), e AS (
  SELECT DISTINCT ON (nonce) * FROM ({SITE_EDITS})
), agg AS (
  SELECT year, month, day, hour,
         count(*) AS all_edits,
         count(*) FILTER (WHERE minor) AS minor_edits,
         sum(coalesce(length.new, 0) - coalesce(length.old, 0)) AS sum_length
  FROM e GROUP BY ALL
), filled AS (
  SELECT year(h) AS year, month(h) AS month, day(h) AS day, hour(h) AS hour,
         CAST(coalesce(a.all_edits, 0) AS BIGINT) AS all_edits,
         CAST(coalesce(a.minor_edits, 0) AS BIGINT) AS minor_edits,
         CAST(coalesce(a.sum_length, 0) AS BIGINT) AS sum_length
  FROM hours LEFT JOIN agg a
    ON a.year = year(h) AND a.month = month(h) AND a.day = day(h) AND a.hour = hour(h)
)
SELECT year, month, day, hour, 'all_edits' AS name, all_edits AS value FROM filled
UNION ALL SELECT year, month, day, hour, 'minor_edits', minor_edits FROM filled
UNION ALL SELECT year, month, day, hour, 'sum_length', sum_length FROM filled
"""

HOURLY_LEADERS_SQL = f"""
WITH c AS (
  SELECT year, month, day, hour, editor AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
  FROM ({SITE_EDITS}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, hour
                               ORDER BY count DESC, encode(name)) AS rn
  FROM c
)
SELECT year, month, day, hour, name, count FROM r WHERE rn <= 3 AND count >= 2
"""

HOURLY_HOST_LEADERS_SQL = f"""
WITH c AS (
  SELECT year, month, day, hour, server_name AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
  FROM ({SITE_EDITS}) GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, hour
                               ORDER BY count DESC, encode(name)) AS rn
  FROM c
)
SELECT year, month, day, hour, name, count FROM r WHERE rn <= 3 AND count >= 2
"""

SCAN_HOUR_RANGE_SQL = """
SELECT nonce, year, month, day, hour, editor, server_name, title, minor
FROM wiki_edits
WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2026-03-10 06:00:00'
  AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-12 18:00:00'
"""

DIRECT_COUNTS_SQL = f"""
SELECT server_name AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
FROM ({SITE_EDITS}) GROUP BY ALL
"""

ASSIGN_POSITIONS_SQL = f"""
WITH c AS (
  SELECT title AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
  FROM ({SITE_EDITS}) GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(name)) - 1 AS BIGINT) AS position,
       name, count
FROM c
"""

ROLLUP_COUNTS_SQL = """
SELECT id, name, CAST(sum(count) AS BIGINT) AS count FROM partial_rankings GROUP BY ALL
"""

TOTAL_METRICS_SQL = """
SELECT 'final_metrics' AS id, name, CAST(sum(value) AS BIGINT) AS value FROM partial_metrics GROUP BY ALL
"""

DISTINCT_COUNTS_SQL = """
WITH v(id, metric) AS (VALUES
  ('editors_partial_rankings', 'distinct_editors_count'),
  ('idioms_partial_rankings', 'distinct_idioms_count'),
  ('pages_partial_rankings', 'distinct_pages_count'),
  ('content_pages_partial_rankings', 'distinct_content_pages_count'))
SELECT 'final_metrics' AS id, v.metric AS name,
       CAST((SELECT count(DISTINCT name) FROM partial_rankings p WHERE p.id = v.id) AS BIGINT) AS value
FROM v
"""


def final_ranking_sql(partial_id: str, final_id: str) -> str:
    """A complete ranking of one stored hourly view."""
    return f"""
WITH c AS (
  SELECT name, CAST(sum(count) AS BIGINT) AS count
  FROM partial_rankings WHERE id = '{partial_id}' GROUP BY ALL
)
SELECT '{final_id}' AS id,
       CAST(row_number() OVER (ORDER BY count DESC, encode(name)) - 1 AS BIGINT) AS position,
       name, count
FROM c
"""


EDITOR_RANKING_SQL = final_ranking_sql("editors_partial_rankings", "editors_final_ranking")
LANGUAGE_RANKING_SQL = final_ranking_sql("idioms_partial_rankings", "idioms_final_ranking")
PAGE_RANKING_SQL = final_ranking_sql("pages_partial_rankings", "pages_final_ranking")
CONTENT_PAGE_RANKING_SQL = final_ranking_sql("content_pages_partial_rankings", "content_pages_final_ranking")

LOG_ACTION_RANKING_SQL = """
WITH c AS (
  SELECT log_action AS name, CAST(count(DISTINCT nonce) AS BIGINT) AS count
  FROM wiki_logs WHERE ends_with(server_name, 'wikipedia.org') GROUP BY ALL
)
SELECT 'log_actions_final_ranking' AS id,
       CAST(row_number() OVER (ORDER BY count DESC, encode(name)) - 1 AS BIGINT) AS position,
       name, count
FROM c
"""

# Feed lines parsed in SQL: JSON objects only, scalars cast leniently,
# nonce from a non-empty string uuid or the SHA-256 of the line.
FEED_PARSED = """
WITH raw AS (
  SELECT topic, topic_partition, record_offset, arrival_ts, value AS line,
         CASE WHEN json_valid(value) THEN
           CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM feed_records
), f AS (
  SELECT topic, topic_partition, record_offset, arrival_ts, line, j,
    CASE WHEN json_type(j, '$.uuid') = 'VARCHAR' AND j->>'$.uuid' <> ''
         THEN j->>'$.uuid' ELSE sha256(line) END AS nonce,
    TRY_CAST(j->>'$.timestamp' AS BIGINT) AS ts,
    j->>'$.type' AS type,
    TRY_CAST(j->>'$.id' AS BIGINT) AS id,
    TRY_CAST(j->>'$.namespace' AS INTEGER) AS namespace,
    j->>'$.title' AS title, j->>'$.comment' AS comment, j->>'$.user' AS editor,
    TRY_CAST(j->>'$.bot' AS BOOLEAN) AS bot,
    TRY_CAST(j->>'$.minor' AS BOOLEAN) AS minor,
    TRY_CAST(j->>'$.patrolled' AS BOOLEAN) AS patrolled,
    j->>'$.server_url' AS server_url, j->>'$.server_name' AS server_name,
    j->>'$.server_script_path' AS server_script_path, j->>'$.wiki' AS wiki,
    TRY_CAST(j->>'$.length.old' AS BIGINT) AS length_old,
    TRY_CAST(j->>'$.length.new' AS BIGINT) AS length_new,
    TRY_CAST(j->>'$.revision.old' AS BIGINT) AS revision_old,
    TRY_CAST(j->>'$.revision.new' AS BIGINT) AS revision_new,
    coalesce(json_type(j, '$.length'), 'NULL') <> 'NULL' AS has_length,
    coalesce(json_type(j, '$.revision'), 'NULL') <> 'NULL' AS has_revision,
    TRY_CAST(j->>'$.log_id' AS BIGINT) AS log_id,
    j->>'$.log_type' AS log_type, j->>'$.log_action' AS log_action,
    j->>'$.log_action_comment' AS log_action_comment,
    CASE WHEN json_type(j, '$.log_params') IS NOT NULL THEN CAST(json_extract(j, '$.log_params') AS VARCHAR) END
      AS log_params
  FROM raw
), ev AS (
  SELECT *, to_timestamp(ts) AS event_timestamp,
         CAST(year(to_timestamp(ts)) AS INTEGER) AS year, CAST(month(to_timestamp(ts)) AS INTEGER) AS month,
         CAST(day(to_timestamp(ts)) AS INTEGER) AS day, CAST(hour(to_timestamp(ts)) AS INTEGER) AS hour,
         j IS NOT NULL AND ts IS NOT NULL AND type IS NOT NULL AS is_event,
         j IS NOT NULL AND ts IS NOT NULL AND type IS NOT NULL AND (
           (type IN ('edit', 'new') AND id IS NOT NULL AND namespace IS NOT NULL AND title IS NOT NULL
             AND editor IS NOT NULL AND bot IS NOT NULL AND minor IS NOT NULL AND comment IS NOT NULL
             AND server_url IS NOT NULL AND server_name IS NOT NULL AND server_script_path IS NOT NULL
             AND wiki IS NOT NULL AND has_length AND has_revision)
           OR (type = 'log' AND namespace IS NOT NULL AND title IS NOT NULL AND editor IS NOT NULL
             AND bot IS NOT NULL AND comment IS NOT NULL AND server_url IS NOT NULL AND server_name IS NOT NULL
             AND server_script_path IS NOT NULL AND wiki IS NOT NULL AND log_id IS NOT NULL
             AND log_action IS NOT NULL AND log_action_comment IS NOT NULL)
           OR type NOT IN ('edit', 'new', 'log')) AS is_valid
  FROM f
)
"""

ASSIGN_NONCE_SQL = FEED_PARSED + """
SELECT topic, topic_partition, record_offset, nonce FROM ev
"""

PROJECT_CHANGES_SQL = FEED_PARSED + """
SELECT DISTINCT ON (nonce) nonce, year, month, day, hour, event_timestamp, type, line AS content
FROM ev WHERE is_event
"""

PROJECT_EDITS_SQL = FEED_PARSED + """
SELECT DISTINCT ON (nonce) nonce, year, month, day, hour, event_timestamp, id, server_url, server_name,
       server_script_path, wiki, type, namespace, editor, bot, comment, title, minor, patrolled,
       length_old, length_new, revision_old, revision_new
FROM ev WHERE is_valid AND type IN ('edit', 'new')
"""

PROJECT_LOGS_SQL = FEED_PARSED + """
SELECT DISTINCT ON (nonce) nonce, year, month, day, hour, event_timestamp, id, server_url, server_name,
       server_script_path, wiki, type, namespace, editor, bot, comment, title, log_id, log_type,
       log_action, log_params, log_action_comment
FROM ev WHERE is_valid AND type = 'log'
"""

FLATTEN_CHANGES_SQL = FEED_PARSED + """
SELECT DISTINCT ON (nonce) nonce, id, type, namespace AS rc_namespace, title, comment, ts AS timestamp,
       editor, bot, server_url, server_name, server_script_path, wiki, minor, patrolled,
       length_old, length_new, revision_old, revision_new, log_id, log_type, log_action,
       nullif(log_params, 'null') AS log_params, log_action_comment
FROM ev WHERE is_event
"""

ENTITY_PROPERTIES_SQL = FEED_PARSED + """
, e AS (SELECT DISTINCT ON (nonce) * FROM ev WHERE is_event)
SELECT DISTINCT kind, entity_id, property, value, true_as_of_secs FROM (
  SELECT 'user' AS kind, editor AS entity_id, 'is_bot' AS property,
         CASE WHEN bot THEN 'true' WHEN NOT bot THEN 'false' END AS value, ts AS true_as_of_secs FROM e
  UNION ALL SELECT 'page', title, 'rc_namespace', CAST(namespace AS VARCHAR), ts FROM e
  UNION ALL SELECT 'server', wiki, 'server_url', server_url, ts FROM e
  UNION ALL SELECT 'server', wiki, 'server_name', server_name, ts FROM e
  UNION ALL SELECT 'server', wiki, 'server_script_path', server_script_path, ts FROM e
) WHERE entity_id IS NOT NULL AND value IS NOT NULL
"""

ACTIVITY_EDGES_SQL = FEED_PARSED + """
SELECT DISTINCT ON (nonce)
       CASE WHEN type IN ('edit', 'new') THEN 'edit' ELSE type END AS kind,
       editor AS person, title AS page, wiki AS server, coalesce(minor, false) AS minor, nonce,
       ts AS true_as_of_secs
FROM ev
WHERE is_event AND type IN ('edit', 'new', 'log', 'external')
  AND editor IS NOT NULL AND title IS NOT NULL AND wiki IS NOT NULL
"""

TOP_CONTENT_PAGES_SQL = FEED_PARSED + """
, c AS (
  SELECT title, count(DISTINCT nonce) AS n FROM ev
  WHERE is_event AND type IN ('edit', 'new') AND namespace = 0 AND title IS NOT NULL
    AND ends_with(server_name, 'wikipedia.org')
  GROUP BY title
)
SELECT title AS key, CAST(n AS VARCHAR) AS value FROM c ORDER BY n DESC, encode(title) LIMIT 20
"""

# Final metrics from the stored hourly views, as (name, value).
STORED_FINAL_METRICS = """
  SELECT name, CAST(sum(value) AS BIGINT) AS value FROM partial_metrics GROUP BY name
  UNION ALL
  SELECT v.metric, CAST((SELECT count(DISTINCT name) FROM partial_rankings p WHERE p.id = v.id) AS BIGINT)
  FROM (VALUES ('editors_partial_rankings', 'distinct_editors_count'),
               ('idioms_partial_rankings', 'distinct_idioms_count'),
               ('pages_partial_rankings', 'distinct_pages_count'),
               ('content_pages_partial_rankings', 'distinct_content_pages_count')) v(id, metric)
"""

# The newest 30-second arrival interval's two live counters, as (name, value).
LATEST_LIVE_COUNTERS = """
  SELECT unnest(['stream_all_edits', 'stream_minor_edits']) AS name,
         unnest([n_all, n_minor]) AS value
  FROM (
    SELECT CAST(count(*) AS BIGINT) AS n_all,
           CAST(count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN
                  CASE WHEN json_type(value) = 'OBJECT' THEN TRY_CAST(value->>'$.minor' AS BOOLEAN) END END)
                AS BIGINT) AS n_minor
    FROM feed_records
    WHERE floor(epoch(arrival_ts) / 30) = (SELECT max(floor(epoch(arrival_ts) / 30)) FROM feed_records)
  )
"""

STATISTICS_SQL = f"""
SELECT name AS key, CAST(value AS VARCHAR) AS value FROM ({STORED_FINAL_METRICS})
UNION ALL
SELECT name, CAST(value AS VARCHAR) FROM ({LATEST_LIVE_COUNTERS})
"""

EDIT_KIND_SPLIT_SQL = """
WITH t AS (
  SELECT coalesce(sum(value) FILTER (WHERE name = 'all_edits'), 0) AS a,
         coalesce(sum(value) FILTER (WHERE name = 'minor_edits'), 0) AS m
  FROM partial_metrics
)
SELECT 'Major Edits' AS label, CAST(a - m AS BIGINT) AS value FROM t
UNION ALL SELECT 'Minor Edits', CAST(m AS BIGINT) FROM t
"""


def top_hourly_view_sql(partial_id: str, size: int = 20) -> str:
    """(position, key, value) of the first positions of a view's all-time ranking."""
    return f"""
  SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(name)) - 1 AS BIGINT) AS position,
         name AS key, CAST(count AS VARCHAR) AS value
  FROM (SELECT name, sum(count) AS count FROM partial_rankings WHERE id = '{partial_id}' GROUP BY name)
  QUALIFY position < {size}
"""


TOP_N_SQL = f"""
SELECT key, value FROM ({top_hourly_view_sql('content_pages_partial_rankings')})
"""

DASHBOARD_VIEWS_SQL = f"""
SELECT 'statistics' AS endpoint, CAST(NULL AS BIGINT) AS position, key, value FROM ({STATISTICS_SQL})
UNION ALL SELECT 'editors', * FROM ({top_hourly_view_sql('editors_partial_rankings')})
UNION ALL SELECT 'idioms', * FROM ({top_hourly_view_sql('idioms_partial_rankings')})
UNION ALL SELECT 'pages', * FROM ({top_hourly_view_sql('pages_partial_rankings')})
UNION ALL SELECT 'content_pages', * FROM ({top_hourly_view_sql('content_pages_partial_rankings')})
"""

MERGE_COUNT_MAPS_SQL = """
SELECT view, e.key AS name, CAST(sum(e.value) AS BIGINT) AS count
FROM (SELECT view, unnest(map_entries(data)) AS e FROM count_snapshots)
GROUP BY ALL
"""

LEGACY_SUMMARY_FROM_FEED_SQL = """
WITH o AS (
  SELECT CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS j
  FROM feed_records
), r AS (
  SELECT j->>'$.title' AS page, j->>'$.user' AS editor, TRY_CAST(j->>'$.bot' AS BOOLEAN) AS bot,
         coalesce(TRY_CAST(j->>'$.minor' AS BOOLEAN), false) AS minor, j->>'$.server_name' AS server,
         TRY_CAST(j->>'$.timestamp' AS BIGINT) AS ts,
         json_type(j, '$.length') IS NOT NULL AS has_length,
         coalesce(CAST(json_extract(j, '$.length') AS VARCHAR) IN ('null', '{}', '[]', '""', '0', 'false'), true)
           AS empty_length,
         coalesce(TRY_CAST(j->>'$.length.old' AS BIGINT), 0) AS old_side,
         coalesce(TRY_CAST(j->>'$.length.new' AS BIGINT), 0) AS new_side
  FROM o WHERE j IS NOT NULL
), k AS (
  SELECT *, CASE WHEN empty_length THEN -1 ELSE new_side END AS new_length,
            CASE WHEN empty_length THEN -1 ELSE old_side END AS old_length
  FROM r
  WHERE has_length AND page IS NOT NULL AND editor IS NOT NULL AND bot IS NOT NULL
    AND server IS NOT NULL AND ts IS NOT NULL AND ends_with(server, 'wikipedia.org') AND NOT bot
), s AS (
  SELECT count(*) AS all_edits, count(*) FILTER (WHERE minor) AS minor_edits,
         sum(new_length - old_length) FILTER (WHERE new_length <> -1) AS total,
         count(*) FILTER (WHERE new_length <> -1) AS n,
         count(DISTINCT page) AS distinct_pages, count(DISTINCT editor) AS distinct_editors,
         count(DISTINCT server) AS distinct_servers, min(ts) AS origin
  FROM k
)
SELECT unnest(['all_edits', 'minor_edits', 'average_size', 'distinct_pages', 'distinct_editors',
               'distinct_servers', 'origin']) AS field,
       unnest([CAST(all_edits AS BIGINT), CAST(minor_edits AS BIGINT),
               CAST(CASE WHEN n > 0 THEN floor(total / n) END AS BIGINT),
               CAST(distinct_pages AS BIGINT), CAST(distinct_editors AS BIGINT),
               CAST(distinct_servers AS BIGINT), CAST(origin AS BIGINT)]) AS count
FROM s
"""

BACKFILL_MASTER_SQL = FEED_PARSED + """
SELECT 'changes' AS "table", CAST(count(DISTINCT nonce) AS BIGINT) AS "rows" FROM ev WHERE is_valid
UNION ALL SELECT 'edits', CAST(count(DISTINCT nonce) AS BIGINT) FROM ev WHERE is_valid AND type IN ('edit', 'new')
UNION ALL SELECT 'logs', CAST(count(DISTINCT nonce) AS BIGINT) FROM ev WHERE is_valid AND type = 'log'
UNION ALL SELECT 'rejects', CAST(count(DISTINCT line) AS BIGINT) FROM ev WHERE NOT is_valid
"""

# Accepted feed edits in the stored edits layout, one row per nonce.
FEED_EDITS = """
, fe AS (
  SELECT DISTINCT ON (nonce) nonce, year, month, day, hour, event_timestamp, id, server_url, server_name,
         server_script_path, wiki, type, namespace, editor, bot, comment, title, minor, patrolled,
         {'old': length_old, 'new': length_new} AS length, {'old': revision_old, 'new': revision_new} AS revision
  FROM ev WHERE is_valid AND type IN ('edit', 'new')
), we AS (
  SELECT DISTINCT ON (nonce) nonce, year, month, day, hour, event_timestamp, id, server_url, server_name,
         server_script_path, wiki, type, namespace, editor, bot, comment, title, minor, patrolled,
         length, revision
  FROM wiki_edits
), late AS (
  SELECT * FROM fe WHERE nonce NOT IN (SELECT nonce FROM we)
), merged AS (
  SELECT * FROM we UNION ALL SELECT * FROM late
)
"""

MERGE_INTO_MASTER_SQL = FEED_PARSED + FEED_EDITS + """
SELECT * FROM merged
"""


def hourly_views_sql(edits: str, hours: str) -> str:
    """The five hourly views of the ``edits`` relation for the hours of the ``hours`` relation (column h)."""
    return f"""
  WITH hrs AS (SELECT h, year(h) AS y, month(h) AS mo, day(h) AS d, hour(h) AS hh FROM ({hours})),
  e AS (
    SELECT DISTINCT ON (nonce) * FROM ({edits}) x
    WHERE ends_with(server_name, 'wikipedia.org')
      AND make_timestamp(year, month, day, hour, 0, 0) IN (SELECT h FROM hrs)
  ),
  agg AS (
    SELECT year, month, day, hour, count(*) AS a, count(*) FILTER (WHERE minor) AS m,
           sum(coalesce(length.new, 0) - coalesce(length.old, 0)) AS s
    FROM e GROUP BY ALL
  ),
  filled AS (
    SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(d AS INTEGER) AS day,
           CAST(hh AS INTEGER) AS hour,
           CAST(coalesce(a, 0) AS BIGINT) AS a, CAST(coalesce(m, 0) AS BIGINT) AS m,
           CAST(coalesce(s, 0) AS BIGINT) AS s
    FROM hrs LEFT JOIN agg ON agg.year = y AND agg.month = mo AND agg.day = d AND agg.hour = hh
  )
  SELECT 'editors_partial_rankings' AS id, year, month, day, hour, editor AS name, CAST(count(*) AS BIGINT) AS value
  FROM e GROUP BY ALL
  UNION ALL SELECT 'idioms_partial_rankings', year, month, day, hour, server_name, CAST(count(*) AS BIGINT)
  FROM e GROUP BY ALL
  UNION ALL SELECT 'pages_partial_rankings', year, month, day, hour, title, CAST(count(*) AS BIGINT)
  FROM e GROUP BY ALL
  UNION ALL SELECT 'content_pages_partial_rankings', year, month, day, hour, title, CAST(count(*) AS BIGINT)
  FROM e WHERE namespace = 0 GROUP BY ALL
  UNION ALL SELECT 'partial_metrics', year, month, day, hour, 'all_edits', a FROM filled
  UNION ALL SELECT 'partial_metrics', year, month, day, hour, 'minor_edits', m FROM filled
  UNION ALL SELECT 'partial_metrics', year, month, day, hour, 'sum_length', s FROM filled
"""


def _hour_range(start: str, stop: str) -> str:
    return f"SELECT h FROM range(TIMESTAMP '{start}', TIMESTAMP '{stop}', INTERVAL 1 HOUR) t(h)"


REFRESH_HOURLY_SQL = hourly_views_sql("SELECT * FROM wiki_edits", _hour_range("2026-03-01 00:00:00", "2026-03-28 00:00:00"))

REFRESH_RESUME_SQL = f"""
WITH ids(id) AS (VALUES ('editors_partial_rankings'), ('idioms_partial_rankings'), ('pages_partial_rankings'),
                        ('content_pages_partial_rankings'), ('partial_metrics')),
st AS (
  SELECT id, max(make_timestamp(year, month, day, hour, 0, 0)) + INTERVAL 1 HOUR AS s
  FROM view_status GROUP BY id
),
earliest AS (SELECT min(make_timestamp(year, month, day, hour, 0, 0)) AS e FROM wiki_edits),
starts AS (SELECT ids.id, coalesce(st.s, earliest.e) AS s FROM ids LEFT JOIN st USING (id), earliest),
v AS ({hourly_views_sql(
    "SELECT * FROM wiki_edits",
    "SELECT h FROM range((SELECT min(s) FROM starts), TIMESTAMP '2026-03-02 00:00:00', INTERVAL 1 HOUR) t(h)")})
SELECT v.* FROM v JOIN starts ON v.id = starts.id
WHERE make_timestamp(v.year, v.month, v.day, v.hour, 0, 0) >= starts.s
  AND make_timestamp(v.year, v.month, v.day, v.hour, 0, 0) < TIMESTAMP '2026-03-02 00:00:00'
"""


def final_views_sql(hourly: str) -> str:
    """Final rankings and metrics from an hourly relation ``(id, year..hour, name, value)``."""
    return f"""
  WITH hv AS ({hourly}),
  tot AS (
    SELECT replace(id, '_partial_rankings', '_final_ranking') AS id, name, sum(value) AS value
    FROM hv WHERE id <> 'partial_metrics' GROUP BY ALL
  ),
  ranked AS (
    SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY value DESC, encode(name)) - 1 AS BIGINT) AS position,
           name, CAST(value AS BIGINT) AS value
    FROM tot
  ),
  v(pid, metric) AS (VALUES ('editors_partial_rankings', 'distinct_editors_count'),
                            ('idioms_partial_rankings', 'distinct_idioms_count'),
                            ('pages_partial_rankings', 'distinct_pages_count'),
                            ('content_pages_partial_rankings', 'distinct_content_pages_count'))
  SELECT * FROM ranked
  UNION ALL
  SELECT 'final_metrics', CAST(NULL AS BIGINT), name, CAST(sum(value) AS BIGINT)
  FROM hv WHERE id = 'partial_metrics' GROUP BY name
  UNION ALL
  SELECT 'final_metrics', CAST(NULL AS BIGINT), v.metric,
         CAST((SELECT count(DISTINCT name) FROM hv WHERE hv.id = v.pid) AS BIGINT)
  FROM v
"""


STORED_HOURLY = """
  SELECT id, year, month, day, hour, name, count AS value FROM partial_rankings
  UNION ALL SELECT 'partial_metrics', year, month, day, hour, name, value FROM partial_metrics
"""

REFRESH_FINAL_SQL = final_views_sql(STORED_HOURLY)

BATCH_CYCLE_SQL = final_views_sql(
    STORED_HOURLY + " UNION ALL SELECT * FROM ("
    + hourly_views_sql("SELECT * FROM wiki_edits", _hour_range("2026-03-01 00:00:00", "2026-03-28 00:00:00"))
    + ")"
)

LATE_DATA_REPAIR_SQL = FEED_PARSED + FEED_EDITS + f"""
, repaired AS (
  SELECT DISTINCT make_timestamp(year, month, day, hour, 0, 0) AS h FROM late
  WHERE make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-28 00:00:00'
)
SELECT * FROM ({hourly_views_sql("SELECT * FROM merged", "SELECT h FROM repaired")})
"""

STREAM_TO_MASTER_SQL = BACKFILL_MASTER_SQL

KAFKA_CHANGES_SQL = FEED_PARSED + """
SELECT topic, topic_partition, record_offset, "key", nonce, type,
       CASE WHEN ts IS NOT NULL THEN event_timestamp END AS event_timestamp
FROM ev JOIN (SELECT topic, topic_partition, record_offset, "key" FROM feed_records)
  USING (topic, topic_partition, record_offset)
"""

LINE_STREAM_CHANGES_SQL = FEED_PARSED + """
SELECT line, nonce, type, event_timestamp FROM ev
"""

ARCHIVE_STREAM_SQL = """
SELECT value AS line FROM feed_records
"""

# Per 30-second arrival interval: all records and those whose line has minor true.
INTERVAL_COUNTS = """
  SELECT to_timestamp(floor(epoch(arrival_ts) / 30) * 30) AS window_start,
         to_timestamp(floor(epoch(arrival_ts) / 30) * 30 + 30) AS window_end,
         CAST(count(*) AS BIGINT) AS n_all,
         CAST(count(*) FILTER (WHERE CASE WHEN json_valid(value) THEN
                CASE WHEN json_type(value) = 'OBJECT' THEN TRY_CAST(value->>'$.minor' AS BOOLEAN) END END)
              AS BIGINT) AS n_minor
  FROM feed_records GROUP BY 1, 2
"""

STREAM_COUNTERS_SQL = f"""
SELECT window_start, window_end, 'stream_all_edits' AS name, n_all AS value FROM ({INTERVAL_COUNTS})
UNION ALL SELECT window_start, window_end, 'stream_minor_edits', n_minor FROM ({INTERVAL_COUNTS})
"""

LEGACY_STREAM_COUNTERS_SQL = f"""
SELECT window_start, window_end, 'stream_all_edits' AS name, n_all AS value FROM ({INTERVAL_COUNTS})
UNION ALL SELECT window_start, window_end, 'stream_minor_edits', n_minor FROM ({INTERVAL_COUNTS}) WHERE n_minor > 0
"""

SPEED_LAYER_SQL = f"""
WITH c AS ({INTERVAL_COUNTS}), newest AS (SELECT * FROM c ORDER BY window_end DESC LIMIT 1)
SELECT 'final_metrics' AS id, 'stream_all_edits' AS name, n_all AS value, window_end AS as_of FROM newest
UNION ALL SELECT 'final_metrics', 'stream_minor_edits', n_minor, window_end FROM newest
"""


COMPARE_DIRECT_AND_ROLLED_UP_SQL = f"""
WITH direct AS (SELECT server_name AS name, count(DISTINCT nonce) AS n FROM ({SITE_EDITS}) GROUP BY ALL),
stored AS (SELECT name, sum(count) AS n FROM stored_host_hours GROUP BY ALL),
both_sides AS (
  SELECT name, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_count, CAST(coalesce(s.n, 0) AS BIGINT) AS rolled_up_count
  FROM direct d FULL JOIN stored s USING (name))
SELECT *, rolled_up_count - direct_count AS difference, rolled_up_count <> direct_count AS differs FROM both_sides
"""

MERGE_DOUBLE_IMPORTS_SQL = """
SELECT min(nonce) AS nonce, * EXCLUDE (nonce), count(DISTINCT nonce) AS copies FROM wiki_edits GROUP BY ALL
"""

TRENDING_PAGES_SQL = f"""
WITH daily AS (
  SELECT make_date(year, month, day) AS day, title, count(DISTINCT nonce) AS edits
  FROM ({SITE_EDITS}) WHERE namespace = 0 GROUP BY ALL),
compared AS (
  SELECT a.day, a.title, a.edits, CAST(coalesce(sum(b.edits), 0) AS BIGINT) AS previous_edits
  FROM daily a LEFT JOIN daily b ON a.title = b.title AND b.day BETWEEN a.day - 7 AND a.day - 1
  WHERE a.day BETWEEN DATE '2026-03-08' AND DATE '2026-03-27' GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * edits - previous_edits DESC, title) - 1 AS position
  FROM compared WHERE 7 * edits > previous_edits)
SELECT day, position, title, edits, previous_edits FROM ranked WHERE position < 20
"""

EDITOR_SESSIONS_SQL = """
WITH actions AS (
  SELECT DISTINCT nonce, editor, event_timestamp AS moment, true AS is_edit, server_name, title FROM wiki_edits
  UNION ALL SELECT DISTINCT nonce, editor, event_timestamp, false, server_name, title FROM wiki_logs),
gaps AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY editor ORDER BY moment) > INTERVAL 60 MINUTE, true) AS starts FROM actions),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY editor ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT editor, min(moment) AS session_start, max(moment) AS session_end, count(*) FILTER (is_edit) AS edits,
  count(*) FILTER (NOT is_edit) AS log_actions, count(DISTINCT (server_name, title)) FILTER (is_edit) AS pages
FROM numbered GROUP BY editor, session
"""

REFRESH_VIEW_SQL = f"""
WITH counts AS (
  SELECT replace(id, 'partial_rankings', 'final_ranking') AS id, name, count FROM partial_rankings
  UNION ALL
  SELECT 'pages_final_ranking', title, count(DISTINCT nonce) FROM ({SITE_EDITS})
  WHERE make_date(year, month, day) BETWEEN DATE '2026-03-01' AND DATE '2026-03-27' GROUP BY title),
totals AS (SELECT id, name, CAST(sum(count) AS BIGINT) AS value FROM counts GROUP BY ALL)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY value DESC, name) - 1 AS position, name, value FROM totals
"""

# All feed records have arrived before the last cycle, so the views hold every event.
DAILY_CYCLES_SQL = FEED_PARSED + FEED_EDITS + f"""
SELECT * FROM ({final_views_sql(
    "SELECT * FROM (" + STORED_HOURLY + ") WHERE make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-01 00:00:00'"
    + " UNION ALL SELECT * FROM (" + hourly_views_sql("SELECT * FROM merged", _hour_range("2026-03-01 00:00:00", "2026-04-01 00:00:00")) + ")")})
"""

IMPORT_BACKLOG_SQL = FEED_PARSED.replace("feed_records", "backlog_records") + FEED_EDITS + f"""
, touched AS (SELECT DISTINCT make_timestamp(year, month, day, hour, 0, 0) AS h FROM late),
stored AS (
  SELECT * FROM ({STORED_HOURLY}) WHERE make_timestamp(year, month, day, hour, 0, 0) IN (SELECT h FROM touched)
)
SELECT * FROM ({hourly_views_sql("SELECT * FROM merged", "SELECT h FROM touched WHERE h >= TIMESTAMP '2026-03-01 00:00:00'")})
UNION ALL
SELECT id, year, month, day, hour, name, CAST(sum(value) AS BIGINT) FROM (
  SELECT * FROM stored WHERE make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-03-01 00:00:00'
  UNION ALL
  SELECT * FROM ({hourly_views_sql("SELECT * FROM late", "SELECT h FROM touched WHERE h < TIMESTAMP '2026-03-01 00:00:00'")})
) GROUP BY ALL
"""

_RELATED = """
WITH e AS (
  SELECT DISTINCT title, editor FROM wiki_edits WHERE NOT bot AND namespace = 0 AND ends_with(server_name, 'wikipedia.org')
), n AS (SELECT title, count(*) AS people FROM e GROUP BY title),
p AS (
  SELECT a.title, b.title AS related_title, count(*) AS shared_editors
  FROM e a JOIN e b ON a.editor = b.editor AND a.title <> b.title GROUP BY ALL HAVING count(*) >= 2
), s AS (
  SELECT p.title, related_title, shared_editors, shared_editors / (x.people + y.people - shared_editors) AS similarity
  FROM p JOIN n x ON x.title = p.title JOIN n y ON y.title = related_title
), r AS (
  SELECT title, related_title, CAST(shared_editors AS BIGINT) AS shared_editors, CAST(similarity AS DOUBLE) AS similarity FROM s
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY similarity DESC, encode(related_title)) <= 10
)
"""

RELATED_PAGES_SQL = _RELATED + "SELECT * FROM r"

SUGGEST_PAGES_SQL = _RELATED + """
, c AS (
  SELECT e.editor, related_title AS title, count(*) AS support, max(similarity) AS similarity
  FROM e JOIN r USING (title) GROUP BY ALL
), k AS (
  SELECT editor, row_number() OVER (PARTITION BY editor ORDER BY support DESC, similarity DESC, encode(title)) - 1 AS position, title, support, similarity
  FROM c ANTI JOIN e USING (editor, title)
)
SELECT * FROM k WHERE position < 10
"""

LIVE_TOP_PAGES_SQL = FEED_PARSED + """
, w AS (
  SELECT CAST(floor(epoch(arrival_ts) / 600) AS BIGINT) - k AS first, title, nonce
  FROM ev, range(6) t(k) WHERE is_valid AND type IN ('edit', 'new') AND namespace = 0 AND ends_with(server_name, 'wikipedia.org')
), c AS (SELECT first, title, count(DISTINCT nonce) AS count FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY first ORDER BY count DESC, encode(title)) - 1 AS position FROM c)
SELECT to_timestamp(first * 600) AS window_start, to_timestamp(first * 600 + 3600) AS window_end, position, title, count FROM r WHERE position < 10
"""

ACTIVE_EDITORS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (nonce) nonce, editor, server_name, make_date(year, month, day) AS on_day
  FROM wiki_edits WHERE NOT bot AND namespace = 0 AND ends_with(server_name, 'wikipedia.org')
), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-14', DATE '2026-03-28', INTERVAL 1 DAY) t(d)),
x AS (SELECT editor, server_name, on_day FROM e UNION ALL SELECT editor, '*', on_day FROM e),
w AS (
  SELECT day, server_name, editor, count(*) FILTER (day - on_day BETWEEN 0 AND 6) AS n, count(*) FILTER (day - on_day BETWEEN 7 AND 13) AS before
  FROM x, days GROUP BY ALL
)
SELECT day, server_name, count(*) FILTER (n >= 5) AS active_editors, count(*) FILTER (n >= 100) AS very_active_editors,
       count(*) FILTER (n >= 5 AND before >= 5) AS returning_editors
FROM w GROUP BY ALL HAVING active_editors > 0 OR server_name = '*'
"""

CAPTURE_GAPS_SQL = """
WITH ev AS (
  SELECT 'edit' AS kind, nonce, server_name, make_timestamp(year, month, day, hour, 0, 0) AS h FROM wiki_edits
  UNION SELECT 'log', nonce, server_name, make_timestamp(year, month, day, hour, 0, 0) FROM wiki_logs
), x AS (SELECT server_name, h FROM ev UNION ALL SELECT '*', h FROM ev),
hours AS (SELECT h FROM range(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-28', INTERVAL 1 HOUR) t(h)),
c AS (
  SELECT s.server_name, hours.h, count(x.h) AS n
  FROM (SELECT DISTINCT server_name FROM x) s CROSS JOIN hours LEFT JOIN x ON x.server_name = s.server_name AND x.h = hours.h GROUP BY ALL
), m AS (SELECT *, median(n) OVER (PARTITION BY server_name, hour(h)) AS expected FROM c),
r AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY server_name ORDER BY h) AS run
  FROM m WHERE expected >= 10 AND n * 10 < expected
)
SELECT server_name, min(h) AS gap_start, max(h) + INTERVAL 1 HOUR AS gap_stop, CAST(sum(n) AS BIGINT) AS events, CAST(sum(expected) AS BIGINT) AS expected_events
FROM r GROUP BY server_name, run
"""
