"""Reference SQL (DuckDB dialect) for queries whose result SQL states
exactly, over the tables registered as views under their own names.

These are independent formulations used to test the Spark jobs: per-user
windows instead of bucketed scans, correlated ``EXISTS`` instead of range
joins, and a recursive CTE for the anchored merge.
"""

# Raw export rows typed as the cleaning job types them, with the first
# validation rule each row fails ('valid' when none).
_TYPED_EXPORT = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(user_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(user_id, ' ') AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(origin_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(origin_id, ' ') AS INTEGER) END AS oid,
    CASE WHEN regexp_full_match(dest_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(dest_id, ' ') AS INTEGER) END AS did,
    CASE WHEN regexp_full_match(trim(start_text, ' '), '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?')
          AND CAST(regexp_extract(trim(start_text, ' '), ' ([0-9]{1,2}):', 1) AS INTEGER) < 24
          AND CAST(regexp_extract(trim(start_text, ' '), ':([0-9]{2})', 1) AS INTEGER) < 60
          AND COALESCE(TRY_CAST(regexp_extract(trim(start_text, ' '), ':[0-9]{2}:([0-9]{2})', 1) AS INTEGER), 0) < 60
      THEN TRY_CAST(printf('%s-%s-%s %s:%s:%s',
          regexp_extract(trim(start_text, ' '), '/([0-9]{4}) ', 1),
          lpad(regexp_extract(trim(start_text, ' '), '^[0-9]{1,2}/([0-9]{1,2})/', 1), 2, '0'),
          lpad(regexp_extract(trim(start_text, ' '), '^([0-9]{1,2})/', 1), 2, '0'),
          lpad(regexp_extract(trim(start_text, ' '), ' ([0-9]{1,2}):', 1), 2, '0'),
          regexp_extract(trim(start_text, ' '), ':([0-9]{2})', 1),
          COALESCE(NULLIF(regexp_extract(trim(start_text, ' '), ':[0-9]{2}:([0-9]{2})', 1), ''), '00')) AS TIMESTAMP)
    END AS sts,
    CASE WHEN regexp_full_match(duration_text, '[0-9]{1,2}H [0-9]{1,2}MIN [0-9]{1,2}SEG')
      THEN CAST(regexp_extract(duration_text, '^([0-9]+)H', 1) AS BIGINT) * 3600
         + CAST(regexp_extract(duration_text, ' ([0-9]+)MIN', 1) AS BIGINT) * 60
         + CAST(regexp_extract(duration_text, ' ([0-9]+)SEG', 1) AS BIGINT)
    END AS secs
  FROM trip_export
),
ruled AS (
  SELECT *,
    CASE
      WHEN user_id IS NULL OR user_id = '' OR start_text IS NULL OR start_text = '' OR origin_id IS NULL
        OR origin_id = '' OR dest_id IS NULL OR dest_id = '' OR duration_text IS NULL OR duration_text = '' THEN 'missing'
      WHEN uid IS NULL THEN 'bad_user_id'
      WHEN sts IS NULL THEN 'bad_start'
      WHEN oid IS NULL THEN 'bad_origin_id'
      WHEN did IS NULL THEN 'bad_dest_id'
      WHEN secs IS NULL THEN 'bad_duration'
      ELSE 'valid'
    END AS rule
  FROM typed
),
valid AS (
  SELECT period, uid AS user_id, sts AS start_ts, oid AS origin_id, did AS dest_id, secs AS duration_seconds,
         sts + to_seconds(secs) AS end_ts, duration_text, start_text
  FROM ruled WHERE rule = 'valid'
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, start_ts
      ORDER BY duration_seconds ASC NULLS LAST, origin_id ASC NULLS LAST, dest_id ASC NULLS LAST, period ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY user_id, start_ts) AS n
  FROM valid
),
resolved AS (
  SELECT period, user_id, start_ts, origin_id, dest_id, duration_seconds, end_ts FROM ranked WHERE rn = least(n, 2)
)
"""

# Islands of one user's trips by a per-user running maximum of the end.
_ISLANDS_OF = r"""
{name}_prior AS (
  SELECT *, max(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM {source}
),
{name}_num AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR start_ts > prior_end THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM {name}_prior
)
"""


def _islands_of(source: str, name: str) -> str:
    return _ISLANDS_OF.format(source=source, name=name)


VALIDATION_REPORT_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + r""",
rules(rule, ord) AS (VALUES ('missing', 0), ('bad_user_id', 1), ('bad_start', 2), ('bad_origin_id', 3),
                            ('bad_dest_id', 4), ('bad_duration', 5), ('valid', 6))
SELECT r.rule, CAST(count(x.rule) AS BIGINT) AS row_count
FROM rules r LEFT JOIN ruled x ON x.rule = r.rule
GROUP BY r.rule, r.ord ORDER BY r.ord
"""
)

REJECTED_EXPORT_ROWS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT period, user_id, start_text, origin_id, origin_name, dest_id, dest_name, duration_text, created_at, rule
FROM ruled WHERE rule <> 'valid'
"""
)

EXPORT_TO_TRIPS_SQL = "WITH " + _TYPED_EXPORT + " SELECT period, user_id, start_ts, origin_id, dest_id, end_ts FROM valid"

TRIP_END_TIMES_SQL = "WITH " + _TYPED_EXPORT + " SELECT user_id, start_ts, duration_seconds, end_ts FROM valid"

PERIOD_START_MISMATCH_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT period, user_id, start_ts, strftime(start_ts, '%Y%m') AS start_period FROM valid
WHERE period IS DISTINCT FROM strftime(start_ts, '%Y%m')
"""
)

DUPLICATE_KEYS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT user_id, start_ts, count(*) AS row_count FROM valid GROUP BY user_id, start_ts HAVING count(*) > 1
"""
)

UNIQUE_KEY_TRIPS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT period, user_id, start_ts, origin_id, dest_id, duration_seconds FROM ranked WHERE n = 1
"""
)

DUPLICATE_KEY_TRIPS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT period, user_id, start_ts, origin_id, dest_id, duration_seconds FROM ranked WHERE n > 1
"""
)

DISTINCT_TRIP_USERS_SQL = (
    "WITH " + _TYPED_EXPORT + " SELECT user_id, count(*) AS valid_rows FROM valid GROUP BY user_id"
)

SECOND_ROW_PER_KEY_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + " SELECT period, user_id, start_ts, origin_id, dest_id, duration_seconds FROM ranked WHERE rn = 2"
)

RESOLVE_DUPLICATES_SQL = "WITH " + _TYPED_EXPORT + " SELECT * FROM resolved"

START_SPELLING_COLLISIONS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + """
SELECT user_id, start_ts, count(DISTINCT start_text) AS spellings, count(*) AS row_count
FROM valid GROUP BY user_id, start_ts HAVING count(DISTINCT start_text) >= 2
"""
)

EXACT_DUPLICATE_ROWS_SQL = """
SELECT period, user_id, start_text, origin_id, origin_name, dest_id, dest_name, duration_text, created_at,
       count(*) AS copies
FROM trip_export
GROUP BY ALL HAVING count(*) > 1
"""

CLEAN_TRIPS_SQL = (
    "WITH "
    + _TYPED_EXPORT
    + ","
    + _islands_of("resolved", "r")
    + """
SELECT first(period ORDER BY start_ts) AS period, user_id, min(start_ts) AS start_ts,
       first(origin_id ORDER BY start_ts) AS origin_id,
       first(dest_id ORDER BY end_ts DESC, start_ts DESC) AS dest_id, max(end_ts) AS end_ts
FROM r_num GROUP BY user_id, island
"""
)

MERGE_TRANSITIVE_SQL = (
    "WITH "
    + _islands_of("trip_log", "t")
    + """
SELECT first(period ORDER BY start_ts) AS period, user_id, min(start_ts) AS start_ts,
       first(origin_id ORDER BY start_ts) AS origin_id, first(origin_name ORDER BY start_ts) AS origin_name,
       first(dest_id ORDER BY end_ts DESC, start_ts DESC) AS dest_id,
       first(dest_name ORDER BY end_ts DESC, start_ts DESC) AS dest_name, max(end_ts) AS end_ts
FROM t_num GROUP BY user_id, island
"""
)

OVERLAP_ISLANDS_SQL = (
    "WITH "
    + _islands_of("trip_log", "t")
    + """
SELECT user_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS trips,
       CAST(epoch(max(end_ts)) - epoch(min(start_ts)) AS BIGINT) AS span_seconds
FROM t_num GROUP BY user_id, island
"""
)

BUSY_TIME_PER_USER_SQL = (
    "WITH "
    + _islands_of("trip_log", "t")
    + r""",
isl AS (SELECT user_id, count(*) AS trips, CAST(epoch(max(end_ts)) - epoch(min(start_ts)) AS BIGINT) AS span
        FROM t_num GROUP BY user_id, island)
SELECT user_id, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(span) AS BIGINT) AS busy_seconds, count(*) AS islands
FROM isl GROUP BY user_id
"""
)

ISLAND_SIZE_HISTOGRAM_SQL = (
    "WITH "
    + _islands_of("trip_log", "t")
    + """,
isl AS (SELECT count(*) AS trips FROM t_num GROUP BY user_id, island)
SELECT trips, count(*) AS islands FROM isl GROUP BY trips
"""
)

REPAIR_STORED_OVERLAPS_SQL = (
    "WITH "
    + _islands_of("stored_trips", "s")
    + """
SELECT first(period ORDER BY start_ts) AS period, user_id, min(start_ts) AS start_ts,
       first(origin_id ORDER BY start_ts) AS origin_id,
       first(dest_id ORDER BY end_ts DESC, start_ts DESC) AS dest_id, max(end_ts) AS end_ts, count(*) AS merged
FROM s_num GROUP BY user_id, island
"""
)

OVERLAP_PAIRS_SQL = """
SELECT a.user_id, a.start_ts AS a_start, a.end_ts AS a_end, b.start_ts AS b_start, b.end_ts AS b_end
FROM trip_log a JOIN trip_log b ON a.user_id = b.user_id AND a.start_ts < b.start_ts AND b.start_ts <= a.end_ts
"""

STORED_OVERLAP_AUDIT_SQL = OVERLAP_PAIRS_SQL.replace("trip_log", "stored_trips")

OVERLAP_COUNTS_SQL = """
SELECT a.user_id, a.start_ts, a.end_ts,
  (SELECT count(*) FROM trip_log b WHERE b.user_id = a.user_id AND b.start_ts > a.start_ts AND b.start_ts <= a.end_ts) AS overlaps
FROM trip_log a
"""

EXTENDED_END_SQL = """
SELECT a.user_id, a.start_ts, a.end_ts,
  greatest(a.end_ts, (SELECT max(b.end_ts) FROM trip_log b
                      WHERE b.user_id = a.user_id AND b.start_ts > a.start_ts AND b.start_ts <= a.end_ts)) AS extended_end
FROM trip_log a
"""

FIRST_OVERLAP_SQL = """
WITH nxt AS (
  SELECT user_id, start_ts, end_ts,
    lead(start_ts) OVER w AS ns, lead(end_ts) OVER w AS ne, lead(dest_id) OVER w AS nd
  FROM trip_log WINDOW w AS (PARTITION BY user_id ORDER BY start_ts)
)
SELECT user_id, start_ts, end_ts,
  CASE WHEN ns <= end_ts THEN ns END AS next_start,
  CASE WHEN ns <= end_ts THEN ne END AS next_end,
  CASE WHEN ns <= end_ts THEN nd END AS next_dest_id
FROM nxt
"""

DROP_COVERED_TRIPS_SQL = """
SELECT * FROM trip_log t WHERE NOT EXISTS (
  SELECT 1 FROM stored_trips s WHERE s.user_id = t.user_id AND s.start_ts < t.start_ts AND t.start_ts <= s.end_ts)
"""

START_CONFLICTS_SQL = """
SELECT * FROM trip_arrivals a WHERE a.user_id IS NOT NULL AND a.start_ts IS NOT NULL AND EXISTS (
  SELECT 1 FROM stored_trips s WHERE s.user_id = a.user_id AND s.start_ts <= a.start_ts AND a.start_ts <= s.end_ts)
"""

BATCH_SELF_CONFLICTS_SQL = """
SELECT a.arrival, a.user_id, a.start_ts, min(b.arrival) AS first_conflict, count(*) AS conflicts
FROM trip_arrivals a JOIN trip_arrivals b
  ON a.user_id = b.user_id AND b.arrival < a.arrival AND b.start_ts <= a.start_ts AND a.start_ts <= b.end_ts
WHERE a.start_ts IS NOT NULL
GROUP BY a.arrival, a.user_id, a.start_ts
"""

NULL_VIOLATIONS_SQL = """
SELECT arrival, column_name FROM (
  SELECT arrival, 'user_id' AS column_name FROM trip_arrivals WHERE user_id IS NULL
  UNION ALL SELECT arrival, 'start_ts' FROM trip_arrivals WHERE start_ts IS NULL
  UNION ALL SELECT arrival, 'origin_id' FROM trip_arrivals WHERE origin_id IS NULL
  UNION ALL SELECT arrival, 'dest_id' FROM trip_arrivals WHERE dest_id IS NULL
  UNION ALL SELECT arrival, 'end_ts' FROM trip_arrivals WHERE end_ts IS NULL)
"""

ORDER_VIOLATIONS_SQL = "SELECT arrival, start_ts, end_ts FROM trip_arrivals WHERE end_ts < start_ts"

KEY_VIOLATIONS_SQL = """
SELECT a.arrival, a.user_id, a.start_ts,
  EXISTS (SELECT 1 FROM trip_arrivals b WHERE b.user_id = a.user_id AND b.start_ts = a.start_ts AND b.arrival <> a.arrival) AS in_batch,
  EXISTS (SELECT 1 FROM stored_trips s WHERE s.user_id = a.user_id AND s.start_ts = a.start_ts) AS in_stored
FROM trip_arrivals a
WHERE a.user_id IS NOT NULL AND a.start_ts IS NOT NULL
  AND (EXISTS (SELECT 1 FROM trip_arrivals b WHERE b.user_id = a.user_id AND b.start_ts = a.start_ts AND b.arrival <> a.arrival)
    OR EXISTS (SELECT 1 FROM stored_trips s WHERE s.user_id = a.user_id AND s.start_ts = a.start_ts))
"""

FINAL_TABLE_AUDIT_SQL = """
SELECT 'null' AS rule, count(*) AS violations FROM stored_trips
  WHERE user_id IS NULL OR start_ts IS NULL OR origin_id IS NULL OR dest_id IS NULL OR end_ts IS NULL
UNION ALL SELECT 'end_before_start', count(*) FROM stored_trips WHERE end_ts < start_ts
UNION ALL SELECT 'key', count(*) FROM stored_trips s
  WHERE (SELECT count(*) FROM stored_trips t WHERE t.user_id = s.user_id AND t.start_ts = s.start_ts) > 1
UNION ALL SELECT 'overlap', count(*) FROM stored_trips s WHERE EXISTS (
  SELECT 1 FROM stored_trips t WHERE t.user_id = s.user_id AND t.start_ts < s.start_ts AND s.start_ts <= t.end_ts)
"""

# The anchored merge as a recursive walk: from each user's first trip, the
# next anchor is the first trip starting after the current anchor's end.
MERGE_ANCHORED_SQL = """
WITH RECURSIVE ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_ts) AS pos FROM trip_log
),
walk(user_id, pos) AS (
  SELECT user_id, 1 FROM ordered WHERE pos = 1
  UNION ALL
  SELECT w.user_id, (SELECT min(o.pos) FROM ordered o, ordered a
                     WHERE a.user_id = w.user_id AND a.pos = w.pos AND o.user_id = w.user_id AND o.start_ts > a.end_ts)
  FROM walk w
  WHERE (SELECT min(o.pos) FROM ordered o, ordered a
         WHERE a.user_id = w.user_id AND a.pos = w.pos AND o.user_id = w.user_id AND o.start_ts > a.end_ts) IS NOT NULL
)
SELECT a.period, a.user_id, a.start_ts, a.origin_id, a.origin_name, a.dest_id, a.dest_name,
  greatest(a.end_ts, (SELECT max(m.end_ts) FROM trip_log m
                      WHERE m.user_id = a.user_id AND m.start_ts > a.start_ts AND m.start_ts <= a.end_ts)) AS end_ts
FROM walk w JOIN ordered a ON a.user_id = w.user_id AND a.pos = w.pos
"""

MERGE_PAIRWISE_SQL = """
WITH runs AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_ts > prev_end THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, lag(end_ts) OVER (PARTITION BY user_id ORDER BY start_ts) AS prev_end FROM trip_log)
),
pos AS (
  SELECT *, row_number() OVER w AS p, lead(end_ts) OVER w AS b_end, lead(dest_id) OVER w AS b_dest,
         lead(dest_name) OVER w AS b_dest_name
  FROM runs WINDOW w AS (PARTITION BY user_id, run ORDER BY start_ts)
)
SELECT period, user_id, start_ts, origin_id, origin_name,
  CASE WHEN b_end IS NOT NULL AND end_ts <= b_end AND b_end <= TIMESTAMP '2025-10-01 00:00:00' THEN b_dest ELSE dest_id END AS dest_id,
  CASE WHEN b_end IS NOT NULL AND end_ts <= b_end AND b_end <= TIMESTAMP '2025-10-01 00:00:00' THEN b_dest_name ELSE dest_name END AS dest_name,
  CASE WHEN b_end IS NOT NULL AND end_ts <= b_end AND b_end <= TIMESTAMP '2025-10-01 00:00:00' THEN b_end ELSE end_ts END AS end_ts
FROM pos WHERE p % 2 = 1
"""

PARSE_DURATIONS_SQL = r"""
SELECT duration_text,
  CASE WHEN regexp_full_match(duration_text, '(-?[0-9]+H|-?[0-9]+MIN|-?[0-9]+SEG|-?[0-9]+H -?[0-9]+MIN|-?[0-9]+H -?[0-9]+SEG|-?[0-9]+MIN -?[0-9]+SEG|-?[0-9]+H -?[0-9]+MIN -?[0-9]+SEG)')
    THEN COALESCE(TRY_CAST(NULLIF(regexp_extract(duration_text, '(-?[0-9]+)H', 1), '') AS BIGINT), 0) * 3600
       + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration_text, '(-?[0-9]+)MIN', 1), '') AS BIGINT), 0) * 60
       + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration_text, '(-?[0-9]+)SEG', 1), '') AS BIGINT), 0)
  END AS duration_seconds
FROM trip_export
"""

PARSE_START_TIMES_SQL = "WITH " + _TYPED_EXPORT + " SELECT start_text, sts AS start_ts FROM typed"

NORMALIZE_DURATION_UNITS_SQL = """
SELECT period, user_id, start_text, origin_id, origin_name, dest_id, dest_name,
  replace(replace(replace(duration_text, 'SEG', ' second'), 'MIN', ' min'), 'H', ' hours') AS duration_text, created_at
FROM trip_export
"""

DURATION_SHAPE_DIGITS_SQL = """
SELECT * FROM trip_export WHERE regexp_full_match(duration_text, '[0-9]{1,2}H [0-9]{1,2}MIN [0-9]{1,2}SEG')
"""

DURATION_SHAPE_LITERAL_SQL = """
SELECT * FROM trip_export WHERE regexp_full_match(duration_text, '(?s).{1,2}H .{1,2}MIN .{1,2}SEG')
"""

DROP_INCOMPLETE_TRIPS_SQL = """
SELECT * FROM trip_export
WHERE NULLIF(user_id, '') IS NOT NULL AND NULLIF(start_text, '') IS NOT NULL AND NULLIF(origin_id, '') IS NOT NULL
  AND NULLIF(dest_id, '') IS NOT NULL AND NULLIF(duration_text, '') IS NOT NULL
"""
