"""DuckDB statements of what the viewing jobs return, over the ``tunings``, ``viewers`` and
``telecast_lines`` views."""

from widetable.plans.viewing import DIMENSIONS

_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_TAB = "chr(9)"


def _parse(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), {_DECIMAL}) THEN CAST(trim({x}) AS DOUBLE) END"


_MINUTES = ["live_mins", "live_sd_mins", "live3_mins", "live7_mins"]

TYPED_TUNINGS = f"""
  rec AS (
    SELECT household_id, person_id, program_id, telecast_key, viewing_source_type, viewing_source,
           {', '.join(f'{_parse(c)} AS {c}' for c in _MINUTES)}, reported_at
    FROM tunings
  )"""

_PERSON_COLS = [
    "as_of_date", "daily_person_weight", "age", "gender", "education", "occupation",
    "hispanic_flag", "race", "language_spoken", "education_break", "relation_to_hoh", "hh_size",
    "hoh_race", "hoh_origin", "hh_language", "kids_under18", "kids_under12", "kids_under6",
    "kids_under3", "teens", "state_code", "state_desc", "marital_status", "cable_status",
    "owns_pc", "hh_income", "has_internet", "internet_hours_home", "internet_hours_work",
]
_TELE_COLS = ["distributor_type", "distributor_name", "program_name", "episode_name",
              "broadcast_date", "start_time", "duration", "daypart", "detail_type", "standard_type"]

PERSONS = """
  vd AS (SELECT DISTINCT * FROM viewers),
  vl AS (SELECT *, max(as_of_date) OVER (PARTITION BY household_id, person_id) AS _mx FROM vd),
  vk AS (SELECT * EXCLUDE (_mx) FROM vl WHERE as_of_date = _mx),
  per AS (SELECT *, count(*) OVER (PARTITION BY household_id, person_id) > 1 AS conflict FROM vk)"""

LINES = f"""
  lines AS (
    SELECT line_no, line, string_split(line, {_TAB}) AS f FROM telecast_lines
  ),
  classified AS (
    SELECT *, len(f)::INTEGER AS field_count,
      CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty'
           WHEN f[1] = 'program_id' THEN 'header'
           WHEN len(f) <> 12 THEN 'field_count'
           WHEN NOT (coalesce(regexp_full_match(f[1], '[0-9]+'), false)
                     AND coalesce(regexp_full_match(f[2], '[0-9]+'), false)) THEN 'bad_key'
      END AS reason
    FROM lines
  )"""

TELECASTS = LINES + f""",
  acc AS (SELECT DISTINCT line FROM classified WHERE reason IS NULL),
  tel AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS program_id, TRY_CAST(f[2] AS BIGINT) AS telecast_key,
           f[3] AS distributor_type, f[4] AS distributor_name, f[5] AS program_name,
           f[6] AS episode_name, f[7] AS broadcast_date, f[8] AS start_time,
           {_parse('f[9]')} AS duration, f[10] AS daypart, f[11] AS detail_type,
           f[12] AS standard_type
    FROM (SELECT string_split(line, {_TAB}) AS f FROM acc)
  )"""

STAR = f"""
WITH {TYPED_TUNINGS.strip()},
{PERSONS.strip()},
{TELECASTS.strip()},
  star AS (
    SELECT rec.*, {', '.join('per.' + c for c in _PERSON_COLS)}, {', '.join('tel.' + c for c in _TELE_COLS)}
    FROM rec
    JOIN per ON rec.household_id = per.household_id AND rec.person_id = per.person_id
    JOIN tel ON rec.program_id = tel.program_id AND rec.telecast_key = tel.telecast_key
  )"""

TUNINGS_TYPED_MINUTES_SQL = f"WITH {TYPED_TUNINGS.strip()} SELECT * FROM rec"

TUNINGS_REPEAT_AUDIT_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM tunings GROUP BY ALL HAVING count(*) >= 2
"""

TELECAST_FIELD_SPLIT_SQL = f"""
SELECT line_no, string_split(line, {_TAB}) AS fields, len(string_split(line, {_TAB}))::INTEGER AS field_count
FROM telecast_lines
"""

TELECAST_REJECTED_LINES_SQL = f"""
WITH {LINES.strip()}
SELECT line_no, reason, field_count, line FROM classified WHERE reason IS NOT NULL
"""

TELECAST_TEXT_INGEST_SQL = f"WITH {TELECASTS.strip()} SELECT * FROM tel"

VIEWER_LATEST_SNAPSHOT_SQL = f"WITH {PERSONS.strip()} SELECT * FROM per"

VIEWER_KEY_CONFLICTS_SQL = """
WITH latest AS (SELECT household_id, person_id, max(as_of_date) AS as_of_date FROM viewers GROUP BY ALL),
  day_rows AS (SELECT v.* FROM viewers v JOIN latest USING (household_id, person_id, as_of_date)),
  per_row AS (SELECT *, count(*) AS c FROM day_rows GROUP BY ALL)
SELECT household_id, person_id, as_of_date, count(*)::BIGINT AS distinct_rows, sum(c)::BIGINT AS total_rows
FROM per_row GROUP BY household_id, person_id, as_of_date HAVING count(*) >= 2
"""

VIEWING_STAR_LOAD_SQL = STAR + "\nSELECT * FROM star"

VIEWING_JOIN_AUDIT_SQL = f"""
WITH {TYPED_TUNINGS.strip()},
{PERSONS.strip()},
{TELECASTS.strip()},
  pc AS (SELECT household_id, person_id, count(*) AS pm FROM per GROUP BY ALL),
  tc AS (SELECT program_id, telecast_key, count(*) AS tm FROM tel GROUP BY ALL),
  tagged AS (
    SELECT coalesce(pc.pm, 0) AS pm, coalesce(tc.tm, 0) AS tm FROM rec
    LEFT JOIN pc ON rec.household_id = pc.household_id AND rec.person_id = pc.person_id
    LEFT JOIN tc ON rec.program_id = tc.program_id AND rec.telecast_key = tc.telecast_key
  )
SELECT 'records' AS stage, count(*)::BIGINT AS rows, 11 AS columns, 0::BIGINT AS unmatched FROM tagged
UNION ALL SELECT 'persons_joined', sum(pm)::BIGINT, 40, count(*) FILTER (WHERE pm = 0) FROM tagged
UNION ALL SELECT 'telecasts_joined', sum(tm)::BIGINT, 21, count(*) FILTER (WHERE tm = 0) FROM tagged
UNION ALL SELECT 'star', sum(pm * tm)::BIGINT, 50, count(*) FILTER (WHERE pm = 0 OR tm = 0) FROM tagged
"""

_TEXT_DIMS = {
    "viewing_source_type", "viewing_source", "gender", "education", "occupation", "hispanic_flag",
    "race", "language_spoken", "education_break", "relation_to_hoh", "hh_size", "hoh_race",
    "hoh_origin", "hh_language", "state_desc", "marital_status", "cable_status", "owns_pc",
    "has_internet", "distributor_type", "distributor_name", "program_name", "episode_name",
    "broadcast_date", "start_time", "daypart", "detail_type", "standard_type",
}


def _melt_dims() -> str:
    parts = []
    for d in DIMENSIONS:
        if d in _TEXT_DIMS:
            parts.append(f"SELECT '{d}' AS dimension, {d} AS value_text, NULL::DOUBLE AS value_num, live_mins FROM star")
        else:
            parts.append(f"SELECT '{d}', NULL::VARCHAR, {d}::DOUBLE, live_mins FROM star")
    return "\n    UNION ALL ".join(parts)


_DIM_LONG = f""",
  dl AS (
    {_melt_dims()}
  )"""

VIEWING_DIMENSION_PROFILE_SQL = STAR + _DIM_LONG + """,
  g AS (SELECT dimension, value_text, value_num, avg(live_mins) AS mean_live_mins, count(*)::BIGINT AS row_count
        FROM dl GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY mean_live_mins DESC NULLS LAST,
                             value_text ASC NULLS FIRST, value_num ASC NULLS FIRST)::INTEGER AS rank
FROM g
"""

TOP_GROUPS_PER_DIMENSION_SQL = f"SELECT * FROM ({VIEWING_DIMENSION_PROFILE_SQL}) WHERE rank <= 20"

VIEWING_DIMENSION_STATS_SQL = STAR + _DIM_LONG + """,
  g AS (SELECT dimension, value_text, value_num, avg(live_mins) AS mean_live_mins,
               stddev_samp(live_mins) AS stddev_live_mins,
               count(*) FILTER (WHERE value_text IS NOT NULL OR value_num IS NOT NULL)::BIGINT AS key_count,
               count(*)::BIGINT AS row_count, min(live_mins) AS min_live_mins, max(live_mins) AS max_live_mins
        FROM dl GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value_text ASC NULLS FIRST,
                             value_num ASC NULLS FIRST)::INTEGER AS key_rank
FROM g
"""

LIVE_MINUTES_BY_DAYPART_SQL = STAR + """
SELECT daypart, avg(live_mins) AS mean_live_mins,
       row_number() OVER (ORDER BY avg(live_mins) DESC NULLS LAST, daypart ASC NULLS FIRST)::INTEGER AS rank
FROM star GROUP BY daypart
"""


def _stats_by(key: str) -> str:
    return STAR + f"""
SELECT {key}, avg(live_mins) AS mean_live_mins, stddev_samp(live_mins) AS stddev_live_mins,
       count({key})::BIGINT AS key_count, count(*)::BIGINT AS row_count,
       min(live_mins) AS min_live_mins, max(live_mins) AS max_live_mins,
       row_number() OVER (ORDER BY {key} ASC NULLS FIRST)::INTEGER AS key_rank
FROM star GROUP BY {key}
"""


LIVE_MINUTES_STATS_BY_AGE_SQL = _stats_by("age")
LIVE_MINUTES_STATS_BY_WEIGHT_SQL = _stats_by("daily_person_weight")


def _trend(key: str) -> str:
    return f"""
WITH s AS ({_stats_by(key)}),
  p AS (SELECT {key}::DOUBLE AS x, mean_live_mins AS y FROM s WHERE {key} IS NOT NULL AND mean_live_mins IS NOT NULL)
SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, count(*)::BIGINT AS n_groups FROM p
"""


LIVE_MINUTES_AGE_TREND_SQL = _trend("age")
LIVE_MINUTES_WEIGHT_TREND_SQL = _trend("daily_person_weight")

DAYPART_SOURCE_GROUPING_SETS_SQL = STAR + """
SELECT CASE grouping(daypart, viewing_source_type) WHEN 0 THEN 'both' WHEN 1 THEN 'daypart'
            WHEN 2 THEN 'source' ELSE 'all' END AS level,
       daypart, viewing_source_type, avg(live_mins) AS mean_live_mins, count(*)::BIGINT AS row_count
FROM star
GROUP BY GROUPING SETS ((daypart, viewing_source_type), (daypart), (viewing_source_type), ())
"""

PROGRAM_REACH_SQL = f"""
WITH {TYPED_TUNINGS.strip()}
SELECT program_id, count(*)::BIGINT AS records, count(DISTINCT household_id)::BIGINT AS households,
       count(DISTINCT CASE WHEN person_id IS NOT NULL THEN (household_id, person_id) END)::BIGINT AS persons,
       sum(live_mins) AS live_minutes
FROM rec WHERE program_id IS NOT NULL GROUP BY program_id
"""

TIME_SHIFT_LIFT_BY_PROGRAM_SQL = f"""
WITH {TYPED_TUNINGS.strip()},
  t AS (SELECT program_id, coalesce(sum(live_mins), 0) AS live_total, coalesce(sum(live_sd_mins), 0) AS live_sd_total,
               coalesce(sum(live3_mins), 0) AS live3_total, coalesce(sum(live7_mins), 0) AS live7_total
        FROM rec WHERE program_id IS NOT NULL GROUP BY program_id)
SELECT *, live7_total - live_total AS lift7,
       CASE WHEN live_total <> 0 THEN live7_total / live_total END AS lift_ratio
FROM t
"""

PERSON_VIEWING_TOTALS_SQL = f"""
WITH {TYPED_TUNINGS.strip()}
SELECT household_id, person_id, count(*)::BIGINT AS records, count(DISTINCT telecast_key)::BIGINT AS telecasts,
       coalesce(sum(live_mins), 0) AS live_total, coalesce(sum(live7_mins), 0) AS live7_total
FROM rec WHERE person_id IS NOT NULL GROUP BY household_id, person_id
"""

TOP_PROGRAMS_BY_MINUTES_SQL = f"""
WITH {TYPED_TUNINGS.strip()},
  t AS (SELECT program_id, sum(live_mins) AS live_minutes FROM rec WHERE program_id IS NOT NULL GROUP BY program_id),
  r AS (SELECT *, row_number() OVER (ORDER BY live_minutes DESC NULLS LAST, program_id ASC)::INTEGER AS rank FROM t)
SELECT * FROM r WHERE rank <= 10
"""

# ----------------------------------------------------------------------------- streams

STREAM_LIVE_MINUTES_BY_PROGRAM_SQL = f"""
WITH {TYPED_TUNINGS.strip()}
SELECT program_id, count(*)::BIGINT AS records, sum(live_mins) AS live_minutes
FROM rec WHERE program_id IS NOT NULL GROUP BY program_id
"""

STREAM_DAILY_REPORTED_MINUTES_SQL = f"""
WITH {TYPED_TUNINGS.strip()}
SELECT date_trunc('day', reported_at) AS window_start,
       date_trunc('day', reported_at) + INTERVAL 1 DAY AS window_end,
       count(*)::BIGINT AS records, coalesce(sum(live_mins), 0) AS live_minutes
FROM rec GROUP BY ALL
"""

STREAM_SLIDING_REPORT_COUNTS_SQL = """
WITH starts AS (
  SELECT household_id, time_bucket(INTERVAL 15 MINUTE, reported_at) - k * INTERVAL 15 MINUTE AS window_start
  FROM tunings, range(4) r(k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS records,
       count(DISTINCT household_id)::BIGINT AS households
FROM starts GROUP BY ALL
"""

STARTS = TELECASTS + f""",
  d AS (
    SELECT program_id, telecast_key, start_time, duration,
           coalesce(CASE WHEN regexp_full_match(broadcast_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN TRY_STRPTIME(broadcast_date, '%Y-%m-%d') END,
                    CASE WHEN regexp_full_match(broadcast_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                         THEN TRY_STRPTIME(broadcast_date, '%m/%d/%Y') END)::DATE AS day
    FROM tel
  ),
  s AS (
    SELECT program_id, telecast_key, duration,
           day + TRY_CAST(start_time AS TIME) AS start
    FROM d
    WHERE day IS NOT NULL AND regexp_full_match(start_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          AND TRY_CAST(start_time AS TIME) IS NOT NULL
  )"""

STREAM_LATE_REPORTS_BY_DAY_SQL = f"""
WITH {STARTS.strip()}
SELECT start::DATE AS broadcast_day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE t.reported_at > s.start + INTERVAL 24 HOUR)::BIGINT AS late_records,
       count(*) FILTER (WHERE t.reported_at < s.start)::BIGINT AS early_records
FROM tunings t JOIN s ON t.program_id = s.program_id AND t.telecast_key = s.telecast_key
GROUP BY ALL
"""

# ----------------------------------------------------------------------------- model rows

_FEATURES = [DIMENSIONS[p] for p in
             [1, 2, 4, 5, 6, 8, 9, 10, 11, 13, 15, 16, 17, 20, 21, 24, 26, 28, 29, 31, 32, 33, 35,
              36, 37, 38, 39]]
_CATS = [f for f in _FEATURES if f in _TEXT_DIMS]

MODEL_ROWS = STAR + f""",
  mr AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42|' || household_id || '|' || person_id || '|' || program_id
                                             || '|' || telecast_key || '|' || epoch_us(reported_at)), 1, 8))::BIGINT
                          / 4294967296 < 0.7 THEN 'train' ELSE 'test' END AS side
    FROM star
    WHERE live_mins IS NOT NULL AND {' AND '.join(f'{f} IS NOT NULL' for f in _FEATURES)}
  )"""

VIEWING_TRAIN_TEST_SPLIT_SQL = MODEL_ROWS + """
SELECT household_id, person_id, program_id, telecast_key, reported_at, live_mins, side FROM mr
"""

_CAT_LONG = "\n    UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value FROM mr WHERE side = 'train'" for c in _CATS
)

_CATEGORY_INDEX = MODEL_ROWS + f""",
  cl AS (
    {_CAT_LONG}
  ),
  ci AS (
    SELECT feature, value, count(*)::BIGINT AS frequency,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value ASC) - 1)::INTEGER AS category_index
    FROM cl GROUP BY feature, value
  )"""

CATEGORY_INDEX_SQL = _CATEGORY_INDEX + "\nSELECT * FROM ci"

_ORDER = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(_CATS))

ONE_HOT_LAYOUT_SQL = _CATEGORY_INDEX + f""",
  ord AS (SELECT * FROM (VALUES {_ORDER}) v(feature, encode_order)),
  nf AS (SELECT feature, count(*) AS n FROM ci GROUP BY feature),
  off AS (
    SELECT feature, n, coalesce(sum(n - 1) OVER (ORDER BY encode_order ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND 1 PRECEDING), 0) AS offset_
    FROM nf JOIN ord USING (feature)
  )
SELECT feature, value,
       CASE WHEN category_index < n - 1 THEN category_index END::INTEGER AS slot,
       CASE WHEN category_index < n - 1 THEN offset_ + category_index END::INTEGER AS vector_position
FROM ci JOIN off USING (feature)
"""

VIEWER_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM viewers),
days AS (
  SELECT household_id, person_id, as_of_date, count(*) > 1 AS conflict,
    lead(as_of_date) OVER (PARTITION BY household_id, person_id ORDER BY as_of_date) AS later
  FROM rows GROUP BY household_id, person_id, as_of_date
)
SELECT r.*, r.as_of_date AS valid_from, CAST(d.later - 1 AS DATE) AS valid_to, d.conflict
FROM rows r JOIN days d USING (household_id, person_id, as_of_date)
"""

PROGRAM_DAYPART_LIFT_SQL = f"""
WITH records AS ({TUNINGS_TYPED_MINUTES_SQL}), telecasts AS ({TELECAST_TEXT_INGEST_SQL}),
totals AS (
  SELECT r.program_id, t.daypart, coalesce(sum(live_mins), 0.0) AS live_total,
    coalesce(sum(live7_mins), 0.0) AS live7_total
  FROM records r JOIN telecasts t
    ON r.program_id = t.program_id AND r.telecast_key = t.telecast_key
  GROUP BY ALL
)
SELECT *, live7_total - live_total AS lift7,
  CASE WHEN live_total <> 0 THEN live7_total / live_total END AS lift_ratio
FROM totals
"""

VIEWING_STAR_POINT_IN_TIME_SQL = f"""
WITH records AS ({TUNINGS_TYPED_MINUTES_SQL}), telecasts AS ({TELECAST_TEXT_INGEST_SQL}),
history AS ({VIEWER_HISTORY_SQL}),
aired AS (
  SELECT *, CAST(coalesce(try_strptime(broadcast_date, '%Y-%m-%d'), try_strptime(broadcast_date, '%m/%d/%Y')) AS DATE) AS day
  FROM telecasts
)
SELECT r.*, {', '.join('h.' + c for c in _PERSON_COLS)}, {', '.join('a.' + c for c in _TELE_COLS)}
FROM records r
JOIN aired a ON r.program_id = a.program_id AND r.telecast_key = a.telecast_key
JOIN history h ON r.household_id = h.household_id AND r.person_id = h.person_id
  AND h.valid_from <= a.day AND coalesce(h.valid_to >= a.day, true)
"""

_AUDIENCE_VALUES = " UNION ALL ".join(
    f"SELECT program_id, '{d}' AS dimension, {d if d in _TEXT_DIMS else 'NULL::VARCHAR'} AS value_text, "
    f"{'NULL' if d in _TEXT_DIMS else d}::DOUBLE AS value_num, live_mins FROM star WHERE live_mins IS NOT NULL"
    for d in DIMENSIONS[3:30]
)

PROGRAM_AUDIENCE_PROFILE_SQL = STAR + f""",
  v AS ({_AUDIENCE_VALUES}),
  m AS (SELECT program_id, dimension, value_text, value_num, sum(live_mins) AS live_minutes FROM v GROUP BY ALL),
  s AS (
    SELECT *, live_minutes / nullif(sum(live_minutes) OVER (PARTITION BY program_id, dimension), 0) AS share,
      sum(live_minutes) OVER (PARTITION BY dimension, value_text, value_num)
        / nullif(sum(live_minutes) OVER (PARTITION BY dimension), 0) AS overall_share
    FROM m
  )
SELECT *, share / nullif(overall_share, 0) AS share_ratio FROM s
"""

LIVE_MINUTES_DRIVERS_SQL = STAR + _DIM_LONG + """,
  known AS (SELECT * FROM dl WHERE live_mins IS NOT NULL),
  groups AS (SELECT dimension, value_text, value_num, count(*) AS n, var_pop(live_mins) * count(*) AS within
             FROM known GROUP BY ALL),
  totals AS (SELECT dimension, count(*) AS n, var_pop(live_mins) * count(*) AS total FROM known GROUP BY ALL),
  sums AS (SELECT dimension, count(*)::BIGINT AS value_count, sum(within) AS within FROM groups GROUP BY ALL)
SELECT dimension, value_count, 1 - within / nullif(total, 0) AS explained,
       1 - within / nullif(n - value_count, 0) / nullif(total / nullif(n - 1, 0), 0) AS adjusted
FROM sums JOIN totals USING (dimension)
"""

TELECAST_AUDIENCE_SHARE_SQL = f"""
WITH {STARTS.strip()},
{TYPED_TUNINGS.strip()},
  m AS (SELECT program_id, telecast_key, sum(live_mins) AS live_mins FROM rec GROUP BY ALL),
  v AS (SELECT program_id, start, sum(live_mins) AS live_minutes
        FROM (SELECT DISTINCT program_id, telecast_key, start FROM s) JOIN m USING (program_id, telecast_key) GROUP BY ALL),
  a AS (SELECT program_id, start, max(duration) AS duration FROM s
        WHERE program_id IS NOT NULL GROUP BY ALL HAVING max(duration) > 0),
  x AS (SELECT a.*, coalesce(live_minutes, 0) AS live_minutes, coalesce(live_minutes, 0) / duration AS average_audience
        FROM a LEFT JOIN v USING (program_id, start))
SELECT *, average_audience / nullif(slot_audience, 0) AS share
FROM (SELECT x.*, count(*)::BIGINT AS airings_on, sum(y.average_audience) AS slot_audience
      FROM x JOIN x AS y ON y.start <= x.start AND epoch(x.start) - epoch(y.start) < y.duration * 60
      GROUP BY ALL)
"""

PROGRAM_AUDIENCE_OVERLAP_SQL = """
WITH seen AS (SELECT DISTINCT program_id, household_id, person_id FROM tunings
              WHERE program_id IS NOT NULL AND person_id IS NOT NULL),
  n AS (SELECT program_id, count(*)::BIGINT AS viewers FROM seen GROUP BY ALL),
  c AS (SELECT a.program_id AS program_a, b.program_id AS program_b, count(*)::BIGINT AS common_viewers
        FROM seen a JOIN seen b USING (household_id, person_id) WHERE a.program_id < b.program_id GROUP BY ALL)
SELECT program_a, program_b, a.viewers AS viewers_a, b.viewers AS viewers_b, common_viewers,
       common_viewers::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT household_id, person_id FROM seen))
         / (a.viewers::DOUBLE * b.viewers) AS lift
FROM c JOIN n a ON a.program_id = program_a JOIN n b ON b.program_id = program_b
"""
