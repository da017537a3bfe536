"""DuckDB statements of what the household jobs return, over the ``household_wide`` view."""

# Parsing rule in SQL: trimmed text read as a decimal number, NaN in any case as NaN, else null.
_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _parse_nan(x: str) -> str:
    return (
        f"CASE WHEN lower(trim({x})) = 'nan' THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(trim({x}), {_DECIMAL}) THEN CAST(trim({x}) AS DOUBLE) END"
    )


# Every attribute (all columns but household_id) in long form, one row per input row and column.
_LONG = f"""
  numbered AS (SELECT row_number() OVER () AS rid, * FROM household_wide),
  long AS (
    SELECT rid, household_id, column_name, text, {_parse_nan('text')} AS value
    FROM numbered UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (rid, household_id))))
  ),
  positions AS (SELECT cid::INTEGER AS position, name AS column_name FROM pragma_table_info('household_wide'))
"""

_PROFILE = f"""
WITH {_LONG},
  agg AS (
    SELECT column_name, count(*) AS n, count(text) AS texts, count(value) AS parsed, avg(value) AS mean
    FROM long GROUP BY column_name
  ),
  profile AS (
    SELECT a.column_name, p.position, n - texts AS nulls_raw, n - parsed AS nulls_parsed,
           CASE WHEN texts > 0 THEN parsed / texts END AS parsed_share, mean,
           mean IS NOT NULL AS is_numeric,
           CASE WHEN mean IS NULL OR mean = 0 THEN 'categorical' ELSE 'numeric' END AS class
    FROM agg a JOIN positions p USING (column_name)
  )
"""

HOUSEHOLD_COLUMN_PROFILE_SQL = _PROFILE + """
SELECT column_name, position, nulls_raw::BIGINT AS nulls_raw, nulls_parsed::BIGINT AS nulls_parsed,
       parsed_share, mean, is_numeric, class
FROM profile
"""

HOUSEHOLD_COLUMN_MEANS_SQL = _PROFILE + "SELECT column_name, mean FROM profile"

HOUSEHOLD_NUMERIC_COLUMNS_SQL = _PROFILE + "SELECT position, column_name FROM profile WHERE is_numeric"

HOUSEHOLD_COLUMN_CLASSES_SQL = _PROFILE + "SELECT column_name, mean, class, parsed_share FROM profile"

HOUSEHOLD_SPARSE_COLUMNS_SQL = _PROFILE + """
SELECT column_name, nulls_parsed::BIGINT AS nulls_parsed, nulls_parsed <= 200000 AS kept FROM profile
"""

HOUSEHOLD_NULL_COUNTS_SQL = f"""
WITH {_LONG}
SELECT 'household_id' AS column_name, (count(*) - count(household_id))::BIGINT AS null_count
FROM household_wide
UNION ALL
SELECT column_name, (count(*) - count(text))::BIGINT FROM long GROUP BY column_name
"""

HOUSEHOLD_CAST_ALL_SQL = f"""
WITH {_LONG}
SELECT household_id, column_name AS attribute, value FROM long
"""

HOUSEHOLD_ZERO_FILL_SQL = f"""
WITH {_LONG}
SELECT household_id, column_name AS attribute,
       coalesce(CASE WHEN isnan(value) THEN 0.0 ELSE value END, 0.0) AS value
FROM long
"""

HOUSEHOLD_MEAN_IMPUTE_SQL = f"""
WITH {_LONG},
  means AS (
    SELECT column_name, avg(CASE WHEN NOT isnan(value) THEN value END) AS m
    FROM long GROUP BY column_name
  )
SELECT household_id, column_name AS attribute, value,
       CASE WHEN value IS NULL OR isnan(value) THEN m ELSE value END AS value_imputed
FROM long JOIN means USING (column_name)
WHERE m IS NOT NULL
"""

HOUSEHOLD_REVENUE_MINMAX_SQL = f"""
WITH r AS (SELECT household_id, {_parse_nan('revenue')} AS revenue FROM household_wide),
  b AS (SELECT min(revenue) FILTER (WHERE NOT isnan(revenue)) AS lo,
               max(revenue) FILTER (WHERE NOT isnan(revenue)) AS hi FROM r)
SELECT household_id, revenue,
       CASE WHEN revenue IS NULL OR isnan(revenue) THEN NULL
            WHEN hi = lo THEN 0.5 ELSE (revenue - lo) / (hi - lo) END AS revenue_scaled
FROM r, b
"""

HOUSEHOLD_LOC_PROFILE_SQL = f"""
WITH r AS (SELECT loc, {_parse_nan('revenue')} AS v FROM household_wide)
SELECT loc, count(*)::BIGINT AS rows,
       avg(CASE WHEN NOT isnan(v) THEN v END) AS mean_revenue,
       count(*) FILTER (WHERE v IS NULL OR isnan(v))::BIGINT AS revenue_missing
FROM r GROUP BY loc
"""

HOUSEHOLD_MISSING_REVENUE_SQL = "SELECT household_id, loc FROM household_wide WHERE revenue IS NULL"

# The cleaned table: sparse columns (over 200,000 parsed nulls) and loc dropped, null/NaN -> 0.
_CLEAN = _PROFILE + """,
  clean AS (
    SELECT rid, household_id, l.column_name AS attribute, p.position,
           coalesce(CASE WHEN isnan(value) THEN 0.0 ELSE value END, 0.0) AS value
    FROM long l JOIN profile p USING (column_name)
    WHERE p.nulls_parsed <= 200000 AND l.column_name <> 'loc'
  )
"""

HOUSEHOLD_CLEAN_EXPORT_SQL = _CLEAN + "SELECT household_id, attribute, value FROM clean"

HOUSEHOLD_FEATURE_VECTORS_SQL = _CLEAN + """
SELECT any_value(household_id) AS household_id, list(value ORDER BY position) AS features
FROM clean GROUP BY rid
"""

HOUSEHOLD_STANDARD_SCALE_SQL = _CLEAN + """,
  sd AS (SELECT attribute, stddev_samp(value) AS s FROM clean GROUP BY attribute)
SELECT household_id, attribute, value,
       CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE value / s END AS value_scaled
FROM clean JOIN sd USING (attribute)
"""
