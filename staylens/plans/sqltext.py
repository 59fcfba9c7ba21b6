"""SQL building blocks for the statements of each job's expected result.

The jobs themselves are DataFrame plans. Some carry a statement of their
expected result in portable SQL (run by DuckDB in the tests) over views named
``bookings``, ``hotel_weather`` and ``hotels``; these fragments spell out the
shared rules once: the strict date reading, the stay classes, current
bookings and the enriched rows.
"""

# Exact YYYY-MM-DD in ASCII digits naming a real day, else null.
ISO_CI = ("CASE WHEN regexp_full_match(srch_ci, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
          "THEN CAST(try_strptime(srch_ci, '%Y-%m-%d') AS DATE) END")
ISO_CO = ("CASE WHEN regexp_full_match(srch_co, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
          "THEN CAST(try_strptime(srch_co, '%Y-%m-%d') AS DATE) END")


def stay_class_sql(days: str) -> str:
    """Stay class of a night count, null counts erroneous."""
    return (f"CASE WHEN {days} IS NULL OR {days} < 1 OR {days} > 30 THEN 'Erroneous_data' "
            f"WHEN {days} <= 1 THEN 'Short_stay' "
            f"WHEN {days} <= 7 THEN 'Standart_stay' "
            f"WHEN {days} <= 14 THEN 'Standart_extended stay' "
            f"ELSE 'Long_stay' END")


# Every bookings row with parsed dates, nights and class (calendar mode).
MEASURED_CTE = f"""
parsed AS (
  SELECT id, date_time, hotel_id, ci_year, srch_ci AS ci_text, srch_co AS co_text,
         {ISO_CI} AS srch_ci, {ISO_CO} AS srch_co
  FROM bookings
),
measured AS (
  SELECT *, CAST(date_diff('day', srch_ci, srch_co) AS INTEGER) AS diff_days
  FROM parsed
),
classified AS (
  SELECT *, {stay_class_sql('diff_days')} AS stay_type FROM measured
)"""

# Current bookings: per id the latest date_time (copies are identical).
CURRENT_CTE = MEASURED_CTE + """,
current_bookings AS (
  SELECT * FROM classified
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC) = 1
)"""

# Enriched rows: every booking row with every passing weather row of its hotel.
ENRICHED_CTE = MEASURED_CTE + """,
enriched AS (
  SELECT c.id, c.hotel_id, c.srch_ci, c.srch_co, w._c7 AS lat, w._c8 AS lng,
         w._c11 AS avg_tmpr_f, w._c12 AS avg_tmpr_c, w._c13 AS wthr_date,
         c.diff_days, c.stay_type, c.ci_year, c.date_time
  FROM classified c JOIN hotel_weather w ON w._c0 = c.hotel_id
  WHERE w._c11 > 0 OR w._c12 > 0
)"""
