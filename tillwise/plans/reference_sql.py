"""DuckDB SQL stating what queries return, as an independent check of the Spark plans.

The statements run over views named like the input tables (``slot_entries``, ``shops``,
``holidays``, ``stored_targets``, ``day_notes``) and are written differently from the Spark
plans: joins on date offsets instead of shifted aggregates, window ranks instead of
``max_by``, correlated forms where the plans accumulate. The planning date is 2026-07-01.
"""

# Unicode white space at either end of a cell.
EDGE_SPACE = r"'^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$'"
PLAIN_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?'"

STRIPPED_ENTRIES_SQL = f"""
entries AS (
  SELECT * FROM slot_entries
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY loaded_at) = 1
),
stripped AS (
  SELECT *,
    regexp_replace(Date, {EDGE_SPACE}, '', 'g') AS ds,
    regexp_replace(Time, {EDGE_SPACE}, '', 'g') AS ts,
    regexp_replace(order_counts, {EDGE_SPACE}, '', 'g') AS os,
    regexp_replace(cups, {EDGE_SPACE}, '', 'g') AS cs,
    regexp_replace(revenues, {EDGE_SPACE}, '', 'g') AS rs
  FROM entries
),
parsed AS (
  SELECT *,
    CAST(CASE
      WHEN regexp_full_match(ds, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime(ds, '%Y/%m/%d')
      WHEN regexp_full_match(ds, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(ds, '%Y-%m-%d')
      WHEN regexp_full_match(ds, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(ds, '%m/%d/%Y')
    END AS DATE) AS pdate,
    CASE
      WHEN regexp_full_match(ts, {PLAIN_NUMBER})
        THEN lpad(CAST(CAST(round_even(CAST(ts AS DOUBLE) * 24, 0) AS INTEGER) AS VARCHAR), 2, '0') || ':00'
      WHEN regexp_full_match(ts, '[0-9]{{1,2}}:[0-9]{{2}}')
        THEN lpad(split_part(ts, ':', 1), 2, '0') || ':' || split_part(ts, ':', 2)
      ELSE ts
    END AS ptime
  FROM stripped
)"""

SALES_SQL = f"""
{STRIPPED_ENTRIES_SQL},
sales AS (
  SELECT entry_id, shop_code, counter, pdate AS date,
    nullif(regexp_replace(Weekday, {EDGE_SPACE}, '', 'g'), '') AS weekday,
    nullif(regexp_replace(Week_num, {EDGE_SPACE}, '', 'g'), '') AS week_num,
    ptime AS time,
    CASE WHEN contains(ptime, ':') THEN TRY_CAST(split_part(ptime, ':', 1) AS INTEGER) END AS hour,
    CASE WHEN regexp_full_match(os, {PLAIN_NUMBER}) THEN CAST(os AS DOUBLE) ELSE 0 END AS order_counts,
    CASE WHEN regexp_full_match(cs, {PLAIN_NUMBER}) THEN CAST(cs AS DOUBLE) ELSE 0 END AS cups,
    CASE WHEN regexp_full_match(rs, {PLAIN_NUMBER}) THEN CAST(rs AS DOUBLE) ELSE 0 END AS revenue,
    loaded_at
  FROM parsed WHERE pdate IS NOT NULL
),
wsales AS (
  SELECT *, CAST(trunc(cups) AS BIGINT) AS cw, CAST(trunc(revenue) AS BIGINT) AS rw,
    date - CAST(isodow(date) - 1 AS INTEGER) AS week_start
  FROM sales
)"""

# Next Monday strictly after the planning date, and the freshness rule.
CALENDAR_SQL = """
last_dates AS (SELECT shop_code, counter, max(date) AS last_date FROM sales GROUP BY ALL),
next_week AS (
  SELECT l.shop_code, l.counter,
    CAST(DATE '2026-07-01' + CAST(8 - isodow(DATE '2026-07-01') + d.i AS INTEGER) AS DATE) AS date
  FROM last_dates l, range(7) AS d(i)
  WHERE DATE '2026-07-01' - l.last_date <= 14
),
tcal AS (
  SELECT DISTINCT shop_code, counter, date FROM sales
  UNION SELECT shop_code, counter, date FROM next_week
)"""

SLOT_TARGETS_SQL = f"""
WITH {SALES_SQL.strip()},
{CALENDAR_SQL.strip()},
slot_targets AS (
  SELECT c.shop_code, c.counter, c.date, 'W' || lpad(CAST(weekofyear(c.date) AS VARCHAR), 2, '0') AS week_num,
    s.time, CAST(round_even(avg(s.cups), 0) AS BIGINT) AS target_cups,
    CAST(round_even(avg(s.revenue), 0) AS BIGINT) AS target_rev
  FROM tcal c JOIN sales s
    ON s.shop_code = c.shop_code AND s.counter = c.counter
   AND (s.date = c.date - 7 OR s.date = c.date - 14)
  WHERE s.time IS NOT NULL
  GROUP BY c.shop_code, c.counter, c.date, s.time
)"""


# The stored target sheet typed: dates in yyyy/M/d or yyyy-M-d, whole-number measures else 0.
SCANNED_TARGETS_SQL = f"""
st AS (SELECT *, regexp_replace(date, {EDGE_SPACE}, '', 'g') AS ds,
    regexp_replace(target_cups, {EDGE_SPACE}, '', 'g') AS tc,
    regexp_replace(target_rev, {EDGE_SPACE}, '', 'g') AS tr FROM stored_targets),
st_parsed AS (SELECT *, CAST(CASE
    WHEN regexp_full_match(ds, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime(ds, '%Y/%m/%d')
    WHEN regexp_full_match(ds, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime(ds, '%Y-%m-%d')
    END AS DATE) AS pd FROM st),
scanned AS (SELECT row_no, shop_code, counter, pd AS date, week_num, time,
    CASE WHEN regexp_full_match(tc, '[+-]?[0-9]+') THEN CAST(tc AS BIGINT) ELSE 0 END AS target_cups,
    CASE WHEN regexp_full_match(tr, '[+-]?[0-9]+') THEN CAST(tr AS BIGINT) ELSE 0 END AS target_rev
  FROM st_parsed WHERE pd IS NOT NULL)"""

# The stored sheet collapsed to one row per slot key, the largest row_no winning.
UPSERTED_TARGETS_SQL = f"""
{SCANNED_TARGETS_SQL.strip()},
upserted AS (
  SELECT shop_code, counter, date, arg_max(week_num, row_no) AS week_num, time,
    arg_max(target_cups, row_no) AS target_cups, arg_max(target_rev, row_no) AS target_rev,
    max(row_no) AS row_no
  FROM scanned GROUP BY shop_code, counter, date, time
)"""


def _pct(num: str, den: str, scale: int = 1000) -> str:
    """Half-even rounding of num/den*100 to one decimal in exact integer arithmetic."""
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    r = f"((({n} % {den}) + {den}) % {den})"
    q = f"(({n} - {r}) // {den})"
    return (f"CASE WHEN {den} > 0 THEN CAST(({q} + CASE WHEN 2 * {r} > {den} THEN 1 "
            f"WHEN 2 * {r} = {den} AND {q} % 2 <> 0 THEN 1 ELSE 0 END) AS DOUBLE) / 10 END")


DAILY_SQL = f"""
{SLOT_TARGETS_SQL.strip()},
firsts AS (SELECT shop_code, counter, date, min(entry_id) AS first_id FROM sales GROUP BY ALL),
actuals AS (
  SELECT s.shop_code, s.counter, s.date, any_value(f.weekday) AS weekday,
    any_value(f.week_num) AS week_num, sum(s.cw) AS actual_cups, sum(s.rw) AS actual_rev
  FROM wsales s JOIN firsts x USING (shop_code, counter, date)
  JOIN sales f ON f.entry_id = x.first_id
  GROUP BY s.shop_code, s.counter, s.date
),
dtargets AS (
  SELECT shop_code, counter, date, sum(target_cups) AS target_cups, sum(target_rev) AS target_rev
  FROM slot_targets GROUP BY ALL
),
daily AS (
  SELECT a.shop_code, a.counter, a.date, a.weekday, a.week_num,
    CAST(coalesce(t.target_cups, 0) AS BIGINT) AS target_cups,
    CAST(coalesce(t.target_rev, 0) AS BIGINT) AS target_rev,
    CAST(a.actual_cups AS BIGINT) AS actual_cups, CAST(a.actual_rev AS BIGINT) AS actual_rev,
    {_pct('a.actual_rev', 'coalesce(t.target_rev, 0)')} AS achieved_pct
  FROM actuals a LEFT JOIN dtargets t USING (shop_code, counter, date)
)"""

WEEKLY_SQL = f"""
WITH {SALES_SQL.strip()},
slot_week AS (
  SELECT shop_code, counter, week_start, time, sum(cw) AS cups
  FROM wsales WHERE time IS NOT NULL GROUP BY ALL
),
peaks AS (
  SELECT shop_code, counter, week_start, time AS peak_hour, cups AS peak_cups FROM slot_week
  QUALIFY row_number() OVER (PARTITION BY shop_code, counter, week_start ORDER BY cups DESC, time) = 1
),
weeks AS (
  SELECT shop_code, counter, week_start, sum(cw) AS actual_cups, sum(rw) AS actual_rev,
    count(*) FILTER (WHERE cw > 0) AS active
  FROM wsales GROUP BY ALL
)"""


def _tenths(num: str, den: str) -> str:
    """Half-even rounding of num/den to one decimal in exact integer arithmetic."""
    return _pct(num, den, scale=10)


ORACLE_SQL: dict[str, str] = {
    "scan_text_table": "SELECT * FROM slot_entries",
    "drop_blanks": f"""SELECT * FROM slot_entries
        WHERE Date IS NOT NULL AND regexp_replace(Date, {EDGE_SPACE}, '', 'g') <> ''""",
    "rename_columns": """SELECT entry_id, shop_code, counter, Date AS date, Weekday AS weekday,
        Week_num AS week_num, Time AS time, order_counts, cups, revenues AS revenue, loaded_at
        FROM slot_entries""",
    "dedupe_redeliveries": """SELECT entry_id, any_value(shop_code) AS shop_code,
        any_value(counter) AS counter, any_value(Date) AS Date, any_value(Weekday) AS Weekday,
        any_value(Week_num) AS Week_num, any_value(Time) AS Time,
        any_value(order_counts) AS order_counts, any_value(cups) AS cups,
        any_value(revenues) AS revenues, any_value(loaded_at) AS loaded_at, count(*) AS n_copies
        FROM slot_entries GROUP BY entry_id""",
    "parse_dates": f"WITH {STRIPPED_ENTRIES_SQL.strip()} SELECT entry_id, Date AS date_text, pdate AS date FROM parsed",
    "coerce_measures": f"""WITH {STRIPPED_ENTRIES_SQL.strip()},
        v AS (SELECT entry_id,
          CASE WHEN regexp_full_match(os, {PLAIN_NUMBER}) THEN CAST(os AS DOUBLE) ELSE 0 END AS o,
          CASE WHEN regexp_full_match(cs, {PLAIN_NUMBER}) THEN CAST(cs AS DOUBLE) ELSE 0 END AS c,
          CASE WHEN regexp_full_match(rs, {PLAIN_NUMBER}) THEN CAST(rs AS DOUBLE) ELSE 0 END AS r
          FROM stripped)
        SELECT entry_id, o AS orders_value, c AS cups_value, r AS revenue_value,
          CAST(trunc(o) AS BIGINT) AS orders_whole, CAST(trunc(c) AS BIGINT) AS cups_whole,
          CAST(trunc(r) AS BIGINT) AS revenue_whole FROM v""",
    "normalize_slots": f"""WITH {STRIPPED_ENTRIES_SQL.strip()}
        SELECT DISTINCT Time AS time_text, ptime AS slot FROM parsed""",
    "slot_hour": f"""WITH t AS (SELECT DISTINCT Time AS time_text,
          regexp_replace(Time, {EDGE_SPACE}, '', 'g') AS s FROM slot_entries)
        SELECT time_text, CASE WHEN contains(s, ':') THEN TRY_CAST(split_part(s, ':', 1) AS INTEGER)
          WHEN regexp_full_match(s, {PLAIN_NUMBER}) THEN CAST(trunc(CAST(s AS DOUBLE) * 24) AS INTEGER)
          END AS hour FROM t""",
    "ingest_slot_entries": f"WITH {SALES_SQL.strip()} SELECT * FROM sales",
    "calendar_columns": f"""WITH {SALES_SQL.strip()}
        SELECT DISTINCT date, CAST(isodow(date) - 1 AS INTEGER) AS weekday_num,
          CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
          'W' || lpad(CAST(weekofyear(date) AS VARCHAR), 2, '0') AS week_num,
          date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
          strftime(date, '%Y/%m/%d') AS date_key FROM sales""",
    "next_week_dates": f"WITH {SALES_SQL.strip()}, {CALENDAR_SQL.strip()} SELECT * FROM next_week",
    "target_calendar": f"WITH {SALES_SQL.strip()}, {CALENDAR_SQL.strip()} SELECT * FROM tcal",
    "seasonal_lag_join": f"""WITH {SALES_SQL.strip()}, {CALENDAR_SQL.strip()}
        SELECT c.shop_code, c.counter, c.date, s.time, CAST(c.date - s.date AS INTEGER) AS lag_days,
          s.entry_id, s.cups, s.revenue
        FROM tcal c JOIN sales s ON s.shop_code = c.shop_code AND s.counter = c.counter
          AND (s.date = c.date - 7 OR s.date = c.date - 14)""",
    "slot_grid": f"""WITH {SALES_SQL.strip()}, {CALENDAR_SQL.strip()}
        SELECT DISTINCT c.shop_code, c.counter, c.date, s.time FROM tcal c
        JOIN (SELECT DISTINCT shop_code, counter, time FROM sales WHERE time IS NOT NULL) s
        USING (shop_code, counter)""",
    "slot_targets": f"{SLOT_TARGETS_SQL} SELECT * FROM slot_targets",
    "daily_targets": f"""{SLOT_TARGETS_SQL} SELECT shop_code, counter, date,
        sum(target_cups) AS target_cups, sum(target_rev) AS target_rev FROM slot_targets GROUP BY ALL""",
    "targets_for_date": f"""WITH {SALES_SQL.strip()},
        series AS (SELECT DISTINCT shop_code, counter FROM sales),
        slots AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time FROM range(10, 23) t(h))
        SELECT x.shop_code, x.counter, DATE '2026-06-22' AS date, x.time,
          (SELECT CAST(round_even(avg(s.cups), 0) AS BIGINT) FROM sales s WHERE s.shop_code = x.shop_code
             AND s.counter = x.counter AND s.time = x.time
             AND s.date IN (DATE '2026-06-15', DATE '2026-06-08')) AS target_cups,
          (SELECT CAST(round_even(avg(s.revenue), 0) AS BIGINT) FROM sales s WHERE s.shop_code = x.shop_code
             AND s.counter = x.counter AND s.time = x.time
             AND s.date IN (DATE '2026-06-15', DATE '2026-06-08')) AS target_rev
        FROM (SELECT * FROM series, slots) x""",
    "dense_targets": f"""WITH {SALES_SQL.strip()},
        bounds AS (SELECT shop_code, counter, min(date) AS lo, max(date) AS hi FROM sales GROUP BY ALL),
        days AS (SELECT shop_code, counter, CAST(unnest(generate_series(lo + 7, hi + 6, INTERVAL 1 DAY)) AS DATE) AS date
                 FROM bounds WHERE lo + 7 <= hi + 6),
        grid AS (SELECT d.*, lpad(CAST(h AS VARCHAR), 2, '0') || ':00' AS time FROM days d, range(10, 23) t(h)),
        hist AS (SELECT g.shop_code, g.counter, g.date, g.time, avg(s.cups) AS c, avg(s.revenue) AS r
                 FROM grid g JOIN sales s ON s.shop_code = g.shop_code AND s.counter = g.counter
                  AND s.time = g.time AND (s.date = g.date - 7 OR s.date = g.date - 14) GROUP BY ALL)
        SELECT g.shop_code, g.counter, g.date, 'W' || lpad(CAST(weekofyear(g.date) AS VARCHAR), 2, '0') AS week_num,
          g.time, CAST(round_even(h.c, 0) AS BIGINT) AS target_cups, CAST(round_even(h.r, 0) AS BIGINT) AS target_rev
        FROM grid g LEFT JOIN hist h USING (shop_code, counter, date, time)""",
    "scan_targets": f"WITH {SCANNED_TARGETS_SQL.strip()} SELECT * FROM scanned",
    "upsert_targets": f"WITH {UPSERTED_TARGETS_SQL.strip()} SELECT * FROM upserted",
    "refresh_targets": f"""{SLOT_TARGETS_SQL}, {UPSERTED_TARGETS_SQL.strip()}
        SELECT * FROM slot_targets
        UNION ALL
        SELECT u.shop_code, u.counter, u.date, u.week_num, u.time, u.target_cups, u.target_rev
        FROM upserted u WHERE NOT EXISTS (
          SELECT 1 FROM slot_targets n WHERE n.shop_code = u.shop_code AND n.counter = u.counter
            AND n.date = u.date AND n.time = u.time)""",
    "entry_quality_report": f"""WITH {STRIPPED_ENTRIES_SQL.strip()},
        landed AS (SELECT shop_code, CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
          count(*) - count(DISTINCT entry_id) AS n_redelivered FROM slot_entries GROUP BY ALL),
        checks AS (SELECT shop_code, CAST(loaded_at AS DATE) AS load_date,
          count(*) FILTER (WHERE coalesce(ds, '') = '') AS n_blank_date,
          count(*) FILTER (WHERE coalesce(ds, '') <> '' AND pdate IS NULL) AS n_bad_date,
          count(*) FILTER (WHERE NOT (coalesce(regexp_full_match(os, {PLAIN_NUMBER}), false)
            AND coalesce(regexp_full_match(cs, {PLAIN_NUMBER}), false)
            AND coalesce(regexp_full_match(rs, {PLAIN_NUMBER}), false))) AS n_bad_measure,
          count(*) FILTER (WHERE regexp_full_match(ts, {PLAIN_NUMBER})) AS n_fraction_time,
          count(*) FILTER (WHERE CAST(loaded_at AS DATE) - pdate > 1) AS n_late
          FROM parsed GROUP BY ALL)
        SELECT l.shop_code, l.load_date, l.n_rows, l.n_redelivered, c.n_blank_date, c.n_bad_date,
          c.n_bad_measure, c.n_fraction_time, c.n_late
        FROM landed l JOIN checks c USING (shop_code, load_date)""",
    "report_labels": f"""{DAILY_SQL},
        hol AS (SELECT DISTINCT CAST(holiday_date AS DATE) AS date FROM holidays),
        ws AS (SELECT *, date - CAST(isodow(date) - 1 AS INTEGER) AS mon FROM daily)
        SELECT shop_code, counter, date,
          strftime(date, '%m/%d(%a)') || CASE WHEN date IN (SELECT date FROM hol) THEN ' ★' ELSE '' END
            AS day_label,
          strftime(date, '%A') AS day_name,
          strftime(mon, '%m/%d') || '–' || strftime(mon + 6, '%m/%d') AS week_range,
          '$' || format('{{:,}}', CAST(actual_rev AS BIGINT)) AS rev_text,
          '$' || CAST(CAST(round_even(actual_rev / 1000, 0) AS BIGINT) AS VARCHAR) || 'K' AS rev_k_text
        FROM ws""",
    "daily_actuals": f"""{DAILY_SQL} SELECT shop_code, counter, date, weekday, week_num,
        actual_cups, actual_rev FROM daily""",
    "join_actual_target": f"""{DAILY_SQL} SELECT shop_code, counter, date, weekday, week_num,
        actual_cups, actual_rev, target_cups, target_rev FROM daily""",
    "attainment": f"{DAILY_SQL} SELECT shop_code, counter, date, achieved_pct FROM daily",
    "attainment_band": f"""{DAILY_SQL} SELECT shop_code, counter, date, achieved_pct,
        CASE WHEN achieved_pct >= 100 THEN 'met' WHEN achieved_pct >= 80 THEN 'near' ELSE 'missed' END AS band
        FROM daily""",
    "build_daily_summary": f"{DAILY_SQL} SELECT * FROM daily",
    "weekly_totals": f"""WITH {SALES_SQL.strip()} SELECT shop_code, counter, week_start,
        sum(cw) AS actual_cups, sum(rw) AS actual_rev FROM wsales GROUP BY ALL""",
    "cups_per_active_slot": f"""{WEEKLY_SQL} SELECT shop_code, counter, week_start, active AS active_slots,
        coalesce({_tenths('actual_cups', 'active')}, 0.0) AS avg_cups_per_hour FROM weeks""",
    "weekly_peak_hour": f"{WEEKLY_SQL} SELECT * FROM peaks",
    "build_weekly_summary": f"""{WEEKLY_SQL} SELECT w.shop_code, w.counter, w.week_start,
        'W' || lpad(CAST(weekofyear(w.week_start) AS VARCHAR), 2, '0') AS week_num,
        w.actual_cups, w.actual_rev, coalesce({_tenths('w.actual_cups', 'w.active')}, 0.0) AS avg_cups_per_hour,
        p.peak_hour FROM weeks w LEFT JOIN peaks p USING (shop_code, counter, week_start)""",
    "slice_period": f"""WITH {SALES_SQL.strip()} SELECT entry_id, shop_code, counter, date, time, cups, revenue
        FROM sales WHERE date BETWEEN DATE '2026-06-15' AND DATE '2026-06-21'""",
    "distinct_periods": f"""WITH {SALES_SQL.strip()} SELECT shop_code, counter, week_start,
        count(DISTINCT date) AS n_dates FROM wsales GROUP BY ALL""",
    "late_entry_report": f"""WITH {SALES_SQL.strip()} SELECT shop_code, week_start, count(*) AS n_entries,
        count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS n_late,
        CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days FROM wsales GROUP BY ALL""",
    "repeated_slot_report": f"""WITH {SALES_SQL.strip()} SELECT shop_code, counter, date, time,
        count(*) AS n_entries, min(cups) AS min_cups, max(cups) AS max_cups, min(revenue) AS min_revenue,
        max(revenue) AS max_revenue, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
        FROM sales GROUP BY ALL HAVING count(*) >= 2""",
    "daily_peak_slot": f"""WITH {SALES_SQL.strip()} SELECT shop_code, counter, date, time, cups, revenue, entry_id
        FROM sales QUALIFY row_number() OVER (PARTITION BY shop_code, counter, date
          ORDER BY cups DESC, time NULLS FIRST, entry_id) = 1""",
    "day_slot_profile": f"""WITH {SALES_SQL.strip()} SELECT shop_code, counter, date, entry_id, time, cups, revenue,
        CAST(row_number() OVER (PARTITION BY shop_code, counter ORDER BY time NULLS FIRST, entry_id) AS INTEGER) AS slot_rank
        FROM sales s WHERE date = (SELECT max(date) FROM sales x WHERE x.shop_code = s.shop_code AND x.counter = s.counter)""",
    "positive_sales": f"""WITH {SALES_SQL.strip()} SELECT entry_id, shop_code, counter, date, time, hour, cups, revenue
        FROM sales WHERE revenue > 0""",
    "flag_incomplete_days": f"""WITH {SALES_SQL.strip()} SELECT entry_id, shop_code, counter, date,
        count(*) OVER (PARTITION BY shop_code, counter, date) AS day_rows,
        CAST(CASE WHEN count(*) OVER (PARTITION BY shop_code, counter, date) < 5 THEN 1 ELSE 0 END AS INTEGER)
          AS is_incomplete_day FROM sales""",
    "week_ordinal": f"""WITH {SALES_SQL.strip()}, w AS (SELECT DISTINCT shop_code, counter, week_start
          FROM wsales WHERE revenue > 0)
        SELECT shop_code, counter, week_start, CAST((SELECT count(*) FROM w e WHERE e.shop_code = w.shop_code
          AND e.counter = w.counter AND e.week_start < w.week_start) AS INTEGER) AS week_idx FROM w""",
    "walk_forward_folds": f"""WITH {SALES_SQL.strip()}, w AS (SELECT shop_code, counter, week_start, count(*) AS n
          FROM wsales WHERE revenue > 0 GROUP BY ALL),
        r AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop_code, counter ORDER BY week_start) - 1 AS INTEGER) AS k,
          coalesce(sum(n) OVER (PARTITION BY shop_code, counter ORDER BY week_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_train FROM w)
        SELECT shop_code, counter, week_start AS test_week_start, k AS train_weeks,
          CAST(n_train AS BIGINT) AS n_train, n AS n_test FROM r WHERE k >= 2""",
}

HOLIDAY_SQL = """
hcal AS (SELECT holiday_date AS date, string_agg(DISTINCT name, ' / ' ORDER BY name) AS holiday_name
         FROM holidays GROUP BY holiday_date)"""

ORACLE_SQL.update({
    "tag_holidays": f"""{DAILY_SQL}, {HOLIDAY_SQL.strip()}
        SELECT d.shop_code, d.counter, d.date, CAST(CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
          coalesce(h.holiday_name, '') AS holiday_name FROM daily d LEFT JOIN hcal h USING (date)""",
    "week_kpis": f"""{DAILY_SQL},
        k AS (SELECT shop_code, counter, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
          sum(actual_rev) AS revenue, sum(actual_cups) AS cups, sum(target_rev) AS target_rev,
          count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
          max(achieved_pct) AS best_day_pct FROM daily GROUP BY ALL)
        SELECT shop_code, counter, week_start, CAST(revenue AS BIGINT) AS revenue, CAST(cups AS BIGINT) AS cups,
          CAST(target_rev AS BIGINT) AS target_rev, {_pct('revenue', 'target_rev')} AS achieved_pct, n_days,
          CAST(floor(revenue / n_days) AS BIGINT) AS rev_per_day, CAST(floor(cups / n_days) AS BIGINT) AS cups_per_day,
          first_date, last_date, best_day_pct FROM k""",
    "week_over_week": f"""{DAILY_SQL},
        k AS (SELECT shop_code, counter, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start,
          CAST(sum(actual_rev) AS BIGINT) AS revenue FROM daily GROUP BY ALL),
        p AS (SELECT *, lag(week_start) OVER (PARTITION BY shop_code, counter ORDER BY week_start) AS prev_week_start,
          revenue - lag(revenue) OVER (PARTITION BY shop_code, counter ORDER BY week_start) AS rev_change FROM k)
        SELECT shop_code, counter, week_start, revenue, prev_week_start, rev_change,
          CASE WHEN rev_change < 0 THEN 'down' ELSE 'up' END AS direction FROM p""",
    "last_n_rows": f"""{DAILY_SQL} SELECT * FROM daily
        QUALIFY row_number() OVER (PARTITION BY shop_code, counter ORDER BY date DESC) <= 5""",
    "latest_period": f"""{DAILY_SQL}, d AS (SELECT *, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start FROM daily)
        SELECT shop_code, counter, date, week_start, actual_rev, target_rev, achieved_pct FROM d
        WHERE week_start = (SELECT max(week_start) FROM d x WHERE x.shop_code = d.shop_code AND x.counter = d.counter)""",
    "weekly_trend": f"""WITH {SALES_SQL.strip()},
        w AS (SELECT shop_code, counter, week_start, sum(rw) AS actual_rev FROM wsales GROUP BY ALL)
        SELECT shop_code, counter, week_start, actual_rev,
          CAST(round_even(actual_rev / 1000.0, 0) AS BIGINT) AS rev_k,
          week_start = max(week_start) OVER (PARTITION BY shop_code, counter) AS is_latest FROM w""",
    "day_card": f"""{DAILY_SQL}, {HOLIDAY_SQL.strip()}
        SELECT d.shop_code, d.counter, d.date, d.actual_rev, d.target_rev, d.actual_cups, d.target_cups,
          d.achieved_pct, dayname(d.date) AS day_name, coalesce(h.holiday_name, '') AS holiday_name
        FROM daily d LEFT JOIN hcal h USING (date)
        QUALIFY row_number() OVER (PARTITION BY d.shop_code, d.counter ORDER BY d.date DESC) = 1""",
    "week_daily_view": f"""{DAILY_SQL}, {HOLIDAY_SQL.strip()}
        SELECT d.shop_code, d.counter, d.date,
          strftime(d.date, '%m/%d(%a)') || CASE WHEN h.date IS NOT NULL THEN ' ★' ELSE '' END AS day_label,
          d.actual_rev, nullif(d.target_rev, 0) AS target_rev, d.achieved_pct,
          CASE WHEN d.achieved_pct >= 100 THEN 'met' WHEN d.achieved_pct >= 80 THEN 'near' ELSE 'missed' END AS band
        FROM daily d LEFT JOIN hcal h USING (date)""",
    "coverage_profile": f"""WITH {SALES_SQL.strip()},
        pw AS (SELECT shop_code, counter, week_start, count(*) AS n FROM wsales WHERE revenue > 0 GROUP BY ALL),
        pos AS (SELECT shop_code, counter, count(*) AS k, arg_max(n, week_start) AS last_n FROM pw GROUP BY ALL)
        SELECT s.shop_code, s.counter, count(*) AS n_rows, count(DISTINCT s.date) AS n_days,
          count(DISTINCT s.week_start) AS n_weeks, min(s.date) AS first_date, max(s.date) AS last_date,
          count(DISTINCT s.date) < 14 AS short_history, coalesce(any_value(p.k), 0) < 3 AS few_weeks,
          coalesce(any_value(p.last_n), 0) < 10 AS thin_test
        FROM wsales s LEFT JOIN pos p USING (shop_code, counter) GROUP BY s.shop_code, s.counter""",
    "shop_weekly_rollup": f"""{DAILY_SQL},
        k AS (SELECT shop_code, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start, sum(actual_rev) AS revenue,
          sum(actual_cups) AS cups, sum(target_rev) AS target_rev, count(DISTINCT counter) AS n_counters
          FROM daily GROUP BY ALL)
        SELECT shop_code, week_start, CAST(revenue AS BIGINT) AS revenue, CAST(cups AS BIGINT) AS cups,
          CAST(target_rev AS BIGINT) AS target_rev, n_counters, {_pct('revenue', 'target_rev')} AS achieved_pct FROM k""",
    "city_weekly_rollup": f"""{DAILY_SQL},
        k AS (SELECT shop_code, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start, sum(actual_rev) AS revenue,
          sum(actual_cups) AS cups, sum(target_rev) AS target_rev FROM daily GROUP BY ALL),
        c AS (SELECT s.city, k.week_start, sum(k.revenue) AS revenue, sum(k.cups) AS cups,
          sum(k.target_rev) AS target_rev, count(DISTINCT k.shop_code) AS n_shops
          FROM k LEFT JOIN shops s USING (shop_code) GROUP BY ALL)
        SELECT city, week_start, CAST(revenue AS BIGINT) AS revenue, CAST(cups AS BIGINT) AS cups,
          CAST(target_rev AS BIGINT) AS target_rev, n_shops, {_pct('revenue', 'target_rev')} AS achieved_pct FROM c""",
    "chain_weekly_leaderboard": f"""{DAILY_SQL},
        k AS (SELECT shop_code, date - CAST(isodow(date) - 1 AS INTEGER) AS week_start, sum(actual_rev) AS revenue,
          sum(target_rev) AS target_rev FROM daily GROUP BY ALL),
        p AS (SELECT week_start, shop_code, {_pct('revenue', 'target_rev')} AS achieved_pct,
          CAST(revenue AS BIGINT) AS revenue FROM k),
        r AS (SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
          ORDER BY achieved_pct DESC, revenue DESC, shop_code) AS INTEGER) AS rank, shop_code, achieved_pct, revenue
          FROM p WHERE achieved_pct IS NOT NULL)
        SELECT * FROM r WHERE rank <= 10""",
    "staffing_needs": f"""{SLOT_TARGETS_SQL},
        t AS (SELECT shop_code, date, time, sum(target_cups) AS target_cups FROM slot_targets
              WHERE date >= DATE '2026-07-06' GROUP BY ALL)
        SELECT t.shop_code, t.date, t.time, CAST(t.target_cups AS BIGINT) AS target_cups,
          s.cups_per_staff_hour AS capacity,
          CAST(CASE WHEN s.cups_per_staff_hour IS NULL THEN NULL WHEN t.target_cups <= 0 THEN 0
               ELSE ceil(t.target_cups / s.cups_per_staff_hour) END AS BIGINT) AS staff
        FROM t LEFT JOIN shops s USING (shop_code)""",
    "weather_revenue_profile": f"""WITH {SALES_SQL.strip()},
        days AS (SELECT shop_code, date, sum(rw) AS revenue FROM wsales GROUP BY ALL),
        notes AS (SELECT DISTINCT shop_code, note_date AS date,
          lower(regexp_replace(weather, {EDGE_SPACE}, '', 'g')) AS weather_key
          FROM day_notes WHERE weather IS NOT NULL)
        SELECT n.weather_key, count(*) AS n_days, avg(d.revenue) AS mean_rev
        FROM notes n JOIN days d USING (shop_code, date) WHERE n.weather_key <> '' GROUP BY ALL""",
    "long_weekend_flags": f"""WITH {SALES_SQL.strip()},
        days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM sales),
        f AS (SELECT d.date, CASE WHEN isodow(d.date) >= 6 OR d.date IN (SELECT holiday_date FROM holidays)
          THEN 1 ELSE 0 END AS off FROM days d),
        g AS (SELECT *, sum(1 - off) OVER (ORDER BY date) AS grp FROM f)
        SELECT date, CAST(off AS INTEGER) AS is_day_off,
          CAST(CASE WHEN off = 1 THEN sum(off) OVER (PARTITION BY grp) ELSE 0 END AS INTEGER) AS run_length,
          CAST(CASE WHEN off = 1 AND sum(off) OVER (PARTITION BY grp) >= 3 THEN 1 ELSE 0 END AS INTEGER) AS is_long_weekend
        FROM g""",
    "slot_heatmap": f"""WITH {SALES_SQL.strip()},
        cells AS (SELECT shop_code, counter, week_start, time, date, sum(cw) AS cups FROM wsales
          WHERE time >= '10:00' AND time <= '22:00' AND time IN (SELECT lpad(CAST(h AS VARCHAR), 2, '0') || ':00'
            FROM range(10, 23) t(h)) GROUP BY ALL),
        ws AS (SELECT DISTINCT shop_code, counter, week_start, time FROM cells),
        wd AS (SELECT DISTINCT shop_code, counter, week_start, date FROM wsales)
        SELECT ws.shop_code, ws.counter, ws.week_start, ws.time, wd.date, CAST(coalesce(c.cups, 0) AS BIGINT) AS cups
        FROM ws JOIN wd USING (shop_code, counter, week_start)
        LEFT JOIN cells c USING (shop_code, counter, week_start, time, date)""",
    "forecast_features": f"""WITH {SALES_SQL.strip()}, {HOLIDAY_SQL.strip()},
        f AS (SELECT *, count(*) OVER (PARTITION BY shop_code, counter, date) AS day_rows FROM wsales)
        SELECT f.entry_id, f.shop_code, f.counter, f.date, f.week_start,
          CAST(isodow(f.date) - 1 AS INTEGER) AS weekday_num, f.hour,
          CAST(CASE WHEN isodow(f.date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
          CAST(CASE WHEN h.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
          CAST(CASE WHEN f.day_rows < 5 THEN 1 ELSE 0 END AS INTEGER) AS is_incomplete_day, f.revenue
        FROM f LEFT JOIN hcal h USING (date) WHERE f.revenue > 0""",
    "holdout_split": f"""WITH {SALES_SQL.strip()},
        p AS (SELECT * FROM wsales WHERE revenue > 0)
        SELECT entry_id, shop_code, counter, week_start,
          CASE WHEN week_start = max(week_start) OVER (PARTITION BY shop_code, counter) THEN 'test' ELSE 'train' END AS split
        FROM p""",
    "seasonal_mean_forecast": f"""WITH {SALES_SQL.strip()},
        p AS (SELECT *, CAST(isodow(date) - 1 AS INTEGER) AS wd,
          max(week_start) OVER (PARTITION BY shop_code, counter) AS last_week FROM wsales WHERE revenue > 0)
        SELECT t.entry_id, t.shop_code, t.counter, t.revenue AS actual,
          coalesce((SELECT avg(x.revenue) FROM p x WHERE x.shop_code = t.shop_code AND x.counter = t.counter
                      AND x.week_start < t.week_start AND x.wd = t.wd AND x.hour = t.hour),
                   (SELECT avg(x.revenue) FROM p x WHERE x.shop_code = t.shop_code AND x.counter = t.counter
                      AND x.week_start < t.week_start)) AS forecast
        FROM p t WHERE t.week_start = t.last_week""",
})

# Statements over the table as it was known on an earlier day, and over the runs of the shops.
SUMMARY_FIGURES = ("actual_cups", "actual_rev", "target_cups", "target_rev", "achieved_pct")


def _as_known(sql: str, day: str) -> str:
    """The statement over the rows that had landed before ``day``."""
    return sql.replace("FROM slot_entries", f"FROM (SELECT * FROM slot_entries WHERE loaded_at < TIMESTAMP '{day}')")


DAILY_SUMMARY_CHANGES_SQL = f"""
SELECT n.shop_code, n.counter, n.date, CASE WHEN o.date IS NULL THEN 'added' ELSE 'restated' END AS change,
  {", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in SUMMARY_FIGURES)}
FROM ({DAILY_SQL} SELECT * FROM daily) n
LEFT JOIN ({_as_known(DAILY_SQL, "2026-06-22")} SELECT * FROM daily) o USING (shop_code, counter, date)
WHERE o.date IS NULL OR ({" OR ".join(f"o.{c} <> n.{c}" for c in SUMMARY_FIGURES[:4])})"""


def _target_run(day: str) -> str:
    run = _as_known(SLOT_TARGETS_SQL, day).replace("2026-07-01", day)
    return f"SELECT *, DATE '{day}' AS planned_on FROM ({run} SELECT * FROM slot_targets)"


WEEKLY_TARGET_RUNS_SQL = f"""
WITH {UPSERTED_TARGETS_SQL.strip()},
runs AS (
  {" UNION ALL ".join(map(_target_run, ("2026-06-10", "2026-06-17", "2026-06-24", "2026-07-01")))}
  UNION ALL SELECT shop_code, counter, date, week_num, time, target_cups, target_rev, NULL FROM upserted)
SELECT shop_code, counter, date, time, week_num, target_cups, target_rev, planned_on FROM runs
QUALIFY row_number() OVER (PARTITION BY shop_code, counter, date, time ORDER BY planned_on DESC NULLS LAST) = 1"""

NEW_BRANCH_FORECAST_SQL = f"""
WITH {SALES_SQL.strip()},
pos AS (SELECT *, isodow(date) AS wd FROM wsales WHERE revenue > 0),
first_weeks AS (SELECT DISTINCT shop_code, counter, week_start FROM pos
  QUALIFY dense_rank() OVER (PARTITION BY shop_code, counter ORDER BY week_start) <= 2),
days AS (SELECT shop_code, date, wd, hour, sum(revenue) AS s, count(*) AS n FROM pos GROUP BY ALL),
asked AS (SELECT DISTINCT shop_code, week_start, wd, hour FROM pos JOIN first_weeks USING (shop_code, counter, week_start)),
means AS (
  SELECT a.shop_code, a.week_start, a.wd, a.hour, sum(d.s) AS all_s, sum(d.n) AS all_n,
    sum(d.s) FILTER (WHERE d.wd = a.wd AND d.hour = a.hour) AS cell_s,
    sum(d.n) FILTER (WHERE d.wd = a.wd AND d.hour = a.hour) AS cell_n
  FROM asked a JOIN days d ON d.shop_code <> a.shop_code AND d.date < a.week_start GROUP BY ALL)
SELECT p.entry_id, p.shop_code, p.counter, p.date, p.time, p.revenue AS actual,
  coalesce(m.cell_s / m.cell_n, m.all_s / m.all_n) AS forecast,
  CAST(coalesce(m.cell_n, m.all_n, 0) AS BIGINT) AS n_source
FROM pos p JOIN first_weeks f USING (shop_code, counter, week_start)
LEFT JOIN means m ON m.shop_code = p.shop_code AND m.week_start = p.week_start AND m.wd = p.wd
  AND m.hour IS NOT DISTINCT FROM p.hour"""


def _last_entered(value: str) -> str:
    return f"arg_max({value}, (entered_at, note_id)) FILTER (WHERE {value} IS NOT NULL)"


def _cell(name: str) -> str:
    return f"nullif(regexp_replace({name}, {EDGE_SPACE}, '', 'g'), '')"


EXTERNAL_FACTORS_SQL = f"""
WITH {SALES_SQL.strip()},
cells AS (SELECT DISTINCT note_id, shop_code, note_date AS date, entered_at, school_holiday, lower({_cell("weather")}) AS weather,
  {_cell("nearby_event")} AS nearby_event, {_cell("special_day")} AS special_day, {_cell("note")} AS note FROM day_notes),
noted AS (SELECT shop_code, date, {", ".join(f"{_last_entered(c)} AS {c}" for c in ("weather", "nearby_event", "school_holiday", "special_day"))},
  string_agg(note, chr(10) ORDER BY entered_at, note_id) AS note FROM cells GROUP BY ALL),
days AS (SELECT DISTINCT shop_code, date FROM sales UNION SELECT shop_code, date FROM noted),
span AS (SELECT CAST(unnest(generate_series(DATE '2022-12-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
off AS (SELECT date, isodow(date) >= 6 OR date IN (SELECT holiday_date FROM holidays) AS off FROM span),
around AS (SELECT date, off AND (lag(off, 1) OVER w AND lag(off, 2) OVER w OR lag(off, 1) OVER w AND lead(off, 1) OVER w
  OR lead(off, 1) OVER w AND lead(off, 2) OVER w) AS long FROM off WINDOW w AS (ORDER BY date))
SELECT d.shop_code, d.date, CAST(isodow(d.date) >= 6 AS INTEGER) AS is_weekend,
  CAST(d.date IN (SELECT holiday_date FROM holidays) AS INTEGER) AS is_holiday, CAST(a.long AS INTEGER) AS is_long_weekend,
  n.weather, n.nearby_event, n.school_holiday, n.special_day, n.note
FROM days d JOIN around a USING (date) LEFT JOIN noted n USING (shop_code, date)"""

WEEKLY_REPORT_SQL = f"""
{DAILY_SQL},
{WEEKLY_SQL.strip().removeprefix("WITH").strip().removeprefix(SALES_SQL.strip()).strip().removeprefix(",")},
d AS (SELECT *, date - CAST(isodow(date) - 1 AS INTEGER) AS monday FROM daily),
k AS (SELECT shop_code, counter, monday AS week_start, CAST(sum(actual_rev) AS BIGINT) AS revenue,
  CAST(sum(actual_cups) AS BIGINT) AS cups, CAST(sum(target_rev) AS BIGINT) AS target_rev,
  count(*) FILTER (WHERE achieved_pct >= 100) AS days_met,
  count(*) FILTER (WHERE achieved_pct >= 80 AND achieved_pct < 100) AS days_near,
  count(*) FILTER (WHERE achieved_pct IS NULL OR achieved_pct < 80) AS days_missed,
  (SELECT x.date FROM d x WHERE x.shop_code = d.shop_code AND x.counter = d.counter AND x.monday = d.monday
    AND x.achieved_pct IS NOT NULL ORDER BY x.achieved_pct DESC, x.date LIMIT 1) AS best_date
  FROM d GROUP BY shop_code, counter, monday)
SELECT k.shop_code, k.counter, k.week_start, strftime(k.week_start, '%m/%d') || '–' || strftime(k.week_start + 6, '%m/%d') AS week_range,
  k.revenue, k.cups, k.target_rev, {_pct("k.revenue", "k.target_rev")} AS achieved_pct,
  k.revenue - lag(k.revenue) OVER (PARTITION BY k.shop_code, k.counter ORDER BY k.week_start) AS rev_change,
  coalesce({_tenths("w.actual_cups", "w.active")}, 0.0) AS avg_cups_per_hour, p.peak_hour, days_met, days_near, days_missed, best_date,
  coalesce((SELECT string_agg(name, ' / ' ORDER BY holiday_date, name) FROM (SELECT DISTINCT holiday_date, name FROM holidays) h
    WHERE h.holiday_date BETWEEN k.week_start AND k.week_start + 6), '') AS holiday_names
FROM k JOIN weeks w USING (shop_code, counter, week_start) LEFT JOIN peaks p USING (shop_code, counter, week_start)"""

ADJUSTED_TARGET_BACKTEST_SQL = f"""
{SLOT_TARGETS_SQL.strip()},
days AS (SELECT shop_code, date, week_start, sum(rw) AS revenue FROM wsales GROUP BY ALL),
weathers AS (SELECT DISTINCT shop_code, note_date AS date, lower({_cell("weather")}) AS weather FROM day_notes
  WHERE {_cell("weather")} IS NOT NULL),
feasts AS (SELECT DISTINCT holiday_date AS date FROM holidays),
weeks AS (SELECT DISTINCT shop_code, week_start FROM days),
usual AS (SELECT w.shop_code, w.week_start, avg(d.revenue) AS usual FROM weeks w
  JOIN days d ON d.shop_code = w.shop_code AND d.date < w.week_start GROUP BY ALL),
on_feasts AS (SELECT w.shop_code, w.week_start, avg(d.revenue) AS mean FROM weeks w
  JOIN days d ON d.shop_code = w.shop_code AND d.date < w.week_start WHERE d.date IN (FROM feasts) GROUP BY ALL),
in_weather AS (SELECT w.shop_code, w.week_start, n.weather, avg(d.revenue) AS mean FROM weeks w
  JOIN days d ON d.shop_code = w.shop_code AND d.date < w.week_start
  JOIN weathers n ON n.shop_code = d.shop_code AND n.date = d.date GROUP BY ALL),
factors AS (SELECT d.shop_code, d.date,
  coalesce(CASE WHEN u.usual > 0 AND d.date IN (FROM feasts) THEN f.mean / u.usual END, 1) *
  coalesce((SELECT avg(i.mean) / u.usual FROM in_weather i JOIN weathers n ON n.shop_code = i.shop_code AND n.weather = i.weather
    WHERE u.usual > 0 AND i.shop_code = d.shop_code AND i.week_start = d.week_start AND n.date = d.date), 1) AS factor
  FROM days d LEFT JOIN usual u USING (shop_code, week_start) LEFT JOIN on_feasts f USING (shop_code, week_start)),
scores AS (SELECT s.shop_code, s.counter, s.week_start, count(*) AS n_test,
  avg(abs(s.revenue - t.target_rev) / s.revenue) * 100 AS target_mape,
  avg(abs(s.revenue - t.target_rev * f.factor) / s.revenue) * 100 AS adjusted_mape
  FROM wsales s JOIN slot_targets t USING (shop_code, counter, date, time) JOIN factors f USING (shop_code, date)
  WHERE s.revenue > 0 GROUP BY ALL)
SELECT *, round_even(target_mape - adjusted_mape, 1) AS gain FROM scores"""

UNKEYED_GAPS_SQL = f"""
WITH {SALES_SQL.strip()},
opening AS (SELECT shop_code, CAST(left(first_slot, 2) AS INTEGER) AS opens, CAST(left(last_slot, 2) AS INTEGER) AS closes
  FROM shops WHERE regexp_full_match(first_slot, '([01][0-9]|2[0-3]):00') AND regexp_full_match(last_slot, '([01][0-9]|2[0-3]):00')),
spans AS (SELECT shop_code, counter, opens, closes, min(date) AS lo, max(date) AS hi FROM sales JOIN opening USING (shop_code) GROUP BY ALL),
due AS (SELECT shop_code, counter, CAST(d.day AS DATE) AS date, h.hour FROM spans,
  LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day) d,
  LATERAL (SELECT unnest(range(opens, closes + 1)) AS hour) h),
marked AS (SELECT *, EXISTS (SELECT 1 FROM sales s WHERE s.shop_code = due.shop_code AND s.counter = due.counter
  AND s.date = due.date AND s.hour = due.hour) AS keyed FROM due),
runs AS (SELECT *, count(*) FILTER (WHERE keyed) OVER (PARTITION BY shop_code, counter ORDER BY date, hour) AS run,
  count(*) FILTER (WHERE keyed) OVER (PARTITION BY shop_code, counter) AS all_keyed FROM marked)
SELECT shop_code, counter, min(date) AS from_date, lpad(CAST(arg_min(hour, (date, hour)) AS VARCHAR), 2, '0') || ':00' AS from_time,
  max(date) AS to_date, lpad(CAST(arg_max(hour, (date, hour)) AS VARCHAR), 2, '0') || ':00' AS to_time, count(*) AS n_slots
FROM runs WHERE NOT keyed AND run BETWEEN 1 AND all_keyed - 1 GROUP BY shop_code, counter, run"""

REVENUE_BRIDGE_SQL = f"""
WITH {SALES_SQL.strip()},
weeks AS (SELECT shop_code, week_start, sum(rw) AS revenue FROM wsales GROUP BY ALL),
pairs AS (SELECT coalesce(n.week_start, o.week_start + 364) AS week_start, n.revenue AS now, o.revenue AS past
  FROM weeks n FULL JOIN weeks o ON o.shop_code = n.shop_code AND o.week_start + 364 = n.week_start),
sums AS (SELECT week_start, CAST(sum(now) AS BIGINT) AS revenue, CAST(sum(past) AS BIGINT) AS last_year,
  count(*) FILTER (WHERE now IS NOT NULL AND past IS NOT NULL) AS n_same,
  count(*) FILTER (WHERE past IS NULL) AS n_new, count(*) FILTER (WHERE now IS NULL) AS n_lost,
  CAST(coalesce(sum(now - past), 0) AS BIGINT) AS same_change,
  CAST(coalesce(sum(now) FILTER (WHERE past IS NULL), 0) AS BIGINT) AS new_revenue,
  CAST(coalesce(sum(past) FILTER (WHERE now IS NULL), 0) AS BIGINT) AS lost_revenue
  FROM pairs GROUP BY week_start HAVING count(now) > 0 AND count(past) > 0)
SELECT *, {_pct("same_change", "(last_year - lost_revenue)")} AS same_growth_pct FROM sums"""

ORACLE_SQL |= {
    "adjusted_target_backtest": ADJUSTED_TARGET_BACKTEST_SQL,
    "unkeyed_gaps": UNKEYED_GAPS_SQL,
    "revenue_bridge": REVENUE_BRIDGE_SQL,
    "daily_summary_changes": DAILY_SUMMARY_CHANGES_SQL,
    "weekly_target_runs": WEEKLY_TARGET_RUNS_SQL,
    "build_external_factors": EXTERNAL_FACTORS_SQL,
    "weekly_report": WEEKLY_REPORT_SQL,
}
