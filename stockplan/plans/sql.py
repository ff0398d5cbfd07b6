"""SQL statements (DuckDB dialect) of what the exactly-defined queries return.

Each constant is a single SELECT over the stored tables registered as views
under their own names (``sale_history``, ``monthly_demand``, ``export_lines``,
``plan_settings`` and others). They restate the rules independently of the DataFrame
code and are compared with it in the tests. Queries whose output is learned
(models, forecasts) or approximate have no entry.
"""

from __future__ import annotations

# A finite decimal with '.' as decimal point and an optional exponent.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# D/M/YYYY, optionally followed by a space and a time of day.
_DAY_FIRST = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"

_IS_NUMBER = (f"coalesce(regexp_full_match(trim(qty), '{_NUMBER}') "
              "AND isfinite(TRY_CAST(trim(qty) AS DOUBLE)), false)")
_LENIENT_QTY = (f"CASE WHEN {_IS_NUMBER} THEN coalesce(TRY_CAST(round_even(TRY_CAST(trim(qty) AS DOUBLE), 0) "
                "AS BIGINT), 0) ELSE 0 END")
_DAY = (f"CASE WHEN regexp_full_match(trim(sale_date), '{_DAY_FIRST}') THEN "
        "CAST(try_strptime(split_part(trim(sale_date), ' ', 1), '%d/%m/%Y') AS DATE) END")
_STATUS = (f"CASE WHEN sale_date IS NULL OR trim(sale_date) = '' THEN 'missing' "
           f"WHEN ({_DAY}) IS NOT NULL THEN 'ok' ELSE 'invalid' END")
_BLANK_QTY = "(trim(qty) IS NULL OR trim(qty) = '' OR lower(trim(qty)) = 'nan')"

# The day of a ``sale_date`` text and the lenient whole units of a ``qty`` text, as SQL.
SALE_DAY_EXPR = _DAY
LENIENT_QTY_EXPR = _LENIENT_QTY

_PARSED = f"""parsed AS (
  SELECT source_file, line_no, sale_date AS raw_date, qty AS raw_qty, {_DAY} AS day,
         CAST(product_code AS BIGINT) AS product_id, product_name, unit,
         {_LENIENT_QTY} AS qty, received_at, {_STATUS} AS status
  FROM sale_history),
dated AS (SELECT * FROM parsed WHERE day IS NOT NULL),
bounds AS (SELECT quantile_cont(qty, 0.05) AS lo, quantile_cont(qty, 0.95) AS hi FROM dated),
clean AS (SELECT d.* FROM dated d, bounds b WHERE d.qty >= b.lo AND d.qty <= b.hi)"""

_DAILY = f"""{_PARSED},
daily AS (
  SELECT day, product_id, product_name, unit, CAST(sum(qty) AS BIGINT) AS qty FROM clean
  WHERE day IS NOT NULL AND product_id IS NOT NULL AND product_name IS NOT NULL AND unit IS NOT NULL
  GROUP BY ALL),
pday AS (
  SELECT product_id, day, CAST(sum(qty) AS BIGINT) AS qty,
         min(product_name || chr(1) || unit) AS pair
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, day ORDER BY product_name, unit) AS r
        FROM daily) GROUP BY product_id, day),
labels AS (
  SELECT product_id, day, product_name, unit FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, day ORDER BY product_name, unit) AS r
    FROM daily) WHERE r = 1),
catalog AS (
  SELECT p.product_id, p.first_day, p.last_day, l.product_name, l.unit, p.n_sale_days, p.total_qty
  FROM (SELECT product_id, min(day) AS first_day, max(day) AS last_day,
               count(DISTINCT day) AS n_sale_days, CAST(sum(qty) AS BIGINT) AS total_qty
        FROM daily GROUP BY product_id) p
  JOIN labels l ON l.product_id = p.product_id AND l.day = p.first_day),
spine AS (
  SELECT c.product_id, CAST(unnest(generate_series(c.first_day, c.last_day, INTERVAL 1 DAY)) AS DATE) AS day,
         c.product_name AS cat_name, c.unit AS cat_unit
  FROM catalog c),
filled AS (
  SELECT s.product_id, s.day, coalesce(l.product_name, s.cat_name) AS product_name,
         coalesce(l.unit, s.cat_unit) AS unit, coalesce(p.qty, 0) AS qty
  FROM spine s
  LEFT JOIN pday p ON p.product_id = s.product_id AND p.day = s.day
  LEFT JOIN labels l ON l.product_id = s.product_id AND l.day = s.day),
features AS (
  SELECT *, CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(month(day) AS INTEGER) AS month,
         CAST(quarter(day) AS INTEGER) AS quarter,
         CAST(CASE WHEN isodow(day) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         avg(qty) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
         avg(qty) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
  FROM filled),
split AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) AS row_index,
         count(*) OVER (PARTITION BY product_id) AS n_rows
  FROM features),
laststate AS (
  SELECT f.product_id, f.ma_7, f.ma_30, c.first_day, c.last_day, c.product_name, c.unit,
         (SELECT count(*) FROM features g WHERE g.product_id = f.product_id) AS n_rows
  FROM features f JOIN catalog c ON c.product_id = f.product_id AND f.day = c.last_day)"""

_STAND_IN = f"""{_DAILY},
forecast AS (
  SELECT f.product_id, CAST(f.day + INTERVAL 371 DAY AS DATE) AS day, c.product_name, c.unit,
         f.qty AS forecast_qty
  FROM filled f JOIN catalog c ON c.product_id = f.product_id
  WHERE f.day + INTERVAL 371 DAY BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')"""

_ACTUALS = """actuals AS (
  SELECT make_date(CAST(substr(trim(year_month), 1, 4) AS INTEGER),
                   CAST(substr(trim(year_month), 5, 2) AS INTEGER), 1) AS month_start,
         CAST(trim(CAST(product_code AS VARCHAR)) AS BIGINT) AS product_id, product_name,
         CAST(coalesce(qty, 0) AS BIGINT) AS actual_qty
  FROM monthly_demand),
actual_totals AS (
  SELECT month_start, product_id, product_name, CAST(sum(actual_qty) AS BIGINT) AS actual_qty
  FROM actuals WHERE product_name IS NOT NULL GROUP BY ALL)"""

_COMPARISON = f"""{_STAND_IN},
{_ACTUALS},
monthly AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, product_id, product_name, unit,
         CAST(sum(forecast_qty) AS BIGINT) AS forecast_qty
  FROM forecast GROUP BY ALL),
levels AS (
  SELECT m.month_start, m.product_id, m.product_name, m.unit, a.product_name AS actual_name,
         m.forecast_qty, a.actual_qty,
         CAST(round_even(m.forecast_qty * 1.05::DOUBLE, 0) AS BIGINT) AS stock_min,
         CAST(round_even(m.forecast_qty * 1.15::DOUBLE, 0) AS BIGINT) AS stock_ideal,
         CAST(round_even(m.forecast_qty * 1.25::DOUBLE, 0) AS BIGINT) AS stock_max
  FROM monthly m JOIN actual_totals a ON a.month_start = m.month_start AND a.product_id = m.product_id),
comparison AS (
  SELECT month_start, product_id, product_name, unit, actual_name, forecast_qty, actual_qty,
         stock_min, stock_ideal, stock_max,
         CASE WHEN actual_qty = 0 THEN (CASE WHEN forecast_qty = 0 THEN 0.0 ELSE 100.0 END)
              ELSE round_even(CAST(forecast_qty - actual_qty AS DOUBLE) / actual_qty * 100.0, 2) END AS pct_error,
         forecast_qty - actual_qty AS diff_forecast, stock_min - actual_qty AS diff_min,
         stock_ideal - actual_qty AS diff_ideal, stock_max - actual_qty AS diff_max
  FROM levels)"""


def _safety(m: str, s: str, lead: str, prefix: str = "stock_") -> str:
    """Safety-stock levels (z = 1.645) as three SQL select items."""
    safety = f"(1.645 * sqrt({lead}) * coalesce({s}, 0.0))"
    low = f"(coalesce({m}, 0.0) * {lead} / 30.0 + {safety})"
    ideal = f"(coalesce({m}, 0.0) * ({lead} / 30.0 + 1.0) + {safety})"
    high = f"({ideal} + coalesce({m}, 0.0) * 0.5)"
    return ", ".join(f"CAST(round_even(greatest({v}, 0.0), 0) AS BIGINT) AS {prefix}{n}"
                     for v, n in ((low, "min"), (ideal, "ideal"), (high, "max")))


_LEAD = "(SELECT CAST(value AS DOUBLE) FROM plan_settings WHERE trim(setting) = 'lead_time_days')"
_END = "(SELECT CAST(trim(value) AS DATE) FROM plan_settings WHERE trim(setting) = 'forecast_end_date')"

SALES_HISTORY_LOAD_SQL = f"""WITH {_PARSED}
SELECT source_file, line_no, day, product_id, product_name, unit, qty FROM clean"""

QUANTITY_ROUNDING_SQL = f"""SELECT source_file, line_no, qty AS raw_qty, {_LENIENT_QTY} AS qty,
       {_IS_NUMBER} AS is_number
FROM sale_history"""

QUANTITY_VALIDATION_REPORT_SQL = f"""SELECT source_file, line_no, CAST(product_code AS BIGINT) AS product_code,
       qty AS raw_qty,
       CASE WHEN regexp_full_match(qty, '-?[0-9]+,[0-9]+') THEN 'decimal_comma' ELSE 'not_a_number' END AS reason
FROM sale_history
WHERE NOT {_BLANK_QTY} AND NOT {_IS_NUMBER}"""

SALE_DATE_PARSING_SQL = f"""SELECT source_file, line_no, sale_date AS raw_date, {_DAY} AS day, {_STATUS} AS status
FROM sale_history"""

OUTLIER_BOUNDS_SQL = f"""WITH {_PARSED}
SELECT b.lo AS lower_bound, b.hi AS upper_bound, CAST(count(*) AS BIGINT) AS lines_in,
       CAST(count(*) FILTER (WHERE d.qty >= b.lo AND d.qty <= b.hi) AS BIGINT) AS lines_kept,
       CAST(count(*) FILTER (WHERE NOT (d.qty >= b.lo AND d.qty <= b.hi)) AS BIGINT) AS lines_removed
FROM dated d, bounds b GROUP BY b.lo, b.hi"""

SALES_LINE_REJECTS_SQL = f"""WITH {_PARSED}
SELECT source_file, line_no, product_id AS product_code, raw_date, raw_qty, qty,
       CASE WHEN status = 'missing' THEN 'missing_date' WHEN status = 'invalid' THEN 'invalid_date'
            ELSE 'outlier' END AS reason
FROM parsed p, bounds b
WHERE p.status <> 'ok' OR NOT (p.qty >= b.lo AND p.qty <= b.hi)"""

PRODUCT_NAME_CONFLICTS_SQL = """SELECT product_code, CAST(len(names) AS BIGINT) AS n_names,
       CAST(len(units) AS BIGINT) AS n_units, names, units, n_lines
FROM (SELECT CAST(product_code AS BIGINT) AS product_code,
             list_sort(list_distinct(list(product_name))) AS names,
             list_sort(list_distinct(list(unit))) AS units, CAST(count(*) AS BIGINT) AS n_lines
      FROM sale_history WHERE product_code IS NOT NULL GROUP BY product_code)
WHERE len(names) > 1 OR len(units) > 1"""

REPEATED_SALE_LINES_SQL = """SELECT source_file, line_no, min(qty) AS qty_text, CAST(count(*) AS BIGINT) AS occurrences
FROM sale_history GROUP BY source_file, line_no HAVING count(*) > 1"""

LATE_ARRIVAL_PROFILE_SQL = f"""WITH {_PARSED}
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE d <= 2) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE d BETWEEN 3 AND 30) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE d > 30) AS BIGINT) AS very_late,
       CAST(max(d) AS BIGINT) AS max_delay_days
FROM (SELECT day, date_diff('day', day, CAST(received_at AS DATE)) AS d FROM dated)
GROUP BY ALL"""

TRIM_IMPACT_BY_PRODUCT_SQL = f"""WITH {_PARSED}
SELECT product_id, CAST(count(*) AS BIGINT) AS lines_in, CAST(sum(qty) AS BIGINT) AS qty_in,
       CAST(count(*) FILTER (WHERE NOT (qty >= lo AND qty <= hi)) AS BIGINT) AS lines_removed,
       CAST(coalesce(sum(qty) FILTER (WHERE NOT (qty >= lo AND qty <= hi)), 0) AS BIGINT) AS qty_removed
FROM dated, bounds WHERE product_id IS NOT NULL GROUP BY product_id"""

ACTUALS_LOAD_SQL = f"""WITH {_ACTUALS}
SELECT month_start, product_id, product_name, actual_qty FROM actuals"""

ACTUALS_NAME_CONFLICTS_SQL = f"""WITH {_ACTUALS}
SELECT month_start, product_id, CAST(len(names) AS BIGINT) AS n_names, names, total_qty
FROM (SELECT month_start, product_id, list_sort(list_distinct(list(product_name))) AS names,
             CAST(sum(actual_qty) AS BIGINT) AS total_qty
      FROM actuals WHERE product_name IS NOT NULL GROUP BY ALL)
WHERE len(names) > 1"""

DAILY_DEMAND_SQL = f"""WITH {_DAILY}
SELECT day, product_id, product_name, unit, qty FROM daily"""

PRODUCT_CATALOG_SQL = f"""WITH {_DAILY}
SELECT product_id, first_day, last_day, product_name, unit, CAST(n_sale_days AS BIGINT) AS n_sale_days,
       total_qty FROM catalog"""

GAP_FILLED_DAILY_DEMAND_SQL = f"""WITH {_DAILY}
SELECT product_id, day, product_name, unit, CAST(qty AS BIGINT) AS qty FROM filled"""

DAILY_FEATURES_SQL = f"""WITH {_DAILY}
SELECT product_id, day, product_name, unit, CAST(qty AS BIGINT) AS qty, weekday, month, quarter,
       is_weekend, ma_7, ma_30 FROM features"""

HOLDOUT_SPLIT_SQL = f"""WITH {_DAILY}
SELECT product_id, day, CAST(row_index AS BIGINT) AS row_index, CAST(n_rows AS BIGINT) AS n_rows,
       CASE WHEN row_index > n_rows - (n_rows + 4) // 5 THEN 'test' ELSE 'train' END AS split
FROM split"""

FEATURE_SCALING_STATS_SQL = f"""WITH {_DAILY},
train AS (SELECT * FROM split WHERE row_index <= n_rows - (n_rows + 4) // 5),
long AS (
  SELECT product_id, 'weekday' AS feature, CAST(weekday AS DOUBLE) AS v FROM train
  UNION ALL SELECT product_id, 'month', month FROM train
  UNION ALL SELECT product_id, 'quarter', quarter FROM train
  UNION ALL SELECT product_id, 'is_weekend', is_weekend FROM train
  UNION ALL SELECT product_id, 'ma_7', ma_7 FROM train
  UNION ALL SELECT product_id, 'ma_30', ma_30 FROM train)
SELECT product_id, feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale,
       CAST(count(*) AS BIGINT) AS n_train
FROM long GROUP BY product_id, feature"""

_HORIZON_SELECT = """SELECT h.product_id, h.day, CAST(isodow(h.day) - 1 AS INTEGER) AS weekday,
       CAST(month(h.day) AS INTEGER) AS month, CAST(quarter(h.day) AS INTEGER) AS quarter,
       CAST(CASE WHEN isodow(h.day) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend, h.ma_7, h.ma_30"""

FORECAST_HORIZON_2025_SQL = f"""WITH {_DAILY},
h AS (SELECT product_id, ma_7, ma_30,
             CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM laststate)
{_HORIZON_SELECT} FROM h"""

FORECAST_HORIZON_TO_END_SQL = f"""WITH {_DAILY},
h AS (SELECT product_id, ma_7, ma_30,
             CAST(unnest(generate_series(CAST(last_day + INTERVAL 1 DAY AS DATE), {_END}, INTERVAL 1 DAY)) AS DATE) AS day
      FROM laststate WHERE last_day < {_END})
{_HORIZON_SELECT} FROM h"""

UNFORECASTABLE_PRODUCTS_SQL = f"""WITH {_DAILY}
SELECT product_id, CAST(n_rows AS BIGINT) AS n_rows, first_day, last_day,
       CASE WHEN n_rows = 1 THEN 'no_training_rows' WHEN n_rows < 6 THEN 'too_few_test_rows'
            ELSE 'ends_after_horizon' END AS reason
FROM laststate WHERE n_rows < 6 OR last_day >= {_END}"""

STAND_IN_FORECAST_SQL = f"""WITH {_STAND_IN}
SELECT product_id, day, product_name, unit, CAST(forecast_qty AS BIGINT) AS forecast_qty FROM forecast"""

MONTHLY_MARKUP_PLAN_SQL = f"""WITH {_STAND_IN}
SELECT period_start, product_id, product_name, unit, forecast_qty,
       CAST(round_even(forecast_qty * 1.05::DOUBLE, 0) AS BIGINT) AS stock_min,
       CAST(round_even(forecast_qty * 1.15::DOUBLE, 0) AS BIGINT) AS stock_ideal,
       CAST(round_even(forecast_qty * 1.25::DOUBLE, 0) AS BIGINT) AS stock_max
FROM (SELECT CAST(date_trunc('month', day) AS DATE) AS period_start, product_id, product_name, unit,
             CAST(sum(forecast_qty) AS BIGINT) AS forecast_qty FROM forecast GROUP BY ALL)"""


def _safety_plan_sql(grain: str, lead: str) -> str:
    return f"""WITH {_STAND_IN}
SELECT period_start, product_id, product_name, unit, forecast_qty, {_safety('m', 's', lead)}
FROM (SELECT CAST(date_trunc('{grain}', day) AS DATE) AS period_start, product_id, product_name, unit,
             CAST(sum(forecast_qty) AS BIGINT) AS forecast_qty, avg(forecast_qty) AS m,
             stddev_samp(forecast_qty) AS s
      FROM forecast GROUP BY ALL)"""


MONTHLY_SAFETY_PLAN_SQL = _safety_plan_sql("month", _LEAD)
WEEKLY_SAFETY_PLAN_SQL = _safety_plan_sql("week", "7.0")

_PERIODS = f"""{_STAND_IN},
sums AS (
  SELECT product_id, 'month' AS grain, CAST(date_trunc('month', day) AS DATE) AS period_start,
         CAST(sum(forecast_qty) AS BIGINT) AS qty, CAST(count(*) AS BIGINT) AS n_days
  FROM forecast GROUP BY ALL
  UNION ALL
  SELECT product_id, 'week', CAST(date_trunc('week', day) AS DATE), CAST(sum(forecast_qty) AS BIGINT),
         CAST(count(*) AS BIGINT)
  FROM forecast GROUP BY ALL),
spans AS (SELECT product_id, grain, min(period_start) AS lo, max(period_start) AS hi FROM sums GROUP BY ALL),
periods AS (
  SELECT product_id, grain,
         CAST(unnest(generate_series(lo, hi, CASE WHEN grain = 'month' THEN INTERVAL 1 MONTH
                                                  ELSE INTERVAL 7 DAY END)) AS DATE) AS period_start
  FROM spans),
totals AS (
  SELECT p.product_id, p.grain, p.period_start, coalesce(s.qty, 0) AS qty, coalesce(s.n_days, 0) AS n_days
  FROM periods p LEFT JOIN sums s USING (product_id, grain, period_start))"""

PERIOD_DEMAND_TOTALS_SQL = f"""WITH {_PERIODS}
SELECT product_id, grain, period_start, CAST(qty AS BIGINT) AS qty, CAST(n_days AS BIGINT) AS n_days FROM totals"""

PRODUCT_STOCK_SUMMARY_SQL = f"""WITH {_PERIODS},
stats AS (
  SELECT product_id,
         avg(qty) FILTER (WHERE grain = 'month') AS mm, stddev_samp(qty) FILTER (WHERE grain = 'month') AS ms,
         avg(qty) FILTER (WHERE grain = 'week') AS wm, stddev_samp(qty) FILTER (WHERE grain = 'week') AS ws
  FROM totals GROUP BY product_id),
names AS (SELECT DISTINCT product_id, product_name, unit FROM forecast)
SELECT s.product_id, n.product_name, n.unit,
       CAST(round_even(s.mm, 0) AS BIGINT) AS monthly_avg_qty, {_safety('s.mm', 's.ms', _LEAD, 'monthly_stock_')},
       CAST(round_even(s.wm, 0) AS BIGINT) AS weekly_avg_qty, {_safety('s.wm', 's.ws', '7.0', 'weekly_stock_')}
FROM stats s JOIN names n USING (product_id)"""

MONTHLY_ACTUALS_TOTALS_SQL = f"""WITH {_ACTUALS}
SELECT month_start, product_id, product_name, actual_qty FROM actual_totals"""

FORECAST_ACTUALS_COMPARISON_SQL = f"""WITH {_COMPARISON}
SELECT * FROM comparison"""

FORECAST_ACCURACY_SUMMARY_SQL = f"""WITH {_COMPARISON}
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS n_products, CAST(count(*) AS BIGINT) AS n_comparisons,
       avg(pct_error) AS mean_pct_error, avg(abs(pct_error)) AS mean_abs_pct_error
FROM comparison"""

_TOP_DEMAND = """top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_actual DESC, product_id, product_name) AS INTEGER) AS rank, *
  FROM (SELECT product_id, product_name, CAST(sum(actual_qty) AS BIGINT) AS total_actual,
               CAST(sum(forecast_qty) AS BIGINT) AS total_forecast
        FROM comparison GROUP BY product_id, product_name)
  QUALIFY rank <= 10)"""

TOP_PRODUCTS_BY_DEMAND_SQL = f"""WITH {_COMPARISON},
{_TOP_DEMAND}
SELECT rank, product_id, product_name, total_actual, total_forecast FROM top"""

TOP_PRODUCT_SERIES_SQL = f"""WITH {_COMPARISON},
{_TOP_DEMAND}
SELECT t.rank, c.month_start, c.product_id, c.product_name, c.actual_name, c.actual_qty, c.forecast_qty,
       c.stock_min, c.stock_ideal, c.stock_max, c.pct_error
FROM comparison c JOIN top t ON t.product_id = c.product_id"""

TOP_PRODUCTS_BY_BIAS_SQL = f"""WITH {_COMPARISON}
SELECT CAST(row_number() OVER (ORDER BY bias DESC, product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, mean_pct_error, bias, n_months
FROM (SELECT product_id, product_name, avg(pct_error) AS mean_pct_error, abs(avg(pct_error)) AS bias,
             CAST(count(*) AS BIGINT) AS n_months
      FROM comparison GROUP BY product_id, product_name)
QUALIFY rank <= 5"""

STOCK_SHORTFALL_MONTHS_SQL = f"""WITH {_COMPARISON}
SELECT month_start, product_id, product_name, actual_name, actual_qty, stock_max,
       actual_qty - stock_max AS shortfall
FROM comparison WHERE diff_max < 0"""

UNMATCHED_FORECAST_ACTUALS_SQL = f"""WITH {_COMPARISON}
SELECT 'forecast_only' AS side, m.month_start, m.product_id, m.product_name, m.forecast_qty AS qty
FROM monthly m
WHERE m.month_start IN (SELECT month_start FROM actual_totals)
  AND NOT EXISTS (SELECT 1 FROM actual_totals a WHERE a.month_start = m.month_start AND a.product_id = m.product_id)
UNION ALL
SELECT 'actual_only', a.month_start, a.product_id, a.product_name, a.actual_qty
FROM actual_totals a
WHERE NOT EXISTS (SELECT 1 FROM monthly m WHERE m.month_start = a.month_start AND m.product_id = a.product_id)"""

SALES_STREAM_INGEST_SQL = f"""WITH {_PARSED}
SELECT DISTINCT source_file, line_no, day, product_id, product_name, unit, qty, received_at FROM dated"""

STREAMING_DAILY_DEMAND_SQL = f"""WITH {_PARSED}
SELECT day, product_id, product_name, unit, CAST(sum(qty) AS BIGINT) AS qty
FROM dated
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit IS NOT NULL
  AND received_at < CAST(day + INTERVAL 36 DAY AS TIMESTAMP)
GROUP BY ALL"""

EXPORT_HEADER_CHECK_SQL = """WITH clean AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM export_lines),
heads AS (
  SELECT file_name,
         list_transform(string_split(line, ','),
                        lambda x: trim(regexp_replace(trim(x), '^"|"$', '', 'g'))) AS names
  FROM clean WHERE line_no = 1),
widest AS (
  SELECT file_name,
         max(CASE WHEN line_no > 1 AND line <> ''
                  THEN length(regexp_replace(line, '"[^"]*"', '', 'g'))
                       - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 END) AS widest,
         CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS n_data_lines
  FROM clean GROUP BY file_name),
report AS (
  SELECT w.file_name, coalesce(h.names, []::VARCHAR[]) AS names, w.widest, w.n_data_lines
  FROM widest w LEFT JOIN heads h USING (file_name))
SELECT file_name,
       CASE WHEN len(list_filter(['DT_VENDA', 'CD_PRODUTO', 'DS_PRODUTO', 'UND_MED', 'QTD_SAIDA'],
                                 lambda r: NOT list_contains(names, r))) = 0 THEN 'ok' ELSE 'missing_columns' END AS status,
       list_filter(['DT_VENDA', 'CD_PRODUTO', 'DS_PRODUTO', 'UND_MED', 'QTD_SAIDA'],
                   lambda r: NOT list_contains(names, r)) AS missing,
       list_filter(names, lambda x, i: len(list_filter(names, lambda y: y = x)) > 1
                                    AND list_position(names, x) = i) AS duplicated,
       coalesce(widest > len(names), false) AS needs_repair,
       n_data_lines
FROM report"""

_EXPORT_FIELDS = """WITH clean AS (
  SELECT file_name, line_no, line AS raw_line, regexp_replace(line, '\r$', '') AS line FROM export_lines),
heads AS (
  SELECT file_name,
         list_transform(string_split(line, ','),
                        lambda x: trim(regexp_replace(trim(x), '^"|"$', '', 'g'))) AS names
  FROM clean WHERE line_no = 1),
counted AS (
  SELECT c.*, length(regexp_replace(line, '"[^"]*"', '', 'g'))
              - length(replace(regexp_replace(line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS width
  FROM clean c),
files AS (
  SELECT h.file_name, h.names,
         coalesce(max(c.width) FILTER (WHERE c.line_no > 1 AND c.line <> '') > len(h.names), false) AS repair
  FROM heads h JOIN counted c USING (file_name)
  WHERE len(list_filter(['DT_VENDA', 'CD_PRODUTO', 'DS_PRODUTO', 'UND_MED', 'QTD_SAIDA'],
                        lambda r: NOT list_contains(h.names, r))) = 0
  GROUP BY h.file_name, h.names),
protected AS (
  -- Parts at even positions of a split at '"' lie inside quotes: hide their commas; in
  -- files needing repair, join digit,digit in the other parts (twice, for runs like 1,2,3).
  SELECT c.file_name, c.line_no, c.raw_line, c.line, f.names,
         array_to_string(list_transform(string_split(c.line, '"'), lambda p, i:
             CASE WHEN i % 2 = 0 THEN replace(p, ',', chr(1))
                  WHEN f.repair THEN regexp_replace(regexp_replace(p, '([0-9]),([0-9])', '\\1.\\2', 'g'),
                                                    '([0-9]),([0-9])', '\\1.\\2', 'g')
                  ELSE p END), '"') AS joined
  FROM clean c JOIN files f USING (file_name) WHERE c.line_no > 1),
fields AS (
  SELECT file_name, line_no, raw_line, line, names,
         list_transform(string_split(joined, ','),
                        lambda x: regexp_replace(replace(x, chr(1), ','), '^"(.*)"$', '\\1')) AS fields
  FROM protected),
bound AS (
  SELECT *, CASE WHEN line = '' THEN 'blank' WHEN len(fields) < len(names) THEN 'short'
                 WHEN len(fields) > len(names) THEN 'long' END AS defect,
         fields[list_position(names, 'DT_VENDA')] AS sale_date,
         fields[list_position(names, 'CD_PRODUTO')] AS code,
         fields[list_position(names, 'DS_PRODUTO')] AS product_name,
         fields[list_position(names, 'UND_MED')] AS unit,
         fields[list_position(names, 'QTD_SAIDA')] AS qty
  FROM fields)"""

EXPORT_FILES_LOAD_SQL = f"""{_EXPORT_FIELDS}
SELECT file_name, line_no, {_DAY} AS day, TRY_CAST(trim(code) AS BIGINT) AS product_id,
       product_name, unit, {_LENIENT_QTY} AS qty
FROM bound
WHERE (defect IS NULL OR defect = 'short') AND ({_DAY}) IS NOT NULL"""

EXPORT_LINE_REJECTS_SQL = f"""{_EXPORT_FIELDS}
SELECT file_name, line_no, coalesce(defect, 'bad_date') AS reason, raw_line AS line
FROM bound
WHERE defect IS NOT NULL OR ({_DAY}) IS NULL"""

TRIM_BOUNDS_HISTORY_SQL = f"""WITH {_PARSED},
months AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS month_start, count(*) AS new_lines FROM dated GROUP BY 1),
so_far AS (SELECT m.month_start, m.new_lines, d.qty FROM months m JOIN dated d ON date_trunc('month', d.received_at) <= m.month_start),
moved AS (
  SELECT month_start, quantile_cont(qty, 0.05) AS lower_bound, quantile_cont(qty, 0.95) AS upper_bound FROM so_far GROUP BY 1)
SELECT month_start, new_lines, lower_bound, upper_bound, count(*) AS lines_in,
       count(*) FILTER (WHERE qty BETWEEN lower_bound AND upper_bound) AS lines_kept,
       count(*) FILTER (WHERE qty NOT BETWEEN lower_bound AND upper_bound) AS lines_removed
FROM so_far JOIN moved USING (month_start) GROUP BY ALL"""

STOCK_POLICY_COVERAGE_SQL = f"""WITH plans AS (
  SELECT 'markup' AS policy, * FROM ({MONTHLY_MARKUP_PLAN_SQL})
  UNION ALL BY NAME SELECT 'safety' AS policy, * FROM ({MONTHLY_SAFETY_PLAN_SQL})),
demand AS (SELECT month_start, product_id, sum(actual_qty) AS demand FROM ({MONTHLY_ACTUALS_TOTALS_SQL}) GROUP BY ALL),
levels AS (
  SELECT policy, unnest(['min', 'ideal', 'max']) AS level, unnest([stock_min, stock_ideal, stock_max]) AS stock, demand
  FROM plans p JOIN demand d ON d.month_start = p.period_start AND d.product_id = p.product_id)
SELECT policy, level, count(*) AS n_compared, count(*) FILTER (WHERE stock >= demand) AS n_covered,
       CAST(sum(greatest(demand - stock, 0)) AS BIGINT) AS shortfall_qty,
       CAST(sum(greatest(stock - demand, 0)) AS BIGINT) AS excess_qty
FROM levels GROUP BY ALL"""

# Parts of jobs whose other columns are learned: units sold per month of 2024, the stock counted
# before 2025, and actual demand per week.
UNITS_SOLD_2024_SQL = f"""WITH {_PARSED}
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, product_id, CAST(sum(qty) AS BIGINT) AS actual_qty
FROM dated WHERE year(day) = 2024 AND product_id IS NOT NULL AND product_name IS NOT NULL AND unit IS NOT NULL
GROUP BY ALL"""

COUNTED_STOCK_SQL = """SELECT product_id, CAST(sum(qty) AS BIGINT) AS counted_qty
FROM (SELECT product_code AS product_id, place, arg_max(qty, counted_at) AS qty FROM stock_counts
      WHERE counted_at < TIMESTAMP '2025-01-01' AND qty IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

WEEKLY_ACTUALS_SQL = """SELECT CAST(date_trunc('week', week_of) AS DATE) AS week_start,
       TRY_CAST(product_code AS BIGINT) AS product_id, product_name AS actual_name,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS actual_qty
FROM weekly_demand WHERE product_name IS NOT NULL GROUP BY ALL"""

ORACLE_SQL = {
    "sales_history_load": SALES_HISTORY_LOAD_SQL,
    "quantity_rounding": QUANTITY_ROUNDING_SQL,
    "quantity_validation_report": QUANTITY_VALIDATION_REPORT_SQL,
    "sale_date_parsing": SALE_DATE_PARSING_SQL,
    "outlier_bounds": OUTLIER_BOUNDS_SQL,
    "sales_line_rejects": SALES_LINE_REJECTS_SQL,
    "product_name_conflicts": PRODUCT_NAME_CONFLICTS_SQL,
    "repeated_sale_lines": REPEATED_SALE_LINES_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "trim_impact_by_product": TRIM_IMPACT_BY_PRODUCT_SQL,
    "actuals_load": ACTUALS_LOAD_SQL,
    "actuals_name_conflicts": ACTUALS_NAME_CONFLICTS_SQL,
    "daily_demand": DAILY_DEMAND_SQL,
    "product_catalog": PRODUCT_CATALOG_SQL,
    "gap_filled_daily_demand": GAP_FILLED_DAILY_DEMAND_SQL,
    "daily_features": DAILY_FEATURES_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "feature_scaling_stats": FEATURE_SCALING_STATS_SQL,
    "forecast_horizon_2025": FORECAST_HORIZON_2025_SQL,
    "forecast_horizon_to_end": FORECAST_HORIZON_TO_END_SQL,
    "unforecastable_products": UNFORECASTABLE_PRODUCTS_SQL,
    "stand_in_forecast": STAND_IN_FORECAST_SQL,
    "trim_bounds_history": TRIM_BOUNDS_HISTORY_SQL,
    "export_header_check": EXPORT_HEADER_CHECK_SQL,
    "export_files_load": EXPORT_FILES_LOAD_SQL,
    "export_line_rejects": EXPORT_LINE_REJECTS_SQL,
    "export_upload_stream_ingest": EXPORT_FILES_LOAD_SQL,
    "sales_stream_ingest": SALES_STREAM_INGEST_SQL,
    "streaming_daily_demand": STREAMING_DAILY_DEMAND_SQL,
}
