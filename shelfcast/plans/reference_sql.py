"""Reference SQL of the jobs, in DuckDB's dialect, over views named after the tables.

Each constant states in plain SQL what one job returns; the test suite runs it with
DuckDB on the same Parquet tables and compares the rows with the Spark job's. Money is
summed as DECIMAL, as the jobs do, so totals match exactly.
"""

# Store-day training table: keyed sales lines -> product-days with a promotion flag ->
# store-days, plus the footfall roll-up of the same store and day.
STORE_DAY_CTE = """
WITH lines AS (
  SELECT * FROM store_sales
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
), promo_days AS (
  SELECT DISTINCT CAST(date AS DATE) AS date, product_id FROM promotions
  WHERE date IS NOT NULL AND product_id IS NOT NULL
), product_days AS (
  SELECT l.date, l.store_id, l.product_id, l.category,
         sum(CAST(revenue AS DECIMAL(38,10))) AS sales,
         sum(quantity_sold) AS quantity_sold,
         sum(CAST(profit AS DECIMAL(38,10))) AS profit,
         max(CASE WHEN p.product_id IS NOT NULL THEN 1 ELSE 0 END) AS flag
  FROM lines l LEFT JOIN promo_days p ON p.date = l.date AND p.product_id = l.product_id
  GROUP BY ALL
), traffic AS (
  SELECT date, store_id, CAST(coalesce(sum(customer_traffic), 0) AS BIGINT) AS customer_traffic,
         bool_or(is_holiday) AS is_holiday
  FROM customer_traffic GROUP BY date, store_id
), t AS (
  SELECT d.date, d.store_id, d.sales, d.has_promotion, d.quantity_sold, d.profit,
         tr.customer_traffic, tr.is_holiday
  FROM (SELECT date, store_id,
               CAST(coalesce(sum(sales), 0) AS DOUBLE) AS sales,
               avg(CAST(flag AS DOUBLE)) AS has_promotion,
               CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
               CAST(coalesce(sum(profit), 0) AS DOUBLE) AS profit
        FROM product_days GROUP BY date, store_id) d
  LEFT JOIN traffic tr ON tr.date = d.date AND tr.store_id = d.store_id
)"""

TRAINING_TABLE_SQL = STORE_DAY_CTE + "\nSELECT * FROM t"

PRODUCT_DAILY_SALES_SQL = """
WITH lines AS (
  SELECT * FROM store_sales
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
), pd AS (
  SELECT date, store_id, product_id, category,
         CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS sales,
         CAST(coalesce(sum(CAST(cost AS DECIMAL(38,10))), 0) AS DOUBLE) AS cost,
         CAST(coalesce(sum(CAST(profit AS DECIMAL(38,10))), 0) AS DOUBLE) AS profit,
         avg(discount_percent) AS discount_percent, avg(unit_price) AS unit_price
  FROM lines GROUP BY ALL
), traffic AS (
  SELECT date, store_id, CAST(coalesce(sum(customer_traffic), 0) AS BIGINT) AS customer_traffic,
         bool_or(is_holiday) AS is_holiday
  FROM customer_traffic GROUP BY date, store_id
)
SELECT pd.*, CAST(EXISTS (SELECT 1 FROM promotions p WHERE CAST(p.date AS DATE) = pd.date
                                                   AND p.product_id = pd.product_id) AS INT) AS has_promotion,
       tr.customer_traffic, tr.is_holiday
FROM pd LEFT JOIN traffic tr ON tr.date = pd.date AND tr.store_id = pd.store_id"""

PROMOTION_SUMMARY_SQL = """
SELECT CAST(date AS DATE) AS date, product_id, max(discount_percent) AS discount_percent
FROM promotions GROUP BY 1, 2"""

TRAFFIC_SUMMARY_SQL = """
SELECT date, store_id, CAST(coalesce(sum(customer_traffic), 0) AS BIGINT) AS customer_traffic,
       bool_or(is_holiday) AS is_holiday
FROM customer_traffic GROUP BY date, store_id"""

READ_SALES_RANGE_SQL = """
SELECT * FROM store_sales WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31'"""

LINE_ECONOMICS_SQL = """
SELECT s.date, s.store_id, s.product_id, s.file_id, s.quantity_sold, s.discount_percent, p.price, p.margin,
       s.quantity_sold * p.price * (1 - s.discount_percent) AS revenue,
       s.quantity_sold * p.price * (1 - p.margin) AS cost,
       s.quantity_sold * p.price * (1 - s.discount_percent) - s.quantity_sold * p.price * (1 - p.margin) AS profit
FROM store_sales s JOIN products p ON p.product_id = s.product_id"""

POSITIVE_SALES_SQL = "SELECT * FROM store_sales WHERE quantity_sold > 0"

DAYS_OF_SUPPLY_SQL = """
WITH sold AS (
  SELECT date, store_id, product_id, sum(quantity_sold) AS units FROM store_sales
  WHERE quantity_sold IS NOT NULL GROUP BY ALL
)
SELECT i.*, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       i.inventory_level / greatest(1, coalesce(s.units, 0)) AS days_of_supply
FROM inventory i LEFT JOIN sold s USING (date, store_id, product_id)"""

PROMOTION_UPLIFT_SQL = """
WITH keys AS (
  SELECT DISTINCT date, product_id FROM store_sales WHERE date IS NOT NULL AND product_id IS NOT NULL
), firsts AS (
  SELECT CAST(date AS DATE) AS date, product_id, arg_min(discount_percent, promo_id) AS d, true AS has
  FROM promotions GROUP BY 1, 2
)
SELECT k.date, k.product_id,
       CASE WHEN f.has THEN f.d ELSE 0.0 END AS promo_discount,
       1 + 3 * (CASE WHEN f.has THEN f.d ELSE 0.0 END) AS uplift
FROM keys k LEFT JOIN firsts f USING (date, product_id)"""

STORE_EVENT_IMPACT_SQL = STORE_DAY_CTE + """, per_type AS (
  SELECT store_id, CAST(date AS DATE) AS date, event_type, min(impact) AS impact,
         CASE event_type WHEN 'closure' THEN 0 WHEN 'renovation' THEN 1 ELSE 2 END AS r
  FROM store_events GROUP BY 1, 2, 3
), winner AS (
  SELECT * FROM per_type QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY r, event_type) = 1
)
SELECT t.date, t.store_id, w.event_type,
       CASE WHEN w.store_id IS NULL THEN 0.0 ELSE w.impact END AS impact,
       1 + CASE WHEN w.store_id IS NULL THEN 0.0 ELSE w.impact END AS event_factor
FROM t LEFT JOIN winner w ON w.store_id = t.store_id AND w.date = t.date"""

CALENDAR_GRID_SQL = STORE_DAY_CTE + """
SELECT CAST(g.d AS DATE) AS date, s.store_id, coalesce(t.sales, 0.0) AS sales, t.store_id IS NOT NULL AS observed
FROM (SELECT DISTINCT store_id FROM stores) s
CROSS JOIN generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) g(d)
LEFT JOIN t ON t.store_id = s.store_id AND t.date = CAST(g.d AS DATE)"""

# Federal holidays of a date column `d`, with observed weekdays.
HOLIDAY_EXPR = """(
  (month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
  OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
  OR (isodow(d) = 5 AND ((month(d + 1) = 1 AND day(d + 1) = 1) OR (month(d + 1) = 6 AND day(d + 1) = 19
      AND year(d + 1) >= 2021) OR (month(d + 1) = 7 AND day(d + 1) = 4)
      OR (month(d + 1) = 11 AND day(d + 1) = 11) OR (month(d + 1) = 12 AND day(d + 1) = 25)))
  OR (isodow(d) = 1 AND ((month(d - 1) = 1 AND day(d - 1) = 1) OR (month(d - 1) = 6 AND day(d - 1) = 19
      AND year(d - 1) >= 2021) OR (month(d - 1) = 7 AND day(d - 1) = 4)
      OR (month(d - 1) = 11 AND day(d - 1) = 11) OR (month(d - 1) = 12 AND day(d - 1) = 25)))
  OR (isodow(d) = 1 AND month(d) IN (1, 2) AND day(d) BETWEEN 15 AND 21)
  OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
  OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
  OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
  OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28))"""

HOLIDAY_CALENDAR_SQL = f"""
SELECT d AS date, CAST({HOLIDAY_EXPR} AS INT) AS is_holiday
FROM (SELECT DISTINCT date AS d FROM store_sales WHERE date IS NOT NULL)"""

SEASONALITY_EXPR = f"""CASE
  WHEN seasonality = 'holiday' THEN CASE
    WHEN month(d) IN (11, 12) THEN 1.5 + 0.3 * sin(2 * pi() * (dayofyear(d) - 300) / 60)
    WHEN {HOLIDAY_EXPR} THEN 1.3 ELSE 1.0 END
  WHEN seasonality = 'summer' THEN 1 + 0.4 * sin(2 * pi() * (dayofyear(d) - 80) / 365)
  WHEN seasonality = 'winter' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(d) + 90) / 365)
  WHEN seasonality = 'spring' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(d) - 20) / 365)
  WHEN seasonality = 'back_to_school' THEN CASE WHEN month(d) IN (8, 9) THEN 1.4 ELSE 0.9 END
  WHEN seasonality = 'fitness' THEN CASE WHEN month(d) = 1 THEN 1.5 WHEN month(d) IN (5, 6) THEN 1.3 ELSE 1.0 END
  ELSE 1.0 END"""

SEASONALITY_FACTOR_SQL = f"""
SELECT product_id, d AS date, seasonality, CAST({SEASONALITY_EXPR} AS DOUBLE) AS factor
FROM products CROSS JOIN (SELECT CAST(g AS DATE) AS d
                          FROM generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY) s(g))"""

WEEKDAY_FACTOR_SQL = """
SELECT date, CAST(isodow(date) - 1 AS INT) AS dayofweek,
       [0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2][isodow(date)] AS weekday_factor
FROM (SELECT DISTINCT date FROM customer_traffic WHERE date IS NOT NULL)"""

BASELINE_TRAFFIC_SQL = f"""
WITH weather AS (
  SELECT date, store_id, avg(weather_impact) AS w FROM customer_traffic GROUP BY ALL
), per_type AS (
  SELECT store_id, CAST(date AS DATE) AS date, event_type, min(impact) AS impact,
         CASE event_type WHEN 'closure' THEN 0 WHEN 'renovation' THEN 1 ELSE 2 END AS r
  FROM store_events GROUP BY 1, 2, 3
), winner AS (
  SELECT * FROM per_type QUALIFY row_number() OVER (PARTITION BY store_id, date ORDER BY r, event_type) = 1
), days AS (
  SELECT store_id, base_traffic,
         CAST(unnest(generate_series(greatest(opened_on, DATE '2022-01-01'), DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS d
  FROM stores
)
SELECT k.d AS date, k.store_id,
       CAST(trunc(k.base_traffic * CAST([0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2][isodow(k.d)] AS DOUBLE)
                  * CAST(CASE WHEN {HOLIDAY_EXPR} THEN 1.3 ELSE 1.0 END AS DOUBLE)
                  * least(greatest(coalesce(w.w, 1.0), 0.5), 1.2)
                  * (1 + CASE WHEN e.store_id IS NULL THEN 0.0 ELSE e.impact END)) AS BIGINT) AS expected_traffic
FROM days k
LEFT JOIN weather w ON w.date = k.d AND w.store_id = k.store_id
LEFT JOIN winner e ON e.date = k.d AND e.store_id = k.store_id"""

BASELINE_DEMAND_SQL = f"""
WITH keys AS (
  SELECT DISTINCT date, store_id, product_id FROM store_sales
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
), traffic AS ({BASELINE_TRAFFIC_SQL}
), firsts AS (
  SELECT CAST(date AS DATE) AS date, product_id, arg_min(discount_percent, promo_id) AS disc
  FROM promotions GROUP BY 1, 2
), rows AS (
  SELECT k.date AS d, k.store_id, k.product_id, CAST(t.expected_traffic AS DOUBLE) AS bt, s.size, p.price, p.seasonality,
         CASE WHEN f.product_id IS NULL THEN 0.0 ELSE f.disc END AS disc
  FROM keys k
  JOIN traffic t ON t.date = k.date AND t.store_id = k.store_id
  JOIN stores s ON s.store_id = k.store_id
  JOIN products p ON p.product_id = k.product_id
  LEFT JOIN firsts f ON f.date = k.date AND f.product_id = k.product_id
), q AS (
  SELECT d AS date, store_id, product_id,
         bt * 0.001 * (CASE size WHEN 'large' THEN 1.0 WHEN 'medium' THEN 0.7 WHEN 'small' THEN 0.5 END)
           * (1 / (1 + price / 100)) * ({SEASONALITY_EXPR}) * (1 + 3 * disc) AS expected_quantity
  FROM rows
)
SELECT date, store_id, product_id, CAST(expected_quantity AS DOUBLE) AS expected_quantity,
       CAST(floor(expected_quantity) AS BIGINT) AS expected_units
FROM q"""

PROMOTION_CALENDAR_SQL = """
WITH c AS (
  SELECT campaign_id, campaign_name, start_date, duration_days, discount_percent,
         unnest(list_distinct(product_ids)) AS product_id
  FROM campaigns
  WHERE start_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31' AND duration_days >= 1
)
SELECT CAST(c.start_date + CAST(g.i AS INTEGER) AS DATE) AS date, c.product_id, c.campaign_id, c.campaign_name, c.discount_percent
FROM c CROSS JOIN LATERAL (SELECT unnest(range(c.duration_days)) AS i) g
WHERE c.product_id IN (SELECT product_id FROM products)
  AND c.start_date + CAST(g.i AS INTEGER) <= DATE '2023-12-31'"""

EXPAND_EVENT_INTERVALS_SQL = """
SELECT r.plan_id, r.store_id, CAST(r.start_date + CAST(g.i AS INTEGER) AS DATE) AS date, r.impact
FROM renovations r CROSS JOIN LATERAL (SELECT unnest(range(greatest(r.duration_days, 0))) AS i) g
WHERE r.start_date + CAST(g.i AS INTEGER) BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'"""

REORDER_ALERTS_SQL = """
SELECT DISTINCT date, store_id, product_id, inventory_level, reorder_point FROM inventory
WHERE inventory_level IS NOT NULL AND reorder_point IS NOT NULL AND inventory_level <= reorder_point"""

DEDUPE_RESENT_FILES_SQL = """
WITH kept AS (
  SELECT regexp_extract(file_path, '(year=\\d+/month=\\d+/day=\\d+)', 1) AS folder, file_id, landed_at
  FROM landed_files WHERE feed = 'sales' AND file_id IN (SELECT file_id FROM store_sales)
  QUALIFY row_number() OVER (PARTITION BY folder ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT * FROM store_sales WHERE file_id IN (SELECT file_id FROM kept)"""

QUARANTINE_BAD_SALES_SQL = """
SELECT s.*, list_filter([
    CASE WHEN quantity_sold IS NULL THEN 'missing_quantity' END,
    CASE WHEN quantity_sold < 0 THEN 'negative_quantity' END,
    CASE WHEN unit_price IS NULL THEN 'missing_price' END,
    CASE WHEN discount_percent IS NULL OR discount_percent < 0 OR discount_percent > 1 THEN 'bad_discount' END,
    CASE WHEN revenue IS NULL THEN 'missing_revenue' END,
    CASE WHEN revenue < 0 THEN 'negative_revenue' END,
    CASE WHEN s.store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
              OR s.store_id IS NULL THEN 'unknown_store' END,
    CASE WHEN s.product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
              OR s.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
FROM store_sales s"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT 'sales' AS feed, date, count(*) AS rows,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS late_rows,
       CAST(max(CAST(loaded_at AS DATE) - date) AS INT) AS max_delay_days
FROM store_sales GROUP BY date
UNION ALL
SELECT 'customer_traffic', date, count(*),
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1),
       CAST(max(CAST(loaded_at AS DATE) - date) AS INT)
FROM customer_traffic GROUP BY date"""

_LAGS = (1, 2, 3, 7, 14, 21, 30)
_WINDOWS = (3, 6, 14, 21, 30)

LAG_FEATURES_SQL = STORE_DAY_CTE + "\nSELECT t.*, " + ", ".join(
    f"lag(sales, {k}) OVER (PARTITION BY store_id ORDER BY date) AS sales_lag_{k}" for k in _LAGS) + " FROM t"

ROLLING_STATS_SQL = STORE_DAY_CTE + "\nSELECT t.*, " + ", ".join(
    f"{fn}(sales) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    f" AS sales_rolling_{n}_{name}"
    for n in _WINDOWS for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"))
) + " FROM t"

ROLLING_MEDIAN_SQL = STORE_DAY_CTE + "\nSELECT t.*, " + ", ".join(
    f"quantile_cont(sales, 0.5) OVER (PARTITION BY store_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING"
    f" AND CURRENT ROW) AS sales_rolling_{n}_median" for n in _WINDOWS) + " FROM t"

TREND_FEATURES_SQL = STORE_DAY_CTE + """
SELECT t.*, row_number() OVER (PARTITION BY store_id ORDER BY date) - 1 AS trend,
       (row_number() OVER (PARTITION BY store_id ORDER BY date) - 1)
       * (row_number() OVER (PARTITION BY store_id ORDER BY date) - 1) AS trend_squared
FROM t"""

VELOCITY_ACCELERATION_SQL = STORE_DAY_CTE + """
SELECT t.*, sales - lag(sales) OVER w AS sales_velocity,
       sales - 2 * lag(sales) OVER w + lag(sales, 2) OVER w AS sales_acceleration
FROM t WINDOW w AS (ORDER BY store_id, date)"""

RATIO_TO_AVERAGE_SQL = STORE_DAY_CTE + """
SELECT t.*,
  CASE WHEN avg(sales) OVER w7 + 1 = 0 THEN NULL ELSE sales / (avg(sales) OVER w7 + 1) END AS sales_ratio_to_7d_avg,
  CASE WHEN avg(sales) OVER w7 + 1 = 0 THEN NULL ELSE sales / (avg(sales) OVER w7 + 1) END AS sales_ratio_to_7d,
  CASE WHEN avg(sales) OVER w30 + 1 = 0 THEN NULL ELSE sales / (avg(sales) OVER w30 + 1) END AS sales_ratio_to_30d_avg,
  CASE WHEN avg(sales) OVER w30 + 1 = 0 THEN NULL ELSE sales / (avg(sales) OVER w30 + 1) END AS sales_ratio_to_30d
FROM t WINDOW w7 AS (ORDER BY store_id, date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              w30 AS (ORDER BY store_id, date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

FILL_FORWARD_BACKWARD_SQL = STORE_DAY_CTE + ", lagged AS (\nSELECT t.*, " + ", ".join(
    f"lag(sales, {k}) OVER (PARTITION BY store_id ORDER BY date) AS sales_lag_{k}" for k in _LAGS) + """ FROM t)
SELECT date, store_id, sales, has_promotion, quantity_sold, profit, customer_traffic, is_holiday, """ + ", ".join(
    f"coalesce(last_value(sales_lag_{k} IGNORE NULLS) OVER (ORDER BY store_id, date ROWS BETWEEN UNBOUNDED"
    f" PRECEDING AND CURRENT ROW), first_value(sales_lag_{k} IGNORE NULLS) OVER (ORDER BY store_id, date ROWS"
    f" BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS sales_lag_{k}" for k in _LAGS) + " FROM lagged"

MEAN_IMPUTATION_SQL = STORE_DAY_CTE + """
SELECT date, store_id,
  coalesce(sales, avg(sales) OVER ()) AS sales,
  coalesce(has_promotion, avg(has_promotion) OVER ()) AS has_promotion,
  coalesce(CAST(quantity_sold AS DOUBLE), avg(quantity_sold) OVER ()) AS quantity_sold,
  coalesce(profit, avg(profit) OVER ()) AS profit,
  coalesce(CAST(customer_traffic AS DOUBLE), avg(customer_traffic) OVER ()) AS customer_traffic,
  is_holiday
FROM t"""

CALENDAR_COLUMNS_SQL = """
  CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
  CAST(isodow(date) - 1 AS INT) AS dayofweek, CAST(quarter(date) AS INT) AS quarter,
  CAST(isodow(date) >= 6 AS INT) AS is_weekend"""

CYCLICAL_COLUMNS_SQL = """
  sin(2 * pi() * month(date) / 12.0) AS month_sin, cos(2 * pi() * month(date) / 12.0) AS month_cos,
  sin(2 * pi() * day(date) / 31.0) AS day_sin, cos(2 * pi() * day(date) / 31.0) AS day_cos,
  sin(2 * pi() * (isodow(date) - 1) / 7.0) AS dayofweek_sin, cos(2 * pi() * (isodow(date) - 1) / 7.0) AS dayofweek_cos"""

CALENDAR_FEATURES_SQL = STORE_DAY_CTE + f"\nSELECT t.*, {CALENDAR_COLUMNS_SQL}, {CYCLICAL_COLUMNS_SQL} FROM t"

MONTH_QUARTER_POSITION_SQL = STORE_DAY_CTE + """
SELECT t.*, CAST(day(date) AS INT) AS day_of_month, CAST(day(date) <= 5 AS INT) AS is_month_start,
  CAST(day(date) >= 25 AS INT) AS is_month_end, CAST((day(date) - 1) // 7 + 1 AS INT) AS week_of_month,
  CAST(day(date) AS INT) AS days_since_month_start, CAST((month(date) - 1) % 3 + 1 AS INT) AS quarter_progress,
  CAST(month(date) IN (3, 6, 9, 12) AS INT) AS is_quarter_end, CAST(isodow(date) >= 6 AS INT) AS is_weekend,
  has_promotion * CAST(isodow(date) >= 6 AS INT) AS promotion_weekend
FROM t"""

ALL_FEATURES_SQL = STORE_DAY_CTE + ", base AS (\nSELECT t.*, " + CALENDAR_COLUMNS_SQL + ", " + ", ".join(
    [f"lag(sales, {k}) OVER w AS sales_lag_{k}" for k in _LAGS]
    + [f"{fn}(sales) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS sales_rolling_{n}_{name}"
       for n in _WINDOWS for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"),
                                          ("median", "median"))]) + ", " + CYCLICAL_COLUMNS_SQL \
    + "\nFROM t WINDOW w AS (PARTITION BY store_id ORDER BY date))\nSELECT date, store_id, sales, has_promotion," \
    " quantity_sold, profit, coalesce(CAST(customer_traffic AS DOUBLE), avg(customer_traffic) OVER ())" \
    " AS customer_traffic, is_holiday, year, month, day, dayofweek, quarter, is_weekend, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (ORDER BY store_id, date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    f" CURRENT ROW), first_value({c} IGNORE NULLS) OVER (ORDER BY store_id, date ROWS BETWEEN UNBOUNDED PRECEDING"
    f" AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in [f"sales_lag_{k}" for k in _LAGS] + [f"sales_rolling_{n}_{s}" for n in _WINDOWS
                                                   for s in ("mean", "std", "min", "max", "median")]) \
    + ", month_sin, month_cos, day_sin, day_cos, dayofweek_sin, dayofweek_cos FROM base"

CHRONOLOGICAL_SPLIT_SQL = STORE_DAY_CTE + """, numbered AS (
  SELECT t.*, row_number() OVER (ORDER BY date, store_id) - 1 AS pos, count(*) OVER () AS n FROM t
)
SELECT date, store_id, sales, has_promotion, quantity_sold, profit, customer_traffic, is_holiday,
  CASE WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE))) THEN 'train'
       WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE)))
                  + floor(n * CAST(0.1 AS DOUBLE)) THEN 'validation'
       ELSE 'test' END AS split
FROM numbered"""

PREPARE_DATA_SQL = "WITH f AS (" + ALL_FEATURES_SQL + """), numbered AS (
  SELECT f.*, row_number() OVER (ORDER BY date, store_id) - 1 AS pos, count(*) OVER () AS n FROM f
)
SELECT * EXCLUDE (pos, n),
  CASE WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE))) THEN 'train'
       WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE)))
                  + floor(n * CAST(0.1 AS DOUBLE)) THEN 'validation'
       ELSE 'test' END AS split
FROM numbered WHERE sales IS NOT NULL"""

TIME_SERIES_CV_FOLDS_SQL = STORE_DAY_CTE + """, numbered AS (
  SELECT date, store_id, row_number() OVER (ORDER BY date, store_id) - 1 AS pos, count(*) OVER () AS n FROM t
), folds AS (SELECT unnest(range(1, 6)) AS fold)
SELECT date, store_id, CAST(fold AS INT) AS fold,
  CASE WHEN pos < n - (6 - fold) * (n // 6) THEN 'train' ELSE 'validation' END AS role
FROM numbered, folds
WHERE pos < n - (6 - fold) * (n // 6) + (n // 6)"""

INTERACTION_FEATURES_SQL = """
SELECT *, coalesce(store_id, 'nan') || '_' || coalesce(category, 'nan') AS store_id_category_interaction,
  coalesce(store_id, 'nan') || '_' || coalesce(product_id, 'nan') AS store_id_product_id_interaction,
  coalesce(category, 'nan') || '_' || coalesce(product_id, 'nan') AS category_product_id_interaction
FROM store_sales"""

TARGET_ENCODING_SQL = STORE_DAY_CTE + """, g AS (SELECT avg(sales) AS g FROM t),
per AS (SELECT store_id, count(*) AS n, avg(sales) AS m FROM t GROUP BY store_id)
SELECT t.*, CASE WHEN t.store_id IS NULL OR per.m IS NULL THEN g.g
                 ELSE (per.n * per.m + 1.0 * g.g) / (per.n + 1.0) END AS store_id_target_encoded
FROM t LEFT JOIN per ON per.store_id = t.store_id CROSS JOIN g"""

LABEL_ENCODING_SQL = """
WITH s AS (SELECT *, coalesce(store_id, 'nan') AS s_t, coalesce(product_id, 'nan') AS p_t,
                  coalesce(category, 'nan') AS c_t FROM store_sales)
SELECT date,
  CAST(dense_rank() OVER (ORDER BY s_t) - 1 AS INT) AS store_id,
  CAST(dense_rank() OVER (ORDER BY p_t) - 1 AS INT) AS product_id,
  CAST(dense_rank() OVER (ORDER BY c_t) - 1 AS INT) AS category,
  quantity_sold, unit_price, discount_percent, revenue, cost, profit, file_id, loaded_at
FROM s"""

FIRST_PARTITIONS_SQL = """
SELECT * FROM store_sales
WHERE date IN (SELECT DISTINCT date FROM store_sales WHERE date IS NOT NULL ORDER BY date LIMIT 50)"""

VALIDATE_SCHEMA_SQL = STORE_DAY_CTE + """
SELECT 'date' AS column_name, 'date' AS expected_type, true AS present, CAST(0 AS BIGINT) AS bad_values, true AS passed
UNION ALL
SELECT 'sales', 'double', true, CAST(0 AS BIGINT), true
UNION ALL
SELECT 'store_id', 'long', true,
       (SELECT count(*) FROM t WHERE TRY_CAST(store_id AS BIGINT) IS NULL),
       (SELECT count(*) FROM t WHERE TRY_CAST(store_id AS BIGINT) IS NULL) = 0
UNION ALL
SELECT 'product_id', 'long', false, CAST(NULL AS BIGINT), false"""

DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM store_sales) AS table_rows,
       (SELECT count(*) FROM store_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_sales)) AS duplicate_rows"""

_SALES_COLUMNS = ("date", "store_id", "product_id", "category", "quantity_sold", "unit_price", "discount_percent",
                  "revenue", "cost", "profit", "file_id", "loaded_at")

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,"
    f" 100.0 * (count(*) - count({c})) / count(*) AS null_percentage, count(DISTINCT {c}) AS unique_values"
    f" FROM store_sales" for c in _SALES_COLUMNS)

_SALES_NUMERIC = ("quantity_sold", "unit_price", "discount_percent", "revenue", "cost", "profit", "file_id")

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,"
    f" CAST(max({c}) AS DOUBLE) AS max, (SELECT count(*) FROM store_sales, (SELECT quantile_cont({c}, 0.25) AS q1,"
    f" quantile_cont({c}, 0.75) AS q3 FROM store_sales) q WHERE {c} < q1 - 1.5 * (q3 - q1)"
    f" OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers FROM store_sales" for c in _SALES_NUMERIC)

_T_NUMERIC = ("sales", "has_promotion", "quantity_sold", "profit", "customer_traffic")

RANGE_CHECKS_SQL = STORE_DAY_CTE + """
SELECT * FROM (
  SELECT 'sales' AS column_name, 'min' AS bound, 0.0 AS "limit", min(sales) AS observed FROM t
  UNION ALL
  SELECT 'sales', 'max', 1000000.0, max(sales) FROM t
) WHERE (bound = 'min' AND observed < "limit") OR (bound = 'max' AND observed > "limit")"""

OUTLIERS_IQR_SQL = STORE_DAY_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,"
    f" (SELECT count(*) FROM t WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers"
    f" FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM t)" for c in _T_NUMERIC)

OUTLIERS_ZSCORE_SQL = STORE_DAY_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, m AS mean, s AS std, (SELECT count(*) FROM t WHERE s > 0"
    f" AND abs({c} - m) / s > 3) AS outliers FROM (SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM t)"
    for c in _T_NUMERIC)

CONTRACT_VIOLATIONS_SQL = """
SELECT s.*, r.rule FROM store_sales s, (SELECT unnest(list_filter([
    CASE WHEN s.quantity_sold < 0 THEN 'quantity_nonnegative' END,
    CASE WHEN s.unit_price < 0 THEN 'price_nonnegative' END,
    CASE WHEN s.discount_percent < 0 OR s.discount_percent > 1 THEN 'discount_fraction' END,
    CASE WHEN s.revenue < 0 OR s.revenue > 1000000 THEN 'revenue_range' END], lambda x: x IS NOT NULL)) AS rule) r"""

DATE_RANGE_SQL = STORE_DAY_CTE + """
SELECT strftime(min(date), '%Y-%m-%d') AS start, strftime(max(date), '%Y-%m-%d') AS "end",
       CAST(max(date) - min(date) AS INT) AS days FROM t"""

SERIES_GAPS_SQL = STORE_DAY_CTE + """, steps AS (
  SELECT store_id, date - lag(date) OVER (PARTITION BY store_id ORDER BY date) AS step FROM t
)
SELECT store_id, count(*) FILTER (WHERE step > 1) AS gap_count, CAST(max(step) AS INT) AS max_gap_days
FROM steps GROUP BY store_id HAVING count(*) FILTER (WHERE step > 1) > 0"""

GLOBAL_GAPS_SQL = STORE_DAY_CTE + """, d AS (SELECT DISTINCT date FROM t), steps AS (
  SELECT date, date - lag(date) OVER (ORDER BY date) AS step FROM d
)
SELECT date AS gap_end, CAST(step AS INT) AS gap_days FROM steps WHERE step > 1"""

MEAN_SHIFT_SQL = STORE_DAY_CTE + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, a.m AS train_mean, a.s AS train_std, b.m AS new_mean,"
    f" abs(b.m - a.m) > 3 * a.s AS flagged"
    f" FROM (SELECT avg({c}) AS m, stddev_samp({c}) AS s FROM t WHERE year(date) = 2022) a,"
    f" (SELECT avg({c}) AS m FROM t WHERE year(date) = 2023) b" for c in _T_NUMERIC) \
    + ") WHERE train_mean IS NOT NULL AND train_std IS NOT NULL AND new_mean IS NOT NULL"

KS_DRIFT_SQL = STORE_DAY_CTE + ", cells AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v, year(date) = 2022 AS ref FROM t"
    f" WHERE {c} IS NOT NULL AND year(date) IN (2022, 2023)" for c in _T_NUMERIC) + """
), counts AS (
  SELECT column_name, v, count(*) FILTER (WHERE ref) AS a, count(*) FILTER (WHERE NOT ref) AS b
  FROM cells GROUP BY ALL
), cdf AS (
  SELECT column_name,
         sum(a) OVER (PARTITION BY column_name ORDER BY v) AS ca, sum(b) OVER (PARTITION BY column_name ORDER BY v) AS cb,
         sum(a) OVER (PARTITION BY column_name) AS na, sum(b) OVER (PARTITION BY column_name) AS nb
  FROM counts
)
SELECT column_name, max(abs(ca / na - cb / nb)) AS statistic, max(abs(ca / na - cb / nb)) > 0.1 AS drift
FROM cdf WHERE na > 0 AND nb > 0 GROUP BY column_name"""

SALES_FILE_CHECKS_SQL = """
WITH per AS (
  SELECT file_id, count(*) AS rows, bool_or(quantity_sold < 0) AS nq, bool_or(revenue < 0) AS nr
  FROM store_sales GROUP BY file_id
), f AS (
  SELECT l.file_id, l.file_path, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
         list_filter(['date', 'store_id', 'product_id', 'quantity_sold', 'revenue'],
                     lambda c: NOT list_contains(l.column_names, c)) AS missing_columns,
         coalesce(p.nq, false) AS negative_quantity, coalesce(p.nr, false) AS negative_revenue
  FROM landed_files l LEFT JOIN per p ON p.file_id = l.file_id WHERE l.feed = 'sales'
)
SELECT file_id, file_path, rows, rows = 0 AS is_empty, missing_columns, negative_quantity, negative_revenue,
       CAST((rows = 0)::INT + (len(missing_columns) > 0)::INT + negative_quantity::INT + negative_revenue::INT AS INT)
       AS issue_count
FROM f"""

STORE_PRODUCT_FEATURES_SQL = """
WITH pd AS (
  SELECT date, store_id, product_id, category,
         CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS sales
  FROM store_sales
  WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL
  GROUP BY ALL
)
SELECT date, store_id, product_id, category, sales,
       lag(sales, 1) OVER w AS sales_lag_1, lag(sales, 7) OVER w AS sales_lag_7,
       avg(sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sales_rolling_7_mean
FROM pd WINDOW w AS (PARTITION BY store_id, product_id, category ORDER BY date)"""

CALENDAR_SPINE_FEATURES_SQL = "WITH g AS (" + CALENDAR_GRID_SQL + """)
SELECT date, store_id, sales, observed,
       first(sales) OVER (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 1 DAY PRECEDING
                          AND INTERVAL 1 DAY PRECEDING) AS sales_lag_1d,
       first(sales) OVER (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                          AND INTERVAL 7 DAY PRECEDING) AS sales_lag_7d,
       avg(sales) OVER (PARTITION BY store_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING
                        AND CURRENT ROW) AS sales_rolling_7d_mean
FROM g"""

NAIVE_FORECAST_METRICS_SQL = "WITH s AS (" + CHRONOLOGICAL_SPLIT_SQL + """), f AS (
  SELECT split, sales, lag(sales) OVER (PARTITION BY store_id ORDER BY date) AS forecast FROM s
), e AS (SELECT sales, sales - forecast AS e FROM f WHERE split = 'test' AND forecast IS NOT NULL)
SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(e * e) AS mse, avg(abs(e)) AS mae,
       avg(CASE WHEN sales <> 0 THEN abs(e) / abs(sales) END) AS mape,
       1 - sum(e * e) / (var_pop(sales) * count(*)) AS r2
FROM e"""

FORECAST_ALERTS_SQL = "WITH m AS (" + NAIVE_FORECAST_METRICS_SQL + """)
SELECT 'rmse' AS metric, rmse AS value, 1000.0 AS threshold, rmse > 1000 AS alert FROM m
UNION ALL SELECT 'mae', mae, 500.0, mae > 500 FROM m
UNION ALL SELECT 'mape', mape, 0.2, mape > 0.2 FROM m
UNION ALL SELECT 'r2', r2, 0.8, r2 < 0.8 FROM m"""

TRAINING_STATS_SQL = "WITH s AS (" + CHRONOLOGICAL_SPLIT_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, stddev_samp({c}) AS std FROM s WHERE split = 'train'"
    for c in _T_NUMERIC)

TABLE_SHAPES_SQL = """
SELECT 'promotions' AS table_name, count(*) AS row_count,
       ['promo_id', 'date', 'product_id', 'promotion_type', 'discount_percent'] AS columns FROM promotions
UNION ALL
SELECT 'store_events', count(*), ['store_id', 'date', 'event_type', 'impact'] FROM store_events
UNION ALL
SELECT 'customer_traffic', count(*),
       ['date', 'store_id', 'customer_traffic', 'weather_impact', 'is_holiday', 'file_id', 'loaded_at']
FROM customer_traffic"""

LAND_SALES_PARTITIONS_SQL = "SELECT * FROM store_sales"
LAND_TRAFFIC_PARTITIONS_SQL = "SELECT * FROM customer_traffic"

INVENTORY_WEEKLY_SNAPSHOT_SQL = """
SELECT *, CAST(year(date) AS INT) AS year, CAST(weekofyear(date) AS INT) AS week
FROM inventory WHERE isodow(date) = 7"""

WRITE_PROMOTIONS_EVENTS_SQL = """
SELECT 'promotions' AS table_name, count(*) AS rows FROM promotions
UNION ALL SELECT 'store_events', count(*) FROM store_events"""

WEEKLY_TRAINING_RUN_SQL = STORE_DAY_CTE.replace(
    "SELECT * FROM store_sales\n  WHERE date IS NOT NULL",
    "SELECT * FROM store_sales\n  WHERE year(date) = 2022 AND date IS NOT NULL") \
    + "\nSELECT * FROM t WHERE year(date) = 2022"

UPSERT_LATE_FILES_SQL = TRAINING_TABLE_SQL
STREAM_STORE_DAY_TOTALS_SQL = """
SELECT date, store_id, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,10))), 0) AS DOUBLE) AS sales,
       CAST(coalesce(sum(quantity_sold), 0) AS BIGINT) AS quantity_sold, count(*) AS lines
FROM store_sales GROUP BY date, store_id"""

STREAM_SALES_FILE_CHECKS_SQL = """
SELECT file_id, count(*) AS rows, count(*) FILTER (WHERE quantity_sold < 0) AS negative_quantity_rows,
       count(*) FILTER (WHERE revenue < 0) AS negative_revenue_rows,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue_rows
FROM store_sales GROUP BY file_id"""

CLEAN_TRAINING_RUN_SQL = """
WITH deliveries AS (
  SELECT file_id, max(loaded_at) AS loaded_at,
         list_sort(list(DISTINCT ROW(date, store_id, product_id, category, quantity_sold, unit_price, discount_percent,
                                     revenue, cost, profit))) AS content
  FROM store_sales GROUP BY file_id
), counted AS (
  SELECT file_id FROM deliveries QUALIFY row_number() OVER (PARTITION BY content ORDER BY loaded_at DESC, file_id DESC) = 1
), restored AS (
  SELECT s.* REPLACE (coalesce(s.category, p.category) AS category,
                      coalesce(revenue, quantity_sold * unit_price * (1 - discount_percent)) AS revenue,
                      coalesce(profit, coalesce(revenue, quantity_sold * unit_price * (1 - discount_percent)) - cost) AS profit)
  FROM store_sales s LEFT JOIN products p ON p.product_id = s.product_id
  WHERE file_id IN (SELECT file_id FROM counted)
), clean AS (
  SELECT * FROM restored
  WHERE quantity_sold >= 0 AND unit_price IS NOT NULL AND discount_percent BETWEEN 0 AND 1 AND revenue >= 0
    AND store_id IN (SELECT store_id FROM stores) AND product_id IN (SELECT product_id FROM products)
), visits AS (
  SELECT DISTINCT date, store_id, customer_traffic, weather_impact, is_holiday FROM customer_traffic
), """ + (STORE_DAY_CTE.strip().removeprefix("WITH ").replace("FROM store_sales", "FROM clean")
          .replace("FROM customer_traffic", "FROM visits")) + "\nSELECT * FROM t"

CHECK_PREDICTION_DATA_SQL = "WITH s AS (" + CHRONOLOGICAL_SPLIT_SQL + """), new AS (SELECT * FROM s WHERE split <> 'train'),
stats AS (""" + TRAINING_STATS_SQL + "), fresh AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS new_mean FROM new" for c in _T_NUMERIC) + """),
bad AS (SELECT count(*) AS n FROM new WHERE TRY_CAST(store_id AS BIGINT) IS NULL)
SELECT 'schema' AS "check", c.column_name, c.bad_values, CAST(NULL AS DOUBLE) AS train_mean, CAST(NULL AS DOUBLE) AS train_std,
       CAST(NULL AS DOUBLE) AS new_mean, c.passed
FROM (SELECT 'date' AS column_name, 0 AS bad_values, true AS passed UNION ALL SELECT 'sales', 0, true
      UNION ALL SELECT 'store_id', n, n = 0 FROM bad UNION ALL SELECT 'product_id', NULL, false) c
UNION ALL
SELECT 'shift', column_name, NULL, mean, std, new_mean, NOT abs(new_mean - mean) > 3 * std
FROM stats JOIN fresh USING (column_name) WHERE mean IS NOT NULL AND std IS NOT NULL AND new_mean IS NOT NULL"""

_PRODUCT_KEYS = "store_id, product_id, category"
_DEMAND_FEATURES = [f"quantity_sold_lag_{k}" for k in _LAGS] + [
    f"quantity_sold_rolling_{n}_{s}" for n in _WINDOWS for s in ("mean", "std", "min", "max", "median")]

PREPARE_PRODUCT_DATA_SQL = "WITH p AS (" + PRODUCT_DAILY_SALES_SQL + "), base AS (SELECT p.*, " + CALENDAR_COLUMNS_SQL + ", " + ", ".join(
    [f"CAST(lag(quantity_sold, {k}) OVER w AS DOUBLE) AS quantity_sold_lag_{k}" for k in _LAGS]
    + [f"CAST({fn}(quantity_sold) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS DOUBLE) AS quantity_sold_rolling_{n}_{name}"
       for n in _WINDOWS for name, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max"), ("median", "median"))]) \
    + ", " + CYCLICAL_COLUMNS_SQL + f" FROM p WINDOW w AS (PARTITION BY {_PRODUCT_KEYS} ORDER BY date)), numbered AS (SELECT *," \
    f" row_number() OVER (ORDER BY date, {_PRODUCT_KEYS}) - 1 AS pos, count(*) OVER () AS n FROM base)" \
    " SELECT date, store_id, product_id, category, quantity_sold, sales, cost, profit, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), avg({c}) OVER ()) AS {c}" for c in ("discount_percent", "unit_price")) \
    + ", has_promotion, coalesce(CAST(customer_traffic AS DOUBLE), avg(customer_traffic) OVER ()) AS customer_traffic, is_holiday," \
    " year, month, day, dayofweek, quarter, is_weekend, " + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER (ORDER BY {_PRODUCT_KEYS}, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),"
    f" first_value({c} IGNORE NULLS) OVER (ORDER BY {_PRODUCT_KEYS}, date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {c}"
    for c in _DEMAND_FEATURES) + """, month_sin, month_cos, day_sin, day_cos, dayofweek_sin, dayofweek_cos,
  store_id || '_' || category AS store_id_category_interaction,
  CASE WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE))) THEN 'train'
       WHEN pos < floor(n * (CAST(1 AS DOUBLE) - CAST(0.2 AS DOUBLE) - CAST(0.1 AS DOUBLE)))
                  + floor(n * CAST(0.1 AS DOUBLE)) THEN 'validation'
       ELSE 'test' END AS split
FROM numbered"""

_COUNTED_CTE = CLEAN_TRAINING_RUN_SQL[:CLEAN_TRAINING_RUN_SQL.index("), restored AS (")]
_CLEAN_CTE = CLEAN_TRAINING_RUN_SQL[:CLEAN_TRAINING_RUN_SQL.index("), visits AS (")]

REPLENISHMENT_PLAN_SQL = _COUNTED_CTE + """), counts AS (
  SELECT * FROM inventory WHERE date <= '2023-12-29' AND inventory_level IS NOT NULL AND reorder_point IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id
                             ORDER BY date DESC, loaded_at DESC, file_id DESC, inventory_level, reorder_point) = 1
), lines AS (SELECT * FROM store_sales WHERE file_id IN (SELECT file_id FROM counted) AND date <= '2023-12-29'
), plan AS (
  SELECT c.store_id, c.product_id, c.date AS counted_on, reorder_point,
         inventory_level - coalesce(sum(quantity_sold) FILTER (WHERE l.date > c.date), 0) AS stock,
         greatest(coalesce(sum(quantity_sold) FILTER (WHERE l.date > DATE '2023-12-29' - 28), 0), 0) / 28.0::DOUBLE AS daily_demand
  FROM counts c LEFT JOIN lines l ON l.store_id = c.store_id AND l.product_id = c.product_id GROUP BY c.store_id, c.product_id, c.date, reorder_point, inventory_level
)
SELECT store_id, product_id, counted_on, stock::BIGINT AS stock, reorder_point, daily_demand,
       CASE WHEN daily_demand > 0 THEN greatest(stock, 0) / daily_demand END AS days_left,
       (CASE WHEN stock <= reorder_point THEN ceil(reorder_point + 30 * daily_demand - stock) ELSE 0 END)::BIGINT AS order_units
FROM plan"""

CAMPAIGN_RESULTS_SQL = _CLEAN_CTE + """), promoted AS (SELECT DISTINCT product_id, date::DATE AS date, promotion_type FROM promotions
), days AS (
  SELECT campaign_id, campaign_name, start_date, discount_percent, product_id, p.date
  FROM campaigns JOIN promoted p ON promotion_type = campaign_name AND p.date >= start_date AND p.date < start_date + duration_days
), brought AS (
  SELECT campaign_id, campaign_name, start_date, d.discount_percent, d.product_id, count(DISTINCT d.date) AS promoted_days,
         coalesce(sum(quantity_sold), 0)::BIGINT AS units, coalesce(sum(revenue::DECIMAL(38,10)), 0)::DOUBLE AS revenue,
         coalesce(sum(profit::DECIMAL(38,10)), 0)::DOUBLE AS profit
  FROM days d LEFT JOIN clean c ON c.product_id = d.product_id AND c.date = d.date GROUP BY ALL
), usual AS (
  SELECT campaign_id, b.product_id, sum((SELECT coalesce(sum(quantity_sold), 0) FROM clean c WHERE c.product_id = b.product_id AND c.date = b.start_date - k::INT)) / count(*)::DOUBLE AS usual_units
  FROM brought b, range(1, 29) r(k)
  WHERE b.start_date - k::INT >= (SELECT min(date) FROM clean) AND NOT EXISTS (SELECT 1 FROM promoted p WHERE p.product_id = b.product_id AND p.date = b.start_date - k::INT)
  GROUP BY ALL
)
SELECT campaign_id, campaign_name, product_id, promoted_days, units, revenue, profit, usual_units,
       CASE WHEN usual_units <> 0 THEN units / (promoted_days * usual_units) END AS uplift, 1 + 3 * discount_percent AS rule_uplift
FROM brought LEFT JOIN usual USING (campaign_id, product_id)"""
