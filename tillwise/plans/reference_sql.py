"""Shared SQL building blocks (DuckDB dialect) for the reference queries.

Each constant is a list of CTEs over the landed tables, named after what it
computes; the reference queries in the plan modules compose them.
"""

# Per-row sales cleaning: exact dates, clipped numbers, coerced flags, closed days zeroed.
CLEAN_SALES_ROWS = """
clean_rows AS (
  SELECT Store AS store_id, d AS sales_date, isodow(d)::INT AS day_of_week,
    (CASE WHEN o = 0 THEN 0 WHEN Sales < 0 THEN 0 ELSE Sales END)::BIGINT AS sales,
    (CASE WHEN o = 0 THEN 0 WHEN Customers < 0 THEN 0 ELSE Customers END)::BIGINT AS customers,
    o = 1 AS is_open,
    least(greatest(coalesce(Promo, 0), 0), 1) = 1 AS promo,
    CASE WHEN sh IS NULL OR sh IN ('', 'nan', '0.0') THEN '0' ELSE sh END AS state_holiday,
    least(greatest(coalesce(SchoolHoliday, 0), 0), 1) = 1 AS school_holiday,
    received_at, src_file, src_line
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS d,
      least(greatest(coalesce(Open, 1), 0), 1) AS o,
      lower(trim(StateHoliday, ' ')) AS sh
    FROM sales_feed)
  WHERE Store IS NOT NULL AND d IS NOT NULL
)"""

# Operational sales: median imputation over all cleaned rows, last row per key in file order.
NORMALIZED_SALES = CLEAN_SALES_ROWS + """,
sales_medians AS (
  SELECT store_id, median(sales) AS ms, median(customers) AS mc FROM clean_rows GROUP BY store_id
),
sales_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sales_date
                                 ORDER BY received_at DESC, src_file DESC, src_line DESC) AS rn
    FROM clean_rows) WHERE rn = 1
),
normalized_sales AS (
  SELECT l.store_id, l.sales_date, l.day_of_week,
    coalesce(l.sales, round_even(m.ms, 0)::BIGINT, 0)::BIGINT AS sales,
    coalesce(l.customers, round_even(m.mc, 0)::BIGINT, 0)::BIGINT AS customers,
    l.is_open, l.promo, l.state_holiday, l.school_holiday
  FROM sales_last l JOIN sales_medians m USING (store_id)
)"""

# Operational stores: per-row cleaning, last row per store in file order.
NORMALIZED_STORES = """
store_rows AS (
  SELECT Store AS store_id,
    nullif(upper(trim(StoreType, ' ')), '') AS store_type,
    nullif(lower(trim(Assortment, ' ')), '') AS assortment,
    coalesce(round_even(CASE WHEN CompetitionDistance < 0 THEN 0 ELSE CompetitionDistance END, 0)::INT, 999999) AS competition_distance,
    (CASE WHEN CompetitionOpenSinceMonth < 1 THEN 1 WHEN CompetitionOpenSinceMonth > 12 THEN 12
          ELSE CompetitionOpenSinceMonth END)::INT AS competition_open_since_month,
    CompetitionOpenSinceYear::INT AS competition_open_since_year,
    p2 = 1 AS promo2,
    (CASE WHEN p2 = 1 THEN (CASE WHEN Promo2SinceWeek < 1 THEN 1 WHEN Promo2SinceWeek > 52 THEN 52
                                 ELSE Promo2SinceWeek END) END)::INT AS promo2_since_week,
    (CASE WHEN p2 = 1 THEN Promo2SinceYear END)::INT AS promo2_since_year,
    CASE WHEN p2 = 1 AND PromoInterval IS NOT NULL AND trim(PromoInterval, ' ') NOT IN ('', '0')
         THEN nullif(array_to_string(list_filter(
                list_transform(string_split(PromoInterval, ','),
                  lambda x: upper(substr(trim(x, ' '), 1, 1)) || lower(substr(trim(x, ' '), 2))),
                lambda x: x <> ''), ','), '') END AS promo_interval,
    received_at, src_file, src_line
  FROM (SELECT *, least(greatest(coalesce(Promo2, 0), 0), 1) AS p2 FROM store_feed)
  WHERE Store IS NOT NULL
),
normalized_stores AS (
  SELECT store_id, store_type, assortment, competition_distance, competition_open_since_month,
         competition_open_since_year, promo2, promo2_since_week, promo2_since_year, promo_interval
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id
                                     ORDER BY received_at DESC, src_file DESC, src_line DESC) AS rn
        FROM store_rows) WHERE rn = 1
)"""

# Daily KPI mart over operational sales; ratios round half up in integer cents.
DAILY_KPI = NORMALIZED_SALES + """,
daily_kpi AS (
  SELECT store_id, sales_date AS kpi_date, isodow(sales_date)::INT AS day_of_week,
    sales::DECIMAL(14,2) AS total_sales, customers::BIGINT AS total_customers,
    (CASE WHEN is_open THEN 1 ELSE 0 END)::INT AS transactions,
    CASE WHEN is_open THEN sales::DECIMAL(12,2) END AS avg_sales_per_transaction,
    CASE WHEN customers > 0 THEN (((200 * sales + customers) // (2 * customers)) / 100.0)::DECIMAL(12,2) END
      AS sales_per_customer,
    promo AS is_promo_day, state_holiday <> '0' AS has_state_holiday,
    school_holiday AS has_school_holiday, is_open AS is_store_open
  FROM normalized_sales
)"""


def half_up_avg(total_units: str, n: str) -> str:
    """SQL for the half-up rounded mean (2 places) of non-negative whole units."""
    return f"(((200 * ({total_units}) + ({n})) // (2 * ({n}))) / 100.0)"


def half_away_growth(cur: str, prev: str) -> str:
    """SQL for (cur - prev) / prev * 100 rounded half away from zero to 2 places."""
    num = f"(({cur}) - ({prev})) * 10000"
    return (f"CASE WHEN ({prev}) > 0 THEN (sign({num}) * ((2 * abs({num}) + ({prev})) // (2 * ({prev})))"
            f" / 100.0)::DECIMAL(10,2) END")


_PERIOD_MEASURES = f"""
    sum(total_sales)::DECIMAL(14,2) AS total_sales,
    sum(total_customers)::BIGINT AS total_customers,
    sum(transactions)::BIGINT AS total_transactions,
    {half_up_avg('sum(total_sales)::BIGINT', 'count(*)')}::DECIMAL(14,2) AS avg_daily_sales,
    {half_up_avg('sum(total_customers)', 'count(*)')}::DECIMAL(14,2) AS avg_daily_customers,
    {half_up_avg('sum(transactions)', 'count(*)')}::DECIMAL(14,2) AS avg_daily_transactions,
    (count(*) FILTER (WHERE is_promo_day))::INT AS promo_days_count,
    (count(*) FILTER (WHERE has_state_holiday OR has_school_holiday))::INT AS holiday_days_count,
    (count(*) FILTER (WHERE is_store_open))::INT AS open_days_count,
    (count(*) FILTER (WHERE NOT is_store_open))::INT AS closed_days_count,
    first(kpi_date ORDER BY total_sales DESC, kpi_date) AS best_sales_day_date,
    max(total_sales)::DECIMAL(14,2) AS best_sales_amount,
    first(kpi_date ORDER BY total_sales, kpi_date) FILTER (WHERE is_store_open) AS worst_sales_day_date,
    (min(total_sales) FILTER (WHERE is_store_open))::DECIMAL(14,2) AS worst_sales_amount"""

# Weekly and monthly marts rolled up from the daily mart.
PERIOD_KPIS = DAILY_KPI + f""",
weekly_kpi AS (
  SELECT store_id, ws AS week_start_date, (ws + 6)::DATE AS week_end_date,
    week(ws)::INT AS iso_week, isoyear(ws)::INT AS year, {_PERIOD_MEASURES}
  FROM (SELECT *, (kpi_date - (isodow(kpi_date) - 1)::INT)::DATE AS ws FROM daily_kpi)
  GROUP BY store_id, ws
),
monthly_base AS (
  SELECT store_id, year(kpi_date)::INT AS year, month(kpi_date)::INT AS month, {_PERIOD_MEASURES},
    count(DISTINCT (kpi_date - (isodow(kpi_date) - 1)::INT))::INT AS active_weeks_count
  FROM daily_kpi GROUP BY ALL
),
monthly_kpi AS (
  SELECT store_id, year, month, monthname(make_date(year, month, 1)) AS month_name,
    day(last_day(make_date(year, month, 1)))::INT AS days_in_month,
    total_sales, total_customers, total_transactions, avg_daily_sales, promo_days_count,
    holiday_days_count, open_days_count, closed_days_count, active_weeks_count,
    best_sales_day_date, worst_sales_day_date,
    {half_away_growth('total_sales::BIGINT', 'lag(total_sales::BIGINT, 1) OVER w')} AS mom_sales_growth_pct,
    {half_away_growth('total_customers', 'lag(total_customers, 1) OVER w')} AS mom_customers_growth_pct,
    {half_away_growth('total_sales::BIGINT', 'lag(total_sales::BIGINT, 12) OVER w')} AS yoy_sales_growth_pct,
    {half_away_growth('total_customers', 'lag(total_customers, 12) OVER w')} AS yoy_customers_growth_pct
  FROM monthly_base
  WINDOW w AS (PARTITION BY store_id ORDER BY year, month)
)"""


def with_ctes(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"
