"""Validation jobs: rule catalogue listings, counts, results, report and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import quality
from tillwise.operators.feed import repeat_rows
from tillwise.plans import marts
from tillwise.plans.reference_sql import NORMALIZED_SALES, NORMALIZED_STORES, with_ctes
from tillwise.sources import tables


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.sales_feed(spark, data_dir), tables.store_feed(spark, data_dir)


def all_issue_hits(sales_feed: DataFrame, store_feed: DataFrame) -> DataFrame:
    """Sales hits (referential check included) and store hits in one frame."""
    return quality.sales_hits(sales_feed, store_feed).select(*quality.HIT_COLUMNS).unionByName(
        quality.store_hits(store_feed).select(*quality.HIT_COLUMNS))


def sales_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.list_issues(quality.sales_hits(tables.sales_feed(spark, data_dir)))


def sales_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = quality.sales_hits(tables.sales_feed(spark, data_dir))
    return quality.count_issues(hits, ["issue_type", "field", "severity"])


def store_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.list_issues(quality.store_hits(tables.store_feed(spark, data_dir)))


def store_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.count_issues(quality.store_hits(tables.store_feed(spark, data_dir)), ["issue_type", "severity"])


def referential_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = quality.referential_hits(*_feeds(spark, data_dir))
    return repeat_rows(hits, "n").select("src_file", "src_line", hits["Store"].alias("store"), "issue_type", "severity")


def validation_result(spark: SparkSession, data_dir: str) -> DataFrame:
    sf, tf = _feeds(spark, data_dir)
    return quality.validation_results(sf, tf, quality.issue_totals(all_issue_hits(sf, tf)))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sf, tf = _feeds(spark, data_dir)
    totals = quality.issue_totals(all_issue_hits(sf, tf))
    # At most one row for each rule. The report reads them twice, which would check every line twice.
    totals = spark.createDataFrame(totals.collect(), totals.schema)
    return quality.validation_report(totals, quality.validation_results(sf, tf, totals))


def issue_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.issue_samples(all_issue_hits(*_feeds(spark, data_dir)))


def issues_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    sf, tf = _feeds(spark, data_dir)
    return quality.issues_by_file(sf, tf, all_issue_hits(sf, tf))


def quality_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    sf, tf = _feeds(spark, data_dir)
    return quality.quality_dashboard(sf, "sales_feed", ("Date",)).unionByName(quality.quality_dashboard(tf, "store_feed"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(marts.normalized_stores(spark, data_dir), marts.stored_sales(spark, data_dir))


_SALES_RULE_INPUT = """
sales_checked AS (
  SELECT *, row_number() OVER (PARTITION BY Store, d ORDER BY received_at, src_file, src_line) AS rn,
         CASE WHEN sh0 = '0.0' THEN '0' ELSE sh0 END AS sh
  FROM (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(Date, '%Y-%m-%d')::DATE END AS d,
               lower(trim(StateHoliday, ' ')) AS sh0
        FROM sales_feed)
)"""


def _rule(cond: str, issue: str, field: str, severity: str = "error", source: str = "sales_checked") -> str:
    return (f"SELECT src_file, src_line, received_at, rn, '{issue}' AS issue_type, '{field}' AS field, "
            f"'{severity}' AS severity FROM {source} WHERE {cond}")


_SALES_RULES = [
    ("Store IS NULL", "missing_required_field", "Store"),
    ("d IS NULL", "missing_required_field", "Date"),
    ("d NOT BETWEEN DATE '2013-01-01' AND DATE '2015-12-31'", "invalid_date_range", "Date"),
    ("DayOfWeek IS NULL", "missing_required_field", "DayOfWeek"),
    ("DayOfWeek NOT BETWEEN 1 AND 7", "invalid_day_of_week", "DayOfWeek"),
    ("DayOfWeek BETWEEN 1 AND 7 AND d IS NOT NULL AND DayOfWeek <> isodow(d)", "day_of_week_mismatch", "DayOfWeek"),
    ("Sales IS NULL", "missing_required_field", "Sales"),
    ("Sales < 0", "negative_sales", "Sales"),
    ("Customers < 0", "negative_customers", "Customers"),
    ("Open IS NULL", "missing_required_field", "Open"),
    ("Open NOT IN (0, 1)", "invalid_open_flag", "Open"),
    ("Promo IS NULL", "missing_required_field", "Promo"),
    ("Promo NOT IN (0, 1)", "invalid_promo_flag", "Promo"),
    ("SchoolHoliday IS NULL", "missing_required_field", "SchoolHoliday"),
    ("SchoolHoliday NOT IN (0, 1)", "invalid_school_holiday_flag", "SchoolHoliday"),
    ("coalesce(sh NOT IN ('0', 'a', 'b', 'c'), true)", "invalid_state_holiday", "StateHoliday"),
    ("Open = 0 AND Sales > 0", "sales_when_closed", "Sales"),
    ("Open = 0 AND Customers > 0", "customers_when_closed", "Customers"),
    ("rn > 1", "duplicate_record", "Store/Date"),
]
_SALES_WARNINGS = [
    ("Open = 1 AND Sales = 0", "zero_sales_when_open", "Sales"),
    ("Sales > 40000", "extreme_outlier", "Sales"),
]

# Every sales rule as its own filter over the raw feed, stacked.
SALES_ISSUE_ROWS = _SALES_RULE_INPUT + ",\nsales_issue_rows AS (\n" + "\nUNION ALL\n".join(
    [_rule(*r) for r in _SALES_RULES] + [_rule(*r, "warning") for r in _SALES_WARNINGS]) + "\n)"

_STORE_RULE_INPUT = """
stores_checked AS (
  SELECT *, row_number() OVER (PARTITION BY Store ORDER BY received_at, src_file, src_line) AS rn,
    nullif(lower(trim(StoreType, ' ')), '') AS st, nullif(lower(trim(Assortment, ' ')), '') AS asr,
    coalesce(Promo2 = 1, false) AS p_on,
    (PromoInterval IS NULL OR trim(PromoInterval, ' ') IN ('', '0')) AS pi_missing,
    len(list_filter(list_filter(list_transform(string_split(PromoInterval, ','),
          lambda x: upper(substr(trim(x, ' '), 1, 1)) || lower(substr(trim(x, ' '), 2))), lambda x: x <> ''),
        lambda x: NOT list_contains(['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sept', 'Oct', 'Nov', 'Dec'], x))) AS pi_bad
  FROM store_feed
)"""

_STORE_RULES = [
    ("Store IS NULL", "missing_required_field", "Store"),
    ("Store IS NOT NULL AND st IS NULL", "missing_required_field", "StoreType"),
    ("Store IS NOT NULL AND st NOT IN ('a', 'b', 'c', 'd')", "invalid_store_type", "StoreType"),
    ("Store IS NOT NULL AND asr IS NULL", "missing_required_field", "Assortment"),
    ("Store IS NOT NULL AND asr NOT IN ('a', 'b', 'c')", "invalid_assortment", "Assortment"),
    ("Store IS NOT NULL AND CompetitionDistance < 0", "negative_competition_distance", "CompetitionDistance"),
    ("Store IS NOT NULL AND CompetitionOpenSinceMonth NOT BETWEEN 1 AND 12", "invalid_competition_open_month", "CompetitionOpenSinceMonth"),
    ("Store IS NOT NULL AND CompetitionOpenSinceMonth IS NOT NULL AND CompetitionOpenSinceYear IS NULL", "incomplete_competition_dates", "CompetitionOpenSinceYear"),
    ("Store IS NOT NULL AND CompetitionOpenSinceMonth IS NULL AND CompetitionOpenSinceYear IS NOT NULL", "incomplete_competition_dates", "CompetitionOpenSinceMonth"),
    ("Store IS NOT NULL AND Promo2 IS NULL", "missing_required_field", "Promo2"),
    ("Store IS NOT NULL AND Promo2 NOT IN (0, 1)", "invalid_promo2_flag", "Promo2"),
    ("Store IS NOT NULL AND Promo2SinceWeek NOT BETWEEN 1 AND 52", "invalid_promo2_since_week", "Promo2SinceWeek"),
    ("Store IS NOT NULL AND p_on AND (Promo2SinceWeek IS NULL OR Promo2SinceYear IS NULL)", "incomplete_promo2_dates", "Promo2SinceWeek/Promo2SinceYear"),
    ("Store IS NOT NULL AND p_on AND pi_missing", "incomplete_promo_interval", "PromoInterval"),
    ("Store IS NOT NULL AND p_on AND NOT pi_missing AND pi_bad > 0", "invalid_promo_interval", "PromoInterval"),
    ("rn > 1", "duplicate_store_id", "Store"),
]

# Every store rule as its own filter over the raw feed, stacked.
STORE_ISSUE_ROWS = _STORE_RULE_INPUT + ",\nstore_issue_rows AS (\n" + "\nUNION ALL\n".join(
    [_rule(*r, source="stores_checked") for r in _STORE_RULES]
    + [_rule("Store IS NOT NULL AND NOT p_on AND (Promo2SinceWeek IS NOT NULL OR Promo2SinceYear IS NOT NULL OR NOT pi_missing)",
             "promo2_interval_mismatch", "Promo2 metadata", "warning", "stores_checked")]) + "\n)"

REFERENTIAL_ISSUE_ROWS = """
referential_issue_rows AS (
  SELECT src_file, src_line, received_at, Store AS store, 'missing_store_reference' AS issue_type,
         'Store' AS field, 'error' AS severity
  FROM sales_feed s
  WHERE Store IS NOT NULL AND NOT EXISTS (SELECT 1 FROM store_feed t WHERE t.Store = s.Store)
)"""

ALL_ISSUES = SALES_ISSUE_ROWS + "," + STORE_ISSUE_ROWS + "," + REFERENTIAL_ISSUE_ROWS + """,
all_issues AS (
  SELECT 'sales' AS table_name, src_file, src_line, received_at, issue_type, field, severity FROM sales_issue_rows
  UNION ALL
  SELECT 'stores', src_file, src_line, received_at, issue_type, field, severity FROM store_issue_rows
  UNION ALL
  SELECT 'sales', src_file, src_line, received_at, issue_type, field, severity FROM referential_issue_rows
),
table_results AS (
  SELECT t.table_name, t.total_rows,
    greatest(t.total_rows - coalesce(e.error_rows, 0) - coalesce(c.ref_count, 0), 0)::BIGINT AS valid_rows,
    coalesce(e.error_rows, 0)::BIGINT AS error_rows, coalesce(c.error_count, 0)::BIGINT AS error_count,
    coalesce(c.warning_count, 0)::BIGINT AS warning_count,
    CASE WHEN t.total_rows > 0 THEN coalesce(c.error_count, 0) / t.total_rows * 100.0 ELSE 0.0 END AS error_rate,
    coalesce(c.error_count, 0) = 0 AS is_valid
  FROM (SELECT 'sales' AS table_name, count(*) AS total_rows FROM sales_feed
        UNION ALL SELECT 'stores', count(*) FROM store_feed) t
  LEFT JOIN (
    SELECT table_name, count(*) AS error_rows FROM (
      SELECT DISTINCT 'sales' AS table_name, src_file, src_line, rn FROM sales_issue_rows WHERE severity = 'error'
      UNION ALL
      SELECT DISTINCT 'stores', src_file, src_line, rn FROM store_issue_rows WHERE severity = 'error')
    GROUP BY table_name) e USING (table_name)
  LEFT JOIN (
    SELECT table_name, count(*) FILTER (WHERE severity = 'error') AS error_count,
           count(*) FILTER (WHERE severity = 'warning') AS warning_count,
           count(*) FILTER (WHERE issue_type = 'missing_store_reference') AS ref_count
    FROM all_issues GROUP BY table_name) c USING (table_name)
)"""

SALES_ISSUES_SQL = with_ctes(SALES_ISSUE_ROWS, "SELECT src_file, src_line, issue_type, field, severity FROM sales_issue_rows")

SALES_ISSUE_COUNTS_SQL = with_ctes(SALES_ISSUE_ROWS, """
SELECT issue_type, field, severity, count(*) AS issues, count(*) AS rows_affected
FROM sales_issue_rows GROUP BY ALL
""")

STORE_ISSUES_SQL = with_ctes(STORE_ISSUE_ROWS, "SELECT src_file, src_line, issue_type, field, severity FROM store_issue_rows")

REFERENTIAL_ISSUES_SQL = with_ctes(REFERENTIAL_ISSUE_ROWS,
                                   "SELECT src_file, src_line, store, issue_type, severity FROM referential_issue_rows")

VALIDATION_RESULT_SQL = with_ctes(ALL_ISSUES, "SELECT * FROM table_results")

VALIDATION_REPORT_SQL = with_ctes(ALL_ISSUES, """
SELECT table_name, severity, category, count(*) AS issues,
  (SELECT CASE WHEN r.total_rows > 0 THEN r.valid_rows / r.total_rows * 100.0 ELSE 0.0 END
   FROM table_results r WHERE r.table_name = a.table_name) AS success_rate
FROM (SELECT *, CASE
    WHEN issue_type = 'missing_store_reference' THEN 'referential'
    WHEN issue_type IN ('duplicate_record', 'duplicate_store_id') THEN 'duplicate'
    WHEN table_name = 'sales' AND issue_type = 'extreme_outlier' THEN 'outlier'
    WHEN table_name = 'sales' AND issue_type IN ('missing_required_field', 'invalid_date_range', 'invalid_day_of_week',
      'invalid_open_flag', 'invalid_promo_flag', 'invalid_school_holiday_flag', 'invalid_state_holiday') THEN 'structural'
    WHEN table_name = 'stores' AND issue_type = 'missing_required_field' THEN 'structural'
    ELSE 'logical' END AS category FROM all_issues) a
GROUP BY table_name, severity, category
""")

QUALITY_DASHBOARD_SQL = """
WITH s AS (SELECT * FROM sales_feed), t AS (SELECT * FROM store_feed),
sales_cols AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE Store IS NULL) AS "Store",
    count(*) FILTER (WHERE DayOfWeek IS NULL) AS "DayOfWeek",
    count(*) FILTER (WHERE Date IS NULL OR Date = '' OR NOT coalesce(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL, false)) AS "Date",
    count(*) FILTER (WHERE Sales IS NULL) AS "Sales",
    count(*) FILTER (WHERE Customers IS NULL) AS "Customers",
    count(*) FILTER (WHERE Open IS NULL) AS "Open",
    count(*) FILTER (WHERE Promo IS NULL) AS "Promo",
    count(*) FILTER (WHERE StateHoliday IS NULL OR StateHoliday = '') AS "StateHoliday",
    count(*) FILTER (WHERE SchoolHoliday IS NULL) AS "SchoolHoliday",
    count(*) FILTER (WHERE src_file IS NULL OR src_file = '') AS "src_file",
    count(*) FILTER (WHERE src_line IS NULL) AS "src_line",
    count(*) FILTER (WHERE received_at IS NULL) AS "received_at"
  FROM s) ON COLUMNS(*) INTO NAME column_name VALUE missing_values),
store_cols AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE Store IS NULL) AS "Store",
    count(*) FILTER (WHERE StoreType IS NULL OR StoreType = '') AS "StoreType",
    count(*) FILTER (WHERE Assortment IS NULL OR Assortment = '') AS "Assortment",
    count(*) FILTER (WHERE CompetitionDistance IS NULL) AS "CompetitionDistance",
    count(*) FILTER (WHERE CompetitionOpenSinceMonth IS NULL) AS "CompetitionOpenSinceMonth",
    count(*) FILTER (WHERE CompetitionOpenSinceYear IS NULL) AS "CompetitionOpenSinceYear",
    count(*) FILTER (WHERE Promo2 IS NULL) AS "Promo2",
    count(*) FILTER (WHERE Promo2SinceWeek IS NULL) AS "Promo2SinceWeek",
    count(*) FILTER (WHERE Promo2SinceYear IS NULL) AS "Promo2SinceYear",
    count(*) FILTER (WHERE PromoInterval IS NULL OR PromoInterval = '') AS "PromoInterval",
    count(*) FILTER (WHERE src_file IS NULL OR src_file = '') AS "src_file",
    count(*) FILTER (WHERE src_line IS NULL) AS "src_line",
    count(*) FILTER (WHERE received_at IS NULL) AS "received_at"
  FROM t) ON COLUMNS(*) INTO NAME column_name VALUE missing_values)
SELECT 'sales_feed' AS table_name, column_name, (SELECT count(*) FROM s) AS total_rows, missing_values::BIGINT AS missing_values,
  missing_values / (SELECT count(*) FROM s) * 100.0 AS missing_pct, (SELECT max(received_at) FROM s) AS last_received_at
FROM sales_cols
UNION ALL
SELECT 'store_feed', column_name, (SELECT count(*) FROM t), missing_values::BIGINT,
  missing_values / (SELECT count(*) FROM t) * 100.0, (SELECT max(received_at) FROM t)
FROM store_cols
"""

CONSTRAINT_VIOLATIONS_SQL = with_ctes(NORMALIZED_SALES + "," + NORMALIZED_STORES, """
SELECT * FROM (VALUES
  ('store_type_enum', 'stores', (SELECT count(*) FROM normalized_stores WHERE coalesce(store_type NOT IN ('A', 'B', 'C', 'D'), true))),
  ('assortment_enum', 'stores', (SELECT count(*) FROM normalized_stores WHERE coalesce(assortment NOT IN ('a', 'b', 'c'), true))),
  ('competition_distance_nonneg', 'stores', (SELECT count(*) FROM normalized_stores WHERE competition_distance < 0)),
  ('store_id_unique', 'stores', (SELECT count(*) - count(DISTINCT store_id) FROM normalized_stores)),
  ('sales_key_unique', 'sales', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT store_id, sales_date FROM normalized_sales)) FROM normalized_sales)),
  ('sales_nonneg', 'sales', (SELECT count(*) FROM normalized_sales WHERE sales < 0)),
  ('customers_nonneg', 'sales', (SELECT count(*) FROM normalized_sales WHERE customers < 0)),
  ('day_of_week_range', 'sales', (SELECT count(*) FROM normalized_sales WHERE coalesce(day_of_week NOT BETWEEN 1 AND 7, true))),
  ('sales_store_fk', 'sales', (SELECT count(*) FROM normalized_sales s WHERE store_id NOT IN (SELECT store_id FROM normalized_stores)))
) v(constraint_name, table_name, violations)
""")

STORE_ISSUE_COUNTS_SQL = with_ctes(STORE_ISSUE_ROWS, """
SELECT issue_type, severity, count(*) AS issues,
  (SELECT count(*) FROM (SELECT DISTINCT src_file, src_line, rn FROM store_issue_rows j
                         WHERE j.issue_type = i.issue_type AND j.severity = i.severity)) AS rows_affected
FROM store_issue_rows i GROUP BY issue_type, severity
""")

ISSUE_SAMPLES_SQL = with_ctes(ALL_ISSUES, """
SELECT table_name, severity, rank::INT AS rank, src_file, src_line, issue_type, field,
  field || ' failed rule ' || issue_type || ' (' || severity || ')' AS message
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, severity
                                   ORDER BY received_at, src_file, src_line, issue_type, field) AS rank
      FROM all_issues)
WHERE rank <= 10
""")

ISSUES_BY_FILE_SQL = with_ctes(ALL_ISSUES, """
SELECT f.table_name, f.src_file, f.total_rows,
  coalesce(count(a.issue_type) FILTER (WHERE a.severity = 'error'), 0)::BIGINT AS error_count,
  coalesce(count(a.issue_type) FILTER (WHERE a.severity = 'warning'), 0)::BIGINT AS warning_count,
  coalesce((SELECT count(*) FROM (
     SELECT DISTINCT src_file, src_line, rn FROM sales_issue_rows WHERE severity = 'error' AND f.table_name = 'sales'
     UNION ALL
     SELECT DISTINCT src_file, src_line, rn FROM store_issue_rows WHERE severity = 'error' AND f.table_name = 'stores') e
   WHERE e.src_file = f.src_file), 0)::BIGINT AS error_rows
FROM (SELECT 'sales' AS table_name, src_file, count(*) AS total_rows FROM sales_feed GROUP BY src_file
      UNION ALL SELECT 'stores', src_file, count(*) FROM store_feed GROUP BY src_file) f
LEFT JOIN all_issues a ON a.table_name = f.table_name AND a.src_file = f.src_file
GROUP BY f.table_name, f.src_file, f.total_rows
""")
