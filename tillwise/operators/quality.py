"""Data-quality rule catalogue for the raw sales and store feeds.

Rules are column expressions evaluated in one pass. Each landed line is
handled once (copies collapsed, see :mod:`tillwise.operators.feed`) and every
issue carries ``n``, the number of input rows it stands for, so counts and
per-row listings stay exact without materialising repeated rows early.

Issue hit frames have the columns ``table_name, src_file, src_line,
received_at, issue_type, field, severity, n`` (one row per landed line and
broken rule) plus ``copies`` of the line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import iso_weekday, parse_exact_date
from tillwise.functions.text import (
    STATE_HOLIDAY_CODES, promo_interval_missing, promo_interval_valid, state_holiday_code,
)
from tillwise.functions.numeric import stack_counts
from tillwise.operators.feed import LANDING_COLUMNS, collapse_copies, first_in_file_order, first_lines, repeat_rows

# Sales rule parameters: accepted date span and the outlier threshold.
SALES_DATE_SPAN = (dt.date(2013, 1, 1), dt.date(2015, 12, 31))
SALES_OUTLIER_THRESHOLD = 40000

STORE_TYPES = ["a", "b", "c", "d"]
ASSORTMENTS = ["a", "b", "c"]

# Generic categories of sales issue types; anything not listed is logical.
SALES_STRUCTURAL = [
    "missing_required_field", "invalid_date_range", "invalid_day_of_week", "invalid_open_flag",
    "invalid_promo_flag", "invalid_school_holiday_flag", "invalid_state_holiday",
]

HIT_COLUMNS = ["table_name", "src_file", "src_line", "received_at", "copies", "issue_type", "field", "severity", "n",
               "line_errors"]


def _issue(cond: Column, issue_type: str, field: str, severity: str = "error") -> Column:
    return F.when(cond, F.struct(F.lit(issue_type).alias("issue_type"), F.lit(field).alias("field"),
                                 F.lit(severity).alias("severity")))


def _flag_rules(column: str, invalid_type: str) -> list[Column]:
    value = F.col(column)
    return [
        _issue(value.isNull(), "missing_required_field", column),
        _issue(value.isNotNull() & ~value.isin(0, 1), invalid_type, column),
    ]


def _explode_hits(rows: DataFrame, table: str, row_issues: Column, dup_issue: Column,
                  extra_issue: Column | None = None) -> DataFrame:
    """One hit per (line, rule) with n = input rows carrying it.

    A row rule hits every copy of a line. The duplicate rule hits every copy
    except the first one of a key, which is the earliest line's first copy.
    ``line_errors`` (input rows of the line with an error of the table's own
    rules) rides on the line's first hit only, so one aggregate over hits
    yields both issue counts and error rows. ``extra_issue`` (the
    referential check) counts as an issue but not as an own-rule error.
    """
    with_n = F.transform(row_issues, lambda i: i.withField("n", F.col("copies")))
    dup_n = F.col("copies") - F.when(F.col("is_first"), 1).otherwise(0)
    dup = F.when((F.col("key_rows") > 1) & (dup_n > 0), dup_issue.withField("n", dup_n))
    own = F.filter(F.concat(with_n, F.array(dup)), lambda i: i.isNotNull())
    line_errors = F.aggregate(own, F.lit(0).cast("bigint"),
                              lambda acc, i: F.greatest(acc, F.when(i["severity"] == "error", i["n"]).otherwise(0)))
    issues = own if extra_issue is None else F.filter(
        F.concat(own, F.array(F.when(extra_issue.isNotNull(), extra_issue.withField("n", F.col("copies"))))),
        lambda i: i.isNotNull())
    hits = rows.select(F.lit(table).alias("table_name"), "src_file", "src_line", "received_at", "copies",
                       line_errors.alias("_line_errors"), F.posexplode(issues).alias("_pos", "i"))
    return hits.select(*HIT_COLUMNS[:5], "i.issue_type", "i.field", "i.severity", F.col("i.n").cast("bigint").alias("n"),
                       F.when(F.col("_pos") == 0, F.col("_line_errors")).otherwise(F.lit(0)).cast("bigint").alias("line_errors"))


def sales_hits(feed: DataFrame, store_feed: DataFrame | None = None,
               date_span: tuple[dt.date, dt.date] = SALES_DATE_SPAN,
               outlier_threshold: int = SALES_OUTLIER_THRESHOLD) -> DataFrame:
    """Issue hits of the daily-sales rule catalogue.

    With ``store_feed`` the referential check (store absent from the store
    file) is evaluated in the same pass over the sales lines.
    """
    date, dow, sales, customers, is_open = (F.col(c) for c in ("_date", "DayOfWeek", "Sales", "Customers", "Open"))
    rules = [
        _issue(F.col("Store").isNull(), "missing_required_field", "Store"),
        _issue(date.isNull(), "missing_required_field", "Date"),
        _issue(date.isNotNull() & ~date.between(F.lit(date_span[0]), F.lit(date_span[1])), "invalid_date_range", "Date"),
        _issue(dow.isNull(), "missing_required_field", "DayOfWeek"),
        _issue(dow.isNotNull() & ~dow.between(1, 7), "invalid_day_of_week", "DayOfWeek"),
        _issue(dow.between(1, 7) & date.isNotNull() & (dow != iso_weekday(date)), "day_of_week_mismatch", "DayOfWeek"),
        _issue(sales.isNull(), "missing_required_field", "Sales"),
        _issue(sales < 0, "negative_sales", "Sales"),
        _issue(customers < 0, "negative_customers", "Customers"),
        *_flag_rules("Open", "invalid_open_flag"),
        *_flag_rules("Promo", "invalid_promo_flag"),
        *_flag_rules("SchoolHoliday", "invalid_school_holiday_flag"),
        _issue(F.coalesce(~state_holiday_code(F.col("StateHoliday")).isin(*STATE_HOLIDAY_CODES), F.lit(True)),
               "invalid_state_holiday", "StateHoliday"),
        _issue((is_open == 0) & (sales > 0), "sales_when_closed", "Sales"),
        _issue((is_open == 0) & (customers > 0), "customers_when_closed", "Customers"),
        _issue((is_open == 1) & (sales == 0), "zero_sales_when_open", "Sales", "warning"),
        _issue(sales > outlier_threshold, "extreme_outlier", "Sales", "warning"),
    ]
    row_issues = F.filter(F.array(*rules), lambda i: i.isNotNull())
    dup = F.struct(F.lit("duplicate_record").alias("issue_type"), F.lit("Store/Date").alias("field"),
                   F.lit("error").alias("severity"))
    # Most lines break no rule of their own, so what is shuffled is little more than their place.
    checked = feed.withColumn("_date", parse_exact_date(F.col("Date"))).select("Store", "_date", *LANDING_COLUMNS, row_issues.alias("_issues"))
    rows, missing_store = first_lines(checked, ["Store", "_date"]), None
    if store_feed is not None:
        known = store_feed.select(F.col("Store").alias("_known")).filter(F.col("_known").isNotNull()).distinct()
        rows = rows.join(known, rows["Store"] == known["_known"], "left")
        missing_store = _issue(F.col("Store").isNotNull() & F.col("_known").isNull(), "missing_store_reference", "Store")
    return _explode_hits(rows, "sales", F.col("_issues"), dup, missing_store)


def store_hits(feed: DataFrame) -> DataFrame:
    """Issue hits of the store-master rule catalogue.

    A row without Store gets only the missing-store issue (and the duplicate
    rule). Invalid or missing Promo2 counts as promotion off.
    """
    rows = first_in_file_order(collapse_copies(feed), ["Store"])
    has_store = F.col("Store").isNotNull()
    store_type = F.nullif(F.lower(F.trim("StoreType")), F.lit(""))
    assortment = F.nullif(F.lower(F.trim("Assortment")), F.lit(""))
    month, year = F.col("CompetitionOpenSinceMonth"), F.col("CompetitionOpenSinceYear")
    promo2, week, p_year, interval = (F.col(c) for c in ("Promo2", "Promo2SinceWeek", "Promo2SinceYear", "PromoInterval"))
    promo_on = F.coalesce(promo2 == 1, F.lit(False))
    checked = [
        _issue(store_type.isNull(), "missing_required_field", "StoreType"),
        _issue(store_type.isNotNull() & ~store_type.isin(*STORE_TYPES), "invalid_store_type", "StoreType"),
        _issue(assortment.isNull(), "missing_required_field", "Assortment"),
        _issue(assortment.isNotNull() & ~assortment.isin(*ASSORTMENTS), "invalid_assortment", "Assortment"),
        _issue(F.col("CompetitionDistance") < 0, "negative_competition_distance", "CompetitionDistance"),
        _issue(~month.between(1, 12), "invalid_competition_open_month", "CompetitionOpenSinceMonth"),
        _issue(month.isNotNull() & year.isNull(), "incomplete_competition_dates", "CompetitionOpenSinceYear"),
        _issue(month.isNull() & year.isNotNull(), "incomplete_competition_dates", "CompetitionOpenSinceMonth"),
        _issue(promo2.isNull(), "missing_required_field", "Promo2"),
        _issue(promo2.isNotNull() & ~promo2.isin(0, 1), "invalid_promo2_flag", "Promo2"),
        _issue(~week.between(1, 52), "invalid_promo2_since_week", "Promo2SinceWeek"),
        _issue(promo_on & (week.isNull() | p_year.isNull()), "incomplete_promo2_dates", "Promo2SinceWeek/Promo2SinceYear"),
        _issue(promo_on & promo_interval_missing(interval), "incomplete_promo_interval", "PromoInterval"),
        _issue(promo_on & ~promo_interval_missing(interval) & ~promo_interval_valid(interval),
               "invalid_promo_interval", "PromoInterval"),
        _issue(~promo_on & (week.isNotNull() | p_year.isNotNull() | ~promo_interval_missing(interval)),
               "promo2_interval_mismatch", "Promo2 metadata", "warning"),
    ]
    row_issues = F.when(
        has_store, F.filter(F.array(*checked), lambda i: i.isNotNull())
    ).otherwise(F.array(_issue(F.lit(True), "missing_required_field", "Store")))
    dup = F.struct(F.lit("duplicate_store_id").alias("issue_type"), F.lit("Store").alias("field"),
                   F.lit("error").alias("severity"))
    return _explode_hits(rows, "stores", row_issues, dup)


def referential_hits(sales_feed: DataFrame, store_feed: DataFrame) -> DataFrame:
    """Sales lines whose non-null Store matches no non-null Store of the store feed."""
    known = store_feed.select(F.col("Store").alias("_store")).filter(F.col("_store").isNotNull()).distinct()
    rows = collapse_copies(sales_feed).filter(F.col("Store").isNotNull())
    missing = rows.join(known, rows["Store"] == known["_store"], "left_anti")
    return missing.select(
        F.lit("sales").alias("table_name"), "src_file", "src_line", "received_at", "copies",
        F.lit("missing_store_reference").alias("issue_type"), F.lit("Store").alias("field"),
        F.lit("error").alias("severity"), F.col("copies").cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("line_errors"), "Store",
    )


def list_issues(hits: DataFrame) -> DataFrame:
    """One row per input row and broken rule (copies repeated)."""
    return repeat_rows(hits, "n").select("src_file", "src_line", "issue_type", "field", "severity")


def count_issues(hits: DataFrame, keys: list[str]) -> DataFrame:
    """Issues and affected input rows per key; a line counts once per key."""
    per_line = hits.groupBy("src_file", "src_line", *keys).agg(
        F.sum("n").alias("issues"), F.max("n").alias("rows_affected"))
    return per_line.groupBy(*keys).agg(
        F.sum("issues").cast("bigint").alias("issues"), F.sum("rows_affected").cast("bigint").alias("rows_affected"))


def issue_category(table: Column, issue_type: Column) -> Column:
    """Generic category of an issue type; the two tables map differently."""
    return (
        F.when(issue_type == "missing_store_reference", "referential")
        .when(issue_type.isin("duplicate_record", "duplicate_store_id"), "duplicate")
        .when((table == "sales") & (issue_type == "extreme_outlier"), "outlier")
        .when((table == "sales") & issue_type.isin(*SALES_STRUCTURAL), "structural")
        .when((table == "stores") & (issue_type == "missing_required_field"), "structural")
        .otherwise("logical")
    )


def issue_totals(hits: DataFrame) -> DataFrame:
    """Issues and own-rule error rows per (table, issue type, field, severity): one small aggregate."""
    return hits.groupBy("table_name", "issue_type", "field", "severity").agg(
        F.sum("n").alias("issues"), F.sum("line_errors").alias("error_rows"))


def validation_results(sales_feed: DataFrame, store_feed: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-table totals: rows, valid rows, error rows, errors, warnings, error rate.

    ``totals`` is :func:`issue_totals` of all hits. Each referential issue
    takes one more sales row off the valid count (floored at 0), even when
    that row already had an error.
    """
    per_table = totals.groupBy("table_name").agg(
        F.sum("error_rows").alias("error_rows"),
        F.sum(F.when(F.col("severity") == "error", F.col("issues"))).alias("error_count"),
        F.sum(F.when(F.col("severity") == "warning", F.col("issues"))).alias("warning_count"),
        F.sum(F.when(F.col("issue_type") == "missing_store_reference", F.col("issues"))).alias("ref_count"),
    )
    rows = sales_feed.agg(F.lit("sales").alias("table_name"), F.count(F.lit(1)).alias("total_rows")).unionByName(
        store_feed.agg(F.lit("stores").alias("table_name"), F.count(F.lit(1)).alias("total_rows")))
    joined = rows.join(per_table, "table_name", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    valid = F.greatest(z("total_rows") - z("error_rows") - z("ref_count"), F.lit(0))
    return joined.select(
        "table_name", z("total_rows").alias("total_rows"), valid.cast("bigint").alias("valid_rows"),
        z("error_rows").alias("error_rows"), z("error_count").alias("error_count"),
        z("warning_count").alias("warning_count"),
        F.when(z("total_rows") > 0, z("error_count") / z("total_rows") * 100.0).otherwise(F.lit(0.0)).alias("error_rate"),
        (z("error_count") == 0).alias("is_valid"),
    )


def validation_report(totals: DataFrame, results: DataFrame) -> DataFrame:
    """Issue counts by table, severity and generic category with the table's success rate."""
    counted = totals.groupBy(
        "table_name", "severity", issue_category(F.col("table_name"), F.col("issue_type")).alias("category")
    ).agg(F.sum("issues").cast("bigint").alias("issues")).filter(F.col("issues") > 0)
    rate = results.select(
        "table_name",
        F.when(F.col("total_rows") > 0, F.col("valid_rows") / F.col("total_rows") * 100.0).otherwise(F.lit(0.0)).alias("success_rate"),
    )
    return counted.join(rate, "table_name", "left").select("table_name", "severity", "category", "issues", "success_rate")


def issue_samples(all_hits: DataFrame, per_group: int = 10) -> DataFrame:
    """First ``per_group`` issues per (table, severity) in input order with a message.

    Each group is a distributed top-k (per-partition top-k, then a merge), so
    no group is gathered into one task.
    """
    order = [F.col("received_at"), F.col("src_file"), F.col("src_line"), F.col("issue_type"), F.col("field")]
    picked = None
    for table in ("sales", "stores"):
        for severity in ("error", "warning"):
            top = all_hits.filter((F.col("table_name") == table) & (F.col("severity") == severity)).orderBy(*order).limit(per_group)
            picked = top if picked is None else picked.unionByName(top)
    expanded = repeat_rows(picked.withColumn("n", F.least("n", F.lit(per_group).cast("long"))), "n")
    w = Window.partitionBy("table_name", "severity").orderBy(*order)
    ranked = expanded.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_group)
    message = F.format_string("%s failed rule %s (%s)", F.col("field"), F.col("issue_type"), F.col("severity"))
    return ranked.select("table_name", "severity", F.col("rank").cast("int").alias("rank"), "src_file", "src_line",
                         "issue_type", "field", message.alias("message"))


def quality_dashboard(feed: DataFrame, table_name: str, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Row count, missing values and latest arrival for every column of a raw table.

    One aggregation pass computes all counts; the result is unpivoted to one
    row per column. Empty strings count as missing; date text columns also
    count unparsable values.
    """
    string_cols = {f.name for f in feed.schema.fields if f.dataType.simpleString() == "string"}

    def missing(c: str) -> Column:
        col = F.col(c)
        cond = col.isNull()
        if c in string_cols:
            cond = cond | (col == "")
        if c in date_columns:
            cond = cond | parse_exact_date(col).isNull()
        return F.count_if(cond).alias(c)

    agg = feed.agg(F.count(F.lit(1)).alias("_total"), F.max("received_at").alias("_last"), *[missing(c) for c in feed.columns])
    stacked = agg.unpivot(["_total", "_last"], feed.columns, "column_name", "missing_values")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("_total").alias("total_rows"),
        F.col("missing_values").cast("bigint").alias("missing_values"),
        F.when(F.col("_total") > 0, F.col("missing_values") / F.col("_total") * 100.0).alias("missing_pct"),
        F.col("_last").alias("last_received_at"),
    )


def constraint_violations(stores: DataFrame, sales: DataFrame) -> DataFrame:
    """Violations of the operational table constraints, one row per constraint."""
    def count_if(df: DataFrame, cond: Column) -> DataFrame:
        return df.agg(F.count_if(cond).alias("v"))

    def beyond_first(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))

    spec = [
        ("store_type_enum", "stores", count_if(stores, F.coalesce(~F.col("store_type").isin("A", "B", "C", "D"), F.lit(True)))),
        ("assortment_enum", "stores", count_if(stores, F.coalesce(~F.col("assortment").isin(*ASSORTMENTS), F.lit(True)))),
        ("competition_distance_nonneg", "stores", count_if(stores, F.col("competition_distance") < 0)),
        ("store_id_unique", "stores", beyond_first(stores, ["store_id"])),
        ("sales_key_unique", "sales", beyond_first(sales, ["store_id", "sales_date"])),
        ("sales_nonneg", "sales", count_if(sales, F.col("sales") < 0)),
        ("customers_nonneg", "sales", count_if(sales, F.col("customers") < 0)),
        ("day_of_week_range", "sales", count_if(sales, F.coalesce(~F.col("day_of_week").between(1, 7), F.lit(True)))),
        ("sales_store_fk", "sales", sales.join(stores.select("store_id"), "store_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))),
    ]
    tables = {name: table for name, table, _ in spec}
    long = stack_counts([(name, df) for name, _, df in spec], "constraint_name", "violations")
    table_of = F.create_map(*[x for name, table in tables.items() for x in (F.lit(name), F.lit(table))])
    return long.select("constraint_name", table_of[F.col("constraint_name")].alias("table_name"), "violations")


class ConstraintViolation(RuntimeError):
    """Raised when cleaned tables break a table constraint; nothing is loaded."""


def assert_no_violations(violations: DataFrame) -> None:
    """Fail before commit when any constraint has violations (small result: one row per constraint)."""
    bad = [(r["constraint_name"], r["violations"]) for r in violations.filter(F.col("violations") > 0).collect()]
    if bad:
        raise ConstraintViolation(f"constraint violations: {bad}")


def issues_by_file(sales_feed: DataFrame, store_feed: DataFrame, hits: DataFrame) -> DataFrame:
    """Issue counts per landed file of both feeds, to find the store systems that send bad files.

    One row per (table_name, src_file) of the feeds, files without issues
    included: input rows (copies counted), error and warning issues, and
    rows with an error of the table's own rules.
    """
    files = sales_feed.groupBy("src_file").agg(F.count(F.lit(1)).alias("total_rows")).withColumn(
        "table_name", F.lit("sales")).unionByName(
        store_feed.groupBy("src_file").agg(F.count(F.lit(1)).alias("total_rows")).withColumn("table_name", F.lit("stores")))
    per_file = hits.groupBy("table_name", "src_file").agg(
        F.sum(F.when(F.col("severity") == "error", F.col("n"))).alias("error_count"),
        F.sum(F.when(F.col("severity") == "warning", F.col("n"))).alias("warning_count"),
        F.sum("line_errors").alias("error_rows"))
    joined = files.join(per_file, ["table_name", "src_file"], "left")
    return joined.select("table_name", "src_file", "total_rows",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("error_count", "warning_count", "error_rows")])
