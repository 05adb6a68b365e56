import bisect

import duckdb
import pytest

from tillwise.plans import marts
from tillwise.plans.reference_sql import CLEAN_SALES_ROWS, with_ctes


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_median_rank_error_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["store_id"]: r for r in marts.approx_store_median(spark, data_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sales_feed AS SELECT * FROM read_parquet('{data_dir}/sales_feed.parquet')")
    values = con.execute(with_ctes(CLEAN_SALES_ROWS, """
        SELECT store_id, list(sales ORDER BY sales) FILTER (WHERE sales IS NOT NULL),
               list(customers ORDER BY customers) FILTER (WHERE customers IS NOT NULL)
        FROM clean_rows GROUP BY store_id""")).fetchall()
    assert set(got) == {v[0] for v in values}
    for store, sales, customers in values:
        row = got[store]
        for vals, n_col, med_col in ((sales or [], "n_sales", "median_sales"), (customers or [], "n_customers", "median_customers")):
            n = len(vals)
            assert row[n_col] == n
            if n == 0:
                assert row[med_col] is None
                continue
            lo, hi = bisect.bisect_left(vals, row[med_col]), bisect.bisect_right(vals, row[med_col])
            middle = (n - 1) / 2
            slack = max(1, 0.01 * n)
            assert lo - slack <= middle <= hi - 1 + slack, (store, med_col)
