import pytest

from tests.sql_check import assert_same
from tillwise.plans import quality_jobs as q

CASES = [
    ("sales_issues", q.sales_issues, q.SALES_ISSUES_SQL),
    ("sales_issue_counts", q.sales_issue_counts, q.SALES_ISSUE_COUNTS_SQL),
    ("store_issues", q.store_issues, q.STORE_ISSUES_SQL),
    ("store_issue_counts", q.store_issue_counts, q.STORE_ISSUE_COUNTS_SQL),
    ("issue_samples", q.issue_samples, q.ISSUE_SAMPLES_SQL),
    ("referential_issues", q.referential_issues, q.REFERENTIAL_ISSUES_SQL),
    ("validation_result", q.validation_result, q.VALIDATION_RESULT_SQL),
    ("validation_report", q.validation_report, q.VALIDATION_REPORT_SQL),
    ("quality_dashboard", q.quality_dashboard, q.QUALITY_DASHBOARD_SQL),
    ("issues_by_file", q.issues_by_file, q.ISSUES_BY_FILE_SQL),
    ("constraint_violations", q.constraint_violations, q.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir) >= 0
