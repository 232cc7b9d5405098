"""End-to-end tests of models, metrics and data quality checks on a hand-verifiable dataset."""

from collections import Counter
from datetime import date

import pytest

from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql
from touchledger.operators import checks, metrics, reconciliation
from touchledger.plans import suite
from touchledger.plans.build import build_warehouse
from touchledger.plans.direct import RawTables
from touchledger.plans.models import MODELS
from touchledger.queries import build_standalone_sql
from touchledger.queries.quality import check_findings


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return build_warehouse(spark, small_dir).tables


@pytest.fixture(scope="module")
def damaged(spark, tables):
    """Return every model with duplicate, all-null and invalid rows injected to fail its checks."""
    invalid_templates = {
        "string": "'{} {}'",
        "date": "DATE '19{2:02d}-01-01'",
        "double": "-1D * {3}",
    }

    def corrupt_model(model_index, name):
        df = tables[name]
        null_df = df.selectExpr(*[f"CAST(NULL AS {dtype})" for _, dtype in df.dtypes])
        invalid_df = df.selectExpr(
            *[
                invalid_templates.get(dtype, column).format(
                    name, column, model_index, 1 + model_index * i
                )
                for i, (column, dtype) in enumerate(df.dtypes)
            ]
        )
        return spark.createDataFrame(
            df.union(df).union(null_df).union(invalid_df).toArrow()
        )

    return {
        name: corrupt_model(model_index, name)
        for model_index, name in enumerate(MODELS)
    }


def test_row_counts(tables):
    assert [tables[name].count() for name in MODELS] == [
        9,
        6,
        7,
        4,
        7,
        28,
        5,
        5,
        7,
        4,
        28,
        25,
    ]


def test_staging_is_published_as_views(spark, tables):
    assert {"clean_events", "clean_ad_spend"} <= {
        view.name for view in spark.catalog.listTables()
    }


def test_session_spanning_midnight_uses_start_date(tables):
    session = index_by_key(tables["fact_sessions"], "session_key")["a-3"]
    assert (session["session_date"], session["session_duration_seconds"]) == (
        date(2026, 7, 5),
        150,
    )


def test_direct_report_matches_star_schema_report(spark, odd_dir):
    star_schema_report = build_warehouse(spark, odd_dir).tables["marketing_performance"]
    assert_same_rows(RawTables(spark, odd_dir).report(), star_schema_report)


def test_metrics_per_channel(tables):
    names = (
        """first_touch_revenue last_touch_revenue linear_revenue position_based_revenue
               total_spend roas_linear cost_per_click click_through_rate session_conversion_rate
               cost_per_purchase""".split()
    )
    expected = {
        "Direct": (20, 120, 45, 60, None, None, None, None, 1, None),
        "Email": (0, 60, 45, 34, None, None, None, 0.05, 1, None),
        "Paid Search": (160, 40, 65, 84, 40, 1.625, 0.5, 0.04, 0.5, 40),
        "Referral": (0, 0, 0, 0, 0, None, 0, 0.05, None, None),
        "Social": (40, 0, 65, 42, 20, 3.25, 0.5, 0.04, 0, None),
    }
    result = metrics.query_metrics(
        tables["marketing_performance"], names, ["channel_name"]
    )
    assert {row[0]: pytest.approx(row[1:]) for row in result.collect()} == expected


def test_dimensions_and_grains_can_be_mixed(tables):
    groupings = ["marketing_performance__channel_type", "metric_time__week", "year"]
    result = metrics.query_metrics(
        tables["marketing_performance"], ["total_sessions"], groupings
    )
    assert result.columns == [
        "channel_type",
        "metric_time__week",
        "year",
        "total_sessions",
    ]
    assert [(row[0], row[1].day, row[3]) for row in sorted(result.collect())] == [
        ("Paid", 29, 4),
        ("Paid", 6, 0),
        ("Unpaid", 29, 2),
        ("Unpaid", 6, 1),
    ]


@pytest.mark.parametrize(
    "asked", [(["profit"], []), (["total_spend"], ["spend"]), ([], [])]
)
def test_rejects_unknown_metrics_and_groupings(tables, asked):
    with pytest.raises(ValueError):
        metrics.query_metrics(tables["marketing_performance"], *asked)


def test_all_79_checks_pass_on_valid_data(tables):
    result = suite.run_checks(tables)
    assert len({check_result[:3] for check_result in result.results}) == 79
    assert result.passed


def test_all_79_checks_fail_on_corrupted_data(damaged):
    result = suite.run_checks(damaged)
    assert not result.passed
    assert len(result.failed) == 79


@pytest.mark.parametrize(
    ("check", "rows", "failures"),
    [
        (checks.NotNull("dim_date", "date_day"), 5, 5),
        (checks.Unique("dim_date", "date_day"), 15, 6),
        (checks.Unique("dim_date", "date_day", where="date_day > '2026-07-06'"), 2, 1),
        (checks.UniqueCombination("dim_date", "date_day,month_name"), 20, 7),
        (checks.AcceptedValues("dim_channel", "channel_type", ("Paid",)), 11, 2),
        (checks.AcceptedRange("fact_ad_spend", "spend", minimum=0, maximum=20), 6, 6),
        (
            checks.AcceptedRange(
                "fact_ad_spend", "spend", minimum=0, where="clicks < 50"
            ),
            3,
            3,
        ),
        (
            checks.Relationship(
                "fact_sessions", "session_date", "dim_date", "date_day"
            ),
            7,
            7,
        ),
    ],
)
def test_check_reports_violating_rows_and_failure_count(damaged, check, rows, failures):
    assert check.violations(damaged).count() == rows
    assert (
        sum(
            record["row_count"]
            for record in to_records(checks.find_violations(damaged, [check]))
        )
        == rows
    )
    assert checks.count_check_failures(damaged, [check]).first().failures == failures


def test_findings_account_for_every_failure(spark, odd_dir):
    actual = Counter()
    for row in check_findings(spark, odd_dir).collect():
        actual[row[:3]] += 1 if row.check_type == "accepted_values" else row.row_count
    expected = index_by_key(
        run_sql(build_standalone_sql("declared_checks"), odd_dir),
        *checks.CHECK_ID_COLUMNS,
    )
    assert actual == {
        check: row["failures"] for check, row in expected.items() if row["failures"]
    }


def test_large_totals_reconcile_regardless_of_row_order(spark):
    spend_expr = "IF(id = 0, 1e11, 19.99D) AS spend"
    ascending_df = spark.range(0, 10**6, 1, 1)
    descending_df = spark.range(10**6 - 1, -1, -1, 1)
    spend_dfs = [df.selectExpr(spend_expr) for df in (ascending_df, descending_df)]
    naive_sums = [df.groupBy().sum().first()[0] for df in spend_dfs]
    assert abs(naive_sums[0] - naive_sums[1]) > 1
    assert reconciliation.spend_fact_agreement(*spend_dfs).first().passed
