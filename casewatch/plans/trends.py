"""Quarterly trends in report volume for each suspect drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casewatch.functions import exprs
from casewatch.functions.quarters import quarter_number, quarter_start
from casewatch.operators.cohorts import get_suspect_reports
from casewatch.sources.tables import Source, Tables, open_tables

BASELINE_QUARTERS = 4
_BASELINE_WINDOW = f"PARTITION BY generic_name ORDER BY period RANGE BETWEEN {BASELINE_QUARTERS} PRECEDING AND 1 PRECEDING"


def reporting_surges(
    spark: SparkSession, source: Source, min_reports: int = 5
) -> DataFrame:
    """Find quarters in which a drug's report count is more than twice its mean over the previous four quarters.

    The store's first year has no full baseline and is never flagged.
    """
    return (
        _count_quarterly_reports(open_tables(spark, source))
        .selectExpr(
            "*",
            f"coalesce(sum(report_count) OVER ({_BASELINE_WINDOW}), 0) / {BASELINE_QUARTERS} AS baseline",
        )
        .where(f"report_count >= {min_reports:d} AND report_count > 2 * baseline")
        .where(f"period >= history.first + {BASELINE_QUARTERS}")
        .selectExpr(
            "generic_name",
            f"{quarter_start('period')} AS quarter",
            "report_count",
            "baseline",
            "try_divide(report_count, baseline) AS ratio",
        )
    )


def forecast_report_volume(
    spark: SparkSession, source: Source, quarters: int = 4
) -> DataFrame:
    """Forecast quarterly reports per drug from a least-squares trend over the store's full history, clamped at 0.

    Quarters without reports contribute nothing to the two sums used in the fit, so no gap filling is needed.
    """
    num_periods = "(history.last - history.first + 1D)"
    mean_period = "((history.first + history.last) / 2)"
    slope = f"coalesce(try_divide(12 * moment, {num_periods} * ({num_periods} * {num_periods} - 1)), 0D)"
    return (
        _count_quarterly_reports(open_tables(spark, source))
        .groupBy("generic_name", "history")
        .agg(
            *exprs(
                "sum(report_count) AS history_reports",
                f"sum(report_count * (period - {mean_period})) AS moment",
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(history.last + 1, history.last + {quarters:d}, 1)) AS period",
        )
        .selectExpr(
            "generic_name",
            f"{quarter_start('period')} AS quarter",
            "history_reports",
            f"greatest(0D, history_reports / {num_periods} + {slope} * (period - {mean_period})) AS forecast",
        )
    )


def _count_quarterly_reports(tables: Tables) -> DataFrame:
    """Count reports per suspect drug and quarter number (`period`). `history` has the store's first and last period."""
    dated_reports = tables.reports.where("receipt_date IS NOT NULL").selectExpr(
        "report_id", f"{quarter_number('receipt_date')} AS period"
    )
    return (
        get_suspect_reports(dated_reports, tables.drugs)
        .groupBy("generic_name", "period")
        .agg(expr("count(*) AS report_count"))
        .withColumn(
            "history",
            dated_reports.selectExpr(
                "struct(min(period) AS first, max(period) AS last)"
            ).scalar(),
        )
    )
