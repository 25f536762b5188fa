"""Calendar coverage and completeness of the daily summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import utc_date_sql
from tapeloom.operators.joins import lookup_join
from tapeloom.operators.series import count_periods, date_spine
from tapeloom.operators.slicing import Slicing
from tapeloom.operators.windows import running_sum, with_window_metrics


def calendar_coverage(
    summary: DataFrame,
    watchlist: DataFrame,
    start: date,
    end: date,
    period: str = "day",
) -> DataFrame:
    """Count the stored rows, expected symbols and missing symbols for each period of a date spine.

    An active symbol is expected from the period in which it was added. The expected count is a running sum of those
    additions, which avoids a cross join of symbols and dates.
    """
    spine = date_spine(summary.sparkSession, period, start, end)
    period_column = f"{period}_number"

    def period_number_sql(date_sql: str) -> str:
        return f"int(timestampdiff({period}, TIMESTAMP_NTZ '{start}', CAST({date_sql} AS timestamp_ntz))) + 1"

    first_day = f"min(greatest({utc_date_sql('added_at')}, DATE '{start}'))"
    expected = (
        watchlist.filter("is_active")
        .groupBy("symbol")
        .agg(F.expr(f"{period_number_sql(first_day)} AS _expected_from"))
    )
    additions = expected.groupBy(F.expr(f"_expected_from AS {period_column}")).agg(
        F.expr("count(*) AS _added")
    )

    symbol_periods = summary.filter(f"date >= DATE '{start}'").selectExpr(
        "symbol", f"{period_number_sql('date')} AS {period_column}"
    )
    present_count = F.expr(
        f"count(DISTINCT IF(_expected_from <= {period_column}, symbol, NULL)) AS _present"
    )
    stored_counts = (
        lookup_join(symbol_periods, expected, "symbol")
        .groupBy(period_column)
        .agg(F.expr("count(*) AS stored_rows"), present_count)
    )

    periods = (
        spine.join(additions, period_column, "left")
        .join(stored_counts, period_column, "left")
        .fillna(0)
    )
    slicing = Slicing.fit(
        spine, [], [period_column], row_count=count_periods(period, start, end)
    )
    return with_window_metrics(
        periods, slicing, {"expected_symbols": running_sum("_added")}
    ).selectExpr(
        *spine.columns,
        "stored_rows",
        "expected_symbols",
        "expected_symbols - _present AS missing_symbols",
    )
