from pyspark.sql import functions as F

from caretally.functions.display import format_rate, format_time, format_total
from caretally.functions.measures import month_number, month_start, percent


def evaluate(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_format_total_uses_dot_as_thousands_separator(spark):
    totals = [0, 999, 1000, -1234567, 2**63 - 1]
    assert evaluate(spark, format_total, "bigint", totals) == [
        "0",
        "999",
        "1.000",
        "-1.234.567",
        "9.223.372.036.854.775.807",
    ]


def test_format_rate_matches_python_formatting(spark):
    rates = [
        numerator / denominator * 100
        for denominator in (7, 16, 400, 2000)
        for numerator in range(-2100, 2101)
    ]
    rates += [0.05, 0.15, 0.25, 0.04999999999999999, 0.95, 1e-9, 214748364700.0]
    expected = [f"{rate:.1f}%".replace("-0.0%", "0.0%") for rate in rates]
    assert evaluate(spark, format_rate, "double", rates) == expected


def test_format_time_preserves_local_time_in_dst_gap(spark):
    timestamps = ["2017-10-15 00:30:59.999999", "0001-02-03 04:05:06"]
    formatted = evaluate(
        spark,
        lambda text: format_time(text.cast("timestamp_ntz")),
        "string",
        timestamps,
    )
    assert formatted == ["15/10/2017 00:30:59", "03/02/0001 04:05:06"]


def test_percent_returns_positive_zero_for_zero_numerator(spark):
    rates = evaluate(
        spark, lambda denominator: percent(F.lit(0), denominator), "bigint", [0, -5, 5]
    )
    assert [str(rate) for rate in rates] == ["0.0"] * 3


def test_month_number_converts_back_to_month_start(spark):
    dates = ["0001-01-31", "2023-12-15", "2024-01-01", "9999-12-31"]
    start_dates = evaluate(
        spark,
        lambda date: month_start(month_number(date.cast("date"))),
        "string",
        dates,
    )
    assert [start_date.isoformat() for start_date in start_dates] == [
        f"{date[:8]}01" for date in dates
    ]
