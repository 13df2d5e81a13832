from __future__ import annotations

from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pawledger.functions import columns, dates, labels, ratios, text
from pawledger.functions.dates import Cutoff
from pawledger.operators.months import ALL_MONTHS, MonthRange
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).select(*expressions).first())


def time(value: str):
    return F.lit(value).cast("timestamp_ntz")


def test_weeks_between_counts_sunday_boundaries(spark):
    days = [date(1969, 12, 20) + timedelta(n) for n in range(30)] + [
        date(2024, 2, 29),
        date(2025, 1, 5),
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in days for b in days], "a date, b date"
    )

    def count_sundays(after: date, through: date) -> int:
        return sum(
            (after + timedelta(n + 1)).weekday() == 6
            for n in range((through - after).days)
        )

    for a, b, weeks in pairs_df.select("*", dates.weeks_between("a", "b")).collect():
        assert weeks == count_sundays(a, b) - count_sundays(b, a)


def test_days_between_counts_date_boundaries_and_seconds_between_ignores_dst(evaluate):
    start = time("2025-03-08 23:59:59.5")
    end = time("2025-03-09 01:30:00")
    assert evaluate(
        dates.days_between(start, end), dates.seconds_between(start, end)
    ) == [1, 5400.5]


@pytest.mark.parametrize(
    ("cutoff", "admitted"),
    [
        (Cutoff.BEFORE_LAST_DAY, [True, False, False]),
        (Cutoff.LAST_MIDNIGHT, [True, True, False]),
        (Cutoff.WHOLE_MONTH, [True, True, True]),
    ],
)
def test_month_end_cutoffs_in_leap_year_february(evaluate, cutoff, admitted):
    timestamps = [
        time("2024-02-28 23:59:59"),
        time("2024-02-29 00:00:00"),
        time("2024-02-29 00:00:00.001"),
    ]
    assert evaluate(*map(cutoff.admits, timestamps)) == admitted
    assert evaluate(*map(cutoff.closing_month, timestamps)) == [
        date(2024, 2 if within_cutoff else 3, 1) for within_cutoff in admitted
    ]


def test_parsing_accepts_only_valid_values_in_exact_format(evaluate):
    # Deliberately malformed or out-of-range timestamps.
    invalid_values = [
        "2025-02-30 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 10:00:60",
        "2025-3-01 10:00:00",
    ]
    invalid_values += [
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00\n",
        " 2025-03-01 10:00:00",
        "0000-01-01 00:00:00",
        "",
    ]
    assert evaluate(*(dates.parse_time(F.lit(value)) for value in invalid_values)) == [
        None
    ] * len(invalid_values)
    assert evaluate(dates.parse_time(F.lit("2025-03-09 00:30:00"))) == [
        datetime(2025, 3, 9, 0, 30)
    ]
    assert evaluate(
        *(dates.parse_date(F.lit(day)) for day in ("2024-02-29", "2025-02-29", "2024"))
    ) == [
        date(2024, 2, 29),
        None,
        None,
    ]


def test_rounded_percent_rounds_half_to_even(spark):
    counts = [
        (numerator, denominator)
        for denominator in (3, 16, 400, 800, 4000, 20_000)
        for numerator in range(60)
    ]
    df = spark.createDataFrame(counts, "part long, whole long")
    for numerator, denominator, rounded in df.select(
        "*", ratios.rounded_percent("part", "whole", 2)
    ).collect():
        assert rounded == float(round(Fraction(100 * numerator, denominator), 2))


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(
        ratios.percent(F.lit(1), F.lit(0)),
        ratios.rounded_percent(F.lit(1), F.lit(0), 2),
    ) == [None, None]


def test_null_handling_in_differs_matches_pattern_and_full_name(evaluate):
    null_string = F.lit(None).cast("string")
    results = evaluate(
        columns.differs(null_string, "a"),
        text.matches_pattern(null_string, ".*"),
        text.full_name(F.lit("A"), null_string),
    )
    assert results == [True, False, None]


def test_kitten_bands_have_no_gaps(evaluate):
    bands = evaluate(
        *(
            labels.kitten_band(F.lit(weeks))
            for weeks in (-1, 0, 2, 3, 6, 7, 12, 13, 20, 21)
        )
    )
    assert bands == [
        None,
        *["0-2 wks"] * 2,
        *["3-6 wks"] * 2,
        *["7-12 wks"] * 2,
        *["13-20 wks"] * 2,
        None,
    ]


def test_sex_is_imputed_only_when_unknown(evaluate):
    cases = [
        ("U", "Ovariohysterectomy"),
        ("U", "Orchidectomy"),
        ("U", "Orchidectomy Inguinal"),
        ("F", "Orchidectomy"),
    ]
    assert evaluate(
        *(
            labels.impute_sex(F.lit(sex), F.lit(surgery_type))
            for sex, surgery_type in cases
        )
    ) == ["F", "M", "U", "F"]


def test_report_periods():
    september = date(2025, 9, 1)
    assert MonthRange.trailing(september) == MonthRange(
        date(2024, 9, 1), date(2025, 8, 1)
    )
    assert len(list(MonthRange.year_to_date(september))) == 9
    assert MonthRange.single(september).widened(before=9, after=None) == MonthRange(
        date(2024, 12, 1), None
    )
    assert september in ALL_MONTHS


def test_due_months_exclude_future_and_january_rule_uses_previous_year():
    this_year = MonthRange.of_years(2026, 2026)
    january = date(2026, 1, 15)
    assert list(this_year.due(date(2025, 9, 15))) == []
    assert list(this_year.due(january)) == [date(2026, 1, 1)]
    assert this_year.due(january, january_rule=True) == MonthRange.of_years(2025, 2025)
    assert MonthRange.of_years(2024, 2026).due(
        january, january_rule=True
    ) == MonthRange.of_years(2024, 2025)
    assert MonthRange.of_years(2023, 2023).due(
        january, january_rule=True
    ) == MonthRange.of_years(2023, 2023)


def test_month_range_rejects_mid_month_bound_and_unbounded_iteration():
    with pytest.raises(ValueError, match="first day"):
        MonthRange(date(2025, 9, 15))
    with pytest.raises(ValueError, match="open range"):
        list(ALL_MONTHS)


def test_each_month_clips_to_range_and_drops_reversed_intervals(spark):
    january = date(2025, 1, 1)
    april = date(2025, 4, 1)
    df = spark.createDataFrame(
        [(january, april), (april, january), (None, april)], "first date, last date"
    )
    months_df = MonthRange(date(2025, 3, 1), date(2025, 5, 1)).each_month(
        df, "month", "first", "last"
    )
    assert collect_sorted_rows(months_df, "first", "month") == [
        ("2025-01-01", "2025-03-01"),
        ("2025-01-01", "2025-04-01"),
    ]


def test_each_month_handles_dst_transition_at_start_of_month(spark):
    months_df = ALL_MONTHS.each_month(
        spark.range(1), "month", F.lit(date(2019, 12, 1)), F.lit(date(2020, 11, 1))
    )
    assert months_df.count() == 12


def test_parse_time_rejects_out_of_range_fields_before_casting(spark, monkeypatch):
    # Use a strict cast to surface the costly exception that try_cast would catch internally.
    column_cls = type(F.col("text"))
    monkeypatch.setattr(column_cls, "try_cast", column_cls.cast)
    values = [
        "25/03/2025 10:00",
        "03/32/2025 10:00",
        "03/25/2025 24:00",
        "03/25/2025 10:60",
        "12/31/2025 23:59",
    ]
    df = spark.createDataFrame([(value,) for value in values], "text string")
    parsed_rows = df.select(
        dates.parse_time("text", "MM/dd/yyyy HH:mm").cast("string")
    ).collect()
    assert [timestamp for (timestamp,) in parsed_rows] == [
        None,
        None,
        None,
        None,
        "2025-12-31 23:59:00",
    ]
