"""Edge case tests for column expressions."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from reelward.functions import dates, numbers, people, titles, vectors
from reelward.functions.columns import double_literal, text_literal
from reelward.sources.tables import create_small_dataframe

VALUE = "value"


@pytest.fixture
def check(spark):
    """Assert that a single-column expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        df = create_small_dataframe(
            spark, enumerate(cases), f"n int, {VALUE} {data_type}"
        )
        actual = df.select("n", expression(F.col(VALUE))).orderBy("n").collect()
        assert dict(zip(cases, [row[1] for row in actual], strict=True)) == cases

    return assert_cases


def test_parse_date_accepts_only_valid_dates_and_times(check):
    valid = ["2016-02-29", "2016-02-29 23:59:59", "2016-02-29T00:00:00"]
    invalid = [
        "2017-02-29",
        "29/02/2016",
        "2016-2-9",
        "2016-02-29 24:00:00",
        "2016-02-29 10:00",
    ]
    invalid += [" 2016-02-29", "2016-02-29\n", "0000-01-01", "ND", "", None]
    cases = dict.fromkeys(valid, date(2016, 2, 29)) | dict.fromkeys(invalid)
    check(dates.parse_date, "string", cases)


def test_parse_timestamp_uses_utc(check):
    cases = {"1970-01-02": 86_400, "1970-01-01T01:00:01": 3_601, "1970-13-01": None}
    check(lambda text: F.unix_seconds(dates.parse_timestamp(text)), "string", cases)


def test_epoch_date_returns_utc_date_or_null_if_out_of_range(check):
    cases = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        253_402_300_799: date(9999, 12, 31),
    }
    check(
        dates.epoch_date,
        "long",
        cases | dict.fromkeys([253_402_300_800, -(2**63), None]),
    )


def test_month_number_rejects_abbreviated_or_padded_names(check):
    cases = {"ENERO": 1, "septiembre": 9, "Diciembre": 12}
    check(
        dates.month_number, "string", cases | dict.fromkeys(["ENE", "MAYO ", "", None])
    )


def test_age_increments_at_start_of_birth_month(check):
    def age_at_month(month):
        return people.age_at_period(F.lit(date(2000, 6, 30)), F.lit(2018), month)

    check(age_at_month, "int", {5: 17, 6: 18, None: None})


def test_life_stage_upper_bounds_are_inclusive(check):
    cases = {
        -1: "Primera infancia",
        5: "Primera infancia",
        6: "Infancia",
        13: "Infancia",
    }
    cases |= {
        14: "Juventud",
        28: "Juventud",
        29: "Adultez",
        59: "Adultez",
        60: "Vejez",
        None: None,
    }
    check(people.life_stage, "int", cases)


def test_unknown_categories_map_to_default(check):
    cases = {"F": "F", "f": "?", "": "?", None: "?"}
    check(
        lambda value: people.restrict_categories(value, ["F", "M"], "?"),
        "string",
        cases,
    )


def test_premiere_year_is_parsed_from_title_suffix(check):
    undated = ["(1998) A", "A (1990-1994)", "A (１９９８)", "A (1998)\t", None]
    cases = {"A (1998)": 1998, "A (1980) (1985)  ": 1985} | dict.fromkeys(undated)
    check(titles.premiere_year, "string", cases)


def test_genre_list_deduplicates_by_exact_match(check):
    cases = {"War| War|war|War|": ["War", " War", "war"], "": [], None: []}
    check(titles.genre_list, "string", cases)


def test_truncate_rounds_toward_zero(check):
    check(numbers.truncate, "double", {97.9: 97, -0.9: 0, -1.5: -1, 1e30: None})


def test_percent_rounds_half_to_even(check):
    check(
        lambda part: numbers.percent(part, F.lit(800)),
        "long",
        {25: 3.12, 27: 3.38, 0: 0.0},
    )
    check(lambda total: numbers.percent(F.lit(0), total), "long", {0: 0.0})


def test_min_max_scale_returns_zero_for_null_or_zero_range(check):
    check(
        lambda _: F.expr(numbers.min_max_scale(VALUE, -2, 2)),
        "int",
        {0: 0.5, 6: 2.0, None: 0.0},
    )
    check(lambda _: F.expr(numbers.min_max_scale(VALUE, 3, 3)), "int", {3: 0.0, 4: 0.0})


def test_fold_assignment_is_reproducible_outside_spark(check):
    cases = {
        key: int(md5(f"7:{key}".encode()).hexdigest()[:8], 16) % 10
        for key in (-5, 0, 2**62)
    }
    check(lambda _: numbers.assign_fold(10, VALUE), "long", cases)


def test_vectors_are_l2_normalized_and_mean_centered(check):
    check(
        lambda _: vectors.l2_normalize(VALUE),
        "array<double>",
        {(3, 4): [0.6, 0.8], (0, 0): [0, 0]},
    )
    check(
        lambda _: vectors.mean_center(VALUE), "array<double>", {(3, 4, 8): [-2, -1, 3]}
    )


def test_sql_literals_round_trip(spark):
    text = "it's \\n ${spark.app.name} ñ"
    number = -1 / 3e300
    literals_df = spark.range(1).selectExpr(text_literal(text), double_literal(number))
    assert literals_df.first() == (text, number)
