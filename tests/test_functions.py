"""Test column functions on edge cases that a naive implementation would get wrong."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from tests.support import make_df
from waybill.functions import clock, labels, numbers, text

DST_START_DATE = date(2024, 3, 10)


def check(spark, column_fn, arg_types: str, cases: dict):
    """Assert that ``column_fn`` maps each key (one argument or a tuple of them) to its value."""
    schema = ", ".join(
        f"c{index} {dtype}" for index, dtype in enumerate(arg_types.split())
    )
    df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    results = df.select(column_fn(*map(col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_truncates_fractional_seconds_and_returns_null_for_invalid_times(spark):
    cases = {
        (DST_START_DATE, "23:59:59.999"): datetime(2024, 3, 10, 23, 59, 59),
        (DST_START_DATE, "02:30:00.x.y"): datetime(2024, 3, 10, 2, 30),
        (None, "08:00:00"): None,
        **{
            (DST_START_DATE, invalid): None
            for invalid in (None, "", "24:00:00", "8:00:00", "08:00:00\n")
        },
    }
    check(spark, clock.combine_date_time, "date string", cases)
    check(
        spark,
        clock.truncate_to_second,
        "string",
        {"12:00:00.9": "12:00:00", "12:00": None},
    )


def test_dates_are_parsed_strictly(spark):
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-3-4", "0000-01-01", "2024-03-04 ", "04/03/2024"]
    )
    check(
        spark, clock.parse_date, "string", {"2024-02-29": date(2024, 2, 29), **invalid}
    )


def test_clock_functions_are_unaffected_by_dst_gap(spark):
    before_gap = datetime(2024, 3, 10, 1)
    in_gap = datetime(2024, 3, 10, 2, 30)
    arg_types = "timestamp_ntz timestamp_ntz"
    check(
        spark,
        clock.elapsed_signed,
        arg_types,
        {(before_gap, in_gap): 5400, (in_gap, before_gap): -5400},
    )
    check(
        spark,
        clock.elapsed_absolute,
        arg_types,
        {(in_gap, before_gap): 5400, (in_gap, None): None},
    )
    check(spark, clock.clock_text, "timestamp_ntz", {in_gap: "02:30:00", None: None})
    check(spark, clock.hour_start, "timestamp_ntz", {in_gap: datetime(2024, 3, 10, 2)})


def test_wall_seconds_round_down_before_and_after_epoch(spark):
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 900_000): 1,
        datetime(1969, 12, 31, 23, 59, 58, 1): -2,
    }
    check(spark, clock.to_wall_second, "timestamp_ntz", cases)
    check(
        spark,
        clock.from_wall_second,
        "bigint",
        {-2: datetime(1969, 12, 31, 23, 59, 58)},
    )


def test_weeks_begin_on_monday(spark):
    def get_weekday_name(date_col):
        return labels.weekday_name(clock.date_parts(date_col)["weekday"])

    check(
        spark,
        get_weekday_name,
        "date",
        {date(2024, 3, 4): "Lunes", DST_START_DATE: "Domingo"},
    )


def test_labels(spark):
    periods = {
        5: "Madrugada",
        6: "Mañana",
        11: "Mañana",
        12: "Tarde",
        17: "Tarde",
        18: "Noche",
    }
    check(spark, labels.day_period, "int", {**periods, None: None})
    check(
        spark,
        labels.month_name,
        "int",
        {1: "Enero", 12: "Diciembre", 0: None, 13: None},
    )
    fill_cases = {None: "No especificado", "": "No especificado", " ": " "}
    check(spark, labels.fill_unspecified, "string", fill_cases)


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randint(-(10**6), 10**6), divisor)
        for divisor in [8, 40, 160, 200, 3600] * 60
    ]
    pairs += [(5 * 10**15 - 1, 10**18), (5 * 10**15, 10**18), (-1, 200), (-1, 201)]
    two_places = Decimal("0.01")
    cases = {
        (a, b): float((Decimal(a) / b).quantize(two_places, ROUND_HALF_UP))
        for a, b in pairs
    }
    check(
        spark,
        numbers.rounded_ratio,
        "bigint bigint",
        {**cases, (1, 0): None, (None, 2): None},
    )


def test_percent_labels_have_two_decimal_places(spark):
    cases = {(23, 160): "14.38%", (1, 200): "0.50%", (0, 3): "0.00%", (7, 7): "100.00%"}
    check(spark, numbers.percent_label, "bigint bigint", cases)


def test_parse_id_accepts_only_ascii_digits(spark):
    invalid = dict.fromkeys(["", "-1", "+1", "1.0", "1e3", " 1", "١", "9" * 19])
    check(
        spark, numbers.parse_id, "string", {"007": 7, "9" * 18: 10**18 - 1, **invalid}
    )


def test_normalizes_accents_ascii_case_and_whitespace(spark):
    cases = {
        " SEÑAL\t\r\n Débil ": "senal debil",
        "sen\u0303al de\u0301bil": "senal debil",
        "ØRE ДОМ": "Øre ДОМ",
        "한": "\u1112\u1161\u11ab",
        " \u0301\n": None,
        None: None,
    }
    check(spark, text.normalize_wording, "string", cases)


def test_words_and_trigrams(spark):
    check(
        spark,
        text.plain_words,
        "string",
        {"¡Vía 12, CERRADA! 🛵": "via cerrada", None: ""},
    )
    trigram_cases = {"ok": [" ok", "ok "], "aaaa": [" aa", "aaa", "aa "], "": []}
    check(spark, text.trigrams, "string", trigram_cases)
