"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date
from urllib.parse import unquote

from pyspark.sql.functions import concat_ws, expr, size, transform

from houselights.functions import markup, text, times, typed_json, urls
from tests.support import at


def assert_expression_results(
    spark, expression, cases, data_type="string", prepare=lambda df: df
):
    """Assert that `expression` maps each input key in `cases` to its expected value."""
    df = prepare(
        spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    )
    assert dict(df.select("value", expression("value")).collect()) == cases


def assert_json_extraction(spark, path, json_type, cases):
    def parse_json(df):
        return typed_json.with_document(df, "value")

    assert_expression_results(
        spark,
        lambda _: typed_json.from_document(path, json_type),
        cases,
        prepare=parse_json,
    )


def test_trim_strips_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.trim,
        {"\t a b\xa0\n": "a b", "\N{EM SPACE}": "", "": "", None: None},
    )


def test_number_parsing_requires_plain_decimal_notation(spark):
    assert_expression_results(
        spark,
        text.whole_number,
        {"007": 7, "7\n": None, " 7": None, "+7": None, "9" * 19: None, "٣": None},
    )
    assert_expression_results(
        spark,
        text.plain_decimal,
        {"-1.5": -1.5, "2": 2.0, "1.": None, ".5": None, "1e3": None, "NaN": None},
    )


def test_truncate_counts_code_points(spark):
    assert_expression_results(
        spark,
        lambda value: text.truncate(value, 2),
        {"🎭🎭": "🎭🎭", "🎭🎭🎭": "🎭🎭...", None: None},
    )


def test_pounds_label_truncates_towards_zero_without_scientific_notation(spark):
    cases = {
        10.99: "£10",
        -0.5: "£0",
        -3.7: "£-3",
        1.2e7: "£12000000",
        1e20: f"£{10**20}",
        None: None,
    }
    assert_expression_results(spark, text.pounds_label, cases, "double")


def test_fold_ignores_case_and_accents(spark):
    assert_expression_results(
        spark,
        text.fold,
        {"ÉLODIE Müller": "elodie muller", "e\N{COMBINING ACUTE ACCENT}": "e"},
    )


def test_epoch_nanos_round_half_up_to_exact_microseconds(spark):
    cases = {
        1_711_848_600_000_000_499: at("2024-03-31 01:30"),
        1_711_848_600_000_000_500: at("2024-03-31 01:30:00.000001"),
        -500: at("1970-01-01"),
        -501: at("1969-12-31 23:59:59.999999"),
        2**63 - 1: at("2262-04-11 23:47:16.854776"),
        None: None,
    }
    assert_expression_results(spark, times.from_epoch_nanos, cases, "bigint")


def test_epoch_millis_are_floored_and_null_when_out_of_range(spark):
    cases = {at("1970-01-01 00:00:00.001999"): 1, at("1969-12-31 23:59:59.999999"): -1}
    assert_expression_results(spark, times.to_epoch_millis, cases, "timestamp_ntz")
    assert_expression_results(
        spark,
        times.from_epoch_millis,
        {1000: at("1970-01-01 00:00:01"), 2**62: None},
        "bigint",
    )


def test_parse_instant_requires_valid_timestamp_with_timezone(spark):
    cases = {
        "2024-06-08T19:30:00+01:00": at("2024-06-08 18:30"),
        "2024-06-08T19:30:00.250Z": at("2024-06-08 19:30:00.250"),
        "2024-06-08T19:30-0230": at("2024-06-08 22:00"),
        "2024-03-10T02:30:00Z": at("2024-03-10 02:30"),
        "2024-06-08T19:30:00": None,
        "2024-02-30T19:30:00Z": None,
        "2024-06-08T25:00:00Z": None,
        "soon": None,
    }
    assert_expression_results(spark, times.parse_instant, cases)


def test_date_and_time_parsing_requires_exact_format(spark):
    assert_expression_results(
        spark,
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    )
    cases = {
        "19:30:00.000000": "19:30:00",
        "19:30:00": None,
        "19:30:00.500000": None,
        "24:00:00.000000": None,
    }
    assert_expression_results(spark, times.parse_folder_time, cases)


def test_local_time_applies_only_venue_dst_transitions(spark):
    cases = {
        at("2024-03-31 00:59"): "00:59:00",
        at("2024-03-31 01:00"): "02:00:00",
        at("2024-10-27 00:30"): "01:30:00",
        at("2024-10-27 01:30"): "01:30:00",
        at("2024-03-10 02:30:00.9"): "02:30:00",
    }
    assert_expression_results(spark, times.local_time, cases, "timestamp_ntz")
    assert_expression_results(
        spark,
        times.hour_start,
        {at("2024-03-10 02:30"): at("2024-03-10 02:00")},
        "timestamp_ntz",
    )


def test_formats_twelve_hour_time(spark):
    cases = {
        at("2024-01-01 00:05"): "12:05AM",
        at("2024-01-01 12:00"): "12:00PM",
        at("2024-01-01 19:30"): "7:30PM",
    }
    assert_expression_results(spark, times.twelve_hour_text, cases, "timestamp_ntz")


def test_percent_decode_matches_urllib_unquote(spark):
    values = [
        "a+b%20c",
        "100%",
        "%zz%41",
        "%2541",
        "%FFx",
        "%E2%82",
        "%E2%82%AC",
        "é%C3%A9",
        "%+1",
        "",
    ]
    assert_expression_results(
        spark, urls.percent_decode, {value: unquote(value) for value in values}
    )


def test_form_decode_returns_malformed_input_unchanged(spark):
    urls.register_form_decode(spark)
    cases = {
        "a+b%3A": "a b:",
        "a+100%": "a+100%",
        "a+%FF": "a+%FF",
        "+%EF%BF%BD": " \N{REPLACEMENT CHARACTER}",
        None: None,
    }
    assert_expression_results(spark, lambda value: expr(f"form_decode({value})"), cases)


def test_document_must_be_single_complete_json_value(spark):
    invalid = [
        "[1] [2]",
        "[1],2",
        "[1]]",
        "[1",
        "['a']",
        "[NaN]",
        "[1,]",
        "[01]",
        "",
        None,
    ]
    assert_json_extraction(
        spark,
        "",
        typed_json.ARRAY_LENGTH,
        {" [1, {}, null]\n": 3, "{}": None} | dict.fromkeys(invalid),
    )


def test_oversized_json_follows_normal_validation_rules(spark):
    def make_nested_json(depth, inner_value):
        return '[{"a]": ' * depth + inner_value + "}]" * depth

    oversized = [
        make_nested_json(501, "1"),
        make_nested_json(30_000, '"["'),
        "9" * 2000,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    malformed = [
        make_nested_json(501, "01"),
        make_nested_json(501, "'a'"),
        make_nested_json(501, "[}"),
        make_nested_json(501, "1")[1:],
    ]
    cases = {f'["é", {value}, "last"]': ["é", None, "last"] for value in oversized}
    cases |= dict.fromkeys(
        f'["é", {value}, "last"]' for value in [*malformed, f"{oversized[0]}], ["]
    )
    assert_json_extraction(spark, "", typed_json.TEXT_ARRAY, cases)


def test_json_type_mismatch_returns_null(spark):
    values = ['"5"', "5", "5.5", "true", "null", "[5]", '{"a": 5}']
    for json_type, expected in (
        (typed_json.TEXT, {'"5"': "5"}),
        (typed_json.INTEGER, {"5": 5}),
        (typed_json.NUMBER, {"5": 5.0, "5.5": 5.5}),
        (typed_json.BOOLEAN, {"true": True}),
        (typed_json.TEXT_OR_INTEGER, {'"5"': "5", "5": "5"}),
    ):
        assert_json_extraction(
            spark,
            "a",
            json_type,
            {f'{{"a": {value}}}': expected.get(value) for value in values},
        )


def test_json_array_nulls_only_elements_with_mismatched_type(spark):
    assert_json_extraction(
        spark,
        "",
        typed_json.TEXT_ARRAY,
        {'["a", 1, true, null, {}, "é"]': ["a", None, None, None, None, "é"]},
    )


def test_duplicate_json_key_keeps_last_value(spark):
    assert_json_extraction(
        spark,
        "",
        typed_json.TEXT_OBJECT,
        {'{"a": "1", "A": "2", "a": "3"}': {"a": "3", "A": "2"}},
    )


def test_scripts_in_html_comments_are_ignored(spark):
    cases = {
        "<!-- <script>X 1</script> --><script>1<2</script><SCRIPT a='>'>X 2</SCRIPT>": "X 2",
        "<p>X</p>": None,
        "<script>" + "a" * 200_000 + "</script><script>X": "X",
        None: None,
    }
    assert_expression_results(
        spark, lambda value: markup.find_script_containing(value, "X"), cases
    )


def test_element_extraction_handles_malformed_nesting(spark):
    def extract_texts_and_depths(value):
        elements = markup.elements(value, ["a"], ["ul"])
        return transform(
            elements,
            lambda element: concat_ws("@", element["text"], size(element["inside"])),
        )

    cases = {
        "<ul><li><a>x<b>&amp;</b></a><br><ul><li><a>y</ul></p></ul><a>z": [
            "x&@1",
            "y@2",
            "z@0",
        ],
        "<![odd]><a>x</a>": ["x@0"],
        None: [],
    }
    assert_expression_results(spark, extract_texts_and_depths, cases)
