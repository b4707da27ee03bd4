"""Tests for validation and parsing of each declared field type. Malformed values are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import array, col

from snapledger import Contract, Rules
from snapledger.field_types import Rules, resolve_field_type
from snapledger.functions import numbers
from snapledger.functions.columns import nested_literal
from snapledger.functions.fields import quote, split_plain, split_quoted
from tests.tables import LITERALS_BY_TYPE, TEXTS

JAVA_PATTERNS = (
    "date<d MMM yyyy>",
    "timestamp<M/d/yyyy hh:mm a>",
    "timestamp<yyyy-MM-dd'T'H:mm:ssZ>",
)
ISO_WITH_OFFSET = "timestamp<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>"


def evaluate(spark, build_expr, texts):
    df = spark.tvf.explode(nested_literal(texts, "array<string>"))
    return [row[0] for row in df.select(build_expr(col("col"))).collect()]


@pytest.mark.parametrize(
    "declared",
    [name for name in LITERALS_BY_TYPE if not resolve_field_type(name).is_text],
)
def test_accepts_only_valid_literals(spark, declared):
    valid, invalid = LITERALS_BY_TYPE[declared]
    long_only = ["2147483648", "-9223372036854775808"] if declared == "long" else []
    actual = evaluate(spark, resolve_field_type(declared).accepts, valid + invalid)
    assert dict(zip(valid + invalid, actual)) == {
        t: t in valid + long_only for t in valid + invalid
    }


@pytest.mark.parametrize("declared", ["string", "Text", "INT", "date", "date<>"])
def test_text_and_unknown_types_accept_everything(spark, declared):
    assert all(evaluate(spark, resolve_field_type(declared).accepts, TEXTS))


@pytest.mark.parametrize(
    ("declared", "rules", "text", "accepted"),
    [
        ("boolean", Rules(true_only=True), "false", False),
        ("boolean", Rules(true_only=True), "True", True),
        ("double", Rules(max_scale=3), "12.232", True),
        ("double", Rules(max_precision=0), "0.001", False),
        ("double", Rules(limit_digits=False), "3.14159", True),
        ("double", Rules(limit_digits=False), "NaN", False),
    ],
)
def test_validation_respects_custom_rules(spark, declared, rules, text, accepted):
    assert evaluate(spark, resolve_field_type(declared, rules).accepts, [text]) == [
        accepted
    ]


@pytest.mark.parametrize(
    ("declared", "text", "value"),
    [
        ("int", "+007", 7),
        ("boolean", "FALSE", False),
        ("double", "1e400", math.inf),
        ("double", "-1e400", -math.inf),
        ("decimal", "0e50", Decimal(0)),
        ("decimal", "-5e-19", Decimal("-1e-18")),
        ("decimal", "1e-999999999", Decimal(0)),
        ("decimal", "1200.50", Decimal("1200.5")),
        ("date<dd.MM.yyyy>", "29.02.2024", date(2024, 2, 29)),
        (JAVA_PATTERNS[0], "5 Mar 2024", date(2024, 3, 5)),
        ("date<yyyy-MM-dd><yyyy-dd-MM>", "2024-03-05", date(2024, 3, 5)),
        (
            "timestamp<XXX yyyyMMddTHHmm>",
            "+01:00 20240302T0000",
            datetime(2024, 3, 1, 23),
        ),
        (
            "date<yyyy-MM-dd HH 'o''clock'>",
            "2024-03-10 02 o'clock",
            datetime(2024, 3, 10, 2),
        ),
        (JAVA_PATTERNS[1], "3/10/2024 02:30 AM", datetime(2024, 3, 10, 2, 30)),
        (JAVA_PATTERNS[2], "2024-01-02T3:04:05+0100", datetime(2024, 1, 2, 2, 4, 5)),
        ("date<yyyy-MM-dd noon>", "2024-01-02 noon", date(2024, 1, 2)),
        ("date<yyyyMMddday>", "20240102day", date(2024, 1, 2)),
        (
            ISO_WITH_OFFSET,
            "2024-03-10T02:00:00.250-00:30",
            datetime(2024, 3, 10, 2, 30, 0, 250000),
        ),
    ],
)
def test_parse_and_render_round_trip(strained_spark, declared, text, value):
    field_type = resolve_field_type(
        declared, Rules(java_patterns=declared in JAVA_PATTERNS)
    )
    (rendered,) = evaluate(
        strained_spark, lambda t: field_type.render(field_type.parse(t)), [text]
    )
    assert evaluate(strained_spark, field_type.parse, [text, rendered]) == [
        value,
        value,
    ]
    assert evaluate(strained_spark, field_type.accepts, [text, rendered]) == [
        True,
        True,
    ]


def test_date_with_offset_parses_but_cannot_be_rendered(spark):
    field_type = resolve_field_type("timestamp<XXX ddTMM.yyyy>")
    assert evaluate(spark, field_type.parse, ["+01:00 02T03.2024"]) == [
        datetime(2024, 3, 1, 23)
    ]
    with pytest.raises(ValueError, match="without loss"):
        field_type.render(col("at"))


def test_unknown_pattern_letters_are_literals_and_widths_are_strict(spark):
    field_type = resolve_field_type("timestamp<yyyy-MM-dd hh:mm:ss.SSS>")
    texts = [
        "2024-01-02 03:30:00.100",
        "2024-01-02 hh:30:00.1",
        "2024-01-02 hh:30:00.100",
    ]
    assert evaluate(spark, field_type.accepts, texts) == [False, False, True]


@pytest.mark.parametrize(
    ("pattern", "java"),
    [
        ("YYYY-MM-dd", False),
        ("d MMM yyyy", False),
        ("YYYY-MM-dd", True),
        ("yyyy 'open", True),
    ],
)
def test_contract_rejects_invalid_date_pattern(pattern, java):
    with pytest.raises(ValueError, match=pattern):
        Contract.of({"on": f"date<{pattern}>"}, rules=Rules(java_patterns=java))


def test_value_must_match_all_declared_patterns(spark):
    field_type = resolve_field_type("date<yyyy-MM-dd><yyyy-dd-MM>")
    assert evaluate(spark, field_type.accepts, ["2024-03-25"]) == [False]


@pytest.mark.parametrize(("declared", "bits"), [("int", 32), ("long", 64)])
def test_integer_bounds_are_exact_at_every_digit(spark, declared, bits):
    limit = 2 ** (bits - 1)
    offsets = [
        multiplier * 10**power for power in range(20) for multiplier in range(-9, 10)
    ]
    values = [sign * limit + offset for sign in (1, -1) for offset in offsets]
    actual = evaluate(
        spark, resolve_field_type(declared).accepts, list(map(str, values))
    )
    assert actual == [-limit <= value < limit for value in values]


def random_literals(count):
    rng = Random(3)

    def random_digits():
        return "".join(rng.choices("0099451", k=rng.choice([0, 1, 2, 3, 45])))

    def random_exponent():
        return rng.choice(["", "", f"e{rng.randrange(-50, 8)}", "E+02"])

    signs = rng.choices(["+", "-", ""], k=count)
    return [
        f"{sign}{random_digits()}.{random_digits()}4{random_exponent()}"
        for sign in signs
    ]


def test_precision_and_scale_match_python_decimal(spark):
    literals = random_literals(500)
    actual = evaluate(
        spark, lambda t: array(numbers.precision(t), numbers.scale(t)), literals
    )
    decimal_tuples = [Decimal(text).as_tuple() for text in literals]
    assert actual == [[len(parts.digits), -parts.exponent] for parts in decimal_tuples]


def test_literals_of_any_length_are_rounded_exactly(spark):
    literals = [
        text for text in random_literals(900) if Decimal(text).as_tuple().exponent < -2
    ]
    context = Context(prec=200, rounding=ROUND_HALF_UP)
    actual = evaluate(spark, lambda t: numbers.round_literal(t, 2), literals)
    expected = [context.quantize(Decimal(text), Decimal("0.01")) for text in literals]
    assert list(map(Decimal, actual)) == expected


def test_plain_lines_split_at_every_comma(spark):
    expected = {
        "": [""],
        ",,,": [],
        "1,,a,,": ["1", "", "a"],
        ' "a,b", ': [' "a', 'b"', " "],
    }
    assert evaluate(spark, split_plain, list(expected)) == list(expected.values())


def test_quoted_lines_split_outside_quotes(spark):
    long_text = 'x""' * 20_000
    expected = {
        '1,"a,""b""",': ["1", 'a,"b"', ""],
        'a"b,"",\\': ['a"b', "", "\\"],
        f'"{long_text}"': [long_text.replace('""', '"')],
        '"open,1': [],
        '"a"b,1': [],
    }
    assert evaluate(spark, split_quoted, list(expected)) == list(expected.values())


def test_quote_and_split_round_trip(spark):
    texts = [*TEXTS, 'a,"b"']
    assert evaluate(spark, lambda text: split_quoted(quote(text)), texts) == [
        [t] for t in texts
    ]


def test_contract_from_text(caplog):
    contract = Contract.from_text(
        "# stock\n\nid = long\r\non=date<dd.MM.yyyy>\nnote=Text", ["id"]
    )
    assert contract.schema == "`id` bigint, `on` date, `note` string"
    assert contract.value_names == ["on", "note"]
    assert contract["on"].reason() == "on-date DataTypeError"
    assert caplog.messages == ["note has the unknown type Text and will not be checked"]


@pytest.mark.parametrize(
    ("text", "keys"),
    [("", []), ("id", []), ("id=int\nid=long", []), ("id=int", ["other"])],
)
def test_rejects_invalid_contracts(text, keys):
    with pytest.raises(ValueError):
        Contract.from_text(text, keys)
