"""Tests for column expressions against hand-computed expected values."""

import datetime

import pytest
from pyspark.sql import functions as F

from lodgelens.functions import amenities, rings, text
from lodgelens.functions.parsing import parse, strip_currency
from lodgelens.functions.sphere import haversine_km
from lodgelens.operators.columns import cast_columns, keep_columns
from tests.awkward import square


def evaluate(spark, data_type, inputs, expression):
    """Evaluate a column expression on each input and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "int",
            {
                "02134": 2134,
                " -7 ": -7,
                "10001-1234": None,
                "1.0": None,
                "2147483648": None,
            },
        ),
        (
            "bigint",
            {
                "+3000000000": 3_000_000_000,
                "16+": None,
                "1\n": None,
                "٣": None,
                "": None,
            },
        ),
        (
            "double",
            {
                " 1e2 ": 100,
                "5.": 5,
                "40,71": None,
                "1d": None,
                "NaN": None,
                "1e999": None,
            },
        ),
        (
            "date",
            {
                "2016-02-29": datetime.date(2016, 2, 29),
                "2016-02-30": None,
                "2016-1-5": None,
            },
        ),
        ("string", {" as it is ": " as it is ", "": "", None: None}),
    ],
)
def test_parse_is_strict_and_returns_null_for_invalid_input(
    spark, configure, ansi, kind, cases
):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, "string", cases, lambda c: parse(c, kind)) == list(
        cases.values()
    )


def test_price_parsing(spark):
    cases = {
        "$1,250.00": 1250,
        "95.00$": 95,
        "$0.00": 0,
        "€95.00": None,
        "9$5": None,
        "n/a": None,
    }
    prices = evaluate(
        spark, "string", cases, lambda c: parse(strip_currency(c), "double")
    )
    assert prices == list(cases.values())


def test_selecting_and_casting_columns_preserves_input_order(spark):
    raw_df = spark.createDataFrame([("x", "$5", "7", 2.0)], ["extra", "b", "a", "c"])
    schema = {"a": "int", "b": "double", "c": "bigint", "absent": "int"}
    typed_df = cast_columns(
        keep_columns(raw_df, schema), schema, prepare={"b": strip_currency}
    )
    assert typed_df.dtypes == [("b", "double"), ("a", "int"), ("c", "bigint")]
    assert typed_df.first() == (5.0, 7, 2)


def test_tokenization_strips_punctuation_and_lowercases_only_ascii(spark):
    tokens = evaluate(
        spark, "string", ["Wi-Fi, A/C.  end.Start ÉCOLE a b", "!?", None], text.terms
    )
    assert tokens == [["wi-fi", "a/c", "endstart", "École", "a b"], [], []]


def test_amenity_parsing_and_normalization(spark):
    raw_amenities = ['{TV,"Pots, Pans",Cat(s),tv}', "{}", None]
    display_names = evaluate(spark, "string", raw_amenities, amenities.display_names)
    assert display_names == [["TV", "Pots", " Pans", "Cat(s)", "tv"], [""], None]
    normalized_names = evaluate(
        spark, "string", raw_amenities, amenities.normalized_names
    )
    assert normalized_names == [["tv", "pots", " pans", "cats", "tv"], [""], None]
    amenity_sets = evaluate(spark, "string", raw_amenities, amenities.amenity_set)
    assert amenity_sets == [[" pans", "cats", "pots", "tv"], [], []]


def test_common_amenity_count_includes_offered_duplicates(spark):
    def count_common(pair):
        return amenities.count_common(
            *(amenities.normalized_name_hashes(pair[n]) for n in (0, 1))
        )

    pairs = [
        ["{TV,TV}", "{tv}"],
        ["{TV}", "{TV,TV}"],
        ["{}", ""],
        [None, "{}"],
        ["{}", None],
    ]
    assert evaluate(spark, "array<string>", pairs, count_common) == [2, 1, 1, 0, 0]


def test_haversine_distances(spark):
    point_pairs = [
        [0.0, 0.0, 0.0, 1.0],
        [0.0, 179.5, 0.0, -179.5],
        [8.0, 0.0, -8.0, 180.0],
        [None] * 4,
    ]
    distances = evaluate(
        spark,
        "array<double>",
        point_pairs,
        lambda p: haversine_km(p[0], p[1], p[2], p[3]),
    )
    assert (
        distances[:3] == pytest.approx([111.194927, 111.194927, 20015.086796])
        and distances[3] is None
    )


@pytest.mark.parametrize("closed", [False, True])
def test_point_in_polygon_includes_top_and_right_edges(spark, closed):
    corners = square(0.0, 0.0, 4.0)
    edges = rings.edges(F.lit(corners + corners[:closed]))
    inside = [[2, 2], [4, 2], [2, 4], [4, 4]]
    outside = [[0, 2], [2, 0], [0, 0], [4, 0], [0, 4], [5, 2]]
    points = inside + outside
    actual = evaluate(
        spark, "array<int>", points, lambda p: rings.contains_point(edges, p[0], p[1])
    )
    assert actual == [True] * len(inside) + [False] * len(outside)
