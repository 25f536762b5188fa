"""Edge case tests for column functions."""

import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tapeloom.functions import arithmetic, text, urls
from tapeloom.functions.columns import slug
from tapeloom.functions.geo import haversine_distance
from tapeloom.functions.keys import holdout_split, surrogate_key
from tapeloom.sources.schemas import MONEY
from tests.helpers import assert_same_rows, make_df


def evaluate_column(spark, data_type, inputs, column) -> list:
    """Evaluate a column expression on a DataFrame that holds ``inputs`` in column ``x``."""
    return [
        row[0]
        for row in make_df(spark, {"x": data_type}, [{"x": x} for x in inputs])
        .select(column)
        .collect()
    ]


def test_percent_change_is_exact_over_full_price_range(spark):
    rng = random.Random(1)
    prices = [
        Decimal(rng.randrange(1, 10 ** rng.randint(1, 12))).scaleb(-4)
        for _ in range(2000)
    ]
    pairs = [*zip(prices, prices[1:]), (Decimal("0.0001"), Decimal("99999999.9999"))]
    pairs += [
        (Decimal(200), Decimal("200.0001")),
        (Decimal(200), Decimal("199.9999")),
        (Decimal(-8), Decimal(1)),
    ]
    df = make_df(
        spark,
        {"old": MONEY, "new": MONEY},
        [{"old": old, "new": new} for old, new in pairs],
    )
    with localcontext(prec=60):
        expected = [
            ((new - old) * 100 / old).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for old, new in pairs
        ]
    assert [
        row[0] for row in df.select(arithmetic.percent_change("old", "new")).collect()
    ] == expected


def test_rounded_mean_avoids_double_rounding(spark):
    df = spark.range(100_001).selectExpr(
        f"CAST(IF(id < 50000, 0.0001, 0) AS {MONEY}) AS x"
    )
    assert df.agg(arithmetic.rounded_mean("x", 13)).first()[0] == 0


@pytest.mark.parametrize(
    ("inputs", "expected"),
    [
        (["5000.1", "5000.1", "5000.1", "5000.1001"], Decimal("0.0001")),
        (["7.3", "7.3", None], 0),
        (["1", "2", "3", "4"], Decimal("1.2910")),
        (["7.3", None], None),
    ],
)
def test_rounded_stddev(spark, inputs, expected):
    assert evaluate_column(spark, MONEY, inputs, arithmetic.rounded_stddev("x")) == [
        expected
    ]


def test_rounded_stddev_handles_sums_exceeding_38_digits(spark):
    df = spark.range(400).selectExpr(
        "CAST(IF(id % 2 = 0, 90000000000000, 0) AS decimal(18,4)) AS x"
    )
    assert float(df.agg(arithmetic.rounded_stddev("x")).first()[0]) == pytest.approx(
        45e12 * math.sqrt(400 / 399)
    )


def test_safe_arithmetic(spark):
    df = make_df(
        spark,
        {"a": "int", "b": "int"},
        [{"a": 7, "b": 2}, {"a": 7, "b": 0}, {"b": 2}, {}],
    )
    columns = (
        arithmetic.safe_add(["a", "b"]),
        arithmetic.safe_subtract(["a", "b"]),
        arithmetic.safe_divide("a", "b"),
    )
    assert df.select(*columns).collect() == [
        (9, 5, 3.5),
        (7, 7, None),
        (2, -2, None),
        (0, 0, None),
    ]


def test_width_bucket_assigns_boundary_to_upper_bucket(spark):
    inputs = ["-0.0001", "0", "0.2999", "0.3", "0.6", "0.9999", "1", None]
    assert evaluate_column(
        spark, MONEY, inputs, arithmetic.width_bucket("x", 0, 1, 10)
    ) == [0, 1, 3, 4, 7, 10, 11, None]


def test_words_splits_on_unicode_whitespace(spark):
    inputs = [" Record,\N{NO-BREAK SPACE}HIGH\N{THIN SPACE}\tÉté\n", "", None]
    assert evaluate_column(spark, "string", inputs, text.words("x")) == [
        ["record,", "high", "été"],
        [],
        [],
    ]


def test_number_formatting(spark):
    inputs = ["-0.001", "0", "1234.565", "-2.675", None]
    assert evaluate_column(spark, MONEY, inputs, text.format_signed_percent("x")) == [
        "-0.00%",
        "+0.00%",
        "+1234.57%",
        "-2.68%",
        None,
    ]
    assert evaluate_column(
        spark, "bigint", [2**63 - 1, -1000], text.format_thousands("x")
    ) == ["9,223,372,036,854,775,807", "-1,000"]


def test_url_parts(spark):
    cases = {
        "https://a.example:80/x/y/?region=US&s=1": ("a.example:80", "x/y/", "US"),
        "a.example": ("a.example", "a.example", None),
        "a.example?region=&s=1": ("a.example", "", None),
        "a.example?to=http://b.example/z?q": ("a.example", "z", None),
        "android-app://app.example/p#top": ("app.example", "/app.example/p#top", None),
        "http://a.example/?subregion=NWregion=US": ("a.example", "", "NW"),
        "": ("", "", None),
        None: (None, None, None),
    }
    parts = F.struct(
        urls.url_host("x"), urls.url_path("x"), urls.url_parameter("x", "region")
    )
    assert evaluate_column(spark, "string", cases, parts) == list(cases.values())


def test_haversine_distance(spark):
    def compute_distance(*degrees, **options):
        coordinates = [F.lit(value).cast("double") for value in degrees]
        return (
            spark.range(1)
            .select(haversine_distance(*coordinates, **options))
            .first()[0]
        )

    assert compute_distance(0, 0, 0, 90) == pytest.approx(3961 * math.pi / 2)
    assert compute_distance(12, -170, -12, 10, unit="km") == pytest.approx(
        3961 * math.pi * 1.60934
    )
    assert compute_distance(1, 2, None, 4) is None
    with pytest.raises(ValueError, match="unit"):
        compute_distance(0, 0, 0, 0, unit="m")


def test_surrogate_key_uses_given_null_placeholder(spark):
    for placeholder in ("", "<null>"):
        expected = [
            hashlib.md5(f"k-{field}".encode()).hexdigest()
            for field in ("é", placeholder)
        ]
        assert (
            evaluate_column(
                spark,
                "string",
                ["é", None],
                surrogate_key([F.lit("k"), "x"], placeholder),
            )
            == expected
        )


def test_holdout_split_depends_on_seed_but_not_partitioning(spark):
    def make_split(num_partitions, seed):
        return spark.range(0, 10_000, 1, num_partitions).withColumn(
            "split", holdout_split(["id"], seed=seed)
        )

    assert_same_rows(make_split(1, 42), make_split(7, 42))
    assert make_split(1, 42).filter("split = 'test'").count() == pytest.approx(
        2000, abs=200
    )
    assert make_split(1, 42).exceptAll(make_split(1, 43)).count() > 2000


def test_slug():
    assert [slug(name) for name in ("Oil & Gas", "3D - Printing", "It's")] == [
        "oil__gas",
        "_3d_printing",
        "its",
    ]
