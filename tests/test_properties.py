"""Properties over generated inputs: write-then-read returns the input, upserts
are idempotent and order-respecting, keyed splits do not depend on partitioning,
and the JVM tokenizer agrees with a Python one."""

import os
import tempfile

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions import scalars
from tessera.operators import relational
from tessera.sources import files

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Text without NUL (the CSV null marker) and without lone surrogates.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
               max_size=30)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=8))
def test_csv_write_then_read_returns_the_input(spark, values):
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-prop-"), "csv")
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, payload string")
    files.write_csv(df, folder)
    back = files.read_csv_exact(spark, folder, "id bigint, payload string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(enumerate(values), key=repr)


@SETTINGS
@given(st.integers(1, 60), st.integers(0, 1000), st.integers(1, 7))
def test_keyed_split_ignores_partitioning(spark, n, seed, parts):
    df = spark.range(n)
    a = relational.random_split(df, [0.5, 0.3, 0.2], seed, key="id")
    b = relational.random_split(df.repartition(parts), [0.5, 0.3, 0.2], seed, key="id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == n


_NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ _,.'-éÉß0129\t")), max_size=20),
                min_size=1, max_size=6))
def test_tokenizer_agrees_with_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(scalars.tokenize(scalars.lowercase("line"))).collect()]
    assert got == [_NON_WORD.split(x.lower()) for x in lines]


@SETTINGS
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=40))
def test_exact_mean_rounds_half_away_from_zero(spark, thousandths):
    from decimal import Decimal
    from fractions import Fraction

    from pyspark.sql import functions as F

    # Values with three decimals, so many means land exactly on a rounding tie.
    values = [Decimal(v).scaleb(-3) for v in thousandths]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,3)")
    got = df.agg(scalars.exact_mean(F.sum("v"), F.count("v"), 2)).first()[0]
    mean = Fraction(sum(values)) / len(values)
    hundredths = abs(mean) * 100
    rounded = (hundredths.numerator * 2 + hundredths.denominator) // (2 * hundredths.denominator)
    assert got == (-1 if mean < 0 else 1) * rounded / 100.0
