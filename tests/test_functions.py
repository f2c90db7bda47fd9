from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from orderloom.functions.dates import timestamp_literal, month_range, parse_moment
from orderloom.functions.frequency import mode_count, most_frequent
from orderloom.functions.money import discounted_cost, sum_or_zero, round_to_integer
from orderloom.functions.predicates import is_sampled
from orderloom.functions.text import exceeds_width, fit_width, needs_trimming
from orderloom.sources.inline import inline_table
from tests.support import to_multiset

LINE_SCHEMA = "unitprice decimal(19,4), qty smallint, discount decimal(4,3)"


@pytest.mark.parametrize(
    "value", ["20160501", "2016-05-01", "2016-05-01 00:00", date(2016, 5, 1)]
)
def test_parses_supported_cutoff_formats(value):
    assert parse_moment(value) == datetime(2016, 5, 1)


@pytest.mark.parametrize(
    "value", ["May 2016", "20161301", datetime(2016, 5, 1, tzinfo=UTC)]
)
def test_rejects_malformed_or_timezone_aware_cutoff(value):
    with pytest.raises(ValueError):
        parse_moment(value)


def test_timestamp_literal_preserves_time_in_dst_gap(spark):
    dst_gap_ts = datetime(2017, 3, 12, 2, 30)
    assert spark.range(1).select(timestamp_literal(dst_gap_ts)).first()[0] == dst_gap_ts


def test_month_range_spans_year_boundary():
    months = month_range("20161130", "20170101")
    assert months == [date(2016, 11, 1), date(2016, 12, 1), date(2017, 1, 1)]
    with pytest.raises(ValueError):
        month_range("20170201", "20170131")


def test_discounted_cost_is_exact_for_extreme_values(spark):
    extreme_row = (Decimal("999999999999999.9999"), -32768, Decimal("-9.999"))
    lines_df = inline_table(spark, [extreme_row], LINE_SCHEMA)
    unscaled = 9999999999999999999 * -32768 * 10999
    assert lines_df.select(discounted_cost()).first()[0] == Decimal(f"{unscaled}E-7")


def test_null_discount_yields_null_cost_and_zero_total(spark):
    lines_df = inline_table(spark, [(Decimal(5), 1, None)], LINE_SCHEMA)
    assert lines_df.select(discounted_cost()).first()[0] is None
    assert lines_df.agg(sum_or_zero(discounted_cost())).first()[0] == 0


def test_rounds_half_away_from_zero(spark):
    amounts = [[Decimal(text)] for text in ("2.5", "-2.5", "0.4999999", "3.5")]
    rounded_df = inline_table(spark, amounts, "x decimal(38,7)").select(
        round_to_integer(col("x"))
    )
    assert [row[0] for row in rounded_df.collect()] == [3, -3, 0, 4]


@pytest.mark.parametrize(
    "text, exceeds, trimmed, padded",
    [
        ("abc", False, False, "abc"),
        ("", False, False, "   "),
        ("abc  ", False, True, "abc"),
        ("abc\t", True, False, "abc"),
        (" abc", True, False, " ab"),
        ("\U0001f33f\U0001f33f", False, False, "\U0001f33f\U0001f33f "),
        ("abe\u0301", True, False, "abe"),
        (None, None, None, None),
    ],
)
def test_width_counts_code_points_and_ignores_trailing_spaces(
    spark, text, exceeds, trimmed, padded
):
    value = lit(text).cast("string")
    checks = (
        exceeds_width(value, 3),
        needs_trimming(value, 3),
        fit_width(value, 3, padded=True),
    )
    assert tuple(spark.range(1).select(*checks).first()) == (exceeds, trimmed, padded)


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts = [
        (1, None, 9),
        (1, 7, 2),
        (1, -(2**63), 2),
        (1, 3, 1),
        (2, None, 4),
        (3, 5, 0),
    ]
    grouped = inline_table(spark, counts, "g int, v long, n long").groupBy("g")
    modes_df = grouped.agg(most_frequent("v", "n"), mode_count("v", "n"))
    assert to_multiset(modes_df) == to_multiset(
        [(1, -(2**63), 2), (2, None, 0), (3, None, 0)]
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_ids(num_partitions, seed, fraction=0.1):
        return to_multiset(
            spark.range(5000)
            .repartition(num_partitions)
            .where(is_sampled(["id"], fraction, seed))
        )

    assert sample_ids(1, seed=4) == sample_ids(7, seed=4) != sample_ids(7, seed=5)
    assert (len(sample_ids(2, 4, fraction=0)), len(sample_ids(2, 4, fraction=1))) == (
        0,
        5000,
    )
    with pytest.raises(ValueError):
        is_sampled(["id"], 1.5, 0)
