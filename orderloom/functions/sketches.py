"""Approximate aggregates based on fixed-size sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_REGISTER_BITS = 14


def approx_distinct(column: Column | str) -> Column:
    """Estimate the number of distinct non-null integers or strings; 0 if there are none."""
    return hll_sketch_estimate(hll_sketch_agg(column, HLL_REGISTER_BITS))
