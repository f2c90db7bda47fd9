"""Load the full order history, quarantining rows that violate the destination's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from orderloom.folders import new_scratch_path
from orderloom.functions.dates import TimestampLike
from orderloom.operators.constraints import (
    conform_to_spec,
    find_key_violations,
    with_rejection_reason,
)
from orderloom.operators.reshape import union_by_name
from orderloom.plans.dataset import (
    DESTINATION_SPEC,
    WHOLE_HISTORY_DATASET_SQL,
    order_dataset,
)
from orderloom.plans.refresh import STORED_COLUMNS_SQL, TOO_WIDE_SQL, open_destination
from orderloom.plans.tables import Sources, open_sources
from orderloom.sinks.destination import Destination
from orderloom.sinks.parquet_table import LoadFolders
from orderloom.sinks.staging import scratch_staging

# Quarantine text columns are unbounded, so oversized values are stored in full.
QUARANTINE_SPEC = DESTINATION_SPEC.with_types(
    **dict.fromkeys([*DESTINATION_SPEC.widths, "reason"], StringType())
)


def history_load_with_quarantine(
    spark: SparkSession,
    sources: Sources,
    destination: Destination | str | None = None,
    quarantine_path: str | None = None,
    cutoff: TimestampLike | None = None,
) -> DataFrame:
    """Overwrite the destination with valid orders and the quarantine table with rejected ones.

    Without a cutoff, orders with a null date are also loaded. Returns the union of both tables;
    ``reason`` is ``repeated_key`` or ``too_wide`` for quarantined rows, and null for loaded ones.
    """
    tables = open_sources(spark, sources)
    tables.check_columns()
    destination = open_destination(spark, destination)
    quarantine_path = quarantine_path or new_scratch_path(spark, "quarantine")
    quarantine = LoadFolders(spark, quarantine_path, QUARANTINE_SPEC.schema)
    with scratch_staging(spark) as staging:
        dataset = staging.write("History", order_dataset(spark, tables, cutoff))
        violations = staging.write(
            "KeyViolations", find_key_violations(dataset, destination.spec.key)
        )
        flagged = with_rejection_reason(dataset, destination.spec, violations)
        valid_orders = conform_to_spec(
            flagged.where("reason IS NULL"), destination.spec
        )
        rejected_orders = conform_to_spec(
            flagged.where("reason IS NOT NULL"), QUARANTINE_SPEC
        )
        # Write the quarantine first so a rejected order is never missing from both tables.
        quarantine.replace(rejected_orders)
        destination.replace(valid_orders)
    return union_by_name([destination.read(), quarantine.read()])


HISTORY_LOAD_WITH_QUARANTINE_SQL = f"""
WITH judged AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY orderid) > 1 THEN 'repeated_key'
                   WHEN {TOO_WIDE_SQL} THEN 'too_wide' END AS reason
    FROM ({WHOLE_HISTORY_DATASET_SQL})
)
SELECT {STORED_COLUMNS_SQL}, reason FROM judged WHERE reason IS NULL
UNION ALL
SELECT * REPLACE (CAST(orderdate AS DATE) AS orderdate,
                  CAST(round(totalcost) AS DECIMAL(38, 0)) AS totalcost)
FROM judged WHERE reason IS NOT NULL
"""
