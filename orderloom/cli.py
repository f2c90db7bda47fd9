"""Build and maintain the order dataset, and report on it and on its sources."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderloom.config import ConfigError, Deployment, read_settings
from orderloom.functions.dates import parse_moment
from orderloom.plans import (
    audits,
    cost_model,
    dataset,
    diagnosis,
    extracts,
    features,
    key_lists,
    load_checks,
    order_features,
    products,
    segments,
    source_checks,
    summaries,
    versions,
)
from orderloom.plans.backfill import (
    backfill_months,
    open_monthly_dataset,
    write_all_months,
)
from orderloom.plans.corrections import CorrectedDataset, apply_change_logs
from orderloom.plans.drift import destination_drift
from orderloom.plans.extracts import Stage, extract_stage, open_staging
from orderloom.plans.history import history_load_with_quarantine
from orderloom.plans.incremental import IncrementalDataset
from orderloom.plans.refresh import refresh
from orderloom.plans.steps import RefreshSteps, RunLog
from orderloom.plans.subsets import (
    cascade_extract,
    cascade_extract_by_category,
    cascade_sample,
)
from orderloom.plans.tables import LINES, ORDERS, SCHEMAS
from orderloom.session import build_session
from orderloom.sinks.parquet_table import LoadFolders, ParquetTable
from orderloom.sinks.staging import Staging
from orderloom.streaming.base import read_file_stream
from orderloom.streaming.dataset import OrderDatasetStream
from orderloom.streaming.extracts import CustomerExtractStream, EnrichedOrderStream
from orderloom.streaming.features import OrderFeatureStream

EXIT_REJECTED = 3

REPORTS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        diagnosis.rejection_causes,
        diagnosis.lookup_match_rates,
        load_checks.check_column_limits,
        load_checks.check_primary_key,
        load_checks.load_conversions,
        load_checks.dataset_column_profile,
        source_checks.repeated_lookup_keys,
        source_checks.dangling_references,
        source_checks.suspect_lines,
        source_checks.ship_country_spellings,
        audits.refresh_reconciliation,
        audits.late_arrival_profile,
        key_lists.distinct_key_lists,
        key_lists.approx_key_counts,
        key_lists.extract_selectivity,
        key_lists.join_key_skew,
        extracts.collect_employees_with_managers,
        products.product_dimension,
        dataset.enrich_orders,
        order_features.line_cost,
        order_features.order_total_cost,
        order_features.order_top_product,
        features.customer_features,
        features.product_features,
        features.order_history_features,
        summaries.country_month_top_product,
        summaries.dataset_monthly_summary,
        summaries.supplier_category_cost,
        summaries.approx_frequent_products,
        summaries.approx_totalcost_quantiles,
        segments.customer_segments,
        versions.customer_history,
        versions.point_in_time_dataset,
    )
}

# Each streaming job, and the tables that it takes as streams.
STREAM_JOBS = {
    "orders": (EnrichedOrderStream, [ORDERS]),
    "customers": (CustomerExtractStream, [ORDERS]),
    "features": (OrderFeatureStream, [LINES]),
    "dataset": (OrderDatasetStream, [ORDERS, LINES]),
}


def run_refresh(site: Deployment, args: Namespace) -> int | None:
    """Replace the destination with the dataset of all recent orders."""
    tables = site.tables
    destination = site.require_destination()
    run = refresh(
        tables.spark, tables, destination, site.cutoff, site.staging_root, args.run_id
    )
    if not run.loaded:
        print(
            f"rejected: {run.validation}; the staged tables are in {run.staging_path}"
        )
        return EXIT_REJECTED
    print(f"loaded {run.validation.row_count} rows into {destination.name}")
    return None


def run_extract(site: Deployment, args: Namespace) -> None:
    """Stage all extracts of a run, or a single one, for a build or refresh with the same run id."""
    if args.stage is None:
        _create_refresh_steps(site, args).extract(site.tables)
        return
    spark = site.tables.spark
    staging = open_staging(spark, site.cutoff, site.staging_root, args.run_id)
    rows = extract_stage(spark, site.tables, args.stage, site.cutoff, staging)
    print(f"staged {rows.count()} rows in {(staging.folder / args.stage).path}")


def run_build(site: Deployment, args: Namespace) -> None:
    """Build the dataset from a run's staged extracts."""
    _create_refresh_steps(site, args).build()


def run_load(site: Deployment, args: Namespace) -> int | None:
    """Replace the destination with a run's staged dataset."""
    validation = _create_refresh_steps(site, args).load(site.require_destination())
    print(f"{'loaded' if validation.passed else 'rejected:'} {validation}")
    return None if validation.passed else EXIT_REJECTED


def run_clear(site: Deployment, args: Namespace) -> None:
    """Remove the staging of a run that has been loaded."""
    _create_refresh_steps(site, args).clear()


def run_log(site: Deployment, args: Namespace) -> None:
    """Show the keys sent and the rows written by the steps of all runs."""
    _output_result(
        _create_run_log(site).read().orderBy("run_id", ascending=False), args.output
    )


def run_superseded(site: Deployment, args: Namespace) -> None:
    """Print the folders of the destination's earlier loads, for a retention policy to remove."""
    destination = site.require_destination()
    if not isinstance(destination, ParquetTable):
        raise ConfigError("only a destination in files keeps earlier loads")
    for path in destination.loads.superseded_paths():
        print(path)


def run_history(site: Deployment, args: Namespace) -> None:
    """Load all orders ever, and set aside those that the destination would refuse."""
    tables = site.tables
    destination = site.require_destination()
    rows = history_load_with_quarantine(
        tables.spark, tables, destination, args.quarantine
    )
    rows.groupBy("reason").count().fillna("loaded").show()


def run_incremental(site: Deployment, args: Namespace) -> None:
    """Merge the orders and lines recorded since the last merge into a stored dataset."""
    stored = IncrementalDataset(site.tables, args.path, site.cutoff)
    number = stored.advance(args.until)
    print("nothing new" if number is None else f"merged batch {number}")
    if args.compact:
        print(f"the current rows are in {stored.stored.compact()}")


def run_corrections(site: Deployment, args: Namespace) -> None:
    """Merge the changes logged since the last merge into a stored dataset."""
    number = CorrectedDataset(site.tables, args.path, site.cutoff, args.logs).advance(
        args.until
    )
    print("nothing new" if number is None else f"merged batch {number}")


def run_backfill(site: Deployment, args: Namespace) -> None:
    """Rebuild some or all months of a dataset that is stored by month."""
    stored = open_monthly_dataset(site.tables.spark, args.path)
    if args.months:
        backfill_months(site.tables, stored, *args.months, site.cutoff)
    else:
        write_all_months(site.tables, stored, site.cutoff)


def run_subset(site: Deployment, args: Namespace) -> None:
    """Copy recent orders, a category or a random sample, with all related rows."""
    spark = site.tables.spark
    staging = Staging(spark, site.staging_root)
    if args.category is not None:
        cascade_extract_by_category(spark, site.tables, args.category, staging)
    elif args.fraction is not None:
        cascade_sample(spark, site.tables, args.fraction, args.seed, staging)
    else:
        cascade_extract(spark, site.tables, site.cutoff, staging)
    print(f"the subset is in {staging.folder.path}")


def run_stream(site: Deployment, args: Namespace) -> None:
    """Follow the folders in which new orders or lines land."""
    kind, streamed = STREAM_JOBS[args.job]
    spark = site.tables.spark
    folders = {ORDERS: args.orders, LINES: args.lines}
    if any(folders[table] is None for table in streamed):
        raise ConfigError(
            f"this job needs the landing folders of {' and '.join(streamed)}"
        )
    if kind is OrderFeatureStream:
        job = kind(spark, args.path)
    else:
        job = kind(site.tables, args.path, site.cutoff)
    streams = (
        read_file_stream(spark, folders[t], t, args.files_per_batch) for t in streamed
    )
    job.start(*streams, every=args.every).awaitTermination()


def run_report(site: Deployment, args: Namespace) -> None:
    """Run a check, feature table or summary."""
    job = REPORTS[args.name]
    options = (
        {"cutoff": site.cutoff} if "cutoff" in inspect.signature(job).parameters else {}
    )
    _output_result(job(site.tables.spark, site.tables, **options), args.output)


def run_diff(site: Deployment, args: Namespace) -> None:
    """List the orders that were added or have changed since a moment."""
    changes = audits.refresh_diff(
        site.tables.spark, site.tables, args.since, site.cutoff
    )
    _output_result(changes, args.output)


def run_drift(site: Deployment, args: Namespace) -> None:
    """List the orders in which the destination differs from a fresh build."""
    tables = apply_change_logs(site.tables, logs=args.logs)
    destination = site.require_destination()
    _output_result(
        destination_drift(tables.spark, tables, destination, site.cutoff), args.output
    )


def run_predict(site: Deployment, args: Namespace) -> None:
    """Learn order totals up to a date, and predict those of later orders."""
    spark = site.tables.spark
    _output_result(
        cost_model.order_cost_model(spark, site.tables, args.until, site.cutoff),
        args.output,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--config", required=True, help="TOML file with sources and destination"
    )
    parser.add_argument(
        "--cutoff", type=parse_moment, help="first order date, if not the file's"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **options) -> ArgumentParser:
        name = run.__name__.removeprefix("run_")
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **options
        )
        own.set_defaults(run=run)
        return own

    command(run_refresh).add_argument(
        "--run-id", help="name of the run; reuse it to resume"
    )

    extract = command(run_extract)
    extract.add_argument(
        "stage", nargs="?", choices=[s.value for s in Stage if s != Stage.DATASET]
    )
    for step in (extract, command(run_build), command(run_load), command(run_clear)):
        step.add_argument("--run-id", required=True, help="name of the run")
    log = command(run_log)
    command(run_superseded)

    command(run_history).add_argument("quarantine", help="folder for the refused rows")

    incremental = command(run_incremental)
    corrections = command(run_corrections)
    for merge in (incremental, corrections):
        merge.add_argument("path", help="folder of the stored dataset")
        merge.add_argument(
            "--until", type=parse_moment, help="leave later rows for next time"
        )
    incremental.add_argument(
        "--compact", action="store_true", help="also write a plain snapshot"
    )
    drift = command(run_drift)
    for own, logs in ((corrections, list(SCHEMAS)), (drift, [])):
        meaning = (
            f"tables whose change logs apply; by default {'all' if logs else 'none'}"
        )
        own.add_argument(
            "--logs", nargs="+", choices=SCHEMAS, default=logs, help=meaning
        )

    backfill = command(run_backfill)
    backfill.add_argument("path", help="folder of the stored dataset")
    backfill.add_argument(
        "--months", type=parse_moment, nargs=2, metavar=("FIRST", "LAST")
    )

    subset = command(run_subset)
    root = subset.add_mutually_exclusive_group()
    root.add_argument("--category", help="start from the category of exactly this name")
    root.add_argument(
        "--fraction", type=float, help="start from this share of all orders"
    )
    subset.add_argument("--seed", type=int, default=0)

    stream = command(run_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("path", help="folder for the job's checkpoint and tables")
    stream.add_argument("--orders", help="folder in which orders land")
    stream.add_argument("--lines", help="folder in which lines land")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )

    listing = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in REPORTS.items()
    )
    report = command(
        run_report,
        epilog="\n".join(listing),
        formatter_class=RawDescriptionHelpFormatter,
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those listed below"
    )
    diff = command(run_diff)
    diff.add_argument(
        "since", type=parse_moment, help="when the earlier run took place"
    )
    predict = command(run_predict)
    predict.add_argument(
        "until", type=parse_moment, help="first order date that is not trained on"
    )
    for own in (report, diff, predict, drift, log):
        own.add_argument(
            "--output", help="folder for all rows; without it, the first are shown"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status: 0, or ``EXIT_REJECTED`` for a refused load."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        settings = read_settings(args.config)
        spark = spark or build_session(settings=settings.get("spark"))
        site = Deployment.from_settings(spark, settings)
        return args.run(replace(site, cutoff=args.cutoff or site.cutoff), args) or 0
    except ConfigError as error:
        parser.error(str(error))


def _create_run_log(site: Deployment) -> RunLog:
    if site.run_log is None or site.staging_root is None:
        raise ConfigError("separate steps need the settings staging and run_log")
    return RunLog(site.tables.spark, site.run_log)


def _create_refresh_steps(site: Deployment, args: Namespace) -> RefreshSteps:
    return RefreshSteps(
        _create_run_log(site), args.run_id, site.cutoff, site.staging_root
    )


def _output_result(rows: DataFrame, output: str | None) -> None:
    if output is None:
        rows.show(100, truncate=40)
        return
    stored = LoadFolders(rows.sparkSession, output, rows.schema)
    stored.replace(rows)
    print(f"the result is in {stored.current_path()}")
