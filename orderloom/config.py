"""Deployment configuration loaded from a TOML file: databases, sources and destination."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from orderloom.functions.dates import TimestampLike, parse_moment
from orderloom.plans.dataset import DESTINATION_SPEC
from orderloom.plans.tables import ALL_SCHEMAS, DEFAULT_CUTOFF, OrderSources
from orderloom.sinks.database_table import DatabaseTable
from orderloom.sinks.destination import Destination
from orderloom.sinks.parquet_table import ParquetTable
from orderloom.sources.base import Source, catalog_source, parquet_source
from orderloom.sources.database import Database
from orderloom.sources.database_source import DatabaseSource

Section = Mapping[str, Any]


class ConfigError(ValueError):
    """The configuration is unreadable, incomplete or inconsistent, or contains an unknown key."""


@dataclass(frozen=True)
class Deployment:
    """Environment-specific configuration shared by all jobs."""

    tables: OrderSources
    cutoff: TimestampLike
    staging_root: str | None
    destination: Destination | None
    run_log: str | None = None

    @classmethod
    def from_settings(cls, spark: SparkSession, settings: Section) -> Deployment:
        _validate_section_keys(
            "the file",
            settings,
            may="cutoff staging run_log spark databases sources destination",
        )
        databases = {
            name: _build_database(spark, f"databases.{name}", section)
            for name, section in settings.get("databases", {}).items()
        }
        dest_section = settings.get("destination")
        return cls(
            tables=_build_sources(spark, settings.get("sources", {}), databases),
            cutoff=parse_moment(settings.get("cutoff", DEFAULT_CUTOFF)),
            staging_root=settings.get("staging"),
            destination=(
                None
                if dest_section is None
                else _build_destination(spark, dest_section, databases)
            ),
            run_log=settings.get("run_log"),
        )

    def require_destination(self) -> Destination:
        if self.destination is None:
            raise ConfigError("this job needs a [destination]")
        return self.destination


def read_settings(path: str) -> Section:
    try:
        with open(path, "rb") as file:
            return tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error


def _build_database(
    spark: SparkSession, section_name: str, section: Section
) -> Database:
    _validate_section_keys(
        section_name,
        section,
        must="dialect url",
        may="user password_env max_connections properties",
    )
    properties = {
        name: str(value) for name, value in section.get("properties", {}).items()
    }
    if "user" in section:
        properties["user"] = section["user"]
    if "password_env" in section:
        if section["password_env"] not in os.environ:
            raise ConfigError(
                f"{section_name}: the variable {section['password_env']} is not set"
            )
        properties["password"] = os.environ[section["password_env"]]
    limits = {name: section[name] for name in ("max_connections",) if name in section}
    return Database(spark, section["dialect"], section["url"], properties, **limits)


def _build_sources(
    spark: SparkSession, section: Section, databases: Mapping[str, Database]
) -> OrderSources:
    """Build the sources. Tables without their own section default to Parquet under ``folder``."""
    _validate_section_keys("sources", section, may=" ".join(["folder", *ALL_SCHEMAS]))
    overrides = {
        t: _source(spark, t, section[t], databases) for t in ALL_SCHEMAS if t in section
    }
    if "folder" not in section:
        return OrderSources(spark, overrides)
    return OrderSources.from_folder(spark, section["folder"]).replacing(overrides)


def _source(
    spark: SparkSession, table: str, section: Section, databases: Mapping[str, Database]
) -> Source:
    section_name = f"sources.{table}"
    schema = ALL_SCHEMAS[table]
    if "path" in section:
        _validate_section_keys(section_name, section, must="path")
        return parquet_source(spark, section["path"], schema)
    if "database" not in section:
        _validate_section_keys(section_name, section, must="table")
        return catalog_source(spark, section["table"], schema)
    source_key = "query" if "query" in section else "table"
    _validate_section_keys(
        section_name, section, must=f"database {source_key}", may="slice_by slices"
    )
    source_factory = DatabaseSource if source_key == "query" else DatabaseSource.table
    return source_factory(
        _resolve_database(section_name, section, databases),
        section[source_key],
        slice_by=section.get("slice_by", ()),
        slices=section.get("slices"),
        schema=schema,
    )


def _build_destination(
    spark: SparkSession, section: Section, databases: Mapping[str, Database]
) -> Destination:
    if "path" in section:
        _validate_section_keys("destination", section, must="path", may="view")
        return ParquetTable(
            spark, section["path"], DESTINATION_SPEC, section.get("view")
        )
    _validate_section_keys("destination", section, must="database table")
    database = _resolve_database("destination", section, databases)
    return DatabaseTable(database, section["table"], DESTINATION_SPEC)


def _resolve_database(
    section_name: str, section: Section, databases: Mapping[str, Database]
) -> Database:
    if section["database"] not in databases:
        raise ConfigError(
            f"{section_name}: there is no [databases.{section['database']}]"
        )
    return databases[section["database"]]


def _validate_section_keys(
    section_name: str, section: Section, must: str = "", may: str = ""
) -> None:
    """Raise on missing or unknown keys, so that a misspelled key is not silently ignored."""
    if missing := set(must.split()).difference(section):
        raise ConfigError(f"{section_name} needs {', '.join(sorted(missing))}")
    if unknown := set(section).difference(must.split(), may.split()):
        raise ConfigError(f"{section_name} takes no {', '.join(sorted(unknown))}")
