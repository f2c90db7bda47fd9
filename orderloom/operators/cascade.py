"""Extract a root table, then cascade to the related rows of its child tables."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.concurrency import run_concurrently
from orderloom.operators.keyed import distinct_keys, is_shuffled_by_key
from orderloom.operators.skew import inherit_skew_profile
from orderloom.sinks.buckets import is_bucketing_enabled
from orderloom.sinks.staging import Staging, scratch_staging
from orderloom.sources.base import Source

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Entity:
    """Definition of a staged table and how it is extracted.

    * Without a ``parent``, it is a root table: all rows of ``source``, which is usually filtered.
    * With a ``source`` and a ``parent``, it holds the source rows that match the staged parent on
      ``key``. Set ``parent_key`` if the parent's join columns have different names.
    * Without a ``source``, it is a projection of the parent, including duplicates.

    ``columns`` lists the columns to stage (default: all). Set ``regrouped`` if downstream readers
    group by the same key; the table is then bucketed, provided the extract already shuffles on it.
    """

    name: str
    source: Source | None = None
    parent: str | None = None
    key: Sequence[str] = ()
    parent_key: Sequence[str] = ()
    columns: Sequence[str] = ("*",)
    regrouped: bool = False

    def __post_init__(self):
        if self.source is None and self.parent is None:
            raise ValueError(f"{self.name} needs a source or a parent")
        if bool(self.key) != (self.source is not None and self.parent is not None):
            raise ValueError(
                f"{self.name} needs a key exactly if it has a source and a parent"
            )
        if self.parent_key and len(self.parent_key) != len(self.key):
            raise ValueError(f"key and parent key of {self.name} differ in length")


def extract_related(
    entities: Sequence[Entity], staging: Staging, reuse_finished: bool = False
) -> dict[str, DataFrame]:
    """Stage every entity and return the staged DataFrames, keyed by entity name.

    A child starts once its parent is staged and reads its join keys from the staged table, so all
    children see the same snapshot even if the source changes. Siblings run concurrently. With
    ``reuse_finished``, tables completed by a previous attempt are not extracted again.
    """
    _validate_dependency_order(entities)

    def stage_children(parent: str | None) -> None:
        children = (entity for entity in entities if entity.parent == parent)
        run_concurrently(
            staging.spark, (partial(stage_subtree, child) for child in children)
        )

    def stage_subtree(entity: Entity) -> None:
        dependencies = [] if entity.parent is None else [entity.parent]
        if reuse_finished and staging.is_finished(entity.name, *dependencies):
            log.info("reusing staged %s", entity.name)
        else:
            extract_entity(entity, staging)
        stage_children(entity.name)

    stage_children(None)
    return {entity.name: staging.read(entity.name) for entity in entities}


def extract_entity(entity: Entity, staging: Staging) -> DataFrame:
    """Stage one entity, overwriting any previous extract. Its parent must already be staged."""

    def stage(df: DataFrame, bucket_by: Sequence[str] = ()) -> DataFrame:
        return staging.write(entity.name, df.select(*entity.columns), bucket_by)

    if entity.parent is None:
        return stage(entity.source.read())
    parent = staging.read(entity.parent)
    if entity.source is None:
        return stage(parent)
    if entity.parent_key:
        parent = parent.select(
            *(col(p).alias(k) for p, k in zip(entity.parent_key, entity.key))
        )
    with _parent_keys(entity, parent, staging) as keys_df, entity.source.matching(
        keys_df, entity.key
    ) as df:
        prefer_bucketing = entity.regrouped and is_bucketing_enabled(staging.spark)
        staged_df = stage(
            df,
            (
                entity.key
                if prefer_bucketing and is_shuffled_by_key(df, keys_df, entity.key)
                else ()
            ),
        )
        return inherit_skew_profile(staged_df, df)


def lineage(entities: Sequence[Entity], name: str) -> list[Entity]:
    """Return the entities on the path from the root to the named entity."""
    _validate_dependency_order(entities)
    entities_by_name = {entity.name: entity for entity in entities}
    path = [entities_by_name[name]]
    while path[0].parent is not None:
        path.insert(0, entities_by_name[path[0].parent])
    return path


@contextmanager
def _parent_keys(
    entity: Entity, parent: DataFrame, staging: Staging
) -> Iterator[DataFrame]:
    """Yield a DataFrame with the parent's keys, which a source reads twice: for ranges and to join.

    A bucketed parent is large, so its distinct keys are staged first to scan it only once.
    """
    if not staging.is_bucketed(entity.parent):
        yield parent
        return
    with scratch_staging(staging.spark, staging.folder.path) as scratch:
        yield scratch.write("Keys", distinct_keys(parent, entity.key))


def _validate_dependency_order(entities: Sequence[Entity]) -> None:
    declared: set[str] = set()
    for entity in entities:
        if entity.name in declared:
            raise ValueError(f"{entity.name} is declared twice")
        if entity.parent is not None and entity.parent not in declared:
            raise ValueError(
                f"{entity.name} must come after its parent {entity.parent}"
            )
        declared.add(entity.name)
