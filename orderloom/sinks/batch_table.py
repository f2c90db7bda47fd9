"""A Parquet table that commits numbered batches exactly once, as appends or as upserts by key."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index
from pyspark.sql.types import DecimalType, StringType, StructType

from orderloom.folders import Folder
from orderloom.operators.keyed import anti_join, key_range_predicate
from orderloom.operators.skew import balanced_join
from orderloom.sources.inline import empty_table

_BATCH_PARTITION_COLUMN = "batches"
_BATCH_FOLDER_PATTERN = re.compile(rf"{_BATCH_PARTITION_COLUMN}=(\d+)-(\d+)")

# Up to this many folders are each anti-joined with later folders' keys, shuffling only superseded rows.
# Above the limit, the middle folders share one join to avoid rescanning those keys too often.
_MAX_SEPARATE_FOLDER_READS = 4


class _Span(NamedTuple):
    """The inclusive range of batch IDs stored in one folder."""

    first: int
    last: int

    @property
    def length(self) -> int:
        return self.last - self.first + 1

    def absorbs(self, other: "_Span") -> bool:
        return other != self and self.first <= other.first and other.last <= self.last


class BatchTable:
    """A table with one folder per batch, so commit cost is proportional to batch size.

    With a ``key``, a batch replaces all earlier rows with the same keys; without one it is
    appended. A completed folder is also the batch's commit record, so data and progress stay
    consistent after an interruption. Only one job may write at a time.

    Every ``merge_every`` folders with the same batch count are compacted into one. This keeps the
    folder count low with only logarithmic write amplification. ``condense`` may aggregate rows or
    change their layout during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        merge_every: int = 16,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        if _BATCH_PARTITION_COLUMN in schema.names or merge_every < 2:
            raise ValueError(
                f"no column may be called {_BATCH_PARTITION_COLUMN!r}, and a merge needs two folders"
            )
        self._root = Folder(spark, path)
        self._schema = schema
        self._key = list(key)
        self._merge_every = merge_every
        self._condense = condense

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, if any."""
        spans = self._current()
        return spans[-1].last if spans else None

    def commit(self, batch_id: int, df: DataFrame, note: str | None = None) -> None:
        """Commit a batch with an optional note, unless it or a later batch is already committed."""
        spans = self._current()
        merge_every = self._merge_every
        if spans and batch_id <= spans[-1].last:
            return
        for field in self._schema:
            input_type = df.schema[field.name].dataType
            if (
                isinstance(field.dataType, DecimalType)
                and getattr(input_type, "scale", 0) > field.dataType.scale
            ):
                raise ValueError(
                    f"storing {field.name} as {field.dataType} would lose digits of {input_type}"
                )
        while (
            len(spans) >= merge_every and spans[-merge_every].length <= spans[-1].length
        ):
            spans[-merge_every:] = [self._merge(spans[-merge_every:])]
        if note is not None:
            self._root.write_text(f"_notes/{batch_id}", note)
        self._folder(_Span(batch_id, batch_id)).write(df.to(self._schema))

    def note(self, batch_id: int) -> str:
        """Return the note stored with a committed batch."""
        return self._root.read_text(f"_notes/{batch_id}")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read([_Span(batch_id, batch_id)])

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Return the snapshot before a batch, or None if the batch was compacted with earlier ones."""
        spans = [span for span in self._current() if span.first < batch_id]
        if not spans:
            return empty_table(self._root.spark, self._schema)
        return self._read(spans) if spans[-1].last < batch_id else None

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        spans = self._current()
        return (
            self._read(spans) if spans else empty_table(self._root.spark, self._schema)
        )

    def read_chosen(self, row_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows that pass ``row_filter``.

        The filter must evaluate each row independently and preserve all columns. It is applied
        first, so only matching rows are compared with the keys of later batches.
        """
        spans = self._current()
        if len(spans) < 2 or not self._key:
            return row_filter(self.read())
        versions = self._numbered(spans)
        return self._latest_versions(
            row_filter(versions), self._numbered(spans[1:]), like=versions
        )

    def compact(self) -> str | None:
        """Compact the current snapshot into one plain Parquet folder, and return its path."""
        spans = self._current()
        return self._folder(self._merge(spans)).path if spans else None

    def superseded_paths(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention policy may delete.

        The last batch's folder is excluded, since a replay of that batch reads it.
        """
        active_spans = self._current()
        return [
            self._folder(span).path
            for span in self._spans()
            if any(active.absorbs(span) for active in active_spans)
            and span.first != active_spans[-1].last
        ]

    def _folder(self, span: _Span) -> Folder:
        return self._root / f"{_BATCH_PARTITION_COLUMN}={span.first}-{span.last}"

    def _spans(self) -> list[_Span]:
        """Return the spans of all folders, with each compacted span before those it contains."""
        matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, self._root.names()))
        spans = (_Span(int(match[1]), int(match[2])) for match in matches)
        return sorted(spans, key=lambda span: (span.first, -span.last))

    def _current(self) -> list[_Span]:
        """Return the completed spans that cover each committed batch exactly once, oldest first."""
        active_spans: list[_Span] = []
        for span in self._spans():
            if (
                not active_spans or span.first > active_spans[-1].last
            ) and self._folder(span).is_finished():
                active_spans.append(span)
        return active_spans

    def _merge(self, spans: Sequence[_Span]) -> _Span:
        merged = _Span(spans[0].first, spans[-1].last)
        if len(spans) > 1:
            self._folder(merged).write(
                self._condense(self._read(spans)).to(self._schema)
            )
        return merged

    def _read(self, spans: Sequence[_Span]) -> DataFrame:
        oldest_df = self._folder(spans[0]).read(self._schema)
        if len(spans) == 1:
            return oldest_df
        newer_df = self._numbered(spans[1:])
        if not self._key:
            return oldest_df.union(newer_df.drop(_BATCH_PARTITION_COLUMN))
        unchanged_df = self._not_replaced(oldest_df, newer_df)
        if len(spans) <= _MAX_SEPARATE_FOLDER_READS:
            return unchanged_df.union(self._read(spans[1:]))
        middle_df = self._latest_versions(self._numbered(spans[1:-1]), newer_df)
        return unchanged_df.union(middle_df).union(self._read(spans[-1:]))

    def _numbered(self, spans: Sequence[_Span]) -> DataFrame:
        """Read all rows in the spans, tagging each with the last batch ID of its folder."""
        read_schema = StructType(list(self._schema)).add(
            _BATCH_PARTITION_COLUMN, StringType()
        )
        reader = self._root.spark.read.schema(read_schema).option(
            "basePath", self._root.path
        )
        df = reader.parquet(*(self._folder(span).path for span in spans))
        return df.withColumn(
            _BATCH_PARTITION_COLUMN,
            substring_index(_BATCH_PARTITION_COLUMN, "-", -1).cast("bigint"),
        )

    def _not_replaced(self, df: DataFrame, newer_df: DataFrame) -> DataFrame:
        in_range = key_range_predicate(df, newer_df, self._key)
        if in_range is None:
            return anti_join(df, newer_df, self._key)
        return df.where(~in_range).union(
            anti_join(df.where(in_range), newer_df, self._key)
        )

    def _latest_versions(
        self, versions: DataFrame, newer_df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        latest_batches = newer_df.groupBy(*self._key).agg(
            F.max(_BATCH_PARTITION_COLUMN).alias("_latest")
        )
        joined = balanced_join(versions, latest_batches, self._key, "left", like)
        return joined.where(
            f"_latest IS NULL OR _latest = {_BATCH_PARTITION_COLUMN}"
        ).select(*self._schema.names)
