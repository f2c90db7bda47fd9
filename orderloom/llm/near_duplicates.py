"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for each hash table. Here each document gets ``m`` half
keys, and every pair of them forms a table key (Andoni and Indyk, 2006), so ``m * (m - 1) / 2`` tables
need only about the square root of the usual number of minhashes. Documents that share a table key
are candidates.

Candidate pairs are never materialized as rows, since their number is quadratic in the group size.
Instead, documents are partitioned into bounded-size tiles that co-locate candidates. Each task
verifies a tile's candidates on their full shingle sets and returns the edges of a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.folders import Workspace
from orderloom.llm import arrays
from orderloom.llm.components import connected_components, with_component_ids
from orderloom.llm.corpus import deduplicate_by_id, select_deduplicated_texts
from orderloom.llm.sets import (
    validate_percent,
    parity_bitmaps,
    set_digests,
    meets_jaccard_threshold,
)

# A document's weight is its shingle count plus a fixed overhead, which also limits documents per tile.
TILE_WEIGHT = 2_000_000
_DOCUMENT_WEIGHT = 1000
_BITMAP_BITS = 4096


@dataclass(frozen=True)
class Similarity:
    """Settings for matching documents whose shingle sets have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A pair exactly at the threshold shares no table
    key with probability at most ``miss_rate``; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    hashes_per_half: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self):
        validate_percent(self.percent)

    @cached_property
    def halves(self) -> int:
        """Minimum number of half keys for a pair at the threshold to share two, within ``miss_rate``."""
        collision_prob = (self.percent / 100) ** self.hashes_per_half
        miss_probs = (
            (
                m,
                (1 - collision_prob) ** m
                + m * collision_prob * (1 - collision_prob) ** (m - 1),
            )
            for m in count(2)
        )
        return next(m for m, miss_prob in miss_probs if miss_prob <= self.miss_rate)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        content, offsets = arrays.flatten_bytes(texts)
        words = arrays.find_word_spans(content, offsets)
        hashes = arrays.SpanHasher(arrays.lower_ascii(content))(
            words.starts, words.ends
        )
        shingles, offsets = arrays.window_hashes(
            hashes, words.offsets, self.shingle_words
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = np.flatnonzero(
            arrays.changes(shingles, arrays.offsets_to_parent_indices(offsets))
        )
        return shingles[distinct], np.searchsorted(distinct, offsets)

    def half_keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of half keys per set, each seeded by its index so different halves never match."""
        non_empty = np.diff(offsets) > 0
        values = (shingles >> 32).astype(np.uint32)
        starts = offsets[:-1][non_empty]
        seeds = np.arange(1, self.halves * self.hashes_per_half + 1, dtype=np.uint64)
        multipliers = (arrays.mix64(seeds * arrays.GOLDEN_RATIO_64) | 1).astype(
            np.uint32
        )
        keys = np.tile(seeds[: self.halves] << 32, (len(non_empty), 1))
        for multiplier_row in multipliers.reshape(self.hashes_per_half, self.halves):
            minhashes = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multiplier_row
            ]
            keys[non_empty] = arrays.mix64(keys[non_empty] + np.column_stack(minhashes))
        return keys.view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    Documents with identical shingle sets are deduplicated first, so copies add no search cost. Texts
    are never truncated. A null or blank text matches nothing. Rows with a null id are dropped, and
    duplicate ids keep the lexicographically greatest text. Other columns are ignored.
    """
    docs = select_deduplicated_texts(docs)
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = workspace.store(_compute_sketches(docs, similarity))
        by_shingle_set = sketches.where("n_shingles > 0").groupBy(
            "digest", "n_shingles", "halves"
        )
        representatives = workspace.store(
            by_shingle_set.agg(F.min("doc_id").alias("doc_id"))
        )
        roots = _find_duplicate_components(
            docs, representatives, similarity, tile_weight, workspace
        )
        digest_roots = with_component_ids(
            representatives, roots, "doc_id", "root"
        ).select("digest", "root")
        non_empty_docs = sketches.where("n_shingles > 0").join(
            workspace.store(digest_roots), "digest"
        )
        empty_docs = sketches.where("n_shingles = 0").withColumn("root", col("doc_id"))
        groups = non_empty_docs.unionByName(empty_docs).selectExpr(
            "doc_id", "n_shingles", "root AS component_id", "doc_id = root AS kept"
        )
        return workspace.keep(groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Apply ``deduplicate_by_id``, then keep each group's lowest-id document with all its columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, similarity).where("NOT kept")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_batch_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            keys = similarity.half_keys(shingles, offsets).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": set_digests(shingles, offsets),
                    "halves": arrays.to_list_array(
                        keys, similarity.halves * np.arange(len(offsets))
                    ),
                }
            )

    return docs.mapInArrow(
        compute_batch_sketches,
        "doc_id long, n_shingles long, digest binary, halves array<long>",
    )


def _find_duplicate_components(
    docs: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    tile_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Compute the connected components of all verified candidate pairs in two passes.

    The first pass compares documents within each tile, replicating the lowest-id document of each of
    its buckets into the tile as a probe. This connects near-duplicate groups spanning any number of
    tiles. In the second pass, documents still outside a bucket's largest component probe the
    bucket's other tiles, so no candidate pair is missed.
    """
    members = _bucket_members(representatives, workspace)
    star_edges = workspace.store(
        members.where("doc_id != head").select("doc_id", "head").distinct()
    )
    tiles = _assign_tiles(
        connected_components(star_edges, workspace),
        representatives,
        tile_weight,
        workspace,
    )
    tiled_docs = workspace.store(docs.join(tiles, "doc_id"))

    def verify_candidates(probes: DataFrame, compare_within_tile: bool) -> DataFrame:
        tasks = _build_comparison_tasks(
            tiled_docs, probes, compare_within_tile, tile_weight, workspace
        )
        return tasks.groupBy("tile", "part").applyInArrow(
            lambda rows: _find_spanning_edges(rows, similarity), "node long, root long"
        )

    split_docs = tiles.where("is_split").select("doc_id", "tile")
    head_probes = star_edges.join(split_docs, "doc_id").select(
        col("head").alias("doc_id"), "tile"
    )
    roots = connected_components(
        verify_candidates(head_probes, compare_within_tile=True), workspace
    )
    if split_docs.isEmpty():
        return roots
    cross_tile_probes = _find_cross_tile_probes(
        members, with_component_ids(split_docs, roots, "doc_id", "root"), workspace
    )
    return connected_components(
        roots.union(verify_candidates(cross_tile_probes, compare_within_tile=False)),
        workspace,
    )


def _bucket_members(representatives: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of shared LSH buckets as ``bucket``, ``doc_id`` and the lowest id, ``head``.

    A table key can only be shared if both its half keys are, so most documents never generate one.
    """
    half_keys = representatives.select("doc_id", explode("halves").alias("half"))
    shared_half_keys = workspace.store(
        half_keys.groupBy("half").count().where("count > 1").select("half")
    )
    shared_by_doc = half_keys.join(shared_half_keys, "half", "left_semi").groupBy(
        "doc_id"
    )
    keys = (
        workspace.store(
            shared_by_doc.agg(sort_array(collect_list("half")).alias("halves"))
        )
        .selectExpr("doc_id", "halves", "posexplode(halves) AS (place, one)")
        .selectExpr(
            "doc_id", "one", "explode(slice(halves, place + 2, size(halves))) AS other"
        )
        .select("doc_id", xxhash64("one", "other").alias("bucket"))
    )
    bucket_stats = keys.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), F.count("*").alias("size")
    )
    return workspace.store(
        keys.join(
            workspace.store(bucket_stats.where("size > 1").drop("size")), "bucket"
        )
    )


def _assign_tiles(
    clusters: DataFrame,
    representatives: DataFrame,
    tile_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign each candidate to a ``tile``, splitting only clusters that exceed ``tile_weight``."""
    cluster_members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "doc_id", "cluster"
    )
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    weighted_docs = workspace.store(
        cluster_members.join(representatives.select("doc_id", weight), "doc_id")
    )
    num_tiles = lit(
        math.ceil((weighted_docs.agg(F.sum("weight")).first()[0] or 1) / tile_weight)
    )
    split_counts = workspace.store(
        weighted_docs.groupBy("cluster").agg(_num_splits(tile_weight))
    )
    tile = pmod(
        pmod(xxhash64("cluster"), num_tiles) + _split_index("cluster"), num_tiles
    ).alias("tile")
    docs_with_splits = weighted_docs.join(split_counts, "cluster")
    return workspace.store(
        docs_with_splits.select("doc_id", "weight", tile, expr("parts > 1 AS is_split"))
    )


def _find_cross_tile_probes(
    members: DataFrame, assignments: DataFrame, workspace: Workspace
) -> DataFrame:
    """Pair each document outside a bucket's largest component with all of that bucket's tiles."""
    members = workspace.store(members.join(assignments, "doc_id").drop("head"))
    component_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    largest_components = workspace.store(
        component_sizes.agg(F.max(struct("count", "root"))["root"].alias("root"))
    )
    disconnected_docs = members.join(
        largest_components, ["bucket", "root"], "left_anti"
    ).select("bucket", "doc_id")
    bucket_tiles = workspace.store(members.select("bucket", "tile").distinct())
    return disconnected_docs.join(bucket_tiles, "bucket").select("doc_id", "tile")


def _build_comparison_tasks(
    tiled_docs: DataFrame,
    probes: DataFrame,
    compare_within_tile: bool,
    tile_weight: int,
    workspace: Workspace,
) -> DataFrame:
    """Build each task's input: the documents of a ``tile`` and a bounded ``part`` of its probes.

    Rows flagged with ``seeks`` are compared with all other rows in their task.
    """
    source_docs = tiled_docs.select(
        "doc_id", col("tile").alias("home"), "weight", "text"
    )
    probe_docs = (
        workspace.store(probes.distinct())
        .join(source_docs, "doc_id")
        .where("tile != home")
    )
    split_counts = workspace.store(
        probe_docs.groupBy("tile").agg(_num_splits(tile_weight))
    )
    probe_rows = probe_docs.join(split_counts, "tile").withColumn(
        "part", _split_index("tile")
    )
    tile_rows = tiled_docs.join(
        split_counts, "tile", "left" if compare_within_tile else "inner"
    )
    tile_rows = tile_rows.withColumn(
        "part", expr("explode(sequence(0, coalesce(parts, 1) - 1))")
    )
    is_probe = lit(compare_within_tile) & (col("part") == 0)
    columns = ("tile", "part", "doc_id", "text")
    return tile_rows.select(*columns, is_probe.alias("seeks")).union(
        probe_rows.select(*columns, lit(True))
    )


def _num_splits(tile_weight: int) -> Column:
    return ceil(F.sum("weight") / tile_weight).alias("parts")


def _split_index(group_column: str) -> Column:
    return pmod(xxhash64(group_column, "doc_id"), col("parts"))


def _find_spanning_edges(rows: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify candidate pairs and return spanning edges, skipping pairs that are already connected."""
    rows = rows.sort_by([("seeks", "ascending"), ("doc_id", "ascending")])
    shingle_sets, half_keys, bitmaps = [], [], []
    for batch in arrays.split_text_batches(rows.to_batches()):
        shingles, offsets = similarity.shingle_sets(batch["text"])
        shingle_sets += np.split(shingles, offsets[1:-1])
        half_keys.append(similarity.half_keys(shingles, offsets))
        bitmaps.append(parity_bitmaps(shingles, offsets, _BITMAP_BITS))
    half_keys = np.concatenate(half_keys).T.copy()
    bitmaps = np.concatenate(bitmaps)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    component_ids = np.arange(len(shingle_sets))
    edges = []

    for probe in np.flatnonzero(rows["seeks"].to_numpy()):
        shares_bucket = (half_keys[:, :probe] == half_keys[:, probe, None]).sum(
            axis=0, dtype=np.int16
        ) >= 2
        candidates = np.flatnonzero(
            shares_bucket & (component_ids[:probe] != component_ids[probe])
        )
        total_sizes = sizes[candidates] + sizes[probe]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=np.int64
        )
        for candidate in candidates[
            meets_jaccard_threshold(
                (total_sizes - hamming_distances) // 2, total_sizes, similarity.percent
            )
        ]:
            if component_ids[candidate] == component_ids[probe]:
                continue
            overlap = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if meets_jaccard_threshold(
                overlap, sizes[probe] + sizes[candidate], similarity.percent
            ):
                component_ids[component_ids == component_ids[probe]] = component_ids[
                    candidate
                ]
                edges.append((probe, candidate))
    nodes, roots = rows["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"node": nodes, "root": roots})
