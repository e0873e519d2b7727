"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with the same words collapse into one node. Nodes that match in a band share a bucket
and become candidates. Only the connected components of the similarity graph are needed, so the
pairs in a bucket are never fully enumerated:

1. Compare each member with the bucket's pivot, the node with the smallest id. This takes linear
   time and resolves all two-member buckets and tight clusters of duplicates of any size.
2. If a bucket's other members still span several components, compare those outside the largest
   with the members of other components. These buckets are partitioned into tiles of bounded
   size, and each tile emits only edges that merge two components.

Bucket size is not capped, so the components match those from comparing every candidate pair. All
steps are materialized in the shared scratch directory, and joins read the materialized tables so
that skewed keys can be split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import make_batch_udf
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import (
    column,
    filter_kept_rows,
    materialize_lookup,
    text_hash,
    text_or_empty,
)
from tallyhouse.llm.minhash import (
    SKETCH,
    SimilarityTest,
    shingle_set,
    signature_matrix,
    sketch_texts,
)
from tallyhouse.sources.scratch import Materializer, materialize, temporary_tables

THRESHOLD = 0.8
SHINGLE_WORDS = 5
MISS_PROBABILITY = 1e-5
# Target weight for each side of a tile. A member's weight is its shingle count plus a constant.
TILE_WEIGHT = 500_000
_MEMBER_WEIGHT = 100
_BAND_BITS = 8


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each input row.

    Two documents share an edge if the Jaccard similarity of their full-text shingle sets is at
    least `threshold`. `component_id` is the smallest id in the connected component, and that
    document is kept. Every edge is verified exactly; see `SimilarityTest` for the false negative
    rate.

    Null texts and texts with no words match nothing. Rows with a null id also match nothing and
    are kept. Rows with duplicate ids are each evaluated on their own text. Other columns are
    ignored, and empty input produces empty output.
    """
    test = SimilarityTest(threshold, miss_probability, shingle_words)
    decisions = _dedup_decisions(docs, test, id_col, text_col)
    return decisions.select(
        col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns. Duplicate rows appear once."""
    test = SimilarityTest(threshold, miss_probability, shingle_words)
    return filter_kept_rows(
        docs, _dedup_decisions(docs, test, id_col, text_col), id_col, text_col
    )


def _dedup_decisions(
    docs: DataFrame, test: SimilarityTest, id_col: str, text_col: str
) -> DataFrame:
    rows = docs.select(
        column(id_col).alias("id"),
        text_hash(text_col).alias("text_hash"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return sketch_texts(texts.to_pylist(), test.width)

    sketched = rows.withColumn(
        "sketch", make_batch_udf(lambda: sketch_batch, SKETCH)(col("text"))
    )
    sketches = materialize(sketched.select("id", "text_hash", "sketch.*"), "sketches")
    max_files = max(
        len(sketches.inputFiles()), docs.sparkSession.sparkContext.defaultParallelism
    )
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    by_digest = sketches.where(is_eligible).groupBy("digest", "n_shingles", "signature")
    representatives = by_digest.agg(
        F.min("id").alias("id"), min_by("text_hash", "id").alias("text_hash")
    )
    # Ids may not be unique, so assign surrogate node ids and materialize them to keep them stable.
    with_node_ids = representatives.withColumn("node", monotonically_increasing_id())
    nodes = _with_file_limit(materialize, max_files)(with_node_ids, "nodes")

    with temporary_tables(docs.sparkSession) as store:
        components = _components(nodes, rows, test, _with_file_limit(store, max_files))
    component_ids = _assign_component_ids(
        nodes, components, _with_file_limit(materialize, max_files)
    )
    singletons = sketches.where(~is_eligible).withColumn("component_id", col("id"))
    decisions = (
        sketches.where(is_eligible)
        .join(component_ids, "digest")
        .unionByName(singletons)
    )
    return decisions.withColumn("kept", col("id").eqNullSafe(col("component_id")))


def _with_file_limit(store: Materializer, max_files: int) -> Materializer:
    """Wrap `store` to cap its file count, as derived tables need no more files than the corpus."""
    return lambda rows, purpose: store(rows.coalesce(max_files), purpose)


def _assign_component_ids(
    nodes: DataFrame, components: DataFrame, store: Materializer
) -> DataFrame:
    """Map each node's `digest` to a `component_id`, the smallest id in its component."""
    labelled = nodes.join(components, "node", "left").select(
        "digest", "id", coalesce("smallest", "node").alias("component")
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("id").alias("least"), F.count("*").alias("n")
    )
    min_ids = store(component_stats.where("n > 1").drop("n"), "component-ids")
    with_min_ids = labelled.join(min_ids, "component", "left")
    return with_min_ids.select("digest", coalesce("least", "id").alias("component_id"))


def _components(
    nodes: DataFrame, rows: DataFrame, test: SimilarityTest, store: Materializer
) -> DataFrame:
    members = store(_bucket_members(nodes, test, store), "bucket-members")
    candidate_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node", "left_semi").select(
        "id", "text_hash", "node"
    )
    candidate_rows = rows.join(
        materialize_lookup(candidate_keys, "candidate-rows", store), ["id", "text_hash"]
    )
    texts = candidate_rows.select("node", "text").distinct()
    sketches = nodes.select("node", "n_shingles", "signature")
    candidates = store(texts.join(sketches, "node"), "candidates")

    initial_components = connected_components(_pivot_links(members, candidates, test))
    tiles = _unsettled_tiles(members, candidates, initial_components, store)
    merged = connected_components(_tile_edges(tiles, candidates, test))
    relabelled = initial_components.join(
        merged.toDF("smallest", "smaller"), "smallest", "left"
    )
    return merged.union(relabelled.select("node", coalesce("smaller", "smallest")))


def _bucket_members(
    nodes: DataFrame, test: SimilarityTest, store: Materializer
) -> DataFrame:
    """Return each LSH bucket's nodes except its `pivot`. A bucket id's low bits encode its band."""

    def bucket_id(band: Column) -> Column:
        band_slice = substring(
            "signature", band * test.band_size + 1, lit(test.band_size)
        )
        return shiftleft(xxhash64(band_slice), _BAND_BITS).bitwiseOR(band)

    bands = nodes.withColumn("band", explode(sequence(lit(0), lit(test.bands - 1))))
    bucketed = bands.select("node", "id", bucket_id(col("band")).alias("bucket"))
    pivot = min_by("node", "id").alias("pivot")
    size = F.count("*").alias("size")
    shared_buckets = store(
        bucketed.groupBy("bucket").agg(pivot, size).where("size > 1"), "buckets"
    )
    return bucketed.drop("id").join(shared_buckets, "bucket").where("node != pivot")


def _pivot_links(
    members: DataFrame, candidates: DataFrame, test: SimilarityTest
) -> DataFrame:
    """Find member-to-pivot edges (step 1). Texts are joined only after pruning on signatures."""

    def join_pair_values(pairs: DataFrame, col_name: str) -> DataFrame:
        values = candidates.select("node", col_name)
        joined = pairs.join(values.toDF("node", "own"), "node")
        return joined.join(values.toDF("pivot", "other"), "pivot")

    def prune_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = test.survivors(
                signature_matrix(batch["own"]), signature_matrix(batch["other"])
            )
            yield batch.select(["node", "pivot"]).take(indices)

    def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["own"], batch["other"])
            is_similar = [
                test.similar(left.as_py(), right.as_py()) for left, right in text_pairs
            ]
            yield batch.select(["node", "pivot"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pairs = members.select("node", "pivot").distinct()
    remaining_pairs = join_pair_values(pairs, "signature").mapInArrow(
        prune_pairs, pairs.schema
    )
    return join_pair_values(remaining_pairs, "text").mapInArrow(
        verify_pairs, pairs.schema
    )


def _unsettled_tiles(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Return the members of each tile for step 2, with their `component` from step 1.

    Each bucket gets a grid of tiles. Members outside its largest component are hashed to grid
    rows as a `probe`, and all members are hashed to grid columns as a `partner`. Each probe is
    therefore paired with every other member exactly once.
    """
    labels = candidates.join(components, "node", "left").select(
        "node",
        coalesce("smallest", "node").alias("component"),
        (col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
    )
    non_pivots = members.where("size > 2").select("bucket", "node")
    labelled = store(non_pivots.join(labels, "node"), "labelled-members")
    component_weights = labelled.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / TILE_WEIGHT).alias("height"),
        ceil(F.sum("weight") / TILE_WEIGHT).alias("width"),
    )
    unresolved = labelled.join(store(grids.where("height > 0"), "grids"), "bucket")

    height, width = col("height"), col("width")
    grid_row = when(col("component") != col("largest"), pmod(F.hash("node"), height))
    grid_col = pmod(xxhash64("node"), width)
    col_tiles = sequence(grid_col, height * width - 1, width)
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    tiles = unresolved.withColumn(
        "tile", explode(coalesce(array_union(col_tiles, row_tiles), col_tiles))
    )
    return tiles.select(
        "bucket",
        "tile",
        "node",
        "component",
        grid_row.eqNullSafe(expr("tile div width")).alias("probe"),
        (grid_col == col("tile") % width).alias("partner"),
    )


def _tile_edges(
    tiles: DataFrame, candidates: DataFrame, test: SimilarityTest
) -> DataFrame:
    """Find edges between components (step 2). Texts are joined only after pruning on signatures."""

    def prune_tile(tile: pa.Table) -> pa.Table:
        keep_mask = np.zeros(len(tile), bool)
        for probe, partners in _Tile(tile, test).survivors():
            keep_mask[probe] = keep_mask[partners] = True
        return tile.filter(keep_mask)

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_Tile(tile, test).links()), np.int64).reshape(-1, 2)
        return pa.table(
            [tile["component"].take(indices) for indices in edges.T],
            ["node", "component"],
        )

    with_signatures = tiles.join(candidates.select("node", "signature"), "node")
    pruned_tiles = with_signatures.groupBy("bucket", "tile").applyInArrow(
        prune_tile, with_signatures.schema
    )
    texts_by_tile = pruned_tiles.join(
        candidates.select("node", "text"), "node"
    ).groupBy("bucket", "tile")
    return texts_by_tile.applyInArrow(
        verify_tile, tiles.select("node", "component").schema
    )


class _Tile:
    """A subset of a bucket's members. Shingles are lazily encoded as integer ids."""

    def __init__(self, rows: pa.Table, test: SimilarityTest):
        self.rows, self.test = rows, test
        self._labels = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        self._numbers: dict[bytes, int] = defaultdict(partial(next, count()))
        self._sets: dict[int, np.ndarray] = {}

    def survivors(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row indices of each probe and its unpruned partners in other components.

        A pair is handled only in its first matching band, to avoid verifying it once per band.
        """
        band = self.rows["bucket"][0].as_py() % (1 << _BAND_BITS)
        labels = self._labels
        signatures = signature_matrix(self.rows["signature"])
        partners = np.flatnonzero(self.rows["partner"].to_numpy())
        for probe in np.flatnonzero(self.rows["probe"].to_numpy()):
            signature = signatures[probe]
            candidates = partners[labels[partners] != labels[probe]]
            remaining = candidates[
                self.test.survivors(signature, signatures[candidates])
            ]
            remaining = remaining[
                self.test.first_shared_band(signature, signatures[remaining]) == band
            ]
            if len(remaining):
                yield probe, remaining

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield the row indices of each similar (probe, partner) pair that merges two components."""
        labels = self._labels
        for probe, partners in self.survivors():
            for partner in self._similar(probe, partners):
                if labels[partner] != labels[probe]:
                    labels[labels == labels[partner]] = labels[probe]
                    yield probe, partner

    def _similar(self, probe: int, partners: np.ndarray) -> np.ndarray:
        probe_set = self._shingles(probe)
        partner_sets = [self._shingles(partner) for partner in partners]
        sizes = np.array([len(shingles) for shingles in partner_sets])
        in_probe = np.zeros(len(self._numbers), bool)
        in_probe[probe_set] = True
        overlaps = np.add.reduceat(
            in_probe[np.concatenate(partner_sets)], np.cumsum(sizes) - sizes, dtype=int
        )
        return partners[self.test.reached(overlaps, len(probe_set), sizes)]

    def _shingles(self, row_index: int) -> np.ndarray:
        if row_index not in self._sets:
            shingles = shingle_set(
                self.rows["text"][row_index].as_py(), self.test.width
            )
            self._sets[row_index] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.int64
            )
        return self._sets[row_index]
