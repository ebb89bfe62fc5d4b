"""Group near-duplicates using SuperMinHash LSH banding, exact verification and union-find.

Documents with identical shingle sets are collapsed into one node. Nodes that share a band fall in the same bucket.
Each bucket is fully resolved, regardless of its size, without enumerating all its pairs:

1. Compare every member with the bucket's hub, the member with the smallest id. This connects almost every true group.
2. In buckets that still contain multiple components, prune members that cannot reach the similarity threshold
   because too many of their shingles occur in no other member of those buckets.
3. Compare the members outside the bucket's largest component with all members, in tiles of bounded size.

Comparisons use the full shingle sets, and each task returns only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm import superminhash
from ledgercast.llm.arrays import make_struct
from ledgercast.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    map_texts,
    make_struct_array,
    rebatch_by_key,
)
from ledgercast.llm.components import EDGE_SCHEMA, connected_components, union_find
from ledgercast.llm.frames import (
    join_results,
    broadcast_if_small,
    identity,
    materialize,
    unique_name,
    text_or_empty,
    expand_struct,
)

# Shingles per unit of document weight. Blocks are sized by weight so that long documents cannot exhaust a task's memory.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    The number of bands, each of ``band_rows`` rows, is chosen for a false negative rate of ``miss_rate`` at the threshold.
    ``block`` roughly limits the documents on each side of a tile; it does not affect which buckets are resolved.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    block: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                "The similarity must lie above 0 and at most at 100 percent."
            )

    @property
    def n_bands(self) -> int:
        return superminhash.count_bands(
            self.percent / 100, self.band_rows, self.miss_rate
        )

    def sets(self, texts: pa.Array) -> Ragged:
        return superminhash.shingle_sets(texts, self.shingle_words)

    def sign(self, texts: pa.Array) -> pa.Array:
        shingle_sets = self.sets(texts)
        signatures = superminhash.signatures(
            shingle_sets, self.n_bands * self.band_rows
        )
        return make_struct_array(
            n_shingles=shingle_sets.lengths,
            digest=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            bands=superminhash.band_keys(signatures, self.band_rows).to_lists(),
        )

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the left and right documents in each tile, and merge the components of matching pairs."""
        for batch in rebatch_by_key(batches, "tile", "text", CHUNK_BYTES):
            shingle_sets = self.sets(batch["text"])
            components = batch["component"].to_numpy()
            is_left, is_right = (
                batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
            )
            sizes = shingle_sets.lengths
            matched_pairs = [np.empty((2, 0), np.int64)]
            for tile in np.split(
                np.arange(len(batch)),
                np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1,
            ):
                left = tile[is_left[tile]]
                right = tile[is_right[tile]]
                if len(left) and len(right):
                    overlap = superminhash.intersection_sizes(
                        shingle_sets.take(left), shingle_sets.take(right)
                    )
                    left_idx, right_idx = np.nonzero(
                        100 * overlap
                        >= self.percent * (sizes[left, None] + sizes[right] - overlap)
                    )
                    matched_pairs.append(np.stack([left[left_idx], right[right_idx]]))
            yield union_find(*components[np.concatenate(matched_pairs, axis=1)])


def group_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Null, empty and blank texts have no shingles and never match. Rows with null or duplicate ids are compared
    like any other, so several groups may have the same ``component_id``. Each group keeps the row with the
    smallest id, with nulls last and ties broken by the smallest text hash.
    """
    return _build_groups(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` marks as ``kept``, with all their original columns."""
    duplicate_col = unique_name()
    has_duplicates = (F.count_if(F.col("n_shingles") > 0) > 1).alias(duplicate_col)
    retained_keys = (
        _build_groups(docs, settings)
        .groupBy("key")
        .agg(F.max("kept").alias("kept"), has_duplicates)
    )
    retained_keys = materialize(retained_keys.filter("kept").drop("kept"), "kept-ids")

    def select_docs(keys: DataFrame) -> DataFrame:
        return join_results(
            docs, broadcast_if_small(keys), {"key": _document_key()}, "inner"
        ).drop(duplicate_col)

    unique_docs = select_docs(retained_keys.filter(~F.col(duplicate_col)))
    duplicate_keys = retained_keys.filter(F.col(duplicate_col))
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(
            select_docs(duplicate_keys).dropDuplicates(["doc_id", "text"])
        )
    )


def _document_key() -> Column:
    return make_struct(**identity(text_or_empty()))


def _build_groups(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _document_key().alias("key"),
        "text",
    )
    nodes = _assign_nodes(texts, settings)
    members = _bucket_members(nodes)
    candidate_ids = materialize(
        nodes.join(members.select("id").distinct(), "id").select("id", "key"),
        "candidate-ids",
    )
    texts = texts.join(broadcast_if_small(candidate_ids), "key")
    texts = materialize(texts.select("id", "text").distinct(), "candidate-texts")

    non_hubs = members.filter("id != hub")
    forest = connected_components(
        _find_edges(_hub_tiles(non_hubs, settings), texts, settings)
    )
    unresolved = _filter_multi_component_buckets(
        _with_component(non_hubs, "id", forest).select(
            "bucket", "id", "weight", "component"
        )
    )
    if not unresolved.isEmpty():
        matchable = unresolved.join(
            _find_unmatchable_docs(texts.join(unresolved, "id", "left_semi"), settings),
            "id",
            "left_anti",
        )
        new_edges = materialize(
            _find_edges(
                _block_tiles(materialize(matchable, "hopeful"), settings),
                texts,
                settings,
            ),
            "links",
        )
        if not new_edges.isEmpty():
            forest = connected_components(forest.union(new_edges))

    components = materialize(
        _with_component(nodes, "node", forest).select(
            "id", "doc_id", "key", "n_shingles", "component"
        ),
        "components",
    )
    representatives = materialize(
        components.groupBy("component").agg(
            F.min(F.struct("key", "id", "doc_id")).alias("leader")
        ),
        "leaders",
    )
    result_exprs = ["leader.doc_id AS component_id", "id = leader.id AS kept"]
    return components.join(representatives, "component").selectExpr(
        "key", "doc_id", "n_shingles", *result_exprs
    )


def _assign_nodes(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Assign each row a unique ``id`` and a ``node``, the smallest id among rows with the same shingle set.

    Only the row with that smallest id keeps its ``bands``.
    """
    signature = map_texts(
        texts,
        settings.sign,
        "n_shingles bigint, digest binary, bands array<bigint>",
        1 << 18,
    )
    # The generated ids depend on the partitioning, so materialize them before use.
    signatures = (
        expand_struct(texts, signature)
        .drop("text")
        .withColumn("id", F.monotonically_increasing_id())
    )
    signatures = materialize(signatures, "signatures")
    # A materialized aggregate is a plain scan in the join, so Spark can split the skewed partition of a large group.
    first_ids = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("first")),
        "first-copies",
    )
    node_exprs = [
        "id",
        "doc_id",
        "key",
        "n_shingles",
        "coalesce(first, id) AS node",
        "if(first = id, bands, NULL) AS bands",
    ]
    return materialize(
        signatures.join(first_ids, "digest", "left").selectExpr(*node_exprs), "nodes"
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and bucket, excluding singleton buckets."""
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("weight")
    entries = nodes.select("id", weight, F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.sum("weight").alias("load"), F.count("*").alias("n")
    )
    return materialize(
        entries.join(
            materialize(buckets.filter("n > 1").drop("n"), "buckets"), "bucket"
        ),
        "bucket-members",
    )


def _with_component(df: DataFrame, node_col: str, forest: DataFrame) -> DataFrame:
    return df.join(
        forest.withColumnRenamed("node", node_col), node_col, "left"
    ).withColumn("component", F.coalesce("root", node_col))


def _find_edges(
    tiles: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    return (
        tiles.join(texts, "id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(settings.link, EDGE_SCHEMA)
    )


def _hub_tiles(non_hubs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build tiles with a hub on the left and a deduplicated subset of its buckets' members on the right."""
    n_tiles = F.ceil(F.max("load") * settings.n_bands / settings.block)
    pairs = non_hubs.groupBy("hub", "id").agg(n_tiles.alias("n_tiles"))
    tile = F.xxhash64("hub", F.pmod(F.xxhash64("id"), "n_tiles")).alias("tile")
    endpoints = pairs.select(
        tile, F.posexplode(F.array("hub", "id")).alias("side", "id")
    ).distinct()
    return endpoints.selectExpr(
        "tile", "id", "id AS component", "side = 0 AS left", "side = 1 AS right"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return materialize(
        members.join(
            materialize(unresolved_buckets, "mixed-buckets"), "bucket", "left_semi"
        ),
        "unsettled",
    )


def _find_unmatchable_docs(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the ids of documents that cannot reach the threshold because too many of their shingles occur nowhere else."""
    shingle_sets = map_texts(
        texts, lambda chunk: settings.sets(chunk).to_lists(), "array<bigint>"
    )
    shingles = texts.select("id", shingle_sets.alias("set")).select(
        "id", F.size("set").alias("size"), F.explode("set").alias("shingle")
    )
    doc_freqs = shingles.groupBy("shingle").agg(
        F.count("*").alias("n"), F.max("id").alias("id"), F.max("size").alias("size")
    )
    unshared_counts = doc_freqs.filter("n = 1").groupBy("id", "size").count()
    return unshared_counts.filter(
        100 * F.col("count") > (100 - settings.percent) * F.col("size").cast("bigint")
    ).select("id")


def _block_tiles(members: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("load")
    )
    layout = component_weights.groupBy("bucket").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(F.max("load") / settings.block).alias("n_inner"),
        F.ceil((F.sum("load") - F.max("load")) / settings.block).alias("n_outer"),
    )
    block_assignments = members.join(
        materialize(layout.filter("n_outer > 0"), "bucket-layout"), "bucket"
    ).selectExpr(
        "*",
        "if(component = largest, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer)) AS block",
        "explode(sequence(0, n_outer + if(component = largest, 0, n_inner) - 1)) AS partner",
    )
    tile_member = F.expr(
        "struct(id, component, block <= partner AS left, block >= partner AS right)"
    )
    # Group by a hash: with bucket as a key, Spark would reuse the join's partitioning and build a bucket's tiles in one task.
    tiles = block_assignments.groupBy(
        F.xxhash64(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        )
    )
    # Deduplicate tiles, since the same documents often share many bands.
    unique_tiles = (
        tiles.agg(F.sort_array(F.collect_list(tile_member)).alias("seats"))
        .select("seats")
        .distinct()
    )
    return unique_tiles.filter(F.size("seats") > 1).select(
        F.xxhash64("seats").alias("tile"), F.inline("seats")
    )
