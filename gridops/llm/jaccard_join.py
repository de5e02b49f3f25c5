"""Exact Jaccard similarity self-join on word shingles, and the connected components of the similar pairs.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size forms a single shingle. Null texts and texts without words match nothing.

Identical shingle sets are deduplicated first. Sets that share a prefix token form a block, and blocks are split
into tiles of bounded size. A signature tree per tile prunes pairs, and the remaining candidates are verified
against their texts.

Connected components do not need every edge. A first pass verifies only each set's best candidates, which connects
most of a near-duplicate cluster in linear time. A second pass then verifies every candidate pair that is not
yet connected, so no edge between two components is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.llm.batches import (
    CHUNK_BYTES,
    with_arrow_columns,
    as_bytes,
    chunk_slices,
    map_batches,
    run_starts,
    broadcast_with_code,
    text_chunks,
    text_key,
)
from gridops.llm.shingles import SKETCH_SLOTS, SUMMARY_SCHEMA, Similarity
from gridops.llm.signature_tree import iter_candidate_pairs
from gridops.operators.components import connected_components
from gridops.operators.skew import join_dimension, join_sparse_dimension, skew_join
from gridops.session import checkpoint, shuffle_partitions

_BLOCKS_PER_FAMILY = 32
# A large block is split into pieces of four kinds: host (0) and probe-only (1) sets outside its largest label, and
# host (2) and probe-only (3) sets inside it. Entry i lists the kinds >= i that kind i must be compared with.
_KINDS_MET = ([0, 1, 2, 3], [2], [], [])


class JaccardJoin:
    """Similarity self-join over `docs` (`doc_id`, `text`). The constructor builds an index that all methods reuse.

    Rows are identified by position rather than by id, so repeated rows are treated like any other duplicates, and
    rows with equal or null ids match only if their texts do. A very long text is shingled whole and needs
    about 15 times its size in memory.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_size: int = 256,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )
        self._docs, self._tile_size = docs, tile_size
        self._similarity = Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._texts = docs.select("doc_id", "text", text_key())
        self._summaries = self._summarise()
        self._rows = _with_set_ids(self._summaries)
        self._sets = self._rows.filter(
            (F.col("set_id") == F.col("number")) & (F.col("n_shingles") > 0)
        )
        self._members = self._block_members()

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its component, if any)."""
        return self._grouped().select(
            "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate `docs`, keeping one unchanged row per component: one with the smallest id, nulls last."""
        duplicates = (
            self._grouped()
            .filter("group_size > 1")
            .select("text_key", "first")
            .distinct()
        )
        packed = self._docs.select(F.struct("*").alias("row"), "doc_id", text_key())
        joined = join_sparse_dimension(
            packed,
            checkpoint(duplicates),
            "text_key",
            "doc_id",
            "left",
            self._summaries,
        )
        canonical_rows = joined.filter(
            F.col("first") == _canonical_sort_key()
        ).dropDuplicates(["text_key"])
        return (
            joined.filter(F.col("first").isNull())
            .unionByName(canonical_rows)
            .select("row.*")
        )

    def membership(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `set_id`. Rows with equal, non-empty sets share a `set_id`."""
        return self._rows.select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return every pair of distinct, similar sets (`a` < `b`) with its intersection and union sizes."""
        return self._verified(
            self._unconnected_pairs(self._members.withColumn("label", F.col("set_id")))
        )

    def _summarise(self) -> DataFrame:
        similarity = self._similarity
        frequency_sketch = broadcast_with_code(
            self._docs.sparkSession, self._commonness()
        )
        rows = with_arrow_columns(
            self._texts,
            lambda texts: similarity.summaries(texts, frequency_sketch.value),
            SUMMARY_SCHEMA,
        )
        return checkpoint(
            rows.drop("text").withColumn("number", F.monotonically_increasing_id())
        )

    def _commonness(self) -> np.ndarray:
        """Build a fixed-size sketch of how often each shingle repeats within batches of texts, on a log2 scale."""
        similarity = self._similarity

        def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            return (
                similarity.repeats(chunk["text"])
                for chunk in chain.from_iterable(map(text_chunks, batches))
            )

        by_slot = map_batches(
            self._texts.select("text"), count_repeats, "slot int, sets long"
        ).groupBy("slot")
        slots, log_counts = (
            by_slot.agg(F.log2(F.sum("sets")).cast("byte")).toArrow().columns
        )
        sketch = np.zeros(SKETCH_SLOTS, np.uint8)
        sketch[slots.to_numpy()] = log_counts.to_numpy()
        return sketch

    def _block_members(self) -> DataFrame:
        """Return the sets in each block. Most sets share only a few tokens by chance, too few to match, and are dropped.

        Blocks with the same minimum set id tend to share their other sets too, so they are co-partitioned as a `family`.
        """
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        postings = self._sets.select(
            "set_id",
            "n_shingles",
            "needed",
            F.posexplode("prefix").alias("place", "token"),
        )
        token_weights = checkpoint(
            _group_shared_tokens(postings).select("token", "tokens")
        )
        # Positional filter: a pair only has to be found at its first common token, and has no overlap before it.
        postings = checkpoint(
            join_dimension(postings, token_weights, "token", "set_id", "inner")
            .withColumn("in_common", F.sum("tokens").over(Window.partitionBy("set_id")))
            .withColumn("most_shared", F.col("n_shingles") - F.col("place"))
            .filter(
                f"in_common >= needed AND most_shared * {denominator} >= n_shingles * {numerator}"
            )
            .select("token", "set_id", "n_shingles", "most_shared")
        )
        block_rank = F.row_number().over(Window.partitionBy("least").orderBy("token"))
        family = F.xxhash64("least", F.ceil(block_rank / _BLOCKS_PER_FAMILY)).alias(
            "family"
        )
        blocks = checkpoint(
            _group_shared_tokens(postings).select("token", "members", family)
        )
        return join_dimension(postings, blocks, "token", "set_id", "inner")

    def _grouped(self) -> DataFrame:
        """Return each row with its component's size (`group_size`) and canonical row key (`first`)."""
        initial_edges = self._verified(self._promising_pairs())
        nodes = checkpoint(connected_components(initial_edges).toDF("set_id", "label"))
        remaining_edges = self._verified(
            self._unconnected_pairs(_with_labels(self._members, nodes, "token"))
        )
        if not remaining_edges.isEmpty():
            nodes = checkpoint(
                connected_components(initial_edges.union(remaining_edges)).toDF(
                    "set_id", "label"
                )
            )
        rows = checkpoint(
            _with_labels(
                self._rows.select("doc_id", "text_key", "n_shingles", "set_id"),
                nodes,
                "doc_id",
            )
        )
        groups = rows.groupBy("label").agg(
            F.min(_canonical_sort_key()).alias("first"), _count_as("group_size")
        )
        grouped = join_dimension(
            rows, checkpoint(groups.filter("group_size > 1")), "label", "doc_id"
        )
        return grouped.withColumn(
            "first", F.coalesce("first", _canonical_sort_key())
        ).fillna({"group_size": 1})

    def _promising_pairs(self) -> DataFrame:
        """Pair each set with its best lower-id and higher-id candidates. Each token hashes a cluster into different tiles."""
        piece = self._piece(F.ceil(F.col("members") / self._tile_size))
        tiled = self._members.withColumns(
            {"pieces": F.array(piece), "label": F.col("set_id")}
        )
        candidates = self._sweep(tiled, only_best=True).groupBy(
            "a", F.col("a") < F.col("b")
        )
        best = candidates.agg(
            F.max(F.struct("bound", "b", "bundle")).alias("best")
        ).select("a", "best.*")
        return best.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "bundle"
        )

    def _unconnected_pairs(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs with different labels. Sets are only routed to tiles that their piece's bounds allow.

        A set is a *host* in a block if it could match a set of its own size there, which always holds for the smaller
        of two similar sets. The other sets are *probe-only* and need not be compared with each other. Neither do the
        sets in the block's largest label. A large block is split into pieces that each hold one kind of set.
        """
        is_host = self._may_be_similar(
            F.col("most_shared"), F.col("n_shingles"), F.col("n_shingles")
        )
        label_stats = members.groupBy("token", "label").agg(
            _count_as("size"), F.count_if(is_host).alias("hosts")
        )
        largest_label = F.max(F.struct("size", "label", "hosts")).alias("largest")
        block_stats = label_stats.groupBy("token").agg(
            largest_label, F.sum("hosts").alias("hosts"), _count_as("labels")
        )
        members = join_dimension(
            members,
            checkpoint(block_stats.filter("labels > 1 AND hosts > 0")),
            "token",
            "set_id",
            "inner",
        )

        is_large = F.col("members") > 2 * self._tile_size
        kind = 2 * (F.col("label") == F.col("largest.label")).cast("int") + (
            ~is_host
        ).cast("int")
        kind_sizes = F.expr("""array(
            hosts - largest.hosts, members - largest.size - hosts + largest.hosts,
            largest.hosts, largest.size - largest.hosts)""")
        piece = kind + len(_KINDS_MET) * self._piece(
            F.ceil(kind_sizes[kind] / self._tile_size)
        )
        members = members.withColumn("piece", F.when(is_large, piece).otherwise(0))
        routes = checkpoint(self._tiles_of_pieces(members.filter(is_large)))
        tiled = members.filter(~is_large).withColumn("pieces", F.array("piece"))
        if not routes.isEmpty():
            large_block_members = members.filter(is_large)
            routed = skew_join(
                large_block_members,
                routes,
                ["token", "piece"],
                "set_id",
                partners=self._tile_size,
            )
            tiled = tiled.unionByName(routed.withColumnRenamed("pair", "pieces"))
        return self._sweep(tiled, only_best=False)

    def _tiles_of_pieces(self, members: DataFrame) -> DataFrame:
        """Return, per `token` and `piece`, each `pair` of pieces whose tree-root bounds do not rule out a match."""
        root = F.struct(
            "piece",
            F.max("most_shared").alias("most_shared"),
            F.min("n_shingles").alias("least_size"),
        )
        kind = (F.col("piece") % len(_KINDS_MET)).cast("int")
        roots = (
            members.groupBy("token", "piece")
            .agg(root.alias("a"))
            .withColumn("kind", kind)
        )
        kinds_to_compare = F.array(
            *(F.lit(kinds).cast("array<int>") for kinds in _KINDS_MET)
        )
        left = roots.withColumn("kind", F.explode(kinds_to_compare[F.col("kind")]))
        right = roots.select("token", "kind", F.col("a").alias("b"))
        max_overlap = F.least("a.most_shared", "b.most_shared")
        return (
            skew_join(left, right, ["token", "kind"], "piece", partners=self._tile_size)
            .filter((kind != F.col("kind")) | (F.col("a.piece") <= F.col("b.piece")))
            .filter(
                self._may_be_similar(
                    max_overlap, F.col("a.least_size"), F.col("b.least_size")
                )
            )
            .select("token", F.array("a.piece", "b.piece").alias("pair"))
            .withColumn("piece", F.explode(F.array_distinct("pair")))
        )

    def _may_be_similar(
        self, overlap: Column, size: Column, other_size: Column
    ) -> Column:
        numerator, denominator = self._similarity.threshold.as_integer_ratio()
        return overlap * denominator >= (size + other_size - overlap) * numerator

    @staticmethod
    def _piece(num_pieces: Column) -> Column:
        return F.pmod(F.xxhash64("token", "set_id"), num_pieces)

    def _sweep(self, tiled: DataFrame, only_best: bool) -> DataFrame:
        """Return the pairs (`a`, `b`) not pruned by the signature trees, with an upper `bound` on their similarity.

        A tile consists of some `pieces` of a block. Tiles with the same family and pieces form a `bundle`, and each
        set is shuffled to a bundle only once.
        """
        threshold = self._similarity.threshold
        tile_entry = F.struct(
            F.xxhash64("token", "pieces").alias("tile"), "most_shared"
        )
        by_bundle = tiled.groupBy(
            F.xxhash64("family", "pieces").alias("bundle"), "set_id", "label"
        )
        assignments = checkpoint(
            by_bundle.agg(F.collect_list(tile_entry).alias("places"))
        )
        signatures = self._sets.select("set_id", "n_shingles", "bitmap")
        signatures = join_dimension(
            signatures,
            assignments.select("set_id").distinct(),
            "set_id",
            "set_id",
            "inner",
        )
        schema = "a long, b long, bound double, bundle long"
        return _map_bundles(
            assignments,
            signatures,
            lambda batch: _find_candidate_pairs(batch, threshold, only_best),
            schema,
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` that meet the threshold. Verifying per bundle shuffles a text once for many comparisons."""
        similarity = self._similarity
        assignments = checkpoint(
            pairs.groupBy("a", "b")
            .agg(F.max("bundle").alias("bundle"))
            .selectExpr("bundle", "stack(2, a, b, b, NULL) AS (set_id, partner)")
            .groupBy("bundle", "set_id")
            .agg(F.collect_list("partner").alias("partners"))
        )
        text_keys = checkpoint(
            self._sets.select("set_id", "text_key").join(
                assignments.select("set_id").distinct(), "set_id"
            )
        )
        texts = join_sparse_dimension(
            self._texts, text_keys, "text_key", "doc_id", "inner", self._summaries
        )
        texts = texts.select("set_id", "text").dropDuplicates(["set_id"])
        schema = "a long, b long, n_shared long, n_either long"
        overlaps = _map_bundles(
            assignments,
            texts,
            lambda batch: _compute_overlaps(batch, similarity),
            schema,
        )
        numerator, denominator = similarity.threshold.as_integer_ratio()
        return checkpoint(
            overlaps.filter(
                F.col("n_shared") * denominator >= F.col("n_either") * numerator
            )
        )


def _count_as(name: str) -> Column:
    return F.count("*").alias(name)


def _with_set_ids(df: DataFrame) -> DataFrame:
    sets = (
        df.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("number").alias("set_id"), _count_as("copies"))
    )
    duplicate_sets = checkpoint(sets.filter("copies > 1").drop("copies"))
    return join_dimension(df, duplicate_sets, "set_key", "number").withColumn(
        "set_id", F.coalesce("set_id", "number")
    )


def _group_shared_tokens(postings: DataFrame) -> DataFrame:
    """Return the tokens shared by multiple sets. Tokens with identical posting lists are represented by the smallest."""
    fingerprint = (
        _count_as("members"),
        F.min("set_id").alias("least"),
        F.bit_xor(F.xxhash64("set_id")).alias("digest"),
    )
    shared_tokens = postings.groupBy("token").agg(*fingerprint).filter("members > 1")
    return shared_tokens.groupBy("members", "least", "digest").agg(
        F.min("token").alias("token"), _count_as("tokens")
    )


def _canonical_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")


def _with_labels(df: DataFrame, nodes: DataFrame, salt_col: str) -> DataFrame:
    return join_dimension(df, nodes, "set_id", salt_col).withColumn(
        "label", F.coalesce("label", "set_id")
    )


def _map_bundles(
    assignments: DataFrame,
    sets: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Shuffle `sets` to their assigned bundles and `compute` many complete bundles per call, since most are tiny."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            last_bundle_start = int(run_starts(combined["bundle"].to_numpy())[-1])
            pending = [combined[last_bundle_start:]]
            if last_bundle_start:
                yield from compute(combined[:last_bundle_start])
        yield from chain.from_iterable(map(compute, pending))

    joined = skew_join(assignments, sets, ["set_id"], "bundle")
    # A small input can produce many pairs, so fix the partition count rather than let AQE coalesce by size.
    ordered = joined.repartition(
        shuffle_partitions(joined.sparkSession), "bundle"
    ).sortWithinPartitions("bundle")
    return map_batches(ordered, process_partition, schema)


def _find_candidate_pairs(
    batch: pa.RecordBatch, threshold: Fraction, only_best: bool
) -> Iterator[dict]:
    ids, sizes, labels, bundles = (
        batch[name].to_numpy() for name in ("set_id", "n_shingles", "label", "bundle")
    )
    tiles, max_overlaps = (
        field.to_numpy() for field in batch["places"].flatten().flatten()
    )
    bitmaps = as_bytes(batch["bitmap"])
    entry_rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
    tile_order = np.argsort(tiles)
    tile_offsets = np.append(run_starts(tiles[tile_order]), len(tiles))
    tile_bytes = np.add.reduceat(
        np.array(list(map(len, bitmaps)))[entry_rows[tile_order]], tile_offsets[:-1]
    )
    for chunk in chunk_slices(tile_bytes, CHUNK_BYTES):
        entries = tile_order[tile_offsets[chunk.start] : tile_offsets[chunk.stop]]
        rows = entry_rows[entries]
        leaves = (
            [bitmaps[row] for row in rows.tolist()],
            sizes[rows],
            max_overlaps[entries],
            tiles[entries],
            labels[rows],
        )
        for a, b, bound in iter_candidate_pairs(*leaves, threshold):
            pairs = (
                *np.sort([ids[rows[a]], ids[rows[b]]], axis=0),
                bound,
                bundles[rows[a]],
            )
            yield dict(
                zip(
                    ("a", "b", "bound", "bundle"),
                    _best_partners(*pairs) if only_best else pairs,
                )
            )


def _best_partners(
    lower_ids: np.ndarray, higher_ids: np.ndarray, bound: np.ndarray, bundle: np.ndarray
) -> Iterator:
    """Return the (set id, partner id, bound, bundle) columns for each set's best higher-id and lower-id candidates."""
    bound_order = np.argsort(-bound)
    best_per_side = []
    for set_ids, partner_ids in ((lower_ids, higher_ids), (higher_ids, lower_ids)):
        best = bound_order[np.unique(set_ids[bound_order], return_index=True)[1]]
        best_per_side.append(
            (set_ids[best], partner_ids[best], bound[best], bundle[best])
        )
    return map(np.concatenate, zip(*best_per_side))


def _compute_overlaps(batch: pa.RecordBatch, similarity: Similarity) -> Iterator[dict]:
    ids = batch["set_id"].to_numpy()
    partners = batch["partners"]
    shingle_sets = chain.from_iterable(
        similarity.sets(chunk["text"]) for chunk in text_chunks(batch)
    )
    sets_by_id = dict(zip(ids.tolist(), shingle_sets))
    a = np.repeat(ids, partners.value_lengths()).tolist()
    b = partners.flatten().to_numpy().tolist()
    intersection_sizes = [
        len(np.intersect1d(sets_by_id[x], sets_by_id[y], assume_unique=True))
        for x, y in zip(a, b)
    ]
    union_sizes = [
        len(sets_by_id[x]) + len(sets_by_id[y]) - overlap
        for x, y, overlap in zip(a, b, intersection_sizes)
    ]
    yield {"a": a, "b": b, "n_shared": intersection_sizes, "n_either": union_sizes}
