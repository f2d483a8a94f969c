"""Exact Jaccard self-join on word shingles, using adaptive prefix filtering.

1. A fixed-size counter table estimates each shingle's document frequency. This determines the
   global shingle order and each document's prefix length. Estimation errors only affect runtime.
2. Documents with identical shingle sets are deduplicated. Only prefixes are shuffled.
3. Short posting lists are expanded into pairs, and pairs with enough prefix matches become
   candidates. Long posting lists are never expanded; their documents form a candidate group.
4. Each group is verified in tiles: bounded units of work that cover one or two blocks of documents.
   A group that needs several tiles is first compared with its most central document. Further tiles
   cover only block pairs that pass the size filter and contain a document outside that cluster.
5. To count links, all block pairs that pass the size filter are compared instead. Each document
   pair is compared in one tile of its lowest common group, so tiles return counts, not edge lists.

Shingles are compared by hashes of at least 56 bits, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm import shingle_sets
from tillstream.llm.batches import (
    Batches,
    select_id_and_text,
    map_batches,
    sum_over_partitions,
    split_text_batches,
)
from tillstream.llm.ragged import Ragged, lengths_to_offsets
from tillstream.operators.components import connected_components
from tillstream.scratch import Materializer, store, workspace

# Posting lists with at most this many documents are expanded into pairs.
SHORT_LIST = 16
# Target weight per block. A document's weight is its shingle count plus ``_ROW_WEIGHT``.
BLOCK_WEIGHT = 1 << 19
_ROW_WEIGHT = 1024
_FILTER_WORDS = 1 << 18


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    counter_bits: int = 22,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``copy_of`` and ``component_id`` for each input row.

    Each document is represented by its set of ``width``-word shingles, after splitting on ASCII
    whitespace and lowercasing A-Z. Shorter documents produce a single shingle. Two documents are
    linked when their Jaccard similarity is at least ``threshold``. ``copy_of`` is the smallest id
    with an identical set, and ``component_id`` is the smallest id in the connected component.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This requires
    pairwise comparison of all near duplicates, which clustering alone avoids.

    Null, empty or blank texts have no shingles and form singleton clusters, as do rows with a null
    id. Duplicate rows are preserved, and rows with the same id share their links. Extra columns are
    ignored, and empty input gives empty output. Increase ``counter_bits`` for a more accurate
    shingle order on a very large corpus; the table uses one byte per counter in each Python worker.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    with workspace(documents.sparkSession) as materialize:
        threshold_ratio = Fraction(threshold).limit_denominator(10**6)
        join = _PrefixJoin(
            select_id_and_text(documents),
            width,
            threshold_ratio,
            counter_bits,
            materialize,
        )
        signatures = materialize(join.signatures())
        deduplicated = materialize(_deduplicate_signatures(signatures))
        links = (
            join.counted_links(deduplicated)
            if count_links
            else join.links(deduplicated)
        )
        edges = links.select("doc_id", "linked_id").where(
            col("doc_id") != col("linked_id")
        )

        components = connected_components(edges).toDF("doc_id", "component_id")
        clusters = deduplicated.join(components, "doc_id", "left")
        count_columns = []
        if count_links:
            link_counts = links.groupBy("doc_id").agg(F.sum("linked").alias("linked"))
            clusters = clusters.join(link_counts, "doc_id", "left")
            n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
            count_columns = [n_links.alias("n_links")]
        clusters = clusters.withColumnRenamed("doc_id", "copy_of").drop("size")
        return store(
            signatures.join(clusters, "fingerprint", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "copy_of", "doc_id").alias("component_id"),
                coalesce("copy_of", "doc_id").alias("copy_of"),
                *count_columns,
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text.
    Documents with no words or a null id have no links, so they are all kept.
    """
    clusters = cluster_near_duplicates(documents, width, threshold)
    root_ids = clusters.where(col("doc_id") == col("component_id")).select("doc_id")
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        root_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        rows.withColumn("place", row_number).where(col("place") == 1).select("row.*")
    )
    return deduplicated.union(documents.where(col("doc_id").isNull()))


class _PrefixJoin:
    """Stages of a prefix-filtered self-join. ``self.keep`` materializes reused results."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: Fraction,
        counter_bits: int,
        materialize: Materializer,
    ):
        self.texts = texts
        self.width = width
        self.threshold = threshold
        self.keep = materialize
        n_counters = 1 << counter_bits

        def count_shingles(batches: Batches) -> np.ndarray:
            counts = np.zeros(n_counters, np.int64)
            for batch in split_text_batches(batches):
                sets = shingle_sets.hash_text_shingles(batch["text"], width).as_sets()
                np.add.at(
                    counts, shingle_sets.get_counter_indices(sets.values, n_counters), 1
                )
            return counts.astype(np.float32)

        counts = sum_over_partitions(
            texts.select("text"), count_shingles, n_counters, np.float32
        )
        levels = shingle_sets.quantize_frequencies(counts)
        self.levels = texts.sparkSession.sparkContext.broadcast(levels)

    def signatures(self) -> DataFrame:
        """Compute each row's set size, fingerprint, prefix and required prefix match count."""
        width = self.width
        threshold = self.threshold
        levels = self.levels

        def compute_signatures(batches: Batches) -> Iterator[list]:
            for batch in split_text_batches(batches):
                sets = shingle_sets.build_ordered_sets(
                    batch["text"], width, levels.value
                )
                prefixes, min_matches = shingle_sets.compute_adaptive_prefixes(
                    sets, threshold
                )
                fingerprints = list(map(xxhash.xxh3_128_digest, sets))
                signed_prefixes = prefixes.to_lists().view(pa.list_(pa.int64()))
                yield [
                    batch["doc_id"],
                    sets.lengths,
                    fingerprints,
                    min_matches,
                    signed_prefixes,
                ]

        schema = "doc_id long, size long, fingerprint binary, matches long, prefix array<long>"
        # Rows with a null id cannot be linked, so null their fingerprint to prevent join matches.
        fingerprint = when(col("doc_id").isNotNull(), col("fingerprint"))
        return map_batches(self.texts, compute_signatures, schema).withColumn(
            "fingerprint", fingerprint
        )

    def links(self, signatures: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``linked_id`` edges spanning each cluster. May include self-loops."""
        postings = self.keep(self._shared_postings(signatures))
        members = self.keep(self._group_members(postings))
        groups = members.groupBy("group").agg(
            ceil(F.sum(col("size") + _ROW_WEIGHT) / BLOCK_WEIGHT).alias("blocks"),
            F.min(struct("place", "doc_id"))["doc_id"].alias("centre"),
        )
        is_centre = col("doc_id") == col("centre")
        own_block = array(pmod(xxhash64("doc_id"), "blocks"))
        blocks = when(is_centre, sequence(lit(0), col("blocks") - 1)).otherwise(
            own_block
        )
        members = members.join(self.keep(groups), "group")
        assignments = members.select(
            "group", "doc_id", explode(blocks).alias("tile"), is_centre.alias("first")
        )
        verified = self.keep(self._verify(assignments, probe_all=True))

        multi_block_members = members.where(col("blocks") > 1).select("group", "doc_id")
        match_status = verified.join(multi_block_members, ["group", "doc_id"], "semi")
        if not match_status.where("stray").isEmpty():
            match_status = match_status.select(
                "group", "doc_id", "size", "stray"
            ).distinct()
            assignments = self._remaining_tiles(
                match_status.join(self._reach(postings), ["doc_id", "size"])
            )
            verified = verified.union(
                self.keep(self._verify(assignments, probe_all=False))
            )
        return verified

    def counted_links(self, signatures: DataFrame) -> DataFrame:
        """Like ``links``, with ``linked`` counts that sum to each document's near-duplicate rows."""
        postings = self.keep(self._shared_postings(signatures))
        members = self.keep(self._group_members(postings).select("group", "doc_id"))
        groups = members.groupBy("doc_id").agg(collect_list("group").alias("groups"))
        copies = signatures.groupBy("doc_id").agg(F.sum("copies").alias("copies"))
        by_id = self._reach(postings).groupBy("doc_id")
        bounds = by_id.agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        doc_metadata = self.keep(groups.join(copies, "doc_id").join(bounds, "doc_id"))

        # Members that share a lower group are compared there, so flag only the others as ``stray``.
        min_group = array_min("groups").alias("lowest")
        group = explode("groups").alias("group")
        members = doc_metadata.select("doc_id", "size", "reach", min_group, group)
        in_lower_group = members.where(col("lowest") < col("group"))
        modes = in_lower_group.groupBy("group").agg(
            mode("lowest", deterministic=True).alias("usual")
        )
        needs_comparison = ~col("lowest").eqNullSafe(col("usual"))
        members = members.join(modes, "group", "left").withColumn(
            "stray", needs_comparison
        )
        assignments = self._remaining_tiles(members.drop("lowest", "usual"))
        return self.keep(
            self._count(assignments, doc_metadata.select("doc_id", "groups", "copies"))
        )

    def _shared_postings(self, signatures: DataFrame) -> DataFrame:
        """Return postings of shared prefix shingles, with their document count and smallest id."""
        entries = posexplode("prefix").alias("place", "shingle")
        postings = signatures.select("doc_id", "size", "matches", entries)
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("doc_id").alias("group")
        )
        shared = self.keep(shingle_stats.where(col("holders") > 1))
        return _prefilter_by_bitmap(postings, shared, "shingle").join(shared, "shingle")

    def _group_members(self, postings: DataFrame) -> DataFrame:
        """Build candidate groups so that every linked pair shares at least one group."""
        is_short = col("holders") <= SHORT_LIST
        short_postings = postings.where(is_short).select(
            "shingle", struct("doc_id", "size", "matches", "place").alias("a")
        )
        min_matches = least("a.matches", "b.matches")
        size_sum = col("a.size") + col("b.size")
        min_overlap = _ceil_multiply(size_sum, self.threshold / (1 + self.threshold))
        in_a_prefix, in_b_prefix = (
            (min_overlap <= side["size"])
            & (side["place"] < side["size"] - min_overlap + min_matches)
            for side in map(col, "ab")
        )
        candidates = self.keep(
            short_postings.join(short_postings.withColumnRenamed("a", "b"), "shingle")
            .where((col("a.doc_id") < col("b.doc_id")) & in_a_prefix & in_b_prefix)
            .groupBy("a.doc_id", "a.size", "b.doc_id", "b.size")
            .agg(count("*") >= F.min(min_matches))
            .toDF("a_doc_id", "a_size", "b_doc_id", "b_size", "enough")
            .where("enough")
        )
        # Key each pair by its lower id's smallest neighbour, so a whole clique lands in one group.
        min_neighbours = candidates.groupBy(col("b_doc_id").alias("a_doc_id")).agg(
            F.min(candidates["a_doc_id"]).alias("lowest")
        )
        endpoints = array(*(array(f"{side}_doc_id", f"{side}_size") for side in "ab"))
        pair_members = (
            candidates.join(min_neighbours, "a_doc_id", "left")
            .select(
                coalesce("lowest", "a_doc_id").alias("group"),
                explode(endpoints).alias("end"),
            )
            .select("group", col("end")[0], col("end")[1], col("end")[1])
        )
        long_list_members = postings.where(~is_short).select(
            "group", "doc_id", "size", "place"
        )
        by_member = long_list_members.union(pair_members).groupBy("group", "doc_id")
        return by_member.agg(F.max("size").alias("size"), F.min("place").alias("place"))

    def _reach(self, postings: DataFrame) -> DataFrame:
        """Return each document's ``size`` and ``reach``, the largest set size it could match.

        The first shingle common to two linked documents appears in both prefixes. Shingles before
        a document's first shared posting therefore cannot count towards the overlap, which bounds
        the size of any match. This size filter prunes most block pairs.
        """
        max_overlap = col("size") - F.min("place")
        max_size_sum = _ceil_multiply(
            max_overlap, (1 + self.threshold) / self.threshold
        )
        return postings.groupBy("doc_id", "size").agg(
            (max_size_sum - col("size")).alias("reach")
        )

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles so each ``stray`` row is compared with all possible matches in its group."""
        members = members.withColumn("reaches_equals", col("reach") >= col("size"))
        members = self.keep(
            _assign_blocks(self.keep(members), "stray", "reaches_equals", "size")
        )

        block_stats = struct(
            "block",
            bool_or("stray").alias("stray"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        blocks = (
            members.groupBy("group", "block").agg(block_stats.alias("a")).drop("block")
        )
        block_pairs = blocks.where("a.stray").join(
            blocks.withColumnRenamed("a", "b"), "group"
        )
        tiles = block_pairs.where(
            (~col("b.stray") | (col("a.block") <= col("b.block")))
            & (col("a.size") <= col("b.reach"))
            & (col("b.size") <= col("a.reach"))
        ).select("group", array("a.block", "b.block").alias("tile"))
        assignments = tiles.withColumn("block", explode(array_distinct("tile")))
        is_probe = col("block") == col("tile")[0]
        assignments = assignments.join(members, ["group", "block"])
        return self.keep(
            assignments.select("group", "doc_id", "tile", is_probe.alias("first"))
        )

    def _verify(self, assignments: DataFrame, probe_all: bool) -> DataFrame:
        """Self-join each tile, probing with the rows marked ``first``, or all if ``probe_all``.

        Returns every document with a ``linked_id``, possibly its own, and a ``stray`` flag that is
        true if it is outside the cluster of the tile's first document.
        """
        width = self.width
        threshold = self.threshold
        levels = self.levels

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("first", "descending"), ("doc_id", "ascending")])
            sets = shingle_sets.build_ordered_sets(
                tile["text"].combine_chunks(), width, levels.value
            )
            join = shingle_sets.TileJoin(sets, threshold)
            n_probes = len(tile) if probe_all else int(tile["first"].to_numpy().sum())
            ids = tile["doc_id"].to_numpy()
            roots = join.classes(n_probes)
            names = ["group", "doc_id", "linked_id", "size", "stray"]
            return pa.table(
                [tile["group"], ids, ids[roots], sets.lengths, roots != 0], names
            )

        tiles = self._with_texts(assignments).groupBy("group", "tile")
        schema = "group long, doc_id long, linked_id long, size long, stray boolean"
        return tiles.applyInArrow(verify_tile, schema)

    def _count(self, assignments: DataFrame, doc_metadata: DataFrame) -> DataFrame:
        """Count links within each tile, skipping pairs that another tile counts.

        For each document with a link in the tile, returns the number of ``linked`` rows and
        ``linked_id``, the smallest id in its connected component within that tile.
        """
        width = self.width
        threshold = self.threshold
        levels = self.levels

        def count_tile_links(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("first", "descending")])
            sets = shingle_sets.build_ordered_sets(
                tile["text"].combine_chunks(), width, levels.value
            )
            lists = tile["met"].combine_chunks()
            skip_groups = Ragged(
                lists.flatten().to_numpy(),
                lengths_to_offsets(lists.value_lengths().to_numpy()),
            )
            ids, first_rows, row_to_doc, _ = np.unique_all(tile["doc_id"].to_numpy())
            n_probes = int(tile["first"].to_numpy().sum())
            adjacency = np.zeros((len(ids), len(ids)), bool)
            roots = ids.copy()
            for probe, matches in shingle_sets.TileJoin(sets, threshold).links(
                n_probes, skip_groups
            ):
                if len(matches):
                    adjacency[row_to_doc[probe], row_to_doc[matches]] = True
                    merged_roots = roots[row_to_doc[np.append(matches, probe)]]
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()
            np.fill_diagonal(adjacency, False)
            link_counts = (adjacency | adjacency.T) @ tile["copies"].to_numpy()[
                first_rows
            ]
            result = pa.table(
                [ids, roots, link_counts], ["doc_id", "linked_id", "linked"]
            )
            return result.filter(link_counts > 0)

        # In a two-block tile, pairs within the first block are counted in that block's own tile.
        already_counted = col("first") & (col("tile")[0] != col("tile")[1])
        group = col("group")
        skip_groups = F.filter(
            "groups", lambda g: (g < group) | ((g == group) & already_counted)
        )
        tile_rows = (
            self._with_texts(assignments)
            .join(doc_metadata, "doc_id")
            .withColumn("met", skip_groups)
        )
        tiles = tile_rows.drop("groups").groupBy("group", "tile")
        return tiles.applyInArrow(
            count_tile_links, "doc_id long, linked_id long, linked long"
        )

    def _with_texts(self, assignments: DataFrame) -> DataFrame:
        texts = _prefilter_by_bitmap(self.texts, assignments, "doc_id").where(
            col("text").rlike(r"[^ \t-\r]")
        )
        return texts.join(assignments, "doc_id")


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one signature per shingle set, with its smallest id and number of ``copies``."""
    linkable = signatures.where((col("size") > 0) & col("doc_id").isNotNull())
    return linkable.groupBy("fingerprint", "size", "matches", "prefix").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )


def _assign_blocks(members: DataFrame, *order: str) -> DataFrame:
    """Split each group, sorted by ``order``, into numbered blocks of about ``BLOCK_WEIGHT``.

    The running total is computed over distinct sort keys rather than individual members.
    """
    weight = F.sum(col("size") + _ROW_WEIGHT).alias("weight")
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("group").orderBy(*order)
    )
    key_weights = members.groupBy("group", *order).agg(weight)
    key_weights = key_weights.withColumn("before", cumulative_weight - col("weight"))
    offset = col("before") + pmod(xxhash64("doc_id"), "weight")
    weighted = members.join(key_weights, ["group", *order])
    return weighted.withColumn("block", floor(offset / BLOCK_WEIGHT)).drop(
        "before", "weight"
    )


def _ceil_multiply(value: Column, share: Fraction) -> Column:
    dividend = value * share.numerator + (share.denominator - 1)
    return call_function("div", dividend, lit(share.denominator))


def _prefilter_by_bitmap(rows: DataFrame, build_side: DataFrame, key: str) -> DataFrame:
    """Use a fixed-size bitmap to drop most rows with no ``key`` in ``build_side`` before a join."""
    key_hash = xxhash64(key)
    word = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = build_side.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    is_set = (word == col("word")) & (col("bits").bitwiseAND(bit) != 0)
    return rows.join(broadcast(bitmap), is_set, "semi")
