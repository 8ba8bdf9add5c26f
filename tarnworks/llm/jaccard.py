"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under several global orderings.

1. Each set's first shingles in hash order are counted across the corpus. A set with too many unique shingles cannot
   match and is pruned, which eliminates most documents. The remaining sets are deduplicated.
2. Shingles are ordered by ascending frequency. Each prefix shingle picks one of its sets as its *host*, and each set is
   shuffled to the hosts of its prefix. Candidate pairs are thus co-located, usually just once, and are never
   materialized as rows.
3. Each host's sets are joined within a task by :mod:`prefix_filters`, which intersects filters of additional orderings.
4. Skewed hosts, such as those of heavily duplicated texts, are split into blocks. After the join within each block,
   only sets not yet connected to the host's largest component are compared against the other blocks.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from tarnworks.functions.numbers import hash_bucket, integer_divide
from tarnworks.llm.columns import document_key
from tarnworks.llm.prefix_filters import (
    ShingleSet,
    SimilarityConfig,
    find_similar_pairs,
)
from tarnworks.llm.texts import EncodedWords, combine_hashes, hash_words, map_texts
from tarnworks.operators.components import connected_components
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.workspace import scratch_table

SETS_PER_BLOCK = 1024
LINKS_PER_BATCH = 1 << 16
TILE_COLUMNS = ["host", "block", "lane"]
RESIDENT, VISITOR = range(2)


class JaccardJoin:
    """Find similar ``documents``, returned as :meth:`groups` or :meth:`pairs`. The input is scanned twice.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a single
    shingle. A null or blank text has no shingles and matches nothing, not even its duplicates.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self.similarity = similarity
        self.id_column = id_column
        key = document_key(documents, id_column, text_column)
        texts = documents.select(key.alias("key"), documents[text_column].alias("text"))
        # Keep about twice as many shingles as a match may leave unshared, which is enough to prune typical text.
        prefix_set = _shingle_set(
            "text",
            similarity.shingle_words,
            min(1.0, 0.05 + (100 - similarity.percent) / 50),
        )
        shingled = texts.select("key", prefix_set.alias("set")).select("key", "set.*")
        self._members = scratch_table(
            shingled.withColumn("number", monotonically_increasing_id())
        )
        self._classes = scratch_table(
            self._classes_that_may_link(), release_shuffles=True
        )
        self._sets = scratch_table(self._by_rarity(texts), release_shuffles=True)
        self._guests = scratch_table(self._seated())

    def groups(self) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``class_id`` of each input row.

        ``component_id`` is the smallest id in the connected component, and ``class_id`` is the smallest id with an
        identical shingle set. Duplicate rows are preserved. Rows with a null id can match but never supply a group id.
        """
        roots = connected_components(
            self._links_within_blocks(every_link=False).select("a", "b")
        )
        skewed = self._guests.filter("blocks > 1")
        if not skewed.isEmpty():
            cross_links = self._links_across_blocks(
                _flag_outliers(_with_root(skewed, roots)), every_link=False
            )
            roots = connected_components(roots.union(cross_links.select("a", "b")))
        classes = _with_root(self._classes, roots)
        labeled = keyed_join(
            classes,
            classes.groupBy("root").agg(F.min("class_id").alias("component_id")),
            ["root"],
        )
        members = self._members.select("key.id", "size", "digest")
        return keyed_join(
            members,
            labeled.select("digest", "component_id", "class_id"),
            ["digest"],
            "left",
        ).select(
            col("id").alias(self.id_column),
            col("size").alias("n_shingles"),
            *(
                coalesce(name, "id").alias(name)
                for name in ("component_id", "class_id")
            ),
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets: ``class_id``, ``other_class_id``, ``n_shared`` and ``similarity``.

        Unlike :meth:`groups`, the cost is quadratic in the size of a near-duplicate group, because the output is.
        """
        skewed = self._guests.filter("blocks > 1").withColumns(
            {"root": col("number"), "stray": lit(True)}
        )
        links = self._links_within_blocks(every_link=True).union(
            self._links_across_blocks(skewed, every_link=True)
        )
        links = links.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b"), "shared"
        ).distinct()
        for side in "ab":
            class_info = self._classes.select("number", "class_id", "size").toDF(
                side, f"{side}_id", f"{side}_size"
            )
            links = keyed_join(links, class_info, [side])
        ids = array_sort(array("a_id", "b_id"))
        return links.select(
            ids[0].alias("class_id"),
            ids[1].alias("other_class_id"),
            col("shared").alias("n_shared"),
            (col("shared") / (col("a_size") + col("b_size") - col("shared"))).alias(
                "similarity"
            ),
        )

    def _classes_that_may_link(self) -> DataFrame:
        """Return one row per distinct set, pruning sets with too many unique shingles in their hash-order prefix."""
        postings = self._members.select("number", explode("shingles").alias("shingle"))
        doc_freqs = postings.groupBy("shingle").agg(
            F.min("number").alias("number"), F.count("*").alias("holders")
        )
        unique_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("number")
            .agg(F.count("*").alias("own"))
        )
        sets = (
            self._members.filter("size > 0")
            .drop("shingles")
            .join(unique_counts, "number", "left")
            .fillna({"own": 0})
        )
        candidates = sets.filter(col("size") - col("own") >= self._least_shared())
        return candidates.groupBy("digest", "size").agg(
            F.min("number").alias("number"),
            F.min("key").alias("key"),
            F.min("key.id").alias("class_id"),
        )

    def _by_rarity(self, texts: DataFrame) -> DataFrame:
        """Return each set's ``number``, ``size``, lowest shingle frequency (``rarest``) and shared ``shingles``."""
        deduped = texts.join(
            materialize_for_join(self._classes.select("key", "number")), "key"
        ).dropDuplicates(["number"])
        full_sets = deduped.select(
            "number", _shingle_set("text", self.similarity.shingle_words).alias("set")
        )
        materialized = scratch_table(
            full_sets.select("number", "set.size", "set.shingles")
        )
        postings = materialized.select(
            "number", "size", explode("shingles").alias("shingle")
        )
        with_counts = keyed_join(
            postings,
            postings.groupBy("shingle").count().filter("count > 1"),
            ["shingle"],
        )
        rarest_first = sort_array(collect_list(struct("count", "shingle")))
        sets = (
            with_counts.repartition("number")
            .groupBy("number", "size")
            .agg(rarest_first.alias("shared"))
        )
        min_freq = when(
            size("shared") == col("size"), col("shared")[0]["count"]
        ).otherwise(1)
        candidates = sets.filter(size("shared") >= self._least_shared())
        return candidates.select(
            "number",
            "size",
            min_freq.alias("rarest"),
            col("shared.shingle").alias("shingles"),
        )

    def _seated(self) -> DataFrame:
        """Return one row per set and assigned ``host``, with the set's ``load`` and the host's number of ``blocks``."""
        percent = self.similarity.percent
        length = size("shingles").cast("long")
        prefix = F.slice("shingles", 1, (length - self._least_shared() + 1).cast("int"))
        postings = self._sets.select(
            "number",
            "size",
            "rarest",
            length.alias("length"),
            posexplode(prefix).alias("place", "shingle"),
        )
        max_match_size = integer_divide(
            (col("length") - col("place")) * (100 + percent), percent
        ) - col("size")
        postings = postings.withColumn("reach", max_match_size)
        # Prefer a host with no rare shingles: it is likely the original of its near-duplicates, so most will match it.
        buckets = postings.groupBy("shingle").agg(
            F.max(struct("rarest", "number"))["number"].alias("host"),
            F.count("*").alias("sets"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("widest_reach"),
        )
        size_filter = (col("reach") >= col("smallest")) & (
            col("size") <= col("widest_reach")
        )
        candidates = keyed_join(
            postings, buckets.filter("sets > 1"), ["shingle"]
        ).filter(size_filter)
        load = least(
            lit(0.5),
            col("length") / self.similarity.block_shingles + 1 / SETS_PER_BLOCK,
        )
        assignments = candidates.select(
            "host", "number", load.cast("decimal(9, 8)").alias("load")
        ).distinct()
        return keyed_join(
            assignments,
            assignments.groupBy("host").agg(_blocks_needed().alias("blocks")),
            ["host"],
        )

    def _links_within_blocks(self, every_link: bool) -> DataFrame:
        """Self-join each block. Every set is assigned to one block, except the host, which is replicated to all."""
        is_host = col("number") == col("host")
        blocks = when(is_host, _all_block_indices("blocks")).otherwise(
            array(_assign_block("blocks"))
        )
        defaults = {
            "lane": lit(0),
            "root": col("number"),
            "side": lit(None).cast("int"),
        }
        return self._join_tiles(
            self._guests.withColumn("block", explode(blocks)).withColumns(defaults),
            every_link,
        )

    def _links_across_blocks(self, skewed: DataFrame, every_link: bool) -> DataFrame:
        """Join each outlier (``stray``) against all blocks of its host.

        A host with many outliers has them split into several lanes, with one tile per block and lane.
        """
        lane_counts = (
            skewed.filter("stray").groupBy("host").agg(_blocks_needed().alias("lanes"))
        )
        skewed = keyed_join(skewed, lane_counts, ["host"])

        def assign_tiles(
            df: DataFrame, side: int, block: Column, lane: Column
        ) -> DataFrame:
            assignments = df.withColumn("block", block).withColumn("lane", lane)
            return assignments.select(
                *TILE_COLUMNS, "number", "root", lit(side).alias("side")
            )

        members = assign_tiles(
            skewed,
            RESIDENT,
            _assign_block("blocks"),
            explode(_all_block_indices("lanes")),
        )
        outliers = assign_tiles(
            skewed.filter("stray"),
            VISITOR,
            explode(_all_block_indices("blocks")),
            _assign_block("lanes"),
        )
        return self._join_tiles(members.union(outliers), every_link)

    def _join_tiles(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        tiles = keyed_join(assignments, self._sets, ["number"]).select(
            *TILE_COLUMNS, *ShingleSet._fields
        )
        sorted_tiles = tiles.repartition(*TILE_COLUMNS).sortWithinPartitions(
            *TILE_COLUMNS
        )
        return sorted_tiles.mapInArrow(
            partial(_link_tiles, self.similarity, every_link),
            "a long, b long, shared long",
        )

    def _least_shared(self) -> Column:
        return integer_divide(col("size") * self.similarity.percent + 99, 100)


def _with_root(sets: DataFrame, roots: DataFrame) -> DataFrame:
    joined = keyed_join(sets, roots.toDF("number", "root"), ["number"], "left")
    return joined.withColumn("root", coalesce("root", "number"))


def _flag_outliers(skewed: DataFrame) -> DataFrame:
    """Add a ``stray`` column that flags sets outside their host's largest connected component."""
    component_sizes = skewed.groupBy("host", "root").count()
    largest = component_sizes.groupBy("host").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    return scratch_table(
        keyed_join(skewed, largest, ["host"]).withColumn(
            "stray", col("root") != col("largest")
        )
    )


def _blocks_needed() -> Column:
    return ceil(F.sum("load")).cast("int")


def _assign_block(count_column: str) -> Column:
    return hash_bucket(["number"], col(count_column))


def _all_block_indices(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _shingle_set(text_column: str, shingle_words: int, fraction: float = 1.0) -> Column:
    """Return a shingle set's ``digest``, ``size`` and the ``shingles`` in the lowest ``fraction`` of the hash space."""
    schema = "struct<digest: binary, size: long, shingles: array<long>>"
    return map_texts(
        text_column,
        partial(_shingle_sets, shingle_words, np.uint64(int(fraction * 2**64) - 1)),
        schema,
    )


def _shingle_sets(
    shingle_words: int, last_hash: np.uint64, texts: pa.Array
) -> pa.Array:
    words = EncodedWords.of(pc.ascii_lower(texts))
    hashes = hash_words(words.vocabulary)[words.codes]
    ends = np.cumsum(words.per_text)
    words_left = np.repeat(ends, words.per_text) - np.arange(len(hashes))
    shingles = hashes.copy()
    for step in range(1, shingle_words):
        extendable = np.flatnonzero(words_left > step)
        shingles[extendable] = combine_hashes(
            shingles[extendable], hashes[extendable + step]
        )

    digests, sizes, prefixes = [], [], []
    for end, count in zip(ends.tolist(), words.per_text.tolist()):
        ordered = np.sort(
            shingles[end - count : end - max(min(count, shingle_words) - 1, 0)]
        )
        distinct = np.concatenate(
            [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
        )
        digests.append(xxh3_128_digest(distinct.tobytes()))
        sizes.append(len(distinct))
        prefixes.append(distinct[: distinct.searchsorted(last_hash, "right")])
    offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
    lists = pa.ListArray.from_arrays(offsets, np.concatenate(prefixes).view(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(digests), pa.array(sizes), lists], ["digest", "size", "shingles"]
    )


def _link_tiles(
    similarity: SimilarityConfig, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (
        [member for _, member in rows]
        for _, rows in groupby(_read_tile_sets(batches), itemgetter(0))
    )
    links = (
        link
        for sets in tiles
        if len(sets) > 1
        for link in find_similar_pairs(sets, similarity, every_link)
    )
    while chunk := list(islice(links, LINKS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), names=["a", "b", "shared"]
        )


def _read_tile_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, ShingleSet]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["shingles"]).to_numpy()
        shingles = np.split(
            batch["shingles"].flatten().to_numpy().view(np.uint64),
            np.cumsum(lengths)[:-1],
        )
        metadata = (batch[name].to_pylist() for name in ShingleSet._fields[:-1])
        yield from zip(
            zip(*(batch[name].to_pylist() for name in TILE_COLUMNS)),
            map(ShingleSet, *metadata, shingles),
        )
