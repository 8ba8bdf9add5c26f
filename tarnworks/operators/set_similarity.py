"""Exact Jaccard similarity join between two tables of word sets, without a cross join.

Words are ordered globally, rarest first. Two sets that share ``overlap`` words must have their first
``width`` shared words within the first ``size - overlap + width`` words of each (prefix filtering: Bayardo et
al. 2007, Xiao et al. 2008; wider signatures: Wang et al. 2012). Each set therefore emits every ``width``-word
combination of that prefix as a signature, which serves as the join key. A three-word combination is selective
even when each word is common. A 64-bit bitmap filter (Sandes et al. 2020) prunes most remaining pairs in the
join condition, and the candidates are verified against their full sets. No step introduces false negatives.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tarnworks.functions.numbers import hash_bucket, integer_divide
from tarnworks.operators.joins import keyed_join, materialize_for_join
from tarnworks.workspace import scratch_table_with_count, scratch_table

# Signature width by the size of a pair's smaller set, as (width, min size, max size). Large sets get
# narrow signatures, because the number of combinations grows polynomially with the size.
SIGNATURE_WIDTHS = ((1, 1, 1), (2, 2, 3), (3, 4, 14), (2, 15, 40), (1, 41, 2**31 - 1))

# Salt signatures that would produce more pairs than this in one task. A 1-in-N sample of sets suffices to detect them.
PAIRS_PER_TASK = 50_000_000
SKEW_SAMPLE_INTERVAL = 32


def jaccard_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return (``left_id``, ``right_id``, ``similarity``) for all pairs with a similarity of at least ``threshold``.

    Both inputs need a unique ``id`` and ``words``, a sorted array of distinct words. Empty sets never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    left = left.select(lit(True).alias("is_left"), "id", "words")
    right = right.select(lit(False).alias("is_left"), "id", "words")
    records_df = scratch_table(left.union(right))

    # Deduplicate identical word sets so that each is matched only once, keyed by its smallest record ID.
    word_sets_df = scratch_table(
        records_df.groupBy("is_left", "words").agg(F.min("id").alias("set"))
    )
    sets_df, set_count = scratch_table_with_count(_encode_sets(word_sets_df))
    signatures_df = _prefix_signatures(sets_df, min_similarity)
    if (set_count / 2) ** 2 > pairs_per_task:
        signatures_df = _salt_skewed_signatures(signatures_df, pairs_per_task)
    pairs_df = _verified(
        _find_candidate_pairs(signatures_df, min_similarity), sets_df, min_similarity
    )

    for side in ("left", "right"):
        members_df = keyed_join(
            _select_side(records_df, side),
            _select_side(word_sets_df, side),
            [f"{side}_words"],
        )
        pairs_df = keyed_join(pairs_df, members_df, [f"{side}_set"])
    return pairs_df.select("left_id", "right_id", "similarity")


def _encode_sets(word_sets_df: DataFrame) -> DataFrame:
    """Encode each set as its ``size``, a 64-bit ``summary`` bitmap, and ``tokens`` (word IDs, rarest first).

    A word that appears on only one side can never match, so it gets no token and generates no signatures.
    """
    words_df = word_sets_df.select("is_left", "set", explode("words").alias("word"))
    pair_count = count_if("is_left").cast("double") * count_if(~col("is_left"))
    vocabulary_df = (
        words_df.groupBy("word")
        .agg(pair_count.alias("meetings"))
        .filter(col("meetings") > 0)
    )
    vocabulary_df = scratch_table(
        vocabulary_df.withColumn("token", monotonically_increasing_id())
    )

    sorted_tokens = sort_array(
        collect_list(when(isnotnull("token"), struct("meetings", "token")))
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), hash_bucket(["word"], 64))
    return (
        keyed_join(words_df, vocabulary_df, ["word"], "left")
        .groupBy("is_left", "set")
        .agg(
            count("*").alias("size"),
            bit_or(bit).alias("summary"),
            sorted_tokens["token"].alias("tokens"),
        )
    )


def _prefix_signatures(sets_df: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return one row per set, signature and role (smaller or larger in a pair). The smaller uses a shorter prefix."""
    size = col("size")
    token_count = F.size("tokens")
    min_overlap_ratio = 2 * min_similarity / (1 + min_similarity)
    overlap_as_smaller = _ceil_fraction(size, min_overlap_ratio)
    min_match_size = overlap_as_larger = _ceil_fraction(size, min_similarity)

    def make_role(is_smaller: bool, width: int, overlap: Column) -> Column:
        prefix = least(token_count, token_count - overlap + width)
        return struct(
            lit(is_smaller).alias("is_smaller"),
            lit(width).alias("width"),
            prefix.alias("prefix"),
        )

    roles = []
    for max_width, min_size, max_size in SIGNATURE_WIDTHS:
        # A signature can't be wider than the guaranteed overlap of a matching pair.
        width = min(max_width, math.ceil(min_overlap_ratio * min_size))
        roles.append(
            when(
                size.between(min_size, max_size),
                make_role(True, width, overlap_as_smaller),
            )
        )
        roles.append(
            when(
                (size >= min_size) & (min_match_size <= max_size),
                make_role(False, width, overlap_as_larger),
            )
        )

    df = sets_df.select("*", inline(array_distinct(array(*roles)))).filter(
        col("prefix") >= col("width")
    )
    # Seed the signature hash with which side is smaller, so that only opposite roles join.
    df = df.withColumns(
        {"place": lit(0), "signature": xxhash64(col("is_smaller") == col("is_left"))}
    )
    # Each step extends the signatures with a later prefix token, leaving enough tokens for the remaining steps.
    for step in range(1, max(width for width, _, _ in SIGNATURE_WIDTHS) + 1):
        positions = sequence(col("place") + 1, col("prefix") - col("width") + step)
        positions = when(col("width") >= step, positions).otherwise(array("place"))
        df = df.withColumn("place", explode(positions))
        df = df.withColumn(
            "signature", xxhash64("signature", element_at("tokens", col("place")))
        )
    return df.select("is_left", "is_smaller", "set", "size", "summary", "signature")


def _salt_skewed_signatures(signatures_df: DataFrame, pairs_per_task: int) -> DataFrame:
    """Salt each skewed signature over a square grid, replicating left sets along a row and right sets along a column.

    Adaptive query execution (AQE) can't handle this skew, since it sees a join's input size but not its output size.
    """
    sample_df = signatures_df.filter(
        hash_bucket(["is_left", "set"], SKEW_SAMPLE_INTERVAL) == 0
    )
    pair_count = (
        count_if("is_left").cast("double")
        * count_if(~col("is_left"))
        * SKEW_SAMPLE_INTERVAL**2
    )
    grid_df = sample_df.groupBy("signature").agg(
        ceil(sqrt(pair_count / pairs_per_task)).cast("int").alias("side")
    )
    joined_df = keyed_join(
        signatures_df,
        materialize_for_join(grid_df.filter("side > 1")),
        ["signature"],
        "left",
    ).fillna({"side": 1})
    replicated_df = joined_df.withColumn(
        "other", explode(sequence(lit(0), col("side") - 1))
    )
    set_bucket = hash_bucket(["set"], col("side"))
    replica_id = col("other")
    salt = when(col("is_left"), array(set_bucket, replica_id)).otherwise(
        array(replica_id, set_bucket)
    )
    return replicated_df.withColumn("signature", xxhash64("signature", salt)).select(
        *signatures_df.columns
    )


def _find_candidate_pairs(
    signatures_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the distinct (``left_set``, ``right_set``) pairs that share a signature and pass the bitmap filter."""
    left_size = col("left_size")
    right_size = col("right_size")
    # Each differing bit implies at least one word in the symmetric difference of the two sets.
    hamming_distance = bit_count(col("left_summary").bitwiseXOR(col("right_summary")))
    min_diff_size = greatest(hamming_distance, F.abs(left_size - right_size))
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity)
    conditions = [
        col("left_signature") == col("right_signature"),
        min_diff_size * max_diff_ratio.denominator
        <= (left_size + right_size) * max_diff_ratio.numerator,
        when(col("left_is_smaller"), left_size <= right_size).otherwise(
            left_size > right_size
        ),
    ]
    # Force a sort-merge join: Spark's size estimate ignores the signature explode and could trigger a broadcast.
    pairs_df = _select_side(signatures_df, "left").join(
        _select_side(signatures_df, "right").hint("merge"), conditions
    )
    return pairs_df.select("left_set", "right_set").distinct()


def _verified(
    pairs_df: DataFrame, sets_df: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Keep the candidate pairs that meet the threshold and add ``similarity``. The filter uses integer arithmetic."""
    for side in ("left", "right"):
        pairs_df = keyed_join(pairs_df, _select_side(sets_df, side), [f"{side}_set"])
    overlap = F.size(array_intersect("left_tokens", "right_tokens")).cast("bigint")
    total_size = col("left_size") + col("right_size")
    matches_df = pairs_df.filter(
        overlap >= _ceil_fraction(total_size, min_similarity / (1 + min_similarity))
    )
    return matches_df.select(
        "left_set", "right_set", (overlap / (total_size - overlap)).alias("similarity")
    )


def _select_side(df: DataFrame, side: str) -> DataFrame:
    """Select the ``left`` or ``right`` rows and prefix each column name with that side."""
    prefixed_columns = (
        col(column).alias(f"{side}_{column}")
        for column in df.columns
        if column != "is_left"
    )
    return df.filter(col("is_left") == (side == "left")).select(*prefixed_columns)


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    return integer_divide(
        size * ratio.numerator + ratio.denominator - 1, ratio.denominator
    ).cast("int")
