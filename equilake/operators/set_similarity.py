"""An exact Jaccard self-join by prefix filtering (Wang, Li and Feng, SIGMOD 2012).

Each set is sorted by ascending element frequency. Two sets that share `overlap` elements must then
share `k` of them among their first `size - overlap + k`. Each set is therefore indexed by the
k-element combinations (signatures) of that prefix, and only sets sharing a signature are compared.
Signatures stay selective even when the vocabulary is so small that every element is frequent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from equilake.operators.keyed import null_safe_join, salted_join
from equilake.operators.ordering import with_position
from equilake.session import materialize, shuffle_partitions

# Maximum slack (set size minus required overlap) per signature width, chosen to limit each set to
# a few thousand signatures. Sets with more slack use single-element signatures.
_MAX_SLACK_BY_WIDTH = {4: 8, 3: 20, 2: 80}
# Sets that share a signature, and owners that share a set, are split into blocks of this size.
_BLOCK_SIZE = 256
_ROUNDING_TOLERANCE = 1e-9


def similar_sets(
    memberships: DataFrame, owner_col: str, element_col: str, threshold: float
) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least `threshold`.

    Returns `owner_a` (the smaller), `owner_b`, `shared` and `jaccard`. Identical sets are
    deduplicated for the search and expanded back to owners in the result. Each set is one array,
    so its distinct elements must fit in a row; the number of owners is unlimited.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    owner_sets = materialize(
        _encode_sets_by_frequency(
            memberships.select(owner_col, element_col).toDF("owner", "element")
        )
    )
    sets = materialize(
        owner_sets.groupBy("elements").agg(
            F.min("owner").alias("set_id"), count("*").alias("member_count")
        )
    )
    identical_pairs = sets.filter(col("member_count") > 1).select(
        col("set_id").alias("small_id"),
        col("set_id").alias("large_id"),
        F.size("elements").alias("shared"),
        lit(1.0).alias("jaccard"),
    )
    similar_pairs = _verify_candidates(
        _generate_candidates(sets, threshold), sets, threshold
    )
    members = null_safe_join(owner_sets, sets, ["elements"]).drop("elements")
    return _expand_to_owner_pairs(similar_pairs.unionByName(identical_pairs), members)


def _encode_sets_by_frequency(memberships: DataFrame) -> DataFrame:
    """Encode each owner's set as a sorted array of frequency ranks, where rank 0 is the rarest."""
    deduplicated = materialize(memberships.distinct())
    ranks = with_position(
        deduplicated.groupBy("element").count(), [], ["count", "element"]
    )
    return (
        null_safe_join(deduplicated, ranks.select("element", "position"), ["element"])
        .groupBy("owner")
        .agg(sort_array(collect_list(col("position").cast("int"))).alias("elements"))
    )


def _min_overlap(size: Column, fraction: float) -> Column:
    return ceil(size * fraction - _ROUNDING_TOLERANCE).cast("int")


def _generate_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct sets sharing a signature; the smaller set determines its width."""

    def choose_width(size: Column) -> Column:
        overlap = _min_overlap(size, threshold)
        widths = [
            when(size - overlap <= slack, k) for k, slack in _MAX_SLACK_BY_WIDTH.items()
        ]
        return least(greatest(*widths, lit(1)), overlap)

    size = col("size")
    sized = sets.withColumn("size", F.size("elements"))
    candidate_sizes = sequence(_min_overlap(size, threshold), size)
    small_signatures = _file(
        sized.withColumn("width", choose_width(size)),
        _min_overlap(size, 2 * threshold / (1 + threshold)),
    ).toDF("signature", "small_id", "small_size")
    large_signatures = _file(
        sized.withColumn(
            "width", explode(array_distinct(transform(candidate_sizes, choose_width)))
        ),
        _min_overlap(size, threshold),
    ).toDF("signature", "large_id", "large_size")

    small_size = col("small_size")
    large_size = col("large_size")
    return (
        salted_join(small_signatures, large_signatures, "signature", _BLOCK_SIZE)
        .filter(small_size.between(_min_overlap(large_size, threshold), large_size))
        .filter((small_size < large_size) | (col("small_id") < col("large_id")))
        .select("small_id", "large_id")
        .distinct()
    )


def _file(sets: DataFrame, overlap: Column) -> DataFrame:
    """Generate a hashed signature for each combination of `width` elements in a set's prefix."""
    prefix = F.slice("elements", 1, col("size") - overlap + col("width"))
    signatures = sets.withColumns({"rest": prefix, "signature": lit(0)})
    for depth in range(max(_MAX_SLACK_BY_WIDTH)):
        choices = when(col("width") > depth, col("rest")).otherwise(array(lit(-1)))
        signatures = signatures.select(
            "*", posexplode(choices).alias("at", "choice")
        ).select(
            "set_id",
            "size",
            "width",
            F.slice("rest", col("at") + 2, col("size")).alias("rest"),
            xxhash64("signature", "choice").alias("signature"),
        )
    return signatures.select("signature", "set_id", "size")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    set_elements = sets.select("set_id", "elements")
    union_size = F.size("small") + F.size("large") - col("shared")
    return (
        candidates.join(set_elements.toDF("small_id", "small"), "small_id")
        .join(set_elements.toDF("large_id", "large"), "large_id")
        .withColumn("shared", F.size(array_intersect("small", "large")))
        .select(
            "small_id",
            "large_id",
            "shared",
            (col("shared") / union_size).alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, first splitting large owner lists into blocks."""
    block = pmod(xxhash64("owner"), ceil(col("member_count") / _BLOCK_SIZE))
    blocks = members.groupBy("set_id", block).agg(collect_list("owner").alias("owners"))
    blocks = blocks.select("set_id", "owners")
    return (
        set_pairs.join(blocks.toDF("small_id", "small_owners"), "small_id")
        .join(blocks.toDF("large_id", "large_owners"), "large_id")
        .repartition(shuffle_partitions(members.sparkSession))
        .withColumn("one", explode("small_owners"))
        .withColumn("other", explode("large_owners"))
        .filter((col("small_id") != col("large_id")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("owner_a"),
            greatest("one", "other").alias("owner_b"),
            "shared",
            "jaccard",
        )
    )
