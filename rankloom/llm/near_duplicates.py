"""Near-duplicate detection using MinHash LSH with tensored banding.

1. Link documents with identical shingle sets, and keep only the smallest ID for the later stages.
2. Build bucket keys from shared half keys only, since two keys collide only if both halves do.
3. Compare each bucket member with the bucket's most central member, using full shingle sets.
4. This resolves buckets of size two, and buckets whose centre is now in the same component as all
   of its members. An exact prefix filter finds the remaining matches in the other buckets.

As a result, a group of duplicates costs one comparison per member, documents that only share a
passage are never paired with each other, and bucket sizes are not capped. Large groups skew the
join keys (digest, bucket key, centre and shingle), so those joins are broadcast or salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    max_by,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from rankloom.llm.components import connected_components
from rankloom.llm.shingles import (
    TensoredBands,
    shingle_sets,
    compute_minhash_signatures,
)
from rankloom.llm.support import (
    Workspace,
    broadcast_if_small,
    join_skewed,
    deduplicate_by_id,
    store,
)
from rankloom.operators.lookup import salted_join


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    bands: TensoredBands = TensoredBands(),
) -> DataFrame:
    """Group near-duplicates and return (doc_id, n_shingles, component_id, kept) per document.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least
    `percent` / 100. Each connected component is identified by its smallest document ID, which is
    the document kept. With the default bands, the false negative rate at exactly 75% similarity is
    4 in 100,000.

    A text that is null or has no words has no shingles and no matches. Rows with a null ID are
    dropped. Rows with the same ID are treated as one document, with the matches of all its texts
    and the size of its largest shingle set. Extra input columns are ignored.
    """
    texts = docs.where(col("doc_id").isNotNull()).select("doc_id", "text")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        signatures = workspace.store(compute_minhash_signatures(texts, width, bands))
        representatives = workspace.store(
            signatures.where("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                any_value("halves").alias("halves"),
                count("*").alias("n_copies"),
            )
        )
        duplicate_digests = representatives.where("n_copies > 1").selectExpr(
            "digest", "doc_id AS other"
        )
        exact_pairs = join_skewed(
            signatures.select("digest", "doc_id"), duplicate_digests, "digest"
        ).drop("digest")

        members = workspace.store(_bucket_members(representatives, bands, workspace))
        candidates = texts.join(
            workspace.lookup(members.select("doc_id").distinct()), "doc_id", "semi"
        )
        shingles_df = workspace.store(shingle_sets(candidates, width))
        centre_pairs = members.where("doc_id != centre").selectExpr(
            "doc_id", "centre AS other"
        )
        components = connected_components(
            exact_pairs.union(_verify_pairs(centre_pairs, shingles_df, percent)),
            workspace,
        )

        unresolved = shingles_df.join(
            workspace.lookup(_find_unresolved_members(members, components, workspace)),
            "doc_id",
        )
        remaining_pairs = _verify_pairs(
            _prefix_filter_candidates(unresolved, percent, workspace),
            shingles_df,
            percent,
        )
        components = connected_components(components.union(remaining_pairs), workspace)

        shingle_counts = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = shingle_counts.join(
            broadcast_if_small(components), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return store(groups, "duplicate-groups")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`, that with the smallest ID."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )


def _bucket_members(
    representatives: DataFrame, bands: TensoredBands, workspace: Workspace
) -> DataFrame:
    """Return (centre, doc_id, size) for each centre of a document's buckets.

    `size` is the size of the document's largest bucket with that centre. A bucket's centre is the
    member with the most frequent half keys, which in a group of edited copies is the original. Most
    of a document's buckets therefore have the same centre.
    """
    half_keys = representatives.select(
        "doc_id", posexplode("halves").alias("slot", "half")
    )
    shared_half_keys = workspace.store(
        half_keys.groupBy("half").count().where("count > 1")
    )
    is_left = col("slot") < bands.halves
    half_keys_by_doc = workspace.store(
        join_skewed(half_keys, shared_half_keys, "half")
        .groupBy("doc_id")
        .agg(
            F.sum("count").alias("centrality"),
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
        )
    )
    bucket_keys = (
        half_keys_by_doc.withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .select("doc_id", "centrality", xxhash64("left", "right").alias("bucket"))
    )
    buckets = bucket_keys.groupBy("bucket").agg(
        count("*").alias("size"),
        max_by("doc_id", struct("centrality", "doc_id")).alias("centre"),
    )
    members = join_skewed(
        bucket_keys, workspace.store(buckets.where("size > 1")), "bucket"
    )
    return members.groupBy("centre", "doc_id").agg(F.max("size").alias("size"))


def _verify_pairs(pairs: DataFrame, shingles_df: DataFrame, percent: int) -> DataFrame:
    """Filter materialised (doc_id, other) pairs to those that meet the Jaccard threshold.

    Only shingle sets referenced by a pair are shuffled. The join is salted to spread a large
    group's centre across many tasks.
    """
    right_ids = broadcast_if_small(pairs.select("other").distinct())
    right_df = shingles_df.toDF("other", "others").join(right_ids, "other", "semi")
    left_df = shingles_df.join(broadcast_if_small(pairs), "doc_id")
    joined = salted_join(left_df, right_df, ["other"], keyed_like=pairs, how="inner")
    intersection_size = size(array_intersect("shingles", "others")).cast("long")
    total_size = size("shingles").cast("long") + size("others")
    return joined.where(
        (100 + percent) * intersection_size >= percent * total_size
    ).select("doc_id", "other")


def _find_unresolved_members(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return (doc_id, component) for members of buckets that may contain undetected matches."""
    member_components = (
        members.where("size > 2")
        .join(broadcast_if_small(components), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    centres = member_components.groupBy("centre").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved_centres = workspace.store(centres.where("mixed"))
    return (
        join_skewed(member_components, unresolved_centres, "centre")
        .select("doc_id", "component")
        .distinct()
    )


def _prefix_filter_candidates(
    shingles_df: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Generate candidate pairs covering all cross-component matches in (doc_id, component, shingles).

    With shingles sorted by ascending frequency, two sets can only overlap from their first common
    shingle onwards. This bounds the size of any set that first matches at that position (Xiao et
    al., 2008). Members of a shingle's largest component appear on only one side of the self-join,
    so they are never paired with each other.
    """
    shingles = shingles_df.select(
        "doc_id",
        "component",
        xxhash64("shingles").alias("variant"),
        size("shingles").cast("long").alias("size"),
        "shingles",
    ).withColumn("shingle", explode("shingles"))
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("n_sets"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    frequency_desc_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("n_sets"), "shingle"
    )
    prefixes = workspace.store(
        join_skewed(
            shingles.drop("shingles"),
            workspace.store(frequencies.where("mixed")),
            "shingle",
        )
        .withColumn("rest", row_number().over(frequency_desc_window).cast("long"))
        .where(f"100 * rest >= {percent} * size")
        .selectExpr(
            "shingle",
            "doc_id",
            "component",
            "size",
            f"{100 + percent} * rest div {percent} - size AS max_partner",
        )
    )
    posting_stats = (
        prefixes.groupBy("shingle", "component")
        .agg(count("*").alias("n"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            max_by("component", struct("n", "component")).alias("largest"),
            F.min("size").alias("min_size"),
            count("*").alias("n_components"),
        )
    )
    candidates = join_skewed(
        prefixes, workspace.store(posting_stats.where("n_components > 1")), "shingle"
    )
    candidates = workspace.store(candidates.where("max_partner >= min_size"))
    pairs = (
        candidates.where("component != largest")
        .alias("a")
        .join(candidates.alias("b"), "shingle")
    )
    filtered_pairs = pairs.where(
        "(b.component = b.largest OR b.component < a.component)"
        " AND a.size <= b.max_partner AND b.size <= a.max_partner"
    )
    return workspace.store(
        filtered_pairs.selectExpr("a.doc_id", "b.doc_id AS other").distinct()
    )
