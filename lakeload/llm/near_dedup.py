"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

Exact duplicates are collapsed first. Among the remaining documents, every similar pair whose signatures are
within the index radius ends up connected. Each edge is verified against the full shingle sets, without
materializing all pairs in a bucket:

1. Compare each document with a single candidate: the most common hub (representative) of its buckets. This
   connects even very large clusters in linear time.
2. If a bucket still has a few *outsiders* (members outside the hub's component), compare them with the other
   members in bounded-size blocks that emit only the pairs within the radius.
3. Shared boilerplate or many loosely similar documents produce skewed buckets with many outsiders. For these,
   block comparison only flags the outsiders that have a neighbor within the radius. Those outsiders and the
   members of the hub's component are then paired by their rarest shingles, with no loss of recall; see
   `prefix_filter`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import quoted
from lakeload.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    has_unique_ids,
    with_join_hint,
    text_or_empty,
)
from lakeload.llm.hamming import HammingIndex
from lakeload.llm.minhash import are_similar, shingle_hashes, minhash_sketch
from lakeload.llm.prefix_filter import find_candidate_pairs
from lakeload.operators.components import with_components
from lakeload.operators.joins import lookup_join
from lakeload.operators.latest import latest_per_key
from lakeload.runtime import stage_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: documents match at a Jaccard similarity of at least `percent` on `width`-word shingles.

    A lower `percent` needs an `index` with a larger radius. The other fields only affect performance: a bucket
    with more than `max_outsiders` outsiders is treated as skewed, and one with more than `max_tiled_outsiders`
    skips block comparison.
    """

    width: int = 5
    percent: int = 75
    index: HammingIndex = HammingIndex()
    max_outsiders: int = 16
    max_tiled_outsiders: int = 2_048
    block_members: int = 512


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the connected component, and that document is the one kept. Null,
    empty and wordless texts never match. Null ids sort last. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. The similarity
    threshold is inclusive. Other columns are ignored, and an empty corpus returns no rows.
    """
    return _assign_groups(*_assign_node_ids(docs), similarity).drop("node")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unmodified row per `near_duplicate_groups` group, even if the kept document has duplicate rows."""
    rows, texts = _assign_node_ids(docs)
    kept_counts = stage_as_parquet(
        _assign_groups(rows, texts, similarity).filter("kept").groupBy("node").count(),
        "kept-documents",
    )
    unique_nodes = kept_counts.filter("count = 1").select("node")
    duplicate_nodes = kept_counts.filter("count > 1").select("node")
    deduplicated = rows.join(with_join_hint(unique_nodes), "node", "left_semi").select(
        "row"
    )
    if not duplicate_nodes.isEmpty():
        duplicate_rows = rows.join(
            with_join_hint(duplicate_nodes), "node", "left_semi"
        ).withColumn("content", F.to_json("row"))
        deduplicated = deduplicated.union(
            latest_per_key(duplicate_rows, ["node"], ["content"]).select("row")
        )
    return deduplicated.select("row.*")


def _assign_node_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keyed rows (key, id, text, original `row` and numeric `node` id) and one text per node."""
    ids_are_unique = has_unique_ids(docs)
    row = F.struct(*map(quoted, docs.columns)).alias("row")
    keyed = docs.select(
        *document_key(ids_are_unique), "doc_id", text_or_empty().alias("text"), row
    )
    rows = keyed.withColumn("node", F.col("_id").bitwiseXOR(F.col("_version")))
    texts = rows.select("node", "text")
    return rows, texts if ids_are_unique else texts.dropDuplicates(["node"])


def _assign_groups(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    index = similarity.index
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketch = minhash_sketch(
        F.col("text"), similarity.width, index.symbols, index.bits
    ).alias("sketch")
    sketches = (
        rows.select("node", *DOCUMENT_KEY, "doc_id", digest, sketch)
        .select("*", "sketch.*")
        .drop("sketch")
    )
    sketches = stage_as_parquet(sketches, "sketches")
    non_empty = sketches.filter("n_shingles > 0").select("digest", "node", "signature")
    distinct_docs = stage_as_parquet(
        latest_per_key(non_empty, ["digest"], ["node"]), "originals"
    )

    components = _find_components(texts, distinct_docs, similarity)
    digest_components = distinct_docs.join(
        with_join_hint(components), "node", "left"
    ).select("digest", F.coalesce("component", "node").alias("component"))
    labelled = lookup_join(
        sketches.drop("signature"), digest_components, ["digest"]
    ).drop("digest")
    labelled = stage_as_parquet(
        labelled.withColumn("component", F.coalesce("component", "node")), "groups"
    )
    canonical_docs = labelled.groupBy("component").agg(
        F.min(F.struct(*DOCUMENT_KEY, "doc_id", "node")).alias("first")
    )
    return lookup_join(labelled, canonical_docs, ["component"]).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "node = first.node AS kept",
        "node",
    )


def _find_components(
    texts: DataFrame, distinct_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` that shares a bucket key with another node.

    Texts are fetched once, and only for those nodes.
    """
    index = similarity.index
    postings = stage_as_parquet(index.shared_keys(distinct_docs), "shared-keys")
    postings_with_size = lookup_join(
        postings, postings.groupBy("key").count(), ["key"], "inner"
    )
    centrality = postings_with_size.groupBy("node").agg(
        F.sum("count").alias("centrality")
    )
    members = stage_as_parquet(
        lookup_join(distinct_docs.drop("digest"), centrality, ["node"], "inner"),
        "members",
    )
    signatures = with_join_hint(
        members.select("node", "signature"),
        8 + index.symbols * index.symbol_type.itemsize,
    )
    texts = stage_as_parquet(
        texts.join(with_join_hint(members.select("node")), "node", "left_semi"),
        "member-texts",
    )

    # Use the member with the largest total bucket size as the hub: it is closest to the cluster's source text.
    scored_postings = postings.join(
        with_join_hint(members.select("node", "centrality")), "node"
    )
    hubs = scored_postings.groupBy("key").agg(
        F.max_by("node", F.col("centrality") + F.hash("node") / 2**33).alias("hub")
    )
    postings_with_hub = stage_as_parquet(
        lookup_join(postings, hubs, ["key"], "inner"), "spokes"
    )

    pair_counts = (
        postings_with_hub.filter("node != hub")
        .groupBy(F.col("node").alias("a"), F.col("hub").alias("b"))
        .count()
    )
    hub_pairs = latest_per_key(pair_counts, ["a"], ["count", "b"]).drop("count")
    edges = _confirmed(
        _filter_within_radius(hub_pairs, signatures, index), texts, similarity
    )
    components = stage_as_parquet(
        with_components(members.select("node"), "node", edges), "components"
    )

    unresolved = _unresolved_bucket_members(postings_with_hub, components)
    within_block_limit = F.col("outsiders") <= similarity.max_tiled_outsiders
    block_matches = stage_as_parquet(
        index.close_pairs(
            _build_comparison_blocks(
                unresolved.filter(within_block_limit).join(signatures, "node"),
                similarity,
            )
        ),
        "met",
    )
    pairs = block_matches.dropna()
    skewed_members = unresolved.filter(F.col("outsiders") > similarity.max_outsiders)
    if not skewed_members.isEmpty():
        unchecked_nodes = skewed_members.filter(
            ~(within_block_limit & F.col("is_outsider"))
        ).select("node")
        candidate_nodes = (
            unchecked_nodes.union(block_matches.filter("b IS NULL").select("a"))
            .distinct()
            .join(with_join_hint(components), "node")
        )
        shingle_sets = _shingle_sets(
            stage_as_parquet(candidate_nodes, "crowd"), texts, similarity.width
        )
        candidate_pairs = find_candidate_pairs(
            shingle_sets, similarity.percent, similarity.block_members
        )
        pairs = pairs.union(_filter_within_radius(candidate_pairs, signatures, index))
    new_edges = _confirmed(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(),
        texts,
        similarity,
    )
    if new_edges.isEmpty():
        return components
    return stage_as_parquet(
        with_components(members.select("node"), "node", edges.union(new_edges)),
        "components",
    )


def _filter_within_radius(
    pairs: DataFrame, signatures: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return the pairs whose signatures are within the index's Hamming radius."""
    return (
        _join_pair_values(pairs, signatures)
        .filter(index.within_radius(F.col("of_a"), F.col("of_b")))
        .select("a", "b")
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the Jaccard threshold."""
    is_similar = are_similar(
        F.col("of_a"), F.col("of_b"), similarity.width, similarity.percent
    )
    return stage_as_parquet(
        _join_pair_values(pairs, texts.hint("merge"))
        .filter(is_similar)
        .select("a", "b"),
        "links",
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` to both nodes of each pair. `b` may be a hub, so it is joined last to avoid reshuffling its value."""
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def _unresolved_bucket_members(
    postings_with_hub: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all members of buckets that contain outsiders, with their `component` and `is_outsider` flag."""
    component_lookup = with_join_hint(components)
    labelled = postings_with_hub.join(component_lookup, "node").join(
        component_lookup.toDF("hub", "hub_component"), "hub"
    )
    labelled = labelled.selectExpr(
        "key", "node", "component", "component != hub_component AS is_outsider"
    )
    bucket_sizes = labelled.groupBy("key").agg(
        F.count_if("is_outsider").alias("outsiders"), F.count("*").alias("members")
    )
    return stage_as_parquet(
        lookup_join(labelled, bucket_sizes.filter("outsiders > 0"), ["key"], "inner"),
        "open-buckets",
    )


def _build_comparison_blocks(
    bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split each bucket into blocks, pairing all its outsiders (`left`) with each block's members (`right`)."""
    num_blocks = F.ceil(F.col("members") / similarity.block_members)
    assigned_block = F.pmod(F.xxhash64("node"), num_blocks)
    target_blocks = F.when(
        F.col("is_outsider"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(assigned_block))
    member = F.struct("node", "component", "signature")
    return (
        bucket_members.withColumn("block", F.explode(target_blocks))
        .groupBy(
            "key",
            "block",
            (F.col("outsiders") > similarity.max_outsiders).alias("crowded"),
        )
        .agg(
            F.collect_list(F.when(F.col("is_outsider"), member)).alias("left"),
            F.collect_list(F.when(F.col("block") == assigned_block, member)).alias(
                "right"
            ),
        )
    )


def _shingle_sets(nodes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    shingles = shingle_hashes(F.col("text"), width).alias("shingles")
    return stage_as_parquet(
        texts.join(with_join_hint(nodes), "node").select("node", "component", shingles),
        "crowd-shingles",
    )
