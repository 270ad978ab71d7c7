"""Group near-duplicate documents with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the corpus by a different slice of the MinHash signature. Documents with a common
prefix form a region (an LSH bucket), and oversized regions are split on a longer prefix. Candidate
pairs are adjacent in a region's sort order, so their count is linear in the number of documents,
however large a duplicate group is.

Every edge is verified on the full shingle sets. Each document's best candidates are verified first,
and the rest only if they are still in different components. Comparing only neighbours could miss an
edge in a larger region, so regions that still span several components are searched with an exact
prefix filter.
"""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    asc_nulls_last,
    bit_get,
    bitmap_construct_agg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    max_by,
    pmod,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from pricelake.llm import frames, shingles
from pricelake.llm.frames import stored
from pricelake.operators.components import connected_components
from pricelake.sources.scratch import unique_name

# Caps the bitmap at 1 MB. Its false positive rate climbs beyond roughly a million ids.
_BITMAP_PAGES = 256
_PAGE_BITS = 32_768
# Keep batches small: Spark and its Python worker hold several off-heap copies of each one.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Minimum Jaccard similarity (``percent``) and shingle width (``words``) for a match."""

    words: int = 5
    percent: int = 80


@dataclass(frozen=True)
class LshForestConfig:
    """Parameters of the LSH forest index.

    Regions start at the first of ``depths`` and are split at the next while they have more than
    ``leaf_size`` members. A document falls back to exact search if its region spans several
    components in at least ``doubts`` trees. An edge can thus be missed only if its endpoints
    collide in fewer trees than that: with the defaults, about once in 80,000 edges at a similarity
    of 0.8, and less than once in 10**11 at 0.9.
    """

    trees: int = 32
    depths: tuple[int, ...] = (4, 6, 8)
    leaf_size: int = 64
    doubts: int = 3
    seed: int = 1


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the
    one kept. Null texts and texts without words match nothing. A row with a null ``doc_id`` also
    matches nothing; it is kept and has a null component. Rows that share an id count as one
    document with the edges of all its texts. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", frames.text_or_empty().alias("text"))
    with frames.settings(docs.sparkSession, _SMALL_BATCH_CONF):
        return frames.materialize_result(
            docs.sparkSession, lambda: _build_groups(texts, similarity, forest)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest ``doc_id`` in each near-duplicate group.

    Among rows that share an id, the first in text order is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity, forest)
    row_number_col = unique_name("place")
    by_text = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    return (
        docs.join(groups.filter("kept").select("doc_id"), "doc_id", "left_semi")
        .withColumn(row_number_col, row_number().over(by_text))
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
        .unionByName(docs.filter("doc_id IS NULL"))
    )


def _build_groups(
    texts: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    sketches = stored(_compute_sketches(texts, similarity, forest))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Deduplicate identical shingle sets first, indexing only the smallest doc_id of each.
    by_shingle_set = valid_sketches.groupBy("fingerprint", "n_shingles", "signature")
    distinct_sketches = stored(by_shingle_set.agg(F.min("doc_id").alias("doc_id")))
    exact_matches = valid_sketches.join(
        distinct_sketches.selectExpr("fingerprint", "doc_id AS other_id"), "fingerprint"
    )

    members = stored(
        _assign_regions(
            _build_index_entries(distinct_sketches, forest), forest.depths[0]
        )
    )
    candidates = stored(_find_neighbour_candidates(members, similarity, forest))
    texts = stored(_lookup_texts(members, texts))

    best_candidates = _select_best_candidates(candidates)
    edges = _verify_pairs(best_candidates, texts, similarity)
    roots = connected_components(
        edges.union(exact_matches.select("doc_id", "other_id"))
    )

    ambiguous_docs = texts.join(_find_ambiguous_docs(members, roots, forest), "doc_id")
    remaining_pairs = (
        _filter_cross_component_pairs(candidates, roots)
        .select("id", "other_id")
        .union(_find_prefix_candidates(ambiguous_docs, similarity))
        .subtract(best_candidates)
    )
    cross_edges = _filter_cross_component_pairs(
        _verify_pairs(stored(remaining_pairs), texts, similarity), roots
    )
    merged_roots = connected_components(
        cross_edges.selectExpr("root AS id", "other_root AS other_id")
    )

    grouped = _with_root(
        _with_root(sketches, roots, "doc_id", "root"), merged_roots, "root", "least"
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "least AS component_id", "doc_id <=> least AS kept"
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    n_hashes = forest.trees * forest.depths[-1]
    sketch = frames.per_text(
        partial(
            shingles.sketches,
            width=similarity.words,
            n_hashes=n_hashes,
            seed=forest.seed,
        ),
        "n_shingles long, fingerprint binary, signature binary",
        col("text"),
    )
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _build_index_entries(sketches: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return one row per document and tree, with that tree's sort ``key``."""
    key_length = shingles.LABEL_BYTES * forest.depths[-1]
    return sketches.withColumn("tree", explode(lit(list(range(forest.trees))))).select(
        "doc_id",
        "n_shingles",
        "tree",
        substring("signature", col("tree") * key_length + 1, key_length).alias("key"),
    )


def _assign_regions(entries: DataFrame, depth: int) -> DataFrame:
    """Return entries sharing a ``depth``-label prefix, with their region's size and smallest id."""
    prefix = substring("key", 1, shingles.LABEL_BYTES * depth)
    entries = entries.select(
        "doc_id", "n_shingles", "tree", "key", xxhash64("tree", prefix).alias("region")
    )
    regions = entries.groupBy("region").agg(
        count("*").alias("population"), F.min("doc_id").alias("leader")
    )
    # A separate shuffle on each side lets Spark split skewed join partitions for very large regions.
    return entries.join(regions.filter("population > 1").hint("rebalance"), "region")


def _find_neighbour_candidates(
    members: DataFrame, similarity: SimilarityConfig, forest: LshForestConfig
) -> DataFrame:
    """Return candidate pairs with ``id`` > ``other_id``, scored by ``closeness``.

    ``closeness`` sums the pair's common prefix lengths across trees. In a leaf, each member is
    paired with its predecessor. In an oversized region, it is paired with the ``leader`` (smallest
    id), which connects the leaves below, and then moves to the next depth.
    """
    is_oversized = col("population") > forest.leaf_size
    levels = [members.withColumn("depth", lit(forest.depths[0]))]
    for depth in forest.depths[1:]:
        next_level = _assign_regions(levels[-1].filter(is_oversized), depth)
        levels.append(stored(next_level.withColumn("depth", lit(depth))))
    all_levels = reduce(DataFrame.unionByName, levels)

    region_window = Window.partitionBy("region").orderBy("key", "doc_id")
    size_cols = "n_shingles", "before.n_shingles"
    adjacent_pairs = (
        all_levels.filter(~is_oversized)
        .withColumn(
            "before", lag(struct("doc_id", "n_shingles", "key")).over(region_window)
        )
        .filter(100 * least(*size_cols) >= similarity.percent * greatest(*size_cols))
        .select(
            "doc_id",
            "before.doc_id",
            _common_prefix_length("key", "before.key", forest),
        )
    )
    return (
        all_levels.filter(is_oversized)
        .select("doc_id", col("leader").alias("other"), "depth")
        .union(adjacent_pairs)
        .filter("doc_id != other")
        .groupBy(
            greatest("doc_id", "other").alias("id"),
            least("doc_id", "other").alias("other_id"),
        )
        .agg(F.sum("depth").alias("closeness"))
    )


def _common_prefix_length(
    key_col: str, other_key_col: str, forest: LshForestConfig
) -> Column:
    prefix_length = lit(forest.depths[0])
    for depth in range(forest.depths[0] + 1, forest.depths[-1] + 1):
        n_bytes = shingles.LABEL_BYTES * depth
        prefix_length += (
            substring(key_col, 1, n_bytes) == substring(other_key_col, 1, n_bytes)
        ).cast("int")
    return prefix_length


def _lookup_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts of ``members``, prefiltering with an id bitmap to reduce the shuffle."""
    bit_index = pmod(xxhash64("doc_id"), lit(_BITMAP_PAGES * _PAGE_BITS))
    page = floor(bit_index / _PAGE_BITS)
    bit = (bit_index % _PAGE_BITS).cast("int")
    pages = members.groupBy(page.alias("page")).agg(
        bitmap_construct_agg(bit).alias("bits")
    )
    bitmap = pages.agg(map_from_entries(collect_list(struct("page", "bits")))).scalar()
    byte = substring(try_element_at(bitmap, page), shiftright(bit, 3) + 1, 1)
    is_set = bit_get(conv(F.hex(byte), 16, 10).cast("int"), bit % 8) == 1
    return texts.filter(is_set).join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each document's closest candidate and, to keep paths short, its lowest-id one."""
    best_ids = array(
        max_by("other_id", struct("closeness", "other_id")), F.min("other_id")
    )
    best_per_doc = candidates.groupBy("id").agg(
        array_distinct(best_ids).alias("choices")
    )
    return best_per_doc.select("id", explode("choices").alias("other_id"))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return shingles.are_similar(left, right, similarity.words, similarity.percent)

    return (
        pairs.join(texts.toDF("other_id", "other_text"), "other_id")
        .join(texts.toDF("id", "text"), "id")
        .filter(is_similar("text", "other_text"))
        .select("id", "other_id")
    )


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``root_col``; an isolated node is its own root."""
    root_lookup = roots.select(col("id").alias(node_col), col("root").alias(root_col))
    return df.join(root_lookup, node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )


def _filter_cross_component_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = _with_root(
        _with_root(pairs, roots, "other_id", "other_root"), roots, "id", "root"
    )
    return with_roots.filter("root != other_root")


def _find_ambiguous_docs(
    members: DataFrame, roots: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Find documents that share a region with another component in at least ``doubts`` trees.

    Regions of two are skipped because their members are always neighbours.
    """
    with_roots = _with_root(members.filter("population > 2"), roots, "doc_id", "root")
    regions = with_roots.groupBy("region").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return (
        with_roots.join(
            regions.filter("mixed").hint("rebalance"), "region", "left_semi"
        )
        .groupBy("doc_id", "root")
        .count()
        .filter(col("count") >= forest.doubts)
        .drop("count")
    )


def _find_prefix_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find cross-component candidate pairs by prefix filtering, with no false negatives.

    With shingles sorted by ascending frequency, two similar sets must share one early enough that
    both have sufficient shingles remaining to reach the threshold. This prunes pairs that only have
    boilerplate in common.
    """
    percent = similarity.percent

    def can_match(remaining_col: str, size_col: str, other_size_col: str) -> Column:
        return (100 + percent) * col(remaining_col) >= percent * (
            col(size_col) + col(other_size_col)
        )

    probe_prefixes = stored(_build_prefixes(docs, similarity))
    index_prefixes = probe_prefixes.filter(can_match("left", "size", "size")).toDF(
        "shingle", "other_id", "other_root", "other_size", "other_left"
    )
    # Use per-shingle aggregates to prune rows that cannot match before the self-join.
    shingle_stats = index_prefixes.groupBy("shingle").agg(
        F.min("other_size").alias("least_size"),
        when(F.min("other_root") == F.max("other_root"), F.min("other_root")).alias(
            "only_root"
        ),
    )
    filtered_probes = probe_prefixes.join(
        shingle_stats.hint("rebalance"), "shingle"
    ).filter(
        can_match("left", "size", "least_size")
        & ~col("root").eqNullSafe(col("only_root"))
    )
    return (
        filtered_probes.hint("rebalance")
        .join(index_prefixes, "shingle")
        .filter("root != other_root AND other_size <= size")
        .filter(
            can_match("left", "size", "other_size")
            & can_match("other_left", "size", "other_size")
        )
        .selectExpr(
            "greatest(doc_id, other_id) AS id", "least(doc_id, other_id) AS other_id"
        )
    )


def _build_prefixes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's rarest shared shingles; ``left`` counts each one and its successors."""
    shingle_sets = frames.per_text(
        partial(shingles.hashed_sets, width=similarity.words),
        "array<long>",
        col("text"),
    )
    doc_shingles = stored(
        docs.select("doc_id", "root", shingle_sets.alias("shingles"))
    ).select(
        "doc_id",
        "root",
        F.hash("shingles").alias("variant"),
        size("shingles").cast("long").alias("size"),
        "shingles",
    )
    doc_shingles = doc_shingles.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    shared_shingles = doc_shingles.groupBy("shingle").count().filter("count > 1")
    by_frequency = sort_array(collect_set(struct("count", "shingle")))["shingle"]
    min_overlap = ceil(col("size") * similarity.percent / 100)
    prefix_length = greatest(col("n_shared") - min_overlap + 1, lit(0)).cast("int")
    return (
        doc_shingles.join(shared_shingles.hint("rebalance"), "shingle")
        .groupBy("doc_id", "variant", "root", "size")
        .agg(by_frequency.alias("shared"))
        .withColumn("n_shared", size("shared").cast("long"))
        .select(
            "doc_id",
            "root",
            "size",
            "n_shared",
            posexplode(F.slice("shared", 1, prefix_length)),
        )
        .selectExpr(
            "col AS shingle", "doc_id", "root", "size", "n_shared - pos AS left"
        )
    )
