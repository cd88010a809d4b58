"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Texts are split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its
set of distinct `width`-word shingles, or by its whole text if that is shorter. Shingles are
compared by 64-bit hash. There is no sampling, and candidate lists are never truncated.

1. Deduplicate identical texts and compute each shingle's document frequency. A text with too few
   shared shingles cannot match any other, which prunes most of a corpus.
2. Choose the size threshold between light and heavy sets that minimizes the join cost, and generate
   signatures for every set (see `signatures`).
3. Sort the sets so that similar ones are close, and split them into *chunks*. Two chunks whose sets
   share a signature form a *tile*, which is joined in one task. Only the sets that share a
   signature are shuffled to that task.
4. For a signature that spans many chunks, first join each chunk with a single hub chunk (a star
   topology). This connects a large cluster of near-duplicates at linear cost, so the remaining
   tiles are needed only for sets that are still disconnected.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.llm import arrays
from spreadscout.llm.components import connected_components
from spreadscout.llm.corpus import Corpus, Frequencies, join_by_digest
from spreadscout.llm.expressions import digest, null_to_empty
from spreadscout.llm.scratch import Store, keep, temporary_tables
from spreadscout.llm.signatures import Similarity, Tile
from spreadscout.operators.running import running_sum, with_running
from spreadscout.operators.skew import lookup_join, salted_join

# Each subset adds a shuffled row, which costs about as much as scanning this many postings.
_SUBSET_COST = 8
# Cap on posting list length in the cost model, since the star pass resolves most of a longer list.
_CHARGED_LIST_LENGTH = 32
# Minimum weight of a set when filling a chunk, in shingles. Bounds the number of sets per tile.
_LEAST_WEIGHT = 32
_POSTINGS_PER_BATCH = 1 << 19
_SETS = (
    "id long, size long, n_shared long, prefix array<long>, shared array<long>,"
    " family long, light_cost long, heavy_cost long"
)
_LINKS = "left long, right long"


def group_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the group's smallest id) for each row.

    Two documents are linked if their Jaccard similarity is at least `percent`, and a group is a
    connected component of those links. A null or blank text has an empty shingle set and no links.
    Ids may be null or duplicated: grouping depends only on the text, and `component_id` is null
    only if the group has no non-null id. Texts are never truncated, other columns are ignored, and
    empty input gives empty output. `chunk_shingles` bounds task memory without changing the result.
    """
    groups = _group_texts(docs, width, percent, chunk_shingles)
    joined = join_by_digest(
        docs.select("doc_id", digest(null_to_empty("text")).alias("digest")), groups
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = 200_000
) -> DataFrame:
    """Keep the row with the lowest id in each `group_near_duplicates` group, unchanged.

    Identical rows are deduplicated too. Rows without words are all kept, as each is its own group.
    """
    groups = _group_texts(docs, width, percent, chunk_shingles)
    has_duplicates = (F.col("n_shingles") > 0) & (
        ~F.col("leads") | (F.col("copies") > 1)
    )
    duplicates = groups.filter(has_duplicates).select(
        "digest", "copies", "leads", "component_id"
    )
    packed = docs.select(
        F.struct("*").alias("doc"), digest(null_to_empty("text")).alias("digest")
    )
    flagged = lookup_join(packed, duplicates, ["digest"], "left", sized_by="copies")
    is_canonical = F.col("leads") & F.col("doc.doc_id").eqNullSafe(
        F.col("component_id")
    )
    canonical_docs = flagged.filter(is_canonical).dropDuplicates(["digest"])
    return flagged.filter(F.col("leads").isNull()).union(canonical_docs).select("doc.*")


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = 200_000
) -> DataFrame:
    """Return `left_id`, `right_id`, `overlap` and `jaccard` for all similar pairs of distinct texts.

    Exact duplicates are represented once, by their smallest id. The output is quadratic in the size
    of a near-duplicate group, so prefer `group_near_duplicates` unless the pairs are needed.
    """
    with temporary_tables(docs.sparkSession) as store:
        corpus, sets, similarity = _prepare_shingle_sets(docs, width, percent, store)
        tiles = _build_candidate_tiles(
            sets.withColumn("label", F.col("id")), similarity, chunk_shingles, store
        )
        links = _join_tiles(tiles, _list_links, similarity, f"{_LINKS}, overlap long")
        texts = sets.join(
            corpus.catalog.select(F.col("offset").alias("id"), "first_id"), "id"
        )
        for side in ("left", "right"):
            side_lookup = texts.select("id", "first_id", "size").toDF(
                side, f"{side}_id", f"{side}_size"
            )
            links = salted_join(store(links), side_lookup, [side])
        union_size = F.col("left_size") + F.col("right_size") - F.col("overlap")
        jaccard = (F.col("overlap") / union_size).alias("jaccard")
        return keep(links.select("left_id", "right_id", "overlap", jaccard))


def count_links(
    docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `text_id` and `n_links` (the number of other similar rows) for each row.

    `text_id` identifies the row's text in `find_similar_pairs`. Each exact duplicate or repeated
    row counts once, and a row without words has no links. Links are aggregated within each tile, so
    pairs are never shuffled. Every pair is still verified, which takes quadratic time within a
    near-duplicate group.
    """
    with temporary_tables(docs.sparkSession) as store:
        corpus, sets, similarity = _prepare_shingle_sets(docs, width, percent, store)
        texts = corpus.catalog.select(
            F.col("offset").alias("id"), "digest", "copies", "first_id"
        )
        weighted_sets = sets.join(texts.select("id", "copies"), "id").withColumn(
            "label", F.col("id")
        )
        tiles = _build_candidate_tiles(weighted_sets, similarity, chunk_shingles, store)
        tile_counts = _join_tiles(
            tiles, _count_tile_links, similarity, "id long, n long"
        )
        n_exact_duplicates = F.when(F.col("size") > 0, F.col("copies") - 1).otherwise(0)
        n_links = (n_exact_duplicates + F.zeroifnull("n")).alias("n_links")
        link_counts = keep(
            texts.join(sets.select("id", "size"), "id")
            .join(tile_counts.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
            .select("digest", "copies", F.col("first_id").alias("text_id"), n_links)
        )
    return join_by_digest(
        docs.select("doc_id", digest(null_to_empty("text")).alias("digest")),
        link_counts,
    )


def cheapest_boundary(sets: DataFrame) -> int:
    """Return the size threshold for heavy sets that minimizes subset and posting scan costs.

    Sizes are bucketed eight per doubling, so the driver collects at most a few hundred rows.
    """
    size_bucket = F.ceil(F.pow(F.lit(2), F.floor(F.log2("size") * 8) / 8))
    bucket_costs = (
        sets.filter(F.col("n_shared") > 0)
        .groupBy(size_bucket)
        .agg(F.sum(F.col("light_cost").cast("double") - F.col("heavy_cost")))
    )
    candidates, cumulative_cost = [], 0.0
    for size, cost_delta in sorted(bucket_costs.collect()):
        candidates.append((cumulative_cost, size))
        cumulative_cost += cost_delta
    return min(
        [*candidates, (cumulative_cost, 2 * candidates[-1][1] if candidates else 0)]
    )[1]


def _prepare_shingle_sets(
    docs: DataFrame, width: int, percent: int, store: Store
) -> tuple[Corpus, DataFrame, Similarity]:
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "width must be at least 1, and percent above 50 and at most 100"
        )
    corpus = Corpus.of(docs, store)
    build_sets = partial(
        _build_shingle_sets, width=width, similarity=Similarity(percent)
    )
    sets = store(
        corpus.map_with_frequencies(
            lambda texts: _shingles(texts, width)[0], build_sets, _SETS
        )
    )
    return corpus, sets, Similarity(percent, cheapest_boundary(sets))


def _group_texts(
    docs: DataFrame, width: int, percent: int, chunk_shingles: int
) -> DataFrame:
    """Return `digest`, `copies`, `n_shingles`, `component_id` and `leads` for each distinct text.

    `leads` is true for the canonical text of each group.
    """
    with temporary_tables(docs.sparkSession) as store:
        corpus, sets, similarity = _prepare_shingle_sets(docs, width, percent, store)
        roots = _find_components(sets, similarity, chunk_shingles, store)
        component_ids = corpus.catalog.select("offset", "first_id").toDF(
            "root", "component_id"
        )
        non_root_nodes = salted_join(roots, component_ids, ["root"]).withColumnRenamed(
            "node", "offset"
        )
        return keep(
            corpus.catalog.join(
                sets.select("id", "size").toDF("offset", "n_shingles"), "offset"
            )
            .join(non_root_nodes, "offset", "left")
            .select(
                "digest",
                "copies",
                "n_shingles",
                F.coalesce("component_id", "first_id").alias("component_id"),
                F.col("root").isNull().alias("leads"),
            )
        )


def _find_components(
    sets: DataFrame, similarity: Similarity, chunk_shingles: int, store: Store
) -> DataFrame:
    """Map each set connected to a set with a smaller id (`node`) to its component's `root`."""
    chunked_sets = _assign_chunks(
        sets.withColumn("label", F.col("id")), chunk_shingles, store
    )
    parts = _build_posting_lists(chunked_sets, similarity, store)
    links = _join_tiles(
        _build_tiles(_pair_parts_with_first(parts), chunked_sets),
        _find_spanning_links,
        similarity,
        _LINKS,
    )
    roots = connected_components(store(links))
    # The star pass has already compared all sets in posting lists that span at most two chunks.
    wide_lists = parts.filter(F.col("n_parts") > 2)
    unresolved_ids = store(_distinct_member_ids(wide_lists, "chunk").drop("chunk"))
    if unresolved_ids.isEmpty():
        return roots
    labels = unresolved_ids.join(roots.withColumnRenamed("node", "id"), "id", "left")
    labelled_sets = sets.join(
        labels.select("id", F.coalesce("root", "id").alias("label")), "id"
    )
    tiles = _build_candidate_tiles(labelled_sets, similarity, chunk_shingles, store)
    links = store(_join_tiles(tiles, _find_spanning_links, similarity, _LINKS))
    return connected_components(links.union(roots))


def _assign_chunks(sets: DataFrame, chunk_shingles: int, store: Store) -> DataFrame:
    """Return the candidate sets with a `chunk` column. Sets sharing a `label` are already connected."""
    candidate_sets = sets.filter(F.col("n_shared") > 0).drop("light_cost", "heavy_cost")
    sort_cols = ["family", "label", "id"]
    # Let chunks span partitions, since the tile count is quadratic in the number of chunks.
    weights = candidate_sets.select(
        *sort_cols, F.greatest("n_shared", F.lit(_LEAST_WEIGHT)).alias("weight")
    )
    running_totals = with_running(weights, [], sort_cols, through=running_sum("weight"))
    chunks = running_totals.select(
        "id", F.floor(F.col("through") / chunk_shingles).alias("chunk")
    )
    return store(candidate_sets.drop("family").join(chunks, "id"))


def _build_posting_lists(
    chunked_sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Build the posting lists that can yield a new link, as one row per `signature` and `chunk`.

    Each row is one part of a list, and includes the list's part count and first part (`hub`).
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slice_by_size(
                similarity.count_postings(batch), _POSTINGS_PER_BATCH
            ):
                postings = similarity.postings(batch[row_slice])
                sets = (
                    batch[row_slice]
                    .select(["id", "label", "chunk", "size"])
                    .take(postings.row)
                )
                with_signature = sets.append_column(
                    "signature", pa.array(postings.signature)
                )
                yield with_signature.append_column("reach", pa.array(postings.reach))

    # The smaller set of a matching pair would also meet the threshold against a set of its own size.
    may_be_smaller = similarity.suffices(F.col("reach"), F.col("size"), F.col("size"))
    window = Window.partitionBy("signature")
    has_candidates = F.max("hopeful").over(window) & (
        F.min("low").over(window) < F.max("high").over(window)
    )
    return store(
        chunked_sets.drop("shared")
        .mapInArrow(
            emit_postings,
            "id long, label long, chunk long, size long, signature long, reach long",
        )
        .groupBy("signature", "chunk")
        .agg(
            F.collect_list("id").alias("ids"),
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.max(may_be_smaller).alias("hopeful"),
        )
        .withColumns(
            {
                "n_parts": F.count("*").over(window),
                "hub": F.min(F.struct("chunk", "ids")).over(window),
                "open": has_candidates,
            }
        )
        .filter("open")
        .drop("open", "hopeful")
    )


def _pair_parts_with_first(parts: DataFrame) -> DataFrame:
    """Pair each part of a posting list with the first part, or with itself if it is the only one."""
    spokes = parts.filter(
        (F.col("chunk") != F.col("hub.chunk")) | (F.col("n_parts") == 1)
    )
    chunk_pairs = spokes.select("hub.chunk", "chunk", F.array_union("hub.ids", "ids"))
    return chunk_pairs.toDF("chunk", "other_chunk", "ids")


def _pair_candidate_parts(parts: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair the parts of a posting list that may yield a new link.

    Parts that lie entirely within the list's largest component are never paired with each other.
    """
    label = F.when(F.col("low") == F.col("high"), F.col("low"))
    in_largest_component = label == F.mode(label, deterministic=True).over(
        Window.partitionBy("signature")
    )
    parts = parts.drop("hub").withColumn(
        "inside", in_largest_component.eqNullSafe(True)
    )
    outside_parts = parts.filter(~F.col("inside")).select(
        "signature", F.struct("*").alias("other")
    )
    other = F.col("other")
    return (
        salted_join(parts, outside_parts, ["signature"])
        .filter(F.col("inside") | (F.col("chunk") <= other.chunk))
        .filter(F.least("low", other.low) < F.greatest("high", other.high))
        .filter(
            similarity.suffices(
                F.least("reach", other.reach), F.col("size"), other.size
            )
        )
        .select(
            F.least("chunk", other.chunk).alias("chunk"),
            F.greatest("chunk", other.chunk).alias("other_chunk"),
            F.array_union("ids", other.ids).alias("ids"),
        )
    )


def _build_candidate_tiles(
    sets: DataFrame, similarity: Similarity, chunk_shingles: int, store: Store
) -> DataFrame:
    """Build tiles so that any two similar sets with different labels are in their chunks' tile."""
    chunked_sets = _assign_chunks(sets, chunk_shingles, store)
    return _build_tiles(
        _pair_candidate_parts(
            _build_posting_lists(chunked_sets, similarity, store), similarity
        ),
        chunked_sets,
    )


def _build_tiles(chunk_pairs: DataFrame, chunked_sets: DataFrame) -> DataFrame:
    """Join each (`chunk`, `other_chunk`) tile to the sets in `ids`. `home` is a set's own chunk."""
    sets = chunked_sets.withColumnRenamed("chunk", "home")
    return _distinct_member_ids(chunk_pairs, "chunk", "other_chunk").join(sets, "id")


def _join_tiles(
    tiles: DataFrame,
    join_fn: Callable[[Tile, pa.RecordBatch], pa.Table],
    similarity: Similarity,
    schema: str,
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        (sets,) = tile.sort_by("id").combine_chunks().to_batches()
        return join_fn(Tile(sets, similarity), sets)

    return tiles.groupBy("chunk", "other_chunk").applyInArrow(join_tile, schema)


def _find_spanning_links(tile: Tile, sets: pa.RecordBatch) -> pa.Table:
    """Return a spanning forest: just enough links to connect each component in the tile."""
    left, right = tile.spanning_links(sets["label"].to_numpy())
    return pa.table({"left": sets["id"].take(left), "right": sets["id"].take(right)})


def _list_links(tile: Tile, sets: pa.RecordBatch) -> pa.Table:
    rows, neighbors, overlaps = zip(*tile.links_across(_join_sides(sets)), strict=True)
    left = sets["id"].take(np.repeat(rows, [*map(len, neighbors)]))
    right = sets["id"].take(np.concatenate(neighbors))
    return pa.table({"left": left, "right": right, "overlap": np.concatenate(overlaps)})


def _count_tile_links(tile: Tile, sets: pa.RecordBatch) -> pa.Table:
    """For each set, sum `copies` over the sets it matches in the tile."""
    copies = sets["copies"].to_numpy()
    counts = np.zeros(len(sets), dtype=np.int64)
    for row, neighbors, _ in tile.links_across(_join_sides(sets)):
        counts[row] += copies[neighbors].sum()
        counts[neighbors] += copies[row]
    return pa.table({"id": sets["id"], "n": counts}).filter(counts > 0)


def _join_sides(sets: pa.RecordBatch) -> np.ndarray:
    """Return the join side of each set.

    Sets from the same chunk are compared only in its self-join tile, to avoid duplicate links.
    """
    return sets[
        "id" if sets["chunk"][0] == sets["other_chunk"][0] else "home"
    ].to_numpy()


def _distinct_member_ids(id_lists: DataFrame, *chunk_cols: str) -> DataFrame:
    """Return each distinct `id` per chunk or tile. The chunk size bounds the collected arrays."""
    distinct_ids = F.array_distinct(F.flatten(F.collect_set("ids")))
    return id_lists.groupBy(*chunk_cols).agg(F.explode(distinct_ids).alias("id"))


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and each hash's text index."""
    words, text_indices = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `width` still produces a single shingle.
    padded = np.zeros(len(words) + width * len(texts), dtype=np.uint64)
    padded[np.arange(len(words)) + width * text_indices] = arrays.hash_words(words)
    shingles = padded
    for offset in range(1, width):
        shingles = arrays.combine_hashes(shingles[:-1], padded[offset:])
    n_words = np.bincount(text_indices, minlength=len(texts))
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.lengths_to_offsets(n_words + width)[:-1]
    for start, end in zip(starts.tolist(), (starts + counts).tolist(), strict=True):
        shingles[start:end].sort()
    shingles = shingles[arrays.concat_ranges(starts, counts)]
    text_indices = arrays.parent_indices(counts)
    is_first = arrays.run_start_mask(shingles, text_indices)
    return shingles[is_first], text_indices[is_first]


def _build_shingle_sets(
    block: pa.RecordBatch, frequencies: Frequencies, width: int, similarity: Similarity
) -> pa.Table:
    text_batches = (block[row_slice] for row_slice in arrays.slice_texts(block["text"]))
    set_batches = (
        _describe(texts, frequencies, width, similarity) for texts in text_batches
    )
    return pa.Table.from_batches(set_batches)


def _describe(
    texts: pa.RecordBatch, frequencies: Frequencies, width: int, similarity: Similarity
) -> pa.RecordBatch:
    """Build one shingle set record per text.

    For a set that can match another, `shared` holds its shared shingles by ascending frequency.
    `family` is the smallest of those hashes, which similar sets usually have in common.
    `light_cost` is the cost of its subsets if treated as light, and `heavy_cost` estimates the
    postings it scans if treated as heavy.
    """
    shingles, text_indices = _shingles(texts["text"], width)
    doc_freqs = frequencies(shingles)
    sizes = np.bincount(text_indices, minlength=len(texts))
    n_shared = np.bincount(text_indices[doc_freqs > 1], minlength=len(texts))
    slack = n_shared - similarity.least_overlap(sizes)
    n_shared[slack < 0] = 0
    can_match = (doc_freqs > 1) & (slack >= 0)[text_indices]
    shingles = shingles[can_match].view(np.int64)
    text_indices = text_indices[can_match]
    doc_freqs = doc_freqs[can_match]
    starts = arrays.lengths_to_offsets(n_shared)[:-1]
    order = np.argsort(text_indices << 32 | doc_freqs, kind="stable")
    prefix_lengths = np.clip(slack + 2, 0, n_shared)
    prefix = order[arrays.concat_ranges(starts, prefix_lengths)]
    capped_freqs = np.minimum(doc_freqs[prefix], _CHARGED_LIST_LENGTH)
    scan_costs = np.bincount(text_indices[prefix], capped_freqs, minlength=len(texts))
    return pa.record_batch(
        {
            "id": texts["offset"],
            "size": sizes,
            "n_shared": n_shared,
            "prefix": arrays.to_list_array(shingles[prefix], prefix_lengths),
            "shared": arrays.to_list_array(shingles[order], n_shared),
            "family": np.append(shingles, 0)[starts],
            "light_cost": _SUBSET_COST * prefix_lengths * (prefix_lengths - 1) // 2,
            "heavy_cost": scan_costs.astype(np.int64),
        }
    )
