"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles.

Fingerprints are deduplicated first, so any number of exact copies costs a single row. Similar
fingerprints are linked by the range join in `popcount_join` and grouped into connected components.
Apart from the final filter, only ids and fingerprints are shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.llm.documents import map_texts, match_documents, text_key
from tallydock.llm.popcount_join import find_spanning_edges
from tallydock.llm.words import Words, counts_to_offsets, concat_ranges, to_bytes
from tallydock.operators.components import connected_components
from tallydock.operators.joins import join_lookup
from tallydock.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash `fingerprint` column, the bitwise majority of each text's shingle hashes.

    Shingles are all sequences of `shingle_words` consecutive words, including duplicates. They are
    ASCII-lowercased, joined with single spaces and hashed with XXH64. A shorter text forms a single
    shingle, and tied bits are 0. Null or blank text has fingerprint 0. Long texts are not truncated.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        return [_majority_bits(*_shingle_hashes(texts, shingle_words))]

    return map_texts(docs, lambda: compute_fingerprints, "fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `fingerprint`, `group` and `component_id` for each input row.

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. `component_id` is the group's smallest `doc_id`, or null if it has none; `group`
    is unique per group even when ids are duplicated. Null and blank texts are linked like any other
    text with fingerprint 0. Duplicate rows are kept, other columns are ignored, and empty input
    gives empty output.
    """
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    fingerprints = materialize(with_fingerprint(texts, shingle_words).drop("text"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(find_spanning_edges(nodes, max_distance))
    grouped = materialize(
        nodes.join(
            components.toDF("fingerprint", "group"), "fingerprint", "left"
        ).withColumn("group", F.coalesce("group", "fingerprint"))
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return fingerprints.join(
        join_lookup(grouped, component_ids, "group"), "fingerprint"
    ).select("doc_id", "text_key", "fingerprint", "group", "component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one unmodified row of `docs` per group from `find_near_duplicate_groups`.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily. Other columns pass through, and empty input gives empty output.
    """
    row_counts = groups.groupBy("group", "doc_id", "text_key").count()
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    min_keys = groups.groupBy("group").agg(F.min(sort_key).alias("first"))
    is_canonical = sort_key == F.col("first")
    affected = materialize(
        join_lookup(row_counts, min_keys, "group")
        .filter(~is_canonical | (F.col("count") > 1))
        .select("doc_id", "text_key", is_canonical.alias("stays"))
    )
    key_col = temp_column_name(docs, "key")
    duplicates = match_documents(docs, affected.filter("stays"), "semi").withColumn(
        key_col, text_key()
    )
    deduplicated = duplicates.dropDuplicates(["doc_id", key_col]).drop(key_col)
    return match_documents(docs, affected, "anti").union(deduplicated)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = Words(pc.ascii_lower(texts))
    data, offsets = to_bytes(words.values)
    joined = np.insert(data, offsets[1:], 0x20).tobytes()
    offsets = offsets + np.arange(len(offsets))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    digest = xxhash.xxh64_intdigest
    spans = zip(offsets[starts].data, (offsets[ends] - 1).data)
    hashes = (digest(joined[start:end], SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = counts > 0
    starts = counts_to_offsets(counts)[:-1][non_empty]
    thresholds = counts[non_empty] // 2
    signed_hashes = hashes.view(np.int64)
    fingerprints = np.zeros(len(counts), np.int64)
    for bit in range(64):
        bit_counts = np.add.reduceat(signed_hashes >> bit & 1, starts)
        fingerprints[non_empty] |= (bit_counts > thresholds).astype(np.int64) << bit
    return fingerprints
