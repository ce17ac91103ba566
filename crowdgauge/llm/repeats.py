"""Remove repeated passages from a corpus, using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so that every window contains a complete block.

1. *Probe.* The blocks form the index, which is probed with a block-length rolling hash at every
   word. When a probe matches a block, both positions become anchors.
2. *Extend.* Each anchor is extended left and right to every full window around it, and these
   candidates are compared by 128-bit fingerprints. This rejects false positives and identifies
   the first occurrence without comparing the occurrences of a common passage pairwise.
3. *Remove.* Overlapping or adjacent duplicate windows merge into one span, which is removed.

Both comparisons partition hashes into buckets whose count scales with the corpus. Hashes are
packed into arrays, so only a few bytes are shuffled per word. To avoid skew, a hash that repeats
within a batch is sent to its bucket only once, and its other occurrences are resolved map-side.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm import tasks
from crowdgauge.llm.words import (
    Words,
    window_coverage_mask,
    first_occurrence_mask,
    factorize,
    mix64,
)
from crowdgauge.operators.joins import add_lookup_columns, lookup_join
from crowdgauge.sources.scratch import materialize, releasing_shuffles, temporary_tables

Entries = dict[str, np.ndarray]

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_MIN_BUCKETS = 256

# A probe packs 30 hash bits above these two flag bits; its bucket encodes additional hash bits.
_IS_BLOCK, _IS_SETTLED, _FLAGS = 1, 2, 3

_PROBE_PACKET_SCHEMA = "bucket int, probe array<int>, doc_id array<bigint>"
_WINDOW_PACKET_SCHEMA = (
    "bucket int, high array<bigint>, low array<bigint>, doc_id array<bigint>, "
    "version array<int>, start array<int>, settled array<boolean>"
)
_RESULT_SCHEMA = (
    "n_words bigint, n_removed bigint, repeats array<struct<start: bigint, end: bigint>>, "
    "kept_text string"
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Add `n_words`, `n_removed`, `repeats` and `kept_text`, replacing columns of those names.

    A word is removed if it is part of `window` consecutive words that also occur earlier: in a
    document with a smaller `doc_id`, or at a smaller offset under the same ID. `repeats` lists the
    removed spans as zero-based word offsets [start, end). `kept_text` is the text without those
    spans and without the whitespace following each removed word.

    All rows are preserved. Null text is treated as empty, and long texts are never truncated.
    Duplicate rows do not count as repeats of each other, so they get the same result. Rows with
    a null ID are excluded from matching: they lose no words and cause no removals in other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    block = (window + 1) // 2
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), tasks.text_or_empty().alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(_MIN_BUCKETS, total_bytes // _TEXT_BYTES_PER_BUCKET)
    with temporary_tables(docs.sparkSession) as checkpoint, releasing_shuffles(
        docs.sparkSession
    ):
        # The anchor table grows with the amount of repeated text, so always use a shuffle join.
        anchored_df = lookup_join(
            texts,
            checkpoint(_find_anchors(texts, block, buckets)),
            ["doc_id"],
            fits=False,
        )
        repeats_df = materialize(
            _find_repeated_windows(anchored_df, window, block, buckets)
        )

    version_col = tasks.temp_column_name()
    starts_col = tasks.temp_column_name()
    joined_df = add_lookup_columns(
        docs.withColumn(version_col, F.hash(tasks.text_or_empty())),
        repeats_df.toDF("doc_id", version_col, starts_col),
        ["doc_id", version_col],
    )
    inputs = tasks.text_or_empty().cast("binary"), F.col(starts_col)
    return tasks.add_columns(
        joined_df, partial(_remove_windows_from_batch, window), _RESULT_SCHEMA, *inputs
    ).drop(version_col, starts_col)


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort and number the rows in each partition, so that task retries produce the same batches.

    `version` distinguishes different texts that share a `doc_id`.
    """
    sorted_df = texts.withColumn("version", F.hash("text")).sortWithinPartitions(
        "doc_id", "version"
    )
    return sorted_df.withColumn("row", F.monotonically_increasing_id())


def _pack(partition_keys: np.ndarray, buckets: int, entries: Entries) -> tasks.Columns:
    """Group entries into one row per bucket, with one array per field."""
    bucket_ids = (partition_keys % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, sizes = np.unique(bucket_ids[order], return_counts=True)
    packed = {
        name: tasks.list_array(sizes, values[order]) for name, values in entries.items()
    }
    return {"bucket": unique_ids} | packed


def _unpack(packets: pa.RecordBatch) -> Entries:
    names = [name for name in packets.schema.names if name != "bucket"]
    return {
        name: packets[name].flatten().to_numpy(zero_copy_only=False) for name in names
    }


def _find_anchors(texts: DataFrame, block: int, buckets: int) -> DataFrame:
    """Return (doc_id, anchors): truncated hashes of each document's matched probes and blocks."""
    emit_probes = partial(_emit_probes, block, buckets)
    packets = tasks.map_texts(
        _sort_deterministically(texts), emit_probes, _PROBE_PACKET_SCHEMA
    )
    matches_df = tasks.map_groups(
        packets, ["bucket"], _match_probes_to_blocks, "doc_id bigint, anchor int"
    )
    return matches_df.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.int32) & ~_FLAGS


def _emit_probes(block: int, buckets: int, batch: pa.RecordBatch) -> tasks.Columns:
    words = Words(batch["text"])
    is_valid_start = words.starts_window(block)
    hashes = words.window_hashes(block)[is_valid_start]
    rows = words.rows[is_valid_start]
    hash_ids = factorize(hashes)
    is_block = (
        np.bincount(hash_ids, words.positions[is_valid_start] % block == 0)[hash_ids]
        > 0
    )
    is_settled = np.bincount(hash_ids)[hash_ids] > 1
    flags = (_IS_BLOCK * is_block + _IS_SETTLED * is_settled).astype(np.int32)
    row_hashes = mix64(batch["row"].to_numpy())[rows]
    partition_keys = np.where(first_occurrence_mask(hash_ids), hashes >> 32, row_hashes)
    entries = {
        "probe": _truncate_hashes(hashes) | flags,
        "doc_id": batch["doc_id"].to_numpy()[rows],
    }
    return _pack(partition_keys, buckets, entries)


def _match_probes_to_blocks(packets: pa.RecordBatch) -> tasks.Columns:
    entries = _unpack(packets)
    probes = entries["probe"]
    hash_ids = factorize(_truncate_hashes(probes))
    has_block_match = (np.bincount(hash_ids) > 1) & (
        np.bincount(hash_ids, probes & _IS_BLOCK) > 0
    )
    is_anchor = has_block_match[hash_ids] | (probes & _IS_SETTLED > 0)
    return {
        "doc_id": entries["doc_id"][is_anchor],
        "anchor": _truncate_hashes(probes[is_anchor]),
    }


def _find_repeated_windows(
    anchored_df: DataFrame, window: int, block: int, buckets: int
) -> DataFrame:
    """Return (doc_id, version, starts): a bitmap of duplicate window starts, in 64-bit chunks."""
    emit_windows = partial(_emit_candidate_windows, window, block, buckets)
    packets = tasks.map_texts(
        _sort_deterministically(anchored_df), emit_windows, _WINDOW_PACKET_SCHEMA
    )
    bitmap_schema = "doc_id bigint, version int, chunk int, bits bigint"
    return (
        tasks.map_groups(packets, ["bucket"], _build_duplicate_bitmaps, bitmap_schema)
        .groupBy("doc_id", "version", "chunk")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("chunk", "bits")).alias("starts"))
    )


def _emit_candidate_windows(
    window: int, block: int, buckets: int, batch: pa.RecordBatch
) -> tasks.Columns:
    words = Words(batch["text"])
    anchors = batch["anchors"]
    anchor_rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(anchors).to_numpy()
    )
    anchor_keys = (anchor_rows << 32) + anchors.flatten().to_numpy()
    probe_keys = (words.rows << 32) + _truncate_hashes(words.window_hashes(block))
    anchor_starts = np.flatnonzero(
        pc.is_in(probe_keys, pa.array(anchor_keys)).to_numpy(zero_copy_only=False)
    )
    # A window's first complete block starts within its first `block` words.
    is_candidate = window_coverage_mask(
        anchor_starts - block + 1, block, len(probe_keys)
    ) & words.starts_window(window)
    rows = words.rows[is_candidate]
    entries = {
        "high": words.window_hashes(window, seed=1)[is_candidate].view(np.int64),
        "low": words.window_hashes(window, seed=2)[is_candidate].view(np.int64),
        "start": words.positions[is_candidate].astype(np.int32),
    } | {name: batch[name].to_numpy()[rows] for name in ("doc_id", "version", "row")}
    entries, is_duplicate = _mark_duplicate_windows(entries)
    partition_keys = mix64(np.where(is_duplicate, entries.pop("row"), entries["high"]))
    # Known duplicates need no fingerprint, so zero it out to improve shuffle compression.
    entries["high"][is_duplicate] = entries["low"][is_duplicate] = 0
    return _pack(partition_keys, buckets, entries | {"settled": is_duplicate})


def _mark_duplicate_windows(entries: Entries) -> tuple[Entries, np.ndarray]:
    """Sort windows, drop those from duplicate rows, and flag those with an earlier occurrence."""
    sort_keys = ("high", "low", "doc_id", "start", "version")
    order = np.lexsort([entries[name] for name in reversed(sort_keys)])
    changes = np.ones((len(sort_keys), len(order)), bool)
    for change, name in zip(changes, sort_keys):
        change[1:] = np.diff(entries[name][order]) != 0
    is_new_window, is_new_position, is_distinct = (
        changes[:depth].any(axis=0) for depth in (2, 4, 5)
    )
    occurrence_ids = np.cumsum(is_new_position)
    is_duplicate = occurrence_ids > np.maximum.accumulate(
        occurrence_ids * is_new_window
    )
    distinct_entries = {
        name: values[order[is_distinct]] for name, values in entries.items()
    }
    return distinct_entries, is_duplicate[is_distinct]


def _build_duplicate_bitmaps(packets: pa.RecordBatch) -> tasks.Columns:
    entries, is_duplicate_in_bucket = _mark_duplicate_windows(_unpack(packets))
    is_duplicate = is_duplicate_in_bucket | entries["settled"]
    chunks, bit_offsets = np.divmod(entries["start"][is_duplicate], 64)
    doc_keys = {name: entries[name][is_duplicate] for name in ("doc_id", "version")}
    return doc_keys | {
        "chunk": chunks,
        "bits": np.left_shift(1, bit_offsets, dtype=np.int64),
    }


def _remove_windows_from_batch(
    window: int, texts: pa.Array, bitmaps: pa.Array
) -> tasks.Columns:
    results = map(
        partial(_remove_windows_from_text, window),
        texts.to_pylist(),
        bitmaps.to_pylist(),
    )
    return dict(zip(("n_words", "n_removed", "repeats", "kept_text"), zip(*results)))


def _remove_windows_from_text(
    window: int, text: bytes, bitmap: list[dict] | None
) -> tuple:
    text_bytes = np.frombuffer(text, np.uint8)
    in_word = ~_IS_SPACE[text_bytes]
    word_starts = np.flatnonzero(in_word & ~np.append(False, in_word)[:-1])
    if not bitmap:
        return len(word_starts), 0, [], text
    chunks, bits = (
        np.array([entry[name] for entry in bitmap]) for name in ("chunk", "bits")
    )
    entry_indices, bit_offsets = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    is_removed = window_coverage_mask(
        64 * chunks[entry_indices] + bit_offsets, window, len(word_starts)
    )
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_bounds = [
        0,
        *np.append(word_starts, len(text))[span_bounds].tolist(),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    repeats = list(zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist()))
    return len(word_starts), int(is_removed.sum()), repeats, kept_text
