"""Exact substring deduplication across documents, using a suffix sort with distributed prefix doubling.

Ranking every suffix would shuffle on the order of 100x the corpus size. Suffixes are therefore bucketed by the anchor
(minimizer) of their first bytes (see :mod:`sillon.llm.segments`) and dropped from the sort once their rank is final:

1. Identical texts are deduplicated, keeping the lowest document id. Anchors are then shuffled, and a suffix whose
   anchor occurs in no other text is unique.
2. Segments with shared anchors are shuffled and deduplicated, again keeping the lowest document id.
3. Where a bucket still holds distinct segments, their suffixes are ranked by prefix doubling until they are unique
   or the length threshold is reached. Suffixes with equal ranks are duplicates of the one in the earliest document.
4. Hot buckets are split instead, to handle skew: longer anchors divide their segments into pieces of a few windows,
   which are shuffled and compared window by window.

No step introduces false positives or negatives: anchors only select candidates, and equality is checked on the bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.frames import (
    Columns,
    StepMaterializer,
    add_columns,
    document_id,
    materialize_result,
    look_up,
    map_batches,
    map_groups,
    text_bytes,
    text_digest,
)
from sillon.llm.prefix_doubling import find_tied_suffixes
from sillon.llm.segments import MIN_WINDOW_BYTES, Segments
from sillon.operators.keyed import MAX_BROADCAST_KEYS, attach

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_PIECES_SCHEMA = "anchor long, body binary, owner long, name long, shift int"
_MAX_DOC_ID = 2**63 - 1
# The seed of Spark's xxhash64, so that Python tasks can reproduce the segment hashes in the `name` column.
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class RepeatRules:
    """Deduplication settings. ``min_bytes`` is the minimum match length; the rest only affect performance.

    Each shuffle group compares the anchors of ``exchange_bytes`` of text, and each task ranks ``task_segments``
    segments. A bucket with more than ``hot_segments`` segments is split by longer anchors, and then by whole windows
    if it is still too large for one task.
    """

    min_bytes: int = 50
    exchange_bytes: int = 2**24
    task_segments: int = 2**15
    hot_segments: int = 2**8

    def __post_init__(self) -> None:
        if self.min_bytes < MIN_WINDOW_BYTES:
            raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")


def remove_repeats(docs_df: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a lower id.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as half-open byte ranges, and ``kept_bytes``, which
    may end inside a UTF-8 character. Matches are found on the original input and never cross document boundaries;
    repeats within one document are kept. Null texts are treated as empty, and long texts are never truncated. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Empty input gives empty output.
    """
    doc_order = F.coalesce(document_id(), F.lit(_MAX_DOC_ID))
    rows_df = docs_df.select(
        doc_order.alias("owner"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )
    with StepMaterializer(docs_df.sparkSession) as materializer:
        texts_df = materializer.keep(
            rows_df.groupBy("digest", F.length("text").alias("size")).agg(
                F.min("owner").alias("owner")
            )
        )
        (total_bytes,) = texts_df.agg(F.coalesce(F.sum("size"), F.lit(0))).first()
        shared_anchors_df = _find_shared_anchors(
            rows_df, total_bytes // rules.exchange_bytes + 1, rules
        )
        texts_df = materializer.keep(
            texts_df.join(
                shared_anchors_df, F.xxhash64("digest") == F.col("key"), "left"
            ).drop("key", "size")
        )

        originals_df = rows_df.join(
            texts_df.where(F.isnotnull("shared")).hint("shuffle_hash"),
            ["digest", "owner"],
        )
        segments_df = map_batches(
            originals_df.drop("digest"),
            partial(_split_into_segments, rules),
            "anchor long, body binary, owner long",
        )
        segments_df = materializer.keep(
            segments_df.groupBy("anchor", "body").agg(F.min("owner").alias("owner"))
        )
        repeats_df = materialize_result(
            _attach_repeat_masks(
                texts_df,
                originals_df,
                _find_segment_repeats(segments_df, rules, materializer),
                rules,
                materializer,
            )
        )

    joined_df, repeat_info = look_up(docs_df, repeats_df, digest=text_digest())
    # An exact duplicate of an earlier text has every window removed, so it does not need the per-segment masks.
    is_copy = doc_order != repeat_info["owner"]
    input_cols = {
        name: F.when(~is_copy, repeat_info[name])
        for name in ("shared", "names", "repeated")
    }
    cleaned_df = add_columns(
        joined_df,
        partial(_remove_repeated_bytes, rules),
        _RESULT_SCHEMA,
        text=text_bytes(),
        is_copy=is_copy,
        **input_cols,
    )
    return cleaned_df.drop(repeat_info)


def _find_shared_anchors(
    rows_df: DataFrame, groups: int, rules: RepeatRules
) -> DataFrame:
    """Return, for each text ``key``, the low 32 bits of the anchors that also occur in another text."""
    keyed_df = rows_df.select(F.xxhash64("digest").alias("key"), "text")
    packed_df = map_batches(
        keyed_df,
        partial(_partition_anchors, rules, groups),
        "group long, anchors binary, keys binary",
    )
    shared_anchors_df = map_groups(
        packed_df, ["group"], _emit_shared_anchors, "key long, anchor int"
    )
    return shared_anchors_df.groupBy("key").agg(F.collect_set("anchor").alias("shared"))


def _group_by_anchor(
    anchors: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one entry per anchor, and of the entries whose anchor occurs under multiple keys."""
    order = np.argsort(anchors, kind="stable")
    order = order[arrays.run_start_mask(anchors[order], keys[order])]
    is_first = arrays.run_start_mask(anchors[order])
    return order[is_first], order[~(is_first & np.roll(is_first, -1))]


def _partition_anchors(
    rules: RepeatRules, groups: int, key: pa.Array, text: pa.Array
) -> Columns:
    """Hash-partition a batch's anchors into one packed row per group.

    An anchor's group gets one entry per batch, however many texts contain the anchor. Texts that share an anchor within
    the batch must still be matched with each other, so their entries all go to a group chosen by a per-batch salt.
    """
    segments = Segments.of(text, rules.min_bytes)
    anchors = segments.anchors
    keys = key.to_numpy()[segments.texts]
    first_indices, shared_indices = map(np.sort, _group_by_anchor(anchors, keys))
    indices = np.concatenate([first_indices, shared_indices])
    salt = np.bitwise_xor.reduce(key.to_numpy()).astype(np.uint64)
    group_ids = np.concatenate(
        [anchors[first_indices], np.full(len(shared_indices), salt)]
    ) % np.uint64(groups)
    order = np.argsort(group_ids.astype(np.min_scalar_type(groups)), kind="stable")
    indices = indices[order]
    group_ids = group_ids[order].astype(np.int64)
    starts = np.flatnonzero(arrays.run_start_mask(group_ids))
    offsets = 8 * np.append(starts, len(indices))
    return {
        "group": group_ids[starts],
        "anchors": arrays.pack_bytes(anchors[indices].view(np.uint8), offsets),
        "keys": arrays.pack_bytes(keys[indices].view(np.uint8), offsets),
    }


def _emit_shared_anchors(parcels: pa.Table) -> Columns:
    packed_columns = (parcels[name].combine_chunks() for name in ("anchors", "keys"))
    anchors, keys = (
        arrays.unpack_bytes(column)[0].view(np.int64) for column in packed_columns
    )
    shared_indices = np.sort(_group_by_anchor(anchors, keys)[1])
    return {
        "key": keys[shared_indices],
        "anchor": anchors[shared_indices].astype(np.int32),
    }


def _is_shared(segments: Segments, shared: pa.Array) -> np.ndarray:
    shared_anchors, offsets = arrays.unpack_lists(shared)
    shared_keys = np.sort(
        arrays.offsets_to_row_indices(offsets) << 32 | shared_anchors.view(np.uint32)
    )
    return arrays.isin_sorted(
        segments.texts << 32 | segments.anchors.astype(np.uint32), shared_keys
    )


def _split_into_segments(
    rules: RepeatRules, owner: pa.Array, text: pa.Array, shared: pa.Array
) -> Columns:
    segments = Segments.of(text, rules.min_bytes)
    segments = segments.where(_is_shared(segments, shared))
    return {
        "anchor": segments.anchors.view(np.int64),
        "body": segments.bodies(),
        "owner": owner.take(segments.texts),
    }


def _find_segment_repeats(
    segments: DataFrame, rules: RepeatRules, materializer: StepMaterializer
) -> DataFrame:
    """Return each segment's hash (``name``), earliest document (``owner``) and bit ``mask`` of repeated windows.

    A segment can appear in several rows; its masks must be combined with bitwise OR.
    """
    hashed_df = segments.withColumn("name", F.xxhash64("body"))
    hot_anchors_df = _find_hot_anchors(rules.hot_segments, segments, materializer)
    num_partitions = max(
        segments.count() // rules.task_segments,
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    ranked_masks_df = _find_repeats_by_rank(
        hashed_df.join(hot_anchors_df, "anchor", "anti").repartition(
            num_partitions, "anchor"
        ),
        rules,
    )
    hot_masks_df = _find_repeats_in_hot_buckets(
        hashed_df.join(hot_anchors_df, "anchor", "semi"), rules, materializer
    )

    return (
        hashed_df.select("owner", "name", F.lit(0).cast("long").alias("mask"))
        .union(ranked_masks_df)
        .union(hot_masks_df)
    )


def _find_hot_anchors(
    size: int, segments: DataFrame, materializer: StepMaterializer
) -> DataFrame:
    """Return anchors with more than ``size`` segments, broadcast if small enough to avoid shuffling the segments."""
    anchors_df = materializer.keep(
        segments.groupBy("anchor").count().where(F.col("count") > size).select("anchor")
    )
    return (
        F.broadcast(anchors_df)
        if anchors_df.count() <= MAX_BROADCAST_KEYS
        else anchors_df
    )


def _split_into_pieces(
    rules: RepeatRules,
    anchor: pa.Array,
    body: pa.Array,
    owner: pa.Array,
    name: pa.Array,
) -> Columns:
    """Split segments into pieces, each with its parent's ``name`` and its window offset (``shift``) in that parent."""
    pieces = Segments.of(body, rules.min_bytes, fine=True)
    return {
        "anchor": pieces.anchors.view(np.int64) ^ anchor.to_numpy()[pieces.texts],
        "body": pieces.bodies(),
        "owner": owner.take(pieces.texts),
        "name": name.take(pieces.texts),
        "shift": (pieces.starts - pieces.text_offsets[pieces.texts]).astype(np.int32),
    }


def _attach_repeat_masks(
    texts: DataFrame,
    originals_df: DataFrame,
    masks_df: DataFrame,
    rules: RepeatRules,
    materializer: StepMaterializer,
) -> DataFrame:
    """Add to each text the hashes (``names``) and ``repeated`` window masks of the segments that first occur in it.

    An id normally identifies one text. Texts with duplicate or null ids are segmented again and joined to the masks of
    their own segments, so that each collected list is bounded by the size of a single text.
    """

    def join_masks(df: DataFrame, keyed_masks_df: DataFrame, key: str) -> DataFrame:
        pairs = F.collect_list(F.struct("name", "mask")).alias("pairs")
        list_cols = F.col("pairs.name").alias("names"), F.col("pairs.mask").alias(
            "repeated"
        )
        return df.join(
            keyed_masks_df.groupBy(key).agg(pairs).select(key, *list_cols), key, "left"
        )

    duplicate_ids_df = (
        texts.groupBy("owner").count().where(F.col("count") > 1).select("owner")
    )
    if duplicate_ids_df.isEmpty():
        return join_masks(texts, masks_df, "owner")

    duplicate_ids_df, masks_df = materializer.keep(duplicate_ids_df), materializer.keep(
        masks_df
    )
    filter_unique_ids, filter_duplicate_ids = (
        partial(attach, lookup=duplicate_ids_df, keys=["owner"], how=how)
        for how in ("anti", "semi")
    )
    keyed_df = filter_duplicate_ids(originals_df).select(
        F.struct("owner", "digest").alias("owner"), "text", "shared"
    )
    segments_df = map_batches(
        keyed_df,
        partial(_split_into_segments, rules),
        "body binary, owner struct<owner: long, digest: binary>",
    )
    digest_masks_df = attach(
        segments_df.select("owner.*", F.xxhash64("body").alias("name")).distinct(),
        masks_df,
        ["owner", "name"],
        "inner",
    )
    return join_masks(
        filter_unique_ids(texts), filter_unique_ids(masks_df), "owner"
    ).unionByName(join_masks(filter_duplicate_ids(texts), digest_masks_df, "digest"))


def _find_repeats_by_rank(segments: DataFrame, rules: RepeatRules) -> DataFrame:
    anchor_window = Window.partitionBy("anchor")
    flagged_df = segments.withColumn(
        "contested",
        F.min("owner").over(anchor_window) < F.max("owner").over(anchor_window),
    )
    suffixes_df = find_tied_suffixes(
        flagged_df.where("contested"), "anchor", ["name", "owner"], rules.min_bytes
    )
    rank_window = Window.partitionBy("anchor", "rank", "next_rank")
    return _aggregate_masks(
        suffixes_df.withColumn("first", F.min("owner").over(rank_window))
    )


def _find_repeats_in_hot_buckets(
    segments: DataFrame, rules: RepeatRules, materializer: StepMaterializer
) -> DataFrame:
    """Split segments into pieces and compare them in groups of about ``task_segments``, keeping buckets intact."""
    pieces_df = materializer.keep(
        map_batches(segments, partial(_split_into_pieces, rules), _PIECES_SCHEMA)
    )
    oversized_anchors_df = _find_hot_anchors(
        rules.task_segments, pieces_df, materializer
    )
    group_id = F.pmod("anchor", F.lit(pieces_df.count() // rules.task_segments + 1))
    grouped_df = (
        pieces_df.join(oversized_anchors_df, "anchor", "anti")
        .withColumn("group", group_id)
        .drop("anchor")
    )
    masks_df = map_groups(
        grouped_df,
        ["group"],
        partial(_compare_pieces, rules),
        "owner long, name long, mask long",
    )
    return masks_df.union(
        _repeats_by_window(
            pieces_df.join(oversized_anchors_df, "anchor", "semi"), rules
        )
    )


def _compare_pieces(rules: RepeatRules, pieces: pa.Table) -> Columns:
    """Return the masks of pieces that share a window with a piece from an earlier document."""
    owner, name, shift = (
        pieces[column].to_numpy() for column in ("owner", "name", "shift")
    )
    data, offsets = arrays.unpack_bytes(pieces["body"].combine_chunks())
    window_counts = np.diff(offsets) - rules.min_bytes + 1
    windows = np.lib.stride_tricks.sliding_window_view(data, rules.min_bytes)[
        arrays.concat_ranges(offsets[:-1], window_counts)
    ]
    packed_windows = arrays.pack_bytes(
        windows.ravel(), rules.min_bytes * np.arange(len(windows) + 1)
    )
    window_codes = packed_windows.dictionary_encode().indices.to_numpy()
    window_owners = np.repeat(owner, window_counts)
    min_owners = np.full(len(window_codes), _MAX_DOC_ID)
    np.minimum.at(min_owners, window_codes, window_owners)
    bits = (window_owners > min_owners[window_codes]).astype(
        np.int64
    ) << arrays.concat_ranges(shift, window_counts)
    masks = np.bitwise_or.reduceat(bits, arrays.lengths_to_offsets(window_counts)[:-1])
    return {
        "owner": owner[masks != 0],
        "name": name[masks != 0],
        "mask": masks[masks != 0],
    }


def _repeats_by_window(segments: DataFrame, rules: RepeatRules) -> DataFrame:
    """Find repeats in buckets too large for one task by grouping on the whole window, so groups hold only matches."""
    suffixes_df = segments.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.length("body") - rules.min_bytes))
    )
    window_bytes = F.substring("body", F.col("position") + 1, rules.min_bytes)
    windows_df = suffixes_df.withColumns(
        {"body": window_bytes, "position": F.col("shift") + F.col("position")}
    )
    return _aggregate_masks(
        attach(
            windows_df,
            windows_df.groupBy("body").agg(F.min("owner").alias("first")),
            ["body"],
            "inner",
        )
    )


def _aggregate_masks(suffixes_df: DataFrame) -> DataFrame:
    duplicates_df = suffixes_df.where(F.col("owner") > F.col("first"))
    mask = F.bit_or(F.expr("shiftleft(1L, position)")).alias("mask")
    return duplicates_df.groupBy("anchor", "owner", "name").agg(mask).drop("anchor")


def _remove_repeated_bytes(
    rules: RepeatRules,
    text: pa.Array,
    is_copy: pa.Array,
    shared: pa.Array,
    names: pa.Array,
    repeated: pa.Array,
) -> Columns:
    segments = Segments.of(text, rules.min_bytes)
    segments = segments.where(
        _is_shared(segments, shared)
        | is_copy.to_numpy(zero_copy_only=False)[segments.texts]
    )
    masks = _repeated_window_masks(segments, names, repeated)
    window_positions = arrays.concat_ranges(0, segments.windows)
    is_repeat = np.repeat(masks, segments.windows) >> window_positions & 1 == 1

    # Offset each text by its index so that spans from adjacent texts are not merged.
    shifted_offsets = segments.text_offsets + np.arange(len(text) + 1)
    window_starts = (
        np.repeat(segments.starts + segments.texts, segments.windows) + window_positions
    )[is_repeat]
    starts, ends = arrays.merge_spans(window_starts, window_starts + rules.min_bytes)
    span_offsets = np.searchsorted(starts, shifted_offsets)
    text_indices = arrays.offsets_to_row_indices(span_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - shifted_offsets[text_indices], ends - shifted_offsets[text_indices]],
        ["start", "end"],
    )

    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = np.delete(
        segments.data, arrays.concat_ranges(starts - text_indices, ends - starts)
    )
    return {
        "n_bytes": np.diff(segments.text_offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed_spans": arrays.pack_lists(spans, span_offsets),
        "kept_bytes": arrays.pack_bytes(
            kept_bytes, segments.text_offsets - cumulative_removed
        ),
    }


def _repeated_window_masks(
    segments: Segments, names: pa.Array, repeated: pa.Array
) -> np.ndarray:
    """Return the mask of each shared segment, with all bits set if the segment first occurs in another text."""
    segment_hashes, offsets = arrays.unpack_lists(names)
    keys = segment_hashes.view(np.uint64) + arrays.offsets_to_row_indices(
        offsets
    ).astype(np.uint64)
    order = np.argsort(keys)
    starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    keys = keys[order[starts]]
    merged_masks = np.bitwise_or.reduceat(
        arrays.unpack_lists(repeated)[0][order], starts
    )

    lookup_keys = np.array(
        [xxhash.xxh64_intdigest(body, _SPARK_HASH_SEED) for body in segments.bodies()],
        np.uint64,
    )
    lookup_keys += segments.texts.astype(np.uint64)
    masks = np.full(len(lookup_keys), -1)
    is_owned = arrays.isin_sorted(lookup_keys, keys)
    masks[is_owned] = merged_masks[np.searchsorted(keys, lookup_keys[is_owned])]
    return masks
