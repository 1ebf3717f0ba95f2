"""Detect and remove test set contamination in training documents.

The normalised test items are compiled into a generalised suffix automaton. Each document's words are streamed through
it map-side, tracking the longest match that ends at each word, so the corpus is never shuffled.

A test set that is too large for one automaton is partitioned into blocks, whose automata are built by the tasks that
use them. A Bloom filter selects candidate passages from the corpus, and each is routed only to the blocks that share
a word window (n-gram) with it. The corpus is then read twice and shuffled once, regardless of the number of blocks.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.frames import (
    Columns,
    StepMaterializer,
    add_columns,
    materialize_result,
    look_up,
    map_batches,
    map_groups,
    text_bytes,
    text_digest,
)
from sillon.llm.suffix_automaton import SuffixAutomaton
from sillon.llm.window_sieve import WindowBloomFilter, iter_window_hashes
from sillon.llm.words import TokenizedTexts
from sillon.operators.keyed import attach

_HITS_SCHEMA = "item_ids array<string>, hit_spans array<struct<start: long, end: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, clean_text binary"
_UNKNOWN_WORD_ID = -1
# Passage bytes per task, as an approximate multiple of the block size. Amortizes the cost of building the automaton.
_PASSAGES_PER_BLOCK = 8

_Spans = list[tuple[int, int]]


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum match length: ``window`` words or the fraction ``coverage`` of the item, whichever is shorter."""

    window: int = 10
    coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.window < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "window must be at least 1, and coverage above 0 and at most 1"
            )

    def shortest_match(self, item_word_count: int) -> int:
        """Return the minimum number of consecutive words of an item that qualifies as a match."""
        return min(self.window, math.ceil(self.coverage * item_word_count))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    block_bytes: int = 2**20,
    bloom_filter_bytes: int = 2**26,
) -> DataFrame:
    """Annotate each document with the spans that match a test item (``item_id``, ``text``) according to ``limits``.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (the matched ids as sorted strings), ``hit_spans`` (half-open word
    ranges) and ``clean_text`` (the text with each span replaced by a newline).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and empty texts have
    no words and are left unchanged; items without words match nothing. Duplicate item ids are listed once, and an item
    with a null id still produces hits but is not listed. Rows are evaluated independently, so document ids may be null
    or duplicated. Either table may be empty, and long texts are never truncated.

    Each automaton indexes about ``block_bytes`` of items and uses roughly 150 times that in memory. A test set within
    this size is broadcast. For a larger one, only a Bloom filter of at most ``bloom_filter_bytes`` is broadcast; a more
    saturated filter yields more false-positive passages. Neither size affects the result.
    """
    items = items.select(F.col("item_id").cast("string"), text_bytes().alias("text"))
    item_size = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    (total_bytes,) = items.agg(F.coalesce(F.sum(item_size), F.lit(0))).first()
    if total_bytes <= block_bytes:
        matcher = _ItemMatcher(items.toArrow(), limits)
        annotated = add_columns(
            docs,
            partial(_match_and_remove_spans, matcher),
            _RESULT_SCHEMA,
            texts=text_bytes(),
        )
    else:
        block = F.pmod(
            F.xxhash64("item_id", "text"), F.lit(math.ceil(total_bytes / block_bytes))
        )
        hits = _find_hits_by_block(
            docs,
            items.distinct().withColumn("block", block),
            limits,
            block_bytes,
            bloom_filter_bytes,
        )
        joined, hits_col = look_up(docs, hits, digest=text_digest())
        inputs = {
            "texts": text_bytes(),
            "item_ids": hits_col["item_ids"],
            "hit_spans": hits_col["hit_spans"],
        }
        annotated = add_columns(
            joined, _remove_known_hits, _RESULT_SCHEMA, **inputs
        ).drop(hits_col)
    return annotated.withColumn(
        "clean_text", F.coalesce(F.col("clean_text").cast("string"), "text")
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove matched spans, and drop documents in which more than ``max_hit_share`` of the words matched."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), items, limits
    )
    filtered = annotated.where(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return filtered.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _find_hits_by_block(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchThresholds,
    block_bytes: int,
    bloom_filter_bytes: int,
) -> DataFrame:
    """Return ``item_ids`` and unmerged ``hit_spans`` for each text ``digest`` that matches an item in any ``block``."""
    with StepMaterializer(docs.sparkSession) as materializer:
        items = materializer.keep(items)
        windows = map_batches(
            items.drop("item_id"),
            partial(_hash_item_windows, limits),
            "block long, size int, hash long",
        )
        windows = materializer.keep(windows.distinct())
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            WindowBloomFilter.of(windows, bloom_filter_bytes)
        )

        texts = docs.select(text_digest().alias("digest"), text_bytes().alias("text"))
        occurrences = map_batches(
            texts,
            partial(_extract_candidate_passages, bloom_filter),
            "digest binary, first_word long, text binary",
        )
        occurrences = materializer.keep(
            occurrences.distinct().withColumn("passage", text_digest())
        )
        passages = materializer.keep(occurrences.select("passage", "text").distinct())
        probes = map_batches(
            passages,
            partial(_hash_passage_windows, bloom_filter),
            "passage binary, hash long",
        ).distinct()
        routes = (
            attach(probes, windows, ["hash"], "inner")
            .select("passage", "block")
            .distinct()
        )
        routed_passages = materializer.keep(routes.join(passages, "passage"))
        bloom_filter.unpersist()

        groups = _partition_passages(
            routed_passages, items, _PASSAGES_PER_BLOCK * block_bytes
        )
        matched = map_groups(
            groups,
            ["block", "part"],
            partial(_match_block, limits),
            f"passage binary, {_HITS_SCHEMA}",
        )
        hits = attach(occurrences.drop("text"), matched, ["passage"], "inner").groupBy(
            "digest"
        )
        item_ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        spans = F.flatten(F.collect_set(F.transform("hit_spans", _to_document_span)))
        return materialize_result(
            hits.agg(item_ids.alias("item_ids"), spans.alias("hit_spans"))
        )


def _to_document_span(span: Column) -> Column:
    return F.struct(
        *(
            (span[bound] + F.col("first_word")).alias(bound)
            for bound in ("start", "end")
        )
    )


def _partition_passages(
    routed_passages: DataFrame, items: DataFrame, partition_bytes: int
) -> DataFrame:
    """Salt each block's passages into partitions of about ``partition_bytes``, and replicate its items to each one."""
    partition_counts = routed_passages.groupBy("block").agg(
        F.ceil(F.sum(F.length("text")) / partition_bytes).alias("parts")
    )
    salt = F.pmod(F.xxhash64("passage"), "parts")
    all_salts = F.sequence(F.lit(0), F.col("parts") - 1)
    passages = attach(routed_passages, partition_counts, ["block"], "inner").withColumn(
        "part", salt
    )
    replicated_items = attach(items, partition_counts, ["block"], "inner").withColumn(
        "part", F.explode(all_salts)
    )
    return passages.unionByName(replicated_items, allowMissingColumns=True).drop(
        "parts"
    )


def _hash_item_windows(
    limits: MatchThresholds, block: pa.Array, text: pa.Array
) -> Columns:
    """Hash each item's windows of the minimum match length. Any longer match is a sequence of such windows."""
    words = TokenizedTexts.of(text)
    word_to_item = arrays.offsets_to_row_indices(words.offsets)
    min_sizes = np.array([limits.shortest_match(count) for count in words.counts()])
    chunks = [np.empty((2, 0), np.int64)]
    for size, starts, hashes in iter_window_hashes(words, set(min_sizes.tolist())):
        chunks.append(
            np.stack([word_to_item[starts], hashes])[
                :, min_sizes[word_to_item[starts]] == size
            ]
        )
    row_indices, hashes = np.concatenate(chunks, axis=1)
    return {
        "block": block.take(row_indices),
        "size": min_sizes[row_indices],
        "hash": hashes,
    }


def _extract_candidate_passages(
    sieve: Broadcast, digest: pa.Array, text: pa.Array
) -> Columns:
    row_indices, first_words, passages = sieve.value.passages(TokenizedTexts.of(text))
    return {
        "digest": digest.take(row_indices),
        "first_word": first_words,
        "text": passages,
    }


def _hash_passage_windows(
    sieve: Broadcast, passage: pa.Array, text: pa.Array
) -> Columns:
    words = TokenizedTexts.of(text)
    starts, _, hashes = sieve.value.windows(words)
    return {
        "passage": passage.take(arrays.offsets_to_row_indices(words.offsets)[starts]),
        "hash": hashes,
    }


def _match_block(limits: MatchThresholds, group: pa.Table) -> Columns:
    is_item = pc.field("passage").is_null()
    matcher = _ItemMatcher(group.filter(is_item), limits)
    passages = group.filter(~is_item)
    item_ids, spans = matcher.hits(TokenizedTexts.of(passages["text"].combine_chunks()))
    return {
        "passage": passages["passage"].combine_chunks(),
        "item_ids": item_ids,
        "hit_spans": spans,
    }


class _ItemMatcher:
    """Suffix automaton over a block of items, with the qualifying matches precomputed for each state."""

    def __init__(self, items: pa.Table, limits: MatchThresholds) -> None:
        words = TokenizedTexts.of(items["text"].combine_chunks())
        encoded = words.strings().dictionary_encode()
        sequences = arrays.pack_lists(encoded.indices, words.offsets).to_pylist()
        self.vocabulary = encoded.dictionary
        self.automaton = automaton = SuffixAutomaton(sequences)

        # The extra last entry is for out-of-vocabulary words.
        self.shortest_ending_in = np.full(len(self.vocabulary) + 1, limits.window + 1)
        item_ids_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = limits.shortest_match(len(sequence))
            np.minimum.at(self.shortest_ending_in, sequence[size - 1 :], size)
            for state in automaton.windows(sequence, size):
                item_ids_by_state[state][size].add(item_id)

        # A window that ends at a state also ends at every state that reaches it via suffix links.
        self.windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(
            automaton.length
        )
        for state in np.argsort(automaton.length)[1:].tolist():
            state_windows = tuple(
                (size, frozenset(ids))
                for size, ids in item_ids_by_state.get(state, {}).items()
            )
            self.windows[state] = state_windows + self.windows[automaton.link[state]]

    def hits(self, words: TokenizedTexts) -> tuple[list[list[str]], list[_Spans]]:
        """Return the sorted matching item ids and the merged spans of matched words for each text."""
        word_offsets = words.offsets[:-1].tolist()
        matched_ids = [set() for _ in word_offsets]
        spans = [[] for _ in word_offsets]
        for row, start, end, item_ids in self._matches(words):
            matched_ids[row].add(item_ids)
            spans[row].append((start - word_offsets[row], end - word_offsets[row]))
        return [
            sorted(set().union(*id_sets) - {None}) for id_sets in matched_ids
        ], list(map(_merged, spans))

    def _matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (row index, start, end, item ids) for each qualifying match. Word offsets are relative to the batch."""
        tokens = words.look_up(self.vocabulary)
        for row, start, end in self._promising_runs(tokens, words.offsets):
            for stop, (state, match_length) in enumerate(
                self.automaton.stream(tokens[start:end].tolist()), start + 1
            ):
                for size, item_ids in self.windows[state]:
                    if size <= match_length:
                        yield row, stop - size, stop, item_ids

    def _promising_runs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return runs of in-vocabulary words long enough to match. An unknown word resets the automaton anyway."""
        in_vocabulary = tokens != _UNKNOWN_WORD_ID
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~(in_vocabulary[1:] & in_vocabulary[:-1])
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        run_ids = np.cumsum(is_boundary[:-1]) - 1
        prefix_lengths = np.arange(1, len(tokens) + 1) - bounds[run_ids]
        candidate_runs = arrays.distinct(
            run_ids[in_vocabulary & (prefix_lengths >= self.shortest_ending_in[tokens])]
        )
        row_indices = np.searchsorted(offsets, bounds[candidate_runs], side="right") - 1
        return zip(
            row_indices.tolist(),
            bounds[candidate_runs].tolist(),
            bounds[candidate_runs + 1].tolist(),
        )


def _merged(spans: _Spans) -> _Spans:
    if not spans:
        return []
    starts, ends = arrays.merge_spans(*np.array(spans).T)
    return list(zip(starts.tolist(), ends.tolist()))


def _match_and_remove_spans(matcher: _ItemMatcher, texts: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    return _remove_spans(texts, words, *matcher.hits(words))


def _remove_known_hits(
    texts: pa.Array, item_ids: pa.Array, hit_spans: pa.Array
) -> Columns:
    spans = [
        _merged([(span["start"], span["end"]) for span in row_spans or ()])
        for row_spans in hit_spans.to_pylist()
    ]
    return _remove_spans(
        texts,
        TokenizedTexts.of(texts),
        [ids or [] for ids in item_ids.to_pylist()],
        spans,
    )


def _remove_spans(
    texts: pa.Array,
    words: TokenizedTexts,
    item_ids: list[list[str]],
    spans: list[_Spans],
) -> Columns:
    """Replace each span with a newline. ``clean_text`` is null for texts without hits, to avoid serializing them."""
    hit_counts = np.zeros(len(texts), np.int64)
    cleaned = [None] * len(texts)
    for row in (i for i, row_spans in enumerate(spans) if row_spans):
        starts, ends = np.array(spans[row]).T + words.offsets[row]
        content, text_offset = texts[row].as_py(), words.text_offsets[row]
        byte_starts, byte_ends = (
            words.starts[starts] - text_offset,
            words.ends[ends - 1] - text_offset,
        )
        hit_counts[row] = (ends - starts).sum()
        cleaned[row] = b"\n".join(
            content[start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, None])
        )
    return {
        "n_words": words.counts(),
        "n_hit": hit_counts,
        "item_ids": item_ids,
        "hit_spans": spans,
        "clean_text": cleaned,
    }
