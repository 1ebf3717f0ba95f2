"""License detection using a positional inverted index of rare words.

The first pass computes the document frequency of each template word. The rarest words of each template are then
indexed with their positions. The second pass looks these words up in each document, and every hit votes for a
candidate start position of its template. Candidates with enough votes are verified against the template's required
phrases and scored by word overlap. Ordinary text contains none of the rare words and costs one lookup per word.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sillon.llm import arrays
from sillon.llm.frames import Columns, add_columns, map_batches, text_bytes
from sillon.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES, LicenseTemplate
from sillon.llm.words import TokenizedTexts

NAME, NOTICE = "name", "notice"

_RESULT_SCHEMA = "n_words long, licenses array<struct<word: long, label: string, evidence: string, score: double>>"


@dataclass(frozen=True)
class LicenseRules:
    """The license names and notices to detect, and the thresholds for matching a notice.

    A name must match word for word. A notice is indexed by its ``rare_words`` rarest words, two of which must occur
    within ``slack`` words of their expected positions. The passage must then contain all required phrases and at
    least a ``min_score`` fraction of the notice's words, weighted by inverse document frequency (IDF).
    """

    names: Mapping[str, str] = field(default_factory=lambda: dict(LICENSE_NAMES))
    notices: Sequence[LicenseTemplate] = LICENSE_NOTICES
    rare_words: int = 6
    slack: int = 3
    min_score: float = 0.7


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all license name and notice matches ordered by position.

    Each match has the zero-based index of its first ``word``, the ``label``, the ``evidence`` (``name`` or ``notice``)
    and a ``score`` of at most 1. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased,
    so line breaks and comment markers are ignored. Null and empty texts have no words or matches. Texts are never
    truncated. Every row counts as a document, so ids may be null or duplicated. Empty input produces empty output.
    """
    templates = [
        *(LicenseTemplate(label, name, (name,)) for name, label in rules.names.items()),
        *rules.notices,
    ]
    phrases = [
        phrase
        for template in templates
        for phrase in (template.text, *template.required)
    ]
    words = TokenizedTexts.of(pa.array(phrases, pa.string()))
    if not words.counts().all():
        raise ValueError("every name, notice and key phrase needs a word")
    vocabulary = words.strings().unique()
    index = _RareWordIndex(templates, vocabulary, _compute_idf(docs, vocabulary), rules)
    return add_columns(docs, index.scan, _RESULT_SCHEMA, texts=text_bytes())


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each vocabulary word over all documents. Collects one row per word to the driver."""
    texts = docs.select(text_bytes().alias("texts"))
    counts = map_batches(
        texts,
        partial(_count_document_frequencies, vocabulary),
        "word int, holders long",
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for word_id, count in counts.groupBy("word").sum("holders").collect():
        doc_freqs[word_id] = count
    return 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))


def _count_document_frequencies(vocabulary: pa.Array, texts: pa.Array) -> Columns:
    """Count the texts containing each word. An extra final row holds the total number of texts."""
    words = TokenizedTexts.of(texts)
    size = len(vocabulary) + 1
    tokens = words.look_up(vocabulary)
    in_vocab = np.flatnonzero(tokens >= 0)
    doc_word_pairs = arrays.distinct(
        np.searchsorted(words.offsets, in_vocab, side="right") * size + tokens[in_vocab]
    )
    doc_freqs = np.bincount(doc_word_pairs % size, minlength=size)
    doc_freqs[-1] = len(texts)
    return {"word": np.arange(size), "holders": doc_freqs}


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids, with its matching parameters."""

    label: str
    evidence: str
    words: list[int]
    required: list[list[int]]
    votes_needed: int
    slack: int


class _RareWordIndex:
    """An inverted index mapping each template's rarest words to (template id, position) postings."""

    def __init__(
        self,
        templates: list[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        rules: LicenseRules,
    ) -> None:
        self.vocabulary = vocabulary
        self.idf = idf.tolist()
        self.min_score = rules.min_score
        self.entries: list[_EncodedTemplate] = []
        self.postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_id, template in enumerate(templates):
            phrases = TokenizedTexts.of(pa.array([template.text, *template.required]))
            words, *required = arrays.pack_lists(
                phrases.look_up(vocabulary), phrases.offsets
            ).to_pylist()
            is_name = template_id < len(rules.names)
            evidence, num_rare_words, slack = (
                (NAME, 1, 0) if is_name else (NOTICE, rules.rare_words, rules.slack)
            )
            rare_words = sorted(set(words), key=lambda word: (-idf[word], word))[
                :num_rare_words
            ]
            self.entries.append(
                _EncodedTemplate(
                    template.label,
                    evidence,
                    words,
                    required,
                    min(2, len(rare_words)),
                    slack,
                )
            )
            for position, word in enumerate(words):
                if word in rare_words:
                    self.postings[word].append((template_id, position))

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and the verified license matches for each text."""
        words = TokenizedTexts.of(texts)
        tokens = words.look_up(self.vocabulary)
        hits = np.flatnonzero(np.isin(tokens, list(self.postings)))
        hit_offsets = np.searchsorted(hits, words.offsets)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            start, end = words.offsets[row : row + 2]
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]] - start
            matches[row] = sorted(
                self._places(tokens[start:end].tolist(), row_hits.tolist())
            )
        return {"n_words": words.counts(), "licenses": matches}

    def _places(
        self, tokens: list[int], hits: list[int]
    ) -> Iterator[tuple[int, str, str, float]]:
        votes: dict[tuple[int, int], set[int]] = defaultdict(set)
        for hit in hits:
            for template_id, position in self.postings[tokens[hit]]:
                votes[template_id, hit - position].add(tokens[hit])

        skip_until = (-1, 0)
        for template_id, start in sorted(votes):
            template = self.entries[template_id]
            nearby_votes = (
                votes.get((template_id, start + shift), ())
                for shift in range(template.slack + 1)
            )
            if (template_id, start) > skip_until and len(
                set().union(*nearby_votes)
            ) >= template.votes_needed:
                passage = tokens[
                    max(start - template.slack, 0) : start
                    + len(template.words)
                    + 2 * template.slack
                ]
                if (
                    score := self._verify(template, passage)
                ) and score >= self.min_score:
                    skip_until = (template_id, start + 2 * template.slack)
                    yield max(start, 0), template.label, template.evidence, score

    def _verify(self, template: _EncodedTemplate, passage: list[int]) -> float:
        """Return the IDF-weighted fraction of template words in the passage, or 0 if a required phrase is missing."""
        for phrase in template.required:
            if not any(
                passage[start : start + len(phrase)] == phrase
                for start in range(len(passage))
            ):
                return 0.0
        missing = Counter(template.words) - Counter(passage)
        return 1 - sum(self.idf[word] for word in missing.elements()) / sum(
            self.idf[word] for word in template.words
        )
