"""Language identification with hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram is encoded by binding its three letters: each vector is
rotated by its position and the three are multiplied element-wise. A text is encoded by bundling (summing) the vectors
of its distinct trigrams, so repeated boilerplate cannot dominate. A language's prototype is the bundle of its training
texts, and a document is assigned the language whose prototype has the highest cosine similarity. Vectors are
bit-packed, so multiplication is XOR.
"""

import sys
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm import arrays
from sillon.llm.frames import Columns, add_columns, map_batches, text_bytes

UNDETERMINED_LANGUAGE = "und"

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
# The maximum number of bits that can be summed in a uint8 without overflow.
_ROWS_PER_CHUNK = 255


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors, derived from the seed and the code point so that any script is supported."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 * _NGRAM_SIZE or self.dimensions % 64:
            raise ValueError(
                f"dimensions must be a multiple of 64 and at least {64 * _NGRAM_SIZE}"
            )

    def trigrams(self, text: bytes) -> np.ndarray:
        """Return the distinct trigrams of the lowercased letters, with a single space around and between words."""
        padded = f" {text.decode(errors='replace').lower()} "
        codes = self._letter_codes[np.frombuffer(padded.encode("utf-32-le"), np.uint32)]
        is_letter = codes != _SPACE_CODE_POINT
        codes = codes[np.append(True, is_letter[1:] | is_letter[:-1])]
        return arrays.distinct(
            codes[:-2] << 2 * _CODE_POINT_BITS
            | codes[1:-1] << _CODE_POINT_BITS
            | codes[2:]
        )

    def bundle(
        self,
        trigrams: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return one row per group of trigrams: the sum of their vectors, weighted by ``weights`` if given."""
        codes = [
            trigrams >> pos * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
            for pos in range(_NGRAM_SIZE)
        ]
        letters = pa.array(np.concatenate(codes)).dictionary_encode()
        indices = letters.indices.to_numpy().reshape(_NGRAM_SIZE, len(trigrams))
        vectors = self._letter_bits(letters.dictionary.to_numpy())
        first, second, third = (
            np.roll(vectors, pos, axis=1) for pos in range(_NGRAM_SIZE)
        )

        sums = np.zeros((len(offsets) - 1, self.dimensions))
        for total, begin, end in zip(sums, offsets[:-1].tolist(), offsets[1:].tolist()):
            for start in range(begin, end, _ROWS_PER_CHUNK):
                chunk = slice(start, min(start + _ROWS_PER_CHUNK, end))
                trigram_bits = (
                    first[indices[0, chunk]]
                    ^ second[indices[1, chunk]]
                    ^ third[indices[2, chunk]]
                )
                sign_bits = np.unpackbits(trigram_bits.view(np.uint8), axis=1)
                total += (
                    sign_bits.sum(axis=0, dtype=np.uint8)
                    if weights is None
                    else weights[chunk] @ sign_bits
                )
            total *= -2
            total += end - begin if weights is None else weights[begin:end].sum()
        return sums

    def _letter_bits(self, codes: np.ndarray) -> np.ndarray:
        letter_seeds = arrays.mix64(
            codes.astype(np.uint64) + np.uint64(self.seed << _CODE_POINT_BITS)
        )
        return arrays.mix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    @cached_property
    def _letter_codes(self) -> np.ndarray:
        codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        return np.where(
            np.char.isalpha(codes.view("U1")), codes, _SPACE_CODE_POINT
        ).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with one L2-normalized prototype row per language."""

    space: LetterVectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_model(
    labeled_df: DataFrame,
    space: LetterVectorSpace = LetterVectorSpace(),
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit one prototype per ``lang`` value on the full ``text``. Rows with no label or no letters are ignored.

    Bundling is linear, so trigrams are first counted per language and each is encoded only once. Only the prototypes
    are collected to the driver. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    texts = labeled_df.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    )
    counts = map_batches(
        texts, partial(_count_trigrams, space), "lang string, trigram long, texts long"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("texts").alias("texts"))
    partial_sums = map_batches(
        counts, partial(_bundle_counts, space), "lang string, vector array<double>"
    )
    sums = (
        partial_sums.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("vector")
    )

    table = vectors.limit(max_languages + 1).toArrow().sort_by("lang")
    if len(table) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    prototypes = arrays.unpack_lists(table["vector"])[0].reshape(
        len(table), space.dimensions
    )
    return LanguageModel(
        space, tuple(table["lang"].to_pylist()), _normalize_rows(prototypes)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity (0 to 1) between the text and the predicted prototype.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Texts are never truncated. Each row is classified independently from its text
    alone, so ids may be null or duplicated. Empty input produces empty output.
    """
    return add_columns(
        docs,
        partial(_predict, model),
        "lang_pred string, score double",
        texts=text_bytes(),
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _extract_trigrams(
    space: LetterVectorSpace, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    trigram_sets = [space.trigrams(text) for text in texts.to_pylist()]
    return np.concatenate(trigram_sets), arrays.lengths_to_offsets(
        np.array([len(grams) for grams in trigram_sets])
    )


def _count_trigrams(
    space: LetterVectorSpace, lang: pa.Array, text: pa.Array
) -> Columns:
    trigrams, offsets = _extract_trigrams(space, text)
    labels = lang.dictionary_encode()
    pairs = pa.table(
        {
            "label": labels.indices.take(arrays.offsets_to_row_indices(offsets)),
            "trigram": trigrams,
        }
    )
    counts = pairs.group_by(["label", "trigram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    label, trigram, texts = (
        counts[name].to_numpy() for name in ("label", "trigram", "count_all")
    )
    return {"lang": labels.dictionary.take(label), "trigram": trigram, "texts": texts}


def _bundle_counts(
    space: LetterVectorSpace, lang: pa.Array, trigram: pa.Array, texts: pa.Array
) -> Columns:
    labels = lang.dictionary_encode()
    order = np.argsort(labels.indices.to_numpy())
    offsets = arrays.lengths_to_offsets(np.bincount(labels.indices))
    sums = space.bundle(
        trigram.to_numpy()[order], offsets, texts.to_numpy()[order].astype(float)
    )
    return {"lang": labels.dictionary, "vector": list(sums)}


def _predict(model: LanguageModel, texts: pa.Array) -> Columns:
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)
    label_indices = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    for start in range(0, len(texts) if model.languages else 0, _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        trigrams, offsets = _extract_trigrams(model.space, texts[chunk])
        similarities = (
            _normalize_rows(model.space.bundle(trigrams, offsets)) @ model.prototypes.T
        )
        label_indices[chunk] = np.where(
            np.diff(offsets) > 0, similarities.argmax(axis=1), -1
        )
        scores[chunk] = similarities.max(axis=1).clip(0, 1)
    return {"lang_pred": labels[label_indices], "score": scores}
