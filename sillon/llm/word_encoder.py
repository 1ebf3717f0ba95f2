"""Batch text encoding with the ``tokenizers`` library, using a per-word cache to avoid re-encoding words."""

import os
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sillon.llm import arrays
from sillon.llm.words import NON_BLANK, TokenizedTexts, build_byte_class_table

_REMEMBERED_BYTES = 2**26
_LETTERS = build_byte_class_table(rb"[a-z]")
_PUNCTUATION = build_byte_class_table(b"[%s]" % re.escape(string.punctuation).encode())
# Letters below this code point are Latin and are never combined with adjacent characters by normalisation.
_LATIN_CODE_POINT_END = 0x250
# Per-word encoding is only enabled if it matches the tokenizer's whole-text output on this text.
_PROBE_TEXT = "A Probe,  for\twords\n\n: it's 2024 ÉTÉ déjà?! " + " ".join(
    f"a{mark}b" for mark in string.punctuation
)


class WordEncoder:
    """Produces the same token ids as encoding whole texts, without special tokens, truncation or padding.

    If a tokenizer drops whitespace, lowercases and splits before punctuation, encoding a text is equivalent to encoding
    its words separately. Most words repeat, so their token ids are cached, up to a fixed memory limit. Other
    tokenizers, and batches that contain the literal text of a special token, fall back to whole-text encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the flattened token ids with per-text offsets."""
        if self._is_word_wise:
            words = TokenizedTexts.of(texts, NON_BLANK)
            content = words.data.tobytes()
            special_tokens = self._tokenizer.get_added_tokens_decoder().values()
            if not any(
                token.content.encode().lower() in content for token in special_tokens
            ):
                return self._encode_words(words)
        token_ids = [
            np.array(self._ids(text.decode(errors="replace")), np.int32)
            for text in texts.to_pylist()
        ]
        return arrays.unpack_lists(pa.array(token_ids, pa.list_(pa.int32())))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_wise(self) -> bool:
        return self._encode_words(
            TokenizedTexts.of(pa.array([_PROBE_TEXT]), NON_BLANK)
        )[0].tolist() == self._ids(_PROBE_TEXT)

    @cached_property
    def _spellings(self) -> dict[str, str]:
        """Map each letter to its normalised, pre-tokenized form, for letters where that is context-independent."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        normalized_letters = {
            letter: "".join(pre_tokenize(letter))
            for letter in map(chr, range(_LATIN_CODE_POINT_END))
            if letter.isalpha()
        }
        return {
            letter: normalized
            for letter, normalized in normalized_letters.items()
            if pre_tokenize(f"a{letter}a") == [f"a{normalized}a"]
        }

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.unpack_bytes(words.strings())
        is_letter, is_punctuation = (
            np.frombuffer(data.tobytes().translate(table), bool)
            for table in (_LETTERS, _PUNCTUATION)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & is_punctuation[1:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self._known)
        dictionary_encoded = pa.concat_arrays(
            [self._known, arrays.pack_bytes(data, boundaries)]
        ).dictionary_encode()
        self._known = dictionary_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(self._known[num_cached:])]
        )
        token_ids, token_offsets = arrays.unpack_lists(
            self._known_ids.take(dictionary_encoded.indices[num_cached:])
        )
        return (
            token_ids,
            token_offsets[np.searchsorted(boundaries, offsets[words.offsets])],
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words.

        Words of plain letters are normalised by table lookup and passed directly to the model, which is much cheaper
        than running the full tokenizer pipeline.
        """
        is_plain = frozenset(self._spellings).issuperset
        translation_table = str.maketrans(self._spellings)
        tokenize = self._tokenizer.model.tokenize
        token_ids = []
        offsets = [0]
        for word in (
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ):
            token_ids += (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain(word)
                else self._ids(word)
            )
            offsets.append(len(token_ids))
        return arrays.pack_lists(np.array(token_ids, np.int32), np.array(offsets))
