"""Brute-force reference implementations of the audit reports, computed from (id, text) rows."""

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sillon.llm.bpe import SPLIT_PATTERN
from tests.llm.corpora import Doc

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def benchmark_overlap(
    docs: list[Doc], items: list[Doc], window: int = 10
) -> Iterator[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = {len(words) for words in item_ids_by_ngram}
    for doc_id, text in docs:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[words[start : start + size]]
        sorted_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), len(sorted_ids), digest(
            ",".join(sorted_ids)
        ), bool(hit_positions)


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def byte_bpe_round_trip(docs: list[Doc], path: Path) -> Iterator[tuple]:
    encoding = load_tiktoken_encoding(path)
    for doc_id, text in docs:
        ids = encoding.encode_ordinary(text or "")
        yield doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or "")


def near_duplicate_documents(
    docs: list[Doc], width: int = 3, percent: int = 85
) -> Iterator[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = tuple((text or "").encode().lower().split())
        return {
            words[start : start + width]
            for start in range(max(len(words) - width, 0) + bool(words))
        }

    def is_similar(left: set, right: set) -> bool:
        sizes = len(left), len(right)
        return 100 * min(sizes) >= percent * max(sizes) and 100 * len(
            left & right
        ) >= percent * len(left | right)

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in doc_shingles
            if shingles and doc_id is not None
        ],
        2,
    )
    roots = find_connected_components(
        (a, b) for (a, left), (b, right) in pairs if is_similar(left, right)
    )
    for doc_id, shingles in doc_shingles:
        yield doc_id, len(shingles), roots.get(doc_id, doc_id), roots.get(
            doc_id, doc_id
        ) == doc_id


def boilerplate_lines(docs: list[Doc]) -> Iterator[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_id_by_line = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), digest(
            "\n".join(kept_lines)
        )


def stored_tokens(docs: list[Doc], path: Path) -> Iterator[tuple]:
    tokenizer = Tokenizer.from_file(str(path))
    start = 0
    for doc_id, text in sorted(docs):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def license_names(docs: list[Doc]) -> Iterator[tuple]:
    names = {
        (b"mit", b"license"): "mit",
        (b"apache", b"license"): "apache",
        (b"general", b"public", b"license"): "gpl",
    }
    for doc_id, text in docs:
        words = split_words(text)
        matches = {
            i: names[name]
            for name in names
            for i in range(len(words))
            if words[i : i + len(name)] == name
        }
        labels = ",".join(sorted(set(matches.values())))
        yield doc_id, len(words), len(matches), min(matches, default=None), max(
            matches, default=None
        ), labels


def repeated_passages(docs: list[Doc], width: int = 50) -> Iterator[tuple]:
    contents = [
        (np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen: dict[bytes, float] = {}
    for sort_key, content in sorted(contents):
        for start in range(len(content) - width + 1):
            first_seen.setdefault(content[start : start + width], sort_key)
    for (doc_id, _), (sort_key, content) in zip(docs, contents):
        removed = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            if first_seen[content[start : start + width]] < sort_key:
                removed[start : start + width] = True
        n_spans = (np.diff(removed.astype(int), prepend=0) == 1).sum()
        yield doc_id, len(content), removed.sum(), n_spans, digest(
            np.frombuffer(content, np.uint8)[~removed].tobytes()
        )


def personal_data_spans(docs: list[Doc]) -> Iterator[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(digits[::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 8 <= len(digits) <= 15

    for doc_id, text in docs:
        matches_by_kind = {
            kind: re.finditer(pattern, text or "")
            for kind, pattern in REFERENCE_PII_PATTERNS.items()
        }
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in matches
                if is_valid(kind, match[0])
            ]
            for kind, matches in matches_by_kind.items()
        ]
        yield doc_id, *map(len, spans), digest(
            ",".join(span for kind_spans in spans for span in kind_spans)
        )


def near_duplicate_embeddings(rows: list[tuple[int, list[float]]]) -> Iterator[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = vectors @ vectors.T >= 0.95
    roots = find_connected_components(
        (ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency))
    )
    for vec_id, n_matches in zip(ids, adjacency.sum(axis=1)):
        yield vec_id, n_matches - 1, roots[vec_id], roots[vec_id] == vec_id
