"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import xxhash

from tests.llm.samples import find_connected_components

TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(match: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(re.findall("[0-9]", match)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text: str | None) -> int:
    words = TOKEN_PATTERN.findall(
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def simhash_groups(
    texts: dict[int, str | None], max_distance: int = 3
) -> dict[int, tuple[str, int]]:
    hashes = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return {
        doc_id: (f"{hashes[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(hashes, edges).items()
    }


def vector_groups(
    rows: list[tuple], threshold: float = 0.93
) -> dict[int, tuple[int, int]]:
    """Map each ID to its edge count and component ID, given (ID, valid vector, label) rows."""
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: (int(row.sum()), component_ids[vec_id])
        for vec_id, row in zip(ids.tolist(), adjacency, strict=True)
    }


def find_contained_items(
    text: str | None, items: dict[int, str], threshold: float = 0.8
) -> dict[int, float]:
    def get_shingles(content: str | None) -> set:
        words = re.findall(r"[^\W_]+", (content or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    doc_shingles = get_shingles(text)
    scores = {
        item_id: len(shingles & doc_shingles) / len(shingles)
        for item_id, content in items.items()
        if (shingles := get_shingles(content))
    }
    return {item_id: score for item_id, score in scores.items() if score >= threshold}


def remove_repeated_spans(
    texts: dict[int, str | None], length: int, keep_first: bool
) -> dict[int, tuple[bytes, int]]:
    """Return the remaining bytes and the number of removed spans for each document."""
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    window_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    seen, results = set(), {}
    for doc_id, data in encoded.items():
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen or (window_counts[window] > 1 and not keep_first):
                removed[i : i + length] = True
            seen.add(window)
        results[doc_id] = np.frombuffer(data, np.uint8)[~removed].tobytes(), sum(
            is_removed for is_removed, _ in groupby(removed)
        )
    return results
