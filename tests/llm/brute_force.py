"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def mask_to_spans(mask: bytearray) -> list[dict]:
    return [
        {"start": run.start(), "stop": run.end()} for run in re.finditer(b"\1+", mask)
    ]


def mark_previously_seen_ngrams(
    texts: Sequence[str | None], width: int
) -> list[bytearray]:
    seen, masks = set(), []
    for words in map(words_of, texts):
        masks.append(bytearray(len(words)))
        for start, ngram in enumerate(windows(tuple(words), width)):
            if ngram in seen:
                masks[-1][start : start + width] = b"\1" * width
            seen.add(ngram)
    return masks


def mark_repeated_ngrams(sequences: Sequence[Sequence], width: int) -> list[bytearray]:
    counts = Counter(ngram for items in sequences for ngram in windows(items, width))
    masks = [bytearray(len(items)) for items in sequences]
    for items, mask in zip(sequences, masks):
        for start, ngram in enumerate(windows(items, width)):
            if counts[ngram] > 1:
                mask[start : start + width] = b"\1" * width
    return masks


def longest_repeat(items: tuple) -> int:
    low, high = 0, len(items)
    while high - low > 1:
        middle = (low + high) // 2 if low > 16 else low + 1
        ngrams = windows(items, middle)
        low, high = (middle, high) if len(set(ngrams)) < len(ngrams) else (low, middle)
    return low


def cluster_by_similarity(
    texts: Sequence[str | None], threshold: str = "0.8", width: int = 5
) -> list[dict]:
    shingles = [
        set(windows(words, min(width, len(words)))) - {()}
        for words in map(tuple, map(words_of, texts))
    ]
    cluster_ids, link_counts, min_similarity = (
        list(range(len(texts))),
        [0] * len(texts),
        Fraction(threshold),
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = (
                cluster_ids
                if low == high
                else [low if label == high else label for label in cluster_ids]
            )
    return [
        {"class_id": label, "n_links": count}
        for label, count in zip(cluster_ids, link_counts)
    ]
