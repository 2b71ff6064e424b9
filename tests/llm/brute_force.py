"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict


def whitespace_tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def alphanumeric_tokens(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)) if words]


def near_copies(texts: dict[int, str | None], shingle_words: int) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) rows, linking pairs with Jaccard similarity >= 0.8."""
    shingles = {
        doc_id: set(ngrams(whitespace_tokens(text), shingle_words))
        for doc_id, text in texts.items()
    }
    component_ids = {}
    for root_id in sorted(shingles):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id in shingles.keys() - component_ids.keys():
                n_shared = len(shingles[doc_id] & shingles[other_id])
                if n_shared and 5 * n_shared >= 4 * (
                    len(shingles[doc_id]) + len(shingles[other_id]) - n_shared
                ):
                    component_ids[other_id] = root_id
                    queue.append(other_id)
    return [
        (doc_id, len(shingles[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in component_ids.items()
    ]


def overlap(
    text: str | None, items: list[tuple], window_words: int, slop: int = 0
) -> tuple[int, int, list[str]]:
    """Return the word count, the matched word count and the ids of the matching benchmark items."""
    by_first_word = defaultdict(list)
    for item_id, item_text in items:
        for window in ngrams(alphanumeric_tokens(item_text), window_words):
            by_first_word[window[0]].append((item_id, window))
    words = alphanumeric_tokens(text)
    hit_positions = set()
    matched_ids = set()
    for start, word in enumerate(words):
        for item_id, window in by_first_word.get(word, ()):
            lookahead = iter(
                enumerate(words[start : start + len(window) + slop], start)
            )
            positions = [
                next((pos for pos, token in lookahead if token == term), None)
                for term in window
            ]
            if positions[-1] is not None:
                hit_positions.update(range(start, positions[-1] + 1))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple[int, int, float]]:
    """Return each text's token count, in-vocabulary count and add-one smoothed log10 probability.

    None is used as the end-of-text token.
    """
    counts = Counter(
        token for text in training_texts for token in [*whitespace_tokens(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    counts_per_text = [
        [counts[token] for token in [*whitespace_tokens(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / denominator) for count in freqs),
        )
        for freqs in counts_per_text
    ]
