"""Exchange clustering for a class bigram model (Brown et al., 1992; Kneser and Ney, 1993).

Up to a constant, the corpus log-likelihood is `sum f(N[c, d]) - 2 * sum f(N[c])`, with
`f(n) = n log n`, class bigram counts `N[c, d]` and class counts `N[c]`. Each word is greedily reassigned
to the class that maximizes this objective, so the likelihood never decreases. The algorithm needs only
the bigram count matrix, not the corpus itself.
"""

from __future__ import annotations

import numpy as np


def cluster_words_by_exchange(
    bigrams: np.ndarray, num_classes: int, sweeps: int
) -> np.ndarray:
    """Return a class ID for each word, given a square matrix of bigram counts.

    Word 0 marks text boundaries and is the only member of class 0. The most frequent words start in
    singleton classes, and all others share the last class. On a tie, a word keeps its current class.
    """
    counts = bigrams.sum(axis=0)
    words_by_frequency = 1 + np.argsort(-counts[1:], kind="stable")
    class_ids = np.zeros(len(bigrams), np.int64)
    class_ids[words_by_frequency] = np.minimum(
        np.arange(1, len(bigrams)), num_classes - 1
    )
    class_bigrams = sum_bigrams_by_class(bigrams, class_ids, num_classes)

    for _ in range(sweeps):
        previous_class_ids = class_ids.copy()
        for word in words_by_frequency[counts[words_by_frequency] > 0]:
            current = class_ids[word]
            self_loops = bigrams[word, word]
            outgoing = np.bincount(class_ids, bigrams[word], num_classes)
            incoming = np.bincount(class_ids, bigrams[:, word], num_classes)
            outgoing[current] -= self_loops
            incoming[current] -= self_loops
            _update_class_counts(
                class_bigrams, current, -outgoing, -incoming, -self_loops
            )
            gains = _likelihood_gains(class_bigrams, outgoing, incoming, self_loops)
            best = 1 + np.argmax(gains[1:])
            class_ids[word] = (
                best
                if gains[best] > gains[current] + 1e-9 * abs(gains[current])
                else current
            )
            _update_class_counts(
                class_bigrams, class_ids[word], outgoing, incoming, self_loops
            )
        if np.array_equal(previous_class_ids, class_ids):
            break
    return class_ids


def sum_bigrams_by_class(
    bigrams: np.ndarray, class_ids: np.ndarray, num_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    one_hot = np.eye(num_classes)[class_ids]
    return one_hot.T @ bigrams @ one_hot


def _update_class_counts(
    class_bigrams: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    class_bigrams[class_id] += outgoing
    class_bigrams[:, class_id] += incoming
    class_bigrams[class_id, class_id] += self_loops


def _likelihood_gains(
    class_bigrams: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class. `class_bigrams` must exclude the word."""
    baseline = _n_log_n(class_bigrams)
    diagonal = np.diagonal(class_bigrams)
    row_gains = _n_log_n(class_bigrams + outgoing) - baseline
    col_gains = _n_log_n(class_bigrams + incoming[:, None]) - baseline
    np.fill_diagonal(
        row_gains,
        _n_log_n(diagonal + outgoing + incoming + self_loops) - _n_log_n(diagonal),
    )
    np.fill_diagonal(col_gains, 0)
    class_counts = class_bigrams.sum(axis=1) + incoming
    unigram_deltas = _n_log_n(class_counts + outgoing.sum() + self_loops) - _n_log_n(
        class_counts
    )
    return row_gains.sum(axis=1) + col_gains.sum(axis=0) - 2 * unigram_deltas


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
