"""Learn word classes with exchange clustering (Brown et al., 1992; Kneser and Ney, 1993)."""

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, class_count: int, max_sweeps: int = 10
) -> np.ndarray:
    """Assign each row of a square matrix of bigram counts to one of `class_count` classes.

    Class 0 is reserved for row 0, the text boundary token. Every other word is moved in turn to
    the class that maximizes the likelihood under a class bigram model. The likelihood never
    decreases, so the classes are usable after any sweep. Stops early once no assignment changes.
    """
    word_counts = bigrams.sum(axis=1)
    words_by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[words_by_frequency] = np.minimum(
        np.arange(1, len(bigrams)), class_count - 1
    )
    class_bigrams = count_class_bigrams(bigrams, classes, class_count)
    class_totals = class_bigrams.sum(axis=1)
    for _ in range(max_sweeps):
        prev_classes = classes.copy()
        for word in words_by_frequency[word_counts[words_by_frequency] > 0]:
            current_class = classes[word]
            self_loops = bigrams[word, word]
            out_counts = np.bincount(classes, bigrams[word], class_count)
            in_counts = np.bincount(classes, bigrams[:, word], class_count)
            out_counts[current_class] -= self_loops
            in_counts[current_class] -= self_loops
            _add_word_to_class(
                class_bigrams, current_class, -out_counts, -in_counts, -self_loops
            )
            class_totals[current_class] -= word_counts[word]
            gains = _compute_gains(class_bigrams, out_counts, in_counts, self_loops)
            gains -= 2 * (
                _n_log_n(class_totals + word_counts[word]) - _n_log_n(class_totals)
            )
            best_class = 1 + gains[1:].argmax()
            classes[word] = (
                best_class
                if gains[best_class] > gains[current_class] + 1e-6
                else current_class
            )
            _add_word_to_class(
                class_bigrams, classes[word], out_counts, in_counts, self_loops
            )
            class_totals[classes[word]] += word_counts[word]
        if (classes == prev_classes).all():
            break
    return classes


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(class_count)[classes]
    return membership.T @ bigrams @ membership


def _add_word_to_class(
    class_bigrams: np.ndarray,
    class_id: int,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: float,
):
    class_bigrams[class_id] += out_counts
    class_bigrams[:, class_id] += in_counts
    class_bigrams[class_id, class_id] += self_loops


def _compute_gains(
    class_bigrams: np.ndarray,
    out_counts: np.ndarray,
    in_counts: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the increase in sum(n log n) over class bigrams from adding a word to each class."""
    baseline = _n_log_n(class_bigrams)
    row_gains = _n_log_n(class_bigrams + out_counts) - baseline
    col_gains = _n_log_n(class_bigrams + in_counts[:, None]) - baseline
    diagonal_gains = (
        _n_log_n(class_bigrams.diagonal() + out_counts + in_counts + self_loops)
        - baseline.diagonal()
    )
    off_diagonal_gains = (
        row_gains.sum(axis=1)
        + col_gains.sum(axis=0)
        - row_gains.diagonal()
        - col_gains.diagonal()
    )
    return off_diagonal_gains + diagonal_gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
