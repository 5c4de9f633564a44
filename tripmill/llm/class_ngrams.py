"""Integer encoding of word class n-grams and estimation of smoothed transition probabilities."""

import numpy as np

# Candidate weights, in pseudo-counts, for the lower-order prior.
_PRIOR_WEIGHTS = 2.0 ** np.arange(21)


def encode_ngrams(classes: np.ndarray, class_count: int, order: int) -> np.ndarray:
    """Encode the n-gram ending at each token as an integer whose last digit is the token's class.

    Every text ends with class 0. Context that would cross into the previous text is padded with
    that class, so each text is encoded independently.
    """
    classes = classes.astype(np.int32)
    ngram_ids = classes.copy()
    in_same_text = np.ones(len(classes), np.bool_)
    for lag in range(1, order):
        lagged_classes = np.roll(classes, lag)
        in_same_text &= lagged_classes != 0
        ngram_ids += lagged_classes * in_same_text * class_count**lag
    return ngram_ids


def smoothed_transitions(counts: np.ndarray) -> np.ndarray:
    """Return P(class | previous classes) from counts with one axis per n-gram position.

    Bigrams use add-one smoothing. Each higher order uses the next lower order's estimate as its
    Dirichlet prior (MacKay and Peto, 1995), with the weight that maximizes leave-one-out
    likelihood. Longer contexts therefore contribute only as much as the data supports.
    """

    def marginalize_to(ngram_order: int) -> np.ndarray:
        return counts.sum(axis=tuple(range(counts.ndim - ngram_order)))

    smoothed_bigrams = marginalize_to(2) + 1
    estimate = smoothed_bigrams / smoothed_bigrams.sum(axis=1, keepdims=True)
    for order in range(3, counts.ndim + 1):
        ngram_counts = marginalize_to(order)
        weight = _leave_one_out_weight(ngram_counts, estimate)
        estimate = (ngram_counts + weight * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + weight
        )
    return estimate


def _leave_one_out_weight(counts: np.ndarray, prior: np.ndarray) -> float:
    indices = np.nonzero(counts)
    ngram_counts = counts[indices]
    context_counts = counts.sum(axis=-1)[indices[:-1]]
    prior_probs = prior[indices[1:]]

    def log_likelihood(weight: float) -> float:
        return ngram_counts @ np.log(
            (ngram_counts - 1 + weight * prior_probs) / (context_counts - 1 + weight)
        )

    return max(_PRIOR_WEIGHTS, key=log_likelihood)
