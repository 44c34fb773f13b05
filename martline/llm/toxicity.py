"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary (non-toxic) text. Each window
of a document is compressed with both, and is flagged if its size with the toxic dictionary is both
small and smaller than with the ordinary one. The thresholds and the weights of flagged windows are
calibrated on held-out documents.

Even a toxic document is mostly ordinary text, so the signal is only a few bytes. To avoid diluting
it, each window is a single word, and the toxic dictionary is trained only on windows from toxic
documents that contain a fragment (byte n-gram) that is significantly more common in that class.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martline.llm.fitting import Sample, labelled_sample, sigmoid
from martline.llm.tasks import (
    PerWorker,
    map_texts,
    to_python_list,
    release_memory,
    build_struct_array,
    to_byte_buffer,
    iter_text_chunks,
)
from martline.llm.words import WordCache, Words, combine_hashes, sorted_unique

DICTIONARY_BYTES = 4 << 20
DICTIONARY_WINDOWS = 250_000
TRAINER_SETTINGS = {"k": 1_000, "d": 8, "f": 22, "split_point": 1.0, "level": 3}
COMPRESSION_LEVEL = 13
# Marks word boundaries and makes even short words long enough for the compressor to match.
WORD_SEPARATOR = b">\n<"
# Padding: Zstandard leaves tiny inputs uncompressed and does not match in an input's last bytes.
LEAD_IN, LEAD_OUT = bytes(24), bytes(12)
# Minimum overhead of a window with no matches, on top of its literal bytes.
LITERAL_OVERHEAD_BYTES = 4

FRAGMENT_BYTES = 7
# Minimum lift in toxic documents for a discriminative fragment, and for a window containing it.
FRAGMENT_LIFT, WINDOW_LIFT = 8, 4
NUM_FOLDS = 4
RIDGE_PENALTY = 0.3
# Candidate (min gain, max toxic size) pairs, in bytes. Calibration weights or drops each pair.
THRESHOLDS = tuple(product(range(1, 6), range(4, 10)))


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the selected thresholds and the weights for ``_build_features`` output."""

    toxic: bytes
    ordinary: bytes
    thresholds: tuple[tuple[int, int], ...]
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, max_chars: int = 8_000
) -> ToxicityModel:
    """Train on up to ``max_rows`` labelled documents, using up to ``max_chars`` of each.

    ``labels`` has ``doc_id`` and ``toxic`` columns; labels other than 0 or 1 are ignored.
    Near-duplicates count once. If either class is missing, the model scores every text as 0.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = labelled_sample(
        docs, int_labels.filter("label IN (0, 1)"), max_rows, max_chars
    )
    if sample.classes != [0, 1]:
        return ToxicityModel(
            _train_dictionary([]), _train_dictionary([]), (), np.array([-np.inf, 0])
        )
    model = _fit_model(sample)
    release_memory()
    return model


def _fit_model(sample: Sample) -> ToxicityModel:
    rank_by_label = np.argsort(np.argsort(sample.labels, kind="stable"))
    folds = np.where(_non_duplicate_mask(sample.texts), rank_by_label % NUM_FOLDS, -1)
    corpus = _TrainingCorpus(Words.folded(sample.texts), sample.labels == 1)

    features = np.zeros((len(folds), 2 + len(THRESHOLDS)))
    for fold in range(NUM_FOLDS):
        release_memory()
        is_held_out = folds[corpus.owners] == fold
        held_out_indices, inverse = np.unique(
            corpus.numbers[is_held_out], return_inverse=True
        )
        dictionaries = corpus.dictionaries((folds >= 0) & (folds != fold))
        sizes = _make_size_estimator(*dictionaries)(
            corpus.windows.take(held_out_indices)
        ).take(inverse)
        fold_features = _build_features(
            sizes, corpus.owners[is_held_out], len(folds), THRESHOLDS
        )
        features[folds == fold] = fold_features[folds == fold]
    columns, weights = _calibrate_weights(
        features, sample.labels, sample.weights * (folds >= 0)
    )
    thresholds = tuple(THRESHOLDS[column - 2] for column in columns[2:])
    return ToxicityModel(*corpus.dictionaries(folds >= 0), thresholds, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic (0 if it is null or has no words).

    Long texts are not truncated, and repeated windows within a text count once.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that ``score_toxicity`` scores below ``threshold``, leaving columns unchanged."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    size_cache = PerWorker(
        spark, lambda: WordCache(_make_size_estimator(model.toxic, model.ordinary))
    )
    thresholds = model.thresholds
    weights = model.weights

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        words = Words.folded(texts)
        text_indices, window_indices = _distinct_windows(words)
        sizes = size_cache.value(words.distinct).take(window_indices)
        terms = _build_features(sizes, text_indices, len(texts), thresholds) * weights
        # Cap the intercept and length terms so length alone cannot classify a text as toxic.
        logits = np.minimum(terms[:, :2].sum(axis=1), -1) + terms[:, 2:].sum(axis=1)
        return pa.array(np.where(words.lengths > 0, sigmoid(logits), 0.0))

    return map_texts(predict_toxicity, "double")


class _TrainingCorpus:
    """Text-to-window and window-to-fragment mappings for the training sample."""

    def __init__(self, words: Words, is_toxic: np.ndarray):
        self.owners, self.numbers = _distinct_windows(words)
        self.windows = words.distinct
        self._is_toxic = is_toxic
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise("", words.distinct, "", " ")
        )
        window_indices = np.repeat(np.arange(len(words.distinct)), np.diff(offsets))
        in_bounds = np.arange(len(data)) + FRAGMENT_BYTES <= offsets[window_indices + 1]
        fragments = combine_hashes(data.astype(np.uint64), range(FRAGMENT_BYTES))[
            in_bounds
        ]
        self._holders = window_indices[in_bounds]
        self._fragments = np.unique(fragments, return_inverse=True)[1]

    def dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        """Train the toxic and ordinary dictionaries on the texts selected by ``train_mask``."""
        n_toxic, n_ordinary = (
            np.bincount(
                self.numbers, (train_mask & class_mask)[self.owners], len(self.windows)
            )
            for class_mask in (self._is_toxic, ~self._is_toxic)
        )
        odds = (n_toxic.sum() + 1) / (n_ordinary.sum() + 1)
        fragment_counts = (
            np.bincount(self._fragments, n[self._holders])
            for n in (n_toxic, n_ordinary)
        )
        is_discriminative = _is_significantly_toxic(n_toxic, n_ordinary, odds)
        is_discriminative[
            self._holders[
                _is_significantly_toxic(*fragment_counts, odds)[self._fragments]
            ]
        ] = True
        is_discriminative &= (n_toxic > 0) & (
            n_toxic >= WINDOW_LIFT * odds * n_ordinary
        )
        return self._most_used(n_toxic * is_discriminative), self._most_used(
            n_ordinary * ~is_discriminative
        )

    def _most_used(self, counts: np.ndarray) -> bytes:
        order = np.argsort(counts, kind="stable")
        top_windows = self.windows.take(order[counts[order] > 0][-DICTIONARY_WINDOWS:])
        return _train_dictionary(to_python_list(top_windows.cast(pa.binary())))


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a dictionary, falling back to a raw-content dictionary if there are too few windows."""
    groups = (windows[start : start + 4] for start in range(0, len(windows), 4))
    samples = [WORD_SEPARATOR.join([b"", *group, b""]) for group in groups]
    size = min(2 * sum(map(len, samples)) + 1_024, DICTIONARY_BYTES)
    try:
        # The trainer selects whole segments, so passing the samples twice improves coverage.
        return zstandard.train_dictionary(
            size, 2 * samples, **TRAINER_SETTINGS
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join([LEAD_IN, *samples, LEAD_OUT])


def _is_significantly_toxic(
    n_toxic: np.ndarray, n_ordinary: np.ndarray, odds: float
) -> np.ndarray:
    """Flag items overrepresented in toxic text, using a G-test corrected for multiple testing."""
    expected = np.maximum(n_toxic + n_ordinary, 1) / (1 + odds)
    log_likelihood_ratio = n_toxic * np.log(np.maximum(n_toxic, 1) / (odds * expected))
    log_likelihood_ratio += n_ordinary * np.log(np.maximum(n_ordinary, 1) / expected)
    critical_value = 2 + math.log(1 + np.count_nonzero(n_toxic > 1))
    return (
        (n_toxic > 1)
        & (n_toxic >= FRAGMENT_LIFT * odds * n_ordinary)
        & (log_likelihood_ratio >= critical_value)
    )


def _non_duplicate_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask that excludes near-duplicates of earlier texts.

    Duplicates would inflate counts and make any word appear discriminative.
    """
    seen, mask = set(), []
    for chunk in iter_text_chunks(texts):
        for shingles in Words.folded(chunk).shingle_sets(3):
            sketch = set(shingles[:8].tolist())
            mask.append(2 * len(sketch & seen) <= len(sketch))
            seen |= sketch
    return np.array(mask)


def _distinct_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word index) pairs as two parallel arrays."""
    pairs = sorted_unique(words.owners << 32 | words.numbers)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _make_size_estimator(
    toxic_dict: bytes, ordinary_dict: bytes
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that computes each window's compressed size with both dictionaries.

    The ordinary size is capped at the window's literal size. Otherwise, text in a script missing
    from the ordinary dictionary's entropy tables would be wrongly flagged.
    """
    compressors = _make_compressor(toxic_dict), _make_compressor(ordinary_dict)
    overhead = len(compressors[0](LEAD_IN + LEAD_OUT))

    def estimate_sizes(windows: pa.Array) -> pa.Array:
        raw_windows = to_python_list(windows.cast(pa.binary()))
        padded = [
            WORD_SEPARATOR.join((LEAD_IN, window, LEAD_OUT)) for window in raw_windows
        ]
        toxic_sizes, ordinary_sizes = (
            np.fromiter(map(len, map(compress, padded)), np.int32) - overhead
            for compress in compressors
        )
        literal_sizes = pc.binary_length(windows).to_numpy() + LITERAL_OVERHEAD_BYTES
        return build_struct_array(
            toxic=toxic_sizes, ordinary=np.minimum(ordinary_sizes, literal_sizes)
        )

    return estimate_sizes


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(content)
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(content),
        min_match=3,
        write_content_size=0,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _build_features(
    sizes: pa.Array, text_indices: np.ndarray, n_texts: int, thresholds: tuple
) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Columns are an intercept, log1p of the window count, and log1p of the flagged window count for
    each threshold pair.
    """
    toxic_sizes = sizes.field("toxic").to_numpy()
    gain = sizes.field("ordinary").to_numpy() - toxic_sizes
    candidates, toxic_sizes, gain = (
        values[gain > 0] for values in (text_indices, toxic_sizes, gain)
    )
    flagged = [
        candidates[(gain >= min_gain) & (toxic_sizes <= max_size)]
        for min_gain, max_size in thresholds
    ]
    counts = [
        np.bincount(indices, minlength=n_texts) for indices in (text_indices, *flagged)
    ]
    return np.column_stack([np.ones(n_texts), *np.log1p(counts)])


def _calibrate_weights(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected columns and weights, dropping thresholds with non-positive weights."""
    columns = np.arange(features.shape[1])
    while True:
        weights = _fit_logistic_regression(features[:, columns], labels, sample_weights)
        keep_mask = (columns < 2) | (weights > 0)
        if keep_mask.all():
            return columns, weights
        columns = columns[keep_mask]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression using Newton's method.

    The ridge penalty spreads weight across correlated threshold features.
    """
    weights = np.zeros(features.shape[1])
    ridge = np.where(np.arange(len(weights)) < 2, 0.1, RIDGE_PENALTY)
    for _ in range(25):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + ridge * weights
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        weights -= np.linalg.solve(hessian + np.diag(ridge), gradient)
    return weights
