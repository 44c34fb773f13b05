"""Language identification using a byte-level recurrent network."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martline.llm.fitting import Adam, labelled_sample
from martline.llm.gru import PAD, ByteGru
from martline.llm.tasks import (
    build_list_array,
    sizes_to_offsets,
    map_texts,
    build_struct_array,
    to_byte_buffer,
)

UNDETERMINED = "und"
# Texts are split into consecutive windows so that one long text parallelises as well as many short ones.
WINDOW_BYTES = 64
WINDOWS_PER_STEP = 64
WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the network and the language for each of its label indices."""

    languages: list[str]
    network: ByteGru


def train_language_model(
    labelled_docs: DataFrame,
    max_rows: int = 8_000,
    max_chars: int = 1_000,
    units: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from up to ``max_rows`` rows, using up to ``max_chars`` per text.

    Rows with a null language or a null or empty text are ignored. Languages are sampled with equal
    probability. Training is deterministic for the same input rows.
    """
    labels = labelled_docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = labelled_sample(labelled_docs, labels, max_rows, max_chars)
    rng = np.random.default_rng(0)
    network = ByteGru.untrained(len(sample.classes), units, rng)
    if len(sample.classes) > 1:
        windows, text_indices = _split_into_windows(sample.texts)
        window_labels = sample.labels[text_indices]
        weights = 1 / np.bincount(window_labels)[window_labels]
        batches = rng.choice(
            len(windows), (steps, WINDOWS_PER_STEP), p=weights / weights.sum()
        )
        optimiser = Adam(network.parameters, rate=0.03, steps=steps)
        for batch in batches:
            optimiser.step(network.gradients(windows[batch].T, window_labels[batch]))
    return LanguageModel(sample.classes, network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean probability over all bytes of the text,
    and ``score``, its mean probability.

    Ties are broken alphabetically. Texts that are null or contain no letters get ``und`` with a
    score of 0, as do all texts if the model has no languages.
    """
    lang_codes = pa.array([*model.languages, UNDETERMINED])

    def predict_language(texts: pa.Array) -> pa.Array:
        prob_sums = np.zeros((len(texts), len(lang_codes)))
        for probabilities, windows, text_indices in _predict_windows(model, texts):
            probabilities *= (windows != PAD)[:, None]
            np.add.at(prob_sums[:, :-1], text_indices, probabilities.sum(axis=0).T)
        prob_sums *= pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )[:, None]
        labels = np.where(
            prob_sums.any(axis=1), prob_sums.argmax(axis=1), len(model.languages)
        )
        scores = prob_sums.max(axis=1) / np.maximum(prob_sums.sum(axis=1), 1e-9)
        return build_struct_array(
            lang_pred=lang_codes.take(labels), score=scores.round(5)
        )

    scored = docs.withColumn(
        "score", map_texts(predict_language, "lang_pred string, score double")
    )
    return scored.withColumns(
        {name: scored["score"][name] for name in ("lang_pred", "score")}
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: runs of characters with the same predicted ``lang``, from ``start`` (inclusive)
    to ``end`` (exclusive). Spans cover the whole text; null or empty texts have none.
    """
    lang_codes = pa.array(model.languages, pa.string())

    def predict_spans(texts: pa.Array) -> pa.Array:
        labels = [np.zeros(0, np.int64)]
        for probabilities, windows, _ in _predict_windows(model, texts):
            is_char_start = (windows != PAD) & (windows & 0xC0 != 0x80)
            labels.append(probabilities.argmax(axis=1).T[is_char_start.T])
        labels = np.concatenate(labels)
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        change_points = np.flatnonzero(np.diff(labels, prepend=-1))
        starts = np.union1d(change_points, offsets[offsets < len(labels)])
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        ends = np.append(starts, len(labels))[1:] - text_starts
        spans = build_struct_array(
            lang=lang_codes.take(labels[starts]), start=starts - text_starts, end=ends
        )
        return build_list_array(spans, np.searchsorted(starts, offsets))

    return_type = "array<struct<lang: string, start: long, end: long>>"
    return docs.withColumn("spans", map_texts(predict_spans, return_type))


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded byte windows of shape (window, position) and each window's text index."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    padding = -lengths % WINDOW_BYTES
    windows = np.insert(data, np.repeat(offsets[1:], padding), PAD).reshape(
        -1, WINDOW_BYTES
    )
    return windows, np.repeat(
        np.arange(len(texts)), (lengths + padding) // WINDOW_BYTES
    )


def _predict_windows(
    model: LanguageModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's probabilities, input bytes of shape (position, window) and text indices."""
    if not model.languages:
        return
    windows, text_indices = _split_into_windows(texts)
    for start in range(0, len(windows), WINDOWS_PER_BATCH):
        batch = slice(start, start + WINDOWS_PER_BATCH)
        batch_windows = np.ascontiguousarray(windows[batch].T)
        yield model.network.probabilities(batch_windows), batch_windows, text_indices[
            batch
        ]
