"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on each document or abstain. Expectation-maximisation estimates
their accuracies from their agreement across the corpus, giving each document a posterior
probability of being good. A linear model over hashed features is then trained on those posteriors,
so it also learns signals that correlate with the defects the heuristics detect.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martline.llm.fitting import Adam, labelled_sample, sigmoid
from martline.llm.relations import stored
from martline.llm.tasks import PerWorker, map_texts, iter_text_chunks
from martline.llm.words import Words, combine_hashes, hash_texts, mix64

BAD, ABSTAIN, GOOD = range(3)
FEATURE_BITS = 18
# Below this word count, a labeller abstains if its trait is absent.
MIN_WORDS = 25
PROSE_WORD = r"""^[("“«¿¡]?\pL[\p{Ll}\p{Lo}\pM'’-]*[)"”»]?[.,;:?!]?$"""

# The most common words in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for with was as on by are be this at from
    der die das und den von zu mit ist des sich auf für nicht ein eine im dem
    de la le et les des en un une du que est pour qui dans par sur au avec pas
    el y los del se las por con no una su para es al lo como
""".split()


@dataclass(frozen=True)
class Labeller:
    """Votes when the fraction of words with ``trait`` is in the ``bad`` or ``good`` range."""

    trait: str
    bad: tuple[float, float] | None = None
    good: tuple[float, float] | None = None


LABELLERS = (
    Labeller("has_symbol", bad=(0.15, 1)),
    Labeller("is_shouted", bad=(0.25, 1)),
    Labeller("has_no_letter", bad=(0.25, 1)),
    Labeller("repeats_word", bad=(0.2, 1)),
    Labeller("repeats_phrase", bad=(0.35, 1)),
    Labeller("is_fresh_prose", bad=(0, 0.6), good=(0.85, 1)),
    Labeller("links_words", bad=(0, 0.04), good=(0.12, 0.6)),
    Labeller("ends_sentence", good=(0.03, 0.25)),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for the good class, and vote probabilities indexed by (class, labeller, vote)."""

    good_share: float
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, n_iterations: int = 200
    ) -> "LabelModel":
        """Fit the model to the distinct rows of ``votes``, weighted by ``counts``.

        Pseudocounts assume mostly accurate labellers, and dominate where the data is sparse.
        """
        pseudocounts = np.array([[4.0, 4.0, 0.5], [0.2, 4.0, 4.3]])[:, None]
        one_hot_votes = np.eye(3)[votes]
        model = cls(0.5, np.broadcast_to(pseudocounts, (2, votes.shape[1], 3)))
        for _ in range(n_iterations):
            p_good = model.posterior(votes)
            class_counts = counts * np.stack([1 - p_good, p_good])
            vote_counts = (
                np.einsum("kp,plv->klv", class_counts, one_hot_votes) + pseudocounts
            )
            prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``votes``."""
        log_p_bad, log_p_good = np.log(
            self.vote_chances[:, np.arange(votes.shape[1]), votes]
        ).sum(axis=2)
        return sigmoid(
            log_p_good - log_p_bad + np.log(self.good_share / (1 - self.good_share))
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        p_bad = (1 - self.good_share) * self.vote_chances[0]
        p_good = self.good_share * self.vote_chances[1]
        return (p_bad[:, BAD] + p_good[:, GOOD]) / (
            1 - p_bad[:, ABSTAIN] - p_good[:, ABSTAIN]
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and a weight for each hashed feature."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame, max_rows: int = 4_000, max_chars: int = 3_000, steps: int = 150
) -> QualityModel:
    """Fit the label model on all ``docs`` and the scorer on a class-balanced sample.

    The sample has at most ``max_rows`` rows, each limited to ``max_chars`` characters. Duplicate
    rows each contribute votes. With an empty corpus, any text containing words scores 0.5.
    """
    shape = (3,) * len(LABELLERS)

    def encode_votes(texts: pa.Array) -> pa.Array:
        return pa.array(np.ravel_multi_index(weak_labels(Words.split(texts)).T, shape))

    doc_votes = stored(
        docs.select("doc_id", map_texts(encode_votes, "long").alias("ballot"))
    )
    pattern_counts = doc_votes.groupBy("ballot").count().toArrow().sort_by("ballot")
    pattern_ids = pattern_counts["ballot"].to_numpy()
    votes = np.column_stack(np.unravel_index(pattern_ids, shape))
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())

    is_good = col("ballot").isin(
        pattern_ids[label_model.posterior(votes) >= 0.5].tolist()
    )
    labels = doc_votes.select("doc_id", is_good.alias("label"))
    sample = labelled_sample(docs, labels, max_rows, max_chars)
    return QualityModel(
        label_model, _fit_scorer(sample.texts, sample.weights, label_model, steps)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: the probability that the full text is good, or 0 if it has no words."""
    weights = PerWorker(docs.sparkSession, lambda: model.weights)

    def predict_quality(texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        weight_sums = words.totals(
            sum(weights.value[feature] for feature in _hash_features(words))
        )
        scores = sigmoid(weight_sums / np.maximum(words.lengths, 1))
        return pa.array(np.where(words.lengths > 0, scores, 0.0))

    return docs.withColumn("score", map_texts(predict_quality, "double"))


def weak_labels(words: Words) -> np.ndarray:
    """Apply ``LABELLERS`` and return the vote matrix, indexed by (text, labeller)."""
    traits = _word_traits(words)
    votes = np.full((len(words.lengths), len(LABELLERS)), ABSTAIN)
    for labeller, column in zip(LABELLERS, votes.T):
        fractions = words.totals(traits[labeller.trait]) / np.maximum(words.lengths, 1)
        fractions[(fractions == 0) & (words.lengths < MIN_WORDS)] = np.nan
        for vote, bounds in ((BAD, labeller.bad), (GOOD, labeller.good)):
            if bounds:
                column[(bounds[0] <= fractions) & (fractions <= bounds[1])] = vote
    return votes


def _word_traits(words: Words) -> dict[str, np.ndarray]:
    def to_word_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)[words.numbers]

    def matches(pattern: str) -> np.ndarray:
        return to_word_mask(pc.match_substring_regex(words.distinct, pattern))

    def followed_by(flags: np.ndarray) -> np.ndarray:
        return np.roll(flags & ~_is_first_word(words), -1)

    repeats_word, repeats_phrase = _find_repeats(words)
    is_unrepeated = ~repeats_word & ~repeats_phrase
    is_prose = is_unrepeated & matches(PROSE_WORD)
    is_function_word = to_word_mask(pc.is_in(words.distinct, pa.array(FUNCTION_WORDS)))
    return {
        "has_symbol": matches(r"[\pS#%&*@\\]|[!?]{2}"),
        "is_shouted": matches(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "has_no_letter": ~matches(r"\pL"),
        "repeats_word": repeats_word,
        "repeats_phrase": repeats_phrase,
        "is_fresh_prose": is_prose,
        "links_words": is_function_word & is_unrepeated & followed_by(is_prose),
        "ends_sentence": is_prose
        & matches(r"[.?!]$")
        & followed_by(matches(r"^\p{Lu}") & is_prose),
    }


def _is_first_word(words: Words) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) > 0


def _find_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flag words equal to the previous word, and words starting a trigram seen earlier in the text."""
    repeats_word = (words.numbers == np.roll(words.numbers, 1)) & ~_is_first_word(words)
    trigrams = combine_hashes(
        words.hashes ^ mix64(words.owners.astype(np.uint64)), range(3)
    )
    trigram_ids = pa.array(trigrams).dictionary_encode().indices.to_numpy()
    return repeats_word, np.diff(np.maximum.accumulate(trigram_ids), prepend=-1) == 0


def _hash_features(words: Words) -> list[np.ndarray]:
    """Return hash buckets for each word's identity, shape, shape bigram and repetition features."""
    shapes = words.distinct
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\pM]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = hash_texts(shapes)[words.numbers]
    prev_shapes = np.roll(shapes, 1) * ~_is_first_word(words)
    repeats_word, repeats_phrase = _find_repeats(words)
    repetition = (1 + repeats_word + 2 * repeats_phrase).astype(np.uint64)
    keys = (
        words.hashes,
        mix64(shapes),
        mix64(3 * prev_shapes + shapes + 1),
        mix64(repetition),
    )
    return [(key >> (64 - FEATURE_BITS)).astype(np.int64) for key in keys]


def _fit_scorer(
    texts: pa.Array,
    sample_weights: np.ndarray,
    label_model: LabelModel,
    steps: int,
    l2_penalty: float = 2e-6,
) -> np.ndarray:
    """Fit a logistic regression on hashed feature frequencies, using posteriors as soft labels."""
    weights = np.zeros(1 << FEATURE_BITS)
    chunks, row_offset = [], 0
    for words in map(Words.split, iter_text_chunks(texts)):
        flat_indices = np.concatenate(
            [
                words.owners << FEATURE_BITS | feature
                for feature in _hash_features(words)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, buckets = np.divmod(flat_indices, len(weights))
        posteriors = label_model.posterior(weak_labels(words))
        chunks.append(
            (row_offset + rows, buckets, counts / words.lengths[rows], posteriors)
        )
        row_offset += len(posteriors)
    if not chunks:
        return weights
    rows, buckets, frequencies, targets = map(np.concatenate, zip(*chunks))
    optimiser = Adam([weights], rate=0.3, steps=steps)
    for _ in range(steps):
        probabilities = sigmoid(
            np.bincount(rows, weights[buckets] * frequencies, len(texts))
        )
        errors = sample_weights * (probabilities - targets) / len(texts)
        gradient = np.bincount(buckets, errors[rows] * frequencies, len(weights))
        optimiser.step([gradient + l2_penalty * weights])
    return weights
