"""Count unigram tokenizer tokens without materializing them."""

from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from martline.llm.tasks import PerWorker, map_texts, to_python_list
from martline.llm.words import WordCache, Words

# SentencePiece's space marker, and an unknown character's penalty below the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in each text's highest-scoring segmentation.

    The SentencePiece file provides the normalisation rules, regular pieces and scores. It is
    treated as a unigram model regardless of how it was trained. Null or empty texts have zero
    tokens, and long texts are not truncated. See ``UnigramCounter`` for tie-breaking rules.
    """
    model_bytes = Path(model_path).read_bytes()

    def load_model() -> tuple[SentencePieceProcessor, UnigramCounter]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        byte_fallback = any(map(model.is_byte, range(len(model))))
        return model, UnigramCounter(get_piece_scores(model), byte_fallback)

    worker_model = PerWorker(docs.sparkSession, load_model)

    def compute_token_counts(texts: pa.Array) -> pa.Array:
        model, counter = worker_model.value
        return counter.counts(
            pa.array(map(model.normalize, to_python_list(texts)), pa.string())
        )

    return docs.withColumn("n_tokens", map_texts(compute_token_counts, "long"))


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown, byte and unused pieces."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in regular_ids
    }


class UnigramCounter:
    """Viterbi token counter that tracks a score and count per position, without backpointers.

    Matches the unigram model of the tokenizers library. Scores accumulate in double precision,
    and ties go to the path with the longer final piece. An out-of-vocabulary character may be
    treated as unknown: with ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise
    consecutive unknown characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._matcher = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._matcher.add_word(piece, (len(piece), score))
        self._matcher.make_automaton()
        self._sure_cuts = self._pairs_in_no_piece()
        self._part_counts = WordCache(
            lambda segments: pa.array(
                map(self.count, to_python_list(segments)), pa.int32()
            )
        )

    def counts(self, normalised: pa.Array) -> pa.Array:
        """Count tokens per text, splitting at guaranteed boundaries and caching segment counts."""
        segments = Words.cut(
            pc.replace_substring(normalised, SPACE_MARK, " "), self._sure_cuts
        )
        counts = self._part_counts(segments.distinct).to_numpy()
        return pa.array(segments.totals(counts[segments.numbers]).astype(np.int64))

    def count(self, text: str) -> int:
        """Count the tokens in a normalised text that uses literal spaces, not ``SPACE_MARK``."""
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = self._matcher.iter(text)
        match = next(matches, None)
        for position, char in enumerate(text):
            best_score, count = -np.inf, 0
            # Matches ending at the same position are returned longest first.
            while match and match[0] == position:
                length, score = match[1]
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                char not in self._scores
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                n_bytes = len(char.replace(" ", SPACE_MARK).encode())
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + (
                    n_bytes if self._byte_fallback else int(not prev_is_unknown)
                )
            scores.append(best_score)
            counts.append(count)
            prev_is_unknown = is_unknown
        return counts[-1]

    def _pairs_in_no_piece(self) -> np.ndarray:
        """Return a mask of byte pairs that are safe to split because no piece contains them.

        The second byte must itself be a piece, so runs of unknown characters are never split.
        """
        pieces = [piece.encode() for piece in self._scores]
        split_mask = np.zeros((256, 256), bool)
        split_mask[:, [piece[0] for piece in pieces if len(piece) == 1]] = True
        for first, second in {
            pair for piece in pieces for pair in zip(piece, piece[1:])
        }:
            split_mask[first, second] = False
        return split_mask
