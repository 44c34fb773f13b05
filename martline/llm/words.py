"""Dictionary-encode the words in a chunk of texts so each distinct word is processed once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martline.llm.tasks import (
    from_byte_buffer,
    build_list_array,
    to_python_list,
    to_byte_buffer,
)

MEMO_BYTES = 48 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a chunk of texts.

    The words of text ``i`` are ``numbers[offsets[i] : offsets[i + 1]]``, indexing ``distinct``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace, dropping empty strings."""
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        offsets = lists.offsets.to_numpy()
        empty_positions = np.flatnonzero(
            indices == encoded.dictionary.index("").as_py()
        )
        offsets = offsets - np.searchsorted(empty_positions, offsets)
        return cls(encoded.dictionary, np.delete(indices, empty_positions), offsets)

    @classmethod
    def cut(cls, texts: pa.Array, split_mask: np.ndarray) -> "Words":
        """Split ``texts`` between adjacent bytes ``a`` and ``b`` if ``split_mask[a, b]`` is set."""
        data, offsets = to_byte_buffer(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1 : len(data)] = split_mask[data[:-1], data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        encoded = from_byte_buffer(data, starts, pa.string()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Extract lowercase alphanumeric words. Each Chinese or Japanese character is one word."""
        words = cls.split(texts)
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
        )
        han_kana_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
        return words.respelled(
            pc.replace_substring_regex(cleaned, han_kana_pattern, r" \0 ")
        )

    def respelled(self, replacements: pa.Array) -> "Words":
        """Replace each distinct word with the zero or more words in its replacement string."""
        new_words = Words.split(replacements)
        indices = self.joined(build_list_array(new_words.numbers, new_words.offsets))
        offsets = indices.offsets.to_numpy().astype(np.int64)
        return Words(new_words.distinct, indices.values.to_numpy(), offsets)

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for the words of each text."""
        gathered = lists.take(self.numbers)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value per word occurrence."""
        return np.bincount(self.owners, values, len(self.lengths)).astype(np.float64)

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text index of each word occurrence."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word occurrence."""
        return hash_texts(self.distinct)[self.numbers]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each text's ``width``-word shingles.

        A text shorter than ``width`` forms a single shingle; a text with no words has none.
        """
        padded = np.zeros(len(self.numbers) + width * len(self.offsets), np.uint64)
        padded[np.arange(len(self.numbers)) + width * self.owners] = self.hashes
        shingles = mix64(combine_hashes(padded, range(width)))
        starts = self.offsets[:-1] + width * np.arange(len(self.lengths))
        stops = starts + np.maximum(
            self.lengths - width + 1, np.minimum(self.lengths, 1)
        )
        return [
            sorted_unique(shingles[a:b])
            for a, b in zip(starts.tolist(), stops.tolist())
        ]


class WordCache:
    """Per-word cache of ``compute`` results. Evicts the newer half of its entries when full."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            older_half = slice(len(self._words) // 2)
            self._words, self._values = (
                self._words[older_half],
                self._values[older_half],
            )
        indices = lookup_indices(self._words, distinct)
        is_miss = indices < 0
        new_words = distinct.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(indices)


def lookup_indices(table: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return the index in ``table`` of each word in ``distinct``, or -1 if it is missing.

    The hash table is built on ``distinct``, which is expected to be the smaller side.
    """
    matches = pc.index_in(table, distinct)
    indices = np.full(len(distinct), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def hash_texts(texts: pa.Array) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, to_python_list(texts.cast(pa.binary())))
    return np.fromiter(digests, np.uint64, len(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(seeds: Sequence[int]) -> np.ndarray:
    """Return a deterministic, pseudorandom odd multiplier for each seed."""
    return mix64((np.array(seeds, np.uint64) + 1) * 0x9E3779B97F4A7C15) | 1


def combine_hashes(hashes: np.ndarray, steps: Sequence[int]) -> np.ndarray:
    """For each position, combine the ``hashes`` at the forward offsets ``steps`` into one hash."""
    result = np.zeros_like(hashes)
    for step, multiplier in zip(steps, hash_multipliers(steps)):
        shifted = hashes[step:]
        result[: len(shifted)] += shifted * multiplier
    return result


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
