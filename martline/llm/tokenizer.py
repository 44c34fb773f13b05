"""Load a BPE tokenizer file and apply it word by word."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martline.llm.tasks import from_byte_buffer, to_python_list
from martline.llm.words import Words

ID_COLUMNS_SCHEMA = "ids array<int>, id_bytes binary"
WORDS_PER_CALL = 4_096

# Normalizer and pre-tokenizer settings expected in a tokenizer file with end-of-word markers.
WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin and Cyrillic letters that are unchanged by NFC and lowercase to a single character.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"


@dataclass(frozen=True)
class BpeFile:
    """A BPE definition from the tokenizers library whose merges never cross word boundaries.

    Two variants are supported: lowercasing BPE with end-of-word markers, and plain byte-level BPE.
    """

    definition: str
    has_word_ends: bool

    @classmethod
    def read(cls, path: str) -> "BpeFile":
        """Read and validate a tokenizer file on the driver, disabling truncation and padding."""
        spec = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        normalizer = spec["normalizer"] or {}
        pre_tokenizer = spec["pre_tokenizer"] or {}
        split_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [{}])
        has_word_ends = (
            normalizer.get("normalizers") == WORD_END_NORMALIZERS
            and split_step.get("pattern") == {"Regex": WORD_END_SPLIT}
            and [step["type"] for step in remaining_steps] == ["ByteLevel"]
            and spec["decoder"] is None
        )
        is_byte_level = (
            not normalizer
            and pre_tokenizer.get("type")
            == (spec["decoder"] or {}).get("type")
            == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        added_tokens_supported = all(
            token["content"].startswith("<")
            and len(token["content"].split()) == 1
            and not (token["lstrip"] or token["rstrip"])
            for token in spec["added_tokens"]
        )
        if not (added_tokens_supported and (has_word_ends or is_byte_level)):
            raise ValueError(
                f"{path} is no tokenizer that can be applied word by word."
            )
        return cls(json.dumps(spec), has_word_ends)

    def load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    def pieces(self) -> pa.RecordBatch:
        """Return each token ``id`` with the decoded bytes of its ``piece``."""
        vocabulary = self.load().get_vocab()
        to_bytes = str.encode if self.has_word_ends else _piece_to_bytes
        ids = pa.array(vocabulary.values(), pa.int32())
        return pa.record_batch(
            {"id": ids, "piece": pa.array(map(to_bytes, vocabulary), pa.binary())}
        )


def split_words(texts: pa.Array, has_word_ends: bool) -> Words:
    """Split ``texts`` into words whose concatenated token ids match those of the full text.

    With end-of-word markers, plain words are also lowercased and split from digits and punctuation,
    as the tokenizer would do. This halves the number of distinct words. Apostrophes, added tokens
    and other scripts are left to the tokenizer.
    """
    if not has_word_ends:
        split_mask = np.zeros((256, 256), bool)
        split_mask[ord("!") : ord("~") + 1, ord(" ")] = True
        return Words.cut(texts, split_mask)
    words = Words.split(texts)
    is_special = pc.match_substring_regex(words.distinct, f"['<]|[^!-~{PLAIN_LETTERS}]")
    split_pattern = f"[0-9]|[^0-9{PLAIN_LETTERS}]+"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), split_pattern, r" \0 "
    )
    return words.respelled(pc.if_else(is_special, words.distinct, normalised))


def word_ids(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids for each word."""
    id_arrays = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = to_python_list(words[start : start + WORDS_PER_CALL])
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        id_arrays.append(
            pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
        )
    return pa.concat_arrays(id_arrays)


def build_id_columns(ids: pa.ListArray) -> dict[str, pa.Array]:
    """Return ``ids`` as lists and as little-endian uint32 bytes, the format data loaders read."""
    raw = ids.values.to_numpy().astype("<u4").view(np.uint8)
    return {
        "ids": ids,
        "id_bytes": from_byte_buffer(raw, 4 * ids.offsets.to_numpy(), pa.binary()),
    }


# Byte-level BPE maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - _PRINTABLE), 0x100))


def _piece_to_bytes(piece: str) -> bytes:
    if all(
        ord(char) in _PRINTABLE or ord(char) in _CODEPOINT_TO_BYTE for char in piece
    ):
        return piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
    return piece.encode()
