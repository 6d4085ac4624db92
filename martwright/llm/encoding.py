"""Encode text to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.tasks import sizes_to_offsets, expand_ranges, iter_slices
from martwright.llm.word_cache import PackedWordCache

ID_TYPE = np.dtype("<u4")

# Pre-tokenizer steps that split text into letter runs, single digits and symbol runs, and drop whitespace.
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_PUNCTUATION = ".,;:!?"
_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER
            if byte.isalpha()
            else _STOP if byte in _PUNCTUATION.encode() else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)
_CHARACTERS_PER_CALL = 1000


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _encodes_words_independently(spec: dict) -> bool:
    """Check that a tokenizer marks word ends and uses no context across whitespace or letter-punctuation boundaries."""
    suffix = spec["model"].get("end_of_word_suffix")
    added_byte_kinds = (
        "".join(token["content"] for token in spec["added_tokens"])
        .encode()
        .translate(_BYTE_KINDS)
    )
    return (
        _get_stage_steps(spec["pre_tokenizer"], "pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            step in _WORD_NORMALIZERS
            for step in _get_stage_steps(spec["normalizer"], "normalizers")
        )
        and {_SPACE, _STOP}.isdisjoint(added_byte_kinds)
        and bool(suffix)
        and all(
            byte + suffix in spec["model"]["vocab"] for byte in ByteLevel.alphabet()
        )
        and not spec["model"].get("dropout")
    )


def _split_words(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and before punctuation that follows a letter. Return the words and their start offsets."""
    kinds = np.frombuffer((b" " + data).translate(_BYTE_KINDS), np.uint8)
    prev_kinds, kinds = kinds[:-1], kinds[1:]
    non_space = kinds != _SPACE
    is_word_start = (non_space & (prev_kinds == _SPACE)) | (
        (kinds == _STOP) & (prev_kinds == _LETTER)
    )
    content = np.frombuffer(data, np.uint8)[non_space]
    offsets = np.append(np.flatnonzero(is_word_start[non_space]), len(content))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.flatnonzero(is_word_start)


def _flatten(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the token ids in an unsliced binary array, and the offsets of its values."""
    offsets = sizes_to_offsets(pc.binary_length(packed).to_numpy()) // ID_TYPE.itemsize
    return np.frombuffer(packed.buffers()[2] or b"", ID_TYPE, offsets[-1]), offsets


class Encoder:
    """Produce the same ids as ``tokenizers`` does for full texts, without special tokens, truncation or padding.

    If the tokenizer definition shows that words are encoded independently, recent words are cached and the library
    is called only on cache misses, which is several times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._words = None
        if _encodes_words_independently(json.loads(definition)):
            suffix = self._tokenizer.model.end_of_word_suffix
            self._words = PackedWordCache(self._ids_of_words)
            self._ends_word = np.zeros(self.highest_id + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: list[bytes], eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the offsets of the texts."""
        if self._words is not None:
            ids, offsets = self._word_by_word(texts)
        else:
            packed = [
                self._ids(text.decode(errors="replace")).tobytes() for text in texts
            ]
            ids, offsets = _flatten(pa.array(packed, pa.large_binary()))
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _word_by_word(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, starts = _split_words(b" ".join(texts))
        packed, indices = self._words.look_up(words)
        ids, offsets = _flatten(packed)
        sizes = np.diff(offsets)[indices]
        first_word_indices = np.searchsorted(
            starts, sizes_to_offsets(len(text) + 1 for text in texts)
        )
        return (
            ids[expand_ranges(offsets[indices], sizes)],
            sizes_to_offsets(sizes)[first_word_indices],
        )

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word, batching the tokenizer calls for alphabetic words.

        Each alphabetic word yields at least one end-of-word token, so equal counts mean exactly one per word.
        """
        texts = [word.decode(errors="replace") for word in words]
        ids_by_word: dict[str, bytes] = {}
        for batch in iter_slices(filter(str.isalpha, texts), len, _CHARACTERS_PER_CALL):
            ids = self._ids(" ".join(batch))
            ends = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
            if len(ends) == len(batch):
                packed = ids.tobytes()
                ids_by_word.update(
                    zip(
                        batch,
                        [
                            packed[start:end]
                            for start, end in pairwise([0, *ends.tolist()])
                        ],
                    )
                )
        return [ids_by_word.get(text) or self._ids(text).tobytes() for text in texts]


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the encoder for a tokenizer definition. Each Python worker caches the latest one across tasks."""
    return Encoder(definition)
