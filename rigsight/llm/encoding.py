"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of each word."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rigsight.llm.words import counts_to_offsets, utf8_bytes

# An encoder clears its cache once it exceeds this many words (about 50 MB).
REMEMBERED_WORDS = 1 << 20

# Pre-tokenizer config of a byte-level tokenizer that never merges across word boundaries.
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

# Words are encoded in batches, delimited by this added token. No word can contain it, as texts are split at its space.
_SEPARATOR = "x y"
_WORDS_PER_CALL = 1024


class Encoder:
    """Caching encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and each
    distinct word is encoded once. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = (
            _BYTE_LEVEL_CONFIG.items() <= (config["pre_tokenizer"] or {}).items()
            and config["normalizer"] is None
            and not config["model"].get("dropout")
            and not any(
                _crosses_word_boundary(token) for token in config["added_tokens"]
            )
        )
        if self._by_word:
            self._tokenizer.add_special_tokens([_SEPARATOR])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. A null text has no ids."""
        if not self._by_word:
            ids = pa.array(
                [self._encode(text or "") for text in texts.to_pylist()], self._ids.type
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words, text_offsets = _split_into_words(texts)
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, self._ids_of(self._words[n_cached:])])
        ids = self._ids.take(dict_encoded.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._encode(_SEPARATOR.join([*batch.to_numpy(False), ""]))
                for batch in batches
            ]
        )
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(np.diff(separators, prepend=-1) - 1),
            np.delete(ids, separators),
        )


def _crosses_word_boundary(added_token: dict) -> bool:
    content = added_token["content"]
    has_boundary = (
        content.split() != [content]
        or len(_split_into_words(pa.array([content]))[0]) > 1
    )
    return (
        has_boundary
        or added_token["lstrip"]
        or added_token["rstrip"]
        or added_token["single_word"]
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the flattened words and each text's offsets into them.

    Splits occur only at guaranteed token boundaries: at whitespace after a visible character,
    after a single line feed between two visible characters, and at a full stop or comma after a letter.
    """
    data, text_offsets = utf8_bytes(texts)
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_newline = data == ord("\n")
    # No character from U+00C0 to U+07FF is whitespace.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible |= is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_start[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_offsets)
