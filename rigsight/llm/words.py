"""Vectorized tokenization and token hashing for batches of text."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bit flags for the character classes a token can contain. Digits and combining marks count as letters.
LETTERS, SYMBOLS = 1, 2

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_character(character: str) -> int:
    if character.isspace():
        return 0
    return LETTERS if unicodedata.category(character)[0] in "LNM" else SYMBOLS


_CHAR_CLASS_BY_BYTE = bytes(
    _classify_character(chr(byte)) if byte < 128 else LETTERS for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer (Steele et al. 2014)."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Null text is treated as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``n_bytes`` of ``text``, to limit memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.unique(counts_to_offsets(sizes)[:-1] // n_bytes, return_index=True)[
            1
        ]
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)
        # Python workers are reused, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


class Tokens:
    """Maximal runs of characters in the given classes. Text ``i`` has tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(
        self, texts: pa.Array, class_mask: int = LETTERS, fold_case: bool = True
    ):
        texts = texts.cast(pa.string()).fill_null("")
        # Append a space to terminate each text's last token.
        data, text_offsets = utf8_bytes(
            pc.binary_join_element_wise(
                _casefold(texts) if fold_case else texts, "", " "
            )
        )
        padded = data.tobytes() + b" " * 8
        self._octets = np.ndarray(len(data), "<u8", padded, strides=(1,))

        byte_classes = np.frombuffer(
            bytearray(padded).translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        self._classify_wide_characters(data, byte_classes)
        boundaries = np.flatnonzero(
            np.diff((byte_classes & class_mask).astype(bool), prepend=False)
        )
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token."""
        hashes = mix64(self._read(self._starts, self._lengths))
        long_idx = np.flatnonzero(self._lengths > 8)
        n_extra_blocks = (self._lengths[long_idx] - 1) >> 3
        token_idx = np.repeat(long_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra_blocks)
        blocks = self._read(
            self._starts[token_idx] + offsets, self._lengths[token_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(blocks) + offsets.view(np.uint64)),
            counts_to_offsets(n_extra_blocks)[:-1],
        )
        return hashes

    def stem_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` (at most eight) of each token. Stem hashes differ from full-token hashes."""
        return mix64(~self._read(self._starts, np.minimum(self._lengths, n_bytes)))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def _classify_wide_characters(
        self, data: np.ndarray, byte_classes: np.ndarray
    ) -> None:
        """Update ``byte_classes`` in place for non-ASCII non-letters, classifying each distinct character once."""
        starts = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
        encoded = pa.array(self._read(starts, widths)).dictionary_encode()
        characters = (
            code.to_bytes(4, "little").decode()[0]
            for code in encoded.dictionary.to_pylist()
        )
        char_classes = np.fromiter(map(_classify_character, characters), np.uint8)[
            encoded.indices.to_numpy()
        ]
        non_letter = char_classes != LETTERS
        byte_classes[concat_ranges(starts[non_letter], widths[non_letter])] = np.repeat(
            char_classes[non_letter], widths[non_letter]
        )


def _casefold(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and expand the sharp s to "ss", so that it matches its uppercase spelling."""
    return pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
