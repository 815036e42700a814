"""Subword tokenization of Arrow batches using a byte-level BPE file from ``tokenizers``.

Byte-level BPE never merges across the whitespace between two words. Texts are therefore split at
those boundaries, each distinct piece in a batch is encoded once, and the token ids are reassembled
by array lookup. Simple words are encoded with ``tiktoken``, which applies the same merges faster;
all other pieces use ``tokenizers``. The result matches encoding each full text with ``tokenizers``.

The token ids of a text are stored as one binary value of little-endian unsigned integers.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

_MAX_BATCH_BYTES = 8_000_000
_MAX_BATCH_PIECES = 2_000
# The byte-level BPE pre-tokenization regex, and the bytes that its alphabet maps to themselves.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A short word in Latin, Greek or Cyrillic script, without the "<" that begins a special token.
_SIMPLE_WORD_PATTERN = r"^ ?[!-;=-~\x{A1}-\x{52F}]{1,64}$"


def default_tokenizer_path() -> Path:
    """Return the path of the 50,257-token byte-level BPE file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unpack_binary_array(
    values: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and the offsets of the value boundaries."""
    _, offsets, data = (large := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large.offset : large.offset + len(large) + 1
    ]
    elements = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return elements, (bounds - bounds[0]) // elements.itemsize


def pack_binary_array(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a flat array into binary values without copying; inverse of ``unpack_binary_array``."""
    bounds = offsets.astype(np.int64) * elements.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(elements)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Slice batches to a few megabytes of ``column`` each. Larger values are kept intact."""
    for batch in filter(len, batches):
        _, offsets = unpack_binary_array(batch[column], np.uint8)
        _, starts = np.unique(offsets[:-1] // _MAX_BATCH_BYTES, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


class SubwordTokenizer:
    """A tokenizer that is loaded on the driver and serialized to the executors with each task."""

    def __init__(self, path: str | os.PathLike | None = None):
        config_json = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        ranks = _merge_ranks(json.loads(config_json))
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._newline = ranks[b"\n"]
        self.size = self._tokenizer.get_vocab_size()

    def begins_with_space(self) -> np.ndarray:
        """Return a boolean mask, indexed by token id, of the tokens that start with a space."""
        texts = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self.size)]
        )
        return np.array([text.startswith(" ") for text in texts])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, with ``end_id`` after each text. Nulls count as empty."""
        data, offsets = unpack_binary_array(texts.fill_null(""), np.uint8)
        return self._encode_cut(
            data, offsets, _safe_split_offsets(data, offsets), end_id
        )

    def encode_words(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but every space starts a token, even within a run of no-break spaces."""
        data, offsets = unpack_binary_array(texts.fill_null(""), np.uint8)
        is_split = np.append(data == ord(" "), True)
        is_split[offsets] = True
        return self._encode_cut(data, offsets, np.flatnonzero(is_split), end_id)

    def _encode_cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_offsets: np.ndarray,
        end_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces = (
            pack_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
        )
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        ids, piece_offsets = unpack_binary_array(encoded, np.uint32)
        bounds = piece_offsets[np.searchsorted(split_offsets, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_simple = np.asarray(pc.match_substring_regex(pieces, _SIMPLE_WORD_PATTERN))
        data, offsets = unpack_binary_array(pieces.filter(is_simple), np.uint8)
        lines = np.insert(data, offsets[1:], ord("\n")).tobytes().decode()
        ids = self._merger.encode_to_numpy(lines, disallowed_special=())
        ends = np.flatnonzero(ids == self._newline)
        encoded = [
            pack_binary_array(
                np.delete(ids, ends), np.r_[0, ends - np.arange(len(ends))]
            )
        ]

        fallback_pieces = pieces.filter(~is_simple)
        for start in range(0, len(fallback_pieces), _MAX_BATCH_PIECES):
            batch = fallback_pieces.slice(start, _MAX_BATCH_PIECES).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed = [
                np.array(encoding.ids, np.uint32).tobytes() for encoding in encodings
            ]
            encoded.append(pa.array(packed, pa.binary()))

        positions = np.where(
            is_simple, np.cumsum(is_simple), len(ends) + np.cumsum(~is_simple)
        )
        return pa.concat_arrays(encoded).take(positions - 1)


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span: text boundaries and whitespace after a word."""
    # True only for bytes that are definitely not whitespace and are not the last of their text.
    non_space = (data > 0x20) & (data < 0x7F)
    non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    non_space[offsets[offsets > 0] - 1] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    line_ends = np.flatnonzero(non_space[:-1] & (data[1:] == ord("\n"))) + 1
    is_split[1:-1] |= non_space[:-1] & (data[1:] == ord(" "))
    is_split[line_ends] = True
    is_split[line_ends[non_space.take(line_ends + 1, mode="clip")] + 1] = True
    return np.flatnonzero(is_split)


def _merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ranks, after validating that pre-splitting and merging by id are safe."""
    model = config["model"]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    expected_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    merged_ids = [
        model["vocab"].get("".join(pair), -1) for pair in model.get("merges", [])
    ]
    if (
        config["normalizer"]
        or not expected_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or merged_ids != sorted(set(merged_ids))
        or not all("<" in token and len(token.split()) == 1 for token in special_tokens)
    ):
        raise ValueError(
            "Expected a plain byte-level BPE whose ids follow its order of merges."
        )
    remapped_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    unicode_to_byte = dict(enumerate(remapped_bytes, start=256))
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
