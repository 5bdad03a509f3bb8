"""Tokenization of Arrow text columns using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from debtlens.llm.words import binary_array, counts_to_offsets, list_array, text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A task clears its cache of encoded fragments once it exceeds this size.
_CACHE_BYTES = 1 << 25
_TEXTS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_SOLID, _LETTER, _PUNCTUATION = 1, 2, 4
_BYTE_KINDS = bytes(
    _SOLID * (byte > 32 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + _LETTER * (chr(byte) in string.ascii_letters)
    + _PUNCTUATION * (chr(byte) in ".,!?;:#$%&*")
    for byte in range(256)
)


class Encoder:
    """Columnar encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. The file is read once and
    serialized with the tasks. Byte-level BPE never merges across word boundaries, so with such a
    vocabulary a task splits texts at those boundaries and encodes each distinct fragment once.
    """

    def __init__(self, path: str | None = None) -> None:
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_) or "")
                for id_ in range(self.vocabulary_size)
            ]
        )
        self._by_fragments = _supports_word_splitting(json.loads(self._definition))
        self._tokenizer = self._fragments = self._fragment_ids = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. Nulls are treated as empty."""
        data, offsets = text_bytes(texts)
        if not self._by_fragments:
            return self._encode_between(data, offsets)
        is_boundary = _word_starts(data) | _punctuation_edges(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _ids_of(self, fragments: pa.Array) -> pa.ListArray:
        if (
            self._fragments is None
            or self._fragments.nbytes + self._fragment_ids.nbytes > _CACHE_BYTES
        ):
            self._fragments, self._fragment_ids = pa.array([], pa.binary()), pa.array(
                [], pa.list_(pa.int32())
            )
        # Keep the hash table small by building it on the incoming fragments and probing with the larger cache.
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(cache_misses)
        )

        data, offsets = text_bytes(cache_misses)
        # Fragments that start a word can be encoded as one string, which is cheaper than encoding each separately.
        ids, _ = self._encode_between(
            data, np.union1d([0], offsets[~_word_starts(data)[offsets]])
        )
        token_counts = np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._fragments = pa.concat_arrays([self._fragments, cache_misses])
        self._fragment_ids = pa.concat_arrays(
            [self._fragment_ids, list_array(token_counts, ids)]
        )
        return self._fragment_ids.take(cache_indices)

    def _encode_between(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            # Spark already runs a task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
        texts = [data[start:end].decode() for start, end in pairwise(offsets.tolist())]
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), counts_to_offsets(
            [len(token_ids) for token_ids in ids]
        )


def _supports_word_splitting(config: dict) -> bool:
    """Check that the tokenizer is plain byte-level BPE and that no added token spans a fragment boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            " " in token["content"]
            or _punctuation_edges(token["content"].encode()).any()
            for token in added_tokens
        )
    )


def _word_starts(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where a space is followed by a byte that cannot start whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    flags = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_boundary[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & (
        flags[1:] & _SOLID > 0
    )
    return is_boundary


def _punctuation_edges(data: bytes) -> np.ndarray:
    """Return a mask of the offsets between a letter and punctuation, or between punctuation and a newline."""
    is_boundary = np.zeros(len(data) + 1, bool)
    flags = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_letter = flags & _LETTER > 0
    is_punct = flags & _PUNCTUATION > 0
    is_newline = np.frombuffer(data, np.uint8) == ord("\n")
    is_boundary[1:-1] = is_letter[:-1] & is_punct[1:] | is_punct[:-1] & is_newline[1:]
    return is_boundary
