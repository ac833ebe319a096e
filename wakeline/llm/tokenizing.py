"""Encode texts to token ids with a ``tokenizers`` file, encoding each distinct word once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wakeline.llm.words import segments_to_binary, lengths_to_offsets, string_buffers

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 256

# Lookup table of the UTF-8 bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.arange(256) > ord(" ")
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without adding or recognising special tokens.

    A plain byte-level BPE never merges across the space before a word, so texts are split there
    and token ids are cached per word until the cache reaches its size limit. Any other kind of
    tokenizer encodes each text whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no ids."""
        texts = texts.fill_null("")
        if not self._by_word:
            id_lists = self._encode_each(texts.to_pylist())
            return np.asarray(id_lists.values), np.asarray(id_lists.offsets, np.int64)
        data, offsets = string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START_BYTE[data[1:]]
        # A text's trailing space does not belong to the first word of the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = segments_to_binary(data, boundaries).dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        word_offsets = np.asarray(id_lists.offsets, np.int64)
        return (
            np.asarray(id_lists.values),
            word_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_idx = np.asarray(pc.index_in(self._words, words).fill_null(-1))
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits

        data, offsets = string_buffers(words)
        second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        has_prefix = (data[offsets[:-1]] == ord(" ")) & _IS_WORD_START_BYTE[second_byte]
        prefixed, unprefixed = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (has_prefix, ~has_prefix)
        )
        misses = np.concatenate([prefixed, unprefixed])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_joined(words.take(prefixed)),
                self._encode_each(words.take(unprefixed).cast(pa.string()).to_pylist()),
            ]
        )
        if self._words.nbytes + self._ids.nbytes < _MEMORY_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in chunks, then split the ids per word by byte offset."""
        data, offsets = string_buffers(words)
        chunks = segments_to_binary(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        ids = self._encode_each(chunks.cast(pa.string()).to_pylist()).values
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[np.asarray(ids)]), offsets
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        # Encode one text per call so the tokenizer only uses the task's own core.
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [encode([text], add_special_tokens=False)[0].ids for text in texts],
            _TOKEN_IDS_TYPE,
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not definition["model"].get("end_of_word_suffix")
        and not definition["model"].get("continuing_subword_prefix")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
