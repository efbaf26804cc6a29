"""Encode texts as token ids with the ``tokenizers`` library, caching ids per distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wearline.llm.tasks import iter_text_chunks
from wearline.llm.words import to_list_array, lengths_to_offsets, byte_class, utf8_bytes

# _OPENS_WORD excludes the UTF-8 lead bytes that can start a Unicode whitespace character.
_SPACE = byte_class(rb"[ \t\n\r]")
_OPENS_WORD = byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")
_LETTER = byte_class(rb"[A-Za-z]")
_MARK = byte_class(rb"[.,;:!?]")

_MAX_REMEMBERED_WORDS = 1_000_000
_MAX_REMEMBERED_BYTES = 2**25
_WORDS_PER_CALL = 512


class TextEncoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across certain boundaries, such as before the last
    whitespace character preceding a word. Texts are split into words at these boundaries, and each
    word's ids are kept in a bounded cache. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(tokenizer_json))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return to_list_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            text_ids
            for chunk in iter_text_chunks(texts)
            for text_ids in self._ids(chunk.to_pylist())
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _MAX_REMEMBERED_WORDS
            or self._words.nbytes > _MAX_REMEMBERED_BYTES
        ):
            self._forget()
        words, word_offsets = _pretokenize(texts)
        # Cached words come first, so they keep their dictionary indices and new words are appended.
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_ids = self._encode_words(dict_encoded.dictionary[n_cached:])
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        id_batches = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            id_batches += self._ids([batch], is_pretokenized=True)
        ids = np.concatenate(id_batches)
        _, byte_offsets = utf8_bytes(words)
        return to_list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
        )

    def _ids(self, inputs: list, **options) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))


def _splits_at_words(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose added tokens survive word splitting."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    added_token_bytes = [list(token["content"].encode()) for token in added_tokens]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            _OPENS_WORD[content[0]] or (_SPACE | _MARK)[content].any()
            for content in added_token_bytes
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token by id. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the whitespace preceding a word, and between a letter and punctuation."""
    data, byte_offsets = utf8_bytes(texts)
    candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_bytes = data[candidates - 1]
    current_bytes = data[candidates]
    next_bytes = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (_SPACE[current_bytes] & _OPENS_WORD[next_bytes]) | (
        _LETTER[prev_bytes] & _MARK[current_bytes]
    )
    is_boundary[byte_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return words, np.searchsorted(offsets, byte_offsets)
