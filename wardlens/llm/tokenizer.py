"""Encode full texts inside Spark tasks using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import pickle
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlens.errors import MissingInput
from wardlens.llm.batches import from_utf8_buffers, counts_to_offsets, to_utf8_buffers

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

_SPACE_BYTE = 0x20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
_MEMORY_BYTES = 32 << 20


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer file under ``$TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInput(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {DEFAULT_FILE}."
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[Encoder]:
    """Broadcast an encoder for a local file. It is initialized once per worker; its size scales with the vocabulary."""
    if not Path(path).is_file():
        raise MissingInput(f"There is no tokenizer file {path}.")
    return spark.sparkContext.broadcast(
        _PickleByValue(Encoder(Path(path).read_text(encoding="utf-8")))
    )


class Encoder:
    """Produces the ids and offsets of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated and unpadded.

    A byte-level BPE always starts a new token at the space before a word and encodes that word independently of
    its context. For such tokenizers, each distinct word is encoded only once and stored in a size-limited cache
    that is reused across batches.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._by_word = _encodes_words_independently(config)
        self._known = pa.table(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into that array."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, word_offsets).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def spans(self, texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token start and end offsets of each text, in code points.

        A token that contains part of a multibyte character spans the whole character.
        """
        if not self._by_word:
            for text in texts:
                offsets = self._tokenizer.encode(
                    text.as_py(), add_special_tokens=False
                ).offsets
                yield tuple(np.array(offsets, np.int64).reshape(-1, 2).T)
            return
        (ids, id_offsets), (data, text_offsets) = self.encode(texts), to_utf8_buffers(
            texts
        )
        for id_range, byte_range in zip(
            pairwise(id_offsets.tolist()), pairwise(text_offsets.tolist())
        ):
            sizes = self._token_bytes[ids[slice(*id_range)]]
            char_counts = np.cumsum(
                data[slice(*byte_range)] & 0xC0 != 0x80, dtype=np.int32
            )
            ends = sizes.cumsum()
            yield char_counts[ends - sizes] - 1, char_counts[ends - 1]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable the tokenizer's own parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | self._added
        return np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            np.int32,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts over all byte offsets, including the end offset.

        A word starts at a space whose next byte cannot begin whitespace or an added token.
        """
        can_start_word = np.arange(256) > _SPACE_BYTE
        can_start_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in self._added.values())]
        ] = False
        is_word_start = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == _SPACE_BYTE)
        is_word_start[space_offsets] = can_start_word[data[1:][space_offsets]]
        return is_word_start

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since the common words are already in the older half.
        """
        # Build the hash table on the batch and probe it with the cache, because the batch is far smaller.
        matches = pc.index_in(self._known["word"], words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(uncached_words))
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._encode_words(uncached_words)}
        )
        cache = pa.concat_tables([self._known, new_entries]).combine_chunks()
        self._known = (
            cache if cache.nbytes < _MEMORY_BYTES else cache.slice(0, len(cache) // 2)
        )
        return cache["ids"].take(indices).combine_chunks()

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words in concatenated chunks, which is faster than one by one, then split the ids by byte offset."""
        data, offsets = to_utf8_buffers(words)
        starts = offsets[:-1]
        continues_chunk = self._word_starts(data)[starts] & (np.diff(offsets) > 1)
        continues_chunk[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            from_utf8_buffers(data, np.append(starts[~continues_chunk], len(data)))
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _encode_each(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encodings = chain.from_iterable(
            encode([text.as_py()], add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _PickleByValue:
    """Serializes a broadcast value with its class, as Spark does for tasks, so executors do not need the package."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["post_processor"]
        )
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
