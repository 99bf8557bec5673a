"""Byte-level BPE tokenization that encodes each distinct word once per batch.

The tokenizer first splits text into pre-tokens, and merges never cross them. A space followed by a visible character
always starts a pre-token. The text between two such boundaries (``cuts``) is a *word*, and its token ids are therefore
independent of context.

Typical words take a fast path through ``tiktoken``, which produces the same ids for the same vocabulary several times
faster. It is slow on very long pre-tokens, so all other words fall back to ``tokenizers``.
"""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

from holdfast.llm import batches as arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")
ORDINARY_WORD_BYTES = 128

# UTF-8 lead bytes of all whitespace and control characters. Some other characters share these lead bytes.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in the vocabulary. The remaining bytes
# map, in order, to code points starting at U+0100.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its token ids. Serialized with the job, so executors do not need the file."""

    definition: str
    ranks: dict[bytes, int]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` file, defaulting to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            encoding="utf-8",
        ) as file:
            definition = file.read()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                "Expected a byte-level tokenizer without a normalizer or a prefix space"
            )
        merge_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if any(prev_id >= next_id for prev_id, next_id in pairwise(merge_ids)):
            raise ValueError(
                "Expected the tokens to be numbered in the order of their merges"
            )

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(0x100) if byte not in PRINTABLE_BYTES),
                start=0x100,
            )
        )
        ranks = {
            t.translate(byte_decoder).encode("latin-1"): n
            for t, n in model["vocab"].items()
            if t not in added
        }
        return cls(definition, ranks, added)


class TokenizedWords(NamedTuple):
    """Texts split into words: word offsets into ``data``, each text's first word index, and per-word token ids."""

    data: np.ndarray
    cuts: np.ndarray
    firsts: np.ndarray
    ids: pa.BinaryArray

    @property
    def token_counts(self) -> np.ndarray:
        """The number of tokens in each word."""
        return np.diff(arrays.flatten_bytes(self.ids)[1]) // TOKEN_ID.itemsize


class Encoder:
    """A task-local tokenizer. Produces the same ids as encoding each full text without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self._general = Tokenizer.from_str(vocabulary.definition)
        self._general.no_truncation()
        self._general.no_padding()
        self._fast = Encoding(
            "",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=vocabulary.ranks,
            special_tokens=vocabulary.added,
        )

        added = {
            token.encode(): token_id for token, token_id in vocabulary.added.items()
        }
        tokens = vocabulary.ranks | added
        self._token_bytes = np.bincount(
            list(tokens.values()), list(map(len, tokens))
        ).astype(np.int64)
        self._begins_word = np.ones(0x100, dtype=bool)
        self._begins_word[[*WHITESPACE_LEAD_BYTES, *(token[0] for token in added)]] = (
            False
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it."""
        words = self.words(texts)
        id_bytes, offsets = arrays.flatten_bytes(words.ids)
        return id_bytes.view(TOKEN_ID), offsets[words.firsts] // TOKEN_ID.itemsize

    def words(self, texts: pa.Array) -> TokenizedWords:
        """Split texts into words and encode them. Nulls are treated as empty, and invalid UTF-8 becomes U+FFFD."""
        data, offsets = arrays.flatten_bytes(arrays.sanitize_utf8(texts))
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = arrays.to_binary_array(data, boundaries).dictionary_encode()
        return TokenizedWords(
            data,
            boundaries,
            np.searchsorted(boundaries, offsets),
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        return is_boundary

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each word. Fast-path words start at a boundary, so they are concatenated, encoded once and split."""
        data, offsets = arrays.flatten_bytes(words)
        lengths = np.diff(offsets)
        use_fast_path = (
            self._cuts(data)[offsets[:-1]]
            & (lengths > 1)
            & (lengths <= ORDINARY_WORD_BYTES)
        )
        fast_data, fast_offsets = arrays.flatten_bytes(words.filter(use_fast_path))
        ids = self._fast.encode_to_numpy(
            fast_data.tobytes().decode(), allowed_special="all"
        ).astype(TOKEN_ID)
        fast_ids = arrays.to_binary_array(
            ids,
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), fast_offsets
            ),
        )

        fallback_ids = [
            np.array(
                self._general.encode(word, add_special_tokens=False).ids, TOKEN_ID
            ).tobytes()
            for word in arrays.to_strings(words.filter(~use_fast_path))
        ]
        indices = (
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_ids) + np.cumsum(~use_fast_path),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, pa.array(fallback_ids, pa.binary())]).take(
            indices
        )
