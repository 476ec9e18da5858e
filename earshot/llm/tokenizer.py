"""Batch text encoding with a pretrained tokenizer file."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from earshot.llm.arrays import RaggedArray, lengths_to_offsets
from earshot.llm.words import concat_texts

Encoder = Callable[[pa.Array], RaggedArray]

# Approximate batch size at which encoders perform best.
ENCODE_BATCH_BYTES = 3 << 20

# Each task clears its cache of encoded words once their total size exceeds this limit.
_MEMO_BYTES = 12 << 20
_WORDS_PER_CALL = 4096

# Tokenizer steps that never cross from a word into the following whitespace or punctuation.
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = [
    _LOWERCASE,
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][\w|/]+[>\]]")

# The steps above never split a matching word, and change at most its case and leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with each task so executors need no local copy.

    Texts are encoded without truncation, padding, or BOS, EOS and other added tokens. Special token
    strings inside a text get the library's default handling.
    """

    library: str
    contents: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a ``.json`` or ``.model`` file from ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file.")
        return cls(library, path.read_bytes())

    @property
    def digest(self) -> str:
        """SHA-256 digest of the library name, library version and file contents."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.contents).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes non-null texts to token ids. Create one per task."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.contents)
            return lambda texts: _pack_token_ids(
                processor.encode(texts.to_pylist(), num_threads=1)
            )

        tokenizer = Tokenizer.from_buffer(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_full_texts(texts: pa.Array) -> RaggedArray:
            encodings = (
                tokenizer.encode(t, add_special_tokens=False) for t in texts.to_pylist()
            )
            return _pack_token_ids([encoding.ids for encoding in encodings])

        return (
            _WordLevelEncoder.if_exact(tokenizer, json.loads(self.contents))
            or encode_full_texts
        )


def _pack_token_ids(id_lists: list[list[int]]) -> RaggedArray:
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return RaggedArray(
        np.fromiter(chain.from_iterable(id_lists), np.uint32),
        lengths_to_offsets(lengths),
    )


def _char_class_mask(data: bytes, pattern: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match a regex character class."""
    table = bytes(bool(re.match(pattern, bytes([code]))) for code in range(256))
    return np.frombuffer(data.translate(table), dtype=bool)


class _WordLevelEncoder:
    """Encodes each distinct word, including its leading space, once and caches the token ids."""

    def __init__(self, tokenizer: Tokenizer, lowercase: bool, strip_spaces: bool):
        self._tokenizer = tokenizer
        self._lowers = lowercase
        self._drops_spaces = strip_spaces
        self._forget()
        # Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 up.
        remapped_bytes = [
            code for code in range(256) if code == 0x20 or not chr(code).isprintable()
        ]
        self._alphabet = np.arange(256, dtype="<u2")
        self._alphabet[remapped_bytes] = 0x100 + np.arange(len(remapped_bytes))

    @classmethod
    def if_exact(cls, tokenizer: Tokenizer, config: dict) -> _WordLevelEncoder | None:
        """Return an encoder if per-word encoding always matches full-text encoding, else None."""

        def get_steps(component: str, sequence_key: str) -> list[dict]:
            step = config.get(component)
            return step.get(sequence_key, [step]) if step else []

        normalizers = get_steps("normalizer", "normalizers")
        *splits, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
        is_exact = (
            all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and (last_step.get("type"), last_step.get("add_prefix_space"))
            == ("ByteLevel", False)
            and (
                splits == [_WORD_SPLIT]
                or last_step.get("use_regex")
                and not splits + normalizers
            )
            and not config["model"].get("dropout")
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
                and not (token["lstrip"] or token["rstrip"] or token["single_word"])
                for token in config["added_tokens"]
            )
        )
        return (
            cls(tokenizer, _LOWERCASE in normalizers, bool(splits))
            if is_exact
            else None
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data, offsets = concat_texts(texts)
        boundaries = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        ids = self._ids.take(cache_indices).take(words.indices.to_numpy())
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, offsets)]
        )

    @staticmethod
    def _cuts(data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of split points that no token can span.

        Splits occur before whitespace that follows a visible character, after a single line feed,
        and between a letter and punctuation. Characters above U+07FF never count as visible.
        """
        is_letter = _char_class_mask(data, rb"[A-Za-z]")
        is_line_feed = _char_class_mask(data, rb"\n")
        is_visible_end = _char_class_mask(data, rb"[!-~]").copy()
        is_visible_end[1:] |= _char_class_mask(data, rb"[\xC3-\xDF]")[:-1]

        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = is_visible_end[:-1] & _char_class_mask(data, rb"[ \n]")[1:]
        is_boundary[1:-1] |= (
            is_letter[:-1] & _char_class_mask(data, rb"[!-&()*,.:;?-]")[1:]
        )
        is_boundary[2:-1] |= is_visible_end[:-2] & is_line_feed[1:-1] & is_letter[2:]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), _pack_token_ids([])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any unseen distinct ``words``, and return every word's cache index."""
        if self._words.nbytes > _MEMO_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )

        chunks = [self._ids]
        for indices, encode in (misses[is_plain], self._encode_plain), (
            misses[~is_plain],
            self._encode_any,
        ):
            cache_indices[indices] = len(self._words) + np.arange(len(indices))
            self._words = pa.concat_arrays([self._words, words.take(indices)])
            for start in range(0, len(indices), _WORDS_PER_CALL):
                chunks.append(
                    encode(words.take(indices[start : start + _WORDS_PER_CALL]))
                )
        lengths = np.concatenate([chunk.lengths for chunk in chunks])
        self._ids = RaggedArray(
            np.concatenate([chunk.values for chunk in chunks]),
            lengths_to_offsets(lengths),
        )
        return cache_indices

    def _encode_plain(self, words: pa.Array) -> RaggedArray:
        """Fast path: call the tokenizer's model directly, skipping 75% of the library's work."""
        words = pc.utf8_lower(words) if self._lowers else words
        words = pc.ascii_ltrim(words, " ") if self._drops_spaces else words
        data, offsets = concat_texts(words)
        byte_level_text = (
            self._alphabet[np.frombuffer(data, np.uint8)].tobytes().decode("utf-16-le")
        )
        tokenize = self._tokenizer.model.tokenize
        bounds = offsets.tolist()
        spans = zip(bounds, bounds[1:])
        return _pack_token_ids(
            [[token.id for token in tokenize(byte_level_text[a:b])] for a, b in spans]
        )

    def _encode_any(self, words: pa.Array) -> RaggedArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return RaggedArray(np.array(encoding.ids, dtype=np.uint32), offsets)
