"""BPE tokenization with an end-of-word suffix, configured from a ``tokenizers`` JSON file.

Such a tokenizer handles each whitespace-delimited run independently. A task therefore normalises
and splits each distinct run, and merges each distinct pre-token, once rather than per occurrence.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, pre_tokenizers

from reelward.llm.arrays import (
    MemoizedColumnFunc,
    lengths_to_offsets,
    list_column,
    dictionary_encode_lists,
    flat_map_lookup,
)

SLICE_BYTES = 4 << 20

# The normalizer and pre-tokenizer config that the fast paths require, in the file's JSON format.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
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

# Latin-1 letters followed by ASCII punctuation always split into those two pre-tokens, lowercased.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_RUN_PATTERN = f"^[{_LETTERS}]*[[:punct:]]*$"


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )


_BYTE_ALPHABET = _build_byte_alphabet()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Return a tokenizer file's JSON text. Raises ValueError if the tokenizer is unsupported."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    options = ("normalized", "single_word", "lstrip", "rstrip")
    if (
        (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or not config["model"].get("end_of_word_suffix")
        or any(token[option] for token in config["added_tokens"] for option in options)
        or not all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    return definition


class WordTokenizer:
    """Runs pre-tokenization and BPE merging as separate steps, each on a whole column."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._vocabulary = tokenizer.get_vocab
        self._splitter = pre_tokenizers.Split(
            Regex(_SPLIT_PATTERN), "removed", invert=True
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )

    def word_ends(self) -> list[str]:
        """Return the text of every special token and every end-of-word token."""
        suffix = self._model.end_of_word_suffix
        byte_map = codecs.charmap_build(_BYTE_ALPHABET)
        stripped = (
            token[: -len(suffix)]
            for token in self._vocabulary()
            if token.endswith(suffix)
        )
        raw = (
            codecs.charmap_encode(token, "strict", byte_map)[0] for token in stripped
        )
        return sorted(
            {*self._special_ids, *(token.decode(errors="replace") for token in raw)}
        )

    def pre_tokenize(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, pa.ListArray, pa.Array]:
        """Return run indices per text, pre-token indices per run, and the distinct pre-tokens."""
        text_runs, runs = dictionary_encode_lists(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        is_plain = pc.match_substring_regex(runs, _PLAIN_RUN_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain = np.flatnonzero(is_plain)
        fallback = np.flatnonzero(~is_plain)
        fallback_splits = pa.array(
            map(self._split, runs.take(fallback).to_pylist()), pa.list_(pa.string())
        )
        splits = pa.concat_arrays([_split_plain(runs.take(plain)), fallback_splits])
        run_pre_tokens, pre_tokens = dictionary_encode_lists(splits)
        return (
            text_runs,
            run_pre_tokens.take(np.argsort(np.append(plain, fallback))),
            pre_tokens,
        )

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each pre-token."""
        flat_ids = []
        lengths = []
        tokenize = self._model.tokenize
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            if pre_token in self._special_ids:
                token_ids = [self._special_ids[pre_token]]
            else:
                byte_chars, _ = codecs.charmap_decode(
                    pre_token.encode(), "strict", _BYTE_ALPHABET
                )
                token_ids = [token.id for token in tokenize(byte_chars)]
            flat_ids += token_ids
            lengths.append(len(token_ids))
        return list_column(
            lengths_to_offsets(np.array(lengths, np.int64)),
            np.array(flat_ids, np.int32),
        )

    def _split(self, run: str) -> list[str]:
        pre_tokens = []
        for part in self._special.split(run):
            if part in self._special_ids:
                pre_tokens.append(part)
            else:
                pieces = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                pre_tokens += [piece for piece, _ in pieces]
        return pre_tokens


def encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as ``tokenizers`` does, adding no special tokens.

    A special token literal in the text is encoded as that token.
    """
    tokenizer = WordTokenizer(definition)
    merge = MemoizedColumnFunc(tokenizer.merge)

    def encode(texts: pa.Array) -> pa.ListArray:
        text_runs, run_pre_tokens, pre_tokens = tokenizer.pre_tokenize(texts)
        return flat_map_lookup(
            text_runs, flat_map_lookup(run_pre_tokens, merge(pre_tokens))
        )

    return encode


def _split_plain(runs: pa.Array) -> pa.ListArray:
    letters = pc.utf8_lower(pc.ascii_rtrim(runs, string.punctuation))
    parts = pa.concat_arrays([letters, pc.utf8_ltrim(runs, _LETTERS)])
    indices = np.arange(len(parts)).reshape(2, -1).T
    non_empty = pc.binary_length(parts).to_numpy()[indices] > 0
    return list_column(
        lengths_to_offsets(non_empty.sum(axis=1)), parts.take(indices[non_empty])
    )
