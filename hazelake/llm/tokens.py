"""Turning batches of texts into token ids with a tokenizer file of the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bounds on a task's memory: the text that it works on at once, and the words that it remembers.
SLICE_BYTES = 3 << 19
MEMORY_BYTES = 24 << 20

_WORDS_PER_PHRASE = 32
_TEXTS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It travels with the tasks, so executors need no copy.

    ``by_words`` tells whether the ids of a text are exactly those of its words, one after another,
    and spell out its bytes.
    """

    definition: str
    by_words: bool

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """The given file, or else ``DEFAULT_TOKENIZER`` in the folder ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text(encoding="utf-8")
        settings = json.loads(definition)
        return cls(
            definition,
            _respects_word_boundaries(settings) and _is_byte_level(settings["model"]),
        )


def _is_byte_level(model: dict) -> bool:
    """Whether each character of a token stands for one byte, and every byte has a token."""
    return (
        "merges" in model
        and not model.get("continuing_subword_prefix")
        and not model.get("end_of_word_suffix")
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """By id, the number of bytes that a token of a byte-level tokenizer stands for."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


def _respects_word_boundaries(settings: dict) -> bool:
    """Whether the tokenizer starts afresh at all ``_word_starts``, as byte-level BPE does."""
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _word_starts(np.frombuffer(token["content"].encode(), np.uint8)).any()
            for token in settings["added_tokens"]
        )
    )


def _word_starts(utf8: np.ndarray) -> np.ndarray:
    """Per byte and the end: whether a blank follows a non-blank there, or a stop a letter."""
    is_letter = ((utf8 | 0x20) >= ord("a")) & ((utf8 | 0x20) <= ord("z"))
    is_solid = (utf8 > 0x20) & (utf8 < 0x7F)
    # No character from U+00C0 to U+07FF, whose first of two bytes is in this range, is white space.
    is_solid[1:] |= (utf8[:-1] >= 0xC3) & (utf8[:-1] <= 0xDF)
    is_blank = (utf8 == ord(" ")) | (utf8 == ord("\n"))
    is_stop = (utf8 == ord(".")) | (utf8 == ord(","))
    starts = np.zeros(len(utf8) + 1, bool)
    starts[1:-1] = (is_solid[:-1] & is_blank[1:]) | (is_letter[:-1] & is_stop[1:])
    return starts


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``max_bytes`` of text each. No text is cut."""
    slice_of_row = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_of_row, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


class Encoder:
    """Encodes the texts of one task. Words repeat, so the tokenizer sees each of them only once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = (
            _token_sizes(self._tokenizer) if vocabulary.by_words else None
        )
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each starts and the last ends."""
        if self._token_sizes is None:
            ids = pa.array(list(self._tokenize(texts)), _TOKEN_IDS_TYPE)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        if self._known.nbytes > MEMORY_BYTES:
            self._known = self._known.schema.empty_table()
        words, first_words = _split_words(texts)
        numbered = words.dictionary_encode()
        ids = self._ids_of(numbered.dictionary).take(numbered.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_words]

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word. Only these few go into a hash table, not the many known ones."""
        places = pc.index_in(self._known["word"], distinct)
        seen = places.drop_null().to_numpy()
        unseen = np.delete(np.arange(len(distinct)), seen)
        recalled = self._known["ids"].filter(places.is_valid())
        fresh = distinct.take(unseen)
        ids = self._tokenize_words(fresh)
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": fresh, "ids": ids})]
        )
        return pa.concat_arrays([*recalled.chunks, ids]).take(
            np.append(seen, unseen).argsort()
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word.

        The tokenizer has a fixed cost per text, so words are strung into phrases wherever it would
        start afresh between them. The sizes of the tokens then tell which word each belongs to.
        """
        content, bounds = _get_buffer_and_offsets(words)
        stays_apart = _word_starts(np.frombuffer(content, np.uint8))[bounds]
        is_cut = ~stays_apart | (np.arange(len(bounds)) % _WORDS_PER_PHRASE == 0)
        phrases = _strings_from_buffer(content, bounds[is_cut])
        ids = np.fromiter(chain.from_iterable(self._tokenize(phrases)), np.uint32)
        firsts = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), bounds, side="right"
        )
        return pa.LargeListArray.from_arrays(firsts, ids)

    def _tokenize(self, texts: pa.Array) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            some = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield encoding.ids


def _get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return content[bounds[0] : bounds[-1]], bounds - bounds[0]


def _strings_from_buffer(content: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), content
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words as a view of the texts' own bytes, and the index of each text's first word."""
    content, bounds = _get_buffer_and_offsets(texts)
    is_start = _word_starts(np.frombuffer(content, np.uint8))
    is_start[bounds] = True
    starts = np.flatnonzero(is_start)
    return _strings_from_buffer(content, starts), np.searchsorted(starts, bounds)
