"""Deobfuscate words written to evade filters, such as "1d10t", "i d i o t" or "idiooot".

Obfuscation is modelled as a noisy channel. Each run of a character has a few weighted candidate
decodings, so a word forms a lattice. The Viterbi algorithm finds the path that minimises the
channel cost plus the cost under a character language model trained on the corpus. Costs are
negative natural log probabilities.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazelake.llm.corpus import configure_arrow_batch_size
from hazelake.llm.text import sanitise_text
from hazelake.llm.tokens import slice_bounds

# Letters that a character may represent: leetspeak, a masked vowel, and Cyrillic homoglyphs.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    **dict(zip("аеіорсѕху", "aeiopcsxy")),
}

# Characters that may be inserted between the letters of a word, including invisible ones.
SEPARATORS = " .-_*~\xad\u200b\u200c\u200d"

HOMOGLYPH_COST = 1.5
SEPARATOR_COST = 1.0
ELONGATION_COST = 1.0
DOUBLING_COST = 5.0
LITERAL_SYMBOL_COST = 6.0

# In text spelt out letter by letter, a separator rarely marks a word boundary.
WORD_END_COST = 5.0

# The language model does not score non-letters, so a token without letters is penalised for each
# symbol left unchanged. A digit has probability 1/10.
DIGIT_COST = 2.3

# A space between short fragments rarely falls inside a word.
JOIN_COST = 6.0

# The model predicts a symbol from the three before it in the same word. Symbol 0 is any non-letter,
# 1 to 26 are a to z, and all other letters share the remaining five.
ORDER = 4
_ALPHABET_SIZE = 32
_NUM_CONTEXTS = _ALPHABET_SIZE ** (ORDER - 1)

# Per-task cache limits: the number of entries, and the characters processed before a cache reset.
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_CHARS = 1 << 25

_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_SEPARATOR = f"[{re.escape(SEPARATORS)}]"
_SPELT_OUT = re.compile(rf"{_SEPARATOR}[\w{_HOMOGLYPH_CHARS}]{_SEPARATOR}")
_OBFUSCATED = re.compile(rf"[{_HOMOGLYPH_CHARS}]|\w{_SEPARATOR}+\w|(\w)\1\1")
_DOUBLED = re.compile(r"(\w)\1")
_SPACED_OUT = re.compile(r" \W?\S(?: \S(?!\w)){2,}+")
_FRAGMENT = rf"[a-z{_HOMOGLYPH_CHARS}]{{1,3}}+(?![\w'’])"
_FRAGMENTED = re.compile(rf" [^\w\s]?{_FRAGMENT}(?: {_FRAGMENT})++")
_DECODABLE = re.compile(rf"[a-z]|\A[\W_{_HOMOGLYPH_CHARS}]++\Z")
_FINAL_LETTER = re.compile(r"(?s).*[^\W_]")


def fold(text: str) -> str:
    """Lowercase the text after NFKC-normalising full-width, bold and circled letters."""
    return unicodedata.normalize("NFKC", text).lower()


def _encode_char(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else 0


def train_character_model(documents: DataFrame) -> np.ndarray:
    """Train a character n-gram model and return its cost table (4 MB for any corpus size)."""
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(sanitise_text("text").alias("text"))
    counts = texts.mapInArrow(_count_ngrams, "gram long, count long")
    totals = counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(_ALPHABET_SIZE**ORDER)
    table[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return (
        -np.log(_smooth_witten_bell(table.reshape([_ALPHABET_SIZE] * ORDER)))
        .ravel()
        .astype(np.float32)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol_lookup = np.array(
        [_encode_char(chr(code)) for code in range(1 << 16)], np.int32
    )
    counts = np.zeros(_ALPHABET_SIZE**ORDER, np.int64)
    for batch in batches:
        for start, end in slice_bounds(batch["text"], 1 << 20):
            joined = " ".join(map(fold, batch["text"][start:end].to_pylist()))
            codes = np.frombuffer(f"{' ' * ORDER}{joined} ".encode("utf-16-le"), "<u2")
            symbols = symbol_lookup.take(codes)
            ngrams = symbols[ORDER:].copy()
            is_same_word = True
            for lag in range(1, ORDER):
                is_same_word &= symbols[ORDER - lag : -lag] > 0
                ngrams += (
                    symbols[ORDER - lag : -lag] * is_same_word * _ALPHABET_SIZE**lag
                )
            counts += np.bincount(ngrams, minlength=len(counts))
    # Skip n-gram 0 (consecutive non-letters), which is not part of any word.
    observed = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed, "count": counts[observed]})


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing, weighting the lower order by the distinct successor count."""
    lower_order = (
        _smooth_witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _ALPHABET_SIZE
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def readings(
    character: str, run_length: int, ends_word: bool, is_spelt_out: bool
) -> Iterator[tuple[str, float]]:
    """Yield the candidate decodings of a run of one character, with their channel costs."""
    if character.isalpha():
        yield character * min(run_length, 3), 0.0
        if run_length > 1:
            yield character, DOUBLING_COST if run_length == 2 else ELONGATION_COST
        if run_length > 2:
            yield character * 2, ELONGATION_COST
    elif is_spelt_out and character in SEPARATORS and not ends_word:
        yield character * run_length, WORD_END_COST
    else:
        is_inner_homoglyph = character in HOMOGLYPHS and not ends_word
        yield character * run_length, LITERAL_SYMBOL_COST * is_inner_homoglyph
    if character in SEPARATORS and not ends_word:
        yield "", SEPARATOR_COST
    is_doubled_letter = run_length == 2 and character.isalpha()
    for letter in HOMOGLYPHS.get(character, ""):
        yield letter, HOMOGLYPH_COST * min(
            run_length, 3
        ) + DOUBLING_COST * is_doubled_letter
        if run_length > 1:
            yield letter * 2, HOMOGLYPH_COST * min(run_length, 3)


def _homoglyph_candidates(
    symbol: str, run_length: int, literal_cost: float
) -> Iterator[tuple[str, float]]:
    """Yield candidates and costs for a homoglyph run in a token without letters.

    Leaving the run unchanged costs ``literal_cost`` per symbol.
    """
    yield symbol * run_length, literal_cost * run_length
    for letter in HOMOGLYPHS[symbol]:
        for candidate, repeat_cost in readings(letter, run_length, False, False):
            yield candidate, HOMOGLYPH_COST * run_length + repeat_cost


def build_lattice(word: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidates for each character run. Trailing symbols may be plain punctuation."""
    stem = _FINAL_LETTER.match(word)
    is_spelt_out = bool(_SPELT_OUT.search(word))
    is_all_symbols = (
        not any(map(str.isalpha, word)) and len(HOMOGLYPHS.keys() & word) > 1
    )
    pos = 0
    for character, run in groupby(word):
        run_length = len(list(run))
        ends_word = (
            pos >= stem.end()
            if stem
            else not is_all_symbols or pos + run_length == len(word)
        )
        if (
            is_all_symbols
            and character in HOMOGLYPHS
            and not (ends_word and character == "!")
        ):
            literal_cost = DIGIT_COST if character.isdigit() else LITERAL_SYMBOL_COST
            yield list(_homoglyph_candidates(character, run_length, literal_cost))
        else:
            yield list(readings(character, run_length, ends_word, is_spelt_out))
        pos += run_length


class Deobfuscator:
    """Per-task text deobfuscator with an LRU cache of decoded words."""

    def __init__(self, model: np.ndarray) -> None:
        self._costs = memoryview(model)
        self._word = lru_cache(_MAX_CACHED_WORDS)(self._restore_word)
        self._run = lru_cache(_MAX_CACHED_WORDS)(self._join_fragments)
        self._is_odd = lru_cache(_MAX_CACHED_WORDS)(self._is_unlikely_word)
        self._chars_seen = 0

    def restore(self, text: str) -> str:
        """Return the most likely deobfuscated text, lowercased and with whitespace collapsed."""
        self._chars_seen += len(text)
        if self._chars_seen > _MAX_CACHED_CHARS:
            self._chars_seen = 0
            self._word.cache_clear()
            self._run.cache_clear()
        joined = " ".join(["", *map(self._word, fold(text).split())])
        joined = _SPACED_OUT.sub(lambda match: f" {self._word(match[0][1:])}", joined)
        return _FRAGMENTED.sub(lambda match: self._run(match[0]), joined)[1:]

    def _restore_word(self, word: str) -> str:
        is_suspect = _OBFUSCATED.search(word) or (
            _DOUBLED.search(word) and self._surprises(word)
        )
        return self.decode(word) if is_suspect and _DECODABLE.search(word) else word

    def _join_fragments(self, run: str) -> str:
        """Remove spaces that likely split a word from a run of short, space-prefixed fragments."""
        fragments = run.split()
        if not any(map(self._is_odd, fragments)):
            return run
        lattice: list[list[tuple[str, float]]] = []
        for fragment in fragments:
            lattice.append([(" ", 0.0), ("", JOIN_COST)])
            lattice += (
                [[(fragment, 0.0)]] if fragment.isalpha() else build_lattice(fragment)
            )
        joined = self._cheapest(lattice)[1]
        return joined if joined.count(" ") < len(fragments) else run

    def _is_unlikely_word(self, fragment: str) -> bool:
        return self.advance(0, f"{fragment} ")[1] > JOIN_COST

    def _surprises(self, word: str) -> bool:
        """Check for high surprisal at or just after a doubled letter.

        Doubled letters are otherwise treated as ordinary spelling.
        """
        context = 0
        for pos, character in enumerate(f"{word} "):
            context, cost = self.advance(context, character)
            if cost > DOUBLING_COST and _DOUBLED.search(word, max(pos - 2, 0), pos + 1):
                return True
        return False

    def advance(self, context: int, characters: str) -> tuple[int, float]:
        """Feed ``characters`` to the model and return the new context and their total cost."""
        cost = 0.0
        for symbol in map(_encode_char, characters):
            if ngram := context * _ALPHABET_SIZE + symbol:
                cost += self._costs[ngram]
            context = symbol and ngram % _NUM_CONTEXTS
        return context, cost

    def decode(self, word: str) -> str:
        """Return the lowest-cost decoding of a word. Ties go to the first path found.

        A token without letters is either decoded in full or left unchanged.
        """
        lattice = list(build_lattice(word))
        if any(map(str.isalpha, word)):
            return self._cheapest(lattice)[1]
        letter_lattice = [
            candidates[1:] if candidates[0][1] else candidates for candidates in lattice
        ]
        cost, decoded = self._cheapest(letter_lattice)
        return (
            decoded if cost < sum(candidates[0][1] for candidates in lattice) else word
        )

    def _cheapest(self, lattice: list[list[tuple[str, float]]]) -> tuple[float, str]:
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in [*lattice, [(" ", 0.0)]]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (cost, path) in paths.items():
                for candidate, channel_cost in candidates:
                    next_context, model_cost = self.advance(context, candidate)
                    total = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total, (path, candidate)
            paths = next_paths
        backtrace, (cost, (path, _)) = [], paths[0]
        while path:
            path, candidate = path
            backtrace.append(candidate)
        return cost, "".join(reversed(backtrace))
