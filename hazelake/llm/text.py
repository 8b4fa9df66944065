"""Column expressions for strings and arrays. All run in roughly linear time in the input size."""

from collections.abc import Callable
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    split,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

WHITE_SPACE = r"\x20\x09-\x0D"

_SCAN_BLOCK_SIZE = 128


def bind(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value only once per row.

    Without this, Spark re-evaluates an expression referenced in a higher-order function's lambda
    for every array element.
    """
    if not values:
        return func()
    first, *rest = values
    return transform(array(first), lambda value: bind(partial(func, value), *rest))[0]


def sanitise_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        is_ascii = octet_length(value) == length(value)
        translated = translate(value, ascii_uppercase, ascii_lowercase)
        return when(is_ascii, lower(value)).otherwise(translated)

    return bind(to_lower, text)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITE_SPACE}]+"), "")


def shingle_at(text_words: Column, start: Column, width: int) -> Column:
    """Join up to ``width`` words with spaces, beginning at index ``start``."""
    return concat_ws(" ", *(get(text_words, start + offset) for offset in range(width)))


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return the XXH64 hash (seed 42) of every ``width``-word shingle, including duplicates.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """

    def hash_shingles(text_words: Column) -> Column:
        starts = F.slice(text_words, 1, greatest(size(text_words) - width + 1, lit(1)))
        return transform(
            starts, lambda _, i: xxhash64(shingle_at(text_words, i, width))
        )

    return bind(hash_shingles, words(text))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array, such as a running sum or maximum.

    ``combine`` must be associative with identity 0. Appending copies the array, so blocks are
    scanned independently and then combined with the aggregate of the preceding blocks.
    """
    empty_array = array().cast("array<int>")

    def scan(items: Column) -> Column:
        def step(acc: Column, item: Column) -> Column:
            last = coalesce(try_element_at(acc, lit(-1)), lit(0))
            return concat(acc, array(combine(last, item)))

        return aggregate(items, empty_array, step)

    def scan_blocks(items: Column) -> Column:
        def scan_block(start: Column) -> Column:
            indices = sequence(start, least(start + _SCAN_BLOCK_SIZE, size(items)) - 1)
            return scan(transform(indices, lambda index: items[index]))

        starts = sequence(lit(0), size(items) - 1, lit(_SCAN_BLOCK_SIZE))
        return when(size(items) > 0, transform(starts, scan_block))

    def apply_offsets(blocks: Column, totals: Column) -> Column:
        def apply_offset(block: Column, index: Column) -> Column:
            offset = coalesce(get(totals, index - 1), lit(0))
            return transform(block, lambda item: combine(offset, item))

        return flatten(transform(blocks, apply_offset))

    def merge_blocks(blocks: Column) -> Column:
        totals = scan(transform(blocks, lambda block: element_at(block, -1)))
        return bind(partial(apply_offsets, blocks), totals)

    return coalesce(bind(merge_blocks, bind(scan_blocks, values)), empty_array)
