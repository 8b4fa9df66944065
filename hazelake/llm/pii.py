"""Detect and mask personally identifiable information (PII).

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and
context keywords adjust their score. Everything is a column expression, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from hazelake.llm.corpus import read_documents
from hazelake.llm.text import bind, sanitise_text, running

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    return (
        aggregate(transform(split(reverse(digits), ""), luhn_term), lit(0), add) % 10
        == 0
    )


def _is_card(match: Column) -> Column:
    return when(
        F.length(_extract_digits(match)).between(14, 19),
        _passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    """Check ISO 7064 mod-97: with the first four characters moved to the end, the remainder is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _is_ipv6(match: Column) -> Column:
    n_groups = regexp_count(match, lit("[^:]+"))
    n_double_colons = regexp_count(match, lit(":(?=:)"))
    is_well_formed = ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )
    return is_well_formed & match.rlike("[0-9]")


@dataclass(frozen=True)
class PiiType:
    """Detection rule for one type of PII.

    A valid match of ``pattern`` gets the base ``score``. A nearby keyword from ``hints`` adds
    ``CONTEXT_WEIGHT``, and one from ``doubts`` subtracts the same amount.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    hints: str
    doubts: str = "order|invoice|serial|tracking|isbn|sku"


_CARD_HINTS = "card|credit|debit|visa|mastercard|amex|kreditkarte|carte|tarjeta"
_PHONE_HINTS = "phone|tel|call|mobile|fax|telefon|téléphone|teléfono"

# A card number without separators, or grouped in the formats used by the major issuers.
_CARD_LAYOUT = r"(?:[0-9]{14,19}+|[3-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))(?![0-9])"
_PHONE_DIGIT = r"(?:[ ().-]{0,3}+[0-9])"

# The patterns use possessive quantifiers and match only from the start of a character run. This
# keeps matching time linear and stack depth constant for runs of any length.
# These four types reach ``MIN_SCORE`` regardless of context.
BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        score=0.9,
        hints="e-?mail|contact|write|courriel|correo",
        doubts="example|placeholder",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: forall(
            split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        score=0.75,
        hints="ip|address|host|client|login",
        doubts="version|release|build|section",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        score=0.8,
        hints=_CARD_HINTS,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone,
        score=0.75,
        hints=_PHONE_HINTS,
    ),
)

PII_TYPES = (
    *BASE_PII_TYPES,
    PiiType(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        _is_iban,
        score=0.85,
        hints="iban|account|bank|konto|compte|cuenta",
    ),
    PiiType(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        _is_ipv6,
        score=0.65,
        hints="ip|ipv6|address|host|client|login",
        doubts="fingerprint|checksum",
    ),
    # When another number is adjacent, such as an expiry date, the base patterns consume both as one
    # invalid match. These two extract the card, or the phone number's leading complete groups.
    PiiType(
        "adjoining_card",
        rf"(?=[0-9])(?<![0-9])(?:(?<=[0-9][ -]){_CARD_LAYOUT}|{_CARD_LAYOUT}(?=[ -][0-9]))",
        _is_card,
        score=0.65,
        hints=_CARD_HINTS,
    ),
    PiiType(
        "adjoining_phone",
        rf"\+(?=[0-9]{{1,3}}[ (.-]|[0-9]{{10}})(?={_PHONE_DIGIT}{{16}})"
        rf"{_PHONE_DIGIT}{{10}}[0-9]*+",
        _is_phone,
        score=0.65,
        hints=_PHONE_HINTS,
    ),
    # These two have no checksum and are prone to false positives, so they need a context keyword.
    PiiType(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        hints="ssn|social security|taxpayer",
    ),
    PiiType(
        "local_phone",
        r"(?<![\w+(.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda match: _extract_digits(match).rlike("^[2-9]"),
        score=0.4,
        hints="phone|tel|call|mobile|cell|fax",
    ),
)

# Every valid span contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"


def find_spans(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Return an array of PII spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code point positions, and the end is exclusive. Matches of one type never
    overlap: the leftmost is selected, then dropped if it fails validation. Spans are sorted by
    start, then in ``PII_TYPES`` order. Null or empty text yields an empty array.
    """

    def detect_spans(value: Column) -> Column:
        candidates = array_compact(
            array(*(_find_scored_matches(value, kind) for kind in PII_TYPES))
        )
        accepted = F.filter(
            flatten(candidates), lambda span: span["score"] >= min_score
        )
        sorted_spans = transform(
            sort_array(accepted), lambda span: span.dropFields("rank")
        )
        return when(value.rlike(_PREFILTER_PATTERN), sorted_spans).otherwise(array())

    return bind(detect_spans, sanitise_text(text))


def _find_scored_matches(text: Column, kind: PiiType) -> Column:
    """Return the matches for one PII type, or null if there are none. Invalid matches score null.

    Spark does not expose match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column, units: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            score = bind(
                partial(_score_in_context, kind), _context_window(units, start, end)
            )
            return struct(
                start.alias("start"),
                lit(PII_TYPES.index(kind)).alias("rank"),
                end.alias("end"),
                lit(kind.name).alias("kind"),
                when(kind.is_valid(matches[index]), score).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(running(offset_deltas, add), build_span)

    def build_spans_or_null(matches: Column) -> Column:
        gaps = split(text, kind.pattern)
        units = encode(text, "UTF-32")
        return when(size(matches) > 0, bind(partial(build_spans, matches), gaps, units))

    return bind(build_spans_or_null, regexp_extract_all(text, lit(kind.pattern), 0))


def _slice_utf32(units: Column, start: Column, end: Column) -> Column:
    """Decode the substring from ``start`` to ``end`` of UTF-32 encoded text."""
    # Prepend a byte order mark, or decoding would strip one that occurs at the start of the slice.
    sliced = substring(units, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(b"\x00\x00\xfe\xff"), sliced), "UTF-32")


def _context_window(units: Column, start: Column, end: Column) -> Column:
    """Return ``CONTEXT_CHARS`` characters on each side of a span, including any other spans."""
    left_context = _slice_utf32(units, greatest(start - CONTEXT_CHARS, lit(0)), start)
    return concat_ws(" ", left_context, _slice_utf32(units, end, end + CONTEXT_CHARS))


def _score_in_context(kind: PiiType, context: Column) -> Column:
    def score_keywords(keywords: str) -> Column:
        return when(
            context.rlike(rf"(?iU)\b(?:{keywords})\b"), CONTEXT_WEIGHT
        ).otherwise(0.0)

    return least(
        kind.score + score_keywords(kind.hints) - score_keywords(kind.doubts), lit(1.0)
    )


def masked(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``; null text stays null.

    The placeholder is the last word of the span's ``kind``. Overlapping spans are merged and use
    the first span's placeholder.
    """

    def replace_spans(spans: Column, units: Column, max_ends: Column) -> Column:
        slice_text = partial(_slice_utf32, units)

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = format_string(
                "[%s]", upper(substring_index(span["kind"], "_", -1))
            )
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), shiftright(F.length(units), 2))
        return concat(concat_ws("", transform(spans, build_segment)), suffix)

    def mask_or_null(spans: Column) -> Column:
        # UTF-32 allows constant-time indexing; UTF-8 would be rescanned from the start for each span.
        units = encode(sanitise_text(text), "UTF-32")
        max_ends = running(spans["end"], greatest)
        return when(
            size(spans) > 0, bind(partial(replace_spans, spans), units, max_ends)
        )

    return coalesce(bind(mask_or_null, find_spans(text, min_score)), text)


def mask_personal_data(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars`` if that column exists.

    All rows are preserved, including duplicates, and no other column is read or changed.
    """
    masked_df = documents.withColumn("text", masked("text", min_score))
    if "n_chars" not in documents.columns:
        return masked_df
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(length, "n_chars"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its base-type spans."""
    base_types = [kind.name for kind in BASE_PII_TYPES]

    def filter_by_type(*type_names: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", entries)

    spans_df = read_documents(spark, data_dir).select(
        "doc_id", find_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_type(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        sha2(format_spans(filter_by_type(*base_types)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        array_max("found.score").alias("top_score"),
    )
