"""Test PII spans against reference regular expressions. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql.functions import length

from hazelake.llm import pii
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    make_documents_df,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit << index % 2, 10))
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def apply_to_texts(spark, column_fn, texts):
    result_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", column_fn("text")
    )
    return [value for _, value in sorted(result_df.collect())]


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = Random(8)
    parts = [
        *"@.-+ ()\né\U0001f600",
        "a",
        "ab.c",
        "a@b.c",
        "1",
        "00",
        "25",
        "256",
        ".1.2",
        "10.0.0.1",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "378282246310005",
    ]
    texts = [None, "", "a@b.c_d@e.f", "0000000000255.1.1.1"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)]
    texts.append("".join(rng.choices(parts, k=20_000)))
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans_df = pii.personal_data_spans(spark, str(tmp_path))
    assert_no_python_udfs(spans_df)
    for row, text in zip(sorted(spans_df.collect()), texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            serialized_spans.count(kind) for kind in REFERENCE_PII_RULES
        ], text
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest(), text
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if span.split(":")[0] in REFERENCE_PII_RULES
            )
            == serialized_spans
        )


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "DE89370400440532013000": ["iban"],
        "DE88370400440532013000": [],
        "4111111111111112": [],
        "my SSN is 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "(555) 010-0199 is my phone": ["local_phone"],
        "call about order 555-010-0199": [],
        "phone +1 (555) 010-0199": ["phone"],
        "from 2001:db8::8a2e:370 at 10:20:30": ["ipv6"],
    }
    actual = apply_to_texts(spark, pii.find_spans, cases)
    assert {
        text: [span.kind for span in spans] for text, spans in zip(cases, actual)
    } == cases


def test_context_adjusts_score_without_dropping_base_span(spark):
    texts = ["version 1.2.3.4", "1.2.3.4", f"ip{' ' * 50}1.2.3.4", "IP: 1.2.3.4"]
    assert [
        spans[0].score for spans in apply_to_texts(spark, pii.find_spans, texts)
    ] == [0.5, 0.75, 0.75, 1.0]


def test_context_keyword_applies_to_every_number_in_its_window(spark):
    # These numbers are synthetic test data.
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: [SSN], [SSN]",
        "call 555-010-0199 or 555-010-0188": "call [PHONE] or [PHONE]",
        "555-010-0199 or 555-010-0188 by fax": "[PHONE] or [PHONE] by fax",
        f"é SSN 123-45-6789 {'é' * 23} 234-56-7890": f"é SSN [SSN] {'é' * 23} [SSN]",
        f"SSN 123-45-6789 {'é' * 24} 234-56-7890": f"SSN [SSN] {'é' * 24} 234-56-7890",
    }
    assert apply_to_texts(spark, pii.masked, cases) == list(cases.values())


def test_masking_preserves_surrounding_text_and_merges_overlapping_spans(spark):
    cases = {
        "\ufeff\U0001f600 a@b.example\ufeff é 10.0.0.1": "\ufeff\U0001f600 [EMAIL]\ufeff é [IP]",
        "a@10.0.0.1.example and +4111 1111 1111 1111": "[EMAIL] and +[CARD]",
        "x +378282246310005 y": "x [PHONE] y",
        "a@b.c " * 20_000: "[EMAIL] " * 20_000,
    }
    assert apply_to_texts(spark, pii.masked, cases) == list(cases.values())


def test_cards_and_phones_are_masked_next_to_other_numbers(spark):
    cases = {
        "4111 1111 1111 1111 12/31": "[CARD] 12/31",
        "in 2024 4111-1111-1111-1111": "in 2024 [CARD]",
        "3782 822463 10005 1234": "[CARD] 1234",
        "4111111111111111 378282246310005 4111111111111112": "[CARD] [CARD] 4111111111111112",
        "+1 (555) 010-0199 10.20.30.40": "[PHONE] [IP]",
        "+44 20 7946 0958 4111111111111111": "[PHONE] [CARD]",
        "+15550100199 20240101": "[PHONE] 20240101",
    }
    assert apply_to_texts(spark, pii.masked, cases) == list(cases.values())


def test_non_pii_number_sequences_are_not_masked(spark):
    texts = [
        " ".join(map(str, range(1900, 2100))),
        "order 7 4111111111111111 12345",
        "+1234 5678 9012 3456 7890",
        "+12345678901234567890",
    ]
    assert apply_to_texts(spark, pii.masked, texts) == texts


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + " " * 500_000,
        "a@b" + ".c" * 200_000,
    ]
    assert list(map(len, apply_to_texts(spark, pii.find_spans, texts))) == [
        0,
        0,
        0,
        0,
        1,
    ]


def test_masking_preserves_edge_case_rows_and_updates_n_chars(spark):
    def make_df_with_n_chars(rows):
        return make_documents_df(spark, rows, clashing=True).withColumn(
            "n_chars", length("text").cast("long")
        )

    masked_df = pii.mask_personal_data(
        make_df_with_n_chars([*EDGE_CASE_DOCUMENTS, (1, "to someone@b.example")])
    )
    assert_same_rows(
        masked_df, make_df_with_n_chars([*EDGE_CASE_DOCUMENTS, (1, "to [EMAIL]")])
    )
    assert pii.mask_personal_data(make_documents_df(spark, [])).collect() == []
