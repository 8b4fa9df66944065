"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from random import Random

import pyarrow as pa

DOCUMENT_FIELDS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
}

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    chain copy count digest fingerprint group hash identity key label length measures part quartiles
    rank rate token tokens value wrapper
""".split()

SYLLABLES = {
    "en": "the an er on re ing ed st ou ha wh ly ble",
    "de": "sch ung keit ein ver zu pf ä ü ach ge be",
    "fr": "eau é è que oi ment eux ç elle ré vi pa",
    "es": "ción ñ ado rr ll os í ó ue ja mente ez",
}


def generate_text(seed, n_words, lang="en"):
    """Generate text made of random pseudo-words of one to four syllables."""
    rng = Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (-1, None, None, None),
    (-2, "", "en", None),
    (-3, " \t\r\n\x0b\x0c", None, "web"),
    (-4, "one", "en", "web"),
    (-5, "Ünï ÇODE \U0001f600\u00a0x \ufeff\0 İ", "en", "web"),
    (-6, generate_text(6, 40), "en", "web"),
    (-6, generate_text(6, 40), "en", "web"),
    (None, generate_text(7, 30), "en", "web"),
    (2**62, generate_text(8, 60_000), "en", "web"),
    (-9, "z" * 200_000, "en", "web"),
]


def make_df(spark, rows, fields, clashing=False):
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    records = [dict(zip(fields, row)) for row in rows]
    table = pa.Table.from_pylist(records, pa.schema(fields.items()))
    for name in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(
            name, pa.array(["extra"] * len(records), pa.string())
        )
    return spark.createDataFrame(table)


def make_documents_df(spark, rows, clashing=False):
    return make_df(spark, rows, DOCUMENT_FIELDS, clashing)


def pages(spark, rows, clashing=False):
    return make_df(
        spark, rows, {"page_id": "int64", "url": "string", "html": "string"}, clashing
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
