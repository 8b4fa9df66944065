"""Test Viterbi decoding against brute force, and toxicity scores on held-out and obfuscated text.

The insults and their obfuscated spellings are synthetic test data.
"""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from hazelake.llm import deobfuscation, toxicity
from hazelake.llm.corpus import read_labels
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]

OBFUSCATED_SPELLINGS = {
    "1d10t": "idiot",
    "$TUP!D!!": "stupid!!",
    "st*pid": "stupid",
    "l o s e r.": "loser.",
    "w.0.r.t.h.l.3.s.s": "worthless",
    "mooooroonnn": "moron",
    "iddiot": "idiot",
    "m 0 r 0 n": "moron",
    "l\u043es\u200ber": "loser",
    "ｉｄｉｏｔ": "idiot",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    def generate_training_text(doc_id):
        keywords = (
            Random(doc_id).sample(INSULTS, 2) if doc_id % 4 == 0 else ["good", "looser"]
        )
        return f"{generate_text(doc_id, 30)} {keywords[0]} {generate_text(-doc_id, 30)} {keywords[1]}."

    documents_df = make_documents_df(
        spark, [(doc_id, generate_training_text(doc_id)) for doc_id in range(400)]
    )
    return toxicity.train_toxicity_model(
        documents_df, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )


def test_character_probabilities_sum_to_one_in_every_context(model):
    assert np.exp(-model.characters).reshape(-1, 32).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    restore = deobfuscation.Deobfuscator(model.characters).restore
    assert {
        word: restore(f"the {word} the")[4:-4] for word in OBFUSCATED_SPELLINGS
    } == OBFUSCATED_SPELLINGS
    plain_text = f"{generate_text(1, 500)} good looser, 2024 $5 the! the-good"
    assert restore(plain_text) == plain_text


def test_joins_spaced_out_word_even_when_subwords_are_more_frequent(spark):
    documents_df = make_documents_df(spark, [(1, "worth less " * 20 + "worthless")])
    deobfuscator = deobfuscation.Deobfuscator(
        deobfuscation.train_character_model(documents_df)
    )
    assert (
        deobfuscator.restore("w o r t h l e s s, worth-less") == "worthless, worth-less"
    )


def test_decodes_tokens_made_entirely_of_leetspeak_or_homoglyphs(spark):
    documents_df = make_documents_df(
        spark, [(1, f"{generate_text(1, 2000)} " + "as a to ass " * 5)]
    )
    restore = deobfuscation.Deobfuscator(
        deobfuscation.train_character_model(documents_df)
    ).restore
    # These obfuscated spellings are synthetic; the last one uses Cyrillic homoglyphs.
    assert restore("@$$ 4$$ @$$! @.$.$ \u0430\u0455\u0455") == "ass ass ass! ass ass"
    plain_text = (
        "2024 $5 455 70 3.14 10.0.0.1 +49 (555) 010-0199 !!! *** $$ 5$ @ привет"
    )
    assert restore(plain_text) == plain_text


def test_joins_short_fragments_but_not_short_words(model):
    restore = deobfuscation.Deobfuscator(model.characters).restore
    # These obfuscated spellings are synthetic.
    cases = {
        "st up id": "stupid",
        "id iot!": "idiot!",
        "m0 r0n": "moron",
        "an on re": "an on re",
    }
    assert {text: restore(f"the {text} the")[4:-4] for text in cases} == cases


@pytest.mark.parametrize("word", ["1d10t", "s t 1 *", "g00d-er", "thee3!"])
def test_viterbi_finds_minimum_cost_path(model, word):
    deobfuscator = deobfuscation.Deobfuscator(model.characters)

    def score_path(path):
        candidates, costs = zip(*path)
        return sum(costs) + deobfuscator.advance(0, "".join(candidates) + " ")[
            1
        ], "".join(candidates)

    assert (
        deobfuscator.decode(word)
        == min(map(score_path, product(*deobfuscation.build_lattice(word))))[1]
    )


def test_model_trained_on_plain_insults_detects_obfuscated_insults(spark, model):
    rows = [
        (1, f"{generate_text(word, 30)} {word} {generate_text(1, 30)} {word}")
        for word in OBFUSCATED_SPELLINGS
    ]
    rows += [(0, f"{generate_text(1000 + n, 5 * n)} looser") for n in range(40)]
    scored_df = toxicity.score_toxicity(make_documents_df(spark, rows), model)
    assert Counter(sorted_tuples(scored_df, "doc_id", "predicted")) == {
        (0, 0): 40,
        (1, 1): len(OBFUSCATED_SPELLINGS),
    }


def test_detects_insults_at_end_of_long_text(spark, model):
    rows = [
        (0, generate_text(1, 20_000)),
        (1, f"{generate_text(1, 20_000)} stupid worthless moron"),
    ]
    scored_df = toxicity.score_toxicity(make_documents_df(spark, rows), model)
    assert sorted_tuples(scored_df, "doc_id", "predicted") == [(0, 0), (1, 1)]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents_df = make_documents_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, (1, "a1" * 20_000), (2, "a b " * 10_000)],
        clashing=True,
    )
    scores = dict(
        sorted_tuples(toxicity.score_toxicity(documents_df, model), "doc_id", "score")
    )
    assert scores[-1] == scores[-2] and all(
        0 <= score < 0.7 for score in scores.values()
    )
    assert_same_rows(toxicity.drop_toxic(documents_df, model), documents_df)


@pytest.mark.parametrize(
    "labels", [[], [(-1, 1), (-6, 1), (-6, 1), (-4, None), (None, 0)]]
)
def test_score_defaults_to_one_half_without_both_label_classes(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    model = toxicity.train_toxicity_model(documents_df, make_labels_df(spark, labels))
    assert set(
        sorted_tuples(
            toxicity.score_toxicity(documents_df, model), "score", "predicted"
        )
    ) == {(0.5, 0)}


def test_held_out_recall_and_false_positive_rate_meet_targets(spark, medium_dir):
    scored_df = toxicity.toxicity_scores(spark, medium_dir).filter("held_out")
    confusion_matrix = Counter(
        sorted_tuples(
            scored_df.join(read_labels(spark, medium_dir), "doc_id"),
            "toxic",
            "predicted",
        )
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
