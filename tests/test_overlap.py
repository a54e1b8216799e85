"""Stemming and ROUGE-L. The answers here are made up for the tests."""

import random

import pytest

from tests import plain
from tests.helpers import assert_same_rows, create_df
from turnsmith.functions.stemming import porter_stem
from turnsmith.operators.answers import with_rouge_l

ANSWERS = "reference_answer string, prediction string"

# Examples from Porter's 1980 paper, plus a few words that later versions stem differently.
# Each word is followed by its final stem after all steps.
STEMS = """
caresses caress ponies poni ties ti cats cat feed feed agreed agre plastered plaster bled bled
motoring motor sing sing conflated conflat troubled troubl sized size hopping hop tanned tan
falling fall hissing hiss fizzed fizz failing fail filing file happy happi sky sky
relational relat conditional condit rational ration valenci valenc digitizer digit
conformabli conform radicalli radic differentli differ vileli vile analogousli analog
vietnamization vietnam predication predic operator oper feudalism feudal decisiveness decis
hopefulness hope callousness callous formaliti formal sensitiviti sensit sensibiliti sensibl
triplicate triplic formative form formalize formal electriciti electr electrical electr
goodness good revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop
adjustable adjust defensible defens irritant irrit replacement replac adjustment adjust
dependent depend adoption adopt homologou homolog communism commun activate activ
angulariti angular effective effect bowdlerize bowdler probate probat rate rate cease ceas
controll control roll roll generalizations gener oscillators oscil
possibly possibli analogy analogi dying dy says sai opinion opinion element element mp3s mp3
""".split()


@pytest.mark.parametrize(
    ("word", "stem"), list(zip(STEMS[::2], STEMS[1::2], strict=True))
)
def test_porter_stem(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize(("stem", "second_score"), [(True, 4 / 7), (False, 0.0)])
def test_rouge_l_matches_hand_computed_scores(spark, stem, second_score):
    answers = [
        ("use the du command", "you can use du or the df command"),
        ("reload the modules", "try reloading a module"),
        ("привет", ""),
    ]
    scores = [
        row.rouge_l
        for row in with_rouge_l(create_df(spark, answers, ANSWERS), stem).collect()
    ]
    assert scores == pytest.approx([0.5, second_score, 0.0])


def test_rouge_l_handles_long_repetitive_answers(spark):
    rng = random.Random(5)
    words = ["a", "B", "loading", "loads", "café", "x-1"]
    answers = [
        [" ".join(rng.choices(words, k=rng.randrange(150))) for _ in "ab"]
        for _ in range(60)
    ]
    expected = [(*pair, *plain.rouge_l(*pair)) for pair in answers]
    assert_same_rows(with_rouge_l(create_df(spark, answers, ANSWERS)), expected)


def test_rouge_l_handles_nulls_and_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    answers = [
        (None, b"disk"),
        (b"", None),
        (b"full\xffdisk", b"Disks \xfe"),
        (b"a a b", b"b b a"),
    ]
    binary_df = spark.createDataFrame(
        answers, "reference_answer binary, prediction binary"
    )
    scored_df = with_rouge_l(
        binary_df.withColumns(
            {name: binary_df[name].cast("string") for name in binary_df.columns}
        )
    )
    assert_same_rows(
        scored_df.select("reference_tokens", "prediction_tokens", "lcs_length"),
        [(None, 1, 0), (0, None, 0), (2, 1, 1), (3, 3, 1)],
    )
