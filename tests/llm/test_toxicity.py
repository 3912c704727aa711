"""Which texts a fitted model calls toxic.  All insults are made up for the test."""

from __future__ import annotations

import random

import pytest

from quarry.llm import toxicity

CHARACTERS = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏"


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        words = [draw.choice(("bada", "kefe", "molin", "nudare", "rasito")) + draw.choice("abcd") for _ in range(40)]
        signs = "".join(draw.choice(CHARACTERS) for _ in range(60))
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(("vile", "grumblox"))
        if i % 4 == 1:
            signs = signs[:30] + "魑魅" + signs[30:]
        rows.append((i, signs if i % 2 else " ".join(words), int(i % 4 < 2)))
    return toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, grade int"))


def test_insult_anywhere_in_a_text_without_spaces(model):
    calm = CHARACTERS * 20
    assert model.severity(calm) < 0.5 < model.severity(calm + "魑魅" + CHARACTERS[::-1])
    run = "badakefemolinnudare" * 20
    assert model.severity(run) < 0.5 < model.severity(run + "grumblox" + run)


def test_words_that_only_begin_alike(model):
    calm = "badaa kefeb molinc "
    assert model.severity(calm + "vile") > 0.5 > model.severity(calm + "vilemont")
    assert model.severity(calm + "grumbloxes") > 0.5


def test_features():
    assert toxicity.text_features("Vile, VILE cats-and 12") == {"vile", "cats", "and", "12"}
    assert toxicity.text_features("grumblox") == {"grumblox", "grumb-", "grumbl-", "grumblo-"}
    assert toxicity.text_features("黄a宙洪荒") == {"a", "宙洪", "洪荒", "宙洪荒"}
    assert toxicity.text_features(None) == toxicity.text_features("") == toxicity.text_features(" .") == set()
