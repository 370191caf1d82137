"""Language identification on invented languages with a known vocabulary."""

import random

from repolake.llm import language_id

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ein", "ung", "zu"], "cc": ["éa", "oux", "que", "ço"]}


def sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 6))) for _ in range(words)).capitalize() + "."


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    train = [(i, sentence(rng, lang), lang, "x") for i in range(60) for lang in SYLLABLES]
    train += [(1, None, "aa", "x"), (2, "abc", None, "x"), train[0]]
    model = language_id.fit(spark.createDataFrame(train, DOCS), sample_per_language=50)
    assert model.languages == ["aa", "bb", "cc"]
    test = [(i, sentence(rng, lang, 1 + i % 9), lang, None) for i in range(60) for lang in SYLLABLES]
    odd = [(900, None, "aa", None), (901, " 12 ½ ² $%\n", "aa", None), (902, "", None, None),
           (903, "你好", None, None), (904, sentence(rng, "bb", 40_000), "bb", None)]
    got = language_id.predict(spark.createDataFrame(test + odd, DOCS), model).collect()
    assert len(got) == len(test) + len(odd)
    truth = [t[2] for t in test]
    assert sum(r.lang_pred == x for r, x in zip(got, truth)) >= 0.97 * len(truth)
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got[-5:-2]] == ["und"] * 3
    assert got[-2].lang_pred in model.languages
    assert got[-1].lang_pred == "bb"


def test_unseen_words_back_off_to_the_longest_known_grams():
    model = language_id.Model(["a", "b"], [0.0, 0.0], {"word": [-1.0, -2.0]}, {"xy": [-3.0, -4.0], "x": [-9.0, -9.0]})
    assert model.word_scores("word") == [-1.0, -2.0]
    assert model.word_scores("axyb") == [-3.0, -4.0]
    assert model.word_scores("ax") == [-9.0, -9.0]
    assert model.word_scores("q") == [0.0, 0.0]


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    model = language_id.fit(none)
    assert language_id.predict(none, model).count() == 0
    row = language_id.predict(spark.createDataFrame([(1, "text", "en", "x")], DOCS), model).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
