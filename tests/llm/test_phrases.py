import random
import re
from collections import Counter

import numpy as np
import pytest

from repolake.llm.phrases import KEY_BITS, _phrase_counts, collocations


def expected(rows, least, top, max_words=5):
    """Phrases by counting every one of them."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p[1]) > 1}
    inner = {(lang, words[i:i + size]) for (lang, words), n in found.items() for size in range(2, len(words))
             for i in range(len(words) - size + 1) if n >= found[lang, words[i:i + size]]}
    result = []
    for lang in totals:
        ranked = []
        for (own, words), a in found.items():
            if own == lang and (own, words) not in inner:
                score, _, left, right = min(
                    (1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k,
                     counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words)))
                ranked.append((-score, -a, " ".join(words).encode(), left, right))
        result += [(lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(result)


def made_up_rows(n):
    """Texts from few words, some of which go together, with odd white space and punctuation."""
    rnd = random.Random(n)
    parts = ["new york city", "New York", "red", "tape", "red tape", "aa aa", "aa", "É", "é\tx", "x,", "y.\n", "z;\r", "\x0b", ""]
    rows = [(rnd.choice(["en", "en", "fr", None]), " ".join(rnd.choices(parts, k=rnd.randrange(30)))) for _ in range(n)]
    return rows + [("en", None), (None, None), ("en", "red tape " * 3000), *[("fr", "bon jour tout le monde ici")] * 20]


@pytest.mark.parametrize("least, top, sample_one_in", [(5, 1000, 4), (20, 7, 1_000_000), (1, 50, 2)])
def test_equals_counting_every_phrase(spark, least, top, sample_one_in):
    rows = made_up_rows(150)
    docs = spark.createDataFrame(rows, "lang string, text string").withColumnRenamed("x", "phrase")
    got = collocations(docs, least=least, top=top, sample_one_in=sample_one_in)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, least, top)


def test_scores_beyond_64_bits_are_exact(spark):
    from repolake.llm.phrases import scored
    a, left, right, n = 999_999_999_989, 1_234_567_891_011, 1_999_999_999_999, 999_999_999_999_989
    counts = [("en", "", n), ("en", "p", left), ("en", "q", right), ("en", "p q", a)]
    row = scored(spark.createDataFrame(counts, "lang string, phrase string, n long")).first()
    assert row.score == 1000 * a * n // (left * right)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rare_phrases_have_short_keys():
    nothing = np.zeros(16, np.uint64)
    (_, keys), = [(phrases, keys) for keys, _, phrases, _ in _phrase_counts("en", ["a b a b. É b"], nothing, None, False, 3)]
    assert len(keys) == 3 and 0 <= min(keys) <= max(keys) < 1 << KEY_BITS


def test_each_phrase_is_listed_once_with_its_count():
    everything = np.full(16, ~np.uint64(0))
    texts = ["a b a b. a b", "a\tb, É b", ""]
    listed = [dict(zip(phrases, n, strict=True)) for _, _, phrases, n in _phrase_counts("en", texts, everything, None, True, 3)]
    assert listed == [{"": 10}, {"a": 4, "b": 5, "É": 1}, {"a b": 4, "b a": 1, "É b": 1}, {"a b a": 1, "b a b": 1}]
