import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from repolake.llm import byte_pairs
from repolake.llm.byte_pairs import ASCII_PIECES, PIECES, Vocabulary, decode, encode


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def odd_texts() -> list[str]:
    """Made-up texts of characters on which cutting and merging can go wrong."""
    rnd = random.Random(5)
    parts = [*"aaab  \n\t'sdtré中²½\x00\x85\xa0՘₏\U0001F600", "<|endoftext|>", "<|endof", " the", "'ll"]
    return ["", " ", "a" * 30_001, " " * 3000 + "x", *("".join(rnd.choices(parts, k=rnd.randrange(50))) for _ in range(3000))]


def test_ids_equal_the_librarys(vocabulary_file):
    tokenizer, texts = Tokenizer.from_file(vocabulary_file), odd_texts()
    for text, ids in zip(texts, Vocabulary(vocabulary_file).encode(texts), strict=True):
        assert ids == library_ids(tokenizer, text), text[:100]


def test_ascii_texts_are_cut_as_all_others():
    rnd = random.Random(7)
    characters = [*map(chr, range(128)), *"  \n\n''", "'ll", "'re", "the", "12"]
    for text in ("".join(rnd.choices(characters, k=rnd.randrange(40))) for _ in range(20_000)):
        assert ASCII_PIECES.findall(text) == PIECES.findall(text)


def test_recent_pieces_are_not_merged_again(vocabulary_file, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MERGED_CHARACTERS", 20)
    monkeypatch.setattr(byte_pairs, "MAX_REMEMBERED", 4)
    vocabulary, merged = Vocabulary(vocabulary_file), []
    merge = vocabulary.merge
    monkeypatch.setattr(vocabulary, "merge", lambda pieces: merged.extend(pieces) or merge(pieces))
    tokenizer, texts = Tokenizer.from_file(vocabulary_file), ["one two three four", "four three six", "one two", "a b c d e f g h i", "a b"]
    assert list(vocabulary.encode(texts)) == [library_ids(tokenizer, text) for text in texts]
    assert merged.count(" three") == 1 and merged.count("one") == 2


def test_any_ids_decode_as_in_the_library(vocabulary_file):
    tokenizer, vocabulary, rnd = Tokenizer.from_file(vocabulary_file), Vocabulary(vocabulary_file), random.Random(6)
    for _ in range(2000):
        ids = [rnd.randrange(50_257) for _ in range(5)]
        assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_of_a_table(spark, vocabulary_file):
    rows = [(None, "no id"), ((1 << 60) + 1, None), (2, ""), (2, ""), *((i, t) for i, t in enumerate(odd_texts()[:200]))]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, ids binary")
    encoded = encode(docs, vocabulary_file)
    assert encoded.columns == ["doc_id", "ids"]
    back = decode(encoded, vocabulary_file).collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in back])) == sorted(map(str, [(i, t or "") for i, t in rows]))


def test_empty_table(spark, vocabulary_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, vocabulary_file), vocabulary_file).collect() == []
