"""Rows without a doc_id, beside ids that floating point can't hold."""

import os

import pytest

from repolake.llm import language_id, packing, repeated_text, simhash_dedup

BIG = 2 ** 60 + 1
PASSAGE = "".join(chr(97 + i * i % 23) + " " * (i % 7 == 0) for i in range(600))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(BIG, "Start. " + PASSAGE), (None, PASSAGE + " The end."), (0, "Another text."), (None, None),
            (BIG + 2, "start. " + PASSAGE)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)


def test_repeated_text_goes_from_every_row(docs):
    got = {(r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert got == {(BIG, b"S"), (None, b" The end."), (0, b"Another text."), (None, b""), (BIG + 2, b"s")}


def test_pieces_keep_their_ids(docs):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_pieces(packing.token_pieces(docs, tokenizer)).collect()
    assert {r.doc_id for r in got} == {BIG, None, 0, BIG + 2} and len(got) == 5


def test_near_copies_are_named_by_the_least_id(docs):
    groups = {r.doc_id: (r.component_id, r.kept) for r in simhash_dedup.near_duplicates(docs.where("text LIKE '_tart%'")).collect()}
    assert groups == {BIG: (BIG, True), BIG + 2: (BIG, False)}
    copies = docs.selectExpr("IF(doc_id = 0, NULL, doc_id) AS doc_id", "'one text' AS text")
    assert {r.component_id for r in simhash_dedup.near_duplicates(copies).collect()} == {BIG}
    assert [r.doc_id for r in simhash_dedup.drop_near_duplicates(copies).collect()] == [BIG]


def test_languages_keep_their_ids(docs):
    got = language_id.predict(docs, language_id.Model(["aa"], [0.0])).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [
        (BIG, "aa"), (None, "aa"), (0, "aa"), (None, "und"), (BIG + 2, "aa")]
