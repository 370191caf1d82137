"""The whole pipeline over a small corpus with known copies."""

import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    rng = random.Random(9)
    text = lambda: "\n".join(" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(40)) for _ in range(4))
    rows = [(i, text(), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, rows[i][1] + " ", "en", "s1") for i in range(10)]   # copies, longer by a blank
    rows += [(200 + i, "too short", "en", "s0") for i in range(5)] + [(300, None, None, None), rows[0]]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    good = [*range(60), *range(100, 110)]
    assert kept[0] == sorted([0, *good])
    assert kept[1] == kept[2] == [*range(10, 60), *range(100, 110)]
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > len(kept[2])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r.doc_id for r in packed.collect()) == kept[3]


def test_stored_documents_with_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0
