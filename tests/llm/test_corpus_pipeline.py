"""The corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    clean = " ".join(f"calm{i} words{i * 7 % 31} here{i % 5}" for i in range(60))
    passage = " ".join(f"question{i}" for i in range(30))
    rows = [
        (1, clean, "en", "a", 0), (2, clean, "en", "b", 0), (2, clean, "en", "b", 0), (None, clean, None, None, None), (3, None, "en", "a", 0), (4, "... 123", None, "a", 0),
        (5, passage, "en", "a", 0), (6, "Another text stands alone and says little.", "en", "a", 0), (7, "Another text stands alone and says little.", None, "a", 0),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 6]  # a null id is the smallest of its group
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in found)


def test_text_in_many_known_languages_stays(spark):
    draw = random.Random(5)
    words = {lang: ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(12)] for lang in "abcde"}
    rows = [(i, " ".join(w), lang) for i, (lang, w) in enumerate(words.items())]
    rows += [(10, " ".join(" ".join(w) for w in words.values()), None), (11, "слова неизвестного языка", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_known_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 2, 3, 4, 10]
