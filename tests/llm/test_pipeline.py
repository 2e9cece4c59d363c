"""The corpus pipeline from end to end on a few documents made up for the test, secrets included."""

from __future__ import annotations

import corpus_pipeline as C


def test_stages_take_effect(spark, tmp_path):
    passage = "it was the third bridge over the river and the first one that carried a railway line"
    texts = {
        1: "The quick brown fox jumps over the lazy dog while the sun goes down behind the old mill.",
        2: "The quick brown fox jumps over the lazy dog while the sun goes down behind the old mill.",
        3: passage, 4: "My password=0123456789abcdef01 is safe with you, I hope, because nobody else must ever read it.", 5: "12345 !!", 6: None,
    }
    docs = spark.createDataFrame([(k, t, None if t is None else "en", "s", 0) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in C.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(rows) == [1, 4]
    assert "0123" not in rows[4]["text"] and rows[4]["n_chars"] == len(rows[4]["text"])
    assert {r[0] for r in C.run(spark, str(tmp_path)).select("doc_id").collect()} == {1, 4}
    empty = docs.where("false")
    for _, stage in C.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_near_copies_from_80_percent_on_are_dropped(spark):
    words = [f"word{k}" for k in range(100)]
    changed = [*words[:50], "other", *words[51:]]  # 91 of 101 shingles in common, then 86 of 106, then 81 of 111
    twice, thrice = [*changed[:20], "other", *changed[21:]], [*changed[:20], "other", *changed[21:80], "other", *changed[81:]]
    schema = "doc_id long, text string"
    for copy, kept in ((changed, [1]), (twice, [1]), (thrice, [1, 2])):
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], schema)
        assert sorted(r[0] for r in C.keep_one_of_each_group(spark, docs, "").collect()) == kept
