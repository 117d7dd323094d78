import corpus_pipeline as p


def test_stages_in_turn(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    passage = " ".join(words[:60])
    rows = [
        (0, " ".join(words[100:200]) + " " + passage), (1, "12 34 -- !!"), (2, None), (3, ""),
        (4, " ".join(words[100:200]) + "  " + passage), (5, " ".join(words[100:200]) + " " + passage + " more"),
        (6, passage + " and its own end of some words"), (7, "A short clean text."), (8, " ".join(words[200:300])),
    ]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left, after = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in p.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        after.append({r.doc_id: r.text for r in left.collect()})
    assert sorted(after[0]) == [0, 4, 5, 6, 7, 8]
    assert sorted(after[1]) == [4, 5, 6, 7, 8]  # the longer original stays
    assert sorted(after[2]) == [4, 6, 7, 8]
    assert after[3] == {**after[2], 6: " and its own end of some words"}
    packed = p.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [4, 6, 7, 8] and len({r.sequence_id for r in packed}) == 1


def test_documents_without_labels_stay(spark, tmp_path):
    rows = [(0, "A short clean text."), (1, "12 34 -- !!"), (2, None), (3, ""), (4, "é")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    left = p.keep_identified(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in left.collect()) == [0, 4]
    unsure = p.keep_identified(spark, docs.fillna("und", ["lang"]), str(tmp_path))
    assert sorted(r.doc_id for r in unsure.collect()) == [0, 4]


def test_languages_are_filled_in(spark, tmp_path):
    rows = [(0, "the cat sat on the mat", "en"), (1, "le chat est sur la table", "fr"), (2, "the mat and the cat", None), (3, "la table et le chat", None), (4, "🤣", None), (5, "zwölf", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = p.keep_identified(spark, docs, str(tmp_path))
    assert {r.doc_id: r.lang for r in left.collect()} == {0: "en", 1: "fr", 2: "en", 3: "fr", 5: "de"}
    assert p.keep_identified(spark, docs.limit(0), str(tmp_path)).count() == 0
