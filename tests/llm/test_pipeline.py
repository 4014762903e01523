import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_out):
    # Made-up documents: distinct texts, copies, a near copy, odd rows.
    texts = {i: " ".join(f"t{i}x{k}" for k in range(60)) for i in range(30)}
    texts |= {30: texts[0], 31: texts[1].upper(), 32: texts[2] + " end", 33: None, 34: ""}
    rows = [(i, t, None if i == 3 else "en", None if i == 4 else f"s{i % 2}", 1) for i, t in texts.items()]
    rows += [rows[5], (None, "no id", "en", "s1", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    kept = docs
    for (_, stage), ids in zip(corpus_pipeline.STAGES[:3], [
            sorted([*texts, 5]), [i for i in texts if i not in (0, 1, 33)], [i for i in texts if i not in (0, 1, 33, 32)]]):
        kept = stage(spark, kept, tmp_out)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == ids
    packed = corpus_pipeline.run(spark, tmp_out)
    assert packed.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tmp_out).count() == 0
