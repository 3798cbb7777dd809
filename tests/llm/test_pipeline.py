import random
from collections import defaultdict

import corpus_pipeline
from samples import documents, words


def test_stages_keep_clean_documents_and_pack_the_rest(spark, tmp_path):
    # Invented insults mark the toxic documents.
    rng = random.Random(9)
    rows = [(key, text, "en", source, len(text or "")) for key, text, source in documents() if key is not None]
    rows = list({r[0]: r for r in rows}.values())
    toxic = [(1000 + i, " ".join(words(rng, 20) + ["zogger"] + words(rng, 20)), "en", "s0", 200) for i in range(60)]
    labels = [(r[0], 1, 0) for r in rows] + [(r[0], 0, 1) for r in toxic]
    docs = spark.createDataFrame(rows + toxic, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    now, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, step) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = step(spark, now, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(str(tmp_path / f"stage{i}"))
        now = spark.read.parquet(str(tmp_path / f"stage{i}"))
        kept.append({r["doc_id"] for r in now.select("doc_id").collect()})
    clean = {r[0] for r in rows}
    assert len(kept[0] & clean) >= 0.97 * len(clean) and len(kept[0] - clean) <= 6
    assert kept[1] == kept[0]
    assert len(kept[2]) < len(kept[1]) - 10  # copies are gone

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    filled = defaultdict(int)
    for r in packed:
        filled[r["sequence_id"]] += r["length"]
    assert packed and max(filled.values()) <= 2048


def _tables(spark, tmp_path, rows, more=""):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + more)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(r[0], 1, 0) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return spark.read.parquet(str(tmp_path / "documents.parquet"))


def test_rows_with_the_same_id_or_none_are_judged_by_themselves(spark, tmp_path):
    rng = random.Random(3)
    one, two, three = (" ".join(words(rng, 40)) for _ in range(3))
    rows = [(7, one, "en", "a", 1), (1, one, "en", "a", 2), (7, two, "en", "a", 3), (None, two, "en", "a", 4), (None, three, "en", "a", 5)]
    docs = _tables(spark, tmp_path, rows + rows[-1:])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r["n_chars"] for r in kept) == [2, 3, 5]

    mixed = corpus_pipeline.mix_by_source(spark, docs, str(tmp_path)).collect()
    # One source of 240 words gives 150% of them: each row once, and half of them again.
    assert len(mixed) == 9 and {r["n_chars"] for r in mixed} == {1, 2, 3, 4, 5}


def test_columns_named_like_results_keep_their_values(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, " ".join(words(rng, 30)), "en", "a", 0, 0.5, 9, True, 77, "mine", 3) for i in range(30)]
    docs = _tables(spark, tmp_path, rows, ", score double, predicted int, held_out boolean, n_lines long, _row string, copies int")
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        found = {tuple(r) for r in out.select("score", "predicted", "held_out", "n_lines", "_row", "copies").collect()}
        assert found == {(0.5, 9, True, 77, "mine", 3)}


def test_no_documents_give_no_sequences(spark, tmp_path):
    _tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
