import random

from pyspark.sql import functions as F

import corpus_pipeline
from rows import ODD_TEXTS, documents


def _words(draw, n):
    return " ".join(f"{draw.choice('bcdfg')}{draw.choice('aeiou')}{draw.randrange(10**5)}" for _ in range(n))


def test_each_stage_acts_and_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(12)
    clean = [_words(draw, draw.randint(20, 200)) for _ in range(60)]
    item, passage = _words(draw, 30), _words(draw, 70)
    near = clean[3].replace(clean[3].split()[5], "other")
    texts = [*clean, clean[0], near, "12 34 --", f"{_words(draw, 50)} {item}", f"{_words(draw, 90)} {passage}", f"{_words(draw, 80)} {passage}", None]
    docs = documents(spark, texts, lang="aa")
    docs.union(docs.where("doc_id = 7")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    at, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        at = spark.createDataFrame(stage(spark, at, str(tmp_path)).collect(), at.schema)
        assert at.columns == docs.columns
        kept.append({r.doc_id: r.text for r in at.collect()})
    assert set(range(67)) - set(kept[0]) == {62, 66}
    assert set(kept[0]) - set(kept[1]) == {60, 61}
    assert set(kept[2]) == set(kept[1]) and kept[2][65] != texts[65] and passage not in kept[2][65] and passage in kept[2][64]
    assert set(kept[2]) - set(kept[3]) == {63}
    assert all(kept[3][i] == text for i, text in enumerate(clean))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept[3]) and len(packed) == len(kept[3])


def test_odd_rows(spark, tmp_path):
    docs = documents(spark, ODD_TEXTS, lang="aa")
    nameless = docs.selectExpr("cast(null as long) doc_id", "* except (doc_id)")
    docs.union(docs).union(nameless).write.parquet(str(tmp_path / "odd/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    for name in ("odd", "none"):
        spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "odd")).count() > 5
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_without_language_labels_all_documents_stay(spark, tmp_path):
    draw = random.Random(3)
    docs = documents(spark, [_words(draw, 30) for _ in range(20)]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 20
