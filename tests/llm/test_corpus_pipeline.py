"""The stages on rows made up for the test, and on the odd sample."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    plain = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(80)]
    rows = [(i, t + (" vermin" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)]
    rows += [(100, plain[1] + " end", 0), (101, "pay 4041894974608795 now", 0), (102, None, 0), (103, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = df.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    df.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    kept, seen = docs, []
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        seen.append({r.doc_id: r for r in kept.collect()})
    clean = {i for i, _, toxic in rows if not toxic}
    assert set(seen[0]) == clean and kept.columns[0] == "doc_id"
    assert set(seen[1]) == set(seen[2]) == set(seen[3]) == clean - {100}
    assert seen[2][101].text != seen[1][101].text and seen[2][1] == seen[1][1] and seen[2][102].text is None


def test_runs_on_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    packed = corpus_pipeline.run(spark, odd)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
