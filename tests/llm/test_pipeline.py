"""The corpus pipeline from end to end, on the test tables with a few planted documents."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.session import checkpoint_root


def test_stages_take_effect_and_only_the_result_is_left(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    docs, labels, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels", "benchmark"))
    first = corpus_pipeline.run(spark, tables)
    kept = {r.doc_id for r in first.select("doc_id").collect()}
    assert 0 < len(kept) < docs.count()

    # Made-up documents: copies of one that stays, and two texts of halves, one with a benchmark item.
    base, other = docs.where(F.col("doc_id").isin(list(kept)) & F.col("text").rlike(r"(\S+\s+){100}")).orderBy("doc_id").take(2)
    item = benchmark.orderBy("item_id").first().text
    middle, other_middle = len(base.text) // 2, len(other.text) // 2
    changed = {
        10**9: f"{base.text} ",
        10**9 + 1: f"{base.text} more",
        10**9 + 2: f"{base.text[:middle]} {other.text[:other_middle]} {item}",
        10**9 + 3: f"{base.text[middle:]} {other.text[other_middle:]}",
    }
    planted = spark.createDataFrame([{**base.asDict(), "doc_id": i, "text": t} for i, t in changed.items()], docs.schema)
    docs.unionByName(planted).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    before = set(os.listdir(checkpoint_root(spark)))
    result = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id for r in result.select("doc_id").collect()}
    assert len(left & {base.doc_id, 10**9, 10**9 + 1}) == 1
    assert 10**9 + 2 not in left and 10**9 + 3 in left
    assert result.columns == ["doc_id", "ids", "n_tokens"]
    new = set(os.listdir(checkpoint_root(spark))) - before
    assert [n.rsplit("-", 1)[0] for n in new if n.count("-") and not n.endswith(".crc")] == ["corpus-tokens"], new
