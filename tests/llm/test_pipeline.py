"""The corpus pipeline over the small tables: each stage keeps its promise to the next."""

import corpus_pipeline


def test_stages(spark, data_root):
    for folder in ("sf0.001", "odd"):
        path = f"{data_root}/{folder}"
        docs = spark.read.parquet(f"{path}/documents.parquet")
        columns, sizes = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, path), "stage")
            assert docs.columns == columns, name
            sizes.append(docs.count())
        print("quality", sizes)
        assert sizes[:5] == sorted(sizes[:5], reverse=True) and sizes[4] > 0.6 * sizes[0]
