from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    # Invented documents: clean ones, symbol litter, a near copy and a passage that two documents share.
    texts = [" ".join(prose(s, 80)) for s in range(40)] + [" ".join(f"w{k * s}###" for k in range(60)) for s in (3, 4)]
    copy, passage = prose(5, 80), prose(90, 60)
    copy[70] = "changed"
    texts += [" ".join(copy), *(" ".join(prose(s, 60) + passage) for s in (91, 92)), None, "too short"]
    documents(spark, texts).withColumn("source", F.lit("one")).write.parquet(f"{scratch}/documents.parquet")
    tokens = defaultdict(int)
    for row in corpus_pipeline.run(spark, scratch).collect():
        tokens[row.doc_id] += row.length
    assert set(tokens) == {*range(40), 43, 44}
    assert tokens[44] < 0.7 * tokens[43]
