import os

from pyspark.sql import functions as F

from hivewatch.llm import setsketch
from hivewatch.llm.columns import CLEANUP, cut
from hivewatch.llm.setsketch import drop_near_duplicates, near_duplicates
from hivewatch.llm.substrings import remove_repeats
from tests.llm.rows import corpus, documents, prose


def test_repeated_passages_lose_all_but_the_first(spark):
    texts = corpus()
    texts.append(texts[-1] + " " + texts[-1])
    docs = documents(spark, texts).withColumn("n_removed", F.lit("old"))
    first = {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for p in range(len(words) - 19):
            first.setdefault(tuple(words[p:p + 20]), (i, p))
    for row in remove_repeats(docs).collect():
        words = split[row.doc_id]
        gone = {p + k for p in range(len(words) - 19) if first[tuple(words[p:p + 20])] < (row.doc_id, p) for k in range(20)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text.encode().split() == [w for k, w in enumerate(words) if k not in gone]
    assert remove_repeats(docs.limit(0)).count() == 0


def components(texts, size):
    """Every text's set of runs and the smallest text that links reach, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets.append(set(runs))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
             if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    smallest = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    return sets, smallest


def test_near_copies_form_components(spark):
    texts = corpus()
    docs = documents(spark, texts)
    for size in (2, 5):
        sets, smallest = components(texts, size)
        rows = near_duplicates(docs, size=size).collect()
        assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(smallest))
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(smallest)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_chains_of_links_stay_whole_when_bands_are_cut_into_blocks(spark, monkeypatch):
    # Each text is linked with its neighbours only; the wider step starts a second chain.
    monkeypatch.setattr(setsketch, "BLOCK", 2)
    words = prose(70, 600, vocabulary=5000)
    texts = [" ".join(words[at:at + 200]) for at in [*range(0, 150, 15), *range(165, 300, 15)]]
    _, smallest = components(texts, 2)
    assert len(set(smallest)) == 2
    rows = near_duplicates(documents(spark, texts), size=2).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(smallest))


def shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in folders for _, _, names in os.walk(str(top)) for name in names if name.startswith("shuffle_")}


def test_stored_steps_leave_no_shuffle_files(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before, setting = shuffle_files(spark), spark.conf.get(CLEANUP, None)
    stored = cut(counts)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(CLEANUP, None) == setting
    assert sorted(stored.collect()) == sorted(counts.collect())
