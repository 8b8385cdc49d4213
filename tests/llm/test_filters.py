import re

from pyspark.sql import functions as F

from hivewatch.llm.licenses import NOTICES, scan_licenses
from hivewatch.llm.quality import judge_statistics, quality_filter, text_statistics
from hivewatch.llm.sharding import assign_shards, number_rows
from tests.llm.rows import ODD_TEXTS, corpus, documents


def test_license_phrases_are_found_at_every_place(spark):
    texts = ["CC-BY and cc by, all rights reserved. All rights  reserved", "by cc", "GNU General Public\nLicense version 3",
             "general public licenses", "Released under the MIT license", *ODD_TEXTS]
    rows = scan_licenses(documents(spark, texts).withColumn("n_words", F.lit("old"))).orderBy("doc_id").collect()
    places = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for text, row in zip(texts, rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = sorted((label, i) for phrase, label in places.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        assert sorted((p.label, p.start) for p in row.phrase_places) == expected
        assert row.n_words == len(words)
    assert {p.label for p in rows[4].notice_places} == {"mit"}
    assert scan_licenses(documents(spark, ["x"]).limit(0)).count() == 0


def test_plain_license_statements_get_their_label(spark):
    labels = {"Licensed under the Mozilla Public License, version 2.0": "mpl-2.0",
              "Licensed under the Mozilla Public License 1.1": "mpl", "Licensed under the MIT License": "mit",
              "Licensed under the Eclipse Public License 2.0": "epl-2.0", "Apache License 2.0": "apache-2.0",
              "Licensed under the Boost Software License 1.0": "bsl-1.0", "CC0 1.0 Universal": "cc0-1.0",
              "Licensed under Creative Commons Attribution 4.0": "cc-by-4.0", "under GPL-3.0": "gpl-3.0",
              "GNU Lesser General Public License version 3": "lgpl",
              "A public license for Apache helicopters": None}
    rows = scan_licenses(documents(spark, list(labels))).orderBy("doc_id").collect()
    for (text, label), row in zip(labels.items(), rows):
        found = {p.label for p in row.notice_places}
        assert label in found if label else not found, text
    assert {p.label for p in rows[1].notice_places} == {"mpl"}
    assert {p.label for p in rows[9].notice_places} == {"lgpl"}


def test_places_and_shares_stay_within_bounds(spark):
    texts = ["gnu affero general public license version 3", "Under the Affero General Public License v3 and [cc by-nc-nd 4.0]",
             "creative commons attribution noncommercial sharealike", *(w.replace("[", "").replace("]", "") for w in NOTICES.values())]
    for row in scan_licenses(documents(spark, texts)).collect():
        for p in row.phrase_places + row.notice_places:
            assert 0 <= p.start and p.start + p.length <= row.n_words and 0 < p.share <= 1


def test_statistics_match_a_plain_count(spark):
    texts = ["a b c d e f g h " * 3, "a # b\na # b\n\n c|d", "x x x y y", *corpus()]
    for text, row in zip(texts, text_statistics(documents(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (
            len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_outliers_go_and_usual_texts_stay(spark):
    clean = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)) for i in range(40)]
    junk = [" ".join(f"w{k}###" for k in range(60)), " ".join(f"w{k // 6}" for k in range(60))]
    docs = documents(spark, clean + junk + [None, "short"])
    kept = {r.doc_id for r in quality_filter(docs).collect()}
    assert kept == set(range(40))
    assert quality_filter(docs).columns == docs.columns
    assert judge_statistics(text_statistics(docs.limit(0))).count() == 0


def test_a_source_with_much_junk_is_still_cleaned(spark):
    clean = [" ".join(f"word{(i * 7 + k * k) % 97}" for k in range(60)) for i in range(65)]
    # Symbol litter made up for the test: 35 of the source's 100 documents.
    junk = [" ".join(f"w{k * (i + 3)}" + "#" * (2 + (i + k) % 3) for k in range(60)) for i in range(35)]
    docs = documents(spark, clean + junk).withColumn("source", F.lit("one"))
    assert {r.doc_id for r in quality_filter(docs).collect()} == set(range(65))


def test_shards_move_rows_only_into_the_new_one(spark):
    ids = spark.range(3000).union(spark.createDataFrame([(None,), (7,), (7,)], "id long"))
    rows = assign_shards(ids, "id", 24).collect()
    assert all(0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) for r in rows)
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 200
    assert len({r.shard for r in rows if r.id == 7}) == 1
    slots = number_rows(assign_shards(ids, "id", 24), "shard", block_rows=20).collect()
    assert len(slots) == len(rows)
    for shard in range(24):
        found = sorted(r.slot for r in slots if r.shard == shard)
        assert found == list(range(len(found)))
