"""Rows without a document id: each job has a defined result for them."""

import os

from fleethealth.llm import decontaminate, exact_dedup, line_dedup, mixing, personal_data, quality, simhash, token_counts, token_files

TEXT = "one line that several documents share\nmail a@b.org"  # made up for the test


def test_rows_without_an_id(spark, scratch):
    docs = spark.createDataFrame([(None, TEXT, "s"), (1, TEXT, "s"), (2, TEXT, None), (None, "alone", "s"), (None, None, None)],
                                 "doc_id long, text string, source string")
    rows = lambda df, *names: sorted((tuple(r[n] for n in names) for r in df.collect()), key=str)
    assert rows(exact_dedup.exact_duplicate_groups(docs), "doc_id", "keep_id", "kept") == rows(spark.createDataFrame(
        [(None, 2, False), (1, 2, False), (2, 2, True), (None, None, True), (None, None, True)], "a long, b long, c boolean"), "a", "b", "c")
    assert rows(line_dedup.drop_repeated_lines(docs), "doc_id", "n_dropped") == [(1, 0), (2, 2), (None, 0), (None, 0), (None, 0)]
    assert sorted(len(r["findings"]) for r in personal_data.find_personal_data(docs).collect()) == [0, 0, 1, 1, 1]
    assert rows(simhash.near_duplicate_groups(docs), "doc_id", "component_id") == [(1, 1), (2, 1), (None, 1), (None, None), (None, None)]
    assert rows(simhash.drop_near_duplicates(docs), "doc_id") == [(1,), (None,), (None,), (None,)]
    plan = mixing.mixing_plan(docs)
    assert plan.count() == 5 and mixing.mix_sources(docs).where("doc_id is null").count() > 0
    items = spark.createDataFrame([(None, TEXT), (5, None)], "item_id long, text string")
    assert rows(decontaminate.benchmark_matches(docs, items), "doc_id", "item_id") == [(1, None), (2, None), (None, None)]
    assert rows(decontaminate.remove_contaminated(docs, items), "text") == [("alone",), (TEXT,), (None,)]
    labels = spark.createDataFrame([(None, 0), (1, None)], "doc_id long, quality int")
    assert quality.keep_good(docs, labels).count() == 5
    folder = os.environ["TOKENIZER_DIR"]
    assert token_counts.token_counts(docs, f"{folder}/byte_bpe_50k.json").count() == 5
    token_files.write_token_files(docs, f"{folder}/word_bpe_49k.json", f"{scratch}/ids", shard_tokens=10)
    back = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in back] == [None, None, None, 1, 2]
