"""The whole corpus pipeline over a small folder of made-up texts."""

import random

import pytest

import corpus_pipeline

QUESTION = "A farmer has 12 sheep and sells 5 of them at the market. How many sheep does the farmer have left after that sale?"


def words(seed, n, syllables):
    r = random.Random(seed)
    return " ".join("".join(r.choice(syllables) for _ in range(r.randint(1, 4))) for _ in range(n))


def good(seed, n=80):
    return words(seed, n, ["ka", "to", "mi", "re", "su", "no", "ha"])


def bad(seed):
    return words(seed, 80, ["$x", "zz", "!!", "qq"])


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    texts = {i: good(i) if i % 2 else bad(i) for i in range(200)}
    texts[301], texts[303] = texts[1] + " ka", texts[3]
    texts[305] = good(305, 40) + ". " + QUESTION + " " + good(306, 40)
    docs = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in texts.items()]
    docs += [docs[5], (None, good(900), None, None, None), (400, None, "en", "a", None), (401, "", "en", "a", 0)]
    write(spark, str(tmp_path), docs, [(i, i % 2, 0) for i in range(200)], [(1, QUESTION)])
    kept = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in kept.select("doc_id").distinct().collect()}
    assert not ids & {301, 303, 305}
    assert not {i for i in ids if i is not None and i < 200 and i % 2 == 0}
    # The mix repeats some sources and samples others, so most clean documents are there, not all.
    assert len({i for i in ids if i is not None and i % 2}) > 50
    assert kept.filter("shard is null").count() == 0


@pytest.mark.parametrize("stage", range(len(corpus_pipeline.STAGES)))
def test_stages_take_empty_tables_and_odd_rows(spark, tmp_path, stage):
    odd = [(None, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (3, good(3), "en", None, 1), (3, good(3), "en", None, 1)]
    write(spark, str(tmp_path), [(i, good(i) if i % 2 else bad(i), "en", "a", 1) for i in range(40)], [(i, i % 2, 0) for i in range(40)], [(1, QUESTION), (2, None)])
    name, run = corpus_pipeline.STAGES[stage]
    docs = spark.createDataFrame(odd, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for given in (docs, docs.limit(0)):
        out = run(spark, given, str(tmp_path))
        assert name == "sharding" or out.columns == docs.columns
        # A mix may leave a document out; no other stage has a reason to.
        assert name == "source mixing" or out.filter("doc_id = 3").isEmpty() == (given is not docs)
