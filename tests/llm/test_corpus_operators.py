"""Corpus operators against brute-force versions, on small rows built here (all texts are made up)."""

import base64
import collections
import gzip
import hashlib
import math
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.llm import (
    decontamination,
    language,
    language_model,
    lattice,
    licences,
    mixing,
    near_duplicates,
    quality_model,
    quality_rules,
    sharding,
    warc,
)
from contrail.llm import textbytes as tb

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "ein Wort", "é\n\né\né", "a b c a b c", "x" * 70_000, "tab\tand\x0bvt " * 3000, "日本 語 #$|"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "to", "mi", "re", "su", "no", "ha"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def documents(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {k} string" for k in more))


def test_word_and_line_spans_match_regular_expressions():
    block, = tb.blocks(pa.array(ODD), 1 << 30)
    words, lines = tb.words(block), tb.lines(block)
    found = collections.defaultdict(list)
    for a, b, r in zip(words.starts, words.ends, words.rows):
        found[r].append(bytes(block.data[a:b]).decode())
    assert [found[i] for i in range(len(ODD))] == [WORDS.findall(t or "") for t in ODD]
    split = collections.defaultdict(list)
    for a, b, r in zip(lines.starts, lines.ends, lines.rows):
        split[r].append(bytes(block.data[a:b]).decode())
    assert [split[i] for i in range(len(ODD))] == [(t or "").split("\n") for t in ODD]


def measured(text):
    words = WORDS.findall(text or "")
    runs = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    filled = [line for line in (text or "").split("\n") if WORDS.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(filled) - len(set(filled)), len(covered)


def test_rule_measurements_match_plain_python(spark):
    got = {r[0]: tuple(r[1:6]) for r in quality_rules.document_quality_rules(documents(spark, ODD)).collect()}
    assert got == {i: measured(t) for i, t in enumerate(ODD)}


def test_rule_costs_and_policies_follow_from_the_ledger(spark):
    texts = [prose(i, 80) for i in range(6)] + ["too short", prose(7, 80).upper(), "! ".join(["same words"] * 40)]
    ledger = quality_rules.rule_ledger(documents(spark, texts)).checkpoint()
    costs = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.rule_costs(ledger).collect()}
    assert set(costs) == set(quality_rules.RULES) == set(quality_rules._rules())
    assert costs["few_words"] == (1, 1) and costs["capitals"] == (1, 1)
    kept = {r.version: r.n_kept for r in quality_rules.policy_outcomes(ledger).collect()}
    assert kept == {"base": 7, "standard-1": 6}


@pytest.mark.parametrize("texts", [[], ODD])
def test_operators_take_empty_tables_and_odd_texts(spark, texts):
    docs = documents(spark, texts, source=[None] * len(texts)).withColumn("size", F.lit("clash")).withColumn("_path", F.lit(1))
    assert near_duplicates.group_near_duplicates(docs).count() == len(texts)
    assert sharding.shard_documents(docs, 100).count() == len(texts)
    assert mixing.source_mix(docs).count() == len(texts)
    assert decontamination.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_water_filling_meets_caps_and_targets(spark):
    r = random.Random(3)
    rows = [(i, r.choice(["a", "b", "c", "d", None]), r.randint(0, 50)) for i in range(3000)] + [(9000, "tiny", 3)]
    mixed = mixing.mix_sizes(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect()
    own = collections.Counter()
    for _, s, n in rows:
        own[s] += n
    order = sorted((s for s in own if s), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        rest = 1.5 * sum(own.values()) - sum(2 * own[s] for s in full)
        target = {s: 2 * own[s] if s in full else rest * weight[s] / sum(weight[x] for x in own if x not in full) for s in own}
        more = {s for s in own if target[s] > 2 * own[s]}
        if not more:
            break
        full |= more
    taken = collections.Counter()
    for row in mixed:
        assert row.target == pytest.approx(target[row.source]) and row.times <= 2
        taken[row.source] += row.times * row.size
    assert all(abs(taken[s] - target[s]) <= 25 for s in own)


def test_shards_fit_the_limit_and_split_only_what_is_too_large(spark):
    docs = documents(spark, [prose(i, 5 + i % 40) for i in range(600)] + ["z" * 5000])
    one_key = spark.range(300).select(F.lit(7).cast("bigint").alias("doc_id"), F.repeat(F.lit("y"), 100).alias("text"))
    for rows in (docs, docs.union(one_key)):
        shards = sharding.shard_documents(rows, 4000).groupBy("shard", "shard_bytes").agg(F.sum(F.octet_length("text")).alias("b"), F.count("*").alias("n")).collect()
        assert all(s.b == s.shard_bytes and (s.b <= 4000 or s.n == 1) for s in shards)
        assert sum(s.n for s in shards) == rows.count()
        names = sorted(s.shard for s in shards)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:])), "a shard's bits must not begin another's"
        size = {s.shard: s.b for s in shards}
        for name in names:
            sibling = name[:-1] + "10"[int(name[-1])]
            assert sibling not in size or size[name] + size[sibling] > 4000, "two shards that fit together were split"


def test_near_copies_are_grouped_and_others_are_not(spark):
    base = [prose(i, 120) for i in range(12)]
    edited = [" ".join(w if k != 60 else "changed" for k, w in enumerate(t.split())) for t in base]
    half = [" ".join(t.split()[:60]) + " " + prose(100 + i, 60) for i, t in enumerate(base)]
    texts = base + edited + half + ["two words", "two  words", None, None]
    group = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    for i in range(12):
        assert group[i] == group[12 + i] == i and group[24 + i] == 24 + i
    assert group[36] == group[37] == 36 and group[38] == 38 and group[39] == 39


def test_copies_that_are_unlike_their_hub_still_meet(spark, monkeypatch):
    # With one bucket for all texts, every pair has to be reached through the rounds.
    monkeypatch.setattr(near_duplicates, "band_keys", lambda signature: np.ones((len(signature), 1), np.uint64))
    texts = []
    for family in range(6):
        words = prose(family, 150).split()
        for step in range(7):
            texts.append(" ".join(words))
            words[20 * step + 5 : 20 * step + 10] = [f"new{family}{step}{k}" for k in range(5)]
    group = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert group == {i: i - i % 7 for i in range(len(texts))}


def test_versions_that_drifted_apart_are_not_compared_in_pairs(spark, monkeypatch):
    # With one bucket for all texts, only their shingles tell which ones may be similar.
    monkeypatch.setattr(near_duplicates, "band_keys", lambda signature: np.ones((len(signature), 1), np.uint64))
    words = prose(1, 300).split()
    texts = []
    for a in range(12):
        for b in range(a):
            version = list(words)
            for place in (a, b):
                version[24 * place + 4 : 24 * place + 12] = [f"new{a}x{b}x{place}x{k}" for k in range(8)]
            texts.append(" ".join(version))
    compared, agreeing = spark.sparkContext.accumulator(0), near_duplicates._agreeing

    def counted(batches):
        for batch in batches:
            compared.add(batch.num_rows)
            yield from agreeing(iter([batch]))

    monkeypatch.setattr(near_duplicates, "_agreeing", counted)
    group = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(documents(spark, texts + [texts[40] + " end"])).collect()}
    assert group == {i: i for i in range(len(texts))} | {len(texts): 40}
    assert len(texts) <= compared.value < 4 * len(texts)


def test_one_row_of_each_group_stays_also_of_repeated_rows(spark):
    a, b, c = (prose(i, 60) for i in range(3))
    rows = [(1, a), (1, a), (2, a + " more"), (1, b), (3, b), (4, None), (4, None), (5, c), (None, c)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (4, None), (5, c), (None, c)], key=str)


def test_short_near_copies_share_a_bucket():
    for n in (5, 8, 10, 15, 25, 40):
        texts = [t for i in range(300) for t in (prose(i, n), prose(i, n) + " more")]
        block, = tb.blocks(pa.array(texts), 1 << 30)
        rows, ids, times = near_duplicates.shingles(block)
        signature = near_duplicates.samples(len(texts), rows, ids, times.astype(float))
        keys = near_duplicates.band_keys(signature)
        alike = (n - 4) / (n - 3)
        assert np.mean(signature[::2] == signature[1::2]) == pytest.approx(alike, abs=0.03)
        assert alike < 0.8 or np.mean((keys[::2] == keys[1::2]).any(1)) > 0.98


def test_samples_agree_as_often_as_the_weighted_sets_overlap():
    rng = np.random.default_rng(0)
    ids = np.sort(rng.integers(0, 1 << 44, 3000).astype(np.uint64))
    a, b = rng.uniform(0.5, 3, 3000), rng.uniform(0.5, 3, 3000)
    b[:2000] = a[:2000]
    rows = np.repeat([0, 1], 3000)
    agree = np.mean([np.mean(s[0] == s[1]) for s in [near_duplicates.samples(2, rows, np.concatenate((x, x)), np.concatenate((a, b))) for x in (tb.mix(ids + np.uint64(k)) >> np.uint64(20) for k in range(20))]])
    assert agree == pytest.approx(near_duplicates.weighted_jaccard((ids, a), (ids, b)), abs=0.04)


def test_changed_questions_are_found_only_with_consistent_slots(spark):
    ask = "In the morning {a} sold {n} clips to her friends, and then she sold half as many clips in May. How many clips did {a} sell altogether for {n} dollars?"
    item = ask.format(a="Natalia", n=48)
    texts = [item, "Intro words. " + ask.format(a="Betty", n="1,250"), item.replace("48", "7", 1).replace("did Natalia", "did Ann").replace("48", "9"), prose(1, 60), None, ""]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short one")], "item_id bigint, text string")
    got = {r.doc_id: (r.item_id, r.changed) for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert got == {0: (1, False), 1: (1, True)}
    assert sorted(r.doc_id for r in decontamination.remove_leaks(documents(spark, texts), bench).collect()) == [2, 3, 4, 5]


def test_questions_with_another_name_at_the_start_of_sentences_are_found(spark):
    ask = "{a} has 5 apples. {a} buys 3 more. How many apples does {a} have?"
    bench = spark.createDataFrame([(1, ask.format(a="Tom"))], "item_id bigint, text string")
    texts = [ask.format(a="Ann"), "Now this. " + ask.format(a="Tom"), ask.format(a="Tom").lower().replace("does tom", "does Tom"), prose(1, 60)]
    got = {r.doc_id: r.changed for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert got[0] and got[1] is False and 3 not in got


def test_one_number_in_two_roles_may_become_two(spark):
    ask = "A box holds {} red pens and {} blue pens for the school. How many pens does the box hold?"
    bench = spark.createDataFrame([(1, ask.format(2, 2))], "item_id bigint, text string")
    docs = documents(spark, [ask.format(3, 4), ask.format(2, 2), ask.format(5, 5)])
    assert {r.doc_id: r.changed for r in decontamination.find_leaks(docs, bench).collect()} == {0: True, 1: False, 2: True}


def test_archives_round_trip_and_mark_revisits(spark):
    pages = [(3, "u", "same é"), (1, "u\n2", "same é"), (2, None, None), (5, "x", ""), (None, "y", "same é"), (7, "z", "solo" * 50_000)]
    got = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert got[page].payload_bytes == len(raw)
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert {k: r.refers_to for k, r in got.items()} == {3: 1, 1: None, 2: None, 5: 2, None: 1, 7: None}


def test_header_filters_reach_the_archive_reader(spark, tmp_path):
    warc.register_warc(spark)
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"page {i}") for i in range(20)], "page_id bigint, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(str(tmp_path / "w"))
    rows = spark.read.format("warc").load(str(tmp_path / "w")).filter("target_uri = 'http://h/4'")
    assert "EqualTo" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [bytes(r.payload) for r in rows.collect()] == [b"page 4"]


@pytest.fixture(scope="module")
def pieces():
    return lattice.Pieces.load(language_model.vocabulary_path())


def test_lattice_sums_over_all_splits(pieces):
    logs = dict(zip(pieces.hashes.tolist(), pieces.logs.tolist()))

    def brute(word):
        text = bytes([lattice.START]) + word
        reach = [1.0] + [0.0] * len(text)
        for i in range(1, len(text) + 1):
            reach[i] = sum(reach[j] * math.exp(logs.get(lattice._hash(text[j:i]), -math.inf)) for j in range(max(0, i - pieces.longest), i))
        return math.log(reach[-1])

    words = [b"the", b"unbelievable", "größe".encode(), b"q"]
    assert lattice.word_logs(pieces, pa.array(words)) == pytest.approx([brute(w) for w in words])
    assert lattice.expected_counts(pieces, pa.array([b"the"])).sum() > 0


def test_base_scores_match_plain_counts(spark, pieces):
    texts = [prose(i, 40) for i in range(30)] + ["New WORDS here", None, ""]
    got = language_model.score_texts(documents(spark, texts), F.col("doc_id") < 25, pieces).collect()
    low = lambda t: WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    count = collections.Counter(w for t in texts[:25] for w in low(t))
    total = sum(count.values())
    for r in got:
        words = low(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words))
        assert r.score < 0


def test_long_unseen_words_keep_their_own_scores(spark, pieces):
    texts = ["one two three", "日本語" * 200, "日本語" * 400, "zq7" * 400]
    got = {r.doc_id: r.score for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") < 1, pieces).collect()}
    assert got[2] < 1.8 * got[1] < -600 and got[3] < -600 and len(set(got.values())) == 4


def test_held_out_languages_and_quality(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    spoken = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = quality_model.document_quality(docs, labels).join(labels, "doc_id").filter("held_out")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_language_and_quality_of_odd_texts(spark):
    texts = ODD + [prose(1, 50), "123 !!"]
    docs = documents(spark, texts, lang=["xx" if t else None for t in texts])
    got = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(docs)).collect()}
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[i] or "")) and 0 <= r.score <= 1 for i, r in got.items())
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    scores = [r.score for r in quality_model.document_quality(docs, none).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_licence_notices_are_found_by_family(spark):
    notices = ["Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", "All rights reserved."]
    texts = [f"{prose(i, 30)}\n{notices[i % 3]}\n{prose(50 + i, 30)}" for i in range(9)] + [prose(i, 60) for i in range(100, 130)] + [None, ""]
    got = {(r.doc_id, r.paragraph): r.family for r in licences.document_licences(documents(spark, texts)).collect()}
    assert got == {(i, 1): ("mit", "gpl", "proprietary")[i % 3] for i in range(9)}


def test_wrapped_licence_headers_are_found(spark):
    known = dict((p[:20], (f, p)) for f, p in licences.LICENCE_PARAGRAPHS)
    chosen = [known[k] for k in ("Permission is hereby", "This Source Code For", "This library is free")]
    texts = [prose(i, 30) + "\n\n" + "\n".join(f"# {line}" for line in textwrap.wrap(p, 70)) + "\n\n" + prose(50 + i, 30) for i, (_, p) in enumerate(chosen)]
    docs = documents(spark, texts + [prose(i, 60) for i in range(100, 130)])
    got = {(r.doc_id, r.family) for r in licences.document_licences(docs).collect()}
    assert got == {(i, f) for i, (f, _) in enumerate(chosen)}


def test_several_saves_into_one_folder_are_read_together(spark, tmp_path):
    warc.register_warc(spark)
    for i in range(2):
        page = spark.createDataFrame([(i, "u", f"page {i}")], "page_id bigint, url string, html string")
        warc.page_records(page).write.format("warc").mode("append").save(str(tmp_path / "w"))
    assert {bytes(r.payload) for r in spark.read.format("warc").load(str(tmp_path / "w")).collect()} == {b"page 0", b"page 1"}


@pytest.mark.parametrize("form", ["plain", "one member", "member each", "pairs"])
def test_foreign_archives_are_read_whole(tmp_path, form):
    bodies = [b"", b"a\r\n\r\nb", bytes(range(256)) * 900, b"z"]
    records = [
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (i, len(body), body)
        for i, body in enumerate(bodies)
    ]
    groups = {"one member": [records], "member each": [[r] for r in records], "pairs": [records[:2], records[2:]]}
    data = b"".join(records) if form == "plain" else b"".join(gzip.compress(b"".join(g)) for g in groups[form])
    file = pa.BufferReader(data)
    assert [r[-1] for r in warc.read_archive(file, {}, "read")] == bodies
    assert [(r[0], r[-1]) for r in warc.read_archive(file, {"record_id": {"urn:3"}}, "read")] == [("urn:3", b"z")]
    assert [r[-2] for r in warc.read_archive(file, {}, "skip")] == [len(b) for b in bodies]


def test_marks_and_digits_alone_have_no_language(spark):
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(9)], "doc_id long, text string, lang string")
    filters = language.fit_languages(docs)
    odd = spark.createDataFrame([(1, "́́́ 12"), (2, None), (3, "the mat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(odd, filters).collect()} == {1: "und", 2: "und", 3: "en"}


def test_expected_piece_use_adds_up_to_the_words_bytes(pieces):
    words = [b"delay", b"a", b"internationalisation"]
    counts = lattice.expected_counts(pieces, pa.array(words))
    sizes = {}
    for word in words:
        text = bytes([lattice.START]) + word
        for i in range(len(text)):
            for j in range(i + 1, min(len(text), i + pieces.longest) + 1):
                sizes[lattice._hash(text[i:j])] = j - i
    length = np.array([sizes.get(int(h), 0) for h in pieces.hashes])
    assert (counts * length).sum() == pytest.approx(sum(len(w) + 1 for w in words))


def test_deeply_indented_licence_headers_are_found(spark):
    family, header = next((f, p) for f, p in licences.LICENCE_PARAGRAPHS if p.startswith("This Source Code For"))
    text = "\n".join(" " * 150 + line for line in textwrap.wrap(header, 60))
    docs = documents(spark, [text] + [prose(i, 60) for i in range(100, 130)])
    assert {(r.doc_id, r.family) for r in licences.document_licences(docs).collect()} == {(0, family)}


def test_short_questions_are_found_whole(spark):
    bench = spark.createDataFrame([(1, "Who painted the old harbour?"), (2, "Why?"), (3, None), (4, "How many legs do 3 spiders have?")], "item_id long, text string")
    texts = [prose(1, 20) + ". Who painted the old harbour? " + prose(2, 20), "Who painted the harbour? Why?", "how many legs do 7 spiders have", None, ""]
    got = {(r.doc_id, r.item_id, r.changed) for r in decontamination.find_leaks(documents(spark, texts), bench).collect()}
    assert got == {(0, 1, False), (2, 4, True)}
    assert decontamination.find_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_a_long_text_is_searched_without_repeating_its_patterns(spark):
    question = "A farmer has 12 sheep and sells 5 of them at the market. How many sheep does the farmer have left after that sale?"
    docs = documents(spark, [prose(3, 20_000) + ". " + question.replace("12", "40") + " " + prose(4, 20_000)])
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.changed) for r in found] == [(0, 1, True)]
