"""Rearranging, resampling and removing repeats, against plain Python (all texts are made up)."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import fill_in_middle, importance, repeats

ODD = [None, "", " ", "a", "<P> is a marker", "é\n\né\r\né", "日本 語 𝔘𝔫𝔦 abc", "x" * 70_000, "Tab\tand\x0bvt " * 3000, "$1 \\E {2}"]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "To", "mi", "ré", "su", "no", "9", "日"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def draws(text, seed):
    digest = hashlib.sha256(text.encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def cut_and_joined(i, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = draws(f"1:{i}", 1)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 20:
        return len(units), "spm", f"<S>{s}<P>{p}<M>{m}", len(p), len(m)
    return len(units), "psm", f"<P>{p}<S>{s}<M>{m}", len(p), len(m)


def test_rearranged_texts_match_plain_python_and_can_be_restored(spark):
    texts = ODD + [prose(i, 5 * i) for i in range(80)] + [prose(1, 3000), "(" * 5000]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in fill_in_middle.rearranged_documents(docs).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, text in enumerate(texts):
        n, form, output, before, middle = cut_and_joined(i, text)
        r = got[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) == (n, form, before, middle, sha(output), sha(text or ""))
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_rearranging_keeps_other_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 1), (3, None, 2)], "doc_id bigint, text string, n int")
    out = fill_in_middle.rearrange(docs)
    assert out.columns == ["doc_id", "text", "n", "n_", "form", "output"]
    assert sorted((r.n, r.n_) for r in out.collect()) == [(1, 3), (1, 3), (2, 0)]
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def test_span_checksums_equal_the_usual_crc32():
    data = np.frombuffer(random.Random(5).randbytes(30_000), np.uint8)
    r = random.Random(6)
    cuts = sorted(r.sample(range(20_000), 400)) + [29_999]
    starts, ends = np.array(cuts[:-1]), np.array(cuts[1:])
    assert importance.crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def resampled(texts, target, longest):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    s, t = (collections.Counter(f for text in part for f in features(text)) for part in (texts, target))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda f: math.floor(1000 * math.log((t[f] + 1) * (n_s + 10_000) / ((s[f] + 1) * (n_t + 10_000))))
    out = []
    for i, text in enumerate(texts):
        weight = sum(map(gain, features(text)))
        u = (draws(f"2024:{i}", 0)[0] + 0.5) / 4294967296
        out.append([i, len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    enough = sorted((-r[3], r[0]) for r in out if len(words(texts[r[0]])) >= 20)
    for k, (_, i) in enumerate(enough[: len(enough) * 10 // 100]):
        out[i][4] = k + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_plain_python(spark, longest):
    texts = ODD + [prose(i, 3 * i) for i in range(70)] + [prose(3, 40)] * 5
    target = [prose(1000, 400), prose(3, 40), None]
    got = importance.resample(documents(spark, texts), documents(spark, target), longest=longest)
    assert sorted(got.select("doc_id", "n_features", "weight", "score", "rank").collect()) == resampled(texts, target, longest)


def test_resampling_takes_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, [prose(1, 50), None])
    assert importance.resample(none, some).count() == 0
    assert [r.rank for r in importance.resample(some, none, percent=100).orderBy("doc_id").collect()] == [1, None]


def unrepeated(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((k, len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("merged", [repeats.MERGED, 2])
def test_repeated_passages_go_and_nothing_else(spark, merged):
    r = random.Random(9)
    shared = [prose(100 + i, 40) for i in range(4)]
    texts = [None, "", "short", "short", "é" * 700, "ab" * 400, "x" * 199, "x" * 199, "y" * 200, "y" * 200, prose(77, 60)] + [prose(77, 60)] * 2
    for i in range(60):
        part = r.choice(shared)
        a, b = sorted(r.sample(range(len(part)), 2))
        texts.append(prose(i, r.randint(0, 60)) + part[a:b] + prose(500 + i, r.randint(0, 60)) + r.choice(["", part[: b // 2], r.choice(shared)]))
    out = repeats.remove_repeats(documents(spark, texts), merged=merged)
    got = sorted(tuple(x) for x in out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect())
    assert got == unrepeated(texts, 200)


def test_removing_repeats_takes_empty_tables_and_repeated_keys(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
    one, two = prose(1, 90), prose(2, 90)
    docs = spark.createDataFrame([(None, one, 1), (None, two, 2), (None, two[30:], 3), (7, None, 4)], "doc_id bigint, text string, place int")
    assert sorted(r.n_removed == r.n_bytes for r in repeats.remove_repeats(docs).collect()) == [False, False, True, True]
