"""Corpus operators against brute force on small tables made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash

from tidecast.llm import (
    decontamination,
    language_model,
    mixing,
    quality,
    repeated_lines,
    repeated_passages,
    simhash,
    token_count,
    token_files,
    vector_search,
)

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "or", "ilt", "ümo")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    long = prose(rng, 120)
    texts = [None, "", " \n\t ", "one", "Two words", long, long, long + " end", "x " + long, "a" * 900, "Ab! " * 300]
    texts += [prose(rng, n) for n in (1, 2, 3, 50, 400, 3000)]
    texts += ["\n".join([long[:90], "short", long[:90], "short", prose(rng, 9)]), "it's <|endoftext|> é 12"]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)] + [(5, long, "s2", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_link_all_close_fingerprints(docs, rows):
    got = {(r[0], r[1]): r[2] for r in simhash.near_duplicates(docs).collect()}
    marks = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        grams = [b" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {(i, f"{m:016x}"): group[i] for i, m in marks.items()}


def test_one_of_each_keeps_other_texts_without_an_id_or_under_the_same_one(spark):
    rng = random.Random(9)
    a, b, c, d, e = (prose(rng, 80) for _ in range(5))
    data = [(None, a), (None, b), (None, b), (None, c), (4, c), (7, d), (7, e), (7, e), (9, e), (8, None), (None, "")]
    frame = spark.createDataFrame([(i, t, "s", "clash") for i, t in data], "doc_id long, text string, source string, text_hash string")
    got = simhash.one_of_each(frame)
    assert got.columns == frame.columns
    assert sorted((tuple(r)[:2] for r in got.collect()), key=str) == sorted([(None, a), (None, b), (4, c), (7, d), (7, e), (8, None)], key=str)


def test_shards_over_the_limit_lose_no_link(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 1 << 62, 40)
    marks = np.unique(np.concatenate([centre, *(centre ^ (1 << rng.integers(0, 40, 40)) for _ in range(6))]))
    frame = spark.createDataFrame([(int(m),) for m in marks], "fingerprint long")
    edges = simhash.near_links(frame, limit=3).collect()
    label = {int(m): int(m) for m in marks}

    def top(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in edges:
        assert (a ^ b).bit_count() <= 64
        label[max(top(a), top(b))] = min(top(a), top(b))
    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 3:
                assert top(a) == top(b)


def test_token_counts_and_ids_match_the_library(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want = sorted((i, len((t or "").encode()), len(full.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    assert sorted(tuple(r)[:3] for r in token_count.token_counts(docs, vocabulary("byte_bpe_50k.json")).collect()) == want
    words = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    token_files.write_tokens(docs, str(tmp_path / "t"), vocabulary("word_bpe_49k.json"))
    got = sorted(tuple(r) for r in token_files.token_checksums(token_files.read_tokens(spark, str(tmp_path / "t"))).collect())
    start = 0
    for (i, text), r in zip(sorted((i, t or "") for i, t, *_ in rows), got):
        ids = words.encode(text, add_special_tokens=False).ids + [1]
        assert r == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_chunk_maps_compose_in_any_order():
    counter = token_count.TokenCounter(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    a, b, c = (counter.chunk_map(x) for x in ("  on the", "n go", "  away now"))
    assert counter.compose(counter.compose(a, b), c) == counter.compose(a, counter.compose(b, c))


@pytest.mark.parametrize("limit", [20_000, 1])
def test_cut_repeats_matches_a_count_of_all_passages(docs, rows, monkeypatch, limit):
    monkeypatch.setattr(repeated_passages, "TASK_CONTEXTS", limit)
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen = {}
    for t in texts:
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    want = []
    for (i, *_), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        want.append((i, len(t), sum(gone), runs, hashlib.sha256(bytes(x for x, g in zip(t, gone) if not g)).digest()))
    got = [(*r[:4], hashlib.sha256(r[4]).digest()) for r in repeated_passages.cut_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_repeated_lines_keep_the_first_copy(spark):
    data = [(1, "a\nb\nc"), (2, "x\na\nb\nc\ny"), (3, "a\nz"), (4, None), (5, "L" * 70), (6, "q\n" + "L" * 70)]
    got = {r[0]: tuple(r)[1:] for r in repeated_lines.without_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {
        1: ("a\nb\nc", 3, 0, 0), 2: ("x\ny", 5, 3, 1), 3: ("z", 2, 1, 1), 4: (None, 0, 0, 0), 5: ("L" * 70, 1, 0, 0), 6: ("q", 2, 1, 1),
    }


def test_later_copies_of_short_lines_go_and_blank_lines_only_with_others(spark):
    rng = random.Random(8)
    data = [(i, "\n".join(rng.choice(["", " ", "a", "b", "c d", f"own {i}"]) for _ in range(rng.randrange(1, 9)))) for i in range(40)]
    seen, want = set(), {}
    for i, text in data:
        lines = text.split("\n")
        gone = [False] * len(lines)
        for k in range(len(lines)):
            for n in range(1, len(lines) - k + 1):
                run = tuple(lines[k:k + n])
                if n == 1 and not run[0].strip():
                    continue
                if run in seen:
                    gone[k:k + n] = [True] * n
                seen.add(run)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = ("\n".join(x for x, g in zip(lines, gone) if not g), len(lines), sum(gone), runs)
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_mixture_reaches_its_targets(spark, docs):
    data = [(i, "w " * (1 + i % 5), "abcd"[min(3, i % 7)]) for i in range(3000)]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    rows = mixing.mixture(frame).toPandas()
    per = rows.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(per["taken"] - per["target"]) < 0.02 * per["target"]).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert abs(rows.groupby("source_size")["target"].first().sum() - rows["size"].sum()) < 1e-6
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_mixture_reaches_its_targets_without_ids(spark):
    data = [(None, f"w{i} " * (1 + i % 5), "abcd"[min(3, i % 7)]) for i in range(3000)]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    per = mixing.mixture(frame).toPandas().groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert (abs(per["taken"] - per["target"]) < 0.02 * per["target"]).all()
    mixed = mixing.mix(frame).toPandas()
    words = mixed["text"].str.split().str.len().groupby(mixed["source"]).sum()
    assert sorted(words) == sorted(per["taken"])


def test_language_model_base_score_and_passes(docs, rows):
    blocks = language_model.count_pairs(docs)
    got = language_model.score_texts(docs, blocks).toPandas().sort_values(["doc_id", "score"]).reset_index(drop=True)
    parts = language_model.score_texts(docs, blocks, broadcast_bytes=2000).toPandas().sort_values(["doc_id", "score"]).reset_index(drop=True)
    tokens = [(i, (t or "").encode().lower().split() + [None]) for i, t, *_ in rows]
    count = {}
    for _, ws in tokens:
        for w in ws:
            count[w] = count.get(w, 0) + 1
    n = sum(count.values())
    want = sorted((i, sum(np.log10((count[w] + 0.1) / (n + 0.1 * (len(count) + 1))) for w in ws)) for i, ws in tokens)
    assert np.allclose(sorted(got["base_score"]), sorted(s for _, s in want))
    assert np.allclose(got["base_score"], parts["base_score"]) and (got["n_known"] == parts["n_known"]).all()
    assert (got["train_tokens"] == n).all() and (got["score"] < 0).all()


def test_top_products_are_exact(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(400, 8)).round(1).astype("float32")
    data = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(900, None), (950, [1.0, float("nan")]), (1000, [None])]
    got = vector_search.top_products(spark.createDataFrame(data, "vec_id long, embedding array<float>"), "vec_id % 50 = 0")
    whole = np.floor(256 * v.astype(float)).astype(int)
    want = []
    for q in range(0, 400, 50):
        s = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(400), -s)) if i != q][:5]
        want += [(q, k + 1, int(i), int(s[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want


def test_benchmark_overlaps_allow_two_changed_words(spark):
    rng = random.Random(2)
    item, other = [rng.choice(WORDS) + str(k) for k in range(13)], prose(rng, 40)
    data = [(0, other), (1, None)]
    for a in range(13):
        for b in range(a + 1, 13):
            changed = [w if k not in (a, b) else "changed" for k, w in enumerate(item)]
            data.append((len(data), f"{other} {' '.join(changed).replace('b', 'B')} {other}"))
    docs = spark.createDataFrame(data, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    assert sorted(tuple(r)[:2] for r in decontamination.overlaps(docs, bench).collect()) == [(i, 7) for i in range(2, len(data))]
    assert sorted(r[0] for r in decontamination.without_overlaps(docs, bench).collect()) == [0, 1]


def test_quality_scores_tell_held_out_texts(spark):
    rng = random.Random(4)
    data = [(i, prose(rng, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, 60).split()), int(i % 3 > 0)) for i in range(900)]
    frame = spark.createDataFrame(data, "doc_id long, text string, label int")
    model = quality.train(frame, frame.where("doc_id < 700").select("doc_id", "label"))
    right = [(r[1] >= 0.3) == (r[0] % 3 > 0) for r in quality.scores(frame.where("doc_id >= 700"), model).collect()]
    assert np.mean(right) > 0.97
    alone = quality.train(frame, frame.limit(0).select("doc_id", "label"))
    assert {r[1] for r in quality.scores(frame, alone).collect()} == {0.5}
