"""Vector codes, phrases and WARC archives against brute force on small tables made up for the tests."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tidecast.llm import phrases, vector_codes, warc

VECTORS = "vec_id long, embedding array<float>, label double, codes string"


def plain_codes(whole, parts, entries, rounds):
    """Every part compared with every entry."""
    x = whole.reshape(len(whole), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(codes[:, p]):
                    books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return codes, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries", [5, 64])
def test_codes_are_those_of_comparing_everything(spark, entries):
    rng = np.random.default_rng(entries)
    v = np.concatenate([rng.normal(size=(300, 12)).round(2), np.full((40, 12), 0.5), rng.normal(size=(60, 12)) * 9]).astype("float32")
    data = [(i, [float(x) for x in r], None if i % 3 else float(i % 2), "clash") for i, r in enumerate(v)]
    odd = [(900, None, 1.0, ""), (901, [1.0, float("nan")] * 6, 1.0, ""), (902, [None] * 12, 1.0, ""), (903, [float("inf")] * 12, 1.0, "")]
    rows, books = vector_codes.encode(spark.createDataFrame(data + odd, VECTORS).repartition(5), parts=4, entries=entries, rounds=3)
    codes, error, want = plain_codes(np.floor(256 * v.astype(float)).astype(np.int64), 4, entries, 3)
    assert (books == want).all()
    assert sorted((r.vec_id, tuple(r.codes), r.error) for r in rows.collect()) == [(i, tuple(c), e) for i, (c, e) in enumerate(zip(codes, error))]


def test_codes_of_short_huge_repeated_and_no_vectors(spark):
    data = [(1, [1e30, -1e30], None, ""), (1, [1e30, -1e30], None, ""), (2, [0.5], 1.0, ""), (None, [0.0, 0.0], 1.0, ""), (3, [], 2.0, "")]
    rows, books = vector_codes.encode(spark.createDataFrame(data, VECTORS), parts=2, entries=3)
    assert sorted(r.error for r in rows.collect()) == [0] * 5 and books.shape == (2, 3, 1)
    rows, books = vector_codes.encode(spark.createDataFrame(data[:0], VECTORS))
    assert rows.count() == 0 and books.size == 0


def plain_phrases(data, least, top):
    """All phrases counted in dictionaries."""
    count, total = {}, Counter()
    for text, lang in data:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else "\n" if c in ".,;:!?\n\v\f\r" else c for c in text or "")
        for piece in lower.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            total[lang] += len(words)
            for n in range(1, 5):
                for k in range(len(words) - n + 1):
                    key = lang, tuple(words[k:k + n])
                    count[key] = count.get(key, 0) + 1
    found = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    gone = set()
    for (lang, words), a in found.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                if 100 * a >= 80 * found[lang, words[k:k + n]]:
                    gone.add((lang, words[k:k + n]))
    rows = {}
    for (lang, words), a in found.items():
        if (lang, words) not in gone:
            cuts = [(count[lang, words[:k]], count[lang, words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for lang, some in rows.items() for k, (s, a, p, l, r) in enumerate(sorted(some)[:top])
    )


@pytest.mark.parametrize("limit", [2_000_000, 50])
def test_phrases_are_those_of_counting_everything(spark, monkeypatch, limit):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", limit)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 20 * limit)
    rng = random.Random(limit)
    words = ["New", "york", "city", "of", "the", "é", "ÉT", "a b", "x\x1fy"]
    data = [(None, "en"), ("", None), (" \t\n.", "en"), ("on and " * 3000, "de")]
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(rng.randrange(60)))
        data.append((text, [None, "en", "de", "fr"][i % 4]))
    docs = spark.createDataFrame([(t, g, 1) for t, g in data], "text string, lang string, words int").repartition(3)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, least=20, top=25).collect())
    assert got == plain_phrases(data, 20, 25)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_packed_phrases_can_be_read_back():
    rng = np.random.default_rng(2)
    for bits in (1, 9, 17, 31):
        for n in (2, 3, 4):
            ids = [rng.integers(0, 1 << bits, 500).astype(np.uint64) for _ in range(n)]
            packing = phrases.Packing(n, bits)
            high, low, counts = phrases.counted(*packing.permuted(ids))
            held = phrases.write_filter(high, low, counts, packing.high_bits)
            high, low, counts = phrases.read_filter(0, packing.high_bits, *held)
            got = {tuple(map(int, k)): int(c) for *k, c in zip(*packing.ids(high, low), counts)}
            assert got == Counter(tuple(map(int, k)) for k in zip(*ids))


def test_archives_hold_every_page_once(spark, tmp_path):
    long = "<p>ü</p>\r\n\r\n" * 200_000
    data = [(5, "http://a/\r\nx", "same"), (3, None, "same"), (9, "u", None), (8, "u", ""), (7, "u", long), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (None, "u", "same")]
    pages = spark.createDataFrame([(*r, "clash") for r in data], "page_id long, url string, html string, same string").repartition(2)
    warc.write_archives(pages, str(tmp_path / "in"))
    index = warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    for r in index.collect():  # each member alone is one whole record
        with open(tmp_path / "out" / r.file, "rb") as f:
            f.seek(r.offset)
            record = gzip.decompress(f.read(r.length))
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: " + r.record_type.encode()) and record.endswith(b"\r\n\r\n")
    got = {r.page_id: r for r in warc.read_records(index, str(tmp_path / "out")).collect()}
    first = {5: 3, None: 3, 9: 8}
    for i, _, html in data:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first[i]) if i in first else ("response", None))
        assert got[i].payload == (None if i in first else payload)


def test_small_payloads_need_not_refer_to_others(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    rows = warc.with_first_copies(pages, least_bytes=3).select("page_id", "refers_to").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, None), (2, None), (3, None), (4, 3)]
    warc.write_archives(pages.limit(0), str(tmp_path / "in"))
    assert warc.read_records(warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "out")), str(tmp_path / "out")).count() == 0
