"""Benchmark items of all lengths against a comparison of every window with every item."""

import random

import pytest

from tidecast.llm import decontamination


def most_equal(text, item):
    """Most equal words in a window of both; words beyond either end differ."""
    w = min(len(item), 13)
    best = 0
    for shift in range(-len(item), len(text)):
        same = [0 <= shift + k < len(text) and text[shift + k] == x for k, x in enumerate(item)]
        same = [False] * w + same + [False] * w
        best = max(best, *(sum(same[k:k + w]) for k in range(len(same) - w)))
    return best


@pytest.mark.parametrize("pairs", [1 << 16, 7])
def test_items_of_all_lengths_are_found_with_a_fifth_of_their_words_changed(spark, monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    rng = random.Random(7)
    items = {n: [rng.choice("abcdefg") + str(rng.randrange(3)) for _ in range(n)] for n in range(5, 41)}
    texts = [[rng.choice("abcdefg") + str(rng.randrange(3)) for _ in range(50)] for _ in range(40)]
    for n, item in items.items():
        for _ in range(3):
            changed = list(item)
            for k in rng.sample(range(n), max(1, n // 6)):
                changed[k] = "Other"
            text = rng.choice(texts)
            at = rng.randrange(len(text))
            text[at:at] = changed
    docs = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id long, text string")
    want = {}
    for i, text in enumerate(texts):
        for n, item in items.items():
            same = most_equal([w.lower() for w in text], item)
            if 5 * same >= 4 * min(n, 13):
                want[i, n] = same
    got = {(r.doc_id, r.item_id): r.matched_words for r in decontamination.overlaps(docs, bench).collect()}
    assert got == want and {n for _, n in got} >= set(range(5, 30))
    kept = {r.doc_id for r in decontamination.without_overlaps(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {i for i, _ in want}


def test_items_of_a_few_words_count_as_whole_lines_or_texts(spark):
    bench = spark.createDataFrame([(None, "Who ruled?"), (2, "yes"), (3, " "), (4, "one two\nthree")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(0, "He asked: who ruled? Then"), (1, "Quiz\n  WHO  ruled? \nyes, him"), (2, "yes"), (3, ""), (4, "One\n two three"), (5, None)],
        "doc_id long, text string",
    )
    got = sorted((r.doc_id, r.item_id, r.matched_words) for r in decontamination.overlaps(docs, bench).collect())
    assert got == [(1, None, 2), (2, 2, 1), (4, 4, 3)]
    assert decontamination.overlaps(docs.limit(0), bench).count() == decontamination.overlaps(docs, bench.limit(0)).count() == 0
