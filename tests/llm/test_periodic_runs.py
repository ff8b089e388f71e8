import random

import pytest

from ctrforge.llm.periodic_runs import collapse, find_runs, periodic_runs


def runs_by_definition(words):
    """Every maximal stretch that repeats with its smallest period, found by trying all periods."""
    size, found = len(words), []
    for q in range(1, size // 4 + 1):
        start = 0
        while start + q < size:
            end = start
            while end + q < size and words[end] == words[end + q]:
                end += 1
            run = words[start:end + q]
            smallest = not any(run[p:] == run[:-p] for p in range(1, q))
            if end > start and len(run) >= max(6, 4 * q) and smallest:
                found.append((start, len(run), q))
            start = max(end, start) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_runs_match_their_definition(letters):
    draw = random.Random(letters)
    some = 0
    for _ in range(300):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(0, 50))]
            for _ in range(draw.randint(0, 2)):
                at, period = draw.randint(0, len(words)), draw.randint(1, 7)
                words[at:at] = words[at:at + period] * draw.randint(2, 7)
            texts.append(words)
        found = find_runs(texts)
        assert found == [runs_by_definition(words) for words in texts]
        some += sum(map(len, found))
    assert some


def test_long_repetitive_texts_take_few_steps():
    almost = ([b"a"] * 1000 + [b"b"]) * 300
    runs = find_runs([almost, [b"x"] * 200_000])
    assert runs[1] == [(0, 200_000, 1)]
    assert len(runs[0]) == 301 and (0, len(almost), 1001) in runs[0]


def test_collapse_keeps_the_first_period():
    assert collapse([b"a", *[b"b", b"c"] * 4, b"d"], [(1, 8, 2)]) == b"a b c d"
    assert collapse([], []) == b""


def test_odd_rows(spark):
    rows = [(1, "x y " * 6, "extra"), (1, "x y " * 6, "extra"), (None, "\u00a0a\tb\n", None), (3, None, None), (4, "", None),
            (5, "word " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.id or 0, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()))
    assert found == [(0, [], "\u00a0a b"), (1, [(0, 12, 2)], "x y"), (1, [(0, 12, 2)], "x y"), (3, [], ""), (4, [], ""),
                     (5, [(0, 100_000, 1)], "word")]
    assert periodic_runs(docs.limit(0)).count() == 0
