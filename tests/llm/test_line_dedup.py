"""Repeated lines against comparing every line with all before it."""

from __future__ import annotations

import random

from duka.llm.line_dedup import drop_repeated_lines, find_repeated_lines


def _close(a: list[str], b: list[str]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def _repeated(docs: list[tuple], min_words: int) -> set[tuple]:
    lines = [(k, i, line.split(" ")) for k, text in sorted((d for d in docs if d[1] is not None), key=lambda d: d[0]) for i, line in enumerate(text.split("\n"))]
    found = set()
    for at, (k, i, words) in enumerate(lines):
        if "".join(words).strip():
            long = len(words) >= min_words
            first = next((x for x in lines[:at] if x[2] == words or long and len(x[2]) >= min_words and _close(x[2], words)), None)
            if first:
                found.add((k, i, *first[:2]))
    return found


def _documents(seed: int) -> list[tuple[int, str | None]]:
    """Made-up documents whose lines were copied and edited, among them very long and very common ones."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    pool = [r.choices(words, k=r.choice([2, 7, 8, 9, 10, 16, 17, 18, 24, 25, 26, 40])) for _ in range(40)] + [r.choices(words, k=700)]
    docs = []
    for key in range(-3, 60):
        lines = [["common"] * 9] if key % 3 else []
        for _ in range(r.randint(1, 6)):
            line = [*r.choice(pool)]
            for _ in range(r.choice([0, 0, 1, 1, 2])):
                place = r.randrange(len(line))
                line[place : place + r.randint(0, 1)] = r.choice([[], ["new"], [r.choice(words)]])
                line = line or ["x"]
            lines.append(line)
        docs.append((key, "\n".join(map(" ".join, lines))))
    return [*docs, (100, None), (101, ""), (102, "\n\n"), (103, "a  b c  d e f g h i"), (104, "a  b c  d e f g h j")]


def test_repeated_lines_match_comparing_all(spark):
    for seed, min_words in ((1, 8), (2, 3)):
        docs = _documents(seed)
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
        got = {tuple(r)[:4] for r in find_repeated_lines(df, min_words=min_words).collect()}
        assert got == _repeated(docs, min_words)


def test_documents_lose_repeated_lines_only(spark):
    same, near = "one two three four five six seven eight", "one two three four 5 six seven eight"
    docs = [(1, f"{same}\nshort"), (2, f"kept\n{near}\nshort\n\nend"), (3, same), (4, None), (5, ""), (None, f"{same}\nlast"), (None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "7 as line_no", "'x' as h")
    got = drop_repeated_lines(df)
    assert got.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=repr) == sorted(
        [(1, f"{same}\nshort"), (2, "kept\n\nend"), (4, None), (5, ""), (None, "last"), (None, None)], key=repr
    )


def test_copies_with_short_lines_leave_nothing_behind(spark):
    long = "one two three four five six seven eight nine"
    text = f"Title\n\n{long}\nBy someone.\n \nAll rights reserved.\r\n\r\n"
    df = spark.createDataFrame([(1, text), (2, text), (3, f"Title\n{text}"), (4, "Title\nanother text")], "doc_id long, text string")
    assert sorted(map(tuple, drop_repeated_lines(df).collect())) == [(1, text), (4, "another text")]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_repeated_lines(none).count() == 0
    assert drop_repeated_lines(none).count() == 0
