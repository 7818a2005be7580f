"""Word statistics against plain Python, and removal of lines that a host repeats."""

from __future__ import annotations

import random
import re

import pytest

from tillstar.llm.line_quality import judge_lines, without_frequent_lines

SCHEMA = "doc_id long, text string, source string, kept string"
WORD = r"[^\x20\x09-\x0D]+"


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


@pytest.fixture(scope="module")
def judged(spark):
    rng = random.Random(5)
    # Texts made up for the test: random letters, blanks of all kinds and symbols.
    texts = [None, "", " ", "\n\n", "a", "a b c", "a b c a b c", " a\tb\x0bc d\n", "é é é é é",
             "x " * 3000, "one two three four " * 40]
    texts += ["".join(rng.choice(["a", "b", "é", "ß", " ", " ", "\n", "\t", "#", "|"])
                      for _ in range(rng.randrange(400))) for _ in range(60)]
    footer = "All rights reserved by this made-up site"
    prose = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(60)]
    rows = [(i, t, None if i % 7 == 0 else "a", None) for i, t in enumerate(texts)]
    rows += [(1000 + i, f"{p}\n{footer}", "b", "x") for i, p in enumerate(prose)]
    rows += [(2000 + i, f"{prose[0]}\nNo. {i}", "c", "x") for i in range(25)]
    out = judge_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r[0]: r[1] for r in rows}, {r.doc_id: r for r in out}


def test_statistics_match_plain_python(judged):
    texts, out = judged
    assert out.keys() == texts.keys()
    for i, t in texts.items():
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == expected(t), repr(t)


def test_repeated_lines_go_and_depleted_documents_are_rejected(judged):
    _, out = judged
    assert all(out[1000 + i].kept and out[1000 + i].n_removed_lines == 1 for i in range(60))
    assert not any(out[2000 + i].kept or out[2000 + i].base_failed for i in range(25))


def test_repeated_and_missing_ids_are_judged_row_by_row(spark):
    # The footer holds a third of each text; counted once for every copy of a row it would deplete them.
    footer = " ".join(f"f{i}" for i in range(35))
    ids = [7, 7, 7, None, None, None, *range(10, 34)]
    rows = [(i, " ".join(f"w{i or k}x{n}" for n in range(60)) + "\n" + footer, "a", None)
            for k, i in enumerate(ids)]
    out = judge_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 30
    assert {(r.n_removed_lines, r.kept) for r in out} == {(1, True)}


def test_frequent_lines_leave_the_texts(spark):
    prose = [" ".join(f"w{i}x{n}" for n in range(60)) for i in range(30)]
    rows = [(i % 28 or None, f"Home  | NEWS\n\n{p}\n  home | news \nend {i}", "a", "x") for i, p in enumerate(prose)]
    rows += [(50, f"{prose[0]}\nHome | News", "b", None), (51, "Home | News", "a", None), (52, None, "a", None)]
    out = without_frequent_lines(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "source", "kept"]
    expected = [(i % 28 or None, f"\n{p}\nend {i}", "a", "x") for i, p in enumerate(prose)]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([*expected, rows[30]], key=str)


def test_long_texts_have_no_false_repeats(spark):
    # Made-up words: the hashes of the first two windows differ only in their sign or lowest 18 bits.
    text = " ".join(["w7142143 p q", "w10405749 p q", *(f"x{i}" for i in range(131_072))])
    out = judge_lines(spark.createDataFrame([(1, text, None, None)], SCHEMA)).collect()
    assert [(r.n_words, r.n_repeat_words) for r in out] == [(131_078, 0)]


def test_empty_table(spark):
    assert judge_lines(spark.createDataFrame([], SCHEMA)).collect() == []
