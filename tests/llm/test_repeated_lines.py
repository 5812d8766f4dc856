"""Repeated lines against a plain version, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from nightaudit.llm.repeated_lines import remove_repeated_lines


def plain(docs: dict[int, str]) -> dict[int, str]:
    """Every window of three lines that an earlier one equals goes, up to the next word."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id]
        lines = [m.span() for m in re.finditer(r"[^\n]+", text) if m.group().split()]
        keys = [tuple(text[a:b].lower().split()) for a, b in lines]
        gone = [False] * len(lines)
        for k in range(len(lines) - 2):
            window = tuple(keys[k:k + 3])
            if window in seen:
                gone[k:k + 3] = [True] * 3
            seen.add(window)
        first_word = [a + re.search(r"\S", text[a:b]).start() for a, b in lines] + [len(text)]
        kept, at = [], 0
        for k, drop in enumerate(gone):
            if drop:
                kept.append(text[at:first_word[k]])
                at = first_word[k + 1]
        out[doc_id] = "".join([*kept, text[at:]])
    return out


def test_short_lines_match_a_plain_version(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices(["Alpha", "beta", "été", "字字"], k=rng.randrange(1, 5))) for _ in range(12)]
    docs = {k: rng.choice(["\n", " \n\n "]).join(rng.choices([*lines, "", f"own {k}"], k=rng.randrange(0, 25))) for k in range(80)}
    rows = spark.createDataFrame([(k, t, "x") for k, t in docs.items()], "doc_id long, text string, places string").repartition(5)
    got = {r.doc_id: r.text for r in remove_repeated_lines(rows).collect()}
    assert got == plain(docs) and got != docs


def test_texts_under_one_id_and_clashing_columns(spark):
    """Two texts of one document id are told apart; columns keep their values whatever they are called."""
    shared = "\n".join(f"line {k} of a notice that many pages carry" for k in range(8))
    names = ["_id", "_places", "id", "of", "row", "version"]
    rows = [(1, shared), (1, "short\n" + shared), (2, None), (None, shared), (3, ""), (4, "x\n" + shared + "\ny"), (4, "x\n" + shared + "\ny")]
    docs = spark.createDataFrame([(*r, *names) for r in rows], "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    got = remove_repeated_lines(docs)
    assert got.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in got.collect()), key=str)
    assert all(tuple(r)[2:] == tuple(names) for r in got.collect())
    assert [f for f in found if f[0] != 1] == sorted([(2, None), (3, ""), (4, "x\ny"), (4, "x\ny"), (None, shared)], key=str)
    assert sum(len(text) > 100 for doc_id, text in found if doc_id == 1) == 1


def test_a_very_long_text(spark):
    rng = random.Random(4)
    text = "\n".join(" ".join(rng.choices(["one", "two", "three", "four"], k=9)) + f" {k}" for k in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, "start\n" + text)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: text, 2: "start\n"}
