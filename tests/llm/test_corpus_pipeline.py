"""Stages of the corpus pipeline on null and repeated ids. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from corpus_pipeline import encoded, in_a_language, in_training_order, one_of_each_group, run, without_repeats
from tickwell.llm.mixing import cycled_schedules, plan_mix
from tickwell.llm.rows import numbered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(5)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, source, len(text)) for i, text, source in rows], SCHEMA).repartition(3)


def found(docs):
    return sorted(((r["doc_id"], r["text"], r["source"], r["n_chars"]) for r in docs.collect()), key=str)


def wanted(rows):
    return sorted(((i, text, source, len(text)) for i, text, source in rows), key=str)


def test_repeats_are_cut_from_each_row(spark, texts):
    a, b, c, d, _ = texts
    rows = [(None, a, "x"), (None, b, "y"), (4, c, "x"), (4, d, "y"), (5, "new " + a, "z")]
    assert found(without_repeats(spark, table(spark, rows), "")) == wanted([*rows[:4], (5, "new ", "z")])


def test_near_copies_are_judged_by_row(spark, texts):
    a, b, c, d, e = texts
    rows = [(1, a, "x"), (2, a + " more", "x"), (2, b, "y"), (3, c, "x"), (3, c, "x"), (None, d, "x"), (None, d, "x"), (None, e, "y"), (9, e, "z")]
    left = [(1, a, "x"), (2, b, "y"), (3, c, "x"), (None, d, "x"), (None, e, "y")]
    assert found(one_of_each_group(spark, table(spark, rows), "")) == wanted(left)


def test_texts_stay_where_no_language_is_known(spark, texts):
    rows = [(1, texts[0], "x"), (2, "漢", "x"), (3, "12 !", "x"), (4, "", "x")]
    assert found(in_a_language(spark, table(spark, rows), "")) == wanted(rows[:2])


def test_row_numbers_stay_the_same(spark, texts):
    rows = numbered(table(spark, [(1, t, "x") for t in texts * 4]), "row")
    first = {r["row"]: r["text"] for r in rows.collect()}
    assert len(first) == 20 and first == {r["row"]: r["text"] for r in rows.repartition(2).collect()}


def test_mix_takes_each_row_by_its_own_line(spark, texts):
    rows = [(None if i % 5 else 7, " ".join(["word"] * (i + 1)), "xyz"[i % 3]) for i in range(40)] + [(1, None, "x"), (2, "", None)]
    docs = table_with_nulls(spark, rows)
    planned = sum(r["taken"] for r in plan_mix(docs, cycled_schedules(docs)).collect())
    mixed = in_training_order(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == planned > 0


def test_encoding_keeps_every_row(spark, texts):
    rows = [(None, texts[0], "x"), (3, texts[1], "x"), (3, texts[1], "x"), (4, None, "x"), (5, "", "x")]
    got = sorted(r["decoded_sha256"] for r in encoded(spark, table_with_nulls(spark, rows), "").collect())
    assert got == sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text, _ in rows)


@pytest.mark.parametrize("size", [0, 12])
def test_all_stages_in_turn(spark, texts, tmp_path, size):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(30)), "xy"[i % 2]) for i in range(size)]
    table(spark, rows + rows[:3]).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    ids = {r["doc_id"] for r in run(spark, str(tmp_path)).collect()}
    assert ids <= set(range(size)) and bool(ids) == bool(size)


def table_with_nulls(spark, rows):
    return spark.createDataFrame([(i, text, None, source, len(text or "")) for i, text, source in rows], SCHEMA).repartition(3)
