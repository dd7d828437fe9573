"""Importance resampling against a plain version over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tickwell.llm import importance
from tickwell.llm.importance import SEPARATORS, drawn_documents, resample, word_run_buckets

SCHEMA = "doc_id long, text string, rank int, score string"


def runs(text: str | None) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(f.encode()) % 10_000 for f in found]


def plain(docs: list[tuple], target: list[str | None], percent: int, least_words: int) -> list[tuple]:
    s, t = Counter(b for _, text, *_ in docs for b in runs(text)[1]), Counter(b for text in target for b in runs(text)[1])
    in_s, in_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    rows = []
    for doc_id, text, *_ in docs:
        words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * in_s / ((s[b] + 1) * in_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(buckets), weight, score, words >= least_words))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    ranks = {id(r): i for i, r in enumerate(order[: len(order) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["price", "Coin", "naïve", "x1", "été", "the", "of", "ПРИВЕТ", "a"]
    made = [(i, rng.choice([" ", ", ", "\x00"]).join(rng.choices(words, k=rng.randrange(60))), 1, "x") for i in range(300)]
    odd = [(400, None, 1, "x"), (401, "", 1, "x"), (402, " .,; ", 1, "x"), (None, "coin " * 30, 1, "x"), (5, "the price of a coin " * 5, 1, "x"), (403, "of " * 20_000, 1, "x")]
    return made + odd + made[20:23]


@pytest.mark.parametrize("percent", [5, 60])
def test_matches_plain_version(spark, texts, percent):
    target = ["The price of a coin", None, "", "x1 x1 x1"]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain(texts, target, percent, 20)


def test_very_long_texts_in_pieces(monkeypatch):
    splitter = Split(Regex(SEPARATORS), "removed")
    text = "ab  cde é,f " * 50 + "g" * 90 + " h i"
    whole = word_run_buckets(text, splitter)
    for size in (1, 7, 64):
        monkeypatch.setattr(importance, "_PIECE", size)
        words, buckets = word_run_buckets(text, splitter)
        assert words == whole[0] == runs(text)[0]
        assert sorted(buckets.tolist()) == sorted(whole[1].tolist()) == sorted(runs(text)[1])


def test_without_documents_or_draws(spark):
    none = spark.createDataFrame([], SCHEMA)
    target = spark.createDataFrame([("a b",)], "text string")
    assert resample(none, target).count() == 0
    few = spark.createDataFrame([(1, "one two", 1, "x")], SCHEMA)
    assert [r["rank"] for r in resample(few, target.limit(0)).collect()] == [None]


def test_drawn_documents_keep_their_columns(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    draw = resample(docs, docs.limit(3))
    kept = drawn_documents(docs, draw)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in draw.where("rank is not null").collect()}
