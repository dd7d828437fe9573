"""Text operators against brute force, whole-text libraries, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tickwell.llm.byte_bpe import GPT2_PATTERN, encode_and_decode
from tickwell.llm.components import components
from tickwell.llm.language import identify_languages, train_language_model
from tickwell.llm.mixing import cycled_schedules, mixed_documents, plan_mix
from tickwell.llm.perfect_hash import build_perfect_hash
from tickwell.llm.quality import score_quality, train_quality_model
from tickwell.llm.repeated_passages import remove_repeated_passages
from tickwell.llm.similar_texts import similar_groups
from tickwell.llm.suffix_sort import sort_suffixes
from tickwell.llm.token_counts import count_tokens
from tickwell.llm.token_shards import read_token_shards, write_token_shards
from tickwell.llm.tokenizers import batch_encoder, hugging_tokenizer, read_bytes, tokenizer_file
from tickwell.sources.tables import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, n int, score string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    syllables = ["an", "the", "or", "ti", "on", "ré", "ß", "漢", "wh", "st"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (5, 40, 120, 300, 900)]
    near = [re.sub(r"^\S+", "changed", base[3]), base[3] + " more", " ".join(base[2].split()[3:]), base[4].upper()]
    odd = [None, "", "   ", "one", "One", "two words", "a\tb\nc", "x" * 700, "ab " * 300, "İ ǅ Å. 'S don't <|endoftext|> \x00 \x1c", "\n\n  x", "é é", "12 345, 6!?"]
    return [*base, *near, *odd, base[1], base[1], base[2] + "\n" + base[1], "pre " + base[3][50:900]]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3, text, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], i, "other") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def unkeyed(spark, rows):
    """Null and repeated ids, and rows that are there twice."""
    return spark.createDataFrame([(None, *rows[3][1:]), rows[4], rows[4], (rows[4][0], *rows[3][1:]), (None, *rows[9][1:])], SCHEMA)


def shingles(text: str | None, words: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))) if found else frozenset()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_similar_groups_match_brute_force(docs, rows, words, percent):
    sets = {r[0]: shingles(r[1], words) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, one in sets.items():
            for b, other in sets.items():
                if one and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def without_repeats(rows: list[tuple], depth: int = 100) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - depth + 1):
            if data[p : p + depth] in seen:
                gone[p : p + depth] = [True] * depth
            seen.add(data[p : p + depth])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(left).hexdigest())
    return out


def test_repeated_passages_match_brute_force(docs, rows):
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert found == without_repeats(rows)


def test_equal_rows_count_as_one_document(spark, docs, rows):
    first = min(r[0] for r in rows if r[1] and len(r[1]) > 100)
    unkeyed = docs.where(f"doc_id >= {first}").replace(first, None, "doc_id")
    found = [tuple(r) for r in remove_repeated_passages(unkeyed.union(unkeyed.repartition(2))).collect()]
    wanted = without_repeats([r for r in rows if r[0] >= first])
    assert sorted(found, key=str) == sorted([(None if i == first else i, *w) for i, w in wanted.items()] * 2, key=str)


def test_suffixes_are_sorted_like_strings():
    data = np.random.default_rng(3).integers(97, 99, 1500).astype(np.uint8)
    data[700:1000], data[1200:1400] = data[100:400], 97
    starts = np.arange(1400)
    order, same = sort_suffixes(data, starts, 100)
    strings = [data[i : i + 100].tobytes() for i in starts]
    assert order.tolist() == sorted(starts.tolist(), key=lambda i: (strings[i], i))
    assert same.tolist() == [False, *(strings[a] == strings[b] for a, b in zip(order[:-1], order[1:], strict=True))]


@pytest.mark.parametrize(("name", "chunk"), [("word_bpe_49k.json", 200), ("byte_bpe_50k.json", 200), ("piece_bpe_32k.model", 200), ("word_bpe_49k.json", 1 << 16)])
def test_token_counts_match_whole_texts(docs, rows, name, chunk):
    path = tokenizer_file(name)
    if name.endswith(".model"):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda text: len(library.encode(text))
    else:
        library = hugging_tokenizer(read_bytes(path))
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, path, chunk=chunk, overlap=40).collect()}
    assert found == {r[0]: (len((r[1] or "").encode()), count(r[1] or "")) for r in rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_shards_give_back_every_document(spark, docs, rows, name):
    folder = new_workspace(spark, "shards")
    manifest = write_token_shards(docs, folder, tokenizer_file(name), end_id=1, shards=3)
    keys = docs.select("doc_id").union(spark.createDataFrame([(-5,), (10_001,), (None,)], "doc_id long"))
    found = {r["doc_id"]: (r["start"], r["ids"] and bytes(r["ids"])) for r in read_token_shards(keys, folder, manifest).collect()}
    library, start, wanted = hugging_tokenizer(read_bytes(tokenizer_file(name))), 0, {-5: (None, None), 10_001: (None, None), None: (None, None)}
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        wanted[doc_id] = (start, np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert found == wanted


def test_letters_that_end_in_a_mark_stay_with_their_signs():
    library = hugging_tokenizer(read_bytes(tokenizer_file("word_bpe_49k.json")))
    texts = ["ALİ, geldi.", "\u0921\u093c, \u095c, \u0915\u095c. ab,", "é, naïve! İ", "coin, coins."]
    ids, bounds = batch_encoder(library)(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_perfect_hash_is_minimal(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n).astype(np.uint64)
    index = build_perfect_hash(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(n))
    assert (index.slots(keys + np.uint64(1)) == -1).all()


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_byte_bpe_matches_the_library_and_decodes(docs, rows, name):
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_bytes(tokenizer_file(name)).splitlines())}
    library = tiktoken.Encoding("test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in encode_and_decode(docs, tokenizer_file(name), with_ids=True).collect():
        text = dict((x[0], x[1]) for x in rows)[r["doc_id"]] or ""
        ids = library.encode_ordinary(text)
        assert r["ids"] == ids and r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (1 + i % 9), None, ["a", "b", "c", None][min(3, i % 7)], i, None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs, cycled_schedules(docs)).collect()
    size = {r[0]: 1 + r[0] % 9 for r in rows}
    source = {r[0]: r[3] for r in rows}
    total = {s: sum(n for i, n in size.items() if source[i] == s) for s in ("a", "b", "c", None)}
    target, left, open_ = {}, float(sum(total.values())), {"a": 5, "b": 2, "c": 1, None: 5}
    while over := [s for s, w in open_.items() if left * w / sum(open_.values()) > 3 * total[s]]:
        for s in over:
            target[s] = 3.0 * total[s]
        left -= sum(target[s] for s in over)
        open_ = {s: w for s, w in open_.items() if s not in over}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    taken = dict.fromkeys(total, 0)
    for r in plan:
        assert r["size"] == size[r["doc_id"]] and r["taken"] <= 3 * r["size"]
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 9 for s in total)
    assert {tuple(r)[:5] for r in plan} == {tuple(r)[:5] for r in plan_mix(docs.repartition(5), cycled_schedules(docs)).collect()}
    mixed = mixed_documents(docs, plan_mix(docs, cycled_schedules(docs), row_col="doc_id"), row_col="doc_id")
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in plan)


def test_models_learn_and_score_held_out_rows(spark):
    rng = random.Random(1)
    words = {"en": ["the", "when", "thing", "other"], "de": ["der", "schön", "nicht", "über"]}
    rows = []
    for i in range(600):
        lang = ["en", "de"][i % 2]
        text = " ".join(rng.choices(words[lang], k=30)) if i % 3 else " ".join(rng.choices(words[lang], k=1) * 30)
        rows.append((i, text, lang, None, int(i % 3 > 0), None))
    train, held = spark.createDataFrame(rows[:450], SCHEMA), spark.createDataFrame([*rows[450:], (None, None, "en", None, 1, None), (7000, "123 !", "en", None, 1, None)], SCHEMA)
    found = identify_languages(held, train_language_model(train)).collect()
    assert all(r["lang_pred"] == (r["lang"] if any(map(str.isalpha, r["text"] or "")) else "und") and 0 <= r["score"] <= 1 for r in found)
    scored = score_quality(held, train_quality_model(train, train.select("doc_id", "n"), label_col="n")).collect()
    assert len(scored) == 152 and all((r["score"] >= 0.5) == bool(r["n"]) for r in scored if r["text"] and r["doc_id"] != 7000)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


def all_operators(table) -> dict:
    ranks, words = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")
    return {
        "similar": similar_groups(table),
        "repeats": remove_repeated_passages(table, with_text=True),
        "counts": count_tokens(table, words),
        "bpe": encode_and_decode(table, ranks),
        "mix": plan_mix(table, cycled_schedules(table)),
        "language": identify_languages(table, train_language_model(table)),
        "quality": score_quality(table, train_quality_model(table, table.select("doc_id", "n"), label_col="n")),
    }


def test_empty_tables_give_empty_results(spark, empty):
    assert {name: found.count() for name, found in all_operators(empty).items()} == dict.fromkeys(all_operators(empty), 0)
    folder = new_workspace(spark, "no-shards")
    manifest = write_token_shards(empty, folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_shards(empty, folder, manifest).count() == 0


def test_null_and_repeated_ids_keep_their_rows(unkeyed):
    counts = {name: found.count() for name, found in all_operators(unkeyed).items()}
    assert counts == dict.fromkeys(counts, 5)


def test_crc_of_stored_ids(spark):
    from pyspark.sql import functions as F

    value = np.array([5, 1], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(value),)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(value)
