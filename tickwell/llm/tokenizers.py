"""Tokenizer files as small values that travel to tasks, and encoding by distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickwell.llm.text import words_of


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def hugging_tokenizer(definition: bytes):
    """A tokenizer of the tokenizers library that neither cuts nor pads, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer) -> bool:
    """True if white space only parts words, so each word has the same ids in any text."""
    splitter = tokenizer.pre_tokenizer
    if splitter is None or tokenizer.post_processor is not None:
        return False
    return [span for _, span in splitter.pre_tokenize_str("ab cd  ef\ngh")] == [(0, 2), (3, 5), (7, 9), (10, 12)]


def batch_encoder(tokenizer, words_per_call: int = 50_000) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids and the n + 1 offsets that part them.

    If the tokenizer drops white space, each distinct word of the texts is
    encoded once, many words to a call; else each text is encoded whole.
    """

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)]
        return np.fromiter((i for ids in found for i in ids), np.uint32), np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int64)

    def sizes_by_offset(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        begins = np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)])
        found = tokenizer.encode(" ".join(words.to_pylist()), add_special_tokens=False)
        starts = np.fromiter((x for x, _ in found.offsets), np.int64, len(found.ids))
        return np.array(found.ids, np.uint32), np.diff(np.searchsorted(starts, begins))

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_piece = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        ends_piece[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def sizes_by_suffix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For words of letters only, each of which ends in the suffix once; faster than offsets."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words.to_pylist())], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(ends_piece[ids]) + 1
        if len(ends) != len(words):  # some letter is written as several signs
            return sizes_by_offset(words)
        return ids, np.diff(ends, prepend=0)

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ignores_case = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(capitals) == capitals.lower()

    def stays_letters(words: pa.Array) -> pa.Array:
        """Whether the normalised words still have letters only; signs after a combining mark belong to it."""
        if tokenizer.normalizer is None:
            return pa.repeat(True, len(words))
        foreign = pc.invert(pc.string_is_ascii(words))
        normal = [tokenizer.normalizer.normalize_str(w) for w in words.filter(foreign).to_pylist()]
        return pc.replace_with_mask(pa.repeat(True, len(words)), foreign, pc.match_substring_regex(pa.array(normal, pa.string()), r"^\p{L}+$"))

    def parts(codes: np.ndarray, bounds: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, int]:
        """Parts signs from the letters before them, so there are fewer distinct words; those of letters come first."""
        plain = pc.match_substring_regex(vocabulary, r"^\p{L}+[.,;:!?]*$")
        letters = pc.utf8_rtrim(vocabulary, ".,;:!?")
        plain = pc.and_(plain, stays_letters(letters))
        heads = pc.if_else(plain, pc.ascii_lower(letters) if ignores_case else letters, vocabulary)
        tails = pc.if_else(plain, pc.replace_substring_regex(vocabulary, r"^\p{L}+", ""), "")
        encoded = pa.concat_arrays([heads, tails]).dictionary_encode()
        pair = encoded.indices.to_numpy(zero_copy_only=False).reshape(2, -1).T[codes]
        kept = np.ones(pair.shape, bool)
        kept[:, 1] = (pc.binary_length(tails).to_numpy(zero_copy_only=False) > 0)[codes]
        is_word = pc.match_substring_regex(encoded.dictionary, r"^\p{L}+$").to_numpy(zero_copy_only=False)
        order = np.argsort(~is_word, kind="stable")
        bounds = np.concatenate([[0], np.cumsum(kept.sum(axis=1))])[bounds]
        return np.argsort(order)[pair[kept]], bounds, encoded.dictionary.take(pa.array(order)), int(is_word.sum())

    def by_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, bounds, vocabulary = words_of(texts, lower=False)
        n_words = 0
        if suffix:
            codes, bounds, vocabulary, n_words = parts(codes, bounds, vocabulary)
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for first, last, encode in ((0, n_words, sizes_by_suffix), (n_words, len(vocabulary), sizes_by_offset)):
            for at in range(first, last, words_per_call):
                found = encode(vocabulary.slice(at, min(words_per_call, last - at)))
                ids.append(found[0])
                sizes.append(found[1])
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[codes] - (ends - lengths), lengths)
        return ids[where], np.concatenate([[0], ends])[bounds]

    return by_words if drops_white_space(tokenizer) else whole
