"""Byte-level BPE by replaying merges over all distinct words of many texts at once.

An inverted index leads from each token pair to the places where it stands.
Merges are applied in rank order, each at all its places together, and only
the neighbours of what was merged are looked at again.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwell.llm.text import id_and_text, slices_by_size
from tickwell.llm.tokenizers import read_bytes

#: Contractions, words, numbers and signs, each with one space before, and white space.
GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int32).max
_SLICE_BYTES = 4 << 20
_PIECE_CHARS = 1 << 20


@dataclass(frozen=True)
class MergeTable:
    """Bytes of each id, the id of each single byte, and the pairs that merge: sorted keys and resulting ids."""

    tokens: list[bytes]
    of_byte: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges into, which is also the merge's rank."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, key), max(0, len(self.pairs) - 1))
        return np.where(self.pairs[at] == key, self.merged[at], _NEVER) if len(self.pairs) else np.full(len(key), _NEVER)


def merge_table(ranks_file: bytes) -> MergeTable:
    """Reads a rank file: a base64 token and its rank on each line."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    found = [(ranks[t[:k]] * len(tokens) + ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
    return MergeTable(tokens, np.array([ranks[bytes([b])] for b in range(256)], np.int32), pairs[:, 0].copy(), pairs[:, 1].astype(np.int32))


def replay_merges(words: list[bytes], table: MergeTable) -> list[np.ndarray]:
    """The ids of each word, merging every word's pair of lowest rank first, from the left.

    If a merge brings up a pair of a lower rank than its own while the same
    word has more places for it, order within the word matters; such words are
    encoded again one merge at a time.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    n = int(ends[-1]) if len(words) else 0
    ids = np.append(table.of_byte[np.frombuffer(b"".join(words), np.uint8)], 0).astype(np.int32)
    after, before = np.arange(1, n + 2), np.arange(-1, n)  # n stands for no neighbour
    after[ends[lengths > 0] - 1] = n
    before[(ends - lengths)[lengths > 0]] = n
    rank = np.full(n + 1, _NEVER, np.int32)  # of the pair that starts at each place
    first = np.flatnonzero(after[:n] < n)
    rank[first] = table.merges(ids[first], ids[after[first]])
    first = first[rank[first] < _NEVER]
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def add(at: np.ndarray) -> None:
        at = at[np.argsort(rank[at], kind="stable")]
        cuts = np.flatnonzero(np.diff(rank[at], prepend=-1))
        for r, some in zip(rank[at[cuts]].tolist(), np.split(at, cuts[1:]), strict=True):
            if r not in places:
                places[r] = []
                heapq.heappush(queue, r)
            places[r].append(some)

    if len(first):
        add(first)
    unsure: list[np.ndarray] = []
    while queue:
        r = heapq.heappop(queue)
        found = places.pop(r)
        at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
        at = at[rank[at] == r]
        if not len(at):
            continue
        chained = np.flatnonzero(after[at[:-1]] == at[1:]) + 1  # as in "aaa": each second one is taken by the one before
        if len(chained):
            run = np.arange(len(at))
            run[chained] = 0
            at = at[(np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0]
        gone = after[at]
        next_, last = after[gone], before[at]
        ids[at] = r
        after[at] = next_
        before[next_] = at
        rank[gone] = _NEVER
        ids[gone] = -1
        next_ = after[at]
        rank[at] = np.where(next_ < n, table.merges(np.full(len(at), r), ids[next_]), _NEVER)
        last = last[last < n]
        rank[last] = table.merges(ids[last], ids[after[last]])
        touched = np.concatenate([at, last])
        touched = touched[(rank[touched] < _NEVER) & (ids[touched] >= 0)]
        if len(touched):
            lower = touched[rank[touched] <= r]
            if len(lower):
                unsure.append(lower)
            add(np.unique(touched))
    alive = ids[:n] >= 0
    out = np.split(ids[:n][alive], np.concatenate([[0], np.cumsum(alive)])[ends[:-1]]) if len(words) else []
    for word in np.unique(np.searchsorted(ends, np.concatenate(unsure), side="right")) if unsure else []:
        out[word] = _one_by_one(words[word], table)
    return out


def _one_by_one(word: bytes, table: MergeTable) -> np.ndarray:
    ids = table.of_byte[np.frombuffer(word, np.uint8)]
    while len(ids) > 1:
        found = table.merges(ids[:-1], ids[1:])
        at = int(found.argmin())
        if found[at] == _NEVER:
            break
        ids = np.concatenate([ids[:at], [found[at]], ids[at + 2 :]])
    return ids


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces, cut where a lone space stands before a word: no match crosses such a place."""
    start = 0
    while len(text) - start > _PIECE_CHARS:
        at = text.find(" ", start + _PIECE_CHARS)
        while at > 0 and (text[at - 1].isspace() or text[at + 1 : at + 2].isspace() or at + 1 == len(text)):
            at = text.find(" ", at + 1)
        if at < 0:
            break
        yield text[start:at]
        start = at
    yield text[start:]


class _Codes(dict):
    """Numbers new words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def encode_and_decode(docs: DataFrame, ranks: str, pattern: str = GPT2_PATTERN, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Encodes every whole text by a rank file and decodes the ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), a row for each
    row; with ``with_ids`` also the ``ids``. Null texts count as empty. Other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        table, matches = merge_table(shared.value), regex.compile(pattern).findall
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            codes, found = _Codes(), []
            for text in pc.fill_null(part.column("text"), "").to_pylist():
                found.append([np.fromiter(map(codes.__getitem__, matches(piece)), np.int32) for piece in _pieces(text)])
            words = replay_merges([w.encode() for w in codes], table)
            sizes = np.array([len(w) for w in words], np.int64)
            decimal = [",".join(map(str, w.tolist())).encode() for w in words]
            decoded = [b"".join([table.tokens[i] for i in w.tolist()]) for w in words]
            columns: list[list] = [[], [], [], []]
            for of_text in found:
                numbers, content, first = hashlib.sha256(), hashlib.sha256(), True
                for some in (x.tolist() for x in of_text if len(x)):
                    numbers.update((b"" if first else b",") + b",".join([decimal[c] for c in some]))
                    content.update(b"".join([decoded[c] for c in some]))
                    first = False
                values = (int(sum(sizes[x].sum() for x in of_text)), numbers.hexdigest(), content.hexdigest())
                for column, value in zip(columns, values, strict=False):
                    column.append(value)
                if with_ids:
                    columns[3].append(np.concatenate([np.zeros(0, np.int32), *(words[c] for x in of_text for c in x.tolist())]))
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)][: 4 if with_ids else 3]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names[: len(arrays) + 1])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return id_and_text(docs, id_col, text_col).mapInArrow(encode, schema + ", ids array<int>" * with_ids)
