"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A huge text is cut into chunks that overlap. Where the encodings of two
neighbours agree on the whole text they share, they are spliced at the start
of a word in its middle: what follows white space is encoded alike whatever
stands before it. Where they disagree, or share no word start, the overlap is
doubled, up to encoding both chunks as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickwell.llm.text import id_and_text, slices_by_size
from tickwell.llm.tokenizers import hugging_tokenizer, read_bytes

Encode = Callable[[str], tuple[np.ndarray, np.ndarray]]
_SLICE_BYTES = 1 << 20


def _library(kind: str, definition: bytes) -> tuple[Callable[[list[str]], list[int]], Encode]:
    """Counts of a list of texts, and the ids and start characters of one text."""
    if kind == "model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=definition)

        def with_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
            found = model.encode(text, return_type="offset_mapping")
            return np.array(found["ids"], np.int64), np.array([a for a, _ in found["offsets"]], np.int64)

        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], with_starts
    tokenizer = hugging_tokenizer(definition)

    def with_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([a for a, _ in found.offsets], np.int64)

    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], with_starts


def _word_starts(text: str, starts: np.ndarray, low: int, high: int) -> np.ndarray:
    """Token starts within ``low:high`` at which a word begins after white space.

    A token's start may count the white space before its word or not.
    """
    found = np.unique(starts[(starts > low) & (starts < high)])
    return np.array([p for p in found.tolist() if text[p - 1].isspace() != text[p].isspace() and not text[p - 1 : p + 2].isspace()], np.int64)


def count_in_chunks(text: str, encode: Encode, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoding about ``chunk`` characters at a time."""
    total, begin, spliced = 0, 0, 0  # all tokens that start before `spliced` are counted
    end = min(len(text), chunk)
    ids, starts = encode(text[begin:end])
    starts = starts + begin
    while end < len(text):
        shared, at = overlap, None
        while at is None and end - shared > spliced:
            after_end = min(len(text), end + chunk)
            next_ids, next_starts = encode(text[end - shared : after_end])
            next_starts = next_starts + end - shared
            common = np.intersect1d(_word_starts(text, starts, end - shared, end), _word_starts(text, next_starts, end - shared, end))
            if len(common) > 2:
                low, high = common[0], common[-1]
                one, other = (i[(s >= low) & (s < high)] for i, s in ((ids, starts), (next_ids, next_starts)))
                if np.array_equal(one, other):
                    at = common[len(common) // 2]
            shared *= 2
        if at is None:  # no agreement anywhere: encode what is not counted yet as one piece
            end = min(len(text), end + max(chunk, end - begin))
            ids, starts = encode(text[begin:end])
            starts = starts + begin
            continue
        total += int(((starts >= spliced) & (starts < at)).sum())
        spliced, begin, end, ids, starts = int(at), int(next_starts[0]) if len(next_starts) else end, after_end, next_ids, next_starts
    return total + int((starts >= spliced).sum())


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = 1 << 16, overlap: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is a file of the tokenizers library (.json) or of
    sentencepiece (.model). Null texts count as empty; repeated rows and null
    ids give a row each. Other columns are not read.
    """
    kind = tokenizer.rpartition(".")[2]
    shared = docs.sparkSession.sparkContext.broadcast(read_bytes(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of, with_starts = _library(kind, shared.value)
        for part in slices_by_size(batches, "text", _SLICE_BYTES):
            texts = pc.fill_null(part.column("text"), "")
            strings = texts.to_pylist()
            n_tokens = np.zeros(len(strings), np.int64)
            short = [i for i, text in enumerate(strings) if len(text) <= 2 * chunk]
            n_tokens[short] = counts_of([strings[i] for i in short])
            for i, text in enumerate(strings):
                if len(text) > 2 * chunk:
                    n_tokens[i] = count_in_chunks(text, with_starts, chunk, overlap)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
