"""From raw documents to encoded training data, in stages.

Each stage takes the documents that the one before kept and returns what it
keeps; the last returns the encoded documents. Run it with
``run(spark, data_dir)``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.byte_bpe import encode_and_decode
from tickwell.llm.language import UNDETERMINED, identify_languages, train_language_model
from tickwell.llm.mixing import cycled_schedules, mixed_documents, plan_mix
from tickwell.llm.repeated_passages import remove_repeated_passages
from tickwell.llm.rows import numbered
from tickwell.llm.similar_texts import similar_groups
from tickwell.llm.tokenizers import tokenizer_file
from tickwell.sources.tables import new_workspace, overwrite_table, read_table, stored_once

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Below this probability of its likeliest language, a text counts as being in none.
LEAST_CERTAINTY = 0.5
#: Up to so many row numbers are sent to all tasks (a few megabytes); more are joined by a shuffle.
MOST_SENT_IDS = 200_000


def in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents whose text is in one of the languages of the corpus, and notes it in ``lang``.

    If no document names its language, there is none to learn, and every text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, lang_col="__lang", score_col="__sure")
    found = found.where((F.col("__lang") != UNDETERMINED) & (F.col("__sure") >= LEAST_CERTAINTY))
    return found.withColumn("lang", F.col("__lang")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies (five-word shingles, 80 % alike).

    Every row is a document of its own, whatever its id. The first has the
    smallest id; a missing id comes before all others.
    """
    rows = numbered(docs, "__row")
    groups = similar_groups(rows, id_col="__row").select(F.col("doc_id").alias("__row"), "component_id")
    members = stored_once(groups.join(rows.select("__row", "doc_id"), "__row"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "__row"))["__row"].alias("first"))
    others = stored_once(members.join(first, "component_id").where("__row <> first").select("__row"), "near-copies")
    if others.count() <= MOST_SENT_IDS:
        others = F.broadcast(others)
    return rows.join(others, "__row", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes that occur earlier; documents with nothing left go."""
    kept = remove_repeated_passages(docs, with_text=True).where("text <> ''").select("row.*", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as their source's weight asks for, in the order of the curriculum.

    Every row is a document of its own, whatever its id. One without a
    word costs nothing and comes along where its turn lies before the source's target.
    """
    rows = numbered(docs, "__row")
    return mixed_documents(rows, plan_mix(rows, cycled_schedules(docs), row_col="__row"), row_col="__row").drop("__row")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every row's text (null: none), with digests of them and of the decoded text."""
    return encode_and_decode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("language", in_a_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mix", in_training_order),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, writing what each keeps to the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = overwrite_table(stage(spark, docs, data_dir), os.path.join(folder, str(number)))
    return docs
