"""Jobs over the text tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``.

Each takes ``(spark, data_dir)``, reads whole tables and returns a row for each
document, or for each neighbour found. ``tokenizer_dir`` defaults to the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.byte_bpe import encode_and_decode
from tickwell.llm.centroids import cluster_vectors
from tickwell.llm.importance import resample
from tickwell.llm.language import identify_languages, train_language_model
from tickwell.llm.learned_partitions import approximate_nearest
from tickwell.llm.mixing import cycled_schedules, plan_mix
from tickwell.llm.quality import score_quality, train_quality_model
from tickwell.llm.repeated_passages import remove_repeated_passages
from tickwell.llm.samples import fold_of
from tickwell.llm.similar_texts import similar_groups
from tickwell.llm.spherical_caps import near_vectors
from tickwell.llm.token_counts import count_tokens
from tickwell.llm.token_shards import read_token_shards, write_token_shards
from tickwell.llm.tokenizers import tokenizer_file
from tickwell.llm.vectors import usable_vectors
from tickwell.llm.voronoi import exact_nearest
from tickwell.sources.tables import new_workspace, read_table

#: Longer documents do not fit into one training sequence.
SEQUENCE_TOKENS = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(fold_of() != 0))
    scored = identify_languages(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold_of() == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold_of() != 0).select("doc_id", "quality")
    model = train_quality_model(docs, labels)
    scored = score_quality(docs, model)
    return scored.select("doc_id", (fold_of() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth one, through learned partitions."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), zero_too=False)
    return approximate_nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def nearest_quantized_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly the 5 best of every fiftieth vector, with components in steps of 1/256."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    found = exact_nearest(vectors, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", F.col("score").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of sources weighing 5, 2 and 1 takes of each document, in training order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = plan_mix(docs, cycled_schedules(docs))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by 90 % equal three-word shingles, with the first document of their group."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token shards, then looks each one up in them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = new_workspace(spark, "token-shards")
    manifest = write_token_shards(docs, folder, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    stored = read_token_shards(docs.select("doc_id"), folder, manifest)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again, as digests."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors linked by a cosine of 0.9 or more, with the first vector of their group."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector of 64 components with its cluster among 8, after 10 rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
