"""Corpus jobs: each takes the session and the folder of the tables.

They apply one operator to its whole table with settings for production and
reduce spans and texts to columns that are easy to compare and store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm import pii, secret_scan
from hrlake.llm.chat import format_chats, learned_text, read_chat
from hrlake.llm.decontaminate import contained_items
from hrlake.llm.exact_dedup import exact_duplicates
from hrlake.llm.language_id import language_predictor, train_language_model
from hrlake.llm.main_text import main_text
from hrlake.llm.ngram_lm import score_texts
from hrlake.llm.packing import pack_documents
from hrlake.llm.phrases import collocations
from hrlake.llm.similar_sets import similar_documents
from hrlake.llm.text import present
from hrlake.llm.token_count import token_counter

CONTEXT_TOKENS = 4096


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each row, from 0, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what the formatted text says when read back."""
    chats = format_chats(turns).withColumn("said", read_chat(F.col("formatted")))
    spoken = F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = learned_text(F.col("segments"))
    return chats.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        _sha256(F.array_join(spoken, "")).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        _sha256(learned).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "first_fault",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that saw four fifths of them."""
    docs = _documents(spark, folder)
    held_out = _fold("doc_id", 5) == 0
    predict = language_predictor(train_language_model(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted")
    )


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the ``plain`` spans, and all ``spans`` as text."""

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, kinds),
        _sha256(written(F.col("plain"))).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, keys and random strings in every document."""
    found = _documents(spark, folder).select("doc_id", secret_scan.secret_spans("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.FORMATS))
    return _span_columns(found.withColumn("plain", plain), secret_scan.FORMATS)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses, IP addresses, cards and phone numbers in every document."""
    found = _documents(spark, folder).select("doc_id", pii.personal_data_spans("text").alias("spans"))
    return _span_columns(found.withColumn("plain", F.filter("spans", lambda s: ~s["disguised"])), pii.KINDS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document with 90 % of its three-word shingles in common."""
    return similar_documents(_documents(spark, folder), percent=90, words=3)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    count = token_counter(_tokenizer("piece_bpe_32k.model"))
    counted = _documents(spark, folder).select(
        "doc_id", F.octet_length(present("text")).cast("long").alias("n_bytes"), count("text").alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by models that saw six sevenths of them."""
    held_out = _fold("doc_id", 7) == 2
    scores = score_texts(_documents(spark, folder), train=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies, and the newest of each group, which stays."""
    return exact_duplicates(_documents(spark, folder), keep="largest")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return pack_documents(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return contained_items(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_documents(spark, folder))
