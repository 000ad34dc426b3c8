"""The corpus jobs over a folder of tables: each applies one operation to a whole table."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import (alignment, copies, credentials, languages, mixing, near_vectors, ngram_model, packing, prefix_tree, quality,
                      similar_texts, token_store, web_archives)
from kiln.llm.common import documents, in_fold, written
from kiln.llm.tokens import tokenizer_file
from kiln.session import fresh_dir
from kiln.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by profiles learned from the three folds not held out."""
    docs = documents(spark, root)
    profiles = languages.fit_profiles(docs.where(~in_fold("doc_id", 4, 2)))
    return languages.identify(docs, profiles).withColumn("held_out", in_fold("doc_id", 4, 2))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with widely copied example values told apart."""
    return credentials.find_secrets(documents(spark, root))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which document of equal text stays."""
    return copies.exact_copies(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fold."""
    docs, labels = documents(spark, root), read_table(spark, root, "labels")
    model = quality.fit_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return (quality.score_quality(docs, model)
            .withColumn("held_out", in_fold("doc_id", 5, 0))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to a binary store, and check them as read back."""
    store = token_store.write_store(documents(spark, root), tokenizer_file())
    return token_store.with_checksum(token_store.read_store(spark, store))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack(documents(spark, root), tokenizer_file())


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under an n-gram model of the folds not held out."""
    docs = documents(spark, root)
    model = ngram_model.fit_ngrams(docs.where(~in_fold("doc_id", 7, 2)))
    return ngram_model.score_texts(docs, model).withColumn("held_out", in_fold("doc_id", 7, 2))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar_texts.similar_groups(documents(spark, root), size=4, percent=85)


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to draw so that sources, languages and topics meet softened shares of tokens."""
    measured = written(mixing.measure(documents(spark, root)), "mix-measures")
    return mixing.draw(measured, mixing.fit_mix(measured, rate=mixing.RATE))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return near_vectors.near_duplicates(read_table(spark, root, "embeddings"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives that hold every payload once, and list the records as read back."""
    path, prefix = fresh_dir(spark, "web-archives"), "urn:page:"
    pages = web_archives.page_records(read_table(spark, root, "pages"), prefix)
    now = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    web_archives.write_archives(web_archives.resolve_revisits(pages, "page_id"), path, now)

    def page(record: str) -> Column:
        return F.replace(record, F.lit(prefix)).try_cast("bigint")

    return web_archives.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document, with a digest of all groups."""
    files = tokenizer_file(name="byte_bpe_50k.json"), tokenizer_file(name="piece_bpe_32k.model")
    aligned = alignment.align_texts(documents(spark, root), *files).select(
        "doc_id", "n_a", "n_b", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links")
    aligned = written(aligned, "aligned-tokens")
    rated = alignment.rate_links(aligned, alignment.link_counts(aligned), alignment.piece_count(files[1]))
    return rated.withColumn("n_groups", F.col("n_links"))


def conversation_tree(spark: SparkSession, root: str) -> DataFrame:
    """The prefix tree of all conversations, once each begins with up to five turns of its hundred's first one."""
    said = read_table(spark, root, "conversations").where("conv_id is not null")
    turn = F.struct("turn", prefix_tree.turn_key("role", "text").alias("key"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    own = written(said.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("own")), "conversations")
    opening = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("first"), F.slice("own", 1, 5).alias("opening"))
    taken = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(6)).cast("int")
    begun = F.slice(F.coalesce("opening", F.array().cast(own.schema["own"].dataType)), F.lit(1), taken)
    rest = F.slice("own", taken + 1, F.greatest(F.size("own"), F.lit(0)))
    turns = F.transform(F.concat(begun, rest), lambda t: F.struct(t["key"].alias("key"), t["chars"].alias("chars")))
    rebuilt = own.join(opening, own["conv_id"] - own["conv_id"] % 100 == opening["first"], "left").select("conv_id", turns.alias("turns"))
    return prefix_tree.prefix_tree(rebuilt)
