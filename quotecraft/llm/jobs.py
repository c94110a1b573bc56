"""Corpus jobs over a folder of tables; each returns one small row per document, page or conversation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.llm.chat import format_conversations, read_conversations
from quotecraft.llm.decontamination import contained_items
from quotecraft.llm.langid import fit, identify
from quotecraft.llm.line_cleaning import clean_lines
from quotecraft.llm.neardup import near_duplicates
from quotecraft.llm.packing import pack
from quotecraft.llm.passages import remove_repeats
from quotecraft.llm.perplexity import rate_quality
from quotecraft.llm.pii import find_pii, span_list
from quotecraft.llm.ranking import rank_documents
from quotecraft.llm.storage import corpus_table, stored
from quotecraft.llm.vector_codes import encode_vectors
from quotecraft.llm.vectors import near_vectors
from quotecraft.llm.warc import read_archives, write_archives
from quotecraft.sources.tables import new_run_dir


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the four basic kinds, a digest of their spans, and all spans."""
    basic = ("email", "ip", "card", "phone")
    found = find_pii(corpus_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("pii", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in basic],
        F.sha2(span_list(F.filter("pii", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        span_list(F.col("pii")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, each with a checksum of its ids."""
    pieces = pack(corpus_table(spark, root, "documents"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents, told by their id, is kept from training."""
    docs = corpus_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and learned text, as read back from its token ids."""
    read = read_conversations(format_conversations(rows))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return read.select("conv_id", F.col("n_turns").cast("long"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest id."""
    return near_duplicates(corpus_table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return contained_items(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC files and list what the archives hold, as read back from them."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(corpus_table(spark, root, "pages"), path)
    records = read_archives(spark.read.format("binaryFile").load(path), payloads=False)
    page = lambda urn: F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return records.where("record_type != 'quarantined'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How unlike trusted text each document reads, and its toxic words; those labelled good and not toxic are trusted."""
    labels = corpus_table(spark, root, "labels")
    return rate_quality(corpus_table(spark, root, "documents"), labels.where("quality = 1 and toxic = 0"),
                        labels.where("toxic = 1"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding; the smallest id of a component is kept."""
    found = near_vectors(corpus_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones hold, as sizes and a digest."""
    left = remove_repeats(corpus_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"), best=10)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept after cleaning its lines."""
    told = clean_lines(corpus_table(spark, root, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
    return told.select("doc_id", *[f"cleaning.{c}" for c in counts])


def coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every embedding, the error of its whole label, and a digest of the codebooks."""
    codes, books = encode_vectors(corpus_table(spark, root, "embeddings"))
    codes = stored(codes.select("vec_id", "label", "code", "error"), "codes")
    per_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
