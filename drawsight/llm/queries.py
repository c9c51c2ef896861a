"""Each operator with its production settings, over a folder that holds tables as ``<name>.parquet``.

Bulky outputs such as texts and token ids are reported by their checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawsight.llm import (
    language_id,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    sentence_pieces,
    simhash,
    token_files,
    vector_join,
)
from drawsight.llm.sampling import held_out
from drawsight.llm.texts import read
from drawsight.llm.tokenizer import Tokenizer, resolve_vocabulary_path
from drawsight.workspace import new_scratch_path, materialize_as_parquet

END_ID = 2
LANGUAGE_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """The pieces of sequences of 4,096 word-BPE tokens, with their ``ids`` and the checksum of those."""
    pieces = packing.pack_documents(
        documents, Tokenizer(resolve_vocabulary_path("word_bpe_49k.json"), END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as byte-BPE token files, and report each document's place and checksum as read back."""
    folder = new_scratch_path(spark, "tokens")
    token_files.write(
        read(spark, data_dir),
        folder,
        Tokenizer(resolve_vocabulary_path("byte_bpe_50k.json"), END_ID),
    )
    return token_files.read(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements and failed rules, with the verdicts of the minimal and the standard policy."""
    entries = materialize_as_parquet(
        quality_rules.evaluate_rules(read(spark, data_dir)), "quality-ledger"
    )
    base_failed = ~quality_rules.MINIMAL.keeps(F.col("failures"))
    measurements = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    judged = quality_rules.apply_policy(entries)
    return judged.select(
        "doc_id",
        *measurements,
        base_failed.alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of others at a cosine of 0.95 or more, and the group that such links put it in."""
    return vector_join.near_duplicates(read(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_with_checksums(read(spark, data_dir)).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in 200 bytes that occur twice in the corpus, and a digest of the rest."""
    return repeats.remove_repeated_spans(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash of four-word shingles, and its group at four differing bits or fewer."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return simhash.find_near_duplicates(read(spark, data_dir)).withColumn(
        "fingerprint", digits
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade from toxic (0) to good (2), its chance of being good, and whether it is kept."""
    documents = read(spark, data_dir)
    model = quality_classifier.fit(
        documents, quality_classifier.grades_from_flags(read(spark, data_dir, "labels"))
    )
    kept = quality_classifier.is_selected(F.col("tail_probability")).alias("kept")
    return quality_classifier.score(documents, model).select(
        "doc_id", "expected_grade", "tail_probability", kept
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, and of the text that they decode to."""
    model = sentence_pieces.SentencePieceBpeModel(
        resolve_vocabulary_path("piece_bpe_32k.model")
    )
    return sentence_pieces.round_trip(read(spark, data_dir), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of them so that the rest show the accuracy."""
    documents = read(spark, data_dir)
    unseen = held_out(LANGUAGE_FOLDS)
    identified = language_id.identify(
        documents, language_id.fit(documents.filter(~unseen))
    )
    kept = F.col("score") >= language_id.MIN_SCORE
    return identified.select(
        "doc_id", unseen.alias("held_out"), "lang_pred", "score", kept.alias("kept")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability by word counts and by a recurrent model, both from four fifths of them."""
    documents = read(spark, data_dir)
    unseen = held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.fit(documents.filter(~unseen))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scores = language_model.score(documents, model)
    return scores.select(
        "doc_id",
        unseen.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
