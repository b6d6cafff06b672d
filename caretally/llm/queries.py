"""Jobs that run the corpus operators on a data directory's full ``documents`` or ``pages`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.exact_dedup import find_exact_duplicates
from caretally.llm.expressions import with_checksum
from caretally.llm.html_extraction import extract_main_text, starter_extractor
from caretally.llm.language import fit_language_model, identify_languages
from caretally.llm.lattice import PieceModel
from caretally.llm.line_dedup import remove_repeated_chunks
from caretally.llm.lm_scoring import score_documents
from caretally.llm.merkle import Manifest
from caretally.llm.near_dedup import find_near_duplicates
from caretally.llm.packing import build_packing_plan
from caretally.llm.page_archive import archive_pages, read_payload_digests
from caretally.llm.spelling import count_words, group_variants, extract_words
from caretally.llm.tiles import SimilarityConfig
from caretally.llm.token_store import TokenStore
from caretally.llm.tokenization import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    encode,
    get_vocabulary_path,
)
from caretally.sources.folders import Folder
from caretally.sources.parquet import read_stored_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (1 of 5) from training."""
    docs = read_stored_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with boilerplate removed."""
    extracted = extract_main_text(
        read_stored_table(spark, data_dir, "pages"), starter_extractor()
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "confidence")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    groups = find_exact_duplicates(read_stored_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    return encode(
        read_stored_table(spark, data_dir, "documents"), path, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood, excluding the ``held_out`` fold (1 of 7) from training."""
    vocabulary = PieceModel.from_sentencepiece(
        get_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return score_documents(
        read_stored_table(spark, data_dir, "documents"),
        vocabulary,
        _is_in_fold(2, of=7),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the plan for packing document segments into 4096-token training sequences."""
    docs = read_stored_table(spark, data_dir, "documents")
    return build_packing_plan(docs, get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appeared earlier in the corpus."""
    return remove_repeated_chunks(read_stored_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read them back with checksums."""
    store = TokenStore.write(
        read_stored_table(spark, data_dir, "documents"),
        Folder.for_output(spark, output_dir).path,
        get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir),
        end_id=2,
    )
    return with_checksum(store.documents())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share at least 80% of their bigrams."""
    docs = read_stored_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2, threshold=0.8))


def document_proofs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of all documents and return each document's inclusion proof."""
    docs = read_stored_table(spark, data_dir, "documents")
    return Manifest.write(docs, Folder.for_output(spark, output_dir).path).proofs()


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back their payload digests."""
    path = Folder.for_output(spark, output_dir).path
    archive_pages(read_stored_table(spark, data_dir, "pages"), path)
    return read_payload_digests(spark, path)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling that it is a variant of."""
    return group_variants(
        count_words(extract_words(read_stored_table(spark, data_dir, "documents")))
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
