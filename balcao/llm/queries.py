"""Queries that run the corpus operators on a directory of Parquet tables using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length, lit

from balcao.llm import bpe
from balcao.llm.jaccard_join import JaccardJoin
from balcao.llm.kneser_ney import KneserNeyModel
from balcao.llm.language import identify_languages, learn_profiles
from balcao.llm.line_dedup import dedupe_lines
from balcao.llm.neighbours import VectorIndex
from balcao.llm.packing import pack_documents
from balcao.llm.sharding import assign_shards, shard_names
from balcao.llm.spot_signatures import SpotSignatures
from balcao.llm.token_ids import TOKEN_ID_DTYPE, resolve_tokenizer_path
from balcao.llm.wrappers import extract_main_text

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 256
NUM_NEIGHBOURS = 5


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by spot signature similarity."""
    return SpotSignatures().classes(_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded_df = _table(spark, data_dir, "documents").select(
        "doc_id", bpe.round_trip("text", tokenizer_path).alias("result")
    )
    return encoded_df.selectExpr(
        "doc_id",
        f"octet_length(result.ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(result.ids, 256) AS ids_sha256",
        "sha2(result.decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(_table(spark, data_dir, "documents"), shard_names(NUM_SHARDS))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return with_char_count(extract_main_text(_table(spark, data_dir, "pages")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings_df = _table(spark, data_dir, "embeddings")
    return VectorIndex(embeddings_df).search(
        embeddings_df.filter("vec_id % 50 = 0"), NUM_NEIGHBOURS
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any exact or near duplicates of earlier lines in the corpus."""
    return with_char_count(dedupe_lines(_table(spark, data_dir, "documents")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, using Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin().classes(_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six sevenths of the corpus."""
    documents_df = _table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(7)
    )
    model = KneserNeyModel.train(documents_df.filter("held_out IS NOT TRUE"))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored_df = model.score(documents_df)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained on three quarters of the corpus."""
    documents_df = _table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    profiles = learn_profiles(documents_df.filter("held_out IS NOT TRUE"))
    return identify_languages(documents_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def build_packing_plan(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and replace each chunk's ids with a checksum."""
    chunks_df = pack_documents(
        documents_df,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def with_char_count(df: DataFrame) -> DataFrame:
    """Set ``n_chars`` to the number of code points in ``text``."""
    return df.withColumn("n_chars", length("text").cast("bigint"))


def _is_held_out(num_folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {num_folds} = 2")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
