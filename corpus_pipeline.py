"""Build training sequences from raw documents: language filtering, line dedup, near-duplicate removal and packing.

Every stage takes ``(spark, docs, sf_dir)``, reads only ``docs``, and returns an empty DataFrame for empty input.
All stages except the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from balcao.llm.jaccard_join import JaccardJoin
from balcao.llm.language import filter_by_language, learn_profiles
from balcao.llm.line_dedup import dedupe_lines
from balcao.llm.queries import build_packing_plan, with_char_count
from balcao.llm.runtime import stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``docs``.

    ``lang`` is nullable. If it is null in every row, language matching is skipped and all texts with a letter are kept.
    """
    profiles = learn_profiles(docs)
    return (
        filter_by_language(docs, profiles)
        if profiles
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents that become blank, and recompute ``n_chars``.

    Texts that were already null or blank pass through unchanged. Rows with the same id and text get the same result.
    """
    deduped_df = dedupe_lines(
        docs.select("doc_id", "text", struct(docs.drop("text")["*"]).alias("rest"))
    )
    filtered_df = deduped_df.filter(r"lines_removed = 0 OR text RLIKE '\\S'").select(
        "text", "rest.*"
    )
    return with_char_count(filtered_df).select(*(f"`{name}`" for name in docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per cluster of exact and near-duplicates. Texts without words are all kept."""
    return JaccardJoin().drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document into training sequences, returning one row per chunk. Null text yields only an EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
