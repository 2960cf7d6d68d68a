"""Prepare documents for training: filter toxicity, remove exact and near duplicates, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the input columns and their values, and empty input produces empty output. Texts are never truncated.
Stages are evaluated lazily, so calling one directly leaves the session's Arrow batch size reduced; ``run`` restores
the original setting.
"""

from pyspark.sql import DataFrame, SparkSession

from tiercraft.llm.exact_dedup import find_exact_duplicates
from tiercraft.llm.frames import (
    filter_by_doc_ids,
    deduplicate_by_key,
    small_arrow_batches,
    use_small_arrow_batches,
)
from tiercraft.llm.jobs import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    fit_toxicity,
    read_table,
    tokenizer_file,
)
from tiercraft.llm.mixing import apply_mix_plan, plan_mix
from tiercraft.llm.near_dedup import find_near_duplicates
from tiercraft.llm.piece_codec import encode_pieces
from tiercraft.storage import Scratch, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.7 or higher.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    use_small_arrow_batches(spark)
    return fit_toxicity(docs, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace. Keep the longest text, breaking ties by smallest ID.

    Null, empty and blank texts are considered equal. This stage also drops rows with a null ID and deduplicates
    repeated rows.
    """
    use_small_arrow_batches(spark)
    return filter_by_doc_ids(
        deduplicate_by_key(docs), find_exact_duplicates(docs).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each cluster.

    Null texts and texts with no words never match and are retained. Long texts are compared on all their shingles,
    and the similarity threshold is inclusive.
    """
    use_small_arrow_batches(spark)
    return filter_by_doc_ids(
        deduplicate_by_key(docs), find_near_duplicates(docs).where("kept")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that per-source word counts follow the cyclic weights 1, 2, 3.

    A null source is treated as a separate source. Null texts and texts with no words are dropped. Documents are never
    split, so a source may miss its target by half a document. Ties are broken by source order, then by smallest ID.
    """
    return apply_mix_plan(docs, plan_mix(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including upsampled rows, as verified SentencePiece token IDs.

    Null and empty texts produce no tokens.
    """
    use_small_arrow_batches(spark)
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch() as scratch, small_arrow_batches(spark):
        for _, stage in filter_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))
