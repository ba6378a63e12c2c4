"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. See each stage's operator for how it handles null texts, ids and sources, duplicate
rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from brokerlake.llm.jaccard_join import drop_near_duplicates
from brokerlake.llm.jobs import build_mixture_plan, read_table, load_text_encoder
from brokerlake.llm.language import drop_unidentified, fit_language_model
from brokerlake.llm.mixing import apply_mixture
from brokerlake.llm.packing import pack_documents, explode_pieces
from brokerlake.session import build_session
from brokerlake.sources.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with an ambiguous language or no letters, using a model trained on their `lang` labels."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target word count."""
    return apply_mixture(docs, build_mixture_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates. Return one row per document piece with its token `ids` and position."""
    return explode_pieces(pack_documents(docs, load_text_encoder(spark)))


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a folder of tables, and write the pieces to a new folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("table_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(build_session(), args.table_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
