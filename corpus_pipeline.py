"""From raw documents to token files for training, in five stages.

Documents without a determinable language go, one document of each group of near-copies
stays, documents that repeat benchmark passages go, the sources are mixed to their
weights, and what remains is written as token ids.

Every stage takes null and empty texts, repeated rows, extra columns and an empty table.  The
first drops null and empty texts, the second keeps one of repeated rows, and all but the last
return the columns as they came.

    spark-submit corpus_pipeline.py DATA_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from martkit.llm.components import stored
from martkit.llm.contamination import without_benchmark
from martkit.llm.fingerprints import without_near_copies
from martkit.llm.languages import held_out, learn_languages, with_language
from martkit.llm.mixing import cyclic_weights, mixed_documents
from martkit.llm.token_files import tokenized
from martkit.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    return with_language(docs, learn_languages(docs, ~held_out("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints chain within two bits."""
    return without_near_copies(docs, shingle_words=3, radius=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their weights."""
    return mixed_documents(docs, cyclic_weights(docs, "source", SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return the documents' ids and places read from them.

    Names of special tokens in a text stay text, so that no document can end itself early.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized(docs, file, END_ID, by_word=True, names_are_text=True)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to the written result of the one before."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).groupBy().sum("n_tokens").show()
