"""From raw documents to a training mix: identify languages, deduplicate, decontaminate and mix the sources."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm import stages
from lossbook.llm.frames import stored
from lossbook.llm.inputs import read_table
from lossbook.session import build_session

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="new folder for the mix, whose files follow one another in training order",
    )
    arguments = parser.parse_args(argv)
    run(build_session(), arguments.corpus).orderBy("position").write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
