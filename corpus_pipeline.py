"""From raw documents to packed training sequences.

Run it as ``python corpus_pipeline.py --input DIR --output DIR``.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
including any extra ones. Every stage processes texts without truncation and accepts an empty
DataFrame. Stages that run Python UDFs first limit the session's Arrow batch size.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from sunledger.llm.batches import limit_batch_bytes
from sunledger.llm.exact_dedup import drop_exact_duplicates
from sunledger.llm.frames import unique_column_name
from sunledger.llm.jaccard_join import drop_near_duplicates
from sunledger.llm.language_id import filter_identified_languages, train_language_model
from sunledger.llm.packing import assemble_sequences
from sunledger.llm.queries import build_packing_manifest, read_corpus_table
from sunledger.llm.secret_scan import redact_secrets
from sunledger.llm.stage_reports import find_dropped_rows, count_rows_by_label
from sunledger.operators.joins import stack
from sunledger.session import build_session, ensure_parallelism
from sunledger.sources.csv_files import write_csv
from sunledger.workspace import (
    new_scratch_path,
    materialise,
    checkpoint_summary,
    save_table,
    temporary_workspace,
)

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels and keep documents in a known language.

    Texts that are null, contain no letters or match no language are dropped. Texts matching several
    languages and duplicate rows are kept. A null ``lang`` is filled in.
    """
    limit_batch_bytes(spark)
    return filter_identified_languages(
        ensure_parallelism(docs), train_language_model(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id.

    Null and empty texts are treated as equal, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each group.

    The threshold is 75% Jaccard similarity on 5-word shingles. Rows with no words or a null id
    never match and are kept, as are duplicates of a retained row.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs, width=5, percent=75)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars``, if present, by the change in text length.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    limit_batch_bytes(spark)
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(length_col, length("text")))
    length_delta = coalesce(length("text") - col(length_col), lit(0))
    return redacted.withColumn("n_chars", col("n_chars") + length_delta).drop(
        length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign each chunk a position in a 2,048-token sequence.

    Longer texts are split into chunks, a null or empty text yields only the end token, and
    duplicate rows are packed separately.
    """
    limit_batch_bytes(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]

# The drop reason recorded for each filtering stage.
DROP_REASONS = {
    "language_id": "the text has no letter, or is like no learned language",
    "exact_dedup": "a document with a larger id has the same text",
    "ngram_jaccard_join": "near copies link it to a document with a smaller id",
}


def clean_corpus(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run every stage except packing, materialising each result as Parquet for the next stage.

    Logs a warning if a stage drops most rows of a label. Writes to ``output_dir``:

    - ``documents.parquet``: the retained, redacted documents, which are also returned.
    - ``dropped.parquet``: the id and label of every dropped document, with stage and reason.
    - ``stage_counts``: row counts per label before and after each stage, as CSV.
    """
    docs = read_corpus_table(spark, input_dir)
    dropped = []
    counts = []
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, input_dir)
        is_last = name == STAGES[-2][0]
        result = (
            save_table(result, f"{output_dir}/documents.parquet")
            if is_last
            else materialise(result)
        )
        counts.append(count_rows_by_label(name, docs, result))
        if name in DROP_REASONS:
            dropped.append(find_dropped_rows(name, docs, result, DROP_REASONS[name]))
        docs = result
    stack(*dropped).write.parquet(f"{output_dir}/dropped.parquet")
    stage_counts = checkpoint_summary(stack(*counts))
    write_csv(stage_counts, f"{output_dir}/stage_counts")
    if loss := stage_counts.filter(
        "lang IS NOT NULL AND 2 * rows_out < rows_in"
    ).first():
        log.warning(
            "%s dropped most documents of %s; see %s", loss.stage, loss.lang, output_dir
        )
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing ``clean_corpus`` output to shared scratch space."""
    _, last_stage = STAGES[-1]
    docs = clean_corpus(spark, sf_dir, new_scratch_path(spark, "corpus"))
    return materialise(last_stage(spark, docs, sf_dir))


def store(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Like ``run``, but write to ``output_dir``. In addition to the ``clean_corpus`` outputs:

    - ``sequences.parquet``: the token ids and document start offsets of every sequence.
    - ``manifest.parquet``: the position of every chunk, which is also returned.
    """
    manifest = materialise(
        build_packing_manifest(
            clean_corpus(spark, input_dir, output_dir), with_ids=True
        )
    )
    assemble_sequences(manifest).write.parquet(f"{output_dir}/sequences.parquet")
    return save_table(manifest.drop("token_ids"), f"{output_dir}/manifest.parquet")


def main(argv: Sequence[str] | None = None) -> None:
    """Run ``store``, in local mode unless ``spark-submit`` specifies a cluster."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, metavar="DIR", help="holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, metavar="DIR", help="a new folder to write to"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_workspace(spark):
        store(spark, args.input, args.output)


if __name__ == "__main__":
    main()
