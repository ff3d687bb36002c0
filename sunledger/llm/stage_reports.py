"""Audit reports that compare a pipeline stage's input and output without reading document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from sunledger.operators.joins import join_summaries


def find_dropped_rows(
    stage: str, input_df: DataFrame, output_df: DataFrame, reason: str
) -> DataFrame:
    """Return ``doc_id, lang, stage, reason`` for rows with no null-safe id match in the output."""
    output_ids = output_df.select(col("doc_id").alias("kept_id")).distinct()
    join_condition = col("doc_id").eqNullSafe(col("kept_id"))
    dropped_rows = input_df.select("doc_id", "lang").join(
        output_ids, join_condition, "left_anti"
    )
    return dropped_rows.withColumns({"stage": lit(stage), "reason": lit(reason)})


def count_rows_by_label(
    stage: str, input_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    """Return ``stage, lang, rows_in, rows_out`` for each language label, including null."""
    dfs_by_metric = {"rows_in": input_df, "rows_out": output_df}
    counts = [
        df.groupBy("lang").agg(count("*").alias(metric))
        for metric, df in dfs_by_metric.items()
    ]
    joined_counts = join_summaries(*counts, keys=["lang"]).fillna(
        0, list(dfs_by_metric)
    )
    return joined_counts.select(lit(stage).alias("stage"), "*")
