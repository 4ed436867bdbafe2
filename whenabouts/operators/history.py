"""Track changes to each title's status and decade across exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.operators.records import EXPORT_ORDER
from whenabouts.sources.scratch import materialize


def build_decade_history(records: DataFrame) -> DataFrame:
    """Merge each title's consecutive records with the same status and decade into SCD Type 2 versions.

    Expects deduplicated, dated records with an export time. A version is valid until the next one begins.
    Frequently exported titles are split across tasks by time range to avoid skew.
    """
    look_back_in_title = partial(
        look_back, by=["title"], blocks=["block"], order=EXPORT_ORDER
    )
    state = struct("status", "decade")
    blocks = with_range_blocks(
        records.select("title", *EXPORT_ORDER, "status", "decade"),
        "title",
        *EXPORT_ORDER,
    )
    lagged_df = look_back_in_title(blocks, latest={"previous": state})
    flagged_df = materialize(
        lagged_df.withColumn("opens", ~state.eqNullSafe(col("previous"))).drop(
            "previous"
        )
    )
    numbered_df = look_back_in_title(
        flagged_df, totals={"opened_before": col("opens").cast("int")}
    )
    versions = materialize(
        numbered_df.groupBy(
            "title",
            expr("CAST(opened_before + CAST(opens AS INT) AS INT) AS version_no"),
            "status",
            "decade",
        ).agg(count("*").alias("records"), F.min("exported_at").alias("valid_from"))
    )
    end_times = versions.selectExpr(
        "title", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(
        end_times.where("version_no > 0"), ["title", "version_no"], "left"
    )
