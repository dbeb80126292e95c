"""Streaming ingestion of CSV upload lines that arrive in any order and in any batches.

A file's data lines can be parsed only once its header line has arrived. The header is kept
as keyed state per ``file_id`` (``applyInPandasWithState``). Data lines that arrive before
their header wait in that state and are released when it comes. The released lines are
parsed by the same Spark code as the batch ingestion. Each micro-batch is written to its own
``batch_id`` folder with overwrite, so a batch replayed after a restart replaces its own
output and never adds duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.plans.uploads import PURCHASE_UPLOAD, UPLOAD_COLUMNS
from quarry.sources import csv_text as csv

LINE_SCHEMA = "file_id bigint, file_name string, line_no int, line string"
RELEASED = "file_id bigint, line_no int, line string, header_line string"
STATE = "header_line string, pending_no array<int>, pending_line array<string>"


def _match_headers(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    file_id = key[0]
    if state.exists:
        header, p_no, p_line = state.get
        p_no, p_line = list(p_no or []), list(p_line or [])
    else:
        header, p_no, p_line = None, [], []
    out_no, out_line = [], []
    for pdf in batches:
        for no, line in zip(pdf["line_no"].tolist(), pdf["line"].tolist()):
            if no == 1:
                header = line
            else:
                p_no.append(no)
                p_line.append(line)
    if header is not None:
        out_no, out_line, p_no, p_line = p_no, p_line, [], []
    state.update((header, p_no, p_line))
    if out_no:
        yield pd.DataFrame({"file_id": file_id, "line_no": out_no, "line": out_line, "header_line": header})


def released_lines(lines: DataFrame) -> DataFrame:
    """Data lines paired with their file's header line, emitted once the header is known."""
    return lines.groupBy("file_id").applyInPandasWithState(
        _match_headers, outputStructType=RELEASED, stateStructType=STATE, outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def parse_released(batch: DataFrame) -> DataFrame:
    j = batch.select("file_id", "line_no", "line", csv.split_fields(F.col("line")).alias("fields"),
                     csv.split_fields(F.col("header_line")).alias("header"))
    return csv.typed_fields(j, PURCHASE_UPLOAD)


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Start the stream over Parquet files of upload lines appearing in ``source_dir``.

    Typed rows go to ``out_dir/rows`` and quarantined lines to ``out_dir/quarantine``, one
    folder per micro-batch. Returns the running ``StreamingQuery``; progress is kept in
    ``checkpoint_dir``, so a restart resumes where it stopped.
    """
    lines = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = parse_released(batch).persist()
        typed.filter(F.col("reason").isNull()).select(*UPLOAD_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/rows/batch_id={batch_id}")
        typed.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        typed.unpersist()

    return (released_lines(lines).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/rows").select(*UPLOAD_COLUMNS)
