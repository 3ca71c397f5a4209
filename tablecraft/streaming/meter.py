"""Streaming daily energy per meter, with re-sent and late readings.

State is kept per (meter, day): the readings of that day keyed by minute,
each with the ``line_id`` that delivered it.  A later line for the same
minute replaces the earlier one, so a re-sent reading counts once, and a
reading arriving days late still updates its own day.  A day holds at most
one reading per timestamp, so each state entry stays small even for a meter
that sends a large share of all lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tablecraft.functions import day_month_year_timestamp, split_fields, strict_double
from tablecraft.streaming.core import (
    latest_per_key,
    read_batches,
    run_available,
    source_path,
    stream_locations,
    stream_raw,
    write_batch,
)

_OUTPUT = "meter_id bigint, day date, usage double"
_STATE = "seconds array<bigint>, line_ids array<bigint>, powers array<double>"


def _update_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    meter_id, day = key
    if state.exists:
        seconds, line_ids, powers = state.get
        known = pd.DataFrame(
            {"sec": np.asarray(seconds, dtype="int64"), "line_id": np.asarray(line_ids, dtype="int64"),
             "power": np.asarray(powers, dtype="float64")}
        )
    else:
        known = pd.DataFrame({"sec": pd.Series(dtype="int64"), "line_id": pd.Series(dtype="int64"),
                              "power": pd.Series(dtype="float64")})
    frames = [known]
    for pdf in batches:
        frames.append(
            pd.DataFrame({"sec": pdf["sec"].astype("int64"), "line_id": pdf["line_id"].astype("int64"),
                          "power": pdf["power"].astype("float64")})
        )
    merged = pd.concat(frames, ignore_index=True)
    merged = merged.sort_values(["sec", "line_id"]).drop_duplicates("sec", keep="last")
    state.update((merged["sec"].tolist(), merged["line_id"].tolist(),
                  [None if np.isnan(p) else float(p) for p in merged["power"]]))
    valid = merged["power"].dropna()
    usage = float(valid.sum()) if len(valid) else None
    yield pd.DataFrame({"meter_id": [meter_id], "day": [day], "usage": [usage]})


def daily_usage_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, job: str = "meter_daily_usage"
) -> DataFrame:
    """Per-meter daily usage kept current while meter lines stream in."""
    ckpt, out = stream_locations(spark, job, source)
    lines = stream_raw(spark, source, "meter_lines", files_per_batch)
    f = split_fields(F.col("line"), ";")
    ts = day_month_year_timestamp(F.get(f, 0), F.get(f, 1))
    readings = (
        lines.select("meter_id", "line_id", ts.alias("ts"), strict_double(F.get(f, 2)).alias("power"))
        .where(F.col("ts").isNotNull())
        .select(
            "meter_id",
            F.to_date("ts").alias("day"),
            (F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")).cast("bigint").alias("sec"),
            "line_id",
            "power",
        )
    )
    updates = readings.groupBy("meter_id", "day").applyInPandasWithState(
        _update_day, _OUTPUT, _STATE, "Update", GroupStateTimeout.NoTimeout
    )
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_per_key(read_batches(spark, out, _OUTPUT), ["meter_id", "day"], ["usage"])


def stream_meter_daily_usage_job(spark, base_dir):
    """Daily usage per meter kept current by a checkpointed stream."""
    return daily_usage_stream(spark, source_path(base_dir, "meter_lines"))
