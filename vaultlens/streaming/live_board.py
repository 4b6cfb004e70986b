"""The day's failure ranking, updated with every failure message.

Each day has a state of its own: its vaults with their failures and failed
disks. A failure message updates its day's state, and the whole ranking as it
stands then is emitted at once; no window has to close, so late and
redelivered messages count as well. A day's state grows with its failed
disks, never with its readings.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vaultlens.functions.windows import day_of
from vaultlens.operators.lateness import ARRIVAL_ORDER
from vaultlens.operators.topk import TOP_K, detail_text
from vaultlens.sources.telemetry import decode_messages

_DISKS = "array<struct<model: string, serial_number: string>>"
_STATE = f"vaults array<struct<vault_id: int, failures: long, disks: {_DISKS}>>"
_RANKING = f"partition int, offset long, day date, rank int, vault_id int, failures long, disks {_DISKS}"


def _update(k: int):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        failures, disks = {}, {}
        for vault in state.get[0] if state.exists else []:
            failures[vault["vault_id"]] = vault["failures"]
            disks[vault["vault_id"]] = {(d["model"], d["serial_number"]) for d in vault["disks"]}
        ranking = []
        for message in pd.concat(frames).sort_values(ARRIVAL_ORDER).itertuples(index=False):
            failures[message.vault_id] = failures.get(message.vault_id, 0) + 1
            disks.setdefault(message.vault_id, set()).add((message.model, message.serial_number))
            best = heapq.nsmallest(k, failures, key=lambda vault: (-failures[vault], vault))
            ranking += [(message.partition, message.offset, key[0], place, vault, failures[vault],
                         [{"model": m, "serial_number": s} for m, s in disks[vault]]) for place, vault in enumerate(best, 1)]
        state.update(([(int(vault), int(count), list(disks[vault])) for vault, count in failures.items()],))
        yield pd.DataFrame(ranking, columns=["partition", "offset", "day", "rank", "vault_id", "failures", "disks"])

    return update


def live_failure_board(messages: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each failure message of a stream, its day's k vaults with most failures right after it.

    ``messages`` are raw telemetry messages, in micro-batches that follow
    their arrival; within one they may come in any order.
    """
    failures = decode_messages(messages).where("reason IS NULL AND failure = 1") \
        .select(*ARRIVAL_ORDER, day_of("ts").alias("day"), "vault_id", "model", "serial_number")
    ranking = failures.groupBy("day").applyInPandasWithState(_update(k), _RANKING, _STATE, "append", GroupStateTimeout.NoTimeout)
    return ranking.withColumn("detail", detail_text(F.col("failures"), F.sort_array("disks"))).drop("disks")


def start_live_board(messages: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every ranking to Parquet under ``out_path``; a restart goes on from the checkpoint."""
    writer = live_failure_board(messages).writeStream.outputMode("append").format("parquet") \
        .option("path", out_path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
