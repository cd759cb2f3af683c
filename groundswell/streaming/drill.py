"""Fault injection: crash a service before it checkpoints a batch, to verify that no data is lost or duplicated."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from groundswell.sources.table import LoadId
from groundswell.streaming.replay import Replay
from groundswell.streaming.service import Flow, Service


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash during a recovery drill."""


def replay_with_crash(
    replay: Replay, service: Service, crashing_run: int = 2
) -> list[LoadId]:
    """Replay through ``service``, injecting one failure in run ``crashing_run`` and then restarting that run.

    The crash occurs after a batch has written its output but before its progress is checkpointed, so Spark
    reprocesses the batch. Returns the load IDs of the crashed batches, or an empty list if the run had nothing to write.
    """
    crashed_loads: list[LoadId] = []

    def inject_failure(flow: Flow) -> Flow:
        def write_then_crash(batch_df: DataFrame, load: LoadId) -> None:
            flow.write(batch_df, load)
            crashed_loads.append(load)
            raise InjectedFailure(
                f"recovery drill: crashing after writing batch {load.number}"
            )

        return replace(flow, write=write_then_crash)

    for run_number, is_last in enumerate(replay.slices(), start=1):
        if run_number == crashing_run:
            try:
                replay.catch_up(
                    Service(service.checkpoint, *map(inject_failure, service.flows)),
                    is_last,
                )
            except StreamingQueryException:
                if not crashed_loads:
                    raise
        replay.catch_up(service, is_last)
    return crashed_loads
