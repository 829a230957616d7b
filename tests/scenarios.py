"""Helpers that simulate failures and other conditions that small test datasets do not trigger."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from cardsift.operators.lookup import BROADCAST_LIMIT_SETTING
from cardsift.sources import files


@contextmanager
def setting(spark, name: str, value: str):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def disable_lookup_broadcast(spark):
    return setting(spark, BROADCAST_LIMIT_SETTING, "0")


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output of each shuffle that completes in this context.

    Spark reruns that map task and reads its new output together with the original output of the other tasks.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()
    affected_ids = set()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def remove_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and not status.get().findMissingPartitions().size()
                ):
                    status.get().removeMapOutput(0, shuffle_server_id)
                    tracker.incrementEpoch()
                    affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert affected_ids


def _raise_interruption():
    raise InterruptedError("stopped on purpose")


@contextmanager
def _interrupt_at_publish(part_of_path: str, publish_first: bool):
    original_publish = files.publish

    def publish_or_interrupt(spark, path, write):
        def write_and_interrupt(staging_path):
            write(staging_path)
            _raise_interruption()

        original_publish(
            spark,
            path,
            write if publish_first or part_of_path not in path else write_and_interrupt,
        )
        if part_of_path in path:
            _raise_interruption()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "publish", publish_or_interrupt)
        yield


def interrupt_before_publish(part_of_path: str):
    """Inject and expect a failure between writing and publishing the output whose path contains `part_of_path`."""
    return _interrupt_at_publish(part_of_path, publish_first=False)


def interrupt_after_publish(part_of_path: str):
    """Inject and expect a failure right after publishing the output whose path contains `part_of_path`."""
    return _interrupt_at_publish(part_of_path, publish_first=True)


def written_files(directory: Path) -> dict[Path, int]:
    """Map each published file under `directory` to its modification time in nanoseconds."""
    published = (
        path
        for path in directory.rglob("*")
        if path.is_file() and "_drafts" not in path.parts
    )
    return {path: path.stat().st_mtime_ns for path in published}
