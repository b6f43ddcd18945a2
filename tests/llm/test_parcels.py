"""Tests for request/response routing between chunks and shards, including recovery from lost shuffle output."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa

from meterwatch.llm.parcels import ShuffleRouter, unpack_responses
from meterwatch.llm.scratch import ScratchTable

NUM_REQUESTERS = 100


def test_multi_hop_routing_recovers_from_losing_all_shuffle_output(spark, tmp_path):
    router = ShuffleRouter(NUM_REQUESTERS, fan_out=8)
    started_marker = tmp_path / "reached"
    lost_marker = tmp_path / "lost"

    def generate_keys(requester):
        return np.random.default_rng(requester["key"]).integers(0, 200, 50)

    def respond(_, request_columns):
        started_marker.touch()
        while not lost_marker.exists():
            time.sleep(0.05)
        return [np.bincount(request_columns[0])[request_columns[0]]]

    def read_responses(requester, messages):
        return pa.table(
            {"asked": generate_keys(requester), "total": unpack_responses(messages)[0]}
        )

    requesters = ScratchTable(spark.range(NUM_REQUESTERS).toDF("key"), "askers")
    responses = router.ask(
        requesters.rows,
        lambda requester: (
            generate_keys(requester) % NUM_REQUESTERS,
            [generate_keys(requester)],
        ),
        respond,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            router.meet(
                requesters, responses, read_responses, "asked long, total long"
            ).collect
        )
        try:
            while not (started_marker.exists() or future.done()):
                time.sleep(0.05)
            # Simulate executor loss by unregistering its map outputs, as the scheduler would.
            spark_env = spark._jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        finally:
            lost_marker.touch()
    key_counts = Counter(
        key
        for requester_id in range(NUM_REQUESTERS)
        for key in generate_keys({"key": requester_id})
    )
    assert sorted(future.result()) == sorted(
        (key, key_counts[key]) for key in key_counts.elements()
    )
