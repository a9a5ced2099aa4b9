import numpy as np
import pyarrow as pa
import pytest

from classgauge.llm import blocks
from tests.support import assert_rows


@pytest.mark.parametrize(("owners", "hops"), [(4, 1), (16, 2), (60, 3)])
def test_each_block_gets_responses_from_all_partitions_with_bounded_fan_out(
    spark, monkeypatch, owners, hops
):
    message_count = spark.sparkContext.accumulator(0)
    original_posted = blocks._posted

    def posted_spy(messages, route):
        table = original_posted(messages, route)
        message_count.add(len(table))
        return table

    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    monkeypatch.setattr(blocks, "_posted", posted_spy)
    result_df = blocks.query_partitions(
        spark.range(owners).selectExpr(
            "id << 32 AS block", "binary(string(id)) AS body"
        ),
        owners,
        lambda body: [
            (partition, np.full(partition % 3, int(body)))
            for partition in reversed(range(owners))
        ],
        lambda partition, requests: [100 * request + partition for request in requests],
        lambda block, _body, responses: pa.table(
            {"block": [block >> 32], "answers": [np.concatenate(responses)]}
        ),
        "block bigint, answers array<bigint>",
    )
    queried_partitions = [
        partition for partition in reversed(range(owners)) for _ in range(partition % 3)
    ]
    assert_rows(
        result_df,
        [
            (block, [100 * block + partition for partition in queried_partitions])
            for block in range(owners)
        ],
    )
    assert message_count.value <= 2 * hops * 4 * 4**hops
