from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from covermill.llm.tasks import (
    byte_slices,
    unflatten_bytes,
    flatten_bytes,
    rebatch_by_group,
)


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 80))
def test_rebatch_by_group_preserves_rows_without_splitting_groups(
    keys, batch_rows, target_bytes
):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(table.to_batches(batch_rows), "key", target_bytes)
    ]
    assert sum(batches, []) == sorted(keys)
    assert all(batches) and sum(len(set(batch)) for batch in batches) == len(set(keys))


@given(st.lists(st.binary(max_size=12)), st.integers(1, 20))
def test_byte_slices_round_trip_through_flatten_and_unflatten(texts, target_bytes):
    array = pa.array(texts, pa.binary())
    assert (
        sum(
            (
                unflatten_bytes(*flatten_bytes(array[row_slice])).to_pylist()
                for row_slice in byte_slices(array, target_bytes)
            ),
            [],
        )
        == texts
    )
