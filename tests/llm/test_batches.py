"""Tests that a task restores its worker's default Arrow memory pool."""

import pyarrow as pa
import pytest

from tillroll.llm.batches import shared_allocator


def test_restores_memory_pool_after_exception():
    original_backend = pa.default_memory_pool().backend_name
    with pytest.raises(ValueError), shared_allocator():
        assert pa.default_memory_pool().backend_name == "system"
        system_pool_array = pa.array(["kept"])
        raise ValueError
    assert pa.default_memory_pool().backend_name == original_backend
    assert system_pool_array.to_pylist() == ["kept"]
