import tracemalloc

import numpy as np
import psutil
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fleet_telemetry.llm import common
from fleet_telemetry.llm.byte_gru import init_byte_gru
from fleet_telemetry.llm.language_id import LanguageModel
from tests.llm.corpus import prose

MB = 2**20


def test_language_id_peak_memory_is_below_batch_size():
    model = LanguageModel(
        ("de", "en"), init_byte_gru(2, 2, np.random.default_rng(0)), 96
    )
    texts = [
        prose(1, 1000, "de").encode(),
        b"",
        prose(2, 1000, "en").encode(),
        b"12 34",
    ]
    batch = pa.array(texts * 2500)
    baseline = model.identify(pa.array(texts))
    tracemalloc.start()
    try:
        actual = model.identify(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        actual.field("lang_pred").to_pylist()
        == baseline.field("lang_pred").to_pylist() * 2500
    )
    assert np.allclose(actual.field("score"), np.tile(baseline.field("score"), 2500))
    assert peak_bytes < batch.nbytes


@pytest.mark.parametrize("sizes", [[], [None], [9 * MB, 0, None, 1], [MB] * 9])
def test_map_slices_preserves_rows_and_order(sizes):
    texts = pa.array(
        [None if size is None else bytes([i]) * size for i, size in enumerate(sizes)],
        pa.binary(),
    )
    assert common.concat_slices(
        common.map_slices(lambda rows: rows, pc.binary_length(texts), texts)
    ).equals(texts)


def test_map_slices_releases_memory_to_os():
    process = psutil.Process()

    def allocate_and_measure_rss(rows):
        arrays = [pa.repeat(1, MB) for _ in range(16)]
        return process.memory_info().rss, sum(array.nbytes for array in arrays)

    [(peak_rss, allocated_bytes)] = common.map_slices(
        allocate_and_measure_rss, pa.array([1]), pa.array([b"x"])
    )
    assert peak_rss - process.memory_info().rss > 0.75 * allocated_bytes
