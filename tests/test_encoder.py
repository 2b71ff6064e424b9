import math

import numpy as np
import pyarrow as pa

from clickloom.ml.binning import Binning


def test_encodes_small_integers_without_binary_search(monkeypatch):
    edges = [-2.0, 0.0, 0.5, 3.0, 4094.5, 4095.5, 9000.0]
    fallback_values = [
        None,
        math.nan,
        -math.inf,
        -3,
        -1,
        0.25,
        3.5,
        4095.75,
        4096,
        9001,
        math.inf,
    ]
    values = [*range(4096), *fallback_values]
    encode = Binning({"x": edges}, {}).encoder()
    searchsorted = np.searchsorted
    searched_values = []
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda bin_edges, keys: searched_values.extend(keys)
        or searchsorted(bin_edges, keys),
    )
    expected = [
        0 if x is None or math.isnan(x) else 1 + sum(edge < x for edge in edges)
        for x in values
    ]
    assert encode([pa.array(values, pa.float64())])[:, 0].tolist() == expected
    assert len(searched_values) == len(fallback_values)
