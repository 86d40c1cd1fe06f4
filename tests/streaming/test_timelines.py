from types import SimpleNamespace

import pandas as pd
from pyspark.sql import GroupedData

from gleanery.streaming import timelines
from tests.support import frame


def test_block_runs_are_emitted_as_single_object_dtype_dataframe(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData, "applyInPandasWithState", lambda grouped_data, func, *_: func
    )
    update_state = timelines._compute_block_runs(
        frame(spark, [], "key bigint, place int, label string"), ["key"], 10
    )
    state = SimpleNamespace(
        exists=True, get=([0, 2], ["A", "A"]), update=lambda value: None
    )
    (runs_pdf,) = update_state(
        (key := 2**62 + 1, 0),
        iter([pd.DataFrame({"place": [3, 2], "label": ["B", "C"]})]),
        state,
    )
    assert runs_pdf.to_numpy().tolist() == [
        [key, 0, 0, 2, "A", None, 2, True],
        [key, 0, 3, 3, "B", "A", 1, True],
    ]
    assert runs_pdf.dtypes.nunique() == 1
