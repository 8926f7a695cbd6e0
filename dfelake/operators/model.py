"""Ask a language model, one prompt per row, inside Arrow-batched tasks.

The model is injected as a factory: it is called once per task and returns a
callable ``prompt -> reply text``. A failing call becomes a ``failure``
value on its row, never a task failure. The caller writes the replies once
and reads them back, because a re-executed task would ask the model again;
replies are then parsed with native column expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dfelake.functions.shipping import ship_by_value

Model = Callable[[str], str]


def ask_model(
    prompts: DataFrame, key: str, model_factory: Callable[[], Model], concurrency: int
) -> DataFrame:
    """(key, prompt) rows -> (key, reply, failure); ``concurrency`` tasks at most."""
    key_type = prompts.schema[key].dataType
    out_schema = T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("reply", T.StringType()),
            T.StructField("failure", T.StringType()),
        ]
    )
    key_arrow = pa.int64() if isinstance(key_type, T.LongType) else pa.string()
    arrow_schema = pa.schema([pa.field(key, key_arrow), pa.field("reply", pa.string()), pa.field("failure", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        for rb in batches:
            keys = rb.column(key).to_pylist()
            texts = rb.column("prompt").to_pylist()
            replies, failures = [], []
            for text in texts:
                try:
                    replies.append(model(text))
                    failures.append(None)
                except Exception as exc:  # a failed call is recorded on its row
                    replies.append(None)
                    failures.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, type=key_arrow), pa.array(replies, type=pa.string()), pa.array(failures, type=pa.string())],
                schema=arrow_schema,
            )

    return prompts.select(key, "prompt").repartitionByRange(concurrency, key).mapInArrow(run, out_schema)


ship_by_value(sys.modules[__name__])
