"""Batch inference with a model the user supplies.

``make_model`` is called once per task (not per row) inside ``mapInPandas``;
the returned callable receives a list of request bodies and returns one
output per body.  A failing batch is retried row by row so one bad request
becomes one row error.  Task retries call the model again for the rows of
that task: calls are at-least-once, so pass a stable ``request_id`` for the
model side to de-duplicate if it must.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

OUTPUT_SCHEMA = "request_id string, output string, error struct<code:string,message:string>"


def batch_infer(requests: DataFrame, make_model: Callable[[], Callable[[list[str]], list[str]]],
                batch_size: int = 32, id_col: str = "request_id", body_col: str = "body") -> DataFrame:
    """One row per request: request_id, output (text) or error {code, message}."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = make_model()
        for pdf in batches:
            ids = pdf[id_col].tolist()
            bodies = pdf[body_col].tolist()
            outs, errs = [], []
            for start in range(0, len(bodies), batch_size):
                chunk = bodies[start:start + batch_size]
                try:
                    res = list(model(chunk))
                    if len(res) != len(chunk):
                        raise ValueError(f"model returned {len(res)} outputs for {len(chunk)} requests")
                    outs.extend(res)
                    errs.extend([None] * len(chunk))
                except Exception:
                    for body in chunk:
                        try:
                            outs.append(list(model([body]))[0])
                            errs.append(None)
                        except Exception as e:  # the row's own failure
                            outs.append(None)
                            errs.append({"code": type(e).__name__, "message": str(e)})
            yield pd.DataFrame({"request_id": [str(i) for i in ids], "output": outs, "error": errs})

    return requests.select(id_col, body_col).mapInPandas(run, OUTPUT_SCHEMA)
