"""Stored networks: load them from weight tables and score image tables on the executors.

A network's weights are read from a weight table (one row per layer and
parameter tensor), collected once on the Spark driver after a size check, and
broadcast to the executors.  The size is that of the model, not of the data.
Scoring is one ``mapInArrow`` pass: a few images at a time become one NumPy
array and go through the network, whatever number of them Spark hands over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StructField, StructType

from kiln.functions import network
from kiln.operators.images import float_lists

# Largest number of parameter values a model may have and still be broadcast.
MAX_BROADCAST_VALUES = 50_000_000
PIXELS_AT_ONCE = 1 << 17  # positions of all images that go through a network together


def model_rows(weights: DataFrame, model_name: str) -> DataFrame:
    """One model's rows, with repeated (layer, parameter) rows counted once."""
    return (weights.where(F.col("model_name") == model_name)
            .dropDuplicates(["model_name", "layer_ix", "param_name"]))


def load_layers(weights: DataFrame, model_name: str, max_values: int = MAX_BROADCAST_VALUES) -> list[dict]:
    """Collect one model's layers after checking that its parameters fit a broadcast."""
    rows = model_rows(weights, model_name)
    n = rows.agg(F.sum(F.coalesce(F.size("values"), F.lit(0)).cast("bigint"))).first()[0] or 0
    if n > max_values:
        raise ValueError(f"model {model_name} has {n} values, more than the broadcast limit {max_values}")
    layers = network.layers_from_rows([r.asDict() for r in rows.collect()])
    if not layers:
        raise ValueError(f"no layers stored for model {model_name}")
    return layers


def input_scale(layers: list[dict]) -> float:
    first = layers[0]
    if first["type"] == "input":
        return float(first["config"].get("rescale", 1.0))
    return 1.0


def score_images(df: DataFrame, layers: list[dict], out_col: str = "output", upto: str | None = None) -> DataFrame:
    """Add ``out_col``, the network output (or the output up to layer type ``upto``) per image.

    ``df`` carries height, width, channels and pixels (uint8 bytes); every row
    must already have the network's input shape.  Pixel columns are dropped.
    """
    bc = df.sparkSession.sparkContext.broadcast(layers)
    scale = input_scale(layers)
    drop = {"pixels", "height", "width", "channels", "checksum"}
    kept = [f for f in df.schema.fields if f.name not in drop]
    schema = StructType(kept + [StructField(out_col, ArrayType(FloatType()))])
    names = [f.name for f in schema.fields]

    def run(batches):
        net = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            h, w, c = (batch.column(name)[0].as_py() for name in ("height", "width", "channels"))
            at_once = max(1, PIXELS_AT_ONCE // (h * w))
            for first in range(0, batch.num_rows, at_once):
                part = batch[first:first + at_once]
                x = np.stack([np.frombuffer(b.as_buffer(), dtype=np.uint8) for b in part.column("pixels")]).reshape(-1, h, w, c)
                out = network.forward(net, x.astype(np.float64) * scale, upto=upto).astype(np.float32)
                lists = float_lists(out.ravel(), np.full(len(out), out.shape[1]))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), lists], names=names)

    return df.where(F.col("pixels").isNotNull()).mapInArrow(run, schema)


def with_prediction(df: DataFrame, probs: str = "probs", out: str = "predicted_ix") -> DataFrame:
    """Index of the largest probability, ties to the smallest index (JVM-side)."""
    best = F.array_max(probs)
    return df.withColumn(out, (F.array_position(F.col(probs), best) - 1).cast("int"))


def summary_schema() -> StructType:
    return StructType([StructField("layer_ix", IntegerType()),
                       StructField("output_shape", ArrayType(IntegerType()))])


def layer_output_shapes(layer_rows: DataFrame) -> DataFrame:
    """Per model and layer the output shape, computed by walking each model's layers in order.

    One group is one model's layer list (a handful of small rows per layer),
    so the group size is bounded by the depth of the network.
    """
    meta = layer_rows.select("model_name", "layer_ix", "layer_type", "config").dropDuplicates(
        ["model_name", "layer_ix"])

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        import json
        pdf = pdf.sort_values("layer_ix")
        layers = [{"type": t, "config": json.loads(c or "{}")} for t, c in zip(pdf["layer_type"], pdf["config"])]
        shapes = network.output_shapes(layers)
        return pd.DataFrame({"model_name": pdf["model_name"].values, "layer_ix": pdf["layer_ix"].values,
                             "output_shape": shapes})

    return meta.groupBy("model_name").applyInPandas(
        walk, "model_name string, layer_ix int, output_shape array<int>")
