"""Data-parallel network training: shards train copies, Spark merges them, epoch by epoch.

One epoch is one synchronous round (``data_parallel_round``):

1. the current weights are broadcast (their size is checked);
2. rows are grouped by shard and each group trains a copy with RMSprop over
   its rows in a keyed shuffled order, in one ``applyInPandas`` task;
3. the shard copies are written under the run folder, which is what a
   restart resumes from;
4. the copies are merged on the executors by the row-weighted mean of every
   value (``models.merge_replicas``) and only the merged model, whose size
   is that of the network, returns to the Spark driver for the next round.

The shard count is an argument, because it shapes the trained model: one task
holds one shard's rows.  Evaluation scores rows with the
broadcast model in ``mapInPandas`` and aggregates metrics in Spark.
"""

from __future__ import annotations

import datetime
import json

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from kiln import session
from kiln.functions import network
from kiln.functions.keys import key_hash
from kiln.operators import images, manifests, scoring
from kiln.plans import food, models, pets
from kiln.sources import folders
from kiln.sources.tables import read_table, table_path

SEED = 42
NUM_SHARDS = 4  # copies trained side by side; more shards train larger collections, and give another model

# Training and scoring both feed networks pixel values from 0 to 1.
PIXEL_SCALE = 1.0 / 255.0

# The food network: two 3x3 'same' convolutions with 2x2 pooling, then two dense layers.
FOOD_ARCHITECTURE = [
    {"name": "input", "type": "input", "activation": None, "config": {"shape": [32, 32, 3], "rescale": PIXEL_SCALE}},
    {"name": "conv2d_1", "type": "conv2d", "activation": "relu", "config": {"filters": 4, "kernel": [3, 3]}},
    {"name": "max_pool_1", "type": "max_pool", "activation": None, "config": {"pool": [2, 2]}},
    {"name": "conv2d_2", "type": "conv2d", "activation": "relu", "config": {"filters": 8, "kernel": [3, 3]}},
    {"name": "max_pool_2", "type": "max_pool", "activation": None, "config": {"pool": [2, 2]}},
    {"name": "flatten", "type": "flatten", "activation": None, "config": {}},
    {"name": "dense_1", "type": "dense", "activation": "relu", "config": {"units": 32}},
    {"name": "dense_2", "type": "dense", "activation": "softmax", "config": {"units": 101}},
]

# The pet network has the same base, a dropout and a one-unit sigmoid top.
PET_ARCHITECTURE = FOOD_ARCHITECTURE[:6] + [
    {"name": "dropout_1", "type": "dropout", "activation": None, "config": {"rate": 0.5}},
    {"name": "dense_1", "type": "dense", "activation": "relu", "config": {"units": 16}},
    {"name": "dense_2", "type": "dense", "activation": "sigmoid", "config": {"units": 1}},
]

# Transfer-learning head over the 512 extracted pet features.
HEAD_ARCHITECTURE = [
    {"name": "input", "type": "input", "activation": None, "config": {"shape": [512]}},
    {"name": "dense_1", "type": "dense", "activation": "relu", "config": {"units": 256}},
    {"name": "dropout_1", "type": "dropout", "activation": None, "config": {"rate": 0.5}},
    {"name": "dense_2", "type": "dense", "activation": "sigmoid", "config": {"units": 1}},
]

NETWORK_INPUT = 32

REPLICA_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("epoch", IntegerType()), StructField("shard", IntegerType()),
    StructField("n_rows", LongType()), StructField("layer_name", StringType()), StructField("param_name", StringType()),
    StructField("written_at", TimestampType()), StructField("values", ArrayType(FloatType())),
    StructField("loss_sum", DoubleType()), StructField("acc_sum", DoubleType()), StructField("n_batches", IntegerType()),
])


def fresh_layers(architecture: list[dict], seed: int = SEED) -> list[dict]:
    return network.init_layers([dict(layer) for layer in architecture], np.random.default_rng(seed))


def tensors(layers: list[dict]) -> list[tuple[str, str, np.ndarray]]:
    return [(l["name"], p, l[p]) for l in layers for p in ("kernel", "bias") if p in l]


def with_values(layers: list[dict], values: dict[tuple[str, str], np.ndarray]) -> list[dict]:
    """Copy ``layers`` with tensors replaced by ``values`` keyed on (layer_name, param_name)."""
    out = []
    for layer in layers:
        new = dict(layer)
        for p in ("kernel", "bias"):
            if p in layer:
                new[p] = np.asarray(values[(layer["name"], p)], dtype=np.float64).reshape(layer[p].shape)
        out.append(new)
    return out


def with_shards(df: DataFrame, keys: list[str], num_shards: int = NUM_SHARDS, seed: int = SEED) -> DataFrame:
    return df.withColumn("shard", F.pmod(key_hash(keys, seed, "train-shard"), F.lit(num_shards)).cast("int"))


def _inputs(pdf: pd.DataFrame, kind: str) -> np.ndarray:
    if kind == "features":
        return np.stack([np.asarray(v, dtype=np.float64) for v in pdf["features"]])
    h, w, c = int(pdf["height"].iloc[0]), int(pdf["width"].iloc[0]), int(pdf["channels"].iloc[0])
    return np.stack([np.frombuffer(b, dtype=np.uint8) for b in pdf["pixels"]]).reshape(-1, h, w, c)


def _targets(pdf: pd.DataFrame, n_out: int) -> np.ndarray:
    y = pdf["target"].to_numpy().astype(np.int64)
    if n_out == 1:
        return y.reshape(-1, 1).astype(np.float64)
    out = np.zeros((len(y), n_out))
    out[np.arange(len(y)), y] = 1.0
    return out


def data_parallel_round(rows: DataFrame, layers: list[dict], epoch: int, run_id: str, run_dir: str, *,
                        kind: str, loss: str, batch_size: int, lr: float, seed: int = SEED):
    """One synchronous epoch over ``rows`` (columns: shard, order_key, target and pixels or features).

    Rows are cut into batches of ``batch_size``, or by their ``step`` where that column is there.
    Writes the shard copies to ``run_dir/replicas/epoch=<epoch>``, merges
    them and returns (merged layers, n_rows, mean batch loss, mean batch accuracy).
    """
    spark = rows.sparkSession
    size = sum(v.size for _, _, v in tensors(layers))
    if size > scoring.MAX_BROADCAST_VALUES:
        raise ValueError(f"a model of {size} values is over the broadcast limit")
    bc = spark.sparkContext.broadcast(layers)
    n_out = [l for l in layers if l["type"] == "dense"][-1]["config"]["units"]
    written_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("order_key", kind="stable")
        shard = int(pdf["shard"].iloc[0])
        net = [dict(l) for l in bc.value]
        for l in net:
            for p in ("kernel", "bias"):
                if p in l:
                    l[p] = np.array(l[p], dtype=np.float64)
        rng = np.random.default_rng([seed, epoch, shard])
        steps = pdf["step"].to_numpy() if "step" in pdf else None
        losses, accs, _ = network.train_batches(net, _inputs(pdf, kind), _targets(pdf, n_out), batch_size, lr,
                                                loss, rng, steps=steps, scale=PIXEL_SCALE if kind == "pixels" else None)
        out = [(run_id, epoch, shard, len(pdf), name, p, written_at, v.astype(np.float32).reshape(-1),
                float(np.sum(losses)), float(np.sum(accs)), len(losses)) for name, p, v in tensors(net)]
        return pd.DataFrame(out, columns=REPLICA_SCHEMA.names)

    copies = rows.groupBy("shard").applyInPandas(train, REPLICA_SCHEMA)
    epoch_dir = folders.join(run_dir, "replicas", f"epoch={epoch}")
    copies.drop("epoch").write.mode("errorifexists").parquet(epoch_dir)
    stored = spark.read.parquet(epoch_dir).withColumn("epoch", F.lit(epoch).cast("int"))
    return merge_round(stored, layers)


def merge_round(stored: DataFrame, layers: list[dict]):
    stats = (stored.select("shard", "n_rows", "loss_sum", "acc_sum", "n_batches").dropDuplicates(["shard"])
             .agg(F.sum("n_rows"), F.sum("loss_sum"), F.sum("acc_sum"), F.sum("n_batches")).first())
    merged = models.merge_replicas(stored).select("layer_name", "param_name", "values").collect()
    values = {(r.layer_name, r.param_name): np.asarray(r["values"], dtype=np.float64) for r in merged}
    n_batches = stats[3] or 0
    return (with_values(layers, values), int(stats[0] or 0),
            stats[1] / n_batches if n_batches else None, stats[2] / n_batches if n_batches else None)


def save_model(spark: SparkSession, layers: list[dict], model_name: str, path: str) -> None:
    """Write a model as weight rows (one per layer and tensor) in the layout of the weight table."""
    rows = []
    for ix, l in enumerate(layers):
        params = [(p, l[p]) for p in ("kernel", "bias") if p in l] or [(None, None)]
        for p, v in params:
            rows.append((model_name, ix, l["name"], l["type"], l.get("activation"), json.dumps(l["config"]), p,
                         None if v is None else [int(s) for s in v.shape],
                         None if v is None else [float(x) for x in np.asarray(v, dtype=np.float32).reshape(-1)]))
    schema = ("model_name string, layer_ix int, layer_name string, layer_type string, activation string, "
              "config string, param_name string, shape array<int>, values array<float>")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def predict(df: DataFrame, layers: list[dict], kind: str, out_col: str = "probs") -> DataFrame:
    """Network outputs per row for pixel or feature inputs, with the model broadcast."""
    if kind == "pixels":
        return scoring.score_images(df, layers, out_col)
    bc = df.sparkSession.sparkContext.broadcast(layers)
    kept = [f for f in df.schema.fields if f.name != "features"]
    schema = StructType(kept + [StructField(out_col, ArrayType(FloatType()))])

    def run(batches):
        net = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            out = network.forward(net, _inputs(pdf, "features")).astype(np.float32)
            res = pdf.drop(columns=["features"])
            res[out_col] = list(out)
            yield res[[f.name for f in schema.fields]]

    return df.mapInPandas(run, schema)


def evaluate(df: DataFrame, layers: list[dict], kind: str, loss: str) -> tuple[int, float | None, float | None]:
    """Row count, mean loss and accuracy of ``layers`` over ``df`` (column ``target``)."""
    scored = predict(df, layers, kind)
    def clip(c):
        return F.least(F.greatest(c.cast("double"), F.lit(1e-7)), F.lit(1 - 1e-7))

    if loss == "categorical":
        p = clip(F.element_at("probs", F.col("target") + 1))
        row_loss = -F.log(p)
        correct = F.array_position("probs", F.array_max("probs")) - 1 == F.col("target")
    elif loss == "binary" and len([1 for l in layers if l["type"] == "dense" and l["config"]["units"] == 1]):
        p = clip(F.element_at("probs", 1))
        y = F.col("target").cast("double")
        row_loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
        correct = (p > 0.5) == (F.col("target") == 1)
    else:
        terms = F.transform("probs", lambda q, i: F.when(i == F.col("target"), -F.log(clip(q)))
                            .otherwise(-F.log(1 - clip(q))))
        row_loss = F.aggregate(terms, F.lit(0.0).cast("double"), lambda a, x: a + x) / F.size("probs")
        correct = F.array_position("probs", F.array_max("probs")) - 1 == F.col("target")
    r = scored.agg(F.count(F.lit(1)), F.avg(row_loss), F.avg(correct.cast("double"))).first()
    return int(r[0]), r[1], r[2]


def fit(rows: DataFrame, layers: list[dict], epochs: range, run_id: str, run_dir: str, *, kind: str, loss: str,
        batch_size: int, lr: float, validation: DataFrame | None = None, rows_for_epoch=None) -> tuple:
    """Run ``epochs`` rounds, saving the merged model after each; returns (layers, history rows)."""
    spark = rows.sparkSession
    history = []
    for epoch in epochs:
        epoch_rows = rows_for_epoch(epoch) if rows_for_epoch else rows
        layers, n_rows, tr_loss, tr_acc = data_parallel_round(
            epoch_rows, layers, epoch, run_id, run_dir, kind=kind, loss=loss, batch_size=batch_size, lr=lr)
        save_model(spark, layers, run_id, folders.join(run_dir, "models", f"epoch={epoch}"))
        entry = {"epoch": epoch, "n_rows": n_rows, "train_loss": tr_loss, "train_accuracy": tr_acc}
        if validation is not None:
            n_val, v_loss, v_acc = evaluate(validation, layers, kind, loss)
            entry.update({"val_rows": n_val, "val_loss": v_loss, "val_accuracy": v_acc})
        history.append(entry)
    save_model(spark, layers, run_id, folders.join(run_dir, "final_model"))
    return layers, history


HISTORY_SCHEMA = ("epoch int, n_rows bigint, train_loss double, train_accuracy double, "
                  "val_rows bigint, val_loss double, val_accuracy double")


def _history_df(spark, history):
    cols = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(h.get(c) for c in cols) for h in history], HISTORY_SCHEMA)


# ------------------------------------------------------------ food network

def food_rows(spark: SparkSession, root: str, caps=None) -> DataFrame:
    """Prepared food samples resized to the network input, with target, shard and a keyed order."""
    samples = food.prepared_samples(spark, root, caps=caps)
    small = images.resize_images(samples.select("split", "file_id", "class_ix", "height", "width", "channels",
                                                "pixels"), NETWORK_INPUT, NETWORK_INPUT)
    return small.withColumn("target", F.col("class_ix"))


def _train_rows(df: DataFrame, keys: list[str], num_shards: int = NUM_SHARDS, epoch_seed: int = SEED) -> DataFrame:
    return with_shards(df, keys, num_shards).withColumn("order_key", key_hash(keys, epoch_seed, "order"))


def food_cnn_training_job(spark: SparkSession, root: str, epochs: int = 5, batch_size: int = 5,
                          lr: float = 1e-3, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Train the 101-class network data-parallel on the prepared train samples; evaluate on test each epoch."""
    rows = session.reliable_checkpoint(food_rows(spark, root))
    train = _train_rows(rows.where(F.col("split") == manifests.TRAIN), ["file_id"], num_shards)
    test = rows.where(F.col("split") == manifests.TEST)
    run_dir = session.fresh_dir(spark, "food_cnn_training")
    _, history = fit(train, fresh_layers(FOOD_ARCHITECTURE), range(1, epochs + 1), "food_cnn", run_dir,
                     kind="pixels", loss="categorical", batch_size=batch_size, lr=lr, validation=test)
    return _history_df(spark, history)


def food_cnn_holdout_variant_job(spark: SparkSession, root: str) -> DataFrame:
    """Variant: 20 train and 50 test per class, binary loss on the softmax, 2 epochs, batch 2, 10% holdout."""
    caps = {manifests.TRAIN: 20, manifests.TEST: 50}
    rows = session.reliable_checkpoint(food_rows(spark, root, caps))
    train_all = _train_rows(rows.where(F.col("split") == manifests.TRAIN), ["file_id"])
    roles = food.holdout_tail(train_all, "shard", "file_id")
    train = roles.where(F.col("role") == "train").drop("role")
    holdout = roles.where(F.col("role") == "validation").drop("role")
    run_dir = session.fresh_dir(spark, "food_cnn_variant")
    layers, history = fit(train, fresh_layers(FOOD_ARCHITECTURE), range(1, 3), "food_cnn_variant", run_dir,
                          kind="pixels", loss="binary", batch_size=2, lr=1e-3, validation=holdout)
    n_test, t_loss, t_acc = evaluate(rows.where(F.col("split") == manifests.TEST), layers, "pixels", "binary")
    return _history_df(spark, history).withColumn("test_rows", F.lit(n_test).cast("bigint")) \
        .withColumn("test_loss", F.lit(t_loss).cast("double")).withColumn("test_accuracy", F.lit(t_acc).cast("double"))


def data_parallel_epoch(spark: SparkSession, root: str) -> DataFrame:
    """One synchronous round from the stored food network: shard copies trained and merged."""
    stored = scoring.load_layers(read_table(spark, root, "model_weights"), models.FOOD_MODEL)
    layers = [dict(l, **{p: np.asarray(l[p], dtype=np.float64) for p in ("kernel", "bias") if p in l})
              for l in stored]
    train = _train_rows(food_rows(spark, root).where(F.col("split") == manifests.TRAIN), ["file_id"])
    run_dir = session.fresh_dir(spark, "food_round")
    data_parallel_round(train, layers, 1, "food_round", run_dir, kind="pixels", loss="categorical",
                        batch_size=5, lr=1e-3)
    stored_copies = spark.read.parquet(folders.join(run_dir, "replicas", "epoch=1")).withColumn(
        "epoch", F.lit(1).cast("int"))
    return models.merge_replicas(stored_copies)


PLANNED_EPOCHS = 5


def food_training_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume the stopped run from its last complete merged epoch and run the remaining planned epochs."""
    replicas = read_table(spark, root, "replica_weights")
    runs = replicas.select("run_id").distinct().limit(2).collect()
    if len(runs) != 1:
        raise ValueError("expected the replica table to hold exactly one run")
    run_id = runs[0].run_id
    epochs = models.shard_epochs(replicas.dropDuplicates(["run_id", "epoch", "layer_name", "param_name", "shard"]))
    last = epochs.where("complete").agg(F.max("epoch")).first()[0] or 0
    run_dir = session.fresh_dir(spark, "food_resume")
    (epochs.where(~F.col("complete")).write.mode("errorifexists").parquet(folders.join(run_dir, "discarded_epochs")))
    template = fresh_layers(FOOD_ARCHITECTURE)
    if last:
        merged = models.merge_replicas(replicas.where(F.col("epoch") == last)).collect()
        layers = with_values(template, {(r.layer_name, r.param_name): np.asarray(r["values"]) for r in merged})
    else:
        layers = template
    # Every epoch reads the same samples, so they are decoded and resized once.
    rows = session.reliable_checkpoint(food_rows(spark, root).where(F.col("split") == manifests.TRAIN))
    train = _train_rows(rows, ["file_id"])
    _, history = fit(train, layers, range(last + 1, PLANNED_EPOCHS + 1), run_id, run_dir,
                     kind="pixels", loss="categorical", batch_size=5, lr=1e-3)
    return spark.createDataFrame([(h["epoch"], h["n_rows"], h["train_loss"]) for h in history],
                                 "epoch int, n_rows bigint, train_loss double")


def food_head_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Train a new classifier on the stored food network's frozen features and score the test split with it.

    The features of every usable image are written once for each split it is in.  The new
    classifier is a multinomial logistic regression over all food classes.  It is saved, and
    its loss and accuracy on the test split go to a report.
    """
    out = session.fresh_dir(spark, "food_head")
    layers = scoring.load_layers(read_table(spark, root, "model_weights"), models.FOOD_MODEL)
    pixels = models.valid_food_pixels(spark, root).select("file_id", "class_ix", "height", "width", "channels", "pixels")
    splits = food.manifest_split(spark, root).select("file_id", "split")
    scoring.score_images(pixels, layers, "features", upto="flatten").join(splits, "file_id").write.parquet(folders.join(out, "features"))
    rows = spark.read.parquet(folders.join(out, "features")).withColumn("vector", array_to_vector("features"))
    head = LogisticRegression(featuresCol="vector", labelCol="class_ix", family="multinomial", regParam=0.01, maxIter=100)
    head = head.fit(rows.where(F.col("split") == manifests.TRAIN))
    head.write().save(folders.join(out, "classifier"))
    # Classes after the last one met in training have no output of their own.
    n_classes = food.class_dictionary(spark, root).agg(F.max("class_ix")).first()[0] + 1
    unmet = F.array_repeat(F.lit(0.0).cast("float"), max(0, n_classes - head.numClasses))
    scored = head.transform(rows.where(F.col("split") == manifests.TEST)).select(
        "file_id", "class_ix", F.concat(vector_to_array("probability", "float32"), unmet).alias("probs"))
    scoring.with_prediction(scored).write.parquet(folders.join(out, "test_scores"))
    stored = spark.read.parquet(folders.join(out, "test_scores"))
    session.write_report(folders.join(out, "report.json"), models.evaluation(stored).first().asDict())
    return stored


# ------------------------------------------------------------ pet networks

HEAD_EPOCHS, HEAD_BATCH, HEAD_LR = 10, 20, 2e-5


def head_folder(spark: SparkSession, root: str) -> str:
    """Train the dense head on the extracted features once: history, validation scores and the model."""
    out = session.job_dir(spark, "pet_dense_head", table_path(root, "pet_archives"),
                          table_path(root, "model_weights"))

    def write(folder: str) -> None:
        feats = models.pet_features(spark, root).withColumn("target", F.col("label"))
        train = _train_rows(feats.where(F.col("split") == "train"), ["class_name", "pet_id"])
        val = feats.where(F.col("split") == "validation")
        layers, history = fit(train, fresh_layers(HEAD_ARCHITECTURE), range(1, HEAD_EPOCHS + 1), "pet_dense_head",
                              folder, kind="features", loss="binary", batch_size=HEAD_BATCH, lr=HEAD_LR,
                              validation=val)
        _history_df(spark, history).write.mode("errorifexists").parquet(folders.join(folder, "history"))
        scored = predict(val, layers, "features")
        (scored.select("class_name", "pet_id", "label", F.element_at("probs", 1).cast("double").alias("probability"))
         .write.mode("errorifexists").parquet(folders.join(folder, "validation_scores")))

    folders.materialize_once(out, write)
    return out


def pet_dense_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation images scored by the dense head trained on the extracted pet features."""
    return spark.read.parquet(folders.join(head_folder(spark, root), "validation_scores"))


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Per epoch, loss and accuracy on the training rows (batch means) and the validation rows."""
    h = spark.read.parquet(folders.join(head_folder(spark, root), "history"))
    train = h.select("epoch", F.lit("train").alias("split"), "n_rows", F.col("train_loss").alias("loss"),
                     F.col("train_accuracy").alias("accuracy"))
    val = h.select("epoch", F.lit("validation").alias("split"), F.col("val_rows").alias("n_rows"),
                   F.col("val_loss").alias("loss"), F.col("val_accuracy").alias("accuracy"))
    return train.unionByName(val)


AUG_EPOCHS, AUG_STEPS, AUG_BATCH = 10, 100, 32


def pet_augmented_cnn_job(spark: SparkSession, root: str, num_shards: int = NUM_SHARDS) -> DataFrame:
    """Binary network trained on freshly augmented batches, 10 epochs of 100 steps, validated each epoch.

    Each epoch's steps come from ``pets.minibatches``; the samples of every
    step get their own augmentation draw (keyed on sample, epoch and step),
    are resized to the network input, and a step's rows stay together on
    one shard so each batch is trained as drawn.
    """
    base = pets.samples(spark, root).withColumn("target", F.col("label"))
    keys = ["class_name", "pet_id"]
    plan = session.reliable_checkpoint(
        pets.minibatches(base.where(F.col("split") == "train").select(*keys), keys, AUG_BATCH, AUG_STEPS, AUG_EPOCHS))
    train = base.where(F.col("split") == "train")
    val = images.resize_images(base.where(F.col("split") == "validation"), NETWORK_INPUT, NETWORK_INPUT)
    run_dir = session.fresh_dir(spark, "pet_augmented_cnn")

    def rows_for_epoch(epoch: int) -> DataFrame:
        steps = plan.where(F.col("epoch") == epoch)
        drawn = steps.join(train, keys).withColumn("_k", F.concat_ws(":", "step", *keys))
        aug = images.apply_augmentation(images.augment_parameters(
            drawn, ["_k", "epoch"], pets.SEED, rotation_range=pets.ROTATION_RANGE, shift_range=pets.SHIFT_RANGE,
            shear_range=pets.SHEAR_RANGE, zoom_range=pets.ZOOM_RANGE, tag="train-augment"))
        small = images.resize_images(aug, NETWORK_INPUT, NETWORK_INPUT)
        return (small.withColumn("shard", F.pmod(F.col("step"), F.lit(num_shards)).cast("int"))
                .withColumn("order_key", F.col("step") * F.lit(1 << 32) + key_hash(keys, epoch, "order")))

    _, history = fit(train, fresh_layers(PET_ARCHITECTURE), range(1, AUG_EPOCHS + 1), "pet_augmented_cnn", run_dir,
                     kind="pixels", loss="binary", batch_size=AUG_BATCH, lr=1e-3, validation=val,
                     rows_for_epoch=rows_for_epoch)
    return _history_df(spark, history)
