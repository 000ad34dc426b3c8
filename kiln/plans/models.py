"""Stored-network jobs: summaries, save and load, weight merging, scoring and evaluation.

Weights live in the ``model_weights`` table (one row per layer and parameter
tensor) and per-shard training copies in ``replica_weights``.  Scoring jobs
broadcast one model (its size is checked) and run its forward pass over
Arrow batches of images on the executors; metrics are Spark aggregates over
the scored rows, so only one small row per split reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import session
from kiln.functions import tensors
from kiln.operators import images, manifests, metrics, scoring
from kiln.operators.files import VERSION_ORDER, current_files
from kiln.plans import food, pets
from kiln.sources import folders
from kiln.sources.tables import read_table, table_path

FOOD_MODEL = "food_small_cnn"
PET_MODEL = "pet_small_cnn"
NETWORK_INPUT = 32
CLIP = 1e-7
PIECE = 1 << 14  # values of a tensor that one task merges at once


def _weights(spark, root):
    return read_table(spark, root, "model_weights")


def _unique_weights(spark, root):
    return _weights(spark, root).dropDuplicates(["model_name", "layer_ix", "param_name"])


def _n_values():
    return F.coalesce(F.size("values"), F.lit(0)).cast("bigint")


def value_checksum(col: str = "values") -> F.Column:
    """Sum over positions i of (i + 1) * value in double; null for a null array."""
    weighted = F.transform(F.col(col), lambda v, i: (i + 1).cast("double") * v.cast("double"))
    return F.aggregate(weighted, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


# ------------------------------------------------------------ structure

def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per model and layer: type, output shape, parameter count and the model's total."""
    w = _unique_weights(spark, root)
    per_layer = (w.groupBy("model_name", "layer_ix")
                 .agg(F.first("layer_name").alias("layer_name"), F.first("layer_type").alias("layer_type"),
                      F.sum(_n_values()).alias("n_params")))
    shapes = scoring.layer_output_shapes(w)
    total = F.sum("n_params").over(Window.partitionBy("model_name"))
    return (per_layer.join(shapes, ["model_name", "layer_ix"])
            .select("model_name", "layer_ix", "layer_name", "layer_type", "output_shape",
                    F.col("n_params").cast("bigint"), total.cast("bigint").alias("total_params")))


def save_models(spark: SparkSession, root: str, out: str) -> None:
    """Write each model's architecture (one row per layer) and weights, one folder per model."""
    w = _unique_weights(spark, root)
    (w.select("model_name", "layer_ix", "layer_name", "layer_type", "activation", "config")
     .dropDuplicates(["model_name", "layer_ix"])
     .write.mode("errorifexists").partitionBy("model_name").parquet(folders.join(out, "architecture")))
    (w.select("model_name", "layer_ix", "param_name", "shape", "values")
     .write.mode("errorifexists").partitionBy("model_name").parquet(folders.join(out, "weights")))


def load_models(spark: SparkSession, out: str) -> DataFrame:
    arch = spark.read.parquet(folders.join(out, "architecture"))
    weights = spark.read.parquet(folders.join(out, "weights"))
    return weights.join(arch, ["model_name", "layer_ix"])


def model_save_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save every stored model and load it back; one row per loaded parameter row."""
    out = session.fresh_dir(spark, "model_roundtrip")
    save_models(spark, root, out)
    loaded = load_models(spark, out)
    return loaded.select("model_name", "layer_ix", "layer_name", "param_name", "shape",
                         _n_values().alias("n_values"), value_checksum().alias("checksum"))


def without_top(weights: DataFrame, include_top: bool = False) -> DataFrame:
    """The layers up to and including each model's flatten layer (all layers with ``include_top``).

    A model without a flatten layer has no classifier top to drop and is kept whole.
    """
    if include_top:
        return weights
    cut = (weights.where(F.col("layer_type") == "flatten").groupBy("model_name")
           .agg(F.min("layer_ix").alias("_cut")))
    return (weights.join(cut, "model_name", "left")
            .where(F.col("_cut").isNull() | (F.col("layer_ix") <= F.col("_cut"))).drop("_cut"))


def model_load_without_top(spark: SparkSession, root: str) -> DataFrame:
    """Each stored model's convolutional base: every layer up to its flatten."""
    base = without_top(_unique_weights(spark, root))
    return base.select("model_name", "layer_ix", "layer_name", "layer_type", "param_name",
                       _n_values().alias("n_values"))


# ------------------------------------------------------------ merging shard copies

def shard_epochs(replicas: DataFrame) -> DataFrame:
    """Per run and epoch: shards reported, shards expected, and whether the epoch is complete."""
    keyed = replicas.select("run_id", "epoch", "shard").distinct()
    expected = keyed.groupBy("run_id").agg(F.countDistinct("shard").alias("n_expected"))
    reported = keyed.groupBy("run_id", "epoch").agg(F.count(F.lit(1)).alias("n_reported"))
    return (reported.join(expected, "run_id")
            .withColumn("complete", F.col("n_reported") == F.col("n_expected")))


def merge_replicas(replicas: DataFrame) -> DataFrame:
    """Row-weighted mean of every value over the shards of each complete epoch.

    Arrays are cut into pieces of ``PIECE`` values.  A task merges the shards' copies of
    one piece, whatever the size of a tensor, and the pieces are joined in order.
    """
    key = ["run_id", "epoch", "layer_name", "param_name", "shard"]
    rows = replicas.dropDuplicates(key)
    complete = shard_epochs(rows).where("complete").select("run_id", "epoch")
    rows = rows.join(complete, ["run_id", "epoch"], "left_semi")
    tensor = ["run_id", "epoch", "layer_name", "param_name"]
    starts = F.sequence(F.lit(1), F.greatest(F.size("values"), F.lit(1)), F.lit(PIECE))
    pieces = rows.select(*tensor, "shard", "n_rows", "values", F.explode(starts).alias("start")).select(
        *tensor, "start", F.struct("shard", "n_rows", F.slice("values", F.col("start"), F.lit(PIECE)).alias("part")).alias("copy"))
    copies = pieces.groupBy(*tensor, "start").agg(F.array_sort(F.collect_list("copy")).alias("copies"))
    total = F.aggregate("copies", F.lit(0).cast("bigint"), lambda n, copy: n + copy["n_rows"])
    zeros = F.transform(F.col("copies")[0]["part"], lambda _: F.lit(0.0).cast("double"))
    added = F.aggregate("copies", zeros, lambda sums, copy: F.zip_with(sums, copy["part"], lambda s, v: s + v.cast("double") * copy["n_rows"]))
    merged = copies.select(*tensor, F.size("copies").alias("n_shards"), total.alias("n_rows"), F.struct("start", added.alias("sums")).alias("piece"))
    return merged.groupBy(*tensor, "n_shards", "n_rows").agg(F.array_sort(F.collect_list("piece")).alias("pieces")).select(
        *tensor, "n_shards", "n_rows",
        F.flatten(F.transform("pieces", lambda p: F.transform(p["sums"], lambda s: (s / F.col("n_rows")).cast("float")))).alias("values"))


def replica_weight_average(spark: SparkSession, root: str) -> DataFrame:
    """Merged weights of every complete epoch; incomplete epochs are written to a report table."""
    replicas = read_table(spark, root, "replica_weights")
    out = session.fresh_dir(spark, "replica_merge")
    (shard_epochs(replicas.dropDuplicates(["run_id", "epoch", "layer_name", "param_name", "shard"]))
     .where(~F.col("complete")).drop("complete")
     .write.mode("errorifexists").parquet(folders.join(out, "incomplete_epochs")))
    return merge_replicas(replicas)


def food_run_data_changes(spark: SparkSession, root: str) -> DataFrame:
    """Food files added or replaced since the last complete epoch of each training run.

    Only events listed after that epoch's last weight copy can change what a path holds, so
    runs meet the current files by that time alone; older versions are then looked up by path.
    """
    replicas = read_table(spark, root, "replica_weights").select("run_id", "epoch", "shard", "written_at")
    last = shard_epochs(replicas).where("complete").groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    cuts = replicas.join(last, ["run_id", "epoch"]).groupBy("run_id").agg(F.max("written_at").alias("cut"))
    events = read_table(spark, root, "image_files").select("path", *VERSION_ORDER)
    now = current_files(events).select("path", "file_id", "listed_at")
    changed = now.join(cuts, F.col("listed_at") > F.col("cut")).select("run_id", "cut", "path", "file_id")
    older = events.withColumnsRenamed({"file_id": "old_id", "path": "old_path"})
    before = F.max_by("old_id", F.struct("modified_at", "listed_at", "old_id")).alias("old_file_id")
    found = changed.join(older, (F.col("path") == F.col("old_path")) & (F.col("listed_at") <= F.col("cut")), "left")
    return found.groupBy("run_id", "path", "file_id").agg(before).select(
        "run_id", "path", F.when(F.col("old_file_id").isNull(), "added").otherwise("replaced").alias("change"), "file_id", "old_file_id")


# ------------------------------------------------------------ food network scores

def valid_food_pixels(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Current food files of a known class that decode with 3 channels, resized to the network input.

    With ``split``, only files of that split are decoded.
    """
    listing = food.current_listing(spark, root).select("file_id", "class_name")
    known = manifests.attach_class_index(listing, food._classes(spark, root)).where(F.col("class_ix").isNotNull())
    if split:
        known = known.join(food.manifest_split(spark, root).where(F.col("split") == split), "file_id", "left_semi")
    pixels = food.current_pixels(spark, root, known.select("file_id")).where("channels = 3")
    return images.resize_images(pixels, NETWORK_INPUT, NETWORK_INPUT).join(known, "file_id")


def food_scores(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    layers = scoring.load_layers(_weights(spark, root), FOOD_MODEL)
    base = valid_food_pixels(spark, root, split).select("file_id", "class_name", "class_ix", "height", "width",
                                                  "channels", "pixels")
    return scoring.with_prediction(scoring.score_images(base, layers, "probs"))


def network_scores(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities and predicted index of every valid food image under the stored network."""
    return food_scores(spark, root).select("file_id", "class_ix", "probs", "predicted_ix")


def _p_true():
    p = F.element_at("probs", F.col("class_ix") + 1).cast("double")
    return F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))


def _split_scores(spark, root):
    split = food.manifest_split(spark, root).select("file_id", "split")
    return split.join(food_scores(spark, root), "file_id")


def evaluation(scored: DataFrame) -> DataFrame:
    """One row: n_rows, mean categorical loss and accuracy."""
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                      F.avg(-F.log(_p_true())).alias("loss"),
                      F.avg((F.col("predicted_ix") == F.col("class_ix")).cast("double")).alias("accuracy"))


def food_network_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Categorical loss and accuracy of the stored food network on the test split."""
    return evaluation(food_scores(spark, root, manifests.TEST))


def food_class_report(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored network finds each food class on the test split, and what it takes it for."""
    classes = food.class_dictionary(spark, root).select("class_ix", "class_name")
    return metrics.confusion(food_scores(spark, root, manifests.TEST).select("class_ix", "predicted_ix"), classes)


def food_run_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy on the food test split of the merged network of every complete epoch.

    Test images are decoded once and stored for all epochs.  Incomplete epochs go to a
    report, and the merged network of each run's last complete epoch is saved.
    """
    out = session.fresh_dir(spark, "food_learning_curve")
    merged_path, pixels_path = folders.join(out, "merged"), folders.join(out, "test_pixels")
    replica_weight_average(spark, root).write.parquet(merged_path)
    valid_food_pixels(spark, root, manifests.TEST).select("file_id", "class_ix", "height", "width", "channels", "pixels").write.parquet(pixels_path)
    merged, pixels = spark.read.parquet(merged_path), spark.read.parquet(pixels_path)
    base = scoring.model_rows(_weights(spark, root), FOOD_MODEL)
    last = merged.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    _with_values(base, merged.join(last, ["run_id", "epoch"])).write.parquet(folders.join(out, "last_networks"))

    curve = spark.createDataFrame([], "run_id string, epoch int, n_rows bigint, loss double, accuracy double")
    for run in merged.select("run_id", "epoch").distinct().orderBy("run_id", "epoch").collect():
        own = merged.where((F.col("run_id") == run.run_id) & (F.col("epoch") == run.epoch))
        scored = scoring.score_images(pixels, scoring.load_layers(_with_values(base, own), FOOD_MODEL), "probs")
        curve = curve.unionByName(evaluation(scoring.with_prediction(scored)).withColumns({"run_id": F.lit(run.run_id), "epoch": F.lit(run.epoch)}))
    return curve


def _with_values(model: DataFrame, merged: DataFrame) -> DataFrame:
    """A model's rows with the merged values of each run in place of its own; layers without parameters stay."""
    names = [c for c in model.columns if c != "values"]
    runs = merged.select("run_id", "epoch").distinct()
    return (model.select(*names).crossJoin(F.broadcast(runs))
            .join(merged.select("run_id", "epoch", "layer_name", "param_name", "values"), ["run_id", "epoch", "layer_name", "param_name"], "left")
            .select("run_id", "epoch", *names, "values"))


def network_split_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split: accuracy, categorical loss, and per-output binary loss and accuracy."""
    scored = _split_scores(spark, root)

    def clip(p):
        return F.least(F.greatest(p.cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))

    n_out = F.size("probs").cast("double")
    bin_loss = F.aggregate(
        F.transform("probs", lambda p, i: F.when(i == F.col("class_ix"), -F.log(clip(p)))
                    .otherwise(-F.log(1 - clip(p)))),
        F.lit(0.0).cast("double"), lambda a, x: a + x) / n_out
    bin_acc = F.aggregate(
        F.transform("probs", lambda p, i: ((clip(p) > 0.5) == (i == F.col("class_ix"))).cast("double")),
        F.lit(0.0).cast("double"), lambda a, x: a + x) / n_out
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg((F.col("predicted_ix") == F.col("class_ix")).cast("double")).alias("accuracy"),
        F.avg(-F.log(_p_true())).alias("categorical_loss"),
        F.avg(bin_loss).alias("binary_loss"),
        F.avg(bin_acc).alias("binary_accuracy"))
    splits = spark.createDataFrame([(s,) for s in manifests.SPLITS], "split string")
    return (splits.join(metrics, "split", "left")
            .select("split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "accuracy", "categorical_loss", "binary_loss", "binary_accuracy"))


def named_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class names through the inverse class dictionary, beside the true folder."""
    inverse = manifests.inverse_dictionary(read_table(spark, root, "class_list")).dropDuplicates(["class_ix"])
    inverse = inverse.select(F.col("class_ix").alias("predicted_ix"), F.col("class_name").alias("predicted_class"))
    scored = food_scores(spark, root).select("file_id", "predicted_ix", F.col("class_name").alias("true_class"))
    joined = scored.join(inverse, "predicted_ix", "left")
    return joined.select("file_id", "predicted_ix", "predicted_class", "true_class",
                         F.coalesce(F.col("predicted_class") == F.col("true_class"), F.lit(False)).alias("correct"))


# ------------------------------------------------------------ pet network

def pet_pixels(spark: SparkSession, root: str, split: str | None = None) -> DataFrame:
    """Every selected pet image (of ``split`` only, if given) that decodes, as RGB at the network's input size, with its label."""
    raw = pets.selected_bytes(spark, root).select("split", "class_name", "pet_id", "content")
    raw = raw if split is None else raw.where(F.col("split") == split)
    dec = images.decode_images(raw).where(F.col("status") == "ok").drop("status")
    dec = images.resize_images(images.to_rgb(dec), NETWORK_INPUT, NETWORK_INPUT)
    labels = pets.class_index(pets.pet_images(spark, root))
    return dec.join(labels.withColumnRenamed("class_ix", "label"), "class_name")


def feature_folder(spark: SparkSession, root: str) -> str:
    """Run the pet network's convolutional base once and write features with labels per split."""
    out = session.job_dir(spark, "pet_features", table_path(root, "pet_archives"), table_path(root, "model_weights"))

    def write(folder: str) -> None:
        base_rows = without_top(scoring.model_rows(_weights(spark, root), PET_MODEL))
        layers = scoring.load_layers(base_rows, PET_MODEL)
        feats = scoring.score_images(pet_pixels(spark, root), layers, "features", upto="flatten")
        (feats.select("split", "class_name", "pet_id", "label", "features")
         .write.mode("errorifexists").partitionBy("split").parquet(folders.join(folder, "features")))

    folders.materialize_once(out, write)
    return out


def pet_features(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(folders.join(feature_folder(spark, root), "features"))


def pet_feature_extraction_job(spark: SparkSession, root: str) -> DataFrame:
    """512 features of the frozen convolutional base for every decodable selected pet image."""
    return pet_features(spark, root).select("split", "class_name", "pet_id", "label", "features")


def feature_map_reshape(spark: SparkSession, root: str) -> DataFrame:
    """The pet network's feature maps as nested lists [y][x][channel], and flat as the small classifier takes them."""
    rows = scoring.model_rows(_weights(spark, root), PET_MODEL)
    pooled = rows.where("layer_type = 'max_pool'").select("layer_ix")
    last = scoring.layer_output_shapes(rows).join(pooled.distinct(), "layer_ix").orderBy(F.desc("layer_ix")).first()
    maps = pet_features(spark, root).select(
        "class_name", "pet_id", tensors.reshaped(F.col("features"), tuple(last.output_shape)).alias("feature_map"))
    return maps.withColumn("features", tensors.flat(F.col("feature_map"), len(last.output_shape)))


def pet_network_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Binary loss and accuracy of the full stored pet network on the test split."""
    layers = scoring.load_layers(_weights(spark, root), PET_MODEL)
    test = pet_pixels(spark, root, "test")
    scored = scoring.score_images(test, layers, "out")
    p = F.least(F.greatest(F.element_at("out", 1).cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col("label").cast("double")
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                      F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("loss"),
                      F.avg(((p > 0.5).cast("double") == y).cast("double")).alias("accuracy"))
