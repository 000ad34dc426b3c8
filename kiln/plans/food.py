"""Food-image jobs: class dictionary, manifests, current files, decoding, splits and samples.

Inputs are the ``image_files`` landing events (PNG bytes per event), the
``manifest_lines`` of the train and test manifests and the ``class_list``.
Per-image work (decode, resize, checksums) runs map-side in the scan stage,
so only small per-image summaries cross the shuffles; pixel buffers are only
carried for the rows a job keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import files as fl
from kiln.operators import images, manifests
from kiln.sources import folders
from kiln.sources.tables import read_table, table_path

NUM_CLASSES = 101
SAMPLE_SIZE = 200
QUOTA = {manifests.TRAIN: 100, manifests.TEST: 30}
SEED = 42


def _events(spark, root):
    return read_table(spark, root, "image_files")


def _classes(spark, root):
    return manifests.class_dictionary(read_table(spark, root, "class_list"))


def _entries(spark, root):
    return manifests.parse_manifest(read_table(spark, root, "manifest_lines"))


def current_listing(spark: SparkSession, root: str) -> DataFrame:
    """Current files with names, no bytes: file_id, path, class_name, file_name, length, modified_at."""
    return fl.file_listing(_events(spark, root))


def decoded_current(spark: SparkSession, root: str, resize_to: int | None = None,
                    keep_pixels: bool = False) -> DataFrame:
    """Decode every event map-side, optionally resize, then keep the current version per path.

    Decoding before the shuffle means the PNG bytes never move; a superseded
    version is decoded and then dropped, which costs less than shuffling bytes.
    """
    ev = _events(spark, root).select("file_id", "path", "modified_at", "listed_at", "content")
    dec = images.decode_images(ev)
    dec = dec.withColumn("orig_height", F.col("height")).withColumn("orig_width", F.col("width"))
    if resize_to is not None:
        dec = images.resize_images(dec, resize_to, resize_to)
    if not keep_pixels:
        dec = dec.drop("pixels")
    return fl.with_names(fl.current_files(dec))


def _valid(df):
    return (F.col("status") == "ok") & (F.col("channels") == 3)


# ------------------------------------------------------------ dictionary

def class_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each stripped class name with its 0-based line position as index."""
    return _classes(spark, root)


def sorted_class_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The class dictionary ranked by name in code-point order."""
    from kiln.operators.ranking import global_rank
    ranked = global_rank(_classes(spark, root), [F.col("class_name").cast("binary")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "class_name", "class_ix")


# ------------------------------------------------------------ manifests

def manifest_parse(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed manifest entries; malformed lines are written to a quarantine."""
    lines = read_table(spark, root, "manifest_lines")
    out = session.fresh_dir(spark, "manifest_parse")
    manifests.malformed_lines(lines).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    return manifests.parse_manifest(lines)


def manifest_grouped(spark: SparkSession, root: str) -> DataFrame:
    """File names per manifest and class folder, in line order with repeats."""
    return manifests.group_manifest(_entries(spark, root))


def class_file_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every current file by folder and name, without its bytes."""
    return current_listing(spark, root)


def manifest_split(spark: SparkSession, root: str) -> DataFrame:
    """Current files into train and test by exclusion against the other manifest."""
    listing = current_listing(spark, root).select("file_id", "path", "class_name", "file_name")
    split = manifests.split_by_manifest(listing, _entries(spark, root))
    return split.select("file_id", "split", "path", "class_name", "file_name", "unlisted")


def manifest_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Per folder: files listed in one, both or neither manifest, and entries with no file."""
    listing = current_listing(spark, root).select("class_name", "file_name")
    return manifests.leak_report(listing, _entries(spark, root))


def food_split_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every file and manifest line that the split by manifests leaks, drops, rejects or cannot parse."""
    return manifests.split_exceptions(current_listing(spark, root), read_table(spark, root, "manifest_lines"))


def _indexed(spark, root, listing):
    return manifests.attach_class_index(listing, _classes(spark, root))


def attach_class_index(spark: SparkSession, root: str) -> DataFrame:
    """Known files with their class index; files under unknown folders go to a quarantine."""
    listing = current_listing(spark, root).select("file_id", "path", "class_name")
    joined = _indexed(spark, root, listing)
    out = session.fresh_dir(spark, "attach_class_index")
    (joined.where(F.col("class_ix").isNull()).select("file_id", "path", "class_name")
     .withColumn("reason", F.lit("unknown class folder"))
     .write.mode("errorifexists").parquet(os.path.join(out, "quarantine")))
    return joined.where(F.col("class_ix").isNotNull()).select("file_id", "path", "class_name", "class_ix")


def one_hot_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each known file's class index as a 101-wide one-hot float array."""
    listing = current_listing(spark, root).select("file_id", "class_name")
    known = _indexed(spark, root, listing).where(F.col("class_ix").isNotNull())
    return known.select("file_id", "class_ix", manifests.one_hot("class_ix", NUM_CLASSES).alias("one_hot"))


# ------------------------------------------------------------ decoding

def image_decode(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: status ('ok', 'empty', 'undecodable'), shape and pixel checksum."""
    dec = decoded_current(spark, root)
    return dec.select("file_id", "status", "height", "width", "channels", "checksum")


def current_pixels(spark: SparkSession, root: str, only: DataFrame | None = None) -> DataFrame:
    """file_id and pixels of current files, each decoded once; files that do not decode are left out.

    Current versions, and those among them with a file_id in ``only``, are chosen on
    metadata.  Only their compressed bytes go on to be decoded.
    """
    keys = fl.file_listing(_events(spark, root)).select("file_id")
    keys = keys if only is None else keys.join(only, "file_id", "left_semi")
    content = _events(spark, root).select("file_id", "content").join(keys, "file_id", "left_semi").dropDuplicates(["file_id"])
    return images.decode_images(content).where("status = 'ok'")


def image_tensors(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable current image as shape [h, w, c] and its pixel values as floats."""
    return images.tensor_values(current_pixels(spark, root)).select("file_id", "shape", "values")


def rescaled_tensors(spark: SparkSession, root: str) -> DataFrame:
    """The same tensors multiplied by 1/255."""
    return images.tensor_values(current_pixels(spark, root), 1.0 / 255.0).select("file_id", "shape", "values")


def resize_images(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-sample resize of every decodable current image to 200 x 200, with the new checksum."""
    dec = decoded_current(spark, root, resize_to=SAMPLE_SIZE).where(F.col("status") == "ok")
    return dec.select("file_id", "height", "width", "channels", "checksum")


def image_shape_filter(spark: SparkSession, root: str) -> DataFrame:
    """Decodable current images that are 200 x 200 x 3 after resizing, i.e. RGB images."""
    dec = decoded_current(spark, root).where(_valid(None))
    return dec.select("file_id", "height", "width", "channels")


# ------------------------------------------------------------ samples

def _split_status(spark, root):
    """manifest_split rows with class index and decode status; one small row per (file, split)."""
    dec = decoded_current(spark, root).select("file_id", "path", "class_name", "file_name", "status", "channels")
    split = manifests.split_by_manifest(dec, _entries(spark, root))
    return _indexed(spark, root, split)


def _capped(split_status, caps=None):
    from pyspark.sql import Window
    caps = caps or QUOTA
    quota = F.when(F.col("split") == manifests.TRAIN, F.lit(caps[manifests.TRAIN])).otherwise(
        F.lit(caps[manifests.TEST]))
    w = Window.partitionBy("split", "class_name").orderBy("file_id")
    valid = split_status.where(F.col("class_ix").isNotNull() & _valid(None))
    # The literal bound lets Spark keep at most that many rows per class in
    # each task before the shuffle (a window group limit), so a large class
    # never reaches one task whole; the second bound is the split's quota.
    largest = max(caps.values())
    return (valid.withColumn("_n", F.row_number().over(w))
            .where((F.col("_n") <= F.lit(largest)) & (F.col("_n") <= quota)).drop("_n"))


def cap_per_class(spark: SparkSession, root: str) -> DataFrame:
    """At most 100 valid train and 30 valid test images per class; rejects use no quota."""
    return _capped(_split_status(spark, root)).select("split", "file_id", "class_name", "class_ix")


def dataset_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row count, tensor shape and label shape of the prepared train and test sets."""
    counts = _capped(_split_status(spark, root)).groupBy("split").agg(F.count(F.lit(1)).alias("n"))
    splits = spark.createDataFrame([(s,) for s in manifests.SPLITS], "split string")
    return (splits.join(counts, "split", "left")
            .select("split", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.array(*[F.lit(v) for v in (SAMPLE_SIZE, SAMPLE_SIZE, 3)]).alias("tensor_shape"),
                    F.array(F.lit(NUM_CLASSES)).alias("label_shape")))


def image_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split: listed images loaded, wrong shape, corrupt, unknown class or over quota."""
    rows = _split_status(spark, root)
    kept = _capped(rows).select("split", "file_id", F.lit(True).alias("loaded"))
    tagged = rows.join(kept, ["split", "file_id"], "left")
    unknown = F.col("class_ix").isNull()
    corrupt = ~unknown & (F.col("status") != "ok")
    wrong = ~unknown & (F.col("status") == "ok") & (F.col("channels") != 3)
    valid = ~unknown & _valid(None)
    loaded = F.coalesce("loaded", F.lit(False))

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_listed"), n(valid & loaded).alias("n_loaded"),
        n(wrong).alias("n_wrong_shape"), n(corrupt).alias("n_corrupt"),
        n(unknown).alias("n_unknown_class"), n(valid & ~loaded).alias("n_over_quota"))


def prepared_samples(spark: SparkSession, root: str, size: int = SAMPLE_SIZE, caps=None) -> DataFrame:
    """Kept (split, file) rows with resized pixels, class index and one-hot label.

    The kept set is decided on metadata; only its file bytes are fetched and
    decoded again.  The kept set is bounded by classes times quota, so the
    key side of that semi-join is broadcast after a size check.
    """
    kept = _capped(_split_status(spark, root), caps).select("split", "file_id", "class_ix")
    ev = _events(spark, root).select("file_id", "content").dropDuplicates(["file_id"])
    wanted = ev.join(kept.select("file_id").distinct(), "file_id", "left_semi")
    pix = images.resize_images(images.decode_images(wanted), size, size).drop("status")
    return (kept.join(pix, "file_id")
            .withColumn("label", manifests.one_hot("class_ix", NUM_CLASSES)))


def food_sample_preparation(spark: SparkSession, root: str) -> DataFrame:
    """Prepared train and test samples, written with their pixels; returns their summaries."""
    out = session.fresh_dir(spark, "food_samples")
    samples = prepared_samples(spark, root)
    (samples.select("split", "file_id", "class_ix", "label", "height", "width", "channels", "pixels", "checksum")
     .write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out, "samples")))
    stored = spark.read.parquet(os.path.join(out, "samples"))
    return stored.select("split", "file_id", "class_ix", "label", "checksum")


def shard_rows(spark: SparkSession, root: str, num_shards: int = 4) -> DataFrame:
    """Prepared train rows with a shard chosen by a hash of file_id and a seed."""
    from kiln.functions.keys import key_hash
    kept = _capped(_split_status(spark, root)).where(F.col("split") == manifests.TRAIN)
    return kept.select("file_id", "class_ix",
                       F.pmod(key_hash("file_id", SEED, "shard"), F.lit(num_shards)).cast("int").alias("shard"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Train samples spread over four worker shards by key, independent of class order."""
    return shard_rows(spark, root)


def holdout_tail(df: DataFrame, by: str, order: str, fraction: float = 0.1) -> DataFrame:
    """Role 'validation' for the last ``fraction`` of each group's rows in ``order``, else 'train'.

    A group can be large (a worker shard holds a share of all training rows),
    so rows are not numbered by a window per group, which would sort each
    group in one task.  ``global_rank`` numbers them over (group, order) with
    a range-partitioned sort, and each group's offset, from a table with one
    row per group, turns the global number into the position in the group.
    ``order`` must be unique within a group.
    """
    from kiln.operators.ranking import global_rank
    ranked = global_rank(df, [by, order], "_g")
    offsets = ranked.groupBy(by).agg(F.count(F.lit(1)).alias("_size"), (F.min("_g") - 1).alias("_start"))
    keep = F.floor(F.col("_size").cast("decimal(20,0)") * F.lit(1 - fraction).cast("decimal(12,8)"))
    ranked = ranked.join(offsets, by)
    role = F.when(F.col("_g") - F.col("_start") > keep, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("role", role).drop("_g", "_size", "_start")


def shard_holdout_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last 10% of each shard's rows by file_id are held out for validation."""
    return holdout_tail(shard_rows(spark, root), "shard", "file_id").select("file_id", "shard", "role")


# ------------------------------------------------------------ ingest and split folders

def food_image_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landing events into the current decoded image table; undecodable current files are quarantined.

    The whole event table is one upsert batch into the image table of
    ``kiln.streaming.ingest``, so a rerun rewrites the same batch and adds no
    row twice; the quarantine stays readable beside the table.
    """
    from kiln.streaming import ingest
    table = session.job_dir(spark, "food_image_table", table_path(root, "image_files"))
    ingest.upsert_batch(_events(spark, root), 0, table)
    return ingest.current_images(spark, table)


SPLIT_SCHEMA = "file_id bigint, path string, file_name string, unlisted boolean, split string, class_name string"


def split_materialize_once(spark: SparkSession, root: str) -> DataFrame:
    """The manifest split written once, partitioned by split and class, and read back.

    A complete copy is reused; a copy without its completion mark is refused.
    """
    out = session.job_dir(spark, "food_split_table", table_path(root, "image_files"),
                          table_path(root, "manifest_lines"))

    def write(folder: str) -> None:
        (manifest_split(spark, root).select("file_id", "path", "file_name", "unlisted", "split", "class_name")
         .write.mode("errorifexists").partitionBy("split", "class_name").parquet(folder))

    folders.materialize_once(out, write)
    stored = spark.read.schema(SPLIT_SCHEMA).parquet(out)
    return stored.select("file_id", "split", "path", "class_name", "file_name", "unlisted")


def _safe_segment(col):
    c = F.col(col)
    return (c.isNotNull() & (F.length(c) > 0) & ~c.isin(".", "..") & ~c.contains("/") & ~c.contains("\\"))


def _write_split_files(out: str):
    def run(batches):
        import pandas as pd
        from kiln.sources.folders import join, stored_name, write_bytes
        for pdf in batches:
            for split, cls, name, body in zip(pdf["split"], pdf["class_name"], pdf["file_name"], pdf["content"]):
                write_bytes(join(out, "files", split, stored_name(cls), stored_name(name)), bytes(body) if body is not None else b"")
            yield pdf.drop(columns=["content"])
    return run


def split_files_folder(spark: SparkSession, root: str) -> str:
    """Copy every current file into files/<split>/<class>/<name> once, with reports.

    The split is decided on metadata; only the chosen files' bytes are joined
    in and written by the executors.  ``listing`` holds one row per written
    file; ``leaked`` the files listed in neither manifest (written to both
    splits), ``dropped`` those listed in both (written to neither) and
    ``rejected`` names that would leave their folder; ``malformed`` the
    manifest lines that do not parse.  A name too long for a file system is
    stored under its hash (``folders.stored_name``) and listed in full.  The
    completion mark is written last.
    """
    out = session.job_dir(spark, "food_split_files", table_path(root, "image_files"),
                          table_path(root, "manifest_lines"), table_path(root, "class_list"))

    def write(folder: str) -> None:
        _classes(spark, root).write.mode("errorifexists").parquet(folders.join(folder, "class_dictionary"))
        (manifests.malformed_lines(read_table(spark, root, "manifest_lines"))
         .write.mode("errorifexists").parquet(folders.join(folder, "malformed")))
        listing = current_listing(spark, root)
        split = manifests.split_by_manifest(listing.select("file_id", "class_name", "file_name", "length"),
                                            _entries(spark, root))
        safe = _safe_segment("class_name") & _safe_segment("file_name")
        split.where(~safe).write.mode("errorifexists").parquet(folders.join(folder, "rejected"))
        chosen = split.where(safe)
        content = _events(spark, root).select("file_id", "content").dropDuplicates(["file_id"])
        rows = chosen.join(content, "file_id")
        written = rows.mapInPandas(
            _write_split_files(folder),
            "file_id bigint, class_name string, file_name string, length bigint, split string, unlisted boolean")
        written.write.mode("errorifexists").parquet(folders.join(folder, "listing"))
        stored = spark.read.parquet(folders.join(folder, "listing"))
        stored.where("unlisted").select("file_id", "class_name", "file_name").distinct() \
            .write.mode("errorifexists").parquet(folders.join(folder, "leaked"))
        (listing.join(split.select("file_id"), "file_id", "left_anti")
         .select("file_id", "class_name", "file_name")
         .write.mode("errorifexists").parquet(folders.join(folder, "dropped")))

    folders.materialize_once(out, write)
    return out


def food_manifest_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the food collection into train and test folders by the manifests, once; one row per written file."""
    stored = spark.read.parquet(folders.join(split_files_folder(spark, root), "listing"))
    return stored.select("split", "file_id", "class_name", "file_name", "length", "unlisted")


def image_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current food files that are empty or do not decode, with the reason, beside the ingested table."""
    from kiln.streaming import ingest
    food_image_ingest(spark, root)
    table = session.job_dir(spark, "food_image_table", table_path(root, "image_files"))
    return ingest.quarantine(spark, table)
