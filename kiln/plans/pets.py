"""Pet-image jobs: archive audit, labelled union, id-range split, split folders and samples.

Input is the ``pet_archives`` table, one ZIP archive per row.  Every job that
only needs names and sizes works from the archives' central directories
(``archive_members``) and never touches member bytes.  Jobs that need the
images extract only the wanted members, spread them over the cluster with
one shuffle, and decode them there.

Pet images are members named exactly ``PetImages/Cat/<digits>.jpg`` or
``PetImages/Dog/<digits>.jpg``.  The class folders are renamed ``cats`` and
``dogs``, and the image id selects the split.  A name held by several
archives is one image.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln import session
from kiln.operators import images
from kiln.functions.keys import key_hash, key_uniform
from kiln.sources import archives, folders
from kiln.sources.tables import read_table, table_path

# Member names that are pet images: folder Cat or Dog, a decimal id, '.jpg'.
PET_MEMBER = r"^PetImages/(Cat|Dog)/([0-9]+)\.jpg$"

# Archive folder -> class name, and class name -> file-name prefix.
CLASS_OF_FOLDER = {"Cat": "cats", "Dog": "dogs"}
PREFIX_OF_CLASS = {"cats": "cat", "dogs": "dog"}

# Split by image id: [low, high) per split, and the folder each split is written to.
SPLIT_RANGES = (("train", 1000, 3000), ("test", 3000, 3500), ("validation", 3500, 4000))
SPLIT_FOLDER = {"train": "trainS", "test": "testS", "validation": "valS"}
WANTED_LOW, WANTED_HIGH = 1000, 4000

IMAGE_SIZE = 150
SEED = 42

# Augmentation ranges: degrees of rotation, share of the side for shifts,
# degrees of shear, zoom half-width; flips with probability one half.
ROTATION_RANGE, SHIFT_RANGE, SHEAR_RANGE, ZOOM_RANGE = 40.0, 0.2, 0.2, 0.2
PREVIEW_COPIES = 4

BATCH_SIZE, STEPS_PER_EPOCH, EPOCHS = 32, 100, 10
EXTRACTED_SAMPLE = 2000


def _archives(spark, root):
    return read_table(spark, root, "pet_archives")


def _folder_to_class(folder):
    expr = F.lit(None).cast("string")
    for f, c in CLASS_OF_FOLDER.items():
        expr = F.when(folder == f, F.lit(c)).otherwise(expr)
    return expr


def _prefix(class_name):
    expr = F.lit(None).cast("string")
    for c, p in PREFIX_OF_CLASS.items():
        expr = F.when(class_name == c, F.lit(p)).otherwise(expr)
    return expr


def split_of(pet_id) -> F.Column:
    """The split an id falls into, or null for ids outside every range."""
    expr = F.lit(None).cast("string")
    for name, lo, hi in reversed(SPLIT_RANGES):
        expr = F.when((pet_id >= lo) & (pet_id < hi), F.lit(name)).otherwise(expr)
    return expr


def members(spark: SparkSession, root: str) -> DataFrame:
    return archives.archive_members(_archives(spark, root))


def with_pet_fields(df: DataFrame, name: str = "member") -> DataFrame:
    """Add class_name and pet_id (null unless the name is a pet image)."""
    is_pet = F.col(name).rlike(PET_MEMBER)
    return (df.withColumn("class_name", F.when(is_pet, _folder_to_class(F.regexp_extract(name, PET_MEMBER, 1))))
            .withColumn("pet_id", F.when(is_pet, F.regexp_extract(name, PET_MEMBER, 2).try_cast("bigint"))))


def pet_images(spark: SparkSession, root: str) -> DataFrame:
    """One row per (class_name, pet_id) with the member name, length and an archive holding it.

    A name held by several archives is one image; the lowest archive id is
    the one its bytes are read from.
    """
    pets = with_pet_fields(members(spark, root)).where(F.col("class_name").isNotNull())
    first = F.min(F.struct("member", "archive_id", "length"))
    return (pets.groupBy("class_name", "pet_id").agg(first.alias("_m"))
            .select("class_name", "pet_id", "_m.member", "_m.archive_id", "_m.length"))


# ------------------------------------------------------------ central directories

def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every archive: name as stored, folder flag, size and stored CRC-32."""
    return members(spark, root)


def archive_member_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: entries, folders, unsafe names, pet images, other members, empty and repeated images.

    Each entry falls in exactly one of folders (name ends with '/'), unsafe
    (a '..' segment or a leading '/'), images and others.  Repeated images
    are image names present in another archive too: one shuffle on the
    member name finds them.
    """
    m = members(spark, root)
    segments = F.split("member", "/")
    unsafe = F.array_contains(segments, "..") | F.col("member").startswith("/")
    kind = (F.when(F.col("is_dir"), F.lit("dir")).when(unsafe, F.lit("unsafe"))
            .when(F.col("member").rlike(PET_MEMBER), F.lit("image")).otherwise(F.lit("other")))
    m = m.withColumn("kind", kind)
    holders = (m.where(F.col("kind") == "image").groupBy("member")
               .agg(F.countDistinct("archive_id").alias("_holders")))
    tagged = m.join(holders, "member", "left")
    image = F.col("kind") == "image"

    def n(cond):
        return F.count_if(cond).cast("bigint")

    per_archive = tagged.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        n(F.col("kind") == "dir").alias("n_dirs"),
        n(F.col("kind") == "unsafe").alias("n_unsafe"),
        n(image).alias("n_images"),
        n(F.col("kind") == "other").alias("n_other"),
        n(image & (F.col("length") == 0)).alias("n_empty"),
        n(image & (F.col("_holders") > 1)).alias("n_repeated"))
    paths = _archives(spark, root).select("archive_id", "path")
    return (paths.join(per_archive, "archive_id", "left")
            .select("archive_id", "path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in (
                "n_entries", "n_dirs", "n_unsafe", "n_images", "n_other", "n_empty", "n_repeated")]))


def pet_union_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Cat and dog image members as one collection labelled cats and dogs, every id."""
    return pet_images(spark, root).select("class_name", "pet_id", "member", "length")


def class_index(images_df: DataFrame) -> DataFrame:
    """Class names ranked in code-point order from 0.

    The window runs over the distinct class names only, a set as large as
    the number of class folders.
    """
    names = images_df.select("class_name").distinct()
    w = Window.orderBy(F.col("class_name").cast("binary"))
    return names.select("class_name", (F.row_number().over(w) - 1).cast("int").alias("class_ix"))


def pet_class_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of each class that holds at least one image: cats 0, dogs 1."""
    return class_index(pet_images(spark, root))


def range_split(images_df: DataFrame) -> DataFrame:
    return images_df.withColumn("split", split_of(F.col("pet_id"))).where(F.col("split").isNotNull())


def pet_range_split(spark: SparkSession, root: str) -> DataFrame:
    """Split by id: 1000-2999 train, 3000-3499 test, 3500-3999 validation; other ids unused."""
    return range_split(pet_images(spark, root)).select("class_name", "pet_id", "split")


def wanted_list(spark: SparkSession) -> DataFrame:
    """Every class and id the split asks for, with the file name it expects."""
    ids = spark.range(WANTED_LOW, WANTED_HIGH).withColumnRenamed("id", "pet_id")
    pairs = F.array(*[F.struct(F.lit(f).alias("folder"), F.lit(c).alias("class_name"))
                      for f, c in CLASS_OF_FOLDER.items()])
    return (ids.select("pet_id", F.explode(pairs).alias("_c"))
            .select("_c.folder", "_c.class_name", "pet_id")
            .withColumn("member", F.concat(F.lit("PetImages/"), F.col("folder"), F.lit("/"),
                                           F.col("pet_id").cast("string"), F.lit(".jpg"))))


def listed_selection(spark: SparkSession, root: str) -> DataFrame:
    names = members(spark, root).where(F.col("member").rlike(PET_MEMBER)).select("member").distinct()
    wanted = wanted_list(spark)
    found = wanted.join(names.withColumn("_found", F.lit(True)), "member", "left")
    return found.select("class_name", "pet_id", split_of(F.col("pet_id")).alias("split"),
                        F.coalesce("_found", F.lit(False)).alias("found"))


def pet_listed_selection(spark: SparkSession, root: str) -> DataFrame:
    """The 6,000 wanted files, ids 1000 to 3999 per class, each flagged found or missing."""
    return listed_selection(spark, root)


def target_path(split, class_name, pet_id) -> F.Column:
    folder = F.lit(None).cast("string")
    for s, f in SPLIT_FOLDER.items():
        folder = F.when(split == s, F.lit(f)).otherwise(folder)
    return F.concat_ws("/", folder, class_name, file_name(class_name, pet_id))


def file_name(class_name, pet_id) -> F.Column:
    return F.concat(_prefix(class_name), F.lit("."), pet_id.cast("string"), F.lit(".jpg"))


def split_file_paths(spark: SparkSession, root: str) -> DataFrame:
    """Target path of every selected image: split folder, class folder, prefixed file name."""
    rs = range_split(pet_images(spark, root))
    return rs.select("class_name", "pet_id",
                     target_path(F.col("split"), F.col("class_name"), F.col("pet_id")).alias("target_path"))


# ------------------------------------------------------------ member bytes

def _in_wanted_range(name: str) -> bool:
    import re
    m = re.match(PET_MEMBER, name)
    return m is not None and WANTED_LOW <= int(m.group(2)) < WANTED_HIGH


def selected_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every image the split selects, each once, spread over the cluster.

    The extraction task reads only members whose name is a pet image with a
    wanted id; the join with the chosen (archive, member) pairs drops the
    copies held by other archives and is the one shuffle that spreads the
    members of a large archive over many tasks.
    """
    chosen = range_split(pet_images(spark, root)).select("archive_id", "member", "class_name", "pet_id", "split")
    raw = archives.extract_members(_archives(spark, root), keep=_in_wanted_range).select(
        "archive_id", "member", "length", "content")
    return raw.join(chosen, ["archive_id", "member"])


def _write_files(out: str):
    from kiln.sources.folders import join, write_bytes

    def run(batches):
        import pandas as pd
        for pdf in batches:
            for rel, body in zip(pdf["target_path"], pdf["content"]):
                parts = rel.split("/")
                if ".." in parts or rel.startswith("/"):
                    raise ValueError(f"refusing to write outside the output folder: {rel}")
                write_bytes(join(out, "files", rel), bytes(body) if body is not None else b"")
            yield pd.DataFrame({
                "split": pdf["split"], "class_name": pdf["class_name"], "pet_id": pdf["pet_id"],
                "file_name": pdf["target_path"].str.rsplit("/", n=1).str[-1], "length": pdf["length"]})
    return run


def split_folder(spark: SparkSession, root: str) -> str:
    """Write the split folders once and return the output folder.

    Writes files/<split folder>/<class>/<prefix>.<id>.jpg with the members'
    bytes unchanged, a ``listing`` table of the copied files and a
    ``missing`` table of wanted ids no archive holds; the completion mark is
    written last, and a complete folder is reused as it is.
    """
    out = session.job_dir(spark, "pet_split", table_path(root, "pet_archives"))

    def write(folder: str) -> None:
        rows = selected_bytes(spark, root).withColumn(
            "target_path", target_path(F.col("split"), F.col("class_name"), F.col("pet_id")))
        listing = rows.mapInPandas(
            _write_files(folder),
            "split string, class_name string, pet_id bigint, file_name string, length bigint")
        listing.write.mode("errorifexists").parquet(folders.join(folder, "listing"))
        (listed_selection(spark, root).where(~F.col("found")).drop("found")
         .write.mode("errorifexists").parquet(folders.join(folder, "missing")))

    folders.materialize_once(out, write)
    return out


def pet_archive_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract the archives once into train, test and validation folders; one row per copied file."""
    out = split_folder(spark, root)
    return spark.read.parquet(folders.join(out, "listing"))


FOLDER_PATH = r"/(trainS|testS|valS)/(cats|dogs)/(cat|dog)\.([0-9]+)\.jpg$"


def read_split_folders(spark: SparkSession, out: str) -> DataFrame:
    """The split folders as rows of split, class_name, pet_id and file bytes (Spark's binaryFile source)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.jpg").load(folders.join(out, "files")))
    split = F.lit(None).cast("string")
    for s, f in SPLIT_FOLDER.items():
        split = F.when(F.regexp_extract("path", FOLDER_PATH, 1) == f, F.lit(s)).otherwise(split)
    return (files.where(F.col("path").rlike(FOLDER_PATH))
            .select(split.alias("split"), F.regexp_extract("path", FOLDER_PATH, 2).alias("class_name"),
                    F.regexp_extract("path", FOLDER_PATH, 4).cast("bigint").alias("pet_id"), "content"))


def sample_folder(spark: SparkSession, root: str) -> str:
    """Decode the split folders once into 150 x 150 RGB samples with labels.

    ``samples`` holds every file with its decode status and, for decodable
    ones, the resized pixels; ``skipped`` counts undecodable files per split.
    """
    split_out = split_folder(spark, root)
    out = session.job_dir(spark, "pet_samples", table_path(root, "pet_archives"))

    def write(folder: str) -> None:
        files = read_split_folders(spark, split_out)
        dec = images.decode_images(files)
        dec = images.resize_images(images.to_rgb(dec), IMAGE_SIZE, IMAGE_SIZE)
        labels = class_index(pet_images(spark, root))
        (dec.join(labels.withColumnRenamed("class_ix", "label"), "class_name", "left")
         .write.mode("errorifexists").parquet(folders.join(folder, "samples")))
        stored = spark.read.parquet(folders.join(folder, "samples"))
        # Spark's file source leaves out files without bytes, so the copied files are counted in the listing.
        copied = (spark.read.parquet(folders.join(split_out, "listing"))
                  .groupBy("split").agg(F.count(F.lit(1)).alias("n_files")))
        decoded = stored.where(F.col("status") == "ok").groupBy("split").agg(F.count(F.lit(1)).alias("n_ok"))
        (copied.join(decoded, "split", "left")
         .select("split", (F.col("n_files") - F.coalesce("n_ok", F.lit(0))).alias("n_skipped"), "n_files")
         .write.mode("errorifexists").parquet(folders.join(folder, "skipped")))

    folders.materialize_once(out, write)
    return out


def samples(spark: SparkSession, root: str) -> DataFrame:
    """Decoded samples: split, class_name, pet_id, label, height, width, channels, pixels, checksum."""
    out = sample_folder(spark, root)
    return spark.read.parquet(folders.join(out, "samples")).where(F.col("status") == "ok").drop("status")


def pet_image_folder_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Resized RGB samples of the split folders with class labels; undecodable files are counted and skipped."""
    return samples(spark, root).select("split", "class_name", "pet_id", "label", "checksum")


def skipped_files(spark: SparkSession, root: str) -> DataFrame:
    """Per split, how many copied files were skipped because they do not decode."""
    return spark.read.parquet(folders.join(sample_folder(spark, root), "skipped"))


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Wanted files that no archive holds, one row each, with the split path the file would have had.

    The split job records these while it writes the folders, so the report
    always matches the folders on disk and a rerun reads it back unchanged.
    """
    gone = spark.read.parquet(folders.join(split_folder(spark, root), "missing"))
    return gone.select("split", "class_name", "pet_id",
                       target_path(F.col("split"), F.col("class_name"), F.col("pet_id")).alias("target_path"))


# ------------------------------------------------------------ augmentation

def train_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples(spark, root).where(F.col("split") == "train")


def _checksums(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("class_name", "pet_id", *extra, "checksum")


def rotate_images(spark: SparkSession, root: str, degrees: float = 40.0) -> DataFrame:
    """Each training sample rotated about its centre, edges filled from the nearest pixel."""
    return _checksums(images.rotate_images(train_samples(spark, root), degrees))


def shift_images(spark: SparkSession, root: str, dy: int = -15, dx: int = 30) -> DataFrame:
    """Each training sample translated by whole pixels, edges filled from the nearest pixel."""
    return _checksums(images.shift_images(train_samples(spark, root), dy, dx))


def shear_images(spark: SparkSession, root: str, angles: tuple[float, ...] = (0.2, 20.0)) -> DataFrame:
    """Each training sample sheared by each angle in degrees; one row per sample and angle."""
    base = train_samples(spark, root)
    parts = [images.shear_images(base, a).withColumn("s", F.lit(float(a))) for a in angles]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _checksums(out, "s")


def zoom_images(spark: SparkSession, root: str, zy: float = 0.8, zx: float = 1.2) -> DataFrame:
    """Each training sample zoomed about its centre by separate row and column factors."""
    return _checksums(images.zoom_images(train_samples(spark, root), zy, zx))


def flip_images(spark: SparkSession, root: str) -> DataFrame:
    """Each training sample mirrored left to right."""
    return _checksums(images.flip_images(train_samples(spark, root)))


def _augment(df: DataFrame, keys: list[str], tag: str) -> DataFrame:
    drawn = images.augment_parameters(df, keys, SEED, rotation_range=ROTATION_RANGE, shift_range=SHIFT_RANGE,
                                      shear_range=SHEAR_RANGE, zoom_range=ZOOM_RANGE, tag=tag)
    return images.apply_augmentation(drawn)


def augment_training_images(spark: SparkSession, root: str) -> DataFrame:
    """One random rotation, shift, shear, zoom and flip per training sample, with the drawn parameters."""
    out = _augment(train_samples(spark, root), ["class_name", "pet_id"], "augment")
    return _checksums(out, *images.AUGMENT_PARAMS)


def augment_variants(spark: SparkSession, root: str, copies: int = PREVIEW_COPIES) -> DataFrame:
    """``copies`` independently augmented variants of each training sample."""
    base = train_samples(spark, root).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    out = _augment(base, ["class_name", "pet_id", "copy"], "variant")
    return _checksums(out, "copy", *images.AUGMENT_PARAMS)


def tensor_to_image_preview(spark: SparkSession, root: str) -> DataFrame:
    """Rescaled samples stretched back to 0..255 by each sample's own value range."""
    return images.range_preview(train_samples(spark, root)).select("class_name", "pet_id", "checksum", "n_zero")


# ------------------------------------------------------------ batches and samples

def minibatches(df: DataFrame, keys: list[str], batch_size: int = BATCH_SIZE,
                steps_per_epoch: int = STEPS_PER_EPOCH, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """Assign rows to training steps: each pass is a fresh keyed shuffle cut into batches.

    Global step k takes the k-th batch of the concatenated passes, so a pass
    has ceil(N / batch) batches, the last possibly short, and steps wrap into
    further passes.  A row's position within a pass is its rank under a hash
    of (seed, pass, key): rows are numbered with ``global_rank`` (a sort,
    not a single-task window), and each row is replicated once per pass the
    steps reach, which is at most ``epochs * steps_per_epoch`` batches worth
    of rows in total.
    """
    from kiln.operators.ranking import global_rank
    n = df.count()
    total_steps = epochs * steps_per_epoch
    if n == 0:
        return df.sparkSession.createDataFrame(
            [], "epoch int, step int, pass int, " + ", ".join(f"{k} {dict(df.dtypes)[k]}" for k in keys))
    per_pass = -(-n // batch_size)
    passes = -(-total_steps // per_pass)
    rows = df.select(*keys).withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    rows = rows.withColumn("_h", key_hash([F.col("pass")] + [F.col(k) for k in keys], seed, "minibatch"))
    ranked = global_rank(rows, ["pass", "_h", *keys], "_pos")
    pos_in_pass = ranked["_pos"] - 1 - (ranked["pass"] - 1) * F.lit(n)
    k = (F.col("pass") - 1) * F.lit(per_pass) + F.floor(pos_in_pass / F.lit(batch_size))
    return (ranked.withColumn("_k", k.cast("bigint")).where(F.col("_k") < total_steps)
            .select((F.floor(F.col("_k") / steps_per_epoch) + 1).cast("int").alias("epoch"),
                    (F.col("_k") % steps_per_epoch + 1).cast("int").alias("step"),
                    F.col("pass").cast("int").alias("pass"), *keys))


def minibatch_assignment(spark: SparkSession, root: str) -> DataFrame:
    """1,000 steps of 32 training samples over ten epochs, reshuffled on every pass."""
    keys = ["class_name", "pet_id"]
    return minibatches(train_samples(spark, root).select(*keys), keys)


def exact_sample(df: DataFrame, keys: list[str], n: int, seed: int = SEED, tag: str = "sample") -> DataFrame:
    """Exactly min(n, N) rows: the n smallest under a keyed hash, independent of partitioning.

    Spark's top-k (``orderBy().limit()``) keeps n rows per task and merges
    them, so no task ever holds more than n rows plus one partition.
    """
    h = key_uniform(keys, seed, tag)
    return df.withColumn("_u", h).orderBy("_u", *keys).limit(n).drop("_u")


def exact_shuffled_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 2,000 training samples of the shuffled set, with their labels."""
    base = train_samples(spark, root).select("class_name", "pet_id", "label")
    return exact_sample(base, ["class_name", "pet_id"], EXTRACTED_SAMPLE)
