"""The photo store: folder listings, photo selection and registration in the log.

A listing has the ``photo_files`` layout (path, modification_time, length).
``list_folder`` makes one from a real folder with Spark's ``binaryFile``
source, reading file metadata only (no photo bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.text import file_name, id_text, is_photo_name, storage_text
from platewise.schemas import PHOTO_FILES

#: Glob matching png, jpg and jpeg names in any letter case.
PHOTO_GLOB = "*.{[pP][nN][gG],[jJ][pP][gG],[jJ][pP][eE][gG]}"


def list_folder(spark: SparkSession, folder: str, recursive: bool = False, with_content: bool = False) -> DataFrame:
    """List the photos of a real folder (png/jpg/jpeg, any case) as a listing.

    Spark's file sources skip names starting with '_' or '.' and a missing
    folder gives an empty listing.  With ``with_content`` the photo bytes are
    added as ``content``; they are read by the scan tasks, on any file system
    Spark can read.
    """
    try:
        files = (spark.read.format("binaryFile")
                 .option("pathGlobFilter", PHOTO_GLOB)
                 .option("recursiveFileLookup", str(recursive).lower())
                 .load(folder))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            empty = spark.createDataFrame([], PHOTO_FILES)
            return empty.withColumn("content", F.lit(None).cast("binary")) if with_content else empty
        raise
    cols = [F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
            F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)


def scan_photos(listing: DataFrame, folder: str) -> DataFrame:
    """Photos directly in ``folder`` (no sub-folders), by name ending, case ignored.

    Returns path, name, length and modification_time.  The folder prefix
    test is pushed down to the Parquet scan of the listing.
    """
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    name = file_name("path")
    return (listing
            .where(F.col("path").startswith(prefix))
            .where(~rest.contains("/") & is_photo_name(rest))
            .select("path", name.alias("name"), "length", "modification_time"))


def photo_ids(path, modified) -> F.Column:
    """Upload id: 'IMG_' + second of modification + '_' + 16 hex digits of the path's hash.

    The hash keeps ids of different photos distinct within one second.
    """
    return F.concat(F.lit("IMG_"), id_text(modified), F.lit("_"),
                    F.substring(F.sha2(path, 256), 1, 16))


def new_log_rows(listing: DataFrame, meal_log: DataFrame, folder: str, user_id: str,
                 plate_cm: float) -> DataFrame:
    """Log rows for the folder's photos whose path the log does not hold yet."""
    candidates = scan_photos(listing, folder)
    # The log repeats popular paths many times; de-duplicate (partially, per task) before the join.
    known = meal_log.select(F.col("image_path").alias("path")).where(F.col("path").isNotNull()).distinct()
    fresh = candidates.join(known, ["path"], "left_anti")
    ts = storage_text("modification_time").cast("timestamp_ntz")
    return fresh.select(
        photo_ids(F.col("path"), ts).alias("image_id"),
        F.lit(user_id).alias("user_id"),
        ts.alias("timestamp"),
        F.col("path").alias("image_path"),
        F.lit(float(plate_cm)).alias("plate_diameter_cm"),
    )
