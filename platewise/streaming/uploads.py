"""Live uploads: log rows and photos that arrive in either order.

Both are streams.  A photo is segmented as it arrives, and each log row meets the
detections of its photo in a stream-to-stream join without a time limit: the side
that comes first waits in the join's state, however long the other takes.  The
state lives in RocksDB on the executors' disks and is saved with the checkpoint.

A photo shared by many meals would gather all of them in one task.  So log rows are
dealt over ``SPREAD`` parts, and detections, which are few and small, go to each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.geometry import polygon_area
from platewise.operators.detections import DEFAULT_MODEL, DEFAULT_THRESHOLD, filter_confidence, with_food
from platewise.operators.inference import detection_rows, segment_photos
from platewise.operators.items import item_rows, with_plate
from platewise.operators.masks import mask_model
from platewise.plans.context import Tables
from platewise.schemas import PHOTO_BYTES
from platewise.sources.meal_log import read_meal_log_stream
from platewise.streaming.ingest import keep_parameters, run_stream

#: Parts over which the log rows of one photo are dealt.
SPREAD = 8
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def usable_detections(segmented: DataFrame, class_ids: list[int], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Kept detections, with their area, of segmented photos whose kept class ids are all in ``class_ids``.

    Works row by row, so it fits streams as well.
    """
    kept = F.filter("detections", lambda d: d["confidence"] > threshold)
    known = segmented.where(F.forall(kept, lambda d: d["class_id"].isin(class_ids)))
    return filter_confidence(detection_rows(known), threshold).select(
        "image_path", "model_name", "det_idx", "class_id", polygon_area("polygon").alias("area_px"))


def stream_uploads(spark: SparkSession, log_dir: str, photos_dir: str, tables_dir: str, output_root: str,
                   checkpoint: str, model_factory=mask_model, model: str = DEFAULT_MODEL,
                   threshold: float = DEFAULT_THRESHOLD, max_files_per_trigger: int | None = None,
                   until_caught_up: bool = True):
    """Bring the item table at ``output_root`` up to date with new log rows and new photos.

    ``log_dir`` receives CSV files of log rows, ``photos_dir`` Parquet files of photos (path, once each, and content);
    class names and catalog come from ``tables_dir``.  Every log row gives its items once, as soon as its photo is
    there; unreadable photos give none.  A stopped query goes on from its checkpoint, and a batch replayed after a
    crash replaces its own output.  Read the result with ``ingest.read_ingested``.

    With ``until_caught_up`` the query stops when all files are processed; otherwise it keeps running and is returned.
    """
    keep_parameters(spark, checkpoint, model, threshold)
    t = Tables(spark, tables_dir)
    class_ids = [r[0] for r in t.class_names.where(F.col("model_name") == model).select("class_id").distinct().collect()]
    part = F.pmod(F.xxhash64("image_id", "user_id", "timestamp"), F.lit(SPREAD))
    log = with_plate(read_meal_log_stream(spark, log_dir, max_files_per_trigger)).withColumn("part", part)
    reader = spark.readStream.schema(PHOTO_BYTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    photos = reader.parquet(photos_dir).withColumnRenamed("path", "image_path")
    found = usable_detections(segment_photos(photos, model_factory, model), class_ids, threshold)
    parts = F.explode(F.array(*(F.lit(i).cast("long") for i in range(SPREAD))))
    portions = log.join(found.withColumn("part", parts), ["image_path", "part"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = item_rows(with_food(batch, t.nutrition))
        items.write.mode("overwrite").parquet(f"{output_root}/batch={batch_id}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return run_stream(portions, handle, f"{checkpoint}/offsets", until_caught_up)
    finally:
        spark.conf.set(STATE_STORE, before)
