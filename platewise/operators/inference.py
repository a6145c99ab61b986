"""Running a caller-supplied segmentation model over photos as a Spark job.

The model is pluggable: ``model_factory(model_name)`` returns a callable that
takes a list of ``Photo`` and returns, for each photo, a list of ``Region``
(or a ``Segmentation`` with the photo size).  It is built once per Python
worker and cached there, so weights load once per executor process, not per
photo or per task.

Photos are de-duplicated and spread by path over all cores before any bytes are
read.  The bytes come from a table of contents, which joins the spread paths, or
are read inside the task from wherever the path points.  Each photo's failure is
isolated: a photo whose inference raises gets ``status = 'error'`` and the
error text, and the job goes on.  A model that cannot be built fails the job.

The output has one row per photo and model::

    image_path, model_name, status ('ok' | 'empty' | 'error'), error,
    width, height, detections array<struct<det_idx, class_id, confidence, polygon>>
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewise.schemas import POLYGON


@dataclass(frozen=True)
class Photo:
    """One photo handed to a model: its path and, when available, its bytes.

    With ``stored`` the bytes were looked up already, so missing ones are not read from ``path``.
    """

    path: str
    content: bytes | None = None
    stored: bool = False

    def read(self) -> bytes:
        """The photo's bytes; ``path`` may be a local path or a URI of shared storage (s3://, gs://, hdfs://)."""
        if self.content is not None:
            return self.content
        try:
            if self.stored:
                raise FileNotFoundError(self.path)
            if "://" in self.path or self.path.startswith("file:"):
                files, path = fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", self.path))
            else:
                files, path = fs.LocalFileSystem(), self.path
            with files.open_input_stream(path) as handle:
                return handle.read()
        except FileNotFoundError as err:
            raise FileNotFoundError(f"file not found: {self.path}") from err


@dataclass(frozen=True)
class Region:
    """One detected food region: class id, confidence and outline in pixels."""

    class_id: int
    confidence: float
    polygon: Sequence[tuple[float, float]]


@dataclass
class Segmentation:
    """A model's answer for one photo, optionally with the photo size.

    Regions are numbered by falling confidence, or as they stand if ``ordered``.
    """

    regions: list[Region] = field(default_factory=list)
    width: int | None = None
    height: int | None = None
    ordered: bool = False


DETECTION = T.StructType([
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("polygon", POLYGON),
])

SEGMENTATION_OUTPUT = T.StructType([
    T.StructField("image_path", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("detections", T.ArrayType(DETECTION)),
])

#: Inference tasks for each core of the cluster, unless the caller says how many.
TASKS_PER_CORE = 4

# Models built in this Python worker, by the factory's pickled content and model name.
_WORKER_MODELS: dict = {}


def _model(factory: Callable, model_name: str):
    key = (hashlib.sha256(cloudpickle.dumps(factory)).hexdigest(), model_name)
    if key not in _WORKER_MODELS:
        _WORKER_MODELS[key] = factory(model_name)
    return _WORKER_MODELS[key]


def _as_segmentation(answer) -> Segmentation:
    if isinstance(answer, Segmentation):
        return answer
    return Segmentation(regions=list(answer or []))


def _describe(err: Exception) -> str:
    text = str(err)
    return text if text else type(err).__name__


def _run_batch(model, photos: list[Photo]) -> list[tuple[Segmentation | None, str | None]]:
    """Model answers per photo; on a failing batch, photos are retried one by one."""
    try:
        answers = model(photos)
        if len(answers) != len(photos):
            raise ValueError(f"model returned {len(answers)} answers for {len(photos)} photos")
        return [(_as_segmentation(a), None) for a in answers]
    except Exception:
        if len(photos) == 1:
            raise
    out = []
    for photo in photos:
        try:
            out.append((_as_segmentation(model([photo])[0]), None))
        except Exception as err:
            out.append((None, _describe(err)))
    return out


def _rows(photos: list[Photo], model_name: str, model) -> list[dict]:
    try:
        results = _run_batch(model, photos)
    except Exception as err:
        results = [(None, _describe(err))]
    rows = []
    for photo, (seg, error) in zip(photos, results):
        if seg is None:
            rows.append({"image_path": photo.path, "model_name": model_name, "status": "error",
                         "error": error, "width": None, "height": None, "detections": []})
            continue
        dets = [{"det_idx": i, "class_id": int(r.class_id), "confidence": float(r.confidence),
                 "polygon": [{"x": float(x), "y": float(y)} for x, y in r.polygon]}
                for i, r in enumerate(seg.regions if seg.ordered
                                      else sorted(seg.regions, key=lambda r: -float(r.confidence)))]
        rows.append({"image_path": photo.path, "model_name": model_name,
                     "status": "ok" if dets else "empty", "error": None,
                     "width": seg.width, "height": seg.height, "detections": dets})
    return rows


def _segment_partition(model_factory: Callable, model_name: str, batch_size: int):
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(SEGMENTATION_OUTPUT)

    def run(batches: Iterator["pa.RecordBatch"]) -> Iterator["pa.RecordBatch"]:
        model = _model(model_factory, model_name)
        for batch in batches:
            cols = batch.to_pydict()
            paths = cols["image_path"]
            stored = "content" in cols
            contents = cols["content"] if stored else [None] * len(paths)
            photos = [Photo(p, c, stored) for p, c in zip(paths, contents)]
            for start in range(0, len(photos), batch_size):
                rows = _rows(photos[start:start + batch_size], model_name, model)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return run


def segment_photos(photos: DataFrame, model_factory: Callable, model_name: str = "best_1",
                   batch_size: int = 8, num_partitions: int | None = None,
                   contents: DataFrame | None = None) -> DataFrame:
    """Run the model once over each distinct photo of ``photos``.

    The paths in ``image_path`` are de-duplicated and spread over ``num_partitions`` tasks (by default
    a few for each core of the cluster); null paths are left out.  Then ``contents`` (``image_path``, once each, and
    ``content``), if given, is joined to them; a photo that it lacks fails as missing.  Without it the bytes are read
    inside the task.  If ``photos`` itself has a ``content`` column, as a ``binaryFile`` listing or a stream of
    new photos does, it is used where it stands, and must hold each path once.  The model
    is called with at most ``batch_size`` photos at a time.
    """
    if "content" in photos.columns:
        distinct = photos.select("image_path", "content").where(F.col("image_path").isNotNull())
    else:
        tasks = num_partitions or TASKS_PER_CORE * photos.sparkSession.sparkContext.defaultParallelism
        distinct = (photos.select("image_path").where(F.col("image_path").isNotNull()).distinct()
                    .repartition(int(tasks), "image_path"))
        if contents is not None:
            distinct = distinct.join(contents.select("image_path", "content"), ["image_path"], "left")
    return distinct.mapInArrow(_segment_partition(model_factory, model_name, int(batch_size)),
                               SEGMENTATION_OUTPUT)


def detection_rows(segmented: DataFrame) -> DataFrame:
    """The segmenter output as rows of the detections table."""
    return (segmented.select("image_path", "model_name", F.explode("detections").alias("d"))
            .select("image_path", "model_name", "d.det_idx", "d.class_id", "d.confidence", "d.polygon"))


def run_rows(segmented: DataFrame, run_at=None) -> DataFrame:
    """The segmenter output as rows of the inference-run table."""
    ts = F.localtimestamp() if run_at is None else F.lit(run_at).cast("timestamp_ntz")
    return segmented.select("image_path", "model_name", "status", "error", ts.alias("run_at"), "width", "height")
