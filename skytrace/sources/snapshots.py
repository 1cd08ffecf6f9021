"""The dated snapshot store.

Every dataset lives under ``<root>/<zone>/<dataset>/snapshot_date=<YYYY-MM-DD>/snapshot_id=<YYYYMMDDHHMMSS>``,
where both values come from one UTC run timestamp shared by all writes of a run. The two ``key=value``
levels let Spark prune partitions: reading one day lists only that day's folder, and reading one
snapshot lists only its own.

Writes are atomic. Data is written to a hidden staging folder next to the dataset (Spark ignores
folders whose names start with ``_``) and renamed into place once the job has committed, so a failed
or interrupted write never leaves a readable partial snapshot, and an existing snapshot is never
overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv")

# CSV dialect of published reports: comma-separated, RFC 4180 quoting (a quote inside a value is
# doubled), NULL as an empty unquoted field and empty text as a quoted empty field.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}
# Reading back: an unquoted empty field is NULL and a quoted empty field ("") is empty text. The
# parser reports unquoted empty fields as ``nullValue``, so it is set to a NUL character that text
# fields never hold, keeping it apart from the empty text of quoted empty fields.
CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "encoding": "UTF-8"}


def snapshot_id(run_ts: datetime) -> str:
    return run_ts.strftime("%Y%m%d%H%M%S")


def snapshot_day(run_ts: datetime) -> str:
    return run_ts.strftime("%Y-%m-%d")


def dataset_root(root: str, zone: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{dataset}"


def snapshot_path(root: str, zone: str, dataset: str, run_ts: datetime) -> str:
    """Location of one snapshot of a dataset."""
    return f"{dataset_root(root, zone, dataset)}/snapshot_date={snapshot_day(run_ts)}/snapshot_id={snapshot_id(run_ts)}"


def _path_of_id(root: str, zone: str, dataset: str, sid: str) -> str:
    day = f"{sid[0:4]}-{sid[4:6]}-{sid[6:8]}"
    return f"{dataset_root(root, zone, dataset)}/snapshot_date={day}/snapshot_id={sid}"


class _Files:
    """Minimal Hadoop FileSystem access through the session's JVM, for any supported URI scheme."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._p(path)
        return fs.exists(p)

    def mkdirs(self, path: str) -> None:
        p, fs = self._p(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._p(src)
        d, _ = self._p(dst)
        return fs.rename(s, d)

    def copy(self, src: str, dst: str) -> None:
        s, fs = self._p(src)
        d, to = self._p(dst)
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, s, to, d, False, self._conf)

    def delete(self, path: str) -> None:
        p, fs = self._p(path)
        fs.delete(p, True)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._p(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]


@dataclass(frozen=True)
class SnapshotWrite:
    path: str
    row_count: int


def _check_csv_columns(schema: T.StructType) -> None:
    nested = [f.name for f in schema.fields if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType))]
    if nested:
        raise ValueError(f"CSV snapshots hold flat columns only; nested or list columns: {nested}")


def write_snapshot(
    df: DataFrame,
    root: str,
    zone: str,
    dataset: str,
    run_ts: datetime,
    fmt: str = "parquet",
    header: bool = True,
) -> SnapshotWrite:
    """Write ``df`` as a new snapshot and return its path and the number of rows written.

    Fails before writing for an unknown format, for nested columns in CSV, or when the snapshot
    already exists. The row count is observed during the write itself, without a second pass.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown snapshot format {fmt!r}; expected one of {FORMATS}")
    if fmt == "csv":
        _check_csv_columns(df.schema)
    spark = df.sparkSession
    files = _Files(spark)
    final = snapshot_path(root, zone, dataset, run_ts)
    if files.exists(final):
        raise FileExistsError(f"snapshot already exists: {final}")
    staging = f"{dataset_root(root, zone, dataset)}/_staging/{snapshot_id(run_ts)}-{uuid.uuid4().hex}"
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS).option("header", header)
    try:
        writer.save(staging)
        files.mkdirs(final.rsplit("/", 1)[0])
        if files.exists(final) or not files.rename(staging, final):
            raise FileExistsError(f"snapshot already exists: {final}")
    finally:
        if files.exists(staging):
            files.delete(staging)
    return SnapshotWrite(final, int(observation.get["rows"]))


def snapshot_exists(spark: SparkSession, root: str, zone: str, dataset: str, run_ts: datetime) -> bool:
    return _Files(spark).exists(snapshot_path(root, zone, dataset, run_ts))


def _reader(spark: SparkSession, fmt: str, schema: T.StructType | str | None, header: bool):
    if fmt not in FORMATS:
        raise ValueError(f"unknown snapshot format {fmt!r}; expected one of {FORMATS}")
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.options(**CSV_READ_OPTIONS).option("header", header).option("multiLine", True)
    if schema is not None:
        r = r.schema(schema)
    return r


def _as_struct(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


PARTITION_FIELDS = [T.StructField("snapshot_date", T.DateType()), T.StructField("snapshot_id", T.StringType())]


def read_snapshot(
    spark: SparkSession,
    root: str,
    zone: str,
    dataset: str,
    sid: str | datetime,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    header: bool = True,
) -> DataFrame:
    """Exactly the rows written under one snapshot id, without partition columns.

    Only that snapshot's folder is listed and read. An unknown id raises ``FileNotFoundError``.
    """
    sid = snapshot_id(sid) if isinstance(sid, datetime) else sid
    path = _path_of_id(root, zone, dataset, sid)
    if not _Files(spark).exists(path):
        raise FileNotFoundError(f"no snapshot {sid} of {zone}/{dataset} under {root}")
    if fmt == "csv" and schema is None:
        raise ValueError("CSV snapshots are read with the dataset's declared schema")
    return _reader(spark, fmt, schema, header).load(path)


def read_day(
    spark: SparkSession,
    root: str,
    zone: str,
    dataset: str,
    day: date | str | None = None,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    header: bool = True,
) -> DataFrame:
    """Every snapshot of a dataset written on ``day`` (today in UTC by default).

    Rows carry ``snapshot_date`` (date) and ``snapshot_id`` (text, never parsed as a number). Only
    the folder of that day is listed and read; a day without snapshots gives an empty result.
    """
    day = day or datetime.now(UTC).date()
    day_str = day if isinstance(day, str) else day.isoformat()
    base = dataset_root(root, zone, dataset)
    day_path = f"{base}/snapshot_date={day_str}"
    files = _Files(spark)
    if schema is None:
        if fmt == "csv":
            raise ValueError("CSV snapshots are read with the dataset's declared schema")
        if not files.exists(base):
            raise FileNotFoundError(f"no dataset {zone}/{dataset} under {root}")
        schema = _data_schema(spark, base, files)
    data_schema = _as_struct(spark, schema)
    full = T.StructType([f for f in data_schema.fields if f.name not in ("snapshot_date", "snapshot_id")] + PARTITION_FIELDS)
    if not files.exists(day_path):
        return spark.createDataFrame([], full)
    df = _reader(spark, fmt, full, header).option("basePath", base).load(day_path)
    return df.where(F.col("snapshot_date") == F.lit(day_str).cast("date"))


def _data_schema(spark: SparkSession, base: str, files: _Files) -> T.StructType:
    """Data columns of a Parquet dataset, read from the footer of one of its snapshots."""
    for day_dir in sorted(n for n in files.list_names(base) if n.startswith("snapshot_date=")):
        for sid_dir in sorted(n for n in files.list_names(f"{base}/{day_dir}") if n.startswith("snapshot_id=")):
            return spark.read.parquet(f"{base}/{day_dir}/{sid_dir}").schema
    raise FileNotFoundError(f"dataset {base} has no snapshot to take a schema from")


def list_snapshot_ids(spark: SparkSession, root: str, zone: str, dataset: str) -> list[str]:
    """Ids of the committed snapshots of a dataset (a folder listing, no data read)."""
    files = _Files(spark)
    base = dataset_root(root, zone, dataset)
    out = []
    for day_dir in files.list_names(base):
        if day_dir.startswith("snapshot_date="):
            out += [n.split("=", 1)[1] for n in files.list_names(f"{base}/{day_dir}") if n.startswith("snapshot_id=")]
    return sorted(out)
