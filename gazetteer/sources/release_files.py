"""Reading DBF release files that a table holds as binary values, one file per row.

Spark cuts each file into runs of whole records and spreads them over the
tasks, so a large file is not decoded by one of them. Columns are found by
the field names of each file's own header: order and widths may differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazetteer.session import ship_package
from gazetteer.sources.dbf import column_text, decode, parse_header

RUN_BYTES = 4 << 20  # of the records that are decoded together
INTEGER_FIELDS = frozenset(["aolevel", "currstatus", "actstatus", "livestatus", "centstatus", "operstatus", "divtype",
                            "strstatus", "eststatus", "statstatus", "counter", "level"])


def _number(content: str, first: int, size: int) -> Column:
    """The little-endian number in ``size`` bytes from byte ``first`` (counted from 0)."""
    digits = [F.hex(F.substring(content, i + 1, 1)) for i in reversed(range(first, first + size))]
    return F.conv(F.concat(*digits), 16, 10).cast("int")


def record_runs(files: DataFrame) -> DataFrame:
    """``files`` with header, first (the number of records before the run) and records (bytes) instead of content.

    Content that is NULL, or shorter than its header says, fails the job. Files without records have no runs.
    """
    sized = files.withColumns({"n": _number("content", 4, 4), "start": _number("content", 8, 2), "width": _number("content", 10, 2)})
    whole = (F.col("width") > 0) & (F.length("content") >= F.col("start") + F.col("n").cast("long") * F.col("width"))
    n = F.when(whole, F.col("n")).otherwise(
        F.raise_error(F.concat(F.lit("not a whole DBF file: "), F.col("file_id").cast("string"))).cast("int"))
    step = F.greatest(F.lit(1), F.floor(F.lit(RUN_BYTES) / F.col("width")).cast("int"))
    runs = (sized.withColumn("n", n).withColumn("step", step).filter("n > 0")
            .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.col("step")))))
    size = F.least(F.col("step"), F.col("n") - F.col("first")) * F.col("width")
    return runs.select(*[c for c in files.columns if c != "content"], "first",
                       F.substring("content", F.lit(1), F.col("start")).alias("header"),
                       F.substring("content", F.col("start") + F.col("first") * F.col("width") + 1, size).alias("records")
                       ).repartition("file_id", "first")


def file_records(files: DataFrame, columns: list[str], encoding: str = "cp866") -> DataFrame:
    """The records of ``files`` (file_id, release_no, file_name, content), deleted ones included.

    Returns ``columns`` with release_id, source_file, file_id, record_no (from 1) and is_deleted.
    A file without one of the columns fails the job.
    """
    ship_package(files.sparkSession)
    types = [(c, "int" if c in INTEGER_FIELDS else "string") for c in columns]
    schema = ", ".join(f"{c} {t}" for c, t in types) + (
        ", release_id bigint, source_file string, file_id bigint, record_no bigint, is_deleted boolean")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                rows = decode(run["records"], parse_header(run["header"]), encoding, run["file_name"], include_deleted=True)
                values = [rows[c].cast(pa.int32() if t == "int" else pa.string()) for c, t in types]
                n = rows.num_rows
                numbers = pa.array(range(run["first"] + 1, run["first"] + n + 1), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    values + [pa.array([run["release_no"]] * n, pa.int64()), rows["source_file"],
                              pa.array([run["file_id"]] * n, pa.int64()), numbers, rows["is_deleted"]],
                    names=[*columns, "release_id", "source_file", "file_id", "record_no", "is_deleted"])

    return record_runs(files.select("file_id", "release_no", "file_name", "content")).mapInArrow(read, schema)


FIELDS = "array<struct<name: string, type: string, width: int, value: string>>"


def record_fields(files: DataFrame, encoding: str = "cp866") -> DataFrame:
    """file_id, record_no (from 1), deleted and fields (name, type, width, value) of every record, as its file has them.

    Values are text: C without trailing spaces, N without surrounding ones, D as YYYY-MM-DD. Blank N and D are NULL.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                header = parse_header(run["header"])
                raw = np.frombuffer(run["records"], np.uint8).reshape(-1, header.record_length)
                n, at, values = len(raw), 1, []
                for f in header.fields:
                    text = column_text(raw[:, at:at + f.length].tobytes(), f.length, n, encoding)
                    at += f.length
                    if f.kind == "C":
                        values.append([t.rstrip(" ") for t in text])
                    else:
                        bare = [t.strip() or None for t in text]
                        values.append([t and f"{t[:4]}-{t[4:6]}-{t[6:]}" for t in bare] if f.kind == "D" else bare)
                parts = [[f.name.upper() for f in header.fields] * n, [f.kind for f in header.fields] * n]
                parts = [pa.array(p, pa.string()) for p in parts] + [
                    pa.array([f.length for f in header.fields] * n, pa.int32()),
                    pa.array([v for record in zip(*values) for v in record], pa.string())]
                fields = pa.StructArray.from_arrays(parts, ["name", "type", "width", "value"])
                ends = pa.array(range(0, (n + 1) * len(header.fields), len(header.fields)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run["file_id"]] * n, pa.int64()), pa.array(range(run["first"] + 1, run["first"] + n + 1), pa.int64()),
                     pa.array(raw[:, 0] == ord("*")), pa.ListArray.from_arrays(ends, fields)],
                    names=["file_id", "record_no", "deleted", "fields"])

    return record_runs(files.select("file_id", "content")).mapInArrow(
        read, f"file_id bigint, record_no bigint, deleted boolean, fields {FIELDS}")


def written_files(files: DataFrame, records: DataFrame, encoding: str = "cp866", run: int = 5_000) -> DataFrame:
    """``files`` with new content: each file's own header and ``records`` (as :func:`record_fields` gives them).

    Records are written in runs by many tasks; only the finished bytes of a file meet in one row.
    """
    ship_package(files.sparkSession)

    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        out = bytearray()
        for deleted, fields in rows.sort_values("record_no")[["deleted", "fields"]].itertuples(index=False):
            out += b"*" if deleted else b" "
            for f in fields:
                value = (f["value"] or "").replace("-", "") if f["type"] == "D" else f["value"] or ""
                raw = value.encode(encoding)
                out += raw.rjust(f["width"]) if f["type"] == "N" else raw.ljust(f["width"])
        return pd.DataFrame({"id": [rows["file_id"].iloc[0]], "run": [rows["run"].iloc[0]], "records": [bytes(out)]})

    @F.pandas_udf("binary")
    def joined(runs: pd.Series) -> pd.Series:
        return runs.map(lambda parts: b"" if parts is None else b"".join(parts))

    runs = (records.withColumn("run", F.floor((F.col("record_no") - 1) / run)).groupBy("file_id", "run")
            .applyInPandas(encode, "id bigint, run bigint, records binary"))
    bodies = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("run", "records")))["records"].alias("runs"))
    header = F.substring("content", F.lit(1), _number("content", 8, 2))
    return files.join(bodies, F.col("file_id") == F.col("id"), "left").withColumn(
        "content", F.concat(header, joined("runs"), F.lit(b"\x1a"))).select(*files.columns)
