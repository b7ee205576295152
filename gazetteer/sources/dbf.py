"""Reading dBASE (DBF) release files as a Spark data source.

A DBF file is a 32-byte header (record count, header length, record length),
32-byte field descriptors ended by 0x0D, and fixed-width records, each behind
a one-byte deletion flag ('*' marks a deleted record).  Fixed widths make a
file splittable by offset, so each input partition reads one range of records
of one file; a large file spreads over many tasks.  Records of a range are
decoded together: numpy views the bytes as fixed-width fields and pandas
decodes and types whole columns.

Field types: C (text, trailing blanks trimmed, blank is ''), N and F
(numbers; blank is NULL), D (date, emitted as 'YYYY-MM-DD' text so that the
load's date repair sees the registry's placeholder), L (logical).

Files of several releases may differ in their fields: the schema holds the
fields of all files, each with a type that fits every file, and a field that a
file lacks is NULL there. Filters on ``source_file`` choose the files to read.

Usage::

    register(spark)
    spark.read.format("dbf").option("encoding", "cp866").load("/releases/*/ADDROB*.DBF")
"""

from __future__ import annotations

import fnmatch
import struct
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, StringContains,
                                    StringEndsWith, StringStartsWith)
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

# Records per input partition.
RECORDS_PER_SPLIT = 200_000
RECORDS_PER_BATCH = 10_000  # decoded at a time; decoded values take many times the bytes of the file


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    length: int
    decimals: int


@dataclass(frozen=True)
class Header:
    records: int
    header_length: int
    record_length: int
    fields: tuple[Field, ...]


def parse_header(data: bytes) -> Header:
    """Parse the file header and field descriptors."""
    if len(data) < 32:
        raise ValueError("not a DBF file: header shorter than 32 bytes")
    records, header_length, record_length = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while pos + 32 <= len(data) and data[pos] != 0x0D:
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii").strip().lower()
        fields.append(Field(name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return Header(records, header_length, record_length, tuple(fields))


def spark_type(field: Field):
    if field.kind == "C" or field.kind == "D":
        return StringType()
    if field.kind == "L":
        return BooleanType()
    if field.kind in ("N", "F") and field.decimals == 0:
        return IntegerType() if field.length <= 9 else LongType()
    return DoubleType()


def common_type(a, b):
    """A type that holds the values of both."""
    numbers = [IntegerType(), LongType(), DoubleType()]
    if a == b:
        return a
    return max(a, b, key=numbers.index) if a in numbers and b in numbers else StringType()


def schema_of(headers: Iterable[Header]) -> StructType:
    """The fields of all headers, in the order in which they first appear."""
    types = {}
    for header in headers:
        for f in header.fields:
            types[f.name] = common_type(types.get(f.name, spark_type(f)), spark_type(f))
    return StructType([StructField(name, kind) for name, kind in types.items()] + [StructField("source_file", StringType()), StructField("is_deleted", BooleanType())])


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def list_files(path: str) -> list[str]:
    """Files matched by a path: one file, a folder (its .DBF files) or a pattern.

    Pattern characters may appear in any path component; matching ignores
    case, as release file names come in either case.
    """
    from pyarrow import fs

    filesystem, local = _filesystem(path)
    parts = local.split("/")
    glob_at = next((i for i, part in enumerate(parts) if any(ch in part for ch in "*?[")), None)
    if glob_at is not None:
        base = "/".join(parts[:glob_at]) or "/"
        pattern = "/".join(parts[glob_at:]).upper()
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        names = [i.path for i in infos if i.type == fs.FileType.File
                 and fnmatch.fnmatchcase(i.path[len(base):].lstrip("/").upper(), pattern)]
    else:
        info = filesystem.get_file_info(local)
        if info.type == fs.FileType.Directory:
            infos = filesystem.get_file_info(fs.FileSelector(local, recursive=True))
            names = [i.path for i in infos if i.type == fs.FileType.File and i.path.upper().endswith(".DBF")]
        else:
            names = [local]
    prefix = path[: len(path) - len(local)] if "://" in path else ""
    return sorted(prefix + n for n in names)


def read_header(path: str) -> Header:
    filesystem, local = _filesystem(path)
    with filesystem.open_input_file(local) as f:
        head = f.read(32)
        header_length = struct.unpack("<H", head[8:10])[0]
        return parse_header(head + f.read(max(header_length - 32, 0)))


def read_headers(paths: list[str]) -> list[Header]:
    """Headers of many files; they are short, so waiting for storage takes most of the time."""
    with ThreadPoolExecutor(32) as pool:
        return list(pool.map(read_header, paths))


def aligned(batch, schema: StructType):
    """``batch`` with the columns and types of ``schema``; columns it lacks are NULL."""
    import pyarrow as pa

    kinds = {StringType(): pa.string(), BooleanType(): pa.bool_(), IntegerType(): pa.int32(), LongType(): pa.int64(),
             DoubleType(): pa.float64()}
    columns = [batch.column(f.name).cast(kinds[f.dataType]) if f.name in batch.schema.names
               else pa.nulls(batch.num_rows, kinds[f.dataType]) for f in schema.fields]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)


def decode(buf: bytes, header: Header, encoding: str, source_file: str, include_deleted: bool):
    """Decode whole records into a pyarrow RecordBatch."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa

    n = len(buf) // header.record_length
    layout = [("_flag", "S1")] + [(f"f{i}", f"V{f.length}") for i, f in enumerate(header.fields)]
    pad = header.record_length - 1 - sum(f.length for f in header.fields)
    if pad > 0:
        layout.append(("_pad", f"V{pad}"))
    recs = np.frombuffer(buf[: n * header.record_length], dtype=np.dtype(layout))
    deleted = recs["_flag"] == b"*"
    keep = np.ones(n, dtype=bool) if include_deleted else ~deleted
    recs = recs[keep]
    columns, names = [], []
    for i, f in enumerate(header.fields):
        text = pd.Series(column_text(np.ascontiguousarray(recs[f"f{i}"]).tobytes(), f.length, len(recs),
                                      encoding), dtype=object)
        if f.kind == "C":
            values = pa.array(text.str.rstrip(" ").str.rstrip("\x00"), type=pa.string())
        elif f.kind == "D":
            s = text.str.strip()
            values = pa.array(s.where(s != "", None).map(
                lambda d: None if d is None else f"{d[:4]}-{d[4:6]}-{d[6:8]}"), type=pa.string())
        elif f.kind == "L":
            s = text.str.strip().str.upper()
            values = pa.array(s.map(lambda v: True if v in ("T", "Y") else False if v in ("F", "N") else None),
                              type=pa.bool_())
        else:
            nums = pd.to_numeric(text.str.strip().replace("", None))
            target = spark_type(f)
            if isinstance(target, DoubleType):
                values = pa.array(nums.astype("float64"), type=pa.float64(), from_pandas=True)
            else:
                kind = pa.int32() if isinstance(target, IntegerType) else pa.int64()
                values = pa.array(nums.astype("Int64"), type=kind, from_pandas=True)
        columns.append(values)
        names.append(f.name)
    columns.append(pa.array([source_file] * len(recs), type=pa.string()))
    columns.append(pa.array(deleted[keep], type=pa.bool_()))
    return pa.RecordBatch.from_arrays(columns, names=names + ["source_file", "is_deleted"])


def column_text(block: bytes, width: int, count: int, encoding: str):
    """Decode one column of ``count`` fixed-width values in a single call.

    In a single-byte code page (CP866 among them) every byte is one
    character, so the decoded column is viewed as fixed-width strings;
    otherwise each value is decoded on its own.
    """
    import numpy as np

    if count == 0 or width == 0:
        return np.array([""] * count, dtype=object)
    text = block.decode(encoding)
    if len(text) == len(block):
        return np.frombuffer(text.encode("utf-32-le"), dtype=f"<U{width}").astype(object)
    return np.array([block[k * width:(k + 1) * width].decode(encoding) for k in range(count)], dtype=object)


class DbfPartition(InputPartition):
    def __init__(self, path: str, first: int, count: int):
        super().__init__((path, first, count))
        self.path, self.first, self.count = path, first, count


class DbfReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.encoding = options.get("encoding", "cp866")
        self.include_deleted = options.get("includeDeleted", "false").lower() == "true"
        self.split = int(options.get("recordsPerSplit", RECORDS_PER_SPLIT))
        self.schema = schema
        self.name_tests = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters on file names; Spark applies the others to the rows."""
        tests = {EqualTo: str.__eq__, In: lambda name, names: name in names, StringStartsWith: str.startswith,
                 StringEndsWith: str.endswith, StringContains: str.__contains__}
        for f in filters:
            if type(f) in tests and f.attribute == ("source_file",):
                self.name_tests.append((tests[type(f)], f.value))
            else:
                yield f

    def partitions(self):
        parts = []
        paths = [p for p in list_files(self.path) if all(test(p.rpartition("/")[2], value) for test, value in self.name_tests)]
        for p, h in zip(paths, read_headers(paths)):
            for first in range(0, h.records, self.split):
                parts.append(DbfPartition(p, first, min(self.split, h.records - first)))
        return parts

    def read(self, partition: DbfPartition | None):
        if partition is None:  # Spark's only partition where no file has records
            return
        header, name = read_header(partition.path), partition.path.rpartition("/")[2]
        filesystem, local = _filesystem(partition.path)
        with filesystem.open_input_file(local) as f:
            f.seek(header.header_length + partition.first * header.record_length)
            for first in range(0, partition.count, RECORDS_PER_BATCH):
                buf = f.read(min(RECORDS_PER_BATCH, partition.count - first) * header.record_length)
                yield aligned(decode(buf, header, self.encoding, name, self.include_deleted), self.schema)


class DbfDataSource(DataSource):
    """``spark.read.format("dbf")``: the schema comes from the headers of all files."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self):
        files = list_files(self.options["path"])
        if not files:
            raise FileNotFoundError(f"no DBF file matches {self.options['path']}")
        return schema_of(read_headers(files))

    def reader(self, schema: StructType) -> DataSourceReader:
        return DbfReader(self.options, schema)


def register(spark) -> None:
    """Make ``format("dbf")`` available in this session, with filters on file names passed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(DbfDataSource)


def read_dbf(spark, path: str, encoding: str = "cp866", include_deleted: bool = False,
             records_per_split: int = RECORDS_PER_SPLIT):
    """Typed rows of every DBF file a path matches, deleted records skipped."""
    from gazetteer.session import ship_package

    ship_package(spark)
    register(spark)
    return (spark.read.format("dbf").option("encoding", encoding)
            .option("includeDeleted", str(include_deleted).lower())
            .option("recordsPerSplit", str(records_per_split)).load(path))
