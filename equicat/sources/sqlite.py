"""A Spark data source for tables of a SQLite database file (the usual
distribution form of the RxNorm tables).

Reads are split into ``rowid`` ranges, one input partition each, so a large
table is read by many tasks in parallel; the file must sit on storage every
executor can read. Equality and ``IN`` filters on columns are pushed into
the SQL each task runs. Columns come back as text (``SAB``, ``RELA`` and ids
are text in RxNorm), plus ``src_order``, the row's ``rowid``, which keeps
the table's record order for "first row" rules.

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqliteDataSource)
    rel = spark.read.format("sqlite").option("path", db).option("table", "RXNREL").load()
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import LongType, StringType, StructField, StructType

DEFAULT_PARTITIONS = 8
SRC_ORDER = "src_order"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("partitions", DEFAULT_PARTITIONS))
        self.schema = schema
        self.where: list[tuple[str, list]] = []

    def pushFilters(self, filters):
        from pyspark.sql.datasource import EqualTo, In

        names = {f.name.lower(): f.name for f in self.schema.fields}
        for f in filters:
            col = f.attribute[0].lower() if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if col in names and isinstance(f, EqualTo) and isinstance(f.value, str):
                self.where.append((names[col], [f.value]))
            elif col in names and isinstance(f, In) and all(isinstance(v, str) for v in f.value):
                self.where.append((names[col], list(f.value)))
            else:
                yield f

    def partitions(self):
        with _connect(self.path) as con:
            lo, hi = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if lo is None:
            return [RowidRange(0, -1)]
        step = max(1, (hi - lo + 1 + self.parts - 1) // self.parts)
        return [RowidRange(s, min(s + step - 1, hi)) for s in range(lo, hi + 1, step)]

    def read(self, partition: RowidRange) -> Iterator[tuple]:
        cols = ", ".join("rowid" if f.name == SRC_ORDER else _quote(f.name) for f in self.schema.fields)
        clauses = ["rowid BETWEEN ? AND ?"]
        params: list = [partition.lo, partition.hi]
        for col, values in self.where:
            clauses.append(f"{_quote(col)} IN ({', '.join('?' for _ in values)})")
            params += values
        sql = f"SELECT {cols} FROM {_quote(self.table)} WHERE {' AND '.join(clauses)} ORDER BY rowid"
        with _connect(self.path) as con:
            for row in con.execute(sql, params):
                yield tuple(
                    v if f.name == SRC_ORDER or v is None else str(v) for f, v in zip(self.schema.fields, row)
                )


class SqliteDataSource(DataSource):
    """``format("sqlite")`` with options ``path``, ``table`` and optional
    ``partitions`` (number of rowid ranges)."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        with _connect(self.options["path"]) as con:
            info = con.execute(f"PRAGMA table_info({_quote(self.options['table'])})").fetchall()
        if not info:
            raise ValueError(f"table {self.options['table']} not found in {self.options['path']}")
        fields = [StructField(r[1], StringType(), True) for r in info]
        return StructType(fields + [StructField(SRC_ORDER, LongType(), True)])

    def reader(self, schema: StructType) -> DataSourceReader:
        return SqliteReader(self.options, schema)


def read_sqlite_table(spark, path: str, table: str, partitions: int = DEFAULT_PARTITIONS):
    """Read one table of a SQLite file as text columns (turns on filter
    pushdown for Python data sources in the session)."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SqliteDataSource)
    return (
        spark.read.format("sqlite").option("path", path).option("table", table).option("partitions", partitions).load()
    )
