"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.llm.arrays import slices
from sightline.session import new_run_dir, ship_package


def without(df: DataFrame, names) -> DataFrame:
    """The table without columns of these names in any case, which an operator is about to write."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_results(df: DataFrame, text_col: str, results: str,
                 work: Callable[[pa.RecordBatch], list], most_bytes: int = 4 << 20) -> DataFrame:
    """Append columns worked out from Arrow batches; columns of ``df`` with the same names are replaced.

    ``results`` is a DDL schema of the new columns and ``work`` returns one array for each.  Batches are
    cut to about ``most_bytes`` of text, so memory depends on the longest text and not on the row count.
    """
    ship_package(df.sparkSession)
    new = StructType.fromDDL(results)
    df = without(df, new.names)
    schema = StructType(df.schema.fields + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column(text_col), most_bytes):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, work(part))], names=schema.names)

    return df.mapInArrow(run, schema)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write the table to the folder that the cluster shares and read it back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


#: Bits of a membership map: 2 MiB, whatever the size of the data.
MAP_WORDS = 1 << 18


def mark_likely(df: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """Add a boolean column: true if the key is in ``wanted`` (one long column), and for few other rows.

    ``wanted`` is reduced to a bit map of fixed size, which is broadcast, so that rows can be told apart before
    they are shuffled.  Rows without a key are not marked.
    """
    slot, bit = lambda k: F.pmod(F.xxhash64(k), F.lit(MAP_WORDS)), lambda k: F.pmod(F.xxhash64(k, F.lit(1)), F.lit(64)).cast("int")
    k = F.col(wanted.columns[0])
    bits = wanted.groupBy(slot(k).alias("_slot")).agg(F.bit_or(F.expr("1L") * F.call_function("shiftleft", F.lit(1).cast("long"), bit(k))).alias("_bits"))
    found = F.call_function("shiftright", F.col("_bits"), bit(key)).bitwiseAND(F.lit(1).cast("long")) == 1
    return df.withColumn("_slot", slot(key)).join(F.broadcast(bits), "_slot", "left").withColumn(name, key.isNotNull() & F.coalesce(found, F.lit(False))).drop("_slot", "_bits")


def likely_in(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows whose key may be in ``wanted`` (one long column): all that are, and a few others.

    Most other rows are left out before they are shuffled for the exact join that has to follow.
    """
    return mark_likely(df, key, wanted, "_likely").where("_likely").drop("_likely")
