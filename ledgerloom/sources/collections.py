"""Document collections stored as JSON arrays, one array per file.

The purchasing system keeps each collection as a JSON array of objects.
Reading uses a declared schema (never inference): absent fields become NULL
and files are read in parallel. Writing splits large groups of records, so
no file or row has to hold an unbounded number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INVOICE_RECORD = (
    "id string, poId string, poNumber string, grnId string, vendorName string, material string, "
    "amount double, basicAmount double, gstAmount double, totalAmount double, "
    "cgstPct double, cgstAmt double, sgstPct double, sgstAmt double, igstPct double, igstAmt double, "
    "invNumber string, invDate string, projectName string, status string, notes string, remarks string, "
    "trackerType string, createdAt string"
)


def read_collection(spark: SparkSession, paths: str | list[str], schema: StructType | str) -> DataFrame:
    """Records of JSON-array files under a declared schema."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(paths)


def write_collection(records: DataFrame, path: str, group: Column, order: Column, per_file: int = 10_000) -> None:
    """Write records as JSON arrays, in ``order``: files of one group each, with about ``per_file`` records.

    Small groups have one file, so the number of files grows with the records, whatever gaps ``order`` has.
    Fields whose value is NULL are left out of each object.
    """
    obj = F.to_json(F.struct(*[F.col(c) for c in records.columns if not c.startswith("_")]))
    keyed = records.select(group.alias("_g"), order.alias("_o"), obj.alias("_j"))
    files = keyed.groupBy(F.col("_g").alias("_of")).agg(F.ceil(F.count("*") / per_file).alias("_n"))
    keyed = keyed.join(files, F.col("_g").eqNullSafe(F.col("_of"))).withColumn("_c", F.expr("pmod(xxhash64(_o), _n)"))
    arrays = keyed.groupBy("_g", "_c").agg(
        F.concat(F.lit("["), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_o", "_j"))), lambda x: x["_j"]), ","), F.lit("]")).alias("value")
    )
    arrays.write.partitionBy("_g", "_c").text(path)
